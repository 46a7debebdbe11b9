"""Usage pricing and cost reports.

Usage rows are priced by an exact, case-sensitive match of ``sku_name`` to
the list-price table. The price table is a bounded lookup and is broadcast;
usage is never shuffled to price it. Reports aggregate usage before any
further join so that joins see one row per group, not one per usage slice,
and a workspace holding a large share of the rows only costs partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import sku_family, year_month
from tessera.operators.joins import lookup_join

METADATA_FIELDS = (
    "job_id", "job_run_id", "cluster_id", "warehouse_id",
    "endpoint_name", "dlt_pipeline_id", "notebook_id",
)

ALL = "ALL"


def _prices(prices: DataFrame) -> DataFrame:
    return prices.select(F.col("sku").alias("_price_sku"), "list_price")


def with_list_price(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds ``list_price`` (NULL for an unknown SKU) and ``list_cost``."""
    joined = lookup_join(usage, _prices(prices), F.col("sku_name") == F.col("_price_sku"), "left")
    return joined.drop("_price_sku").withColumn(
        "list_cost", F.col("list_price") * F.col("usage_quantity").cast("double")
    )


def priced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    return with_list_price(usage, prices).select(
        "record_id", "workspace_id", "sku_name", "usage_date", "usage_unit",
        "usage_quantity", "list_price", "list_cost",
    )


def dedup_usage(usage: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies of a record are identical, so any is kept."""
    return usage.dropDuplicates(["record_id"])


def unpriced_skus(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """SKUs with no exact list price, with volume and date range.

    Usage is aggregated per SKU first; only the small per-SKU result meets
    the price table.
    """
    per_sku = usage.groupBy("sku_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("usage_quantity").alias("quantity"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
    )
    return lookup_join(per_sku, _prices(prices), F.col("sku_name") == F.col("_price_sku"), "left_anti")


def _cost_columns(df: DataFrame) -> list:
    return [
        "account_id", "workspace_id", "sku_name", "cloud", "usage_start_time", "usage_end_time",
        "usage_date", year_month("usage_date").alias("YearMonth"), "usage_unit", "usage_quantity",
        "list_price", "list_cost",
    ]


def job_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced usage rows that belong to a job, with month and metadata fields."""
    rows = usage.where(F.col("usage_metadata.job_id").isNotNull())
    priced = with_list_price(rows, prices)
    return priced.select(*_cost_columns(priced), *[F.col(f"usage_metadata.{f}").alias(f) for f in METADATA_FIELDS])


def inference_costs(usage: DataFrame, prices: DataFrame, tag: str = "Team") -> DataFrame:
    """Priced model-serving usage with month, one custom tag and metadata fields."""
    rows = usage.where(F.col("sku_name").contains("INFERENCE"))
    priced = with_list_price(rows, prices)
    return priced.select(
        *_cost_columns(priced),
        F.col("custom_tags")[tag].alias(tag),
        *[F.col(f"usage_metadata.{f}").alias(f) for f in METADATA_FIELDS],
    )


def _job_events(audit: DataFrame) -> DataFrame:
    """Successful job creations and deletions with the ``job_id`` that they name.

    The created job's id is the ``job_id`` field of the response JSON (NULL
    when the JSON is malformed); a deleted job's id is a request parameter.
    """
    events = audit.where(
        (F.col("service_name") == "jobs")
        & F.col("action_name").isin("create", "delete")
        & (F.col("response.status_code") == 200)
    )
    created = F.get_json_object(F.concat(F.lit("["), "response.result", F.lit("]")), "$[0].job_id")
    job_id = F.when(F.col("action_name") == "create", created).otherwise(F.col("request_params")["job_id"])
    return events.withColumn("job_id", job_id).where(F.col("job_id").isNotNull())


def job_flags(audit: DataFrame) -> DataFrame:
    """One row per (workspace, job) seen in a successful job creation or deletion,
    with ``job_created_flag`` and ``job_deleted_flag``.

    Both flags come from one aggregation, so repeated events never multiply
    usage and the audit log is read once.
    """
    return _job_events(audit).groupBy("workspace_id", "job_id").agg(
        F.max(F.col("action_name") == "create").alias("job_created_flag"),
        F.max(F.col("action_name") == "delete").alias("job_deleted_flag"),
    )


def with_lifecycle_flags(df: DataFrame, audit: DataFrame) -> DataFrame:
    """Adds ``job_created_flag`` and ``job_deleted_flag`` by (workspace_id, job_id); false when unseen."""
    flags = job_flags(audit).select(
        "workspace_id", "job_id", F.col("job_created_flag").alias("_c"), F.col("job_deleted_flag").alias("_d")
    )
    out = df.join(flags, ["workspace_id", "job_id"], "left")
    return out.withColumn("job_created_flag", F.coalesce("_c", F.lit(False))).withColumn(
        "job_deleted_flag", F.coalesce("_d", F.lit(False))
    ).drop("_c", "_d")


def job_lifecycle_flags(usage: DataFrame, audit: DataFrame) -> DataFrame:
    jobs = (
        usage.where(F.col("usage_metadata.job_id").isNotNull())
        .select("workspace_id", F.col("usage_metadata.job_id").alias("job_id"))
        .distinct()
    )
    return with_lifecycle_flags(jobs, audit).select(
        "workspace_id", "job_id", "job_created_flag", "job_deleted_flag"
    )


def interactive_job_costs(usage: DataFrame, prices: DataFrame, audit: DataFrame) -> DataFrame:
    """Job usage on all-purpose compute summed per day and job, with lifecycle flags.

    Usage is aggregated first; the flags are functions of (workspace, job),
    so joining them after the aggregation gives the same groups with far
    fewer joined rows.
    """
    rows = usage.where(
        F.col("usage_metadata.job_id").isNotNull() & F.col("sku_name").contains("ALL_PURPOSE")
    )
    priced = lookup_join(rows, _prices(prices), F.col("sku_name") == F.col("_price_sku"), "left")
    keys = [
        "workspace_id", "sku_name", "cloud", "usage_date",
        year_month("usage_date").alias("YearMonth"), "usage_unit", "list_price",
        *[F.col(f"usage_metadata.{f}").alias(f) for f in METADATA_FIELDS],
    ]
    summed = priced.groupBy(*keys).agg(F.sum("usage_quantity").alias("total_dbus"))
    flagged = with_lifecycle_flags(summed, audit)
    return flagged.select(
        "workspace_id", "sku_name", "cloud", "usage_date", "YearMonth", "usage_unit", "list_price",
        *METADATA_FIELDS, "job_created_flag", "job_deleted_flag", "total_dbus",
        (F.col("total_dbus").cast("double") * F.col("list_price")).alias("list_cost"),
    )


def daily_usage(usage: DataFrame, prices: DataFrame, unit: str = "DBU") -> DataFrame:
    """Daily quantity and list cost per SKU family and workspace for one unit.

    Prices join on the full SKU name before it is reduced to its family.
    """
    rows = usage.where(F.col("usage_unit") == unit)
    priced = with_list_price(rows, prices)
    return priced.groupBy(
        F.col("usage_date").alias("ds"), sku_family("sku_name").alias("sku"), "workspace_id"
    ).agg(
        F.sum("usage_quantity").cast("double").alias("dbus"),
        F.sum("list_cost").alias("cost_at_list_price"),
    )


def usage_subtotals(daily: DataFrame) -> DataFrame:
    """Per day at four grains, a rolled-up key reading ``'ALL'``.

    One grouping-sets aggregation over the daily rows; labels come from
    ``grouping()``, so a real key is never mistaken for a subtotal.
    """
    agg = daily.groupingSets(
        [["ds", "sku", "workspace_id"], ["ds", "sku"], ["ds", "workspace_id"], ["ds"]],
        "ds", "sku", "workspace_id",
    ).agg(
        F.sum("dbus").alias("dbus"),
        F.sum("cost_at_list_price").alias("cost_at_list_price"),
        F.grouping("sku").alias("_gs"),
        F.grouping("workspace_id").alias("_gw"),
    )
    return agg.select(
        "ds",
        F.when(F.col("_gs") == 1, F.lit(ALL)).otherwise(F.col("sku")).alias("sku"),
        F.when(F.col("_gw") == 1, F.lit(ALL)).otherwise(F.col("workspace_id")).alias("workspace_id"),
        "dbus",
        "cost_at_list_price",
    )


def monthly_workspace_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly quantity and list cost per workspace, family and unit, with unpriced rows."""
    priced = with_list_price(usage, prices)
    return priced.groupBy(
        year_month("usage_date").alias("year_month"), "workspace_id",
        sku_family("sku_name").alias("sku"), "usage_unit",
    ).agg(
        F.sum("usage_quantity").alias("quantity"),
        F.sum("list_cost").alias("list_cost"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("list_price").isNull(), 1)).alias("unpriced_rows"),
    )


def tag_cost_allocation(usage: DataFrame, prices: DataFrame, tag_key: str = "Team") -> DataFrame:
    """Monthly list cost and quantity per value of one custom tag (exact key)."""
    priced = with_list_price(usage, prices)
    return priced.groupBy(
        year_month("usage_date").alias("year_month"),
        F.col("custom_tags")[tag_key].alias("tag_value"),
    ).agg(
        F.sum("usage_quantity").alias("quantity"),
        F.sum("list_cost").alias("list_cost"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_usage_days(usage: DataFrame, lag_days: int = 1) -> DataFrame:
    """Usage days per workspace that received rows more than ``lag_days`` late."""
    late = F.col("ingestion_date") > F.date_add(F.col("usage_date"), lag_days)
    return (
        usage.groupBy("usage_date", "workspace_id")
        .agg(
            F.count(F.when(late, 1)).alias("late_rows"),
            F.sum(F.when(late, F.col("usage_quantity"))).alias("late_quantity"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max("ingestion_date").alias("last_ingestion_date"),
        )
        .where(F.col("late_rows") > 0)
    )


def job_cost_attribution(usage: DataFrame, prices: DataFrame, audit: DataFrame) -> DataFrame:
    """List cost per job across all its SKUs, with usage span and lifecycle flags.

    Usage is aggregated per (workspace, job) before the flags are joined.
    """
    rows = usage.where(F.col("usage_metadata.job_id").isNotNull()).withColumn(
        "job_id", F.col("usage_metadata.job_id")
    )
    priced = with_list_price(rows, prices)
    per_job = priced.groupBy("workspace_id", "job_id").agg(
        F.countDistinct("sku_name").alias("skus"),
        F.sum("usage_quantity").alias("quantity"),
        F.sum("list_cost").alias("list_cost"),
        F.count(F.when(F.col("list_price").isNull(), 1)).alias("unpriced_rows"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
    )
    return with_lifecycle_flags(per_job, audit).select(
        "workspace_id", "job_id", "skus", "quantity", "list_cost", "unpriced_rows", "first_date", "last_date",
        "job_created_flag", "job_deleted_flag",
    )


def warehouse_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly quantity and list cost per SQL warehouse.

    Rows with a ``warehouse_id`` are priced on their full SKU name and
    summed per (month, workspace, warehouse), with the rows that found no
    price and the days the warehouse was billed. Usage is counted as
    delivered, like the other cost reports; pass the curated usage to
    count each record once. One aggregation, combined map-side, so a busy
    workspace sends one partial row per warehouse and month from each task.
    """
    rows = usage.where(F.col("usage_metadata.warehouse_id").isNotNull()).select(
        "workspace_id", F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
        "sku_name", "usage_date", "usage_quantity",
    )
    priced = with_list_price(rows, prices)
    return priced.groupBy(
        year_month("usage_date").alias("year_month"), "workspace_id", "warehouse_id"
    ).agg(
        F.sum("usage_quantity").alias("quantity"),
        F.sum("list_cost").alias("list_cost"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("list_price").isNull(), 1)).alias("unpriced_rows"),
        F.countDistinct("usage_date").alias("active_days"),
    )


def flow_unit_costs(usage: DataFrame, prices: DataFrame, output: DataFrame) -> DataFrame:
    """Monthly list cost of each data pipeline beside the rows of ``output`` it wrote.

    Cost and output are summed per pipeline and month before they meet, so
    neither multiplies the other. A month that only one side knows stays.
    """
    rows = usage.select("sku_name", "usage_quantity", "usage_date", F.col("usage_metadata.dlt_pipeline_id").alias("pipeline_id"))
    priced = with_list_price(rows.where(F.col("pipeline_id").isNotNull()), prices)
    costs = priced.groupBy("pipeline_id", year_month("usage_date").alias("year_month")).agg(F.sum("list_cost").alias("list_cost"))
    return costs.join(output, ["pipeline_id", "year_month"], "full").select(
        "pipeline_id", "year_month", "list_cost", "output_rows",
        F.coalesce("updates", F.lit(0)).alias("updates"),
        (F.try_divide("list_cost", "output_rows") * 1_000_000).alias("cost_per_million_rows"),
    )


def unread_table_costs(unread: DataFrame, writers: DataFrame, usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds to each table the number of ``writers`` ``(table_name, job_id)`` and the list cost of their ``usage``.

    A job that writes several tables counts fully for each of them.
    """
    rows = usage.select("sku_name", "usage_quantity", F.col("usage_metadata.job_id").alias("job_id")).where(F.col("job_id").isNotNull())
    job_cost = with_list_price(rows, prices).groupBy("job_id").agg(F.sum("list_cost").alias("list_cost"))
    per_table = writers.join(job_cost, "job_id", "left").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("list_cost").alias("list_cost")
    )
    return unread.join(per_table, "table_name", "left").select(
        "table_name", "last_written", "last_read", F.coalesce("jobs", F.lit(0)).alias("jobs"), "list_cost"
    )


def interactive_job_savings(usage: DataFrame, prices: DataFrame, audit: DataFrame) -> DataFrame:
    """What each job on all-purpose compute would save on job compute, with its creator.

    The same usage is priced by its own SKU and by the job SKU of that name;
    usage for which either has no price is only counted, in ``other_rows``.
    Usage is summed per job and SKU before prices and audit events join it.
    Creator and name are those of the job's latest creation.
    """
    rows = usage.where(F.col("usage_metadata.job_id").isNotNull() & F.col("sku_name").contains("ALL_PURPOSE"))
    summed = rows.groupBy("workspace_id", F.col("usage_metadata.job_id").alias("job_id"), "sku_name").agg(
        F.sum("usage_quantity").cast("double").alias("quantity"), F.count(F.lit(1)).alias("rows"), F.max("usage_date").alias("last_used")
    )
    priced = lookup_join(summed, _prices(prices), F.col("sku_name") == F.col("_price_sku")).drop("_price_sku")
    on_jobs = _prices(prices).withColumnRenamed("list_price", "job_price")
    both = lookup_join(priced, on_jobs, F.replace("sku_name", F.lit("ALL_PURPOSE"), F.lit("JOBS")) == F.col("_price_sku"))
    comparable = F.col("list_price").isNotNull() & F.col("job_price").isNotNull()
    costs = both.groupBy("workspace_id", "job_id").agg(
        F.max("last_used").alias("last_used"),
        F.sum(F.when(comparable, F.col("quantity") * F.col("list_price"))).alias("list_cost"),
        F.sum(F.when(comparable, F.col("quantity") * F.col("job_price"))).alias("job_compute_cost"),
        F.sum(F.when(comparable, 0).otherwise(F.col("rows"))).alias("other_rows"),
    )
    created = F.when(F.col("action_name") == "create", F.struct("event_time", "event_id"))
    by = F.struct(F.col("user_identity.email").alias("creator"), F.col("request_params")["name"].alias("job_name"))
    jobs = _job_events(audit).groupBy("workspace_id", "job_id").agg(
        F.max_by(by, created).alias("by"), F.max(F.col("action_name") == "delete").alias("deleted")
    )
    return costs.join(jobs, ["workspace_id", "job_id"], "left").select(
        "workspace_id", "job_id", "by.creator", "by.job_name", F.coalesce("deleted", F.lit(False)).alias("job_deleted_flag"), "last_used",
        "list_cost", "job_compute_cost", (F.col("list_cost") - F.col("job_compute_cost")).alias("saving"), "other_rows",
    )


def team_chargeback(usage: DataFrame, prices: DataFrame, tag_keys: tuple[str, ...] = ("Team", "team")) -> DataFrame:
    """Monthly bill per team: its tagged cost and its share of the untagged cost of the workspaces that it uses.

    The first of ``tag_keys`` with a value names the team; case and outer
    spaces don't count. Untagged cost is shared in proportion to tagged cost.
    Where a workspace has none in a month, the cost stays with team NULL, so
    each month adds up to all priced usage.
    """
    tags = [F.trim(F.lower(F.col("custom_tags")[key])) for key in tag_keys]
    team = F.coalesce(*[F.when(tag != "", tag) for tag in tags])
    priced = with_list_price(usage, prices).where(F.col("list_cost").isNotNull())
    place = ["year_month", "workspace_id"]
    costs = priced.groupBy(year_month("usage_date").alias("year_month"), "workspace_id", team.alias("team")).agg(F.sum("list_cost").alias("cost"))
    # By now a workspace has one row for each of its teams and months.
    of_place = Window.partitionBy(*place)
    tagged = F.sum(F.when(F.col("team").isNotNull(), F.col("cost"))).over(of_place)
    untagged = F.sum(F.when(F.col("team").isNull(), F.col("cost"))).over(of_place)
    known = costs.select("*", F.coalesce(tagged, F.lit(0.0)).alias("tagged"), F.coalesce(untagged, F.lit(0.0)).alias("untagged"))
    shared = (
        F.when(F.col("team").isNull(), F.col("cost"))
        .when(F.col("tagged") > 0, F.col("untagged") * F.col("cost") / F.col("tagged"))
        .otherwise(0.0)
    )
    billed = known.where(F.col("team").isNotNull() | (F.col("tagged") <= 0)).groupBy("year_month", "team").agg(
        F.sum(F.when(F.col("team").isNotNull(), F.col("cost")).otherwise(0.0)).alias("tagged_cost"), F.sum(shared).alias("shared_cost")
    )
    return billed.withColumn("total_cost", F.col("tagged_cost") + F.col("shared_cost"))
