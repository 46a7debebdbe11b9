"""Billing jobs over a folder of tables, with DuckDB statements of their results.

Jobs read ``usage_records``, ``list_prices`` and, for job lifecycle flags,
``audit_events``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import billing as ops
from tessera.operators import eventlog, forecast, lineage
from tessera.sources.tables import append_table, checkpoint_root, define_view, overwrite_table, publish_view, read_table
from tessera.streaming import usage_costs

CURATED_USAGE_TABLE = "tessera_silver.usage_curated"
FORECAST_TABLE = "tessera_gold.billing_forecast"
FORECAST_VIEW = "billing_forecast_detail"
PUBLISHED_VIEW = "tessera_gold.billing_forecast_detail"


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_records")


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "list_prices")


def priced_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Each usage record with its list price and list cost."""
    return ops.priced_usage(_usage(spark, folder), _prices(spark, folder))


def usage_dedup(spark: SparkSession, folder: str, table: str = CURATED_USAGE_TABLE) -> DataFrame:
    """Writes curated usage, one row per record id, and returns the written table."""
    return overwrite_table(ops.dedup_usage(_usage(spark, folder)), table)


def unpriced_usage_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Usage SKUs with no list price, with volume and date range."""
    return ops.unpriced_skus(_usage(spark, folder), _prices(spark, folder))


def job_costs(spark: SparkSession, folder: str) -> DataFrame:
    """List cost of every job usage row."""
    return ops.job_costs(_usage(spark, folder), _prices(spark, folder))


def inference_costs(spark: SparkSession, folder: str) -> DataFrame:
    """List cost of model-serving usage with its Team tag."""
    return ops.inference_costs(_usage(spark, folder), _prices(spark, folder))


def job_lifecycle_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each job seen in usage was created and deleted, per the audit log."""
    return ops.job_lifecycle_flags(_usage(spark, folder), read_table(spark, folder, "audit_events"))


def interactive_job_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Job usage on all-purpose compute per day and job, with lifecycle flags."""
    return ops.interactive_job_costs(
        _usage(spark, folder), _prices(spark, folder), read_table(spark, folder, "audit_events")
    )


def daily_usage(spark: SparkSession, folder: str, unit: str = "DBU") -> DataFrame:
    """Daily quantity and list cost per SKU family and workspace."""
    return ops.daily_usage(_usage(spark, folder), _prices(spark, folder), unit)


def usage_subtotals(spark: SparkSession, folder: str, unit: str = "DBU") -> DataFrame:
    """Daily usage and cost at four grains."""
    return ops.usage_subtotals(daily_usage(spark, folder, unit))


def monthly_workspace_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity and cost per workspace, family and unit."""
    return ops.monthly_workspace_costs(_usage(spark, folder), _prices(spark, folder))


def tag_cost_allocation(spark: SparkSession, folder: str, tag_key: str = "Team") -> DataFrame:
    """Monthly cost and quantity per value of one custom tag."""
    return ops.tag_cost_allocation(_usage(spark, folder), _prices(spark, folder), tag_key)


def late_usage_days(spark: SparkSession, folder: str, lag_days: int = 1) -> DataFrame:
    """Usage days per workspace that received late rows."""
    return ops.late_usage_days(_usage(spark, folder), lag_days)


def interactive_job_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What each job on interactive compute would save on job compute, with who created it."""
    return ops.interactive_job_savings(_usage(spark, folder), _prices(spark, folder), read_table(spark, folder, "audit_events"))


def team_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bill per team, with its share of the untagged cost of its workspaces."""
    return ops.team_chargeback(_usage(spark, folder), _prices(spark, folder))


def forecast_input(spark: SparkSession, folder: str, unit: str = "DBU") -> DataFrame:
    """Complete days of every (workspace, family) series, 'ALL' totals included."""
    return forecast.series_rows(usage_subtotals(spark, folder, unit))


def billing_forecast(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | None = None,
    table: str = FORECAST_TABLE,
    view: str = FORECAST_VIEW,
) -> DataFrame:
    """Forecasts daily list cost 93 days ahead for every series.

    The overall ('ALL', 'ALL') series replaces the forecast table; every
    other series is then appended. The serving view over the table is
    (re)defined. Run it once a day: ``as_of`` (default today) stamps the
    rows as ``training_date``.
    """
    as_of = as_of or dt.date.today()
    checkpoint_root(spark)
    series = forecast_input(spark, folder).checkpoint()
    overall = (F.col("workspace_id") == ops.ALL) & (F.col("sku") == ops.ALL)
    overwrite_table(forecast.forecast_series(series.where(overall), as_of), table)
    stored = append_table(forecast.forecast_series(series.where(~overall), as_of), table)
    define_view(forecast.forecast_detail(stored), view)
    return stored


def usage_cost_refresh(spark: SparkSession, folder: str, landing: str, state: str) -> DataFrame:
    """Brings the daily cost table kept in ``state`` up to date with the usage files that arrived in ``landing`` since the last run."""
    return usage_costs.refresh_costs(landing, _prices(spark, folder), state)


def forecast_backtest(spark: SparkSession, folder: str, days: int = forecast.HORIZON_DAYS) -> DataFrame:
    """How well the forecast would have predicted the latest ``days`` of each series."""
    last = _usage(spark, folder).agg(F.max("usage_date")).first()[0] or dt.date.today()
    checkpoint_root(spark)
    return forecast.backtest(forecast_input(spark, folder).checkpoint(), last, days)


def forecast_publish(
    spark: SparkSession, folder: str, as_of: dt.date | None = None, table: str = FORECAST_TABLE, published: str = PUBLISHED_VIEW
) -> DataFrame:
    """Refreshes the stored forecast and its lasting serving view; reports past and expected cost per series.

    Other sessions read ``published`` without a fit. It shows whatever forecast
    is stored, so a rerun replaces its rows.
    """
    billing_forecast(spark, folder, as_of, table)
    return forecast.cost_outlook(publish_view(spark, published, forecast.detail_query(table)))


def forecast_anomaly_days(
    spark: SparkSession, folder: str, as_of: dt.date | None = None, table: str | None = None
) -> DataFrame:
    """Days whose actual cost falls outside the fitted forecast band, per series.

    ``table`` names a stored forecast to read. Without it the series are
    fitted for this report alone; the stored forecast stays as it is.
    """
    if table is not None:
        return forecast.anomaly_days(spark.table(table))
    checkpoint_root(spark)
    fitted = forecast.forecast_series(forecast_input(spark, folder), as_of or dt.date.today()).checkpoint()
    return forecast.anomaly_days(fitted)


def job_cost_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """List cost per job across all SKUs with its usage span and lifecycle flags."""
    return ops.job_cost_attribution(
        _usage(spark, folder), _prices(spark, folder), read_table(spark, folder, "audit_events")
    )


def warehouse_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity and list cost per SQL warehouse."""
    return ops.warehouse_costs(_usage(spark, folder), _prices(spark, folder))


def flow_unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly list cost of each data pipeline beside the rows it produced."""
    output = eventlog.monthly_output(read_table(spark, folder, "pipeline_events"))
    return ops.flow_unit_costs(_usage(spark, folder), _prices(spark, folder), output)


def unread_table_costs(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Tables written but not read in the last ``days`` days of the lineage log, with the list cost of the jobs that write them."""
    links = read_table(spark, folder, "lineage_links")
    last = links.agg(F.max("event_date")).first()[0] or dt.date.today()
    since = last - dt.timedelta(days=days - 1)
    usage = _usage(spark, folder).where(F.col("usage_date").between(F.lit(since), F.lit(last)))
    return ops.unread_table_costs(lineage.unread_tables(links, since), lineage.writing_jobs(links, since), usage, _prices(spark, folder))


def forecast_short_series(spark: SparkSession, folder: str) -> DataFrame:
    """History-only rows of series too short to model."""
    return forecast.short_series(forecast_input(spark, folder))


_FAMILY_SQL = """CASE WHEN contains(sku_name, 'ALL_PURPOSE') THEN 'ALL_PURPOSE'
                      WHEN contains(sku_name, 'JOBS') THEN 'JOBS'
                      WHEN contains(sku_name, 'DLT') THEN 'DLT'
                      WHEN contains(sku_name, 'SQL') THEN 'SQL'
                      WHEN contains(sku_name, 'INFERENCE') THEN 'MODEL_INFERENCE'
                      ELSE 'OTHER' END"""

_PRICED_SQL = """
SELECT u.*, p.list_price, p.list_price * CAST(u.usage_quantity AS DOUBLE) AS list_cost
FROM usage_records u LEFT JOIN list_prices p ON p.sku = u.sku_name
"""

PRICED_USAGE_SQL = f"""
SELECT record_id, workspace_id, sku_name, usage_date, usage_unit, usage_quantity, list_price, list_cost
FROM ({_PRICED_SQL})
"""

USAGE_DEDUP_SQL = "SELECT DISTINCT * FROM usage_records"

UNPRICED_USAGE_SKUS_SQL = """
SELECT sku_name, count(*) AS rows, sum(usage_quantity) AS quantity,
       min(usage_date) AS first_date, max(usage_date) AS last_date
FROM usage_records u
WHERE NOT EXISTS (SELECT 1 FROM list_prices p WHERE p.sku = u.sku_name)
GROUP BY sku_name
"""

_COST_COLUMNS_SQL = """account_id, workspace_id, sku_name, cloud, usage_start_time, usage_end_time,
       usage_date, strftime(usage_date, '%Y-%m') AS YearMonth, usage_unit, usage_quantity,
       list_price, list_cost"""

_METADATA_SQL = """usage_metadata.job_id AS job_id, usage_metadata.job_run_id AS job_run_id,
       usage_metadata.cluster_id AS cluster_id, usage_metadata.warehouse_id AS warehouse_id,
       usage_metadata.endpoint_name AS endpoint_name,
       usage_metadata.dlt_pipeline_id AS dlt_pipeline_id, usage_metadata.notebook_id AS notebook_id"""

JOB_COSTS_SQL = f"""
SELECT {_COST_COLUMNS_SQL}, {_METADATA_SQL}
FROM ({_PRICED_SQL}) WHERE usage_metadata.job_id IS NOT NULL
"""

INFERENCE_COSTS_SQL = f"""
SELECT {_COST_COLUMNS_SQL}, custom_tags['Team'] AS Team, {_METADATA_SQL}
FROM ({_PRICED_SQL}) WHERE contains(sku_name, 'INFERENCE')
"""

_JOB_EVENTS_SQL = """
created AS (
  SELECT DISTINCT workspace_id,
         CASE WHEN json_valid(response.result) THEN json_extract_string(response.result, '$.job_id') END AS job_id
  FROM audit_events
  WHERE service_name = 'jobs' AND action_name = 'create' AND response.status_code = 200
),
deleted AS (
  SELECT DISTINCT workspace_id, request_params['job_id'] AS job_id
  FROM audit_events
  WHERE service_name = 'jobs' AND action_name = 'delete' AND response.status_code = 200
)"""

JOB_LIFECYCLE_FLAGS_SQL = f"""
WITH jobs AS (
  SELECT DISTINCT workspace_id, usage_metadata.job_id AS job_id
  FROM usage_records WHERE usage_metadata.job_id IS NOT NULL
), {_JOB_EVENTS_SQL}
SELECT j.workspace_id, j.job_id,
       EXISTS (SELECT 1 FROM created c WHERE c.workspace_id = j.workspace_id AND c.job_id = j.job_id) AS job_created_flag,
       EXISTS (SELECT 1 FROM deleted d WHERE d.workspace_id = j.workspace_id AND d.job_id = j.job_id) AS job_deleted_flag
FROM jobs j
"""

INTERACTIVE_JOB_COSTS_SQL = f"""
WITH {_JOB_EVENTS_SQL.strip()},
g AS (
  SELECT workspace_id, sku_name, cloud, usage_date, strftime(usage_date, '%Y-%m') AS YearMonth,
         usage_unit, list_price, {_METADATA_SQL}, sum(usage_quantity) AS total_dbus
  FROM ({_PRICED_SQL})
  WHERE usage_metadata.job_id IS NOT NULL AND contains(sku_name, 'ALL_PURPOSE')
  GROUP BY ALL
)
SELECT workspace_id, sku_name, cloud, usage_date, YearMonth, usage_unit, list_price,
       job_id, job_run_id, cluster_id, warehouse_id, endpoint_name, dlt_pipeline_id, notebook_id,
       EXISTS (SELECT 1 FROM created c WHERE c.workspace_id = g.workspace_id AND c.job_id = g.job_id) AS job_created_flag,
       EXISTS (SELECT 1 FROM deleted d WHERE d.workspace_id = g.workspace_id AND d.job_id = g.job_id) AS job_deleted_flag,
       total_dbus, CAST(total_dbus AS DOUBLE) * list_price AS list_cost
FROM g
"""

DAILY_USAGE_SQL = f"""
SELECT usage_date AS ds, {_FAMILY_SQL} AS sku, workspace_id,
       CAST(sum(usage_quantity) AS DOUBLE) AS dbus, sum(list_cost) AS cost_at_list_price
FROM ({_PRICED_SQL}) WHERE usage_unit = 'DBU'
GROUP BY ALL
"""

USAGE_SUBTOTALS_SQL = f"""
WITH d AS ({DAILY_USAGE_SQL})
SELECT ds, CASE WHEN grouping(sku) = 1 THEN 'ALL' ELSE sku END AS sku,
       CASE WHEN grouping(workspace_id) = 1 THEN 'ALL' ELSE workspace_id END AS workspace_id,
       sum(dbus) AS dbus, sum(cost_at_list_price) AS cost_at_list_price
FROM d
GROUP BY GROUPING SETS ((ds, sku, workspace_id), (ds, sku), (ds, workspace_id), (ds))
"""

MONTHLY_WORKSPACE_COSTS_SQL = f"""
SELECT strftime(usage_date, '%Y-%m') AS year_month, workspace_id, {_FAMILY_SQL} AS sku, usage_unit,
       sum(usage_quantity) AS quantity, sum(list_cost) AS list_cost, count(*) AS rows,
       count(*) FILTER (WHERE list_price IS NULL) AS unpriced_rows
FROM ({_PRICED_SQL})
GROUP BY ALL
"""

TAG_COST_ALLOCATION_SQL = f"""
SELECT strftime(usage_date, '%Y-%m') AS year_month, custom_tags['Team'] AS tag_value,
       sum(usage_quantity) AS quantity, sum(list_cost) AS list_cost, count(*) AS rows
FROM ({_PRICED_SQL})
GROUP BY ALL
"""

LATE_USAGE_DAYS_SQL = """
SELECT usage_date, workspace_id,
       count(*) FILTER (WHERE ingestion_date > usage_date + INTERVAL 1 DAY) AS late_rows,
       sum(usage_quantity) FILTER (WHERE ingestion_date > usage_date + INTERVAL 1 DAY) AS late_quantity,
       count(*) AS total_rows, max(ingestion_date) AS last_ingestion_date
FROM usage_records
GROUP BY ALL
HAVING late_rows > 0
"""

FORECAST_SHORT_SERIES_SQL = f"""
WITH s AS (
  SELECT ds, sku, workspace_id, cost_at_list_price AS y, dbus
  FROM ({USAGE_SUBTOTALS_SQL}) WHERE cost_at_list_price IS NOT NULL AND dbus IS NOT NULL
)
SELECT ds, y AS yhat, y AS yhat_upper, y AS yhat_lower, y, dbus, sku, workspace_id
FROM s QUALIFY count(*) OVER (PARTITION BY workspace_id, sku) <= 10
"""

JOB_COST_ATTRIBUTION_SQL = f"""
WITH {_JOB_EVENTS_SQL.strip()},
g AS (
  SELECT workspace_id, usage_metadata.job_id AS job_id, count(DISTINCT sku_name) AS skus,
         sum(usage_quantity) AS quantity, sum(list_cost) AS list_cost,
         count(*) FILTER (WHERE list_price IS NULL) AS unpriced_rows,
         min(usage_date) AS first_date, max(usage_date) AS last_date
  FROM ({_PRICED_SQL}) WHERE usage_metadata.job_id IS NOT NULL
  GROUP BY ALL
)
SELECT g.*,
       EXISTS (SELECT 1 FROM created c WHERE c.workspace_id = g.workspace_id AND c.job_id = g.job_id) AS job_created_flag,
       EXISTS (SELECT 1 FROM deleted d WHERE d.workspace_id = g.workspace_id AND d.job_id = g.job_id) AS job_deleted_flag
FROM g
"""

WAREHOUSE_COSTS_SQL = f"""
SELECT strftime(usage_date, '%Y-%m') AS year_month, workspace_id, usage_metadata.warehouse_id AS warehouse_id,
       sum(usage_quantity) AS quantity, sum(list_cost) AS list_cost, count(*) AS rows,
       count(*) FILTER (WHERE list_price IS NULL) AS unpriced_rows, count(DISTINCT usage_date) AS active_days
FROM ({_PRICED_SQL})
WHERE usage_metadata.warehouse_id IS NOT NULL
GROUP BY ALL
"""

FLOW_UNIT_COSTS_SQL = f"""
WITH costs AS (
  SELECT usage_metadata.dlt_pipeline_id AS pipeline_id, strftime(usage_date, '%Y-%m') AS year_month, sum(list_cost) AS list_cost
  FROM ({_PRICED_SQL}) WHERE usage_metadata.dlt_pipeline_id IS NOT NULL GROUP BY 1, 2
),
reports AS (
  SELECT origin.pipeline_id AS pipeline_id, strftime("timestamp", '%Y-%m') AS year_month, origin.update_id AS update_id,
         CAST(json_extract(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS n
  FROM (SELECT * FROM pipeline_events WHERE json_valid(details)) WHERE origin.pipeline_id IS NOT NULL
),
written AS (
  SELECT pipeline_id, year_month, CAST(sum(n) AS BIGINT) AS output_rows, count(DISTINCT update_id) AS updates
  FROM reports WHERE n IS NOT NULL GROUP BY 1, 2
)
SELECT pipeline_id, year_month, list_cost, output_rows, coalesce(updates, 0) AS updates,
       list_cost / nullif(output_rows, 0) * 1000000 AS cost_per_million_rows
FROM costs FULL JOIN written USING (pipeline_id, year_month)
"""

UNREAD_TABLE_COSTS_SQL = f"""
WITH span AS (SELECT max(event_date) AS last, max(event_date) - 89 AS since FROM lineage_links),
writes AS (SELECT target_table_full_name AS table_name, * FROM lineage_links WHERE target_table_full_name IS NOT NULL),
reads AS (
  SELECT source_table_full_name AS table_name, * FROM lineage_links
  WHERE source_table_full_name IS NOT NULL AND source_table_full_name IS DISTINCT FROM target_table_full_name
),
unread AS (
  SELECT table_name FROM writes, span WHERE event_date >= since
  EXCEPT SELECT table_name FROM reads, span WHERE event_date >= since
),
writers AS (
  SELECT DISTINCT table_name, entity_id AS job_id FROM writes, span
  WHERE event_date >= since AND entity_type = 'JOB' AND entity_id IS NOT NULL
)
SELECT table_name,
       (SELECT max(event_time) FROM writes w WHERE w.table_name = t.table_name) AS last_written,
       (SELECT max(event_time) FROM reads r WHERE r.table_name = t.table_name) AS last_read,
       (SELECT count(*) FROM writers j WHERE j.table_name = t.table_name) AS jobs,
       (SELECT sum(p.list_cost) FROM writers j JOIN ({_PRICED_SQL}) p ON p.usage_metadata.job_id = j.job_id, span
        WHERE j.table_name = t.table_name AND p.usage_date BETWEEN since AND last) AS list_cost
FROM unread t
"""

INTERACTIVE_JOB_SAVINGS_SQL = f"""
WITH {_JOB_EVENTS_SQL.strip()},
creations AS (
  SELECT workspace_id, CASE WHEN json_valid(response.result) THEN json_extract_string(response.result, '$.job_id') END AS job_id,
         user_identity.email AS creator, request_params['name'] AS job_name
  FROM audit_events
  WHERE service_name = 'jobs' AND action_name = 'create' AND response.status_code = 200
  QUALIFY row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY event_time DESC, event_id DESC) = 1
),
priced AS (
  SELECT u.workspace_id, u.usage_metadata.job_id AS job_id, u.usage_date, p.list_price IS NOT NULL AND j.list_price IS NOT NULL AS comparable,
         p.list_price * CAST(usage_quantity AS DOUBLE) AS here, j.list_price * CAST(usage_quantity AS DOUBLE) AS on_jobs
  FROM usage_records u
  LEFT JOIN list_prices p ON p.sku = u.sku_name
  LEFT JOIN list_prices j ON j.sku = replace(u.sku_name, 'ALL_PURPOSE', 'JOBS')
  WHERE u.usage_metadata.job_id IS NOT NULL AND contains(u.sku_name, 'ALL_PURPOSE')
),
costs AS (
  SELECT workspace_id, job_id, max(usage_date) AS last_used, sum(here) FILTER (WHERE comparable) AS list_cost,
         sum(on_jobs) FILTER (WHERE comparable) AS job_compute_cost, count(*) FILTER (WHERE NOT comparable) AS other_rows
  FROM priced GROUP BY 1, 2
)
SELECT workspace_id, job_id, creator, job_name,
       EXISTS (SELECT 1 FROM deleted d WHERE d.workspace_id = c.workspace_id AND d.job_id = c.job_id) AS job_deleted_flag,
       last_used, list_cost, job_compute_cost, list_cost - job_compute_cost AS saving, other_rows
FROM costs c LEFT JOIN creations USING (workspace_id, job_id)
"""

TEAM_CHARGEBACK_SQL = f"""
WITH rows AS (
  SELECT strftime(usage_date, '%Y-%m') AS year_month, workspace_id, list_cost,
         coalesce(nullif(trim(lower(custom_tags['Team'])), ''), nullif(trim(lower(custom_tags['team'])), '')) AS team
  FROM ({_PRICED_SQL}) WHERE list_cost IS NOT NULL
),
places AS (
  SELECT year_month, workspace_id, coalesce(sum(list_cost) FILTER (WHERE team IS NOT NULL), 0) AS tagged,
         coalesce(sum(list_cost) FILTER (WHERE team IS NULL), 0) AS untagged, count(*) FILTER (WHERE team IS NULL) AS untagged_rows
  FROM rows GROUP BY 1, 2
),
bills AS (
  SELECT year_month, team, sum(list_cost) AS tagged_cost,
         CASE WHEN any_value(tagged) > 0 THEN any_value(untagged) * sum(list_cost) / any_value(tagged) ELSE 0 END AS shared_cost
  FROM rows JOIN places USING (year_month, workspace_id) WHERE team IS NOT NULL GROUP BY year_month, team, workspace_id
  UNION ALL
  SELECT year_month, NULL, 0, untagged FROM places WHERE tagged <= 0 AND untagged_rows > 0
)
SELECT year_month, team, sum(tagged_cost) AS tagged_cost, sum(shared_cost) AS shared_cost, sum(tagged_cost + shared_cost) AS total_cost
FROM bills GROUP BY 1, 2
"""
