"""Pipeline event-log queries: declared flows, progress and data-quality rules.

``details`` holds one JSON document per event. It is parsed once per row
with an explicit schema (``from_json``) or a single ``json_tuple`` pass,
never once per extracted path. Malformed JSON yields NULL everywhere, so a
truncated event drops out of every query rather than half-matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import year_month

# Typed view of the members of ``details`` that the progress queries read.
PROGRESS_SCHEMA = (
    "ARRAY<STRUCT<update_progress: STRUCT<state: STRING>, flow_progress: STRUCT<"
    "status: STRING, "
    "metrics: STRUCT<num_output_rows: BIGINT>, "
    "data_quality: STRUCT<dropped_records: BIGINT, "
    "expectations: ARRAY<STRUCT<name: STRING, dataset: STRING, "
    "passed_records: BIGINT, failed_records: BIGINT>>>>>>"
)


def _listed(column: str) -> Column:
    """JSON text as the only element of a list, so that text after the document makes it malformed."""
    return F.concat(F.lit("["), F.col(column), F.lit("]"))


def _details() -> Column:
    """An event's details, parsed; NULL if malformed."""
    return F.try_element_at(F.from_json(_listed("details"), PROGRESS_SCHEMA), F.lit(1))


def _progress(log: DataFrame) -> DataFrame:
    """Events with a non-NULL ``flow_progress.metrics``, details parsed once."""
    parsed = log.select(
        "id", "timestamp", "origin",
        _details().getField("flow_progress").alias("fp"),
    )
    return parsed.where(F.col("fp.metrics").isNotNull())


def flow_definitions(log: DataFrame) -> DataFrame:
    """Declared flows: output, inputs, flow type and schema, in time order.

    ``json_tuple`` returns nested members as JSON text, so inputs, schema and
    the whole definition keep every member they carry.
    """
    top = log.select("id", "timestamp", F.get_json_object(_listed("details"), "$[0].flow_definition").alias("flow_definition"))
    fd = top.where(F.col("flow_definition").isNotNull())
    parts = fd.select(
        "id", "timestamp", "flow_definition",
        F.json_tuple("flow_definition", "output_dataset", "input_datasets", "flow_type", "schema").alias(
            "output_dataset", "input_datasets", "flow_type", "schema"
        ),
    )
    return parts.select(
        "id", "timestamp", "output_dataset", "input_datasets", "flow_type", "schema", "flow_definition"
    ).orderBy("timestamp", "id")


def _rules(log: DataFrame) -> DataFrame:
    prog = _progress(log).where(F.col("fp.data_quality.expectations").isNotNull())
    return prog.select(
        "id", "timestamp", "origin", F.explode("fp.data_quality.expectations").alias("rule")
    )


def expectation_results(log: DataFrame) -> DataFrame:
    """One row per data-quality rule result of each progress event; repeats stay."""
    return _rules(log).select(
        "id",
        F.col("rule.dataset").alias("dataset"),
        F.col("rule.name").alias("name"),
        F.col("rule.failed_records").alias("failed_records"),
        F.col("rule.passed_records").alias("passed_records"),
    )


def expectation_summary(log: DataFrame) -> DataFrame:
    """Passed and failed totals per pipeline, dataset and rule, with the failure share."""
    rules = _rules(log).select(
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("origin.update_id").alias("update_id"),
        F.col("rule.dataset").alias("dataset"),
        F.col("rule.name").alias("name"),
        F.col("rule.passed_records").alias("passed"),
        F.col("rule.failed_records").alias("failed"),
    )
    out = rules.groupBy("pipeline_id", "dataset", "name").agg(
        F.sum("passed").alias("passed_records"),
        F.sum("failed").alias("failed_records"),
        F.countDistinct("update_id").alias("updates"),
    )
    total = F.col("passed_records") + F.col("failed_records")
    return out.withColumn(
        "failure_rate",
        F.when(total != 0, F.col("failed_records").cast("double") / total.cast("double")),
    )


def flow_progress_metrics(log: DataFrame) -> DataFrame:
    """Output rows and dropped records of every progress report with metrics."""
    return _progress(log).select(
        "id", "timestamp",
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.flow_name").alias("flow_name"),
        F.col("fp.status").alias("status"),
        F.col("fp.metrics.num_output_rows").alias("num_output_rows"),
        F.col("fp.data_quality.dropped_records").alias("dropped_records"),
    )


def monthly_output(log: DataFrame) -> DataFrame:
    """``(pipeline_id, year_month, output_rows, updates)``: rows that pipelines reported as written, by UTC month."""
    reports = flow_progress_metrics(log).where(F.col("pipeline_id").isNotNull() & F.col("num_output_rows").isNotNull())
    month = year_month(F.to_utc_timestamp("timestamp", F.current_timezone()))
    return reports.groupBy("pipeline_id", month.alias("year_month")).agg(
        F.sum("num_output_rows").alias("output_rows"), F.countDistinct("update_id").alias("updates")
    )


def quality_rule_alerts(log: DataFrame) -> DataFrame:
    """Data-quality rules that failed more often in their latest run than in all earlier runs together.

    A run is one pipeline update. Runs are summed first; a rule's latest run is
    then taken off its totals, so no run is ordered or compared with another.
    """
    rules = _rules(log).where(F.col("origin.pipeline_id").isNotNull() & F.col("origin.update_id").isNotNull())
    rule = ["pipeline_id", "dataset", "name"]
    runs = rules.groupBy("origin.pipeline_id", "rule.dataset", "rule.name", "origin.update_id").agg(
        F.max("timestamp").alias("run_time"),
        F.sum(F.coalesce("rule.failed_records", F.lit(0))).alias("failed"),
        F.sum(F.coalesce("rule.passed_records", F.lit(0)) + F.coalesce("rule.failed_records", F.lit(0))).alias("checked"),
    )
    both = runs.groupBy(*rule).agg(
        F.max(F.struct("run_time", "update_id", "failed", "checked")).alias("latest"), F.sum("failed").alias("failed"), F.sum("checked").alias("checked")
    )
    rates = both.select(
        *rule, "latest.update_id", "latest.run_time", F.col("latest.failed").alias("failed_records"),
        F.try_divide("latest.failed", "latest.checked").alias("failure_rate"),
        F.try_divide(F.col("failed") - F.col("latest.failed"), F.col("checked") - F.col("latest.checked")).alias("usual_rate"),
    )
    return rates.where(F.col("failure_rate") > F.col("usual_rate"))


def run_report(log: DataFrame) -> DataFrame:
    """One row per pipeline update: when it ran, how it ended, what it wrote and dropped, and what failed.

    Events are summed per flow first, so a long run is spread over its flows
    and tasks. A flow that failed and then completed doesn't count as failed.
    """
    run = ["pipeline_id", "update_id"]
    of_run = log.where(F.col("origin.pipeline_id").isNotNull() & F.col("origin.update_id").isNotNull())
    status, state = F.col("event.flow_progress.status"), F.col("event.update_progress.state")
    flows = of_run.select("id", "timestamp", "level", "origin", _details().alias("event")).groupBy(
        "origin.pipeline_id", "origin.update_id", "origin.flow_name"
    ).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("finished_at"),
        F.max(F.when(state.isNotNull(), F.struct("timestamp", "id", state.alias("state")))).alias("last"),
        F.count(status).alias("reports"),
        F.count_if(status == "FAILED").alias("failures"),
        F.count_if(status == "COMPLETED").alias("completions"),
        F.sum("event.flow_progress.metrics.num_output_rows").alias("output_rows"),
        F.sum("event.flow_progress.data_quality.dropped_records").alias("dropped_records"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
    )
    named = F.col("flow_name").isNotNull()
    runs = flows.groupBy(*run).agg(
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.max("last").alias("last"),
        F.count_if(named & (F.col("reports") > 0)).alias("flows"),
        F.count_if(named & (F.col("failures") > 0) & (F.col("completions") == 0)).alias("failed_flows"),
        F.sum("output_rows").alias("output_rows"),
        F.sum("dropped_records").alias("dropped_records"),
        F.sum("errors").alias("errors"),
    )
    failed = _rules(of_run).where(F.col("rule.failed_records") > 0).select("origin.pipeline_id", "origin.update_id", "rule.dataset", "rule.name")
    rules = failed.distinct().groupBy(*run).agg(F.count(F.lit(1)).alias("failed_rules"))
    return runs.join(rules, run, "left").select(
        *run, "started_at", "finished_at", "last.state", "flows", "failed_flows", "output_rows", "dropped_records",
        F.coalesce("failed_rules", F.lit(0)).alias("failed_rules"), "errors",
    )
