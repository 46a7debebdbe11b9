"""Pipeline event-log and lineage jobs, with DuckDB statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import eventlog, lineage
from tessera.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pipeline_events")


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lineage_links")


def flow_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset lineage declared by pipeline flow definitions, in time order."""
    return eventlog.flow_definitions(_events(spark, folder))


def expectation_results(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed counts of every data-quality rule per progress event."""
    return eventlog.expectation_results(_events(spark, folder))


def expectation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rule totals per pipeline and dataset with the failure share."""
    return eventlog.expectation_summary(_events(spark, folder))


def flow_progress_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Output rows and dropped records of every progress report."""
    return eventlog.flow_progress_metrics(_events(spark, folder))


def lineage_edges(spark: SparkSession, folder: str, level: str = "table") -> DataFrame:
    """Distinct table- or column-level dependencies."""
    return lineage.edges(_links(spark, folder), level)


def lineage_column_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column-level dependencies."""
    return lineage.edges(_links(spark, folder), "column")


def lineage_entity_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kinds of entity that recorded lineage."""
    return lineage.entity_types(_links(spark, folder))


def lineage_impact(
    spark: SparkSession,
    folder: str,
    start: str | None = None,
    direction: str = "downstream",
    max_depth: int | None = None,
) -> DataFrame:
    """Tables upstream or downstream of ``start`` with their shortest distance.

    Without a start, the table with the most distinct downstream tables is
    used: the one whose change reaches furthest.
    """
    links = _links(spark, folder)
    if start is None:
        start = lineage.busiest_source(links)
    return lineage.impact(links, start, direction, max_depth)


def quality_rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality rules that failed more often in their latest run than before."""
    return eventlog.quality_rule_alerts(_events(spark, folder))


def flow_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pipeline run: times, final state, rows written and dropped, failed flows and rules."""
    return eventlog.run_report(_events(spark, folder))


def column_exposure(spark: SparkSession, folder: str, sensitive: list[tuple[str, str]] | None = None) -> DataFrame:
    """Columns that data of the ``sensitive`` (table, column) pairs flows into, and how many people read their tables.

    Without pairs, every column named ``customer_key`` is sensitive.
    """
    pairs = None if sensitive is None else spark.createDataFrame(sensitive, "table_name string, column_name string")
    return lineage.column_exposure(_links(spark, folder), pairs)


_DETAILS_OK = "json_valid(details)"

FLOW_DEFINITIONS_SQL = f"""
SELECT id, "timestamp",
       json_extract_string(details, '$.flow_definition.output_dataset') AS output_dataset,
       json_extract(details, '$.flow_definition.input_datasets')::VARCHAR AS input_datasets,
       json_extract_string(details, '$.flow_definition.flow_type') AS flow_type,
       json_extract(details, '$.flow_definition.schema')::VARCHAR AS schema,
       json_extract(details, '$.flow_definition')::VARCHAR AS flow_definition
FROM pipeline_events
WHERE {_DETAILS_OK} AND json_type(details, '$.flow_definition') IS NOT NULL
  AND json_type(details, '$.flow_definition') <> 'NULL'
ORDER BY "timestamp", id
"""

_RULES_SQL = f"""
SELECT id, "timestamp", origin, unnest(json_extract(details, '$.flow_progress.data_quality.expectations[*]')) AS rule
FROM pipeline_events
WHERE {_DETAILS_OK}
  AND coalesce(json_type(details, '$.flow_progress.metrics'), 'NULL') <> 'NULL'
  AND json_type(details, '$.flow_progress.data_quality.expectations') = 'ARRAY'
"""

EXPECTATION_RESULTS_SQL = f"""
SELECT id, json_extract_string(rule, '$.dataset') AS dataset, json_extract_string(rule, '$.name') AS name,
       CAST(json_extract(rule, '$.failed_records') AS BIGINT) AS failed_records,
       CAST(json_extract(rule, '$.passed_records') AS BIGINT) AS passed_records
FROM ({_RULES_SQL})
"""

EXPECTATION_SUMMARY_SQL = f"""
SELECT origin.pipeline_id AS pipeline_id, json_extract_string(rule, '$.dataset') AS dataset,
       json_extract_string(rule, '$.name') AS name,
       sum(CAST(json_extract(rule, '$.passed_records') AS BIGINT)) AS passed_records,
       sum(CAST(json_extract(rule, '$.failed_records') AS BIGINT)) AS failed_records,
       count(DISTINCT origin.update_id) AS updates,
       CAST(sum(CAST(json_extract(rule, '$.failed_records') AS BIGINT)) AS DOUBLE)
         / nullif(sum(CAST(json_extract(rule, '$.passed_records') AS BIGINT))
                  + sum(CAST(json_extract(rule, '$.failed_records') AS BIGINT)), 0) AS failure_rate
FROM ({_RULES_SQL})
GROUP BY 1, 2, 3
"""

FLOW_PROGRESS_METRICS_SQL = f"""
SELECT id, "timestamp", origin.pipeline_id AS pipeline_id, origin.update_id AS update_id,
       origin.flow_name AS flow_name,
       json_extract_string(details, '$.flow_progress.status') AS status,
       CAST(json_extract(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS num_output_rows,
       CAST(json_extract(details, '$.flow_progress.data_quality.dropped_records') AS BIGINT) AS dropped_records
FROM pipeline_events
WHERE {_DETAILS_OK} AND coalesce(json_type(details, '$.flow_progress.metrics'), 'NULL') <> 'NULL'
"""

LINEAGE_EDGES_SQL = """
SELECT source_table_full_name AS source_table, CAST(NULL AS VARCHAR) AS source_column,
       target_table_full_name AS target_table, CAST(NULL AS VARCHAR) AS target_column,
       count(*) AS links, min(event_time) AS first_time, max(event_time) AS last_time
FROM lineage_links
WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
GROUP BY 1, 3
"""

LINEAGE_COLUMN_EDGES_SQL = """
SELECT source_table_full_name AS source_table, source_column_name AS source_column,
       target_table_full_name AS target_table, target_column_name AS target_column,
       count(*) AS links, min(event_time) AS first_time, max(event_time) AS last_time
FROM lineage_links
WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
  AND source_column_name IS NOT NULL AND target_column_name IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

LINEAGE_ENTITY_TYPES_SQL = "SELECT DISTINCT entity_type FROM lineage_links"

LINEAGE_IMPACT_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT source_table_full_name AS src, target_table_full_name AS dst
  FROM lineage_links
  WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
),
start AS (
  SELECT src FROM e GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
),
bound AS (SELECT count(*) AS n FROM (SELECT src FROM e UNION SELECT dst FROM e)),
walk(table_name, depth) AS (
  SELECT e.dst, 1 FROM e JOIN start ON e.src = start.src
  UNION
  SELECT e.dst, w.depth + 1 FROM walk w JOIN e ON e.src = w.table_name, bound
  WHERE w.depth < bound.n
)
SELECT table_name, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY table_name
"""

QUALITY_RULE_ALERTS_SQL = f"""
WITH results AS (
  SELECT origin.pipeline_id AS pipeline_id, json_extract_string(rule, '$.dataset') AS dataset, json_extract_string(rule, '$.name') AS name,
         origin.update_id AS update_id, "timestamp",
         coalesce(CAST(json_extract(rule, '$.failed_records') AS BIGINT), 0) AS failed,
         coalesce(CAST(json_extract(rule, '$.passed_records') AS BIGINT), 0) AS passed
  FROM ({_RULES_SQL}) WHERE origin.pipeline_id IS NOT NULL AND origin.update_id IS NOT NULL
),
runs AS (
  SELECT pipeline_id, dataset, name, update_id, max("timestamp") AS run_time, sum(failed) AS failed, sum(passed) AS passed
  FROM results GROUP BY 1, 2, 3, 4
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pipeline_id, dataset, name ORDER BY run_time DESC, update_id DESC) = 1 AS latest FROM runs)
SELECT pipeline_id, dataset, name, max(update_id) FILTER (WHERE latest) AS update_id, max(run_time) FILTER (WHERE latest) AS run_time,
       CAST(sum(failed) FILTER (WHERE latest) AS BIGINT) AS failed_records,
       sum(failed) FILTER (WHERE latest) / nullif(sum(failed + passed) FILTER (WHERE latest), 0) AS failure_rate,
       sum(failed) FILTER (WHERE NOT latest) / nullif(sum(failed + passed) FILTER (WHERE NOT latest), 0) AS usual_rate
FROM ranked GROUP BY 1, 2, 3
HAVING failure_rate > usual_rate
"""

FLOW_RUN_REPORT_SQL = f"""
WITH events AS (
  SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, origin.flow_name AS flow_name, id, "timestamp", level,
         CASE WHEN json_valid(details) THEN details END AS d
  FROM pipeline_events WHERE origin.pipeline_id IS NOT NULL AND origin.update_id IS NOT NULL
),
parsed AS (
  SELECT *, json_extract_string(d, '$.update_progress.state') AS state, json_extract_string(d, '$.flow_progress.status') AS status,
         CAST(json_extract(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS written,
         CAST(json_extract(d, '$.flow_progress.data_quality.dropped_records') AS BIGINT) AS dropped
  FROM events
),
completed AS (SELECT DISTINCT pipeline_id, update_id, flow_name, true AS done FROM parsed WHERE status = 'COMPLETED'),
failed_rules AS (
  SELECT pipeline_id, update_id, count(*) AS n FROM (
    SELECT DISTINCT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id,
           json_extract_string(rule, '$.dataset') AS dataset, json_extract_string(rule, '$.name') AS name
    FROM ({_RULES_SQL}) WHERE CAST(json_extract(rule, '$.failed_records') AS BIGINT) > 0
  ) GROUP BY 1, 2
)
SELECT pipeline_id, update_id, min("timestamp") AS started_at, max("timestamp") AS finished_at,
       first(state ORDER BY "timestamp" DESC, id DESC) FILTER (WHERE state IS NOT NULL) AS state,
       count(DISTINCT flow_name) FILTER (WHERE status IS NOT NULL) AS flows,
       count(DISTINCT flow_name) FILTER (WHERE status = 'FAILED' AND done IS NULL) AS failed_flows,
       CAST(sum(written) AS BIGINT) AS output_rows, CAST(sum(dropped) AS BIGINT) AS dropped_records,
       coalesce(any_value(n), 0) AS failed_rules, count(*) FILTER (WHERE level = 'ERROR') AS errors
FROM parsed LEFT JOIN completed USING (pipeline_id, update_id, flow_name) LEFT JOIN failed_rules USING (pipeline_id, update_id)
GROUP BY 1, 2
"""
