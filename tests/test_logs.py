import json

import pytest
from pyspark.sql import Row

from tessera.operators import eventlog, lineage
from tessera.plans import logs as plan
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = [
    ("expectation_results", plan.expectation_results, plan.EXPECTATION_RESULTS_SQL, False),
    ("expectation_summary", plan.expectation_summary, plan.EXPECTATION_SUMMARY_SQL, False),
    ("flow_progress_metrics", plan.flow_progress_metrics, plan.FLOW_PROGRESS_METRICS_SQL, False),
    ("quality_rule_alerts", plan.quality_rule_alerts, plan.QUALITY_RULE_ALERTS_SQL, False),
    ("flow_run_report", plan.flow_run_report, plan.FLOW_RUN_REPORT_SQL, False),
    ("lineage_edges", plan.lineage_edges, plan.LINEAGE_EDGES_SQL, False),
    ("lineage_column_edges", plan.lineage_column_edges, plan.LINEAGE_COLUMN_EDGES_SQL, False),
    ("lineage_entity_types", plan.lineage_entity_types, plan.LINEAGE_ENTITY_TYPES_SQL, False),
    ("lineage_impact", plan.lineage_impact, plan.LINEAGE_IMPACT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, job, sql, ordered):
    assert_same(job(spark, odd), odd, sql, ordered=ordered)


def test_flow_definitions_parse_equal(spark, odd):
    got = plan.flow_definitions(spark, odd).collect()
    _, expected = duck_rows(duck(odd), plan.FLOW_DEFINITIONS_SQL)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g.id == e[0] and g.output_dataset == e[2] and g.flow_type == e[4]
        for gi, ei in ((g.input_datasets, e[3]), (g.schema, e[5]), (g.flow_definition, e[6])):
            assert (gi is None and ei is None) or json.loads(gi) == json.loads(ei)


def _graph(spark, pairs):
    rows = [Row(source_table_full_name=s, target_table_full_name=t) for s, t in pairs]
    return spark.createDataFrame(rows, "source_table_full_name string, target_table_full_name string")


def test_impact_on_cycle_ends_and_reports_start(spark):
    g = _graph(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), (None, "x"), ("d", None)])
    down = {r.table_name: r.depth for r in lineage.impact(g, "a").collect()}
    assert down == {"b": 1, "c": 2, "a": 3, "d": 3}
    up = {r.table_name: r.depth for r in lineage.impact(g, "d", "upstream").collect()}
    assert up == {"c": 1, "b": 2, "a": 3, "d": 4} or up == {"c": 1, "b": 2, "a": 3}
    assert lineage.impact(g, "a", max_depth=1).collect() == [Row(table_name="b", depth=1)]
    assert lineage.impact(g, "nope").count() == 0


def test_impact_shortest_depth(spark):
    g = _graph(spark, [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d")])
    got = {r.table_name: r.depth for r in lineage.impact(g, "a").collect()}
    assert got == {"b": 1, "c": 1, "d": 2}


def test_text_after_a_json_document_makes_it_malformed(spark):
    details = '{"flow_definition": {"output_dataset": "north"}, "flow_progress": {"metrics": {"num_output_rows": 5}}}'
    origin = "named_struct('pipeline_id', 'p', 'pipeline_name', 'n', 'update_id', 'u', 'flow_name', 'f', 'dataset_name', 'd')"
    log = spark.createDataFrame([("good", details), ("bad", details + " junk")], "id string, details string").selectExpr(
        "id", "current_timestamp() AS timestamp", f"{origin} AS origin", "details"
    )
    assert [r["id"] for r in eventlog.flow_definitions(log).collect()] == ["good"]
    assert [r["id"] for r in eventlog.flow_progress_metrics(log).collect()] == ["good"]


def test_alerts_compare_the_latest_run_with_all_earlier_ones(spark):
    def event(hour, update, *rules):
        expectations = [{"dataset": "d", "name": name, "passed_records": passed, "failed_records": failed} for name, passed, failed in rules]
        details = {"flow_progress": {"metrics": {"num_output_rows": 1}, "data_quality": {"expectations": expectations}}}
        return f"{update}-{hour}", f"2024-05-01 {hour:02}:00:00", update, json.dumps(details)

    rows = [
        event(1, "a", ("worse", 9, 1), ("same", 9, 1), ("once_empty", 0, 0)),
        event(2, "b", ("worse", 5, 5), ("same", 18, 2), ("once_empty", 1, 1)),
        event(3, "c", ("worse", None, 3), ("same", 4, 0), ("new", 0, 9)),
        event(4, "c", ("worse", 1, None), ("same", 5, 1), ("once_empty", 0, 1)),
    ]
    log = spark.createDataFrame(rows, "id string, t string, update_id string, details string").selectExpr(
        "id", "to_timestamp(t) AS timestamp", "named_struct('pipeline_id', 'p', 'update_id', update_id) AS origin", "details"
    )
    found = {r["name"]: r for r in eventlog.quality_rule_alerts(log).collect()}
    assert set(found) == {"worse", "once_empty"}
    worse = found["worse"]
    assert (worse.update_id, worse.run_time.hour, worse.failed_records, worse.failure_rate, worse.usual_rate) == ("c", 4, 3, 0.75, 0.3)


def _exposed(links, sensitive=None):
    """Depth, readers and last read of each exposed column, by a search over plain dictionaries."""
    flows = {((r.source_table_full_name, r.source_column_name), (r.target_table_full_name, r.target_column_name)) for r in links}
    flows = {(a, b) for a, b in flows if None not in a + b}
    nodes = {n for flow in flows for n in flow}
    depth = {n: 0 for n in nodes if (n in sensitive if sensitive is not None else n[1] == "customer_key")}
    step = set(depth)
    while step:
        step = {b for a, b in flows if a in step} - set(depth)
        depth |= {n: max(depth.values()) + 1 for n in step}
    reads = {}
    for r in links:
        reads.setdefault(r.source_table_full_name, []).append((r.created_by, r.event_time))
    use = lambda t: (len({who for who, _ in reads.get(t, [])}), max((at for _, at in reads.get(t, [])), default=None))
    return {(*n, d, *use(n[0])) for n, d in depth.items()}


def test_column_exposure_equals_a_plain_search(spark, odd):
    links = spark.read.parquet(f"{odd}/lineage_links.parquet").collect()
    found = [tuple(r) for r in plan.column_exposure(spark, odd).collect()]
    assert len(found) == len(set(found)) > 0 and set(found) == _exposed(links)
    start = sorted((r.source_table_full_name, r.source_column_name) for r in links if r.source_column_name and r.source_table_full_name)[:2] + [("no", "column")]
    assert {tuple(r) for r in plan.column_exposure(spark, odd, start).collect()} == _exposed(links, set(start))


def test_column_exposure_ends_on_cycles(spark):
    rows = [("a", "customer_key", "b", "x"), ("b", "x", "c", "y"), ("c", "y", "b", "x"), ("c", "y", "a", "customer_key"), ("a", None, "d", "z"), ("e", "q", "f", "r")] * 2
    names = "source_table_full_name string, source_column_name string, target_table_full_name string, target_column_name string"
    links = spark.createDataFrame(rows, names).selectExpr("*", "'ann' AS created_by", "timestamp'2024-05-01 00:00:00' AS event_time")
    found = {tuple(r)[:4] for r in lineage.column_exposure(links).collect()}
    assert found == {("a", "customer_key", 0, 1), ("b", "x", 1, 1), ("c", "y", 2, 1)}


def test_run_report_forgives_flows_that_recover(spark):
    progress = lambda status, **more: json.dumps({"flow_progress": {"status": status, **more}})
    rules = {"metrics": {"num_output_rows": 4}, "data_quality": {"dropped_records": 2, "expectations": [{"name": "n", "failed_records": 1}] * 2}}
    rows = [
        (1, "a", "INFO", progress("FAILED")), (2, "a", "INFO", progress("COMPLETED", **rules)), (3, "b", "ERROR", progress("FAILED")), (4, None, "INFO", progress("FAILED")),
        (5, None, "INFO", '{"update_progress": {"state": "RUNNING"}}'), (5, None, "INFO", '{"update_progress": {"state": "FAILED"}} junk'), (6, "c", "INFO", "{"),
    ]
    log = spark.createDataFrame(rows, "hour int, flow string, level string, details string").selectExpr(
        "string(hour) AS id", "timestamp_seconds(3600 * hour) AS timestamp", "level", "named_struct('pipeline_id', 'p', 'update_id', 'u', 'flow_name', flow) AS origin", "details"
    )
    (found,) = eventlog.run_report(log).collect()
    assert (found.started_at.hour, found.finished_at.hour) == (1, 6)
    assert tuple(found)[4:] == ("RUNNING", 2, 1, 4, 2, 1, 1)
