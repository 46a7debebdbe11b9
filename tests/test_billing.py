import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import billing as ops
from tessera.operators import lineage
from tessera.plans import billing as plan
from tests.oracle import assert_same

CASES = [
    ("priced_usage", plan.priced_usage, plan.PRICED_USAGE_SQL),
    ("unpriced_usage_skus", plan.unpriced_usage_skus, plan.UNPRICED_USAGE_SKUS_SQL),
    ("job_costs", plan.job_costs, plan.JOB_COSTS_SQL),
    ("inference_costs", plan.inference_costs, plan.INFERENCE_COSTS_SQL),
    ("job_lifecycle_flags", plan.job_lifecycle_flags, plan.JOB_LIFECYCLE_FLAGS_SQL),
    ("interactive_job_costs", plan.interactive_job_costs, plan.INTERACTIVE_JOB_COSTS_SQL),
    ("daily_usage", plan.daily_usage, plan.DAILY_USAGE_SQL),
    ("usage_subtotals", plan.usage_subtotals, plan.USAGE_SUBTOTALS_SQL),
    ("monthly_workspace_costs", plan.monthly_workspace_costs, plan.MONTHLY_WORKSPACE_COSTS_SQL),
    ("tag_cost_allocation", plan.tag_cost_allocation, plan.TAG_COST_ALLOCATION_SQL),
    ("late_usage_days", plan.late_usage_days, plan.LATE_USAGE_DAYS_SQL),
    ("warehouse_costs", plan.warehouse_costs, plan.WAREHOUSE_COSTS_SQL),
    ("flow_unit_costs", plan.flow_unit_costs, plan.FLOW_UNIT_COSTS_SQL),
    ("unread_table_costs", plan.unread_table_costs, plan.UNREAD_TABLE_COSTS_SQL),
    ("interactive_job_savings", plan.interactive_job_savings, plan.INTERACTIVE_JOB_SAVINGS_SQL),
    ("team_chargeback", plan.team_chargeback, plan.TEAM_CHARGEBACK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_usage_dedup_writes_distinct_records(spark, odd):
    out = plan.usage_dedup(spark, odd)
    assert out.count() == out.select("record_id").distinct().count()
    assert_same(out, odd, plan.USAGE_DEDUP_SQL)


def test_subtotal_grains_agree_per_day(spark, odd):
    sub = plan.usage_subtotals(spark, odd)
    grain = (
        F.when((F.col("sku") == "ALL") & (F.col("workspace_id") == "ALL"), "total")
        .when(F.col("sku") == "ALL", "ws")
        .when(F.col("workspace_id") == "ALL", "sku")
        .otherwise("cell")
    )
    per = sub.groupBy("ds", grain.alias("g")).agg(F.sum("dbus").alias("d")).collect()
    by_day = {}
    for r in per:
        by_day.setdefault(r.ds, []).append(r.d)
    for vals in by_day.values():
        assert len(vals) == 4
        assert max(vals) - min(vals) <= 1e-6 * max(1.0, abs(max(vals)))


def test_price_side_is_broadcast(spark, odd):
    plan_text = plan.priced_usage(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_text or "BroadcastExchange" in plan_text


def test_forecast_short_series(spark, odd):
    assert_same(plan.forecast_short_series(spark, odd), odd, plan.FORECAST_SHORT_SERIES_SQL)


def test_billing_forecast_shape_and_band(spark, small):
    import datetime as dt

    as_of = dt.date(2024, 7, 1)
    out = plan.billing_forecast(spark, small, as_of=as_of)
    rows = out.collect()
    series = {}
    for r in rows:
        series.setdefault((r.workspace_id, r.sku), []).append(r)
        assert r.training_date == as_of
        assert r.yhat_lower <= r.yhat + 1e-9 and r.yhat <= r.yhat_upper + 1e-9
    inside = total = 0
    for rs in series.values():
        hist = [r for r in rs if r.y is not None]
        fut = [r for r in rs if r.y is None]
        if len(hist) > 10:
            assert len(fut) == 93
            assert max(r.ds for r in fut) - max(r.ds for r in hist) == dt.timedelta(days=93)
            inside += sum(r.yhat_lower <= r.y <= r.yhat_upper for r in hist)
            total += len(hist)
        else:
            assert not fut and all(r.yhat == r.y == r.yhat_lower == r.yhat_upper for r in hist)
    assert total and inside / total >= 0.6
    assert ("ALL", "ALL") in series
    assert spark.table(plan.FORECAST_VIEW).count() == len(rows)


def test_forecaster_recovers_trend_and_weekly_cycle():
    import numpy as np
    import pandas as pd

    from tessera.operators.forecast import fit_predict

    ds = pd.date_range("2023-01-01", periods=400, freq="D")
    t = np.arange(400)
    y = 100 + 0.5 * t + 20 * (ds.dayofweek < 5)
    out = fit_predict(pd.DataFrame({"ds": ds.date, "y": y}), horizon=30)
    future = out.tail(30)
    ft = np.arange(400, 430)
    truth = 100 + 0.5 * ft + 20 * (pd.date_range(ds[-1] + pd.Timedelta(days=1), periods=30).dayofweek < 5)
    assert np.abs(future["yhat"].to_numpy() - truth).mean() < 5.0


def test_job_cost_attribution(spark, odd):
    assert_same(plan.job_cost_attribution(spark, odd), odd, plan.JOB_COST_ATTRIBUTION_SQL)


def test_anomaly_days_are_outside_band(spark, small):
    import datetime as dt

    as_of = dt.date(2024, 7, 1)
    plan.billing_forecast(spark, small, as_of=as_of)
    files = spark.table(plan.FORECAST_TABLE).inputFiles()
    rows = plan.forecast_anomaly_days(spark, small, as_of=as_of).collect()
    assert spark.table(plan.FORECAST_TABLE).inputFiles() == files
    stored = plan.forecast_anomaly_days(spark, small, table=plan.FORECAST_TABLE).collect()
    assert {(r.date, r.workspace_id, r.sku, r.direction) for r in stored} == {
        (r.date, r.workspace_id, r.sku, r.direction) for r in rows
    }
    for r in rows:
        if r.direction == "above":
            assert r.actual > r.upper and r.excess > 0
        else:
            assert r.actual < r.lower and r.excess < 0
    fc = spark.table(plan.FORECAST_TABLE)
    outside = fc.where("y IS NOT NULL AND (y > yhat_upper OR y < yhat_lower)").count()
    assert outside == len(rows)


def test_published_forecast_outlives_its_session(spark, small):
    import datetime as dt
    from collections import defaultdict

    for _ in range(2):
        report = {(r.workspace_id, r.sku): r for r in plan.forecast_publish(spark, small, as_of=dt.date(2024, 7, 1)).collect()}
    detail = defaultdict(list)
    for r in spark.newSession().table(plan.PUBLISHED_VIEW).collect():
        detail[r.workspace_id, r.sku].append(r)
    assert spark.table(plan.PUBLISHED_VIEW).columns == spark.table(plan.FORECAST_VIEW).columns
    history = defaultdict(dict)
    for r in plan.forecast_input(spark, small).collect():
        if r.y is not None and r.dbus is not None:
            history[r.workspace_id, r.sku][r.ds] = r.y
    assert set(report) == set(history) == set(detail)
    for key, days in history.items():
        row, last = report[key], max(days)
        assert (row.history_days, row.last_day, row.future_days) == (len(days), last, 93 if len(days) > 10 else 0)
        assert len(detail[key]) == row.history_days + row.future_days
        assert abs(row.past_cost - sum(y for d, y in days.items() if d > last - dt.timedelta(days=93))) < 1e-6 * (1 + row.past_cost)
        assert (row.expected_cost is None) == (row.future_days == 0) and (row.expected_cost or 0) >= 0


def test_repeated_links_and_reports_do_not_multiply_cost(spark):
    usage = spark.createDataFrame([("a", 2.0, "j1", "p1"), ("a", 3.0, "j2", "p1"), ("unknown", 9.0, "j1", "p2")], "sku_name string, usage_quantity double, job string, flow string")
    usage = usage.selectExpr("*", "date'2024-03-05' AS usage_date", "named_struct('job_id', job, 'dlt_pipeline_id', flow) AS usage_metadata")
    prices = spark.createDataFrame([("a", 10.0)], "sku string, list_price double")
    day = dt.date(2024, 3, 5)
    columns = "source_table_full_name string, target_table_full_name string, entity_type string, entity_id string, event_date date"
    links = [("raw", "unread", "JOB", "j1", day)] * 3 + [("raw", "unread", "JOB", "j2", day), ("self", "self", "JOB", None, day), ("unread", "old", "JOB", "j1", dt.date(2023, 1, 1)), ("used", "used", "JOB", "j1", day), ("used", None, None, None, day)]
    log = spark.createDataFrame(links, columns).withColumn("event_time", F.col("event_date").cast("timestamp"))
    found = ops.unread_table_costs(lineage.unread_tables(log, day), lineage.writing_jobs(log, day), usage, prices).collect()
    assert {r["table_name"]: (r["jobs"], r["list_cost"], r["last_read"] and r["last_read"].year) for r in found} == {"unread": (2, 50.0, 2023), "self": (0, None, None)}

    output = spark.createDataFrame([("p1", "2024-03", 1000, 2), ("p1", "2024-04", 0, 1)], "pipeline_id string, year_month string, output_rows long, updates long")
    found = ops.flow_unit_costs(usage, prices, output).collect()
    assert {tuple(r) for r in found} == {("p1", "2024-03", 50.0, 1000, 2, 50_000.0), ("p1", "2024-04", None, 0, 1, None), ("p2", "2024-03", None, None, 0, None)}


def test_teams_share_untagged_cost(spark):
    rows = [("w1", "Team", " Red ", 30.0), ("w1", "team", "blue", 10.0), ("w1", "Team", " ", 8.0), ("w1", None, None, 12.0), ("w2", None, None, 5.0), ("w3", "Team", "RED", 1.0)]
    usage = spark.createDataFrame(rows, "workspace_id string, k string, v string, usage_quantity double").selectExpr(
        "workspace_id", "usage_quantity", "'a' AS sku_name", "date'2024-03-05' AS usage_date", "if(k IS NULL, NULL, map(k, v)) AS custom_tags"
    )
    prices = spark.createDataFrame([("a", 2.0)], "sku string, list_price double")
    found = {r["team"]: (r["tagged_cost"], r["shared_cost"], r["total_cost"]) for r in ops.team_chargeback(usage, prices).collect()}
    assert found == {"red": (62.0, 30.0, 92.0), "blue": (20.0, 10.0, 30.0), None: (0.0, 10.0, 10.0)}
    assert sum(total for *_, total in found.values()) == 2 * sum(r[3] for r in rows)


def test_savings_use_the_latest_creation_and_count_other_rows(spark):
    rows = [("ALL_PURPOSE_X", "j1", 4.0), ("ALL_PURPOSE_X", "j1", 6.0), ("ALL_PURPOSE_Y", "j1", 9.0), ("ALL_PURPOSE_Y", "j2", 1.0), ("JOBS_X", "j3", 1.0)]
    usage = spark.createDataFrame(rows, "sku_name string, job string, usage_quantity double").selectExpr(
        "'w' AS workspace_id", "sku_name", "usage_quantity", "date'2024-03-05' AS usage_date", "named_struct('job_id', job) AS usage_metadata"
    )
    prices = spark.createDataFrame([("ALL_PURPOSE_X", 5.0), ("JOBS_X", 2.0), ("ALL_PURPOSE_Y", 7.0)], "sku string, list_price double")
    # Audit events made up for this test; the second creation is delivered twice and has no creator.
    events = [("e1", 1, "create", "ann", "old"), ("e2", 2, "create", None, "new"), ("e2", 2, "create", None, "new"), ("e3", 3, "delete", "bob", None)]
    audit = spark.createDataFrame(events, "event_id string, event_time int, action_name string, email string, name string").selectExpr(
        "'w' AS workspace_id", "event_id", "event_time", "action_name", "'jobs' AS service_name", "named_struct('email', email) AS user_identity",
        "map('job_id', 'j1', 'name', name) AS request_params", """named_struct('status_code', 200, 'result', '{"job_id": "j1"}') AS response""",
    )
    found = {r["job_id"]: tuple(r)[2:5] + tuple(r)[6:] for r in ops.interactive_job_savings(usage, prices, audit).collect()}
    assert found == {"j1": (None, "new", True, 50.0, 20.0, 30.0, 1), "j2": (None, None, False, None, None, None, 1)}


def test_backtest_never_sees_the_days_that_it_predicts(spark):
    from tessera.operators import forecast

    first, last = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    day = lambda i: first + dt.timedelta(days=i)
    n, cut = (last - first).days + 1, (last - first).days + 1 - 30
    flat = [("w", "FLAT", day(i), 50.0) for i in range(n)]
    grown = [("w", "GROWN", day(i), 20.0 + i % 7 + (900.0 if i >= cut else 0.0)) for i in range(n)]
    gap = [("w", "GAP", day(i), 5.0) for i in range(n) if i < 40 or i == n - 1]
    short = [("w", "SHORT", day(i), 1.0) for i in range(cut - 10, n)]
    ended = [("w", "ENDED", day(i), 1.0) for i in range(cut)]
    series = spark.createDataFrame(flat + grown + gap + short + ended, "workspace_id string, sku string, ds date, y double").withColumn("dbus", F.col("y"))
    found = {r["sku"]: r for r in forecast.backtest(series, last, 30).collect()}
    assert {k: (r["history_days"], r["test_days"]) for k, r in found.items()} == {"FLAT": (cut, 30), "GROWN": (cut, 30), "GAP": (40, 1)}
    assert abs(found["FLAT"]["cost_error"]) < 0.01 and abs(found["GAP"]["cost_error"]) < 0.01
    assert 15 * 30 < found["GROWN"]["predicted_cost"] < 32 * 30 and found["GROWN"]["days_in_band"] == 0
