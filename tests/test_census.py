import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import census as ops
from tessera.operators import risk
from tessera.plans import census as plan
from tests.oracle import assert_same

CASES = [
    ("census_union_reconcile", plan.census_union_reconcile, plan.CENSUS_UNION_RECONCILE_SQL, False),
    ("housing_profile", plan.housing_profile, plan.HOUSING_PROFILE_SQL, False),
    ("race_profile", plan.race_profile, plan.RACE_PROFILE_SQL, False),
    ("age_sex_bands", plan.age_sex_bands, plan.AGE_SEX_BANDS_SQL, False),
    ("commute_profile", plan.commute_profile, plan.COMMUTE_PROFILE_SQL, False),
    ("risk_features_scaled", plan.risk_features_scaled, plan.RISK_FEATURES_SCALED_SQL, False),
    ("wellbeing_scores", plan.wellbeing_scores, plan.WELLBEING_SCORES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, job, sql, ordered):
    assert_same(job(spark, odd), odd, sql, ordered=ordered)


def test_panel_map_equals_input_rows(spark, odd):
    got = plan.census_panel(spark, odd).collect()
    src = pq.read_table(f"{odd}/zip_survey.parquet").to_pylist()
    assert len(got) == len(src)
    measures = [c for c in src[0] if c not in ("geo_id", "table_name")]

    def key(r):
        year = r["table_name"].split("census_zip_codes_")[1].split("_5yr")[0]
        return (f"{r['geo_id']}_{year}", r["geo_id"], year, tuple((m, r[m]) for m in measures))

    def canon(vals):
        return tuple((m, None if v is None else round(v, 9)) for m, v in vals)

    expected = sorted((k[0], k[1], k[2], canon(k[3])) for k in map(key, src))
    actual = sorted(
        (r.primary_key, r.geo_id, r.year, canon((m, r.measures[m]) for m in measures)) for r in got
    )
    assert all(len(r.measures) == len(measures) for r in got)
    assert actual == expected


def test_zip_filter_is_exact_and_pushed_down(spark, odd):
    one = plan.panel(spark, odd).select("geo_id").first().geo_id
    rows = plan.housing_profile(spark, odd, zips=[one]).collect()
    assert rows and {r.geo_id for r in rows} == {one}
    assert plan.housing_profile(spark, odd, zips=[one.lstrip("0") + " "]).count() == 0
    text = plan.zip_history(spark, odd, zips=[one])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(geo_id), In(geo_id" in text or "EqualTo(geo_id" in text


def test_zip_history_order(spark, odd):
    rows = [(r.geo_id, r.year) for r in plan.zip_history(spark, odd).collect()]
    assert rows == sorted(rows)


def test_bands_add_up(spark, odd):
    band_cols = [c for c in plan.age_sex_bands(spark, odd).columns if c not in ("geo_id", "year")]
    total = plan.age_sex_bands(spark, odd).select(sum(F.col(c) for c in band_cols).alias("t"))
    age_cols = [f"{s}_{c}" for s, spec in ops.AGE_BANDS.items() for cols in spec.values() for c in cols]
    assert len(age_cols) == 46
    raw = plan.panel(spark, odd).select(sum(F.col(c) for c in age_cols).alias("t"))
    assert sorted(r.t for r in total.collect() if r.t is not None) == pytest.approx(
        sorted(r.t for r in raw.collect() if r.t is not None)
    )


def test_scaled_features_have_unit_variance(spark, odd):
    scaled = plan.risk_features_scaled(spark, odd)
    stats = scaled.agg(*[F.avg(f).alias(f"m_{f}") for f in risk.RISK_FEATURES],
                       *[F.var_pop(f).alias(f"v_{f}") for f in risk.RISK_FEATURES]).first()
    for f in risk.RISK_FEATURES:
        assert abs(stats[f"m_{f}"]) < 1e-9
        assert stats[f"v_{f}"] == pytest.approx(1.0) or stats[f"v_{f}"] == 0.0


def test_risk_tiers_are_a_kmeans_fixed_point(spark, medium):
    tiers = plan.census_risk_tiers(spark, medium, record_elbow=False)
    assert tiers.count() == tiers.select("primary_key").distinct().count()
    scaled = spark.table(plan.FEATURE_TABLE)
    joined = scaled.join(tiers.select("primary_key", "cluster", "risk_factor"), "primary_key")
    feats = list(risk.RISK_FEATURES)
    means = {r.cluster: [r[f] for f in feats] for r in joined.groupBy("cluster").agg(
        *[F.avg(f).alias(f) for f in feats]).collect()}
    assert sorted(means) == [0, 1, 2]
    avg_coord = [sum(means[c]) / len(feats) for c in (0, 1, 2)]
    assert avg_coord == sorted(avg_coord)
    labels = {r.cluster: r.risk_factor for r in joined.select("cluster", "risk_factor").distinct().collect()}
    assert labels == {0: "Low Risk", 1: "Moderate Risk", 2: "High Risk"}

    def d2(c):
        return sum((F.col(f) - F.lit(means[c][i])) ** 2 for i, f in enumerate(feats))

    own = F.when(F.col("cluster") == 0, d2(0)).when(F.col("cluster") == 1, d2(1)).otherwise(d2(2))
    nearest = F.least(d2(0), d2(1), d2(2))
    assert joined.where(own > nearest + F.lit(1e-9)).count() == 0


def test_saved_model_scores_like_fitted(spark, odd):
    scored = plan.risk_model_batch_scoring(spark, odd)
    fresh_model, rows = plan.fit_risk_model(spark, odd)
    fresh = risk.assign_tiers(fresh_model, rows).select("primary_key", "cluster")
    diff = scored.select("primary_key", "cluster").exceptAll(fresh)
    assert diff.count() == 0


def test_reports_read_stored_tiers(spark, odd):
    plan.census_risk_tiers(spark, odd, record_elbow=False)
    for report in (plan.risk_tier_counts, plan.zip_risk_history, plan.zip_tier_changes):
        fitted, stored = report(spark, odd).collect(), report(spark, odd, table=plan.TIER_TABLE).collect()
        assert fitted and sorted(map(str, fitted)) == sorted(map(str, stored))


def test_planted_clusters_come_back_in_risk_order(spark):
    rows = []
    for tier, base in enumerate((0.0, 50.0, 100.0)):
        for i in range(30):
            vals = [base + (i % 5) * 0.1 + j * 0.01 for j in range(len(risk.RISK_FEATURES))]
            rows.append((f"{tier}{i:04d}", *vals))
    df = spark.createDataFrame(rows, ["primary_key", *risk.RISK_FEATURES])
    model = risk.fit_tiers(df, keep=["primary_key"])
    got = {r.primary_key: r.cluster for r in risk.assign_tiers(model, df).collect()}
    for k, c in got.items():
        assert c == int(k[0])


def test_elbow_curve_decreases(spark, odd):
    curve = {r.k: r.wssse for r in plan.risk_elbow_curve(spark, odd).collect()}
    assert sorted(curve) == list(range(1, 11))
    assert curve[1] >= curve[2] >= curve[3]


def test_elbow_curve_same_with_concurrent_fits(spark, odd):
    rows = ops.dedup_panel(plan.panel(spark, odd)).select(*ops.KEY_COLUMNS, *risk.RISK_FEATURES)
    scaled, _ = risk.scale_features(rows, list(ops.KEY_COLUMNS))
    one = risk.elbow_curve(scaled, "primary_key", ks=range(1, 6), parallel_fits=1).collect()
    many = risk.elbow_curve(scaled, "primary_key", ks=range(1, 6), parallel_fits=5).collect()
    assert [r.k for r in one] == [1, 2, 3, 4, 5]
    # Partition costs are summed in task-completion order, so only the last bits may differ.
    assert [r.k for r in many] == [1, 2, 3, 4, 5]
    assert all(math.isclose(a.wssse, b.wssse, rel_tol=1e-9) for a, b in zip(one, many))


def test_regression_sweep_records_three_runs(spark, odd):
    runs = plan.wellbeing_regression_sweep(spark, odd).collect()
    assert [r.max_iter for r in runs] == [10, 20, 30]
    assert all(r.rmse is not None and math.isfinite(r.rmse) for r in runs)
    assert runs[0].train_rows > runs[0].test_rows > 0


def test_tier_changes_follow_previous_year(spark):
    from tessera.operators import risk as r

    rows = [("z1", "2011", "Low Risk"), ("z1", "2012", "Low Risk"), ("z1", "2014", "High Risk"),
            ("z2", "2011", "Moderate Risk"), ("z2", "2013", "Low Risk"), ("z3", "2015", "High Risk")]
    df = spark.createDataFrame(rows, "geo_id STRING, year STRING, risk_factor STRING")
    got = sorted(tuple(x) for x in r.tier_changes(df).collect())
    assert got == [("z1", "2014", "2012", "Low Risk", "High Risk"), ("z2", "2013", "2011", "Moderate Risk", "Low Risk")]


def test_clusters_that_still_move_are_an_error(spark, small):
    import pytest

    with pytest.raises(RuntimeError, match="still moved after 1 iterations"):
        risk.fit_tiers(plan.panel(spark, small), max_iter=1)
