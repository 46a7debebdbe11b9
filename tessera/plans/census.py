"""Census jobs over a folder of tables, with DuckDB statements of their results.

``zip_survey`` holds every yearly survey table, told apart by ``table_name``
(``census_zip_codes_<year>_5yr``). The panel jobs tag, union and store it;
the profile jobs read the panel for chosen ZIP codes; the risk and
well-being jobs model it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import census as ops
from tessera.operators import risk, wellbeing
from tessera.sources.files import list_files
from tessera.sources.landing import ingest_directory, read_raw_file
from tessera.sources.tables import append_table, output_root, overwrite_table, read_table, scan_table_family

PANEL_TABLE = "tessera_silver.census_panel"
FEATURE_TABLE = "tessera_silver.risk_features"
TIER_TABLE = "tessera_gold.census_risk_tiers"
ELBOW_TABLE = "tessera_gold.risk_elbow_curve"
INGEST_REPORT_TABLE = "tessera_silver.census_ingest_report"
SWEEP_TABLE = "tessera_gold.wellbeing_regression_runs"

# Raw files of internet speeds, parks and transit stops by ZIP code.
ACCESS_FILES = ("Broadband ZCTA 2019.csv", "parks_by_zcta.csv", "Transit Stops (2020)&#.csv")


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zip_survey")


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP-by-year panel defined over ``zip_survey`` (not stored)."""
    return ops.panel(_survey(spark, folder))


def census_panel(spark: SparkSession, folder: str, table: str = PANEL_TABLE) -> DataFrame:
    """Stores the wide panel (one DOUBLE column per measure), checks row counts
    per year against the input, and returns the panel with a measures map.

    The stored panel is range-partitioned and sorted by ``geo_id`` so ZIP
    lookups read few row groups.
    """
    survey = _survey(spark, folder)
    wide = ops.panel(survey)
    stored = overwrite_table(wide.repartitionByRange("geo_id").sortWithinPartitions("geo_id", "year"), table)
    bad = ops.reconcile_counts(survey, stored).where(~F.col("matches")).count()
    if bad:
        raise RuntimeError(f"panel row counts differ from the input for {bad} years")
    return ops.with_measures_map(stored)


def census_panel_from_files(
    spark: SparkSession, landing: str, database: str, measures: list[str] | None = None, table: str = PANEL_TABLE
) -> DataFrame:
    """Loads a landing folder and unites its yearly census files to the stored panel; returns it with a measures map.

    Yearly files are those whose table name contains ``census_zip_codes``. They
    are united by column name; a measure that a year lacks is NULL there.
    ``measures`` names those of the panel, by default all that any year has.
    Other files, broken ones included, only appear in the stored report. Each
    year must have as many rows as its file.
    """
    report = overwrite_table(ingest_directory(spark, landing, database), INGEST_REPORT_TABLE)
    loaded = {r["table_name"]: r["rows"] for r in report.where("status = 'ok'").collect()}
    family = scan_table_family(spark, database, ops.TABLE_PREFIX, ops.TABLE_SUFFIX)
    years = {year: rows for year, rows in family if f"{ops.TABLE_PREFIX}{year}{ops.TABLE_SUFFIX}" in loaded}
    if not years:
        raise ValueError(f"no yearly census file was loaded from {landing}")
    wide = ops.union_aligned([ops.tag_period(rows, year) for year, rows in years.items()], columns="all")
    keys = ["primary_key", "geo_id", "year"]
    measures = measures or [c for c in wide.columns if c not in keys]
    typed = [(F.col(f"`{m}`") if m in wide.columns else F.lit(None)).cast("double").alias(m) for m in measures]
    panel_rows = wide.select(*keys, *typed)
    stored = overwrite_table(panel_rows.repartitionByRange("geo_id").sortWithinPartitions("geo_id", "year"), table)
    found = {r["year"]: r["count"] for r in stored.groupBy("year").count().collect()}
    expected = {year: loaded[f"{ops.TABLE_PREFIX}{year}{ops.TABLE_SUFFIX}"] for year in years}
    if found != {year: rows for year, rows in expected.items() if rows}:
        raise RuntimeError(f"the panel has {found} rows by year, the files {expected}")
    return ops.with_measures_map(stored)


def census_union_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Input rows per yearly table against the panel's rows for that year."""
    survey = _survey(spark, folder)
    return ops.reconcile_counts(survey, ops.panel(survey))


def zip_history(spark: SparkSession, folder: str, zips: Iterable[str] | None = None) -> DataFrame:
    """All panel values for chosen ZIPs, year by year."""
    return ops.zip_history(panel(spark, folder), zips)


def housing_profile(spark: SparkSession, folder: str, zips: Iterable[str] | None = None) -> DataFrame:
    """Housing stock, occupancy, age and vacancy measures per ZIP and year; ``zips`` limits the ZIP codes."""
    return ops.housing_profile(panel(spark, folder), zips)


def age_sex_bands(spark: SparkSession, folder: str, zips: Iterable[str] | None = None) -> DataFrame:
    """Population per sex and age band (summed from the survey's finer age counts) per ZIP and year;
    ``zips`` limits the ZIP codes."""
    return ops.age_sex_bands(panel(spark, folder), zips)


def race_profile(spark: SparkSession, folder: str, zips: Iterable[str] | None = None) -> DataFrame:
    """Total population and population by race and ethnicity per ZIP and year; ``zips`` limits the ZIP codes."""
    return ops.race_profile(panel(spark, folder), zips)


def commute_profile(spark: SparkSession, folder: str, zips: Iterable[str] | None = None) -> DataFrame:
    """Commuters per travel-time band (summed from finer bands) and per mode, per ZIP and year;
    ``zips`` limits the ZIP codes."""
    return ops.commute_profile(panel(spark, folder), zips)


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct panel rows (one per primary_key) with the risk features."""
    return ops.dedup_panel(panel(spark, folder)).select(*ops.KEY_COLUMNS, *risk.RISK_FEATURES)


def risk_features_scaled(spark: SparkSession, folder: str, table: str = FEATURE_TABLE) -> DataFrame:
    """Writes the standardised risk features keyed by primary_key and returns them."""
    scaled, _ = risk.scale_features(_model_rows(spark, folder), list(ops.KEY_COLUMNS))
    stored = overwrite_table(scaled, table)
    dupes = stored.groupBy("primary_key").count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise RuntimeError("feature table key primary_key is not unique")
    return stored


def risk_elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 on the scaled features."""
    scaled, _ = risk.scale_features(_model_rows(spark, folder), list(ops.KEY_COLUMNS))
    return risk.elbow_curve(scaled, "primary_key")


def model_path(spark: SparkSession) -> str:
    return f"{output_root(spark)}/models/risk_tiers"


def fit_risk_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    rows = _model_rows(spark, folder)
    return risk.fit_tiers(rows, keep=list(ops.KEY_COLUMNS)), rows


def census_risk_tiers(spark: SparkSession, folder: str, record_elbow: bool = True) -> DataFrame:
    """Fits three risk tiers, then stores the gold table, the scaled feature
    table, the fitted model and (optionally) the elbow curve, which is
    computed from the stored feature table rather than scaled again."""
    model, rows = fit_risk_model(spark, folder)
    model.write().overwrite().save(model_path(spark))
    tiers = risk.assign_tiers(model, rows).select(
        "geo_id", "year", "primary_key", *risk.RISK_FEATURES, "cluster", "risk_factor"
    )
    stored = overwrite_table(tiers, TIER_TABLE)
    features = risk_features_scaled(spark, folder)
    if record_elbow:
        overwrite_table(risk.elbow_curve(features, "primary_key"), ELBOW_TABLE)
    return stored


def zip_access_profile(spark: SparkSession, folder: str, landing: str, tiers: str = TIER_TABLE) -> DataFrame:
    """Stored risk tier and residents of each ZIP in the latest survey year beside its internet speed, park area and transit stops.

    The last three come from raw files anywhere in the ``landing`` folder, told
    by their names. ``tiers`` names the table that ``census_risk_tiers`` stored.
    """

    def lines(name: str) -> DataFrame:
        found = [path for path in list_files(landing) if path.rsplit("/", 1)[-1] == name]
        if len(found) != 1:
            raise ValueError(f"{landing} has {len(found)} files named {name}")
        return read_raw_file(spark, landing.rstrip("/") + found[0], "csv")

    rows = panel(spark, folder)
    latest = ops.dedup_panel(rows.where(F.col("year") == rows.agg(F.max("year")).first()[0]))
    return ops.access_profile(latest, spark.table(tiers), *map(lines, ACCESS_FILES))


def _tiers(spark: SparkSession, folder: str, table: str | None) -> DataFrame:
    """Risk tiers as ``census_risk_tiers`` stored them in ``table``, or fitted from the folder when no table is named."""
    if table is not None:
        return spark.table(table)
    model, rows = fit_risk_model(spark, folder)
    return risk.assign_tiers(model, rows)


def risk_tier_counts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """ZIP-years per cluster and risk label; ``table`` names stored tiers to count instead of fitting them."""
    return _tiers(spark, folder, table).groupBy("cluster", "risk_factor").count()


def zip_risk_history(
    spark: SparkSession, folder: str, zip_code: str | None = None, table: str | None = None
) -> DataFrame:
    """Risk label per ZIP and year; for one ZIP, its labels in year order.

    ``table`` names stored tiers to read instead of fitting them.
    """
    tiers = _tiers(spark, folder, table).select("geo_id", "year", "risk_factor")
    if zip_code is not None:
        tiers = tiers.where(F.col("geo_id") == zip_code)
    return tiers.orderBy("geo_id", "year")


def zip_tier_changes(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """ZIP-years whose risk tier differs from the ZIP's previous survey year.

    ``table`` names stored tiers to read instead of fitting them.
    """
    return risk.tier_changes(_tiers(spark, folder, table).select("geo_id", "year", "risk_factor"))


def risk_model_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the fitted tier model, reloads it and scores every panel row."""
    model, rows = fit_risk_model(spark, folder)
    path = model_path(spark)
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return risk.assign_tiers(reloaded, rows).select("primary_key", "geo_id", "year", "cluster", "risk_factor")


def wellbeing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted well-being score and its 50-150 index per ZIP-year."""
    return wellbeing.wellbeing_scores(ops.dedup_panel(panel(spark, folder)))


def wellbeing_regression_sweep(spark: SparkSession, folder: str, features: list[str] | None = None) -> DataFrame:
    """Linear regressions of the index at 10, 20 and 30 iterations; results are
    appended to a runs table and returned.

    The default features are the 15 weighted inputs. The index is an exact
    linear function of them on complete rows, so with this default the
    held-out RMSE shows how far each iteration cap is from the exact fit;
    pass other ``features`` to model the index from different inputs.
    """
    base = wellbeing.add_wellbeing_index(ops.dedup_panel(panel(spark, folder)))
    feats = features or list(wellbeing.WEIGHTS)
    runs = wellbeing.regression_sweep(base, feats, "wellbeing_index", "primary_key")
    append_table(runs.withColumn("run_at", F.current_timestamp()), SWEEP_TABLE)
    return runs


_PANEL_SQL = """
SELECT geo_id || '_' || regexp_extract(table_name, 'census_zip_codes_(.*?)_5yr', 1) AS primary_key,
       geo_id, regexp_extract(table_name, 'census_zip_codes_(.*?)_5yr', 1) AS year,
       * EXCLUDE (geo_id, table_name)
FROM zip_survey
"""

CENSUS_UNION_RECONCILE_SQL = f"""
WITH i AS (SELECT regexp_extract(table_name, 'census_zip_codes_(.*?)_5yr', 1) AS year, count(*) AS n
           FROM zip_survey GROUP BY 1),
     p AS (SELECT year, count(*) AS n FROM ({_PANEL_SQL}) GROUP BY 1)
SELECT coalesce(i.year, p.year) AS year, coalesce(i.n, 0) AS input_rows, coalesce(p.n, 0) AS panel_rows,
       coalesce(i.n, 0) = coalesce(p.n, 0) AS matches
FROM i FULL JOIN p ON i.year = p.year
"""

HOUSING_PROFILE_SQL = f"""
SELECT geo_id, year, housing_units, occupied_housing_units, housing_units_renter_occupied, mobile_homes,
       housing_built_1939_or_earlier, housing_built_2000_to_2004, housing_built_2005_or_later,
       vacant_housing_units, vacant_housing_units_for_rent, vacant_housing_units_for_sale
FROM ({_PANEL_SQL}) ORDER BY primary_key
"""

RACE_PROFILE_SQL = f"""
SELECT geo_id, year, total_pop, white_pop, black_pop, asian_pop, hispanic_pop, amerindian_pop, other_race_pop
FROM ({_PANEL_SQL}) ORDER BY primary_key
"""


def _band_sql() -> str:
    parts = []
    for sex, spec in ops.AGE_BANDS.items():
        for band, cols in spec.items():
            parts.append(" + ".join(f"{sex}_{c}" for c in cols) + f" AS {sex}_{band}")
    return ", ".join(parts)


AGE_SEX_BANDS_SQL = f"SELECT geo_id, year, {_band_sql()} FROM ({_PANEL_SQL})"

COMMUTE_PROFILE_SQL = f"""
SELECT geo_id, year, commute_less_10_mins,
       commute_10_14_mins + commute_15_19_mins + commute_20_24_mins + commute_25_29_mins AS commute_over_10_less_30_mins,
       commute_30_34_mins + commute_35_39_mins + commute_40_44_mins + commute_45_59_mins AS commute_over_30_less_1_hr,
       commute_60_more_mins, commute_90_more_mins, commuters_drove_alone, commuters_by_public_transportation,
       commuters_by_subway_or_elevated, commuters_by_carpool, commuters_by_car_truck_van, commuters_by_bus
FROM ({_PANEL_SQL})
"""

_DISTINCT_PANEL_SQL = f"SELECT DISTINCT * FROM ({_PANEL_SQL})"


def _scaled_sql() -> str:
    stats = ", ".join(
        f"avg({f}) AS m_{i}, sqrt(var_pop({f}) * count({f}) / count(*)) AS s_{i}"
        for i, f in enumerate(risk.RISK_FEATURES)
    )
    cols = ", ".join(
        f"CASE WHEN s_{i} IS NULL OR s_{i} = 0 THEN 0.0 ELSE (coalesce({f}, m_{i}) - m_{i}) / s_{i} END AS {f}"
        for i, f in enumerate(risk.RISK_FEATURES)
    )
    return (
        f"WITH p AS ({_DISTINCT_PANEL_SQL}), s AS (SELECT {stats} FROM p) "
        f"SELECT primary_key, geo_id, year, {cols} FROM p, s"
    )


RISK_FEATURES_SCALED_SQL = _scaled_sql()


def _weighted_sql() -> str:
    return " + ".join(f"{w} * {f}" for f, w in wellbeing.WEIGHTS.items())


WELLBEING_SCORES_SQL = f"""
WITH p AS ({_DISTINCT_PANEL_SQL}),
w AS (SELECT primary_key, geo_id, year, {_weighted_sql()} AS weighted_sum FROM p),
r AS (SELECT min(weighted_sum) AS lo, max(weighted_sum) AS hi FROM w)
SELECT primary_key, geo_id, year, weighted_sum,
       CASE WHEN hi = lo THEN NULL ELSE (weighted_sum - lo) / (hi - lo) * 100 + 50 END AS wellbeing_index
FROM w, r
"""
