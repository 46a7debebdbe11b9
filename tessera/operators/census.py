"""Census panel and ZIP profiles.

Yearly survey tables are tagged with their year and a ``<geo_id>_<year>``
key and unioned by column name into one ZIP-by-year panel. Profiles are
plain projections of the panel for chosen ZIP codes; the ZIP filter is on
``geo_id``, an input column, so it pushes down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.functions.columns import extract_between
from tessera.operators.joins import lookup_join

TABLE_PREFIX = "census_zip_codes_"
TABLE_SUFFIX = "_5yr"
KEY_COLUMNS = ("primary_key", "geo_id", "year")

HOUSING_COLUMNS = (
    "housing_units", "occupied_housing_units", "housing_units_renter_occupied", "mobile_homes",
    "housing_built_1939_or_earlier", "housing_built_2000_to_2004", "housing_built_2005_or_later",
    "vacant_housing_units", "vacant_housing_units_for_rent", "vacant_housing_units_for_sale",
)

RACE_COLUMNS = (
    "total_pop", "white_pop", "black_pop", "asian_pop", "hispanic_pop", "amerindian_pop", "other_race_pop",
)

# Age bands per sex: band name -> source column suffixes, summed in order.
# Lower ends are inclusive. The 60-64 columns are named differently per sex.
AGE_BANDS = {
    "male": {
        "under_18": ("under_5", "5_to_9", "10_to_14", "15_to_17"),
        "over_18_under_30": ("18_to_19", "20", "21", "22_to_24", "25_to_29"),
        "over_30_under_40": ("30_to_34", "35_to_39"),
        "over_40_under_50": ("40_to_44", "45_to_49"),
        "over_50_under_60": ("50_to_54", "55_to_59"),
        "over_60_under_70": ("60_61", "62_64", "65_to_66", "67_to_69"),
        "over_70_under_80": ("70_to_74", "75_to_79"),
        "80_and_over": ("80_to_84", "85_and_over"),
    },
    "female": {
        "under_18": ("under_5", "5_to_9", "10_to_14", "15_to_17"),
        "over_18_under_30": ("18_to_19", "20", "21", "22_to_24", "25_to_29"),
        "over_30_under_40": ("30_to_34", "35_to_39"),
        "over_40_under_50": ("40_to_44", "45_to_49"),
        "over_50_under_60": ("50_to_54", "55_to_59"),
        "over_60_under_70": ("60_to_61", "62_to_64", "65_to_66", "67_to_69"),
        "over_70_under_80": ("70_to_74", "75_to_79"),
        "80_and_over": ("80_to_84", "85_and_over"),
    },
}

# Commute-time bands: summed columns; other commute columns pass through.
COMMUTE_BANDS = {
    "commute_over_10_less_30_mins": (
        "commute_10_14_mins", "commute_15_19_mins", "commute_20_24_mins", "commute_25_29_mins",
    ),
    "commute_over_30_less_1_hr": (
        "commute_30_34_mins", "commute_35_39_mins", "commute_40_44_mins", "commute_45_59_mins",
    ),
}
COMMUTE_PASS_THROUGH = ("commute_less_10_mins", "commute_60_more_mins", "commute_90_more_mins")
COMMUTE_MODES = (
    "commuters_drove_alone", "commuters_by_public_transportation", "commuters_by_subway_or_elevated",
    "commuters_by_carpool", "commuters_by_car_truck_van", "commuters_by_bus",
)


def measure_columns(df: DataFrame) -> list[str]:
    """Names of the DOUBLE measure columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]


def year_of_table(table_name: Column | str) -> Column:
    """The year text between ``census_zip_codes_`` and ``_5yr``."""
    return extract_between(table_name, TABLE_PREFIX, TABLE_SUFFIX)


def tag_period(df: DataFrame, year: Column | str, key: str = "geo_id") -> DataFrame:
    """Adds string ``year`` and ``primary_key`` = ``<key>_<year>`` in front."""
    year_col = F.lit(year) if isinstance(year, str) else year
    tagged = df.withColumn("year", year_col.cast("string"))
    tagged = tagged.withColumn("primary_key", F.concat(F.col(key), F.lit("_"), F.col("year")))
    rest = [c for c in tagged.columns if c not in ("primary_key", key, "year")]
    return tagged.select("primary_key", key, "year", *rest)


def union_aligned(frames: Iterable[DataFrame], columns: str = "first") -> DataFrame:
    """Bag union by column name; a column a frame lacks is NULL.

    ``columns="first"`` keeps the first frame's columns, ``"all"`` every
    column of any frame.
    """
    frames = list(frames)
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if columns == "first":
        out = out.select(*frames[0].columns)
    return out


def panel(survey: DataFrame) -> DataFrame:
    """ZIP-by-year panel of a survey table that holds all years, tagged by ``table_name``.

    One row per input row; repeated rows stay repeated.
    """
    measures = measure_columns(survey)
    tagged = tag_period(survey.select("geo_id", "table_name", *measures), year_of_table("table_name"))
    return tagged.select(*KEY_COLUMNS, *measures)


def panel_from_tables(yearly: Iterable[tuple[str, DataFrame]], columns: str = "first") -> DataFrame:
    """Panel from separate yearly tables: each tagged with its year, then unioned by name.

    ``yearly`` holds (year, table) pairs, for example from
    :func:`tessera.sources.tables.scan_table_family`. Columns follow the first
    table (``columns="all"`` keeps every table's columns); a measure a year
    lacks is NULL, and reordered columns still line up.
    """
    tagged = [tag_period(df, year) for year, df in yearly]
    return union_aligned(tagged, columns)


def with_measures_map(panel_df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Keys plus ``measures``: a map from every measure name to its value (NULL kept)."""
    measures = measures or measure_columns(panel_df)
    pairs = [x for m in measures for x in (F.lit(m), F.col(m))]
    return panel_df.select(*KEY_COLUMNS, F.create_map(*pairs).alias("measures"))


def dedup_panel(panel_df: DataFrame) -> DataFrame:
    """One row per ``primary_key``; rows sharing it are copies, so any is kept."""
    return panel_df.dropDuplicates(["primary_key"])


def select_zips(panel_df: DataFrame, zips: Iterable[str] | None = None) -> DataFrame:
    """Rows of the chosen ZIP codes, compared exactly; ``None`` keeps all."""
    if zips is None:
        return panel_df
    return panel_df.where(F.col("geo_id").isin(list(zips)))


def zip_history(panel_df: DataFrame, zips: Iterable[str] | None = None) -> DataFrame:
    return with_measures_map(select_zips(panel_df, zips)).orderBy("geo_id", "year")


def housing_profile(panel_df: DataFrame, zips: Iterable[str] | None = None) -> DataFrame:
    return (
        select_zips(panel_df, zips)
        .select("primary_key", "geo_id", "year", *HOUSING_COLUMNS)
        .orderBy("primary_key")
        .drop("primary_key")
    )


def _plus(cols: Iterable[str]) -> Column:
    """Row-wise sum with ``+``, so one NULL part makes the sum NULL."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def age_sex_bands(panel_df: DataFrame, zips: Iterable[str] | None = None) -> DataFrame:
    bands = [
        _plus(f"{sex}_{s}" for s in parts).alias(f"{sex}_{band}")
        for sex, spec in AGE_BANDS.items()
        for band, parts in spec.items()
    ]
    return select_zips(panel_df, zips).select("geo_id", "year", *bands)


def race_profile(panel_df: DataFrame, zips: Iterable[str] | None = None) -> DataFrame:
    return (
        select_zips(panel_df, zips)
        .select("primary_key", "geo_id", "year", *RACE_COLUMNS)
        .orderBy("primary_key")
        .drop("primary_key")
    )


def commute_profile(panel_df: DataFrame, zips: Iterable[str] | None = None) -> DataFrame:
    return select_zips(panel_df, zips).select(
        "geo_id", "year",
        COMMUTE_PASS_THROUGH[0],
        *[_plus(parts).alias(name) for name, parts in COMMUTE_BANDS.items()],
        *COMMUTE_PASS_THROUGH[1:],
        *COMMUTE_MODES,
    )


def reconcile_counts(inputs: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Input rows per year next to panel rows per year; a missing side counts 0."""
    left = inputs.groupBy(year_of_table("table_name").alias("year")).agg(F.count(F.lit(1)).alias("input_rows"))
    right = panel_df.groupBy("year").agg(F.count(F.lit(1)).alias("panel_rows"))
    out = left.join(right, "year", "full")
    return out.select(
        "year",
        F.coalesce("input_rows", F.lit(0)).alias("input_rows"),
        F.coalesce("panel_rows", F.lit(0)).alias("panel_rows"),
    ).withColumn("matches", F.col("input_rows") == F.col("panel_rows"))


def access_profile(latest: DataFrame, tiers: DataFrame, broadband: DataFrame, parks: DataFrame, transit: DataFrame) -> DataFrame:
    """Risk tier and residents of each ZIP of ``latest`` beside its internet speed, park area and transit stops.

    The last three tables hold text and any number of lines for a ZIP code in
    ``ZCTA19``. Each is brought to one row per ZIP before it is joined. A ZIP
    without a value has NULL there. A ZIP without a tier is an error.
    """
    missing = F.raise_error(F.lit("the stored risk tiers lack a ZIP code of the latest survey year"))
    out = latest.select("primary_key", "geo_id", "total_pop").join(tiers.select("primary_key", "risk_factor"), "primary_key", "left")
    sides = [
        (broadband, F.avg(F.col("AVG_DOWNLOAD_SPEED").try_cast("double")).alias("download_speed")),
        (parks, F.sum(F.col("PARK_ACRES").try_cast("double")).alias("park_acres")),
        (transit, F.sum(F.col("STOP_COUNT").try_cast("bigint")).alias("transit_stops")),
    ]
    for lines, value in sides:
        out = lookup_join(out, lines.groupBy(F.col("ZCTA19").alias("geo_id")).agg(value), "geo_id")
    return out.select(
        "geo_id", "total_pop", F.coalesce("risk_factor", missing).alias("risk_factor"), "download_speed", "park_acres", "transit_stops",
        (F.try_divide("transit_stops", "total_pop") * 1000).alias("stops_per_1000"),
    )
