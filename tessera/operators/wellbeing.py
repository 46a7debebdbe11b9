"""Weighted well-being index per ZIP-year and its regression sweep."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Index weights per feature: positive features raise well-being, negative lower it.
WEIGHTS = {
    "median_income": 0.3,
    "two_parent_families_with_young_children": 0.3,
    "employed_pop": 0.2,
    "bachelors_degree_or_higher_25_64": 0.2,
    "married_households": 0.1,
    "percent_income_spent_on_rent": -0.1,
    "households_public_asst_or_food_stamps": -0.1,
    "no_car": -0.1,
    "commute_60_more_mins": -0.1,
    "pop_divorced": -0.1,
    "pop_widowed": -0.1,
    "one_parent_families_with_young_children": -0.2,
    "unemployed_pop": -0.2,
    "less_than_high_school_graduate": -0.2,
    "poverty": -0.2,
}

INDEX_SCALE = 100.0
INDEX_OFFSET = 50.0


def weighted_score(df: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """Adds ``weighted_sum`` = sum of weight x value; NULL if any input is NULL."""
    expr = reduce(lambda a, b: a + b, [F.lit(w) * F.col(f) for f, w in weights.items()])
    return df.withColumn("weighted_sum", expr)


def minmax_index(df: DataFrame, column: str, out: str, scale: float = INDEX_SCALE,
                 offset: float = INDEX_OFFSET) -> DataFrame:
    """(x - min) / (max - min) x scale + offset over all rows; NULL when max = min.

    Min and max come from one aggregation; only those two numbers reach the
    driver.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None or hi is None or hi == lo:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(column) - F.lit(lo)) / F.lit(hi - lo) * F.lit(scale) + F.lit(offset))


def add_wellbeing_index(panel: DataFrame) -> DataFrame:
    """The panel with ``weighted_sum`` and ``wellbeing_index``."""
    return minmax_index(weighted_score(panel), "weighted_sum", "wellbeing_index")


def wellbeing_scores(panel: DataFrame) -> DataFrame:
    return add_wellbeing_index(panel).select("primary_key", "geo_id", "year", "weighted_sum", "wellbeing_index")


def hash_split(df: DataFrame, key: str, train_share: float = 0.8, seed: int = 123):
    """Seeded split by a hash of ``key``: the same rows land on the same side on every run,
    whatever the partitioning (``randomSplit`` depends on it)."""
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFF)).cast("double")) / F.lit(2147483648.0)
    marked = df.withColumn("_u", u)
    return marked.where(F.col("_u") < train_share).drop("_u"), marked.where(F.col("_u") >= train_share).drop("_u")


def regression_sweep(
    df: DataFrame,
    features: list[str],
    label: str,
    key: str,
    max_iters=(10, 20, 30),
    train_share: float = 0.8,
    seed: int = 123,
) -> DataFrame:
    """One linear regression per ``maxIter``, scored on held-out rows.

    Rows with a NULL feature or label are dropped first. The L-BFGS solver
    is used so the iteration cap matters. Results record parameters,
    row counts, RMSE and R^2; no winner is picked. The fits share the
    cached split and are submitted together from driver threads.
    """
    spark = df.sparkSession
    rows = df.dropna(subset=[*features, label])
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(rows).select(key, label, "features")
    train, test = hash_split(vec, key, train_share, seed)
    train, test = train.persist(), test.persist()
    n_train, n_test = train.count(), test.count()

    def run(it: int) -> tuple:
        model = LinearRegression(featuresCol="features", labelCol=label, maxIter=it, regParam=0.0,
                                 solver="l-bfgs").fit(train)
        pred = model.transform(test)
        rmse = RegressionEvaluator(labelCol=label, metricName="rmse").evaluate(pred) if n_test else None
        r2 = RegressionEvaluator(labelCol=label, metricName="r2").evaluate(pred) if n_test else None
        return ("linear_regression", it, len(features), n_train, n_test, rmse, r2, float(model.intercept))

    with ThreadPoolExecutor(max_workers=max(1, len(max_iters))) as pool:
        out = list(pool.map(run, max_iters))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        out,
        "model STRING, max_iter INT, features INT, train_rows BIGINT, test_rows BIGINT, "
        "rmse DOUBLE, r2 DOUBLE, intercept DOUBLE",
    )
