"""Risk tiers of ZIP-years: impute, standardise, cluster, label.

Feature statistics come from one aggregation whose single row (a few
numbers per feature) is the only data that reaches the driver, besides the
k cluster centres. Clustering is MLlib k-means run to convergence
(tolerance 0), so centres are the means of their rows and every row is
nearest its own centre.

The fitted model is an MLlib ``PipelineModel``: a SQL stage that imputes and
scales with the fitted statistics, the vector assembler, the k-means model
and a SQL stage that renumbers clusters by risk. Saved and reloaded, it
scores new ZIP-year rows with no other state.

Most risk features are raw counts, so clusters partly follow population
size; scaling gives each feature equal weight but does not remove that.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The eleven risk features, in output order.
RISK_FEATURES = (
    "vacant_housing_units", "percent_income_spent_on_rent", "one_parent_families_with_young_children",
    "unemployed_pop", "less_than_high_school_graduate", "households_public_asst_or_food_stamps",
    "no_car", "poverty", "commute_60_more_mins", "pop_divorced", "pop_widowed",
)

# Risk labels of the renumbered clusters 0, 1, 2.
RISK_LABELS = ("Low Risk", "Moderate Risk", "High Risk")

VECTOR = "features"


def feature_stats(df: DataFrame, features=RISK_FEATURES) -> dict[str, tuple[float, float]]:
    """Per feature: (mean of non-NULL values, population deviation after mean imputation).

    Imputed values equal the mean, so the deviation after imputation is the
    deviation of the observed values scaled by sqrt(observed / all rows).
    All-NULL features get mean 0 and deviation 0.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"{f}__n"), F.avg(x).alias(f"{f}__m"), F.var_pop(x).alias(f"{f}__v")]
    row = df.agg(*aggs).first().asDict()
    n = row["_n"]
    out = {}
    for f in features:
        nf, mean, var = row[f"{f}__n"], row[f"{f}__m"], row[f"{f}__v"]
        if not nf:
            out[f] = (0.0, 0.0)
            continue
        out[f] = (float(mean), math.sqrt(max(float(var), 0.0) * nf / n))
    return out


def _scale_expr(f: str, mean: float, std: float) -> str:
    if std == 0.0 or not math.isfinite(std):
        return f"CAST(0.0 AS DOUBLE) AS `{f}`"
    return f"(coalesce(CAST(`{f}` AS DOUBLE), {mean!r}D) - {mean!r}D) / {std!r}D AS `{f}`"


RAW_PREFIX = "raw__"


def scaling_stage(stats: dict[str, tuple[float, float]], keep: list[str], carry_raw: bool = False) -> SQLTransformer:
    """SQL stage that imputes and standardises with fitted statistics.

    With ``carry_raw`` the unscaled values ride along as ``raw__<feature>``.
    """
    cols = [f"`{c}`" for c in keep]
    if carry_raw:
        cols += [f"`{f}` AS `{RAW_PREFIX}{f}`" for f in stats]
    cols += [_scale_expr(f, m, s) for f, (m, s) in stats.items()]
    return SQLTransformer(statement=f"SELECT {', '.join(cols)} FROM __THIS__")


def scale_features(df: DataFrame, keys: list[str], features=RISK_FEATURES) -> tuple[DataFrame, dict]:
    """Mean-imputed, standardised features next to ``keys``; a constant feature gives 0."""
    stats = feature_stats(df, features)
    return scaling_stage(stats, keys).transform(df), stats


def _kmeans(k: int, seed: int, max_iter: int, tol: float = 0.0) -> KMeans:
    return KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=VECTOR,
        predictionCol="_raw_cluster", initMode="k-means||",
    )


def _stable(df: DataFrame, key: str) -> DataFrame:
    """Fixed partitioning and row order, so a seeded fit repeats on the same data."""
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, key).sortWithinPartitions(key)


def elbow_curve(scaled: DataFrame, key: str, ks=range(1, 11), seed: int = 42, max_iter: int = 100,
                tol: float = 1e-4, features=RISK_FEATURES, parallel_fits: int = 4) -> DataFrame:
    """Within-cluster sum of squares per k.

    k = 1 is the total sum of squared deviations from the mean, by
    aggregation (MLlib rejects k = 1). The curve only guides the choice of
    k, so fits stop once centres move less than ``tol``. The fits are
    independent and seeded, so up to ``parallel_fits`` are submitted at
    once from driver threads; Spark interleaves their jobs over the same
    cached vectors and each fit gives what it would give alone.
    """
    spark = scaled.sparkSession
    vec = VectorAssembler(inputCols=list(features), outputCol=VECTOR).transform(_stable(scaled, key))
    vec = vec.select(key, VECTOR).persist()

    def cost(k: int) -> tuple[int, float]:
        if k == 1:
            means = scaled.agg(*[F.avg(f).alias(f) for f in features]).first()
            sq = scaled.agg(
                sum((F.sum((F.col(f) - F.lit(means[f] or 0.0)) ** 2) for f in features), F.lit(0.0))
            ).first()[0]
            return 1, float(sq or 0.0)
        return k, float(_kmeans(k, seed, max_iter, tol).fit(vec).summary.trainingCost)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            rows = list(pool.map(cost, ks))
    finally:
        vec.unpersist()
    return spark.createDataFrame(rows, "k INT, wssse DOUBLE")


def fit_tiers(
    df: DataFrame,
    key: str = "primary_key",
    keep: list[str] | None = None,
    k: int = 3,
    seed: int = 42,
    max_iter: int = 500,
    labels=RISK_LABELS,
    features=RISK_FEATURES,
) -> PipelineModel:
    """Fit the tier model on raw (unscaled, gappy) feature rows.

    Clusters are renumbered 0..k-1 by ascending average coordinate of their
    centre, so 0 is the lowest-risk tier; ``labels`` names them.
    """
    keep = list(keep or [key])
    stats = feature_stats(df, features)
    scale = scaling_stage(stats, keep, carry_raw=True)
    assemble = VectorAssembler(inputCols=list(features), outputCol=VECTOR)
    vec = assemble.transform(scale.transform(_stable(df, key))).select(VECTOR).persist()
    model = _kmeans(k, seed, max_iter).fit(vec)
    vec.unpersist()
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the clusters still moved after {max_iter} iterations")
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (float(sum(centres[i])) / len(centres[i]), i))
    rank = {raw: new for new, raw in enumerate(order)}
    cluster_case = " ".join(f"WHEN {raw} THEN {new}" for raw, new in rank.items())
    label_case = " ".join(f"WHEN {new} THEN '{labels[new]}'" for new in range(len(order)))
    relabel = SQLTransformer(
        statement=(
            "SELECT *, CAST(CASE _raw_cluster " + cluster_case + " END AS INT) AS cluster, "
            "CASE CASE _raw_cluster " + cluster_case + " END " + label_case + " END AS risk_factor "
            "FROM __THIS__"
        )
    )
    return PipelineModel(stages=[scale, assemble, model, relabel])


def assign_tiers(model: PipelineModel, df: DataFrame, features=RISK_FEATURES) -> DataFrame:
    """Scores rows with a fitted or reloaded tier model.

    Returns the kept columns, the original (unscaled) features and
    ``cluster`` and ``risk_factor``.
    """
    scored = model.transform(df)
    keep = [c for c in scored.columns if c not in features and not c.startswith(RAW_PREFIX)
            and c not in (VECTOR, "_raw_cluster", "cluster", "risk_factor")]
    return scored.select(
        *keep, *[F.col(f"{RAW_PREFIX}{f}").alias(f) for f in features], "cluster", "risk_factor"
    )


def tier_changes(tiers: DataFrame, key: str = "geo_id", period: str = "year") -> DataFrame:
    """Rows whose risk label differs from the same ZIP's previous survey year.

    A window per ZIP (a handful of years) finds the previous year with
    ``lag``; the first year of a ZIP has no previous label and is not a
    change.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(period)
    prev = tiers.select(
        key, period, "risk_factor",
        F.lag(period).over(w).alias("previous_year"),
        F.lag("risk_factor").over(w).alias("previous_risk_factor"),
    )
    return prev.where(
        F.col("previous_year").isNotNull() & ~F.col("risk_factor").eqNullSafe(F.col("previous_risk_factor"))
    ).select(key, period, "previous_year", "previous_risk_factor", "risk_factor")
