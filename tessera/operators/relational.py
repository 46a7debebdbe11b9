"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_records(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """The newest row per key, by ``order`` (an ISO date string or any sortable column).

    One aggregation with ``max_by`` over a struct of the row: it combines
    map-side, so a key with many rows never gathers them in one place.
    Ties on ``order`` keep the row that sorts last.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    packed = df.select(*keys, F.struct(F.col(order).alias("_o"), F.struct(*rest).alias("_row")).alias("_v"))
    top = packed.groupBy(*keys).agg(F.max("_v").alias("_v"))
    return top.select(*keys, "_v._row.*").select(*df.columns)


def join_on_key(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join keeping one copy of the key; integer widths are reconciled by Spark."""
    return left.join(right, key, how)


def preview(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """``n`` rows in a fixed order, so the same rows come back on every run."""
    return df.orderBy(*order).limit(n)
