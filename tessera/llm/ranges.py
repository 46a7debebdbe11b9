"""Consecutive parts of a table in the order of one integer column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative rank error of the part bounds. It moves bounds, never rows between texts.
_BOUND_ERROR = 0.001


def part_count(df: DataFrame) -> int:
    """As many parts as the session uses shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_part(df: DataFrame, key: str, parts: int) -> tuple[Column, int]:
    """Number of the part that holds a row's ``key``, and how many parts there are.

    Parts hold about as many rows each and follow the order of ``key``. Only
    their bounds (fewer than ``parts`` numbers) reach the driver. Null keys
    count as smaller than all others.
    """
    shares = [i / parts for i in range(1, parts)]
    bounds = sorted(set(df.stat.approxQuantile(key, shares, _BOUND_ERROR))) if shares else []
    if not bounds:
        return F.lit(0), 1
    below = F.filter(F.lit([int(b) for b in bounds]).cast("array<bigint>"), lambda b: b < F.col(key))
    return F.coalesce(F.when(F.col(key).isNotNull(), F.size(below)), F.lit(0)), len(bounds) + 1
