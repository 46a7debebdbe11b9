"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows and in bytes of its values, that is shipped
# whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20

# Bytes added per value for the row layout around it.
_VALUE_OVERHEAD = 8


def fits_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of values.

    The size of a row is the length of each value written as text plus a
    fixed overhead per value, an upper estimate of its in-memory size. One
    aggregate measures all rows where they are, so none of them move.
    """
    per_row = sum(
        (F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name in df.columns),
        F.lit(_VALUE_OVERHEAD * len(df.columns)),
    )
    rows, size = df.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(per_row), F.lit(0))
    ).first()
    return rows <= max_rows and size <= max_bytes


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Column | str | list,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join a lookup table, broadcasting it only when its size is proven small.

    Past ``max_rows`` or ``max_bytes`` the join is left to Spark's planner (sort-merge or
    shuffled hash join, with adaptive skew handling).
    """
    side = F.broadcast(right) if fits_broadcast(right, max_rows, max_bytes) else right
    return left.join(side, on, how)


def keep_members(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join, no duplicates)."""
    return lookup_join(df, keys.select(*([on] if isinstance(on, str) else on)).distinct(), on, "left_semi")


def keep_others(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose key doesn't appear in ``keys``."""
    return lookup_join(df, keys.select(on).distinct(), on, "left_anti")
