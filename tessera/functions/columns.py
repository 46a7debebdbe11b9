"""Column expressions shared by the jobs.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SKU families, tested in this order; the first substring match wins.
# The inference family is reported under a longer label.
SKU_FAMILIES = ("ALL_PURPOSE", "JOBS", "DLT", "SQL", "INFERENCE")
SKU_FAMILY_LABELS = {"INFERENCE": "MODEL_INFERENCE"}
OTHER_FAMILY = "OTHER"

# Characters that table-name cleaning turns into "_" (space, tab, newline and
# , ; { } ( ) = -) and those it removes (& #), as Java regex classes.
NAME_TO_UNDERSCORE_PATTERN = r"[ \t\n,;{}()=-]"
NAME_REMOVED_PATTERN = "[&#]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sku_family(sku: Column | str) -> Column:
    """Family of a SKU name: first case-sensitive substring match, else OTHER.

    A NULL SKU falls through to OTHER as well.
    """
    sku = _col(sku)
    expr = None
    for fam in SKU_FAMILIES:
        label = SKU_FAMILY_LABELS.get(fam, fam)
        cond = sku.contains(fam)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_FAMILY))


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def sanitize_name(c: Column | str) -> Column:
    """Table name from a file stem: separators to ``_``, ``&``/``#`` removed, lower case.

    Runs of separators are kept as runs, so ``a - b`` becomes ``a___b``.
    """
    return F.lower(F.regexp_replace(F.regexp_replace(_col(c), NAME_TO_UNDERSCORE_PATTERN, "_"), NAME_REMOVED_PATTERN, ""))


def extract_between(c: Column | str, left: str, right: str) -> Column:
    """Text between the first ``left`` and the following ``right``; empty if absent."""
    import re

    pattern = re.escape(left) + "(.*?)" + re.escape(right)
    return F.regexp_extract(_col(c), pattern, 1)


def clamp_at_zero(c: Column | str) -> Column:
    """The larger of 0 and the value; ``greatest`` skips NULL, so NULL gives 0."""
    return F.greatest(F.lit(0.0), _col(c))


def ordinal_key(*parts: Column | str) -> Column:
    """Deterministic surrogate key from a file name and ordinals.

    The parts are joined with ``#``. Every part after the first is a
    non-negative integer, so reading from the right recovers each part and
    distinct inputs always give distinct keys; equal inputs give equal keys
    on every run, which random UUIDs would not.
    """
    cols = [_col(p).cast("string") for p in parts]
    return F.concat_ws("#", *cols)
