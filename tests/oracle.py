"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted(((str(k), norm(x, places)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.{places + 3}g}") + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _struct_rows(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def spark_rows(df: DataFrame):
    return _struct_rows(df.collect())


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, _struct_rows(rel.fetchall())


def close(a, b, rel: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, folder: str, sql: str, ordered: bool = False, columns: bool = True):
    """Rows of ``df`` equal those of ``sql`` (as bags unless ``ordered``)."""
    con = duck(folder)
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if columns:
        assert list(df.columns) == list(cols), (df.columns, cols)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=repr)
        expected = sorted(expected, key=repr)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert close(g, e), f"row {i}: {g} != {e}"
