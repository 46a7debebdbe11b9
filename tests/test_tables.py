import datetime as dt
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.operators import census as ops
from tessera.operators.relational import join_on_key, latest_records, preview
from tessera.sources import tables
from tessera.sources.documents import infer_json_table, parse_json_as, read_json_documents


def _name(prefix="t"):
    return f"tessera_test.{prefix}_{uuid.uuid4().hex[:8]}"


def test_overwrite_append_evolve_delete(spark):
    name = _name()
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, `odd name (x)` STRING")
    out = tables.overwrite_table(first, name)
    assert out.count() == 2 and out.columns == ["id", "odd name (x)"]
    tables.append_table(spark.createDataFrame([(3, "c")], "id INT, `odd name (x)` STRING"), name)
    assert spark.table(name).count() == 3
    wide = spark.createDataFrame([(4, "d", 1.5)], "id INT, `odd name (x)` STRING, extra DOUBLE")
    out = tables.append_evolving(wide, name)
    assert out.columns == ["id", "odd name (x)", "extra"]
    assert sorted(r.extra for r in out.collect() if r.extra is not None) == [1.5]
    out = tables.delete_rows(spark, name, "id % 2 = 0")
    assert sorted(r.id for r in out.collect()) == [1, 3]
    out = tables.delete_rows(spark, name)
    assert out.count() == 0


def test_create_and_create_as(spark):
    name = _name()
    empty = tables.create_table(spark, name, "a INT, b STRING")
    assert empty.count() == 0 and empty.columns == ["a", "b"]
    df = spark.createDataFrame([(1, "x")], "a INT, b STRING")
    assert tables.create_table_as(df, name, "ignore").count() == 0
    with pytest.raises(ValueError):
        tables.create_table_as(df, name, "error")
    assert tables.create_table_as(df, name, "overwrite").count() == 1
    tables.insert_overwrite(spark.createDataFrame([(7, "y"), (8, "z")], "a INT, b STRING"), name)
    assert sorted(r.a for r in spark.table(name).collect()) == [7, 8]
    view = tables.define_view(spark.table(name).where("a > 7"), "tessera_test_view")
    assert spark.sql("SELECT count(*) AS n FROM tessera_test_view").first().n == 1 == view.count()


def test_yearly_tables_union_by_name(spark, small):
    survey = spark.read.parquet(f"{small}/zip_survey.parquet")
    years = [r.y for r in survey.select(ops.year_of_table("table_name").alias("y")).distinct().orderBy("y").collect()]
    db = f"tessera_years_{uuid.uuid4().hex[:6]}"
    for i, y in enumerate(years):
        part = survey.where(ops.year_of_table("table_name") == y).drop("table_name")
        if i == 1:
            part = part.drop("poverty")
        if i == 2:
            part = part.select(*reversed(part.columns))
        tables.overwrite_table(part, f"{db}.census_zip_codes_{y}_5yr")
    family = tables.scan_table_family(spark, db, "census_zip_codes_", "_5yr")
    assert [y for y, _ in family] == years
    pnl = ops.panel_from_tables(family)
    expected = ops.panel(survey)
    assert pnl.columns == expected.columns
    assert pnl.count() == expected.count()
    got = pnl.where(F.col("year") == years[1]).select("poverty").distinct().collect()
    assert [r.poverty for r in got] == [None]
    cols = [c for c in expected.columns if c != "poverty"]
    assert pnl.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    counts = ops.reconcile_counts(survey, pnl).collect()
    assert all(r.matches for r in counts)


def test_latest_records_and_join(spark):
    df = spark.createDataFrame(
        [("a", "2024-01-02", 1), ("a", "2024-03-01", 2), ("b", "2023-12-31", 3), ("a", "2023-01-01", 4)],
        "name STRING, day STRING, v INT",
    )
    got = sorted(tuple(r) for r in latest_records(df, "name", "day").collect())
    assert got == [("a", "2024-03-01", 2), ("b", "2023-12-31", 3)]
    left = spark.createDataFrame([(1, "x")], "k INT, a STRING")
    right = spark.createDataFrame([(1, "y")], "k BIGINT, b STRING")
    assert join_on_key(left, right, "k").collect() == [Row(k=1, a="x", b="y")]
    assert [r.v for r in preview(df, 2, ["day"]).collect()] == [4, 3]


def test_json_documents_and_inference(spark, scratch):
    import gzip
    import json
    import os

    folder = os.path.join(scratch, f"docs-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    # Made-up documents for the test, one pretty-printed and one gzipped.
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump({"name": "A", "items": [{"x": 1}, {"x": 2}]}, fh, indent=2)
    with gzip.open(os.path.join(folder, "b.json.gz"), "wt") as fh:
        json.dump({"name": "B", "items": []}, fh)
    docs = read_json_documents(spark, folder)
    assert sorted(r.name for r in docs.collect()) == ["A", "B"]
    text = spark.createDataFrame([('{"a": 1, "b": {"c": "x"}}',), ('{"a": 2}',), (None,)], "t STRING")
    inferred = infer_json_table(text, "t")
    assert sorted(r.a for r in inferred.collect()) == [1, 2]
    assert "b" in inferred.columns
    parsed = text.select(parse_json_as("t", '{"a": 0, "b": {"c": "s"}}').alias("p")).where("p IS NOT NULL")
    assert sorted(r.p.a for r in parsed.collect()) == [1, 2]
    typed = text.select(parse_json_as("t", "a BIGINT").alias("p")).collect()
    assert sorted(r.p.a for r in typed if r.p is not None and r.p.a is not None) == [1, 2]


def test_results_stay_readable_after_the_table_is_replaced(spark):
    name = _name()
    first = tables.overwrite_table(spark.range(3), name)
    second = tables.overwrite_table(spark.range(5), name)
    assert (first.count(), second.count(), spark.table(name).count()) == (3, 5, 5)
