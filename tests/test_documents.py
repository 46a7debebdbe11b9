from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.sources.documents import infer_json_table, parse_json_as


def test_inferred_table_keeps_names_and_values(spark):
    rows = spark.createDataFrame([('{"name": "north\\\\n",\r\n "rate": 1}',)], "value string")
    assert infer_json_table(rows, "value").first().asDict() == {"name": "north\\n", "rate": 1}


def test_text_after_a_document_gives_null(spark):
    rows = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} junk',), ('{"a": 1}, {"a": 2}',), (None,), ("[",)], "value string")
    for schema in ("a INT", "struct<a: int>", StructType([StructField("a", IntegerType())]), '{"a": 5}'):
        found = [r[0] and r[0]["a"] for r in rows.select(parse_json_as("value", schema)).collect()]
        assert found == [1, None, None, None, None]
    lists = spark.createDataFrame([('[{"a": 1}]',), ("[] x",)], "value string")
    assert [r[0] for r in lists.select(parse_json_as("value", '[{"a": 5}]')).collect()] == [[(1,)], None]
