"""Whole JSON documents and JSON text columns as tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessera.sources.tables import checkpoint_root


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One row per JSON document file (gzipped or not) under ``path``.

    Each document is one row and one task; documents too large for a task
    belong in the fragment stream instead.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def infer_json_table(df: DataFrame, column: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Parses a column of JSON text into a nested table with an inferred schema.

    The text is staged once, one value per line, in a fresh folder under the
    shared checkpoint directory; Spark's JSON reader infers the schema from
    it and reads it back as a table. With a known schema, use ``from_json``.
    """
    spark = df.sparkSession
    staging = f"{checkpoint_root(spark)}/json-{uuid.uuid4().hex}"
    one_line = F.regexp_replace(F.col(column), r"[\r\n]+", " ")
    df.select(one_line.alias("value")).where(F.col("value").isNotNull()).write.text(staging)
    return spark.read.option("samplingRatio", sampling_ratio).json(staging)


def parse_json_as(column: Column | str, schema_or_sample: StructType | str) -> Column:
    """Parses JSON text into a typed value.

    ``schema_or_sample`` is a schema (a ``StructType`` or DDL text) or a JSON
    sample whose shape gives the type (for example a one-element array of
    the expected objects). A sample's struct fields come out sorted by name.
    Text after the JSON document makes the value NULL.
    """
    col = F.col(column) if isinstance(column, str) else column
    # As the only element of a list, a document with text after it is malformed.
    alone = F.concat(F.lit("["), col, F.lit("]"))
    if isinstance(schema_or_sample, StructType):
        schema = ArrayType(schema_or_sample)
    elif schema_or_sample.lstrip()[:1] in ("{", "["):
        schema = F.schema_of_json(F.lit(f"[{schema_or_sample}]"))
    else:
        is_type = re.match(r"(?i)\s*(struct|array|map)\s*<", schema_or_sample)
        schema = f"array<{schema_or_sample if is_type else f'struct<{schema_or_sample}>'}>"
    whole = F.from_json(alone, schema)
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))
