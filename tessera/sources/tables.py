"""Reading input tables and writing curated tables.

Inputs are Parquet tables addressed by folder and name. Outputs are Parquet
tables at explicit locations, registered in the session catalog so later
queries can use them by name. Each overwrite writes a new folder and then
switches the table to it, so results read from the table before stay
readable; folders no longer in use are left to their owner to remove. One
writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full scan of one Parquet table; filters and projections push down to it."""
    return spark.read.parquet(table_location(folder, name))


def output_root(spark: SparkSession) -> str:
    """Root folder for curated tables: the session's warehouse directory.

    On a cluster this is the shared warehouse location, never a machine-local
    folder.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` when set.

    When the session names none (a local test session), a folder under the
    warehouse directory is used and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scan_table_family(spark: SparkSession, database: str, prefix: str, suffix: str) -> list[tuple[str, DataFrame]]:
    """Every table of ``database`` whose name contains ``prefix``, with the text
    between ``prefix`` and ``suffix`` (a year, for yearly tables), sorted by it.

    Only table names are listed on the driver; each table stays a lazy scan.
    """
    out = []
    for t in spark.catalog.listTables(database):
        name = t.name
        if prefix not in name:
            continue
        rest = name.split(prefix, 1)[1]
        tag = rest.split(suffix, 1)[0] if suffix in rest else ""
        out.append((tag, spark.table(f"{database}.{name}")))
    return sorted(out, key=lambda p: p[0])


def _split_name(name: str) -> tuple[str | None, str]:
    if "." in name:
        db, table = name.split(".", 1)
        return db, table
    return None, name


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for the rows of table ``db.table`` under the output root."""
    db, table = _split_name(name)
    return f"{output_root(spark)}/{db or 'default'}/{table}/{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, name: str) -> None:
    db, _ = _split_name(name)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def overwrite_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace a table's rows and schema; returns a fresh scan of the table.

    Column names may hold spaces and punctuation (Parquet accepts them). The
    returned scan cuts the lineage of ``df``.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    path = path or new_location(spark, name)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")
    return spark.table(name)


def overwrite_bucketed(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Replace a table whose rows lie in buckets by ``keys``; returns a fresh scan of it.

    Tables with as many buckets and like keys join on these without a shuffle.
    There are as many buckets as the session uses shuffle partitions, one file each.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_location(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    writer = df.repartition(buckets, *keys).write.format("parquet").option("path", path)
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return spark.table(name)


def register_parts(spark: SparkSession, name: str, folders: dict[str, str]) -> DataFrame:
    """Define a table over folders of Parquet rows that stay where they are, each a partition ``part``."""
    ensure_database(spark, name)
    first = next(iter(folders.values()))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(first).schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}, part STRING) USING parquet PARTITIONED BY (part) LOCATION {text(first)}")
    parts = " ".join(f"PARTITION (part={text(part)}) LOCATION {text(folder)}" for part, folder in folders.items())
    spark.sql(f"ALTER TABLE {_quote(name)} ADD {parts}")
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define or replace a lasting view in the catalog, which other sessions can read."""
    ensure_database(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def append_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Add rows to a table, creating it when absent; columns match by name."""
    spark = df.sparkSession
    ensure_database(spark, name)
    if not spark.catalog.tableExists(name):
        return overwrite_table(df, name, path)
    target = spark.table(name)
    df.select(*target.columns).write.mode("append").format("parquet").save(
        path or _location(spark, name)
    )
    spark.sql(f"REFRESH TABLE {_quote(name)}")
    return spark.table(name)


def append_evolving(df: DataFrame, name: str) -> DataFrame:
    """Append rows that may carry new columns: widen the table, then append."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return overwrite_table(df, name)
    target = spark.table(name)
    have = set(target.columns)
    extra = [f for f in df.schema.fields if f.name not in have]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({cols})")
        target = spark.table(name)
    aligned = df.select(
        *[
            (F.col(f"`{c}`") if c in df.columns else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in target.columns
        ]
    )
    aligned.write.mode("append").format("parquet").save(_location(spark, name))
    spark.sql(f"REFRESH TABLE {_quote(name)}")
    return spark.table(name)


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def create_table(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """Create an empty typed table, and its database, unless present."""
    ensure_database(spark, name)
    if not spark.catalog.tableExists(name):
        path = new_location(spark, name)
        spark.createDataFrame([], schema).write.format("parquet").save(path)
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, if_exists: str = "overwrite") -> DataFrame:
    """Materialise a query: ``overwrite`` replaces, ``ignore`` skips, ``error`` fails."""
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and if_exists == "ignore":
        return spark.table(name)
    if exists and if_exists in ("error", "errorifexists"):
        raise ValueError(f"table {name} already exists")
    return overwrite_table(df, name)


def insert_overwrite(df: DataFrame, name: str) -> DataFrame:
    """Reload a table's rows by position, keeping its schema."""
    spark = df.sparkSession
    df.write.insertInto(name, overwrite=True)
    spark.sql(f"REFRESH TABLE {_quote(name)}")
    return spark.table(name)


def delete_rows(spark: SparkSession, name: str, predicate: str | None = None) -> DataFrame:
    """Delete all rows, or those where ``predicate`` is true.

    Plain Parquet has no row delete, so the kept rows are written to a new
    folder, which the table then reads.
    """
    rows = spark.table(name)
    return overwrite_table(rows.where(~F.coalesce(F.expr(predicate or "true"), F.lit(False))), name)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later SQL in this session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
