"""A stored daily cost table that follows usage as it arrives, late and repeatedly.

A checkpointed stream keeps the records by usage day. Each of its batches then
sums only the days that it brought records for, from all records of these days,
and commits them by a marker file (see :mod:`tessera.streaming.rate_tables`).
Records count once by their id, so neither repeated deliveries nor a batch that
is replayed after a crash changes a sum. Readers take each day from the latest
batch that summed it. One run at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.billing import dedup_usage
from tessera.operators.joins import keep_members, lookup_join
from tessera.sources.files import write_file
from tessera.streaming.rate_stream import MAX_FILE_AGE
from tessera.streaming.rate_tables import committed_parts

RECORD_SCHEMA = (
    "record_id STRING, workspace_id STRING, sku_name STRING, usage_unit STRING, "
    "usage_quantity DECIMAL(38,18), ingestion_date DATE, usage_date DATE"
)
DAILY_SCHEMA = (
    "usage_date DATE, workspace_id STRING, sku_name STRING, usage_unit STRING, "
    "quantity DECIMAL(38,18), list_cost DOUBLE, records BIGINT, last_ingestion_date DATE"
)


def daily_costs(records: DataFrame, prices: DataFrame) -> DataFrame:
    """Quantity and list cost per day, workspace, SKU and unit; copies of a record count once."""
    summed = dedup_usage(records).groupBy("usage_date", "workspace_id", "sku_name", "usage_unit").agg(
        F.sum("usage_quantity").cast("decimal(38,18)").alias("quantity"),
        F.count(F.lit(1)).alias("records"),
        F.max("ingestion_date").alias("last_ingestion_date"),
    )
    priced = lookup_join(summed, prices.select(F.col("sku").alias("sku_name"), "list_price"), "sku_name")
    return priced.withColumn("list_cost", F.col("quantity").cast("double") * F.col("list_price")).select(
        "usage_date", "workspace_id", "sku_name", "usage_unit", "quantity", "list_cost", "records", "last_ingestion_date"
    )


def store_days(batch: DataFrame, number: int, prices: DataFrame, state: str) -> None:
    """Keeps the records of one batch and sums the days that they belong to, unless that batch is committed already."""
    if number in committed_parts(state):
        return
    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
    batch.select(*names).hint("rebalance", "usage_date").write.mode("append").partitionBy("usage_date").parquet(f"{state}/records")
    # Calendar days, by which the stored records are pruned.
    days = [row[0] for row in batch.select("usage_date").distinct().collect()]
    records = batch.sparkSession.read.schema(RECORD_SCHEMA).parquet(f"{state}/records").where(F.col("usage_date").isin(days))
    name = f"{number:09d}-{uuid.uuid4().hex}"
    daily_costs(records, prices).withColumn("batch", F.lit(number)).write.parquet(f"{state}/parts/{name}")
    write_file(f"{state}/commits/{name}", b"")


def stored_costs(spark: SparkSession, state: str) -> DataFrame:
    """The daily cost table: each day as the latest batch that summed it left it."""
    parts = committed_parts(state)
    if not parts:
        return spark.createDataFrame([], DAILY_SCHEMA)
    rows = spark.read.schema(f"{DAILY_SCHEMA}, batch INT").parquet(*parts.values())
    latest = rows.groupBy("usage_date").agg(F.max("batch").alias("batch"))
    return keep_members(rows, latest, ["usage_date", "batch"]).drop("batch")


def refresh_costs(usage: str, prices: DataFrame, state: str) -> DataFrame:
    """Adds the usage files that arrived at ``usage`` since the last run to the costs kept in ``state``, then stops.

    Returns the whole table. List prices are those of the run that last summed a day.
    """
    spark = prices.sparkSession
    arrived = spark.readStream.schema(spark.read.parquet(usage).schema).option("maxFileAge", MAX_FILE_AGE).parquet(usage)
    query = (
        arrived.writeStream.foreachBatch(lambda batch, number: store_days(batch, number, prices, state))
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_costs(spark, state)
