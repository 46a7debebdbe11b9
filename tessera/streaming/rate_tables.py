"""Relational rate tables that grow with arriving documents.

Documents land as fragments first (:mod:`tessera.streaming.rate_stream`). A
second checkpointed stream takes the fragments that are new and parses only
these. Each of its batches writes one part of every table, in a folder of its
own, and then commits the part by a marker file. A batch that is replayed after
a crash finds its marker, or writes another part; parts without a marker are
never read. So nothing is parsed or counted twice.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import rates as ops
from tessera.sources.files import is_folder, locate, write_file
from tessera.streaming.fragments import FRAGMENT_SCHEMA
from tessera.streaming.rate_stream import MAX_FILE_AGE, generation_folder, ingest_available

# The files and the five tables of their content.
RATE_TABLES = ("rate_files", "provider_groups", "procedure_codes", "negotiated_rates", "rate_prices", "rate_providers")

# Number of the part that stands for no document at all; the stream counts its batches from 0.
_NO_BATCH = 999_999_999


def committed_parts(generation: str) -> dict[int, str]:
    """Batch number and folder of every committed part, in the order of batches."""
    filesystem, inner = locate(f"{generation}/commits")
    names = [f.base_name for f in filesystem.get_file_info(fs.FileSelector(inner, allow_not_found=True)) if f.type == fs.FileType.File]
    parts = {int(name.split("-")[0]): f"{generation}/parts/{name}" for name in names if name[0].isdigit()}
    return dict(sorted(parts.items()))


def store_part(fragments: DataFrame, batch: int, generation: str) -> None:
    """Parses the fragments of one batch into a part of every table, unless that batch is committed already."""
    if batch in committed_parts(generation):
        return
    name = f"{batch:09d}-{uuid.uuid4().hex}"
    parsed = ops.items(fragments).persist(StorageLevel.DISK_ONLY)
    built = {
        "rate_files": ops.headers(fragments),
        "provider_groups": ops.provider_groups(fragments),
        "procedure_codes": ops.procedure_codes(parsed),
        "negotiated_rates": ops.negotiated_rates(parsed),
        "rate_prices": ops.rate_prices(parsed, "negotiated"),
        "rate_providers": ops.rate_providers(parsed),
    }
    try:
        for table in RATE_TABLES:
            built[table].write.parquet(f"{generation}/parts/{name}/{table}")
    finally:
        parsed.unpersist()
    write_file(f"{generation}/commits/{name}", b"")


def load_arrived(spark: SparkSession, landing: str, base: str, fragment_table: str | None = None, reset: bool = False) -> str:
    """Adds the documents that arrived in ``landing`` since the last run to the rate tables; returns their generation folder."""
    ingest_available(spark, landing, base, table=fragment_table, reset=reset)
    generation = generation_folder(base)
    if is_folder(f"{generation}/table"):
        arrived = spark.readStream.schema(FRAGMENT_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(f"{generation}/table")
        query = (
            arrived.writeStream.foreachBatch(lambda batch, number: store_part(batch, number, generation))
            .option("checkpointLocation", f"{generation}/tables-checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if not committed_parts(generation):
        # Empty tables, so that readers find all columns.
        store_part(spark.createDataFrame([], FRAGMENT_SCHEMA), _NO_BATCH, generation)
    return generation


def rate_table(spark: SparkSession, generation: str, table: str) -> DataFrame:
    """All committed rows of one of ``RATE_TABLES``."""
    return spark.read.parquet(*[f"{part}/{table}" for part in committed_parts(generation).values()])


def part_folders(generation: str, table: str) -> dict[str, str]:
    """Name and folder of each part of a table."""
    return {part.rsplit("/", 1)[1]: f"{part}/{table}" for part in committed_parts(generation).values()}
