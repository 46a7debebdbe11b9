"""Restartable ingest of rate documents arriving in a folder.

The stream lists the folder with Spark's ``binaryFile`` source and keeps
only each file's path, so a multi-gigabyte document is never loaded as one
row; each task opens its files and splits them incrementally
(:func:`tessera.streaming.fragments.split_paths`). Fragments are appended
to a Parquet table by a checkpointed file sink, which commits each batch
exactly once: a rerun with no new files adds nothing, a run after new
files adds only theirs, and a run after a crash finishes the interrupted
batch without duplicates. ``availableNow`` loads everything present and
then stops, replacing any wait-and-poll loop.

Table data and checkpoint live together in a numbered generation folder
under ``base``. A reset starts the next generation, so the table and its
progress begin empty while earlier output is left untouched for its
owner to remove.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.files import is_folder, locate
from tessera.sources.tables import define_view, ensure_database
from tessera.streaming.fragments import FRAGMENT_SCHEMA, split_paths

GENERATION_PREFIX = "gen-"
# The file source skips files older than this beside the newest one; documents may arrive at any age.
MAX_FILE_AGE = "36500d"
# Schema of Spark's binaryFile source; the stream selects only path and time.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def fragment_stream(spark: SparkSession, folder: str, glob: str = "*",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming fragments of the documents that arrive in ``folder``, oldest first."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select("path", "modificationTime")
    return files.mapInArrow(split_paths, FRAGMENT_SCHEMA)


def stream_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Checkpointed append of ``stream`` to Parquet files at ``path``.

    ``trigger`` is a processing-time interval such as ``"10 seconds"``;
    ``None`` loads what is available and stops.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _generations(base: str) -> list[int]:
    filesystem, inner = locate(base)
    infos = filesystem.get_file_info(fs.FileSelector(inner, allow_not_found=True))
    gens = []
    for info in infos:
        name = info.base_name
        if info.type == fs.FileType.Directory and name.startswith(GENERATION_PREFIX):
            suffix = name[len(GENERATION_PREFIX):]
            if suffix.isdigit():
                gens.append(int(suffix))
    return sorted(gens)


def generation_folder(base: str, reset: bool = False) -> str:
    """Current generation folder under ``base``; with ``reset``, the next one."""
    gens = _generations(base)
    current = gens[-1] if gens else 1
    if reset and gens:
        current += 1
    return f"{base.rstrip('/')}/{GENERATION_PREFIX}{current:06d}"


def ingest_available(
    spark: SparkSession,
    folder: str,
    base: str,
    table: str | None = None,
    reset: bool = False,
    glob: str = "*",
    preview: str | None = None,
) -> DataFrame:
    """Loads every document present in ``folder`` not loaded before, then stops.

    Returns the fragment table (registered as ``table`` when given). ``preview``
    names a view of this session with the first characters of each payload.
    """
    fragments = _ingest(spark, folder, base, table, reset, glob)
    if preview:
        define_view(payload_preview(fragments), preview)
    return fragments


def _ingest(spark: SparkSession, folder: str, base: str, table: str | None, reset: bool, glob: str) -> DataFrame:
    gen = generation_folder(base, reset)
    data, checkpoint = f"{gen}/table", f"{gen}/checkpoint"
    query = stream_to_table(fragment_stream(spark, folder, glob), data, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if table and not is_folder(data):
        return spark.createDataFrame([], FRAGMENT_SCHEMA)
    if table:
        ensure_database(spark, table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=data, source="parquet", schema=_schema(spark))
        return spark.table(table)
    if not is_folder(data):
        return spark.createDataFrame([], FRAGMENT_SCHEMA)
    return spark.read.schema(FRAGMENT_SCHEMA).parquet(data)


def _schema(spark: SparkSession):
    return spark.createDataFrame([], FRAGMENT_SCHEMA).schema


def payload_preview(fragments: DataFrame, n: int = 20) -> DataFrame:
    """File, key, ordinal and the first ``n`` characters of each payload."""
    return fragments.select("file_name", "header_key", "ordinal", F.substring("json_payload", 1, n).alias("preview"))
