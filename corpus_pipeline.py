"""Raw documents to token ids, ready for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns token ids. The first numbers the rows,
and the others tell them apart by that number, since ids can repeat or be null.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, mixture, similar_sets, substrings, toxicity
from tessera.operators.joins import keep_members
from tessera.sources.tables import checkpoint_root, read_table


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row number as id."""
    return docs.withColumn("doc_id", F.col("row_number"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, each with a ``row_number``; empty texts stay."""
    lexicon = toxicity.documents_lexicon(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_texts(docs, lexicon, score="_toxicity").where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")
    return scored.withColumn("row_number", F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of similar documents."""
    groups = similar_sets.similar_groups(_by_row(docs), n=5, percent=80)
    firsts = groups.where(F.col("component_id") == F.col("doc_id")).select(F.col("doc_id").alias("row_number"))
    return keep_members(docs, firsts, "row_number").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier row has; those of which nothing is left go."""
    kept = substrings.without_repeats(_by_row(docs)).where(F.col("n_removed") > 0).select(F.col("doc_id").alias("row_number"), "kept")
    changed = docs.join(kept, "row_number", "left").where(F.col("kept").isNull() | (F.col("kept") != ""))
    text = F.coalesce("kept", "text")
    n_chars = F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("kept").cast("bigint"))
    return changed.withColumns({"text": text, "n_chars": n_chars}).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, in whole copies; those without words stay as they are."""
    mixed = mixture.mix_sources(_by_row(docs), [3, 1, 2])
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.try_divide("taken", "size"))).cast("int")
    taken = mixed.select(F.col("doc_id").alias("row_number"), copies.alias("_copies")).where(F.col("_copies") > 0)
    return docs.join(taken, "row_number").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    return byte_pairs.encode_texts(docs.select("doc_id", "text"), rank_file).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored as Parquet beside the session's checkpoints."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
