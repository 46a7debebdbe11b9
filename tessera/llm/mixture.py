"""Mixes of sources by target weight, in whole blocks of words.

Every source gets a target from its weight. Equal blocks of words are then
dealt to sources, and within each source to its shards, by highest quotients
(Sainte-Laguë), which gives whole quotas that add up exactly. Each shard fills
its quota from its documents in a seeded order, starting over when they run
out. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.sources.tables import checkpoint_root, read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
# A source is cut into shards of about this many words, and into no more than MAX_SHARDS.
SHARD_WORDS = 1_000_000
MAX_SHARDS = 10_000


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_repeats: float) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources take ``weights`` in turn, by code point and null last. They share
    ``total_share`` times all sizes, but none gets more than ``most_repeats``
    times its own size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * most_repeats
    # With sources in the order in which they reach their limit, the level is highest where the next one doesn't.
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def apportion(df: DataFrame, key: str, votes: str, seats: str, within: list[str]) -> DataFrame:
    """Adds ``quota``: the whole seats that each row gets of its group's ``seats`` by highest quotients.

    The n-th seat of a row has the quotient ``votes / (2n - 1)``; ties go to the
    smaller ``key``. Rows without votes get none. Seats that a row is sure to
    get are counted, not dealt one by one, so a group of n rows deals fewer than
    8n + 4 seats singly, however many it has.
    """
    group = Window.partitionBy(*within)
    share = F.try_divide(votes, "_votes")
    slack = 2 * F.col("_rows") * share
    sure = F.greatest(F.lit(0), F.floor(share * F.col(seats) - slack) - 1)
    most = F.ceil(share * F.col(seats) + slack) + 2
    rows = (
        df.withColumn("_votes", F.sum(votes).over(group))
        .withColumn("_rows", F.count(F.lit(1)).over(group))
        .withColumn("_sure", F.when(F.col(votes) > 0, sure).otherwise(0).cast("bigint"))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    )
    dealt = (
        rows.where(F.col(votes) > 0)
        .select(*within, key, votes, "_open", F.explode(F.sequence(F.col("_sure") + 1, most.cast("bigint"))).alias("seat"))
        .withColumn("turn", F.row_number().over(group.orderBy(F.desc(F.col(votes) / (2 * F.col("seat") - 1)), key, "seat")))
        .where(F.col("turn") <= F.col("_open"))
        .groupBy(*within, key)
        .agg(F.count(F.lit(1)).alias("_dealt"))
    )
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*within, key]]
    joined = rows.alias("a").join(dealt.alias("b"), same, "left")
    return joined.select(*[F.col(f"a.{c}") for c in df.columns], (F.col("_sure") + F.coalesce("_dealt", F.lit(0))).alias("quota"))


def mix_sources(
    documents: DataFrame,
    weights: list[float],
    total_share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words of each document the mix takes.

    ``size`` is the document's number of words, ``target`` its source's. Repeats
    count in ``taken``, which is at most ``most_repeats`` times ``size``. The
    same rows and seed give the same mix. Null texts and texts without words
    have size 0 and give nothing; a null source is a source. Repeated rows are
    documents of their own.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, total_share, most_repeats)
    targets = (
        targets.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("bigint"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")))
        .withColumn("all", F.lit(0))
    )
    sources = (
        apportion(targets, "place", "target", "blocks", ["all"])
        .withColumn("shards", F.greatest(F.lit(1), F.least(F.lit(MAX_SHARDS), F.ceil(F.col("source_size") / SHARD_WORDS))).cast("int"))
        .select(F.col("source").alias("_source"), "place", "source_size", "target", "shards", F.col("quota").alias("blocks"))
        .checkpoint()
    )
    placed = (
        lookup_join(sizes, sources, F.col("source").eqNullSafe(F.col("_source")), "inner")
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("shard", F.pmod("order", "shards"))
    )
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    quotas = apportion(shards, "shard", "shard_size", "blocks", ["place"]).select(
        "place",
        "shard",
        "shard_size",
        F.least(F.col("quota") * block_words, F.floor(F.col("shard_size") * most_repeats)).alias("words"),
    )
    in_shard = Window.partitionBy("place", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    filled = lookup_join(placed.withColumn("end", F.sum("size").over(in_shard)), quotas, ["place", "shard"], "inner")
    rounds = F.floor(F.col("words") / F.greatest("shard_size", F.lit(1)))
    last = F.col("words") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least("end", last) - (F.col("end") - F.col("size")))
    return filled.select("doc_id", "size", "source_size", "target", (rounds * F.col("size") + part).cast("bigint").alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents with source weights 3, 1 and 2 in turn, half as large again as the corpus."""
    return mix_sources(read_table(spark, folder, "documents"), [3, 1, 2])
