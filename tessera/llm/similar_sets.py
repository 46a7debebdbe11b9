"""Exact Jaccard join of documents by word n-grams, and its connected groups.

Documents with equal n-gram sets are one set from the start. Two similar sets
share at least one n-gram among the first few of each in any common order, so
sets meet by those, rarest first. They are compared in tiles of like size: the
bits in which two hashed bitmaps differ bound the overlap from above, and only
pairs that pass are intersected exactly. Sets already connected aren't compared
again, so a large group of near copies costs few comparisons for each member.
Large tiles are cut into blocks, and each pair of blocks is compared by itself.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import by_text_size
from tessera.llm.components import components
from tessera.llm.words import mix, sequence_hashes, word_hashes
from tessera.operators.joins import keep_members, lookup_join
from tessera.sources.tables import checkpoint_root, read_table

# An n-gram in this many documents of one batch may be frequent in the corpus.
_OFTEN_IN_BATCH = 4
# Frequent n-grams that go last in the common order from the start.
_MOST_FREQUENT = 100_000
# An n-gram by which more sets than this would meet goes last too.
_CROWDED = 4_096
# First n-grams by which close copies meet before all others are compared.
_FIRST_MEETINGS = 3
# Partners that a set is tried with at once; with more, its likeliest comes first.
_FEW = 8
# Sets of one block, and bytes of their bitmaps.
_BLOCK_ROWS, _BLOCK_BYTES = 1_024, 32 << 20
# Bytes of differing bits worked on at once.
_STEP_BYTES = 4 << 20
# Bytes of text hashed at once, unless a single text is longer.
_TEXT_BYTES = 1 << 20

_SET_SCHEMA = "doc_id bigint, n_shingles bigint, key binary, first array<bigint>, bitmap binary"


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``n`` words, or of the whole text if it has fewer; none without words."""
    words, firsts = word_hashes(texts, lower=True)
    runs = sequence_hashes(words, n)
    out = []
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        if b - a >= n:
            out.append(np.unique(runs[a : b - n + 1]))
        elif b > a:
            out.append(sequence_hashes(words[a:b], b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each hash value modulo a power of two of at least the set's size: whether an odd number fell there."""
    bits = max(64, 1 << (max(len(shingles), 1) - 1).bit_length())
    odd = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has with fewer bits."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def _frequent(documents: DataFrame, n: int) -> np.ndarray:
    """N-grams that many documents hold, the commonest last. Only the order of comparisons depends on them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text", _TEXT_BYTES):
            sets = shingle_sets(batch.column("text"), n)
            found, often = np.unique(np.concatenate(sets), return_counts=True)
            kept = often >= _OFTEN_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(found[kept].view(np.int64)), pa.array(often[kept])], ["shingle", "n"])

    counted = documents.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(_MOST_FREQUENT).collect()
    return np.array([r["shingle"] for r in reversed(rows)], np.int64).view(np.uint64)


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """``(shingle, n, members_0, members_1)``: n-grams by which two similar sets may meet, the number of sets and a digest of their ids.

    Similar sets share ``2 * percent / (100 + percent)`` of the smaller one at
    least, so the first n-gram that they share has as many of its n-grams from
    there on. An n-gram that comes later in all of its sets decides no pair.
    """
    members = [F.bit_xor(F.xxhash64(F.lit(salt), "doc_id")).alias(f"members_{salt}") for salt in (0, 1)]
    met = sets.select("doc_id", "n_shingles", F.posexplode("first").alias("at", "shingle"))
    early = (100 + percent) * (F.col("n_shingles") - F.col("at")) >= 2 * percent * F.col("n_shingles")
    return met.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.max(early).alias("early"), *members).where("n > 1 AND early").drop("early")


def _crowded(meetings: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """N-grams outside ``frequent`` by which too many sets would meet, the commonest last."""
    rows = meetings.where(F.col("n") > _CROWDED).orderBy("n", "shingle").collect()
    found = np.array([r["shingle"] for r in rows], np.int64).view(np.uint64)
    return found[~np.isin(found, frequent)]


def _document_sets(documents: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Each document's set size, a digest of its set, the n-grams by which it meets others, and its bitmap."""
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]

    def first(shingles: np.ndarray) -> np.ndarray:
        count = len(shingles) - -(-percent * len(shingles) // 100) + 1
        at = np.minimum(np.searchsorted(known, shingles), max(len(known) - 1, 0))
        often = known[at] == shingles if len(known) else np.zeros(len(shingles), bool)
        rare = shingles[~often][:count]
        if len(rare) == count:
            return rare
        return np.concatenate((rare, frequent[np.sort(by_hash[at[often]])][: count - len(rare)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text", _TEXT_BYTES):
            sets = shingle_sets(batch.column("text"), n)
            filled = [len(s) > 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if f else None for s, f in zip(sets, filled, strict=True)], pa.binary()),
                    pa.array([first(s).view(np.int64) if f else None for s, f in zip(sets, filled, strict=True)], pa.list_(pa.int64())),
                    pa.array([bitmap(s).tobytes() if f else None for s, f in zip(sets, filled, strict=True)], pa.binary()),
                ],
                ["doc_id", "n_shingles", "key", "first", "bitmap"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, _SET_SCHEMA)


def _around_hubs(pairs: DataFrame) -> DataFrame:
    """``(hub, block, own, doc_id)``: who is compared with ``b`` of the pairs ``(a, b)``, which is its own first member of each block.

    The partners of one document are spread over blocks, so that no task gets them all.
    """
    crowds = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    block = F.coalesce(F.pmod(F.xxhash64("a"), "blocks"), F.lit(0)).cast("int")
    placed = lookup_join(pairs, crowds, "b", "left").select("a", F.col("b").alias("hub"), block.alias("block"))
    hubs = placed.select("hub", "block", F.lit(True).alias("own"), F.col("hub").alias("doc_id")).distinct()
    return hubs.unionByName(placed.select("hub", "block", F.lit(False).alias("own"), F.col("a").alias("doc_id")))


def _linked(pairs: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sets are similar, by exact intersection.

    Texts move once for each pair: all partners of a document follow it in one
    sorted partition, where only its own set is kept while they pass.
    """
    texts = lookup_join(documents.select("doc_id", "text"), _around_hubs(pairs), "doc_id", "inner")
    rows = texts.repartition("hub", "block").sortWithinPartitions("hub", "block", F.desc("own"))

    def similar(one: np.ndarray, other: np.ndarray) -> bool:
        total = len(one) + len(other)
        if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
            return False
        shared = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * shared >= percent * (total - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kept = None, []
        for batch in by_text_size(batches, "text", _TEXT_BYTES):
            sets = shingle_sets(batch.column("text"), n)
            found = []
            for hub, block, own, doc_id, shingles in zip(*(batch.column(c).to_pylist() for c in ("hub", "block", "own", "doc_id")), sets, strict=True):
                if (hub, block) != now:
                    now, kept = (hub, block), []
                if not own:
                    if any(similar(shingles, s) for s in kept):
                        found.append((doc_id, hub))
                elif not any(np.array_equal(shingles, s) for s in kept):
                    # An id that repeats can have several.
                    kept.append(shingles)
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return rows.select("hub", "block", "own", "doc_id", "text").mapInArrow(run, "a bigint, b bigint")


def _tile_pairs(group: dict[str, np.ndarray], bitmaps: list[bytes], percent: int, closest: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Pairs of one or two blocks that may be similar and aren't connected yet, at least one of each in the tile's own size band.

    Two blocks are compared with each other, a single one with itself. ``closest``
    gives a set with many partners only the one whose bitmap differs least. The
    last result tells whether that left any out.
    """
    sizes, parts, own, ids = group["n"], group["component"], group["own"], group["doc_id"]
    names, which, counts = np.unique(parts, return_inverse=True, return_counts=True)
    if len(names) < 2:
        return ids[:0], ids[:0], False
    if group["left"][0] == group["right"][0]:
        # The largest component's members are compared with all others, never among themselves.
        rows, others = np.flatnonzero(which != counts.argmax()), np.arange(len(ids))
    else:
        rows, others = (np.flatnonzero(group["block"] == group[side]) for side in ("left", "right"))
    words = min(len(b) for b in bitmaps) // 8
    bits = np.stack([folded(np.frombuffer(b, np.uint64), words) for b in bitmaps])
    # Each pair takes its differing bits and a few numbers.
    at_once = max(1, _STEP_BYTES // (8 * (words + 8)))
    across = max(1, min(len(others), math.isqrt(8 * at_once)))
    down = max(1, at_once // across)
    found_a, found_b, left_out = [ids[:0]], [ids[:0]], False
    for at in range(0, len(rows), down):
        some = rows[at : at + down]
        for start in range(0, len(others), across):
            rest = others[start : start + across]
            total = sizes[some][:, None] + sizes[rest][None, :]
            apart = np.bitwise_count(bits[some][:, None, :] ^ bits[rest][None, :, :]).sum(axis=2, dtype=np.int64)
            # Sets that differ in d elements share (total - d) / 2, out of (total + d) / 2.
            may = 100 * (total - apart) >= percent * (total + apart)
            may &= 100 * np.minimum(sizes[some][:, None], sizes[rest][None, :]) >= percent * np.maximum(sizes[some][:, None], sizes[rest][None, :])
            may &= (parts[some][:, None] != parts[rest][None, :]) & (own[some][:, None] | own[rest][None, :])
            if closest and len(many := np.flatnonzero(may.sum(axis=1) > _FEW)):
                nearest = np.where(may[many], apart[many], np.iinfo(np.int64).max).argmin(axis=1)
                may[many] = False
                may[many, nearest] = True
                left_out = True
            i, j = np.nonzero(may)
            found_a.append(ids[some[i]])
            found_b.append(ids[rest[j]])
    return np.concatenate(found_a), np.concatenate(found_b), left_out


def _tiles(sets: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Sets that share one of their first n-grams, in tiles of an n-gram and a size band.

    Close sets share many n-grams. Of all n-grams that the same sets have, one is enough.
    """
    met = sets.select("doc_id", "n_shingles", F.explode("first").alias("shingle"))
    shared = meetings.groupBy("members_0", "members_1").agg(F.min("shingle").alias("shingle")).select("shingle").checkpoint()
    # Similar sets are in one size band or in neighbouring ones.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent)).cast("int")
    tiles = keep_members(met, shared, "shingle").select(
        "shingle", "doc_id", F.col("n_shingles").alias("n"), band.alias("own_band"), F.explode(F.array(band, band + 1)).alias("band")
    )
    return tiles.withColumn("own", F.col("band") == F.col("own_band")).drop("own_band")


def _blocks(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of the tiles with sets of different components, once for each pair of blocks ``(left, right)`` that compares them.

    A tile without a set of its own size band has no pairs, so it is left out.
    A large tile's largest component has blocks of its own, which meet those of
    the other sets but not each other. All its members go along: a set can be
    similar to any single one of them.
    """
    tile = ["shingle", "band"]
    known = tiles.join(sets.select("doc_id", "component"), "doc_id")
    room = F.greatest(F.lit(1), F.least(F.lit(_BLOCK_ROWS), F.floor(4 * _BLOCK_BYTES / F.max("n")))).alias("room")
    mixed = (
        known.groupBy(*tile)
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("rows"), room, F.max("own").alias("own"))
        .where("own AND low < high")
        .select(*tile, "rows", "room")
        .checkpoint()
    )
    single = [F.lit(0).alias(c) for c in ("block", "left", "right")]
    small = lookup_join(known, mixed.where("rows <= room").select(*tile), tile, "left_semi").select(*known.columns, *single)
    large = mixed.where("rows > room")
    if large.isEmpty():
        return small
    crowd = lookup_join(known, large, tile, "inner")
    parts = crowd.groupBy(*tile, "component").agg(F.count(F.lit(1)).alias("members"))
    main = parts.groupBy(*tile).agg(F.max(F.struct("members", "component")).alias("main")).checkpoint()
    # Blocks of the other sets come first, then those of the largest component.
    placed = (
        lookup_join(crowd, main, tile, "inner")
        .withColumn("others", F.ceil((F.col("rows") - F.col("main.members")) / F.col("room")).cast("int"))
        .withColumn("all", F.col("others") + F.ceil(F.col("main.members") / F.col("room")).cast("int"))
        .withColumn("in_main", F.col("component") == F.col("main.component"))
        .withColumn("block", F.expr("cast(if(in_main, others + pmod(xxhash64(doc_id), all - others), pmod(xxhash64(doc_id), others)) as int)"))
    )
    met = F.expr("sequence(0, if(in_main, others, all) - 1)")
    pairs = placed.withColumn("met", F.explode(met))
    return small.unionByName(pairs.select(*known.columns, "block", F.least("block", "met").alias("left"), F.greatest("block", "met").alias("right")))


def _open_pairs(tiles: DataFrame, sets: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs of sets in different components that meet in a tile and whose bitmaps allow similarity.

    ``shingle`` and ``band`` name the tile if it left out other pairs, else they are NULL.
    """

    def compare(table: pa.Table) -> pa.Table:
        group = {c: table[c].to_numpy() for c in ("doc_id", "component", "n", "own", "block", "left", "right")}
        a, b, left_out = _tile_pairs(group, table["bitmap"].to_pylist(), percent, closest)
        tile = [pa.array([table[c][0].as_py() if left_out else None] * len(a), kind) for c, kind in (("shingle", pa.int64()), ("band", pa.int32()))]
        return pa.table([pa.array(np.maximum(a, b), pa.int64()), pa.array(np.minimum(a, b), pa.int64()), *tile], ["a", "b", "shingle", "band"])

    rows = _blocks(tiles, sets).join(sets.select("doc_id", "bitmap"), "doc_id")
    return rows.groupBy("shingle", "band", "left", "right").applyInArrow(compare, "a bigint, b bigint, shingle bigint, band int").distinct()


def _with_component(sets: DataFrame, found: DataFrame) -> DataFrame:
    """Adds each set's ``component``, its own id where ``found`` has no other."""
    joined = lookup_join(sets, found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def similar_groups(documents: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the group of documents that links connect, named by its smallest id.

    A document's set holds its distinct runs of ``n`` words with A-Z in lower
    case, or all of its words as one run if it has fewer. Two documents link
    when they share at least ``percent`` per cent of the runs that either
    holds. Null texts and texts without words have an empty set, size 0 and no
    links, and rows without ``doc_id`` have no group. If an id repeats with
    other texts, its documents are one group. Further columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    frequent = _frequent(documents, n)
    while True:
        all_sets = _document_sets(documents, n, percent, frequent).checkpoint()
        sets = (
            all_sets.where(F.col("key").isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("key")
            .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "first", "bitmap")])
            .checkpoint()
        )
        meetings = _meetings(sets, percent).checkpoint()
        crowded = _crowded(meetings, frequent)
        if not len(crowded):
            break
        frequent = np.concatenate((crowded, frequent))
    # Close copies nearly always share one of their very first n-grams: link each to the smallest id that has it.
    met = sets.select("doc_id", "n_shingles", F.explode(F.slice("first", 1, _FIRST_MEETINGS)).alias("shingle"))
    hubs = met.groupBy("shingle").agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    like_size = 100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles")
    near = lookup_join(met, hubs, "shingle", "inner").where(like_size & (F.col("doc_id") != F.col("hub.doc_id")))
    pairs = near.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct().checkpoint()
    links = _linked(pairs, documents, n, percent).checkpoint()
    bitmaps = sets.select("doc_id", "bitmap")
    tiles = _tiles(sets, meetings, percent).checkpoint()
    # One link connects a set to a whole component, so of many partners the likeliest is tried before all others.
    likely = _open_pairs(tiles, _with_component(bitmaps, components(links)), percent, closest=True).checkpoint()
    links = links.unionByName(_linked(likely.select("a", "b").distinct(), documents, n, percent)).checkpoint()
    unfinished = keep_members(tiles, likely.select("shingle", "band").dropna(), ["shingle", "band"])
    others = _open_pairs(unfinished, _with_component(bitmaps, components(links)), percent, closest=False).select("a", "b").distinct().checkpoint()
    links = links.unionByName(_linked(others, documents, n, percent))
    grouped = _with_component(sets.select("key", "doc_id"), components(links)).select("key", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return all_sets.join(grouped, "key", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
