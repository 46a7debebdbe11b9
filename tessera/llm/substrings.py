"""Removal of passages that an earlier document already has.

Each run of ``n`` words is filed under its smallest inner 4-gram by hash, so equal
runs meet wherever they stand. Neighbouring runs mostly share that anchor and
travel as one passage. Passages whose anchor is in one document only can't
repeat and are dropped first. The others are indexed in shards by anchor: an
FM-index of each shard finds, for every run, the earliest document that has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import by_text_size
from tessera.llm.fm_index import PassageIndex
from tessera.llm.words import full_runs, hash_spans, sequence_hashes, text_bytes, word_hashes, word_spans
from tessera.operators.joins import lookup_join
from tessera.sources.tables import checkpoint_root, read_table

RUN_WORDS = 13
_ANCHOR_WORDS = 4
# Passages of one index shard; it ends with the anchor that reaches this many.
_SHARD_PASSAGES = 50_000
# An anchor with more than this share of all passages, and more than the least number, files each run by its own hash.
_DENSE_SHARE, _DENSE_LEAST = 1 / 20_000, 10_000
# Bytes of text cut into passages at once, unless a single text is longer; passages overlap, so together they are longer.
_CUT_BYTES = 500_000
# Anchors and removed spans up to this size are sent to every task instead of sorting the texts by them.
_LOOKUP_ROWS, _LOOKUP_BYTES = 5_000_000, 192 << 20
_SPACE = 0x20


def _passages(
    words: np.ndarray, firsts: np.ndarray, n: int, dense: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first run, number of runs, and whether the anchor is dense, of every passage of a batch of texts.

    Runs whose anchor is in ``dense`` (sorted) are passages of their own, under their own hash.
    """
    inner = sequence_hashes(words, _ANCHOR_WORDS)
    least, width, count = inner, 1, n - _ANCHOR_WORDS + 1
    while width < count and len(least):
        step = min(width, count - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    runs = np.flatnonzero(full_runs(firsts, n))
    if not len(runs):
        return np.zeros(0, np.uint64), runs, runs, np.zeros(0, bool)
    anchors = least[runs]
    new = np.ones(len(runs), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (runs[1:] != runs[:-1] + 1)
    often = np.zeros(len(runs), bool)
    if len(dense):
        often = dense[np.minimum(np.searchsorted(dense, anchors), len(dense) - 1)] == anchors
        anchors = np.where(often, sequence_hashes(words, n)[runs], anchors)
        new |= often
    # Periodic text keeps one anchor for long; passages stay short all the same.
    places = np.arange(len(runs))
    new |= (places - np.maximum.accumulate(np.where(new, places, 0))) % count == 0
    starts = np.flatnonzero(new)
    return anchors[starts], runs[starts], np.diff(np.append(starts, len(runs))), often[starts]


def _anchors(texts: DataFrame, n: int) -> DataFrame:
    """Anchors with the lowest and highest document that has them, and how many passages do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            words, firsts = word_hashes(batch.column("text"))
            anchors, runs, _, _ = _passages(words, firsts, n, np.zeros(0, np.uint64))
            docs = batch.column("doc_id").to_numpy()[np.searchsorted(firsts, runs, side="right") - 1]
            order = np.lexsort((docs, anchors))
            anchors, docs = anchors[order], docs[order]
            starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)])
            ends = np.append(starts[1:], len(anchors)) if len(starts) else starts
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[starts].view(np.int64)), pa.array(docs[starts]), pa.array(docs[ends - 1]), pa.array(ends - starts)],
                ["anchor", "low", "high", "n"],
            )

    found = texts.mapInArrow(run, "anchor bigint, low bigint, high bigint, n bigint")
    return found.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and the byte at which each word then starts (one more than words)."""
    at = np.concatenate(([0], np.cumsum(ends - starts + 1)))
    take = np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts + 1)
    out = np.append(data, np.uint8(_SPACE))[np.minimum(take, len(data))]
    out[at[1:] - 1] = _SPACE
    return out, at


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values cut from one run of bytes; they may overlap."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)])


def _passage_rows(texts: DataFrame, n: int, dense: np.ndarray) -> DataFrame:
    """Every passage of every text: document, place of its first word, anchor and words, and whether it is a run with a dense anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text", _CUT_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            starts, ends, firsts = word_spans(data, bounds)
            anchors, runs, counts, alone = _passages(hash_spans(data, starts, ends), firsts, n, dense)
            doc = np.searchsorted(firsts, runs, side="right") - 1
            joined, at = _joined_words(data, starts, ends)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(batch.column("doc_id").to_numpy()[doc]),
                    pa.array((runs - firsts[doc]).astype(np.int32)),
                    pa.array(anchors.view(np.int64)),
                    _slices(joined, at[runs], at[runs + counts + n - 1] - 1) if len(runs) else pa.array([], pa.binary()),
                    pa.array(alone),
                ],
                ["doc_id", "first", "anchor", "words", "alone"],
            )

    return texts.mapInArrow(run, "doc_id bigint, first int, anchor bigint, words binary, alone boolean")


def _earliest(passages: DataFrame, n: int) -> DataFrame:
    """For each run of distinct passages ``(anchor, words, key, low)`` the earliest document that has it."""

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, firsts = word_hashes(batch.column("words").cast(pa.string()))
        lengths = np.diff(firsts)
        least = PassageIndex(words, lengths, batch.column("low").to_numpy(), n).least_labels(words, lengths)
        offsets = np.concatenate(([0], np.cumsum(lengths - n + 1))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("anchor"), batch.column("key"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(least))], ["anchor", "key", "earliest"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _SHARD_PASSAGES:
                whole = pa.concat_batches(held)
                anchors = whole.column("anchor").to_numpy()
                # The last anchor may go on in the next batch.
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield search(whole.slice(0, cut))
                held = [whole.slice(cut)]
        if held and sum(b.num_rows for b in held):
            yield search(pa.concat_batches(held))

    ordered = passages.select("anchor", "words", "key", "low").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "anchor bigint, key bigint, earliest array<bigint>")


def _removed_spans(found: DataFrame, n: int) -> DataFrame:
    """Spans ``[start, end)`` of words to remove, for each document, from passages with their runs' earliest documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("earliest")
            counts = lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            docs = batch.column("doc_id").to_numpy()
            repeats = np.flatnonzero(lists.flatten().to_numpy() < docs[row])
            row, place = row[repeats], place[repeats]
            new = np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1))[: len(row)]
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(row))[: len(starts)] - 1
            first = batch.column("first").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[row[starts]]), pa.array(first[row[starts]] + place[starts]), pa.array(first[row[ends]] + place[ends] + n)],
                ["doc_id", "start", "end"],
            )

    spans = found.select("doc_id", "first", "earliest").mapInArrow(run, "doc_id bigint, start bigint, end bigint")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _without_spans(rows: DataFrame, n: int) -> DataFrame:
    """Texts of rows ``(doc_id, text, copied, spans)`` without the words of their spans; copied ones of ``n`` words or more go whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts, ends, firsts = word_spans(data, bounds)
            change = np.zeros(len(starts) + 1, np.int64)
            for at, end, spans in zip(firsts[:-1], firsts[1:], batch.column("spans").to_pylist(), strict=True):
                for span in spans or ():
                    change[min(at + span["start"], end)] += 1
                    change[min(at + span["end"], end)] -= 1
            kept = np.cumsum(change)[:-1] == 0
            counts = np.diff(firsts)
            copied = batch.column("copied").to_numpy(zero_copy_only=False).astype(bool) & (counts >= n)
            kept &= ~np.repeat(copied, counts)
            kept_before = np.concatenate(([0], np.cumsum(kept)))[firsts]
            joined, at = _joined_words(data, starts[kept], ends[kept])
            texts = _slices(joined, at[kept_before[:-1]], np.maximum(at[kept_before[1:]] - 1, at[kept_before[:-1]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(counts - np.diff(kept_before)), texts.cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def without_repeats(documents: DataFrame, n: int = RUN_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: texts without the passages that a document with a smaller id has.

    A word goes if it is in a run of ``n`` words that also starts in such a
    document. All runs are judged on the texts as given. ``kept`` holds the
    other words with single spaces between them. Null texts have no words, and
    texts of fewer than ``n`` words stay whole, as do rows without ``doc_id``. Rows
    that share an id should be equal: they lose the same words. Further columns
    are ignored. ``n`` is 5 or more.
    """
    spark = documents.sparkSession
    stored = f"{checkpoint_root(spark)}/passages-{uuid.uuid4().hex}"
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # A later copy of a whole text goes whole and tells nothing new about others.
    digest = F.sha2("text", 256)
    known = documents.where(F.col("doc_id").isNotNull())
    same = known.where(F.length("text") > n).groupBy(digest.alias("digest")).agg(F.min("doc_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = lookup_join(documents.select("doc_id", digest.alias("digest")), same, "digest", "inner")
    copies = marked.where(F.col("doc_id") > F.col("original")).select("doc_id", F.lit(True).alias("copied")).distinct().checkpoint()
    texts = lookup_join(known, copies, "doc_id", "left_anti", _LOOKUP_ROWS, _LOOKUP_BYTES)

    anchors = _anchors(texts, n).where("low < high").checkpoint()
    total = anchors.agg(F.sum("n")).first()[0] or 0
    dense = anchors.where(F.col("n") > max(_DENSE_LEAST, total * _DENSE_SHARE)).select("anchor").collect()
    dense_anchors = np.sort(np.array([r["anchor"] for r in dense], np.int64).view(np.uint64))
    repeated = anchors.select("anchor", F.lit(True).alias("repeated"))
    passages = lookup_join(_passage_rows(texts, n, dense_anchors), repeated, "anchor", "left", _LOOKUP_ROWS, _LOOKUP_BYTES)
    passages = passages.where(F.col("alone") | F.col("repeated")).drop("alone", "repeated")
    passages.withColumn("key", F.xxhash64("words")).write.parquet(stored)
    passages = spark.read.parquet(stored)

    distinct = passages.groupBy("anchor", "words", "key").agg(F.min("doc_id").alias("low"))
    found = passages.select("doc_id", "first", "anchor", "key").join(_earliest(distinct, n), ["anchor", "key"])
    spans = _removed_spans(found, n).checkpoint()
    rows = lookup_join(documents, spans, "doc_id", "left", _LOOKUP_ROWS, _LOOKUP_BYTES)
    rows = lookup_join(rows, copies, "doc_id", "left", _LOOKUP_ROWS, _LOOKUP_BYTES)
    return _without_spans(rows.select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "spans"), n)


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one already has in passages of 13 words or more, and a hash of the rest."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
