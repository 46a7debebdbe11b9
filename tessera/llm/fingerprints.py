"""Document fingerprints from closed syncmers.

A run of K bytes is a closed syncmer when the smallest of its inner runs of S
bytes, by hash, is its first or last. That depends on the run alone, so a
passage gives the same anchors wherever it stands. A fingerprint keeps the
anchors with the smallest hashes, with their places in the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import by_text_size, with_column
from tessera.llm.words import hash_spans, mix, text_bytes

K, S = 12, 8
ANCHORS = 96
_ANCHOR = np.dtype([("hash", ">u4"), ("place", ">u4")])


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every closed syncmer of a run of bytes."""
    count = len(data) - K + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    eights = np.ndarray(len(data) - S + 1, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    inner = mix(eights)
    least, width = inner, 1
    while width < K - S + 1:
        step = min(width, K - S + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = np.flatnonzero((least == inner[:count]) | (least == inner[K - S : K - S + count]))
    return mix(inner[places] ^ (inner[places + K - S] >> np.uint64(1))), places


def fingerprint(anchors: np.ndarray, places: np.ndarray) -> str:
    """The first places of the ``ANCHORS`` smallest distinct hashes, as hexadecimal text."""
    if len(anchors) > 4 * ANCHORS:
        few = np.argpartition(anchors, 2 * ANCHORS)[: 2 * ANCHORS]
        if len(np.unique(anchors[few])) >= ANCHORS:
            edge = np.unique(anchors[few])[ANCHORS - 1]
            few = np.flatnonzero(anchors <= edge)
            anchors, places = anchors[few], places[few]
    _, firsts = np.unique(anchors, return_index=True)
    kept = firsts[:ANCHORS]
    out = np.zeros(len(kept), _ANCHOR)
    out["hash"] = anchors[kept] >> np.uint64(32)
    out["place"] = places[kept]
    return out.tobytes().hex()


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, bounds = text_bytes(texts)
    found, places = syncmers(data)
    # Syncmers that reach into the next text don't count.
    ends = np.searchsorted(places, bounds[1:] - K, side="right")
    starts = np.searchsorted(places, bounds[:-1])
    out = []
    for a, b, start, end in zip(starts, ends, bounds[:-1], bounds[1:], strict=True):
        if b > a:
            out.append(fingerprint(found[a:b], places[a:b] - start))
        elif end > start:
            out.append(fingerprint(hash_spans(data, np.array([start]), np.array([end])), np.zeros(1, np.int64)))
        else:
            out.append("")
    return pa.array(out, pa.string())


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces text columns by their fingerprints: ``columns`` maps each text column to the new column's name.

    Equal texts have equal fingerprints. An empty or null text has an empty one.
    A text too short for a syncmer has itself as its only anchor.
    """
    kept = [c for c in df.columns if c not in columns and c not in columns.values()]
    schema = df.select(*kept, *[F.lit("").alias(new) for new in columns.values()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_text_size(iter([whole]), next(iter(columns)), 2_000_000):
                out = batch.select(kept)
                for text, new in columns.items():
                    out = with_column(out, new, _fingerprints(batch.column(text)))
                yield out

    return df.mapInArrow(run, schema)


def likeness(one: str, other: str) -> float:
    """Share of anchors, 0 to 1, that two fingerprints have in common and in the same order.

    Only hashes up to the smaller of both largest kept ones count, since above it one side lacks
    anchors that its text may have. Two empty texts are alike.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x or ""), _ANCHOR) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    full = [x["hash"][-1] for x in (a, b) if len(x) == ANCHORS]
    if full:
        a, b = a[a["hash"] <= min(full)], b[b["hash"] <= min(full)]
    _, i, j = np.intersect1d(a["hash"], b["hash"], return_indices=True)
    if not len(i):
        return 0.0
    # The last places of the earliest ending chains of each length.
    chains: list[int] = []
    for place in b["place"][j][np.argsort(a["place"][i])].tolist():
        at = bisect_left(chains, place)
        chains[at : at + 1] = [place]
    return 2 * len(chains) / (len(a) + len(b))


def add_likeness(df: DataFrame, one: str, others: dict[str, str]) -> DataFrame:
    """Adds how alike the fingerprint ``one`` is to others: ``others`` maps each of their columns to the new column's name."""
    schema = df.select("*", *[F.lit(0.0).alias(new) for new in others.values()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(one).to_pylist()
            out = batch
            for other, new in others.items():
                found = [likeness(x or "", y or "") for x, y in zip(own, batch.column(other).to_pylist(), strict=True)]
                out = with_column(out, new, pa.array(found, pa.float64()))
            yield out

    return df.mapInArrow(run, schema)
