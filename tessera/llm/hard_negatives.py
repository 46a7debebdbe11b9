"""Hard negatives for contrastive training: rows of another label that score nearly as high as a true match.

Every vector is stored with a summary: the mean and the deviation of its
segments, at a few segment lengths. The inner product of two vectors is at most
the product of their segments' means plus that of their deviations, and at least
the one minus the other. A search first bounds all scores with the coarsest
segments, refines the bounds of what is left with finer ones, and computes exact
scores for the rest only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import checkpoint_root

# Segments of a vector at each step of refinement.
SEGMENTS = (1, 4, 16)
# Rows of a block, and the scores worked on at once within a pair of blocks.
ANCHOR_BLOCK = 4_096
ROW_BLOCK = 65_536
_SCORES_AT_ONCE = 1_000_000
# Integers up to here are exact as doubles.
_EXACT = 2**53
# Relative rounding error that the bounds allow for.
_ROUNDING = 1e-9

_STORED = "id bigint, label bigint, vector array<bigint>, summary array<double>"


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def segment_summaries(vectors: np.ndarray) -> np.ndarray:
    """For each of ``SEGMENTS``: the means, then the deviations of all segments, both times the root of the segment's length."""
    parts = []
    width = vectors.shape[1]
    for count in SEGMENTS:
        starts = np.unique(np.linspace(0, width, count, endpoint=False).astype(np.int64))
        lengths = np.diff(np.append(starts, width))
        means = np.add.reduceat(vectors.astype(np.float64), starts, axis=1) / lengths
        apart = vectors - np.repeat(means, lengths, axis=1)
        parts += [means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, starts, axis=1))]
    return np.concatenate(parts, axis=1)


def with_summaries(rows: DataFrame) -> DataFrame:
    """Stores ``(id, label, vector)`` with segment summaries; one row for each id, and short vectors end in zeros."""
    checkpoint_root(rows.sparkSession)
    clean = rows.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector").dropna()
    once = clean.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    width = clean.agg(F.max(F.size("vector"))).first()[0] or 1

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _rows(batch.column("vector"))
                summaries = segment_summaries(vectors)
                lists = pa.array(list(summaries), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "vector", "summary"])

    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector")))
    return once.withColumn("vector", padded).mapInArrow(summarize, _STORED).checkpoint()


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k``-th largest value, or minus infinity if it has fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k]


class Tile:
    """Scores of some anchors with some rows, bounded by segments before they are computed."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        order = np.argsort(rows["id"].to_numpy(), kind="stable")
        self.anchor_ids, self.ids = anchors["id"].to_numpy(), rows["id"].to_numpy()[order]
        self.anchor_labels, self.labels = anchors["label"].to_numpy(), rows["label"].to_numpy()[order]
        self._left, self._right = _rows(anchors["vector"]), _rows(rows["vector"])[order]
        self._left_summary, self._right_summary = _rows(anchors["summary"]), _rows(rows["summary"])[order]
        most = [int(np.abs(m).max(initial=0)) for m in (self._left, self._right)]
        self._kind = np.float64 if most[0] * most[1] * self._left.shape[1] < _EXACT else object
        self.step = max(1, _SCORES_AT_ONCE // len(self.ids))

    def found(
        self, at: int, allowed: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows left for the anchors from ``at`` on, which pairs are left, and exact scores of all of them.

        ``wanted`` takes the allowed pairs and the lower and upper bounds of their
        scores, and returns the pairs that may still be in the result.
        """
        some = slice(at, at + len(allowed))
        left, columns = self._left_summary[some], np.arange(len(self.ids))
        low, high = np.full(allowed.shape, -np.inf), np.full(allowed.shape, np.inf)
        start, width = 0, self._left.shape[1]
        for count in SEGMENTS:
            count = min(count, width)
            means, ends = slice(start, start + count), slice(start + count, start + 2 * count)
            right = self._right_summary[columns]
            middle, spread = left[:, means] @ right[:, means].T, left[:, ends] @ right[:, ends].T
            spread += 1 + _ROUNDING * (np.abs(middle) + spread)
            np.maximum(low, middle - spread, out=low)
            np.minimum(high, middle + spread, out=high)
            allowed = wanted(allowed, low, high)
            still = allowed.any(axis=0)
            columns, allowed, low, high = columns[still], allowed[:, still], low[:, still], high[:, still]
            start += 2 * count
        scores = self._left[some].astype(self._kind) @ self._right[columns].astype(self._kind).T
        return columns, allowed, scores


def _best(found: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of the found places with the highest scores; places are in order of id, which settles ties."""
    return found[np.argsort(-scores[found], kind="stable")[:k]]


def _table(columns: dict[str, list]) -> pa.Table:
    return pa.table({name: pa.array([int(x) for x in values], pa.int64()) for name, values in columns.items()})


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    out: dict[str, list] = {"id": [], "positive_id": [], "positive_score": []}
    if anchors.num_rows and rows.num_rows:
        tile = Tile(anchors, rows)

        def wanted(allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return allowed & (high >= _kth_largest(np.where(allowed, low, -np.inf), k)[:, None])

        for at in range(0, len(tile.anchor_ids), tile.step):
            some = slice(at, at + tile.step)
            own = (tile.anchor_labels[some, None] == tile.labels) & (tile.anchor_ids[some, None] != tile.ids)
            columns, left, scores = tile.found(at, own, wanted)
            for anchor, pairs, row in zip(tile.anchor_ids[some], left, scores, strict=True):
                best = _best(np.flatnonzero(pairs), row, k)
                out["id"] += [anchor] * len(best)
                out["positive_id"] += tile.ids[columns[best]].tolist()
                out["positive_score"] += row[best].tolist()
    return _table(out)


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, percent: int) -> pa.Table:
    out: dict[str, list] = {"anchor_id": [], "positive_id": [], "negative_id": [], "positive_score": [], "negative_score": []}
    if anchors.num_rows and rows.num_rows:
        tile = Tile(anchors, rows)
        positives = anchors["positives"].to_pylist()
        most = max(map(len, positives))
        # The scores of each anchor's positives; anchors with fewer repeat their last.
        tops = np.array([[p["positive_score"] for p in some] + [some[-1]["positive_score"]] * (most - len(some)) for some in positives], float)
        for at in range(0, len(tile.anchor_ids), tile.step):
            some = slice(at, at + tile.step)

            def wanted(allowed: np.ndarray, low: np.ndarray, high: np.ndarray, tops: np.ndarray = tops[some]) -> np.ndarray:
                left = np.zeros_like(allowed)
                for top in tops.T:
                    top, least = top[:, None] + 1, percent * top[:, None] / 100 - 1
                    inside = allowed & (low >= least + 2) & (high <= top - 2)
                    reached = _kth_largest(np.where(inside, low, -np.inf), k)[:, None]
                    left |= allowed & (low <= top) & (high >= np.maximum(least, reached))
                return left

            others = tile.anchor_labels[some, None] != tile.labels
            columns, left, scores = tile.found(at, others, wanted)
            for anchor, matches, pairs, row in zip(tile.anchor_ids[some], positives[some], left, scores, strict=True):
                for match in matches:
                    score = match["positive_score"]
                    near = pairs & (percent * score <= 100 * row) & (row <= score)
                    best = _best(np.flatnonzero(near), row, k)
                    out["anchor_id"] += [anchor] * len(best)
                    out["positive_id"] += [match["positive_id"]] * len(best)
                    out["negative_id"] += tile.ids[columns[best]].tolist()
                    out["positive_score"] += [score] * len(best)
                    out["negative_score"] += row[best].tolist()
    return _table(out)


def _tiled(anchors: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What a search finds in every pair of a block of anchors and a block of rows."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_rows = rows.count()
    blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    shards = max(1, math.ceil(n_rows / ROW_BLOCK), min(cores, n_rows // 1_000))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", block(blocks)).withColumn("shard", every(shards)).groupBy("block", "shard")
    right = rows.withColumn("shard", block(shards)).withColumn("block", every(blocks)).groupBy("block", "shard")
    return left.cogroup(right).applyInArrow(search, schema)


def _first(found: DataFrame, k: int, of: list[str], score: str, item: str) -> DataFrame:
    """The ``k`` rows with the highest score of each group, ties to smaller items, with their ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.desc(score), item)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor.

    ``rows`` hold ``id``, ``label`` and an integer ``vector``; ``is_anchor``
    picks the anchors by these columns. Scores are inner products. An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores. The negatives of each are the ``negatives`` rows of other labels
    that score highest without scoring above the positive or below ``percent``
    per cent of its score. Ties go to smaller ids. An anchor without positives,
    and a positive without negatives, has no row.

    Rows with a null id, label or vector take no part. An id counts once, with
    its smallest label and vector. Shorter vectors are compared as if they ended
    in zeros. Further columns are ignored.
    """
    stored = with_summaries(rows)
    anchors = stored.where(is_anchor)
    schema = "id bigint, positive_id bigint, positive_score bigint"
    matches = _tiled(anchors, stored, lambda a, b: _positives(a, b, positives), schema)
    lists = (
        _first(matches, positives, ["id"], "positive_score", "positive_id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    matched = anchors.join(lists, "id").checkpoint()
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    found = _tiled(matched, stored, lambda a, b: _negatives(a, b, negatives, percent), schema)
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
