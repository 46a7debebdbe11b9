"""Exact top-k search by inner product, in tiles of queries and candidates.

Queries and candidates are hashed into blocks of bounded size. Each pair of
blocks is one tile: a task multiplies the two matrices and keeps every query's
k best candidates of that tile. The short lists are then merged as a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Rows of a block, and the scores held at once while a tile is worked off.
QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 65_536
_SCORES_AT_ONCE = 4_000_000
# Short lists merged by one step of the tree.
_FAN_IN = 32
# Integers up to here are exact as doubles.
_EXACT = 2**53

_TILE_SCHEMA = "query_id bigint, shard int, score bigint, vec_id bigint"


def quantized(vector: str | Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector is null or has a null or non-finite component."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; short ones end in zeros, which add nothing to a product."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _largest(m: np.ndarray) -> int:
    return max(abs(int(m.max(initial=0))), abs(int(m.min(initial=0))))


def _tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best candidates of one tile."""
    out_ids, out_scores, out_vecs = [], [], []
    width = max(
        (max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (queries, candidates)), default=0
    )
    ids = candidates["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    right = _matrix(candidates["vector"], width)[order]
    left = _matrix(queries["vector"], width)
    query_ids = queries["id"].to_numpy()
    small = _largest(left) * _largest(right) * max(width, 1) < _EXACT
    kind = np.float64 if small else object
    right = right.astype(kind).T
    step = max(1, _SCORES_AT_ONCE // max(len(ids), 1))
    for at in range(0, len(query_ids) if len(ids) else 0, step):
        scores = left[at : at + step].astype(kind) @ right
        for query, row in zip(query_ids[at : at + step], scores, strict=True):
            found = np.flatnonzero(ids != query)
            if len(found) > k:
                # All that tie with the last stay for now.
                others = row[found]
                found = found[others >= np.partition(others, len(found) - k)[len(found) - k]]
            # Candidates are in ascending order of id, which a stable sort keeps among ties.
            best = found[np.argsort(-row[found], kind="stable")[:k]]
            out_ids.append(np.full(len(best), query))
            out_scores.append(np.array([int(x) for x in row[best]], dtype=np.int64))
            out_vecs.append(ids[best])
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    vecs = join(out_vecs)
    shard = int(candidates["shard"][0].as_py()) if candidates.num_rows else 0
    return pa.table(
        {
            "query_id": pa.array(join(out_ids), pa.int64()),
            "shard": pa.array(np.full(len(vecs), shard), pa.int32()),
            "score": pa.array(join(out_scores), pa.int64()),
            "vec_id": pa.array(vecs, pa.int64()),
        }
    )


def _blocked(df: DataFrame, blocks: int, others: int, own: str, other: str) -> DataFrame:
    """Rows with their block number, once for every block of the other side."""
    return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, ties to smaller ids.

    Both tables hold ``id`` (bigint) and ``vector`` (array<bigint>); further
    columns are ignored. Rows with a null id or vector take no part. Vectors of
    unequal length are compared as if the shorter ended in zeros. A candidate
    with the query's own id is left out. A repeated candidate row is listed each
    time; if a query's id repeats, its smallest vector counts. With fewer than
    ``k`` candidates all are listed, and with none the query has no row.
    """
    clean = [d.select(F.col("id").cast("bigint").alias("id"), "vector").dropna() for d in (queries, candidates)]
    clean[0] = clean[0].groupBy("id").agg(F.min("vector").alias("vector"))
    n_queries, n_candidates = (d.count() for d in clean)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n_queries / query_block))
    shards = max(1, math.ceil(n_candidates / candidate_block), min(cores, n_candidates // 1_000))
    left = _blocked(clean[0], blocks, shards, "block", "shard")
    right = _blocked(clean[1], shards, blocks, "shard", "block")

    def tile(one: pa.Table, other: pa.Table) -> pa.Table:
        return _tile(one, other, k)

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(tile, _TILE_SCHEMA)
    hit = F.struct((-F.col("score")).alias("order"), "vec_id", "score")
    lists = found.groupBy("query_id", "shard").agg(F.sort_array(F.collect_list(hit)).alias("best"))
    while shards > 1:
        shards = math.ceil(shards / _FAN_IN)
        lists = (
            lists.groupBy("query_id", F.floor(F.col("shard") / _FAN_IN).alias("shard"))
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        )
    ranked = lists.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` most similar other vectors of each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), quantized("embedding").alias("vector")
    )
    return top_k(vectors.where(F.col("id") % every == 0), vectors, k)
