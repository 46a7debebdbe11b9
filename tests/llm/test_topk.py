import random

from pyspark.sql import functions as F

from tessera.llm.topk import quantized, top_k


def _expected(queries, candidates, k):
    out = set()
    for q, v in queries:
        scores = sorted((-sum(x * y for x, y in zip(v, w)), c) for c, w in candidates if c != q)
        out |= {(q, i + 1, c, -s) for i, (s, c) in enumerate(scores[:k])}
    return out


def test_matches_brute_force_over_many_tiles(spark):
    """Ties, equal vectors, vectors of other lengths, and products beyond exact doubles."""
    rnd = random.Random(3)
    rows = [(i, [rnd.randrange(-3, 4) for _ in range(4)]) for i in range(300)]
    rows += [(300, []), (301, [1]), (302, [2**31, 1, 0, 0]), (303, [2**31, 2, 0, 0])]
    schema = "id long, vector array<long>, shard string"
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(None, [1, 1, 1, 1], "x"), (999, None, "x")], schema)
    queries = [r for r in rows if r[0] % 10 == 0 or r[0] > 300]
    found = top_k(table.where("id % 10 = 0 or id > 300"), table, 5, query_block=10, candidate_block=7)
    assert {tuple(r) for r in found.collect()} == _expected(queries, rows, 5)


def test_few_and_no_candidates(spark):
    two = spark.createDataFrame([(1, [1]), (2, [5])], "id long, vector array<long>")
    assert {tuple(r) for r in top_k(two, two, 5).collect()} == {(1, 1, 2, 5), (2, 1, 1, 5)}
    assert top_k(two, two.limit(0), 5).count() == 0 == top_k(two.limit(0), two, 5).count()


def test_quantized_vectors(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(quantized(F.col("v"))).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, []]


def test_repeated_ids(spark):
    """Rows that share the query's id don't take the place of others, and a repeated query has one list."""
    rows = [(1, [9])] * 3 + [(i, [i]) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    for block in (100, 3):
        found = top_k(table.where("id = 1"), table, 5, candidate_block=block).orderBy("rank").collect()
        assert [tuple(r) for r in found] == [(1, rank, 9 - rank, 9 * (9 - rank)) for rank in range(1, 6)]
