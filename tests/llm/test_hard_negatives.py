import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<long>, summary string"


def _expected(rows, anchors, k=5, percent=80):
    once = {}
    for i, label, vector in rows:
        if None not in (i, label, vector):
            once[i] = min(once.get(i, (label, vector)), (label, vector))
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for a in anchors:
        if a not in once:
            continue
        label, vector = once[a]
        scores = sorted(((-product(vector, v), i, other) for i, (other, v) in once.items() if i != a))
        for score, positive, _ in [s for s in scores if s[2] == label][:k]:
            near = [s for s in scores if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score]
            out += [(a, positive, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(near[:k])]
    return sorted(out)


def _vectors(n, width, seed):
    random = np.random.default_rng(seed)
    centres = random.integers(-60, 60, (4, width))
    return [(i, int(i % 3), (centres[i % 4] + random.integers(-25, 25, width)).tolist()) for i in range(n)]


@pytest.mark.parametrize("width", [1, 3, 24, 64])
def test_equals_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(mining, "ROW_BLOCK", 90)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 20)
    rows = _vectors(300, width, width)
    # Ties, a repeated id, short and null vectors and null labels.
    rows += [(1000 + i, i % 3, rows[i][2]) for i in range(20)]
    rows += [rows[10], (10, 2, rows[11][2]), (2000, 1, rows[0][2][:1]), (2010, 1, None), (2020, None, rows[0][2]), (None, 1, rows[0][2]), (2030, 1, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = mining.hard_negatives(frame, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == _expected(rows, range(0, 3000, 10))


def test_large_numbers_and_no_rows(spark):
    rows = [(i, i % 2, [2**29 + i, 2**29 + 3 - i]) for i in range(12)]
    small = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, mining.hard_negatives(small, F.col("id").isin(0, 5)).collect())) == _expected(rows, [0, 5])
    assert mining.hard_negatives(small.limit(0), F.col("id") == 0).count() == 0


def test_bounds_hold_all_scores():
    random = np.random.default_rng(1)
    a, b = random.integers(-200, 200, (30, 37)), random.integers(-200, 200, (40, 37))
    exact, start = a @ b.T, 0
    one, other = mining.segment_summaries(a), mining.segment_summaries(b)
    for count in mining.SEGMENTS:
        middle = one[:, start : start + count] @ other[:, start : start + count].T
        spread = one[:, start + count : start + 2 * count] @ other[:, start + count : start + 2 * count].T
        assert (np.abs(exact - middle) <= spread + 1e-6).all()
        start += 2 * count
