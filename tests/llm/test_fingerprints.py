import random

from tessera.llm.fingerprints import add_fingerprints, add_likeness


def test_likeness_follows_shared_text(spark):
    """Random words made up for the test."""
    rnd = random.Random(2)
    text = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(1, 9))) for _ in range(n))
    a, b = text(500), text(500)
    pairs = [(a, a), (a, b), (a, a[: len(a) // 2] + b[: len(a) // 2]), (a, b[:999] + a), ("", None), ("", a), ("é", "é"), ("é", "e"), (text(50_000), a)]
    pairs.append((a, a[: len(a) // 2] + b[:100] + a[len(a) // 2 :]))
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, one string, two string")
    marked = add_fingerprints(rows, {"one": "f1", "two": "f2"})
    near = [r["near"] for r in add_likeness(marked, "f1", {"f2": "near"}).orderBy("doc_id").collect()]
    assert near[0] == near[4] == near[6] == 1 and near[5] == near[7] == 0
    assert near[1] < 0.1 and 0.3 < near[2] < 0.7 and near[3] > 0.6 and near[8] < 0.1
    assert near[9] > 0.8
    assert add_fingerprints(rows.limit(0), {"one": "f1"}).count() == 0
