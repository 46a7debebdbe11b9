from collections import defaultdict

from tessera.llm.mixture import apportion, mix_sources


def test_mix_keeps_to_targets(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", "c", None, "é"][i % 5 if i % 3 else 0], 1) for i in range(900)]
    rows += [(1000, None, "a", 1), (1001, "", "empty", 1), (1002, "one\u00a0word", "tiny", 1), (1003, "long " * 9_000, "b", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target int").repartition(3)
    found = mix_sources(documents, [3, 1, 2]).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        targets[s] = r["target"]
    total = sum(sizes.values())
    # The same targets by repeated resharing.
    names = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    expected, full = {}, set()
    while True:
        left = 1.5 * total - sum(2 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        expected = {s: 2 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and expected[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for s in names:
        assert abs(targets[s] - expected[s]) < 1e-6 * total
        assert abs(taken[s] - targets[s]) <= 16
    assert sorted(map(tuple, mix_sources(documents.repartition(7), [3, 1, 2]).collect())) == sorted(map(tuple, found))


def test_no_documents_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema), [1]).count() == 0
    assert [r["taken"] for r in mix_sources(spark.createDataFrame([(1, "", None)], schema), [1]).collect()] == [0]


def test_seats_go_to_the_highest_quotients(spark):
    votes = [5300, 2400, 2200, 1, 0, 97, 2200]
    for seats in (0, 1, 7, 15, 400):
        df = spark.createDataFrame([(0, i, v, seats) for i, v in enumerate(votes)], "g int, k int, v int, seats int")
        found = {r["k"]: r["quota"] for r in apportion(df, "k", "v", "seats", ["g"]).collect()}
        expected = dict.fromkeys(range(len(votes)), 0)
        for _ in range(seats):
            expected[max(expected, key=lambda i: (votes[i] / (2 * expected[i] + 1), -i))] += 1
        assert found == expected
