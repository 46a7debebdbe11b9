import random

import numpy as np

from tessera.llm import substrings
from tessera.llm.fm_index import PassageIndex


def _brute_force(rows, n):
    earliest, words = {}, {d: (t or "").encode().split() for d, t in rows}
    for d in sorted(words):
        for i in range(len(words[d]) - n + 1):
            earliest.setdefault(tuple(words[d][i : i + n]), d)
    out = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - n + 1) if earliest[tuple(w[i : i + n])] < d for j in range(i, i + n)}
        out[d] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


def _rows():
    """Texts that share passages, repeat themselves, are copies, short, empty or long; made up for the test."""
    rnd = random.Random(1)
    word = lambda: rnd.choice(["a", "be", "sée", "x" * 600, *(f"w{i}" for i in range(300))])
    shared = [[word() for _ in range(rnd.randrange(10, 60))] for _ in range(5)]
    rows = []
    for i in range(60):
        words = [word() for _ in range(rnd.randrange(0, 50))] + rnd.choice(shared) + [word() for _ in range(rnd.randrange(0, 50))]
        rows.append((i * 3, rnd.choice([" ", "\n", "  "]).join(words)))
    return [*rows, (1, rows[9][1]), (500, rows[9][1]), (501, None), (502, ""), (503, "a be"), (504, "a be"), (505, "la " * 5_000), (506, "la " * 40)]


def _found(spark, rows):
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int").repartition(3)
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in substrings.without_repeats(documents).collect()}


def test_removed_words_match_brute_force(spark):
    assert _found(spark, _rows()) == _brute_force(_rows(), 13)


def test_dense_anchors_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_DENSE_LEAST", 3)
    assert _found(spark, _rows()) == _brute_force(_rows(), 13)


def test_no_documents(spark):
    assert _found(spark, []) == {}


def test_index_finds_the_smallest_label_of_each_run():
    rng = np.random.default_rng(0)
    for n, n_words in ((2, 2), (5, 3), (13, 2), (13, 40)):
        lengths = rng.integers(n, n + 9, 200)
        words = rng.integers(0, n_words, lengths.sum()).astype(np.uint64)
        labels = rng.integers(0, 99, 200)
        ends, runs = np.cumsum(lengths), []
        for length, end, label in zip(lengths, ends, labels, strict=True):
            runs += [(tuple(words[i : i + n]), label) for i in range(end - length, end - n + 1)]
        least = {}
        for run, label in runs:
            least[run] = min(label, least.get(run, label))
        found = PassageIndex(words, lengths, labels, n).least_labels(words, lengths)
        assert found.tolist() == [least[run] for run, _ in runs]
