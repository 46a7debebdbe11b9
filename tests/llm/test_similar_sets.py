import itertools
import random

from tessera.llm import similar_sets
from tessera.llm.components import components
from tessera.llm.similar_sets import similar_groups


def _sets(rows, n):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    out = {}
    for doc_id, text in rows:
        words = (text or "").translate(lower).encode().split()
        runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        out[doc_id] = frozenset(runs if len(words) >= n else [tuple(words)] if words else [])
    return out


def _brute_force(rows, n=4, percent=85):
    sets = _sets(rows, n)
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_groups_match_brute_force(spark):
    """Copies, chains of edits, short texts, texts without words and a very long one; all made up for the test."""
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(5000)}" for _ in range(300)]
    rows, chain = [], list(base)
    for i in range(40):
        rows.append((i, " ".join(chain)))
        chain[rnd.randrange(len(chain))] = f"new{i}"
    rows += [(100 + i, " ".join(f"w{rnd.randrange(5000)}" for _ in range(rnd.randrange(1, 40)))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "One two"), (204, "one\nTWO"), (205, "É x"), (206, "é x"), (207, "word " * 20_000)]
    documents = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, component string").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents).collect()}
    assert found == _brute_force(rows)


def test_large_tiles_are_compared_in_blocks(spark, monkeypatch):
    """Near copies and texts that only share an opening, made up for the test, with room for a few sets in each block."""
    monkeypatch.setattr(similar_sets, "_BLOCK_ROWS", 8)
    monkeypatch.setattr(similar_sets, "_CROWDED", 20)
    monkeypatch.setattr(similar_sets, "_MOST_FREQUENT", 5)
    monkeypatch.setattr(similar_sets, "_FEW", 1)
    rnd = random.Random(6)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[: i % 50], f"new{i}", *base[i % 50 + 1 :]])) for i in range(60)]
    rows += [(100 + i, " ".join(base[:30] + [f"v{rnd.randrange(40)}" for _ in range(30)])) for i in range(60)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force(rows, percent=80)

    # One tile of a component of 100 sets and 30 single ones.
    sets = spark.createDataFrame([(i, 0 if i < 100 else i) for i in range(130)], "doc_id long, component long")
    tiles = sets.selectExpr("1L as shingle", "doc_id", "50L as n", "1 as band", "true as own")
    blocks = {}
    for r in similar_sets._blocks(tiles, sets).collect():
        blocks.setdefault((r["left"], r["right"]), []).append(r)
    assert max(map(len, blocks.values())) < 50
    met = {frozenset((a["doc_id"], b["doc_id"])) for g in blocks.values() for a in g for b in g if {a["block"], b["block"]} == {a["left"], a["right"]}}
    assert all(frozenset((a, b)) in met for a in range(100, 130) for b in range(130))


def test_sets_of_unlike_size_near_the_limit(spark):
    """Sets of made-up words, each with variants that lack or add up to half of them, so that many pairs just reach the limit or miss it."""
    rnd = random.Random(7)
    rows = []
    for k in range(40):
        base = [f"b{k}w{i}" for i in range(rnd.randrange(5, 60))]
        for _ in range(4):
            kept = rnd.sample(base, rnd.randrange(len(base) // 2, len(base)) + 1)
            rows.append((len(rows), " ".join(kept + [f"x{len(rows)}y{i}" for i in range(rnd.randrange(len(base) // 5 + 1))])))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), n=1, percent=70).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force(rows, n=1, percent=70)


def test_meetings_that_decide_no_pair_are_left_out(spark):
    # Of 100 n-grams, similar sets share 92 at least: the first that they share is among the first nine of one of them.
    sets = spark.createDataFrame([(1, 100, list(range(16))), (2, 100, [50, *range(1, 16)])], "doc_id long, n_shingles long, first array<long>")
    assert {r["shingle"] for r in similar_sets._meetings(sets, 85).collect()} == set(range(1, 9))
    # Both sets of the second tile come from the smaller band.
    tiles = spark.createDataFrame([(7, i, 50, band, band == 1) for band in (1, 2) for i in (1, 2)], "shingle long, doc_id long, n long, band int, own boolean")
    rows = similar_sets._blocks(tiles, spark.createDataFrame([(1, 1), (2, 2)], "doc_id long, component long")).collect()
    assert sorted((r["band"], r["doc_id"]) for r in rows) == [(1, 1), (1, 2)]


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(20)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*path, *star, (7, 7)], "a long, b long")
    found = dict(components(links).collect())
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def test_rows_without_id_have_no_group(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (4, text), (3, text), (None, "other")], "doc_id long, text string")
    found = [(r["doc_id"], r["component_id"]) for r in similar_groups(rows).collect()]
    assert sorted(found, key=repr) == [(3, 3), (4, 3), (None, None), (None, None)]
