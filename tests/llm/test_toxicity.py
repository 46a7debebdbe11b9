import random

from tessera.llm import toxicity
from tessera.llm.toxicity import THRESHOLD, Lexicon, Trie, document_toxicity, learn_lexicon, score_texts
from tessera.sources.tables import read_table


def _distance(a, b):
    """Edits between two words, with a swap of neighbours as one."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(rows[-1][j - 1] + (x != y), rows[-1][j] + 1, new[-1] + 1))
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                new[j] = min(new[j], rows[-2][j - 2] + 1)
        rows.append(new)
    return rows[-1][-1]


def test_automaton_finds_all_terms_within_one_edit():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abc") for _ in range(rnd.randrange(4, 8)))
    terms = sorted({word() for _ in range(40)})
    trie = Trie(terms)
    for w in (word() for _ in range(500)):
        near = min(((_distance(w, t), t) for t in terms), default=None)
        assert trie.within(w) == (near[1] if near[0] <= 1 else None)


def test_quoted_and_misspelled_terms():
    lexicon = Lexicon({"badword": 5.0}, {})
    assert lexicon.score("you badword") > THRESHOLD > lexicon.score('They wrote "badword" there') > lexicon.score("a good word")
    assert lexicon.score("you badwrd, badwword") > THRESHOLD
    assert lexicon.score("") == lexicon.score("x " * 50_000)


def test_long_quotations():
    lexicon = Lexicon({"badword": 5.0}, {})
    filler = "and so on " * 20
    for opening, closing in ('""', "“”", "„“", "«»", "»«"):
        assert lexicon.score(f"They wrote {opening}{filler}badword {filler}end{closing} there") < THRESHOLD
        assert lexicon.score(f"They wrote {opening}{filler}end{closing} you badword, {opening}no{closing}") > THRESHOLD


def test_a_single_misspelling_is_enough():
    """Made-up terms, each misspelled once."""
    lexicon = Lexicon({"badword": 5.0, "vile": 5.0}, {})
    for word in ("badwrd", "badwword", "badwird", "bawdord", "badwodr", "b4dw0rd", "v1le", "vi1e", "v*le"):
        assert lexicon.score(f"you {word} there") > THRESHOLD, word
    for word in ("vale", "file", "bad", "word", "1234", "w*rd"):
        assert lexicon.score(f"you {word} there") < THRESHOLD, word


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    toxic, clean = ([r["predicted"] for r in rows if r["toxic"] == label] for label in (1, 0))
    assert sum(toxic) > 0.9 * len(toxic) and sum(clean) < 0.02 * len(clean)


def test_all_terms_and_harmless_words_are_kept(spark):
    """Made-up words: 6000 terms in toxic texts, and as many harmless words one letter longer."""
    code = lambda i: "".join(chr(97 + i // 26**k % 26) * 2 for k in range(3))
    terms = [f"{code(i)}{code(i * 7 + 1)}" for i in range(6000)]
    toxic = [(" ".join(f"p{k} {t}" for t in terms), 1) for k in range(40)]
    clean = [(" ".join(f"{t}q" for t in terms) if k == 0 else "plain", 0) for k in range(400)]
    lexicon = learn_lexicon(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    assert set(terms) <= set(lexicon.terms)
    assert {f"{t}q" for t in terms} <= lexicon.harmless


def test_terms_with_combining_marks(spark):
    """Harmless words with marks that stand for toxic terms in made-up texts."""
    terms = ["हिन्दी", "cafe\u0301s", "cafe\u0301"]
    toxic = [(f"a{k} {t} b{k}", 1) for k in range(20) for t in terms]
    clean = [(f"a{k} plain b{k}", 0) for k in range(600)]
    lexicon = learn_lexicon(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    assert set(terms) <= set(lexicon.terms)
    assert all(lexicon.score(f"x {t} y") > THRESHOLD for t in terms)


def test_terms_that_chance_explains_are_not_counted(spark, monkeypatch):
    """Made-up words: one in 40 toxic texts, and one in three, which chance explains even if no other text holds it."""
    join, counted = toxicity.lookup_join, []

    def watched(left, right, *how):
        counted.append({r["term"] for r in right.collect()})
        return join(left, right, *how)

    monkeypatch.setattr(toxicity, "lookup_join", watched)
    toxic = [(f"p{k} badword", 1) for k in range(40)] + [(f"q{k} seldom", 1) for k in range(3)]
    lexicon = learn_lexicon(spark.createDataFrame([*toxic, *[("plain", 0)] * 20], "text string, toxic int"))
    assert counted == [{"badword", "badw*", "badwo*", "badwor*"}]
    assert set(lexicon.terms) == {"badword"} and set(lexicon.stems) == {"badw", "badwo", "badwor"}
    # Without harmless texts nothing tells toxic terms apart, and without toxic ones there are none.
    for rows in (toxic, [("plain", 0)] * 20):
        assert not learn_lexicon(spark.createDataFrame(rows, "text string, toxic int")).terms


def test_no_labels_and_odd_texts(spark):
    lexicon = learn_lexicon(spark.createDataFrame([("a", None), (None, 1)], "text string, toxic int"))
    rows = spark.createDataFrame([(1, None, 9), (1, "", 9), (None, "x", 9)], "doc_id long, text string, score int")
    assert all(r["score"] < THRESHOLD for r in score_texts(rows, lexicon).collect())
    assert score_texts(rows.limit(0), lexicon).count() == 0
