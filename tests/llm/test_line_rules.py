import re

import pytest

from tessera.llm.line_rules import judge_lines

PROSE = "The river runs past the old mill, and the road follows it for two miles. "
MENU = "Home | News | Sport | Weather | Contact"
# Made-up texts, each with one kind of line to find.
TEXTS = [
    None, "", " \t\n\x0b\f\r ", "one", "a b c d e f g h " * 3, "a b c d e f g h i " * 2, "x " * 30, PROSE * 2, PROSE + "\n" + MENU + "\n" + PROSE,
    "\n".join([PROSE, PROSE, "", " ", " ", MENU, MENU]), "#tag $5 50% a&b <i> * | " * 4, "é😀 ß 　x y\n" * 9, "a\x00b\x1fc\x85d " * 8,
    "\n".join([MENU] * 6), (PROSE.upper() + "\n") * 2, "A word. " * 3_000, " ".join(f"w{i % 997}{i % 13}" for i in range(40_000)) + ".",
]


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, lines, again, covered = {}, set(), 0, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered.update(i + j for i in places for j in range(8))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


def test_counts_equal_brute_force(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(0, PROSE, "y"), (None, PROSE, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string")
    found = judge_lines(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(((i, *_counts(text)) for i, text, _ in rows), key=repr)
    assert judge_lines(documents.limit(0)).count() == 0


@pytest.mark.parametrize(
    "line",
    [MENU, "home > shop > boots", "All rights reserved.", "Released under the MIT License.", "no end of a sentence here", "BUY NOW.", "BUY!! NOW!! AND!! SAVE!!", "a%%% b### c$$$ d&&& e*** f."],
)
def test_failing_lines_go(spark, line):
    prose = "\n".join(" ".join(f"word{9 * i + j}" for j in range(9)) + "." for i in range(9))
    texts = spark.createDataFrame([(1, prose + "\n" + line), (2, (line + "\n") * 4 + prose[:240] + ".")], "doc_id long, text string")
    few, many = judge_lines(texts).orderBy("doc_id").collect()
    assert few["kept"] and few["cleaned"] == prose and few["n_lost_words"] == len(line.split())
    assert many["n_lost_words"] == 4 * len(line.split()) and many["n_dup_lines"] == 3


def test_prose_stays_whole(spark):
    text = '"Who is there?" she asked.\nNobody answered; the AT&T man had left (at 5 > 4 o\'clock).\nÜber den Fluss führt eine Brücke.\n' + "\n".join(
        f"Day {i}: we walked on to village {i * i}." for i in range(6)
    )
    row = judge_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["kept"] and row["cleaned"] == text
