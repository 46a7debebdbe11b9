"""Line-first cleaning of web texts, with SQL functions only.

Each line of a text is judged by itself: lines without sentences, lines full of
symbols or capitals, navigation bars and boilerplate fail. They are removed, and
a document goes when it loses too many of its words that way, when it has too
few words, or when too many of them stand in repeated passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Fewest words of a document, and largest per cent of its words in repeated passages.
LEAST_WORDS = 20
MOST_REPEATED = 30
# Words of a passage that counts as repeated when the same text has it twice.
PASSAGE_WORDS = 8
# Largest per cent of its words that a document may lose with its failed lines.
MOST_LOST = 30

SYMBOLS = "#*$%&|<>"
_SPACES = "\t\n\x0b\f\r"
# A word that ends a sentence or clause, with any closing quotation mark or bracket.
_SENTENCE_END = r"[.!?:;…。！？।؟][\"'»“”’)\]]*(\s|$)|[。！？]"
# Characters that prose seldom has, and those between the links of a navigation bar.
_NOISE = "#*$%&<>=_~!?^"
_SEPARATORS = "|»›•·>"
# A line of more words is prose, even if it holds a boilerplate phrase.
_BOILERPLATE_WORDS = 40
# Phrases of page furniture, in lower case: site functions, consent, rights and licences.
BOILERPLATE = (
    "all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
    "privacy policy", "terms of use", "terms of service", "cookie policy", "accept cookies", "use cookies",
    "enable javascript", "javascript is disabled", "sign up for our newsletter", "subscribe to our newsletter",
    "click here to", "read more", "log in to", "skip to content", "back to top", "powered by", "lorem ipsum",
    "licensed under the", "released under the", "spdx-license-identifier",
)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _count(text: Column, characters: str) -> Column:
    """How many of a text's characters are among ``characters``."""
    return F.length(text) - F.length(_without(text, characters))


def _words(text: Column) -> Column:
    """Runs of characters other than spaces, tabs and line ends."""
    for c in _SPACES:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def failed_rule(line: Column, low: Column, words: Column) -> Column:
    """The first rule that a line breaks, null if none, given the line, its lower case and how many words it has.

    ``navigation``: a sign between links for at most four words. ``boilerplate``:
    a short line with a phrase of page furniture. ``punctuation``: no word ends a
    sentence or clause, or there are about as many symbols and exclamation or
    question marks as words. ``capitals``: there are capitals and no small letters.
    """
    # Most lines have none of the signs, which one search tells.
    separators = F.when(line.rlike(f"[{_SEPARATORS}]"), _count(line, _SEPARATORS)).otherwise(0)
    noisy = line.rlike(f"[{_NOISE}]{{2}}") & (10 * _count(line, _NOISE) >= 8 * words + 20)
    furniture = F.exists(F.lit(list(BOILERPLATE)), lambda phrase: F.contains(low, phrase))
    return (
        F.when((separators > 0) & (4 * separators >= words), "navigation")
        .when((words <= _BOILERPLATE_WORDS) & furniture, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | noisy, "punctuation")
        .when(~line.rlike(r"\p{Ll}") & (low != line), "capitals")
    )


def _joined_hashes(hashes: str, n: int) -> Column:
    """One hash of each element and the one ``n`` places on, where there is one."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - n, F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, F.get(hashes, i + n)))


def _repeated_words(ordered: str) -> Column:
    """Words that stand in a passage found twice or more, each counted once.

    ``ordered`` holds the hash and place of every passage, sorted, where any repeats.
    """
    same = lambda x, i: F.coalesce(F.get(ordered, i)["passage"] == x["passage"], F.lit(False))
    twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
    places = F.sort_array(F.transform(twice, lambda x: x["place"]))
    start = F.struct(F.lit(-PASSAGE_WORDS).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(
        places,
        start,
        lambda seen, place: F.struct(place.alias("last"), (seen["words"] + F.least(F.lit(PASSAGE_WORDS), place - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )
    return F.coalesce(covered, F.lit(0))


def judge_lines(documents: DataFrame) -> DataFrame:
    """Each document with its cleaned text, what was counted, and whether it stays.

    Returns ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lost_words, base_failed, kept, cleaned)``. Words are runs
    of characters other than spaces, tabs and line ends; ``word_chars`` are the
    characters in them and ``n_symbols`` those of ``#*$%&|<>``. ``n_dup_lines``
    are lines with a word that an earlier line repeats, ``n_repeat_words`` the
    words in passages of eight words found twice or more in the text, and
    ``n_lost_words`` those of the lines that break a rule. ``cleaned`` has the
    other lines. ``base_failed`` documents are too short or too repetitive.

    A null text counts as empty, has no words and fails. Rows are judged one by
    one, so repeated or null ids and copies don't matter. Further columns are
    ignored.
    """
    whole = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Each step has its own columns, so that arrays which later steps use several times are made once.
    cut = whole.select(
        "doc_id",
        "text",
        _words(F.col("text")).alias("words"),
        F.transform(F.split("text", "\n"), lambda x: F.struct(x.alias("line"), F.lower(x).alias("low"), F.size(_words(x)).alias("words"))).alias("all_lines"),
    )
    cut = cut.withColumn("lines", F.filter("all_lines", lambda x: x["words"] > 0))
    hashed = cut.select(
        "doc_id",
        "text",
        F.size("words").alias("n_words"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("passages"),
        (F.size("lines") - F.size(F.array_distinct("lines.line"))).alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(x["line"].alias("line"), x["words"].alias("words"), failed_rule(x["line"], x["low"], x["words"]).alias("rule"))).alias("lines"),
    )
    # Hashes of single words become those of two, four and eight words; none where the text ends before.
    for n in (1, 2, 4):
        hashed = hashed.withColumn("passages", _joined_hashes("passages", n))
    placed = F.transform("passages", lambda passage, place: F.struct(passage.alias("passage"), place.alias("place")))
    sorted_once = hashed.withColumn(
        "ordered", F.when(F.size(F.array_distinct("passages")) < F.size("passages"), F.sort_array(placed))
    ).drop("passages")
    lost = F.aggregate("lines", F.lit(0), lambda n, x: n + F.when(x["rule"].isNull(), 0).otherwise(x["words"]))
    counted = sorted_once.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.length(_without(F.col("text"), _SPACES + " ")).cast("bigint").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("bigint").alias("n_symbols"),
        F.col("n_dup_lines").cast("bigint").alias("n_dup_lines"),
        _repeated_words("ordered").cast("bigint").alias("n_repeat_words"),
        lost.cast("bigint").alias("n_lost_words"),
        F.array_join(F.transform(F.filter("lines", lambda x: x["rule"].isNull()), lambda x: x["line"]), "\n").alias("cleaned"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (100 * F.col("n_lost_words") <= MOST_LOST * F.col("n_words"))
    return judged.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words", "base_failed", "kept", "cleaned"
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the line rules count in every document, and whether it stays."""
    return judge_lines(read_table(spark, folder, "documents")).drop("cleaned")
