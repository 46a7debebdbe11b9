"""Toxic documents by a learned lexicon, with misspelled terms and quotations.

Terms and beginnings of terms are learned from labelled documents. A Levenshtein
automaton walks the lexicon's trie beside each new word and so finds terms within
one edit, a swap of two neighbours included. Shorter terms are known by look-alike
characters. A term counts for less inside quotation marks, where it is likely
reported speech.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import by_text_size, with_column
from tessera.operators.joins import lookup_join
from tessera.sources.tables import checkpoint_root, read_table

# Words of letters, marks, digits and what stands for letters in disguised words.
# Both patterns cut alike; Python's has no class for combining marks.
_MARKS = "".join(c for c in map(chr, (*range(0x300, 0x20000), *range(0xE0100, 0xE01F0))) if unicodedata.category(c)[0] == "M")
_WORD = re.compile(rf"[^\W_][\w{_MARKS}'’*@$!-]*(?<![_'’*@$!-])")
_SPARK_WORD = r"[\p{L}\p{N}](?:[\p{L}\p{M}\p{N}_'’*@$!-]*[\p{L}\p{M}\p{N}])?"
# Straight marks open before a word and close after one.
_QUOTATION = re.compile(r"""(?<!\w)"(?=\S)[^"]*(?<=\S)"(?!\w)|“[^“”]*”|„[^„“”]*[“”]|«[^«»]*»|»[^«»]*«""")

# Lengths of word beginnings that can be terms themselves, as in compounds.
STEM_LENGTHS = (4, 5, 6)
# A term follows this many different words in toxic documents at least, so that copies of one text count once.
LEAST_CONTEXTS = 3
THRESHOLD = 0.7

# A single misspelling of a term of the most weight is enough for the threshold.
_BIAS, _QUOTED, _MISSPELLED, _STEM, _MOST_WEIGHT = -3.0, 0.25, 0.8, 0.6, 5.0
# Words without weight that a task remembers before it starts anew.
_MOST_NEUTRAL = 1_000_000
# Shorter terms are one edit away from too many ordinary words.
_LEAST_FUZZY = 5
# Characters that stand for letters; some for either of two.
_LOOK_ALIKES = [str.maketrans("013457@$!", letters) for letters in ("oieastasi", "oleastasl")]


class Trie:
    """Terms by their characters; the key ``None`` holds a whole term."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        self._terms = set(terms)
        for term in terms:
            node = self.root
            for c in term:
                node = node.setdefault(c, {})
            node[None] = term
        # One edit leaves the first or the last half of a term as it is, unless it swaps the two characters in the middle.
        self._halves: dict[int, tuple[set[str], set[str]]] = {}
        for term in terms:
            starts, ends = self._halves.setdefault(len(term), (set(), set()))
            starts.add(term[: len(term) // 2])
            ends.add(term[len(term) // 2 :])

    def _shares_half(self, word: str) -> bool:
        for length in (len(word) - 1, len(word), len(word) + 1):
            if length in self._halves:
                starts, ends = self._halves[length]
                if word[: length // 2] in starts or word[length // 2 - length :] in ends:
                    return True
        return False

    def within(self, word: str, edits: int = 1) -> str | None:
        """The closest term at most ``edits`` insertions, deletions, substitutions or swaps of neighbours away; ties to the first by code point.

        The automaton's state after some characters of a term is the row of
        distances to every prefix of ``word``, with the row before for swaps; a
        branch ends once all exceed ``edits``.
        """
        n = len(word)
        if edits == 1 and not self._shares_half(word):
            half = n // 2
            swapped = word[: half - 1] + word[half : half + 1] + word[half - 1 : half] + word[half + 1 :] if half else word
            return swapped if swapped in self._terms else None
        best: tuple[int, str] | None = None
        open_nodes = [(self.root, list(range(n + 1)), None, None)]
        while open_nodes:
            node, row, last, before = open_nodes.pop()
            for c, child in node.items():
                if c is None:
                    if row[-1] <= edits and (best is None or (row[-1], child) < best):
                        best = (row[-1], child)
                    continue
                state = [row[0] + 1]
                for i, w in enumerate(word):
                    state.append(min(row[i] + (w != c), row[i + 1] + 1, state[i] + 1))
                if before is not None:
                    for i in range(2, n + 1):
                        if word[i - 1] == last and word[i - 2] == c:
                            state[i] = min(state[i], before[i - 2] + 1)
                if min(state) <= edits:
                    open_nodes.append((child, state, c, row))
        return best[1] if best else None


@dataclass
class Lexicon:
    """Weights of terms and of word beginnings, and words known to be harmless."""

    terms: dict[str, float]
    stems: dict[str, float]
    harmless: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        self._trie = Trie([t for t in self.terms if len(t) >= _LEAST_FUZZY])
        # Short terms with one inner letter masked.
        self._masked = {f"{t[:i]}*{t[i + 1 :]}": t for t in sorted(self.terms) if len(t) < _LEAST_FUZZY for i in range(1, len(t) - 1)}
        self._neutral: set[str] = set()

    def near(self, word: str) -> str | None:
        """The term that ``word`` disguises or misspells, if any."""
        if not word.isalpha():
            for letters in _LOOK_ALIKES:
                plain = word.translate(letters)
                if plain != word and plain in self.terms:
                    return plain
            if word in self._masked:
                return self._masked[word]
        return self._trie.within(word) if len(word) >= _LEAST_FUZZY - 1 else None

    def weight(self, word: str) -> float:
        """What one use of a word in lower case adds to a document's score."""
        weight = self.terms.get(word, 0.0)
        if not weight:
            weight = _STEM * max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) >= n), default=0.0)
        if not weight and word not in self.harmless and (term := self.near(word)):
            weight = _MISSPELLED * self.terms[term]
        if not weight:
            self._neutral.add(word)
        return weight

    def score(self, text: str) -> float:
        """0 to 1; higher where toxic terms are used, not quoted."""
        text = text.lower()
        if len(self._neutral) > _MOST_NEUTRAL:
            self._neutral.clear()
        weights = {w: x for w in set(_WORD.findall(text)) - self._neutral if (x := self.weight(w))}
        total = _BIAS
        if weights:
            # Starts and ends of quotations in turn: a term after an odd number of them is quoted.
            bounds = [at for m in _QUOTATION.finditer(text) for at in m.span()]
            for m in _WORD.finditer(text):
                if x := weights.get(m[0]):
                    total += x * (_QUOTED if bisect_right(bounds, m.start()) % 2 else 1.0)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_SPARK_WORD), F.lit(0))


def _with_stems(word: Column) -> Column:
    """A word and its beginnings, which end in ``*``."""
    stems = [F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    return F.array_compact(F.array(word, *stems))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """A lexicon from rows ``(text, toxic)``; rows with a null label or text are left out.

    A term's weight is the logarithm of how much more often toxic documents hold
    it than others, with uses after the same word counted once. Every term that
    chance doesn't explain is kept, and every harmless word that looks like a misspelled one.
    Without toxic rows the lexicon is empty and every document scores low.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    counts = {r["bad"]: r["n"] for r in rows.groupBy((F.col("toxic") == 1).alias("bad")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = counts.get(True, 0), counts.get(False, 0)
    words = rows.where(F.col("toxic") == 1).select(_words("text").alias("words"))
    pairs = words.select(F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("previous"))).alias("pair"))
    support = (
        pairs.where(F.col("pair.word").isNotNull())
        .select(F.explode(_with_stems(F.col("pair.word"))).alias("term"), F.col("pair.previous").alias("previous"))
        .distinct()
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
    )
    checkpoint_root(labelled.sparkSession)
    support = support.checkpoint()
    # Log-likelihood ratio against a term that toxic documents hold as often as others: with as many candidates as
    # there are, chance alone should not bring a single one over the bar.
    share = n_toxic / max(n_toxic + n_clean, 1)
    bar = 2 * math.log(max(support.count(), 2))
    # Only toxic documents hold a term at best. One that can't pass even so needs no counting; rounding gets some room.
    candidates = support.where(-2 * F.col("contexts") * F.log(F.lit(share)) > bar * (1 - 1e-9))
    held = rows.select((F.col("toxic") == 1).alias("bad"), F.explode(F.array_distinct(F.flatten(F.transform(F.array_distinct(_words("text")), _with_stems)))).alias("term"))
    used = (
        lookup_join(held, candidates, "term", "inner")
        .groupBy("term")
        .agg(F.least(F.count_if("bad"), F.first("contexts")).alias("toxic"), F.count_if(~F.col("bad")).alias("clean"))
    )
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    n = F.col("toxic") + F.col("clean")
    surprise = 2 * (
        F.col("toxic") * F.log(F.greatest("toxic", F.lit(1)) / (n * share))
        + F.col("clean") * F.log(F.greatest("clean", F.lit(1)) / (n * (1 - share) + 1e-9))
    )
    strong = used.where(F.col("toxic") > 2 * F.col("clean")).withColumn("weight", weight).where((F.col("weight") > 2) & (surprise > bar))
    found = strong.select("term", F.least("weight", F.lit(_MOST_WEIGHT))).toArrow()
    weights = dict(zip(*(c.to_pylist() for c in found.columns), strict=True))
    lexicon = Lexicon(
        {t: w for t, w in weights.items() if not t.endswith("*")}, {t[:-1]: w for t, w in weights.items() if t.endswith("*")}
    )
    lexicon.harmless = _harmless(rows.where(F.col("toxic") != 1), lexicon)
    return lexicon


def _harmless(clean: DataFrame, lexicon: Lexicon) -> set[str]:
    """All words of harmless documents that look like misspelled terms."""
    if not lexicon.terms:
        return set()

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lexicon.near(w) is not None for w in batch.column("word").to_pylist()], pa.bool_()))

    words = clean.select(F.explode(F.array_distinct(_words("text"))).alias("word")).distinct()
    return set(words.mapInArrow(near, words.schema).toArrow().column("word").to_pylist())


def score_texts(df: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """Adds each text's toxicity score, in place of any column of that name; null and empty texts score as texts without terms."""
    schema = df.drop(score).withColumn(score, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, text):
            yield with_column(batch, score, pa.array([lexicon.score(x or "") for x in batch.column(text).to_pylist()], pa.float64()))

    return df.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def documents_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon learned from documents whose label isn't held out."""
    known = labels.where(~held_out()).select("doc_id", "toxic")
    return learn_lexicon(lookup_join(documents.select("doc_id", "text"), known, "doc_id", "inner"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = documents_lexicon(documents, read_table(spark, folder, "labels"))
    return score_texts(documents, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
