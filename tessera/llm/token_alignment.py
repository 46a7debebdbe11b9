"""Which tokens of two tokenizers cover the same bytes of a text, and how often two ids meet in a corpus.

One tokenizer is a byte-level BPE of the tokenizers library, the other a
SentencePiece model. Character offsets of the one and spans of the other give
coarse cuts; where a token ends inside a character, its decoded bytes tell where.

Neither vocabulary joins a word with the single space after it, so texts are cut
there, and each distinct piece is aligned once while it is remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import by_text_size
from tessera.operators.joins import lookup_join
from tessera.sources.tables import checkpoint_root, read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Characters of the pieces that a Python process remembers.
_REMEMBERED = 8_000_000
# Bytes of text worked on at once.
_TEXT_BYTES = 2_000_000
# Pieces aligned in one call of the tokenizers, which bounds the objects that they leave.
_ALIGNED_AT_ONCE = 1_000
# White space other than single spaces between two words.
_WIDE_SPACE = re.compile(r"\A\s| \s|\s |\s\Z")
_SPACE_SIGN = "▁"
# Ids of the two tokenizers make one number as ``a * ID_STEP + b``.
ID_STEP = 1 << 20
# Room for the distinct pairs of ids of one file, so that they are stored by number.
_DICTIONARY_BYTES = 16 << 20

_ALIGNED_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes: printable ones as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def split_pieces(text: str) -> list[str]:
    """The text's parts between single spaces that stand between two other characters."""
    parts = text.split(" ")
    if not _WIDE_SPACE.search(text):
        return parts
    joined = parts[:1]
    for part in parts[1:]:
        before = joined[-1]
        if before and part and not before[-1].isspace() and not part[0].isspace():
            joined.append(part)
        else:
            joined[-1] = f"{before} {part}"
    return joined


def _decoded_ends(lengths: np.ndarray, piece: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The byte at which each token ends by its own length and those before it in its piece."""
    ends = np.cumsum(lengths)
    firsts = np.searchsorted(piece, piece)
    return ends - (ends - lengths)[firsts] + starts[piece]


class Aligner:
    """Aligns the tokens of pieces of text, each with a space before it."""

    def __init__(self, byte_file: str, piece_file: str):
        self._a = Tokenizer.from_file(byte_file)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        alphabet = byte_alphabet()
        tokens = self._a.get_vocab()
        self._a_bytes = {i: bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t, i in tokens.items()}
        self._is_byte = np.array([self._b.is_byte(i) for i in range(self._b.get_piece_size())])
        self._b_bytes = [
            bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._is_byte[i] else self._b.id_to_piece(i).replace(_SPACE_SIGN, " ").encode()
            for i in range(self._b.get_piece_size())
        ]
        most = max(len(self._b_bytes), max(self._a_bytes) + 1)
        if most > ID_STEP:
            raise ValueError(f"vocabularies may have {ID_STEP} tokens at most")
        self._a_lengths = np.array([len(self._a_bytes.get(i, b"")) for i in range(most)])
        self._b_lengths = np.array([len(t) for t in self._b_bytes])
        self._written = [[f"{i}{sign}" for i in range(most)] for sign in ",|;"]
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[str, int] = {}
        self._characters = 0
        self.groups: list[str] = []
        self._numbers = [np.zeros((0, 5), np.int64)]
        self._links = [np.zeros(0, np.int64)]

    def _a_tokens(self, pieces: list[str], data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, end byte and piece of all byte-level tokens, from character offsets."""
        encodings = self._a.encode_batch([f" {p}" for p in pieces], add_special_tokens=False)
        ids = [e.ids for e in encodings]
        piece = np.repeat(np.arange(len(pieces)), [len(i) for i in ids])
        ids = np.fromiter(chain.from_iterable(ids), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in encodings)), np.int64).reshape(-1, 2)
        characters = np.append(np.flatnonzero(np.frombuffer(data, np.int8) >= -64), len(data))
        coarse = characters[np.searchsorted(characters, starts[piece]) + spans[:, 1]]
        # Tokens that share a character all have its end; decoded bytes tell where the first ones end.
        shared = np.append((spans[1:, 0] < spans[:-1, 1]) & (piece[1:] == piece[:-1]), False)
        return ids, np.where(shared, _decoded_ends(self._a_lengths[ids], piece, starts), coarse), piece

    def _b_tokens(self, pieces: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, end byte and piece of all SentencePiece tokens, from spans that leave out the first space."""
        spans = [s.pieces for s in self._b.encode(pieces, return_type="proto", num_threads=1)]
        piece = np.repeat(np.arange(len(pieces)), [len(s) for s in spans])
        ids = np.array([t.id for s in spans for t in s], np.int64)
        coarse = np.array([t.end for s in spans for t in s], np.int64) + starts[piece] + 1
        # Bytes of a character that the vocabulary lacks all have one end.
        return ids, np.where(self._is_byte[ids], _decoded_ends(self._b_lengths[ids], piece, starts), coarse), piece

    def _align(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Each piece's numbers of tokens of either kind, groups and links (-1 if the tokens don't give its bytes), all links, and the groups as text."""
        encoded = [f" {p}".encode() for p in pieces]
        data, ends = b"".join(encoded), np.cumsum([len(e) for e in encoded])
        starts = ends - [len(e) for e in encoded]
        a_ids, a_ends, a_piece = self._a_tokens(pieces, data, starts)
        b_ids, b_ends, b_piece = self._b_tokens(pieces, starts)
        good = np.ones(len(pieces), bool)
        for ids, piece, tokens in ((a_ids, a_piece, self._a_bytes), (b_ids, b_piece, self._b_bytes)):
            parts = [tokens[i] for i in ids.tolist()]
            if b"".join(parts) != data:
                firsts = np.searchsorted(piece, np.arange(len(pieces) + 1)).tolist()
                good &= [b"".join(parts[i:j]) == e for i, j, e in zip(firsts, firsts[1:], encoded, strict=False)]
        if not good.all():
            a_ids, a_ends, a_piece = (x[good[a_piece]] for x in (a_ids, a_ends, a_piece))
            b_ids, b_ends, b_piece = (x[good[b_piece]] for x in (b_ids, b_ends, b_piece))
        # Between two neighbouring ends lies the overlap of one token of each kind.
        overlaps = np.union1d(a_ends, b_ends)
        links = a_ids[np.searchsorted(a_ends, overlaps)] * ID_STEP + b_ids[np.searchsorted(b_ends, overlaps)]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        count = lambda piece: np.bincount(piece, minlength=len(pieces))
        numbers = np.stack([count(a_piece), count(b_piece), *(count(np.searchsorted(ends, x)) for x in (cuts, overlaps))], axis=1)
        # Tokens by group, first those of one kind, then those of the other; the next token decides what stands between.
        side = np.concatenate((2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1))
        order = np.argsort(side, kind="stable")
        ids, step = np.concatenate((a_ids, b_ids))[order], np.diff(side[order], append=-1)
        sign = np.where(step == 0, 0, np.where((step == 1) & (side[order] % 2 == 0), 1, 2))
        written = [self._written[s][i] for s, i in zip(sign.tolist(), ids.tolist(), strict=True)]
        firsts = [0, *np.cumsum(numbers[:, 0] + numbers[:, 1]).tolist()]
        groups = ["".join(written[i:j])[:-1] for i, j in zip(firsts, firsts[1:], strict=False)]
        numbers[~good, :2] = -1
        return numbers, links, groups

    def _learn(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), _ALIGNED_AT_ONCE):
            some = pieces[start : start + _ALIGNED_AT_ONCE]
            numbers, links, groups = self._align(some)
            firsts = sum(map(len, self._links)) + np.cumsum(numbers[:, 3]) - numbers[:, 3]
            self._codes.update(zip(some, range(len(self.groups), len(self.groups) + len(some)), strict=True))
            self._characters += sum(map(len, some))
            self.groups += groups
            self._numbers.append(np.column_stack((numbers, firsts)))
            self._links.append(links)

    def codes(self, texts: list[str]) -> list[list[int]]:
        """Numbers of each text's pieces, valid until the next call."""
        if self._characters > _REMEMBERED:
            self._forget()
        split = [split_pieces(t) if t else [] for t in texts]
        self._learn(list({p for some in split for p in some} - self._codes.keys()))
        self._numbers, self._links = [np.concatenate(self._numbers)], [np.concatenate(self._links)]
        return [[self._codes[p] for p in some] for some in split]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """For each piece the numbers of tokens of either kind (-1 if they don't give its bytes), groups and links, and where its links start; all links."""
        return self._numbers[0], self._links[0]


@lru_cache(maxsize=2)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_file, piece_file)


def _aligned(aligner: Aligner, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    codes = aligner.codes([t or "" for t in texts])
    numbers, links = aligner.tables()
    flat = np.fromiter(chain.from_iterable(codes), np.int64)
    of_text = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    # A text with a piece whose tokens don't give its bytes has no tokens.
    whole = np.array([len(c) > 0 for c in codes], bool)
    whole[of_text[numbers[flat, 0] < 0]] = False
    flat, of_text = flat[whole[of_text]], of_text[whole[of_text]]
    sums = np.zeros((len(texts), 4), np.int64)
    np.add.at(sums, of_text, numbers[flat, :4])
    counts = numbers[flat, 3]
    at = np.repeat(numbers[flat, 4] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    # Pairs of ids take 40 bits, which leaves enough for the texts of a batch.
    pairs, times = np.unique(np.repeat(of_text, counts) * ID_STEP**2 + links[at], return_counts=True)
    bounds = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * ID_STEP**2), pa.int32())
    digests = [hashlib.sha256(";".join([aligner.groups[x] for x in c]).encode()).hexdigest() if w else "" for c, w in zip(codes, whole, strict=True)]
    columns = [ids, *(pa.array(sums[:, i]) for i in range(4)), pa.array(digests, pa.string())]
    lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (pairs % ID_STEP**2, times.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, *lists], [name.split()[0] for name in _ALIGNED_SCHEMA.split(", ")])


def align_texts(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each text's numbers of tokens, groups and links, a hash of its groups, and its pairs of ids with how often each is linked.

    Both tokenizers see the text with one space before it. Bytes at which tokens
    of both end cut the tokens into groups; tokens that share a byte are linked.
    ``pairs`` holds ``a * ID_STEP + b``. Null and empty texts, and those whose
    tokens don't give back their bytes, have no tokens and an empty hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for batch in by_text_size(batches, "text", _TEXT_BYTES):
            yield _aligned(aligner, batch.column("doc_id"), batch.column("text").to_pylist())

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, documents, is_best)``: how many texts link a pair of ids, and whether no other pair of its first id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # An id meets at most as many others as the second vocabulary has.
    of_first = Window.partitionBy(F.floor(F.col("pair") / ID_STEP))
    return counts.withColumn("is_best", F.col("documents") == F.max("documents").over(of_first))


def alignment_scores(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How each text's tokens align, beside how common its links are in the corpus.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``, where ``n_best`` are the links that are their first id's
    commonest, ties included, and ``count_sum`` adds up how many texts have each
    link. See :func:`align_texts` for texts without tokens. Repeated and null
    ids keep their rows, and copies count as texts of their own. Further columns
    are ignored. Both files must exist on every worker.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    aligned = align_texts(documents, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id())
    aligned.write.option("compression", "zstd").option("parquet.dictionary.page.size", _DICTIONARY_BYTES).parquet(folder)
    stored = spark.read.parquet(folder)
    counts = pair_counts(stored).checkpoint()
    links = stored.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = lookup_join(links, counts, "pair", "inner").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    common = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]
    return stored.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *common, "groups_sha256"
    )


def aligned_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizer_folder, name) for name in (BYTE_FILE, PIECE_FILE)]
    return alignment_scores(read_table(spark, folder, "documents"), *files)
