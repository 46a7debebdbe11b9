"""Token ids of a corpus in files of patched frame-of-reference blocks.

Ids of consecutive documents form one long sequence. It is cut into blocks;
each holds its smallest id, the differences from it packed at a width that fits
most of them, and a list of exceptions for the rest. A row of a file holds the
blocks of some whole documents, where each block starts, and the documents' ids
and lengths. Rows are stored as Parquet, so Spark commits only finished files
and a reader needs only the rows it asks for.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import by_text_size
from tessera.llm.ranges import part_count, range_part
from tessera.operators.joins import lookup_join
from tessera.sources.tables import checkpoint_root, read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
BLOCK = 4096
# Share of a block's ids that its packed width has to fit; the others are exceptions.
FITTING = 0.95
# A row of a file ends with the document that brings it to this many ids.
ROW_IDS = 262_144
# How the vocabulary writes a space.
_SPACE_SIGN = "\u0120"
# A space before which no piece ends.
_WIDE_SPACE = re.compile(r" (?:\s|\Z)")
_HEADER = np.dtype([("count", "<u2"), ("width", "u1"), ("exceptions", "<u2"), ("minimum", "<u4")])

_FILE_SCHEMA = "part int, row int, doc_ids array<bigint>, lengths array<bigint>, block_starts array<bigint>, blocks binary"


def pack_block(ids: np.ndarray, fitting: float = FITTING) -> bytes:
    """One block of up to ``BLOCK`` ids below 2**32, packed at a whole number of bytes."""
    minimum = int(ids.min())
    rest = (ids - minimum).astype(np.uint32)
    at = min(len(rest) - 1, int(fitting * len(rest)))
    width = -(-int(np.partition(rest, at)[at]).bit_length() // 8)
    over = np.flatnonzero(rest >> np.uint32(8 * width)) if width < 4 else np.zeros(0, np.int64)
    packed = rest.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    header = np.array([(len(ids), width, len(over), minimum)], dtype=_HEADER)
    return b"".join((header.tobytes(), packed.tobytes(), over.astype("<u2").tobytes(), rest[over].astype("<u4").tobytes()))


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at a byte of ``data``."""
    header = np.frombuffer(data, _HEADER, 1, start)[0]
    count, width, exceptions = int(header["count"]), int(header["width"]), int(header["exceptions"])
    at = start + _HEADER.itemsize
    rest = np.zeros((count, 4), np.uint8)
    rest[:, :width] = np.frombuffer(data, np.uint8, count * width, at).reshape(count, width)
    rest = rest.view("<u4").ravel()
    at += count * width
    where = np.frombuffer(data, "<u2", exceptions, at)
    rest[where] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return rest + np.uint32(header["minimum"])


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of a sequence of ids, and the byte at which each starts."""
    blocks = [pack_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    return b"".join(blocks), [0, *np.cumsum([len(b) for b in blocks])[:-1].tolist()] if blocks else []


class PieceEncoder:
    """Encodes texts through their distinct pieces.

    The split pattern of a byte-level vocabulary ends a match before a single
    space that another character follows. So a text's ids are those of its
    pieces, cut before such spaces. Most pieces recur, and each is encoded once
    until ``remembered`` are known.
    """

    def __init__(self, vocabulary_file: str, remembered: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._tokenizer.encode_special_tokens = True
        self._remembered = remembered
        # Ids of pieces with a space before them, and of those that begin a text.
        self._inner: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}
        tokens = self._tokenizer.get_vocab()
        self._begins = np.zeros(max(tokens.values()) + 1, bool)
        self._bytes = [i.to_bytes(4, "little") for i in range(len(self._begins))]
        self._begins[[i for t, i in tokens.items() if t.startswith(_SPACE_SIGN)]] = True

    @staticmethod
    def pieces(text: str) -> list[str]:
        """Pieces that make up the text, without the space before each but the first."""
        parts = text.split(" ")
        if _WIDE_SPACE.search(text):
            joined = parts[:1]
            for p in parts[1:]:
                if p and not p[0].isspace():
                    joined.append(p)
                else:
                    joined[-1] += " " + p
            return joined
        return parts

    def _each(self, texts: list[str]) -> dict[str, bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {t: np.array(e.ids, "<u4").tobytes() for t, e in zip(texts, found, strict=True)}

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces, each as the library would after a space.

        A word of letters alone is one match of the split pattern, so the model takes it as it is. Other words go
        as one text, in which every token that begins with a space begins the next word.
        """
        model = self._tokenizer.model
        plain = {p for p in pieces if p.isascii() and p.isalpha()}
        self._inner.update((p, b"".join([self._bytes[t.id] for t in model.tokenize(_SPACE_SIGN + p)])) for p in plain)
        pieces = pieces - plain
        words = [p for p in pieces if " " not in p]
        if words:
            ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            data = ids.tobytes()
            starts = (4 * np.flatnonzero(self._begins[ids])).tolist()
            self._inner.update((w, data[a:b]) for w, a, b in zip(words, starts, [*starts[1:], len(data)], strict=True))
        others = self._each([" " + p for p in pieces if " " in p])
        self._inner.update((p[1:], ids) for p, ids in others.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self._inner) + len(self._first) > self._remembered:
            self._inner.clear()
            self._first.clear()
        split = [self.pieces(t) for t in texts]
        self._first.update(self._each(list({p[0] for p in split} - self._first.keys())))
        found = [list(map(self._inner.get, p[1:])) for p in split]
        self._learn({x for p, ids in zip(split, found, strict=True) if None in ids for x, i in zip(p[1:], ids, strict=True) if i is None})
        for p, ids in zip(split, found, strict=True):
            if None in ids:
                ids[:] = [self._inner[x] if i is None else i for x, i in zip(p[1:], ids, strict=True)]
        return [self._first[p[0]] + b"".join(ids) for p, ids in zip(split, found, strict=True)]


@lru_cache(maxsize=4)
def _encoder(vocabulary_file: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(vocabulary_file)


def _file_row(part: int, row: int, doc_ids: list[int | None], ids: list[bytes]) -> dict:
    blocks, starts = pack_ids(np.frombuffer(b"".join(ids), "<u4"))
    lengths = [len(x) // 4 for x in ids]
    return {"part": part, "row": row, "doc_ids": doc_ids, "lengths": lengths, "block_starts": starts, "blocks": blocks}


def write_token_files(documents: DataFrame, path: str, vocabulary_file: str, end_id: int = 0) -> None:
    """Encodes every whole text and stores the ids under ``path``, in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a null text has only that. Strings that
    look like special tokens are ordinary text. Null ``doc_id`` come first, and
    rows that share one keep no particular order. ``path`` must be new and
    shared by all workers, and ``vocabulary_file`` must exist on each of them.
    """
    part, parts = range_part(documents, "doc_id", part_count(documents))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_file)
        at, row, doc_ids, ids, size = None, 0, [], [], 0
        for batch in by_text_size(batches, "text", 1_000_000):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for p, d, x in zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                if doc_ids and (p != at or size >= ROW_IDS):
                    yield pa.RecordBatch.from_pylist([_file_row(at, row, doc_ids, ids)], _ARROW_SCHEMA)
                    row, doc_ids, ids, size = row + 1, [], [], 0
                at = p
                doc_ids.append(d)
                ids.append(x + end)
                size += len(x) // 4 + 1
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_file_row(at, row, doc_ids, ids)], _ARROW_SCHEMA)

    ordered = documents.select("doc_id", "text", part.alias("part")).repartitionById(parts, "part")
    ordered.sortWithinPartitions("part", "doc_id").mapInArrow(encode, _FILE_SCHEMA).write.parquet(path)


_ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("row", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("block_starts", pa.list_(pa.int64())),
        ("blocks", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every stored document.

    ``ids`` holds little-endian unsigned 32-bit integers with the end id, and
    ``start`` how many ids all documents before it have.
    """
    files = spark.read.parquet(path)
    sizes = files.select("part", "row", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
    # One row for each part; within a part, rows are few enough for one task.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_part = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumn("in_part", F.coalesce(F.sum("n").over(in_part), F.lit(0)))
        .join(parts.select("part", before.alias("before")), "part")
        .select("part", "row", (F.col("before") + F.col("in_part")).alias("row_start"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = row["blocks"]
                ids = b"".join([unpack_block(data, at).astype("<u4").tobytes() for at in row["block_starts"]])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["row_start"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    rows = lookup_join(files, starts, ["part", "row"], "inner").select("doc_ids", "lengths", "block_starts", "blocks", "row_start")
    return rows.mapInArrow(decode, "doc_id bigint, start bigint, ids binary")


def stored_documents(spark: SparkSession, folder: str, vocabulary_file: str | None = None, path: str | None = None) -> DataFrame:
    """Stores the token ids of all documents and reads them back: place, number and checksum of each document's ids.

    Without ``path``, a new folder beside the session's checkpoints is used.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    path = path or f"{checkpoint_root(spark)}/token_files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
