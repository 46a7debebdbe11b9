"""Splitting insurer rate documents into JSON fragments.

A rate document is one JSON object whose two big members are arrays:
``provider_references`` and ``in_network``. A single document can be far
larger than a task's memory, and Spark's JSON reader turns one document
into one row. The splitter below walks the top-level object incrementally,
decoding one array element at a time with the standard library's
``JSONDecoder.raw_decode``, and emits:

* one row per element of each split array (``header_key`` = the member
  name, ``ordinal`` = 0-based position), with the element's JSON text
  exactly as it appears in the document;
* one header row (``header_key`` = ``''``, ``ordinal`` = 0) whose payload
  is an object of every top-level member that is not an array, wherever
  it occurs in the document.

Memory is bounded by the largest element plus one read chunk, never the
whole file. The Spark entry points run the splitter inside ``mapInArrow``
tasks and emit bounded Arrow batches; the fragments are then parsed by
Spark's own JSON functions.
"""

from __future__ import annotations

import codecs
import io
import json
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa

from tessera.sources.files import locate

SPLIT_KEYS = ("provider_references", "in_network")
HEADER_KEY = ""
FRAGMENT_SCHEMA = "file_name STRING, header_key STRING, ordinal BIGINT, json_payload STRING"
# Characters read at once, and those of fragments sent on at once; a longer element is read and sent whole.
DEFAULT_CHUNK = 1 << 20
DEFAULT_BATCH_CHARS = 1 << 22
_WS = " \t\n\r"


class _Cursor:
    """Text buffer over a reader, refilled on demand and trimmed as it is consumed."""

    def __init__(self, reader, chunk: int):
        self.reader = reader
        self.chunk = chunk
        self.buf = ""
        self.pos = 0
        self.eof = False

    def more(self) -> bool:
        """Reads on, keeping only the text not consumed yet; a long unfinished element doubles with each read."""
        if self.eof:
            return False
        rest = self.buf[self.pos :]
        data = self.reader.read(max(self.chunk, len(rest)))
        if not data:
            self.eof = True
            return False
        self.buf, self.pos = rest + data, 0
        return True

    def peek(self) -> str:
        while True:
            while self.pos < len(self.buf) and self.buf[self.pos] in _WS:
                self.pos += 1
            if self.pos < len(self.buf):
                return self.buf[self.pos]
            if not self.more():
                return ""

    def expect(self, ch: str) -> None:
        got = self.peek()
        if got != ch:
            raise ValueError(f"expected {ch!r} at offset {self.pos}, found {got!r}")
        self.pos += 1

    def value(self, decoder: json.JSONDecoder):
        """Decodes the next JSON value; returns (value, start, end) offsets in ``buf``.

        A value that touches the end of the buffer may be cut short (a
        number), so more text is read until it is followed by a character
        or the input ends.
        """
        self.peek()
        while True:
            start = self.pos
            try:
                val, end = decoder.raw_decode(self.buf, start)
            except json.JSONDecodeError:
                if self.more():
                    continue
                raise
            if end >= len(self.buf) and self.more():
                continue
            return val, start, end


def split_document(reader, chunk: int = DEFAULT_CHUNK) -> Iterator[tuple[str, int, str]]:
    """Yields ``(header_key, ordinal, json_text)`` for one document read from ``reader``."""
    cur = _Cursor(reader, chunk)
    dec = json.JSONDecoder()
    header: dict = {}
    cur.expect("{")
    if cur.peek() == "}":
        cur.pos += 1
    else:
        while True:
            key, _, end = cur.value(dec)
            cur.pos = end
            cur.expect(":")
            if key in SPLIT_KEYS and cur.peek() == "[":
                cur.pos += 1
                ordinal = 0
                if cur.peek() == "]":
                    cur.pos += 1
                else:
                    while True:
                        _, start, end = cur.value(dec)
                        yield key, ordinal, cur.buf[start:end]
                        ordinal += 1
                        cur.pos = end
                        sep = cur.peek()
                        cur.pos += 1
                        if sep == "]":
                            break
                        if sep != ",":
                            raise ValueError(f"bad array separator {sep!r}")
            else:
                val, _, end = cur.value(dec)
                cur.pos = end
                if not isinstance(val, list):
                    header[key] = val
            sep = cur.peek()
            cur.pos += 1
            if sep == "}":
                break
            if sep != ",":
                raise ValueError(f"bad object separator {sep!r}")
    yield HEADER_KEY, 0, json.dumps(header, ensure_ascii=False)


def _batches(rows: Iterator[tuple[str, str, int, str]], max_rows: int, max_chars: int) -> Iterator[pa.RecordBatch]:
    names, keys, ords, texts = [], [], [], []
    size = 0
    for name, key, ordinal, text in rows:
        names.append(name)
        keys.append(key)
        ords.append(ordinal)
        texts.append(text)
        size += len(text)
        if len(texts) >= max_rows or size >= max_chars:
            yield _batch(names, keys, ords, texts)
            names, keys, ords, texts = [], [], [], []
            size = 0
    if texts:
        yield _batch(names, keys, ords, texts)


def _batch(names, keys, ords, texts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(keys, pa.string()),
         pa.array(ords, pa.int64()), pa.array(texts, pa.large_string()).cast(pa.string())],
        names=["file_name", "header_key", "ordinal", "json_payload"],
    )


class _PieceReader:
    """Text of one document from its consecutive pieces of UTF-8 bytes."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces = pieces
        self.decoder = codecs.getincrementaldecoder("utf-8")()

    def read(self, size: int) -> str:
        """At least ``size`` characters, unless the document ends; a piece is never kept back."""
        parts, length = [], 0
        while length < size and (piece := next(self.pieces, None)) is not None:
            parts.append(self.decoder.decode(piece))
            length += len(parts[-1])
        return "".join(parts)


def split_pieces(batches: Iterator[pa.RecordBatch], chunk: int = DEFAULT_CHUNK,
                 max_rows: int = 4096, max_chars: int = DEFAULT_BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` function over (file_name, start, piece) rows: documents cut into pieces of bytes, in order.

    A piece that starts at 0 begins a new document.
    """

    def pieces():
        document = 0
        for batch in batches:
            names, starts = batch.column("file_name").to_pylist(), batch.column("start").to_pylist()
            for name, start, piece in zip(names, starts, batch.column("piece"), strict=True):
                document += start == 0
                yield document, name, piece.as_py()

    def rows():
        for _, own in groupby(pieces(), key=itemgetter(0)):
            _, name, first = next(own)
            reader = _PieceReader(chain([first], map(itemgetter(2), own)))
            for key, ordinal, payload in split_document(reader, chunk):
                yield name, key, ordinal, payload

    yield from _batches(rows(), max_rows, max_chars)


def open_text(path: str):
    """Opens a local or remote file as UTF-8 text; compressed files (``.gz``,
    ``.zst``, ...) are decompressed while reading, detected by extension."""
    filesystem, inner = locate(path)
    return io.TextIOWrapper(filesystem.open_input_stream(inner, compression="detect"), encoding="utf-8")


def split_paths(batches: Iterator[pa.RecordBatch], chunk: int = DEFAULT_CHUNK,
                max_rows: int = 4096, max_chars: int = DEFAULT_BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` function over rows with a ``path`` column: each task opens its files.

    The file name reported is the last path segment, without a ``.gz``
    suffix.
    """

    def rows():
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = path.rsplit("/", 1)[-1]
                if name.endswith(".gz"):
                    name = name[:-3]
                with open_text(path) as reader:
                    for key, ordinal, payload in split_document(reader, chunk):
                        yield name, key, ordinal, payload

    yield from _batches(rows(), max_rows, max_chars)
