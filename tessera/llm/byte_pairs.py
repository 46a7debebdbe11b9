"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tessera.llm.batches import by_text_size, with_column
from tessera.sources.tables import read_table

# The published split pattern of the rank files' vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Texts of more characters are encoded in parts.
PART_CHARS = 200_000
# No match of the pattern reaches over a single space between two other characters, so a cut before it changes nothing.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a file with one base64 token and its rank on each line; read once for each Python process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where the split pattern always ends a match."""
    at = 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    return [i for part in safe_parts(text or "") for i in encoding.encode_ordinary(part)]


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of every whole text, in place of any column of that name.

    A null text has no ids, as an empty one. Strings that look like special
    tokens are ordinary text. ``rank_file`` must exist on every worker.
    """
    schema = StructType([*(f for f in df.schema.fields if f.name != ids), StructField(ids, ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in by_text_size(batches, text):
            found = [encode_text(encoding, x) for x in batch.column(text).to_pylist()]
            yield with_column(batch, ids, pa.array(found, pa.list_(pa.int32())))

    return df.mapInArrow(encode, schema)


def id_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    """Each row's ids, none for a null; one NumPy view of all ids is much faster to read than Arrow values one by one."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    ends = np.cumsum(lengths)
    values = ids.flatten().to_numpy(zero_copy_only=False)
    return (values[end - n : end].tolist() for end, n in zip(ends, lengths, strict=True))


def decode_ids(df: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the bytes that the token ids stand for; ids that end inside a character give the bytes as they are."""
    schema = StructType([*(f for f in df.schema.fields if f.name != decoded), StructField(decoded, BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = [encoding.decode_bytes(x) for x in id_lists(rows.column(ids))]
                yield with_column(rows, decoded, pa.array(found, pa.binary()))

    return df.mapInArrow(decode, schema)


def encoding_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: hashes of each text's ids and of the bytes decoded from them."""
    encoded = encode_texts(documents.select("doc_id", "text"), rank_file).select("doc_id", "ids")
    return decode_ids(encoded, rank_file).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids and gives the hashes of both."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encoding_digests(read_table(spark, folder, "documents"), rank_file)
