import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import byte_pairs, token_files

TEXTS = [
    "Hello  world", None, "", " ", "a   b\n c \n\n  d", "\x1c a\x1c\x1cb !", "<|endoftext|> it's  'll we'd", "é ü 漢字 🙂🙂", "word " * 30_000,
    "x" * 5_000, " lead", "trail \t", "1234 567", "a\u00a0 b\u2003 c", "Hello  world",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def expected(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, token_files.VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(7 * i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string").repartition(4)


def test_token_files_round_trip(spark, documents, folder, expected, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_IDS", 50)
    token_files.write_token_files(documents, str(tmp_path / "ids"), os.path.join(folder, token_files.VOCABULARY_FILE))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    start = 0
    for i, (row, ids) in enumerate(zip(found, expected, strict=True)):
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (7 * i, start, [*ids, 0])
        start += len(ids) + 1


def test_no_documents(spark, documents, folder, tmp_path):
    token_files.write_token_files(documents.limit(0), str(tmp_path / "none"), os.path.join(folder, token_files.VOCABULARY_FILE))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_blocks_with_outliers():
    rng = np.random.default_rng(0)
    for top in (1, 200, 50_000, 2**32):
        ids = rng.integers(0, top, 10_000).astype(np.uint32)
        ids[::100] = 2**32 - 1
        data, starts = token_files.pack_ids(ids)
        assert np.array_equal(np.concatenate([token_files.unpack_block(data, s) for s in starts]), ids)
        # One block is read without the others.
        assert np.array_equal(token_files.unpack_block(data, starts[1]), ids[token_files.BLOCK : 2 * token_files.BLOCK])


def test_byte_pairs_equal_direct_encoding(documents, folder, expected):
    rank_file = os.path.join(folder, byte_pairs.RANK_FILE)
    found = sorted(byte_pairs.encoding_digests(documents, rank_file).collect())
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert [tuple(r) for r in found] == [
        (7 * i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((t or "").encode())) for i, (t, ids) in enumerate(zip(TEXTS, expected))
    ]


def test_safe_parts_change_nothing(folder):
    encoding = byte_pairs.load_encoding(os.path.join(folder, byte_pairs.RANK_FILE))
    for text in filter(None, TEXTS):
        parts = list(byte_pairs.safe_parts(text, 3))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
