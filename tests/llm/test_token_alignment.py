import hashlib
import os
from bisect import bisect_left
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import token_alignment as alignment

# Made-up texts with odd spaces, split characters, look-alikes of special tokens and characters that vocabularies treat specially.
TEXTS = [
    None, "", " ", "  ", "one", "The cat sat on the mat.", " two  words ", "a\tb\n\nc \n d", "é😀 naïve Ａ ﬁ ½", "नमस्ते दुनिया 世界 こんにちは", "x</s>y <s> <unk> <|endoftext|> <0x41>",
    "a▁b plain", "\x00\x01 \x7f​ ﻿ x", "word " * 400, "(well-known) 12,345.67% $5 don't", "👩‍👩‍👧 é \U0010ffff", "supercalifragilistic" * 30, "a \x1c b \x85 c d",
]


ALPHABET = alignment.byte_alphabet()


def _bytes_a(token):
    return bytes(ALPHABET[c] for c in token)


def _expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    found = []
    for text in texts:
        text = text or ""
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        parts = [[_bytes_a(one.id_to_token(i)) for i in a]]
        parts.append([bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b])
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            found.append(([], [], "", []))
            continue
        spans = []
        for ids, tokens in zip((a, b), parts, strict=True):
            at, some = 0, []
            for i, token in zip(ids, tokens, strict=True):
                some.append((i, at, at + len(token)))
                at += len(token)
            spans.append(some)
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = [([], []) for _ in cuts]
        for side, some in enumerate(spans):
            for i, _, end in some:
                groups[bisect_left(cuts, end)][side].append(str(i))
        groups = ["|".join(map(",".join, g)) for g in groups]
        # Of every byte, the token that holds it.
        owners = [[k for k, (_, start, end) in enumerate(some) for _ in range(start, end)] for some in spans]
        links = [(a[k], b[m]) for k, m in sorted(set(zip(*owners, strict=True)))]
        found.append((a, b, ";".join(groups), links))
    counts = Counter(p for _, _, _, links in found for p in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return [
        (len(a), len(b), len(g.split(";")) if g else 0, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(g.encode()).hexdigest() if g else "")
        for a, b, g, links in found
    ]


def test_equals_brute_force_over_whole_texts(spark):
    texts = [*TEXTS, TEXTS[5], TEXTS[5]]
    rows = [(i if i != 4 else None, t, "x") for i, t in enumerate(texts)] + [(0, TEXTS[6], "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    found = [tuple(r) for r in alignment.alignment_scores(documents, *files).collect()]
    expected = [(i, *e) for (i, _, _), e in zip(rows, _expected([t for _, t, _ in rows]), strict=True)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert alignment.alignment_scores(documents.limit(0), *files).count() == 0


def test_documents_equal_brute_force(spark, small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.aligned_documents(spark, small).collect()}
    assert found == dict(zip(texts, _expected(texts.values()), strict=True))
