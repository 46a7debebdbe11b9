"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing whole batches keeps one NumPy pass per step
instead of one Python object per word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_LONG_WORD = 512
_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
_MIX_C = np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambler of unsigned 64-bit integers."""
    h = h + _MIX_A
    h = (h ^ (h >> np.uint64(30))) * _MIX_B
    h = (h ^ (h >> np.uint64(27))) * _MIX_C
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset at which each text starts (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more than texts)."""
    inner = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inner))
    after = np.concatenate((inner, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of each text's first word (one more than texts).

    ``lower`` maps A-Z to a-z first; other letters keep their case. Null texts hold no words.
    """
    data, bounds = text_bytes(texts)
    starts, ends, firsts = word_spans(data, bounds)
    if lower:
        data = _TO_LOWER[data]
    return hash_spans(data, starts, ends), firsts


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte span, eight bytes at a step."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64))
    left = np.flatnonzero(lengths <= _LONG_WORD)
    at = 0
    while len(left):
        part = eights[starts[left] + at] & _BYTE_MASKS[np.minimum(lengths[left] - at, 8)]
        hashes[left] = mix(hashes[left] ^ part)
        at += 8
        left = left[lengths[left] > at]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes; as many as there are full runs."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = mix(out ^ hashes[i : i + count])
    return out


def full_runs(firsts: np.ndarray, n: int) -> np.ndarray:
    """For each start in ``sequence_hashes``, whether its run stays within one text."""
    total = int(firsts[-1])
    ok = np.ones(max(total - n + 1, 0), dtype=bool)
    for i in range(1, n):
        crossing = firsts[1:-1] - i
        ok[crossing[(crossing >= 0) & (crossing < len(ok))]] = False
    return ok
