"""Rabin-Karp hashes of words and of runs of words, for whole Arrow batches.

A polynomial hash modulo 2**64 of every substring follows from prefix sums: the
difference of two sums, divided by the power at the start.  The base is odd and so
has an inverse, which makes the division a multiplication.  Values are mixed
afterwards, because the low bits of such a hash depend on little of the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _substrings(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    terms = values * _powers(base, len(values))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])
    undo = _powers(pow(base, -1, 1 << 64), len(values))
    return _mix((sums[ends] - sums[starts]) * undo[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (run without ASCII white space), and each text's word count."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([(data != 32) & ((data < 9) | (data > 13)), [False]])
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True  # no word goes on from one text into the next
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    hashes = _substrings(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_BASE)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _substrings(words, starts, starts + length, WORD_BASE)
