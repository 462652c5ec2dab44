"""Words of many texts as 64-bit hashes, computed for a whole Arrow array at once.

A word is a run of bytes that are not separators. Hashes are Rabin-Karp
polynomials modulo 2**64 over mixed values, so the hash of any word, and of any
run of consecutive words, comes from two entries of one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
SLICE_BYTES = 1_000_000
ROW_BYTES = 1_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.ones(n, np.uint64)
        steps[1:] = _BASE
        _powers = np.cumprod(steps)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def range_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The polynomial hash of ``values[begin:end]`` for every pair of positions."""
    powers, inverses = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return (total[end] - total[begin]) * inverses[begin]


@dataclass
class Words:
    """Hashed words of several texts: those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start index and text index of every window of ``size`` words inside one text."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        before = np.concatenate([[0], np.cumsum(counts)[:-1]])
        return np.arange(counts.sum()) - before[text] + self.first[:-1][text], text


@dataclass
class Spans:
    """Bytes of several texts and where their words begin and end; text i has words ``first[i]`` to ``first[i + 1]``."""

    raw: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text begins (one more entry than texts). Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def word_spans(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Spans:
    raw, edges = text_bytes(texts)
    if not len(raw):
        return Spans(raw, edges[:0], edges[:0], np.zeros(len(edges), np.int64))
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[raw]
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges[edges < len(raw)]] = False
    after[edges[edges > 0] - 1] = False
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Spans(raw, begin, end, np.searchsorted(begin, edges))


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Hash all words of ``texts``; a null text has none. ``fold_case`` lowers A-Z."""
    spans = word_spans(texts, separators)
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[65:91] += np.uint64(32)
    return Words(mix(range_hashes(mix(letters)[spans.raw], spans.begin, spans.end)), spans.first)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, one row at least.

    Each row counts ``ROW_BYTES`` besides its text, which bounds the rows of a slice too.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths + ROW_BYTES, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
