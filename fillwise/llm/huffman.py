"""Canonical Huffman codes of limited length over whole arrays of ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest code. A decoding table has 2**MAX_BITS entries, and so many ids can have a code.
MAX_BITS = 20
#: Ids between two checkpoints; decoding starts at every checkpoint at once.
INTERVAL = 128


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """The bits of each symbol in the shortest prefix code without codes over ``limit`` bits (package-merge).

    Symbols that never occur get 0 bits.
    """
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] > 0]
    lengths, n = np.zeros(len(counts), np.int64), len(order)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit into codes of {limit} bits")
    if n <= 1:
        lengths[order] = 1
        return lengths
    leaves = counts[order].astype(np.int64)
    items, packed = leaves, [np.zeros(n, bool)]
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        place = np.argsort(both, kind="stable")
        items = both[place]
        packed.append(place >= n)
    take = 2 * n - 2
    for is_pair in reversed(packed):
        pairs = int(is_pair[:take].sum())
        lengths[order[:take - pairs]] += 1
        take = 2 * pairs
    return lengths


@dataclass
class Coder:
    """Encodes and decodes arrays of ids with the canonical code that ``lengths`` (bits by id) defines."""

    lengths: np.ndarray

    def __post_init__(self):
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        bits = self.lengths[used].astype(np.int64)
        self.width = int(bits.max(initial=1))
        room = np.int64(1) << (self.width - bits)
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[used] = (np.cumsum(room) - room) >> (self.width - bits)
        unused = (1 << self.width) - int(room.sum())
        self.symbol_at = np.pad(np.repeat(used.astype(np.uint32), room), (0, unused))
        self.bits_at = np.pad(np.repeat(bits, room), (0, unused))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits, and the bits that each run of ``INTERVAL`` ids takes."""
        bits = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(bits)
        if not len(ids):
            return b"", np.empty(0, np.uint16)
        begin = ends - bits
        word, shift = begin >> 6, 64 - (begin & 63) - bits
        code = self.codes[ids]
        inside = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
        out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[heads]] = np.bitwise_or.reduceat(inside, heads)
        over = np.flatnonzero(shift < 0)
        out[word[over] + 1] |= code[over] << (64 + shift[over]).astype(np.uint64)
        runs = np.diff(np.append(begin[::INTERVAL], ends[-1])).astype(np.uint16)
        return out.astype(">u8").tobytes()[:int(ends[-1] + 7) // 8], runs

    def decode(self, coded: bytes, runs: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of ``coded``. All runs are decoded side by side, one table look-up per id."""
        spare = INTERVAL * self.width // 8 + 8
        raw = np.frombuffer(coded + bytes(spare), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = np.cumsum(runs, dtype=np.int64) - runs
        out = np.empty((INTERVAL, len(runs)), np.uint32)
        mask = (1 << self.width) - 1
        for step in range(INTERVAL):
            entry = (window[at >> 3] >> (32 - self.width - (at & 7))) & mask
            out[step] = self.symbol_at[entry]
            at += self.bits_at[entry]
        return out.T.reshape(-1)[:n]
