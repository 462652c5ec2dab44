"""Token ids of many texts at once, where every distinct word is encoded only once.

The tokenizers used here never join a word with the single space before the next one,
so a text is cut before each such space, and the ids of a text are those of its words
in a row. Most words repeat, so few reach the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from .words import mix, range_hashes, text_bytes

#: Distinct words that a worker remembers before it starts anew, in about 50 bytes each.
REMEMBERED = 400_000
LONG_WORD = 256

SPACE = 0x20


def _solid_after(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that begins at ``at`` is surely no white space: ASCII from 0x21, or a first byte
    that begins no white space in Unicode (C2, E1, E2 and E3 do)."""
    first = raw[at]
    return ((first > SPACE) & (first < 0x7F)) | ((first > 0xC2) & (first < 0xE1)) | (first > 0xE3)


def _solid_before(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The same for the character that ends before ``at``."""
    one, two, three, four = (raw[np.maximum(at - i, 0)] for i in (1, 2, 3, 4))
    solid = (one > SPACE) & (one < 0x7F)
    solid |= (one >= 0x80) & (two > 0xC2) & (two < 0xE0)
    return solid | ((one >= 0x80) & ((two & 0xC0) == 0x80) & (((three > 0xE3) & (three < 0xF0)) | (((three & 0xC0) == 0x80) & (four >= 0xF0))))


@dataclass
class TextWords:
    """The distinct words of several texts, and ``places``, the word at each position; text i has ``first[i]:first[i + 1]``."""

    distinct: pa.Array
    places: np.ndarray
    first: np.ndarray


def distinct_words(texts: pa.Array) -> TextWords:
    """Cut ``texts`` into words with their leading space, without losing a byte. Null is empty."""
    raw, edges = text_bytes(texts)
    at = np.flatnonzero(raw[1:-1] == SPACE) + 1 if len(raw) > 2 else np.empty(0, np.int64)
    at = at[_solid_after(raw, at + 1)]
    borders = np.sort(np.concatenate([at[_solid_before(raw, at)], edges]), kind="stable")
    borders = borders[np.append(True, borders[1:] != borders[:-1])]
    words = pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(raw)])
    coded = words.dictionary_encode()
    return TextWords(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(borders, edges))


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` to ``starts[i] + counts[i]``, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Growing:
    """An array that is appended to without being copied every time."""

    def __init__(self, kind: type):
        self.room, self.size = np.empty(1024, kind), 0

    def append(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            self.room = np.concatenate([self.room[:self.size], np.empty(max(end, 2 * self.size) - self.size, self.room.dtype)])
        self.room[self.size:end] = values
        self.size = end

    @property
    def values(self) -> np.ndarray:
        return self.room[:self.size]


def _word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each word, and its bytes."""
    raw, edges = text_bytes(words)
    letters = np.arange(256, dtype=np.uint64)
    one, two = (range_hashes(mix(letters + np.uint64(seed))[raw], edges[:-1], edges[1:]) for seed in (256, 512))
    return mix(one), mix(two), np.diff(edges)


class WordEncoder:
    """Ids by word. ``encode`` takes distinct words and returns all their ids in a row and the number of ids of each.

    Words are remembered by 128 bits of hashes, which take a fraction of the memory of the words; words of more
    than ``LONG_WORD`` bytes are encoded every time.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.encode = encode
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)  # in ascending order of hashes
        self.checks, self.starts, self.ids = Growing(np.uint64), Growing(np.int64), Growing(np.int32)
        self.starts.append(np.zeros(1, np.int64))

    def lookup(self, words: pa.Array) -> np.ndarray:
        """The number of each word in ``starts``; unknown ones are encoded."""
        if len(self.checks.values) > self.remembered:
            self._forget()
        hashes, checks, lengths = _word_hashes(words)
        number, known = np.full(len(words), -1, np.int64), len(self.checks.values)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = (self.hashes[at] == hashes) & (self.checks.values[self.numbers[at]] == checks)
            number[same] = self.numbers[at[same]]
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = known + np.arange(len(new))
            ids, counts = self.encode(words.take(pa.array(new)))
            self.checks.append(checks[new])
            self.ids.append(ids)
            self.starts.append(self.starts.values[-1] + np.cumsum(counts))
            new = new[lengths[new] <= LONG_WORD]
            new = new[np.argsort(hashes[new])]
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes, self.numbers = np.insert(self.hashes, at, hashes[new]), np.insert(self.numbers, at, number[new])
        return number

    def ids_of(self, words: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each place of ``words`` begin (one more entry than places)."""
        number = self.lookup(words.distinct)
        starts = self.starts.values[number]
        counts = (self.starts.values[number + 1] - starts)[words.places]
        return self.ids.values[gather(starts[words.places], counts)], np.concatenate([[0], np.cumsum(counts)])


@cache
def byte_bpe(path: str, plain_specials: bool, remembered: int = REMEMBERED) -> WordEncoder:
    """The encoder of the byte-level vocabulary at ``path``, one for all tasks of a Python worker.

    ``plain_specials`` reads the special tokens' strings in a text as ordinary text. New words
    are encoded in one joined text, which is faster; the tokens' lengths tell them apart again.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    lengths = byte_lengths(path)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, edges = text_bytes(words)
        joined = np.flatnonzero(np.diff(edges) > 1)
        begin, end = edges[joined], edges[joined + 1]
        joined = joined[(raw[begin] == SPACE) & _solid_after(raw, begin + 1) & _solid_before(raw, end)]
        apart = np.setdiff1d(np.arange(len(words)), joined, assume_unique=True)
        raw, edges = text_bytes(words.take(pa.array(joined)))
        ids = np.array(tokenizer.encode_batch_fast([raw.tobytes().decode()], add_special_tokens=False)[0].ids, np.int64)
        cuts = np.searchsorted(np.cumsum(lengths[ids]), edges[1:], "left") + 1
        counts = np.diff(cuts, prepend=0)
        if len(apart):
            others = [e.ids for e in tokenizer.encode_batch_fast(words.take(pa.array(apart)).to_pylist(), add_special_tokens=False)]
            order = np.argsort(np.concatenate([joined, apart]))
            ids = np.concatenate([ids, *[np.array(o, np.int64) for o in others]])
            counts = np.concatenate([counts, [len(o) for o in others]]).astype(np.int64)
            starts = np.cumsum(counts) - counts
            ids, counts = ids[gather(starts[order], counts[order])], counts[order]
        return ids, counts

    return WordEncoder(encode, remembered)


@cache
def byte_lengths(path: str) -> np.ndarray:
    """Bytes of each token of the byte-level vocabulary at ``path``, by id."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])


@cache
def piece_bytes(path: str) -> list[bytes]:
    """The text that each piece of the model at ``path`` stands for, by id."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]


@cache
def piece_bpe(path: str) -> WordEncoder:
    """The encoder of the piece model at ``path``, which puts a space before a text; words must begin with one.

    A word that its pieces do not spell exactly gets no ids.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    spelt = piece_bytes(path)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        coded = [ids if b"".join([spelt[i] for i in ids]) == text.encode() else []
                 for text, ids in zip(texts, model.encode([t[1:] for t in texts], num_threads=1))]
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.int64, int(counts.sum())), counts

    return WordEncoder(encode)
