"""How the tokens of two tokenizers lie over each other, and which pairs of ids belong together.

Wherever a token of A and a token of B end at the same byte, a document is cut. All tokens
of A between two cuts are linked with all tokens of B there. Over a corpus, the pairs of ids
that are linked in most documents translate one vocabulary into the other.

Documents are read in chunks of about a megabyte of text. A chunk lists its distinct
pairs of ids once, so the tables that are counted and joined over the cluster have one row
per chunk and pair, however often a document repeats a pair.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.stage import stage
from .word_tokens import byte_bpe, byte_lengths, distinct_words, gather, piece_bpe, piece_bytes
from .words import slices
from .workers import prepare_workers

#: Groups with more pairs of tokens than this are reduced to distinct ids before they are paired.
LARGE_GROUP = 1_000
#: An id of A is above these bits of a pair, an id of B in them.
B_BITS = 24


@dataclass
class Tokens:
    """Tokens of several texts: ids, the byte after each, and the first token of each text and of each word."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    first_of_word: np.ndarray

    def keep(self, texts: np.ndarray, word_texts: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Only the tokens of some ``texts`` (a mask)."""
        counts = np.diff(self.first) * texts
        ids = self.ids[np.repeat(texts, np.diff(self.first))]
        words = np.diff(self.first_of_word) * texts[word_texts]
        return Tokens(ids, np.cumsum(lengths[ids]), np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(words)]))


def gallop(values: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The first place in the ascending ``longer`` that is not below each value, from ``start`` on.

    Steps double until they reach the value, then the last step is halved down. ``longer`` must end with the largest value.
    """
    low, high, step = start - 1, start.copy(), 1
    open_ = np.flatnonzero(longer[high] < values)
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, len(longer) - 1)
        step *= 2
        open_ = open_[longer[high[open_]] < values[open_]]
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = longer[middle] < values[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def common_ends(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the tokens that end at the same byte. In each text the shorter list is looked up in the longer."""
    found = []
    a_drives = np.diff(a.first) <= np.diff(b.first)
    for short, long, drives in ((a, b, a_drives), (b, a, ~a_drives)):
        counts = np.diff(short.first) * drives
        place = gather(short.first[:-1], counts)
        if not len(place):
            found.append((place, place))
            continue
        word_start = np.repeat(long.first_of_word[:-1], np.diff(short.first_of_word))
        other = gallop(short.ends[place], long.ends, word_start[place])
        same = long.ends[other] == short.ends[place]
        found.append((place[same], other[same]))
    (a1, b1), (b2, a2) = found
    return np.sort(np.concatenate([a1, a2])), np.sort(np.concatenate([b1, b2]))


def linked_pairs(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, pair) of all groups, in ascending order, and how many links each has.

    Group i holds the tokens from ``cut_a[i]`` and ``cut_b[i]`` to the next cut, and lies in text ``text[i]``.
    """
    n_a, n_b = np.diff(cut_a), np.diff(cut_b)
    small = np.flatnonzero(n_a * n_b <= LARGE_GROUP)
    links = (n_a * n_b)[small]
    nth = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    width = np.repeat(n_b[small], links)
    pair = (a[np.repeat(cut_a[small], links) + nth // width].astype(np.int64) << B_BITS) | b[np.repeat(cut_b[small], links) + nth % width]
    texts = np.repeat(text[small], links)
    if len(texts) and (texts[-1] + 1) * (int(pair.max()) + 1) < 1 << 63:  # one number holds both, which sorts faster
        size = int(pair.max()) + 1
        both = np.sort(texts * size + pair)
        heads = np.flatnonzero(np.diff(both, prepend=-1))
        texts, pair, times = both[heads] // size, both[heads] % size, np.diff(np.append(heads, len(both)))
    else:
        order = np.lexsort((pair, texts))
        texts, pair, times = texts[order], pair[order], np.ones(len(pair), np.int64)
    large = []
    for i in np.flatnonzero(n_a * n_b > LARGE_GROUP):
        ids_a, times_a = np.unique(a[cut_a[i]:cut_a[i + 1]], return_counts=True)
        ids_b, times_b = np.unique(b[cut_b[i]:cut_b[i + 1]], return_counts=True)
        large.append((np.full(len(ids_a) * len(ids_b), text[i]), ((ids_a.astype(np.int64) << B_BITS)[:, None] | ids_b).ravel(), np.outer(times_a, times_b).ravel()))
    if large:
        texts, pair, times = (np.concatenate(x) for x in zip((texts, pair, times), *large))
        order = np.lexsort((pair, texts))
        texts, pair, times = texts[order], pair[order], times[order]
    heads = np.flatnonzero((np.diff(texts, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
    return texts[heads], pair[heads], np.add.reduceat(times, heads) if len(heads) else times


def written_groups(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, like ``1,2|3;4|5``, and where each group ends in it. Groups marked ``last`` have no semicolon."""
    n_a, n_b = np.diff(cut_a), np.diff(cut_b)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(cut_b[:-1], n_a)] = a
    ids[np.arange(len(b)) + np.repeat(cut_a[1:], n_b)] = b
    marks[cut_a[1:] + cut_b[:-1] - 1] = ord("|")
    marks[cut_a[1:] + cut_b[1:] - 1] = np.where(last, 0, ord(";"))
    digits = len(str(int(ids.max(initial=0))))
    signs = np.empty((len(ids), digits + 1), np.uint8)
    for i in range(digits):
        above = ids // 10 ** (digits - 1 - i)
        signs[:, i] = np.where((above > 0) | (i == digits - 1), above % 10 + ord("0"), 0)
    signs[:, -1] = marks
    lengths = np.cumsum((signs > 0).sum(axis=1))
    return signs[signs > 0].tobytes(), lengths[cut_a[1:] + cut_b[1:] - 1]


def _packed(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}" if n else "u1").astype(np.int64)


LONGS = pa.list_(pa.int64())
CHUNK = pa.schema([("chunk", pa.int64()), ("pairs", LONGS), ("n_docs", LONGS), ("doc_id", LONGS), ("n_a", LONGS), ("n_b", LONGS), ("n_groups", LONGS),
                   ("n_links", LONGS), ("groups_sha256", pa.list_(pa.string())), ("n_pairs", LONGS), ("held", pa.binary()), ("times", pa.binary())])
CHUNK_SQL = ("chunk long, pairs array<long>, n_docs array<long>, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
             "n_links array<long>, groups_sha256 array<string>, n_pairs array<long>, held binary, times binary")


def align_texts(texts: pa.Array, byte_path: str, piece_path: str) -> dict:
    """The columns of a chunk for ``texts``, all but chunk and doc_id."""
    words = distinct_words(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.cast(pa.large_string()), pa.scalar(" ", pa.large_string())))
    word_text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    n_bytes = pc.fill_null(pc.binary_length(texts), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    lengths = byte_lengths(byte_path), np.array([len(p) for p in piece_bytes(piece_path)])
    both, exact = [], n_bytes > 1
    for encoder, length in zip((byte_bpe(byte_path, True), piece_bpe(piece_path)), lengths):
        ids, by_word = encoder.ids_of(words)
        ends = np.cumsum(length[ids])
        both.append(Tokens(ids, ends, by_word[words.first], by_word))
        exact &= np.diff(np.concatenate([[0], ends])[both[-1].first]) == n_bytes
    a, b = (t.keep(exact, word_text, n) for t, n in zip(both, lengths))
    place_a, place_b = common_ends(a, b)
    cut_a, cut_b = np.concatenate([[0], place_a + 1]), np.concatenate([[0], place_b + 1])
    group_text = np.searchsorted(a.first, place_a, "right") - 1
    n_groups = np.bincount(group_text, minlength=len(texts))
    last = np.diff(group_text, append=-1) != 0
    written, ends = written_groups(a.ids, b.ids, cut_a, cut_b, last)
    ends = np.concatenate([[0], ends[last]])
    shas = iter([sha256(written[x:y]).hexdigest() for x, y in zip(ends, ends[1:])])
    texts_of, pair, times = linked_pairs(a.ids, b.ids, cut_a, cut_b, group_text)
    pairs, held, n_docs = np.unique(pair, return_inverse=True, return_counts=True)
    n_links = np.concatenate([[0], np.cumsum(np.diff(cut_a) * np.diff(cut_b))])[np.concatenate([[0], np.cumsum(n_groups)])]
    return {"pairs": pairs, "n_docs": n_docs, "n_a": np.diff(a.first), "n_b": np.diff(b.first), "n_groups": n_groups, "n_links": np.diff(n_links),
            "groups_sha256": [next(shas) if n else "" for n in n_groups], "n_pairs": np.bincount(texts_of, minlength=len(texts)),
            "held": _packed(held), "times": _packed(times)}


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers over all ``docs`` (doc_id, text).

    ``byte_path`` is a byte-level vocabulary (A), ``piece_path`` a piece model (B), which puts a space before each
    text; A reads the same space. Returns two tables:

    - by document: doc_id, n_a and n_b (tokens), n_groups, n_links (linked pairs of tokens), n_best (links whose pair
      of ids is linked in as many documents as any pair of its A id), count_sum (those document counts, over all
      links) and groups_sha256 (of the groups as text: ``a1,a2|b1;a3|b2``).
    - by pair of ids: a_id, b_id, n_docs (documents that link them) and best (no other b_id has more).

    A null or empty text, and one whose tokens do not spell it exactly, has zeros and an empty string. Strings of
    special tokens are ordinary text. Repeated rows and null doc_ids are documents of their own, very long texts a chunk of
    their own; other columns are left out.
    """
    prepare_workers(docs.sparkSession)

    def read(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch):
                row = {"chunk": chunk, "doc_id": part.column("doc_id")} | align_texts(part.column("text"), byte_path, piece_path)
                chunk += 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([row[f.name]], f.type) if f.name in ("chunk", "held", "times") else
                    pa.ListArray.from_arrays(pa.array([0, len(row[f.name])], pa.int32()), pa.array(row[f.name], f.type.value_type)) for f in CHUNK], schema=CHUNK)

    chunks = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, CHUNK_SQL), "aligned")
    counts = (chunks.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("n_docs"))
              .withColumn("a_id", F.shiftright("pair", B_BITS)))
    counts = counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id")))  # as many rows as B has ids, at most
    counts = stage(counts, "pair-counts")
    known = (chunks.select("chunk", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
             .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("at", "n_docs", "best"))).alias("known")))  # the pairs of a megabyte of text

    def total(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n_pairs = row["n_pairs"].values.to_numpy()
                n = int(n_pairs.sum())
                held, times = _unpacked(row["held"].as_py(), n), _unpacked(row["times"].as_py(), n)
                known = {"n_docs": np.empty(0, np.int64), "best": np.empty(0, bool)}
                if row["known"].is_valid:
                    known = {k: row["known"].values.field(k).to_numpy(zero_copy_only=False) for k in known}
                ends = np.concatenate([[0], np.cumsum(n_pairs)])
                sums = [np.diff(np.concatenate([[0], np.cumsum(times * known[k][held])])[ends]) for k in ("best", "n_docs")]
                yield pa.RecordBatch.from_arrays(
                    [row[k].values for k in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [pa.array(s, pa.int64()) for s in sums] + [row["groups_sha256"].values],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    by_doc = (chunks.drop("pairs", "n_docs").join(known, "chunk", "left")
              .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "held", "times", "known")
              .mapInArrow(total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
    return by_doc, counts.select(F.col("a_id"), (F.col("pair") % (1 << B_BITS)).alias("b_id"), "n_docs", "best")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well two public tokenizers align on every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(vocabularies, "byte_bpe_50k.json"),
                            os.path.join(vocabularies, "piece_bpe_32k.model"))[0]
