"""Removal of word passages that repeat across documents.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Spark deals the
hashes into buckets, where each window is compared with the other documents that
hold it. Windows found in a document with a smaller id are removed; overlapping ones
merge into maximal intervals.

Within one slice of documents a window of several documents is settled on the spot:
all but the smallest document lose it, and only that one's copy is sent on. A
passage that a third of all documents share therefore sends one row per slice.
Two different windows are taken for equal only if 64 bits and the bucket number
agree; as buckets grow in number with the input, their chance stays near 1e-13 per window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.stage import stage
from .joins import join_checked
from .words import hash_words, mix, range_hashes, slices
from .workers import prepare_workers

#: Bytes of text whose windows meet in one bucket.
BUCKET_BYTES = 10_000_000
#: Bytes of text in which repeats are settled before anything is sent.
SLICE_BYTES = 8_000_000
ENTRIES = pa.schema([("bucket", pa.int32()), ("doc_id", pa.binary()), ("low", pa.binary()), ("high", pa.binary()), ("hash", pa.binary())])


def repeats_earlier(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries share their hash with an entry of a smaller document."""
    late = np.zeros(len(hashes), bool)
    if len(hashes):
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        least = np.minimum.reduceat(docs[order], start)
        late[order] = docs[order] > np.repeat(least, np.diff(np.append(start, len(order))))
    return late


def _pack(bucket: int, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> dict:
    """Places are split into the byte that varies and the part that repeats, which compresses better."""
    return {"bucket": bucket, "doc_id": docs.tobytes(), "low": (places & 255).astype(np.uint8).tobytes(),
            "high": (places >> 8).astype(np.int32).tobytes(), "hash": hashes.tobytes()}


def window_entries(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """All windows, packed by bucket: document, first word's place and hash. Entries without hashes are settled repeats."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                found = []
                for piece in slices(part):
                    words = hash_words(piece.column("text"))
                    begin, text = words.windows(size)
                    second = range_hashes(mix(words.hashes), begin, begin + size)
                    found.append((range_hashes(words.hashes, begin, begin + size), (mix(second) % np.uint64(buckets)).astype(np.int32),
                                  piece.column("doc_id").to_numpy()[text], begin - words.first[text]))
                hashes, bucket, ids, places = (np.concatenate(x) for x in zip(*found))
                late = repeats_earlier(hashes, ids)
                rows = [_pack(int(bucket[late][0]), ids[late], places[late], hashes[:0])] if late.any() else []
                hashes, bucket, ids, places = hashes[~late], bucket[~late], ids[~late], places[~late]
                order = np.argsort(bucket, kind="stable")
                cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
                rows += [_pack(int(bucket[order[a]]), ids[order[a:b]], places[order[a:b]], hashes[order[a:b]])
                         for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pylist(rows, ENTRIES)

    return docs.select("doc_id", "text").mapInArrow(run, "bucket int, doc_id binary, low binary, high binary, hash binary")


def _joined(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def _repeated_starts(parts: int):
    """Judge the windows of one bucket; those to remove are packed by a hash of their document."""
    def judge(table: pa.Table) -> pa.Table:
        settled = pc.equal(pc.binary_length(table.column("hash")), 0)
        known, rows = table.filter(settled), table.filter(pc.invert(settled))
        late = repeats_earlier(_joined(rows, "hash", np.uint64), _joined(rows, "doc_id", np.int64))
        ids = np.concatenate([_joined(known, "doc_id", np.int64), _joined(rows, "doc_id", np.int64)[late]])
        places = [_joined(x, "high", np.int32) * 256 + _joined(x, "low", np.uint8) for x in (known, rows)]
        places = np.concatenate([places[0], places[1][late]]).astype(np.int32)
        part = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(order))
        pieces = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"part": part[order[cuts[:-1]]] if len(order) else part, "doc_id": pa.array([ids[x].tobytes() for x in pieces], pa.binary()),
                         "starts": pa.array([places[x].tobytes() for x in pieces], pa.binary())})
    return judge


def _intervals(size: int):
    """Merge the windows of each document into intervals (begins, ends) of words."""
    def merge(table: pa.Table) -> pa.Table:
        ids, starts = _joined(table, "doc_id", np.int64), _joined(table, "starts", np.int32)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        new_doc = np.append(True, ids[1:] != ids[:-1])
        opens = np.flatnonzero(new_doc | np.append(True, np.diff(starts) > size))
        ends = starts[np.append(opens[1:] - 1, len(starts) - 1)] + np.int32(size)
        offsets = np.append(np.flatnonzero(new_doc[opens]), len(opens)).astype(np.int32)
        return pa.table({"doc_id": ids[new_doc], "begins": pa.ListArray.from_arrays(offsets, starts[opens]),
                         "ends": pa.ListArray.from_arrays(offsets, ends)})
    return merge


def removal_intervals(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, begins, ends): the maximal intervals of words that lie in a window repeated from a smaller document."""
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    repeated = window_entries(docs, size, buckets).groupBy("bucket").applyInArrow(
        _repeated_starts(buckets), "part int, doc_id binary, starts binary")
    return stage(repeated.groupBy("part").applyInArrow(_intervals(size), "doc_id long, begins array<int>, ends array<int>"),
                 "removal-intervals")


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every passage of ``size`` or more words that a smaller doc_id also holds.

    Words are separated by ASCII white space and compared unchanged. All windows are
    judged on the input. Returns doc_id, n_words, n_removed and kept_text, the words
    left joined by single spaces, one row per input row. A null or empty text has no
    words and gives an empty kept_text; rows with a null doc_id are returned whole, and
    rows that repeat a document get the same result. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = removal_intervals(docs.where("doc_id IS NOT NULL"), size)

    def run(batches):
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, begins, ends in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("begins").to_pylist(),
                                          batch.column("ends").to_pylist()):
                words = (text or b"").split()
                n_words.append(len(words))
                for a, b in zip(reversed(begins or []), reversed(ends or [])):
                    del words[a:b]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return (join_checked(docs, cuts, "doc_id", "left", "24 + 8 * size(begins)")
            .select("doc_id", "text", "begins", "ends").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a checksum of every document after removing passages of 50 words seen in earlier ones."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), 50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
