"""Token ids of a corpus in compact files: one Huffman code for all, blocks that can be read apart.

A folder of token files holds three parquet tables:

- ``code``: the bits of every id that occurs (``id``, ``bits``). The codes follow from these lengths.
- ``blocks``: some hundred thousand ids each (``part``, ``before``, ``doc_ids``, ``counts``, ``coded``, ``runs``).
  Parts follow each other in ascending doc_id, and so do the blocks of a part, which have ``before`` ids
  before them there. ``counts`` holds the ids of each document of the block, ``coded`` their codes, and
  ``runs`` the bits of every 128 ids as little-endian unsigned 16-bit integers: the places where decoding can start.
- ``parts``: the ids before each part (``part``, ``start``).
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.stage import stage
from ..session import work_dir
from .huffman import Coder, code_lengths
from .joins import join_checked
from .word_tokens import byte_bpe, distinct_words
from .words import slices
from .workers import prepare_workers

BLOCK_IDS = 200_000
#: Distinct words that a worker remembers, in about 50 bytes each: one vocabulary leaves room for many.
REMEMBERED = 2_000_000
IDS = np.dtype("<u4")


def encoded_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """(doc_id, ids, n, mark) for every text: its ids with ``end_id`` behind, packed, their number and their checksum.

    Each task adds a row that has only ``counts``, how often each id occurs in the task, packed.
    """
    def run(batches):
        encoder, total = byte_bpe(vocabulary, False, REMEMBERED), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch):
                words = distinct_words(part.column("text"))
                ids, ends = encoder.ids_of(words)
                first = ends[words.first]
                ids = np.insert(ids, first[1:], end_id).astype(IDS)
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
                first = first + np.arange(len(first))
                rows = [ids[a:b] for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(pack, rows), pa.binary()), pa.array(np.diff(first)),
                     pa.array([zlib.crc32(r) for r in rows], pa.int64()), pa.nulls(len(rows), pa.binary())], ENCODED.names)
        yield pa.RecordBatch.from_pylist([{"counts": pack(total), "n": len(total)}], ENCODED)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary, n long, mark long, counts binary")


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers in the fewest bytes that hold each, compressed."""
    return pa.compress(values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes(), codec="zstd", asbytes=True)


def unpack(packed: pa.Scalar, n: int) -> np.ndarray:
    """The ``n`` integers that ``pack`` wrote, of at most 8 bytes each."""
    data = pa.CompressedInputStream(pa.BufferReader(packed.as_buffer()), "zstd").read() if n else b""
    return np.frombuffer(data, f"<u{len(data) // max(n, 1) or 1}")


def _id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs, from the counts of all tasks."""
    def run(batches):
        for batch in batches:
            for packed, n in zip(batch.column("counts"), batch.column("n").to_pylist()):
                counts = unpack(packed, n).astype(np.int64)
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "total"])

    totals = (encoded.where("counts IS NOT NULL").select("counts", "n").mapInArrow(run, "id long, total long")
              .groupBy("id").agg(F.sum("total").alias("total")).toPandas())  # one row per id of the vocabulary at most
    by_id = np.zeros(int(totals["id"].max()) + 1 if len(totals) else 0, np.int64)
    by_id[totals["id"]] = totals["total"]
    return by_id


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("n", pa.int64()), ("mark", pa.int64()), ("counts", pa.binary())])
BLOCKS = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                    ("coded", pa.binary()), ("runs", pa.binary())])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file at ``vocabulary`` and write them to the new folder ``path``.

    Every document ends with ``end_id``; a null or empty text has only that. Special tokens are not added, and
    their strings in a text count as special tokens. Documents stand in ascending doc_id, null first; rows of
    the same doc_id are all kept, in the order of their ids' checksums. Very long texts make a block of their own.
    Other columns are left out, and an empty table gives files without blocks.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoded = stage(encoded_documents(docs, vocabulary, end_id), "token-ids")
    lengths = code_lengths(_id_counts(encoded))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id long, bits long").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches):
        coder, part, before = Coder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, rows, held = [], [], 0

        def block():
            coded, runs = coder.encode(np.concatenate(rows))
            return pa.RecordBatch.from_pylist([{"part": part, "before": before, "doc_ids": doc_ids, "counts": [len(r) for r in rows],
                                                "coded": coded, "runs": runs.astype("<u2").tobytes()}], BLOCKS)

        for batch in batches:
            for doc_id, ids, n in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), batch.column("n").to_pylist()):
                if rows and held + n > BLOCK_IDS:
                    yield block()
                    doc_ids, rows, before, held = [], [], before + held, 0
                doc_ids.append(doc_id)
                rows.append(unpack(ids, n))
                held += n
        if rows:
            yield block()

    (encoded.where("counts IS NULL").select("doc_id", "mark", "n", "ids").repartitionByRange("doc_id", "mark").sortWithinPartitions("doc_id", "mark")
     .mapInArrow(run, "part int, before long, doc_ids array<long>, counts array<long>, coded binary, runs binary")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(F.expr("aggregate(counts, 0L, (a, n) -> a + n)")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the token files at ``path``.

    ``ids`` are little-endian unsigned 32-bit integers, and ``start`` is the number of ids of all documents before.
    """
    prepare_workers(spark)
    code = spark.read.parquet(f"{path}/code").toPandas()  # one row per id of the vocabulary at most
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 0, np.int64)
    lengths[code["id"]] = code["bits"]
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches):
        coder = Coder(shared.value)
        for batch in batches:
            for row in range(len(batch)):
                counts = batch.column("counts")[row].values.to_numpy()
                ends = np.cumsum(counts)
                runs = np.frombuffer(batch.column("runs")[row].as_buffer(), "<u2")
                ids = coder.decode(batch.column("coded")[row].as_py(), runs, int(ends[-1])).astype(IDS)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids")[row].values, pa.array(starts + batch.column("start")[row].as_py()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    blocks = join_checked(spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/parts"), "part", "inner")
    return (blocks.select("doc_ids", "counts", "coded", "runs", (F.col("start") + F.col("before")).alias("start"))
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the corpus's token files, and the length and checksum of what is read back from there."""
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
