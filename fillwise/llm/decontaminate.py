"""Benchmark passages in training documents, found by spaced seeds.

A mask such as 11101011 hashes only the word positions marked 1, so a hit survives
replaced words at the others. The masks are chosen so that wherever the allowed number of words
is replaced, one mask still hits; items shorter than a passage have masks of their own. Hashes of all benchmark and document positions are
joined in Spark, and the words around every hit are then compared one by one.
A bitmap of the benchmark's hashes, of fixed size, keeps most document positions out of the
join; a fuller bitmap lets more through but changes no result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import PUNCTUATION, WHITE_SPACE, hash_words, mix, slices
from .workers import prepare_workers

#: Words of the shortest item, and the longest run of words that masks are chosen for.
ITEM_WORDS, MASK_WORDS = 6, 13
#: Positions a mask compares if few masks suffice, and how many are few.
WEIGHT, FEW_MASKS = 6, 4
BITMAP_BITS = 26


def covering_masks(least_words: list[int], agreement: float) -> list[str]:
    """Masks of which one hits any run of one of these lengths that agrees in at least the share ``agreement``."""
    placed = set()
    for n in least_words:
        parts = max(n // (MASK_WORDS // 2 + 1), 1)  # of equal parts, one has no more than its share of replaced words
        replaced = min(int(n - np.ceil(agreement * n)) // parts, n // parts - 1)
        placed |= {(n // parts, sum(1 << i for i in at)) for at in combinations(range(n // parts), replaced)}
    if not placed:
        return []
    length, gone = np.array(sorted(placed)).T
    for weight in range(min(WEIGHT, length.min()), 0, -1):
        shapes = [1 | sum(1 << i for i in at) for at in combinations(range(1, length.max()), weight - 1)]
        hits = np.array([np.any([(gone & (s << k) == 0) & (s.bit_length() + k <= length) for k in range(length.max())], axis=0) for s in shapes])
        chosen, left = [], np.ones(len(gone), bool)
        while left.any() and hits[:, left].any():
            best = hits[:, left].sum(axis=1).argmax()
            chosen.append(f"{shapes[best]:b}"[::-1])
            left &= ~hits[best]
        if not left.any() and (len(chosen) <= FEW_MASKS or weight == 1):
            return chosen
    return []


def compared_words(least_words: int) -> int:
    """Words compared around a hit: a passage on either side of the longest mask."""
    return 2 * least_words + MASK_WORDS


def seed_hits(rows: DataFrame, key: str, least_words: int, agreement: float, bitmap: np.ndarray | None = None) -> DataFrame:
    """(hash, key, n_words, around): every masked position of items, or those of documents in ``bitmap``, with the word hashes around it."""
    masks = [(m, False) for m in covering_masks([least_words], agreement)]
    masks += [(m, True) for m in covering_masks(list(range(ITEM_WORDS, least_words)), agreement)]
    width = compared_words(least_words)
    shared = None if bitmap is None else rows.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"), WHITE_SPACE + PUNCTUATION, fold_case=True)
                padded = np.concatenate([np.zeros(least_words, np.uint64), words.hashes, np.zeros(width, np.uint64)])
                count = np.diff(words.first)
                for number, (mask, for_short) in enumerate(masks):
                    begin, text = words.windows(len(mask))
                    if not shared:
                        own = (count[text] >= ITEM_WORDS) & ((count[text] < least_words) == for_short)
                        begin, text = begin[own], text[own]
                    hashes = np.full(len(begin), number, np.uint64)
                    for i in np.flatnonzero([c == "1" for c in mask]):
                        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words.hashes[begin + i]
                    hashes = mix(hashes)
                    if shared:
                        bit = hashes >> np.uint64(64 - BITMAP_BITS)
                        found = (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                        begin, text, hashes = begin[found], text[found], hashes[found]
                    place = begin[:, None] + np.arange(width) - least_words
                    own = (place >= words.first[text][:, None]) & (place < words.first[text + 1][:, None])
                    around = np.where(own, padded[place + least_words], np.uint64(0))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(hashes.view(np.int64)), part.column(key).take(pa.array(text)), pa.array(count[text]),
                        pa.array([x.tobytes() for x in around], pa.binary())], ["hash", key, "n_words", "around"])

    return rows.select(key, "text").mapInArrow(run, f"hash long, {key} long, n_words long, around binary")


def hash_bitmap(seeds: DataFrame) -> np.ndarray:
    """Bit h of the bitmap is set for each hash that begins with the bits of h. At most 2**20 rows reach the driver."""
    top = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    rows = seeds.groupBy(F.shiftright(top, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(hash, {64 - BITMAP_BITS}) & 63 AS INT))")).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def leaked_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, agreement: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id, matched_words) of documents and the benchmark items they hold passages of.

    A pair is reported when some ``least_words`` aligned words (the
    whole item, if shorter) agree in at least the share ``agreement``; matched_words is the
    best count found. Case and ASCII punctuation are ignored. Items of fewer than six
    words, null texts and rows with a null key match nothing; repeated rows are reported
    once. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    seeds = seed_hits(items, "item_id", least_words, agreement).dropDuplicates(["hash", "item_id", "around"])
    hits = seed_hits(docs, "doc_id", least_words, agreement, hash_bitmap(seeds))
    pairs = hits.select("hash", "doc_id", "around").join(seeds.withColumnRenamed("around", "wanted"), "hash")

    def run(batches):
        for batch in batches:
            mine, wanted = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, compared_words(least_words)) for c in ("around", "wanted"))
            equal = np.concatenate([np.zeros((len(mine), 1), int), np.cumsum((mine == wanted) & (mine != 0), axis=1)], axis=1)
            matched = (equal[:, least_words:] - equal[:, :-least_words]).max(axis=1, initial=0)
            enough = matched >= agreement * np.minimum(batch.column("n_words").to_numpy(), least_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(matched)],
                                             ["doc_id", "item_id", "matched_words"]).filter(pa.array(enough))

    return (pairs.select("doc_id", "item_id", "n_words", "around", "wanted")
            .mapInArrow(run, "doc_id long, item_id long, matched_words long")
            .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return leaked_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
