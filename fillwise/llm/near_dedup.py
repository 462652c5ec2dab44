"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders all shingles. A document keeps its ``retained`` smallest
hashes. Texts with similarity t share most of the smallest hashes of their union,
so they also share runs of consecutive retained hashes; inverted lists are kept
for runs of ``RUN`` hashes rather than single ones, because a frequent phrase
alone would put unrelated documents in one list. For t = 0.8 and 48 retained hashes two
linked texts share no run with a chance of about 3e-8; texts whose shingles are all
retained always share one.

Work stays linear in the size of a group of copies: documents with equal sets are
one class; every list first links its members to its smallest and its largest
document only. Members of lists that still hold several components are compared across
those components by their rarest shingles: two linked sets, sorted from rare to frequent,
share a shingle so early that most of both can still follow. Copies that were changed too
much start with shingles of their own, so they meet hardly anyone. The union of two
sketches estimates the similarity and drops clear misses, and full shingle sets confirm
every link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.stage import stage
from .components import connected_components
from .joins import join_checked
from .words import hash_words, mix, range_hashes, slices
from .workers import prepare_workers

RETAINED = 48
RUN = 3
#: How far the estimate from two sketches may lie below the wanted similarity (over four standard deviations).
MARGIN = 0.25
#: Counters that tell rare shingles from frequent ones. Shingles may share one: any order that all sets follow is right.
COUNTERS = 1 << 17
#: 64-bit words in the parity map of a set.
PARITY_WORDS = 16
PARITIES = [f"parity_{i}" for i in range(PARITY_WORDS)]


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``shingle`` make one shingle.

    Hashes have 63 bits, so that Spark, whose integers are signed, sorts them the same way.
    """
    words = hash_words(texts, fold_case=True)
    begin, text = words.windows(shingle)
    hashes = mix(range_hashes(words.hashes, begin, begin + shingle)) >> np.uint64(1)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < shingle))
    whole = mix(range_hashes(words.hashes, words.first[short], words.first[short + 1]) + count[short].astype(np.uint64)) >> np.uint64(1)
    for i, h in zip(short, whole):
        sets[i] = np.array([h])
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64))


def sketches(docs: DataFrame, shingle: int, retained: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set and the smallest hashes."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(np.add.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    _lists([s[:retained] for s in sets]),
                ], ["doc_id", "n_shingles", "sum_hash", "xor_hash", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum_hash long, xor_hash long, sketch array<long>")


def full_sets(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(shingle_sets(part.column("text"), shingle))],
                                                 ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def shingle_counts(docs: DataFrame, shingle: int) -> np.ndarray:
    """How many shingles of all ``docs`` fall on each of ``COUNTERS`` counters."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = np.concatenate([np.empty(0, np.uint64), *shingle_sets(part.column("text"), shingle)])
                counter, n = np.unique(found % np.uint64(COUNTERS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(counter.astype(np.int32)), pa.array(n.astype(np.int64))], ["counter", "n"])

    sums = docs.select("text").mapInArrow(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[sums.column("counter").to_numpy()] = sums.column("n").to_numpy()
    return counts


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the hashes: whether an odd number of shingles has it.

    A shingle that only one of two sets holds turns one bit, so the maps never differ in more bits than the sets in shingles.
    """
    odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def rarest_shingles(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The rarest shingles of each row of ``docs`` (doc_id, component_id, text): every linked set shares one of them.

    ``size`` is the size of the set, and ``rest`` how much of it is at least as frequent as this shingle. Each row has the parity map of its set.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, shingle))

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), shingle)
                size = np.array([len(s) for s in sets])
                taken = np.where(size > 0, size - -(-size * percent // 100) + 1, 0)
                first = [s[np.lexsort((s, counts.value[s % np.uint64(COUNTERS)]))[:n]] for s, n in zip(sets, taken)]
                row = np.repeat(np.arange(len(sets)), taken)
                place = np.concatenate([np.empty(0, np.int64), *[np.arange(n) for n in taken]])
                parity = np.array([parity_map(s) for s in sets]).T[:, row]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([np.empty(0, np.uint64), *first]).view(np.int64)), part.column("doc_id").take(pa.array(row)),
                    part.column("component_id").take(pa.array(row)), pa.array(size[row]), pa.array(size[row] - place), *map(pa.array, parity)],
                    ["shingle", "doc_id", "component_id", "size", "rest", *PARITIES])

    return docs.select("doc_id", "component_id", "text").mapInArrow(
        run, ", ".join(f"{c} long" for c in ("shingle", "doc_id", "component_id", "size", "rest", *PARITIES)))


def pairs_across(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs (u, v) of ``docs`` (doc_id, component_id, text) in different components that can reach ``percent``."""
    rare = stage(rarest_shingles(docs, shingle, percent), "rare-shingles")
    maps = rare.where("rest = size").select("doc_id", *PARITIES)
    mixed = rare.groupBy("shingle").agg(F.min("component_id").alias("main"), F.max("component_id").alias("h")).where("main < h")
    rare = stage(rare.drop(*PARITIES).join(mixed.drop("h"), "shingle").join(maps, "doc_id"), "mixed-shingles")
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "component_id", "size", "rest", *PARITIES)])
    differ = F.expr(" + ".join(f"bit_count({c} ^ other_{c})" for c in PARITIES))
    # The component that holds most copies is usually the one with the smallest document; its members are not compared with each other.
    return (rare.where("component_id <> main").join(other, "shingle").where(
        (F.col("component_id") != F.col("other_component_id"))
        & ((100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("size") + F.col("other_size")))
        & ((100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("other_size"))))
        .select(F.least("doc_id", "other_doc_id").alias("u"), F.greatest("doc_id", "other_doc_id").alias("v")).distinct())


def _with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    one = rows.select(F.col("doc_id").alias("u"), F.col(column).alias("a"))
    other = rows.select(F.col("doc_id").alias("v"), F.col(column).alias("b"))
    return pairs.join(one, "u").join(other, "v")


def confirmed_links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, shingle: int, similarity: float,
                    retained: int) -> DataFrame:
    """The candidate ``pairs`` (u, v) whose full shingle sets reach ``similarity``, stored."""
    union = f"slice(array_sort(array_union(a, b)), 1, {retained})"
    shared = F.expr(f"size(array_intersect(array_intersect({union}, a), b))")
    likely = stage(_with_both(pairs, classes, "sketch")
                   .where(shared >= (similarity - MARGIN) * F.expr(f"size({union})")).select("u", "v"), "likely-pairs")
    wanted = stage(likely.select(F.col("u").alias("doc_id")).union(likely.select("v")).distinct(), "likely-documents")
    sets = stage(full_sets(join_checked(docs, wanted, "doc_id", "left_semi"), shingle), "shingle-sets")
    both = F.expr("size(array_intersect(a, b))")
    percent = round(similarity * 100)
    return stage(_with_both(likely, sets, "shingles")
                 .where(100 * both >= percent * (F.size("a") + F.size("b") - both)).select("u", "v"), "links")


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8, retained: int = RETAINED) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are linked, directly or through others.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id reachable) and kept (true for that smallest one). Null texts and texts
    without words have an empty set and stay alone. Rows with a null doc_id are left
    out; rows that repeat a doc_id are reported as often as they occur. Other columns
    are ignored.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    rows = stage(sketches(docs, shingle, retained), "sketches")
    same = ["n_shingles", "sum_hash", "xor_hash"]
    first = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    leader = stage(rows.where("n_shingles > 0").join(first, same)
                   .select("doc_id", "first_id", "n_shingles", F.when(F.col("doc_id") == F.col("first_id"), F.col("sketch")).alias("sketch")), "classes")
    classes = leader.where("doc_id = first_id").dropDuplicates(["doc_id"])

    def runs(size: int) -> str:
        values = ", ".join(f"sketch[i + {k}]" for k in range(size))
        return f"IF(size(sketch) < {size}, array(), transform(sequence(0, greatest(size(sketch) - {size}, 0)), i -> xxhash64({values})))"

    keys = F.expr(f"array_distinct(concat({runs(RUN)}, IF(n_shingles <= 5, {runs(RUN - 1)}, array())))")
    members = classes.select(F.explode(keys).alias("run"), "doc_id")
    ends = members.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    lists = stage(members.join(ends, "run"), "run-lists")
    to_ends = (lists.select(F.explode(F.array("low", "high")).alias("u"), F.col("doc_id").alias("v")).where("u <> v")
               .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    links = confirmed_links(docs, classes, to_ends, shingle, similarity, retained)

    labels = connected_components(links).toDF("doc_id", "component_id")
    labelled = (lists.select("run", "doc_id").join(labels, "doc_id", "left")
                .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    open_lists = (labelled.groupBy("run").agg(F.min("component_id").alias("l"), F.max("component_id").alias("h"))
                  .where("l < h").select("run"))
    still = stage(labelled.join(open_lists, "run").select("doc_id", "component_id").distinct(), "open-documents")
    across = (pairs_across(join_checked(docs, still, "doc_id", "inner"), shingle, round(similarity * 100))
              .join(to_ends, ["u", "v"], "left_anti"))
    more = confirmed_links(docs, classes, across, shingle, similarity, retained)
    final = connected_components(links.union(more)).toDF("first_id", "component_id")

    out = leader.select("doc_id", "first_id", "n_shingles").join(final, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return out.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table over 2-word shingles at 80 % similarity."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=2, similarity=0.8)
