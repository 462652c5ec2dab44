"""Shards that all hold the same mixture of sources, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ranks import unit_hash, with_rank


def interleaved_shards(rows: DataFrame, shards: int, stratum: str = "source", row_key: tuple[str, ...] = ("doc_id",),
                       seed: int = 0) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 within the shard) to every row.

    Rows of each ``stratum`` are put in a seeded random order; row r of n stands at the
    fraction (r + 0.5) / n. Sorted by that fraction, all strata are spread evenly, and
    ``shards`` equal cuts get the same mixture: shard sizes differ by one row at most, and
    the rows of a stratum in two shards by a row or two.

    Ranks are taken over the keys alone, and whole rows, however long, are moved once.

    A null stratum is a stratum of its own, and null keys are allowed. Rows that are
    equal on ``row_key`` stand next to each other in the random order; number such copies
    in a further key column to spread them. An empty table gives an empty result. All
    other columns are kept; shard and slot replace columns of those names.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keys = [f"_key{i}" for i in range(len(row_key))]
    identity = [F.col(stratum).alias("_stratum"), *[F.col(c).alias(k) for c, k in zip(row_key, keys)]]
    places = rows.select(*identity, unit_hash(F.col(stratum), *row_key, seed=seed).alias("_draw"))
    places = with_rank(places, ["_stratum"], "_draw", keys, "_rank", "_size")
    places = places.withColumn("_at", (F.col("_rank") + 0.5) / F.col("_size"))
    places = with_rank(places, [], "_at", ["_draw", "_stratum", *keys], "_place", "_all")
    # Whole rows move once, to the places of their key; rows that share a key take its places in turn.
    places = places.groupBy(F.struct("_stratum", *keys).alias("_id")).agg(F.array_sort(F.collect_list("_place")).alias("_places"), F.max("_all").alias("_all"))
    turn = Window.partitionBy("_id").orderBy("_content")
    placed = (rows.select(F.struct(*kept).alias("_row"), F.struct(*identity).alias("_id"), F.xxhash64(*kept).alias("_content")).join(places, "_id")
              .withColumn("_place", F.get("_places", F.row_number().over(turn) - 1)))
    return (placed.withColumn("shard", F.expr(f"CAST(_place * {shards} DIV _all AS INT)"))
            .select("_row.*", "shard", F.expr(f"_place - (CAST(shard AS BIGINT) * _all + {shards - 1}) DIV {shards}").alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts, with the size and checksum of its text."""
    return interleaved_shards(spark.read.parquet(f"{folder}/documents.parquet"), 40).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
