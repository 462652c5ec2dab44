"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import unit_hash


def tempered_weights(docs: DataFrame, exponent: float = 0.7, group: str = "source") -> DataFrame:
    """(group, weight) with each source's row count to the power ``exponent``: small sources gain, large ones lose."""
    return docs.groupBy(group).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def poisson_steps(rates: pd.Series) -> pd.Series:
    """The cumulative distribution of Poisson(rate), up to where a double cannot tell it from 1."""
    def steps(rate: float) -> np.ndarray:
        if not rate > 0:
            return np.array([1.0])
        k = np.arange(1, int(rate + 12 * np.sqrt(rate) + 30))
        return np.cumsum(np.exp(np.concatenate([[0.0], np.cumsum(np.log(rate / k))]) - rate))
    return rates.map(steps)


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, group: str = "source", row_key: str = "doc_id",
                seed: int = 0) -> DataFrame:
    """Repeat or leave out rows so that ``group`` values occur in proportion to their weights, in shuffled order.

    ``weights`` has one row (group, weight) per group; the result has ``epochs`` times the
    rows of ``docs`` in expectation. A row of a group with n rows and target t is repeated
    t / n times on average: a uniform draw from the seeded hash of ``row_key`` is looked up
    in the Poisson distribution with that mean, so each decision is repeatable and
    depends on no other row. Copies are dealt to partitions and ordered by a second hash.

    A group without a weight, or with one that is null, NaN or not positive, is left out.
    A null group is a group. Rows without a key share one draw, and so do rows that repeat a key.
    The columns are those of ``docs``.
    """
    kind = docs.schema[group].dataType
    usable = weights.select(F.col(group).cast(kind).alias("_group"), F.col("weight").cast("double").alias("_weight")).where("_weight > 0 AND NOT isnan(_weight)")
    sizes = docs.groupBy(F.col(group).alias("_own")).agg(F.count(F.lit(1)).alias("_rows"))
    matched = sizes.join(usable, F.col("_own").eqNullSafe(F.col("_group")))
    per_weight = epochs * docs.count() / (matched.agg(F.sum("_weight")).first()[0] or 1.0)
    rate = F.lit(per_weight) * F.col("_weight") / F.col("_rows")
    rates = matched.select("_own", F.pandas_udf(poisson_steps, "array<double>")(rate).alias("_steps"))
    columns = docs.columns
    drawn = docs.withColumn("_draw", unit_hash(row_key, seed=seed)).join(rates, F.col(group).eqNullSafe(F.col("_own")))
    copies = F.expr("size(filter(_steps, s -> s <= _draw))")
    return (drawn.withColumn("_copies", copies).where("_copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .withColumn("_order", F.xxhash64(F.lit(seed + 1), row_key, "_copy"))
            .repartition("_order").sortWithinPartitions("_order").select(*columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with large sources thinned and small ones repeated (row counts to the power 0.7)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, tempered_weights(docs))
