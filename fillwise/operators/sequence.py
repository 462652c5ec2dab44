"""Row order made explicit, and prefix scans that do not put a whole key in one task.

Spark tables have no row order, and a window partitioned by a stream key alone
puts the whole key in one task. Both helpers here cut each key into bounded
pieces first:

* ``with_sequence`` numbers rows densely per key. Rows are bucketed by the first
  order column (a time slice), bucket sizes are counted, the small table of
  buckets gets running offsets, and rows are numbered within their bucket.
* ``running`` computes running min/max/sum/count/max-of per key along ``seq``.
  Each key is cut into blocks of ``block_rows``; every block is aggregated, the
  small table of blocks is accumulated, and the carry is combined with a window
  that stays inside one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_SECONDS = 60
DEFAULT_BLOCK_ROWS = 100_000


def _bucket(df: DataFrame, col: str, bucket_seconds: int) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(F.col(col).cast("timestamp")) / F.lit(bucket_seconds * 1_000_000))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    return F.floor(F.col(col).cast("double") / F.lit(float(bucket_seconds)))


TARGET_BUCKET_ROWS = 50_000


def bucket_seconds_for(df: DataFrame, keys: list[str], order_col: str,
                       target_rows: int = TARGET_BUCKET_ROWS) -> int:
    """A time-bucket width that puts about ``target_rows`` rows of the busiest key in one
    bucket on average, from one small aggregate (count and time span per key)."""
    dtype = df.schema[order_col].dataType
    if not isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return DEFAULT_BUCKET_SECONDS
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    (F.unix_seconds(F.max(F.col(order_col).cast("timestamp")))
                                     - F.unix_seconds(F.min(F.col(order_col).cast("timestamp")))).alias("span"))
    top = per_key.agg(F.max("n").alias("n"), F.max("span").alias("span")).first()
    if top is None or not top["n"]:
        return DEFAULT_BUCKET_SECONDS
    span = max(int(top["span"] or 0), 1)
    return max(1, int(span * target_rows / max(int(top["n"]), 1)) + 1)


def with_sequence(df: DataFrame, keys: list[str], order_cols: list[str], seq_col: str = "seq",
                  bucket_seconds: int | None = None, count_keys: list[str] | None = None,
                  distinct_on: list[str] | None = None) -> DataFrame:
    """Add a dense 0-based position per key in ``order_cols`` order (which must be total).

    ``bucket_seconds`` (the time slice of the first order column) defaults to a width
    sized from the data so that buckets stay bounded. ``count_keys``, when the rows are
    unique on them, lets the bucket counts read only those narrow columns. Rows of a key that agree on
    ``distinct_on``, which must hold the first order column, are copies, and one of them stays. They lie in
    one bucket, so whole rows are moved once, for dropping copies and numbering alike.
    """
    if bucket_seconds is None:
        bucket_seconds = bucket_seconds_for(df, keys, order_cols[0])
    d = df.withColumn("_bkt", _bucket(df, order_cols[0], bucket_seconds))
    narrow = d.select(*keys, "_bkt", *(count_keys or []))
    if distinct_on:
        narrow = d.select(*keys, "_bkt", *distinct_on).distinct()
        d = d.repartition(*keys, "_bkt").dropDuplicates([*keys, "_bkt", *distinct_on])
    counts = narrow.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, "_bkt").orderBy(*order_cols)
    return (d.join(offsets, [*keys, "_bkt"])
            .withColumn(seq_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
            .drop("_bkt", "_off"))


_BLOCK_AGG = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}
_CARRY = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}


def _combine(fn: str, carry: Column, local: Column) -> Column:
    if fn == "min":
        return F.least(carry, local)
    if fn == "max":
        return F.greatest(carry, local)
    total = F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if fn == "count":
        return total.cast("long")
    return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(total)


def running(df: DataFrame, keys: list[str], seq_col: str, specs: list[tuple[str, str, Column]],
            inclusive: bool = True, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add running aggregates along ``seq_col`` per key.

    ``specs`` are ``(name, fn, expr)`` with fn in min, max, sum, count. With
    ``inclusive`` the current row counts, otherwise only strictly earlier rows.
    Nulls are skipped; a min/max/sum over no values is NULL, a count is 0.
    """
    d = df.withColumn("_blk", F.floor(F.col(seq_col) / F.lit(block_rows)).cast("long"))
    per_block = d.groupBy(*keys, "_blk").agg(*[_BLOCK_AGG[fn](e).alias(f"_b_{n}") for n, fn, e in specs])
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_blk", F.lit(True).alias("_carry"),
                             *[_CARRY[fn](f"_b_{n}").over(earlier).alias(f"_c_{n}") for n, fn, _ in specs])
    # The carry goes in as the first row of its block, so whole rows are moved once, for the window.
    d = d.withColumn("_carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    inside = (Window.partitionBy(*keys, "_blk").orderBy(F.desc("_carry"), seq_col)
              .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    own = ~F.col("_carry")
    d = d.select("*", *[_combine(fn, F.first(f"_c_{n}").over(inside), _BLOCK_AGG[fn](F.when(own, e)).over(inside)).alias(n)
                        for n, fn, e in specs])
    return d.where(own).drop("_blk", "_carry", *[f"_c_{n}" for n, _, _ in specs])


def with_halo(df: DataFrame, seq_col: str, block_rows: int, halo_rows: int) -> DataFrame:
    """Cut rows into blocks of ``block_rows`` and copy the last ``halo_rows`` of each block
    into the next one, flagged ``_halo``, so a trailing window of up to ``halo_rows``
    earlier rows can be computed inside a single block."""
    if halo_rows > block_rows:
        raise ValueError("block_rows must be at least the window length")
    blk = F.floor(F.col(seq_col) / F.lit(block_rows)).cast("long")
    own = df.withColumn("_blk", blk).withColumn("_halo", F.lit(False))
    copies = (df.where(F.pmod(F.col(seq_col), F.lit(block_rows)) >= block_rows - halo_rows)
              .withColumn("_blk", blk + 1).withColumn("_halo", F.lit(True)))
    return own.unionByName(copies)
