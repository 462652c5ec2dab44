"""Column expressions shared by the operators. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_POW_53 = float(2 ** 53)


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in every DOUBLE/FLOAT column (or the given ones)."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name) if f.name in targets else F.col(f.name)
        for f in df.schema.fields])


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def uniform(seed: int, *parts: Column | str) -> Column:
    """A seeded uniform draw in [0, 1) that depends only on the given values.

    The draw is the top 53 bits of a 64-bit xxhash of the seed and the parts, so the
    same inputs give the same value whatever the partitioning or micro-batching.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def kappa(n: Column, correct: Column, e: Column) -> Column:
    """Cohen's kappa from counts: (n*correct - e) / (n^2 - e), 0 when undefined."""
    nd = n.cast("double")
    denom = nd * nd - e.cast("double")
    return F.when(denom == 0, F.lit(0.0)).otherwise((nd * correct.cast("double") - e.cast("double")) / denom)


def accuracy(n: Column, correct: Column) -> Column:
    return F.when(n == 0, F.lit(0.0)).otherwise(correct.cast("double") / n.cast("double"))


def compact(items: list[Column], element_type: str = "string") -> Column:
    """The non-NULL items as an array, in order, without a lambda (so it stays in generated code)."""
    empty = F.array().cast(f"array<{element_type}>")
    return F.flatten(F.array(*[F.when(c.isNotNull(), F.array(c)).otherwise(empty) for c in items]))


def utc_day(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))
