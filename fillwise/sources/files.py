"""Reading and writing labelled tables in common file formats, and widening record maps.

``read_labeled`` loads CSV (header, inferred types), parquet or JSON and checks
the label column; NaN in floating columns becomes NULL so that missing has one
meaning. ``records_to_table`` turns ``(map of feature -> value, label)`` records
into one column per feature; an absent key is a missing value, and the label
never collides with a feature of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null

FORMATS = ("csv", "parquet", "json")


def read_labeled(spark: SparkSession, path: str, label: str, fmt: str = "csv") -> DataFrame:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    df = reader.format(fmt).load(path)
    if label not in df.columns:
        raise ValueError(f"label column {label!r} not in {df.columns}")
    return nan_to_null(df)


def write_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def record_keys(df: DataFrame, features_col: str) -> list[str]:
    """The distinct keys of a map column, sorted (one distributed aggregate; the key set is
    the feature list, so it is small)."""
    rows = df.select(F.explode(F.map_keys(features_col)).alias("k")).distinct().orderBy("k").collect()
    return [r["k"] for r in rows]


def records_to_table(df: DataFrame, features_col: str, label_col: str, label: str = "label",
                     features: list[str] | None = None) -> DataFrame:
    """One column per feature from a map column (absent key = NULL) plus the label.

    A feature named like the label is kept as ``feature_<name>`` instead of replacing it.
    """
    names = features if features is not None else record_keys(df, features_col)
    cols = []
    for n in names:
        out = n if n != label else f"feature_{n}"
        cols.append(F.try_element_at(F.col(features_col), F.lit(n)).alias(out))
    rest = [c for c in df.columns if c not in (features_col, label_col)]
    return df.select(*rest, *cols, F.col(label_col).alias(label))
