"""Reading the inspection tables with their declared schemas, and the unit stream.

The *unit stream* is the ordered input of every acquisition job: units without
exact repeats, NaN read as NULL, rows without a label dropped, and a dense
0-based ``seq`` per line in ``loaded_at, unit_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null
from ..operators.sequence import bucket_seconds_for, with_sequence
from . import schemas

LABEL = "defect_class"
UNIT_ORDER = ["loaded_at", "unit_id"]


def _same_types(expected: T.StructType, found: T.StructType) -> bool:
    def norm(dt):
        return T.TimestampType() if isinstance(dt, T.TimestampNTZType) else dt
    if [f.name for f in expected.fields] != [f.name for f in found.fields]:
        return False
    return all(norm(a.dataType) == norm(b.dataType) for a, b in zip(expected.fields, found.fields))


def read_table(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Read parquet with the declared schema; with ``check`` a file whose schema differs fails."""
    if check:
        found = spark.read.parquet(path).schema
        if not _same_types(schema, found):
            raise ValueError(f"{path}: schema {found.simpleString()} differs from {schema.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    return read_table(spark, table_path(base_dir, name), schemas.TABLES[name], check)


def distinct_loads(units: DataFrame) -> DataFrame:
    """One row per (unit_id, loaded_at): rows agreeing on both are copies of one load."""
    return units.dropDuplicates(schemas.UNIT_KEYS)


def unit_stream(units: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """The ordered, clean unit stream with ``seq`` per line."""
    if bucket_seconds is None:
        bucket_seconds = bucket_seconds_for(units.where(F.col(LABEL).isNotNull()), ["line_id"], "loaded_at")
    clean = nan_to_null(units.where(F.col(LABEL).isNotNull()))
    return with_sequence(clean, ["line_id"], UNIT_ORDER, "seq", bucket_seconds, distinct_on=schemas.UNIT_KEYS)


def request_stream(requests: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Purchase requests without exact repeats, numbered ``t`` per account in
    ``requested_at, request_id`` order, with ``is_offer`` marking real offers."""
    if bucket_seconds is None:
        bucket_seconds = bucket_seconds_for(requests, ["account_id"], "requested_at")
    d = requests.dropDuplicates(["request_id"])
    d = d.withColumn("is_offer", F.col("cost").isNotNull() & F.col("quality_gain").isNotNull()
                     & ~F.isnan(F.col("quality_gain")))
    return with_sequence(d, ["account_id"], ["requested_at", "request_id"], "t", bucket_seconds)


def scored_stream(outputs: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Model outputs numbered ``seq`` per line in ``scored_at, unit_id`` order."""
    return with_sequence(outputs, ["line_id"], ["scored_at", "unit_id"], "seq", bucket_seconds)
