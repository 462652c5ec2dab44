"""A current-state table of units, merged load by load.

Each stored row keeps, per column, the value and the load time it came from,
plus the set of load times seen. Merging a load unions its rows with the stored
rows and keeps, per column, the present value with the greatest load time. The
merge is commutative and idempotent, so loads can come in any order, twice, or
after a restart. Every merge writes a new numbered version; a version counts
once Spark has committed it (its ``_SUCCESS`` marker exists), so a stop during a
merge leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Feature
from ..functions.columns import nan_to_null
from ..sources.tables import LABEL
from . import storage

EXTRA = (LABEL, "note")


def _value_cols(features: list[Feature]) -> list[str]:
    return [f.name for f in features] + list(EXTRA)


def _as_state(loads: DataFrame, features: list[Feature]) -> DataFrame:
    d = nan_to_null(loads)
    return d.select("unit_id", "line_id", "observed_at", F.col("loaded_at").alias("_latest"),
                    F.array("loaded_at").alias("_loads"),
                    *[F.col(c) for c in _value_cols(features)],
                    *[F.when(F.col(c).isNotNull(), F.col("loaded_at")).alias(f"_ts_{c}")
                      for c in _value_cols(features)])


def _versions(spark: SparkSession, target: str) -> list[int]:
    out = []
    for name in storage.list_dirs(spark, target):
        if name.startswith("v=") and storage.exists(spark, f"{target}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def _read_state(spark: SparkSession, target: str) -> DataFrame | None:
    v = _versions(spark, target)
    return spark.read.parquet(f"{target}/v={v[-1]:06d}") if v else None


def merge(spark: SparkSession, target: str, loads: DataFrame, features: list[Feature]) -> int:
    """Merge a batch of unit loads into the table at ``target``; returns the new version."""
    new = _as_state(loads, features)
    old = _read_state(spark, target)
    both = new if old is None else old.unionByName(new)
    cols = _value_cols(features)
    merged = (both.groupBy("unit_id")
              .agg(F.max_by("line_id", "_latest").alias("line_id"),
                   F.max_by("observed_at", "_latest").alias("observed_at"),
                   F.max("_latest").alias("_latest"),
                   F.array_distinct(F.flatten(F.collect_list("_loads"))).alias("_loads"),
                   *[F.max_by(c, f"_ts_{c}").alias(c) for c in cols],
                   *[F.max(f"_ts_{c}").alias(f"_ts_{c}") for c in cols]))
    versions = _versions(spark, target)
    nxt = (versions[-1] + 1) if versions else 0
    merged.write.mode("overwrite").parquet(f"{target}/v={nxt:06d}")
    return nxt


def read_current(spark: SparkSession, target: str, features: list[Feature] | None = None) -> DataFrame:
    """The committed current state: one row per unit with ``versions`` = distinct loads seen."""
    state = _read_state(spark, target)
    if state is None:
        raise FileNotFoundError(f"no committed version under {target}")
    hidden = {"_latest", "_loads"} | {c for c in state.columns if c.startswith("_ts_")}
    values = [c for c in state.columns if c not in hidden and c not in ("unit_id", "line_id", "observed_at")]
    return state.select("unit_id", "line_id", "observed_at", F.col("_latest").alias("loaded_at"), *values,
                        F.size("_loads").cast("int").alias("versions"))
