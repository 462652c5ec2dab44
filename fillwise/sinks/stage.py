"""Staged intermediate tables: write once below the checkpoint root, read back.

A job that reuses an expensive intermediate result (the ordered unit stream, a
decision log) writes it as parquet instead of recomputing it, which also cuts the
lineage so a lost executor only recomputes from the staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_dir


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    spark = df.sparkSession
    path = work_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
