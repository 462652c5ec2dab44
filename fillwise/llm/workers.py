"""Settings that Python steps over whole texts need."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import ship_package

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Some megabytes of ordinary text; Spark's default of 10,000 rows takes several times the memory.
BATCH_ROWS = 2_500


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and keep Arrow batches small unless the session sets their size."""
    ship_package(spark)
    if not spark.conf.get(ARROW_ROWS, None):
        spark.conf.set(ARROW_ROWS, str(BATCH_ROWS))
