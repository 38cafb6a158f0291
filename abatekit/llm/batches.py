"""Record batches between Spark and Python tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound batches sent to Python by bytes too, so that long texts can't fill a worker's memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))
