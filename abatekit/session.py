"""Session settings the jobs are written for."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

PACKED = 50.0  # bytes of a hash table for each byte of a Parquet file; the rows alone take 8 to 22


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app: str = "abatekit", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on.

    ``shuffle_partitions`` stays at the cluster's own setting unless given: adaptive
    execution can merge shuffle partitions but never adds any.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small shuffles of CPU-heavy steps (tier groups, vote ordering) keep one
        # partition per core instead of collapsing into a single task; large
        # shuffles are far above this size and coalesce as usual.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def expect_packed_files(spark: SparkSession) -> None:
    """Have joins take a table for as large as its rows in memory, not as its compressed files.

    Otherwise tables of many millions of rows pass for small ones, and the driver has to
    hold them whole to send them to every task. Small lookup tables are still sent so;
    larger ones only if adaptive execution has measured that they are small.
    """
    key = "spark.sql.sources.fileCompressionFactor"
    if float(spark.conf.get(key)) < PACKED:
        spark.conf.set(key, str(PACKED))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). A local session that sets neither gets a fresh temporary folder; on a
    cluster that folder would lie on one machine only, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="abatekit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")
