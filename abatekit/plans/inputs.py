"""The inventory's tables under one root folder, and shared stage results."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.session import expect_packed_files, work_dir
from abatekit.sources.tables import read_table


YEARLY_REPORTS = ("release_reports", "waste_streams")


@dataclass
class Inputs:
    """Lazy scans of the tables under ``root`` (``<root>/<name>.parquet``).

    With ``years``, the yearly reports are limited to these. Use flags aren't, as units
    find theirs by report id.
    """
    spark: SparkSession
    root: str
    years: Collection[int] | None = None
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            table = read_table(self.spark, self.root, name)
            if self.years is not None and name in YEARLY_REPORTS:
                table = table.where(F.col("year").isin(*self.years))
            self._cache[name] = table
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def materialize(df: DataFrame, *by: str) -> DataFrame:
    """Cut lineage: write the result as Parquet under the shared checkpoint folder, read it back.

    With ``by``, the files are partitioned by these columns.

    Used for stage results that later steps read several times; a lost executor
    then recomputes nothing upstream of the written table.  Writing computes the
    plan once (an RDD checkpoint without caching would compute it twice).
    """
    spark = df.sparkSession
    expect_packed_files(spark)
    path = f"{work_dir(spark)}/tables/{uuid.uuid4().hex}"
    if by:
        df.write.mode("errorifexists").partitionBy(*by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
