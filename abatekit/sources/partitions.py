"""Year-partitioned stage tables: replace years, read ranges, resume stopped runs, export."""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abatekit.sources.text import line_numbers, list_files, read_lines

COMMIT_DIR = "_committed"


def write_year_partitions(df: DataFrame, path: str, fmt: str = "parquet", years: Iterable[int] = ()) -> None:
    """Write ``df`` partitioned by year, replacing exactly the years it holds and ``years``.

    Dynamic partition overwrite: other years keep their files. So does a year of ``years``
    that ``df`` has no rows of; as its files are still those from before the write, it is
    recognised and replaced by an empty partition.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    before = set(list_files(spark, f"{path}/year=*/*"))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").format(fmt).save(path))
    after = set(list_files(spark, f"{path}/year=*/*"))
    asked = {f"{path}/year={y}" for y in years}
    empty = sorted({f"{path}/{p.rsplit('/', 2)[1]}" for p in before & after} & asked)
    if not after:  # a table without any rows still needs a schema
        empty = sorted(asked)[:1]
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name != "year"]))
    for folder in empty:
        nothing.write.mode("overwrite").format(fmt).save(folder)


def read_year_range(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """Rows of years ``first``..``last`` of a year-partitioned table; other years are not read."""
    return spark.read.parquet(path).where(F.col("year").between(first, last))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_years(spark: SparkSession, path: str) -> set[int]:
    """Years whose commit marker exists under ``<path>/_committed``."""
    out = set()
    for p in list_files(spark, f"{path.rstrip('/')}/{COMMIT_DIR}/year=*"):
        out.add(int(p.rsplit("=", 1)[-1]))
    return out


def mark_committed(spark: SparkSession, path: str, years: Iterable[int]) -> None:
    fs, _, jvm = _fs(spark, path)
    for y in years:
        marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{COMMIT_DIR}/year={y}")
        fs.create(marker, True).close()


def run_years(spark: SparkSession, build: Callable[[list[int]], DataFrame], path: str,
              years: Iterable[int]) -> list[int]:
    """Run a year-partitioned stage for the years not yet committed, then mark them.

    All missing years are written by one job with dynamic partition overwrite,
    which also replaces any partial, uncommitted output of those years; committed
    years are neither recomputed nor rewritten.  A rerun after success does
    nothing.  Returns the years written.
    """
    todo = sorted(set(years) - committed_years(spark, path))
    if todo:
        write_year_partitions(build(todo).where(F.col("year").isin(*todo)), path, years=todo)
        mark_committed(spark, path, todo)
    return todo


def export_year_files(df: DataFrame, path: str, order: list, header: bool = True) -> None:
    """One ordered, headed CSV file per year under ``path/year=<year>/`` (years replaced).

    All rows of a year go to one writer task, which is what a single file per
    year requires; rows are sorted inside that task.
    """
    (df.repartition("year").sortWithinPartitions("year", *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", header)
     .option("escape", '"').partitionBy("year").csv(path))


def read_year_files(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Exported year files read back, each row with its position (from 1) inside its file.

    Lines are numbered exactly (see ``line_numbers``) and parsed with ``from_csv``.
    """
    lines = read_lines(spark, f"{path.rstrip('/')}/year=*/*.csv")
    data = line_numbers(lines, lines).where(F.col("line_number") > 1)
    parsed = F.from_csv(F.col("line"), schema_ddl, {"escape": '"'})
    return data.select(
        F.regexp_extract("file", r"year=([0-9]+)", 1).cast("int").alias("year"),
        (F.col("line_number") - 1).cast("int").alias("position"), parsed.alias("r")).select(
        "year", "position", "r.*")
