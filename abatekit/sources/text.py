"""Delimited text sources: raw yearly reports, CSV exports, survey tables and list files.

Every reader declares its schema (all text first) and casts once; nothing is
inferred. Lines that are set aside get their true line numbers from a table with
one row per file split, so readable lines are never shuffled to number them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

def read_lines(spark: SparkSession, paths, encoding: str = "UTF-8") -> DataFrame:
    """Every line of the files, blank ones included: (file, split, place, line).

    ``split`` is the byte at which the line's file split starts and ``place`` grows with the
    lines of a split; ``line_numbers`` turns them into numbers. ``encoding`` is one that ends
    lines with the bytes of ASCII.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.decode(F.col("value").cast("binary"), encoding).alias("line"))


def line_numbers(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds ``line_number``, from 1 in each file, to ``some`` of the ``lines`` in place of ``split`` and ``place``.

    Only the table of file splits is sent around, never the lines.
    """
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = splits.select("file", "split", (before - F.col("first") + 1).alias("shift"))
    return (some.join(F.broadcast(starts), ["file", "split"]).withColumn("line_number", F.col("place") + F.col("shift"))
            .drop("split", "place", "shift"))


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = "\t",
                    header_first_field: str | None = None,
                    true_text: str = "YES", false_text: str = "NO") -> tuple[DataFrame, DataFrame]:
    """Split lines into the schema's fields by position and cast once.

    Returns (rows, rejects).  Extra trailing fields are ignored but flag
    ``line_ok`` false; missing trailing fields are null; empty fields are null.
    A line with a field that does not cast to its type is a reject (with file,
    line number, the first failing column and the raw line).  Header lines (first
    field equal to ``header_first_field``) and blank lines are neither.
    """
    n = len(schema.fields)
    fields = lines.where(F.col("line").rlike(r"\S")).withColumn("_f", F.split(F.col("line"), sep, -1))
    if header_first_field is not None:
        fields = fields.where(F.get(F.col("_f"), 0) != F.lit(header_first_field))
    casts, bad = [], []
    for i, f in enumerate(schema.fields):
        text = F.get(F.col("_f"), i)
        text = F.when(text != "", text)
        if isinstance(f.dataType, T.BooleanType):
            value = (F.when(text == true_text, F.lit(True)).when(text == false_text, F.lit(False))
                     .otherwise(text.try_cast("boolean")))
        elif isinstance(f.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(f.dataType)
        casts.append(value.alias(f.name))
        bad.append(F.when(text.isNotNull() & value.isNull(), F.lit(f.name)))
    judged = fields.withColumn("_bad_column", F.coalesce(*bad))
    rows = judged.where(F.col("_bad_column").isNull()).select(*casts, (F.size("_f") <= n).alias("line_ok"))
    rejects = judged.where(F.col("_bad_column").isNotNull()).select(
        "file", "split", "place", F.col("_bad_column").alias("column"), "line")
    return rows, line_numbers(rejects, lines).select("file", "line_number", "column", "line")


def read_report_text(spark: SparkSession, paths, schema: T.StructType,
                     encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """Raw tab-separated yearly report files: (typed rows, rejected lines)."""
    lines = read_lines(spark, paths, encoding)
    first = schema.fields[0].name
    return parse_delimited(lines, schema, "\t", header_first_field=first)


def read_projected_csv(spark: SparkSession, path, columns: list[str],
                       types: dict[str, T.DataType] | None = None) -> DataFrame:
    """A headed CSV export, keeping only ``columns`` (matched by header name), cast once."""
    types = types or {}
    df = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
          .option("multiLine", False).csv(path))
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def read_positional(spark: SparkSession, path, names: list[str], types: dict[str, T.DataType],
                    tag: str = "source", tag_pattern: str = r"([^/]+)\.[^./]+$",
                    keep: str = "^[0-9]") -> DataFrame:
    """A headerless table read by column position; rows whose first field fails ``keep`` drop.

    ``tag`` is taken from the file name with ``tag_pattern``.
    """
    df = spark.read.option("header", False).option("inferSchema", False).csv(path)
    cols = [F.col(f"_c{i}").alias(n) for i, n in enumerate(names)]
    out = df.select(F.regexp_extract(F.col("_metadata.file_path"), tag_pattern, 1).alias(tag), *cols)
    out = out.where(F.col(names[0]).rlike(keep))
    return out.select(tag, *[F.col(n).cast(types[n]).alias(n) if n in types else F.col(n) for n in names])


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob on any Hadoop filesystem (a directory listing, not data)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in statuses)


def read_tagged_lists(spark: SparkSession, directory: str, prefix: str = "list_",
                      types: dict[str, T.DataType] | None = None) -> DataFrame:
    """One table from files ``<prefix><tag>.csv``, each with its own column order.

    Every file is read with its own header and the results are unioned by
    column name; ``list_tag`` is the file name after the prefix.
    """
    types = types or {}
    frames = []
    for path in list_files(spark, f"{directory.rstrip('/')}/{prefix}*.csv"):
        tag = path.rsplit("/", 1)[-1][len(prefix):-len(".csv")]
        df = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
        df = df.select(F.lit(tag).alias("list_tag"),
                       *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
        frames.append(df)
    if not frames:
        raise FileNotFoundError(f"no {prefix}*.csv files under {directory}")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
