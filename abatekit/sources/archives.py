"""Members of stored zip archives as tagged text rows, read in place."""

from __future__ import annotations

import io
import re
import sys
import zipfile
from itertools import islice
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Python tasks receive this module's code by value, so executors run it
# without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Report members are named US_<kind>_<year>.txt; other members are ignored.
MEMBER_PATTERN = r"^(?:.*/)?US_([0-9A-Za-z]+)_([0-9]{4})\.txt$"


def _member_lines(pattern: str, encoding: str, batch_lines: int):
    member = re.compile(pattern)

    def lines(path: str, content: bytes) -> Iterator[tuple]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for info in archive.infolist():
                m = member.match(info.filename)
                if not m or info.is_dir():
                    continue
                with archive.open(info) as fh:
                    text = io.TextIOWrapper(fh, encoding=encoding, newline="")
                    for number, line in enumerate(text, start=1):
                        yield path, info.filename, m.group(1), int(m.group(2)), number, line.rstrip("\r\n")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rest = lines(path, content)
                while some := list(islice(rest, batch_lines)):
                    yield pd.DataFrame(some, columns=["archive", "member", "kind", "year", "line_number", "line"])
    return run


def scan_zip_members(spark: SparkSession, paths, pattern: str = MEMBER_PATTERN,
                     encoding: str = "ISO-8859-1", batch_lines: int = 20_000) -> DataFrame:
    """(archive, member, kind, year, line_number, line) for every line of matching members.

    Archives are read in place through the ``binaryFile`` source and never unpacked to disk.
    A task holds a compressed archive (2 GB at most) and ``batch_lines`` of its lines. Kind
    and year come from the member's name, not the archive's.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    schema = "archive string, member string, kind string, year int, line_number long, line string"
    return files.mapInPandas(_member_lines(pattern, encoding, batch_lines), schema)


def member_rows(lines: DataFrame, columns: list[str], sep: str = "\t") -> DataFrame:
    """Data lines of the members split into the named leading text fields (header skipped)."""
    parts = F.split(F.col("line"), sep, -1)
    data = lines.where(F.col("line_number") > 1)
    return data.select("kind", "year", *[F.get(parts, i).alias(c) for i, c in enumerate(columns)])
