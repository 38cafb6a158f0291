"""Stored yearly tables: replacing years, catalogs as versions, and reruns after the source has changed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from abatekit.sources.partitions import write_year_partitions


def year_files(path: Path) -> dict[str, bytes]:
    return {str(p.relative_to(path)): p.read_bytes() for p in path.rglob("part-*")}


def test_asked_years_without_rows_are_cleared(spark, tmp_path):
    path = tmp_path / "t"
    rows = spark.createDataFrame([(1, 1999), (2, 2000), (3, 2001)], "a int, year int")
    write_year_partitions(rows, str(path))
    before = year_files(path)
    write_year_partitions(rows.where("year = 2000").withColumn("a", F.lit(7)), str(path), years=[1999, 2000, 2005])
    assert {tuple(r) for r in spark.read.parquet(str(path)).collect()} == {(7, 2000), (3, 2001)}
    assert {k: v for k, v in year_files(path).items() if "2001" in k} == {k: v for k, v in before.items() if "2001" in k}
    assert not (path / "year=2005").exists()


def test_a_table_without_rows_can_be_read(spark, tmp_path):
    write_year_partitions(spark.createDataFrame([], "a int, year int"), f"{tmp_path}/t", years=[1999, 2000])
    assert spark.read.parquet(f"{tmp_path}/t").columns == ["a", "year"] and spark.read.parquet(f"{tmp_path}/t").isEmpty()


@pytest.fixture(scope="module")
def sources(spark, data_dir, tmp_path_factory):
    """Reports of four years as they were at first, and after one year was withdrawn and another completed."""
    folder = tmp_path_factory.mktemp("sources")
    for table in (data_dir / "sf0.001").glob("*.parquet"):
        rows = spark.read.parquet(str(table))
        reports = table.stem in ("release_reports", "waste_streams", "chemical_uses")
        rows = rows.where("year IN (1990, 1996, 2003, 2010)") if reports else rows
        (rows.where("year != 2003") if table.stem == "waste_streams" else rows).write.parquet(f"{folder}/before/{table.name}")
        (rows.where("year != 1990") if reports else rows).write.parquet(f"{folder}/after/{table.name}")
    return folder
