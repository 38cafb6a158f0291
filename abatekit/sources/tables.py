"""Reading the inventory's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abatekit.session import expect_packed_files

# Tables of the inventory, one Parquet dataset each under a common root folder.
TABLES = (
    "release_reports", "waste_streams", "chemical_uses", "facility_holdings",
    "method_crosswalk", "chemical_catalog", "category_members", "substance_lists",
    "price_quotes", "fx_rates", "cost_surveys", "industry_census",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of `<root>/<name>.parquet`; filters and projections push into it."""
    expect_packed_files(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
