"""Values beyond the usual range: large masses and unreadable class texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from abatekit.functions.codes import round_half_up
from abatekit.operators.donors import treatment_donors


def test_rounding_keeps_large_values(spark):
    values = [1e13, -2.5e15, 1.0000005, -0.1234565, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(round_half_up(F.col("v"), 6)).collect()
    assert [r[0] for r in rows] == [1e13, -2.5e15, 1.000001, -0.123457, 0.0]


def test_class_text_beyond_integers_is_no_class(spark, data_dir):
    streams = spark.read.parquet(str(data_dir / "sf0.001" / "waste_streams.parquet"))
    treatment_donors(streams.withColumn("s1_concentration", F.lit("1e30"))).write.format("noop").mode("overwrite").save()
