"""Wide report rows to long stream and method-slot rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abatekit.functions.codes import OLD_ERA_LAST_YEAR
from abatekit.functions.text import blank_to_null, blank_to_null_sql, quote_name

STREAMS = 5
METHOD_SLOTS = 8
ENERGY_SLOTS = 4
RECYCLING_SLOTS = 7

TREATMENT = "Treatment"
ENERGY = "Energy recovery"
RECYCLING = "Recycling"

HEADER = ("report_id", "year", "facility_id", "naics", "chemical_id", "chemical_name",
          "classification", "unit", "is_metal")


def is_old_era(year="year") -> Column:
    year = F.col(year) if isinstance(year, str) else year
    return year <= F.lit(OLD_ERA_LAST_YEAR)


def stream_method_columns(k: int) -> list[str]:
    return [f"s{k}_method_{m}" for m in range(1, METHOD_SLOTS + 1)]


def compact_codes_sql(columns) -> str:
    """SQL text: filled slots in slot order with gaps closed ('NA' and blanks are gaps)."""
    return "array_compact(array(" + ", ".join(blank_to_null_sql(c) for c in columns) + "))"


def compact_codes(columns) -> Column:
    """Filled slots in slot order with gaps closed; null text ('NA', blanks) is a gap."""
    return F.expr(compact_codes_sql(columns))


def _stream_struct_sql(k: int) -> str:
    codes = compact_codes_sql(stream_method_columns(k))
    return (f"named_struct('stream', {k}, 'phase', {blank_to_null_sql(f's{k}_phase')}, "
            f"'codes', {codes}, 'concentration', {blank_to_null_sql(f's{k}_concentration')}, "
            f"'raw_efficiency', {quote_name(f's{k}_efficiency')}, "
            f"'operating_data', {quote_name(f's{k}_operating_data')}, "
            f"'raw_band', {blank_to_null_sql(f's{k}_band')})")


def stream_records(waste_streams: DataFrame) -> DataFrame:
    """One row per filled stream (1-5) of each waste report, all fields as reported.

    A stream is filled when any of its fields is non-null after null text is
    removed.  ``methods`` keeps repeats and unknown codes and is null when empty;
    ``raw_efficiency``/``raw_band`` keep both eras' fields for the era rules
    applied by the callers.  The five column groups become rows with one
    generator, so the wide table is read once and never shuffled.
    """
    structs = ", ".join(_stream_struct_sql(k) for k in range(1, STREAMS + 1))
    long = waste_streams.selectExpr(*HEADER, f"inline(array({structs}))")
    filled = ("phase IS NOT NULL OR size(codes) > 0 OR concentration IS NOT NULL "
              "OR raw_efficiency IS NOT NULL OR operating_data IS NOT NULL OR raw_band IS NOT NULL")
    cols = [c for c in long.columns if c != "codes"]
    return long.where(filled).selectExpr(
        *[quote_name(c) for c in cols], "CASE WHEN size(codes) > 0 THEN codes END AS methods")


def stream_rows(waste_streams: DataFrame) -> DataFrame:
    """Streams with the era's fields: old era drops the band, new era the efficiency."""
    old = is_old_era()
    return stream_records(waste_streams).select(
        "report_id", "stream", "year", "facility_id", "chemical_id", "phase", "methods",
        "concentration",
        F.when(old, F.col("raw_efficiency")).alias("efficiency"),
        "operating_data",
        F.when(~old, F.col("raw_band")).alias("band"),
    )


def method_slot_rows(release_reports: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per filled energy-recovery (1-4) and recycling (1-7) slot of each report.

    Reports without any are left out first, so their slots never become rows.
    """
    methods = [f"energy_method_{i}" for i in range(1, ENERGY_SLOTS + 1)]
    methods += [f"recycling_method_{i}" for i in range(1, RECYCLING_SLOTS + 1)]
    any_filled = f"coalesce({', '.join(blank_to_null_sql(m) for m in methods)}) IS NOT NULL"
    slots = [f"named_struct('activity', '{ENERGY}', 'slot', {i}, 'code', {blank_to_null_sql(f'energy_method_{i}')})"
             for i in range(1, ENERGY_SLOTS + 1)]
    slots += [f"named_struct('activity', '{RECYCLING}', 'slot', {i}, 'code', "
              f"{blank_to_null_sql(f'recycling_method_{i}')})" for i in range(1, RECYCLING_SLOTS + 1)]
    cols = ["report_id", "year", "chemical_id", *extra]
    return (release_reports.where(any_filled).selectExpr(*cols, f"inline(array({', '.join(slots)}))")
            .where(F.col("code").isNotNull())
            .select("report_id", "activity", "slot", *[c for c in cols if c != "report_id"], "code"))


def _single(columns) -> Column:
    codes = compact_codes(columns)
    return F.when(F.size(codes) == 1, F.element_at(codes, 1))


def single_treatment_reports(waste_streams: DataFrame) -> DataFrame:
    """Waste reports naming exactly one method in all their 40 stream slots, with that method."""
    treat_cols = [c for k in range(1, STREAMS + 1) for c in stream_method_columns(k)]
    return (waste_streams.select("report_id", F.lit(TREATMENT).alias("activity"), "year",
                                 _single(treat_cols).alias("method"))
            .where(F.col("method").isNotNull()))


def single_method_reports(waste_streams: DataFrame, release_reports: DataFrame) -> DataFrame:
    """Reports naming exactly one method for an activity, with that method.

    Treatment counts all 40 stream slots of a waste report, recycling the seven
    recycling slots and energy recovery the four energy slots of a release report.
    """
    by_slot = release_reports.select(
        "report_id", "year",
        F.inline(F.array(
            F.struct(F.lit(RECYCLING).alias("activity"),
                     _single([f"recycling_method_{i}" for i in range(1, RECYCLING_SLOTS + 1)]).alias("method")),
            F.struct(F.lit(ENERGY).alias("activity"),
                     _single([f"energy_method_{i}" for i in range(1, ENERGY_SLOTS + 1)]).alias("method")),
        )))
    by_slot = by_slot.select("report_id", "activity", "year", "method").where(F.col("method").isNotNull())
    return single_treatment_reports(waste_streams).unionByName(by_slot)
