"""Donor tables: observed evidence used to fill the gaps of other units.

*Treatment donors* are every observed treated stream with its phase,
concentration class, efficiency and band.  *Donor votes* count them per
(year, chemical, industry, phase, incineration) cell.  *Recycling donors* are
single-method recycling reports whose efficiency is bounded by mass balance
over every subset of their other flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abatekit.functions.codes import efficiency_band, round_half_up
from abatekit.functions.text import blank_to_null, is_sentinel_chemical
from abatekit.operators.reshape import RECYCLING_SLOTS, compact_codes, is_old_era, stream_records
from abatekit.operators.subsets import subset_efficiency_stats
from abatekit.operators.units import concentration_number, normalise_ids

# New-era method codes that mean incineration or thermal destruction.
NEW_INCINERATION = ("A01", "H040", "H076", "H122")

# Flow columns that compete with recycling for the reported mass.
FLOW_COLUMNS = tuple(
    [f"onsite_release_{i:02d}" for i in range(1, 23)]
    + [f"offsite_transfer_{i:02d}" for i in range(1, 35)]
    + ["onsite_energy", "onsite_treated"]
)

# Recycled quantity substituted for a reported zero, by chemical classification.
ZERO_RECYCLED = {"TRI": 0.5, "PBT": 0.1}
ZERO_RECYCLED_OTHER = 0.0001


def incineration(methods="methods", year="year") -> Column:
    """Any method of the chain is an incineration code of its era."""
    m = F.col(methods) if isinstance(methods, str) else methods
    old = F.exists(m, lambda c: (c == F.lit("A01")) | c.startswith("F"))
    new = F.arrays_overlap(m, F.array(*[F.lit(c) for c in NEW_INCINERATION]))
    return F.coalesce(F.when(is_old_era(year), old).otherwise(new), F.lit(False))


def treatment_donors(waste_streams: DataFrame) -> DataFrame:
    """Stage B: every observed treated stream usable as evidence."""
    s = stream_records(normalise_ids(waste_streams))
    old = is_old_era()
    conc = concentration_number("concentration")
    eff_ok = F.col("raw_efficiency").isNotNull() & ~F.isnan("raw_efficiency")
    keep = F.col("phase").isNotNull() & F.when(
        old, F.col("naics").isNotNull() & F.col("chemical_id").isNotNull() & conc.isNotNull() & eff_ok
    ).otherwise(F.col("raw_band").isNotNull())
    n_methods = F.coalesce(F.size("methods"), F.lit(0))
    incin = incineration("methods")
    return s.where(keep).select(
        "report_id", "stream", "year", "naics", "chemical_id", "phase",
        F.when(old, conc.try_cast("long").try_cast("int")).alias("concentration"),
        F.when(old, F.col("raw_efficiency")).alias("efficiency"),
        F.when(old, efficiency_band("raw_efficiency")).otherwise(F.col("raw_band")).alias("band"),
        n_methods.cast("int").alias("methods"),
        incin.alias("incineration"),
        F.when(incin, n_methods == 1).alias("ideal"),
    )


def donor_votes(donors: DataFrame) -> DataFrame:
    """Donor count per (year, chemical, industry, phase, incineration) cell."""
    keys = ["year", "chemical_id", "naics", "phase", "incineration"]
    cond = F.lit(True)
    for k in ("year", "chemical_id", "naics", "phase"):
        cond = cond & F.col(k).isNotNull()
    return donors.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def recycling_reports(release_reports: DataFrame) -> DataFrame:
    """Single-method recycling reports with their recycled mass and other flows."""
    codes = compact_codes([f"recycling_method_{i}" for i in range(1, RECYCLING_SLOTS + 1)])
    flows = F.filter(F.array(*[F.abs(F.coalesce(F.col(c), F.lit(0.0))) for c in FLOW_COLUMNS]),
                     lambda x: x != F.lit(0.0))
    recycled = F.coalesce(F.col("onsite_recycled"), F.lit(0.0))
    zero_fill = F.when(F.col("classification") == "TRI", F.lit(ZERO_RECYCLED["TRI"])) \
        .when(F.col("classification") == "PBT", F.lit(ZERO_RECYCLED["PBT"])) \
        .otherwise(F.lit(ZERO_RECYCLED_OTHER))
    r = normalise_ids(release_reports).select(
        "report_id", "year", "facility_id", "naics", "chemical_id", "unit",
        F.when(F.size(codes) == 1, F.element_at(codes, 1)).alias("method"),
        F.when(recycled == 0, zero_fill).otherwise(recycled).alias("recycled"),
        flows.alias("flows"),
    )
    return r.where(F.col("method").isNotNull() & ~is_sentinel_chemical("chemical_id")
                   & (F.size("flows") > 0))


def _with_fences(stats: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    low = F.greatest(F.lit(0.0), F.col("q1") - F.lit(1.5) * iqr)
    high = F.least(F.lit(100.0), F.col("q3") + F.lit(1.5) * iqr)
    return (stats.withColumn("iqr", iqr).withColumn("fence_low", low).withColumn("fence_high", high)
            .withColumn("low_outlier", F.col("eff_min") < F.col("fence_low"))
            .withColumn("high_outlier", F.col("eff_max") > F.col("fence_high"))
            .withColumn("high_variance", F.col("cv") > F.lit(1.0)))


RECYCLING_DONOR_STATS = ("eff_min", "q1", "q2", "q3", "eff_max", "iqr", "fence_low", "fence_high",
                         "eff_mean", "cv")


def recycling_donors(release_reports: DataFrame, cap: int | None = None, seed: int = 42) -> DataFrame:
    """Stage C: efficiency bounds of single-method recycling reports, with outlier flags.

    Flags come from unrounded statistics; the statistics are then rounded half-up
    to four places.
    """
    stats = subset_efficiency_stats(recycling_reports(release_reports), cap, seed)
    out = _with_fences(stats)
    return out.select(
        "report_id", "year", "facility_id", "naics", "chemical_id", "unit", "method", "recycled",
        *[round_half_up(c, 4).alias(c) for c in RECYCLING_DONOR_STATS],
        "low_outlier", "high_outlier", "high_variance",
    )


def subset_efficiency_estimate(release_reports: DataFrame, cap: int = 20, seed: int = 42) -> DataFrame:
    """Subset statistics with exact enumeration up to ``cap`` flows, seeded estimates above."""
    reports = recycling_reports(release_reports).select("report_id", "recycled", "flows")
    return subset_efficiency_stats(reports, cap, seed).drop("recycled")
