"""Reports whose yearly files contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abatekit.functions.text import blank_to_null, chemical_key, integer_text
from abatekit.operators.flows import ACTIVITY_FLOW
from abatekit.operators.reshape import (
    ENERGY, ENERGY_SLOTS, RECYCLING, RECYCLING_SLOTS, STREAMS, TREATMENT, stream_method_columns,
)

# The report file and the method slots that state how each activity is done.
ACTIVITY_SLOTS = {
    TREATMENT: ("waste_streams", [c for k in range(1, STREAMS + 1) for c in stream_method_columns(k)]),
    ENERGY: ("release_reports", [f"energy_method_{i}" for i in range(1, ENERGY_SLOTS + 1)]),
    RECYCLING: ("release_reports", [f"recycling_method_{i}" for i in range(1, RECYCLING_SLOTS + 1)]),
}
# Files that every report needs a row in; only treated streams need one in waste_streams.
REQUIRED_FILES = ("release_reports", "chemical_uses")
SHARED_COLUMNS = ("year", "facility_id", "chemical_id")


def _states_amount(column: str) -> Column:
    amount = F.col(column)
    return F.coalesce(~F.isnan(amount) & (amount != 0), F.lit(False))


def report_conflicts(release_reports: DataFrame, waste_streams: DataFrame, chemical_uses: DataFrame) -> DataFrame:
    """One row per report, conflict and part where the three yearly files don't fit together.

    ``missing``: the report has no row in the file ``part``. ``mismatch``: its rows differ in
    the column ``part``. ``no_method``: an amount is stated for the activity ``part``, but no
    method. ``no_quantity``: the reverse. Rows without a report id are left out; repeated rows
    change nothing. Each file is reduced to a few columns, and all meet in one aggregation.
    """
    files = {"release_reports": release_reports, "waste_streams": waste_streams, "chemical_uses": chemical_uses}

    def facts(name: str) -> DataFrame:
        amounts = [_states_amount(ACTIVITY_FLOW[a]) if name == "release_reports" else F.lit(False) for a in ACTIVITY_SLOTS]
        methods = [F.coalesce(*(blank_to_null(F.col(c)) for c in slots)).isNotNull() if name == file else F.lit(False)
                   for file, slots in ACTIVITY_SLOTS.values()]
        return files[name].select(
            integer_text(blank_to_null("report_id")).alias("report_id"), "year",
            *(chemical_key(blank_to_null(c)).alias(c) for c in SHARED_COLUMNS[1:]),
            *(F.lit(f == name).alias(f"in_{f}") for f in REQUIRED_FILES),
            F.array(*amounts).alias("amounts"), F.array(*methods).alias("methods"))

    rows = facts("release_reports").unionByName(facts("waste_streams")).unionByName(facts("chemical_uses"))
    reports = rows.where("report_id IS NOT NULL").groupBy("report_id").agg(
        F.min("year").alias("first_year"), *(F.bool_or(f"in_{f}").alias(f"in_{f}") for f in REQUIRED_FILES),
        *((F.min(c) != F.max(c)).alias(f"differs_{c}") for c in SHARED_COLUMNS),
        *(F.bool_or(F.col(kind)[i]).alias(f"{kind}_{i}") for kind in ("amounts", "methods") for i in range(len(ACTIVITY_SLOTS))))

    found = [(~F.col(f"in_{f}"), "missing", f) for f in REQUIRED_FILES]
    found += [(F.col(f"differs_{c}"), "mismatch", c) for c in SHARED_COLUMNS]
    for i, activity in enumerate(ACTIVITY_SLOTS):
        amount, method = F.col(f"amounts_{i}"), F.col(f"methods_{i}")
        found += [(F.col("in_release_reports") & amount & ~method, "no_method", activity),
                  (F.col("in_release_reports") & method & ~amount, "no_quantity", activity)]
    conflicts = F.array_compact(F.array(*(
        F.when(is_found, F.struct(F.lit(conflict).alias("conflict"), F.lit(part).alias("part")))
        for is_found, conflict, part in found)))
    return reports.select("report_id", F.inline(conflicts), F.col("first_year").alias("year"))
