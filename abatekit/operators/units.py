"""The long table of abatement units, and the candidates it rejects.

A *unit* is one treated waste stream (activity ``Treatment``) or one filled
energy-recovery / recycling method slot of a release report.  Units carry the
method chain in both code systems, readable method names, the stream's
attributes and the fifteen chemical-use flags of their report.

Every candidate is checked once; the first failing check is kept as the
reject reason, so ``build_units`` and ``unit_rejects`` split the candidates
exactly.  Both eras go through one plan; ``year`` only selects expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abatekit.functions.codes import BANDS, OLD_ERA_LAST_YEAR, efficiency_band, efficiency_band_sql
from abatekit.functions.text import blank_to_null_sql, chemical_key_sql, integer_text_sql
from abatekit.operators.chains import Crosswalk, chain_names, recode_old_chain_sql, recode_straggler_sql
from abatekit.operators.reshape import (
    ENERGY, RECYCLING, TREATMENT, is_old_era, method_slot_rows, stream_records,
)

# The fifteen use flags of a chemical-use report, in report order.
USE_FLAGS = (
    "produced", "imported", "onsite_use", "sold", "byproduct", "manufactured_impurity",
    "reactant", "formulation_component", "article_component", "repackaged",
    "process_impurity", "recycled", "processing_aid", "manufacturing_aid", "ancillary_use",
)

# Reject reasons in the order the checks are applied.
REJECT_REASONS = (
    "no_phase", "no_method", "bad_concentration", "bad_efficiency", "bad_band", "inv_cell",
    "sentinel_chemical", "empty_chain", "non_manufacturing", "no_use_match",
)

REPORT_KEY = ("facility_id", "report_id", "chemical_id")

UNIT_COLUMNS = (
    "report_id", "activity", "slot", "year", "facility_id", "naics", "chemical_id",
    "chemical_name", "classification", "is_metal", *USE_FLAGS, "phase", "old_chain",
    "new_chain", "old_names", "new_names", "concentration", "efficiency", "band",
    "operating_data",
)


def normalise_ids(df: DataFrame) -> DataFrame:
    """Report ids and NAICS as integer text, registry numbers without leading zeros."""
    cols = {"report_id": F.expr(integer_text_sql("report_id")),
            "chemical_id": F.expr(chemical_key_sql(blank_to_null_sql("chemical_id")))}
    if "naics" in df.columns:
        cols["naics"] = F.expr(integer_text_sql(blank_to_null_sql("naics")))
    return df.withColumns(cols)


def manufacturing(naics="naics") -> Column:
    """Industry codes of the manufacturing sectors 31, 32 and 33."""
    c = F.col(naics) if isinstance(naics, str) else naics
    return F.coalesce(c.rlike("^3[123]"), F.lit(False))


def concentration_number(text="concentration") -> Column:
    """Concentration class text as a double (null when it does not parse or is NaN)."""
    c = F.col(text) if isinstance(text, str) else text
    v = c.try_cast("double")
    return F.when(~F.isnan(v), v)


def _first_failure_sql(checks: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN coalesce({cond}, false) THEN '{reason}'" for reason, cond in checks)
    return f"(CASE {whens} END)"


OLD = f"(year <= {OLD_ERA_LAST_YEAR})"
BANDS_SQL = "(" + ", ".join(f"'{b}'" for b in BANDS) + ")"


def _inv_cell_sql(chain: str, *cells: str) -> str:
    """A whole cell holding the placeholder 'INV' (inside a longer chain it is kept)."""
    parts = [f"array_join({chain}, ' + ') = 'INV'"] + [f"{c} = 'INV'" for c in cells]
    return "(" + " OR ".join(parts) + ")"


def _common_checks_sql() -> list[tuple[str, str]]:
    return [
        ("sentinel_chemical", "chemical_id IN ('MIXTURE', 'TRD SECRT')"),
        ("empty_chain", "coalesce(size(new_chain), 0) <= 0"),
        ("non_manufacturing", "NOT coalesce(naics RLIKE '^3[123]', false)"),
    ]


def treatment_candidates(waste_streams: DataFrame, cw: Crosswalk) -> DataFrame:
    """Every filled stream as a treatment unit candidate with its first failing check."""
    s = cw.attached(stream_records(normalise_ids(waste_streams)), old_to_new="methods")
    conc = "(CASE WHEN isnan(try_cast(concentration AS DOUBLE)) THEN NULL ELSE try_cast(concentration AS DOUBLE) END)"
    eff_ok = "(raw_efficiency IS NOT NULL AND NOT isnan(raw_efficiency))"
    s = s.selectExpr(
        "report_id", f"'{TREATMENT}' AS activity", "stream AS slot", "year", "facility_id", "naics",
        "chemical_id", "chemical_name", "classification", "is_metal", "phase",
        "methods AS reported_chain",
        f"CASE WHEN {OLD} THEN methods END AS old_chain",
        f"CASE WHEN {OLD} THEN {recode_old_chain_sql('methods', cw)} "
        f"ELSE {recode_straggler_sql('methods', cw)} END AS new_chain",
        f"CASE WHEN {OLD} THEN TRY_CAST(abs(TRY_CAST({conc} AS BIGINT)) AS INT) END AS concentration",
        f"CASE WHEN {OLD} AND {eff_ok} THEN raw_efficiency END AS efficiency",
        f"CASE WHEN {OLD} THEN {efficiency_band_sql(f'CASE WHEN {eff_ok} THEN raw_efficiency END')} "
        "ELSE raw_band END AS band",
        "coalesce(operating_data, false) AS operating_data",
        "concentration AS reported_concentration", f"{conc} AS _conc", f"{eff_ok} AS _eff_ok",
    )
    checks = [
        ("no_phase", "phase IS NULL"),
        ("no_method", "reported_chain IS NULL"),
        ("bad_concentration", f"{OLD} AND _conc IS NULL"),
        ("bad_efficiency", f"{OLD} AND NOT _eff_ok"),
        ("bad_band", f"NOT {OLD} AND NOT coalesce(band IN {BANDS_SQL}, false)"),
        ("inv_cell", _inv_cell_sql("reported_chain", "phase", "reported_concentration", "band")),
        *_common_checks_sql(),
    ]
    return (s.withColumn("reason", F.expr(_first_failure_sql(checks)))
            .drop("_conc", "_eff_ok", "reported_concentration"))


def slot_candidates(release_reports: DataFrame, cw: Crosswalk) -> DataFrame:
    """Every filled energy-recovery and recycling slot as a unit candidate."""
    header = ("facility_id", "naics", "chemical_name", "classification", "is_metal")
    s = method_slot_rows(normalise_ids(release_reports), extra=header).withColumn("reported_chain", F.array("code"))
    s = cw.attached(s, old_to_new="reported_chain")
    # A slot holds one code: its new-era code is a direct lookup (old era: known
    # codes only; new era: a retired old code is replaced, any other code kept).
    m = cw.old_to_new_sql
    s = s.selectExpr(
        "report_id", "activity", "slot", "year", "facility_id", "naics", "chemical_id",
        "chemical_name", "classification", "is_metal",
        "CAST(NULL AS STRING) AS phase", "reported_chain",
        f"CASE WHEN {OLD} THEN array(code) END AS old_chain",
        f"CASE WHEN {OLD} THEN array_compact(array(({m})[code])) "
        f"ELSE array(coalesce(({m})[code], code)) END AS new_chain",
        "CAST(NULL AS INT) AS concentration", "CAST(NULL AS DOUBLE) AS efficiency",
        "CAST(NULL AS STRING) AS band", "false AS operating_data",
    )
    checks = [("inv_cell", _inv_cell_sql("reported_chain")), *_common_checks_sql()]
    return s.withColumn("reason", F.expr(_first_failure_sql(checks)))


def unit_candidates(waste_streams: DataFrame, release_reports: DataFrame, cw: Crosswalk) -> DataFrame:
    """Treatment streams and method slots of both eras as one candidate table."""
    return treatment_candidates(waste_streams, cw).unionByName(slot_candidates(release_reports, cw))


def distinct_uses(chemical_uses: DataFrame) -> DataFrame:
    """Chemical-use flags by normalised report key, repeated rows counted once."""
    return (normalise_ids(chemical_uses)
            .select(*REPORT_KEY, *USE_FLAGS)
            .where(F.col("report_id").isNotNull() & F.col("chemical_id").isNotNull()
                   & F.col("facility_id").isNotNull())
            .distinct())


def uses_by_report(chemical_uses: DataFrame) -> DataFrame:
    """One row of use flags per report; where its rows differ, a use counts if any of them states it."""
    return (normalise_ids(chemical_uses)
            .where(F.col("report_id").isNotNull() & F.col("chemical_id").isNotNull()
                   & F.col("facility_id").isNotNull())
            .groupBy(*REPORT_KEY).agg(*(F.bool_or(flag).alias(flag) for flag in USE_FLAGS)))


def finish_units(passed: DataFrame, uses: DataFrame, cw: Crosswalk) -> DataFrame:
    """Attach use flags (inner join on the report key) and method names."""
    joined = cw.attached(passed.join(uses, list(REPORT_KEY), "inner"), old_name="old_chain", new_name="new_chain")
    return joined.select(
        *[c for c in UNIT_COLUMNS if c not in ("old_names", "new_names")],
        chain_names("old_chain", cw.old_name_sql).alias("old_names"),
        chain_names("new_chain", cw.new_name_sql).alias("new_names"),
    ).select(*UNIT_COLUMNS)


def build_units(waste_streams: DataFrame, release_reports: DataFrame, chemical_uses: DataFrame,
                crosswalk: DataFrame) -> DataFrame:
    """Stage A: the long table of abatement units of both eras."""
    cw = Crosswalk.of(crosswalk)
    cands = unit_candidates(waste_streams, release_reports, cw)
    return finish_units(cands.where(F.col("reason").isNull()), uses_by_report(chemical_uses), cw)


def treatment_units(waste_streams: DataFrame, chemical_uses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The treated streams of ``build_units`` alone."""
    cw = Crosswalk.of(crosswalk)
    cands = treatment_candidates(waste_streams, cw)
    return finish_units(cands.where(F.col("reason").isNull()), uses_by_report(chemical_uses), cw)


def slot_units(release_reports: DataFrame, chemical_uses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The energy-recovery and recycling units of ``build_units`` alone."""
    cw = Crosswalk.of(crosswalk)
    cands = slot_candidates(release_reports, cw)
    return finish_units(cands.where(F.col("reason").isNull()), uses_by_report(chemical_uses), cw)


def unit_rejects(waste_streams: DataFrame, release_reports: DataFrame, chemical_uses: DataFrame,
                 crosswalk: DataFrame) -> DataFrame:
    """Every candidate that ``build_units`` drops, with the first check it fails."""
    cands = unit_candidates(waste_streams, release_reports, Crosswalk.of(crosswalk))
    failed = cands.where(F.col("reason").isNotNull())
    keys = uses_by_report(chemical_uses).select(*REPORT_KEY)
    unmatched = (cands.where(F.col("reason").isNull())
                 .join(keys, list(REPORT_KEY), "left_anti")
                 .withColumn("reason", F.lit("no_use_match")))
    cols = ["report_id", "activity", "slot", "year", "reason"]
    return failed.select(*cols).unionByName(unmatched.select(*cols))
