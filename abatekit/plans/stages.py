"""Stage jobs bound to the inventory's tables.

Every function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Stages that later steps read many times are cut with a
checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.functions.codes import efficiency_band
from abatekit.operators import chains, donors, enrich, hierarchy, impute, reshape, units
from abatekit.operators.chains import Crosswalk
from abatekit.operators.reshape import OLD_ERA_LAST_YEAR
from abatekit.plans.inputs import Inputs, materialize

DEFAULT_SEED = 42


# --------------------------------------------------------------------------- stage A

def build_units(spark: SparkSession, root: str) -> DataFrame:
    """Stage A: the long table of abatement units (treatment streams and method slots)."""
    t = Inputs(spark, root)
    return units.build_units(t.waste_streams, t.release_reports, t.chemical_uses, t.method_crosswalk)


def unit_table(spark: SparkSession, root: str) -> DataFrame:
    """Stage A result, checkpointed for the stages that read it several times."""
    return materialize(build_units(spark, root))


def unit_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate unit that stage A drops, with the first check it fails."""
    t = Inputs(spark, root)
    return units.unit_rejects(t.waste_streams, t.release_reports, t.chemical_uses, t.method_crosswalk)


def stream_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per filled stream of each waste report, with its ordered method chain."""
    return reshape.stream_rows(Inputs(spark, root).waste_streams)


def method_slot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every filled energy-recovery and recycling slot of each release report."""
    return reshape.method_slot_rows(Inputs(spark, root).release_reports)


def single_method_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports that name exactly one method for an activity, with that method."""
    t = Inputs(spark, root)
    return reshape.single_method_reports(t.waste_streams, t.release_reports)


def efficiency_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each reported treatment efficiency classified into the bands E1 to E6."""
    s = reshape.stream_records(Inputs(spark, root).waste_streams)
    return (s.where(F.col("raw_efficiency").isNotNull())
            .select("report_id", "stream", F.col("raw_efficiency").alias("efficiency"),
                    efficiency_band("raw_efficiency").alias("band")))


def _with_methods(spark: SparkSession, root: str, old: bool) -> tuple[DataFrame, Crosswalk]:
    t = Inputs(spark, root)
    s = reshape.stream_rows(t.waste_streams).where(F.col("methods").isNotNull())
    era = reshape.is_old_era() if old else ~reshape.is_old_era()
    cw = Crosswalk.of(t.method_crosswalk)
    return cw.attached(s.where(era), old_to_new="methods"), cw


def recoded_chains(spark: SparkSession, root: str) -> DataFrame:
    """Old-era chains translated into new-era codes; empty translations are absent."""
    s, cw = _with_methods(spark, root, old=True)
    out = s.select("report_id", "stream", F.col("methods").alias("old_chain"),
                   chains.recode_old_chain("methods", cw).alias("new_chain"))
    return out.where(F.size("new_chain") > 0)


def straggler_recode(spark: SparkSession, root: str) -> DataFrame:
    """New-era chains made of one retired old code, recoded to its new code."""
    s, cw = _with_methods(spark, root, old=False)
    return s.select("report_id", "stream", "methods",
                    chains.recode_straggler("methods", cw).alias("new_chain"))


def chain_names(spark: SparkSession, root: str) -> DataFrame:
    """Readable method names of each recoded chain, joined by ' + '."""
    t = Inputs(spark, root)
    cw = Crosswalk.of(t.method_crosswalk)
    old = recoded_chains(spark, root)
    new = straggler_recode(spark, root).select("report_id", "stream", "new_chain",
                                               F.lit(None).cast("array<string>").alias("old_chain"))
    both = cw.attached(old.unionByName(new), new_name="new_chain", old_name="old_chain")
    return both.select(
        "report_id", "stream",
        chains.chain_text(chains.chain_names("new_chain", cw.new_name_sql)).alias("new_names_text"),
        chains.chain_text(chains.chain_names("old_chain", cw.old_name_sql)).alias("old_names_text"),
    )


def report_use_flags(spark: SparkSession, root: str) -> DataFrame:
    """Stream rows with the chemical-use flags of their report (repeated use rows once)."""
    t = Inputs(spark, root)
    s = units.normalise_ids(reshape.stream_rows(t.waste_streams))
    uses = units.distinct_uses(t.chemical_uses)
    return (s.join(uses, list(units.REPORT_KEY))
            .select("report_id", "stream", "produced", "sold", "reactant", "ancillary_use"))


def duplicate_use_rows(spark: SparkSession, root: str) -> DataFrame:
    """Chemical-use rows that occur more than once, with their number of copies."""
    uses = Inputs(spark, root).chemical_uses
    return (uses.groupBy(*uses.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("report_id", "year", "facility_id", "chemical_id", "copies"))


def quantities_in_kg(spark: SparkSession, root: str) -> DataFrame:
    """Every reported quantity of the release reports in kilograms."""
    from abatekit.operators.flows import quantities_in_kg as q
    return q(Inputs(spark, root).release_reports)


def regulated_chemicals(spark: SparkSession, root: str) -> DataFrame:
    """Inventory chemicals flagged as air pollutants and listed hazardous wastes."""
    return enrich.regulated_chemicals(Inputs(spark, root).substance_lists)


def restricted_units(spark: SparkSession, root: str) -> DataFrame:
    """Energy and solvent recovery units the chemical's rules do not allow."""
    t = Inputs(spark, root)
    return enrich.restricted_units(build_units(spark, root), t.chemical_catalog)


def method_usage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Treatment units and facilities using each new-era method code, per year."""
    u = build_units(spark, root).where(F.col("activity") == reshape.TREATMENT)
    per_unit = u.select("year", "facility_id", F.explode(F.array_distinct("new_chain")).alias("code"))
    return (per_unit.groupBy("year", "code")
            .agg(F.count(F.lit(1)).alias("units"), F.countDistinct("facility_id").alias("facilities")))


def units_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Units, facilities and chemicals per year, three-digit sector, activity and phase."""
    u = build_units(spark, root)
    return (u.groupBy("year", F.substring("naics", 1, 3).alias("sector"), "activity", "phase")
            .agg(F.count(F.lit(1)).alias("units"), F.countDistinct("facility_id").alias("facilities"),
                 F.countDistinct("chemical_id").alias("chemicals")))


def method_succession(spark: SparkSession, root: str, first: int = 1987,
                      last: int = OLD_ERA_LAST_YEAR) -> DataFrame:
    """Stage H: distinct adjacent (first, second) method pairs of old-era treatment chains."""
    u = (build_units(spark, root)
         .where((F.col("activity") == reshape.TREATMENT) & F.col("year").between(first, last)))
    return chains.chain_edges(u, "old_chain")


# --------------------------------------------------------------------------- stages B and C

def treatment_donors(spark: SparkSession, root: str) -> DataFrame:
    """Stage B: observed treated streams as evidence for filling gaps."""
    return donors.treatment_donors(Inputs(spark, root).waste_streams)


def donor_votes(spark: SparkSession, root: str) -> DataFrame:
    """Donor counts per (year, chemical, industry, phase, incineration)."""
    return donors.donor_votes(treatment_donors(spark, root))


def recycling_donors(spark: SparkSession, root: str) -> DataFrame:
    """Stage C: mass-balance efficiency bounds of single-method recycling reports."""
    return donors.recycling_donors(Inputs(spark, root).release_reports)


def subset_efficiency_estimate(spark: SparkSession, root: str, cap: int = 20,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    """Subset statistics, exact up to ``cap`` flows and seeded estimates above."""
    return donors.subset_efficiency_estimate(Inputs(spark, root).release_reports, cap, seed)


def industry_tier_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each reporting industry paired with every donor industry of its chemical and year."""
    t = Inputs(spark, root)
    left = units.normalise_ids(t.release_reports)
    return hierarchy.industry_tier_pairs(left, treatment_donors(spark, root))


# --------------------------------------------------------------------------- stage D

class ImputationInputs:
    """Units, donors and flags shared by the fills, each computed (and written) on first use.

    ``last_year`` limits the report tables to years up to it.  Every fill draws
    only on donors of the unit's own year, so the units of those years come out
    exactly as in a run over all years.
    """

    def __init__(self, spark: SparkSession, root: str, seed: int = DEFAULT_SEED, last_year: int | None = None):
        self.spark, self.root, self.seed = spark, root, seed
        self._t = Inputs(spark, root)
        self._memo: dict = {}
        keep = (lambda df: df) if last_year is None else (lambda df: df.where(F.col("year") <= last_year))
        self._ws = keep(self._t.waste_streams)
        self._rr = keep(self._t.release_reports)

    def _once(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def catalog(self) -> DataFrame:
        return self._t.chemical_catalog

    @property
    def units(self) -> DataFrame:
        return self._once("units", lambda: materialize(units.build_units(
            self._ws, self._rr, self._t.chemical_uses, self._t.method_crosswalk)))

    @property
    def treatment(self) -> DataFrame:
        return self._once("treatment", lambda: materialize(donors.treatment_donors(self._ws)))

    @property
    def votes(self) -> DataFrame:
        return self._once("votes", lambda: donors.donor_votes(self.treatment))

    @property
    def recycling(self) -> DataFrame:
        return self._once("recycling", lambda: materialize(donors.recycling_donors(self._rr)))

    @property
    def regulated(self) -> DataFrame:
        return self._once("regulated", lambda: enrich.regulated_chemicals(self._t.substance_lists))

    @property
    def slot(self) -> DataFrame:
        """What the fills read of the allowed energy-recovery and recycling units."""
        return self._once("slot", lambda: materialize(enrich.allowed_slot_units(units.slot_units(
            self._rr, self._t.chemical_uses, self._t.method_crosswalk), self.catalog).select(*impute.SLOT_COLUMNS)))

    def energy_phase(self) -> DataFrame:
        return impute.energy_phase_fill(self.slot, self.votes)

    def recycling_phase(self) -> DataFrame:
        return impute.recycling_phase_fill(self.slot, self.votes)


def recycling_efficiency_fill(spark: SparkSession, root: str) -> DataFrame:
    d = ImputationInputs(spark, root)
    return impute.recycling_efficiency_fill(d.slot, d.recycling)


def recycling_phase_fill(spark: SparkSession, root: str) -> DataFrame:
    return ImputationInputs(spark, root).recycling_phase()


def recycling_concentration_fill(spark: SparkSession, root: str) -> DataFrame:
    d = ImputationInputs(spark, root)
    return impute.recycling_concentration_fill(d.recycling_phase(), d.slot, d.treatment)


def energy_phase_fill(spark: SparkSession, root: str) -> DataFrame:
    return ImputationInputs(spark, root).energy_phase()


def energy_concentration_fill(spark: SparkSession, root: str) -> DataFrame:
    d = ImputationInputs(spark, root)
    return impute.energy_concentration_fill(d.energy_phase(), d.slot, d.treatment)


def energy_efficiency_fill(spark: SparkSession, root: str) -> DataFrame:
    d = ImputationInputs(spark, root)
    return impute.energy_efficiency_fill(d.energy_phase(), d.slot, d.treatment)


def energy_band_fill(spark: SparkSession, root: str) -> DataFrame:
    d = ImputationInputs(spark, root)
    return impute.energy_band_fill(d.energy_phase(), d.slot, d.treatment)


def regulatory_default_fill(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    d = ImputationInputs(spark, root, seed)
    phase = materialize(d.energy_phase())
    return impute.regulatory_default_fill(
        phase, d.slot, impute.energy_efficiency_fill(phase, d.slot, d.treatment),
        impute.energy_band_fill(phase, d.slot, d.treatment), d.regulated, seed)


def impute_units(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                 last_year: int | None = None) -> DataFrame:
    """Stage D: every unit with its phase, concentration, efficiency and band filled."""
    d = ImputationInputs(spark, root, seed, last_year)
    return impute.impute_units(d.units, d.catalog, d.treatment, d.votes, d.recycling, d.regulated, seed,
                               keep=materialize)


def imputed_table(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                  last_year: int | None = None) -> DataFrame:
    """Stage D result (optionally only years up to ``last_year``), written once for the stages that read it."""
    return materialize(impute_units(spark, root, seed, last_year))


# --------------------------------------------------------------------------- stage E

def _single_flows(t: Inputs, single: DataFrame) -> DataFrame:
    """Old-era on-site flows of the single-method reports ``single``."""
    from abatekit.operators.flows import activity_flows
    single = (units.normalise_ids(single.withColumn("chemical_id", F.lit(None).cast("string")))
              .drop("chemical_id")
              .where(F.col("year") <= OLD_ERA_LAST_YEAR))
    return activity_flows(t.release_reports, single)


def _binned_waste(flows: DataFrame, u: DataFrame, n_bins: int) -> DataFrame:
    """Waste interval of each flow and unit pair with its bin; pairs are written by year, so they are built once."""
    from abatekit.operators.flows import log_bins, match_flows_to_units, waste_interval
    return log_bins(materialize(waste_interval(match_flows_to_units(flows, u)), "year"), "waste_mid", "year", n_bins)


def treatment_waste_feed(spark: SparkSession, root: str, n_bins: int = 10) -> DataFrame:
    """Waste fed to each old-era treatment unit as an interval, binned on a log scale per year."""
    t = Inputs(spark, root)
    flows = _single_flows(t, reshape.single_treatment_reports(t.waste_streams))
    u = (units.treatment_units(t.waste_streams, t.chemical_uses, t.method_crosswalk)
         .where(F.col("year") <= OLD_ERA_LAST_YEAR))
    out = _binned_waste(flows, u, n_bins)
    return out.select("report_id", "unit_report_id", "unit_slot", "year", "facility_id", "chemical_id", "method",
                      "phase", "concentration", "efficiency", "flow_kg", "waste_low", "waste_high", "waste_mid",
                      "bin_code", "bin_low", "bin_high")


def waste_flows(spark: SparkSession, root: str, n_bins: int = 10, seed: int = DEFAULT_SEED,
                imputed: DataFrame | None = None, years: Collection[int] | None = None) -> DataFrame:
    """Stage E: waste entering each old-era unit of every activity, binned per year (of ``years`` only, if given)."""
    t = Inputs(spark, root, years)
    flows = _single_flows(t, reshape.single_method_reports(t.waste_streams, t.release_reports))
    u = imputed if imputed is not None else imputed_table(spark, root, seed, OLD_ERA_LAST_YEAR)
    u = u.where(F.col("year") <= OLD_ERA_LAST_YEAR)
    out = _binned_waste(flows, u, n_bins)
    return out.select("report_id", "activity", "unit_report_id", "unit_slot", "year", "facility_id", "naics",
                      "chemical_id", "method", "phase", "concentration", "efficiency", "flow_kg", "waste_low",
                      "waste_high", "waste_mid", "bin_code", "bin_low", "bin_high")


# --------------------------------------------------------------------------- stage F

def quote_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier quote in US dollars per gram."""
    from abatekit.operators import prices
    t = Inputs(spark, root)
    return prices.quote_unit_prices(t.price_quotes, t.fx_rates)


def chemical_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Lowest quoted US dollars per gram per chemical."""
    from abatekit.operators import prices
    return prices.chemical_unit_price(quote_unit_prices(spark, root))


def category_member_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices of the category members each reporting facility holds."""
    from abatekit.operators import prices
    t = Inputs(spark, root)
    return prices.category_member_prices(t.release_reports, t.category_members, t.facility_holdings,
                                         quote_unit_prices(spark, root))


def unit_prices(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                imputed: DataFrame | None = None) -> DataFrame:
    """Stage F: USD per gram of the chemical in each old-era single-method unit."""
    from abatekit.operators import prices
    t = Inputs(spark, root)
    u = imputed if imputed is not None else imputed_table(spark, root, seed, OLD_ERA_LAST_YEAR)
    u = u.where(F.col("year") <= OLD_ERA_LAST_YEAR)
    return prices.unit_prices(u, t.chemical_catalog, t.category_members, t.facility_holdings,
                              quote_unit_prices(spark, root))


# --------------------------------------------------------------------------- stage I and the catalog

def history_backfill_match(spark: SparkSession, root: str) -> DataFrame:
    """New-era treatment keys with their first old-era match and whether it agrees."""
    from abatekit.operators import history
    return history.history_backfill_match(build_units(spark, root))


def backfill_units(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                   imputed: DataFrame | None = None) -> DataFrame:
    """Stage I: new-era units completed with old-era detail of their first match."""
    from abatekit.operators import history
    u = imputed if imputed is not None else imputed_table(spark, root, seed)
    return history.backfill_units(u)


def upsert_chemical_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The chemical catalog with every unseen unit chemical added (existing rows unchanged)."""
    from abatekit.operators import history
    return history.upsert_catalog(Inputs(spark, root).chemical_catalog, build_units(spark, root))


def link_index(spark: SparkSession, root: str, tag: str = "a", attribute: str = "href") -> DataFrame:
    """For stored HTML pages, each element's text mapped to its attribute (last duplicate wins)."""
    from abatekit.sources.html import link_index as index
    return index(Inputs(spark, root).table("pages"), tag, attribute)
