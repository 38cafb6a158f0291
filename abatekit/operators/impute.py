"""Filling the unreported attributes of recycling and energy-recovery units.

Each fill works per distinct recipient key, not per unit: recipients are
reduced to (year, chemical, industry, method, ...) keys, donors to counted
cells, the two are joined on (year, chemical) plus an industry-code group (see
``hierarchy``), the winner is chosen by one total order, and the answer is
joined back to the units.  Rows per recipient stay bounded by the number of
code groups, whatever the number of donors, so a chemical that holds a large
share of all reports does not produce a quadratic join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abatekit.functions.codes import BANDS, efficiency_band, keyed_uniform, round_half_up
from abatekit.operators.hierarchy import exact_tier_match, explode_groups, naics_tier, prefix_keys
from abatekit.operators.reshape import ENERGY, RECYCLING, is_old_era

UNIT_KEY = ["report_id", "activity", "slot"]
# All that the single fills read of an energy-recovery or recycling unit.
SLOT_COLUMNS = [*UNIT_KEY, "year", "facility_id", "naics", "chemical_id", "classification", "old_chain", "new_chain"]

# Phases a recycling method may take a waste stream from; other codes have none.
RECYCLING_PHASES = {"H20": ["L"], "H39": ["W"], "H10": ["W", "S"]}
# Phases an energy-recovery method may burn; codes not listed take the default.
ENERGY_PHASES = {"U01": ["S", "L"]}
ENERGY_DEFAULT_PHASES = ["S", "L", "A"]

# Regulation-based default efficiency intervals (percent), in rule order.
DEFAULT_RULES = (
    ("rcra_dioxin", 99.9999, 100.0),
    ("rcra", 99.99, 100.0),
    ("hap", 95.0, 100.0),
)


def _phase_map(table: dict) -> Column:
    args = []
    for code, phases in sorted(table.items()):
        args += [F.lit(code), F.array(*[F.lit(p) for p in phases])]
    return F.create_map(*args)


def allowed_phases(code: Column, activity: str) -> Column:
    if activity == RECYCLING:
        return F.coalesce(F.try_element_at(_phase_map(RECYCLING_PHASES), code),
                          F.array().cast("array<string>"))
    return F.coalesce(F.try_element_at(_phase_map(ENERGY_PHASES), code),
                      F.array(*[F.lit(p) for p in ENERGY_DEFAULT_PHASES]))


def era_method() -> Column:
    """A slot unit's code in its own era's system."""
    return F.when(is_old_era(), F.element_at("old_chain", 1)).otherwise(F.element_at("new_chain", 1))


def report_number(c="report_id") -> Column:
    """Report id as a number, for 'first report' orderings."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("decimal(38,0)")


# --------------------------------------------------------------------------- recycling efficiency

EFFICIENCY_KEY = ["year", "chemical_id", "method", "naics", "facility_id"]
PHASE_KEY = ["year", "chemical_id", "naics", "code"]
ATTRIBUTE_KEY = ["year", "chemical_id", "naics", "phase", "chosen_tier"]


def recycling_efficiency_keys(keys: DataFrame, recycling_donors: DataFrame) -> DataFrame:
    """Per (year, chemical, method, naics, facility): efficiency, band and tier.

    The same facility's first trusted donor (by report number) wins; otherwise the
    median ``eff_max`` of the closest non-empty industry tier.
    """
    trusted = recycling_donors.where(~F.col("high_outlier") & ~F.col("high_variance"))
    dims = ["year", "chemical_id", "method"]
    by_facility = (trusted.groupBy(*dims, "facility_id")
                   .agg(F.min_by(F.struct(F.col("eff_max").alias("f_eff"),
                                          F.col("naics").alias("f_naics")),
                                 F.struct(report_number(), F.col("report_id"))).alias("f")))
    by_prefix = (trusted.select(*dims, "eff_max", F.explode(prefix_keys("naics")).alias("p"))
                 .groupBy(*dims, F.col("p.k").alias("k"), F.col("p.prefix").alias("prefix"))
                 .agg(F.percentile("eff_max", 0.5).alias("median")))
    best_tier = (keys.select(*dims, "naics").distinct()
                 .select(*dims, "naics", F.explode(prefix_keys("naics")).alias("p"))
                 .select(*dims, "naics", F.col("p.k").alias("k"), F.col("p.prefix").alias("prefix"))
                 .join(by_prefix, [*dims, "k", "prefix"])
                 .groupBy(*dims, "naics")
                 .agg(F.max_by(F.struct("median", "k"), "k").alias("b")))
    chosen = (keys.join(by_facility, [*dims, "facility_id"], "left")
              .join(best_tier, [*dims, "naics"], "left")
              .select(*EFFICIENCY_KEY,
                      F.coalesce(F.col("f.f_eff"), F.col("b.median")).alias("raw"),
                      F.when(F.col("f").isNotNull(), naics_tier("naics", "f.f_naics"))
                      .otherwise(F.col("b.k")).alias("tier"))
              .where(F.col("raw").isNotNull()))
    eff = round_half_up("raw", 4)
    return chosen.select(*EFFICIENCY_KEY, eff.alias("efficiency"), efficiency_band(eff).alias("band"), "tier")


FILLED = ("phase", "efficiency", "band", "concentration")


def _recycling_units(slot_units: DataFrame) -> DataFrame:
    return (slot_units.drop(*FILLED).where(F.col("activity") == RECYCLING)
            .withColumn("method", era_method())
            .withColumn("code", F.element_at("new_chain", 1)))


def _energy_slot_units(slot_units: DataFrame) -> DataFrame:
    return (slot_units.drop(*FILLED).where(F.col("activity") == ENERGY)
            .withColumn("code", F.element_at("new_chain", 1)))


def recycling_efficiency_fill(slot_units: DataFrame, recycling_donors: DataFrame) -> DataFrame:
    """Efficiency of each recycling unit from trusted mass-balance donors."""
    units = _recycling_units(slot_units)
    keys = units.select(*EFFICIENCY_KEY).distinct()
    return (units.join(recycling_efficiency_keys(keys, recycling_donors), EFFICIENCY_KEY)
            .select(*UNIT_KEY, "efficiency", "band", "tier"))


# --------------------------------------------------------------------------- phase votes

def _recipient_groups(keys: DataFrame, chosen_tier: str | None = None) -> DataFrame:
    """Recipient keys with their tier groups (tier, parent, u_child), optionally one tier only."""
    u = explode_groups(keys, "naics", prefix="u_")
    if chosen_tier is not None:
        u = u.where(F.col("u_tier") == F.col(chosen_tier))
    return u.withColumnRenamed("u_tier", "tier").withColumnRenamed("u_parent", "parent")


def _by_tier_group(keys: DataFrame, donor_groups: DataFrame, *aggregates: Column) -> DataFrame:
    """``aggregates`` over the donors at each key's chosen exact tier, keys without donors left out.

    Keys that differ only in the rest of their industry code have the same donors. They
    share one group, so joined rows grow with the groups, not with the keys.
    """
    placed = _recipient_groups(keys, "chosen_tier")
    group = ["year", "chemical_id", "tier", "parent", "u_child", "phase"]
    shared = (placed.select(*group).distinct()
              .join(donor_groups, ["year", "chemical_id", "tier", "parent"])
              .where(exact_tier_match("u_child", "child", "tier"))
              .groupBy(*group).agg(*aggregates))
    return placed.join(shared, group).drop("tier", "parent", "u_child")


def _exact_tier_best(keys: DataFrame, cell_tops: DataFrame, by: list[str], on: list[str] = (),
                     chosen_tier: str | None = None) -> DataFrame:
    """Best donor cell of each exact tier for each recipient, per ``by`` value.

    ``cell_tops`` holds one ``best`` struct (smaller is better) per (year,
    chemical, tier, parent, child, *by).  Only the two best children of each
    parent are kept: the best child other than the recipient's own is always
    one of them, so every recipient meets at most two rows per tier and ``by``
    value, however many donor industries there are.
    """
    group = ["year", "chemical_id", "tier", "parent", *by]
    top2 = (cell_tops.groupBy(*group)
            .agg(F.slice(F.array_sort(F.collect_list(F.struct(F.col("best"), F.col("child")))), 1, 2)
                 .alias("top")))
    u = _recipient_groups(keys, chosen_tier)
    j = u.join(top2, ["year", "chemical_id", "tier", "parent", *on])
    pick = F.get(F.filter("top", lambda x: (F.col("tier") == 6) | (x["child"] != F.col("u_child"))), 0)
    return j.withColumn("best", pick["best"]).where(F.col("best").isNotNull()).drop("top")


def _phase_choice(cands: DataFrame, key_cols: list[str], code: Column, activity: str,
                  incineration: bool) -> DataFrame:
    allowed = F.array_contains(allowed_phases(code, activity), F.col("phase"))
    order = F.struct(
        F.when(allowed, 0).otherwise(1).alias("a"),
        F.when(allowed, -F.col("tier")).otherwise(F.col("tier")).alias("t"),
        F.col("best.neg_n").alias("neg_n"),
        F.col("best.naics").alias("donor_naics"),
        F.col("phase").alias("p"),
        F.col("phase"), F.col("tier"),
        *([F.col("incineration")] if incineration else []),
    )
    return cands.groupBy(*key_cols).agg(F.min(order).alias("c"))


def recycling_phase_keys(keys: DataFrame, votes: DataFrame) -> DataFrame:
    """Per (year, chemical, naics, code): the phase of the winning donor cell and its tier."""
    cells = votes.groupBy("year", "chemical_id", "naics", "phase").agg(F.sum("n").alias("n"))
    tops = (explode_groups(cells)
            .groupBy("year", "chemical_id", "tier", "parent", "child", "phase")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("naics"))).alias("best")))
    choice = _phase_choice(_exact_tier_best(keys, tops, by=["phase"]), PHASE_KEY, F.col("code"),
                           RECYCLING, incineration=False)
    return choice.select(*PHASE_KEY, F.col("c.phase").alias("phase"), F.col("c.tier").alias("tier"))


def recycling_phase_fill(slot_units: DataFrame, votes: DataFrame) -> DataFrame:
    """Waste-stream phase of each recycling unit: the largest allowed cell of the closest tier."""
    units = _recycling_units(slot_units)
    keys = units.select(*PHASE_KEY).distinct()
    return units.join(recycling_phase_keys(keys, votes), PHASE_KEY).select(*UNIT_KEY, "phase", "tier")


def energy_phase_keys(keys: DataFrame, votes: DataFrame) -> DataFrame:
    """Per (year, chemical, naics, code): phase, tier and whether incineration donors decided."""
    tops = (explode_groups(votes)
            .groupBy("year", "chemical_id", "tier", "parent", "child", "phase", "incineration")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("naics"))).alias("best")))
    cands = _exact_tier_best(keys, tops, by=["phase", "incineration"])
    in_tier = Window.partitionBy(*PHASE_KEY, "tier")
    cands = (cands.withColumn("tier_has_incineration", F.bool_or("incineration").over(in_tier))
             .where(F.col("incineration") | ~F.col("tier_has_incineration")))
    choice = _phase_choice(cands, PHASE_KEY, F.col("code"), ENERGY, incineration=True)
    return choice.select(*PHASE_KEY, F.col("c.phase").alias("phase"), F.col("c.tier").alias("tier"),
                         F.col("c.incineration").alias("by_incineration"))


def energy_phase_fill(slot_units: DataFrame, votes: DataFrame) -> DataFrame:
    """Phase of each energy-recovery unit; in a tier with incineration donors only they vote."""
    units = _energy_slot_units(slot_units)
    keys = units.select(*PHASE_KEY).distinct()
    return (units.join(energy_phase_keys(keys, votes), PHASE_KEY)
            .select(*UNIT_KEY, "phase", "tier", "by_incineration"))


# --------------------------------------------------------------------------- concentration

def concentration_keys(keys: DataFrame, donors: DataFrame, with_incineration: bool) -> DataFrame:
    """Per (year, chemical, naics, phase, chosen_tier[, incineration]): the class of the largest
    (donor naics, class) cell at that phase and exact tier; null when there is none."""
    extra = ["incineration"] if with_incineration else []
    cells = (donors.where(F.col("concentration").isNotNull())
             .groupBy("year", "chemical_id", "naics", "phase", "concentration", *extra)
             .agg(F.count(F.lit(1)).alias("n")))
    tops = (explode_groups(cells)
            .groupBy("year", "chemical_id", "tier", "parent", "child", "phase", *extra)
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("naics"), F.col("concentration")))
                 .alias("best")))
    key_cols = [*ATTRIBUTE_KEY, *extra]
    cands = _exact_tier_best(keys, tops, by=["phase", *extra], on=["phase", *extra], chosen_tier="chosen_tier")
    choice = cands.groupBy(*key_cols).agg(F.min("best").alias("c"))
    return keys.join(choice, key_cols, "left").select(*key_cols, F.col("c.concentration").alias("concentration"))


def _filled_units(phase_fill: DataFrame, slot_units: DataFrame, old: bool | None) -> DataFrame:
    out = (phase_fill.withColumnRenamed("tier", "chosen_tier")
           .join(slot_units.select(*UNIT_KEY, "year", "chemical_id", "naics", "classification"), UNIT_KEY))
    if old is None:
        return out
    return out.where(is_old_era() if old else ~is_old_era())


def recycling_concentration_fill(phase_fill: DataFrame, slot_units: DataFrame,
                                 donors: DataFrame) -> DataFrame:
    """Concentration class of old-era recycling units from donors of their phase and tier."""
    filled = _filled_units(phase_fill, slot_units, old=True)
    conc = concentration_keys(filled.select(*ATTRIBUTE_KEY).distinct(), donors, with_incineration=False)
    return filled.join(conc, ATTRIBUTE_KEY, "left").select(*UNIT_KEY, "concentration")


def energy_concentration_fill(phase_fill: DataFrame, slot_units: DataFrame,
                              donors: DataFrame) -> DataFrame:
    """As the recycling fill, with donors matching the unit's incineration flag."""
    filled = _filled_units(phase_fill, slot_units, old=True).withColumnRenamed("by_incineration", "incineration")
    key_cols = [*ATTRIBUTE_KEY, "incineration"]
    conc = concentration_keys(filled.select(*key_cols).distinct(), donors, with_incineration=True)
    return filled.join(conc, key_cols, "left").select(*UNIT_KEY, "concentration")


# --------------------------------------------------------------------------- energy efficiency / band

def energy_efficiency_keys(keys: DataFrame, donors: DataFrame) -> DataFrame:
    """Per (year, chemical, naics, phase, chosen_tier): median efficiency of single-method
    incineration donors over the first non-empty of (tier and phase), (tier), (phase), (all)."""
    ideal = donors.where(F.col("ideal") & F.col("efficiency").isNotNull())
    value_cells = (ideal.groupBy("year", "chemical_id", "naics", "phase", "efficiency")
                   .agg(F.count(F.lit(1)).alias("n")))
    groups = (explode_groups(value_cells)
              .groupBy("year", "chemical_id", "tier", "parent", "child", F.col("phase").alias("d_phase"),
                       "efficiency")
              .agg(F.sum("n").alias("n")))
    in_tier = _by_tier_group(
        keys, groups,
        F.percentile(F.when(F.col("d_phase") == F.col("phase"), F.col("efficiency")), 0.5, F.col("n"))
        .alias("m_tier_phase"),
        F.percentile("efficiency", 0.5, F.col("n")).alias("m_tier"))
    by_phase = ideal.groupBy("year", "chemical_id", "phase").agg(
        F.percentile("efficiency", 0.5).alias("m_phase"))
    by_all = ideal.groupBy("year", "chemical_id").agg(F.percentile("efficiency", 0.5).alias("m_all"))
    medians = (keys.join(in_tier, ATTRIBUTE_KEY, "left")
               .join(by_phase, ["year", "chemical_id", "phase"], "left")
               .join(by_all, ["year", "chemical_id"], "left"))
    basis = (F.when(F.col("m_tier_phase").isNotNull(), "tier_phase")
             .when(F.col("m_tier").isNotNull(), "tier")
             .when(F.col("m_phase").isNotNull(), "phase")
             .when(F.col("m_all").isNotNull(), "all"))
    raw = F.coalesce("m_tier_phase", "m_tier", "m_phase", "m_all")
    return medians.select(*ATTRIBUTE_KEY, round_half_up(raw, 4).alias("efficiency"), basis.alias("basis"))


def energy_band_keys(keys: DataFrame, donors: DataFrame) -> DataFrame:
    """Per (year, chemical, naics, phase, chosen_tier): band of the largest (naics, phase, band)
    donor cell with an E1-E6 band in the first non-empty donor set."""
    ideal = donors.where(F.col("ideal"))
    cells = (ideal.groupBy("year", "chemical_id", "naics", "phase", "band")
             .agg(F.count(F.lit(1)).alias("n")))
    valid = F.col("band").isin(*BANDS)
    best_cell = F.min(F.when(valid, F.struct((-F.col("n")).alias("neg_n"), F.col("naics"),
                                            F.col("phase"), F.col("band"))))
    groups = (explode_groups(cells)
              .groupBy("year", "chemical_id", "tier", "parent", "child", F.col("phase").alias("d_phase"))
              .agg(F.sum("n").alias("donors"), best_cell.alias("best")))
    same_phase = F.col("d_phase") == F.col("phase")
    in_tier = _by_tier_group(
        keys, groups,
        F.sum(F.when(same_phase, F.col("donors"))).alias("n_tier_phase"),
        F.min(F.when(same_phase, F.col("best"))).alias("b_tier_phase"),
        F.sum("donors").alias("n_tier"),
        F.min("best").alias("b_tier"))
    by_phase = cells.groupBy("year", "chemical_id", "phase").agg(
        F.sum("n").alias("n_phase"), best_cell.alias("b_phase"))
    by_all = cells.groupBy("year", "chemical_id").agg(F.sum("n").alias("n_all"), best_cell.alias("b_all"))
    sets = (keys.join(in_tier, ATTRIBUTE_KEY, "left")
            .join(by_phase, ["year", "chemical_id", "phase"], "left")
            .join(by_all, ["year", "chemical_id"], "left"))
    band = (F.when(F.col("n_tier_phase") > 0, F.col("b_tier_phase.band"))
            .when(F.col("n_tier") > 0, F.col("b_tier.band"))
            .when(F.col("n_phase") > 0, F.col("b_phase.band"))
            .when(F.col("n_all") > 0, F.col("b_all.band")))
    return sets.select(*ATTRIBUTE_KEY, band.alias("band"))


def energy_efficiency_fill(phase_fill: DataFrame, slot_units: DataFrame, donors: DataFrame) -> DataFrame:
    """Median donor efficiency of each old-era energy-recovery unit, with the set it came from."""
    units = _filled_units(phase_fill, slot_units, old=True)
    eff = energy_efficiency_keys(units.select(*ATTRIBUTE_KEY).distinct(), donors)
    return units.join(eff, ATTRIBUTE_KEY, "left").select(*UNIT_KEY, "efficiency", "basis")


def energy_band_fill(phase_fill: DataFrame, slot_units: DataFrame, donors: DataFrame) -> DataFrame:
    """Donor band of each new-era energy-recovery unit."""
    units = _filled_units(phase_fill, slot_units, old=False)
    band = energy_band_keys(units.select(*ATTRIBUTE_KEY).distinct(), donors)
    return units.join(band, ATTRIBUTE_KEY, "left").select(*UNIT_KEY, "band")


# --------------------------------------------------------------------------- regulatory defaults

def default_rule(classification: Column, hap: Column, rcra: Column) -> tuple[Column, Column, Column]:
    """(rule, low, high) of the regulation-based default interval, null when no rule applies."""
    conds = {
        "rcra_dioxin": rcra & (classification == "DIOXIN"),
        "rcra": rcra,
        "hap": hap,
    }
    rule = lo = hi = None
    for name, low, high in DEFAULT_RULES:
        c = F.coalesce(conds[name], F.lit(False))
        rule = F.when(c, F.lit(name)) if rule is None else rule.when(c, F.lit(name))
        lo = F.when(c, F.lit(low)) if lo is None else lo.when(c, F.lit(low))
        hi = F.when(c, F.lit(high)) if hi is None else hi.when(c, F.lit(high))
    return rule, lo, hi


def default_draw(seed: int, low: Column, high: Column) -> Column:
    """Uniform in [low, high], fixed by the seed and the unit key."""
    u = keyed_uniform(seed, "regulatory_default", "report_id", "activity", "slot")
    return low + u * (high - low)


def regulatory_default_fill(phase_fill: DataFrame, slot_units: DataFrame, efficiency_fill: DataFrame,
                            band_fill: DataFrame, regulated: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded regulation-based efficiencies for energy units the donors could not fill."""
    units = phase_fill.join(
        slot_units.select(*UNIT_KEY, "year", "chemical_id", "classification"), UNIT_KEY)
    units = (units.join(efficiency_fill.select(*UNIT_KEY, F.col("efficiency").alias("donor_eff")),
                        UNIT_KEY, "left")
             .join(band_fill.select(*UNIT_KEY, F.col("band").alias("donor_band")), UNIT_KEY, "left"))
    needs = F.when(is_old_era(), F.coalesce(F.col("donor_eff"), F.lit(0.0)) == 0) \
        .otherwise(F.col("donor_band").isNull())
    flagged = units.where(needs).join(regulated, "chemical_id", "left")
    rule, lo, hi = default_rule(F.col("classification"), F.col("hap"), F.col("rcra"))
    out = (flagged.select(*UNIT_KEY, "year", rule.alias("rule"), default_draw(seed, lo, hi).alias("drawn"))
           .where(F.col("rule").isNotNull()))
    return out.select(
        *UNIT_KEY, "rule",
        F.when(is_old_era(), F.col("drawn")).alias("efficiency"),
        efficiency_band("drawn").alias("band"),
    )


# --------------------------------------------------------------------------- assembly

def impute_units(units: DataFrame, catalog: DataFrame, treatment: DataFrame, votes: DataFrame,
                 recycling: DataFrame, regulated: DataFrame, seed: int = 42,
                 keep=lambda df: df) -> DataFrame:
    """Stage D: every unit completed, unfillable units dropped.

    Treatment units pass unchanged.  Recycling units take efficiency and band
    from the mass-balance fill, phase from the vote and (old era) the
    concentration class.  Energy units take phase from the vote, then
    concentration and donor efficiency (old era) or band (new era), falling back
    to regulation-based defaults.  Energy phase ``W`` becomes ``L`` after all
    fills; filled units are not based on operating data.

    Every fill runs on distinct recipient keys; the small key tables are joined
    to the units once at the end.  ``keep`` is applied to results that several
    fills read (for instance a checkpoint), so they are computed once.
    """
    from abatekit.operators.enrich import allowed_slot_units
    from abatekit.operators.units import UNIT_COLUMNS

    cols = list(UNIT_COLUMNS)
    slot = keep(allowed_slot_units(units, catalog).drop(*FILLED))
    votes = keep(votes)
    treated = units.where(F.col("activity") == "Treatment").where(F.col("band").isin(*BANDS))
    old = is_old_era()

    rec = _recycling_units(slot)
    rec_eff = recycling_efficiency_keys(rec.select(*EFFICIENCY_KEY).distinct(), recycling)
    rec_phase = keep(recycling_phase_keys(rec.select(*PHASE_KEY).distinct(), votes))
    rec_attr = rec_phase.withColumnRenamed("tier", "chosen_tier")
    rec_conc = concentration_keys(rec_attr.where(old).select(*ATTRIBUTE_KEY).distinct(), treatment, False)
    rec = (rec.join(rec_eff.drop("tier"), EFFICIENCY_KEY)
           .join(rec_attr, PHASE_KEY)
           .join(rec_conc, ATTRIBUTE_KEY, "left")
           .withColumn("concentration", F.when(old, F.col("concentration")).cast("int")))

    en = _energy_slot_units(slot)
    en_phase = keep(energy_phase_keys(en.select(*PHASE_KEY).distinct(), votes))
    en_attr = en_phase.withColumnRenamed("tier", "chosen_tier")
    old_keys = en_attr.where(old)
    en_conc = concentration_keys(
        old_keys.select(*ATTRIBUTE_KEY, F.col("by_incineration").alias("incineration")).distinct(),
        treatment, True).withColumnRenamed("incineration", "by_incineration")
    en_eff = energy_efficiency_keys(old_keys.select(*ATTRIBUTE_KEY).distinct(), treatment)
    en_band = energy_band_keys(en_attr.where(~old).select(*ATTRIBUTE_KEY).distinct(), treatment)
    en = (en.join(en_attr, PHASE_KEY)
          .join(en_conc, [*ATTRIBUTE_KEY, "by_incineration"], "left")
          .join(en_eff.select(*ATTRIBUTE_KEY, F.col("efficiency").alias("donor_eff")), ATTRIBUTE_KEY, "left")
          .join(en_band.select(*ATTRIBUTE_KEY, F.col("band").alias("donor_band")), ATTRIBUTE_KEY, "left")
          .join(regulated, "chemical_id", "left"))
    rule, lo, hi = default_rule(F.col("classification"), F.col("hap"), F.col("rcra"))
    drawn = F.when(rule.isNotNull(), default_draw(seed, lo, hi))
    donor_ok = F.coalesce(F.col("donor_eff"), F.lit(0.0)) != 0
    eff = F.when(old, F.when(donor_ok, F.col("donor_eff")).otherwise(drawn))
    band = F.when(old, efficiency_band(eff)).otherwise(
        F.coalesce(F.col("donor_band"), efficiency_band(drawn)))
    en = (en.withColumn("efficiency", eff).withColumn("band", band)
          .withColumn("concentration", F.when(old, F.col("concentration")).cast("int"))
          .where(F.when(old, F.col("efficiency").isNotNull()).otherwise(F.col("band").isNotNull()))
          .withColumn("phase", F.when(F.col("phase") == "W", F.lit("L")).otherwise(F.col("phase"))))

    filled = rec.select(*cols).unionByName(en.select(*cols)).withColumn("operating_data", F.lit(False))
    return treated.select(*cols).unionByName(filled.select(*cols))
