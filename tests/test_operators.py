"""Operators on small rows built here, including odd ones, against worked-out answers."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from abatekit.functions.codes import efficiency_band, keyed_uniform, with_normal_quantile
from abatekit.operators import chains, hierarchy, impute, subsets
from abatekit.operators.chains import Crosswalk

CROSSWALK_SCHEMA = "new_code string, new_name string, new_category string, old_code string, old_name string, old_category string"


@pytest.fixture(scope="module")
def crosswalk(spark):
    rows = [("H123", "Settling", "Treatment", "P11", "Settler A", "Physical"),
            ("H123", "Settling", "Treatment", "P12", "Settler B", "Physical"),
            ("H040", "Incineration", "Treatment", "F01", "Kiln", "Incineration"),
            ("H103", "Other", "Treatment", None, None, None)]
    return spark.createDataFrame(rows, CROSSWALK_SCHEMA)


def test_efficiency_bands_at_the_boundaries(spark):
    values = [50.0, 95.0, 99.0, 99.99, 99.9999, 100.0, -97.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "e double")
    got = [r[0] for r in df.select(efficiency_band("e")).collect()]
    assert got == ["E6", "E5", "E4", "E3", "E2", "E1", "E4", None, None]


def test_old_chain_recode_keeps_repeated_new_codes(spark, crosswalk):
    cw = Crosswalk.of(crosswalk)
    df = spark.createDataFrame([(["P11", "G01", "P12", "P11"],), (["G01"],), (["F01"],)], "c array<string>")
    got = [r[0] for r in df.select(chains.recode_old_chain("c", cw)).collect()]
    assert got == [["H123", "H123"], [], ["H040"]]


def test_straggler_recode_only_for_a_lone_old_code(spark, crosswalk):
    cw = Crosswalk.of(crosswalk)
    df = spark.createDataFrame([(["P11"],), (["P11", "P12"],), (["X99"],), (["H040"],)], "c array<string>")
    got = [r[0] for r in df.select(chains.recode_straggler("c", cw)).collect()]
    assert got == [["H123"], ["P11", "P12"], ["X99"], ["H040"]]


def test_chain_edges_keep_self_loops_and_unknown_codes(spark):
    df = spark.createDataFrame([(["P11", "P11", "C11"],), (["Z9"],), (["P11", "P11"],)], "old_chain array<string>")
    got = sorted(tuple(r) for r in chains.chain_edges(df).collect())
    assert got == [("P11", "C11"), ("P11", "P11")]


def test_naics_tiers(spark):
    donors = ["325199", "325193", "325110", "325211", "322121", "331111"]
    df = spark.createDataFrame([("325199", d) for d in donors], "a string, b string")
    got = [r[0] for r in df.select(hierarchy.naics_tier("a", "b")).collect()]
    assert got == [6, 5, 4, 3, 2, 0]


def test_exact_tier_groups_agree_with_the_tier_formula(spark):
    codes = ["325199", "325193", "325110", "325211", "322121", "331111", "3251", "32", "3"]
    pairs = [(a, b) for a in codes for b in codes]
    df = spark.createDataFrame(pairs, "naics string, other string")
    expected = {(r[0], r[1]): r[2] for r in df.select("naics", "other", hierarchy.naics_tier("naics", "other")).collect()}
    u = hierarchy.explode_groups(spark.createDataFrame([(c,) for c in codes], "naics string"), prefix="u_")
    d = hierarchy.explode_groups(spark.createDataFrame([(c,) for c in codes], "naics string").withColumnRenamed(
        "naics", "other"), naics="other")
    j = (u.join(d, (u["u_tier"] == d["tier"]) & (u["u_parent"] == d["parent"]))
         .where(hierarchy.exact_tier_match("u_child", "child", "tier")))
    got = {}
    for r in j.select("naics", "other", "tier").collect():
        assert (r[0], r[1]) not in got, "a donor must fall in exactly one tier"
        got[(r[0], r[1])] = r[2]
    assert got == expected


def test_subset_statistics_golden_rows():
    cases = [
        (1000, [100, 14700], (6.3291, 6.3493, 6.3694, 48.6393, 90.9091, 34.5359, 1.1542)),
        (1980, [1980], (50, 50, 50, 50, 50, 50, 0)),
        (0.5, [5, 5, 250], (0.1919, 0.1957, 0.1996, 6.9264, 9.0909, 3.3895, 1.1572)),
        (0.5, [250, 750], (0.05, 0.0583, 0.0666, 0.1331, 0.1996, 0.1054, 0.6353)),
    ]
    for r, flows_, expected in cases:
        got = subsets.exact_stats(r, flows_)
        for g, e in zip(got, expected):
            assert math.isclose(g, e, abs_tol=1.5e-4), (r, flows_, got)


def test_meet_in_the_middle_equals_full_enumeration():
    import numpy as np
    rng = np.random.default_rng(7)
    flows_ = rng.integers(1, 500, size=subsets.FULL_ENUMERATION + 2).astype(float)
    small = subsets._exact_small(3.0, flows_)
    large = subsets._exact_large(3.0, flows_)
    for a, b in zip(small, large):
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_subset_statistics_on_spark_rows_and_estimates_above_the_cap(spark):
    import numpy as np
    rows = [("a", 1000.0, [100.0, 14700.0]), ("b", 5.0, [float(x) for x in np.arange(1, 23)])]
    df = spark.createDataFrame(rows, "report_id string, recycled double, flows array<double>")
    exact = {r["report_id"]: r for r in subsets.subset_efficiency_stats(df).collect()}
    assert math.isclose(exact["a"]["q2"], 6.369426751592357)
    est = {r["report_id"]: r for r in subsets.subset_efficiency_stats(df, cap=20, seed=3).collect()}
    assert est["a"]["is_exact"] and not est["b"]["is_exact"]
    assert est["b"]["eff_min"] == exact["b"]["eff_min"] and est["b"]["eff_max"] == exact["b"]["eff_max"]
    assert math.isclose(est["b"]["eff_mean"], exact["b"]["eff_mean"], rel_tol=0.005)
    again = {r["report_id"]: r for r in subsets.subset_efficiency_stats(df.repartition(3), cap=20, seed=3).collect()}
    assert again["b"]["q2"] == est["b"]["q2"]


def _slot_units(spark, rows):
    return spark.createDataFrame(
        rows, "report_id string, activity string, slot int, year int, chemical_id string, naics string, "
              "facility_id string, new_chain array<string>, old_chain array<string>")


VOTES = "year int, chemical_id string, naics string, phase string, incineration boolean, n long"


def test_recycling_phase_vote_falls_back_to_the_lowest_tier(spark):
    units = _slot_units(spark, [("r1", "Recycling", 1, 2010, "c", "325199", "f", ["H20"], None)])
    votes = spark.createDataFrame([(2010, "c", "325199", "A", False, 5), (2010, "c", "321111", "S", False, 1)], VOTES)
    got = impute.recycling_phase_fill(units, votes).collect()
    assert [(r["phase"], r["tier"]) for r in got] == [("S", 2)]
    votes = spark.createDataFrame([(2010, "c", "325199", "A", False, 5), (2010, "c", "325100", "L", False, 1)], VOTES)
    got = impute.recycling_phase_fill(units, votes).collect()
    assert [(r["phase"], r["tier"]) for r in got] == [("L", 4)]


def test_phase_votes_are_not_pooled_across_industries(spark):
    units = _slot_units(spark, [("r1", "Recycling", 1, 2010, "c", "325199", "f", ["H10"], None)])
    votes = spark.createDataFrame([(2010, "c", "325111", "W", False, 3), (2010, "c", "325112", "S", False, 2),
                                   (2010, "c", "325113", "S", False, 2)], VOTES)
    assert impute.recycling_phase_fill(units, votes).collect()[0]["phase"] == "W"


def test_energy_phase_incineration_donors_alone_vote_in_their_tier(spark):
    units = _slot_units(spark, [("e1", "Energy recovery", 1, 2010, "c", "325199", "f", ["U01"], None)])
    votes = spark.createDataFrame([(2010, "c", "325199", "A", True, 4), (2010, "c", "325199", "L", False, 9),
                                   (2010, "c", "325111", "S", False, 1)], VOTES)
    r = impute.energy_phase_fill(units, votes).collect()[0]
    assert (r["phase"], r["tier"], r["by_incineration"]) == ("S", 4, False)


def test_recycling_efficiency_median_of_the_best_tier(spark):
    units = _slot_units(spark, [("r1", "Recycling", 1, 2010, "c", "325199", "f", ["H20"], None)])
    donors = spark.createDataFrame(
        [("d1", 2010, "g", "325190", "c", "H20", 80.0, False, False),
         ("d2", 2010, "h", "325191", "c", "H20", 90.0, False, False),
         ("d3", 2010, "i", "325000", "c", "H20", 10.0, False, False),
         ("d4", 2010, "j", "325199", "c", "H20", 50.0, True, False)],
        "report_id string, year int, facility_id string, naics string, chemical_id string, method string, "
        "eff_max double, high_outlier boolean, high_variance boolean")
    r = impute.recycling_efficiency_fill(units, donors).collect()[0]
    assert (r["efficiency"], r["band"], r["tier"]) == (85.0, "E5", 5)


def test_keyed_uniform_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumn("u", keyed_uniform(11, "test", "id"))
    a = dict(df.collect())
    b = dict(df.repartition(7).collect())
    assert a == b
    assert all(0.0 < v < 1.0 for v in a.values())
    assert abs(statistics.mean(a.values()) - 0.5) < 0.03


def test_normal_quantile_matches_the_standard_library(spark):
    ps = [1e-12, 1e-6, 0.01, 0.2, 0.5, 0.73, 0.975, 0.999999]
    df = with_normal_quantile(spark.createDataFrame([(p,) for p in ps], "p double"), "p", "z")
    for r in df.collect():
        assert math.isclose(r["z"], statistics.NormalDist().inv_cdf(r["p"]), rel_tol=1e-9, abs_tol=1e-9)


def test_regulatory_defaults_stay_in_their_interval_and_are_centred(spark):
    units = spark.range(3000).select(
        F.col("id").cast("string").alias("report_id"), F.lit("Energy recovery").alias("activity"),
        F.lit(1).alias("slot"),
        F.when(F.col("id") % 3 == 0, "DIOXIN").otherwise("TRI").alias("classification"),
        (F.col("id") % 3 != 2).alias("rcra"), F.lit(True).alias("hap"))
    rule, lo, hi = impute.default_rule(F.col("classification"), F.col("hap"), F.col("rcra"))
    rows = units.select(rule.alias("rule"), lo.alias("lo"), hi.alias("hi"),
                        impute.default_draw(5, lo, hi).alias("v")).collect()
    by_rule = {}
    for r in rows:
        assert r["lo"] <= r["v"] <= r["hi"]
        by_rule.setdefault(r["rule"], []).append((r["v"], r["lo"], r["hi"]))
    assert set(by_rule) == {"rcra_dioxin", "rcra", "hap"}
    for values in by_rule.values():
        lo_, hi_ = values[0][1], values[0][2]
        mean = statistics.mean(v for v, _, _ in values)
        assert abs(mean - (lo_ + hi_) / 2) <= 0.01 * (hi_ - lo_) * 3
