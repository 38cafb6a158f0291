"""Method crosswalks too large to inline give the same units as small ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from abatekit.operators import chains, units
from abatekit.operators.chains import Crosswalk
from abatekit.plans.inputs import Inputs


def enlarged(spark, crosswalk):
    """The crosswalk with 10,001 more codes that no report uses."""
    extra = spark.range(10_001).select(
        *(F.concat(F.lit(f"{c}#"), "id").alias(c) for c in ("new_code", "new_name", "old_code", "old_name")))
    return crosswalk.select(*extra.columns).unionByName(extra)


def test_units_are_the_same_with_a_large_crosswalk(spark, data_dir):
    t = Inputs(spark, str(data_dir / "sf0.001"))
    large = enlarged(spark, t.method_crosswalk)
    assert Crosswalk.of(t.method_crosswalk).joined is None and Crosswalk.of(large).joined is not None
    for build in (units.build_units, units.unit_rejects):
        want, got = (build(t.waste_streams, t.release_reports, t.chemical_uses, c) for c in (t.method_crosswalk, large))
        want, got = want.cache(), got.cache()
        assert want.count() and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()


def test_joined_chains_keep_order_repeats_and_smallest_targets(spark):
    rows = [("H123", "b", "P11", "x"), ("H123", "a", "P12", "y"), ("H124", "c", "P11", "w"), ("H040", "d", None, None)]
    crosswalk = enlarged(spark, spark.createDataFrame(rows, "new_code string, new_name string, old_code string, old_name string"))
    cw = Crosswalk.of(crosswalk)
    df = spark.createDataFrame([(1, ["P12", "G01", "P11", "P12"]), (2, ["G01"]), (3, None), (4, []), (5, ["P11"]), (6, ["P11"])],
                               "i int, c array<string>")
    got = {r.i: r for r in cw.attached(df, old_to_new="c", old_name="c").select(
        "i", chains.recode_old_chain("c", cw).alias("new"), chains.recode_straggler("c", cw).alias("lone"),
        chains.chain_names("c", cw.old_name_sql).alias("names")).collect()}
    assert got[1].new == ["H123", "H123"] and got[1].names == ["y", "w", "y"] and got[1].lone == ["P12", "G01", "P11", "P12"]
    assert got[5].lone == got[6].lone == ["H123"] and got[2].lone == ["G01"] and got[3].lone is None
    assert not got[2].new and not got[2].names and not got[4].new
