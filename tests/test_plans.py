"""Plan shapes: no cartesian products, Python only where intended, pruned scans."""

from __future__ import annotations

import pytest

from abatekit.operators import impute, units
from abatekit.plans import costs, stages
from abatekit.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [stages.build_units, stages.treatment_donors, stages.donor_votes,
                                 stages.industry_tier_pairs, stages.method_succession,
                                 stages.history_backfill_match, costs.nearest_industry_share,
                                 costs.cost_cells])
def test_no_cartesian_product_and_no_python(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonMapInArrow" not in plan


def test_subset_statistics_are_the_only_python_step_of_recycling_donors(spark, data_dir):
    plan = _plan(stages.recycling_donors(spark, str(data_dir / "sf0.001")))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_report_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(stages.method_slot_rows(spark, str(data_dir / "sf0.001")))
    assert "onsite_release_01" not in plan


def test_waste_pairs_are_written_by_year_before_they_are_binned(spark, data_dir):
    files = stages.treatment_waste_feed(spark, str(data_dir / "sf0.001")).inputFiles()
    assert files and all("/year=" in f for f in files)


def test_units_of_one_kind_equal_those_of_the_whole_table(spark, data_dir):
    t = Inputs(spark, str(data_dir / "sf0.001"))
    whole = units.build_units(t.waste_streams, t.release_reports, t.chemical_uses, t.method_crosswalk)
    parts = units.treatment_units(t.waste_streams, t.chemical_uses, t.method_crosswalk).unionByName(
        units.slot_units(t.release_reports, t.chemical_uses, t.method_crosswalk))
    assert whole.count() and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_fills_build_only_the_units_that_they_read(spark, data_dir):
    shared = stages.ImputationInputs(spark, str(data_dir / "sf0.001"))
    assert shared.slot.columns == impute.SLOT_COLUMNS and shared.recycling_phase().count()
    assert spark.read.parquet(*shared.slot.inputFiles()).where("activity = 'Treatment'").isEmpty()
