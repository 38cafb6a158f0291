"""Subset efficiencies of reports with many or very uneven flows, made up for the test."""

from __future__ import annotations

import time

import numpy as np
import pytest

from abatekit.operators import subsets


@pytest.mark.parametrize("seed", range(8))
def test_moments_equal_those_of_all_subsets(seed):
    rng = np.random.default_rng(seed)
    flows = 10 ** rng.uniform(-3, 8, size=rng.integers(1, 18))  # a few flows outweigh all others
    r = 10 ** rng.uniform(-4, 6)
    efficiencies = 100 * r / (r + subsets._subset_sums(flows)[1:])
    mean, cv = subsets.subset_moments(r, flows)
    assert mean == pytest.approx(efficiencies.mean(), rel=1e-9)
    assert cv == pytest.approx(efficiencies.std() / efficiencies.mean(), rel=1e-6, abs=1e-7)


@pytest.mark.parametrize("flows", [[5.0], [5.0, 5.0], [1.0, 2.0, 4.0], [3.0] * 9, [1e-3, 7.0, 7.0, 1e6, 2e6, 2e6]])
def test_halved_flows_give_the_same_quartiles(flows):
    assert subsets._exact_large(2.0, np.array(flows)) == pytest.approx(subsets._exact_small(2.0, np.array(flows)), rel=1e-9, abs=1e-9)


def test_forty_flows_end_within_seconds():
    flows = 10 ** np.random.default_rng(1).uniform(0, 6, size=40)
    start = time.monotonic()
    stats = subsets.exact_stats(100.0, flows)
    assert time.monotonic() - start < 60  # about 10 s on an idle core
    estimate = subsets.estimated_stats(100.0, flows, "r", 1)
    assert list(stats[:5]) == sorted(stats[:5]) and stats[5:] == estimate[5:]
    assert estimate[1:4] == pytest.approx(stats[1:4], rel=0.05)


def test_reports_beyond_halving_are_estimated(spark):
    flows = [float(i + 1) for i in range(58)]
    rows = spark.createDataFrame([("a", 10.0, flows), ("b", 10.0, flows[:3])], "report_id string, recycled double, flows array<double>")
    got = {r.report_id: r for r in subsets.subset_efficiency_stats(rows).collect()}
    assert not got["a"].is_exact and got["b"].is_exact and got["a"].eff_min < got["a"].q2 < got["a"].eff_max
