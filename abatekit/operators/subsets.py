"""Mass-balance efficiency bounds over every subset of a report's other flows.

For a recycled quantity R and the other non-zero flows x_1..x_k of a report,
the efficiency a recycling unit could have is 100*R/(R + S) for every
non-empty subset sum S.  The statistics of that distribution (min, linear
quartiles, max, mean, population CV) tell how well the report pins the
efficiency down.

The work is per report and independent, so it runs inside ``mapInPandas``
over the partitions Spark already has; each row carries its own flows.
Up to ``FULL_ENUMERATION`` flows every subset sum is materialised and sorted.
Above that the moments come from an integral with one factor per flow, and the
quartiles from counting pairs of sums of two halves of the flows.  The estimator
takes only the quartiles from seeded random subsets.
"""

from __future__ import annotations

import hashlib
import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python tasks receive this module's code by value, so executors run it
# without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Flow counts up to this are enumerated directly (2^k sums in memory).
FULL_ENUMERATION = 20
# Reports with more flows get estimated quartiles: the sums of half their flows fill too much memory.
MOST_HALVED = 42
# Step of the logarithm of t in the integrals of the moments.
STEP = 0.05
# Subsets drawn per report by the estimator.
SAMPLE_SUBSETS = 200_000



def _subset_sums(values: np.ndarray) -> np.ndarray:
    """All 2^n subset sums (the empty subset first)."""
    sums = np.zeros(1)
    for v in values:
        sums = np.concatenate([sums, sums + v])
    return sums


def _efficiency(r: float, s):
    return 100.0 * r / (r + s)


def _exact_small(r: float, flows: np.ndarray) -> tuple:
    eff = _efficiency(r, _subset_sums(flows)[1:])
    q1, q2, q3 = np.quantile(eff, [0.25, 0.5, 0.75])
    mean = eff.mean()
    return q1, q2, q3, mean, eff.std() / mean


def subset_moments(r: float, flows: np.ndarray) -> tuple[float, float]:
    """Mean and population CV of the efficiencies of all non-empty subsets, without visiting them.

    1/(r+S) is the integral of exp(-(r+S)t) over t > 0, and the average of exp(-S*t) over all
    subsets is a product with one factor per flow. With t = exp(u) the integrand is smooth and
    dies out on both sides, so equal steps of u give it to nearly full precision, however
    uneven the flows are. The squares need one more factor t.
    """
    largest = r + flows.sum()
    u = np.arange(np.log(1e-18 / largest), np.log(750.0 / r) + STEP, STEP)
    t = np.exp(u)
    subsets = 2.0 ** len(flows)
    log_sums = np.log1p(np.exp(-np.outer(t, flows))).sum(axis=1) - np.log(subsets)
    others = np.exp(-r * t) * (np.exp(log_sums) - 1.0 / subsets)  # without the empty subset
    share = subsets / (subsets - 1.0)
    mean = 100.0 * r * share * STEP * (others * t).sum()
    square = (100.0 * r) ** 2 * share * STEP * (others * t * t).sum()
    return mean, np.sqrt(max(square - mean * mean, 0.0)) / mean


def _two_sums(a: np.ndarray, b: np.ndarray, rank: int) -> tuple[float, float]:
    """The sums a_i + b_j of 0-based ``rank`` and ``rank + 1`` in ascending order (a, b sorted)."""
    down = a[::-1]  # so that successive lookups in b go the same way

    def upto(x: float) -> np.ndarray:
        return np.searchsorted(b, x - down, side="right")

    lo, hi = a[0] + b[0], a[-1] + b[-1]
    if upto(lo).sum() > rank:
        hi = lo
    while lo < (mid := (lo + hi) / 2.0) < hi:
        if upto(mid).sum() > rank:
            hi = mid
        else:
            lo = mid
    n = upto(hi)
    own = float((down[n > 0] + b[n[n > 0] - 1]).max())
    if n.sum() > rank + 1 or n.sum() == len(a) * len(b):
        return own, own
    more = n < len(b)
    return own, float((down[more] + b[n[more]]).min())


def _exact_large(r: float, flows: np.ndarray) -> tuple:
    """Quartiles from the sums of two halves of the flows, moments by integration."""
    half = len(flows) // 2
    a, b = np.sort(_subset_sums(flows[:half])), np.sort(_subset_sums(flows[half:]))
    n = (1 << len(flows)) - 1
    qs = []
    for p in (0.25, 0.5, 0.75):
        # Efficiency ascends as the sum descends; the smallest sum, 0, is the empty subset.
        at = int(np.floor((n - 1) * p))
        if at == n - 1:
            qs.append(_efficiency(r, _two_sums(a, b, 1)[0]))
            continue
        below, above = (_efficiency(r, s) for s in _two_sums(a, b, n - at - 1)[::-1])
        qs.append(below + ((n - 1) * p - at) * (above - below))
    return *qs, *subset_moments(r, flows)


def exact_stats(r: float, flows) -> tuple:
    """(min, q1, q2, q3, max, mean, cv) over every non-empty subset, for up to ``MOST_HALVED`` flows."""
    flows = np.asarray(flows, dtype=float)
    eff_min = _efficiency(r, flows.sum())
    eff_max = _efficiency(r, flows.min())
    quartiles_and_moments = _exact_small if len(flows) <= FULL_ENUMERATION else _exact_large
    q1, q2, q3, mean, cv = quartiles_and_moments(r, flows)
    return eff_min, q1, q2, q3, eff_max, mean, cv


def _report_rng(seed: int, report_id: str) -> np.random.Generator:
    digest = hashlib.sha256(f"{seed}|subsets|{report_id}".encode()).digest()
    return np.random.default_rng(int.from_bytes(digest[:8], "little"))


def estimated_stats(r: float, flows, report_id: str, seed: int,
                    draws: int = SAMPLE_SUBSETS) -> tuple:
    """Quartiles from seeded uniformly random non-empty subsets; extremes and moments exact."""
    flows = np.asarray(flows, dtype=float)
    eff_min = _efficiency(r, flows.sum())
    eff_max = _efficiency(r, flows.min())
    rng = _report_rng(seed, report_id)
    pick = rng.random((draws, len(flows))) < 0.5
    sums = pick.astype(float) @ flows
    sums = sums[pick.any(axis=1)]
    eff = _efficiency(r, sums)
    q1, q2, q3 = np.quantile(eff, [0.25, 0.5, 0.75])
    return eff_min, q1, q2, q3, eff_max, *subset_moments(r, flows)


STAT_NAMES = ("eff_min", "q1", "q2", "q3", "eff_max", "eff_mean", "cv")


def _stats_batches(cap: int | None, seed: int, keep: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rid, r, flows in zip(pdf["report_id"], pdf["recycled"], pdf["flows"]):
                flows = np.asarray(flows, dtype=float)
                if len(flows) <= (MOST_HALVED if cap is None else cap):
                    stats, exact = exact_stats(float(r), flows), True
                else:
                    stats, exact = estimated_stats(float(r), flows, str(rid), seed), False
                rows.append((*[float(v) for v in stats], exact))
            out = pd.DataFrame(rows, columns=[*STAT_NAMES, "is_exact"], index=pdf.index)
            yield pd.concat([pdf[keep], out], axis=1)
    return run


def subset_efficiency_stats(reports: DataFrame, cap: int | None = None, seed: int = 42) -> DataFrame:
    """Statistics of the subset efficiencies of each report row.

    Input rows carry ``report_id``, ``recycled`` and a ``flows`` array; every
    other column passes through unchanged, so no join is needed afterwards.
    ``cap=None`` is exact for reports of up to ``MOST_HALVED`` flows.  Reports with more
    flows than that or a cap keep exact extremes, mean and CV and estimate the quartiles
    from seeded random subsets;
    the seed and the report id fix the draws, so results do not depend on
    partitioning.
    """
    slim = (reports.withColumn("recycled", F.col("recycled").cast("double"))
            .withColumn("flows", F.col("flows").cast("array<double>")))
    # Enumeration cost grows as 2^flows per report; spread the (narrow) report
    # rows over every core when the input arrives in fewer partitions.
    cores = slim.sparkSession.sparkContext.defaultParallelism
    if slim.rdd.getNumPartitions() < cores:
        slim = slim.repartition(cores, "report_id")
    keep = [c for c in slim.columns if c != "flows"]
    fields = [f.simpleString() for f in slim.schema.fields if f.name != "flows"]
    schema = ", ".join([f.replace(":", " ", 1) for f in fields]
                       + [f"{n} double" for n in STAT_NAMES] + ["is_exact boolean"])
    return slim.mapInPandas(_stats_batches(cap, seed, keep), schema)
