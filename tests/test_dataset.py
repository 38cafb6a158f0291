"""Conflicts between report files, peers, mass tracking and the finished dataset, on small made-up rows."""

from __future__ import annotations

import random

import pytest

from abatekit.operators import conflicts
from abatekit.operators.units import USE_FLAGS, uses_by_report


def test_conflicts_of_odd_reports(spark):
    def table(columns, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                     ", ".join(f"{c} {'int' if c == 'year' else 'double' if c.startswith('onsite') else 'string'}" for c in columns))

    shared = ["report_id", "year", "facility_id", "chemical_id"]
    amounts = ["onsite_treated", "onsite_energy", "onsite_recycled"]
    fine = {"year": 2001, "facility_id": "f", "chemical_id": "0050"}
    releases = table([*shared, *amounts, *conflicts.ACTIVITY_SLOTS["Energy recovery"][1], *conflicts.ACTIVITY_SLOTS["Recycling"][1]], [
        {**fine, "report_id": "1", "onsite_treated": 5.0, "onsite_energy": float("nan"), "onsite_recycled": 0.0},
        {**fine, "report_id": "2.0", "energy_method_4": "U01", "onsite_recycled": 3.0, "recycling_method_1": " "},
        {**fine, "report_id": None, "onsite_recycled": 3.0}, {**fine, "report_id": "4", "facility_id": "NA"}])
    streams = table([*shared, *conflicts.ACTIVITY_SLOTS["Treatment"][1]], [
        {**fine, "report_id": "001", "s5_method_8": "H1"}, {**fine, "report_id": "3", "year": 1999, "s1_method_1": "H1"}])
    uses = table(shared, [{**fine, "report_id": "1.0", "chemical_id": "50"}, {**fine, "report_id": "2", "facility_id": "g", "year": 2000},
                          {**fine, "report_id": "4"}, {**fine, "report_id": "4"}])
    found = conflicts.report_conflicts(releases, streams, uses)
    assert {tuple(r) for r in found.collect()} == {
        ("2", "mismatch", "year", 2000), ("2", "mismatch", "facility_id", 2000), ("2", "no_quantity", "Energy recovery", 2000),
        ("2", "no_method", "Recycling", 2000), ("3", "missing", "release_reports", 1999), ("3", "missing", "chemical_uses", 1999)}
    assert conflicts.report_conflicts(releases.limit(0), streams.limit(0), uses.limit(0)).count() == 0


def test_use_rows_that_differ_become_one(spark):
    flags = ", ".join(f"CAST({{}} AS boolean) AS {f}" for f in USE_FLAGS)
    rows = [("1.0", "true"), ("1", "false"), ("2", "null")]
    uses = spark.sql(" UNION ALL ".join(f"SELECT '{r}' AS report_id, 'f' AS facility_id, '050' AS chemical_id, "
                                        + flags.format(*[v] * len(USE_FLAGS)) for r, v in rows))
    assert {(r.report_id, r.chemical_id, r.produced) for r in uses_by_report(uses).collect()} == {("1", "50", True), ("2", "50", None)}
