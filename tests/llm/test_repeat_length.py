"""Repeated passages just below, at and above the length that counts, made up for the test."""

from __future__ import annotations

import random

from abatekit.llm.passages import without_repeated_passages


def test_repeats_of_399_400_and_401_bytes(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    rows, want = [], {}
    for size in (399, 400, 401):
        shared = text(size)
        for copy in range(2):
            at = len(rows)
            # Other letters around the passage, so that it can't be longer than meant.
            rows.append((at, text(50 + at) + "XY"[copy] + shared + "VW"[copy] + text(70)))
            want[at] = 0 if size < 400 else size
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_bytes - len(r.kept) for r in got} == want
