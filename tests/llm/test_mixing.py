"""Mixing by source against a plain version that shares and cuts step by step, on made-up rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from abatekit.llm import mixing

DOCS = "doc_id long, text string, source string, size int, target string"


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"web": 300, "books": 12, "code": 5, None: 40, "blank": 0}
    rows, at = [], 0
    for source, n in sizes.items():
        for i in range(n):
            rows.append((at, " \t".join(["w "] * (i % 7 + 1)) + "\n", source, 1, "x"))
            at += 1
    odd = [(at, None, "web", 1, "x"), (at + 1, "", "code", None, None), (at + 2, "  ", "blank", 0, ""), (None, "a b c", "web", 0, "")]
    return spark.createDataFrame([*rows, *odd, odd[-1], rows[5], (at + 3, "long " * 3000, "web", 1, "x")], DOCS)


def shared(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Share by weight and take sources at their limit out, until none is above it."""
    targets, left, free = {}, sum(sizes.values()), {s for s in sizes if weights.get(s)}
    while free:
        level = left / sum(weights[s] for s in free)
        above = {s for s in free if weights[s] * level > repeats * sizes[s]}
        if not above:
            return targets | {s: weights[s] * level for s in free}
        targets |= {s: float(repeats * sizes[s]) for s in above}
        left -= sum(repeats * sizes[s] for s in above)
        free -= above
    return targets


def test_mixture_meets_targets(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_RANGE", 20)
    rows = mixing.mix(docs, mixing.rotating_weights(docs)).collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    names = sorted((s for s in sizes if s is not None)) + [None]
    want = shared(dict(sizes), {s: i % 3 + 1 for i, s in enumerate(names)})
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want.get(r.source, 0.0))
    assert {s: taken[s] for s in names} == {s: round(want.get(s, 0.0)) for s in names}
    again = mixing.mix(docs.repartition(7), mixing.rotating_weights(docs)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.taken)
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_sources_without_weight_give_nothing(spark, docs):
    weights = spark.createDataFrame([("books", 2), ("code", 1), ("none", 5)], "source string, weight int")
    rows = mixing.mix(docs, weights).collect()
    for r in rows:
        assert r.target == (3.0 * r.source_size if r.source in ("books", "code") else 0.0)
        assert r.taken == (3 * r.size if r.source in ("books", "code") else 0)


def test_texts_of_a_mixture(spark):
    docs = spark.createDataFrame([(i, f"a{i} b{i}\n c{i} ", s) for i, s in enumerate("xxxxyz")], "doc_id long, text string, source string")
    mixture = mixing.mix(docs, mixing.rotating_weights(docs))
    texts = mixing.mixed_texts(docs, mixture).collect()
    words = defaultdict(int)
    for r in texts:
        words[r.doc_id] += len(r.text.split())
        assert f"a{r.doc_id} b{r.doc_id}\n c{r.doc_id} ".startswith(r.text)
    assert words == {r.doc_id: r.taken for r in mixture.collect() if r.taken}


def test_empty_table(spark, docs):
    assert mixing.mix(docs.limit(0), mixing.rotating_weights(docs)).count() == 0
