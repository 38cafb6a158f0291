"""Spelling variants against plain edit-distance checks of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from abatekit.llm import spelling
from abatekit.llm.spelling import LetterSets, spelling_variants


def off_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def some_words(n: int, seed: int, letters: str = "abé", sizes: tuple[int, int] = (5, 9)) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(n)]


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: sorted((-n[o], o) for o in n if off_by_one(w, o)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n[w] else None for w in n}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def test_letter_sets_find_every_word_one_letter_off():
    listed = sorted(set(some_words(300, 1, sizes=(1, 6))))
    sets = LetterSets(listed)
    for word in some_words(60, 2, sizes=(1, 7)):
        found = sets.one_letter_off(word, 99)
        assert {w for i, w in enumerate(listed) if found >> i & 1} == {w for w in listed if off_by_one(w, word)}


def test_variants_of_a_small_corpus(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_PER_TASK", 200)
    rng = random.Random(3)
    kinds = some_words(400, 4)
    texts = [" ".join(rng.choices(kinds, weights=[4 ** (i % 7) for i in range(400)], k=400)) for _ in range(60)]
    texts += [" ".join(["k" * 6] * 5 + ["k" * 7] * 30 + ["k" * 8] * 200 + ["k" * 9] * 1100)]  # each a variant of the next
    texts += [None, "", "1 ?", "中AababÉ中" * 9, "aababé " * 2000, texts[0]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    want = plain_variants(texts)
    assert want["k" * 6][:2] == ("k" * 7, "k" * 9)
    for words_in_a_slice in (1 << 14, 40):  # the second one splits most blocks
        monkeypatch.setattr(spelling, "SLICE", words_in_a_slice)
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
        assert got == want


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
