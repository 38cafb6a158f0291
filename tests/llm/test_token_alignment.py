"""Token alignment against a plain version that walks over the bytes, on small made-up texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from abatekit.llm import token_alignment
from abatekit.llm.token_alignment import _byte_letters, align_tokens


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain(texts: list[str | None], a_path: str, b_path: str) -> list[tuple]:
    first, letters = Tokenizer.from_file(a_path), _byte_letters()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=b_path)
    linked, groups = [], []
    for text in texts:
        links, written = [], []
        sides = [[], []]
        if text:
            for i in first.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(letters[c] for c in first.id_to_token(i))))
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
            linked.append(None)
            groups.append("")
            continue
        spans = []
        for side in sides:
            at, own = 0, []
            for i, data in side:
                own.append((at, at + len(data), i))
                at += len(data)
            spans.append(own)
        for a, (start, end, i) in enumerate(spans[0]):
            links += [(i, j) for s, e, j in spans[1] if s < end and start < e]
        begin = 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            written.append("|".join(",".join(str(i) for s, e, i in own if begin <= s and e <= end) for own in spans))
            begin = end
        linked.append((len(spans[0]), len(spans[1]), links))
        groups.append(";".join(written))
    counts = Counter(pair for x in linked if x for pair in set(x[2]))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(x[0], x[1], g.count(";") + 1, len(x[2]), sum(counts[p] == highest[p[0]] for p in x[2]), sum(counts[p] for p in x[2]), g)
            if x else (0, 0, 0, 0, 0, 0, "") for x, g in zip(linked, groups)]


def test_alignment_of_odd_texts(spark, paths, monkeypatch):
    texts = ["The cat sat on the mat.", "The cat  sat\ton the mat!\n\n", None, "", " ", "café naïve 中文 \U0001f600\U0001f600",
             "<|endoftext|> and </s> are plain here", "one▁two", "x" * 300, "The cat sat on the mat.", "  á \r\n", "unbelievable tokenization " * 30]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair int, groups string")
    want = {i: w for i, w in enumerate(plain(texts, *paths))}
    assert want[7][0] == 0 and want[0][0] and want[5][0] and want[6][0]
    for frequent in (1 << 18, 20):  # the second one leaves most pairs to the shuffle
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in align_tokens(docs, *paths).collect()}
        assert got == want


def test_small_chunks_and_no_rows(spark, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 10)
    docs = spark.createDataFrame([(1, "a few words"), (1, "a few words"), (None, "more")], "doc_id long, text string")
    assert sorted(r.n_links > 0 for r in align_tokens(docs, *paths).collect()) == [True] * 3
    assert align_tokens(docs.limit(0), *paths).count() == 0
