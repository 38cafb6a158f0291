"""Alignment of two tokenizers over the same texts: which tokens cover the same bytes."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.llm.batches import bound_batches
from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

# How the byte-level vocabulary splits texts into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 20  # characters aligned at once
FREQUENT = 1 << 18  # bound on the pairs that every task gets
FIELDS = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
TYPES = [*["long"] * 6, "string", "array<struct<pair: long, times: int>>"]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand
    for themselves, the others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Bytes of each token of a tokenizer, with their lengths and the tokens' ids as text."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.names = [f"{i}{end}" for end in ",|;" for i in range(len(tokens))]

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data


@cache
def byte_level(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """A byte-level tokenizer from its JSON file; special tokens are ordinary text."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["id"]: t["content"].encode() for t in stored["added_tokens"]}
    letters = _byte_letters()
    known = {i: bytes(map(letters.__getitem__, t)) for t, i in stored["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, special_tokens={},
                                 mergeable_ranks={token: i for i, token in known.items()})
    tokens = known | special
    return encoding, Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])


@cache
def pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """A piece tokenizer from its model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, Vocabulary([bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
                              for i, n in enumerate(names)])


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token of two tokenizations of the same bytes, given where tokens end.

    Every token points to the overlapping token that reaches farthest to the right. All
    pointers jump to their target's target until none moves: they then rest on the last
    token of their group, where tokens of both sides end together.
    """
    n = len(a_ends)
    over_b = np.searchsorted(a_ends, b_ends)  # the token that covers the last byte
    own = n + np.arange(len(b_ends))
    last = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.where(a_ends[over_b] > b_ends, over_b, own)])
    while True:
        further = last[last]
        if np.array_equal(further, last):
            break
        last = further
    numbers = np.cumsum(last[n:] == own) - 1
    return numbers[last[:n] - n], numbers[last[n:] - n]


def overlaps(a_ends: np.ndarray, a_sizes: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that have a byte in common."""
    first = np.searchsorted(b_ends, a_ends - a_sizes, "right")
    n = np.searchsorted(b_ends, a_ends) - first + 1
    return np.repeat(np.arange(len(a_ends)), n), np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _written(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, va: Vocabulary, vb: Vocabulary) -> tuple[list[str], np.ndarray]:
    """Ids with the mark that follows each, group by group, and where each group begins.

    A comma follows within a side, a bar between the sides, a semicolon after a group.
    """
    a_end = np.append(a_group[1:] != a_group[:-1], True)
    b_end = np.append(b_group[1:] != b_group[:-1], True)
    a_at = np.arange(len(a)) + np.searchsorted(b_group, a_group)
    b_at = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
    out = np.empty(len(a) + len(b), object)
    out[a_at] = [*map(va.names.__getitem__, (a + a_end * len(va.tokens)).tolist())]
    out[b_at] = [*map(vb.names.__getitem__, (b + 2 * b_end * len(vb.tokens)).tolist())]
    return out.tolist(), np.append(a_at[np.append(True, a_end[:-1])], len(out))


def _aligned(texts: list[tuple[bytes, list[int], list[int]]], va: Vocabulary, vb: Vocabulary) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
    """Counts, written groups and linked pairs of each text, all texts handled together."""
    a, b = (np.array([i for t in texts for i in t[side]], np.int64) for side in (1, 2))
    a_ends, b_ends = va.sizes[a].cumsum(), vb.sizes[b].cumsum()
    ends = np.cumsum([len(t[0]) for t in texts])
    a_group, b_group = token_groups(a_ends, b_ends)
    left, right = overlaps(a_ends, va.sizes[a], b_ends)
    text = np.searchsorted(ends, a_ends[left])
    kinds = len(va.tokens) * len(vb.tokens)
    pairs, times = np.unique(text * kinds + a[left] * len(vb.tokens) + b[right], return_counts=True)
    cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * kinds)
    links = np.bincount(text, minlength=len(texts))
    written, begins = _written(a, b, a_group, b_group, va, vb)
    groups = np.append(0, a_group[np.searchsorted(a_ends, ends)] + 1)
    for i, (_, own_a, own_b) in enumerate(texts):
        names = "".join(written[begins[groups[i]]:begins[groups[i + 1]]])[:-1]
        yield (len(own_a), len(own_b), groups[i + 1] - groups[i], links[i], names,
               pairs[cuts[i]:cuts[i + 1]] - i * kinds, times[cuts[i]:cuts[i + 1]])


def _alignments(docs: DataFrame, a_path: str, b_path: str, digest: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode, va), (model, vb) = byte_level(a_path), pieces(b_path)
        for batch in batches:
            keys, held, size = [], [], 0
            for at, text in enumerate(batch.column(2)):
                text = text.as_py() or ""
                spaced = f" {text}"
                a, b = (encode.encode_ordinary(spaced), model.encode(text)) if text else ([], [])
                keys.append(at)
                data = spaced.encode()
                held.append((data, a, b) if text and va.spells(a, data) and vb.spells(b, data) else None)
                size += len(spaced)
                if size >= CHUNK:
                    yield _rows(batch, keys, held, va, vb, digest)
                    keys, held, size = [], [], 0
            if keys:
                yield _rows(batch, keys, held, va, vb, digest)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, ", ".join(map(" ".join, zip(FIELDS, TYPES))))


def _rows(batch: pa.RecordBatch, keys: list[int], held: list, va: Vocabulary, vb: Vocabulary, digest: bool) -> pa.RecordBatch:
    texts = [t for t in held if t]
    done = _aligned(texts, va, vb) if texts else iter(())
    empty = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
    *counts, names, pairs, times = zip(*(next(done) if t else empty for t in held))
    if digest:
        names = [hashlib.sha256(n.encode()).hexdigest() if n else "" for n in names]
    begins = np.cumsum([0, *map(len, pairs)])
    links = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(np.concatenate(pairs), pa.int64()), pa.array(np.concatenate(times), pa.int32())], ["pair", "times"]))
    return pa.RecordBatch.from_arrays(
        [*(c.take(pa.array(keys)) for c in batch.columns[:2]), *(pa.array(c, pa.int64()) for c in counts), pa.array(names, pa.string()), links],
        FIELDS)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, digest: bool = False) -> DataFrame:
    """Groups of tokens that cover the same bytes, and how usual their pairings are.

    Each text, with a blank before it, is encoded by the byte-level tokenizer at
    ``a_path`` (JSON) and the piece tokenizer at ``b_path`` (model file). Where tokens of
    both end at the same byte, a group ends. Two tokens are linked if they share a byte;
    a pair of ids counts the documents of the whole corpus that hold it linked.

    Pairs that make up at least one in ``FREQUENT`` of all links between documents and
    pairs are that many at most, so every task gets them; the others meet their counts
    in a shuffle, where no such pair can be frequent.

    Returns one row per document row: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links``,
    ``n_best`` (links whose count is the highest of their first id, ties included),
    ``count_sum`` (over links), ``groups`` (``a1,a2|b1;a3|b2,b3``, ids in order; with
    ``digest`` its SHA-256). Null and empty texts, and those that a tokenizer can't give
    back byte by byte, have no tokens: zeros and an empty text. Repeated rows count as
    documents each; an empty table gives no rows; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    aligned = materialize(_alignments(docs, a_path, b_path, digest))
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    first = F.expr(f"pair div {len(pieces(b_path)[1].tokens)}")
    highest = counts.groupBy(first.alias("a")).agg(F.max("docs").alias("highest"))
    known = materialize(counts.withColumn("a", first).join(highest, "a")
                        .select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best")))
    least = (known.agg(F.sum("docs")).first()[0] or 0) / FREQUENT
    totals = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
              F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    looked_up = links.join(F.broadcast(known.where(F.col("docs") >= least)), "pair", "left")
    usual = looked_up.where("docs is not null").groupBy("row").agg(*totals)  # added up before the shuffle
    rare = looked_up.where("docs is null").select("row", "pair", "times").join(known, "pair").groupBy("row").agg(*totals)
    both = usual.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(both, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")


def align_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in every document.

    ``tokenizers`` is the folder with their files, by default that in ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json",
                           f"{folder}/piece_bpe_32k.model", digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
