"""Near-duplicate detection by 64-bit fingerprints and a covering code of anchors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.llm.batches import bound_batches
from abatekit.llm.components import connected_components
from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

# The binary Golay code: 23 bits, 12 of them free, every word within 3 bits of a codeword.
GOLAY_GENERATOR = 0b110001110101
GOLAY_BITS, GOLAY_RADIUS, CHECK_BITS = 23, 3, 11


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Majority bits over the XXH64 values of all shingles; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts, ends[shingle - 1:].tolist())], np.uint64)
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 4096 + 1))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit number) of every document."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, bits long"))


def _remainder(word: int) -> int:
    for bit in range(GOLAY_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GOLAY_GENERATOR << bit - CHECK_BITS
    return word


@cache
def _ways(slack: int) -> list[list[np.ndarray]]:
    """For each remainder and each k up to ``slack``: the bit changes that lead from a word
    to the codewords at distance ``GOLAY_RADIUS + k`` (for k = 0: at most that distance)."""
    single = [_remainder(1 << i) for i in range(GOLAY_BITS)]
    found = [[[] for _ in range(slack + 1)] for _ in range(1 << CHECK_BITS)]
    for weight in range(GOLAY_RADIUS + slack + 1):
        for places in combinations(range(GOLAY_BITS), weight):
            rest = 0
            for i in places:
                rest ^= single[i]
            found[rest][max(0, weight - GOLAY_RADIUS)].append(sum(1 << i for i in places))
    return [[np.array(x, np.int64) for x in row] for row in found]


@cache
def _remainders() -> list[np.ndarray]:
    """Remainders of the words that have bits in one byte only; a word's is the XOR of three."""
    return [np.array([_remainder(b << shift & (1 << GOLAY_BITS) - 1) for b in range(256)]) for shift in (0, 8, 16)]


def anchors(bits: int, slack: int) -> np.ndarray:
    """Every anchor within the covering radius of a fingerprint that differs in up to ``slack`` bits.

    Anchors are pairs of Golay codewords for bits 0-22 and 23-45. With no slack this is
    the one anchor nearest to the fingerprint. The bits beyond 45 don't choose anchors.
    """
    low, mid, high = _remainders()
    halves = []
    for shift in (0, GOLAY_BITS):
        word = bits >> shift & (1 << GOLAY_BITS) - 1
        rest = low[word & 255] ^ mid[word >> 8 & 255] ^ high[word >> 16]
        halves.append([word ^ change for change in _ways(slack)[rest]])
    return np.concatenate([
        (a[:, None] | b[None, :] << GOLAY_BITS).ravel()
        for i, a in enumerate(halves[0]) for b in halves[1][:slack - i + 1]])


def _at_anchors(prints: DataFrame, slack: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 4096):
                own = batch.column(0)[part:part + 4096].to_pylist()
                at = [anchors(b, slack) for b in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(at)), pa.array(np.repeat(np.array(own, np.int64), [len(x) for x in at]))],
                    ["anchor", "bits"])

    return prints.select("bits").mapInArrow(run, "anchor long, bits long")


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs of different fingerprints within ``distance`` bits, each pair once.

    Each fingerprint has its home at its nearest anchor and visits every anchor that can
    be the home of a fingerprint within ``distance`` bits; pairs are compared per anchor.
    Copies of this count grow with the number of fingerprints only (about 60 visits each
    at two bits), and the 2^24 anchors keep the homes apart. ``prints`` holds distinct ``bits``.
    Both sides are sorted to meet: Spark takes the visits for as few as the fingerprints, and
    would send them all through the driver.
    """
    homes = _at_anchors(prints, 0).withColumnRenamed("bits", "a")
    visits = _at_anchors(prints, distance).withColumnRenamed("bits", "b")
    return (homes.join(visits.hint("merge"), "anchor")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Component of near duplicates for every document.

    Returns ``doc_id, bits, component_id`` (smallest ``doc_id`` reachable by links of at
    most ``distance`` differing bits). Equal fingerprints are always linked, also the
    zero fingerprint of null, empty and blank texts. Repeated rows get a row each. An
    empty table gives no rows; other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle))
    prints = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(prints, distance))
    joined = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(joined.join(smallest, "root").select("bits", "component_id"), "bits")
            .select("doc_id", "bits", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id; rows without id stay."""
    found = materialize(near_duplicates(docs, shingle, distance).where("doc_id != component_id")
                        .select(F.col("doc_id").alias("copy")))
    return docs.join(found, docs["doc_id"] == found["copy"], "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
