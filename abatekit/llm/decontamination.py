"""Benchmark passages in training texts, found in a latent space and confirmed word by word."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.llm.batches import bound_batches
from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

FEATURES = 1 << 11  # words are hashed to so many features, a power of two
STRIDE, PASSAGE = 16, 32  # words from one passage to the next, and in a passage
SHORT = 8  # items of fewer words say little, so their words must stand together
HELD = 4  # rare words of a longer item that must stand near each other before it is compared
WORDS_AT_ONCE = 8_000  # few enough for their vectors to stay in the processor's cache
WORDS_KEPT = 400_000
FIT_TASKS = 32
EDGES = ".,;:!?\"'()[]{}<>*_~#$%&+-=/\\|@^`“”„«»…"


class WordNumbers(dict):
    """32-bit number of each word as written, without case and outer punctuation; bounded."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = number = zlib.crc32((word.strip(EDGES) or word).encode())
        return number


def numbered(text: str | None, numbers: WordNumbers) -> np.ndarray:
    words = (text or "").lower().split()
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word numbers of successive texts, about ``WORDS_AT_ONCE`` words together."""
    numbers, ids, texts, size = WordNumbers(), [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = numbered(text.as_py(), numbers)
            if len(words):
                ids.append(key)
                texts.append(words)
                size += len(words)
            if size >= WORDS_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def pair_counts(texts: list[np.ndarray], counts: np.ndarray) -> None:
    """Add to ``counts`` how often two features share a passage: 2 for two places, 1 for a place with itself.

    ``counts`` is the flat square matrix of all features. Each pair of places is counted in one
    order only, so half the sum of the matrix and its transpose has the true numbers. Words of one
    stretch of ``STRIDE`` words share two passages, or one where a text begins; words of
    successive stretches share one.
    """
    flat = np.concatenate(texts) & FEATURES - 1
    stretch = np.concatenate([np.arange(len(t)) // STRIDE for t in texts])
    text = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    place = text * (max(map(len, texts)) // STRIDE + 3) + stretch  # stretches of different texts never follow each other
    for apart in range(min(PASSAGE, len(flat))):
        end = len(flat) - apart
        pair = flat[apart:] * FEATURES + flat[:end]
        steps = place[apart:] - place[:end]
        for shared in (steps <= 1, (steps == 0) & (stretch[:end] > 0)):
            np.add.at(counts, pair[shared], 2 if apart else 1)


def word_statistics(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequency of every feature, and how often two features share a passage.

    Both are counted over all documents in one pass. A task's counts have a fixed size and
    are added up in bands of the matrix, so what is shuffled grows with the cores alone.
    """
    bands, kind = 64, "band int, counts binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES + 1, np.int64)  # the last counts documents
        pairs = np.zeros(FEATURES * FEATURES, np.int64)
        for _, texts in _groups(batches):
            pair_counts(texts, pairs)
            for words in texts:
                seen = np.zeros(FEATURES, bool)
                seen[words & FEATURES - 1] = True
                held[:-1] += seen
                held[-1] += 1
        for band, counts in enumerate([*np.split(pairs, bands), held]):
            yield pa.RecordBatch.from_arrays([pa.array([band], pa.int32()), pa.array([counts.tobytes()])], ["band", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        return pa.table({"band": table["band"][:1], "counts": pa.array([total.tobytes()])})

    tasks = max(FIT_TASKS, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    # As rows, the matrix would stand several times in the memory of Spark's driver.
    sums = docs.select("doc_id", "text").coalesce(tasks).mapInArrow(run, kind).groupBy("band").applyInArrow(add, kind).toArrow()
    counted = {band.as_py(): np.frombuffer(counts.as_buffer(), np.int64) for band, counts in zip(sums["band"], sums["counts"])}
    held = counted.get(bands, np.zeros(FEATURES + 1))
    size = FEATURES * FEATURES // bands
    pairs = np.concatenate([counted.get(b, np.zeros(size)) for b in range(bands)]).reshape(FEATURES, FEATURES)
    return np.log((held[-1] + 1) / (held[:-1] + 1)) + 0.1, (pairs + pairs.T) / 2


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature, counted over all documents."""
    return word_statistics(docs)[0]


def passage_sums(texts: list[np.ndarray], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of the table's rows over each passage, with the text's place and first word.

    A text has a passage at every ``STRIDE`` words, the last ones being shorter.
    """
    counts = [-(-len(t) // STRIDE) for t in texts]
    begins = np.cumsum([0, *map(len, texts)])
    first = np.concatenate([np.arange(n) * STRIDE for n in counts])
    text = np.repeat(np.arange(len(texts)), counts)
    blocks = np.add.reduceat(np.take(table, np.concatenate(texts) & FEATURES - 1, axis=0, mode="clip"), first + begins[text], axis=0)
    same = np.append(text[1:] == text[:-1], False)
    sums = blocks.copy()
    sums[same] += blocks[1:][same[:-1]]
    return sums, text, first


def spread_back(texts: list[np.ndarray], sums: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each feature, the sum of its passages' rows, once for each time that it stands in them.

    ``sums`` and ``text`` come from ``passage_sums``. A word lies in the passage that begins
    in its own stretch of ``STRIDE`` words and in the one before, within its text.
    """
    around = sums.astype(np.float64)
    same = np.append(False, text[1:] == text[:-1])
    around[same] += sums[np.flatnonzero(same) - 1]
    begins = np.cumsum([0, *(-(-len(t) // STRIDE) for t in texts)])
    stretch = np.concatenate([np.arange(len(t)) // STRIDE + begin for t, begin in zip(texts, begins)])
    features = np.concatenate(texts) & FEATURES - 1
    order = np.argsort(features, kind="stable")
    held, starts = np.unique(features[order], return_index=True)
    out = np.zeros((FEATURES, sums.shape[1]))
    out[held] = np.add.reduceat(around[stretch[order]], starts, axis=0)
    return out


def latent_space(docs: DataFrame, inverse: np.ndarray) -> np.ndarray:
    """Word table of the latent space of all passages of ``docs``."""
    return fitted_space(word_statistics(docs)[1], inverse)


def fitted_space(shared: np.ndarray, inverse: np.ndarray, rank: int = 96, rounds: int = 2) -> np.ndarray:
    """Word table of the latent space: randomised SVD of the TF-IDF matrix of passages.

    ``shared`` counts how often two features share a passage, which is the product of the
    matrix and its transpose before weighting. Each round multiplies a thin random block by
    it. Directions are scaled to equal weight, which keeps words that everything shares from
    making all passages alike.
    """
    basis = np.random.default_rng(11).standard_normal((FEATURES, rank))
    for _ in range(rounds):
        basis, scale = np.linalg.qr(shared @ (basis * inverse[:, None]) * inverse[:, None])
    left, values, _ = np.linalg.svd(scale)
    scaled = basis @ left / np.sqrt(np.maximum(values, max(values[0], 1e-30) * 1e-9))
    return (scaled * inverse[:, None]).astype(np.float32)


def common_words(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence, one machine addition for each shared word.

    ``item`` has the bits of the places of each word among the ``size`` words of an item.
    """
    full = (1 << size) - 1
    free = full
    for word in words:
        places = item.get(word)
        if places:
            hit = free & places
            free = ((free + hit) | (free - hit)) & full
    return size - free.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


def read_items(benchmark: DataFrame) -> list[tuple[int, list[int], list[int]]]:
    """Id, words and answer of every item that has words; the answer is its last sentence."""
    numbers, out = WordNumbers(), []
    for r in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        words = numbered(r.text, numbers).tolist()
        if words:
            last = re.split(r"(?<=[.?!:])\s+|\n", r.text.strip())[-1]
            out.append((r.item_id, words, numbered(last, numbers).tolist()))
    return out


class RareWords:
    """Finds the places where enough rare words of an item stand near each other.

    A match lacks a limited number of an item's words, so of that many and ``n`` more it
    holds at least ``n``, whichever they are. Looking for the rarest ones misses no match.
    """

    def __init__(self, items: list, inverse: np.ndarray, coverage: float) -> None:
        pairs, need = set(), []
        for at, (_, words, _) in enumerate(items):
            least = max(1, math.ceil(coverage * len(words) - 1e-9))
            need.append(least if len(words) < SHORT else min(HELD, least))
            rare = sorted(words, key=lambda w: -inverse[w & FEATURES - 1])[:len(words) - least + need[-1]]
            pairs |= {(word, at) for word in rare}
        self.words, self.items = np.array(sorted(pairs)).T
        self.need, self.sizes = np.array(need), np.array([len(words) for _, words, _ in items])
        self.span = np.where(self.sizes < SHORT, self.sizes, PASSAGE + 2 * self.sizes)
        self.flags = np.zeros(1 << 16, bool)
        self.flags[self.words & 0xFFFF] = True

    def near(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Item, text, and the places of the first and last of the words that stand near each other."""
        flat, begins = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        at = np.flatnonzero(self.flags[flat & 0xFFFF])
        low = np.searchsorted(self.words, flat[at], "left")
        n = np.searchsorted(self.words, flat[at], "right") - low
        place, item = np.repeat(at, n), self.items[_ranges(low, n)]
        order = np.argsort(item, kind="stable")
        place, item = place[order], item[order]
        text = np.searchsorted(begins, place, "right") - 1
        first = np.arange(len(place))
        last = first + self.need[item] - 1
        first, last = first[last < len(place)], last[last < len(place)]
        near = (item[first] == item[last]) & (text[first] == text[last]) & (place[last] - place[first] < self.span[item[first]])
        first, last = first[near], last[near]
        return item[first], text[first], place[first] - begins[text[first]], place[last] - begins[text[first]]


def _ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` successive numbers from each start."""
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _windows(rare: RareWords, texts: list[np.ndarray], alike: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, passage, begin and end of all words to compare with an item.

    ``alike`` has passages near an item in the latent space, as ``passage * items + item``.
    """
    counts = np.array([-(-len(t) // STRIDE) for t in texts])
    passages = np.cumsum(counts) - counts
    item, text, first, last = rare.near(texts)
    size = rare.sizes[item]
    short = size < SHORT
    begin, end = np.maximum(last - size + 1, 0), first + size
    yield from zip(*(x[short].tolist() for x in (text, item, passages[text] + first // STRIDE, begin, end)))
    low = np.maximum(-((PASSAGE + size - 1 - last) // STRIDE), 0)
    high = np.minimum((first + size) // STRIDE, counts[text] - 1)
    n = np.where(short, 0, np.maximum(high - low + 1, 0))
    held = _ranges(passages[text] + low, n) * len(rare.sizes) + np.repeat(item, n)
    passage, item = np.divmod(np.union1d(held, alike[rare.sizes[alike % len(rare.sizes)] >= SHORT]), len(rare.sizes))
    text = np.searchsorted(passages, passage, "right") - 1
    first, size = (passage - passages[text]) * STRIDE, rare.sizes[item]
    yield from zip(*(x.tolist() for x in (text, item, passage, np.maximum(first - size, 0), first + PASSAGE + size)))


def leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.5, coverage: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased.

    Every passage of every document is compared with all items in the latent space. For
    those at ``cosine`` or more, and wherever enough rare words of an item stand near each
    other, the longest common subsequence of the item and the words around the passage must
    cover ``coverage`` of the item and of its answer. So an item is also found where other
    text outweighs it. Items of fewer than ``SHORT`` words must stand together. The benchmark
    is the query set: it is held by each task, and the corpus is read in place. The latent
    space, the word frequencies and the search cover all documents.

    Returns ``doc_id, item_id, coverage, cosine``, one row per document row and item found.
    Null and empty texts hold nothing; repeated rows are found each; without documents or
    items there are no rows; other columns are ignored.
    """
    kind = "doc_id long, item_id long, coverage double, cosine double"
    bound_batches(docs.sparkSession)
    items = read_items(benchmark)
    if not items:
        return docs.sparkSession.createDataFrame([], kind)
    inverse, together = word_statistics(docs)
    table = fitted_space(together, inverse)
    queries, _, owner, _ = _query_passages(items, table)
    known = [(key, _places(words), len(words), _places(answer), len(answer)) for key, words, answer in items]
    shared = docs.sparkSession.sparkContext.broadcast((table, queries, owner, known, RareWords(items, inverse, coverage)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, queries, owner, known, rare = shared.value
        own = np.searchsorted(owner, np.arange(len(known) + 1)).tolist()
        for ids, texts in _groups(batches):
            sums, _, _ = passage_sums(texts, table)
            sums /= np.linalg.norm(sums, axis=1, keepdims=True) + 1e-12
            alike = [np.zeros(0, np.int64)]
            for part in range(0, len(queries), 1024):
                p, q = np.nonzero(sums @ queries[part:part + 1024].T >= cosine)
                alike.append(p * len(known) + owner[part + q])
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for t, at, p, begin, end in _windows(rare, texts, np.concatenate(alike)):
                _, places, size, answer, answer_size = known[at]
                words = texts[t][begin:end].tolist()
                if len(places.keys() - set(words)) > (1 - coverage) * size + 1e-9:
                    continue  # too many words of the item are missing, in any order
                part_found = common_words(places, size, words) / size
                if part_found >= coverage and common_words(answer, answer_size, words) >= coverage * answer_size:
                    alikeness = float((queries[own[at]:own[at + 1]] @ sums[p]).max())
                    best[t, at] = max(best.get((t, at), (0.0, -1.0)), (part_found, alikeness))
            found = sorted(best.items())
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[t] for (t, _), _ in found], pa.int64()), pa.array([known[i][0] for (_, i), _ in found], pa.int64()),
                pa.array([v[0] for _, v in found], pa.float64()), pa.array([v[1] for _, v in found], pa.float64())],
                ["doc_id", "item_id", "coverage", "cosine"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)


def _query_passages(items: list, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of the items' passages; tails shorter than half a passage only count in short items."""
    texts = [np.array(words) for _, words, _ in items]
    sums, text, first = passage_sums(texts, table)
    sizes = np.array([len(t) for t in texts])[text] - first
    keep = (first == 0) | (sizes > STRIDE)
    sums = sums[keep] / (np.linalg.norm(sums[keep], axis=1, keepdims=True) + 1e-12)
    return sums, first[keep], text[keep], sizes[keep]


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without id stay."""
    found = materialize(leaks(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct())
    return docs.join(found, docs["doc_id"] == found["leaked"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
