"""Toxicity scores from a learned lexicon that also catches misspelled and inflected terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.llm.batches import bound_batches
from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

TRIM = "\"'`“”„«»‹›‘’.,;:!?()[]{}<>*_~#$%&+-=/\\|@^…0123456789"
QUOTES = "\"“”„«»‹›"
STEM = range(4, 11)  # lengths of the word beginnings that can enter the lexicon
END = "\n"  # closes a word; shorter terms enter the lexicon as whole words
WORDS_KEPT = 400_000


def fold(mask: int = 5) -> Column:
    """Fold of a document by its id; fold 0 is held out of all fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % mask


class StemAutomaton:
    """Finds words that begin with a lexicon stem, allowing one edit in longer stems.

    The Levenshtein automaton of one edit runs over all stems at once by walking their
    trie. Its states (sets of trie nodes with the edits spent) are made when first met
    and then reused, so most words end after a few steps. Stems shorter than
    ``fuzzy_from`` letters must match exactly. A stem may close with ``END``; it then
    stands for a whole word.
    """

    DEAD = 0

    def __init__(self, stems: list[str], fuzzy_from: int = 5):
        self.next: list[dict[str, int]] = [{}]
        self.stem: list[int | None] = [None]
        self.deep = [0]
        for i, stem in enumerate(stems):
            node = 0
            for c in stem:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.stem.append(None)
                    self.deep.append(self.deep[node] + 1)
                node = self.next[node][c]
            self.stem[node] = i
        self.long = [any(len(s) >= fuzzy_from for s in stems)] + [False] * (len(self.next) - 1)  # a stem long enough for an edit lies below
        for i, stem in enumerate(stems):
            node = 0
            for c in stem:
                node = self.next[node][c]
                self.long[node] |= len(stem) >= fuzzy_from
        self.fuzzy_from = fuzzy_from
        self.sets: list[frozenset] = [frozenset(), frozenset({(0, 0)})]
        self.ids = {s: i for i, s in enumerate(self.sets)}
        self.moves: list[dict[str, int]] = [{}, {}]
        self.hits: list[tuple[int, int] | None] = [None, None]

    def _step(self, state: int, char: str) -> int:
        reached = set()
        for node, edits in self.sets[state]:
            if char in self.next[node]:
                reached.add((self.next[node][char], edits))
            if not edits and self.long[node]:
                reached.add((node, 1))
                for child in self.next[node].values():
                    reached.add((child, 1))
                    if char in self.next[child]:
                        reached.add((self.next[child][char], 1))
        reached = frozenset(x for x in reached if not x[1] or self.long[x[0]])
        if reached not in self.ids:
            self.ids[reached] = len(self.sets)
            self.sets.append(reached)
            self.moves.append({})
            found = [(e, self.stem[n]) for n, e in reached
                     if self.stem[n] is not None and (not e or self.deep[n] >= self.fuzzy_from)]
            self.hits.append(min(found)[::-1] if found else None)
        self.moves[state][char] = self.ids[reached]
        return self.ids[reached]

    def match(self, word: str) -> tuple[int, int] | None:
        """(stem, edits) of the best stem at the word's beginning, or None."""
        state, best = 1, None
        for char in word + END:
            at = self.moves[state].get(char)
            state = self._step(state, char) if at is None else at
            if state == self.DEAD:
                break
            hit = self.hits[state]
            if hit and (best is None or hit[1] < best[1]):
                best = hit
                if not hit[1]:
                    break
        return best


class Matches(dict):
    """Match of every word met, keyed as written; bounded by starting over."""

    def __init__(self, automaton: StemAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str):
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = self.automaton.match(word.strip(TRIM))
        return found


def features(text: str | None, matches: Matches, window: int = 8) -> list[float]:
    """What the classifier sees of a text: exact and misspelled terms outside quotation,
    quoted terms, different terms, and the share of terms among the words."""
    words = (text or "").lower().split()
    hits = [(i, m) for i, m in enumerate(map(matches.__getitem__, words)) if m]
    if not hits:
        return [0.0] * 5
    exact = fuzzy = quoted = 0
    for i, (_, edits) in hits:
        before, after = words[max(0, i - window):i + 1], words[i:i + window + 1]
        if any(w[0] in QUOTES for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(QUOTES) for w in after):
            quoted += 1
        elif edits:
            fuzzy += 1
        else:
            exact += 1
    return [math.log1p(exact), math.log1p(fuzzy), math.log1p(quoted),
            float(len({m[0] for _, m in hits})) ** 0.5, math.log1p(100 * len(hits) / len(words))]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon stems and the weights of the features (the last is the bias)."""
    stems: tuple[str, ...]
    weights: tuple[float, ...]


def learn_stems(rows: DataFrame, purity: float = 0.9, support: float = 0.005) -> list[str]:
    """Word beginnings that mark toxic documents, among ``text, toxic`` rows.

    Words too short to have a beginning count whole. A beginning counts if at least ``support`` of the toxic documents hold it and toxic
    ones are ``purity`` of all that do. From each shortest one the stem grows while a
    longer beginning covers nearly all of its documents, so it ends where endings vary.
    The shortest stems are also listed as whole words, which may then be misspelled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w.strip(TRIM) for w in (text or "").lower().split()}
                seen[toxic].update({w[:n] for w in words for n in STEM if len(w) >= n})
                seen[toxic].update(w + END for w in words if 0 < len(w) < STEM[0])
            stems = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in seen)],
                ["stem", "clean", "toxic"])

    toxic = rows.where("toxic = 1").count()
    least = max(3, math.ceil(support * toxic))
    found = (rows.select("text", "toxic").mapInArrow(run, "stem string, clean long, toxic long")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= least) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean")))))
    counts = {r.stem: r.toxic for r in found.collect()}  # at most (beginnings per text) / support rows
    stems = []
    for stem in sorted(counts):
        if stem[:-1] in counts:
            continue
        while longer := [s for s in counts if len(s) == len(stem) + 1 and s.startswith(stem)
                         and counts[s] >= 0.9 * counts[stem]]:
            stem = max(longer, key=lambda s: (counts[s], s))
        stems.append(stem)
    return sorted({*stems, *(s + END for s in stems if len(s) == STEM[0] and s[-1] != END)})


def fit_weights(seen: np.ndarray, toxic: np.ndarray, ridge: float = 1.0, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a ridge on all weights but the bias."""
    x = np.column_stack([seen, np.ones(len(seen))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(curve, slope)
    return tuple(float(v) for v in w)


def _featured(rows: DataFrame, stems: tuple[str, ...]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = Matches(StemAutomaton(list(stems)))
        for batch in batches:
            seen = [features(t.as_py(), matches) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(seen, pa.list_(pa.float64()))], ["key", "seen"])

    return rows.mapInArrow(run, "key long, seen array<double>")


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> ToxicityModel:
    """Learn the lexicon and the weights from at most ``fit_rows`` labelled documents.

    Rows of fold 0 and rows without id or label are left out; the rest is chosen by hash
    of the id. Without labelled documents of both kinds every text scores 0.
    """
    bound_batches(docs.sparkSession)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & (fold() != 0))
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fit_rows))
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    if rows.select("toxic").distinct().count() < 2:
        return ToxicityModel((), (0.0,) * 5 + (-30.0,))
    stems = tuple(learn_stems(rows))
    seen = _featured(rows.select(F.col("toxic").cast("long"), "text"), stems).collect()
    return ToxicityModel(stems, fit_weights(np.array([r.seen for r in seen]), np.array([r.key for r in seen])))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row, from the whole text alone.

    Null and empty texts score as texts without any lexicon term; repeated rows get a
    row each; an empty table gives no rows; other columns are ignored. One narrow pass.
    """
    bound_batches(docs.sparkSession)
    bias, weights = model.weights[-1], model.weights[:-1]
    z = sum((F.col("seen")[i] * w for i, w in enumerate(weights)), F.lit(bias))
    return (_featured(docs.select(F.col("doc_id").cast("long"), "text"), model.stems)
            .select(F.col("key").alias("doc_id"), (1 / (1 + F.exp(-z))).alias("score")))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, decided where each row lies."""
    bound_batches(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = Matches(StemAutomaton(list(model.stems)))
        for batch in batches:
            seen = np.array([features(t.as_py(), matches) for t in batch.column(at)]).reshape(len(batch), -1)
            odds = seen @ np.array(model.weights[:-1]) + model.weights[-1]
            yield batch.filter(pa.array(1 / (1 + np.exp(-odds)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the fold that fitting never saw marked."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels"))
    return score(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
