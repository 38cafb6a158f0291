"""Groups of spelling variants: words one letter apart, each with the frequent form it stands for."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abatekit.llm.batches import bound_batches
from abatekit.plans.inputs import materialize

WORDS_HELD = 500_000  # different words that a task counts before it passes them on
WORDS_PER_TASK = 50_000  # words compared in one call, on average
SLICE = 1 << 14  # words in one set of bits; larger blocks are split into several
FOUND = "word string, n_near long, best struct<n: long, word: string>"


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """How often each word of at least ``min_length`` letters stands in the texts: ``word, n``.

    Words are maximal runs of A-Z, a-z and the letters U+00C0 to U+00FF; only A-Z are
    lower-cased. Each task adds up its own words before they are shuffled.
    """
    bound_batches(docs.sparkSession)
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(letters.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(held) >= WORDS_HELD:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()),
                                       pa.array(held.values(), pa.int64())], ["word", "n"])


class LetterSets:
    """For each place and letter, the set of words that have it there, one bit for each word.

    A query word is read letter by letter. Each step moves all words on at once: those
    that agree so far, and those that differ so far by one replaced, added or missing
    letter. The latter two are looked up one place further on or back.
    """

    def __init__(self, words: list[str]) -> None:
        self.all = (1 << len(words)) - 1
        self.at: defaultdict[int, defaultdict[str, int]] = defaultdict(lambda: defaultdict(int))
        self.sized: defaultdict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.sized[len(word)] |= 1 << i
            for place, letter in enumerate(word):
                self.at[place][letter] |= 1 << i

    def starting(self, start: str) -> int:
        """Words that begin with ``start``."""
        found = self.all
        for place, letter in enumerate(start):
            found &= self.at[place][letter]
        return found

    def one_letter_off(self, word: str, longest: int) -> int:
        """Words of at most ``longest`` letters that differ from ``word`` by exactly one letter."""
        agree, replaced, longer, shorter = self.all, 0, 0, 0
        for place, letter in enumerate(word):
            here = self.at[place][letter]
            longer = (longer | agree) & self.at[place + 1][letter]
            shorter = shorter & self.at[place - 1][letter] | agree
            replaced = replaced & here | agree & ~here
            agree &= here
        size = len(word)
        found = shorter & self.sized[size - 1]
        if size <= longest:
            found |= replaced & self.sized[size]
        if size < longest:
            found |= (longer | agree) & self.sized[size + 1]
        return found


def _near_in_block(least: int, head: bool, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int, str]]:
    """Near words of each word, in a block of words that share their first or last half.

    The block covers pairs whose shorter word has ``least`` letters. Pairs that share both
    halves are left to the block of the first half. Gives word, count, and the best one.
    """
    half = least // 2
    rest = (lambda w: w[half:]) if head else (lambda w: w[:len(w) - least + half])
    listed = sorted((-n, word) for word, n, own in rows if own)
    sets = LetterSets([rest(word) for _, word in listed])
    longest = least - half if head else half
    for word, _, _ in rows:
        part = rest(word)
        # Two words of least + 1 letters each meet in another block.
        found = sets.one_letter_off(part, longest + (len(word) == least))
        if not head:
            found &= ~sets.starting(part[:half])
        if found:
            n, best = listed[(found & -found).bit_length() - 1]
            yield word, found.bit_count(), -n, best


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """Number of near words of each word that has any, and the most frequent of them.

    Two words are near if one inserted, deleted or replaced letter turns one into the
    other. One letter can't touch both halves of a word, so only words that share a half
    meet. A block of more than ``SLICE`` words is split: each word is listed in one slice
    and looked up in all. Takes different words as ``word, n``; returns ``word, n_near,
    best`` (``n, word``; ties go to the first in code-point order).
    """
    block = ["least", "head", "shared"]
    size = F.length("word")
    least = F.explode(F.filter(F.array(size - 1, size), lambda k: k >= min_length)).alias("least")
    sided = words.select("word", "n", least).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("head"))
    half = F.expr("least div 2").cast("int")
    placed = materialize(sided.withColumn("shared", F.when(F.col("head"), F.left("word", half))
                                          .otherwise(F.right("word", F.col("least") - half))))
    large = (placed.groupBy(*block).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > SLICE)
             .withColumn("slices", F.ceil(F.col("words") / SLICE).cast("int")).drop("words"))
    slices = F.coalesce("slices", F.lit(1))
    sliced = (placed.join(large, block, "left")
              .select("word", "n", *block, slices.alias("slices"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"))
              .withColumn("own", F.pmod(F.xxhash64("word"), "slices") == F.col("slice")))
    tasks = max(1, math.ceil(placed.count() / WORDS_PER_TASK))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        blocks = defaultdict(list)
        for *at, word, n, own in zip(*(table[c].to_pylist() for c in (*block, "slice", "word", "n", "own"))):
            blocks[tuple(at)].append((word, n, own))
        found = [x for (k, head, _, _), rows in blocks.items() for x in _near_in_block(k, head, rows)]
        return pa.table({"word": pa.array([x[0] for x in found], pa.string()), "n_near": pa.array([x[1] for x in found], pa.int64()),
                         "best": pa.array([{"n": x[2], "word": x[3]} for x in found], pa.struct([("n", pa.int64()), ("word", pa.string())]))})

    found = sliced.groupBy(F.pmod(F.xxhash64(*block, "slice"), F.lit(tasks))).applyInArrow(run, FOUND)
    # The smallest of (-n, word) is the most frequent word, and of these the first.
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min_by("best", F.struct(-F.col("best.n"), "best.word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Last word that each word reaches from form to form, doubling the steps each time."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if stepped.where("next is not null").isEmpty():
            return reached
        reached = stepped.drop("next")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Words of the texts, each with the frequent word it is probably a variant of.

    Words have at least ``min_length`` letters and occur ``min_count`` times or more. The
    ``form`` of a word is its most frequent near word, if that occurs ``factor`` times as
    often or more; ``root`` is the last word when forms are followed from the word on.

    Returns ``word, form, root, n, n_near, form_n``. Null and empty texts hold no words;
    repeated rows count each; an empty table gives no rows; columns other than ``text``
    are ignored.
    """
    words = materialize(count_words(docs, min_length).where(F.col("n") >= min_count))
    stands = F.col("best.n") >= factor * F.col("n")
    near = materialize(words.join(near_words(words, min_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(stands, F.col("best.word")).alias("form"), F.when(stands, F.col("best.n")).alias("form_n")))
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
