"""Removal of long byte strings that occur more than once, found by refining buckets of suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.llm.batches import bound_batches
from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

CHUNK = 1 << 20  # text starts handled at once, which bounds a task's arrays
KEY = ["doc", "content"]
WIDTHS = (16, 1)  # starts per run in each refinement
RUN = "doc long, content long, part long, start long, n long, anchor long, open boolean, bucket long, head long, tail long"
SALT = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
BYTE_NAMES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bucket names of strings made of two parts, from the names of the parts."""
    name = left * SALT[0] + right
    name ^= name >> np.uint64(32)
    name *= SALT[1]
    name ^= name >> np.uint64(29)
    return name * SALT[2]


def bucket_names(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Names of all substrings of each power-of-two length, and of ``length``, by their start.

    Buckets of short strings are refined by the bucket of the string that follows, which
    doubles the length with each step. Equal strings have equal names in every text.
    """
    names = {1: BYTE_NAMES[data]}
    size = 1
    while 2 * size <= length:
        names[2 * size] = _joined(names[size][:-size], names[size][size:])
        size *= 2
    whole, done = names[size], size
    while done < length:
        size = 1 << (length - done).bit_length() - 1
        whole = _joined(whole[:len(data) - done - size + 1], names[size][done:])
        done += size
    return names | {length: whole}


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` successive keys."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:len(keys) - width + size], keys[width - size:]) if width > size else keys


def _chunks(texts: list[tuple[int, bytes]], length: int) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int, int]]]]:
    """Texts strung together in bounded chunks; long ones are split with the overlap that keeps
    every start. Each part has its text's number, offset in the text, and place in the chunk."""
    held, parts, size = [], [], 0
    for i, text in texts:
        for start in range(0, len(text) - length + 1, CHUNK):
            piece = text[start:start + CHUNK + length - 1]
            held.append(piece)
            parts.append((i, start, size, size + len(piece)))
            size += len(piece)
            if size >= CHUNK:
                yield np.frombuffer(b"".join(held), np.uint8), parts
                held, parts, size = [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), parts


def _starts(parts: list[tuple[int, int, int, int]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the chunk where a string of ``length`` starts, with text number and offset there."""
    counts = [end - begin - length + 1 for _, _, begin, end in parts]
    at = np.concatenate([np.arange(begin, begin + n) for (_, _, begin, _), n in zip(parts, counts)])
    return (at, np.repeat([p[0] for p in parts], counts),
            at + np.repeat([start - begin for _, start, begin, _ in parts], counts))


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """Successive starts that share their least short string, as one row each.

    Where two strings of ``length`` are equal, so is the place of their least short string:
    equal strings always meet in its bucket. First and last name and the count of starts
    identify the whole text that a run covers.
    """
    gram = 1 << (length // 2).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(enumerate(batch.column(2).to_pylist()))
            keys = [batch.column(k).to_numpy() for k in (0, 1)]
            for data, parts in _chunks(texts, length):
                names = bucket_names(data, length)
                order = names[gram] >> np.uint64(32) << np.uint64(32) | np.arange(len(names[gram]), dtype=np.uint64)
                least = (_least(order, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                at, text, offset = _starts(parts, length)
                cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(least[at]) != 0)) + 1
                first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(at)]]) - 1
                yield pa.RecordBatch.from_arrays([
                    *(pa.array(k[text[first]]) for k in keys), pa.array(np.zeros(len(first), np.int64)),
                    pa.array(offset[first]), pa.array(last - first + 1),
                    pa.array(offset[first] + least[at[first]] - at[first]), pa.array(np.ones(len(first), bool)),
                    *(pa.array(x.view(np.int64)) for x in (
                        names[gram][least[at[first]]], names[length][at[first]], names[length][at[last]]))],
                    [field.split()[0] for field in RUN.split(", ")])

    return docs.mapInArrow(run, RUN)


def _refined(excerpts: DataFrame, length: int, width: int) -> DataFrame:
    """The runs of ``excerpts``, cut into runs of ``width`` starts at most.

    Cuts lie at fixed distances from the run's least short string, so equal strings fall
    into like runs. The bucket is now what all strings between two cuts have in common,
    which is ``width - 1`` bytes shorter than a whole string.
    """
    common = length - width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, content, part, anchor, open_ = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
            for data, parts in _chunks(list(enumerate(batch.column(5).to_pylist())), length):
                at, own, offset = _starts(parts, length)
                start = part[own] + offset
                cell = (anchor[own] - start) // width
                cut = np.flatnonzero((np.diff(own) != 0) | (np.diff(cell) != 0)) + 1
                first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(at)]]) - 1
                own, start = own[first], start[first]
                shared = at[first] + anchor[own] - cell[first] * width - start
                names = bucket_names(data, length)[length]
                yield pa.RecordBatch.from_arrays([
                    *(pa.array(x) for x in (doc[own], content[own], part[own], start, last - first + 1, anchor[own], open_[own])),
                    *(pa.array(x.view(np.int64)) for x in (
                        bucket_names(data, common)[common][shared], names[at[first]], names[at[last]]))],
                    [field.split()[0] for field in RUN.split(", ")])

    return excerpts.mapInArrow(run, RUN)


def _compared(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open runs that are repeated as a whole, and the runs that need refining.

    Buckets with a single run hold nothing repeated and drop out. Where a bucket holds
    different runs, one of them stands for all its copies, so hot passages never multiply;
    it is no longer open, as its own strings are known to be repeated.
    """
    shared = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1").select("bucket")
    runs = materialize(runs.join(shared, "bucket"))
    whole = ["bucket", "head", "tail", "n"]
    blocks = runs.groupBy(*whole).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEY, "part", "start", "anchor", "open")).alias("one"))
    blocks = blocks.withColumn("unsettled", F.col("one.open") & (F.col("copies") == 1))
    buckets = blocks.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("unsettled").alias("any_unsettled"))
    live = materialize(blocks.join(buckets, "bucket"))
    copied = runs.where("open").join(live.where("copies > 1").select(*whole), whole).select(*KEY, "start", "n")
    asked = live.where("kinds > 1 and any_unsettled").select(
        "one.doc", "one.content", "one.part", "one.start", "n", "one.anchor", F.col("unsettled").alias("open"))
    return copied, asked


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Starts of all byte strings of ``length`` that also start elsewhere, as ranges per text.

    Runs that are equal as a whole are repeated as a whole. Only where a bucket holds
    different runs are these refined to shorter ones, and at last to single strings; the
    bytes that this takes are cut out of the texts once. ``docs`` has the key columns and
    ``text`` as binary. Returns ``doc, content, ranges`` (array of ``start, n``).
    """
    texts = docs.select(*KEY, F.lit(0).cast("long").alias("part"), "text")
    runs = materialize(_runs(docs, length))
    found, asked = _compared(runs)
    for width in WIDTHS:
        covered = F.substring("text", (F.col("start") - F.col("part") + 1).cast("int"), (F.col("n") + length - 1).cast("int"))
        excerpts = materialize(texts.join(asked, [*KEY, "part"]).select(
            *KEY, F.col("start").alias("part"), "anchor", "open", covered.alias("text")))
        copied, asked = _compared(materialize(_refined(excerpts, length, width)))
        found, texts = found.unionByName(copied), excerpts.select(*KEY, "part", "text")
    return found.groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def _removed(ranges: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal removed runs of bytes, from the starts of repeated strings."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in ranges or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def without_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take every byte out of each text that lies in a repeated string of ``length`` bytes.

    Strings are judged on the input and never cross texts; all occurrences go. Returns one
    row per input row: ``doc_id, n_bytes, spans`` (removed runs as ``start, end``) and
    ``kept`` (the remaining bytes). Null texts count as empty. Rows that repeat both id and
    text are copies of each other. An empty table gives no rows; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc"),
                        F.xxhash64(text).alias("content"), text.cast("binary").alias("text"))
    ranges = repeated_passages(keyed.where(F.octet_length("text") >= length).select(*KEY, "text"), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, found in zip(*(c.to_pylist() for c in batch.columns)):
                spans, at, kept = _removed(found, length), 0, []
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                rows.append({"doc_id": doc, "n_bytes": len(data), "kept": b"".join([*kept, data[at:]]),
                             "spans": [{"start": s, "end": e} for s, e in spans]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    return (keyed.join(ranges, KEY, "left").select("doc_id", "text", "ranges")
            .mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def remaining_document_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What repeated 400-byte strings take from each document, with a digest of what remains."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
