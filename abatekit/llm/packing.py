"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abatekit.plans.inputs import materialize
from abatekit.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192)
BINS = "bin_id long, capacity int, used int, doc_ids array<long>, starts array<long>, ends array<long>"


def sequence_cost(capacity: int, per_sequence: int = 256, attention: int = 32768) -> float:
    """Cost of one sequence: its slots, a fixed share, and attention that grows with the square."""
    return capacity + per_sequence + capacity * capacity / attention


def cheapest_capacity(need: int, capacities: tuple[int, ...], waiting: Counter, lengths: int) -> int:
    """Capacity to open for a piece of ``need`` slots: the one that costs least for each slot it will fill.

    What it will fill is foreseen by adding the longest of the ``waiting`` pieces that
    still fit. ``lengths`` has bit n set while a piece of length n waits.
    """
    def cost_of_slot(capacity: int) -> float:
        room, longest = capacity - need, need
        while fitting := lengths & ((2 << min(room, longest)) - 1):
            length = fitting.bit_length() - 1
            room -= length * min(waiting[length], room // length)
            longest = length - 1
        used = capacity - room
        return sequence_cost(next(c for c in capacities if c >= used)) / used

    return min((c for c in capacities if c >= need), key=cost_of_slot)


def best_fit(lengths: list[int], capacities: tuple[int, ...], opened: int | None = None) -> tuple[list[list[int]], float]:
    """Best-fit of lengths (longest first) into bins of several capacities.

    Each new bin has the capacity that is cheapest for the pieces still waiting; with
    ``opened`` all have that one, or the next larger one that holds the piece. Afterwards
    every bin shrinks to the least capacity that holds its contents. Returns the pieces of
    each bin and the total cost."""
    free: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has r free slots
    waiting = Counter(lengths)
    present = sum(1 << n for n in waiting)
    bins, used = [], []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[piece]
        waiting[need] -= 1
        if not waiting[need]:
            present ^= 1 << need
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room = (cheapest_capacity(need, capacities, waiting, present) if opened is None
                    else next(c for c in capacities if c >= max(need, opened)))
            at = len(bins)
            bins.append([])
            used.append(0)
        bins[at].append(piece)
        used[at] += need
        left = room - need
        if left:
            free.setdefault(left, []).append(at)
            rooms |= 1 << left
    return bins, sum(sequence_cost(next(c for c in capacities if c >= u)) for u in used)


def pack(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, pieces_per_group: int = 20_000) -> DataFrame:
    """Fill sequences of the permitted ``capacities`` with whole documents at least cost.

    A document takes one slot per UTF-8 byte plus one for its end mark. One that exceeds
    the largest capacity is cut into pieces of that capacity and a rest, and every piece
    is packed. Pieces are dealt by hash into groups of about ``pieces_per_group``. A group
    chooses the cheapest capacity at each opening, also tries each capacity for all its
    bins, and keeps the cheapest outcome, so the waste of a group doesn't depend on how
    many groups there are. Only ids and lengths are shuffled.

    Returns one row per bin: ``bin_id, capacity, used`` and, in parallel arrays, the
    ``doc_ids`` with the slots ``starts`` to ``ends`` (exclusive) taken of each. Null and
    empty texts take one slot; repeated rows are packed each; an empty table gives no rows.
    """
    capacities = tuple(sorted(capacities))
    most = capacities[-1]
    slots = docs.select("doc_id", F.coalesce("doc_id", F.monotonically_increasing_id()).alias("deal_by"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("slots"))
    pieces = materialize(
        slots.select("doc_id", "deal_by", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1,
                                                             F.lit(most).cast("long"))).alias("start"))
        .select("doc_id", "deal_by", "start", F.least(F.col("start") + most, "slots").alias("end")))
    groups = max(1, math.ceil(pieces.count() / pieces_per_group))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("start", "end", "doc_id"))),
                      key=lambda r: (r[2] is None, r[2] or 0, r[0], r[1]))
        lengths = [end - start for start, end, _ in rows]
        bins, _ = min((best_fit(lengths, capacities, c) for c in (None, *capacities)), key=lambda x: x[1])
        used = [sum(lengths[i] for i in b) for b in bins]
        return pa.table({
            "bin_id": pa.array([(key[0].as_py() << 32) + i for i in range(len(bins))], pa.int64()),
            "capacity": pa.array([next(c for c in capacities if c >= u) for u in used], pa.int32()),
            "used": pa.array(used, pa.int32()),
            **{name: pa.array([[rows[i][at] for i in b] for b in bins], pa.list_(pa.int64()))
               for name, at in (("doc_ids", 2), ("starts", 0), ("ends", 1))}})

    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("deal_by", "start"), F.lit(groups)))
    return dealt.groupBy("dealt").applyInArrow(run, BINS)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences that hold every document."""
    return pack(read_table(spark, root, "documents"))
