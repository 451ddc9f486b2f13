"""Packing document pieces into as few fixed-size training sequences as possible.

The plan is made on the number of pieces of each length, at most one count for each length
however many pieces there are:

1. Large pieces, in order of length, fall into groups of equal size. All pieces of a group are
   treated as if they were as long as its longest.
2. With so few sizes, the best mix of sequence patterns is a small linear programme, solved by
   column generation. Its solution is rounded down.
3. Actual pieces take the places of their group. They are often shorter, which leaves room.
4. The rest and the small pieces go, longest first, into the fullest sequence that has room.

The plan is a list of runs: pieces of one length, from one rank to another, that go to
consecutive sequences at one offset. Tasks look up each piece's run by its length and rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.session import materialize

GROUPS = 32  # sizes that the patterns are optimised for
LARGE = 1 / 6  # share of a sequence above which a piece is large
RANKED_TOGETHER = 2000  # pieces of one length that one window ranks, on average
RANK_BITS = 44


@dataclass
class _Plan:
    """Runs so far and, for each amount of free room, the sequences (first, count) that have it."""

    capacity: int
    left: np.ndarray  # pieces not yet placed, by length
    used: np.ndarray  # pieces placed, by length
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, rank, count, sequence, offset
    room: list[list[tuple[int, int]]] = field(default_factory=list)

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        """Put the next `count` pieces of a length into consecutive sequences."""
        self.runs.append((length, int(self.used[length]), count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count


def best_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size in one sequence) and how often to use each, rounded down.

    Column generation: start with patterns of a single size, price the sizes by the current
    basis, find the most valuable pattern by a knapsack over the capacity, and swap it in.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    amount = demand / np.diag(basis)
    for _ in range(rounds):
        price = np.linalg.solve(basis.T, np.ones(k))
        value, taken = np.zeros(capacity + 1), []
        for size, worth in zip(sizes, price):
            best, copies = value, np.zeros(capacity + 1, np.int16)
            for n in range(1, capacity // size + 1):
                other = np.full(capacity + 1, -np.inf)
                other[n * size :] = value[: capacity + 1 - n * size] + n * worth
                copies = np.where(other > best + 1e-12, n, copies)
                best = np.maximum(best, other)
            value = best
            taken.append(copies)
        if value[capacity] <= 1 + 1e-6:
            break
        column, at = np.zeros(k), capacity
        for i in range(k - 1, -1, -1):
            column[i] = taken[i][at]
            at -= int(column[i]) * int(sizes[i])
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        basis[:, out] = column
    return [(basis[:, j].astype(int), int(amount[j] + 1e-9)) for j in range(k) if amount[j] >= 1]


def _large(plan: _Plan) -> None:
    """Steps 1 to 3: patterns for groups of large pieces, filled with actual pieces."""
    capacity = plan.capacity
    lengths = np.arange(capacity - 1, int(capacity * LARGE), -1)
    counts = plan.left[lengths]
    total = int(counts.sum())
    if not total:
        return
    # Cut the pieces, longest first, into groups of equal size; a length may lie in several groups.
    edges = np.unique(np.linspace(0, total, GROUPS + 1).astype(np.int64))
    ends = np.cumsum(counts)
    sizes = lengths[np.searchsorted(ends, edges[:-1], "right")]
    sizes, first = np.unique(sizes, return_index=True)
    order = np.argsort(-sizes)
    sizes, edges = sizes[order], np.append(edges[:-1][first[order]], total)
    queue = []  # of each group: [length, count], longest first
    for a, b in zip(edges[:-1], edges[1:]):
        low = np.minimum(np.maximum(ends - counts, a), b)
        high = np.maximum(np.minimum(ends, b), a)
        queue.append([[int(n), int(c)] for n, c in zip(lengths, high - low) if c > 0])
    for pattern, times in best_patterns(sizes, np.diff(edges).astype(float), capacity):
        parts = [(plan.sequences, times, 0)]  # sequences of this pattern: first, count, filled
        plan.sequences += times
        for group in np.repeat(np.arange(len(sizes)), pattern):
            filled = []
            for sequence, count, offset in parts:
                while count and queue[group]:
                    head = queue[group][0]
                    n = min(count, head[1])
                    plan.place(head[0], n, sequence, offset)
                    filled.append((sequence, n, offset + head[0]))
                    sequence, count = sequence + n, count - n
                    head[1] -= n
                    if not head[1]:
                        queue[group].pop(0)
                if count:
                    filled.append((sequence, count, offset))
            parts = filled
        for sequence, count, offset in parts:
            plan.room[capacity - offset].append((sequence, count))


def _best_fit(plan: _Plan) -> None:
    """Step 4: what is left, longest first, into the sequences with the least room that is enough."""
    free = np.array([bool(x) for x in plan.room])
    for length in range(plan.capacity, 0, -1):
        while count := int(plan.left[length]):
            at = length + int(free[length:].argmax())
            if at <= plan.capacity and free[at]:
                sequence, bins = plan.room[at].pop()
                free[at] = bool(plan.room[at])
            else:
                each = plan.capacity // length
                at, sequence, bins = plan.capacity, plan.sequences, -(-count // each)
                plan.sequences += bins
            each = min(at // length, count)
            full = min(bins, count // each)
            for k in range(each):
                plan.place(length, full, sequence, plan.capacity - at + k * length)
            for room, first, n in ((at - each * length, sequence, full), (at, sequence + full, bins - full)):
                if n and room:
                    plan.room[room].append((first, n))
                    free[room] = True


def plan_packing(counts: np.ndarray) -> np.ndarray:
    """Runs (columns: length, first rank, count, first sequence, offset) that place every piece.

    `counts[n]` is the number of pieces of length n; the last length is a full sequence.
    """
    capacity = len(counts) - 1
    plan = _Plan(capacity, counts.astype(np.int64), np.zeros(capacity + 1, np.int64), room=[[] for _ in range(capacity + 1)])
    _large(plan)
    _best_fit(plan)
    return np.array(plan.runs, np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `rank`: the place (from 0) of each piece among those of its length.

    A length with many pieces is ranked in parts, so no task gets all of a frequent length.
    """
    order = [F.col(c) for c in pieces.columns]
    parts = F.ceil(F.col("_pieces") / RANKED_TOGETHER)
    # One row for each length: at most as many as a sequence has tokens.
    dealt = pieces.join(F.broadcast(counts), "length").withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), parts)).drop("_pieces")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order))
    return dealt.withColumn("_within", within).join(offsets, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_within") - 1)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every piece: adds `sequence_id` and `offset` to its columns.

    `pieces` has `doc_id`, `piece` and `length` (1 to `capacity`), and may have more orderable
    columns, which are kept. Within a sequence the pieces lie end to end from offset 0. Equal
    rows get a place each. An empty table gives an empty table.
    """
    names = pieces.columns
    pieces = materialize(pieces, "packing")
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("_pieces"))
    by_length = np.zeros(capacity + 1, np.int64)
    found = counts.collect()  # one row for each length
    for row in found:
        by_length[row["length"]] = row["_pieces"]
    runs = plan_packing(by_length)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    spark = pieces.sparkSession
    shared = spark.sparkContext.broadcast(runs)  # its size depends on the capacity, not on the number of pieces
    counts = spark.createDataFrame([(r["length"], r["_pieces"]) for r in found], "length long, _pieces long")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        keys = (table[:, 0] << RANK_BITS) + table[:, 1]
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            run = table[np.searchsorted(keys, (batch.column("length").to_numpy() << RANK_BITS) + rank, "right") - 1]
            placed = [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + placed, names + ["sequence_id", "offset"])

    ranked = _ranked(pieces, counts).select(*names, "_rank")
    kept = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return ranked.mapInArrow(look_up, f"{kept}, sequence_id long, offset long")
