"""Near-duplicate documents by sketches of exponentially spaced minima, with exact confirmation.

Each distinct set of word shingles gets a sketch: for every register the smallest of
exponentially distributed values that its shingles draw, kept as a truncated logarithm. Two
registers agree with about the probability of the sets' Jaccard similarity, and the sketch
of a union is the larger value of each register, so sketches can be merged.

1. Texts with equal shingle sets form a class; only its smallest document goes on.
2. Bands of registers put similar classes into common buckets.
3. Each bucket's members are compared with its smallest and largest member only. A pair is
   judged first by the most likely similarity given both sketches, then on the full sets.
4. Most buckets are then connected. The members of the others are all compared with each
   other, in blocks by matrix products, so no link that could join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.operators.graph import components
from stormgrid.llm.shingles import mix, shingle_sets
from stormgrid.llm.texts import slices, with_ids
from stormgrid.session import materialize

REGISTERS = 192
MISSED = 1e-6  # bound on the probability that a pair at the threshold shares no bucket
SPACING = 1.001  # ratio of neighbouring register values
SCALE = 20.0  # keeps registers of the smallest sets above zero
TOGETHER = 512  # members of a bucket in one block of comparisons
COLUMNS = 4096  # shingles in one matrix product
MARGIN = 5  # standard errors that an estimate may fall short before the full sets are compared


def sketches(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of registers for each set; `sets` holds their hashes end to end.

    A shingle's values in all registers are the first arrivals of one random process that deals
    its points to registers at random. Only arrivals early enough to matter are drawn: up to a
    limit by which every register has probably been hit, and further for sets where one was not.
    """
    least = np.full((len(sizes), REGISTERS), np.inf)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    limit = (np.log(REGISTERS) + 4) / np.maximum(sizes, 1)
    todo = sizes > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        seed, who, time, nth = sets[live], owner[live], np.zeros(len(live)), 0
        while len(seed):
            nth += 1
            draw = mix(seed + np.uint64(nth * 0xD1342543DE82EF95 & (1 << 64) - 1))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / REGISTERS
            early = time <= limit[who]
            seed, who, time = seed[early], who[early], time[early]
            register = ((draw[early] & np.uint64(0x7FF)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
            np.minimum.at(least.reshape(-1), who * REGISTERS + register, time)
        todo = todo & np.isinf(least).any(1)
        limit = limit * 2
    with np.errstate(divide="ignore"):
        value = np.floor(1 - np.log(least / SCALE) / np.log(SPACING))
    return np.clip(np.where(np.isinf(least), 0, value), 0, 65535).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, given their registers and sizes."""
    above, below = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u

    def share(x):  # probability that one register exceeds the other
        return np.clip(-np.log1p(-x * (SPACING - 1) / SPACING) / np.log(SPACING), 1e-12, 1)

    def likelihood(j):
        p, q = share(np.maximum(u - v * j, 0)), share(np.maximum(v - u * j, 0))
        return above * np.log(p) + below * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):  # the likelihood has a single peak
        x, y = low + (high - low) / 3, high - (high - low) / 3
        right = likelihood(x) < likelihood(y)
        low, high = np.where(right, x, low), np.where(right, high, y)
    return (low + high) / 2


def _sketched(documents: DataFrame) -> DataFrame:
    """`doc_id`, `size` (distinct shingles), a 128-bit key of the set and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets, sizes = shingle_sets(batch.column("text"))
                ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))
                keys = []
                for salt in (1, 2):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(salt)), dtype=np.uint64)))
                    keys.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                rows = [row.tobytes() for row in sketches(sets, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), *keys, pa.array(rows, pa.binary())], ["doc_id", "size", "key1", "key2", "sketch"]
                )

    return documents.mapInArrow(sketch, "doc_id long, size long, key1 long, key2 long, sketch binary")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def band_size(threshold: float) -> int:
    """The most registers a band may have for pairs at the threshold to share a bucket: 6 at 0.85, 5 at 0.8."""
    sizes = range(REGISTERS, 1, -1)
    return next((n for n in sizes if (1 - threshold**n) ** (REGISTERS // n) <= MISSED), 1)


def _bands(classes: DataFrame, size: int) -> DataFrame:
    """`bucket` and `doc_id` for each band of `size` registers of each sketch."""
    bands = REGISTERS // size

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                registers = _registers(batch.column("sketch"))[:, : bands * size].reshape(-1, bands, size).astype(np.uint64)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), registers.shape[:2])
                for k in range(size):
                    key = mix(key * np.uint64(65537) + registers[:, :, k])
                docs = np.repeat(batch.column("doc_id").to_numpy(), bands)
                yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(docs)], ["bucket", "doc_id"])

    return classes.select("doc_id", "sketch").mapInArrow(split, "bucket long, doc_id long")


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (`a`, `b`) whose sizes and sketches allow the threshold."""
    least = threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    for side in ("a", "b"):
        own = classes.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    pairs = pairs.filter(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-6)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_registers(batch.column(f"sketch_{side}")) for side in "ab")
                sizes = [batch.column(f"size_{side}").to_numpy().astype(float) for side in "ab"]
                yield batch.select(["a", "b"]).filter(pa.array(likely_similarity(a, b, *sizes) >= least))

    return pairs.mapInArrow(judge, "a long, b long")


def _shingled(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """The full shingle sets of the documents whose ids `needed` holds."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets, sizes = shingle_sets(batch.column("text"))
                rows = [part.tobytes() for part in np.split(sets, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "shingles"])

    needed = materialize(needed.distinct(), "near-duplicates")
    return materialize(with_ids(documents, needed).mapInArrow(shingle, "doc_id long, shingles binary"), "near-duplicates")


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs that are linked by their full shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = materialize(pairs, "near-duplicates")
    sets = _shingled(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.mapInArrow(compare, "a long, b long")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share, by matrix products over slices of the shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle of one set adds to no pair
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # whole numbers stay exact below 2**24
    total = int(shared.sum())
    for low in range(0, total, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        has = np.zeros((len(sets), min(COLUMNS, total - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common.astype(np.int64)


def _linked_in_buckets(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links that join the members of each bucket (`bucket`, `doc_id`) as far as any links do.

    A bucket is compared in square blocks of at most about TOGETHER members, on full sets. A
    block gives one link for each member that it joins to another, never all pairs.
    """

    def join(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]
        common, size = common_shingles(sets), np.array([len(x) for x in sets])
        linked = 100 * common >= percent * (size[:, None] + size - common)
        np.fill_diagonal(linked, True)
        least = np.arange(len(docs))
        while (least != (least := np.where(linked, least, len(docs)).min(1))).any():
            pass
        moved = least != np.arange(len(docs))
        return pa.table({"a": docs[moved], "b": docs[least[moved]]})

    parts = F.ceil(F.count(F.lit(1)) * 2 / TOGETHER).cast("int")
    dealt = members.join(members.groupBy("bucket").agg(parts.alias("parts")), "bucket")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = dealt.select("bucket", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("bucket", "doc_id", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    sets = _shingled(documents, members.select("doc_id"))
    return dealt.join(sets.dropDuplicates(["doc_id"]), "doc_id").groupBy("bucket", "row", "column").applyInArrow(join, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    `percent` / 100 or more; `component_id` is the smallest `doc_id` that links lead to, the
    document's own included. A text without words (null, empty, white space) has no shingle and
    no link; one with fewer than five words has its whole sequence as the only shingle.
    Repeated rows each get a row; columns other than `doc_id` and `text` are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(_sketched(documents), "near-duplicates")
    worded = sketched.filter("size > 0")
    classes = worded.groupBy("key1", "key2").agg(F.min("doc_id").alias("class"))
    own = materialize(worded.join(classes, F.col("doc_id") == F.col("class"), "left_semi").select("doc_id", "size", "sketch"), "near-duplicates")

    bands = _bands(own, band_size(percent / 100))
    shared = bands.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    members = materialize(bands.join(shared, "bucket"), "near-duplicates")
    ends = members.select("doc_id", F.explode(F.array("first", "last")).alias("end")).filter("doc_id <> end")
    pairs = ends.select(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b")).distinct()
    links = materialize(_confirmed(_likely(pairs, own, percent / 100), documents, percent), "near-duplicates")
    found = components(links)

    placed = members.filter("doc_id not in (first, last)").join(found, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    # Similar documents meet in several bands; buckets with the same members are compared once.
    split = split.filter("low < high").groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
    placed = materialize(placed.join(split, "bucket", "left_semi"), "near-duplicates")
    if not placed.isEmpty():
        more = _linked_in_buckets(placed.select("bucket", "doc_id"), documents, percent)
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    classes = classes.join(found, F.col("class") == F.col("node"), "left").select("key1", "key2", F.coalesce("component", "class").alias("component"))
    return (
        sketched.join(classes, ["key1", "key2"], "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
    )
