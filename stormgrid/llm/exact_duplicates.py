"""Exact duplicates by an exchange of compressed fingerprints.

Only texts that may have a copy are shuffled; the others are cleared by a few bits each:

1. Tasks hash the texts they read and send every owner of a range of fingerprints the distinct
   ones of that range, sorted and Golomb-coded.
2. An owner decodes the messages of all tasks and answers each with a bitmap of the fingerprints
   that another message has too.
3. Texts with a marked fingerprint, or one that repeats within its own message, are compared byte
   by byte. Fingerprints are short, so some of these suspects turn out to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgrid.operators.lookup import bounded_broadcast
from stormgrid.session import materialize

SPARE_BITS = 10  # a unique text is suspected about once in 2**SPARE_BITS
OWNER_ROWS = 2_000_000  # documents whose fingerprints one owner gets, on average
MESSAGE_ROWS = 1 << 18  # documents that a task handles at a time
HOT = 100_000  # copies from which a text is looked up apart; there are at most rows / HOT such texts
MOST_BROADCAST = 1_000_000  # ids of suspects up to which they are broadcast


def golomb_encode(values: np.ndarray) -> tuple[bytes, int]:
    """Ascending distinct values as gaps in a Golomb code with a power of two, and its exponent.

    The quotients come first, in unary, and the remainders after them, so that numpy can decode
    all at once.
    """
    gaps = np.diff(values, prepend=0)
    shift = max(0, int(np.log2(max(1.0, float(gaps.mean()))))) if len(gaps) else 0
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(np.concatenate((unary, rest.ravel().astype(np.uint8)))).tobytes(), shift


def golomb_decode(code: bytes, shift: int, count: int) -> np.ndarray:
    """The `count` values of `golomb_encode`."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]
    start = int(ends[-1]) + 1 if count else 0
    rest = bits[start : start + count * shift].reshape(count, shift).astype(np.int64)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << shift) + (rest << np.arange(shift)).sum(1))


def normalised(text: Column) -> Column:
    """The text with each run of white space (space and the control characters 9 to 13) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _messages(hashed: DataFrame, owner_bits: int, bits: int) -> DataFrame:
    """One row for each message: what its owner needs, and the documents that it is about."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, nth = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= MESSAGE_ROWS:
                yield from packed(pa.Table.from_batches(held), nth)
                held, rows, nth = [], 0, nth + 1
        if rows:
            yield from packed(pa.Table.from_batches(held), nth)

    def packed(table: pa.Table, sender: int) -> Iterator[pa.RecordBatch]:
        table = table.sort_by("fingerprint").combine_chunks()
        marks = table.column("fingerprint").to_numpy()
        owners = marks >> (bits - owner_bits)
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(marks))):
            distinct, place, copies = np.unique(marks[a:b], return_inverse=True, return_counts=True)
            code, shift = golomb_encode(distinct - (owners[a] << (bits - owner_bits)))
            part = table.slice(a, b - a)
            docs = [part.column(c).combine_chunks() for c in ("doc_id", "digest")] + [pa.array(place.astype(np.int32)), pa.array(copies[place] > 1)]
            lists = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), x) for x in docs]
            head = [pa.array([x], kind) for x, kind in ((owners[a], pa.int64()), (sender, pa.int64()), (len(distinct), pa.int64()), (shift, pa.int32()), (code, pa.binary()))]
            yield pa.RecordBatch.from_arrays(head + lists, names)

    names = ["owner", "sender", "count", "shift", "code", "doc_id", "digest", "place", "repeated"]
    kinds = "owner long, sender long, count long, shift int, code binary, doc_id array<long>, digest array<binary>, place array<int>, repeated array<boolean>"
    return hashed.mapInArrow(send, kinds)


def _answers(messages: DataFrame) -> DataFrame:
    """For each message the bitmap of its fingerprints that another message to the same owner has."""

    def answer(table: pa.Table) -> pa.Table:
        heads = table.to_pylist()
        found = [golomb_decode(m["code"], m["shift"], m["count"]) for m in heads]
        _, place, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        shared = np.split(count[place] > 1, np.cumsum([len(x) for x in found])[:-1])
        return pa.table({"owner": table.column("owner"), "sender": table.column("sender"), "bitmap": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())})

    return messages.select("owner", "sender", "count", "shift", "code").groupBy("owner").applyInArrow(answer, "owner long, sender long, bitmap binary")


def _marked(messages: DataFrame) -> DataFrame:
    """`doc_id`, `digest` and `suspect` of every document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, digests, place, repeated = (batch.column(c)[row].values for c in ("doc_id", "digest", "place", "repeated"))
                shared = np.unpackbits(np.frombuffer(batch.column("bitmap")[row].as_buffer(), np.uint8)).astype(bool)
                suspect = shared[place.to_numpy()] | repeated.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([docs, digests, pa.array(suspect)], ["doc_id", "digest", "suspect"])

    joined = messages.select("owner", "sender", "doc_id", "digest", "place", "repeated").join(_answers(messages), ["owner", "sender"])
    return joined.drop("owner", "sender").mapInArrow(mark, "doc_id long, digest binary, suspect boolean")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """`doc_id`, `keep_id`, `group_size` and `digest` (SHA-256 of the normalised text) of every row.

    Texts are equal if they are the same after `normalised`; null counts as empty. `keep_id` is
    the smallest `doc_id` with an equal text, and `group_size` the number of rows with one.
    Repeated rows count each. A null `doc_id` is kept in the result, but is a `keep_id` only if
    no row of its group has another. Columns other than `doc_id` and `text` are not read, and an
    empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    rows = documents.count()
    owner_bits = int(np.ceil(np.log2(max(1, rows / OWNER_ROWS))))
    bits = min(62, int(rows).bit_length() + SPARE_BITS)
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - bits)
    hashed = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), fingerprint.alias("fingerprint"))
    messages = materialize(_messages(hashed, owner_bits, bits), "exact-duplicates")
    marked = materialize(_marked(messages), "exact-duplicates")

    suspects = marked.filter("suspect").select("doc_id", "digest")
    asked = bounded_broadcast(suspects.select(F.col("doc_id").alias("asked")), MOST_BROADCAST)
    # Grouping by the whole text is the comparison of bytes; each task first joins its own copies.
    groups = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("asked")), "left_semi").groupBy("text")
    groups = groups.agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups.select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"), "exact-duplicates")

    hot = F.broadcast(groups.filter(F.col("group_size") >= HOT))
    found = suspects.join(hot, "digest").unionByName(
        suspects.join(hot, "digest", "left_anti").join(bounded_broadcast(groups.filter(F.col("group_size") < HOT), MOST_BROADCAST), "digest")
    )
    alone = marked.filter("not suspect").select("digest", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return found.unionByName(alone).select("doc_id", "keep_id", "group_size", "digest")
