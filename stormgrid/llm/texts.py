"""Arrow string columns as flat byte arrays, so that numpy handles whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text handled at a time. It bounds the memory of the numpy steps, which need some
# tens of bytes per byte of text; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000
WORDS = 1 << 18  # of 64 bits, in a map of the ids that a table may hold


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batch` in order, cut into batches of about `most_bytes` of text each."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(a, b - a)


def flat(texts: pa.Array, gap: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts with `gap` spaces around each, and where each text starts and ends.

    A null text counts as empty.
    """
    texts, space = pc.fill_null(texts, ""), " " * gap
    data = np.frombuffer((space + space.join(texts.to_pylist()) + space).encode(), np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + gap)
    return data, ends - sizes, ends


def with_text_columns(documents: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], added: str, column: str = "text", keep: bool = True) -> DataFrame:
    """`documents` with the columns that `compute` derives from the whole texts of `column`.

    `added` is the new columns' schema; they replace columns of the same names. Without `keep`
    the text itself is left out. Each row is handled where it is read, so nothing is shuffled.
    """
    new = T.StructType.fromDDL(added)
    given = documents.drop(*(c for c in new.names if c != column))
    kept = [c for c in given.columns if keep or c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, column):
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + compute(batch.column(column)), kept + new.names)

    return given.mapInArrow(run, T.StructType([given.schema[c] for c in kept] + new.fields))


def _place(column: str) -> tuple[Column, Column]:
    """The word and the bit that stand for an id."""
    hashed = F.xxhash64(F.col(column).cast("long"))
    return F.pmod(hashed, F.lit(WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))


def _marked(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """`documents` with `_maybe`: false only where `ids` lacks the `doc_id`.

    The map of ids has a bounded size and goes to the texts, so texts that it rules out needn't be shuffled.
    """
    word, bit = _place("doc_id")
    bits = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = documents.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")  # at most WORDS rows
    return marked.withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits")


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `documents` whose `doc_id` is in `ids`; of the texts, little more than those are shuffled."""
    return _marked(documents, ids).filter("_maybe").join(ids, "doc_id", "left_semi").select(*documents.columns)


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `documents` whose `doc_id` is not in `ids`; of the texts, little more than the others are shuffled."""
    marked = _marked(documents, ids)
    unsure = marked.filter("_maybe").join(ids, "doc_id", "left_anti")
    return marked.filter("not _maybe").select(*documents.columns).union(unsure.select(*documents.columns))
