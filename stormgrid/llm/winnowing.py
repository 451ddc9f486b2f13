"""Fingerprints of whole texts by winnowing, with DataFrame functions alone.

Every run of K words is hashed. Of each window of W neighbouring hashes the smallest is kept,
the rightmost one on ties, with its position. Two texts that share any passage of
K + W - 1 words share a fingerprint hash, however different the rest is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K, W = 3, 5
PLACE_BITS = 24  # position of a hash within its text, modulo 2**24, so that the last minimum can be told apart


def fingerprint(text: Column) -> Column:
    """Array of (hash, position) structs, in order of position; empty for a text without words.

    A text of fewer than K words is hashed as a whole, and one with fewer than W hashes is a
    single window. Case and the kind of white space don't matter.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return _bound(words, _of_words)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` and the functions in it refer to it."""
    return F.transform(F.array(value), use)[0]


def _of_words(words: Column) -> Column:
    runs = F.greatest(F.size(words) - (K - 1), F.lit(1))
    # get() is null past the end, and hashing skips nulls: a short text is hashed whole.
    # The position goes into the low bits, upside down, so the smallest value is the rightmost minimum.
    low = (1 << PLACE_BITS) - 1

    def value(i: Column) -> Column:
        run = F.xxhash64(*(F.get(words, i + k) for k in range(K)))
        return run.bitwiseAND(F.lit(~low)).bitwiseOR(F.lit(low) - i.bitwiseAND(F.lit(low)))

    values = F.transform(F.sequence(F.lit(0), runs - 1), value)
    return F.when(F.size(words) > 0, _bound(values, _minima)).otherwise(F.array().cast("array<struct<hash:bigint,position:int>>"))


def _minima(values: Column) -> Column:
    low = (1 << PLACE_BITS) - 1
    windows = F.sequence(F.lit(0), F.greatest(F.size(values) - W, F.lit(0)))
    least = F.array_distinct(F.transform(windows, lambda i: F.least(F.get(values, i), *(F.get(values, i + k) for k in range(1, W)))))
    return F.transform(
        least, lambda v: F.struct(F.shiftright(v, PLACE_BITS).alias("hash"), (F.lit(low) - v.bitwiseAND(F.lit(low))).cast("int").alias("position"))
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    x, y = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    common = F.size(F.array_intersect(x, y))
    union = F.size(x) + F.size(y) - common
    return F.when(union > 0, common / union).otherwise(F.lit(1.0))


def as_text(found: Column) -> Column:
    """A fingerprint as text: hash in base 16 and position of each entry."""
    return F.array_join(F.transform(found, lambda x: F.concat(F.lower(F.hex(x["hash"].bitwiseAND(F.lit((1 << 40) - 1)))), F.lit("@"), x["position"])), " ")


def with_next(documents: DataFrame, column: str, rows: int = 4000, most_parts: int = 10_000) -> DataFrame:
    """`documents` with `next_<column>`: the column's value in the row that follows by ascending `doc_id`.

    The first row follows the last. Ids are cut into ranges of about `rows` documents, which are
    put in order apart; the first document of each range is also sent to the range before it.
    """
    parts = min(most_parts, max(1, documents.count() // rows))
    quantiles = F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts)
    least, cuts = documents.agg(F.min("doc_id"), quantiles).first()
    starts = sorted({least or 0, *(cuts or [])})
    bounds, doc = F.lit(starts).cast("array<bigint>"), F.col("doc_id")
    # Binary search for the last range that starts at or before the id.
    steps = F.array(*(F.lit(1 << k) for k in range(len(starts).bit_length() - 1, -1, -1)))
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= doc, at + step).otherwise(at))
    here = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("_part") - 1, F.lit(len(starts))).alias("part"), F.lit(True).alias("guest"))
    sent = F.when(F.get(bounds, F.col("_part")) == doc, F.array(here, before)).otherwise(F.array(here))
    dealt = documents.withColumn("_part", part).withColumn("_to", F.explode(sent)).withColumn("_part", F.col("_to.part"))
    order = Window.partitionBy("_part").orderBy("_to.guest", "doc_id")
    found = dealt.withColumn(f"next_{column}", F.lead(column).over(order)).filter(~F.col("_to.guest"))
    return found.drop("_part", "_to")
