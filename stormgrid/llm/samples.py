"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; the same on every run and partitioning."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(df: DataFrame, label: str, id_column: str, per_label: int, seed: int = 0) -> DataFrame:
    """About `per_label` rows of each label (all rows of a label that has fewer).

    Rows are kept whose hash lies below the share that gives that many rows, so no task ever
    gathers a label's rows; the counts vary by a few times the square root of `per_label`.
    Rows without a label are left out.
    """
    df = df.filter(F.col(label).isNotNull())
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == row[0], F.lit(min(1.0, per_label / row["n"]))).otherwise(share)
    position = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 40)) / float(1 << 40)
    return df.filter(position < share)
