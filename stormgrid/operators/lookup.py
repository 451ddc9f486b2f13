"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """`small` with a broadcast hint if it holds at most `max_rows` rows, else unchanged.

    Counting stops after `max_rows + 1` rows. A table above the bound joins by shuffle,
    where adaptive execution may still broadcast it if its measured size is small.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def single_rows(*frames: DataFrame) -> DataFrame:
    """Side by side columns of one-row aggregates, joined on a constant key."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")
