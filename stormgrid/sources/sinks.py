"""Writers of output tables and a small commit log for jobs that resume after a stop."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    sort_by: list[str] | tuple = (),
    partition_by: list[str] | tuple = (),
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Write `df`, sorted by `sort_by` within each output partition.

    A sort by the partition columns and then `sort_by` range-partitions the rows, so each
    task writes a contiguous, ordered slice and only a few partition folders; with
    `mode='overwrite'` and partition columns, only the partitions present in `df` are
    replaced.
    """
    order = list(partition_by) + list(sort_by)
    out = df.orderBy(*order) if order else df
    w = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.save(path)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union all of frames aligned by column name, keeping duplicates; absent columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


class CommitLog:
    """Keys of finished steps of a job, stored as a Parquet table beside the job's output.

    A step's output is written first and its key appended after, so a key present means
    its output is complete. Spark's file commit protocol makes each append all or nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def committed(self) -> set[str]:
        try:
            rows = self.spark.read.parquet(self.path).select("step").distinct().collect()
        except AnalysisException:
            return set()
        return {r["step"] for r in rows}

    def numbers(self) -> dict[str, int]:
        """The number stored with each finished step."""
        try:
            return {r["step"]: r["rows"] for r in self.table().select("step", "rows").collect()}
        except AnalysisException:
            return {}

    def commit(self, step: str, rows: int | None = None) -> None:
        df = self.spark.createDataFrame([(step, rows)], "step string, rows long").withColumn(
            "committed_at", F.current_timestamp()
        )
        df.write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class BuildInterrupted(RuntimeError):
    """Raised when a job is asked to stop after a number of steps."""
