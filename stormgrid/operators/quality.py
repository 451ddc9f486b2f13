"""Data-quality figures of the inputs and the daily tables, each returned as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators.lookup import single_rows


def table_profile(df: DataFrame, key=("fips_code", "date"), date_col: str = "date") -> DataFrame:
    """One row per column (in schema order): its non-null count, with the table's rows,
    distinct keys and date range repeated on every row. One aggregation for the counts
    and one for the distinct keys."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(date_col).alias("_min"),
        F.max(date_col).alias("_max"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    keys = df.select(*key).distinct().agg(F.count(F.lit(1)).alias("_keys"))
    both = single_rows(counts, keys)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("non_null")
            )
            for i, c in enumerate(cols)
        ]
    )
    return both.select(F.inline(per_col), "_rows", "_keys", "_min", "_max").select(
        "column_name",
        "position",
        "non_null",
        F.col("_rows").alias("rows"),
        F.col("_keys").alias("distinct_keys"),
        F.col("_min").alias("min_date"),
        F.col("_max").alias("max_date"),
    )


def outage_filter_retention(readings: DataFrame, files: list[str], region=config.HOME) -> DataFrame:
    """Per chosen yearly file: rows read and rows kept by the state filter."""
    r = readings.where(F.col("source_file").isin(list(files)))
    return r.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("state") == F.lit(region.name)).alias("rows_kept")
    ).select(
        F.regexp_extract("source_file", r"([0-9]{4})", 1).cast("int").alias("year"), "source_file", "rows_read", "rows_kept"
    )


def enrichment_match_report(daily: DataFrame) -> DataFrame:
    """Per year: county-days, those with a customer count, the match percentage, and coverage."""
    return daily.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("total_customers").alias("matched"),
        (F.lit(100.0) * F.count("total_customers") / F.count(F.lit(1))).alias("match_pct"),
        F.max("coverage_available").alias("coverage_available"),
    )
