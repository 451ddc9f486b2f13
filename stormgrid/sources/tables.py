"""The input tables, stored as one Parquet data set per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "outage_readings",
    "county_customers",
    "coverage_history",
    "county_centroids",
    "county_boundaries",
    "station_catalog",
    "station_lookups",
    "weather_obs",
    "zone_crosswalk",
    "storm_events",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; Parquet keeps pushdown of filters and pruning of columns to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
