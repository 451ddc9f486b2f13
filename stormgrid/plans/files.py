"""The whole run from raw feed files to published CSV tables and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid import config
from stormgrid.operators import features as FE
from stormgrid.operators import outages as O
from stormgrid.operators import quality as Q
from stormgrid.operators import stations as T
from stormgrid.operators import storms as S
from stormgrid.operators import weather as W
from stormgrid.session import materialize
from stormgrid.sources import feeds
from stormgrid.sources.sinks import write_table

KEY_ORDER = ["fips_code", "date"]


def publish_csv(df: DataFrame, path: str, sort_by: list[str]) -> DataFrame:
    """Write a table as CSV with a header, in order, and read it back with the same columns."""
    write_table(df, path, sort_by=sort_by, fmt="csv")
    return df.sparkSession.read.schema(df.schema).options(header=True, escape='"', multiLine=True).csv(path)


def build_from_files(spark: SparkSession, raw_dir: str, out_dir: str, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
    """Build the four published tables from the files in `raw_dir` and join them for modelling.

    `raw_dir` holds the folders `outages`, `weather` and `storms` with yearly files, and
    `customers.csv`, `coverage.csv`, `centroids.csv`, `lookups.csv`, `stations.txt` and
    `zones.txt`. Each feed is read once and kept as Parquet for the steps that follow. A year
    without a file gives a warning. The tables and the rows read and kept per file are
    written under `out_dir`.
    """
    readings = materialize(feeds.scan_outage_files(spark, f"{raw_dir}/outages", years), "raw_outages")
    obs = materialize(feeds.scan_weather_files(spark, f"{raw_dir}/weather", years), "raw_weather")
    events = materialize(feeds.scan_storm_files(spark, f"{raw_dir}/storms", years), "raw_storms")
    catalog = feeds.scan_station_catalog(spark, f"{raw_dir}/stations.txt")
    centroids = feeds.scan_county_centroids(spark, f"{raw_dir}/centroids.csv")
    lookups = feeds.scan_station_lookups(spark, f"{raw_dir}/lookups.csv")
    crosswalk = feeds.scan_zone_crosswalk(spark, f"{raw_dir}/zones.txt")
    customers = feeds.scan_county_customers(spark, f"{raw_dir}/customers.csv")
    coverage = feeds.scan_coverage_history(spark, f"{raw_dir}/coverage.csv")

    mapping = T.build_station_county(lookups, catalog, obs, centroids, region, years)
    mapping = publish_csv(mapping, f"{out_dir}/station_county", ["station_id"])
    outage = publish_csv(O.build_outage_daily(readings, customers, coverage, region, years), f"{out_dir}/outage_daily", KEY_ORDER)
    weather = publish_csv(W.build_weather_daily(obs, mapping, years), f"{out_dir}/weather_daily", KEY_ORDER)
    storm = publish_csv(S.build_storm_daily(events, crosswalk, region, years), f"{out_dir}/storm_daily", KEY_ORDER)
    reports = {
        "outage_files": Q.outage_filter_retention(readings, O.choose_outage_files(readings, years), region),
        "weather_years": W.weather_filter_retention(obs, mapping, years=years),
        "storm_files": S.storm_filter_retention(events, region, years),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").option("header", True).csv(f"{out_dir}/reports/{name}")
    return FE.county_day_features(outage, weather, storm)
