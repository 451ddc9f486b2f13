"""Jobs that build and write the daily tables.

Each stage writes its table before the next one reads it back, so later stages start from
materialised data: a lost executor recomputes from the written table, not from the raw
feeds. Stages and years are recorded in a commit log, so a stopped run resumes at the
first unfinished step, and a step that was cut short is replaced, never appended to.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators import analysis as A
from stormgrid.operators import features as FE
from stormgrid.operators import outages as O
from stormgrid.operators import quality as Q
from stormgrid.operators import spatial as G
from stormgrid.operators import stations as T
from stormgrid.operators import storms as S
from stormgrid.operators import weather as W
from stormgrid.sources.sinks import BuildInterrupted, CommitLog, write_table
from stormgrid.session import materialize
from stormgrid.sources.tables import Tables

log = logging.getLogger(__name__)

KEY_ORDER = ["fips_code", "date"]


def _stop_check(done_now: int, stop_after: int | None) -> None:
    if stop_after is not None and done_now >= stop_after:
        raise BuildInterrupted(f"stopped after {done_now} steps")


def build_outage_daily_by_year(
    readings: DataFrame,
    customers: DataFrame,
    coverage: DataFrame,
    work_dir: str,
    region: config.Region = config.HOME,
    years=config.YEARS,
    stop_after: int | None = None,
) -> DataFrame:
    """The dense outage table, built one yearly file at a time.

    Each year's file is rolled up to partial county-day measures (peak, sum, count),
    which merge exactly across files: a reading that arrived late in the next year's file
    lands on its own day. A finished year is written into its own partition, replaced
    whole on a rerun, and then committed. When every year is committed, the partials are
    merged, densified over every county ever seen (so a county first seen late still has
    all earlier days) and written sorted by code and date.

    `stop_after` stops the run after that many newly committed steps, to exercise resuming.
    """
    spark = readings.sparkSession
    commits = CommitLog(spark, f"{work_dir}/_commits")
    partials_path = f"{work_dir}/partials"
    final_path = f"{work_dir}/outage_daily"
    done = commits.committed()
    chosen = sorted((r["year"], r["source_file"]) for r in O.outage_file_choice(readings, years).collect())
    missing = sorted(set(years) - {y for y, _ in chosen})
    if missing:
        log.warning("no outage file for years %s", missing)
    steps = 0
    for year, source_file in chosen:
        step = f"year={year}"
        if step in done:
            continue
        part = O.clean_readings(
            O.filter_region(O.select_outage_files(readings, [source_file]), "state", equals=region.name)
        )
        rollup = O.outage_daily_rollup(part).withColumn("file_year", F.lit(year))
        write_table(rollup, partials_path, partition_by=["file_year"])
        commits.commit(step)
        steps += 1
        _stop_check(steps, stop_after)
    if "final" not in done:
        years_done = [y for y, _ in chosen]
        partial_schema = "fips_code string, county string, date date, max_customers_out long, sum_customers_out long, outage_intervals long, file_year int"
        parts = spark.createDataFrame([], partial_schema)
        if years_done:  # the schema is stated because no year may have a reading of the state
            parts = spark.read.schema(partial_schema).parquet(partials_path).where(F.col("file_year").isin(years_done))
        daily = parts.groupBy("fips_code", "county", "date").agg(
            F.max("max_customers_out").alias("max_customers_out"),
            F.sum("sum_customers_out").alias("sum_customers_out"),
            F.sum("outage_intervals").alias("outage_intervals"),
        )
        table = O.outage_daily_from_rollup(daily, customers, coverage, years, region)
        write_table(table, final_path, sort_by=KEY_ORDER)
        commits.commit("final")
    return spark.read.parquet(final_path).select(*O.OUTAGE_DAILY_COLUMNS)


STAGES = ("station_county", "outage_daily", "weather_daily", "storm_daily", "county_day_features", "reports")


def _reports(spark: SparkSession, t: Tables, path: dict, region, years) -> dict[str, DataFrame]:
    """Data-quality reports and rejected rows of a build, computed from the written tables
    where they exist and from the inputs otherwise."""
    outage = spark.read.parquet(path["outage_daily"])
    weather = spark.read.parquet(path["weather_daily"])
    storm = spark.read.parquet(path["storm_daily"])
    mapping = spark.read.parquet(path["station_county"])
    readings = t.outage_readings
    files = O.choose_outage_files(readings, years)
    active = materialize(T.active_stations(t.station_catalog, t.weather_obs, region, years), "active_stations")  # reports read it too
    compared = T.compare_station_mappings(
        T.primary_mapping(t.station_lookups), T.nearest_centroid(active, T.region_centroids(t.county_centroids, region))
    )
    located = G.locate_points_in_counties(active, t.county_boundaries)
    return {
        "outage_filter_retention": Q.outage_filter_retention(readings, files, region),
        "outage_reading_rejects": O.reading_rejects(O.select_outage_files(readings, files)),
        "enrichment_match_report": Q.enrichment_match_report(outage),
        "outage_daily_profile": Q.table_profile(outage),
        "outage_daily_preview": A.sorted_preview(outage, KEY_ORDER, 20),
        "mapping_source_report": T.mapping_source_report(mapping),
        "station_county_by_boundary": G.map_by_boundary(active, located, T.region_centroids(t.county_centroids, region)),
        "station_mapping_agreement": T.mapping_agreement(compared),
        "station_mapping_disagreements": compared.where(F.col("agree") == 0),
        "unlocated_stations": G.unlocated_points(active, located),
        "weather_filter_retention": W.weather_filter_retention(t.weather_obs, mapping, years=years),
        "weather_completeness": W.weather_completeness(weather),
        "weather_daily_profile": Q.table_profile(weather),
        "storm_filter_retention": S.storm_filter_retention(t.storm_events, region, years),
        "storm_event_rejects": S.storm_event_rejects(t.storm_events, t.zone_crosswalk, region, years),
        "zone_mapping_report": S.zone_mapping_report(t.storm_events, t.zone_crosswalk, region, years),
        "storm_category_coverage": S.storm_category_coverage(storm),
        "storm_daily_profile": Q.table_profile(storm),
    }


def build_all_daily_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    region: config.Region = config.HOME,
    years=config.YEARS,
    stop_after: int | None = None,
) -> DataFrame:
    """Station mapping, then the outage, weather and storm tables, then the feature table.

    Every stage is written under `work_dir` and committed; a rerun with the same
    `work_dir` skips committed stages and reads their tables back. The outage stage
    resumes by year inside itself. A last stage writes the outage table of every state, and the
    data-quality reports, the outline-based station mapping and the rejected rows under
    `work_dir/reports`. Returns the feature table as written,
    partitioned by year.
    """
    t = Tables(spark, data_dir)
    commits = CommitLog(spark, f"{work_dir}/_stages")
    done = commits.committed()
    path = {s: f"{work_dir}/{s}" for s in STAGES}
    path["outage_daily"] = f"{work_dir}/outage_build/outage_daily"
    steps = 0

    def finish(stage: str) -> None:
        nonlocal steps
        commits.commit(stage)
        steps += 1
        _stop_check(steps, stop_after)

    if "station_county" not in done:
        mapping = T.build_station_county(t.station_lookups, t.station_catalog, t.weather_obs, t.county_centroids, region, years)
        write_table(mapping, path["station_county"], sort_by=["station_id"])
        finish("station_county")
    if "outage_daily" not in done:
        build_outage_daily_by_year(
            t.outage_readings, t.county_customers, t.coverage_history, f"{work_dir}/outage_build", region, years
        )
        finish("outage_daily")
    if "weather_daily" not in done:
        mapping = spark.read.parquet(path["station_county"])
        write_table(W.build_weather_daily(t.weather_obs, mapping, years), path["weather_daily"], sort_by=KEY_ORDER)
        finish("weather_daily")
    if "storm_daily" not in done:
        write_table(S.build_storm_daily(t.storm_events, t.zone_crosswalk, region, years), path["storm_daily"], sort_by=KEY_ORDER)
        finish("storm_daily")
    if "county_day_features" not in done:
        feats = FE.county_day_features(
            spark.read.parquet(path["outage_daily"]),
            spark.read.parquet(path["weather_daily"]),
            spark.read.parquet(path["storm_daily"]),
        )
        write_table(feats, path["county_day_features"], sort_by=KEY_ORDER, partition_by=["year"])
        finish("county_day_features")
    if "reports" not in done:
        every_state = O.build_outage_daily_all_states(t.outage_readings, t.county_customers, years)
        write_outage_daily_all_states(every_state, f"{work_dir}/outage_daily_all_states")
        for name, report in _reports(spark, t, path, region, years).items():
            report.write.mode("overwrite").parquet(f"{work_dir}/reports/{name}")
        matched = spark.read.parquet(f"{work_dir}/reports/enrichment_match_report").orderBy("year").collect()
        for r in matched:
            log.info("year %s: %.1f%% of county-days matched a customer count; coverage %s", r.year, r.match_pct, r.coverage_available)
        finish("reports")
    return spark.read.parquet(path["county_day_features"]).select(*FE.FEATURE_COLUMNS)


def write_outage_daily_all_states(df: DataFrame, path: str) -> None:
    """The all-states table partitioned by state and year."""
    write_table(df.withColumn("year", F.year("date")), path, sort_by=KEY_ORDER, partition_by=["state", "year"])


def merge_event_revisions(current: DataFrame | None, incoming: DataFrame, years=config.YEARS) -> DataFrame:
    """Upsert of one storm file into the events table: per event id, the row of the newest
    revision wins, whichever of the two it comes from."""
    both = incoming if current is None else current.unionByName(incoming)
    return S.latest_event_revision(both, years)


def load_event_files(
    events: DataFrame, work_dir: str, order: list[str] | None = None, years=config.YEARS, stop_after: int | None = None
) -> DataFrame:
    """Merge the storm files into the events table one file at a time, in `order` (by name if
    not given); every merge writes a new version of the table and is committed with its
    version number, so a rerun goes on from the newest version, whichever files have come
    since. The result does not depend on the order.
    """
    spark = events.sparkSession
    commits = CommitLog(spark, f"{work_dir}/_merged")
    files = order or sorted(r["source_file"] for r in S.select_event_files(events, years).select("source_file").distinct().collect())
    versions = commits.numbers()
    version = max(versions.values(), default=-1)
    current = spark.read.parquet(f"{work_dir}/events/v{version:05d}") if versions else None
    steps = 0
    for f in files:
        if f"file={f}" in versions:
            continue
        version += 1
        path = f"{work_dir}/events/v{version:05d}"
        merged = merge_event_revisions(current, events.where(F.col("source_file") == f), years)
        merged.write.mode("overwrite").parquet(path)
        commits.commit(f"file={f}", version)
        current = spark.read.parquet(path)
        steps += 1
        _stop_check(steps, stop_after)
    if current is None:
        return S.latest_event_revision(events.limit(0), years)
    return current.select(*S.EVENT_COLUMNS)
