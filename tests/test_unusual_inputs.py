"""Inputs that are rare but plausible: far points, huge counts, odd white space, files without
rows of the state, batches without kept rows, and files that arrive out of order."""

import math
import random

from pyspark.sql import functions as F

from conftest import data_dir
from stormgrid.functions.parsing import count_text_reason, truncated_count
from stormgrid.operators import stations as T
from stormgrid.operators import storms as S
from stormgrid.plans import pipelines as P
from stormgrid.session import new_work_dir
from stormgrid.sources import feeds
from stormgrid.sources.tables import Tables
from stormgrid.streaming import rollups as R

READING = "fips_code string, county string, state string, customers_out string, run_start_time timestamp_ntz, source_file string"


def readings(spark, rows):
    rows = [(f, c, s, n, at, file) for f, c, s, n, at, file in rows]
    return spark.createDataFrame(rows, READING.replace("timestamp_ntz", "string")).withColumn("run_start_time", F.col("run_start_time").cast("timestamp_ntz"))


def test_nearest_centroid_of_far_points_with_small_cells(spark):
    rng = random.Random(1)
    cents = [(f"48{i:03d}", f"County {i}", rng.uniform(25, 36), rng.uniform(-106, -93)) for i in range(60)]
    points = [(f"S{i}", rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(20)] + [("N", 30.0, -100.0)]
    found = T.nearest_centroid(
        spark.createDataFrame(points, "station_id string, lat double, lon double"),
        spark.createDataFrame(cents, "fips_code string, county_name string, c_lat double, c_lon double"),
        cell_deg=0.05,
    )
    expected = {s: min((math.hypot(lat - y, lon - x), f) for f, _, y, x in cents)[1] for s, lat, lon in points}
    assert {r.station_id: r.fips_code for r in found.collect()} == expected


def test_huge_counts_and_white_space(spark):
    texts = ["1e30", "-1e30", "12", "12\n", "\t", " 7 ", "3.5", "NA", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    got = df.select(truncated_count("t").alias("n"), count_text_reason("t").alias("why")).collect()
    assert [r.n for r in got] == [0, 0, 12, 0, 0, 7, 3, 0, 0]
    assert [r.why for r in got] == ["fraction", "fraction", None, "fraction", "missing", "fraction", "fraction", "missing", "missing"]


def test_restart_without_readings_of_the_state(spark):
    t = Tables(spark, data_dir("sf0.001"))
    other = readings(spark, [("40001", "Gamma", "Oklahoma", "9", "2021-02-15 00:00:00", "outages_2021.csv")])
    assert P.build_outage_daily_by_year(other, t.county_customers, t.coverage_history, new_work_dir(spark, "test_no_state")).count() == 0


def _stream(spark, folder, batches, start):
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(f"{folder}/in/{i}")
        start(spark.readStream.schema(batch.schema).parquet(f"{folder}/in/*")).awaitTermination()


def test_outage_stream_prefers_the_correct_file_whatever_its_states(spark, scratch):
    rows = [
        ("48001", "Alpha", "Texas", "5", "2021-02-15 00:00:00", "otuages_2021.csv"),
        ("40001", "Gamma", "Oklahoma", "9", "2021-02-15 00:00:00", "outages_2021.csv"),
        ("48001", "Alpha", "Texas", "7", "2020-02-15 00:00:00", "outages_2020.csv"),
    ]
    work = f"{scratch}/outage-stream"
    _stream(spark, work, [readings(spark, [r]) for r in rows], lambda s: R.outage_rollup_stream(s, f"{work}/log", f"{work}/state"))
    assert [(r.fips_code, str(r.date), r.max_customers_out) for r in R.outage_rollup_table(spark, f"{work}/log").collect()] == [("48001", "2020-02-15", 7)]


def test_weather_stream_starts_with_a_batch_without_kept_rows(spark, scratch):
    columns = "station_id string, date string, element string, value double, m_flag string, q_flag string, s_flag string, obs_time string, line_no long"
    batches = [
        [("A", "20210215", "WT01", 1.0, "", "", "", "", 1)],
        [("A", "20210215", "TMAX", 900.0, "", "", "", "", 5), ("A", "20210215", "TMAX", 100.0, "", None, "", "", 2)],
        [("B", "20210215", "TMAX", 200.0, "", "", "", "", 9)],
    ]
    mapping = spark.createDataFrame([("A", "48001"), ("B", "48001")], "station_id string, fips_code string")
    work = f"{scratch}/weather-stream"
    _stream(spark, work, [spark.createDataFrame(b, columns) for b in batches], lambda s: R.weather_daily_stream(s, mapping, work, f"{work}/state"))
    assert [(r.fips_code, r.station_count, r.tmax) for r in R.weather_daily_table(spark, work).collect()] == [("48001", 2, 15.0)]


def test_every_state_event_is_in_the_daily_table_or_among_the_rejects(spark):
    t = Tables(spark, data_dir("odd"))
    located = S.storm_events_by_county(t.storm_events, t.zone_crosswalk).where("date is not null")
    daily = S.build_storm_daily(t.storm_events, t.zone_crosswalk)
    missing = located.join(daily, located.fips_code.eqNullSafe(daily.fips_code) & (located.date == daily.date), "left_anti")
    assert missing.count() == 0
    rejected = S.storm_event_rejects(t.storm_events, t.zone_crosswalk).select("event_id").distinct()
    assert S.select_region_events(t.storm_events).join(located, "event_id", "left_anti").join(rejected, "event_id", "left_anti").count() == 0


def test_an_event_file_that_sorts_between_merged_ones(spark):
    events = Tables(spark, data_dir("odd")).storm_events
    files = sorted(r.source_file for r in S.select_event_files(events).select("source_file").distinct().collect())[:3]
    work = new_work_dir(spark, "test_late_file")
    P.load_event_files(events.where(F.col("source_file").isin(files[0], files[2])), work)
    late = P.load_event_files(events.where(F.col("source_file").isin(files)), work)
    expected = S.latest_event_revision(events.where(F.col("source_file").isin(files)))
    assert sorted(late.select("event_id", "source_file").collect()) == sorted(expected.select("event_id", "source_file").collect())


def test_line_numbers_are_unique_over_several_part_files(spark, scratch):
    obs = Tables(spark, data_dir("sf0.001")).weather_obs.where("date like '2020%'").drop("line_no")
    obs.repartition(3).write.csv(f"{scratch}/parts/2020.csv")
    found = feeds.scan_weather_files(spark, f"{scratch}/parts", years=[2020])
    assert found.count() == found.select("line_no").distinct().count() == obs.count()


def test_weather_pivot_is_a_hash_aggregate(spark):
    from stormgrid.queries import weather

    plan = weather.weather_daily(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
