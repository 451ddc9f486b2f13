"""Small hand-worked cases whose results are worked out by hand, not by another engine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormgrid.functions import count_text_reason, damage_dollars, parse_storm_date, truncated_count, year_of_date_text
from stormgrid.operators import outages as O
from stormgrid.operators import stations as T
from stormgrid.operators import storms as S
from stormgrid.operators import weather as W

READINGS_SCHEMA = (
    "fips_code string, county string, state string, customers_out string, run_start_time timestamp_ntz, source_file string"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_outage_table_worked_case(spark):
    rows = [
        ("48001", "Alpha", "Texas", "100", ts("2021-02-15 00:00:00"), "outages_2021.csv"),
        ("48001", "Alpha", "Texas", "300", ts("2021-02-15 00:15:00"), "outages_2021.csv"),
        ("48001", "Alpha", "Texas", "NA", ts("2021-02-15 00:30:00"), "outages_2021.csv"),
        ("48001", "Alpha", "Texas", "0", ts("2021-02-16 23:45:00"), "outages_2021.csv"),
        ("48001", "Alpha", "Texas", "51", ts("2023-06-01 10:00:00"), "outages_2023.csv"),
        ("48003", "Beta", "Texas", "12.7", ts("2021-02-15 12:00:00"), "outages_2021.csv"),
        ("40001", "Gamma", "Oklahoma", "999", ts("2021-02-15 00:00:00"), "outages_2021.csv"),
    ]
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    customers = spark.createDataFrame([("48001", 1000)], "county_fips string, customers bigint")
    coverage = spark.createDataFrame([("1/1/21", "TX", 0.8, 0.85)], "year string, state string, min_pct_covered double, max_pct_covered double")
    table = O.build_outage_daily(readings, customers, coverage)
    assert table.count() == 2 * 3652
    got = {(r["fips_code"], str(r["date"])): r for r in table.where(F.col("date").isin(
        dt.date(2021, 2, 15), dt.date(2021, 2, 16), dt.date(2021, 2, 17), dt.date(2023, 6, 1))).collect()}
    a = got[("48001", "2021-02-15")]
    assert (a.max_customers_out, a.sum_customers_out, a.outage_intervals, a.outage_hours, a.outage_flag) == (300, 400, 3, 0.75, 1)
    assert a.total_customers_adj == 990.0 and a.outage_pct == pytest.approx(300 / 990)
    assert a.coverage_available == 1 and a.day_of_week == 0
    b = got[("48001", "2021-02-16")]
    assert (b.max_customers_out, b.outage_intervals, b.outage_hours, b.outage_flag, b.outage_pct) == (0, 1, 0.25, 0, 0.0)
    c = got[("48001", "2021-02-17")]
    assert (c.outage_intervals, c.outage_hours, c.day_of_week) == (0, 0.0, 2)
    d = got[("48001", "2023-06-01")]
    assert (d.max_customers_out, d.total_customers_adj, d.coverage_available, d.day_of_week) == (51, 1020.0, 0, 3)
    assert d.outage_pct == pytest.approx(0.05)
    e = got[("48003", "2021-02-15")]
    assert (e.max_customers_out, e.total_customers, e.outage_pct, e.coverage_available) == (12, None, 0.0, 1)


def test_growth_adjustment_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2014, 50), (2014, 150)], "year int, total_customers bigint")
    got = [r.total_customers_adj for r in O.adjust_customers_by_year(df).orderBy("total_customers").collect()]
    assert got == [44.0, 134.0]


def test_misspelt_file_used_only_when_the_correct_one_is_missing(spark):
    rows = [
        ("48001", "A", "Texas", "5", ts("2019-03-01 00:00:00"), "outages_2019.csv"),
        ("48001", "A", "Texas", "9", ts("2019-03-01 00:00:00"), "otuages_2019.csv"),  # stale copy, ignored
        ("48001", "A", "Texas", "7", ts("2021-03-01 00:00:00"), "otuages_2021.csv"),  # only spelling that exists
        ("48001", "A", "Texas", "8", ts("2024-01-01 00:00:00"), "outages_2024.csv"),  # outside the period
    ]
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    assert O.choose_outage_files(readings) == ["outages_2019.csv", "otuages_2021.csv"]
    sparse = O.outage_daily_sparse(readings).orderBy("date").collect()
    assert [(str(r.date), r.max_customers_out) for r in sparse] == [("2019-03-01", 5), ("2021-03-01", 7)]


def test_count_text_coercion_and_reasons(spark):
    vals = ["12", "12.7", "NA", "", " ", None, "abc", "-3.5", "007"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = df.select(truncated_count("c").alias("n"), count_text_reason("c").alias("r")).collect()
    assert [r.n for r in got] == [12, 12, 0, 0, 0, 0, 0, -3, 7]
    assert [r.r for r in got] == [None, "fraction", "missing", "missing", "missing", "missing", "invalid", "fraction", None]


def test_coverage_year_text(spark):
    vals = ["2019-01-01", "1/1/19", "1/1/2019", "2019-01-01 00:00:00", "junk", None]
    df = spark.createDataFrame([(v,) for v in vals], "y string")
    assert [r.y for r in df.select(year_of_date_text("y").alias("y")).collect()] == [2019, 2019, 2019, 2019, None, None]


def test_damage_text(spark):
    cases = [
        ("10.00K", 10_000.0), ("1.50M", 1_500_000.0), ("2B", 2e9), ("250", 250.0), ("1e3", 1000.0),
        ("-5K", -5000.0), (" 2.5K ", 2500.0), (None, 0.0), ("", 0.0), ("0.00K", 0.0), ("K", 0.0),
        ("5k", 0.0), ("1d", 0.0), ("1,000", 0.0), ("abc", 0.0), ("nan", 0.0), ("inf", 0.0),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.v for r in df.select(damage_dollars("t").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_storm_dates_two_digit_years(spark):
    vals = ["15-FEB-21 06:00:00", "7-OCT-14 9:15:00", "31-DEC-99 1:00:00", "1-JAN-68 0:00:00", "junk", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.d for r in df.select(parse_storm_date("t").alias("d")).collect()]
    assert got == [dt.date(2021, 2, 15), dt.date(2014, 10, 7), dt.date(1999, 12, 31), dt.date(2068, 1, 1), None, None]


def test_storm_worked_case(spark):
    f = "storm_details_d2021_c20220101.csv"
    cols = (
        "event_id bigint, state string, state_fips string, cz_type string, cz_fips string, begin_date_time string, "
        "event_type string, magnitude double, damage_property string, damage_crops string, injuries_direct string, "
        "deaths_direct string, event_narrative string, source_file string"
    )
    rows = [
        (1, "TEXAS", "48", "C", "1", "15-FEB-21 06:00:00", "Hail", 1.75, "10.00K", None, "1", None, "x", f),
        (2, "TEXAS", "48", "Z", "7", "15-FEB-21 07:00:00", "Ice Storm", None, "1.50M", None, "2", None, "x", f),
        (3, "TEXAS", "48", "C", "3", "16-FEB-21 08:00:00", "Drought", None, None, None, None, None, "x", f),
        (4, "TEXAS", "48", "Z", "99", "15-FEB-21 09:00:00", "Heat", None, "1K", None, "0", None, "x", f),
        (5, "TEXAS", "48", "M", "1", "15-FEB-21 09:00:00", "Waterspout", None, "1K", None, "0", None, "x", f),
        (6, "TEXAS", "48", "C", "1", "junk", "Tornado", None, "1B", None, "9", None, "x", f),
    ]
    events = spark.createDataFrame(rows, cols)
    xw_cols = "state string, zone string, cwa string, name string, state_zone string, county string, fips string, time_zone string, fe_area string, lat double, lon double"
    xw = spark.createDataFrame(
        [("TX", "007", "", "", "", "", "48001", "", "", 0.0, 0.0), ("TX", "7", "", "", "", "", "48003", "", "", 0.0, 0.0)], xw_cols
    )
    daily = {(r.fips_code, str(r.date)): r for r in S.build_storm_daily(events, xw).collect()}
    assert set(daily) == {("48001", "2021-02-15"), ("48003", "2021-02-15"), ("48003", "2021-02-16")}
    a = daily[("48001", "2021-02-15")]
    assert (a.hail, a.winter_storm, a.tornado, a.total_events, a.max_magnitude) == (1, 1, 0, 2, 1.75)
    assert (a.total_damage, a.total_injuries, a.any_storm) == (1_510_000.0, 3.0, 1)
    b = daily[("48003", "2021-02-15")]
    assert (b.winter_storm, b.total_events, b.max_magnitude, b.total_damage, b.total_injuries) == (1, 1, None, 1.5e6, 2.0)
    c = daily[("48003", "2021-02-16")]
    assert (c.other, c.total_events, c.total_damage, c.any_storm) == (1, 1, 0.0, 0)
    rejects = {r.event_id: r.reason for r in S.storm_event_rejects(events, xw).collect()}
    assert rejects == {4: "unmatched_zone", 5: "marine", 6: "bad_date"}


def test_station_mapping_worked_case(spark):
    cents = spark.createDataFrame(
        [("48001", "Alpha County", 30.0, -100.0), ("48003", "Beta County", 30.0, -98.0)],
        "fips_code string, county_name string, c_lat double, c_lon double",
    )
    pts = spark.createDataFrame(
        [("A", 30.0, -100.25), ("B", 30.0, -99.25), ("C", 30.5, -98.0)], "station_id string, lat double, lon double"
    )
    near = {r.station_id: (r.fips_code, r.distance_deg) for r in T.nearest_centroid(pts, cents).collect()}
    assert near == {"A": ("48001", 0.25), "B": ("48001", 0.75), "C": ("48003", 0.5)}
    lookups = spark.createDataFrame(
        [("A", 30.0, -100.25, "48001", "Alpha"), ("B", 30.0, -99.25, "48003", "Beta")],
        "station_id string, lat double, lon double, fips_code string, county_name string",
    )
    cmp = T.compare_station_mappings(T.primary_mapping(lookups), T.nearest_centroid(pts, cents))
    agg = T.mapping_agreement(cmp).collect()[0]
    assert (agg.stations, agg.disagreements, agg.agreement_pct) == (2, 1, 50.0)
    merged = {r.station_id: (r.fips_code, r.source) for r in T.merge_station_mappings(
        T.primary_mapping(lookups), T.nearest_centroid(pts, cents), "fcc", "centroid").collect()}
    assert merged == {"A": ("48001", "fcc"), "B": ("48003", "fcc"), "C": ("48003", "centroid")}
    rep = T.centroid_distance_report(T.nearest_centroid(pts, cents)).collect()[0]
    assert (rep.median_deg, rep.median_km, rep.far_stations) == (0.5, 55.5, 1)


def test_null_lookup_blocks_the_fallback(spark):
    lookups = spark.createDataFrame([("C", 30.5, -98.0, None, None)], "station_id string, lat double, lon double, fips_code string, county_name string")
    fallback = spark.createDataFrame([("C", 30.5, -98.0, "48003", "Beta County")], "station_id string, lat double, lon double, fips_code string, county_name string")
    rows = T.merge_station_mappings(T.primary_mapping(lookups), fallback, "fcc", "centroid").collect()
    assert [(r.fips_code, r.source) for r in rows] == [(None, "fcc")]


def test_weather_worked_case(spark):
    obs_cols = "station_id string, date string, element string, value double, m_flag string, q_flag string, s_flag string, obs_time string, line_no bigint"
    rows = [
        ("A", "20210215", "TMAX", 100.0, None, None, None, None, 1),
        ("A", "20210215", "TMAX", 900.0, None, None, None, None, 2),
        ("A", "20210215", "SNOW", 50.0, None, None, None, None, 3),
        ("B", "20210215", "TMAX", 200.0, None, "", None, None, 4),
        ("B", "20210215", "PRCP", 30.0, None, "X", None, None, 5),
        ("C", "20210215", "WT01", 1.0, None, None, None, None, 6),
        ("D", "20210215", "TMIN", None, None, None, None, None, 7),
    ]
    obs = spark.createDataFrame(rows, obs_cols)
    mapping = spark.createDataFrame([(s, "48001") for s in "ABCD"], "station_id string, fips_code string")
    out = W.build_weather_daily(obs, mapping).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.station_count, r.tmax, r.snow, r.tmin, r.prcp, r.snwd, r.awnd) == (2, 15.0, 50.0, None, None, None, None)


def test_first_value_wins_whatever_the_row_order(spark):
    obs_cols = "station_id string, date string, element string, value double, q_flag string, line_no bigint"
    rows = [("A", "20210215", "TMAX", 900.0, None, 9), ("A", "20210215", "TMAX", 100.0, None, 1)]
    obs = spark.createDataFrame(rows, obs_cols).repartition(2)
    mapping = spark.createDataFrame([("A", "48001")], "station_id string, fips_code string")
    assert W.station_day_weather(obs, mapping).collect()[0].tmax == 10.0
