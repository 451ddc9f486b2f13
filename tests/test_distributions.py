"""Quantiles, histograms, box figures, sampling and approximate answers."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stormgrid.operators import analysis as A
from stormgrid.operators import stations as T
from stormgrid.operators.stats import box_stats, histogram, ranked_medians


def outage_rows(spark, hours, year=2021):
    start = dt.date(year, 1, 1)
    return spark.createDataFrame(
        [("48001", "A", start + dt.timedelta(days=i), year, 1, h, 10 + i, 20 + i) for i, h in enumerate(hours)],
        "fips_code string, county string, date date, year int, outage_flag int, outage_hours double, "
        "max_customers_out bigint, sum_customers_out bigint",
    )


def test_duration_statistics(spark):
    r = A.outage_duration_stats(outage_rows(spark, [1.0, 2.0, 3.0, 10.0])).collect()[0]
    assert (r.outage_days, r.median_hours, r.mean_hours, r.p75_hours, r.max_hours) == (4, 2.5, 4.0, 4.75, 10.0)
    assert r.p90_hours == pytest.approx(7.9)


def test_duration_statistics_empty(spark):
    r = A.outage_duration_stats(outage_rows(spark, [1.0]).where("false")).collect()[0]
    assert r.outage_days == 0 and r.median_hours is None and r.max_hours is None


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0]], "v double")
    rows = histogram(df, "v", 3).orderBy("bin").collect()
    assert [(r.lower, r.upper) for r in rows] == [(1.0, 4.0), (4.0, 7.0), (7.0, 10.0)]
    assert [r["count"] for r in rows] == [3, 0, 1]


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = histogram(df, "v", 50).orderBy("bin").collect()
    assert len(rows) == 50 and rows[0].lower == 4.5 and rows[-1].upper == 5.5
    assert sum(r["count"] for r in rows) == 2
    assert histogram(df.where("false"), "v", 50).count() == 0


def test_histogram_counts_add_up_on_random_values(spark):
    rnd = random.Random(3)
    vals = [round(rnd.uniform(0, 30), 2) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = histogram(df, "v", 50).collect()
    assert sum(r["count"] for r in rows) == len(vals)
    for r in rows:
        inside = [v for v in vals if r.lower <= v < r.upper or (r.bin == 49 and v == r.upper)]
        assert r["count"] == len(inside)


def test_box_figures(spark):
    df = outage_rows(spark, [1.0, 2.0, 3.0, 10.0])
    r = box_stats(df, "outage_hours", "year").collect()[0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == (1.75, 2.5, 4.75, 1.0, 4.75)


def test_sample_is_exact_size_repeatable_and_partition_free(spark):
    df = outage_rows(spark, [float(i % 24) for i in range(5000)])
    a = A.sample_outage_days(df, 300, seed=42)
    b = A.sample_outage_days(df.repartition(7), 300, seed=42)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert len(ra) == 300 and ra == rb
    assert len(set(ra)) == 300
    assert A.sample_outage_days(df, 10_000, seed=42).count() == 5000
    c = sorted(map(tuple, A.sample_outage_days(df, 300, seed=7).collect()))
    assert c != ra


def _rank_ok(values, v, p, tol=0.01):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= tol * n


def test_approximate_quantiles_within_rank_error(spark):
    rnd = random.Random(11)
    hours = [rnd.choice([0.25 * k for k in range(1, 97)]) for _ in range(20_000)]
    r = A.outage_duration_quantiles_approx(outage_rows(spark, hours)).collect()[0]
    assert r.n == len(hours)
    for p, v in ((0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
        assert _rank_ok(hours, v, p)


def test_approximate_distinct_stations(spark):
    ids = [f"ST{i:06d}" for i in range(30_000)]
    rows = [(s, f"{2014 + i % 10}0101", "TMAX") for i, s in enumerate(ids)] + [(ids[0], "20140101", "TMIN")] * 5
    obs = spark.createDataFrame(rows, "station_id string, date string, element string")
    got = {r.year: (r.rows, r.stations) for r in T.active_stations_approx(obs).collect()}
    for year in range(2014, 2024):
        true = 3000
        assert got[year][1] == pytest.approx(true, rel=0.03)
    assert got[2014][0] == 3005


def test_period_summary_peak_date_is_earliest(spark):
    df = spark.createDataFrame(
        [("48001", "A", d, m, 1, 0.0, 10) for d, m in (("2022-01-26", 5), ("2022-01-27", 9), ("2022-01-28", 9))],
        "fips_code string, county string, date string, max_customers_out bigint, outage_flag int, outage_pct double, sum_customers_out bigint",
    ).withColumn("date", F.to_date("date"))
    r = A.period_outage_summary(df, "2022-01-25", "2022-02-10").collect()[0]
    assert (r.days, r.peak_customers_out, str(r.peak_date), r.customer_hours) == (3, 9, "2022-01-27", 7.5)


def test_ranked_medians_equal_percentiles(spark):
    rows = [(i % 3, float((i * 7919) % 1000) / 7, None if i % 3 == 2 else float(i % 4)) for i in range(1000)] + [(5, None, None), (6, 2.0, 1.0)]
    values = spark.createDataFrame(rows, "g int, a double, b double").repartition(6)
    columns = {"a_median": F.col("a"), "b_median": F.col("b")}
    want = [F.percentile(c, F.lit(0.5)).alias(name) for name, c in columns.items()]
    found = {tuple(r) for r in ranked_medians(values, columns, ("g",)).collect()}
    assert found == {tuple(r) for r in values.where("g <> 5").groupBy("g").agg(*want).collect()}
    assert ranked_medians(values, columns).collect() == values.agg(*want).collect()
    assert [tuple(r) for r in ranked_medians(values.limit(0), columns).collect()] == [(None, None)]
