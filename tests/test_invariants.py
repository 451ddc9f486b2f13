"""Invariants of the daily tables that hold whatever the data."""

from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from stormgrid.operators import storms as S
from stormgrid.queries import outage, station, storm, weather
from stormgrid.sources.tables import Tables


def test_dense_row_count_and_totals(spark):
    d = data_dir("odd")
    dense = outage.outage_daily(spark, d)
    sparse = outage.outage_daily_sparse(spark, d)
    names = sparse.groupBy("fips_code").agg(F.countDistinct("county").alias("k"))
    in_period = sparse.where(F.year("date").between(2014, 2023))
    # a name row of a code meets every name's measures of that day: one row per match, at least one
    matches = in_period.groupBy("fips_code", "date").agg(F.count(F.lit(1)).alias("m"))
    extra = matches.groupBy("fips_code").agg(F.sum(F.col("m") - 1).alias("extra"))
    per_code = names.join(extra, "fips_code", "left").fillna(0, ["extra"])
    expected = per_code.agg(F.sum(F.col("k") * (F.lit(3652) + F.col("extra")))).collect()[0][0]
    assert dense.count() == expected
    single = names.where("k = 1").select("fips_code")
    got = dense.join(single, "fips_code", "left_semi").agg(F.sum("sum_customers_out")).collect()[0][0]
    want = in_period.join(single, "fips_code", "left_semi").agg(F.sum("sum_customers_out")).collect()[0][0]
    assert got == want


def test_dense_table_has_every_day_of_every_pair(spark):
    d = data_dir("sf0.001")
    dense = outage.outage_daily(spark, d)
    per_pair = dense.select("fips_code", "county", "date").distinct().groupBy("fips_code", "county").count()
    assert per_pair.where("count != 3652").count() == 0


def test_impact_ratio_between_one_and_interval_count(spark):
    ratios = outage.outage_impact_ratio(spark, data_dir("sf0.001")).join(
        outage.outage_daily(spark, data_dir("sf0.001")).select("fips_code", "county", "date", "outage_intervals"),
        ["fips_code", "county", "date"],
    )
    bad = ratios.where((F.col("impact_ratio") < 1) | (F.col("impact_ratio") > F.col("outage_intervals")))
    # a code read under two names can mix another name's sum with this name's count
    assert bad.join(
        outage.outage_daily_sparse(spark, data_dir("sf0.001")).groupBy("fips_code").agg(F.countDistinct("county").alias("k")).where("k = 1"),
        "fips_code",
        "left_semi",
    ).count() == 0


def test_unique_keys_of_the_daily_tables(spark):
    d = data_dir("odd")
    for df, key in (
        (storm.storm_daily(spark, d), ["fips_code", "date"]),
        (weather.weather_daily(spark, d), ["fips_code", "date"]),
        (station.station_county(spark, d), ["station_id"]),
        (station.station_county_by_boundary(spark, d), ["station_id"]),
        (weather.station_day_weather(spark, d), ["station_id", "date"]),
    ):
        assert df.groupBy(*key).count().where("count > 1").count() == 0
    assert station.station_county_by_boundary(spark, d).where(F.col("fips_code").isNull()).count() == 0


def test_storm_table_survives_repartitioning(spark):
    t = Tables(spark, data_dir("odd"))
    a = S.build_storm_daily(t.storm_events, t.zone_crosswalk)
    b = S.build_storm_daily(t.storm_events.repartition(13, "event_id"), t.zone_crosswalk.repartition(3))
    # Codes may be null, which Python can't sort.
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_plans_keep_python_out_of_the_hot_path(spark):
    d = data_dir("sf0.001")
    for df in (
        outage.outage_daily(spark, d),
        storm.storm_daily(spark, d),
        weather.weather_daily(spark, d),
        station.station_county_located(spark, d),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
