"""Extreme weather, matched storm effects, adjusted burden, county risk, similar weeks and the storm refresh."""

import itertools
import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from conftest import data_dir
from stormgrid.operators import planning as P
from stormgrid.operators import spells
from stormgrid.plans.storm_refresh import StormTable
from stormgrid.queries import planning
from stormgrid.sources.tables import Tables


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["extreme_weather_levels", "storm_effect_matched", "coverage_adjusted_burden", "storm_daily_refresh"])
def test_planning_matches_its_sql(spark, scratch, name, sf):
    d = data_dir(sf)
    assert_same_rows(getattr(planning, name)(spark, d), duck(d), getattr(planning, f"{name.upper()}_SQL"), scratch)


def test_levels_of_a_known_series(spark):
    columns = "fips_code string, date date, tmax double, tmin double, prcp double, snow double, snwd double, awnd double"
    rows = [("48001", date(y, m, 1), float(y - 2010 - m), float(m - y), 0.1, None, 7.0 if y == 2014 else None, 0.0) for y in (2014, 2015, 2016) for m in (1, 2)]
    found = {r.element: (r.years, r.level_10, r.level_50) for r in P.extreme_weather_levels(spark.createDataFrame(rows, columns)).collect()}
    scale = (2 * (4 + 2 * 5) / 6 - 4) / math.log(2)  # yearly highs 3, 4 and 5
    level = lambda mean, t: mean - 0.5772156649 * scale - scale * math.log(-math.log(1 - 1 / t))
    assert found["tmax"] == (3, pytest.approx(level(4, 10)), pytest.approx(level(4, 50)))
    assert found["tmin"] == (3, pytest.approx(-level(2014, 10)), pytest.approx(-level(2014, 50)))
    assert found["prcp"] == (3, 0.1, 0.1) and found["awnd"] == (3, 0.0, 0.0)
    assert found["snow"] == (0, None, None) and found["snwd"] == (1, None, None)


def walk(a, b):
    """Cheapest walk through two series, by trying each way on."""
    cost = lambda i, j: sum(abs(x - y) for x, y in zip(a[i], b[j]))
    best = {}
    for i, j in itertools.product(range(len(a)), range(len(b))):
        before = [best[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in best]
        best[i, j] = cost(i, j) + min(before, default=0)
    return best[len(a) - 1, len(b) - 1]


def test_pruned_search_finds_what_a_full_one_finds():
    rng = np.random.default_rng(5)
    series = np.cumsum(rng.normal(0, 3, (300, 7, 2)), 1) + rng.normal(15, 8, (300, 1, 2))
    series[40] = series[7]
    found, distance = spells.nearest_earlier(series)
    for i in (*range(1, 60), 128, 129, 130, 256, 257, 299):
        all_distances = [walk(series[i], series[j]) for j in range(i)]
        assert distance[i - 1] == pytest.approx(min(all_distances)) and all_distances[found[i - 1]] == pytest.approx(min(all_distances))
    assert found[39] == 7 and distance[39] == 0
    assert [len(x) for x in spells.nearest_earlier(series[:1])] == [0, 0]


def test_similar_weeks_need_whole_weeks_and_count_outages(spark):
    monday = date(2020, 1, 6)
    day = lambda week, i: monday + timedelta(7 * week + i)
    weather = [("48001", day(w, i), float(t + i), float(t)) for w, t in ((0, 10), (1, 30), (2, 11), (3, 30)) for i in range(7)]
    weather = [r if r[1] != day(3, 2) else (*r[:3], None) for r in weather] + [("48002", day(0, i), 1.0, 1.0) for i in range(7)]
    daily = [("48001", "a", day(0, 1), 1), ("48001", "b", day(0, 1), 1), ("48001", "a", day(0, 6), 1), ("48001", "a", day(2, 0), 1), ("48001", "a", day(2, 1), 0)]
    found = spells.similar_weather_spells(
        spark.createDataFrame(weather, "fips_code string, date date, tmax double, tmin double"),
        spark.createDataFrame(daily, "fips_code string, county string, date date, outage_flag int"),
    )
    rows = {r.week: (r.similar_week, r.outage_days, r.similar_outage_days) for r in found.collect()}
    assert rows == {day(1, 0): (day(0, 0), 0, 2), day(2, 0): (day(0, 0), 1, 2)}


def test_forecasts_know_nothing_of_their_month(spark, scratch):
    """Outages after a month don't change its forecast, and the ranking is better than chance."""
    planning.outage_daily(spark, data_dir("sf0.01")).write.parquet(f"{scratch}/risk-dense")
    daily = spark.read.parquet(f"{scratch}/risk-dense")
    ranked = P.county_risk_ranking(daily)
    months = ranked.groupBy("month").agg(F.count("rank"), F.countDistinct("fips_code"), F.max("rank"), F.count("outage_days")).orderBy("month").collect()
    counties = daily.select("fips_code").distinct().count()
    assert [r[0] for r in months] == [date(2022 + m // 12, m % 12 + 1, 1) for m in range(25)]
    assert all(tuple(r)[1:4] == (counties,) * 3 for r in months) and [r[4] for r in months] == [counties] * 24 + [0]
    sums = ranked.where("outage_days is not null").agg(F.sum("expected_days"), F.sum("outage_days")).first()
    assert 0.5 < sums[0] / sums[1] < 2
    pairs, right = P.ordered_pairs(ranked).agg(F.sum("pairs"), F.sum("right")).first()
    assert right > 0.58 * pairs
    later = F.col("date") >= F.lit(date(2022, 7, 1))
    changed = daily.withColumn("max_customers_out", F.when(later, 1 - F.signum("max_customers_out")).otherwise(F.col("max_customers_out")))
    early = lambda df: sorted((r.month, r.fips_code, round(r.expected_days, 6)) for r in df.where("month <= '2022-07-01'").collect())
    assert early(P.county_risk_ranking(changed)) == early(ranked)
    assert P.county_risk_ranking(daily.limit(0)).count() == 0


def test_ordered_pairs_equal_a_count_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(date(2022, 1, 1), float(e), int(d)) for e, d in zip(rng.integers(0, 9, 60), rng.integers(0, 6, 60))] + [(date(2022, 2, 1), 1.0, 3)]
    found = {r.month.month: (r.pairs, r.right) for r in P.ordered_pairs(spark.createDataFrame(rows, "month date, expected_days double, outage_days long")).collect()}
    pairs = [(a, b) for a in rows[:60] for b in rows[:60] if a[2] < b[2]]
    assert found == {1: (len(pairs), sum((a[1] < b[1]) + 0.5 * (a[1] == b[1]) for a, b in pairs)), 2: (0, 0.0)}


def test_a_repeated_refresh_leaves_the_storm_table_alone(spark, scratch):
    d, path = data_dir("sf0.001"), f"{scratch}/storm-table"
    changes = planning.storm_daily_refresh(spark, d, path)
    assert changes.count() > 0
    table, t = StormTable(spark, path), Tables(spark, d)
    version = table.version()
    assert version == 1 and table.refresh(t.storm_events, t.zone_crosswalk).count() == 0 and table.version() == version
    assert changes.count() > 0  # still readable after a later refresh
