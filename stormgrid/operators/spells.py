"""Weeks with a similar course of temperatures, compared by time warping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS_TOGETHER = 128  # weeks that are compared with all earlier ones at a time


def _day_costs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Summed differences of the values of two days, over the last axis."""
    return np.abs(a - b).sum(-1)


def warped_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest walk through each pair of series, (pairs, days, values) each, moving on in one or in both at a time."""
    days = a.shape[1]
    row = np.cumsum(np.stack([_day_costs(a[:, 0], b[:, j]) for j in range(days)]), 0)
    for i in range(1, days):
        above, row = row, np.empty_like(row)
        for j in range(days):
            before = above[j] if j == 0 else np.minimum(np.minimum(above[j], above[j - 1]), row[j - 1])
            row[j] = before + _day_costs(a[:, i], b[:, j])
    return row[-1]


def nearest_earlier(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each series but the first, the place of the nearest earlier one by warped distance, and that distance.

    The day-by-day distance is an upper bound. The lower bound is the cost of the first and the last
    days, which always meet, and of how far each other day lies outside the range of the earlier
    series. Only pairs whose lower bound doesn't exceed the best upper bound are walked through. Of
    equal distances the earliest series wins.
    """
    n = len(series)
    low, high = series.min(1), series.max(1)
    found, distance = np.zeros(n, np.int64), np.full(n, np.inf)
    for start in range(1, n, WEEKS_TOGETHER):
        own = np.arange(start, min(n, start + WEEKS_TOGETHER))
        x, earlier = series[own, None], series[None, : own[-1]]
        later = np.arange(own[-1]) >= own[:, None]
        ends = _day_costs(x[:, :, 0], earlier[:, :, 0]) + _day_costs(x[:, :, -1], earlier[:, :, -1])
        upper, lower = ends.copy(), ends
        for day in range(1, series.shape[1] - 1):
            upper += _day_costs(x[:, :, day], earlier[:, :, day])
            lower = lower + np.maximum(0, np.maximum(low[None, : own[-1]] - x[:, :, day], x[:, :, day] - high[None, : own[-1]])).sum(-1)
        upper[later], lower[later] = np.inf, np.inf
        week, other = np.nonzero(lower <= upper.min(1)[:, None] + 1e-9)
        exact = np.full(later.shape, np.inf)
        exact[week, other] = warped_distance(series[own[week]], series[other])
        found[own], distance[own] = exact.argmin(1), exact.min(1)
    return found[1:], distance[1:]


def similar_weather_spells(weather: DataFrame, daily: DataFrame) -> DataFrame:
    """For each county's week, the earlier week with the most similar daily highs and lows, and the outage days of both.

    Weeks run from Monday to Sunday and need both temperatures on every day. `weather` has one row per
    county and day. A county has one short row per week, so its weeks are compared in one task.
    """
    known = weather.where("tmax is not null and tmin is not null").withColumn("week", F.trunc("date", "week"))
    weeks = known.groupBy("fips_code", "week").agg(F.sort_array(F.collect_list(F.struct("date", "tmax", "tmin"))).alias("days")).where(F.size("days") == 7)
    weeks = weeks.select("fips_code", "week", F.flatten(F.transform("days", lambda d: F.array(d.tmax, d.tmin))).alias("course"))

    def compare(county: pa.Table) -> pa.Table:
        county = county.sort_by("week")
        series = county.column("course").combine_chunks().flatten().to_numpy().reshape(-1, 7, 2)
        similar, distance = nearest_earlier(series)
        week = county.column("week")
        return pa.table([county.column("fips_code")[1:], week[1:], week.take(pa.array(similar)), pa.array(distance)], ["fips_code", "week", "similar_week", "distance"])

    found = weeks.groupBy("fips_code").applyInArrow(compare, "fips_code string, week date, similar_week date, distance double")
    out = daily.where("outage_flag = 1").select("fips_code", "date").distinct().groupBy("fips_code", F.trunc("date", "week").alias("week")).agg(F.count(F.lit(1)).alias("outage_days"))
    similar_out = out.select("fips_code", F.col("week").alias("similar_week"), F.col("outage_days").alias("similar_outage_days"))
    found = found.join(out, ["fips_code", "week"], "left").join(similar_out, ["fips_code", "similar_week"], "left").fillna(0)
    return found.select("fips_code", "week", "similar_week", "distance", "outage_days", "similar_outage_days")
