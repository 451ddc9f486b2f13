"""Stored monthly summaries of outage sizes, and lasting changes in how often counties report."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators import outages as O
from stormgrid.sources.sinks import write_table

SKETCH_SIZE = 1024  # k of the sketches; their rank error stays below 0.5%
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
LEAST_MONTHS = 12  # of a segment between two breaks, so that seasons are no breaks


def _month(column: str):
    return F.trunc(column, "month")


def _next_month(day: date) -> date:
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def store_outage_summaries(readings: DataFrame, path: str, first: date, last: date, region: config.Region = config.HOME, years=config.YEARS) -> None:
    """Write a summary per county and month, from the month of `first` to that of `last`, to the table at `path`.

    Only readings of these months are read, and only their partitions are written, so months can be
    added or renewed one at a time. A summary is a mergeable sketch of the readings above 0, some
    kilobytes whatever their number.
    """
    clean = O.in_region_readings(readings, region, years)
    start, after = (F.lit(d).cast("timestamp_ntz") for d in (first.replace(day=1), _next_month(last)))
    clean = clean.where((F.col("run_start_time") >= start) & (F.col("run_start_time") < after) & (F.col("customers") > 0))
    sketch = F.kll_sketch_agg_bigint("customers", F.lit(SKETCH_SIZE))
    months = clean.groupBy("fips_code", _month("date").alias("month")).agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))
    write_table(months, path, partition_by=["month"])


def outage_quantiles(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Number and quantiles of outage sizes from one month to another, per county and for `all`, from the stored summaries."""
    kept = summaries.where(F.col("month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1))))
    merged = F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    found = kept.groupBy("fips_code").agg(*merged).unionByName(kept.agg(*merged).withColumn("fips_code", F.lit("all")))
    sizes = (F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))).alias(name) for name, p in QUANTILES.items())
    return found.select("fips_code", "n", *sizes)


def best_breaks(series: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Where the cheapest cut of a series into segments of at least `least` values begins new ones.

    A segment costs its squared deviations from its mean, and each break 2 v ln(n), v being half the
    mean squared step of the series. Of equal costs the fewest breaks win, then the earliest.
    """
    n, x = len(series), series.astype(float)
    if n < 2 * least:
        return []
    penalty = np.mean(np.diff(x) ** 2) * np.log(n)
    x = x - x.mean()  # keeps the sums of squares small
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x**2))
    length = np.arange(n + 1) - np.arange(n + 1)[:, None]
    cost = squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(length, 1)
    cost[length < least] = np.inf
    rest = [cost[:, n]]  # rest[k][i]: the cheapest cut of what follows i with k breaks
    for _ in range(n // least - 1):
        rest.append((cost + rest[-1]).min(1))
    totals = np.array([r[0] + k * penalty for k, r in enumerate(rest)])
    breaks = int(np.argmax(totals <= totals.min() + 1e-6))
    left, at, found = totals.min() + 1e-6 - breaks * penalty, 0, []
    for k in range(breaks, 0, -1):
        to = int(np.argmax(cost[at] + rest[k - 1] <= left))
        left, at = left - cost[at, to], to
        found.append(to)
    return found


def reporting_breaks(readings: DataFrame, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
    """Months from which on a county's number of reading times differs lastingly, with the means before and after.

    Each county has one number per month of the period, so its series is cut in one task.
    """
    bounds = config.period_bounds(years)
    clean = O.in_region_readings(readings, region, years).where(F.col("date").between(*map(F.lit, bounds)))
    times = clean.select("fips_code", "run_start_time").distinct()
    counts = times.groupBy("fips_code", _month("run_start_time").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = [date(y, m, 1) for y in range(bounds[0].year, bounds[1].year + 1) for m in range(1, 13)]

    def cut(county: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(county["month"], county["n"]))
        series = np.array([found.get(m, 0) for m in months])
        breaks = best_breaks(series)
        means = [part.mean() for part in np.split(series, breaks)]
        rows = [(county["fips_code"].iloc[0], months[b], before, after) for b, before, after in zip(breaks, means, means[1:])]
        return pd.DataFrame(rows, columns=["fips_code", "month", "readings_before", "readings_after"])

    return counts.groupBy("fips_code").applyInPandas(cut, "fips_code string, month date, readings_before double, readings_after double")
