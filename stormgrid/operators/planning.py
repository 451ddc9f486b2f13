"""Figures for planning the grid: extreme weather, the effect of storms, true outage burden and next month's risk."""

from __future__ import annotations

import logging
import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators.weather import ELEMENT_COLUMNS
from stormgrid.session import materialize

log = logging.getLogger(__name__)

EULER_GAMMA = 0.5772156649
RETURN_YEARS = (10, 50)


def extreme_weather_levels(weather: DataFrame) -> DataFrame:
    """Per county and element, the levels to expect once in 10 and in 50 years.

    A Gumbel distribution is fitted by L-moments to each year's largest value, for `tmin` to its
    smallest. `weather` has at most one row per county and day. Levels are null with fewer than two years.
    """
    # The smallest tmin is the largest of the reversed values; the sign is turned back at the end.
    sign = {c: -1.0 if c == "tmin" else 1.0 for c in ELEMENT_COLUMNS}
    yearly = weather.groupBy("fips_code", F.year("date").alias("year")).agg(*(F.max(F.col(c) * sign[c]).alias(c) for c in ELEMENT_COLUMNS))
    series = yearly.groupBy("fips_code").agg(*(F.sort_array(F.collect_list(c)).alias(c) for c in ELEMENT_COLUMNS))
    rows = F.array(*(F.struct(F.lit(c).alias("element"), F.lit(sign[c]).alias("sign"), F.col(c).alias("x")) for c in ELEMENT_COLUMNS))
    fits = series.select("fips_code", F.inline(rows)).withColumn("years", F.size("x"))
    # Distances from the smallest value keep the fit of equal values exact.
    fits = fits.withColumn("low", F.try_element_at("x", F.lit(1))).withColumn("x", F.transform("x", lambda v: v - F.col("low")))
    n = F.col("years")
    total = F.aggregate("x", F.lit(0.0), lambda s, v: s + v)
    ranked = F.aggregate(F.transform("x", lambda v, i: v * i), F.lit(0.0), lambda s, v: s + v)
    fits = fits.withColumn("mean", F.try_divide(total, n)).withColumn("b", F.try_divide(ranked, n * (n - 1)))
    fits = fits.withColumn("scale", F.greatest(F.lit(0.0), 2 * F.col("b") - F.col("mean")) / math.log(2))

    def level(years: int) -> Column:
        away = -EULER_GAMMA - math.log(-math.log(1 - 1 / years))
        return F.when(n >= 2, F.col("sign") * (F.col("low") + F.col("mean") + away * F.col("scale"))).alias(f"level_{years}")

    return fits.select("fips_code", "element", "years", *(level(t) for t in RETURN_YEARS))


def storm_effect_matched(features: DataFrame, calm_days: int = 2, categories=config.STORM_CATEGORIES) -> DataFrame:
    """Per storm category, how often storm days had an outage and how often like days without storms had one.

    Storm days follow `calm_days` days without a storm; plain days have none themselves either. The
    matches of a storm day are all plain days of its county in the same month. The rates of the day
    before show how alike both groups were. Plain days are added up per county and month before storm
    days look them up, so no pairs are formed.
    """
    measures = ("outage_flag", "any_storm", *categories)
    days = features.groupBy("fips_code", "date").agg(*(F.max(c).alias(c) for c in measures))
    past = Window.partitionBy("fips_code").orderBy("date")
    calm = F.lit(True)
    for n in range(1, calm_days + 1):
        calm &= F.lag("any_storm", n).over(past) == 0  # null, so no match, at the start of the period
    days = days.withColumns({"calm": calm, "before": F.lag("outage_flag").over(past), "month": F.trunc("date", "month")}).where("calm")
    plain = days.where("any_storm = 0").groupBy("fips_code", "month").agg(F.avg("outage_flag").alias("plain"), F.avg("before").alias("plain_before"))
    storms = days.where("any_storm = 1").join(plain, ["fips_code", "month"], "left")

    sums = []
    for c in categories:
        used = (F.col(c) == 1) & F.col("plain").isNotNull()
        percent = {"outage_pct": "outage_flag", "plain_pct": "plain", "before_pct": "before", "plain_before_pct": "plain_before"}
        figures = {"storm_days": F.count_if(used), "unmatched_days": F.count_if((F.col(c) == 1) & F.col("plain").isNull())}
        figures |= {name: 100 * F.avg(F.when(used, F.col(v))) for name, v in percent.items()}
        sums.append(F.struct(F.lit(c).alias("category"), *(f.alias(name) for name, f in figures.items())))
    return storms.agg(F.array(*sums).alias("rows")).select(F.inline("rows"))


def coverage_adjusted_burden(daily: DataFrame, interval_hours: float = config.INTERVAL_HOURS) -> DataFrame:
    """Customer-hours lost per county and year, as reported and as they would be had the feed covered all customers.

    The feed covers between `coverage_min` and `coverage_max` of a state's customers, taken to be the
    same in all its counties. Every name of a county code has the readings of all its names, so one of
    them stands for the county. Years without coverage figures are left out.
    """
    names = daily.where("coverage_available = 1").groupBy("fips_code", "county", "year").agg(
        F.sum("sum_customers_out").alias("total"), *(F.max(c).alias(c) for c in ("coverage_min", "coverage_max", "total_customers_adj"))
    )
    counties = names.groupBy("fips_code", "year").agg(*(F.max(c).alias(c) for c in names.columns[3:]))
    counties = counties.withColumn("reported_hours", F.lit(interval_hours) * F.col("total"))
    counties = counties.withColumn("low_hours", F.try_divide("reported_hours", "coverage_max")).withColumn("high_hours", F.try_divide("reported_hours", "coverage_min"))
    per = (F.try_divide(f"{side}_hours", "total_customers_adj").alias(f"{side}_per_customer") for side in ("low", "high"))
    return counties.select("fips_code", "year", "reported_hours", "low_hours", "high_hours", *per)


# Months over which a county's and the state's past outage days are averaged for a forecast.
PAST_MONTHS = (1, 3, 12, 36)


def monthly_outage_frame(daily: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per county and month, and one for the month after the last, with what was known before it.

    `rate` is the share of the month's days with an outage, null for the month to come. Inputs, whose
    names are returned too, cover earlier months only.
    """
    days = daily.groupBy("fips_code", "date").agg(F.max((F.col("max_customers_out") > 0).cast("int")).alias("out"), F.max("total_customers").alias("customers"))
    months = days.groupBy("fips_code", F.trunc("date", "month").alias("month")).agg(F.sum("out").alias("outage_days"), F.max("customers").alias("customers"))
    coming = months.groupBy("fips_code").agg(F.add_months(F.max("month"), 1).alias("month"), F.lit(None).cast("long").alias("outage_days"), F.max("customers").alias("customers"))
    months = months.unionByName(coming).withColumn("length", F.dayofmonth(F.last_day("month")))
    months = months.withColumn("rate", F.col("outage_days") / F.col("length"))
    state = months.groupBy("month").agg(F.avg("rate").alias("state_rate"))
    months = months.join(F.broadcast(state), "month")  # one row per month
    past = Window.partitionBy("fips_code").orderBy("month")
    known = {f"{name}_{n}": F.avg(name).over(past.rowsBetween(-n, -1)) for name in ("rate", "state_rate") for n in PAST_MONTHS}
    season = Window.partitionBy("fips_code", F.month("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known |= {"same_month": F.coalesce(F.avg("rate").over(season), known["rate_12"]), "same_month_state": F.coalesce(F.avg("state_rate").over(season), known["state_rate_12"])}
    known["size"] = F.log1p(F.coalesce(F.col("customers").cast("double"), F.lit(0.0)))
    return months.withColumns(known).fillna(0.0, list(known)), list(known)


def county_risk_ranking(daily: DataFrame, first: date = date(config.LAST_YEAR - 1, 1, 1)) -> DataFrame:
    """Counties ranked by their forecast outage days, for each month from `first` to the one after the last data.

    A linear model learns from the months before `first`, so no forecast knows its own month or a later
    one. Without such months the county's rate over the past year is the forecast. The share of rightly
    ordered pairs of counties is logged.
    """
    frame, inputs = monthly_outage_frame(daily)
    frame = materialize(frame, "monthly_outages")
    known = frame.where(F.col("month") < F.lit(first))
    scored = frame.where(F.col("month") >= F.lit(first))
    if known.isEmpty():
        scored = scored.withColumn("prediction", F.col("rate_12"))
    else:
        stages = [VectorAssembler(inputCols=inputs, outputCol="x"), LinearRegression(featuresCol="x", labelCol="rate", regParam=1e-4)]
        scored = Pipeline(stages=stages).fit(known).transform(scored)
    days = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")) * F.col("length")
    order = Window.partitionBy("month").orderBy(F.desc("expected_days"), "fips_code")
    ranked = scored.withColumn("expected_days", days).withColumn("rank", F.row_number().over(order))
    ranked = materialize(ranked.select("fips_code", "month", "expected_days", "rank", "outage_days"), "county_risk")
    pairs, right = ordered_pairs(ranked).agg(F.sum("pairs"), F.sum("right")).first()
    if pairs:
        log.info("county risk: %.1f%% of %d pairs of counties in the right order", 100 * right / pairs, pairs)
    return ranked


def ordered_pairs(ranked: DataFrame) -> DataFrame:
    """Per month, the pairs of counties that differ in `outage_days` and how many `expected_days` puts in the right order.

    Equal forecasts count half. A month has one row per county.
    """

    def count(month: pd.DataFrame) -> pd.DataFrame:
        days, expected = month["outage_days"].to_numpy(), month["expected_days"].to_numpy()
        pairs = right = 0.0
        for d in np.unique(days):
            fewer, own = np.sort(expected[days < d]), expected[days == d]
            pairs += len(fewer) * len(own)
            right += (np.searchsorted(fewer, own, "left") + np.searchsorted(fewer, own, "right")).sum() / 2
        return pd.DataFrame({"month": month["month"].iloc[:1], "pairs": [int(pairs)], "right": [right]})

    return ranked.where("outage_days is not null").groupBy("month").applyInPandas(count, "month date, pairs long, right double")
