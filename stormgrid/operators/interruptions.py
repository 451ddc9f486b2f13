"""Interruptions of a county's power, cut by gaps in its readings and not by midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators import outages as O

STEP = "INTERVAL 15 MINUTES"  # length of a reading


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one local time to another, whatever the session's time zone."""
    gap = end - start
    return sum(F.extract(F.lit(part), gap).cast("double") * hours for part, hours in (("DAY", 24.0), ("HOUR", 1.0), ("MINUTE", 1 / 60), ("SECOND", 1 / 3600)))


def county_readings(readings: DataFrame, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
    """`fips_code`, `time` and `customers` of every time at which a county had customers out.

    Readings of one time count as one, the largest. That also bounds what a county can have,
    however many rows repeat.
    """
    clean = O.in_region_readings(readings, region, years).where(F.col("date").between(*map(F.lit, config.period_bounds(years))))
    return clean.where("customers > 0").groupBy("fips_code", F.col("run_start_time").alias("time")).agg(F.max("customers").alias("customers"))


def number_interruptions(readings: DataFrame) -> DataFrame:
    """Adds `start_time`, the first reading of the interruption that a reading belongs to.

    An interruption goes on as long as each reading starts at most 15 minutes after the one before.
    """
    county = Window.partitionBy("fips_code").orderBy("time")
    before = F.lag("time").over(county)
    begins = before.isNull() | (F.col("time") > before + F.expr(STEP))
    return readings.withColumn("_begin", F.when(begins, F.col("time"))).withColumn("start_time", F.max("_begin").over(county)).drop("_begin")


def _peak() -> Column:
    """The largest reading, with its sign changed, and the first time that has it."""
    return F.min(F.struct((-F.col("customers")).alias("negative"), "time"))


def interruption_sessions(readings: DataFrame, interval_hours: float = config.INTERVAL_HOURS) -> DataFrame:
    """One row per interruption of the `county_readings`: start, end, peak and customer-hours."""
    found = number_interruptions(readings).groupBy("fips_code", "start_time")
    found = found.agg(F.max("time").alias("last"), _peak().alias("peak"), (F.lit(interval_hours) * F.sum("customers")).alias("customer_hours"))
    found = found.withColumn("end_time", F.col("last") + F.expr(STEP))
    return found.select(
        "fips_code",
        "start_time",
        "end_time",
        hours_between(F.col("start_time"), F.col("end_time")).alias("hours"),
        (-F.col("peak.negative")).alias("peak_customers_out"),
        F.col("peak.time").alias("peak_time"),
        "customer_hours",
    )


def with_customers(df: DataFrame, customers: DataFrame, time: str) -> DataFrame:
    """Adds `total_customers_adj`, the county's customers in the year of the column `time`."""
    return O.adjust_customers_by_year(O.attach_county_customers(df, customers).withColumn("year", F.year(time)))


def restoration_times(readings: DataFrame, customers: DataFrame, threshold: float = config.SIGNIFICANT_THRESHOLD) -> DataFrame:
    """How long after their peak the significant interruptions had fallen to a half and to a tenth of it.

    An interruption is significant if its peak is above `threshold` of the county's customers.
    One that ends before its readings fall so far counts until its end.
    """
    own = Window.partitionBy("fips_code", "start_time")
    rows = number_interruptions(readings).withColumns({"peak": _peak().over(own), "end_time": F.max("time").over(own) + F.expr(STEP)})
    rows = rows.select("fips_code", "start_time", "end_time", "time", "customers", F.col("peak.time").alias("peak_time"), (-F.col("peak.negative")).alias("most"))
    share = F.col("most") / F.col("total_customers_adj")
    rows = with_customers(rows, customers, "peak_time").where((F.col("total_customers_adj") > 0) & (share > threshold))

    def hours_to(part: int) -> Column:
        fallen = F.min(F.when((F.col("time") > F.col("peak_time")) & (part * F.col("customers") <= F.col("most")), F.col("time")))
        return hours_between(F.col("peak_time"), F.coalesce(fallen, F.col("end_time")))

    found = rows.groupBy("fips_code", "start_time", "peak_time", "end_time", (100.0 * share).alias("peak_pct"))
    return found.agg(hours_to(2).alias("hours_to_half"), hours_to(10).alias("hours_to_tenth")).drop("end_time")


def outage_alerts(readings: DataFrame, customers: DataFrame, threshold: float = config.SIGNIFICANT_THRESHOLD) -> DataFrame:
    """One alert per interruption with a reading above `threshold` of the county's customers.

    It opens with the first such reading and closes when the interruption ends, even if the
    numbers fell below the threshold before.
    """
    rows = with_customers(number_interruptions(readings), customers, "time")
    above = (F.col("total_customers_adj") > 0) & (F.col("customers") / F.col("total_customers_adj") > threshold)
    found = rows.groupBy("fips_code", "start_time").agg(
        F.min(F.when(above, F.col("time"))).alias("opened_at"), (F.max("time") + F.expr(STEP)).alias("closed_at"), F.max("customers").alias("peak_customers_out")
    )
    return found.where("opened_at is not null").drop("start_time")
