"""Daily weather: long-form observations of mapped stations to wide station-days and county-days."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.functions import parse_compact_date
from stormgrid.operators.lookup import bounded_broadcast
from stormgrid.operators.outages import county_date_grid
from stormgrid.operators.stations import observations_in_period

ELEMENT_COLUMNS = tuple(e.lower() for e in config.WEATHER_ELEMENTS)
STATION_DAY_COLUMNS = ("station_id", "date", "fips_code") + ELEMENT_COLUMNS
WEATHER_DAILY_COLUMNS = ("fips_code", "date", "station_count") + ELEMENT_COLUMNS


def passes_quality(q_flag="q_flag"):
    """A null or empty quality flag means the value passed every check."""
    q = F.col(q_flag)
    return q.isNull() | (q == "")


def kept_observation(elements=config.WEATHER_ELEMENTS):
    return F.col("element").isin(*elements) & passes_quality()


def mapped_stations(mapping: DataFrame) -> DataFrame:
    """(station_id, fips_code) of stations with a known county; checked in size, then broadcast."""
    m = mapping.where(F.col("fips_code").isNotNull()).select("station_id", "fips_code")
    return bounded_broadcast(m, config.MAX_STATION_ROWS)


def attach_station_county(station_days: DataFrame, mapping: DataFrame) -> DataFrame:
    """Inner join of the station's county; stations without a county drop out."""
    return station_days.join(mapped_stations(mapping), "station_id", "inner")


def filter_weather_observations(obs: DataFrame, mapping: DataFrame, elements=config.WEATHER_ELEMENTS, years=config.YEARS) -> DataFrame:
    """In-period observations of mapped stations, kept elements, passing quality, with a value;
    each row gains its station's county by a map-side broadcast join."""
    o = observations_in_period(obs, years).where(kept_observation(elements) & F.col("value").isNotNull())
    return attach_station_county(o, mapping)


def first_values(elements=config.WEATHER_ELEMENTS, order_col: str = "line_no") -> list[Column]:
    """For each element, an aggregate that gives its value with the smallest `order_col`."""
    return [F.min_by("value", F.when(F.col("element") == e, F.col(order_col))).alias(e.lower()) for e in elements]


def pivot_weather_elements(obs: DataFrame, elements=config.WEATHER_ELEMENTS, order_col: str = "line_no") -> DataFrame:
    """One wide row per station and day; each element takes its first value in `order_col` order.

    A single hash aggregation: every element column exists whatever the data, and the
    partial step reduces a station-day's rows to one before the shuffle.
    """
    return obs.groupBy("station_id", "date", "fips_code").agg(*first_values(elements, order_col))


def convert_weather_units(station_days: DataFrame, tenths=config.TENTHS_ELEMENTS) -> DataFrame:
    """Tenths of degrees C, mm and m/s to whole units; snow and snow depth stay in mm."""
    return station_days.withColumns({e.lower(): F.col(e.lower()) / 10.0 for e in tenths})


def station_day_weather(obs: DataFrame, mapping: DataFrame, elements=config.WEATHER_ELEMENTS, years=config.YEARS) -> DataFrame:
    kept = filter_weather_observations(obs, mapping, elements, years)
    wide = convert_weather_units(pivot_weather_elements(kept, elements))
    return wide.withColumn("date", parse_compact_date("date")).select(*STATION_DAY_COLUMNS)


def weather_daily(station_days: DataFrame) -> DataFrame:
    """Per county and day: reporting stations and the unweighted mean of each element."""
    g = station_days.groupBy("fips_code", "date").agg(
        F.count(F.lit(1)).alias("station_count"), *[F.avg(c).alias(c) for c in ELEMENT_COLUMNS]
    )
    return g.select(*WEATHER_DAILY_COLUMNS)


def build_weather_daily(obs: DataFrame, mapping: DataFrame, years=config.YEARS) -> DataFrame:
    return weather_daily(station_day_weather(obs, mapping, years=years))


def weather_filter_retention(obs: DataFrame, mapping: DataFrame, elements=config.WEATHER_ELEMENTS, years=config.YEARS) -> DataFrame:
    """Per observation year: rows read and rows kept by the station, element and quality filter.

    A station counts as mapped when it has any row in the mapping, even without a code.
    """
    ids = bounded_broadcast(mapping.select("station_id").distinct().withColumn("_m", F.lit(1)), config.MAX_STATION_ROWS)
    o = observations_in_period(obs, years).join(ids, "station_id", "left")
    kept = F.col("_m").isNotNull() & kept_observation(elements)
    return o.groupBy(F.substring("date", 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(kept).alias("rows_kept")
    )


def weather_completeness(weather: DataFrame) -> DataFrame:
    """Share of non-null values per element and the mean number of reporting stations."""
    g = weather.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("station_count").alias("mean_stations"),
        *[F.count(c).alias(c) for c in ELEMENT_COLUMNS],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("element"),
                F.when(F.col("_n") > 0, F.lit(100.0) * F.col(c) / F.col("_n")).alias("non_null_pct"),
                F.col("mean_stations").alias("mean_stations"),
            )
            for c in ELEMENT_COLUMNS
        ]
    )
    return g.select(F.inline(rows))


def weather_gap_fill(weather: DataFrame, centroids: DataFrame, years=config.YEARS) -> DataFrame:
    """Weather of every county and day; a value that a county lacks comes from the nearest county that has it.

    `centroids` is (fips_code, county_name, c_lat, c_lon), one row per county. Each day is filled
    on its own, from at most one row per county. Distances are in raw degrees, and ties go to the
    lowest code. `own_elements` counts the values that are the county's own.
    """
    counties = centroids.groupBy("fips_code").agg(F.min(F.struct("c_lat", "c_lon")).alias("at")).select("fips_code", "at.c_lat", "at.c_lon")
    dense = county_date_grid(counties, years).join(weather.select("fips_code", "date", *ELEMENT_COLUMNS), ["fips_code", "date"], "left")

    def fill(day: pa.Table) -> pa.Table:
        day = day.sort_by("fips_code")
        lat, lon = (day.column(c).to_numpy() for c in ("c_lat", "c_lon"))
        columns, own = [], np.zeros(day.num_rows, np.int32)
        for name in ELEMENT_COLUMNS:
            value = day.column(name).to_numpy().astype(float)
            known = ~np.isnan(value)
            own += known
            if known.any() and not known.all():
                gaps = np.flatnonzero(~known)
                away = np.sqrt((lat[gaps, None] - lat[known]) ** 2 + (lon[gaps, None] - lon[known]) ** 2)
                value[gaps] = value[known][away.argmin(1)]  # the first of equal distances has the lowest code
            columns.append(pa.array(value, from_pandas=True))
        return pa.table([day.column("fips_code"), day.column("date"), *columns, pa.array(own)], ["fips_code", "date", *ELEMENT_COLUMNS, "own_elements"])

    elements = ", ".join(f"{c} double" for c in ELEMENT_COLUMNS)
    return dense.groupBy("date").applyInArrow(fill, f"fips_code string, date date, {elements}, own_elements int")
