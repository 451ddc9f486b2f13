"""The aligned county-day table for modelling: outage spine with weather and storm columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormgrid.operators.outages import OUTAGE_DAILY_COLUMNS
from stormgrid.operators.storms import FLAG_COLUMNS, STORM_DAILY_COLUMNS
from stormgrid.operators.weather import WEATHER_DAILY_COLUMNS

KEY = ["fips_code", "date"]
STORM_ZERO_COLUMNS = FLAG_COLUMNS + ("total_events", "total_damage", "total_injuries", "total_deaths", "any_storm")
FEATURE_COLUMNS = (
    OUTAGE_DAILY_COLUMNS
    + tuple(c for c in WEATHER_DAILY_COLUMNS if c not in KEY)
    + tuple(c for c in STORM_DAILY_COLUMNS if c not in KEY)
)


def county_day_features(outage: DataFrame, weather: DataFrame, storm: DataFrame) -> DataFrame:
    """Every outage row once, with the weather and storm rows of the same code and day.

    Both sides have unique keys, so left joins keep the spine's row count. All three
    tables are shuffled on the same key, so the second join reuses the first one's
    partitioning. Missing storm flags and totals are 0; missing weather and the largest
    magnitude stay null.
    """
    j = outage.join(weather, KEY, "left").join(storm, KEY, "left")
    j = j.fillna(0, subset=[c for c in STORM_ZERO_COLUMNS if c not in ("total_damage", "total_injuries", "total_deaths")])
    j = j.fillna(0.0, subset=["total_damage", "total_injuries", "total_deaths"])
    return j.select(*FEATURE_COLUMNS)
