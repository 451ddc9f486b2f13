"""Queries over the daily weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid.operators import weather as W
from stormgrid.operators.stations import region_centroids
from stormgrid.queries.station import CENTROIDS_SQL, STATION_COUNTY_SQL, station_county
from stormgrid.sources.tables import Tables


def station_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.station_day_weather(Tables(spark, data_dir).weather_obs, station_county(spark, data_dir))


def weather_daily(spark, data_dir):
    return W.weather_daily(station_day_weather(spark, data_dir))


def weather_filter_retention(spark, data_dir):
    return W.weather_filter_retention(Tables(spark, data_dir).weather_obs, station_county(spark, data_dir))


def weather_completeness(spark, data_dir):
    return W.weather_completeness(weather_daily(spark, data_dir))


def weather_gap_fill(spark, data_dir):
    """Weather of every county and day, with gaps filled from the nearest county that has the value."""
    return W.weather_gap_fill(weather_daily(spark, data_dir), region_centroids(Tables(spark, data_dir).county_centroids))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

KEPT_OBS_SQL = f"""
SELECT o.*, m.fips_code AS county_fips
FROM weather_obs o JOIN (SELECT station_id, fips_code FROM ({STATION_COUNTY_SQL}) AS sc WHERE fips_code IS NOT NULL) AS m
  ON m.station_id = o.station_id
WHERE CAST(try_strptime(o.date, '%Y%m%d') AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2023-12-31'
  AND o.element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND')
  AND (o.q_flag IS NULL OR o.q_flag = '') AND o.value IS NOT NULL
"""

STATION_DAY_WEATHER_SQL = f"""
SELECT station_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS date, county_fips AS fips_code,
       arg_min(value, line_no) FILTER (WHERE element = 'TMAX') / 10.0 AS tmax,
       arg_min(value, line_no) FILTER (WHERE element = 'TMIN') / 10.0 AS tmin,
       arg_min(value, line_no) FILTER (WHERE element = 'PRCP') / 10.0 AS prcp,
       arg_min(value, line_no) FILTER (WHERE element = 'SNOW') AS snow,
       arg_min(value, line_no) FILTER (WHERE element = 'SNWD') AS snwd,
       arg_min(value, line_no) FILTER (WHERE element = 'AWND') / 10.0 AS awnd
FROM ({KEPT_OBS_SQL}) AS k
GROUP BY station_id, date, county_fips
"""

WEATHER_DAILY_SQL = f"""
SELECT fips_code, date, count(*) AS station_count, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp,
       avg(snow) AS snow, avg(snwd) AS snwd, avg(awnd) AS awnd
FROM ({STATION_DAY_WEATHER_SQL}) AS s GROUP BY fips_code, date
"""

WEATHER_FILTER_RETENTION_SQL = f"""
SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, count(*) AS rows_read,
       count(*) FILTER (WHERE station_id IN (SELECT station_id FROM ({STATION_COUNTY_SQL}) AS sc)
                        AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND')
                        AND (q_flag IS NULL OR q_flag = '')) AS rows_kept
FROM weather_obs
WHERE CAST(try_strptime(date, '%Y%m%d') AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2023-12-31'
GROUP BY 1
"""

WEATHER_COMPLETENESS_SQL = f"WITH w AS ({WEATHER_DAILY_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS element, CASE WHEN count(*) > 0 THEN 100.0 * count({c}) / count(*) END AS non_null_pct, "
    f"avg(station_count) AS mean_stations FROM w"
    for c in W.ELEMENT_COLUMNS
)

_ELEMENTS = W.ELEMENT_COLUMNS
WEATHER_GAP_FILL_SQL = (
    f"WITH w AS ({WEATHER_DAILY_SQL}), c AS ({CENTROIDS_SQL}), "
    "o AS (SELECT c.fips_code, c.c_lat, c.c_lon, w.* EXCLUDE (fips_code) FROM c JOIN w ON w.fips_code = c.fips_code), "
    "g AS (SELECT c.fips_code, c.c_lat, c.c_lon, CAST(d AS DATE) AS date FROM c, range(DATE '2014-01-01', DATE '2024-01-01', INTERVAL 1 DAY) AS r(d)), "
    "p AS (SELECT g.fips_code, g.date, o.fips_code AS other, sqrt((g.c_lat - o.c_lat) * (g.c_lat - o.c_lat) + (g.c_lon - o.c_lon) * (g.c_lon - o.c_lon)) AS away, "
    + ", ".join(f"o.{e}" for e in _ELEMENTS)
    + " FROM g LEFT JOIN o ON o.date = g.date) SELECT fips_code, date, "
    + ", ".join(f"arg_min({e}, (CASE WHEN other = fips_code THEN -1 ELSE away END, other)) FILTER (WHERE {e} IS NOT NULL) AS {e}" for e in _ELEMENTS)
    + ", CAST("
    + " + ".join(f"count({e}) FILTER (WHERE other = fips_code)" for e in _ELEMENTS)
    + " AS INTEGER) AS own_elements FROM p GROUP BY fips_code, date"
)
