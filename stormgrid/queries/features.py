"""Queries over the aligned county-day table, and profiles and quality reports of the daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid import config
from stormgrid.operators import analysis as A
from stormgrid.operators import outages as O
from stormgrid.operators import quality as Q
from stormgrid.operators.features import FEATURE_COLUMNS, county_day_features as align
from stormgrid.operators.outages import OUTAGE_DAILY_COLUMNS
from stormgrid.operators.storms import STORM_DAILY_COLUMNS
from stormgrid.operators.weather import WEATHER_DAILY_COLUMNS
from stormgrid.queries import outage as QO
from stormgrid.queries import storm as QS
from stormgrid.queries import weather as QW
from stormgrid.sources.tables import Tables


def county_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return align(
        QO.outage_daily(spark, data_dir), QW.weather_daily(spark, data_dir), QS.storm_daily(spark, data_dir)
    )


def county_year_summary(spark, data_dir):
    return A.county_year_summary(county_day_features(spark, data_dir))


def outage_rate_by_tmin_band(spark, data_dir):
    return A.outage_rate_by_tmin_band(county_day_features(spark, data_dir))


def storm_outage_cooccurrence(spark, data_dir):
    return A.storm_outage_cooccurrence(county_day_features(spark, data_dir))


def storm_outage_lag(spark, data_dir):
    """Outage rates on each of the first days after a storm day, per storm category."""
    return A.storm_outage_lag(county_day_features(spark, data_dir))


def outage_daily_profile(spark, data_dir):
    return Q.table_profile(QO.outage_daily(spark, data_dir))


def weather_daily_profile(spark, data_dir):
    return Q.table_profile(QW.weather_daily(spark, data_dir))


def storm_daily_profile(spark, data_dir):
    return Q.table_profile(QS.storm_daily(spark, data_dir))


def outage_filter_retention(spark, data_dir):
    r = Tables(spark, data_dir).outage_readings
    return Q.outage_filter_retention(r, O.choose_outage_files(r))


def enrichment_match_report(spark, data_dir):
    return Q.enrichment_match_report(QO.outage_daily(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_STORM_ZERO = list(config.STORM_CATEGORIES) + ["other", "total_events", "any_storm"]
_STORM_ZERO_DOUBLE = ["total_damage", "total_injuries", "total_deaths"]

COUNTY_DAY_FEATURES_SQL = f"""
WITH o AS ({QO.OUTAGE_DAILY_SQL}), w AS ({QW.WEATHER_DAILY_SQL}), s AS ({QS.STORM_DAILY_SQL})
SELECT {", ".join("o." + c for c in OUTAGE_DAILY_COLUMNS)},
       {", ".join("w." + c for c in WEATHER_DAILY_COLUMNS[2:])},
       {", ".join(f"coalesce(s.{c}, 0) AS {c}" for c in _STORM_ZERO[:-2])},
       coalesce(s.total_events, 0) AS total_events, s.max_magnitude,
       {", ".join(f"coalesce(s.{c}, 0.0) AS {c}" for c in _STORM_ZERO_DOUBLE)},
       coalesce(s.any_storm, 0) AS any_storm
FROM o LEFT JOIN w ON w.fips_code = o.fips_code AND w.date = o.date
       LEFT JOIN s ON s.fips_code = o.fips_code AND s.date = o.date
"""


def over_features(select_sql: str) -> str:
    return (
        f"WITH f0 AS ({COUNTY_DAY_FEATURES_SQL}), "
        "f AS (SELECT *, CAST(outage_pct > 0.05 AS INTEGER) AS significant FROM f0) " + select_sql
    )


COUNTY_YEAR_SUMMARY_SQL = over_features("""
SELECT fips_code, county, year, CAST(sum(outage_flag) AS BIGINT) AS outage_days,
       CAST(sum(significant) AS BIGINT) AS significant_days, CAST(0.25 AS DOUBLE) * sum(sum_customers_out) AS customer_hours,
       max(max_customers_out) AS peak_customers_out, CAST(sum(any_storm) AS BIGINT) AS storm_days,
       sum(total_damage) AS storm_damage, count(station_count) AS weather_days
FROM f GROUP BY fips_code, county, year
""")

OUTAGE_RATE_BY_TMIN_BAND_SQL = over_features("""
SELECT CAST(floor(tmin / 5.0) * 5.0 AS DOUBLE) AS band_low, count(*) AS county_days,
       100.0 * avg(outage_flag) AS outage_day_pct, 100.0 * avg(significant) AS significant_pct
FROM f WHERE tmin IS NOT NULL GROUP BY 1
""")

STORM_OUTAGE_COOCCURRENCE_SQL = over_features(
    " UNION ALL ".join(
        f"SELECT '{c}' AS category, count(*) AS county_days, 100.0 * avg(outage_flag) AS outage_day_pct, "
        f"100.0 * avg(significant) AS significant_pct FROM f WHERE {c} = 1"
        for c in list(config.STORM_CATEGORIES) + ["other"]
    )
    + " UNION ALL SELECT 'none' AS category, count(*) AS county_days, 100.0 * avg(outage_flag) AS outage_day_pct, "
    "100.0 * avg(significant) AS significant_pct FROM f WHERE "
    + " AND ".join(f"{c} = 0" for c in list(config.STORM_CATEGORIES) + ["other"])
)

_CATS = list(config.STORM_CATEGORIES) + ["other"]
STORM_OUTAGE_LAG_SQL = over_features(
    ", s AS (SELECT DISTINCT fips_code, date, " + ", ".join(_CATS) + " FROM f WHERE 1 IN (" + ", ".join(_CATS) + ")), "
    "t AS (" + " UNION ALL ".join(f"SELECT fips_code, date, '{c}' AS category FROM s WHERE {c} = 1" for c in _CATS) + "), "
    "sp AS (SELECT fips_code, CAST(date + INTERVAL (l) DAY AS DATE) AS date, category, l AS lag "
    "FROM t, range(0, 4) AS r(l)) "
    "SELECT sp.category, CAST(sp.lag AS INTEGER) AS lag, count(*) AS county_days, "
    "100.0 * avg(f.outage_flag) AS outage_day_pct, 100.0 * avg(f.significant) AS significant_pct "
    "FROM sp JOIN f ON f.fips_code = sp.fips_code AND f.date = sp.date GROUP BY sp.category, sp.lag"
)


def profile_sql(table_sql: str, columns) -> str:
    """Reference profile of a table: one row per column with the table-wide figures."""
    per = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, count({c}) AS non_null FROM t" for i, c in enumerate(columns)
    )
    return (
        f"WITH t AS ({table_sql}), p AS ({per}), "
        "g AS (SELECT count(*) AS rows, min(date) AS min_date, max(date) AS max_date FROM t), "
        "k AS (SELECT count(*) AS distinct_keys FROM (SELECT DISTINCT fips_code, date FROM t) AS d) "
        "SELECT p.column_name, p.position, p.non_null, g.rows, k.distinct_keys, g.min_date, g.max_date FROM p, g, k"
    )


OUTAGE_DAILY_PROFILE_SQL = profile_sql(QO.OUTAGE_DAILY_SQL, OUTAGE_DAILY_COLUMNS)
STORM_DAILY_PROFILE_SQL = profile_sql(QS.STORM_DAILY_SQL, STORM_DAILY_COLUMNS)
WEATHER_DAILY_PROFILE_SQL = profile_sql(QW.WEATHER_DAILY_SQL, WEATHER_DAILY_COLUMNS)

OUTAGE_FILTER_RETENTION_SQL = f"""
SELECT CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) AS year, source_file, count(*) AS rows_read,
       count(*) FILTER (WHERE state = 'Texas') AS rows_kept
FROM ({QO.CHOSEN_READINGS_SQL}) AS r GROUP BY source_file
"""

ENRICHMENT_MATCH_REPORT_SQL = QO.over_daily("""
SELECT year, count(*) AS rows, count(total_customers) AS matched, 100.0 * count(total_customers) / count(*) AS match_pct,
       max(coverage_available) AS coverage_available
FROM od GROUP BY year
""")

assert len(FEATURE_COLUMNS) == len(set(FEATURE_COLUMNS))
