"""Queries for planning: extreme weather, the effect of storms, true burden, next month's risk, similar weeks.

Each takes a Spark session and the folder of the input tables and returns a DataFrame. Those over the
dense outage table also take the path of its written copy as `daily`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid import config
from stormgrid.operators import planning as P
from stormgrid.operators.spells import similar_weather_spells as compare_weeks
from stormgrid.operators.storms import STORM_DAILY_COLUMNS, build_storm_daily
from stormgrid.plans.storm_refresh import StormTable, oldest_event_files
from stormgrid.queries.features import COUNTY_DAY_FEATURES_SQL, county_day_features
from stormgrid.queries.outage import OUTAGE_DAILY_SQL, outage_daily
from stormgrid.queries.storm import STORM_DAILY_SQL, STORM_EVENTS_LATEST_REVISION_SQL
from stormgrid.queries.weather import WEATHER_GAP_FILL_SQL, weather_gap_fill
from stormgrid.session import new_work_dir
from stormgrid.sources.tables import Tables


def _dense(spark: SparkSession, data_dir: str, daily: str | None) -> DataFrame:
    return spark.read.parquet(daily) if daily else outage_daily(spark, data_dir)


def extreme_weather_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat, cold, rain, snow and wind to expect once in 10 and in 50 years, per county."""
    return P.extreme_weather_levels(weather_gap_fill(spark, data_dir))


def storm_effect_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often storm days have an outage than like days without storms, per category."""
    return P.storm_effect_matched(county_day_features(spark, data_dir))


def coverage_adjusted_burden(spark: SparkSession, data_dir: str, daily: str | None = None) -> DataFrame:
    """Customer-hours lost per county and year, allowing for customers that the feed didn't cover."""
    return P.coverage_adjusted_burden(_dense(spark, data_dir, daily))


def county_risk_ranking(spark: SparkSession, data_dir: str, daily: str | None = None) -> DataFrame:
    """Counties ranked by the outage days forecast for each month from 2022 on."""
    return P.county_risk_ranking(_dense(spark, data_dir, daily))


def similar_weather_spells(spark: SparkSession, data_dir: str, daily: str | None = None) -> DataFrame:
    """For each county's week, the earlier week with the most similar temperatures, and the outages of both."""
    return compare_weeks(weather_gap_fill(spark, data_dir), _dense(spark, data_dir, daily))


def storm_daily_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """What changes in the storm table of each year's first event file once the revised files are in."""
    t = Tables(spark, data_dir)
    table = StormTable(spark, work_dir or new_work_dir(spark, "storm_daily_refresh"))
    if table.version() is None:
        table.publish(build_storm_daily(oldest_event_files(t.storm_events), t.zone_crosswalk))
    return table.refresh(t.storm_events, t.zone_crosswalk)


_ELEMENTS = [e.lower() for e in config.WEATHER_ELEMENTS]

EXTREME_WEATHER_LEVELS_SQL = f"""
WITH g AS ({WEATHER_GAP_FILL_SQL}),
v AS ({" UNION ALL ".join(f"SELECT fips_code, '{e}' AS element, year(date) AS y, {'-min' if e == 'tmin' else 'max'}({e}) AS x FROM g GROUP BY ALL" for e in _ELEMENTS)}),
r AS (SELECT *, row_number() OVER (PARTITION BY fips_code, element ORDER BY x NULLS LAST) AS i FROM v),
f AS (SELECT fips_code, element, count(x) AS n, avg(x) AS m, sum((i - 1) * x) / nullif(count(x) * (count(x) - 1), 0) AS b,
             CASE element WHEN 'tmin' THEN -1 ELSE 1 END AS sign FROM r GROUP BY ALL),
s AS (SELECT *, (2 * b - m) / ln(2) AS s FROM f)
SELECT fips_code, element, CAST(n AS INTEGER) AS years,
       sign * (m - 0.5772156649 * s - s * ln(-ln(1 - 1 / 10.0::DOUBLE))) AS level_10,
       sign * (m - 0.5772156649 * s - s * ln(-ln(1 - 1 / 50.0::DOUBLE))) AS level_50
FROM s
"""

STORM_EFFECT_MATCHED_SQL = (
    f"""
WITH d AS (SELECT fips_code, date, max(outage_flag) AS o, {", ".join(f"max({c}) AS {c}" for c in ("any_storm", *config.STORM_CATEGORIES))}
           FROM ({COUNTY_DAY_FEATURES_SQL}) AS f GROUP BY fips_code, date),
c AS (SELECT d.*, p.o AS before FROM d JOIN d p ON p.fips_code = d.fips_code AND p.date = d.date - 1
      JOIN d q ON q.fips_code = d.fips_code AND q.date = d.date - 2 WHERE p.any_storm = 0 AND q.any_storm = 0),
m AS (SELECT s.fips_code, s.date, avg(w.o) AS plain, avg(w.before) AS plain_before
      FROM c s JOIN c w ON w.fips_code = s.fips_code AND date_trunc('month', w.date) = date_trunc('month', s.date)
      WHERE s.any_storm = 1 AND w.any_storm = 0 GROUP BY ALL),
j AS (SELECT c.*, plain, plain_before FROM c LEFT JOIN m USING (fips_code, date) WHERE any_storm = 1)
"""
    + " UNION ALL ".join(
        f"SELECT '{c}' AS category, count(plain) AS storm_days, count(*) - count(plain) AS unmatched_days, "
        "100 * avg(o) FILTER (WHERE plain IS NOT NULL) AS outage_pct, 100 * avg(plain) AS plain_pct, "
        f"100 * avg(before) FILTER (WHERE plain IS NOT NULL) AS before_pct, 100 * avg(plain_before) AS plain_before_pct FROM j WHERE {c} = 1"
        for c in config.STORM_CATEGORIES
    )
)

COVERAGE_ADJUSTED_BURDEN_SQL = f"""
WITH n AS (SELECT fips_code, county, year, 0.25::DOUBLE * sum(sum_customers_out) AS hours, max(coverage_min) AS least, max(coverage_max) AS most,
                  max(total_customers_adj) AS customers FROM ({OUTAGE_DAILY_SQL}) AS o WHERE coverage_available = 1 GROUP BY ALL)
SELECT fips_code, year, any_value(hours) AS reported_hours, any_value(hours) / nullif(any_value(most), 0) AS low_hours,
       any_value(hours) / nullif(any_value(least), 0) AS high_hours,
       any_value(hours) / nullif(any_value(most), 0) / nullif(any_value(customers), 0) AS low_per_customer,
       any_value(hours) / nullif(any_value(least), 0) / nullif(any_value(customers), 0) AS high_per_customer
FROM n GROUP BY fips_code, year
"""

_OLDEST_SQL = r"""
SELECT * FROM storm_events WHERE source_file IN (
  SELECT arg_min(source_file, (regexp_extract(source_file, '_c([0-9]{8})', 1), source_file))
  FROM storm_events GROUP BY regexp_extract(source_file, '_d([0-9]{4})', 1))"""
_SAME_SQL = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in STORM_DAILY_COLUMNS[2:] if c != "total_damage")

STORM_DAILY_REFRESH_SQL = f"""
WITH oldest AS ({_OLDEST_SQL}), latest AS ({STORM_EVENTS_LATEST_REVISION_SQL}),
b AS ({STORM_DAILY_SQL.replace("FROM storm_events", "FROM oldest")}), a AS ({STORM_DAILY_SQL.replace("FROM storm_events", "FROM latest")})
SELECT coalesce(b.fips_code, a.fips_code) AS fips_code, coalesce(b.date, a.date) AS date,
       CASE WHEN b.date IS NULL THEN 'added' WHEN a.date IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(b.total_events, 0) AS events_before, coalesce(a.total_events, 0) AS events_after,
       coalesce(b.total_damage, 0) AS damage_before, coalesce(a.total_damage, 0) AS damage_after
FROM b FULL JOIN a ON coalesce(b.fips_code, '') = coalesce(a.fips_code, '') AND b.date = a.date
WHERE b.date IS NULL OR a.date IS NULL OR NOT ({_SAME_SQL}) OR round(abs(b.total_damage - a.total_damage), 4) >= 0.01
"""
