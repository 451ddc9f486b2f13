"""Queries over interruptions, their spread over neighbouring counties, and how counties report.

Each takes a Spark session and the folder of the input tables and returns a DataFrame. Reference
statements for DuckDB stand beside the queries whose result can be written in SQL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormgrid import config
from stormgrid.operators import interruptions as I
from stormgrid.operators import neighbours as N
from stormgrid.operators import outages as O
from stormgrid.operators import summaries as S
from stormgrid.queries.outage import CHOSEN_READINGS_SQL, outage_daily
from stormgrid.session import materialize, new_work_dir
from stormgrid.sources.tables import Tables


def interruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken interruption of a county, with its true start and end."""
    return I.interruption_sessions(I.county_readings(Tables(spark, data_dir).outage_readings))


def restoration_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from the peak of each significant interruption to half and to a tenth of it."""
    t = Tables(spark, data_dir)
    return I.restoration_times(I.county_readings(t.outage_readings), t.county_customers)


def outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per interruption that put more than 5% of a county's customers out."""
    t = Tables(spark, data_dir)
    return I.outage_alerts(I.county_readings(t.outage_readings), t.county_customers)


def county_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties that border each other or touch in a corner, from their outlines."""
    return N.county_adjacency(Tables(spark, data_dir).county_boundaries)


def outage_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant outages of neighbouring counties and successive days as single events."""
    t = Tables(spark, data_dir)
    days = materialize(N.significant_county_days(O.outage_daily_sparse(t.outage_readings), t.county_customers), "significant_days")
    return N.outage_footprints(materialize(N.footprint_days(days, N.county_adjacency(t.county_boundaries)), "footprint_days"))


def outage_spatial_correlation(spark: SparkSession, data_dir: str, daily: str | None = None) -> DataFrame:
    """Moran's I of the counties' shares of significant outage days, per year, with a permutation test."""
    dense = spark.read.parquet(daily) if daily else outage_daily(spark, data_dir)
    return N.outage_spatial_correlation(dense, N.county_adjacency(Tables(spark, data_dir).county_boundaries))


def stored_outage_quantiles(spark: SparkSession, data_dir: str, first: date = date(2021, 11, 1), last: date = date(2022, 3, 1), store: str | None = None) -> DataFrame:
    """Typical and extreme outage sizes of a period, from stored monthly summaries.

    `store` is a table of summaries written before; without one, the whole period's are written first.
    """
    if store is None:
        store = new_work_dir(spark, "outage_summaries")
        S.store_outage_summaries(Tables(spark, data_dir).outage_readings, store, *config.period_bounds())
    return S.outage_quantiles(spark.read.parquet(store), first, last)


def reporting_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a county's number of readings changed lastingly."""
    return S.reporting_breaks(Tables(spark, data_dir).outage_readings)


_NUMBERED_SQL = f"""
WITH slots AS (
  SELECT fips_code, run_start_time AS t, max(c) AS c FROM ({CHOSEN_READINGS_SQL}) AS rd
  WHERE state = 'Texas' AND c > 0 AND date BETWEEN DATE '2014-01-01' AND DATE '2023-12-31' GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY fips_code ORDER BY t) + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS begins FROM slots),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY fips_code ORDER BY t) AS nth FROM marked)"""

INTERRUPTION_SESSIONS_SQL = f"""{_NUMBERED_SQL}
SELECT fips_code, min(t) AS start_time, max(t) + INTERVAL 15 MINUTE AS end_time,
       (epoch(max(t)) - epoch(min(t))) / 3600.0 + CAST(0.25 AS DOUBLE) AS hours, max(c) AS peak_customers_out,
       arg_min(t, (-c, t)) AS peak_time, CAST(0.25 AS DOUBLE) * sum(c) AS customer_hours
FROM numbered GROUP BY fips_code, nth
"""



def _growth_sql(time: str) -> str:
    return f"CASE year({time}) " + " ".join(f"WHEN {y} THEN {f}::DOUBLE" for y, f in config.GROWTH_FACTORS.items()) + " ELSE 1.0 END"


_COUNTY_SQL = "lpad(k.county_fips, CAST(greatest(5, length(k.county_fips)) AS INTEGER), '0')"

OUTAGE_ALERTS_SQL = f"""{_NUMBERED_SQL}
SELECT n.fips_code, min(t) FILTER (WHERE base > 0 AND n.c / base > 0.05) AS opened_at, max(t) + INTERVAL 15 MINUTE AS closed_at, max(c) AS peak_customers_out
FROM (SELECT m.*, round_even(k.customers * {_growth_sql("t")}, 0) AS base FROM numbered m LEFT JOIN county_customers k ON {_COUNTY_SQL} = m.fips_code) AS n
GROUP BY n.fips_code, nth HAVING opened_at IS NOT NULL
"""

RESTORATION_TIMES_SQL = f"""{_NUMBERED_SQL},
peaks AS (
  SELECT fips_code, nth, min(t) AS start_time, max(t) + INTERVAL 15 MINUTE AS end_time, max(c) AS peak, arg_min(t, (-c, t)) AS peak_time
  FROM numbered GROUP BY fips_code, nth),
large AS (
  SELECT p.*, 100.0 * peak / round_even(k.customers * {_growth_sql("peak_time")}, 0) AS peak_pct
  FROM peaks p JOIN county_customers k ON {_COUNTY_SQL} = p.fips_code
  WHERE round_even(k.customers * {_growth_sql("peak_time")}, 0) > 0 AND peak / round_even(k.customers * {_growth_sql("peak_time")}, 0) > 0.05)
SELECT l.fips_code, l.start_time, l.peak_time, l.peak_pct,
       (epoch(coalesce(min(CASE WHEN n.t > l.peak_time AND n.c <= 0.5 * l.peak THEN n.t END), l.end_time)) - epoch(l.peak_time)) / 3600.0 AS hours_to_half,
       (epoch(coalesce(min(CASE WHEN n.t > l.peak_time AND 10 * n.c <= l.peak THEN n.t END), l.end_time)) - epoch(l.peak_time)) / 3600.0 AS hours_to_tenth
FROM large l JOIN numbered n ON n.fips_code = l.fips_code AND n.nth = l.nth
GROUP BY l.fips_code, l.start_time, l.peak_time, l.peak_pct, l.end_time
"""

COUNTY_ADJACENCY_SQL = """
WITH steps AS (
  SELECT fips_code, unnest(ring) AS p, unnest(list_concat(ring[2:], [NULL])) AS q FROM county_boundaries),
places AS (SELECT DISTINCT fips_code, p.lon AS x, p.lat AS y FROM steps WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL),
pieces AS (
  SELECT DISTINCT fips_code, least((p.lon, p.lat), (q.lon, q.lat)) AS a, greatest((p.lon, p.lat), (q.lon, q.lat)) AS b,
         sqrt((p.lon - q.lon) ** 2 + (p.lat - q.lat) ** 2) AS size
  FROM steps WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND q.lon IS NOT NULL AND q.lat IS NOT NULL AND (p.lon <> q.lon OR p.lat <> q.lat)),
borders AS (
  SELECT m.fips_code, o.fips_code AS neighbour_fips, sum(m.size) AS border_deg
  FROM pieces m JOIN pieces o ON m.a = o.a AND m.b = o.b AND m.fips_code <> o.fips_code GROUP BY ALL)
SELECT DISTINCT m.fips_code, o.fips_code AS neighbour_fips, CASE WHEN border_deg IS NULL THEN 'corner' ELSE 'edge' END AS kind,
       coalesce(border_deg, 0.0) AS border_deg
FROM places m JOIN places o ON m.x = o.x AND m.y = o.y AND m.fips_code <> o.fips_code
LEFT JOIN borders b ON b.fips_code = m.fips_code AND b.neighbour_fips = o.fips_code
"""
