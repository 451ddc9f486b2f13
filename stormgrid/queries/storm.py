"""Queries over the storm events: events placed on counties, the county-day storm table and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid import config
from stormgrid.operators import storms as S
from stormgrid.operators.outages import in_region_readings
from stormgrid.queries.outage import CHOSEN_READINGS_SQL
from stormgrid.sources.tables import Tables


def storm_events_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.storm_events_by_county(t.storm_events, t.zone_crosswalk)


def storm_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.build_storm_daily(t.storm_events, t.zone_crosswalk)


def storm_event_rejects(spark, data_dir):
    t = Tables(spark, data_dir)
    return S.storm_event_rejects(t.storm_events, t.zone_crosswalk)


def storm_events_latest_revision(spark, data_dir):
    return S.latest_event_revision(Tables(spark, data_dir).storm_events)


def storm_filter_retention(spark, data_dir):
    return S.storm_filter_retention(Tables(spark, data_dir).storm_events)


def storm_category_coverage(spark, data_dir):
    return S.storm_category_coverage(storm_daily(spark, data_dir))


def zone_mapping_report(spark, data_dir):
    t = Tables(spark, data_dir)
    return S.zone_mapping_report(t.storm_events, t.zone_crosswalk)


def storm_event_impact(spark, data_dir):
    """Damage, casualties and the customer-hours lost in the three days from each event on."""
    t = Tables(spark, data_dir)
    return S.storm_event_impact(t.storm_events, t.zone_crosswalk, in_region_readings(t.outage_readings))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _dollars(c: str) -> str:
    t = f"trim({c})"
    body = f"substr({t}, 1, length({t}) - 1)"
    return (
        f"coalesce(CASE WHEN right({t}, 1) IN ('K', 'M', 'B') THEN "
        f"CASE WHEN regexp_full_match({body}, '{_DEC}') THEN CAST({body} AS DOUBLE) * "
        f"CASE right({t}, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 ELSE 1e9 END END "
        f"WHEN regexp_full_match({t}, '{_DEC}') THEN CAST({t} AS DOUBLE) END, 0.0)"
    )


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_DEC}') THEN CAST(trim({c}) AS DOUBLE) ELSE 0.0 END"


_CATEGORY_CASE = (
    "CASE "
    + " ".join(
        "WHEN event_type IN (" + ", ".join("'" + t + "'" for t in types) + f") THEN '{cat}'"
        for cat, types in config.STORM_TAXONOMY
    )
    + " ELSE 'other' END"
)

IN_STATE_EVENTS_SQL = f"""
SELECT *, CASE WHEN length(state_fips) < 2 THEN lpad(state_fips, 2, '0') ELSE state_fips END AS sf2,
       CASE WHEN length(cz_fips) < 3 THEN lpad(cz_fips, 3, '0') ELSE cz_fips END AS zone,
       CAST(try_strptime(begin_date_time, '%d-%b-%y %H:%M:%S') AS DATE) AS date,
       {_CATEGORY_CASE} AS category,
       {_dollars('damage_property')} + {_dollars('damage_crops')} AS total_damage,
       {_number('injuries_direct')} AS injuries, {_number('deaths_direct')} AS deaths
FROM storm_events
WHERE TRY_CAST(regexp_extract(source_file, '_d([0-9]{{4}})', 1) AS INTEGER) BETWEEN 2014 AND 2023
  AND state = 'TEXAS'
"""

TX_ZONES_SQL = """
SELECT CASE WHEN length(zone) < 3 THEN lpad(zone, 3, '0') ELSE zone END AS zone,
       CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS fips_code
FROM zone_crosswalk WHERE state = 'TX'
"""

STORM_EVENTS_BY_COUNTY_SQL = f"""
WITH e AS ({IN_STATE_EVENTS_SQL}), z AS ({TX_ZONES_SQL})
SELECT event_id, cz_type, sf2 || zone AS fips_code, date, event_type, category, magnitude, total_damage, injuries, deaths
FROM e WHERE cz_type = 'C'
UNION ALL
SELECT e.event_id, e.cz_type, z.fips_code, e.date, e.event_type, e.category, e.magnitude, e.total_damage, e.injuries, e.deaths
FROM e JOIN z ON z.zone = e.zone WHERE e.cz_type = 'Z'
"""

_FLAGS_SQL = ", ".join(
    f"CAST(max(CASE WHEN category = '{c}' THEN 1 ELSE 0 END) AS INTEGER) AS {c}"
    for c in list(config.STORM_CATEGORIES) + ["other"]
)

STORM_DAILY_SQL = f"""
SELECT fips_code, date, {", ".join(list(config.STORM_CATEGORIES) + ["other"])}, total_events, max_magnitude,
       total_damage, total_injuries, total_deaths,
       CAST(greatest({", ".join(config.STORM_CATEGORIES)}) AS INTEGER) AS any_storm
FROM (SELECT fips_code, date, {_FLAGS_SQL}, count(event_type) AS total_events, max(magnitude) AS max_magnitude,
             sum(total_damage) AS total_damage, sum(injuries) AS total_injuries, sum(deaths) AS total_deaths
      FROM ({STORM_EVENTS_BY_COUNTY_SQL}) AS l WHERE date IS NOT NULL
      GROUP BY fips_code, date) g
"""

STORM_EVENT_REJECTS_SQL = f"""
WITH e AS ({IN_STATE_EVENTS_SQL}), z AS (SELECT DISTINCT zone FROM ({TX_ZONES_SQL}) AS x)
SELECT event_id, source_file, cz_type, cz_fips, begin_date_time, event_type, reason FROM (
  SELECT e.*, CASE WHEN cz_type IS NULL OR cz_type NOT IN ('C', 'Z') THEN 'marine'
                   WHEN cz_type = 'Z' AND e.zone NOT IN (SELECT zone FROM z) THEN 'unmatched_zone'
                   WHEN date IS NULL THEN 'bad_date' END AS reason
  FROM e) r
WHERE reason IS NOT NULL
"""

STORM_EVENTS_LATEST_REVISION_SQL = """
SELECT event_id, state, state_fips, cz_type, cz_fips, begin_date_time, event_type, magnitude, damage_property,
       damage_crops, injuries_direct, deaths_direct, event_narrative, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                   ORDER BY regexp_extract(source_file, '_c([0-9]{8})', 1) DESC, source_file DESC) AS rn
      FROM storm_events
      WHERE TRY_CAST(regexp_extract(source_file, '_d([0-9]{4})', 1) AS INTEGER) BETWEEN 2014 AND 2023) r
WHERE rn = 1
"""

STORM_FILTER_RETENTION_SQL = """
SELECT source_file, CAST(regexp_extract(source_file, '_d([0-9]{4})', 1) AS INTEGER) AS year, count(*) AS rows_read,
       count(*) FILTER (WHERE state = 'TEXAS') AS rows_kept,
       count(*) FILTER (WHERE state = 'TEXAS' AND cz_type = 'C') AS kept_c,
       count(*) FILTER (WHERE state = 'TEXAS' AND cz_type = 'Z') AS kept_z
FROM storm_events
WHERE TRY_CAST(regexp_extract(source_file, '_d([0-9]{4})', 1) AS INTEGER) BETWEEN 2014 AND 2023
GROUP BY source_file
"""

STORM_CATEGORY_COVERAGE_SQL = (
    f"WITH sd AS ({STORM_DAILY_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS category, CAST(coalesce(sum({c}), 0) AS BIGINT) AS flagged_days FROM sd"
        for c in config.STORM_CATEGORIES
    )
)

ZONE_MAPPING_REPORT_SQL = f"""
WITH e AS ({IN_STATE_EVENTS_SQL}), z AS ({TX_ZONES_SQL}),
j AS (SELECT e.event_id FROM e JOIN z ON z.zone = e.zone WHERE e.cz_type = 'Z')
SELECT (SELECT count(*) FROM z) AS pairs, (SELECT count(DISTINCT zone) FROM z) AS zones,
       (SELECT count(DISTINCT fips_code) FROM z) AS counties,
       (SELECT count(*) FROM e WHERE cz_type = 'C') AS county_events,
       (SELECT count(*) FROM e WHERE cz_type = 'Z') AS zone_events,
       (SELECT count(*) FROM j) AS zone_rows,
       (SELECT count(*) FROM e WHERE cz_type = 'Z') - (SELECT count(DISTINCT event_id) FROM j) AS unmatched_zone_events
"""

STORM_EVENT_IMPACT_SQL = f"""
WITH latest AS ({STORM_EVENTS_LATEST_REVISION_SQL}),
located AS (SELECT DISTINCT l.event_id, l.date, l.event_type, l.category, l.total_damage, l.injuries, l.deaths, l.fips_code
            FROM ({STORM_EVENTS_BY_COUNTY_SQL.replace("FROM storm_events", "FROM latest")}) AS l WHERE l.fips_code IS NOT NULL AND l.date IS NOT NULL),
lost AS (SELECT fips_code, date AS day, sum(c) AS lost, max(c) AS peak FROM ({CHOSEN_READINGS_SQL}) AS r
         WHERE state = 'Texas' AND date BETWEEN DATE '2014-01-01' AND DATE '2023-12-31' GROUP BY ALL),
per AS (SELECT e.* EXCLUDE (fips_code), e.fips_code, sum(lost) AS lost, max(peak) AS peak
        FROM located AS e LEFT JOIN lost ON lost.fips_code = e.fips_code AND day BETWEEN e.date AND e.date + 2 GROUP BY ALL)
SELECT event_id, date, event_type, category, count(*) AS counties, total_damage, injuries, deaths,
       count(*) FILTER (WHERE peak > 0) AS outage_counties, CAST(0.25 * coalesce(sum(lost), 0) AS DOUBLE) AS customer_hours
FROM per GROUP BY event_id, date, event_type, category, total_damage, injuries, deaths
"""
