"""Queries over the outage readings: the dense county-by-day table and its analyses.

Each query takes a Spark session and the folder holding the input tables, and returns a
DataFrame. The analyses also take the path of a written dense table as `daily`, so that many
reports share one pass over the raw readings. Beside each query whose result can be written in SQL stands a reference
statement for DuckDB over the same tables (registered as views under their names); the
tests compare the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormgrid import config
from stormgrid.operators import analysis as A
from stormgrid.operators import outages as O
from stormgrid.sources.tables import Tables


def outage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense in-state county-by-day outage table for 2014-2023."""
    t = Tables(spark, data_dir)
    return O.build_outage_daily(t.outage_readings, t.county_customers, t.coverage_history)


def outage_daily_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state readings rolled up to one row per county name and day with readings."""
    return O.outage_daily_sparse(Tables(spark, data_dir).outage_readings)


def outage_daily_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense county-by-day outage table for every state in the readings."""
    t = Tables(spark, data_dir)
    return O.build_outage_daily_all_states(t.outage_readings, t.county_customers)


def outage_reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the chosen files whose count is not a clean whole number, with the reason."""
    r = Tables(spark, data_dir).outage_readings
    return O.reading_rejects(O.select_outage_files(r, O.choose_outage_files(r)))


def _daily(spark, data_dir, daily=None):
    """The dense outage table: read from the path `daily` of a written one if given, else built."""
    return spark.read.parquet(daily) if daily else outage_daily(spark, data_dir)


def _days(spark, data_dir, start_date: str, end_date: str):
    """The dense outage table of some days only; other days' readings are not aggregated."""
    t = Tables(spark, data_dir)
    bounds = date.fromisoformat(start_date), date.fromisoformat(end_date)
    return O.build_outage_days(t.outage_readings, t.county_customers, t.coverage_history, bounds)


def outage_impact_ratio(spark, data_dir, daily=None):
    return A.outage_impact_ratio(_daily(spark, data_dir, daily))


def top_counties_by_frequency(spark, data_dir, daily=None):
    return A.top_counties_by_frequency(_daily(spark, data_dir, daily), 20)


def top_counties_by_frequency_since_2018(spark, data_dir, daily=None):
    if daily:
        return A.top_counties_by_frequency(spark.read.parquet(daily), 20, since_year=2018)
    return A.top_counties_by_frequency(_days(spark, data_dir, "2018-01-01", "2023-12-31"), 20)


def top_counties_by_burden(spark, data_dir, daily=None):
    return A.top_counties_by_burden(_daily(spark, data_dir, daily), 5)


def top_counties_by_rate(spark, data_dir, daily=None):
    return A.top_counties_by_rate(_daily(spark, data_dir, daily), 30)


def county_year_heatmap(spark, data_dir, daily=None):
    d = _daily(spark, data_dir, daily)
    return A.county_year_heatmap(d, A.top_counties_by_rate(d, 30))


def largest_daily_peaks(spark, data_dir, daily=None):
    return A.largest_daily_peaks(_daily(spark, data_dir, daily), 10)


def sample_outage_days(spark, data_dir, daily=None):
    return A.sample_outage_days(_daily(spark, data_dir, daily), 10_000, seed=42)


def monthly_significant_frequency(spark, data_dir, daily=None):
    return A.monthly_frequency(_daily(spark, data_dir, daily), A.SIG, "significant_pct")


def monthly_outage_day_rate(spark, data_dir, daily=None):
    return A.monthly_frequency(_daily(spark, data_dir, daily), "outage_flag", "outage_day_pct")


def monthly_outage_severity(spark, data_dir, daily=None):
    return A.monthly_outage_severity(_daily(spark, data_dir, daily))


def monthly_severity_approx(spark, data_dir, daily=None):
    return A.monthly_severity_approx(_daily(spark, data_dir, daily))


def outage_class_balance(spark, data_dir, daily=None):
    return A.class_balance(_daily(spark, data_dir, daily), "outage_flag")


def significant_class_balance(spark, data_dir, daily=None):
    return A.class_balance(_daily(spark, data_dir, daily), A.SIG)


def outage_day_summary(spark, data_dir, daily=None):
    return A.outage_day_summary(_daily(spark, data_dir, daily))


def outage_days_per_county_year(spark, data_dir, daily=None):
    return A.outage_days_per_county_year(_daily(spark, data_dir, daily))


def outage_duration_stats(spark, data_dir, daily=None):
    return A.outage_duration_stats(_daily(spark, data_dir, daily))


def outage_duration_quantiles_approx(spark, data_dir, daily=None):
    return A.outage_duration_quantiles_approx(_daily(spark, data_dir, daily))


def outage_duration_histogram(spark, data_dir, daily=None):
    return A.outage_duration_histogram(_daily(spark, data_dir, daily), 50)


def impact_ratio_histogram(spark, data_dir, daily=None):
    return A.impact_ratio_histogram(_daily(spark, data_dir, daily), 50, 96.0)


def impact_ratio_stats(spark, data_dir, daily=None):
    return A.impact_ratio_stats(_daily(spark, data_dir, daily))


def duration_box_stats(spark, data_dir, daily=None):
    return A.duration_box_stats(_daily(spark, data_dir, daily))


def covered_yearly_summary(spark, data_dir, daily=None):
    return A.covered_yearly_summary(_daily(spark, data_dir, daily))


def covered_outage_rate(spark, data_dir, daily=None):
    return A.covered_outage_rate(_daily(spark, data_dir, daily))


def outage_episodes(spark, data_dir, daily=None):
    """Runs of consecutive outage days per county, as single events."""
    return A.outage_episodes(_daily(spark, data_dir, daily))


def county_reliability(spark, data_dir, daily=None):
    """Customer-hours out per customer, per county and year."""
    return A.county_reliability(_daily(spark, data_dir, daily))


# Test period of the period summary: a winter storm in early 2022.
PERIOD_START = "2022-01-25"
PERIOD_END = "2022-02-10"


def period_outage_summary(spark, data_dir, start_date: str = PERIOD_START, end_date: str = PERIOD_END, daily=None):
    """Outages per county over the days from `start_date` to `end_date`."""
    days = spark.read.parquet(daily) if daily else _days(spark, data_dir, start_date, end_date)
    return A.period_outage_summary(days, start_date, end_date)


def statewide_daily_outage(spark, data_dir, daily=None):
    """Per day, the sum of all counties' peaks and the number of counties with a significant outage."""
    return A.statewide_daily_outage(_daily(spark, data_dir, daily))


def major_event_days(spark, data_dir, daily=None):
    """Days of 2019-2023 on which customers were without power for far longer than in the five years before."""
    return A.major_event_days(_daily(spark, data_dir, daily), first_year=2019)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_GROWTH_CASE = "CASE year " + " ".join(
    f"WHEN {y} THEN CAST({f} AS DOUBLE)" for y, f in sorted(config.GROWTH_FACTORS.items())
) + " ELSE CAST(1.0 AS DOUBLE) END"

# Readings of the chosen yearly files, with the count coerced and the day.
CHOSEN_READINGS_SQL = r"""
SELECT r.*, CAST(r.run_start_time AS DATE) AS date,
       CASE WHEN regexp_full_match(trim(r.customers_out), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trunc(CAST(trim(r.customers_out) AS DOUBLE)) AS BIGINT) ELSE 0 END AS c
FROM outage_readings r
WHERE r.source_file IN (
  SELECT coalesce(max(CASE WHEN f.source_file = 'outages_' || y.y || '.csv' THEN f.source_file END),
                  max(CASE WHEN f.source_file = 'otuages_' || y.y || '.csv' THEN f.source_file END))
  FROM range(2014, 2024) AS y(y), (SELECT DISTINCT source_file FROM outage_readings) AS f
  GROUP BY y.y)
"""

OUTAGE_DAILY_SPARSE_SQL = f"""
SELECT fips_code, county, date, max(c) AS max_customers_out, CAST(sum(c) AS BIGINT) AS sum_customers_out,
       count(*) AS outage_intervals, CAST(0.25 AS DOUBLE) * count(*) AS outage_hours
FROM ({CHOSEN_READINGS_SQL}) AS rd
WHERE state = 'Texas'
GROUP BY fips_code, county, date
"""

OUTAGE_DAILY_SQL = f"""
WITH agg AS ({OUTAGE_DAILY_SPARSE_SQL}),
pairs AS (SELECT DISTINCT fips_code, county FROM agg),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2014-01-01', DATE '2024-01-01', INTERVAL 1 DAY) AS t(d)),
dense AS (
  SELECT p.fips_code, p.county, d.date,
         coalesce(a.max_customers_out, 0) AS max_customers_out,
         coalesce(a.sum_customers_out, 0) AS sum_customers_out,
         coalesce(a.outage_intervals, 0) AS outage_intervals
  FROM pairs p CROSS JOIN days d
  LEFT JOIN agg a ON a.fips_code = p.fips_code AND a.date = d.date),
cust AS (
  SELECT CASE WHEN length(county_fips) < 5 THEN lpad(county_fips, 5, '0') ELSE county_fips END AS fips_code,
         customers FROM county_customers),
cov AS (
  SELECT CASE
           WHEN regexp_full_match(trim(year), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
             THEN CAST(substr(trim(year), 1, 4) AS INTEGER)
           WHEN regexp_full_match(trim(year), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
             THEN CAST(split_part(trim(year), '/', 3) AS INTEGER)
           WHEN regexp_full_match(trim(year), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
             THEN 2000 + CAST(split_part(trim(year), '/', 3) AS INTEGER)
         END AS year, min_pct_covered, max_pct_covered
  FROM coverage_history WHERE state = 'TX'),
base AS (
  SELECT d.*, CAST(c.customers AS BIGINT) AS total_customers, CAST(year(d.date) AS INTEGER) AS year
  FROM dense d LEFT JOIN cust c ON c.fips_code = d.fips_code),
adj AS (
  SELECT b.*, v.min_pct_covered AS coverage_min, v.max_pct_covered AS coverage_max,
         {_GROWTH_CASE.replace("CASE year", "CASE b.year")} AS growth_factor
  FROM base b LEFT JOIN cov v ON v.year = b.year)
SELECT fips_code, county, date, max_customers_out, sum_customers_out, outage_intervals,
       CAST(0.25 AS DOUBLE) * outage_intervals AS outage_hours, CAST(max_customers_out > 0 AS INTEGER) AS outage_flag,
       total_customers, year, coverage_min, coverage_max, CAST(coverage_min IS NOT NULL AS INTEGER) AS coverage_available,
       growth_factor, round_even(total_customers * growth_factor, 0) AS total_customers_adj,
       CASE WHEN round_even(total_customers * growth_factor, 0) > 0
            THEN max_customers_out / round_even(total_customers * growth_factor, 0) ELSE 0.0 END AS outage_pct,
       CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year
FROM adj
"""


def over_daily(select_sql: str) -> str:
    """A statement over the dense outage table, given as the view `od` with `significant`."""
    return (
        f"WITH od0 AS ({OUTAGE_DAILY_SQL}), "
        "od AS (SELECT *, CAST(outage_pct > 0.05 AS INTEGER) AS significant FROM od0) " + select_sql
    )


TOP_COUNTIES_BY_FREQUENCY_SQL_TEMPLATE = """
SELECT fips_code, county, significant_days, total_days, avg_max_customers, significant_pct,
       CAST(row_number() OVER (ORDER BY significant_pct DESC, fips_code, county) AS INTEGER) AS rank
FROM (SELECT fips_code, county, CAST(sum(significant) AS BIGINT) AS significant_days, count(*) AS total_days,
             coalesce(avg(CASE WHEN max_customers_out > 0 THEN CAST(max_customers_out AS DOUBLE) END), 0.0) AS avg_max_customers,
             round_even(100.0 * sum(significant) / count(*), 2) AS significant_pct
      FROM od {where} GROUP BY fips_code, county) g
ORDER BY significant_pct DESC, fips_code, county LIMIT 20
"""

TOP_COUNTIES_BY_FREQUENCY_SQL = over_daily(TOP_COUNTIES_BY_FREQUENCY_SQL_TEMPLATE.format(where=""))
TOP_COUNTIES_BY_FREQUENCY_SINCE_2018_SQL = over_daily(
    TOP_COUNTIES_BY_FREQUENCY_SQL_TEMPLATE.format(where="WHERE year >= 2018")
)

TOP_COUNTIES_BY_BURDEN_SQL = over_daily("""
SELECT fips_code, county, total_customers_out,
       CAST(row_number() OVER (ORDER BY total_customers_out DESC, fips_code, county) AS INTEGER) AS rank
FROM (SELECT fips_code, county, CAST(sum(sum_customers_out) AS BIGINT) AS total_customers_out FROM od GROUP BY ALL) g
ORDER BY total_customers_out DESC, fips_code, county LIMIT 5
""")

TOP_COUNTIES_BY_RATE_SQL = over_daily("""
SELECT county, significant_rate, CAST(row_number() OVER (ORDER BY significant_rate DESC, county) AS INTEGER) AS rank
FROM (SELECT county, avg(significant) AS significant_rate FROM od GROUP BY county) g
ORDER BY significant_rate DESC, county LIMIT 30
""")

COUNTY_YEAR_HEATMAP_SQL = over_daily(
    """, top AS (SELECT county FROM od GROUP BY county ORDER BY avg(significant) DESC, county LIMIT 30)
SELECT county, """
    + ", ".join(
        f"coalesce(100.0 * avg(CASE WHEN year = {y} THEN CAST(significant AS DOUBLE) END), 0.0) AS y{y}"
        for y in config.YEARS
    )
    + " FROM od WHERE county IN (SELECT county FROM top) GROUP BY county"
)

LARGEST_DAILY_PEAKS_SQL = over_daily("""
SELECT CAST(row_number() OVER (ORDER BY max_customers_out DESC, fips_code, date, county) AS INTEGER) AS rank,
       fips_code, county, date, max_customers_out
FROM od ORDER BY max_customers_out DESC, fips_code, date, county LIMIT 10
""")

MONTHLY_SIGNIFICANT_FREQUENCY_SQL = over_daily(
    "SELECT month, 100.0 * avg(significant) AS significant_pct FROM od GROUP BY month"
)
MONTHLY_OUTAGE_DAY_RATE_SQL = over_daily(
    "SELECT month, 100.0 * avg(outage_flag) AS outage_day_pct FROM od GROUP BY month"
)
MONTHLY_OUTAGE_SEVERITY_SQL = over_daily("""
SELECT month, count(*) AS significant_days, quantile_cont(CAST(max_customers_out AS DOUBLE), 0.5) AS median_peak
FROM od WHERE significant = 1 GROUP BY month
""")

_BALANCE = """
SELECT f.flag, CAST(count(od.{c}) AS BIGINT) AS count,
       CASE WHEN (SELECT count(*) FROM od) > 0 THEN 100.0 * count(od.{c}) / (SELECT count(*) FROM od) END AS pct
FROM (VALUES (0), (1)) AS f(flag) LEFT JOIN od ON od.{c} = f.flag GROUP BY f.flag
"""
OUTAGE_CLASS_BALANCE_SQL = over_daily(_BALANCE.format(c="outage_flag"))
SIGNIFICANT_CLASS_BALANCE_SQL = over_daily(_BALANCE.format(c="significant"))

OUTAGE_DAY_SUMMARY_SQL = over_daily("""
SELECT quantile_cont(CAST(max_customers_out AS DOUBLE), 0.5) AS median_peak, avg(max_customers_out) AS mean_peak,
       quantile_cont(outage_hours, 0.5) AS median_hours, avg(outage_hours) AS mean_hours,
       quantile_cont(100.0 * outage_pct, 0.5) AS median_outage_pct, avg(100.0 * outage_pct) AS mean_outage_pct
FROM od WHERE outage_flag = 1
""")

OUTAGE_DAYS_PER_COUNTY_YEAR_SQL = over_daily("""
SELECT count(*) AS county_years, quantile_cont(CAST(n AS DOUBLE), 0.5) AS median_days, avg(n) AS mean_days
FROM (SELECT county, year, count(*) AS n FROM od WHERE outage_flag = 1 GROUP BY county, year) g
""")

OUTAGE_DURATION_STATS_SQL = over_daily("""
SELECT count(outage_hours) AS outage_days, quantile_cont(outage_hours, 0.5) AS median_hours,
       avg(outage_hours) AS mean_hours, quantile_cont(outage_hours, 0.75) AS p75_hours,
       quantile_cont(outage_hours, 0.9) AS p90_hours, max(outage_hours) AS max_hours
FROM od WHERE outage_flag = 1
""")

_HISTOGRAM = """
, v AS (SELECT CAST({expr} AS DOUBLE) AS v FROM od WHERE outage_flag = 1),
b0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v HAVING min(v) IS NOT NULL),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
e AS (SELECT i AS bin, lo + i * ((hi - lo) / 50.0) AS lower,
             CASE WHEN i + 1 >= 50 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50.0) END AS upper
      FROM b, range(0, 50) AS t(i))
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM v WHERE v.v >= e.lower AND (v.v < e.upper OR (e.bin = 49 AND v.v <= e.upper))) AS count
FROM e
"""
OUTAGE_DURATION_HISTOGRAM_SQL = over_daily(_HISTOGRAM.format(expr="outage_hours"))
IMPACT_RATIO_HISTOGRAM_SQL = over_daily(
    _HISTOGRAM.format(expr="least(CAST(sum_customers_out AS DOUBLE) / max_customers_out, 96.0)")
)

OUTAGE_IMPACT_RATIO_SQL = over_daily("""
SELECT fips_code, county, date, max_customers_out, sum_customers_out, outage_hours,
       CAST(sum_customers_out AS DOUBLE) / max_customers_out AS impact_ratio
FROM od WHERE outage_flag = 1
""")

IMPACT_RATIO_STATS_SQL = over_daily("""
SELECT quantile_cont(r, 0.5) AS median_ratio, avg(r) AS mean_ratio, min(r) AS min_ratio, max(r) AS max_ratio
FROM (SELECT CAST(sum_customers_out AS DOUBLE) / max_customers_out AS r FROM od WHERE outage_flag = 1) g
""")

DURATION_BOX_STATS_SQL = over_daily("""
, q AS (SELECT year, quantile_cont(outage_hours, 0.25) AS q1, quantile_cont(outage_hours, 0.5) AS median,
               quantile_cont(outage_hours, 0.75) AS q3
        FROM od WHERE outage_flag = 1 GROUP BY year)
SELECT q.year, q.q1, q.median, q.q3,
       least(min(CASE WHEN o.outage_hours >= q.q1 - 1.5 * (q.q3 - q.q1) THEN o.outage_hours END), q.q1) AS lower_whisker,
       greatest(max(CASE WHEN o.outage_hours <= q.q3 + 1.5 * (q.q3 - q.q1) THEN o.outage_hours END), q.q3) AS upper_whisker
FROM q JOIN od o ON o.year = q.year AND o.outage_flag = 1
GROUP BY q.year, q.q1, q.median, q.q3
""")

COVERED_YEARLY_SUMMARY_SQL = over_daily("""
SELECT year, 100.0 * avg(outage_flag) AS outage_day_pct,
       coalesce(100.0 * avg(CASE WHEN outage_pct > 0 THEN outage_pct END), 0.0) AS mean_outage_pct,
       coalesce(100.0 * quantile_cont(CASE WHEN outage_pct > 0 THEN outage_pct END, 0.5), 0.0) AS median_outage_pct,
       100.0 * max(outage_pct) AS max_outage_pct, 100.0 * max(coverage_min) AS coverage_min_pct,
       100.0 * max(coverage_max) AS coverage_max_pct
FROM od WHERE coverage_available = 1 GROUP BY year
""")

COVERED_OUTAGE_RATE_SQL = over_daily("""
SELECT count(*) AS county_days, count(*) FILTER (WHERE outage_flag = 1) AS outage_county_days,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE outage_flag = 1) / count(*) END AS outage_pct
FROM od WHERE coverage_available = 1
""")

PERIOD_OUTAGE_SUMMARY_SQL = over_daily(f"""
SELECT fips_code, county, count(*) AS days, CAST(sum(outage_flag) AS BIGINT) AS outage_days,
       CAST(sum(significant) AS BIGINT) AS significant_days, max(max_customers_out) AS peak_customers_out,
       arg_min(date, (-max_customers_out, date)) AS peak_date,
       CAST(0.25 AS DOUBLE) * sum(sum_customers_out) AS customer_hours, max(outage_pct) AS max_outage_pct
FROM od WHERE date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
GROUP BY fips_code, county
""")

OUTAGE_READING_REJECTS_SQL = rf"""
SELECT fips_code, county, state, run_start_time, source_file, customers_out,
       CASE WHEN customers_out IS NULL OR trim(customers_out) IN ('', 'NA') THEN 'missing'
            WHEN regexp_full_match(trim(customers_out), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'fraction'
            ELSE 'invalid' END AS reason
FROM ({CHOSEN_READINGS_SQL}) AS rd
WHERE customers_out IS NULL OR NOT regexp_full_match(customers_out, '[0-9]+')
"""

OUTAGE_DAILY_ALL_STATES_SQL = f"""
WITH rd AS (SELECT *, CASE WHEN length(fips_code) < 5 THEN lpad(fips_code, 5, '0') ELSE fips_code END AS fips5
            FROM ({CHOSEN_READINGS_SQL}) AS x),
agg AS (SELECT state, fips5 AS fips_code, county, date, max(c) AS mx, CAST(sum(c) AS BIGINT) AS sm, count(*) AS n
        FROM rd GROUP BY ALL),
pairs AS (SELECT DISTINCT state, fips_code, county FROM agg),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2014-01-01', DATE '2024-01-01', INTERVAL 1 DAY) AS t(d)),
dense AS (
  SELECT p.state, p.fips_code, p.county, d.date, coalesce(a.mx, 0) AS mx, coalesce(a.sm, 0) AS sm, coalesce(a.n, 0) AS n
  FROM pairs p CROSS JOIN days d
  LEFT JOIN agg a ON a.state = p.state AND a.fips_code = p.fips_code AND a.date = d.date),
cust AS (SELECT CASE WHEN length(county_fips) < 5 THEN lpad(county_fips, 5, '0') ELSE county_fips END AS fips_code,
                customers FROM county_customers),
j AS (SELECT d.*, CAST(c.customers AS BIGINT) AS total_customers,
             round_even(c.customers * {_GROWTH_CASE.replace("CASE year", "CASE year(d.date)")}, 0) AS adj
      FROM dense d LEFT JOIN cust c ON c.fips_code = d.fips_code)
SELECT state, fips_code, county, date, mx AS max_customers_out, sm AS sum_customers_out, n AS outage_intervals,
       CAST(0.25 AS DOUBLE) * n AS outage_hours, CAST(mx > 0 AS INTEGER) AS outage_flag, total_customers,
       adj AS total_customers_adj, CASE WHEN adj > 0 THEN mx / adj ELSE 0.0 END AS outage_pct
FROM j
"""

OUTAGE_EPISODES_SQL = over_daily("""
, d AS (SELECT fips_code, county, date, max(max_customers_out) AS peak, sum(sum_customers_out) AS total
        FROM od WHERE outage_flag = 1 GROUP BY fips_code, county, date),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY fips_code, county ORDER BY date) AS INTEGER) AS run FROM d)
SELECT fips_code, county, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       max(peak) AS peak_customers_out, CAST(0.25 AS DOUBLE) * sum(total) AS customer_hours
FROM r GROUP BY fips_code, county, run
""")

COUNTY_RELIABILITY_SQL = over_daily("""
SELECT fips_code, county, year, max(total_customers_adj) AS customers,
       CAST(0.25 AS DOUBLE) * sum(sum_customers_out) AS customer_hours,
       CASE WHEN max(total_customers_adj) > 0
            THEN CAST(0.25 AS DOUBLE) * sum(sum_customers_out) / max(total_customers_adj) END AS hours_per_customer,
       CAST(sum(outage_flag) AS BIGINT) AS outage_days
FROM od GROUP BY fips_code, county, year
""")

STATEWIDE_DAILY_OUTAGE_SQL = over_daily("""
SELECT date, CAST(sum(peak) AS BIGINT) AS peak_customers_out, CAST(sum(sig) AS BIGINT) AS significant_counties
FROM (SELECT date, fips_code, max(max_customers_out) AS peak, max(CASE WHEN outage_pct > 0.05 THEN 1 ELSE 0 END) AS sig
      FROM od GROUP BY date, fips_code) AS c GROUP BY date
""")

MAJOR_EVENT_DAYS_SQL = over_daily("""
, n AS (SELECT date, fips_code, county, sum(sum_customers_out) AS total, max(total_customers_adj) AS customers
        FROM od WHERE total_customers_adj > 0 GROUP BY ALL),
c AS (SELECT date, fips_code, max(total) AS total, max(customers) AS customers FROM n GROUP BY ALL),
d AS (SELECT date, 60.0 * 0.25 * sum(total) / sum(customers) AS saidi_minutes FROM c GROUP BY date),
t AS (SELECT y, CASE WHEN count(*) >= 2 THEN exp(avg(ln(saidi_minutes)) + 2.5 * stddev_samp(ln(saidi_minutes))) END AS threshold
      FROM range(2019, 2024) AS r(y) JOIN d ON year(date) BETWEEN y - 5 AND y - 1 AND saidi_minutes > 0 GROUP BY y)
SELECT date, saidi_minutes, threshold, CASE WHEN saidi_minutes > threshold THEN 1 ELSE 0 END AS major_event
FROM d LEFT JOIN t ON year(date) = y WHERE year(date) BETWEEN 2019 AND 2023
""")
