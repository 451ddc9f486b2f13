"""The county-by-day outage table: file choice, cleaning, daily rollup, densifying, enrichment."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.functions import (
    calendar_columns,
    count_text_reason,
    pad_code,
    truncated_count,
    year_of_date_text,
)
from stormgrid.operators.lookup import bounded_broadcast
from stormgrid.session import materialize

log = logging.getLogger(__name__)

# Yearly outage files in order of preference: the correct name, then a misspelt one
# under which some years were published.
OUTAGE_FILE_NAMES = ("outages_{year}.csv", "otuages_{year}.csv")

DAILY_MEASURES = ("max_customers_out", "sum_customers_out", "outage_intervals")

OUTAGE_DAILY_COLUMNS = (
    "fips_code",
    "county",
    "date",
    "max_customers_out",
    "sum_customers_out",
    "outage_intervals",
    "outage_hours",
    "outage_flag",
    "total_customers",
    "year",
    "coverage_min",
    "coverage_max",
    "coverage_available",
    "growth_factor",
    "total_customers_adj",
    "outage_pct",
    "month",
    "day_of_week",
    "day_of_year",
)


# ---------------------------------------------------------------------------------------
# File choice
# ---------------------------------------------------------------------------------------


def outage_file_candidates(spark: SparkSession, years=config.YEARS, names=OUTAGE_FILE_NAMES) -> DataFrame:
    """(year, preference, source_file) for every year and every accepted file name."""
    rows = [(y, i, n.format(year=y)) for y in years for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "year int, preference int, source_file string")


def outage_file_choice(readings: DataFrame, years=config.YEARS, names=OUTAGE_FILE_NAMES) -> DataFrame:
    """(year, source_file): per year the most preferred file name present in the readings.

    Years without any file have no row. The result holds at most one row per year.
    """
    present = readings.select("source_file").distinct()
    cand = outage_file_candidates(readings.sparkSession, years, names)
    best = cand.join(present, "source_file", "left_semi").groupBy("year").agg(
        F.min(F.struct("preference", "source_file")).alias("best")
    )
    return best.select("year", F.col("best.source_file").alias("source_file"))


def choose_outage_files(readings: DataFrame, years=config.YEARS, names=OUTAGE_FILE_NAMES) -> list[str]:
    """Names of the files to read, one per year; warns about years without a file.

    Only the distinct file names reach the driver, at most one per year.
    """
    chosen = {r["year"]: r["source_file"] for r in outage_file_choice(readings, years, names).collect()}
    missing = [y for y in years if y not in chosen]
    if missing:
        log.warning("no outage file for years %s; their days count as days without outages", missing)
    return [chosen[y] for y in sorted(chosen)]


def select_outage_files(readings: DataFrame, files: list[str]) -> DataFrame:
    """Rows of the chosen files; the `IN` filter is pushed down to the Parquet scan."""
    return readings.where(F.col("source_file").isin(list(files)))


def filter_region(df: DataFrame, column: str, equals: str | None = None, prefix: str | None = None) -> DataFrame:
    """Case-sensitive region filter by exact value or by code prefix."""
    if equals is not None:
        df = df.where(F.col(column) == F.lit(equals))
    if prefix is not None:
        df = df.where(F.col(column).startswith(prefix))
    return df


# ---------------------------------------------------------------------------------------
# Cleaning and daily rollup
# ---------------------------------------------------------------------------------------


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings with a numeric `customers` (truncated, else 0) and their calendar `date`."""
    return readings.withColumns(
        {"customers": truncated_count("customers_out"), "date": F.to_date("run_start_time")}
    )


def reading_rejects(readings: DataFrame) -> DataFrame:
    """Readings whose count is not a clean whole number, with the reason (missing, fraction, invalid)."""
    return (
        readings.withColumn("reason", count_text_reason("customers_out"))
        .where(F.col("reason").isNotNull())
        .select("fips_code", "county", "state", "run_start_time", "source_file", "customers_out", "reason")
    )


def outage_daily_rollup(
    readings: DataFrame, keys=("fips_code", "county"), interval_hours: float = config.INTERVAL_HOURS
) -> DataFrame:
    """Peak, sum and count of the cleaned readings per key and day; zero and repeated readings count.

    A hash aggregate with a map-side partial step: only one partial row per key and day
    leaves each task, so a county with many readings does not skew the shuffle.
    """
    keys = list(keys)
    return (
        readings.where(F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(
            F.max("customers").alias("max_customers_out"),
            F.sum("customers").alias("sum_customers_out"),
            F.count(F.lit(1)).alias("outage_intervals"),
        )
        .withColumn("outage_hours", F.col("outage_intervals") * F.lit(interval_hours))
    )


def distinct_counties(daily: DataFrame, keys=("fips_code", "county")) -> DataFrame:
    """Distinct key pairs of the daily rollup."""
    return daily.select(*keys).distinct()


def county_date_grid(counties: DataFrame, years=config.YEARS, bounds=None) -> DataFrame:
    """Every county pair times every day from 1 January of the first year to 31 December of the
    last, or between the two days of `bounds`.

    Each pair row expands into its days with `explode(sequence(...))`, a narrow step with
    no join and no shuffle.
    """
    start, end = bounds or config.period_bounds(years)
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return counties.withColumn("date", F.explode(days))


def densify_outage_days(grid: DataFrame, daily: DataFrame, join_keys=("fips_code",)) -> DataFrame:
    """Grid left-joined to the daily measures on code and date; days without readings get zeros.

    The join ignores the county name, so a code read under two names gives each name's
    rows the measures of both names, as the source tables do.
    """
    on = list(join_keys) + ["date"]
    measures = daily.select(*on, *DAILY_MEASURES)
    out = grid.join(measures, on, "left").fillna(0, subset=list(DAILY_MEASURES))
    return out.withColumns(
        {
            "outage_hours": F.col("outage_intervals") * F.lit(config.INTERVAL_HOURS),
            "outage_flag": (F.col("max_customers_out") > 0).cast("int"),
        }
    )


# ---------------------------------------------------------------------------------------
# Enrichment
# ---------------------------------------------------------------------------------------


def county_customer_counts(customers: DataFrame) -> DataFrame:
    """(fips_code, total_customers) with the county code zero-padded to five digits."""
    return customers.select(
        pad_code("county_fips", 5).alias("fips_code"), F.col("customers").cast("long").alias("total_customers")
    ).where(F.col("fips_code").isNotNull())


def attach_county_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of the customer count per county; counties without a count keep null."""
    counts = bounded_broadcast(county_customer_counts(customers), config.MAX_COUNTY_ROWS)
    return df.join(counts, "fips_code", "left")


def coverage_by_year(coverage: DataFrame, state: str = config.HOME.abbreviation) -> DataFrame:
    """(year, coverage_min, coverage_max) of one state; one row per year."""
    return (
        coverage.where(F.col("state") == F.lit(state))
        .select(
            year_of_date_text("year").alias("year"),
            F.col("min_pct_covered").alias("coverage_min"),
            F.col("max_pct_covered").alias("coverage_max"),
        )
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.first("coverage_min", True).alias("coverage_min"), F.first("coverage_max", True).alias("coverage_max"))
    )


def attach_coverage(df: DataFrame, coverage_years: DataFrame) -> DataFrame:
    """Adds coverage bounds by year and `coverage_available` = the minimum is known."""
    out = df.join(F.broadcast(coverage_years), "year", "left")  # one row per year at most
    return out.withColumn("coverage_available", F.col("coverage_min").isNotNull().cast("int"))


def growth_factor_column(year_col: str = "year", factors: dict | None = None):
    factors = config.GROWTH_FACTORS if factors is None else factors
    m = F.create_map(*[x for y, f in sorted(factors.items()) for x in (F.lit(y), F.lit(float(f)))])
    return F.coalesce(F.try_element_at(m, F.col(year_col)), F.lit(1.0))


def adjust_customers_by_year(df: DataFrame, factors: dict | None = None) -> DataFrame:
    """`total_customers_adj` = customers times the year's growth factor, rounded half to even."""
    return df.withColumn("growth_factor", growth_factor_column("year", factors)).withColumn(
        "total_customers_adj", F.rint(F.col("total_customers") * F.col("growth_factor"))
    )


def add_outage_share(df: DataFrame) -> DataFrame:
    """`outage_pct` = daily peak over adjusted customers when those are above 0, else 0.0."""
    adj = F.col("total_customers_adj")
    return df.withColumn(
        "outage_pct",
        F.when(adj.isNotNull() & (adj > 0), F.col("max_customers_out") / adj).otherwise(F.lit(0.0)),
    )


def flag_significant_outage(df: DataFrame, threshold: float = config.SIGNIFICANT_THRESHOLD, name="significant") -> DataFrame:
    """1 when `outage_pct` is strictly above the threshold."""
    return df.withColumn(name, (F.coalesce(F.col("outage_pct"), F.lit(0.0)) > F.lit(threshold)).cast("int"))


def add_impact_ratio(df: DataFrame) -> DataFrame:
    """Daily sum over daily peak: high for sustained outages, low for short spikes; null for a 0 peak."""
    return df.withColumn(
        "impact_ratio", F.try_divide(F.col("sum_customers_out").cast("double"), F.col("max_customers_out"))
    )


# ---------------------------------------------------------------------------------------
# Composition
# ---------------------------------------------------------------------------------------


def in_region_readings(readings: DataFrame, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
    """Cleaned readings of the chosen yearly files for one state."""
    files = choose_outage_files(readings, years)
    chosen = filter_region(select_outage_files(readings, files), "state", equals=region.name)
    return clean_readings(chosen)


def outage_daily_sparse(readings: DataFrame, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
    """One row per code, county name and day with readings."""
    return outage_daily_rollup(in_region_readings(readings, region, years)).select(
        "fips_code", "county", "date", *DAILY_MEASURES, "outage_hours"
    )


def finish_outage_daily(
    dense: DataFrame, customers: DataFrame, coverage: DataFrame, region: config.Region = config.HOME
) -> DataFrame:
    """Customers, coverage, growth adjustment, outage share and calendar columns of the dense table."""
    out = attach_county_customers(dense, customers)
    out = out.withColumns(calendar_columns("date"))
    out = attach_coverage(out, coverage_by_year(coverage, region.abbreviation))
    out = adjust_customers_by_year(out)
    out = add_outage_share(out)
    return out.select(*OUTAGE_DAILY_COLUMNS)


def outage_daily_from_rollup(
    daily: DataFrame, customers: DataFrame, coverage: DataFrame, years=config.YEARS, region=config.HOME
) -> DataFrame:
    """Dense table from the sparse rollup: grid of every county pair and day, then enrichment.

    The rollup feeds both the pair list and the join, so it is written once as a table
    in the shared checkpoint folder: the raw readings are scanned a single time (the optimizer
    would otherwise read them again for the distinct pairs), and a lost executor
    recomputes from the small rollup rather than from the raw readings. The rollup holds
    at most one row per county name and day, whatever the number of readings.
    """
    daily = materialize(daily, "outage_rollup")
    grid = county_date_grid(distinct_counties(daily), years)
    return finish_outage_daily(densify_outage_days(grid, daily), customers, coverage, region)


def build_outage_daily(
    readings: DataFrame,
    customers: DataFrame,
    coverage: DataFrame,
    region: config.Region = config.HOME,
    years=config.YEARS,
) -> DataFrame:
    """The dense county-by-day outage table of one state and period."""
    daily = outage_daily_rollup(in_region_readings(readings, region, years))
    return outage_daily_from_rollup(daily, customers, coverage, years, region)


def build_outage_days(
    readings: DataFrame, customers: DataFrame, coverage: DataFrame, bounds: tuple[date, date], region: config.Region = config.HOME, years=config.YEARS
) -> DataFrame:
    """The rows of the dense table between two days.

    Only readings of those days are aggregated; their filter reaches the scan. The counties are
    those of all readings, found from a scan of the key columns.
    """
    clean = in_region_readings(readings, region, years)
    counties = clean.where(F.col("date").isNotNull()).select("fips_code", "county").distinct()
    first, after = (F.lit(d).cast("timestamp_ntz") for d in (bounds[0], bounds[1] + timedelta(days=1)))
    daily = outage_daily_rollup(clean.where((F.col("run_start_time") >= first) & (F.col("run_start_time") < after)))
    return finish_outage_daily(densify_outage_days(county_date_grid(counties, bounds=bounds), daily), customers, coverage, region)


ALL_STATES_COLUMNS = (
    "state",
    "fips_code",
    "county",
    "date",
    "max_customers_out",
    "sum_customers_out",
    "outage_intervals",
    "outage_hours",
    "outage_flag",
    "total_customers",
    "total_customers_adj",
    "outage_pct",
)


def build_outage_daily_all_states(readings: DataFrame, customers: DataFrame, years=config.YEARS) -> DataFrame:
    """The dense table for every state in the readings, keyed by state, padded code and date."""
    files = choose_outage_files(readings, years)
    clean = clean_readings(select_outage_files(readings, files)).withColumn("fips_code", pad_code("fips_code", 5))
    keys = ("state", "fips_code", "county")
    daily = materialize(outage_daily_rollup(clean, keys), "outage_rollup")
    grid = county_date_grid(distinct_counties(daily, keys), years)
    dense = densify_outage_days(grid, daily, join_keys=("state", "fips_code"))
    out = attach_county_customers(dense, customers).withColumn("year", F.year("date"))
    out = add_outage_share(adjust_customers_by_year(out))
    return out.select(*ALL_STATES_COLUMNS)
