"""Streaming outage, storm and weather rollups with an idempotent update log."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormgrid import config
from stormgrid.operators import interruptions as I
from stormgrid.operators import outages as O
from stormgrid.operators import storms as S
from stormgrid.operators import weather as W
from stormgrid.operators.stations import observations_in_period

BATCH = "batch_id"


def _append_batch(path: str, keys: list[str], prefix: tuple[str, ...] = ()):
    """A foreachBatch sink writing the changed rows of batch `b` into partition batch_id=b
    (under the `prefix` partition columns, if any).

    Dynamic partition overwrite replaces only that batch's partitions, so a re-run batch
    is written once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*prefix, BATCH)
            .parquet(path)
        )

    return sink


def _read_log(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A log with its stated columns; empty if no batch has had a row yet."""
    empty = spark.createDataFrame([], f"{columns}, {BATCH} long")
    try:
        return spark.read.schema(empty.schema).parquet(path)
    except AnalysisException:  # the folder comes with the first row
        return empty


def latest_versions(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest logged row of each key: one aggregation with `max_by` over batch ids."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    g = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return g.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _start(agg: DataFrame, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.queryName(name).start()


# ---------------------------------------------------------------------------------------
# Outages
# ---------------------------------------------------------------------------------------

OUTAGE_STATE_KEYS = ["source_file", "fips_code", "county", "date"]
OUTAGE_LOG = "source_file string, fips_code string, county string, date date, max_customers_out long, sum_customers_out long, outage_intervals long"


def outage_rollup_stream(
    readings: DataFrame,
    log_path: str,
    checkpoint: str,
    region: config.Region = config.HOME,
    years=config.YEARS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming rollup of in-state readings per file, county name and day.

    State is kept per source file as well, because which yearly file counts (the correct
    name, else the misspelt one) is only known once the files are seen; the choice is made
    when the table is read. Readings of other states add one row without a county per file,
    so that a file counts as seen whatever states it covers.
    """
    names = [n.format(year=y) for y in years for n in O.OUTAGE_FILE_NAMES]
    r = O.clean_readings(readings.where(F.col("source_file").isin(names)))
    counted = (F.col("state") == F.lit(region.name)) & F.col("date").isNotNull()
    r = r.select("source_file", "customers", *(F.when(counted, F.col(c)).alias(c) for c in OUTAGE_STATE_KEYS[1:]))
    agg = r.groupBy(*OUTAGE_STATE_KEYS).agg(
        F.max("customers").alias("max_customers_out"),
        F.sum("customers").alias("sum_customers_out"),
        F.count(F.lit(1)).alias("outage_intervals"),
    )
    return _start(agg, _append_batch(log_path, OUTAGE_STATE_KEYS), checkpoint, available_now, "outage_rollup")


def outage_rollup_table(spark: SparkSession, log_path: str, years=config.YEARS) -> DataFrame:
    """The current sparse outage rollup: newest version of each file's county-day, the
    preferred file of each year, merged across files."""
    current = latest_versions(_read_log(spark, log_path, OUTAGE_LOG), OUTAGE_STATE_KEYS)
    chosen = O.outage_file_choice(current, years).select("source_file")
    kept = current.where(F.col("date").isNotNull()).join(F.broadcast(chosen), "source_file", "left_semi")  # one row per year
    g = kept.groupBy("fips_code", "county", "date").agg(
        F.max("max_customers_out").alias("max_customers_out"),
        F.sum("sum_customers_out").alias("sum_customers_out"),
        F.sum("outage_intervals").alias("outage_intervals"),
    )
    return g.withColumn("outage_hours", F.col("outage_intervals") * F.lit(config.INTERVAL_HOURS))


ALERT_KEYS = ["source_file", "fips_code", "date"]
ALERT_LOG = "source_file string, fips_code string, date date, seen array<struct<time timestamp_ntz, customers bigint>>"


def outage_alert_stream(
    readings: DataFrame, log_path: str, checkpoint: str, region: config.Region = config.HOME, years=config.YEARS, available_now: bool = True
) -> StreamingQuery:
    """Start collecting the readings with customers out, per file, county and day.

    The state of a county-day is the set of its distinct readings, so repeated rows and rows that
    arrive twice change nothing, and a late row touches its own day alone. A file without such
    readings still adds a row, so that it counts as seen.
    """
    names = [n.format(year=y) for y in years for n in O.OUTAGE_FILE_NAMES]
    r = O.clean_readings(readings.where(F.col("source_file").isin(names)))
    counted = (F.col("state") == F.lit(region.name)) & (F.col("customers") > 0) & F.col("date").between(*map(F.lit, config.period_bounds(years)))
    reading = F.struct(F.col("run_start_time").alias("time"), "customers")
    r = r.select("source_file", *(F.when(counted, F.col(c)).alias(c) for c in ALERT_KEYS[1:]), F.when(counted, reading).alias("reading"))
    return _start(r.groupBy(*ALERT_KEYS).agg(F.collect_set("reading").alias("seen")), _append_batch(log_path, ALERT_KEYS), checkpoint, available_now, "outage_alerts")


def outage_alerts_table(spark: SparkSession, log_path: str, customers: DataFrame, years=config.YEARS) -> DataFrame:
    """The alerts as of the readings that have arrived, each once.

    An alert stands here as soon as its first reading above the limit is logged. `closed_at` follows
    from the last reading, so a county that falls silent still closes its alert, and a late
    reading extends or joins alerts at the next look.
    """
    current = latest_versions(_read_log(spark, log_path, ALERT_LOG), ALERT_KEYS)
    chosen = O.outage_file_choice(current, years).select("source_file")
    kept = current.join(F.broadcast(chosen), "source_file", "left_semi")  # one row per year
    slots = kept.select("fips_code", F.explode("seen").alias("r")).groupBy("fips_code", F.col("r.time").alias("time"))
    return I.outage_alerts(slots.agg(F.max("r.customers").alias("customers")), customers)


# ---------------------------------------------------------------------------------------
# Storms
# ---------------------------------------------------------------------------------------

STORM_KEYS = ["fips_code", "date"]
STORM_LOG = (
    "fips_code string, date date, "
    + ", ".join(f"{c} int" for c in S.FLAG_COLUMNS)
    + ", total_events long, max_magnitude double, total_damage double, total_injuries double, total_deaths double, any_storm int"
)


def storm_daily_stream(
    events: DataFrame,
    crosswalk: DataFrame,
    log_path: str,
    checkpoint: str,
    region: config.Region = config.HOME,
    years=config.YEARS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming county-day storm table. Events join the fixed crosswalk as a
    stream-static join; every aggregate (flags as maxima, totals as sums) merges across
    batches in any order, so revisions and late events arrive in any order."""
    located = S.storm_events_by_county(events, crosswalk, region, years)
    return _start(S.storm_daily(located), _append_batch(log_path, STORM_KEYS), checkpoint, available_now, "storm_daily")


def storm_daily_table(spark: SparkSession, log_path: str) -> DataFrame:
    return latest_versions(_read_log(spark, log_path, STORM_LOG), STORM_KEYS).select(*S.STORM_DAILY_COLUMNS)


# ---------------------------------------------------------------------------------------
# Weather
# ---------------------------------------------------------------------------------------

STATION_DAY_KEYS = ["station_id", "date", "fips_code"]
STATION_DAY_LOG = "station_id string, date string, fips_code string, " + ", ".join(f"{c} double" for c in W.ELEMENT_COLUMNS)
COUNTY_DAY_LOG = "fips_code string, date date, station_count long, " + ", ".join(f"{c} double" for c in W.ELEMENT_COLUMNS)


def weather_daily_stream(
    obs: DataFrame,
    mapping: DataFrame,
    log_dir: str,
    checkpoint: str,
    years=config.YEARS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming weather build.

    The state holds, per station-day, each element's value with the smallest line number
    seen so far, so the first value in file order wins whatever the arrival order. Each batch logs its changed station-days, then recomputes the county
    means of the county-days they touch from the newest version of every station-day of
    those county-days, and logs those.
    """
    kept = observations_in_period(obs, years).where(W.kept_observation() & F.col("value").isNotNull())
    kept = kept.join(W.mapped_stations(mapping), "station_id", "inner")
    state = kept.groupBy(*STATION_DAY_KEYS).agg(*W.first_values())
    station_log = f"{log_dir}/station_days"
    county_log = f"{log_dir}/county_days"
    log_station_days = _append_batch(station_log, STATION_DAY_KEYS)
    log_county_days = _append_batch(county_log, ["fips_code", "date"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Station-days are logged sorted by day, so the day range of a batch skips the
        # row groups of other days when the touched county-days are recomputed.
        log_station_days(batch.sortWithinPartitions("date"), batch_id)
        spark = batch.sparkSession
        log = _read_log(spark, station_log, STATION_DAY_LOG)
        this_batch = log.where(F.col(BATCH) == batch_id)
        lo, hi = this_batch.agg(F.min("date"), F.max("date")).first()
        if lo is None:  # the batch kept no observation
            return
        touched = this_batch.select("fips_code", "date").distinct()
        history = log.where(F.col("date").between(lo, hi)).join(touched, ["fips_code", "date"], "left_semi")
        station_days = latest_versions(history, STATION_DAY_KEYS)
        wide = W.convert_weather_units(station_days).withColumn("date", F.to_date(F.col("date"), "yyyyMMdd"))
        log_county_days(W.weather_daily(wide), batch_id)

    return _start(state, sink, checkpoint, available_now, "weather_daily")


def weather_daily_table(spark: SparkSession, log_dir: str) -> DataFrame:
    return latest_versions(_read_log(spark, f"{log_dir}/county_days", COUNTY_DAY_LOG), ["fips_code", "date"]).select(
        *W.WEATHER_DAILY_COLUMNS
    )
