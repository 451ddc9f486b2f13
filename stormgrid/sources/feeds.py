"""Readers of the raw feed files, returning DataFrames in the input tables' layout.

The outage and storm feeds come as one CSV file per year, the weather feed as one
headerless CSV per year, the station catalog as fixed-width text and the zone crosswalk
as a pipe-delimited file. Files are chosen by name before reading, so only the needed
years are listed and scanned. Every column is read as text and typed afterwards, so that a
malformed value becomes null or is cleaned by the operators instead of failing the read.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.sources.sinks import union_by_name

log = logging.getLogger(__name__)

OUTAGE_COLUMNS = ("fips_code", "county", "state", "customers_out", "run_start_time", "source_file")
WEATHER_COLUMNS = ("station_id", "date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time")
CROSSWALK_COLUMNS = ("state", "zone", "cwa", "name", "state_zone", "county", "fips", "time_zone", "fe_area", "lat", "lon")
STORM_COLUMNS = (
    "event_id",
    "state",
    "state_fips",
    "cz_type",
    "cz_fips",
    "begin_date_time",
    "event_type",
    "magnitude",
    "damage_property",
    "damage_crops",
    "injuries_direct",
    "deaths_direct",
    "event_narrative",
)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern on the cluster's file system, sorted; none if no match."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return sorted(str(s.getPath().toString()) for s in found) if found else []


def _base(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _csv(spark: SparkSession, paths, header: bool, sep: str = ",", multiline: bool = False, names=None) -> DataFrame:
    r = spark.read.option("header", header).option("sep", sep).option("inferSchema", False).option("escape", '"')
    r = r.option("multiLine", multiline)
    if names is not None:
        r = r.schema(", ".join(f"`{n}` string" for n in names))
    return r.csv(paths)


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of a CSV file goes on in the next line, which leaves a line with an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def scan_outage_files(
    spark: SparkSession, folder: str, years=config.YEARS, names=("outages_{year}.csv", "otuages_{year}.csv")
) -> DataFrame:
    """One file per year, the first existing name of `names`; missing years are skipped with a warning.

    Each file is read on its own and the files are unioned by column name, because the
    column order and the name of the count (`sum` in some years) change between years. A file
    is read in splits, by many tasks, unless a county name in it holds a line break.
    """
    frames, missing = [], []
    for year in years:
        path = next((p for n in names for p in list_paths(spark, f"{folder.rstrip('/')}/{n.format(year=year)}")), None)
        if path is None:
            missing.append(year)
            continue
        df = _csv(spark, path, header=True, multiline=_has_quoted_line_breaks(spark, path))
        if "customers_out" not in df.columns and "sum" in df.columns:
            df = df.withColumnRenamed("sum", "customers_out")
        frames.append(df.withColumn("source_file", F.lit(_base(path))))
    if missing:
        log.warning("no outage file for years %s", missing)
    if not frames:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in OUTAGE_COLUMNS)).withColumn(
            "run_start_time", F.col("run_start_time").cast("timestamp_ntz")
        )
    out = union_by_name(frames)
    return out.select(
        *[F.col(c).cast("string") for c in OUTAGE_COLUMNS[:4]],
        F.col("run_start_time").try_cast("timestamp_ntz").alias("run_start_time"),
        "source_file",
    )


def scan_station_lookups(spark: SparkSession, path: str) -> DataFrame:
    df = _csv(spark, path, header=True, multiline=True)
    place = [F.col(c).try_cast("double").alias(c) for c in ("lat", "lon")]
    return df.select("station_id", *place, "fips_code", "county_name")


def scan_county_customers(spark: SparkSession, path: str) -> DataFrame:
    df = _csv(spark, path, header=True)
    return df.select(
        F.col("County_FIPS").alias("county_fips"), F.col("Customers").try_cast("bigint").alias("customers")
    )


def scan_coverage_history(spark: SparkSession, path: str) -> DataFrame:
    df = _csv(spark, path, header=True)
    return df.select(
        "year",
        "state",
        F.col("min_pct_covered").try_cast("double").alias("min_pct_covered"),
        F.col("max_pct_covered").try_cast("double").alias("max_pct_covered"),
    )


def scan_county_centroids(spark: SparkSession, path: str) -> DataFrame:
    df = _csv(spark, path, header=True, multiline=True)
    return df.select("fips_code", "name", F.col("lat").try_cast("double").alias("lat"), F.col("lng").try_cast("double").alias("lng"))


def scan_station_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The fixed-width catalog as one `line` per row; parsing is `parse_station_catalog`."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def scan_zone_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    df = _csv(spark, path, header=False, sep="|", multiline=True, names=CROSSWALK_COLUMNS)
    return df.withColumns({"lat": F.col("lat").try_cast("double"), "lon": F.col("lon").try_cast("double")})


def scan_weather_files(spark: SparkSession, folder: str, years=config.YEARS, name: str = "{year}.csv") -> DataFrame:
    """Headerless yearly observation files, skipping missing years, with `line_no` in file order.

    `line_no` orders rows as they stand in the files: the file's place among all files by
    year and name (a year may be a folder of part files), then the byte offset (in MiB) of
    the input split holding the row, then the row's position within its task, which follows
    file order inside a split. It is unique and increasing in file order without any global sort.
    """
    paths, missing = [], []
    for year in years:
        found = list_paths(spark, f"{folder.rstrip('/')}/{name.format(year=year)}")
        (paths.extend(found) if found else missing.append(year))
    if missing:
        log.warning("no weather file for years %s", missing)
    df = _csv(spark, paths, header=False, names=WEATHER_COLUMNS) if paths else None
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in WEATHER_COLUMNS) + ", line_no bigint")
    pos = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    block_mib = F.floor(F.col("_metadata.file_block_start") / F.lit(1 << 20)).cast("long")
    # The files as listed for the scan; the list and the rows write an empty authority in two ways.
    listed = [re.sub(r"^(\w+):///", r"\1:/", p) for p in sorted(df.inputFiles())]
    places = spark.range(1).select(F.posexplode(F.lit(listed)).alias("_place", "_path"))
    df = df.select("*", (block_mib * F.lit(10**10) + pos).alias("_line"), F.regexp_replace("_metadata.file_path", r"^(\w+):///", "$1:/").alias("_path"))
    df = df.join(F.broadcast(places), "_path", "left")  # one row per file
    line_no = F.coalesce(F.col("_place") + 1, F.lit(0)).cast("long") * F.lit(10**15) + F.col("_line")
    return df.select(
        "station_id",
        "date",
        "element",
        F.col("value").try_cast("double").alias("value"),
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
        line_no.alias("line_no"),
    )


STORM_FILE_PATTERN = "storm_details_d*_c*.csv"
_STORM_YEAR = re.compile(r"_d([0-9]{4})_")


def scan_storm_files(spark: SparkSession, folder: str, years=config.YEARS, pattern: str = STORM_FILE_PATTERN) -> DataFrame:
    """Storm detail files whose name carries a year of the period; every revision is read.

    Narratives hold commas, doubled quotes and line breaks, so the files are read as
    multi-line CSV (each file is then read by one task). Files are read apart and joined by
    column name, because their column order may differ.
    """
    paths = [p for p in list_paths(spark, f"{folder.rstrip('/')}/{pattern}")
             if (m := _STORM_YEAR.search(_base(p))) and min(years) <= int(m.group(1)) <= max(years)]
    if not paths:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in STORM_COLUMNS) + ", source_file string")
    frames = []
    for path in paths:
        df = _csv(spark, path, header=True, multiline=True).withColumn("source_file", F.lit(_base(path)))
        frames.append(df.toDF(*[c.lower() for c in df.columns]))
    return union_by_name(frames).select(
        F.col("event_id").try_cast("bigint").alias("event_id"),
        *[F.col(c) for c in STORM_COLUMNS[1:7]],
        F.col("magnitude").try_cast("double").alias("magnitude"),
        *[F.col(c) for c in STORM_COLUMNS[8:]],
        "source_file",
    )
