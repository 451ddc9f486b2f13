"""Weather stations: catalog parsing, active stations, nearest county centroid and the
station-to-county mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.functions import DECIMAL_PATTERN, pad_code, parse_compact_date
from stormgrid.operators.lookup import bounded_broadcast
from stormgrid.session import materialize

# Fixed-width fields of a catalog line: name, 1-based first position, length.
CATALOG_FIELDS = (
    ("station_id", 1, 11),
    ("lat", 13, 8),
    ("lon", 22, 9),
    ("elevation", 32, 6),
    ("state", 39, 2),
    ("name", 42, 30),
)
NUMERIC_FIELDS = ("lat", "lon", "elevation")


def parse_station_catalog(catalog: DataFrame) -> DataFrame:
    """One typed row per catalog line: trimmed text fields, decimal coordinates, null blank state."""
    cols = []
    for name, pos, length in CATALOG_FIELDS:
        v = F.trim(F.substring(F.col("line"), pos, length))
        if name in NUMERIC_FIELDS:
            v = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
        elif name == "state":
            v = F.when(v != "", v)
        cols.append(v.alias(name))
    return catalog.select(*cols)


def observations_in_period(obs: DataFrame, years=config.YEARS) -> DataFrame:
    """Observations dated inside the period. The text range is pushed down to the scan;
    the parsed date rejects text that is not a real day."""
    start, end = config.period_bounds(years)
    d = F.col("date")
    return obs.where(
        (d >= F.lit(start.strftime("%Y%m%d")))
        & (d <= F.lit(end.strftime("%Y%m%d")))
        & parse_compact_date("date").between(F.lit(start), F.lit(end))
    )


def region_stations(catalog: DataFrame, region: config.Region = config.HOME) -> DataFrame:
    return parse_station_catalog(catalog).where(F.col("state") == F.lit(region.abbreviation))


def active_stations(catalog: DataFrame, obs: DataFrame, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
    """In-state catalog stations with at least one observation in the period (any element or flag).

    The observations are filtered against the broadcast station list on the map side and
    reduced to distinct ids before any shuffle; only one row per id and task moves.
    """
    stations = region_stations(catalog, region)
    ids = bounded_broadcast(stations.select("station_id"), config.MAX_STATION_ROWS)
    seen = observations_in_period(obs, years).select("station_id").join(ids, "station_id", "left_semi").distinct()
    return stations.join(seen, "station_id", "left_semi").select("station_id", "lat", "lon")


def region_centroids(centroids: DataFrame, region: config.Region = config.HOME) -> DataFrame:
    """(fips_code, county_name, c_lat, c_lon) of one state's county centroids, codes padded to 5."""
    return (
        centroids.select(
            pad_code("fips_code", 5).alias("fips_code"),
            F.col("name").alias("county_name"),
            F.col("lat").alias("c_lat"),
            F.col("lng").alias("c_lon"),
        )
        .where(F.col("fips_code").startswith(region.fips_prefix))
        .where(F.col("c_lat").isNotNull() & F.col("c_lon").isNotNull())
    )


def _degree_distance(lat1, lon1, lat2, lon2):
    return F.sqrt((lat1 - lat2) * (lat1 - lat2) + (lon1 - lon2) * (lon1 - lon2))


def nearest_centroid(points: DataFrame, centroids: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """For each point (station_id, lat, lon) the nearest centroid on raw degrees, no cutoff.

    Exact k = 1 search without pairing every point with every centroid: centroids are
    bucketed into square cells, and each point looks only at the 3 x 3 cells around its
    own. Every centroid outside that block lies farther than one cell width, so a best
    candidate within one width is the true nearest (ties go to the lowest code). Points
    without such a candidate repeat the search on cells eight times as wide, until none remain;
    a width above 360 degrees covers every centroid. Ties and equal distances are broken
    by code.

    `centroids` is (fips_code, county_name, c_lat, c_lon), one row per county; it is
    broadcast once its row count is checked.
    """
    cents = bounded_broadcast(centroids, config.MAX_COUNTY_ROWS)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    pending = materialize(
        points.select("station_id", "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()),
        "nearest_centroid",
    )
    found = []
    size = cell_deg
    while True:
        c = cents.withColumns({"cx": F.floor(F.col("c_lon") / size), "cy": F.floor(F.col("c_lat") / size)})
        p = pending.withColumn("o", F.explode(offsets)).select(
            "station_id",
            "lat",
            "lon",
            (F.floor(F.col("lon") / size) + F.col("o.dx")).alias("cx"),
            (F.floor(F.col("lat") / size) + F.col("o.dy")).alias("cy"),
        )
        cand = p.join(c, ["cx", "cy"]).withColumn(
            "distance_deg", _degree_distance(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
        )
        best = cand.groupBy("station_id", "lat", "lon").agg(
            F.min(F.struct("distance_deg", "fips_code", "county_name")).alias("b")
        )
        best = best.select("station_id", "lat", "lon", "b.fips_code", "b.county_name", "b.distance_deg")
        last = size > 360.0
        ok = materialize(best if last else best.where(F.col("distance_deg") <= F.lit(size)), "nearest_centroid")
        found.append(ok)
        if last:
            break
        pending = materialize(pending.join(ok.select("station_id"), "station_id", "left_anti"), "nearest_centroid")
        if pending.isEmpty():
            break
        size *= 8
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def station_nearest_centroid(catalog, obs, centroids, region=config.HOME, years=config.YEARS) -> DataFrame:
    return nearest_centroid(active_stations(catalog, obs, region, years), region_centroids(centroids, region))


def primary_mapping(lookups: DataFrame) -> DataFrame:
    """The per-station lookup table with codes zero-padded to 5; failed lookups keep a null code."""
    return lookups.select(
        "station_id", "lat", "lon", pad_code("fips_code", 5).alias("fips_code"), "county_name"
    )


def compare_station_mappings(primary: DataFrame, centroid: DataFrame) -> DataFrame:
    """Stations present in both mappings, with both codes, the centroid distance and agreement."""
    p = primary.select("station_id", F.col("fips_code").alias("primary_fips"))
    c = centroid.select("station_id", F.col("fips_code").alias("centroid_fips"), "distance_deg")
    j = p.join(c, "station_id", "inner")
    agree = F.coalesce((F.col("primary_fips") == F.col("centroid_fips")).cast("int"), F.lit(0))
    return j.select("station_id", "primary_fips", "centroid_fips", "distance_deg", agree.alias("agree"))


def mapping_agreement(comparison: DataFrame) -> DataFrame:
    """Stations compared, disagreements and the percentage that agrees (null without stations), in one row."""
    return comparison.agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("agree") == 0).alias("disagreements"),
        (F.avg("agree") * 100.0).alias("agreement_pct"),
    )


MAPPING_COLUMNS = ("station_id", "lat", "lon", "fips_code", "county_name", "source")


def merge_station_mappings(primary: DataFrame, fallback: DataFrame, primary_source: str, fallback_source: str) -> DataFrame:
    """All primary rows, then fallback rows of stations absent from the primary."""
    p = primary.withColumn("source", F.lit(primary_source)).select(*MAPPING_COLUMNS)
    f = fallback.join(primary.select("station_id"), "station_id", "left_anti")
    f = f.withColumn("source", F.lit(fallback_source)).select(*MAPPING_COLUMNS)
    return p.unionByName(f)


def build_station_county(lookups, catalog, obs, centroids, region=config.HOME, years=config.YEARS) -> DataFrame:
    """Looked-up county where a lookup exists, else the nearest in-state centroid.

    The mapping (one row per station) is written once to the shared folder, so the
    observations scanned to find active stations are read a single time however often
    the mapping is joined and size-checked later.
    """
    fallback = station_nearest_centroid(catalog, obs, centroids, region, years)
    return materialize(merge_station_mappings(primary_mapping(lookups), fallback, "fcc", "centroid"), "station_county")


def centroid_distance_report(nearest: DataFrame, km_per_degree: float = config.KM_PER_DEGREE, far: float = 0.5) -> DataFrame:
    """Median and largest distance to the nearest centroid, in degrees and km, and the far stations."""
    d = F.col("distance_deg")
    return nearest.agg(
        F.count(F.lit(1)).alias("stations"),
        F.percentile(d, F.lit(0.5)).alias("median_deg"),
        F.max(d).alias("max_deg"),
        F.count_if(d > far).alias("far_stations"),
    ).select(
        "stations",
        "median_deg",
        "max_deg",
        (F.col("median_deg") * km_per_degree).alias("median_km"),
        (F.col("max_deg") * km_per_degree).alias("max_km"),
        "far_stations",
    )


def mapping_source_report(mapping: DataFrame, sources=("fcc", "centroid")) -> DataFrame:
    """Stations and distinct non-null counties per source, and over all sources."""
    per = mapping.groupBy("source").agg(
        F.count(F.lit(1)).alias("stations"), F.count_distinct("fips_code").alias("counties")
    )
    frame = mapping.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    per = frame.join(per, "source", "left").select(
        "source", F.coalesce("stations", F.lit(0)).alias("stations"), F.coalesce("counties", F.lit(0)).alias("counties")
    )
    total = mapping.agg(F.count(F.lit(1)).alias("stations"), F.count_distinct("fips_code").alias("counties"))
    return per.unionByName(total.select(F.lit("all").alias("source"), "stations", "counties"))


def active_stations_per_year(catalog: DataFrame, obs: DataFrame, region=config.HOME, years=config.YEARS) -> DataFrame:
    """Distinct in-state stations with observations per year, and over the whole period (null year)."""
    ids = bounded_broadcast(region_stations(catalog, region).select("station_id"), config.MAX_STATION_ROWS)
    o = observations_in_period(obs, years).select("station_id", F.substring("date", 1, 4).cast("int").alias("year"))
    seen = o.join(ids, "station_id", "left_semi").distinct()  # one row per station and year
    per_year = seen.groupBy("year").agg(F.count(F.lit(1)).alias("stations"))
    overall = seen.agg(F.count_distinct("station_id").alias("stations")).select(
        F.lit(None).cast("int").alias("year"), "stations"
    )
    return per_year.unionByName(overall)


def active_stations_approx(obs: DataFrame, years=config.YEARS, buckets_log2: int = 14) -> DataFrame:
    """Rows and approximately distinct stations per year over all observations.

    A HyperLogLog sketch with 2**14 buckets has a relative standard error of 0.65%, so that the
    estimate lies within 3% of the true count with overwhelming probability; its state is a
    few kilobytes per year, whatever the number of rows.
    """
    o = observations_in_period(obs, years).withColumn("year", F.substring("date", 1, 4).cast("int"))
    return o.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("station_id", buckets_log2)).alias("stations")
    )
