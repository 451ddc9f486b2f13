"""Point-in-polygon join of stations to county outlines.

Outlines are stored one closed ring per row. Each ring's bounding box is expanded to the
grid cells it touches, and points are equi-joined to rings on their cell, so that a point
is tested only against rings near it. The test counts crossings of a ray running east
from the point, over the ring's edges, inside the JVM with the higher-order `aggregate`;
an edge counts when it straddles the point's latitude half-open (one end strictly above),
and every edge is evaluated from its southern end, so that two counties sharing an edge
compute the same crossing and a point on that edge falls in exactly one of them.
Summing crossings over all rings of a county applies the even-odd rule: holes and
islands need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators.lookup import bounded_broadcast
from stormgrid.operators.stations import merge_station_mappings, nearest_centroid


def _ring_crossings(ring: Column, x: Column, y: Column) -> Column:
    n = F.size(ring)
    edges = F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))

    def step(acc, e):
        a, b = e["a"], e["b"]
        straddles = (a["lat"] > y) != (b["lat"] > y)
        low_a = a["lat"] < b["lat"]
        p_lon = F.when(low_a, a["lon"]).otherwise(b["lon"])
        p_lat = F.when(low_a, a["lat"]).otherwise(b["lat"])
        q_lon = F.when(low_a, b["lon"]).otherwise(a["lon"])
        q_lat = F.when(low_a, b["lat"]).otherwise(a["lat"])
        x_cross = p_lon + (y - p_lat) * (q_lon - p_lon) / (q_lat - p_lat)
        return acc + F.when(straddles & (x < x_cross), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(edges, F.lit(0), step)


def ring_cells(boundaries: DataFrame, cell_deg: float) -> DataFrame:
    """One row per ring and grid cell overlapping the ring's bounding box."""
    lons = F.transform(F.col("ring"), lambda p: p["lon"])
    lats = F.transform(F.col("ring"), lambda p: p["lat"])
    r = boundaries.select(
        "fips_code",
        "county_name",
        "ring",
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    ).where(F.size("ring") >= 4)
    return r.withColumn(
        "cx", F.explode(F.sequence(F.floor(F.col("min_lon") / cell_deg), F.floor(F.col("max_lon") / cell_deg)))
    ).withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_lat") / cell_deg), F.floor(F.col("max_lat") / cell_deg))))


def locate_points_in_counties(
    points: DataFrame, boundaries: DataFrame, prefix: str | None = config.HOME.fips_prefix, cell_deg: float = 0.5
) -> DataFrame:
    """The county containing each point (station_id, lat, lon); points in no county are absent.

    Only counties whose code starts with `prefix` are considered; when several contain a
    point, the lowest code wins.
    """
    b = boundaries if prefix is None else boundaries.where(F.col("fips_code").startswith(prefix))
    cells = ring_cells(b, cell_deg)
    p = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumns(
        {"cx": F.floor(F.col("lon") / cell_deg), "cy": F.floor(F.col("lat") / cell_deg)}
    )
    cand = p.join(cells, ["cx", "cy"]).where(
        F.col("lon").between(F.col("min_lon"), F.col("max_lon")) & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
    )
    cand = cand.withColumn("crossings", _ring_crossings(F.col("ring"), F.col("lon"), F.col("lat")))
    per_county = cand.groupBy("station_id", "lat", "lon", "fips_code").agg(F.sum("crossings").alias("crossings"))
    inside = per_county.where(F.col("crossings") % 2 == 1)
    best = inside.groupBy("station_id", "lat", "lon").agg(F.min("fips_code").alias("fips_code"))
    # A county's name is the smallest name among its outline rows, one row per county.
    names = bounded_broadcast(
        b.groupBy("fips_code").agg(F.min("county_name").alias("county_name")), config.MAX_COUNTY_ROWS
    )
    return best.join(names, "fips_code", "inner").select("station_id", "lat", "lon", "fips_code", "county_name")


def unlocated_points(points: DataFrame, located: DataFrame) -> DataFrame:
    """Points that lie in no county, reported apart from the located ones."""
    return points.join(located.select("station_id"), "station_id", "left_anti")


def map_by_boundary(points: DataFrame, located: DataFrame, centroids: DataFrame) -> DataFrame:
    """The county of every point: the one whose outline holds it, else the one with the nearest centroid."""
    fallback = nearest_centroid(unlocated_points(points, located), centroids)
    return merge_station_mappings(located, fallback, "boundary", "centroid")
