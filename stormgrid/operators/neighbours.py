"""Which counties border each other, and what that tells about their outages."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators import outages as O
from stormgrid.operators.graph import components
from stormgrid.operators.interruptions import with_customers
from stormgrid.operators.lookup import bounded_broadcast

PERMUTATIONS = 9_999  # keeps the standard error of a p-value below 0.005


def county_adjacency(boundaries: DataFrame) -> DataFrame:
    """`fips_code`, `neighbour_fips`, `kind` and `border_deg` of every two counties whose outlines meet.

    They share an `edge` if both outlines have the same piece between two points, in either
    direction, and else a `corner`. Outlines are joined on their points and pieces, so a county
    meets only those that it touches. Each pair stands in both orders.
    """
    places = boundaries.select("fips_code", F.explode("ring").alias("p")).select("fips_code", "p.lon", "p.lat").dropna().distinct()
    touching = places.join(places.withColumnRenamed("fips_code", "neighbour_fips"), ["lon", "lat"]).where("fips_code <> neighbour_fips")
    touching = touching.select("fips_code", "neighbour_fips").distinct()

    size = F.size("ring") - 1
    steps = F.arrays_zip(F.slice("ring", 1, size).alias("a"), F.slice("ring", 2, size).alias("b"))
    pieces = boundaries.where(F.size("ring") > 1).select("fips_code", F.explode(steps).alias("s"))
    pieces = pieces.select("fips_code", "s.a.lon", "s.a.lat", F.col("s.b.lon").alias("to_lon"), F.col("s.b.lat").alias("to_lat")).dropna()
    back = (F.col("lon") > F.col("to_lon")) | (F.col("lon") == F.col("to_lon")) & (F.col("lat") > F.col("to_lat"))
    ends = {c: F.when(back, F.col(other)).otherwise(F.col(c)) for c, other in (("lon", "to_lon"), ("lat", "to_lat"), ("to_lon", "lon"), ("to_lat", "lat"))}
    pieces = pieces.select("fips_code", *(c.alias(name) for name, c in ends.items())).where("lon <> to_lon or lat <> to_lat").distinct()
    shared = pieces.join(pieces.withColumnRenamed("fips_code", "neighbour_fips"), ["lon", "lat", "to_lon", "to_lat"]).where("fips_code <> neighbour_fips")
    length = F.sqrt(F.pow(F.col("to_lon") - F.col("lon"), 2) + F.pow(F.col("to_lat") - F.col("lat"), 2))
    borders = shared.groupBy("fips_code", "neighbour_fips").agg(F.sum(length).alias("border_deg"))

    pairs = touching.join(borders, ["fips_code", "neighbour_fips"], "left")
    kind = F.when(F.col("border_deg").isNull(), "corner").otherwise("edge")
    return pairs.select("fips_code", "neighbour_fips", kind.alias("kind"), F.coalesce("border_deg", F.lit(0.0)).alias("border_deg"))


def significant_county_days(rollup: DataFrame, customers: DataFrame, years=config.YEARS, threshold: float = config.SIGNIFICANT_THRESHOLD) -> DataFrame:
    """`fips_code`, `date`, `peak` and `total` (of the readings) of the days above the threshold.

    `rollup` is the sparse daily table; a county read under several names counts once.
    """
    days = rollup.where(F.col("date").between(*map(F.lit, config.period_bounds(years)))).groupBy("fips_code", "date")
    days = days.agg(F.max("max_customers_out").alias("max_customers_out"), F.sum("sum_customers_out").alias("total"))
    days = O.add_outage_share(with_customers(days, customers, "date")).where(F.col("outage_pct") > threshold)
    return days.select("fips_code", "date", F.col("max_customers_out").alias("peak"), "total")


def footprint_days(days: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Adds `footprint` to the significant county-days: the first of all days linked to it.

    Days are linked if they are at most one day apart and lie in the same county or in two that
    share an edge. `footprint` is the first date and its lowest code, as `2021-02-14|48001`.
    """
    node = F.concat_ws("|", F.col("date").cast("string"), "fips_code")
    nodes = days.select("fips_code", "date", node.alias("node"))
    edges = adjacency.where("kind = 'edge'").select("fips_code", "neighbour_fips")
    reach = edges.union(days.select("fips_code", F.col("fips_code").alias("neighbour_fips")).distinct())
    # A link is found from its earlier day, so each day looks at its own date and the next.
    near = nodes.join(bounded_broadcast(reach, config.MAX_COUNTY_ROWS), "fips_code")
    near = near.select(F.col("neighbour_fips").alias("fips_code"), F.explode(F.array("date", F.date_add("date", 1))).alias("date"), F.col("node").alias("from"))
    found = components(near.join(nodes, ["fips_code", "date"]).select("from", "node"))
    return days.withColumn("node", node).join(found, "node", "left").withColumn("footprint", F.coalesce("component", "node")).drop("node", "component")


def outage_footprints(footprints: DataFrame, interval_hours: float = config.INTERVAL_HOURS) -> DataFrame:
    """Extent, length, customer-hours and peak of each footprint of `footprint_days`."""
    by_date = footprints.groupBy("footprint", "date").agg(F.sum("peak").alias("peak"))
    peaks = by_date.groupBy("footprint").agg(F.max("peak").alias("peak_customers_out"))
    found = footprints.groupBy("footprint").agg(
        F.max("date").alias("end_date"),
        F.countDistinct("fips_code").alias("counties"),
        F.count(F.lit(1)).alias("county_days"),
        (F.lit(interval_hours) * F.sum("total")).alias("customer_hours"),
    )
    start = F.substring("footprint", 1, 10).cast("date"), F.substring("footprint", 12, 100)
    return found.join(peaks, "footprint").select(
        start[0].alias("start_date"), start[1].alias("start_fips"), "end_date", "counties", "county_days", "customer_hours", "peak_customers_out"
    )


def morans_i(x: np.ndarray, pairs: np.ndarray, seed: int, permutations: int = PERMUTATIONS) -> tuple[float | None, float | None]:
    """Moran's I of `x` over the ordered neighbour pairs, and the share of random orders that reach it."""
    off = x - x.mean()
    if not len(pairs) or np.ptp(x) == 0:
        return None, None
    scale = len(x) / len(pairs) / (off**2).sum()
    real = scale * (off[pairs[:, 0]] * off[pairs[:, 1]]).sum()
    rng, reached = np.random.default_rng(seed), 0
    for _ in range(permutations):
        dealt = rng.permutation(off)
        reached += scale * (dealt[pairs[:, 0]] * dealt[pairs[:, 1]]).sum() >= real - 1e-9
    return float(real), (1 + reached) / (1 + permutations)  # the real order is one of them


def outage_spatial_correlation(daily: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Per year, whether counties with many significant outages lie next to each other.

    `daily` is the dense outage table. Counties without a neighbour in it take no part. A year has
    one value for each county, so one task tests it; the random orders depend on the year alone.
    """
    significant = F.max((F.col("outage_pct") > config.SIGNIFICANT_THRESHOLD).cast("int"))
    shares = daily.groupBy("fips_code", "year", "date").agg(significant.alias("s")).groupBy("fips_code", "year").agg(F.avg("s").alias("x"))
    counties = daily.select("fips_code").distinct()
    edges = adjacency.where("kind = 'edge'").join(counties, "fips_code", "left_semi")
    edges = edges.join(counties.withColumnRenamed("fips_code", "neighbour_fips"), "neighbour_fips", "left_semi")
    lists = edges.groupBy("fips_code").agg(F.collect_set("neighbour_fips").alias("neighbours"))  # of one county each

    def test(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values("fips_code", ignore_index=True)
        place = {code: i for i, code in enumerate(year["fips_code"])}
        pairs = np.array([(i, place[other]) for i, others in enumerate(year["neighbours"]) for other in sorted(others)])
        value, p = morans_i(year["x"].to_numpy(), pairs, int(year["year"][0]))
        return pd.DataFrame({"year": year["year"][:1], "counties": [len(year)], "morans_i": [value], "p_value": [p]})

    return shares.join(lists, "fips_code").groupBy("year").applyInPandas(test, "year int, counties long, morans_i double, p_value double")
