"""Connected components of a large graph, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.session import materialize


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has a single link, to a node that has none itself."""
    ends = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("other", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter("out > 1 or out = 1 and into = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest reachable node) of every node except the smallest ones themselves.

    `links` has two columns of node ids; direction, repeats and self-links don't matter. Each
    pass ties the larger neighbours of every node to its smallest neighbour, then the smaller
    ones, until the links form stars; the number of passes grows with the logarithm of the
    longest path. Every pass is written to the checkpoint folder, so a lost executor costs one pass.
    """
    a, b = links.columns
    larger, smaller = F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    edges = materialize(links.filter(F.col(a) != F.col(b)).select(larger, smaller).distinct(), "components")
    while not _are_stars(edges):
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.filter(F.col("other") > F.col("node")).join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).union(least)
        edges = materialize(small.filter(F.col("node") != F.col("other")).distinct(), "components")
    return edges.select("node", F.col("other").alias("component"))
