"""Distribution summaries: exact and approximate quantiles, histograms and box-plot figures.

Exact quantiles interpolate linearly between order statistics (rank p x (n - 1) from 0).
Spark's `percentile` keeps a map of distinct values to counts, small for measures with few
values, such as hours; `ranked_medians` serves measures whose values hardly repeat.
`percentile_approx` answers the
same question for very large populations within a stated rank error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.session import materialize


def exact_quantiles(col: str, probs: dict[str, float]) -> list[Column]:
    """Aggregate expressions of exact, linearly interpolated quantiles, one per name."""
    return [F.percentile(F.col(col), F.lit(p)).alias(name) for name, p in probs.items()]


def ranked_medians(values: DataFrame, columns: dict[str, Column], by: tuple[str, ...] = ()) -> DataFrame:
    """The exact median of each of `columns` per group, however many distinct values there are.

    Values are counted, sorted into ranges and ranked within their range, so no task holds all
    values of a group. Nulls are left out; a column without values has a null median.
    """
    measures = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value")) for name, c in columns.items())))
    group = [*by, "measure"]
    counts = values.select(*by, measures.alias("m")).select(*by, "m.*").where("value is not null").groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(counts.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id()), "medians")
    whole = Window.partitionBy(*group)
    sizes = ranges.groupBy(*group, "part").agg(F.sum("n").alias("size"))
    before = F.coalesce(F.sum("size").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranges.join(sizes.withColumns({"before": before, "middle": (F.sum("size").over(whole) - 1) / 2}), [*group, "part"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "part").orderBy("value"))
    placed = placed.withColumn("upto", upto)
    low, high = (F.min(F.when(F.col("upto") > f("middle"), F.col("value"))) for f in (F.floor, F.ceil))
    medians = placed.groupBy(*group).agg(F.when(low == high, low).otherwise(0.5 * low + 0.5 * high).alias("median"))
    return medians.groupBy(*by).agg(*(F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name) for name in columns))


def approx_quantiles(col: str, probs: list[float], rank_error: float = 0.01) -> Column:
    """Aggregate expression: array of approximate quantiles with rank error at most `rank_error` x n.

    `percentile_approx` bounds the relative rank error by 1 / accuracy; the accuracy is
    set ten times tighter than asked, so the bound holds with margin. Its state is a
    compact summary of fixed size, mergeable across tasks.
    """
    accuracy = int(round(10 / rank_error))
    return F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)


def histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Counts in `bins` equal-width bins from the minimum to the maximum of `col`.

    Bin i covers [lower, upper), the last bin is closed; when all values are equal the
    range widens by 0.5 on each side. Empty bins are included; no value gives no row.
    Edges are `lo + i x (hi - lo) / bins`, and a value is placed against those same
    edges, so that each count agrees with the edges reported beside it.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    bounds = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).where(F.col("lo0").isNotNull())
    bounds = bounds.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        F.lit(0).alias("_k"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), F.col("hi")).otherwise(i * F.col("step") + F.col("lo"))

    # one-row bounds table, joined by a constant key
    placed = v.withColumn("_k", F.lit(0)).join(F.broadcast(bounds), "_k")
    guess = F.floor((F.col("v") - F.col("lo")) * (F.lit(bins) / (F.col("hi") - F.col("lo")))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    placed = placed.withColumn("b", guess)
    placed = placed.withColumn("b", F.when(F.col("v") < edge(F.col("b")), F.col("b") - 1).otherwise(F.col("b")))
    placed = placed.withColumn(
        "b",
        F.when((F.col("v") >= edge(F.col("b") + 1)) & (F.col("b") != bins - 1), F.col("b") + 1).otherwise(F.col("b")),
    )
    counts = placed.groupBy("b").agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.lit(0).alias("_k"))
    frame = frame.join(F.broadcast(bounds), "_k")  # no bounds row: no value, no bins
    out = frame.join(counts, frame["bin"] == counts["b"], "left")
    return out.select(
        F.col("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(values: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles and whiskers per group: each whisker is the furthest value within 1.5 x IQR
    of the box, but never inside the box."""
    v = values.select(F.col(by), F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = v.groupBy(by).agg(
        F.percentile("v", F.lit(0.25)).alias("q1"),
        F.percentile("v", F.lit(0.5)).alias("median"),
        F.percentile("v", F.lit(0.75)).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(by, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("lf"), (F.col("q3") + 1.5 * iqr).alias("uf"))
    w = v.join(F.broadcast(fences), by).groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("lf"), F.col("v"))).alias("lo"),
        F.max(F.when(F.col("v") <= F.col("uf"), F.col("v"))).alias("hi"),
    )
    return w.select(
        by,
        "q1",
        "median",
        "q3",
        F.least(F.col("lo"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("hi"), F.col("q3")).alias("upper_whisker"),
    )
