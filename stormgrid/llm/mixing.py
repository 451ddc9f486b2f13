"""Mixing sources to target weights within a token budget.

Documents form a tree, by default text form, language and source. The budget flows from the root
to the leaves by the weights of siblings. A node that can't use its share passes the rest to
its siblings, and only what a whole family can't use goes to the relatives of its parent. A
leaf with a larger share than it has tokens repeats its documents in further epochs; each
epoch has its own seeded order, and the last one is used as far as the share reaches.

Only one row for each leaf leaves the narrow statistics: its number of whole epochs and the
position in the last epoch's order where it stops. Documents are then picked where they are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.llm.tokens import count_tokens
from stormgrid.operators.lookup import bounded_broadcast
from stormgrid.session import materialize

ORDERED_TOGETHER = 1000  # documents of a leaf that one window puts in order, on average
MOST_LEAVES = 1_000_000  # up to so many leaves the plan is broadcast
POSITIONS = 1 << 48
MISSING = "\0"  # stands for null among the names of a level, so that it isn't taken for an empty one


def words(text: str = "text") -> Column:
    """Number of words, a rough measure of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _position(seed: int, epoch: Column | str, doc_id: str) -> Column:
    """Place of a document in the order of an epoch."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch, doc_id), F.lit(POSITIONS))


def share_budget(leaves: DataFrame, levels: Sequence[str], budget: float, max_epochs: float, weights: Mapping[tuple, float], balance: float) -> DataFrame:
    """Add `_share`, the tokens each leaf is to give, to `leaves` (`levels` and `_tokens`).

    `weights` maps paths from the root, such as ("article", "en"), to shares among siblings.
    Siblings without one split what the others leave, in proportion to tokens ** `balance`.
    """
    given = leaves.sparkSession.createDataFrame([(len(path), list(path), float(w)) for path, w in weights.items()] or [(0, [], 0.0)], "_depth int, _path array<string>, _given double")
    shares = None
    for depth in range(1, len(levels) + 1):
        path, parents = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("_tokens").alias("_tokens"))
        nodes = nodes.join(shares, parents) if parents else nodes.withColumn("_budget", F.lit(float(budget)))
        own = given.filter(F.col("_depth") == depth).select(*(F.col("_path")[i].alias(c) for i, c in enumerate(path)), "_given")
        family = Window.partitionBy(*(parents or [F.lit(0)]))
        free = F.when(F.col("_given").isNull(), F.pow(F.col("_tokens").cast("double"), F.lit(balance)))
        rest = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("_given").over(family), F.lit(0.0)))
        nodes = nodes.join(F.broadcast(own), path, "left").withColumn("_weight", F.coalesce("_given", F.try_divide(free * rest, F.sum(free).over(family)), F.lit(0.0)))
        nodes = nodes.withColumn("_most", F.col("_tokens") * float(max_epochs))
        nodes = nodes.withColumn("_ratio", F.when(F.col("_weight") > 0, F.col("_most") / F.col("_weight")).otherwise(F.lit(float("inf"))))
        order = family.orderBy("_ratio", path[-1])
        spent = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        # Tokens for each unit of weight if all siblings that come before give all they have.
        nodes = nodes.withColumn("_rate", F.when(waiting > 0, (F.col("_budget") - spent) / waiting).otherwise(F.lit(0.0)))
        full = F.col("_ratio") <= F.col("_rate")
        rate = F.max(F.when(~full, F.col("_rate"))).over(family)
        shares = nodes.select(*path, F.when(full, F.col("_most")).otherwise(F.greatest(F.lit(0.0), rate * F.col("_weight"))).alias("_budget"))
    return leaves.join(shares.withColumnRenamed("_budget", "_share"), list(levels))


def _stops(stats: DataFrame, plan: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """For each leaf, `_stop`: the last position of its unfinished epoch that the share still covers.

    Positions are cut into intervals. Sums of the intervals find the one where the share runs
    out, and only its documents are put in order.
    """
    intervals = F.ceil(F.col("_docs") / ORDERED_TOGETHER)
    placed = stats.join(bounded_broadcast(plan, MOST_LEAVES), levels).withColumn("_place", _position(seed, "_epochs", "doc_id"))
    placed = placed.withColumn("_interval", F.floor(F.col("_place") / POSITIONS * intervals))
    ordered = Window.partitionBy(*levels).orderBy("_interval").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*levels, "_interval", "_partial").agg(F.sum("_tokens").alias("_sum"))
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(ordered), F.lit(0)))
    last = sums.filter("_before <= _partial and _before + _sum > _partial").select(*levels, "_interval", "_before")
    within = Window.partitionBy(*levels).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    border = placed.join(bounded_broadcast(last, MOST_LEAVES), [*levels, "_interval"]).withColumn("_reached", F.col("_before") + F.sum("_tokens").over(within))
    low = F.ceil(F.col("_interval") * (F.lit(float(POSITIONS)) / intervals)) - 1
    return border.groupBy(*levels).agg(F.max(F.when(F.col("_reached") <= F.col("_partial"), F.col("_place")).otherwise(low)).alias("_stop"))


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    budget_share: float,
    weights: Mapping[tuple, float] | None = None,
    balance: float = 0.7,
    max_epochs: float = 4,
    seed: int = 11,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """The documents of the mix: the columns of `documents` and `epoch` (from 0; it replaces a column of that name).

    `levels` names the levels of the tree and says how to compute them from a document; null
    counts as a value of its own. The budget is `budget_share` times all tokens. A leaf gives
    whole documents and stops before its share would be exceeded, so it falls short by less
    than one document. Tokens are those of the tokenizer in `tokenizer_file`; without one, words are
    counted instead. Rows with equal `doc_id` stay or go together. A document without words has
    no tokens and comes along in every whole epoch and as far as the last one reaches.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    keyed = {name: F.coalesce(column.cast("string"), F.lit(MISSING)) for name, column in zip(names, levels.values())}
    slim = documents.select("doc_id", *(c.alias(n) for n, c in keyed.items()), "text")
    counted = count_tokens(slim, tokenizer_file, "_tokens") if tokenizer_file else slim.withColumn("_tokens", words()).drop("text")
    stats = materialize(counted, "mixing")
    leaves = materialize(stats.groupBy(*names).agg(F.sum("_tokens").alias("_tokens"), F.count(F.lit(1)).alias("_docs")), "mixing")
    total = leaves.agg(F.sum("_tokens")).first()[0] or 0
    shared = share_budget(leaves, names, budget_share * total, max_epochs, weights or {}, balance)
    epochs = F.when(F.col("_tokens") > 0, F.floor(F.col("_share") / F.col("_tokens") + 1e-9)).otherwise(F.lit(1)).cast("int")
    plan = shared.withColumn("_epochs", epochs).withColumn("_partial", F.greatest(F.lit(0.0), F.col("_share") - F.col("_epochs") * F.col("_tokens")))
    plan = materialize(plan.select(*names, "_docs", "_epochs", "_partial"), "mixing")
    plan = materialize(plan.join(_stops(stats, plan, names, seed), names, "left").select(*names, "_epochs", F.when(F.col("_partial") >= 1, F.coalesce("_stop", F.lit(-1))).otherwise(F.lit(-1)).alias("_stop")), "mixing")
    picked = documents.withColumns(keyed).join(bounded_broadcast(plan, MOST_LEAVES), names)
    last = F.when(_position(seed, "_epochs", "doc_id") <= F.col("_stop"), F.col("_epochs")).otherwise(F.col("_epochs") - 1)
    picked = picked.withColumn("_last", last).filter("_last >= 0")
    return picked.select(*(c for c in documents.columns if c != "epoch"), F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("epoch"))
