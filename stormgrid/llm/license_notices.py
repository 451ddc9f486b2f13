"""Licence notices in whole texts, with DataFrame functions alone.

Texts are cut into overlapping windows of runs of five words. The smallest hashes of a window's
runs are its MinHash signature, each of them a band, and a window that shares a band with a known
notice is a candidate for it. Notices differ in length a thousandfold, and a short one would be lost in a
long window, so there are three widths of window, each for the notices that fill a good part of it.

Candidates are then compared run by run. Every run that a window shares with its notice is a hit.
Hits on the same notice belong together if they stand about as far apart in the text as in the
notice, and the notice is found where they cover at least 80% of its words. So a changed word costs
a notice that word and not all five runs through it.

Licences quote and resemble each other, so several notices may be found at one place. The place
goes to the one with the most words covered, less those that are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormgrid.llm.license_wordings import wordings

SHINGLE = 5
LEAST_CONTAINED = 0.8
# Windows begin every `step` runs and are twice as long, so one of them holds all of a notice of up to
# `step` + 1 runs; longer notices are sought by their pieces. The number of bands is such that a window
# misses the shortest notice of its width, with a fifth of its words changed, less than once in 50 times.
WINDOWS = ((4, 8), (12, 16), (32, 24))  # (step, bands)


def _words(text: Column) -> Column:
    """What stands between white space and ASCII punctuation, in lower case."""
    return F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")


def shingles(text: Column) -> Column:
    """Hashes of every run of five words, in order; fewer words than that have none."""

    def runs(w: Column) -> Column:
        return F.when(
            F.size(w) >= SHINGLE,
            F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE)))),
        ).otherwise(F.array().cast("array<bigint>"))

    return F.transform(F.array(_words(text)), runs)[0]


def _windows(runs: Column, kind: int, width: int, step: int) -> Column:
    """The windows of an array of runs, with their first run's place and their bands."""

    def window(start: Column) -> Column:
        part = F.slice(runs, start + 1, width)
        # Bands of windows of another kind differ, so one key serves all kinds.
        bands = F.transform(F.slice(F.sort_array(F.array_distinct(part)), 1, WINDOWS[kind][1]), lambda x: x.bitwiseXOR(F.lit(kind).cast("long")))
        return F.struct(start.alias("start"), part.alias("runs"), bands.alias("bands"))

    return F.transform(F.filter(F.sequence(F.lit(0), F.size(runs), F.lit(step)), lambda i: i < F.size(runs)), window)


def notice_runs(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Each notice with a number, its number of `words` and all its runs."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, wording string")
    return rows.select("notice", "license", F.size(_words(F.col("wording"))).alias("words"), shingles(F.col("wording")).alias("all"))


def notice_bands(notices: DataFrame) -> DataFrame:
    """One row for each `band` of each notice, or of each piece of a long one, with all bands beside it."""
    pieces = [_windows(F.col("all"), kind, step + 1, step + 1) for kind, (step, _) in enumerate(WINDOWS)]
    fitting = F.when(F.size("all") <= WINDOWS[0][0] + 1, pieces[0]).when(F.size("all") <= WINDOWS[1][0] + 1, pieces[1]).otherwise(pieces[2])
    pieces = notices.select("notice", F.explode(fitting).alias("piece")).select("notice", F.col("piece.bands").alias("notice_bands"))
    return pieces.select("notice", "notice_bands", F.explode("notice_bands").alias("band"))


def candidates(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Windows of the texts that share a band with a notice: `doc_id`, `version`, `notice`, `start` and `runs`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = enumerate(WINDOWS)
    windows = F.transform(F.array(shingles(text)), lambda all: F.concat(*(_windows(all, kind, 2 * step, step) for kind, (step, _) in kinds)))[0]
    windows = documents.select("doc_id", F.xxhash64(text).alias("version"), F.explode(windows).alias("window")).select("doc_id", "version", "window.*")
    found = windows.withColumn("band", F.explode("bands")).join(F.broadcast(notice_bands(notices)), "band")
    # Of the bands that both share, the first alone brings the window forward.
    found = found.filter(F.col("band") == F.get(F.array_intersect("bands", "notice_bands"), F.lit(0)))
    return found.select("doc_id", "version", "notice", "start", "runs")


def _covered(places: Column) -> Column:
    """Number of words in the runs that begin at the given places, in ascending order."""
    start = F.struct(F.lit(-SHINGLE).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(SHINGLE), p - s["last"])).alias("n")), lambda s: s["n"])


def _found(documents: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Every notice found in every text, with its first and last word; those at one place may be many."""
    known = notice_runs(documents.sparkSession, notices)
    runs = candidates(documents, known).select("doc_id", "version", "notice", "start", F.posexplode("runs").alias("place_in_window", "shingle"))
    runs = runs.select("doc_id", "version", "notice", "shingle", (F.col("start") + F.col("place_in_window")).alias("at"))
    places = known.select("notice", "license", "words", F.posexplode("all").alias("place", "shingle"))
    hits = runs.join(F.broadcast(places), ["notice", "shingle"])
    # Words added or left out shift later hits against the notice. Shifts up to a fifth of its
    # length fall into one of two overlapping ranges.
    width = F.greatest(F.lit(1), F.floor(F.col("words") * (1 - LEAST_CONTAINED))).cast("int")
    nearby = F.floor((F.col("at") - F.col("place")) / width).cast("int")
    hits = hits.withColumn("range", F.explode(F.array(nearby, nearby - 1)))
    found = hits.groupBy("doc_id", "version", "notice", "license", "words", "range").agg(
        F.sort_array(F.collect_set("place")).alias("places"), F.min(F.struct("at", "place")).alias("first"), (F.max("at") + SHINGLE).alias("end")
    )
    found = found.withColumn("covered", _covered(F.col("places"))).filter(F.col("covered") >= LEAST_CONTAINED * F.col("words"))
    begin = F.greatest(F.lit(0), F.col("first.at") - F.col("first.place"))
    gain = 2 * F.col("covered") - F.col("words")
    return found.select("doc_id", "version", "license", begin.alias("position"), "end", gain.alias("gain"), (F.col("covered") / F.col("words")).alias("contained"))


def _best_of_each_place(found: DataFrame) -> DataFrame:
    """Of notices that overlap, the one that gains most, then of the others those that don't overlap it, and so on."""
    order = Window.partitionBy("doc_id", "version").orderBy("position", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.distinct().withColumn("new", F.coalesce((F.col("position") >= before).cast("int"), F.lit(1)))
    found = found.withColumn("place", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    notice = F.struct((-F.col("gain")).alias("loss"), (-F.col("contained")).alias("missing"), "position", "end", "license")
    places = found.groupBy("doc_id", "version", "place").agg(F.sort_array(F.collect_list(notice)).alias("all"))

    def add(kept: Column, one: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["position"] < one["end"]) & (one["position"] < k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(one)))

    kept = F.aggregate("all", F.slice("all", 1, 1), add)
    return places.select("doc_id", F.explode(kept).alias("best")).select("doc_id", "best.license", "best.position", (-F.col("best.missing")).alias("contained"))


def find_notices(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """`doc_id`, `license`, `position` (words before the notice) and `contained` (share of its words).

    One row for each licence that a text has a notice of, at its best match and the first of
    those; where notices of several licences match one place, only the best of them counts.
    Null and empty texts and texts without a notice have no row; rows that repeat an id count as
    one text. `notices` are (licence, wording) pairs, by default all known ones.
    """
    places = _best_of_each_place(_found(documents, notices or wordings()))
    best = places.groupBy("doc_id", "license").agg(F.max(F.struct("contained", (-F.col("position")).alias("back"))).alias("best"))
    return best.select("doc_id", "license", (-F.col("best.back")).alias("position"), "best.contained")
