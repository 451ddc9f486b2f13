"""A classifier of significant-outage county-days from weather, storms and calendar.

Training and scoring are Spark ML stages, so both run distributed over the feature
table. The model is a class-weighted logistic regression on standardised inputs: on
held-out years it ranks risk as well as boosted trees or forests did, in a fraction of
their time. Missing weather is filled with 0 beside an explicit `*_missing` indicator, so
that "no observation" stays distinguishable from a zero reading. Positives are rare, so
each class is weighted by the inverse of its share of the training rows; the score is the
predicted probability of the positive class.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators.analysis import with_significant
from stormgrid.session import materialize

log = logging.getLogger(__name__)

WEATHER_FEATURES = ("station_count", "tmax", "tmin", "prcp", "snow", "snwd", "awnd")
STORM_FEATURES = tuple(config.STORM_CATEGORIES) + (
    "other",
    "total_events",
    "max_magnitude",
    "total_damage",
    "total_injuries",
    "total_deaths",
    "any_storm",
)
# Storm context derived from the storm columns: storms in the county over the last days,
# and the number of the state's counties with storms that day and over the last days.
CONTEXT_FEATURES = (
    "storm_recent",
    "events_recent",
    "damage_recent",
    "state_storm_counties",
    "state_events",
    "state_storm_counties_recent",
)
CALENDAR_FEATURES = ("month", "day_of_week")
SIZE_FEATURES = ("total_customers",)
NULLABLE = WEATHER_FEATURES + ("max_magnitude", "total_customers")


def storm_context(features: DataFrame, days_back: int = 3) -> DataFrame:
    """Features joined to storm context computed from the storm columns alone.

    Storm county-days (unique per code and day) are spread over the `days_back` days
    after them by a short explode, then aggregated per county-day and per day; no window
    over the dense table is needed, and the per-day table holds one row per day.
    """
    storms = (
        features.where(F.greatest("any_storm", "other") == 1)
        .select("fips_code", "date", "any_storm", "total_events", "total_damage")
        .dropDuplicates(["fips_code", "date"])
    )
    spread = storms.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(days_back)))).withColumn(
        "date", F.date_add("date", F.col("lag"))
    )
    recent = spread.groupBy("fips_code", "date").agg(
        F.max("any_storm").alias("storm_recent"),
        F.sum("total_events").alias("events_recent"),
        F.sum("total_damage").alias("damage_recent"),
    )
    today = storms.groupBy("date").agg(
        F.sum("any_storm").alias("state_storm_counties"), F.sum("total_events").alias("state_events")
    )
    state_recent = spread.groupBy("date").agg(F.sum("any_storm").alias("state_storm_counties_recent"))
    by_day = today.join(state_recent, "date", "full")  # one row per day of the period
    out = features.join(recent, ["fips_code", "date"], "left").join(F.broadcast(by_day), "date", "left")
    return out.fillna(0, subset=list(CONTEXT_FEATURES))


def model_frame(features: DataFrame) -> DataFrame:
    """Label and numeric model inputs; never an outage measure."""
    d = with_significant(storm_context(features)).withColumn("label", F.col("significant").cast("int"))
    cols = {}
    for c in WEATHER_FEATURES + STORM_FEATURES + CONTEXT_FEATURES + CALENDAR_FEATURES + SIZE_FEATURES:
        v = F.col(c).cast("double")
        cols[c] = F.coalesce(v, F.lit(0.0)) if c in NULLABLE else v
    for c in NULLABLE:
        cols[f"{c}_missing"] = F.col(c).isNull().cast("double")
    return d.withColumns(cols)


def feature_names() -> list[str]:
    names = WEATHER_FEATURES + STORM_FEATURES + CONTEXT_FEATURES + CALENDAR_FEATURES + SIZE_FEATURES
    return list(names) + [f"{c}_missing" for c in NULLABLE]


def class_weights(train: DataFrame) -> DataFrame:
    """Training rows with a weight that makes both classes count equally."""
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))
    w = counts.select(
        (F.col("n") / (2.0 * F.greatest(F.col("pos"), F.lit(1)))).alias("w1"),
        (F.col("n") / (2.0 * F.greatest(F.col("n") - F.col("pos"), F.lit(1)))).alias("w0"),
        F.lit(1).alias("_k"),
    )
    t = train.withColumn("_k", F.lit(1)).join(F.broadcast(w), "_k")  # one-row weights
    return t.withColumn("weight", F.when(F.col("label") == 1, F.col("w1")).otherwise(F.col("w0"))).drop("_k", "w0", "w1")


def train_significant_outage_model(frame: DataFrame, last_train_year: int = 2021, max_iter: int = 100, inputs: list[str] | None = None):
    """Fit on the model frame's county-days of years up to `last_train_year`; None if there are none."""
    train = frame.where(F.col("year") <= last_train_year)
    if train.isEmpty():
        return None
    train = class_weights(train)
    assembler = VectorAssembler(inputCols=inputs or feature_names(), outputCol="x", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="x", labelCol="label", weightCol="weight", maxIter=max_iter, regParam=1e-3)
    return Pipeline(stages=[assembler, lr]).fit(train)


def with_score(model, frame: DataFrame) -> DataFrame:
    """Adds `score`, the probability of label 1; without a model every row has the same, 0.5."""
    if model is None:
        return frame.withColumn("score", F.lit(0.5))
    return model.transform(frame).withColumn("score", vector_to_array("probability")[1])


def score_significant_outages(model, frame: DataFrame, first_test_year: int = 2022) -> DataFrame:
    """(fips_code, county, date, label, score) for the model frame's county-days from `first_test_year` on."""
    return with_score(model, frame.where(F.col("year") >= first_test_year)).select("fips_code", "county", "date", "label", "score")


def significant_outage_classifier(features: DataFrame, last_train_year: int = 2021) -> DataFrame:
    """Train on the years up to `last_train_year` and score the later ones.

    The model frame is written once to the shared folder, so training passes and scoring
    read the same materialised inputs instead of recomputing the feature joins.
    """
    frame = materialize(model_frame(features), "outage_model_frame")
    model = train_significant_outage_model(frame, last_train_year)
    scored = materialize(score_significant_outages(model, frame, last_train_year + 1), "outage_scores")
    report_area(scored, "significant outages")
    return scored


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of `score` against `label`."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("label").cast("double")))


# Days over which a county's and the state's past outages are averaged for a forecast.
PAST_DAYS = (1, 3, 7, 30, 365)


def forecast_frame(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per county and day with the label of that day and inputs known the day before, and the inputs' names.

    Outage rates cover the days up to the day before; weather and storms are those of the day
    before. A county has at most one row per day, so its window is as long as the period.
    """
    weather = [c for c in WEATHER_FEATURES if c != "station_count"]
    columns = {c: F.max(c) for c in (*weather, "any_storm", "total_events", "total_customers")}
    days = features.groupBy("fips_code", "date").agg(
        F.max((F.col("max_customers_out") > 0).cast("int")).alias("label"), F.max("outage_pct").alias("share"), *(f.alias(c) for c, f in columns.items())
    )
    past = Window.partitionBy("fips_code").orderBy("date")
    # A rate over n days is a difference of two running sums, whatever n is.
    upto = F.sum("label").over(past.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumns({"upto": F.coalesce(upto, F.lit(0)), "nth": F.row_number().over(past)})
    known = {
        f"outages_{n}": F.coalesce(F.try_divide(F.col("upto") - F.lag("upto", n, 0).over(past), F.least(F.col("nth") - 1, F.lit(n))), F.lit(0.0)) for n in PAST_DAYS
    }
    known["share_7"] = F.coalesce(F.avg("share").over(past.rowsBetween(-7, -1)), F.lit(0.0))
    known |= {f"{c}_before": F.coalesce(F.lag(F.col(c).cast("double")).over(past), F.lit(0.0)) for c in (*weather, "any_storm", "total_events")}
    state = days.groupBy(F.date_add("date", 1).alias("date")).agg(F.avg("label").alias("state_outages"), F.avg("any_storm").alias("state_storms"))
    season = 2 * math.pi * F.dayofyear("date") / 365.25
    known |= {"season_sin": F.sin(season), "season_cos": F.cos(season), "weekend": (F.dayofweek("date").isin(1, 7)).cast("double")}
    known["size"] = F.log1p(F.coalesce(F.col("total_customers").cast("double"), F.lit(0.0)))
    frame = days.withColumns(known).join(F.broadcast(state), "date", "left").fillna(0.0, ["state_outages", "state_storms"])  # one row per day
    return frame.withColumn("year", F.year("date")), [*known, "state_outages", "state_storms"]


def next_day_outage_forecast(features: DataFrame, last_train_year: int = 2021) -> DataFrame:
    """Risk of an outage per county and day after `last_train_year`, from what is known the day before."""
    frame, inputs = forecast_frame(features)
    frame = materialize(frame, "outage_forecast_frame")
    model = train_significant_outage_model(frame, last_train_year, inputs=inputs)
    scored = with_score(model, frame.where(F.col("year") > last_train_year))
    scored = materialize(scored.select("fips_code", "date", "label", "score"), "outage_forecast")
    report_area(scored, "next-day outage forecast")
    return scored


def report_area(scored: DataFrame, name: str) -> None:
    """Log the area under the ROC curve of scored rows, if both labels occur."""
    if scored.select("label").distinct().count() == 2:
        log.info("%s: area under the ROC curve %.3f", name, area_under_roc(scored))
