"""Queries that run whole jobs: resumable builds and the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid.operators import model as M
from stormgrid.plans import pipelines as P
from stormgrid.queries.features import county_day_features
from stormgrid.session import new_work_dir
from stormgrid.sources.tables import Tables


def outage_daily_restart(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The dense outage table built year by year under a work folder; a rerun with the same
    folder resumes at the first uncommitted year."""
    t = Tables(spark, data_dir)
    work = work_dir or new_work_dir(spark, "outage_daily_restart")
    return P.build_outage_daily_by_year(t.outage_readings, t.county_customers, t.coverage_history, work)


def build_all_daily_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All daily tables built and written in order; returns the feature table."""
    work = work_dir or new_work_dir(spark, "build_all_daily_tables")
    return P.build_all_daily_tables(spark, data_dir, work)


def significant_outage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of 2022-2023 county-days from a model trained on 2014-2021."""
    return M.significant_outage_classifier(county_day_features(spark, data_dir))


def next_day_outage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of an outage per county and day of 2022-2023, known one day ahead."""
    return M.next_day_outage_forecast(county_day_features(spark, data_dir))
