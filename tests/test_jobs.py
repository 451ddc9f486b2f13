"""Resumable builds, plan shapes and the classifier."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from conftest import data_dir
from stormgrid.operators import model as M
from stormgrid.plans import pipelines as P
from stormgrid.queries import features, outage, station, storm
from stormgrid.session import materialize, new_work_dir
from stormgrid.sources.sinks import BuildInterrupted
from stormgrid.sources.tables import Tables


def test_outage_build_resumes_after_stops(spark, scratch):
    d = data_dir("sf0.001")
    t = Tables(spark, d)
    work = new_work_dir(spark, "test_resume")
    stops = 0
    while True:
        try:
            result = P.build_outage_daily_by_year(
                t.outage_readings, t.county_customers, t.coverage_history, work, stop_after=3
            )
            break
        except BuildInterrupted:
            stops += 1
    assert stops >= 3
    assert_same_rows(result, duck(d), outage.OUTAGE_DAILY_SQL, scratch)


def test_partly_written_year_is_replaced(spark, scratch):
    d = data_dir("sf0.001")
    t = Tables(spark, d)
    work = new_work_dir(spark, "test_replace")
    # a leftover partial of 2014 that was never committed, as after a crash mid-write
    junk = spark.createDataFrame([("48999", "Junk", 5, 5, 1, 0.25)], "fips_code string, county string, max_customers_out bigint, sum_customers_out bigint, outage_intervals bigint, outage_hours double")
    junk.withColumn("date", F.to_date(F.lit("2014-01-01"))).withColumn("file_year", F.lit(2014)).write.partitionBy(
        "file_year").parquet(f"{work}/partials")
    result = P.build_outage_daily_by_year(t.outage_readings, t.county_customers, t.coverage_history, work)
    assert result.where("fips_code = '48999'").count() == 0
    assert_same_rows(result, duck(d), outage.OUTAGE_DAILY_SQL, scratch)


def test_build_all_resumes(spark, scratch):
    d = data_dir("sf0.001")
    work = new_work_dir(spark, "test_build_all")
    with pytest.raises(BuildInterrupted):
        P.build_all_daily_tables(spark, d, work, stop_after=2)
    result = P.build_all_daily_tables(spark, d, work)
    assert_same_rows(result, duck(d), features.COUNTY_DAY_FEATURES_SQL, scratch)
    assert spark.read.parquet(f"{work}/reports/storm_category_coverage").count() == 10
    assert spark.read.parquet(f"{work}/reports/outage_reading_rejects").count() > 0
    assert spark.read.parquet(f"{work}/reports/outage_daily_preview").count() == 20
    assert spark.read.parquet(f"{work}/outage_daily_all_states").select("state").distinct().count() > 1
    assert_same_rows(spark.read.parquet(f"{work}/reports/station_county_by_boundary"), duck(d), station.STATION_COUNTY_BY_BOUNDARY_SQL, scratch)
    assert spark.read.parquet(f"{work}/county_day_features").select("year").distinct().count() == 10


def test_plans_have_no_python_udfs_and_push_filters(spark):
    d = data_dir("sf0.001")
    plan = outage.top_counties_by_frequency(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    sparse = outage.outage_daily_sparse(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in sparse and "source_file" in sparse
    assert "BroadcastHashJoin" in outage.outage_daily(spark, d)._jdf.queryExecution().executedPlan().toString()


def test_classifier_beats_chance_on_later_years(spark):
    feats = features.county_day_features(spark, data_dir("sf0.01")).cache()
    scored = M.significant_outage_classifier(feats)
    assert scored.where("year(date) < 2022").count() == 0
    assert scored.count() == feats.where("year >= 2022").count()
    assert scored.agg(F.min("score"), F.max("score")).collect()[0][0] >= 0.0
    assert scored.select(F.countDistinct("score")).collect()[0][0] > 2
    assert M.area_under_roc(scored) >= 0.65
    ahead = M.next_day_outage_forecast(feats)
    assert ahead.count() == feats.where("year >= 2022").select("fips_code", "date").distinct().count()
    assert ahead.where("score is null or score < 0 or score > 1 or year(date) < 2022").isEmpty()
    assert M.area_under_roc(ahead) >= 0.67
    feats.unpersist()


def test_event_files_merged_in_any_order_give_the_latest_revisions(spark, scratch):
    d = data_dir("odd")
    events = Tables(spark, d).storm_events
    files = sorted(r.source_file for r in events.select("source_file").distinct().collect())
    files = [f for f in files if "_d2013_" not in f and "_d2024_" not in f]
    forward = P.load_event_files(events, new_work_dir(spark, "test_merge_fwd"), order=files)
    work = new_work_dir(spark, "test_merge_back")
    with pytest.raises(BuildInterrupted):
        P.load_event_files(events, work, order=list(reversed(files)), stop_after=4)
    backward = P.load_event_files(events, work, order=list(reversed(files)))
    for result in (forward, backward):
        assert_same_rows(result, duck(d), storm.STORM_EVENTS_LATEST_REVISION_SQL, scratch)


def test_models_without_rows_or_without_training_rows(spark):
    d = data_dir("sf0.001")
    table = materialize(features.county_day_features(spark, d), "test_features")
    for model in (M.significant_outage_classifier, M.next_day_outage_forecast):
        assert model(table.limit(0)).count() == 0
        later = table.where("year = 2023")
        assert {r.score for r in model(later).select("score").distinct().collect()} == {0.5}
