"""Raw feed files written from the tables and read back give the same rows."""

import os
import uuid

from pyspark.sql import functions as F

from conftest import data_dir
from stormgrid.operators import outages as O
from stormgrid.operators import storms as S
from stormgrid.operators import weather as W
from stormgrid.sources import feeds
from stormgrid.sources.sinks import write_table
from stormgrid.sources.tables import Tables


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _blank_is_null(df, cols):
    # CSV cannot tell an empty text from a missing one, so both read back as null.
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in cols})


def _folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_outage_files_round_trip_with_header_drift(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    folder = _folder(scratch, "outages")
    r = t.outage_readings
    for f in [x.source_file for x in r.select("source_file").distinct().collect()]:
        part = r.where(F.col("source_file") == f).drop("source_file")
        if f.endswith("2023.csv"):  # later files call the count `sum` and order columns differently
            part = part.withColumnRenamed("customers_out", "sum").select("run_start_time", "sum", "state", "county", "fips_code")
        part.write.option("header", True).csv(os.path.join(folder, f))
    scanned = feeds.scan_outage_files(spark, folder)
    chosen = O.select_outage_files(r, O.choose_outage_files(r))
    cols = ["fips_code", "county", "state", "customers_out", "run_start_time", "source_file"]
    assert _rows(_blank_is_null(scanned, ["customers_out"]), cols) == _rows(_blank_is_null(chosen, ["customers_out"]), cols)


def test_storm_files_round_trip_with_quotes_and_line_breaks(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    folder = _folder(scratch, "storms")
    e = t.storm_events
    # made-up narrative with a comma, a doubled quote and a line break
    tricky = e.limit(3).withColumn("event_narrative", F.lit('Hail, "large" stones\nacross the county'))
    e2 = e.join(tricky.select("event_id", "source_file"), ["event_id", "source_file"], "left_anti").unionByName(tricky)
    for f in [x.source_file for x in e2.select("source_file").distinct().collect()]:
        part = e2.where(F.col("source_file") == f).drop("source_file")
        part = part.toDF(*[c.upper() for c in part.columns])
        w = part.write.option("header", True).option("escape", '"').option("quote", '"')
        w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        w.csv(os.path.join(folder, f))
    scanned = feeds.scan_storm_files(spark, folder)
    cols = [c for c in e.columns]
    text = ["state_fips", "cz_fips", "begin_date_time", "event_type", "damage_property", "damage_crops",
            "injuries_direct", "deaths_direct", "event_narrative"]
    want = S.select_event_files(e2)
    assert _rows(_blank_is_null(scanned, text), cols) == _rows(_blank_is_null(want, text), cols)


def test_weather_files_keep_file_order(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    folder = _folder(scratch, "weather")
    obs = t.weather_obs.where(F.substring("date", 1, 4).between("2014", "2023"))
    for y in range(2014, 2024):
        part = obs.where(F.substring("date", 1, 4) == str(y)).orderBy("line_no").drop("line_no").coalesce(1)
        part.write.csv(os.path.join(folder, f"{y}.csv"))
    scanned = feeds.scan_weather_files(spark, folder)
    assert scanned.count() == obs.count()
    assert scanned.select("line_no").distinct().count() == obs.count()
    # same first-value-wins result as the table's own line numbers
    mapping = obs.select("station_id").distinct().withColumn("fips_code", F.lit("48001"))
    cols = ["station_id", "date", "tmax", "tmin", "prcp", "snow", "snwd", "awnd"]
    assert _rows(W.station_day_weather(scanned, mapping), cols) == _rows(W.station_day_weather(obs, mapping), cols)


def test_small_files_round_trip(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    folder = _folder(scratch, "small")
    t.county_customers.toDF("County_FIPS", "Customers").write.option("header", True).csv(f"{folder}/MCC.csv")
    assert _rows(feeds.scan_county_customers(spark, f"{folder}/MCC.csv"), ["county_fips", "customers"]) == _rows(
        t.county_customers, ["county_fips", "customers"]
    )
    t.coverage_history.write.option("header", True).csv(f"{folder}/coverage.csv")
    cov_cols = ["year", "state", "min_pct_covered", "max_pct_covered"]
    assert _rows(feeds.scan_coverage_history(spark, f"{folder}/coverage.csv"), cov_cols) == _rows(t.coverage_history, cov_cols)
    t.county_centroids.write.option("header", True).csv(f"{folder}/centroids.csv")
    c_cols = ["fips_code", "name", "lat", "lng"]
    assert _rows(feeds.scan_county_centroids(spark, f"{folder}/centroids.csv"), c_cols) == _rows(t.county_centroids, c_cols)
    t.station_catalog.write.text(f"{folder}/stations.txt")
    assert _rows(feeds.scan_station_catalog(spark, f"{folder}/stations.txt"), ["line"]) == _rows(t.station_catalog, ["line"])
    t.zone_crosswalk.write.option("sep", "|").csv(f"{folder}/zones.dbx")
    z = feeds.scan_zone_crosswalk(spark, f"{folder}/zones.dbx")
    zc = list(feeds.CROSSWALK_COLUMNS)
    text = [c for c in zc if c not in ("lat", "lon")]
    assert _rows(_blank_is_null(z, text), zc) == _rows(_blank_is_null(t.zone_crosswalk, text), zc)


def test_written_table_is_sorted_and_partitioned(spark, scratch):
    df = spark.createDataFrame(
        [("48003", "2021-01-02", 2021), ("48001", "2022-01-01", 2022), ("48001", "2021-01-01", 2021)],
        "fips_code string, date string, year int",
    )
    path = _folder(scratch, "sorted")
    write_table(df, path, sort_by=["fips_code", "date"], partition_by=["year"])
    back = spark.read.parquet(path)
    assert sorted(back.select("year").distinct().toPandas()["year"]) == [2021, 2022]
    rows = spark.read.parquet(f"{path}/year=2021").collect()
    assert [(r.fips_code, r.date) for r in rows] == [("48001", "2021-01-01"), ("48003", "2021-01-02")]


def test_names_with_line_breaks_survive_the_files(spark, scratch):
    """Made-up names that go on in the next line."""
    csv = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    folder = _folder(scratch, "line-breaks")
    names = ["Two\nLines", 'The "Old"\nCounty', "Plain"]
    rows = [(n, f"4800{i}", "Texas", "5", "2020-01-01 00:00:00") for i, n in enumerate(names)]
    spark.createDataFrame(rows, "county string, fips_code string, state string, customers_out string, run_start_time string").write.options(**csv).csv(f"{folder}/outages_2020.csv")
    spark.createDataFrame([(f"4800{i}", n, 1.0, 2.0) for i, n in enumerate(names)], "fips_code string, name string, lat double, lng double").write.options(**csv).csv(f"{folder}/centroids")
    zones = spark.createDataFrame([("TX", "001", "a", n, "b", "c", "48001", "d", "e", "1", "2") for n in names], ", ".join(f"{c} string" for c in feeds.CROSSWALK_COLUMNS))
    zones.write.options(**{**csv, "header": False, "sep": "|"}).csv(f"{folder}/zones")
    read = feeds.scan_outage_files(spark, folder, [2020])
    assert {(r.county, r.fips_code, r.customers_out) for r in read.collect()} == {(n, f"4800{i}", "5") for i, n in enumerate(names)}
    assert {(r.name, r.lat) for r in feeds.scan_county_centroids(spark, f"{folder}/centroids").collect()} == {(n, 1.0) for n in names}
    assert {(r.name, r.lon) for r in feeds.scan_zone_crosswalk(spark, f"{folder}/zones").collect()} == {(n, 2.0) for n in names}
