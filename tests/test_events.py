"""Interruptions, neighbouring counties, stored summaries and reporting breaks."""

import itertools
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from conftest import data_dir
from stormgrid.operators import interruptions as I
from stormgrid.operators import neighbours as N
from stormgrid.operators import summaries as S
from stormgrid.queries import events
from stormgrid.streaming import rollups as R


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["interruption_sessions", "restoration_times", "outage_alerts", "county_adjacency"])
def test_events_match_their_sql(spark, scratch, name, sf):
    d = data_dir(sf)
    assert_same_rows(getattr(events, name)(spark, d), duck(d), getattr(events, f"{name.upper()}_SQL"), scratch)


def test_an_interruption_goes_on_over_midnight_and_ends_with_a_gap(spark):
    t = datetime(2020, 12, 31, 23, 30)
    at = lambda minutes: t + timedelta(minutes=minutes)
    rows = [("48001", at(0), 10), ("48001", at(15), 40), ("48001", at(30), 40), ("48001", at(45), 4), ("48001", at(61), 5), ("48002", at(15), 1)]
    table = spark.createDataFrame(rows, "fips_code string, time timestamp_ntz, customers long")
    found = {tuple(r) for r in I.interruption_sessions(table).collect()}
    assert found == {
        ("48001", at(0), at(60), 1.0, 40, at(15), 23.5),
        ("48001", at(61), at(76), 0.25, 5, at(61), 1.25),
        ("48002", at(15), at(30), 0.25, 1, at(15), 0.25),
    }
    customers = spark.createDataFrame([("48001", 100), ("48002", 0)], "county_fips string, customers long")
    found = {tuple(r)[:3] + tuple(r)[4:] for r in I.restoration_times(table, customers).collect()}
    assert found == {("48001", at(0), at(15), 0.5, 0.5), ("48001", at(61), at(61), 0.25, 0.25)}


def test_corners_and_edges_are_told_apart(spark):
    square = lambda x, y, size=1.0: [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    rows = [("a", "A", square(0, 0)), ("b", "B", square(1, 0)[::-1]), ("c", "C", square(1, 1)), ("d", "D", square(5, 5)), ("e", "E", [(0.0, 0.0), (None, 1.0)])]
    rows += [("a", "A again", square(0, 0)[2:] + square(0, 0)[1:3]), ("f", "F", [])]
    rows = [(c, n, [tuple(float(v) if v is not None else None for v in p) for p in ring]) for c, n, ring in rows]
    table = spark.createDataFrame(rows, "fips_code string, county_name string, ring array<struct<lon double, lat double>>")
    found = {(r.fips_code, r.neighbour_fips): (r.kind, r.border_deg) for r in N.county_adjacency(table).collect()}
    once = {("a", "b"): ("edge", 1.0), ("a", "c"): ("corner", 0.0), ("b", "c"): ("edge", 1.0), ("a", "e"): ("corner", 0.0)}
    assert found == once | {(b, a): v for (a, b), v in once.items()}


def test_footprints_are_chains_of_neighbouring_days(spark):
    rng = np.random.default_rng(3)
    codes = [f"{i:05d}" for i in range(12)]
    edges = [(a, b) for a, b in zip(codes, codes[1:8])]  # a row of eight counties; the others have no outline
    adjacency = spark.createDataFrame([(*p, "edge") for a, b in edges for p in ((a, b), (b, a))] + [(codes[0], codes[9], "corner")], "fips_code string, neighbour_fips string, kind string")
    nodes = sorted({(date(2020, 1, 1) + timedelta(int(d)), codes[c]) for d, c in zip(rng.integers(0, 60, 150), rng.integers(0, 12, 150))})
    table = spark.createDataFrame([(c, d, 10 + i, 100 + i) for i, (d, c) in enumerate(nodes)], "fips_code string, date date, peak long, total long")
    least = {n: n for n in nodes}
    linked = [(a, b) for a, b in itertools.combinations(nodes, 2) if abs((a[0] - b[0]).days) <= 1 and (a[1] == b[1] or (min(a[1], b[1]), max(a[1], b[1])) in edges)]
    for _ in nodes:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    groups = defaultdict(list)
    for i, n in enumerate(nodes):
        groups[least[n]].append((i, *n))
    want = set()
    for (start, code), days in groups.items():
        peaks = defaultdict(int)
        for i, d, _ in days:
            peaks[d] += 10 + i
        want.add((start, code, max(d for _, d, _ in days), len({c for *_, c in days}), len(days), 0.25 * sum(100 + i for i, *_ in days), max(peaks.values())))
    found = N.footprint_days(table, adjacency)
    assert found.count() == len(nodes)
    assert {tuple(r) for r in N.outage_footprints(found).collect()} == want
    assert N.outage_footprints(N.footprint_days(table.limit(0), adjacency)).count() == 0


def test_every_significant_day_lies_in_one_footprint(spark):
    d = data_dir("sf0.001")
    days = events.outage_daily(spark, d).where("outage_pct > 0.05").select("fips_code", "date").distinct().count()
    assert events.outage_footprints(spark, d).agg(F.sum("county_days")).first()[0] == days > 0


def test_spatial_correlation_of_a_gradient_and_of_a_chequerboard():
    side = range(6)
    place = {p: i for i, p in enumerate(itertools.product(side, side))}
    pairs = np.array([(i, place[x + dx, y + dy]) for (x, y), i in place.items() for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0)) if (x + dx, y + dy) in place])
    gradient, board = (np.array([f(x, y) for x, y in place], float) for f in (lambda x, y: x + y, lambda x, y: (x + y) % 2))
    value, p = N.morans_i(gradient, pairs, 1, 999)
    assert value > 0.5 and p == 0.001
    value, p = N.morans_i(board, pairs, 1, 999)
    assert value == pytest.approx(-1) and p > 0.99
    assert N.morans_i(np.ones(36), pairs, 1, 999) == (None, None)


def test_spatial_correlation_is_the_same_on_any_partitioning(spark, scratch):
    d = data_dir("sf0.001")
    events.outage_daily(spark, d).write.parquet(f"{scratch}/dense-a")
    spark.read.parquet(f"{scratch}/dense-a").repartition(7, "date").write.parquet(f"{scratch}/dense-b")
    a, b = (sorted(map(tuple, events.outage_spatial_correlation(spark, d, f"{scratch}/dense-{x}").collect())) for x in "ab")
    assert [r[0] for r in a] == list(range(2014, 2024))
    assert [(r[0], r[1], r[3]) for r in a] == [(r[0], r[1], r[3]) for r in b]


def test_stored_quantiles_stay_within_their_rank_error(spark, scratch):
    d, store = data_dir("sf0.01"), f"{scratch}/summaries"
    readings = events.Tables(spark, d).outage_readings
    for first, last in ((date(2021, 11, 1), date(2022, 2, 1)), (date(2022, 3, 1), date(2022, 3, 1)), (date(2022, 3, 1), date(2022, 3, 1))):
        S.store_outage_summaries(readings, store, first, last)  # a month that is written twice counts once
    found = {r.fips_code: r for r in events.stored_outage_quantiles(spark, d, store=store).collect()}
    rows = S.O.in_region_readings(readings).where("customers > 0 and date between '2021-11-01' and '2022-03-31'").select("fips_code", "customers").collect()
    values = defaultdict(list)
    for r in rows:
        values[r.fips_code].append(r.customers)
        values["all"].append(r.customers)
    assert found.keys() == values.keys()
    for code, v in values.items():
        v = np.sort(v)
        assert found[code].n == len(v)
        for name, p in S.QUANTILES.items():
            low, high = np.searchsorted(v, found[code][name], "left") + 1, np.searchsorted(v, found[code][name], "right")
            assert low <= high and low - 1 - 0.01 * len(v) <= p * len(v) <= high + 1 + 0.01 * len(v), (code, name)
    none = events.stored_outage_quantiles(spark, d, date(2019, 1, 1), date(2019, 2, 1), store).collect()
    assert [tuple(r) for r in none] == [("all", 0, None, None, None)]


def plain_breaks(x, least):
    """Every way to cut the series, one after another."""
    n, penalty = len(x), np.mean(np.diff(x) ** 2) * np.log(len(x))
    ways = []
    for k in range(n // least):
        for breaks in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *breaks, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                ways.append((sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + k * penalty, k, list(breaks)))
    best = min(ways)[0]
    return min((k, breaks) for cost, k, breaks in ways if cost <= best + 1e-6)[1]


def test_breaks_are_those_of_the_cheapest_cut():
    rng = np.random.default_rng(7)
    for i in range(60):
        x = np.repeat(rng.integers(0, 9, 4), 5) + rng.integers(0, 1 + i % 4, 20)
        assert S.best_breaks(x, 4) == plain_breaks(x.astype(float), 4), x
    assert S.best_breaks(np.zeros(120)) == [] and S.best_breaks(np.arange(5)) == []


def test_a_planted_change_in_reporting_is_found(spark):
    rows = []
    for m in range(120):
        first = datetime(2014 + m // 12, m % 12 + 1, 1)
        for i in range(20 if m < 50 else 5):  # the county sends a quarter from March 2018 on
            rows += [("48001", "x", "Texas", "0", first + timedelta(hours=i), f"outages_{first.year}.csv")] * (1 + i % 2)
        rows.append(("48003", "y", "Texas", None, first, f"outages_{first.year}.csv"))
    readings = spark.createDataFrame(rows, "fips_code string, county string, state string, customers_out string, run_start_time timestamp_ntz, source_file string")
    assert [tuple(r) for r in S.reporting_breaks(readings).collect()] == [("48001", date(2018, 3, 1), 20.0, 5.0)]


def test_alerts_open_close_and_join_as_readings_arrive(spark, scratch):
    """The last file is late: its reading joins two alerts, and the stream was stopped before it came."""
    t = datetime(2020, 6, 1, 23, 30)
    schema = "fips_code string, county string, state string, customers_out string, run_start_time timestamp_ntz, source_file string"
    customers = spark.createDataFrame([("48001", 100)], "county_fips string, customers long")
    at = lambda minutes: t + timedelta(minutes=minutes)
    arrivals, log = f"{scratch}/alerts/arrivals", f"{scratch}/alerts/log"
    seen = []
    for nth, rows in enumerate(([(0, "50"), (0, "50"), (15, "2")], [(45, "60"), (200, "3"), (300, None)], [(30, "1"), (0, "50")])):
        arrived = [("48001", "x", "Texas", c, at(m), "outages_2020.csv") for m, c in rows]
        spark.createDataFrame(arrived, schema).coalesce(1).write.parquet(f"{arrivals}/{nth}")
        stream = spark.readStream.schema(schema).parquet(f"{arrivals}/*")
        R.outage_alert_stream(stream, log, f"{scratch}/alerts/checkpoint").awaitTermination()
        seen.append(sorted(tuple(r) for r in R.outage_alerts_table(spark, log, customers).collect()))
    first = ("48001", at(0), at(30), 50)
    assert seen == [[first], [first, ("48001", at(45), at(60), 60)], [("48001", at(0), at(60), 60)]]
