"""Queries whose answer is not fixed by a statement: checked against exact answers and promises."""

import pytest

from compare import duck
from conftest import data_dir
from stormgrid.queries import outage, station


def _ranks_ok(values, v, p, tol=0.01):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    # Ranks are whole numbers: when p x n falls between two ranks and tol x n is below one
    # half, the nearest rank (off by one half) is the best any value can do.
    bound = max(tol * n, abs(p * n - round(p * n)), 0.5 if (p * n) % 1 == 0.5 else 0.0)
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= bound


@pytest.fixture(scope="module")
def daily_rows(spark):
    con = duck(data_dir("sf0.01"))
    return con.execute(outage.OUTAGE_DAILY_SQL).df()


def test_duration_quantiles_within_rank_error(spark, daily_rows):
    pop = daily_rows.loc[daily_rows.outage_flag == 1, "outage_hours"].tolist()
    r = outage.outage_duration_quantiles_approx(spark, data_dir("sf0.01")).collect()[0]
    assert r.n == len(pop)
    for p, v in ((0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
        assert _ranks_ok(pop, v, p)


def test_monthly_severity_within_rank_error(spark, daily_rows):
    sig = daily_rows[daily_rows.outage_pct > 0.05]
    got = {r.month: r for r in outage.monthly_severity_approx(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(sig.month.unique())
    for m, g in sig.groupby("month"):
        vals = g.max_customers_out.astype(float).tolist()
        assert got[m].significant_days == len(vals)
        assert _ranks_ok(vals, got[m].median_peak, 0.5)


def test_active_station_estimates_within_three_percent(spark):
    d = data_dir("sf0.01")
    exact = dict(
        duck(d).execute(
            "SELECT CAST(substr(date, 1, 4) AS INTEGER), count(DISTINCT station_id) FROM weather_obs "
            "WHERE CAST(try_strptime(date, '%Y%m%d') AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2023-12-31' GROUP BY 1"
        ).fetchall()
    )
    got = {r.year: r.stations for r in station.active_stations_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.03 * n


def test_sample_is_a_repeatable_subset_of_outage_days(spark, daily_rows):
    d = data_dir("sf0.01")
    pop = daily_rows[daily_rows.outage_flag == 1]
    a = outage.sample_outage_days(spark, d)
    rows = a.collect()
    assert len(rows) == min(10_000, len(pop))
    keys = set(zip(pop.fips_code, pop.county, pop.date.astype(str), pop.max_customers_out, pop.sum_customers_out))
    assert all((r.fips_code, r.county, str(r.date), r.max_customers_out, r.sum_customers_out) in keys for r in rows)
    again = outage.sample_outage_days(spark, d).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert a.columns == ["fips_code", "county", "date", "max_customers_out", "sum_customers_out"]
