"""Approximate answers stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from flightlens.operators import sketches
from flightlens.plans import sketches as plans
from flightlens.plans.reference_sql import reference_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_have_small_rank_error(spark, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    flights = duckdb_rows(data_dir, reference_sql("clean_flight_records"))
    got = {r.carrier: r for r in plans.approx_delay_quantiles_by_carrier(spark, data_dir).collect()}
    assert set(got) == set(flights.carrier)
    for carrier, grp in flights.groupby("carrier"):
        vals = np.sort(grp.arr_delay.to_numpy())
        n = len(vals)
        row = got[carrier]
        assert row.n_flights == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert np.sum(vals < v) <= (q + 0.01) * n
            assert np.sum(vals <= v) >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_aircraft_within_five_percent(spark, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    exact = duckdb_rows(
        data_dir,
        "SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, count(*) AS n, count(DISTINCT tail_num) AS d "
        "FROM (SELECT DISTINCT * FROM flight_records) GROUP BY 1, 2",
    )
    got = {(r.carrier, r.year): r for r in plans.approx_distinct_aircraft(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for c, y, n, d in exact.itertuples(index=False):
        row = got[(c, y)]
        assert row.n_records == n
        assert abs(row.est_aircraft - d) <= 0.05 * d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_route_heavy_hitters_bounds(spark, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    flights = duckdb_rows(data_dir, reference_sql("clean_flight_records"))
    total = len(flights)
    exact = flights.groupby(["origin", "dest"], dropna=False).size()
    got = {(r.origin, r.dest): r.est_flights for r in plans.approx_route_heavy_hitters(spark, data_dir).collect()}
    for key, c in exact.items():
        if c >= 0.005 * total:
            assert key in got
        if c < 0.004 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_misra_gries_with_few_counters_keeps_its_bound(spark):
    rng = np.random.default_rng(5)
    keys = rng.zipf(1.6, 20000) % 500
    df = spark.createDataFrame([(int(k),) for k in keys], "k long").repartition(6)
    got = {r.k: r.est for r in sketches.heavy_hitters(df, ["k"], 0.0, k=50).collect()}
    exact = dict(zip(*np.unique(keys, return_counts=True)))
    for k, est in got.items():
        assert exact[k] - len(keys) / 51 <= est <= exact[k]
    top = max(exact, key=exact.get)
    assert top in got
