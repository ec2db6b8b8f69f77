"""Looking up a stored best flight reads little of the table."""

from flightlens.operators import trips
from flightlens.plans import flights, reports


def rows_read(df) -> int:
    """Rows that the scan of an executed plan passed on."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_lookup_opens_only_row_groups_that_can_hold_the_key(spark, sf001, tmp_path):
    best = flights.best_flights(spark, sf001)
    path = str(tmp_path / "best")
    trips.store_best_flights(best, path, rows_per_file=5000, block_bytes=16 << 10)
    stored = spark.read.parquet(path)
    total = stored.count()
    assert total == best.count() and len(stored.inputFiles()) >= 3
    wanted = stored.orderBy("dest", *trips.BEST_KEY).limit(3).collect()
    for row in wanted:
        key = {k: row[k] for k in trips.BEST_KEY}
        found = reports.lookup_best_flight(spark, sf001, **key, stored=path)
        assert [tuple(r) for r in found.collect()] == [tuple(row)]
        assert rows_read(found) <= total / 5
    absent = reports.lookup_best_flight(spark, sf001, "ZZZ", "ZZZ", "2008-01-01", "AM", stored=path)
    assert absent.collect() == [] and rows_read(absent) == 0
