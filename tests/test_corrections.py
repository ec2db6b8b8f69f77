"""Upserting daily feed loads converges to the latest version of every flight."""

import datetime as dt

from flightlens.plans import corrections
from flightlens.sources.feed import RECORD_COLUMNS


def _feed(spark):
    # Invented feed rows: repeats, corrections, a late correction and a tie on loaded_at.
    t = dt.datetime
    d = dt.date
    base = dict(tail_num=None, origin_city_name="A, XX", origin_state="XX", dest_city_name="B, YY",
                dest_state="YY", dep_time=None, crs_arr_time="0900", arr_time=None,
                cancellation_code=None, distance=100.0)
    rows = [
        (1, t(2008, 1, 1, 5), d(2008, 1, 1), "C1", "10", "AAA", "BBB", "0700", "1.00", "2.00", 0, 0),
        (1, t(2008, 1, 1, 5), d(2008, 1, 1), "C1", "10", "AAA", "BBB", "0700", "1.00", "2.00", 0, 0),
        (2, t(2008, 1, 2, 6), d(2008, 1, 1), "C1", "10", "AAA", "BBB", "0700", "5.00", "9.00", 0, 0),
        (3, t(2008, 1, 2, 7), d(2008, 1, 2), "C2", "20", "BBB", "CCC", "1300", None, None, 1, 0),
        (4, t(2008, 1, 3, 8), d(2008, 1, 2), "C2", "20", "BBB", "CCC", "1300", "3.00", "4.00", 0, 0),
        (5, t(2008, 1, 3, 8), d(2008, 1, 2), "C2", "20", "BBB", "CCC", "1300", "NaN", "NA", 0, 1),
        (6, t(2008, 3, 1, 9), d(2008, 1, 1), "C1", "10", "AAA", "BBB", "0700", "0.00", "0.00", 0, 0),
        (7, t(2008, 3, 2, 9), d(2008, 2, 29), "C3", "30", "CCC", "AAA", "2400", " -1.00", "1.00", 0, 0),
        (8, t(2008, 3, 2, 9), d(2008, 2, 29), "C3", "31", "CCC", "AAA", "2400", "2.00", "3.00", 0, 0),
    ]
    full = []
    for r in rows:
        rec = dict(zip(["record_id", "loaded_at", "flight_date", "carrier", "flight_num", "origin", "dest",
                        "crs_dep_time", "dep_delay", "arr_delay", "cancelled", "diverted"], r))
        rec.update(base)
        full.append(tuple(rec[c] for c in RECORD_COLUMNS))
    schema = (
        "record_id long, loaded_at timestamp, flight_date date, carrier string, tail_num string, "
        "flight_num string, origin string, origin_city_name string, origin_state string, dest string, "
        "dest_city_name string, dest_state string, crs_dep_time string, dep_time string, dep_delay string, "
        "crs_arr_time string, arr_time string, arr_delay string, cancelled int, cancellation_code string, "
        "diverted int, distance double"
    )
    return spark.createDataFrame(full, schema)


def _state(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_upserts_survive_stops_and_replays(spark, tmp_path):
    feed = _feed(spark)
    expected = _state(corrections.current_flights(feed))
    path = str(tmp_path / "current")
    assert corrections.run_merge_corrections(spark, feed, path, max_days=2) == ["2008-01-01", "2008-01-02"]
    # A stop here, then a restart: it resumes after the last applied day.
    assert corrections.run_merge_corrections(spark, feed, path, max_days=1) == ["2008-01-03"]
    assert corrections.run_merge_corrections(spark, feed, path) == ["2008-03-01", "2008-03-02"]
    assert corrections.run_merge_corrections(spark, feed, path) == []
    got = _state(corrections.read_current_flights(spark, path))
    assert got == expected
    winners = {r[5] for r in got}
    assert winners == {6, 5, 7, 8}


def test_batching_does_not_change_the_result(spark, tmp_path):
    feed = _feed(spark)
    one_go = str(tmp_path / "a")
    corrections.run_merge_corrections(spark, feed, one_go)
    day_by_day = str(tmp_path / "b")
    while corrections.run_merge_corrections(spark, feed, day_by_day, max_days=1):
        pass
    assert _state(corrections.read_current_flights(spark, one_go)) == _state(
        corrections.read_current_flights(spark, day_by_day)
    )


def test_a_day_that_grows_is_applied_again(spark, tmp_path):
    feed = _feed(spark)
    path = str(tmp_path / "current")
    corrections.run_merge_corrections(spark, feed.where("record_id < 8"), path)
    assert corrections.run_merge_corrections(spark, feed, path) == ["2008-03-02"]
    assert _state(corrections.read_current_flights(spark, path)) == _state(corrections.current_flights(feed))
