"""Streaming operators on small invented feeds written as arriving files."""

import datetime as dt
import os
import warnings

from pyspark.sql import functions as F

from flightlens.sources.feed import RECORD_COLUMNS
from flightlens.sources.tables import KeyedTable
from flightlens.streaming import feed_stream

warnings.filterwarnings("ignore", category=FutureWarning)

SCHEMA = (
    "record_id long, loaded_at timestamp, flight_date date, carrier string, tail_num string, "
    "flight_num string, origin string, origin_city_name string, origin_state string, dest string, "
    "dest_city_name string, dest_state string, crs_dep_time string, dep_time string, dep_delay string, "
    "crs_arr_time string, arr_time string, arr_delay string, cancelled int, cancellation_code string, "
    "diverted int, distance double"
)


def _row(record_id, loaded, date, flight, origin, dest, hhmm, dep, arr):
    # Invented feed row; fields the operators ignore are fixed.
    values = dict(
        record_id=record_id, loaded_at=loaded, flight_date=date, carrier="C1", tail_num=None, flight_num=flight,
        origin=origin, origin_city_name="X", origin_state="XX", dest=dest, dest_city_name="Y", dest_state="YY",
        crs_dep_time=hhmm, dep_time=None, dep_delay=dep, crs_arr_time="0000", arr_time=None, arr_delay=arr,
        cancelled=0, cancellation_code=None, diverted=0, distance=1.0,
    )
    return tuple(values[c] for c in RECORD_COLUMNS)


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"load-{i:03d}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            t = 1_000_000_000 + i * 60
            os.utime(os.path.join(path, name), (t, t))


def _stream(spark, folder):
    return (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_corrections_make_counts_fall_and_rise(spark, tmp_path):
    d = dt.date(2008, 1, 5)
    t = dt.datetime
    feed = str(tmp_path / "feed")
    _write_files(
        spark,
        feed,
        [
            [_row(1, t(2008, 1, 6), d, "1", "AAA", "BBB", "0700", "1.00", "2.00"),
             _row(2, t(2008, 1, 6), d, "2", "AAA", "CCC", "0800", "1.00", "3.00")],
            # A later version of flight 1 without an arrival delay, and a repeat of flight 2.
            [_row(3, t(2008, 1, 7), d, "1", "AAA", "BBB", "0700", "1.00", "NA"),
             _row(2, t(2008, 1, 6), d, "2", "AAA", "CCC", "0800", "1.00", "3.00")],
            # An older version of flight 2 arriving late changes nothing; a new flight adds to the counts.
            [_row(4, t(2008, 1, 5), d, "2", "AAA", "CCC", "0800", "1.00", "9.00"),
             _row(5, t(2008, 1, 8), d, "5", "BBB", "DDD", "0900", "1.00", "1.00")],
        ],
    )
    table = str(tmp_path / "counts")
    feed_stream.start_popularity_stream(_stream(spark, feed), table, str(tmp_path / "ckpt")).awaitTermination()
    got = {r.airport: r.n_flights for r in KeyedTable(spark, table, ["airport"]).read().collect()}
    assert got == {"AAA": 1, "BBB": 1, "CCC": 1, "DDD": 1}


def test_watermark_drops_rows_for_closed_windows(spark, tmp_path):
    t = dt.datetime
    base = dt.date(2008, 3, 1)
    feed = str(tmp_path / "feed")
    _write_files(
        spark,
        feed,
        [
            [_row(1, t(2008, 3, 2), base, "1", "AAA", "BBB", "1010", "5.00", "1.00"),
             _row(2, t(2008, 3, 2), base + dt.timedelta(days=40), "2", "AAA", "BBB", "1000", "7.00", "1.00")],
            [_row(3, t(2008, 4, 20), base + dt.timedelta(days=41), "3", "AAA", "BBB", "1000", "2.00", "1.00")],
            # Far behind the watermark (41 days minus 30 days of allowed lateness) once a batch has
            # passed since the watermark moved: dropped.
            [_row(4, t(2008, 4, 21), base, "4", "AAA", "BBB", "1030", "50.00", "1.00")],
            [_row(5, t(2008, 4, 22), base + dt.timedelta(days=80), "5", "AAA", "BBB", "1000", "1.00", "1.00")],
        ],
    )
    out = str(tmp_path / "windows")
    query = feed_stream.start_hourly_windows(_stream(spark, feed), out, str(tmp_path / "ckpt"), "30 days")
    query.awaitTermination()
    assert any("rocksdb" in name.lower() for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    rows = spark.read.parquet(out).orderBy("window_start").collect()
    first = rows[0]
    assert (first.origin, first.window_start, first.n_flights, first.avg_dep_delay) == (
        "AAA", dt.datetime(2008, 3, 1, 10, 0), 1, 5.0
    )
    assert all(r.window_start.date() != base or r.n_flights == 1 for r in rows)


def test_a_new_checkpoint_rebuilds_an_existing_table(spark, tmp_path):
    d, t = dt.date(2008, 1, 5), dt.datetime
    feed = str(tmp_path / "feed")
    first = [_row(1, t(2008, 1, 6), d, "1", "AAA", "BBB", "0700", "1.00", "2.00")]
    second = [_row(2, t(2008, 1, 7), d, "2", "AAA", "CCC", "0800", "1.00", "3.00")]
    _write_files(spark, feed, [first, second])
    table = str(tmp_path / "counts")
    for checkpoint in ("one", "one", "two"):
        feed_stream.start_popularity_stream(_stream(spark, feed), table, str(tmp_path / checkpoint)).awaitTermination()
        counts = KeyedTable(spark, table, ["airport"])
        assert {r.airport: r.n_flights for r in counts.read().collect()} == {"AAA": 2, "BBB": 1, "CCC": 1}
    assert len(counts.versions()) == 4


def test_changes_of_a_replayed_batch_are_the_same_and_touch_only_their_months(spark, tmp_path):
    t, january, march = dt.datetime, dt.date(2008, 1, 5), dt.date(2008, 3, 5)
    loads = [
        [_row(1, t(2008, 3, 6), january, "1", "AAA", "BBB", "700", "1.00", "2.00"),
         _row(2, t(2008, 3, 6), march, "2", "AAA", "CCC", "0800", "1.00", "3.00")],
        # A correction, the version before it arriving too late, and a repeat.
        [_row(4, t(2008, 3, 9), march, "2", "AAA", "CCC", "0800", "1.00", "5.00"),
         _row(3, t(2008, 3, 8), march, "2", "AAA", "CCC", "0800", "1.00", "4.00"),
         _row(2, t(2008, 3, 6), march, "2", "AAA", "CCC", "0800", "1.00", "3.00")],
    ]
    versions = str(tmp_path / "versions")
    table = KeyedTable(spark, versions, ["record_id"], partition_by="flight_month")

    def changes(batch_id):
        rows = feed_stream.flight_changes(spark.createDataFrame(loads[batch_id], SCHEMA), versions, batch_id)
        return sorted((r.op, r.record_id, r.crs_dep_time, r.arr_delay) for r in rows.collect())

    assert changes(0) == [(1, 1, "0700", 2.0), (1, 2, "0800", 3.0)]
    first = table.manifest()["partitions"]
    for _ in range(2):
        assert changes(1) == [(-1, 2, "0800", 3.0), (1, 4, "0800", 5.0)]
    second = table.manifest()["partitions"]
    assert first["200801"] == second["200801"] and first["200803"] != second["200803"] and len(table.versions()) == 2


def test_a_correction_changes_and_removes_best_flights(spark, tmp_path):
    d, t = dt.date(2008, 1, 5), dt.datetime
    feed, best = str(tmp_path / "feed"), str(tmp_path / "best")
    _write_files(
        spark,
        feed,
        [
            [_row(1, t(2008, 1, 6), d, "1", "AAA", "BBB", "0700", "1.00", "2.00"),
             _row(2, t(2008, 1, 6), d, "2", "AAA", "BBB", "0800", "1.00", "3.00"),
             _row(3, t(2008, 1, 6), d, "3", "AAA", "CCC", "0800", "1.00", "3.00")],
            [_row(4, t(2008, 1, 7), d, "1", "AAA", "BBB", "0700", "1.00", "9.00"),
             _row(5, t(2008, 1, 7), d, "3", "AAA", "CCC", "0800", "1.00", "NA")],
        ],
    )
    query = feed_stream.start_best_flights_stream(_stream(spark, feed), str(tmp_path / "current"), best, str(tmp_path / "ckpt"))
    query.awaitTermination()
    # The versions are merged as tables; no row waits in an operator's memory.
    assert all(not p["stateOperators"] for p in query.recentProgress)
    assert [(r.dest, r.flight_num, r.arr_delay) for r in feed_stream.read_best_flights(spark, best).collect()] == [("BBB", "2", 3.0)]


def test_a_late_row_revises_the_delay_of_its_own_day(spark, tmp_path):
    d, t = dt.date(2008, 1, 5), dt.datetime
    feed, table = str(tmp_path / "feed"), str(tmp_path / "daily")
    _write_files(
        spark,
        feed,
        [
            [_row(1, t(2008, 1, 6), d, "1", "AAA", "BBB", "0700", "1.00", "2.00")],
            [_row(2, t(2008, 9, 7), d, "2", "AAA", "BBB", "0700", "1.00", "6.00"),
             _row(3, t(2008, 9, 7), d, "1", "AAA", "BBB", "0700", "1.00", "4.00")],
        ],
    )
    query = feed_stream.start_daily_delay_stream(_stream(spark, feed), table, str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert all(not p["stateOperators"] for p in query.recentProgress)
    assert [(r.flight_date, r.n_flights, r.avg_arr_delay) for r in feed_stream.read_daily_delay(spark, table).collect()] == [(d, 2, 5.0)]


def test_seen_record_ids_are_kept_on_disk(spark, tmp_path):
    d, t = dt.date(2008, 1, 5), dt.datetime
    feed, out = str(tmp_path / "feed"), str(tmp_path / "records")
    row = _row(1, t(2008, 1, 6), d, "1", "AAA", "BBB", "0700", "1.00", "2.00")
    _write_files(spark, feed, [[row], [row]])
    before = spark.conf.get(feed_stream.STATE_STORE, None)
    query = feed_stream.start_dedupe_stream(_stream(spark, feed), out, str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert any("rocksdb" in name.lower() for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(feed_stream.STATE_STORE, None) == before
    assert [r.record_id for r in spark.read.parquet(out).collect()] == [1]


def test_a_month_of_the_best_flights_is_written_as_one_file_and_may_become_empty(spark, tmp_path):
    t, january, march = dt.datetime, dt.date(2008, 1, 5), dt.date(2008, 3, 5)
    routes = [f"A{a}{b}" for a in "BCDEFGH" for b in "BCDEFGH"]
    feed, current, best = (str(tmp_path / name) for name in ("feed", "current", "best"))
    first = [_row(i, t(2008, 4, 1), january, str(i), "AAA", dest, "0700", "1.00", "2.00") for i, dest in enumerate(routes)]
    _write_files(
        spark,
        feed,
        [first + [_row(100, t(2008, 4, 1), march, "7", "AAA", "BBB", "0700", "1.00", "2.00")],
         [_row(101, t(2008, 4, 2), march, "7", "AAA", "BBB", "0700", "1.00", "NA")]],
    )
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        feed_stream.start_best_flights_stream(_stream(spark, feed), current, best, str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set(coalesce, before)
    for path in (current, best):
        table = KeyedTable(spark, path, [], partition_by="flight_month")
        assert list(table.manifest()["partitions"]) == ["200801"]
        assert len(table.read().inputFiles()) == 1 and table.read().count() == len(routes)
