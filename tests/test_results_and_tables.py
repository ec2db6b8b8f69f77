"""Result text round trips and keyed-table upserts."""

import math

import pytest
from pyspark.sql import functions as F

from flightlens.plans import flights, results
from flightlens.sources import result_text
from flightlens.sources.tables import KeyedTable


def test_export_reads_back_as_the_same_rows(spark, sf001):
    lines = results.export_result_text(spark, sf001)
    rows = flights.route_carrier_arrival_delay(spark, sf001)
    got = lines.orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, len(got) + 1))
    keys = [tuple(r.line.split("\t")[0].split(" ", 2)) for r in got]
    assert keys == sorted(keys)
    back = result_text.import_result_text(
        lines.select(F.lit("route_carrier_arrival/x").alias("source"), F.col("line_no").cast("int"), "line")
    )
    want = {
        (r.origin, r.dest, r.carrier): r.avg_arr_delay
        for r in rows.collect()
        if r.origin and r.dest and " " not in r.origin and " " not in r.dest
    }
    have = {(r.origin, r.dest, r.carrier): r.value for r in back.collect()}
    assert {k: have.get(k) for k in want} == want
    assert back.count() <= rows.count()


def test_import_keeps_spaced_carriers_and_rejects_bad_lines(spark):
    # Invented result lines, some deliberately broken.
    lines = spark.createDataFrame(
        [
            ("airport_counts/p", 1, "AAA\t12"),
            ("airport_counts/p", 2, "Origin\t5"),
            ("carrier_arrival/p", 1, "QQ (1)\t-1.5"),
            ("origin_carrier_departure/p", 1, "AAA QQ (1)\t2.25"),
            ("route_departure/p", 1, "AAA \t3.0"),
            ("route_departure/p", 2, "AAA BBB\t3.0\t4.0"),
            ("route_carrier_arrival/p", 1, "AAA BBB QQ (1)\t1.0E-4"),
            ("best_legs/p", 1, "AAA BBB AM 2008-02-28\tQQ (1) 10 07:00 -5.0"),
            ("best_legs/p", 2, "AAA BBB AM 2008-02-30\tC1 10 07:00 -5.0"),
            ("best_legs/p", 3, "AAA BBB AM 2008-02-28\t10 07:00 -5.0"),
            ("route_departure/p", 3, "no tab here"),
        ],
        "source string, line_no int, line string",
    )
    got = {(r.kind, r.line_no): r for r in result_text.import_result_text(lines).collect()}
    assert set(got) == {
        ("airport_counts", 1),
        ("carrier_arrival", 1),
        ("origin_carrier_departure", 1),
        ("route_departure", 1),
        ("route_carrier_arrival", 1),
        ("best_legs", 1),
    }
    assert got[("carrier_arrival", 1)].carrier == "QQ (1)"
    assert got[("origin_carrier_departure", 1)].carrier == "QQ (1)"
    assert got[("route_departure", 1)].dest == ""
    assert math.isclose(got[("route_carrier_arrival", 1)].value, 1e-4)
    leg = got[("best_legs", 1)]
    assert (leg.carrier, leg.flight_num, leg.departure_time, leg.value) == ("QQ (1)", "10", "07:00", -5.0)
    assert result_text.result_text_rejects(lines).count() == 5


def _versions(spark, rows):
    return spark.createDataFrame(rows, "k string, year int, loaded int, v string")


def test_keyed_table_upserts_by_order_and_batch(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["k", "year"], partition_by="year")
    t.upsert(_versions(spark, [("a", 2007, 1, "a1"), ("b", 2008, 1, "b1")]), order_by=[F.col("loaded")], batch="d1")
    t.upsert(_versions(spark, [("a", 2007, 0, "old"), ("b", 2008, 2, "b2"), ("c", None, 1, "c1")]),
             order_by=[F.col("loaded")], batch="d2")
    # Replaying an applied batch publishes nothing.
    assert t.upsert(_versions(spark, [("a", 2007, 9, "late")]), order_by=[F.col("loaded")], batch="d2") is None
    got = {r.k: r.v for r in t.read().collect()}
    assert got == {"a": "a1", "b": "b2", "c": "c1"}
    assert {r.k for r in t.read(partitions=[2008]).collect()} == {"b"}
    # Older versions stay readable: a reader never sees a half-written table.
    assert {r.v for r in t.read(version=1).collect()} == {"a1", "b1"}
    t.upsert(_versions(spark, [("c", None, 2, "c2")]), order_by=[F.col("loaded")], batch="d3")
    assert {r.k: r.v for r in t.read().collect()} == {"a": "a1", "b": "b2", "c": "c2"}
    t.upsert(_versions(spark, []), delete_keys=spark.createDataFrame([("b", 2008)], "k string, year int"), batch="d4")
    assert {r.k for r in t.read().collect()} == {"a", "c"}


def test_plain_upsert_replaces_by_key(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "serving"), ["k"])
    t.upsert(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, x double"))
    t.upsert(spark.createDataFrame([("b", 3.0), ("c", 4.0)], "k string, x double"))
    assert {r.k: r.x for r in t.read().collect()} == {"a": 1.0, "b": 3.0, "c": 4.0}
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path / "missing"), ["k"]).read()


def test_failed_upsert_leaves_the_published_version(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "safe"), ["k"])
    t.upsert(spark.createDataFrame([("a", 1.0)], "k string, x double"))
    # A batch whose computation fails while the data is being written.
    broken = spark.createDataFrame([("b", 2.0)], "k string, x double").withColumn(
        "x", F.when(F.col("k") == "b", F.raise_error("load failed")).otherwise(F.col("x")).cast("double")
    )
    with pytest.raises(Exception):
        t.upsert(broken)
    assert t.latest_version() == 1
    assert {r.k: r.x for r in t.read().collect()} == {"a": 1.0}
    t.upsert(spark.createDataFrame([("c", 3.0)], "k string, x double"))
    assert t.latest_version() == 2
    assert {r.k: r.x for r in t.read().collect()} == {"a": 1.0, "c": 3.0}


def test_rows_of_a_partition_are_written_together(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], partition_by="part")
    table.upsert(spark.range(0, 4000, 1, 16).selectExpr("id", "cast(id % 5 as int) as part"))
    assert len(table.read().inputFiles()) == 5 and table.read().count() == 4000


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_new_members_are_added_and_repeated_ones_replaced(spark, tmp_path, partition_by):
    table = KeyedTable(spark, str(tmp_path / "t"), ["member", "n"], partition_by=partition_by)

    def put(*rows):
        table.upsert(spark.createDataFrame(rows, "member string, n int, year int, v string"), arrives_by=["member"])
        return {(r.member, r.n): r.v for r in table.read().collect()}, set(table.read().inputFiles())

    _, first = put(("a", 1, 2007, "a1"), ("a", 2, 2008, "a2"))
    rows, second = put(("b", 1, 2008, "b1"))
    assert rows == {("a", 1): "a1", ("a", 2): "a2", ("b", 1): "b1"} and first < second
    rows, third = put(("a", 2, 2008, "new"), ("c", 1, 2008, "c1"))
    assert rows == {("a", 1): "a1", ("a", 2): "new", ("b", 1): "b1", ("c", 1): "c1"} and not second <= third
