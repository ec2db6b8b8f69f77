"""What a second publication changes, against a comparison row by row."""

import datetime as dt

from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.changes import count_changes, count_pair_changes
from flightlens.plans import publish
from flightlens.plans.catalog import QUESTIONS

#: Results with a key, recomputed below from the two inputs.
KEYS = {
    "clean_flight_records": ["record_id"],
    "top_airports": ["rank"],
    "airport_rank_by_year": ["year", "airport"],
    "route_departure_delay": ["origin", "dest"],
    "top_carriers_by_route": ["origin", "dest", "rank"],
    "best_flights": ["origin", "dest", "am_pm", "flight_date"],
    "two_leg_trips": ["x", "y", "z", "leg1_date"],
    "plan_trips": ["request_id"],
}


def test_counts_of_a_small_table(spark):
    schema = "k int, name string, x double"
    before = [(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, "d", float("nan")), (None, "n", 0.0), (6, None, 1.0)]
    after = [(1, "a", 1.0 + 1e-9), (2, "b", 0.0), (3, "c", 3.001), (4, "d", float("nan")), (None, "n", 0.0), (7, "e", 1.0)]
    found = count_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), ["k"])
    assert tuple(found.first()) == (6, 1, 1, 2)
    none = spark.createDataFrame([], schema)
    assert tuple(count_changes(none, none, ["k"]).first()) == (0, 0, 0, 0)


def test_trips_are_published_without_looking_for_repeats(spark, sf0001, tmp_path, monkeypatch):
    searched = []
    drop = DataFrame.dropDuplicates
    monkeypatch.setattr(DataFrame, "dropDuplicates", lambda rows, keys=None: searched.append(keys) or drop(rows, keys))
    trips = publish.Publication(spark, str(tmp_path))
    best = QUESTIONS["best_flights"](spark, sf0001)
    key = ["x", "y", "z", "leg1_date"]
    stored = trips.put("two_leg_trips", publish.trips.two_leg_trips(best), key, unique=True)
    assert key not in searched and stored.count() == stored.select(*key).distinct().count()


def test_changed_pairs_are_counted_from_their_parts(spark):
    schema = "y string, day int, x string, a double, z string, b string"

    def pairs(first, second):
        return [(y, d, x, a, z, b) for y, d, x, a in first for v, e, z, b in second if (y, d) == (v, e)]

    legs = [("H", 1, "A", 1.0), ("H", 1, "B", None), ("H", 1, "C", 3.0), ("H", 2, "A", 1.0), ("K", 1, "A", 0.0)]
    onward = [("H", 1, "P", "p"), ("H", 1, "Q", "q"), ("H", 2, "P", "p"), ("K", 1, "P", None)]
    later_legs = [("H", 1, "A", 1.0 + 1e-9), ("H", 1, "B", 2.0), ("H", 1, "D", 3.0), ("H", 3, "A", 1.0), ("K", 1, "A", 0.0)]
    later_onward = [("H", 1, "P", "p"), ("H", 1, "Q", "changed"), ("H", 1, "R", "r"), ("H", 3, "P", "p"), ("K", 1, "P", None)]
    before = spark.createDataFrame(pairs(legs, onward), schema)
    after = spark.createDataFrame(pairs(later_legs, later_onward), schema)
    keys, parts = ["y", "day"], [("x", ["a"]), ("z", ["b"])]
    found = count_pair_changes(before, after, keys, parts)
    assert tuple(found.first()) == tuple(count_changes(before, after, ["x", "z", *keys]).first()) == (11, 6, 3, 3)
    none = before.limit(0)
    assert tuple(count_pair_changes(none, none, keys, parts).first()) == (0, 0, 0, 0)


def as_dict(rows, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in rows.collect()}


def differ(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) > 1e-6 * max(abs(a), abs(b))
    return a != b


def test_changes_equal_those_of_the_questions_on_either_input(spark, odd_dir, tmp_path):
    counts = {r.table_name: tuple(r)[1:] for r in publish.publication_changes(spark, odd_dir).collect()}
    assert len(counts) == 24
    earlier = tmp_path / "earlier"
    records = spark.read.parquet(f"{odd_dir}/flight_records.parquet")
    records.where(F.col("loaded_at") < F.lit("2008-07-01 00:00:00").cast("timestamp")).write.parquet(f"{earlier}/flight_records.parquet")
    spark.read.parquet(f"{odd_dir}/trip_requests.parquet").write.parquet(f"{earlier}/trip_requests.parquet")
    for name, keys in KEYS.items():
        old, new = (as_dict(QUESTIONS[name](spark, folder), keys) for folder in (str(earlier), odd_dir))
        changed = sum(any(differ(old[k][c], new[k][c]) for c in new[k]) for k in old.keys() & new.keys())
        assert counts[name] == (len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed), name
    assert counts["best_flights"][1] > 0


def test_publishing_the_same_rows_again_changes_nothing(spark, sf0001):
    found = publish.publication_changes(spark, sf0001, dt.datetime(2100, 1, 1)).collect()
    assert all(tuple(r)[2:] == (0, 0, 0) for r in found) and any(r.n_rows for r in found)
