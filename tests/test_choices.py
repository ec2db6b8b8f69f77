"""Choosing flights before departure: quality on held-out months, and odd inputs."""

import datetime as dt

from compare import data_root
from pyspark.sql import functions as F

from flightlens.operators import choices
from flightlens.plans import flights, models

SCHEMA = (
    "record_id long, flight_date date, year int, carrier string, flight_num string, origin string, dest string, "
    "crs_dep_time string, arr_delay double"
)
DAY = dt.date(2008, 7, 1)


def flight(i, carrier, delay, dest="BBB", time="0800", day=DAY):
    return (i, day, day.year, carrier, str(i), "AAA", dest, time, delay)


def test_chosen_flights_arrive_earlier_than_their_groups(spark):
    folder = str(data_root() / "sf0.1")
    chosen = models.predict_best_flights(spark, folder).cache()
    candidates = choices.eligible(flights.clean_flight_records(spark, folder).where("flight_date >= DATE'2008-07-01'"))
    groups = candidates.groupBy(*choices.BEST_KEY).agg(
        F.count("*").alias("n"), F.avg("arr_delay").alias("mean"), F.map_from_entries(F.collect_list(F.struct("record_id", "arr_delay"))).alias("delays")
    )
    both = groups.join(chosen, choices.BEST_KEY, "full")
    actual = F.col("delays")[F.col("record_id")]
    row = both.agg(
        F.count_if(~F.col("n").eqNullSafe(F.col("n_choices")) | actual.isNull() | F.col("predicted_arr_delay").isNull()).alias("wrong"),
        F.count_if(F.col("n") > 1).alias("groups"),
        F.avg(F.when(F.col("n") > 1, actual)).alias("chosen"),
        F.avg(F.when(F.col("n") > 1, F.col("mean"))).alias("average"),
    ).first()
    chosen.unpersist()
    assert row.wrong == 0 and row.groups >= 500
    assert row.chosen < row.average - 1


def test_new_carriers_and_airports_have_a_prediction(spark):
    earlier = dt.date(2008, 1, 1)
    history = [flight(i, "GD" if i % 2 else "BD", 0.0 if i % 2 else 30.0, day=earlier) for i in range(200)]
    asked = [flight(1000, "BD", None), flight(1001, "GD", None), flight(1002, "NW", None), flight(1003, "NW", None, dest="NEW"), flight(1004, "GD", None, dest="XX")]
    train, later = (spark.createDataFrame(rows, SCHEMA) for rows in (history, asked))
    found = {r.dest: r for r in choices.choose_flights(train, later).collect()}
    assert found.keys() == {"BBB", "NEW"}
    assert (found["BBB"].carrier, found["BBB"].n_choices) == ("GD", 3) and found["BBB"].predicted_arr_delay < 10
    assert 10 < found["NEW"].predicted_arr_delay < 20
    # Nothing to learn from: the earliest flight wins.
    nothing = choices.choose_flights(train.limit(0), later).where("dest = 'BBB'").first()
    assert (nothing.record_id, nothing.predicted_arr_delay) == (1000, 0.0)


def test_encodings_leave_out_the_own_fold(spark):
    rows = spark.createDataFrame([("A", 0, 10.0), ("A", 0, 20.0), ("A", 1, 60.0), ("B", 1, 5.0)], "carrier string, fold int, delta double")
    found = {(r.carrier, r.fold): r.g for r in choices.encodings(rows, ["carrier"], "g").collect()}
    prior = choices.PRIOR
    assert found == {
        ("A", -1): 90 / (3 + prior), ("A", 0): 60 / (1 + prior), ("A", 1): 30 / (2 + prior), ("B", -1): 5 / (1 + prior), ("B", 1): 0.0
    }
