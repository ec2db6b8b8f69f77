"""Expected delays of carriers on routes: better than plain means on later flights, whole and ranked."""

from compare import data_root
from pyspark.sql import functions as F

from flightlens.operators.carriers import expected_delays
from flightlens.plans import flights, operations
from flightlens.plans.models import SPLIT_DATE

ROUTE = ["origin", "dest", "carrier"]


def test_expected_delays_predict_later_flights_better_than_means(spark):
    folder = str(data_root() / "sf0.1")
    ranked = operations.reliable_carriers_by_route(spark, folder).cache()
    cleaned = flights.clean_flight_records(spark, folder)
    later = cleaned.where(F.col("flight_date") >= F.lit(SPLIT_DATE)).join(ranked, ROUTE)
    errors = [F.avg((F.col("arr_delay") - F.col(c)) ** 2) for c in ("expected_arr_delay", "avg_arr_delay")]
    n, expected, mean = later.agg(F.count("*"), *errors).first()
    assert n >= 500 and expected < 0.95 * mean
    per_route = ranked.groupBy("origin", "dest").agg(F.count("*").alias("n"), F.count_distinct("rank").alias("d"), F.max("rank").alias("last"))
    assert per_route.where("n != d or n != last").count() == 0
    plain = flights.route_carrier_arrival_delay(spark, folder).count()
    assert 0 < ranked.count() <= plain
    ranked.unpersist()


def test_few_lucky_flights_put_no_carrier_first(spark):
    schema = "origin string, dest string, carrier string, arr_delay double"
    rows = [("AAA", d, "GD", float(i % 9)) for i in range(100) for d in ("BBB", "CCC")]
    rows += [("AAA", d, "BD", 30.0 + i % 9) for i in range(100) for d in ("CCC", "DDD")]
    rows += [("AAA", "BBB", "BD", 0.0)]
    found = {(r.dest, r.carrier): r for r in expected_delays(spark.createDataFrame(rows, schema)).collect()}
    assert found["BBB", "GD"]["rank"] == 1 and found["BBB", "BD"].avg_arr_delay == 0.0
    assert abs(found["DDD", "BD"].expected_arr_delay - found["DDD", "BD"].avg_arr_delay) < 1
    assert expected_delays(spark.createDataFrame([], schema)).collect() == []
    (single,) = expected_delays(spark.createDataFrame(rows[:1], schema)).collect()
    assert (single.expected_arr_delay, single["rank"]) == (0.0, 1)
