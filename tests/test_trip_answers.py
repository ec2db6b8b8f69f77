"""Streamed answers equal the batch plans, however the requests arrive."""

from pyspark.sql import functions as F

from compare import data_root
from flightlens.operators import trips
from flightlens.plans import flights
from flightlens.sources.tables import KeyedTable, read_input
from flightlens.streaming import trip_answers


def test_answers_equal_batch_results_across_a_restart(spark, tmp_path):
    data_dir = str(data_root() / "odd")
    live, best, out, checkpoint, asked = (str(tmp_path / x) for x in ("live", "best", "out", "checkpoint", "asked"))
    trip_answers.store_best_flights(spark, flights.best_flights(spark, data_dir), best)
    stored = KeyedTable(spark, best, trips.BEST_KEY).read()
    # Few given requests have a trip, so requests made up from existing trips join them.
    possible = trips.two_leg_trips(stored).orderBy("x", "y", "z", "leg1_date").limit(20).select(
        F.monotonically_increasing_id().alias("request_id"),
        F.lower("x").alias("from_airport"),
        F.col("y").alias("via_airport"),
        F.col("z").alias("to_airport"),
        F.date_format("leg1_date", "dd/MM/yyyy").alias("first_day"),
    )
    read_input(spark, data_dir, "trip_requests").unionByName(possible, allowMissingColumns=True).write.parquet(asked)
    requests = spark.read.parquet(asked)
    for part in range(3):
        # The stream stops after every part; the last start finds nothing new.
        requests.where(f"abs(request_id % 2) = {part}").repartition(part + 1).write.mode("append").parquet(live)
        stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(live)
        trip_answers.start_trip_answers(stream, best, out, checkpoint).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in requests.collect())

    plans = trips.plan_trips(stored, requests)
    legs = [c for c in plans.columns if c.startswith("leg")]
    planned = {r.request_id: tuple(r[c] for c in legs) for r in plans.collect()}
    assert planned and {r.request_id: tuple(r[c] for c in legs) for r in rows if r.status == "answered"} == planned
    reasons = {r.request_id: r.status for r in trips.parse_trip_requests(requests).collect()}
    reasons |= {r.request_id: r.reason for r in trips.unanswered_trip_requests(stored, requests).collect()}
    for r in rows:
        if r.request_id not in planned:
            assert r.status == reasons[r.request_id] and not any(r[c] is not None for c in legs)
