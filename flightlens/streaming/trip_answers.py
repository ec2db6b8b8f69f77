"""Answer trip requests as they arrive, from best flights stored beforehand.

Requests stream past a stored table, so no batch reads the feed again and the
stream keeps no state.  Spark's file sink and the checkpoint make sure that a
restart neither loses nor repeats an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import trips
from flightlens.sources.tables import KeyedTable


def store_best_flights(spark: SparkSession, best: DataFrame, path: str) -> None:
    """Publish the best flights as the keyed table that requests are answered from."""
    KeyedTable(spark, path, trips.BEST_KEY).upsert(best, replace=True)


def answer_requests(requests: DataFrame, best: DataFrame, year: int = 2008) -> DataFrame:
    """One row per request: its trip, or null legs and a status that tells why there is none.

    Status: ``answered``, else the fault of the request (see
    :func:`~flightlens.operators.trips.parse_trip_requests`), else which legs
    are missing: ``no_legs``, ``no_first_leg`` or ``no_second_leg``.
    ``requests`` may be a stream; ``best`` is a stored table.
    """
    best = best.where(trips.in_year("flight_date", year))
    answers = trips.parse_trip_requests(requests)
    for leg, half, start, end, on in ((1, "AM", "x", "y", "first_date"), (2, "PM", "y", "z", "second_date")):
        flights = best.where(F.col("am_pm") == half).select(
            F.col("origin").alias(start),
            F.col("dest").alias(end),
            F.col("flight_date").alias(on),
            F.struct(F.col("flight_date").alias("date"), *trips.LEG_FIELDS).alias(f"leg{leg}"),
        )
        answers = answers.join(flights, [start, end, on], "left")
    first, second = F.col("leg1").isNotNull(), F.col("leg2").isNotNull()
    status = (
        F.when(first & second, "answered")
        .when(F.col("status") != "ok", F.col("status"))
        .when(~first & ~second, "no_legs")
        .when(~first, "no_first_leg")
        .otherwise("no_second_leg")
    )
    legs = [
        F.when(first & second, F.col(f"leg{n}.{field}")).alias(f"leg{n}_{field}")
        for n in (1, 2)
        for field in ("date", *trips.LEG_FIELDS)
    ]
    return answers.select("request_id", "x", "y", "z", status.alias("status"), *legs)


def start_trip_answers(requests: DataFrame, best_path: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream; ``requests`` is a streaming DataFrame in the trip_requests layout.

    Answers are appended to the Parquet folder ``out``.  The stream answers
    from the version of the best flights that is current when it starts.
    """
    best = KeyedTable(requests.sparkSession, best_path, trips.BEST_KEY).read()
    w = answer_requests(requests, best).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
