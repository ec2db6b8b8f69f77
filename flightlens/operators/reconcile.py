"""Compare imported result lines with results computed from the flights, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators import trips
from flightlens.session import cut_lineage

RESULT_KEY = ["kind", "origin", "dest", "carrier", "am_pm", "flight_date"]
_TYPES = {"flight_date": "date"}


def _result(rows: DataFrame, kind: str, value, **keys) -> DataFrame:
    """Rows of one kind in the shared layout; key fields that the kind lacks are null."""
    named = {"kind": F.lit(kind)} | {k: F.col(v) for k, v in keys.items()}
    columns = [named.get(k, F.lit(None).cast(_TYPES.get(k, "string"))).alias(k) for k in RESULT_KEY]
    return rows.select(*columns, value.cast("double").alias("current_value"))


def current_results(flights: DataFrame) -> DataFrame:
    """The six published results of the cleaned flights in one table: key fields and value.

    Counts and means add up from one row per route and carrier, so the
    flights are read once for them and once for the best flights.
    """
    cells = cut_lineage(
        flights.groupBy("origin", "dest", "carrier").agg(
            F.count("*").alias("n"),
            F.sum("arr_delay").alias("arr"),
            F.count("dep_delay").alias("dep_n"),
            F.sum("dep_delay").alias("dep"),
        )
    )
    departed = cells.where("dep_n > 0")
    arrival = (F.sum("arr") / F.sum("n")).alias("v")
    departure = (F.sum("dep") / F.sum("dep_n")).alias("v")
    ends = cells.select("n", F.explode(F.array("origin", "dest")).alias("airport"))
    v = F.col("v")
    results = [
        _result(ends.groupBy("airport").agg(F.sum("n").alias("v")), "airport_counts", v, origin="airport"),
        _result(cells.groupBy("carrier").agg(arrival), "carrier_arrival", v, carrier="carrier"),
        _result(
            departed.groupBy("origin", "carrier").agg(departure),
            "origin_carrier_departure", v, origin="origin", carrier="carrier",
        ),
        _result(
            departed.groupBy("origin", "dest").agg(departure), "route_departure", v, origin="origin", dest="dest"
        ),
        _result(
            cells, "route_carrier_arrival", F.col("arr") / F.col("n"), origin="origin", dest="dest", carrier="carrier"
        ),
        _result(
            trips.best_flights(flights), "best_legs", F.col("arr_delay"), **{k: k for k in trips.BEST_KEY}
        ),
    ]
    union = results[0]
    for more in results[1:]:
        union = union.unionByName(more)
    return union


def reconcile(imported: DataFrame, current: DataFrame) -> DataFrame:
    """One row per kind and key found on either side, with both values and their difference.

    Of imported lines that repeat a key, the last by source and line number
    counts.  Both sides meet in one aggregation, in which null key fields are
    equal.
    """
    # A best leg's carrier is part of its value, not of its key.
    carrier = F.when(F.col("kind") != "best_legs", F.col("carrier")).alias("carrier")
    earlier = imported.select(
        *[carrier if k == "carrier" else F.col(k) for k in RESULT_KEY],
        F.struct("source", "line_no", "value").alias("line"),
    )
    value = F.max("line")["value"]
    now = F.max("current_value")
    both = earlier.unionByName(current, allowMissingColumns=True)
    return both.groupBy(*RESULT_KEY).agg(
        F.count("line").alias("n_lines"),
        value.alias("earlier_value"),
        now.alias("current_value"),
        (now - value).alias("difference"),
        F.when(now.isNull(), "earlier_only").when(value.isNull(), "current_only").otherwise("both").alias("status"),
    )
