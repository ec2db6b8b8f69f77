"""Best flights per route, date and half-day, and two-leg trips built on them.

A trip X -> Y -> Z pairs the best morning flight X-Y on day d with the best
afternoon flight Y-Z on day d + 2 (a two-day stopover at Y).  The best
flights are reduced first (one row per route, date and half-day), so the
pairing join only sees those rows, keyed by (Y, d).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.session import cut_lineage

BEST_KEY = ["origin", "dest", "am_pm", "flight_date"]
LEG_FIELDS = ["carrier", "flight_num", "departure_time", "arr_delay"]
TRIP_COLUMNS = [
    "x",
    "y",
    "z",
    "leg1_date",
    "leg1_carrier",
    "leg1_flight_num",
    "leg1_departure_time",
    "leg1_arr_delay",
    "leg2_date",
    "leg2_carrier",
    "leg2_flight_num",
    "leg2_departure_time",
    "leg2_arr_delay",
]
STOPOVER_DAYS = 2
#: Trips with the same stopover and first date pair every first leg with every second leg:
#: per leg, its own key column and its other columns.
TRIP_STOP = ["y", "leg1_date"]
TRIP_LEGS = [
    ("x", [f"leg1_{c}" for c in LEG_FIELDS]),
    ("z", ["leg2_date", *[f"leg2_{c}" for c in LEG_FIELDS]]),
]


def best_flights(flights: DataFrame) -> DataFrame:
    """For each (origin, dest, am_pm, flight_date), the flight with the lowest arrival delay.

    Only flights with two three-character codes and a valid scheduled time
    take part.  Ties go to the earlier scheduled time, then the carrier, then
    the flight number (text order).  One aggregation: ``min`` over a struct
    led by the delay, with partial aggregation before the shuffle.  A hash of
    the key leads the grouping, as numbers sort faster than the key's columns.
    """
    eligible = flights.where(
        fields.is_airport_code("origin")
        & fields.is_airport_code("dest")
        & F.col("crs_dep_time").isNotNull()
        & F.col("arr_delay").isNotNull()
    ).withColumn("am_pm", fields.half_day("crs_dep_time"))
    best = eligible.groupBy(F.xxhash64(*BEST_KEY), *BEST_KEY).agg(
        F.min(F.struct("arr_delay", "crs_dep_time", "carrier", "flight_num")).alias("b")
    )
    return best.select(
        *BEST_KEY,
        F.col("b.carrier").alias("carrier"),
        F.col("b.flight_num").alias("flight_num"),
        fields.format_clock("b.crs_dep_time").alias("departure_time"),
        F.col("b.arr_delay").alias("arr_delay"),
    )


def in_year(c, year: int):
    """``c`` (a date column name) falls in the calendar year; a range the scan can use."""
    return (F.col(c) >= F.lit(dt.date(year, 1, 1))) & (F.col(c) <= F.lit(dt.date(year, 12, 31)))


def _best_of_year(best: DataFrame, year: int) -> DataFrame:
    """The year's best flights, materialised once in the shared checkpoint folder.

    Both legs of a trip read them; without the checkpoint each leg would
    rescan and re-clean the feed (the AM and PM filters make the two plans
    differ, so Spark cannot reuse one shuffle for both).
    """
    return cut_lineage(best.where(in_year("flight_date", year)))


def _legs(best: DataFrame, year: int):
    """Morning first legs and afternoon second legs of one year."""
    in_year = _best_of_year(best, year)
    leg1 = in_year.where(F.col("am_pm") == "AM").select(
        F.col("origin").alias("x"),
        F.col("dest").alias("y"),
        F.col("flight_date").alias("leg1_date"),
        *[F.col(c).alias(f"leg1_{c}") for c in LEG_FIELDS],
    )
    leg2 = in_year.where(F.col("am_pm") == "PM").select(
        F.col("origin").alias("y"),
        F.col("dest").alias("z"),
        F.col("flight_date").alias("leg2_date"),
        F.date_sub("flight_date", STOPOVER_DAYS).alias("leg1_date"),
        *[F.col(c).alias(f"leg2_{c}") for c in LEG_FIELDS],
    )
    return leg1, leg2


def two_leg_trips(best: DataFrame, year: int = 2008) -> DataFrame:
    """Every X -> Y -> Z trip of ``year`` from the best flights.

    An inner equi-join on (Y, first-leg date); the second leg's date is moved
    back by the stopover so the date is an equality key, not a range.
    """
    leg1, leg2 = _legs(best, year)
    return leg1.join(leg2, ["y", "leg1_date"]).select(*TRIP_COLUMNS)


def hub_connection_counts(best: DataFrame, year: int = 2008) -> DataFrame:
    """Trips, origins and destinations per stopover airport and first-leg date.

    Computed without listing the trips: the best-flight key makes each X (and
    each Z) appear once per (Y, date), so the trip count is the product of
    the first-leg and second-leg counts of that (Y, date).
    """
    leg1, leg2 = _legs(best, year)
    inbound = leg1.groupBy("y", "leg1_date").agg(F.count("*").alias("n_origins"))
    outbound = leg2.groupBy("y", "leg1_date").agg(F.count("*").alias("n_destinations"))
    return inbound.join(outbound, ["y", "leg1_date"]).select(
        "y",
        "leg1_date",
        (F.col("n_origins") * F.col("n_destinations")).alias("n_trips"),
        "n_origins",
        "n_destinations",
    )


def parse_trip_requests(requests: DataFrame) -> DataFrame:
    """Normalised codes, strict day-first dates and a status per request.

    Status, first that applies: missing_field, bad_date, bad_airport,
    outside_2008, ok.
    """
    x = fields.normalize_code("from_airport")
    y = fields.normalize_code("via_airport")
    z = fields.normalize_code("to_airport")
    first = fields.day_first_date("first_day")
    parsed = requests.select(
        "request_id",
        x.alias("x"),
        y.alias("y"),
        z.alias("z"),
        first.alias("first_date"),
        F.date_add(first, STOPOVER_DAYS).alias("second_date"),
        "from_airport",
        "via_airport",
        "to_airport",
        "first_day",
    )
    any_null = (
        F.col("from_airport").isNull()
        | F.col("via_airport").isNull()
        | F.col("to_airport").isNull()
        | F.col("first_day").isNull()
    )
    letters = fields.AIRPORT_LETTERS_PATTERN
    bad_code = ~(F.col("x").rlike(letters) & F.col("y").rlike(letters) & F.col("z").rlike(letters))
    outside = ~(in_year("first_date", 2008) & in_year("second_date", 2008))
    status = (
        F.when(any_null, "missing_field")
        .when(F.col("first_date").isNull(), "bad_date")
        .when(bad_code, "bad_airport")
        .when(outside, "outside_2008")
        .otherwise("ok")
    )
    return parsed.select("request_id", "x", "y", "z", "first_date", "second_date", status.alias("status"))


def plan_trips(best: DataFrame, requests: DataFrame, year: int = 2008) -> DataFrame:
    """The best two-leg trip for each request, joining each leg by its full key.

    The trip list itself is never built: a request looks up its first leg by
    (x, y, AM, date) and its second by (y, z, PM, date + 2).  The planner
    chooses broadcast or shuffle joins from the measured sizes.
    """
    parsed = parse_trip_requests(requests).where(
        F.col("x").isNotNull()
        & F.col("y").isNotNull()
        & F.col("z").isNotNull()
        & F.col("first_date").isNotNull()
    )
    leg1, leg2 = _legs(best, year)
    asked = parsed.select("request_id", "x", "y", "z", F.col("first_date").alias("leg1_date"))
    return (
        asked.join(leg1, ["x", "y", "leg1_date"])
        .join(leg2, ["y", "z", "leg1_date"])
        .select("request_id", *TRIP_COLUMNS)
    )


def trip_itinerary_text(trips: DataFrame) -> DataFrame:
    """Two rows per planned trip, one sentence per leg."""
    legs = F.array(
        F.struct(
            F.lit(1).alias("leg"),
            F.col("leg1_date").alias("leg_date"),
            fields.describe_leg(
                "x", "y", "leg1_carrier", "leg1_flight_num", "leg1_departure_time", "leg1_arr_delay"
            ).alias("sentence"),
        ),
        F.struct(
            F.lit(2).alias("leg"),
            F.col("leg2_date").alias("leg_date"),
            fields.describe_leg(
                "y", "z", "leg2_carrier", "leg2_flight_num", "leg2_departure_time", "leg2_arr_delay"
            ).alias("sentence"),
        ),
    )
    return trips.select("request_id", F.inline(legs))


def lookup_best_flight(best: DataFrame, origin: str, dest: str, flight_date, am_pm: str) -> DataFrame:
    """The best flight of one full key, or no row; equalities reach the scan."""
    if isinstance(flight_date, str):
        flight_date = dt.date.fromisoformat(flight_date)
    return best.where(
        (F.col("origin") == origin)
        & (F.col("dest") == dest)
        & (F.col("am_pm") == am_pm)
        & (F.col("flight_date") == F.lit(flight_date))
    )


def store_best_flights(best: DataFrame, path: str, rows_per_file: int = 5_000_000, block_bytes: int = 8 << 20) -> None:
    """Write best flights so that a lookup by key opens few row groups.

    Rows are sorted by key over all files, and row groups are small: their
    least and greatest origin and destination rule most of them out.  Bloom
    filters on destination and date rule out row groups of a busy origin that
    span many keys.
    """
    writer = best.repartitionByRange(*BEST_KEY).sortWithinPartitions(*BEST_KEY).write
    writer = writer.option("maxRecordsPerFile", rows_per_file)
    for column in ("dest", "flight_date"):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.option("parquet.block.size", block_bytes).parquet(path)


def unanswered_trip_requests(best: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid requests without a trip, with which leg is missing."""
    ok = parse_trip_requests(requests).where(F.col("status") == "ok")
    # Valid requests have both dates in 2008.
    best = _best_of_year(best, 2008)
    keys1 = best.where(F.col("am_pm") == "AM").select(
        F.col("origin").alias("x"), F.col("dest").alias("y"), F.col("flight_date").alias("first_date"),
        F.lit(True).alias("has_leg1"),
    )
    keys2 = best.where(F.col("am_pm") == "PM").select(
        F.col("origin").alias("y"), F.col("dest").alias("z"), F.col("flight_date").alias("second_date"),
        F.lit(True).alias("has_leg2"),
    )
    flagged = (
        ok.join(keys1, ["x", "y", "first_date"], "left")
        .join(keys2, ["y", "z", "second_date"], "left")
        .select(
            "request_id",
            "x",
            "y",
            "z",
            "first_date",
            F.coalesce("has_leg1", F.lit(False)).alias("has_leg1"),
            F.coalesce("has_leg2", F.lit(False)).alias("has_leg2"),
        )
    )
    reason = (
        F.when(~F.col("has_leg1") & ~F.col("has_leg2"), "no_legs")
        .when(~F.col("has_leg1"), "no_first_leg")
        .when(~F.col("has_leg2"), "no_second_leg")
    )
    return flagged.where(~(F.col("has_leg1") & F.col("has_leg2"))).withColumn("reason", reason)
