"""Reports over the feed: quality checks, traffic, delays by time, shares and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators import aggregates, quality, ranking, trips
from flightlens.plans.flights import best_flights, cleaned, records, route_departure_delay, top_airports
from flightlens.sources import feed
from flightlens.sources.tables import read_input


# -- quality ----------------------------------------------------------------------


def validate_flight_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_flight_fields(records(spark, data_dir))


def invalid_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_airport_codes(cleaned(spark, data_dir, ()))


def unlisted_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-character codes of cleaned flights missing from the airport list."""
    pop = aggregates.airport_popularity(cleaned(spark, data_dir, ())).where(fields.is_airport_code("airport"))
    listed = read_input(spark, data_dir, "airports").select("airport")
    return pop.join(listed, "airport", "left_anti")


def yearly_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.counts_through_cleaning(records(spark, data_dir), cleaned(spark, data_dir, ()))


def load_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_lag_by_month(records(spark, data_dir))


def normalize_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_departure_times(records(spark, data_dir))


def preview_flights(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n cleaned flights in a stable order."""
    order = ["flight_date", "origin", "dest", "carrier", "flight_num", "record_id"]
    return ranking.top_k(cleaned(spark, data_dir), order, n, rank_col="position").select(
        "position", *feed.CLEANED_COLUMNS
    )


def flights_with_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights with the name, city and state of both airports when listed."""
    ap = read_input(spark, data_dir, "airports")

    def side(prefix: str):
        return ap.select(
            F.col("airport").alias(prefix),
            F.col("airport_name").alias(f"{prefix}_name"),
            F.col("city_name").alias(f"{prefix}_city"),
            F.col("state").alias(f"{prefix}_state"),
        )

    return (
        cleaned(spark, data_dir, ())
        .select("record_id", "origin", "dest")
        .join(side("origin"), "origin", "left")
        .join(side("dest"), "dest", "left")
        .select(
            "record_id",
            "origin",
            "dest",
            "origin_name",
            "origin_city",
            "origin_state",
            "dest_name",
            "dest_city",
            "dest_state",
        )
    )


# -- serving tables and lookups -------------------------------------------------------


def carrier_depart_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-carrier departure delays with the delay as a 4-place decimal."""
    rows = aggregates.origin_carrier_departure_delay(cleaned(spark, data_dir, ("dep_delay",)))
    return rows.select(
        F.col("origin").alias("airport"), "carrier", aggregates.round_half_up("avg_dep_delay", 4).alias("dep_delay")
    )


def _busiest_airport(spark: SparkSession, data_dir: str) -> str | None:
    first = top_airports(spark, data_dir, 1).collect()
    return first[0].airport if first else None


def routes_touching_airport(spark: SparkSession, data_dir: str, airport: str | None = None) -> DataFrame:
    """Route departure delays with the airport at either end (the busiest by default)."""
    if airport is None:
        airport = _busiest_airport(spark, data_dir)
    rows = route_departure_delay(spark, data_dir)
    return rows.where((F.col("origin") == F.lit(airport)) | (F.col("dest") == F.lit(airport)))


def route_delays_from_origin(spark: SparkSession, data_dir: str, airport: str | None = None) -> DataFrame:
    """Every destination of one origin ranked by mean departure delay (the busiest by default)."""
    if airport is None:
        airport = _busiest_airport(spark, data_dir)
    rows = route_departure_delay(spark, data_dir).where(F.col("origin") == F.lit(airport))
    w = Window.partitionBy("origin").orderBy("avg_dep_delay", "dest")
    return rows.select(
        F.row_number().over(w).cast("int").alias("rank"), "dest", "avg_dep_delay", "n_flights"
    )


def lookup_best_flight(
    spark: SparkSession,
    data_dir: str,
    origin: str | None = None,
    dest: str | None = None,
    flight_date: str | dt.date | None = None,
    am_pm: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """The best flight of one route, date and half-day.

    ``stored`` names a table written by ``trips.store_best_flights``, which
    answers at once; otherwise the best flights are computed from the feed.
    Without a key, looks up the first morning leg (by destination, then
    date) out of the busiest airport.
    """
    best = spark.read.parquet(stored) if stored else best_flights(spark, data_dir)
    if origin is None:
        hub = _busiest_airport(spark, data_dir)
        first = (
            best.where((F.col("origin") == F.lit(hub)) & (F.col("am_pm") == "AM"))
            .orderBy("dest", "flight_date")
            .select("dest", "flight_date")
            .limit(1)
            .collect()
        )
        if not first:
            return best.limit(0)
        origin, dest, flight_date, am_pm = hub, first[0].dest, first[0].flight_date, "AM"
    return trips.lookup_best_flight(best, origin, dest, flight_date, am_pm)


# -- traffic and delays over time ---------------------------------------------------------


def monthly_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    f = cleaned(spark, data_dir, ("dep_delay",))
    return f.groupBy("carrier", "year", F.month("flight_date").alias("month")).agg(
        F.count("*").alias("n_flights"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.count("dep_delay").alias("n_dep"),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport and day."""
    ends = cleaned(spark, data_dir, ()).select(
        "flight_date",
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e"),
    )
    return (
        ends.groupBy(F.col("e.airport").alias("airport"), "flight_date")
        .agg(F.sum("e.dep").alias("n_departures"), F.sum("e.arr").alias("n_arrivals"))
        .withColumn("n_flights", F.col("n_departures") + F.col("n_arrivals"))
        .select(
            "airport",
            "flight_date",
            F.col("n_departures").cast("long"),
            F.col("n_arrivals").cast("long"),
            F.col("n_flights").cast("long"),
        )
    )


def airport_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly traffic rank of every airport and its move since the year before."""
    return yearly_ranks(cleaned(spark, data_dir, ()))


def yearly_ranks(flights: DataFrame) -> DataFrame:
    visits = flights.select("year", F.explode(F.array("origin", "dest")).alias("airport"))
    per_year = (
        visits.where(fields.is_airport_code("airport"))
        .groupBy("year", "airport")
        .agg(F.count("*").alias("n_flights"))
    )
    ranked = per_year.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("n_flights").desc())).cast("int")
    )
    prev = ranked.select(
        (F.col("year") + 1).alias("year"), "airport", F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["year", "airport"], "left").select(
        "year",
        "airport",
        "n_flights",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def carrier_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = cleaned(spark, data_dir, ()).groupBy("origin", "carrier").agg(F.count("*").alias("n_departures"))
    return counts.withColumn(
        "share", F.col("n_departures") / F.sum("n_departures").over(Window.partitionBy("origin"))
    )


def route_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per route, per origin and overall, in one result.

    The flights are aggregated once, per route, into sums and counts; the
    origin and overall levels add those partial sums up, so the big table
    is scanned and shuffled once (a ``rollup`` would triple its rows).
    """
    f = cleaned(spark, data_dir, ("dep_delay",)).where(F.col("dep_delay").isNotNull())
    routes = f.groupBy("origin", "dest").agg(F.sum("dep_delay").alias("s"), F.count("*").alias("n"))
    origins = routes.groupBy("origin").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    overall = origins.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).where(F.col("n") > 0)

    def level(df: DataFrame, name: str, origin, dest) -> DataFrame:
        return df.select(
            F.lit(name).alias("level"),
            origin.alias("origin"),
            dest.alias("dest"),
            F.col("n").cast("long").alias("n_flights"),
            (F.col("s") / F.col("n")).alias("avg_dep_delay"),
        )

    null = F.lit(None).cast("string")
    return (
        level(routes, "route", F.col("origin"), F.col("dest"))
        .unionByName(level(origins, "origin", F.col("origin"), null))
        .unionByName(level(overall, "all", null, null))
    )


def hourly_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    f = cleaned(spark, data_dir).where(F.col("crs_dep_time").isNotNull() & F.col("dep_delay").isNotNull())
    return f.groupBy("origin", fields.clock_hour("crs_dep_time").alias("hour")).agg(
        F.count("*").alias("n_flights"), F.avg("dep_delay").alias("avg_dep_delay")
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and diverted shares per carrier and month over current versions."""
    current = feed.current_versions(records(spark, data_dir), ["cancelled", "diverted"])
    return (
        current.groupBy("carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
            F.count_if(F.col("diverted") == 1).alias("n_diverted"),
        )
        .withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_flights"))
    )


def route_direction_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay both ways of each airport pair flown in both directions."""
    f = aggregates.three_letter(cleaned(spark, data_dir, ()), "origin", "dest", distinct_ends=True)
    per_route = f.groupBy("origin", "dest").agg(F.count("*").alias("n"), F.avg("arr_delay").alias("avg"))
    ab = per_route.where(F.col("origin") < F.col("dest")).select(
        F.col("origin").alias("a"), F.col("dest").alias("b"), F.col("n").alias("n_ab"), F.col("avg").alias("avg_ab")
    )
    ba = per_route.where(F.col("origin") > F.col("dest")).select(
        F.col("dest").alias("a"), F.col("origin").alias("b"), F.col("n").alias("n_ba"), F.col("avg").alias("avg_ba")
    )
    return ab.join(ba, ["a", "b"]).select(
        "a", "b", "n_ab", "n_ba", "avg_ab", "avg_ba", (F.col("avg_ab") - F.col("avg_ba")).alias("diff")
    )


def carrier_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, distinct routes and distinct origins per carrier and year.

    Aggregated per route first, so the distinct counts run over routes, not
    over flights.
    """
    routes = cleaned(spark, data_dir, ()).groupBy("carrier", "year", "origin", "dest").agg(F.count("*").alias("n"))
    return routes.groupBy("carrier", "year").agg(
        F.sum("n").alias("n_flights"),
        F.count("*").alias("n_routes"),
        F.count_distinct("origin").alias("n_origins"),
    )


# Arrival within this many minutes of schedule counts as on time.
ON_TIME_MINUTES = 15.0


def carrier_on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each carrier's cleaned flights arriving at most 15 minutes late, per month."""
    f = cleaned(spark, data_dir, ())
    return (
        f.groupBy("carrier", "year", F.month("flight_date").alias("month"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("arr_delay") <= ON_TIME_MINUTES).alias("n_on_time"),
        )
        .withColumn("on_time_share", F.col("n_on_time") / F.col("n_flights"))
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier, year and cancellation code, with each code's share.

    Over the current version of every flight; a cancelled flight without a
    code counts under a null code.
    """
    current = feed.current_versions(records(spark, data_dir), ["cancelled", "cancellation_code"])
    counts = (
        current.where(F.col("cancelled") == 1)
        .groupBy("carrier", F.year("flight_date").alias("year"), "cancellation_code")
        .agg(F.count("*").alias("n_cancelled"))
    )
    return counts.withColumn(
        "share", F.col("n_cancelled") / F.sum("n_cancelled").over(Window.partitionBy("carrier", "year"))
    )
