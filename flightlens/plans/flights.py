"""Ready-made questions over the flight feed, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Every function builds one lazy DataFrame plan from the raw feed, so Catalyst
prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators import aggregates, journeys, ranking, trips
from flightlens.sources import feed
from flightlens.sources.tables import read_input


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "flight_records")


def cleaned(spark: SparkSession, data_dir: str, carry=feed.OPTIONAL_COLUMNS) -> DataFrame:
    """The cleaned flights of the feed in ``data_dir``.

    ``carry`` limits the optional columns (crs_dep_time, dep_delay) to those
    a question uses, so the version-choosing shuffle moves less data.
    """
    return feed.clean_flights(records(spark, data_dir), carry)


def clean_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, typed row per flight that has an arrival delay."""
    return cleaned(spark, data_dir)


def dedupe_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without exact repeats: one row per record_id."""
    return feed.dedupe_records(records(spark, data_dir))


def airport_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals per airport code."""
    return aggregates.airport_popularity(cleaned(spark, data_dir, ()))


def top_airports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest three-character airport codes."""
    pop = airport_popularity(spark, data_dir).where(fields.is_airport_code("airport"))
    return ranking.top_k(pop, [F.col("n_flights").desc(), F.col("airport").asc()], k).select(
        "rank", "airport", "n_flights"
    )


def carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.carrier_arrival_delay(cleaned(spark, data_dir, ()))


def top_carriers_by_arrival_delay(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k carriers with the lowest mean arrival delay."""
    return ranking.top_k(carrier_arrival_delay(spark, data_dir), ["avg_arr_delay", "carrier"], k).select(
        "rank", "carrier", "avg_arr_delay", "n_flights"
    )


def origin_carrier_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.origin_carrier_departure_delay(cleaned(spark, data_dir, ("dep_delay",)))


def top_carriers_by_origin(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_k_per_group(
        origin_carrier_departure_delay(spark, data_dir), ["origin"], ["avg_dep_delay", "carrier"], k
    ).select("origin", "rank", "carrier", "avg_dep_delay", "n_flights")


def route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.route_departure_delay(cleaned(spark, data_dir, ("dep_delay",)))


def top_destinations_by_origin(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_k_per_group(
        route_departure_delay(spark, data_dir), ["origin"], ["avg_dep_delay", "dest"], k
    ).select("origin", "rank", "dest", "avg_dep_delay", "n_flights")


def route_carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.route_carrier_arrival_delay(cleaned(spark, data_dir, ()))


def top_carriers_by_route(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_k_per_group(
        route_carrier_arrival_delay(spark, data_dir), ["origin", "dest"], ["avg_arr_delay", "carrier"], k
    ).select("origin", "dest", "rank", "carrier", "avg_arr_delay", "n_flights")


def best_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.best_flights(cleaned(spark, data_dir, ("crs_dep_time",)))


def two_leg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.two_leg_trips(best_flights(spark, data_dir))


def plan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.plan_trips(best_flights(spark, data_dir), read_input(spark, data_dir, "trip_requests"))


def trip_itinerary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_itinerary_text(plan_trips(spark, data_dir))


def parse_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.parse_trip_requests(read_input(spark, data_dir, "trip_requests"))


def unanswered_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.unanswered_trip_requests(
        best_flights(spark, data_dir), read_input(spark, data_dir, "trip_requests")
    )


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.hub_connection_counts(best_flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each leg of a requested trip, the earliest scheduled arrival with any number of flights."""
    return journeys.requested_arrivals(
        cleaned(spark, data_dir, ("crs_dep_time", "crs_arr_time")), read_input(spark, data_dir, "trip_requests")
    )


def run_clean_feed(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write the cleaned flights partitioned by year and report the cleaning counts.

    Returns rows read, exact repeats, superseded versions, flights dropped for
    a missing arrival delay and flights kept (one aggregation over the feed).
    """
    recs = records(spark, data_dir)
    feed.write_cleaned(feed.clean_flights(recs), out_path)
    return feed.cleaning_report(recs).collect()[0].asDict()
