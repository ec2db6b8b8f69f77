"""Clean the feed once and publish every ranking, trip and fit result as keyed tables.

Run as ``python -m flightlens.plans.publish DATA_DIR OUT_DIR``.  The cleaned
flights are written first (partitioned by year) and every result is
computed from that written table, so the raw feed is read and de-versioned
once.  Each result is upserted into a :class:`KeyedTable` under
``OUT_DIR/<name>``, so a re-run publishes new versions without ever
exposing a half-written table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators import aggregates, ranking, trips
from flightlens.operators import distributions as dist
from flightlens.operators.changes import count_changes, count_pair_changes
from flightlens.plans import distributions, network, reports
from flightlens.session import build_session, checkpoint_dir, cut_lineage
from flightlens.sources import feed
from flightlens.sources.tables import KeyedTable, read_input

#: ``publication_changes`` first publishes what was loaded before this moment (UTC).
FIRST_UNTIL = dt.datetime(2008, 7, 1)


class Publication:
    """Publishes results as keyed tables under one folder, each replacing its former contents."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: dict[str, KeyedTable] = {}

    def put(self, name: str, rows: DataFrame, keys: list[str], partition_by: str | None = None, unique: bool = True) -> DataFrame:
        """Publish ``rows`` and return them as read back, so that later results build on what is stored.

        Results mostly have one row per key by the way they are computed; only with ``unique`` off are repeats searched for.
        """
        table = KeyedTable(self.spark, f"{self.folder}/{name}", keys, partition_by)
        table.upsert(rows, replace=True, unique=unique)
        self.tables[name] = table
        return table.read()

    def put_single(self, name: str, rows: DataFrame, subject: str) -> DataFrame:
        """Publish a result of at most one row, whose key is what it was fitted to."""
        return self.put(name, rows.withColumn("fit", F.lit(subject)), ["fit"]).drop("fit")


def publish_results(
    spark: SparkSession,
    records: DataFrame,
    requests: DataFrame,
    folder: str,
    cleaned_name: str = "cleaned_flights",
    places: int | None = 4,
) -> dict[str, KeyedTable]:
    """Publish the cleaned flights and every ranking, trip and fit result; returns the tables by name.

    Each result is computed once and read back where others need it.  With
    ``places``, the stored departure delays of routes and of carriers at an
    origin are decimals rounded half up; rankings always use exact means.
    """
    out = Publication(spark, folder)
    flights = out.put(cleaned_name, feed.clean_flights(records), ["record_id", "year"], partition_by="year")

    def served(means: DataFrame) -> DataFrame:
        return means if places is None else means.withColumn("avg_dep_delay", aggregates.round_half_up("avg_dep_delay", places))

    pop = out.put("airport_popularity", aggregates.airport_popularity(flights), ["airport"])
    sample = pop.where(fields.is_airport_code("airport"))
    busiest = ranking.top_k(sample, [F.col("n_flights").desc(), F.col("airport").asc()], 10)
    out.put("top_airports", busiest.select("rank", "airport", "n_flights"), ["rank"])
    out.put("airport_rank_by_year", reports.yearly_ranks(flights), ["year", "airport"])
    out.put("airport_pagerank", network.flight_pagerank(flights), ["airport"])

    carriers = out.put("carrier_arrival_delay", aggregates.carrier_arrival_delay(flights), ["carrier"])
    out.put("top_carriers_by_arrival_delay", ranking.top_k(carriers, ["avg_arr_delay", "carrier"], 10), ["rank"])

    origin_carrier = cut_lineage(aggregates.origin_carrier_departure_delay(flights))
    out.put("origin_carrier_departure_delay", served(origin_carrier), ["origin", "carrier"])
    top = ranking.top_k_per_group(origin_carrier, ["origin"], ["avg_dep_delay", "carrier"], 10)
    out.put("top_carriers_by_origin", top, ["origin", "rank"])
    if places is not None:
        serving = served(origin_carrier).select(F.col("origin").alias("airport"), "carrier", F.col("avg_dep_delay").alias("dep_delay"))
        out.put("carrier_depart_delay", serving, ["airport", "carrier"])

    routes = cut_lineage(aggregates.route_departure_delay(flights))
    out.put("route_departure_delay", served(routes), ["origin", "dest"])
    top = ranking.top_k_per_group(routes, ["origin"], ["avg_dep_delay", "dest"], 10)
    out.put("top_destinations_by_origin", top, ["origin", "rank"])

    route_carrier = aggregates.route_carrier_arrival_delay(flights)
    route_carrier = out.put("route_carrier_arrival_delay", route_carrier, ["origin", "dest", "carrier"])
    top = ranking.top_k_per_group(route_carrier, ["origin", "dest"], ["avg_arr_delay", "carrier"], 10)
    out.put("top_carriers_by_route", top, ["origin", "dest", "rank"])

    best = out.put("best_flights", trips.best_flights(flights), trips.BEST_KEY)
    out.put("two_leg_trips", trips.two_leg_trips(best), ["x", "y", "z", "leg1_date"])
    out.put("plan_trips", trips.plan_trips(best, requests), ["request_id"], unique=False)

    out.put("empirical_ccdf", dist.empirical_ccdf(sample, "n_flights"), ["x"])
    power = out.put_single("fit_power_law", dist.fit_power_law(sample, "n_flights"), "airport_popularity")
    lognormal = dist.fit_lognormal(sample, "n_flights", power_fit=power)
    lognormal = out.put_single("fit_lognormal", lognormal, "airport_popularity")
    fits = {"power_fit": power, "lognormal_fit": lognormal}
    out.put_single("compare_distributions", dist.compare_distributions(sample, "n_flights", **fits), "airport_popularity")
    out.put("fitted_ccdf", dist.fitted_ccdf(sample, "n_flights", **fits), ["x"])
    out.put("fit_power_law_by_year", distributions.yearly_popularity_fits(flights), ["year"])
    out.put_single("route_popularity_fit", distributions.route_fits(flights), "route_popularity")
    out.put("delay_tail_fit_by_carrier", distributions.carrier_delay_fits(flights), ["carrier"])
    return out.tables


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for one run's tables, under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"published-{uuid.uuid4().hex[:8]}")


def publish_all_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, compute and publish everything; returns one row per published table.

    Each table's new version replaces its contents, so results of flights
    that were corrected since do not linger.

    Without ``out_dir`` the tables go to a new folder under the session's
    shared checkpoint folder.
    """
    records = read_input(spark, data_dir, "flight_records")
    requests = read_input(spark, data_dir, "trip_requests")
    tables = publish_results(spark, records, requests, out_dir or new_folder(spark))
    summary = [
        (name, ",".join(table.keys), table.latest_version(), table.read().count(), table.path)
        for name, table in tables.items()
    ]
    return spark.createDataFrame(summary, "table string, key string, version int, n_rows long, path string")


def publication_changes(
    spark: SparkSession, data_dir: str, first_until: dt.datetime = FIRST_UNTIL, out_dir: str | None = None
) -> DataFrame:
    """Publish the results of the earlier loads, then those of all loads, and count what changed in each table.

    The first publication knows the records loaded before ``first_until``
    (UTC); the trip requests are the same both times.  Columns: table_name;
    n_rows after the second publication; n_added, n_removed and n_changed keys.
    """
    folder = out_dir or new_folder(spark)
    records = read_input(spark, data_dir, "flight_records")
    requests = read_input(spark, data_dir, "trip_requests")
    until = F.timestamp_seconds(F.lit(int(first_until.replace(tzinfo=dt.timezone.utc).timestamp())))
    versions = []
    for loaded in (records.where(F.col("loaded_at") < until), records):
        tables = publish_results(spark, loaded, requests, folder, "clean_flight_records", places=None)
        versions.append({name: table.latest_version() for name, table in tables.items()})

    def changes_of(name: str, table: KeyedTable) -> DataFrame:
        before, after = (table.read(version[name]) for version in versions)
        if name == "two_leg_trips":
            # Far more trips than flights, so they are compared by their legs.
            return count_pair_changes(before, after, trips.TRIP_STOP, trips.TRIP_LEGS)
        return count_changes(before, after, table.keys)

    changes = [changes_of(name, table).withColumn("table_name", F.lit(name)) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, changes).select("table_name", "n_rows", "n_added", "n_removed", "n_changed")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding flight_records.parquet and trip_requests.parquet")
    parser.add_argument("out_dir", help="folder for the published tables")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    publish_all_results(spark, args.data_dir, args.out_dir).show(truncate=False)


if __name__ == "__main__":
    main()
