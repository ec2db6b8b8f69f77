"""Questions of airline and hub operations: connections, rivals, service periods, past versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import carriers, connections
from flightlens.plans.flights import cleaned, records
from flightlens.plans.models import SPLIT_DATE
from flightlens.session import checkpoint_dir
from flightlens.sources import feed


def hub_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a hub's late arrivals carry into its later departures of the day."""
    return connections.hub_delay_propagation(cleaned(spark, data_dir, feed.CARRIED_COLUMNS))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scheduled connections that delays break, per hub and carrier."""
    return connections.missed_connections(cleaned(spark, data_dir, feed.CARRIED_COLUMNS))


def carrier_delay_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's delay against its rivals on the same routes and months."""
    return carriers.delay_like_for_like(cleaned(spark, data_dir, ()))


def reliable_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's carriers by the arrival delay to expect, from the flights before July 2008."""
    return carriers.expected_delays(cleaned(spark, data_dir, ()).where(F.col("flight_date") < F.lit(SPLIT_DATE)))


def route_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each carrier started, paused and ended service on each route."""
    return carriers.route_service_periods(cleaned(spark, data_dir, ()))


def flight_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every flight with its time span as a table, and return the table.

    Without ``out_dir`` it goes to a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or f"{checkpoint_dir(spark)}/version-history-{uuid.uuid4().hex}"
    feed.version_history(records(spark, data_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
