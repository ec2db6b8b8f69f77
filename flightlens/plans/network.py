"""Questions about the 2008 route network."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import aggregates, network
from flightlens.plans.flights import cleaned


def _between_airports(flights: DataFrame) -> DataFrame:
    return aggregates.three_letter(flights, "origin", "dest", distinct_ends=True)


def reachable_airports(spark: SparkSession, data_dir: str, max_legs: int = 4) -> DataFrame:
    """Airports reachable from every airport within four legs of the 2008 network."""
    flights_2008 = _between_airports(cleaned(spark, data_dir, ())).where(
        F.col("flight_date").between(F.lit(dt.date(2008, 1, 1)), F.lit(dt.date(2008, 12, 31)))
    )
    return network.reachable_pairs(network.route_edges(flights_2008), max_legs)


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over routes weighted by their flight counts."""
    return flight_pagerank(cleaned(spark, data_dir, ()))


def flight_pagerank(flights: DataFrame) -> DataFrame:
    return network.pagerank(network.route_edges(_between_airports(flights)))
