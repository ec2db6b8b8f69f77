"""Grouped counts and means over cleaned flights.

All of these are single hash aggregations: Spark computes a partial count
or (sum, count) per task and merges them after one shuffle on the group
key, so the mean is the true mean whatever the input split.  Hot keys (a hub
airport, a big carrier) are pre-aggregated map side and never reach one
task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields


def airport_visits(flights: DataFrame) -> DataFrame:
    """One row per airport end of each flight: its origin and its dest.

    A flight whose origin is its destination yields that code twice.
    """
    return flights.select(F.explode(F.array("origin", "dest")).alias("airport"))


def airport_popularity(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport code, codes as stored."""
    return airport_visits(flights).groupBy("airport").agg(F.count("*").alias("n_flights"))


def grouped_mean(
    flights: DataFrame,
    keys: Sequence[str],
    measure: str,
    out: str,
    count_col: str = "n_flights",
) -> DataFrame:
    """Mean of ``measure`` per group over rows where it is not null.

    A group without any non-null value yields no row.
    """
    return (
        flights.where(F.col(measure).isNotNull())
        .groupBy(*keys)
        .agg(F.avg(measure).alias(out), F.count("*").alias(count_col))
    )


def carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    return grouped_mean(flights, ["carrier"], "arr_delay", "avg_arr_delay")


def origin_carrier_departure_delay(flights: DataFrame) -> DataFrame:
    return grouped_mean(flights, ["origin", "carrier"], "dep_delay", "avg_dep_delay")


def route_departure_delay(flights: DataFrame) -> DataFrame:
    return grouped_mean(flights, ["origin", "dest"], "dep_delay", "avg_dep_delay")


def route_carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    return grouped_mean(flights, ["origin", "dest", "carrier"], "arr_delay", "avg_arr_delay")


def round_half_up(c, scale: int = 4):
    """Round to ``scale`` places, halves away from zero, as a decimal.

    The double is first taken to 12 decimal places so binary noise such as
    0.07124999999999999 rounds like the decimal it stands for.
    """
    return F.round(F.col(c).cast("decimal(28,12)"), scale).cast(f"decimal(12,{scale})")


def three_letter(flights: DataFrame, *cols: str, distinct_ends: bool = False) -> DataFrame:
    """Flights whose given code columns are each exactly three characters."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & fields.is_airport_code(c)
    if distinct_ends:
        cond = cond & (F.col(cols[0]) != F.col(cols[1]))
    return flights.where(cond)
