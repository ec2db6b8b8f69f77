"""How delays pass between flights at an airport: within a day, and to connecting flights.

Both take the cleaned flights with their scheduled arrival times
(``clean_flights(..., carry=(..., "crs_arr_time"))``).  A scheduled arrival
belongs to the flight date, or to the next day when its clock time is before
the departure's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import fields

# A connection leaves this many minutes after the first flight is due.
SHORTEST_CONNECTION = 30
LONGEST_CONNECTION = 180


def _arrival_day():
    next_day = (F.col("crs_arr_time") < F.col("crs_dep_time")).cast("int")
    return F.date_add("flight_date", next_day)


def hub_delay_propagation(flights: DataFrame) -> DataFrame:
    """How late arrivals of a day carry into the departures of later hours, per hub and hour.

    For every hub, day and hour, the mean delay of the hour's departures (y)
    is set against the mean delay of the arrivals due earlier that day (x);
    days without either are left out.  ``carry_over`` is the least-squares
    slope of y on x over the days, null when x never varies.

    Flights are reduced to one row per hub, day and hour in one shuffle, so
    the running sums of a day cover at most 25 rows.
    """
    nothing = F.lit(None).cast("double")
    departure = F.struct(
        F.col("origin").alias("hub"),
        F.col("flight_date").alias("day"),
        fields.clock_hour("crs_dep_time").alias("hour"),
        F.col("dep_delay").alias("dep"),
        nothing.alias("arr"),
    )
    arrival = F.struct(
        F.col("dest").alias("hub"),
        _arrival_day().alias("day"),
        fields.clock_hour("crs_arr_time").alias("hour"),
        nothing.alias("dep"),
        F.col("arr_delay").alias("arr"),
    )
    ends = (
        flights.where(F.col("crs_dep_time").isNotNull())
        .select(F.explode(F.array(departure, arrival)).alias("e"))
        .select("e.*")
        .where(F.col("hour").isNotNull() & (F.col("dep").isNotNull() | F.col("arr").isNotNull()))
    )
    hours = ends.groupBy("hub", "day", "hour").agg(
        F.avg("dep").alias("y"), F.sum("arr").alias("arr_sum"), F.count("arr").alias("arr_n")
    )
    earlier = Window.partitionBy("hub", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    days = hours.withColumn("x", F.try_divide(F.sum("arr_sum").over(earlier), F.sum("arr_n").over(earlier))).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    together = F.covar_pop("y", "x")
    return days.groupBy("hub", "hour").agg(
        F.count("*").alias("n_days"),
        F.avg("x").alias("avg_arr_delay"),
        F.avg("y").alias("avg_dep_delay"),
        F.when(x_varies, F.try_divide(together, F.var_pop("x"))).alias("carry_over"),
        F.when(
            x_varies & y_varies, F.try_divide(together, F.stddev_pop("x") * F.stddev_pop("y"))
        ).alias("correlation"),
    )


def missed_connections(flights: DataFrame) -> DataFrame:
    """Share of scheduled connections that delays break, per hub and carrier.

    A connection is a flight into the hub and one of the same carrier out of
    it, scheduled to leave 30 to 180 minutes after the first is due.  It is
    missed when the second leaves before the first arrives.

    Flights meet by hub, carrier and a time slot as long as the connection
    window, so an arrival is only compared with the departures of two slots;
    no slot grows with the length of the feed.
    """
    slot = LONGEST_CONNECTION - SHORTEST_CONNECTION + 1

    def minutes(day, hhmm: str):
        return F.unix_date(day) * F.lit(1440) + fields.minute_of_day(hhmm)

    timed = flights.where(F.col("crs_dep_time").isNotNull())
    due = minutes(_arrival_day(), "crs_arr_time")
    arrivals = (
        timed.where(F.col("crs_arr_time").isNotNull())
        .select(F.col("dest").alias("hub"), "carrier", due.alias("due"), (due + F.col("arr_delay")).alias("arrives"))
        .withColumn("first_slot", F.floor((F.col("due") + SHORTEST_CONNECTION) / slot))
        .select("*", F.explode(F.array(F.col("first_slot"), F.col("first_slot") + 1)).alias("slot"))
    )
    leaves = minutes(F.col("flight_date"), "crs_dep_time")
    departures = timed.where(F.col("dep_delay").isNotNull()).select(
        F.col("origin").alias("hub"),
        "carrier",
        leaves.alias("scheduled"),
        (leaves + F.col("dep_delay")).alias("leaves"),
        F.floor(leaves / slot).alias("slot"),
    )
    wait = F.col("scheduled") - F.col("due")
    return (
        arrivals.join(departures, ["hub", "carrier", "slot"])
        .where(wait.between(SHORTEST_CONNECTION, LONGEST_CONNECTION))
        .groupBy("hub", "carrier")
        .agg(F.count("*").alias("n_connections"), F.count_if(F.col("leaves") < F.col("arrives")).alias("n_missed"))
        .withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))
    )
