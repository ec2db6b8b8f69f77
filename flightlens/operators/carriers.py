"""Carriers compared on equal terms, and the months in which they served each route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.common import attach_row
from flightlens.session import cut_lineage


def delay_like_for_like(flights: DataFrame) -> DataFrame:
    """Each carrier's arrival delay against the other carriers of the same route and month.

    A flight's excess is its delay minus the mean delay of all flights that
    other carriers made on its route in its month; flights without such
    rivals count in ``n_flights`` only.  The flights are summed per carrier,
    route and month first, and the rivals' mean is the route's total less
    the carrier's own share, so no pair of flights is formed.
    """
    cells = flights.groupBy("carrier", "origin", "dest", F.trunc("flight_date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("arr_delay").alias("s")
    )
    route = Window.partitionBy("origin", "dest", "month")
    rivals = cells.withColumn("rival_n", F.sum("n").over(route) - F.col("n")).withColumn(
        "rival_s", F.sum("s").over(route) - F.col("s")
    )
    met = F.col("rival_n") > 0
    excess = F.col("s") - F.col("n") * F.try_divide(F.col("rival_s"), F.col("rival_n"))
    n_comparable = F.sum(F.when(met, F.col("n")).otherwise(0))
    return rivals.groupBy("carrier").agg(
        F.sum("n").alias("n_flights"),
        (F.sum("s") / F.sum("n")).alias("avg_arr_delay"),
        n_comparable.alias("n_comparable"),
        F.try_divide(F.sum(F.when(met, excess)), n_comparable).alias("avg_excess"),
    )


def route_service_periods(flights: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a carrier flew a route.

    ``gap_months`` counts the months without service since the carrier's
    previous period on the route; ``ongoing`` marks periods that reach the
    latest month of any flight.
    """
    months = flights.groupBy(
        "carrier", "origin", "dest", (F.year("flight_date") * 12 + F.month("flight_date") - 1).alias("m")
    ).agg(F.count("*").alias("n"))
    route = Window.partitionBy("carrier", "origin", "dest")
    # Consecutive months keep the same distance to their position in the list.
    runs = months.withColumn("run", F.col("m") - F.row_number().over(route.orderBy("m")))
    periods = runs.groupBy("carrier", "origin", "dest", "run").agg(
        F.min("m").alias("first"), F.max("m").alias("last"), F.sum("n").alias("n_flights")
    )
    gaps = periods.withColumn("gap_months", F.col("first") - F.lag("last").over(route.orderBy("first")) - 1)
    latest = flights.agg(F.trunc(F.max("flight_date"), "month").alias("latest"))

    def first_day(m: str):
        return F.make_date(F.floor(F.col(m) / 12).cast("int"), (F.col(m) % 12 + 1).cast("int"), F.lit(1))

    return attach_row(gaps, latest).select(
        "carrier",
        "origin",
        "dest",
        first_day("first").alias("first_month"),
        first_day("last").alias("last_month"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("n_months"),
        "n_flights",
        F.col("gap_months").cast("int").alias("gap_months"),
        (first_day("last") == F.col("latest")).alias("ongoing"),
    )


#: Groups whose delays a carrier's delay on a route is drawn to, from the widest to its own.
EXPECTATION_GROUPS = [["carrier"], ["origin"], ["dest"], ["origin", "dest", "carrier"]]


def expected_delays(flights: DataFrame) -> DataFrame:
    """The arrival delay to expect of each carrier on each route, and its rank there.

    Empirical Bayes: starting from the overall mean, each group in turn moves
    the expectation by its flights' mean distance from it, drawn to zero.  How
    far depends on the group's number of flights and on how much such groups
    differ beyond chance, which is estimated from all of them.  A carrier with
    a few lucky flights thus stays near what its airports and its other routes
    suggest.
    """
    route = ["origin", "dest", "carrier"]
    cells = cut_lineage(
        flights.groupBy(*route).agg(
            F.count("*").alias("n"), F.avg("arr_delay").alias("mean"), F.var_pop("arr_delay").alias("spread")
        )
    )
    whole = cells.agg(
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        F.try_divide(F.sum(F.col("n") * F.col("spread")), F.sum(F.col("n") - 1)).alias("noise"),
    ).first()
    # Without a carrier that flew a route twice, chance and differences can't be told apart.
    noise = whole["noise"] if whole["noise"] is not None else float("inf")
    rows = cells.withColumn("expected", F.lit(whole["mean"]).cast("double"))
    for group in EXPECTATION_GROUPS:
        gap = F.sum(F.col("n") * (F.col("mean") - F.col("expected")))
        gaps = cut_lineage(rows.groupBy(*group).agg(F.sum("n").alias("group_n"), gap.alias("gap")))
        total = gaps.agg(F.sum(F.col("gap") ** 2 / F.col("group_n")).alias("squares"), F.count("*").alias("k"), F.sum("group_n").alias("n")).first()
        differ = (total.squares - total.k * noise) / total.n if total.k else 0.0
        if differ <= 0:
            continue
        move = gaps.select(*group, (F.col("gap") / (F.col("group_n") + F.lit(noise / differ))).alias("move"))
        rows = rows.join(move, group).withColumn("expected", F.col("expected") + F.col("move")).drop("move")
    order = Window.partitionBy("origin", "dest").orderBy("expected", "carrier")
    return rows.select(
        *route,
        F.col("n").alias("n_flights"),
        F.col("mean").alias("avg_arr_delay"),
        F.col("expected").alias("expected_arr_delay"),
        F.row_number().over(order).cast("int").alias("rank"),
    )
