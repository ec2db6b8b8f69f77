"""Earliest arrivals over the timetable, with any number of connecting flights.

The timetable is cut into windows of whole days that hold a bounded number of
flights.  Each window is swept once in order of time for all travellers who
are under way in it; only those who have not arrived by its end go on to the
next one.  So the work grows with the flights, not with the pairs of airports.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators import trips
from flightlens.session import cut_lineage, store_rows

DAY = 24 * 60
#: Minutes between the arrival of one flight and the departure of the next.
CONNECTION = 30
#: About so many flights are swept in one go; a window is at least a day.
WINDOW_FLIGHTS = 100_000
#: A number of flights and a minute beyond all others.
NEVER = np.iinfo("int32").max

SEARCH_ROWS = "window long, start string, day long, airport string, last long, due long, n_flights int"


def timetable(flights: DataFrame) -> DataFrame:
    """Scheduled flights as src, dst, leaves and due, in minutes since 1970.

    A flight whose arrival time is below its departure time is due the next
    day.  Flights without both valid times are left out.
    """
    midnight = F.unix_date("flight_date").cast("long") * DAY
    overnight = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), DAY).otherwise(0)
    return flights.where(F.col("crs_dep_time").isNotNull() & F.col("crs_arr_time").isNotNull()).select(
        F.col("origin").alias("src"),
        F.col("dest").alias("dst"),
        (midnight + fields.minute_of_day("crs_dep_time")).alias("leaves"),
        (midnight + fields.minute_of_day("crs_arr_time") + overnight).alias("due"),
    )


def sweep_window(flights: pd.DataFrame, rows: pd.DataFrame, window: int, end: int) -> pd.DataFrame:
    """Follow the travellers of each search through the flights of one window, which ends at minute ``end``.

    A search is a start and a day.  Its ``rows`` with ``due`` are the arrivals known so far, those without
    it the airports still asked for, whose last arrival falls into window ``last``.  Arrivals that are found
    come back without a window, the rows of unfinished searches with the next one.
    """
    keys = rows[["start", "day"]].drop_duplicates(ignore_index=True)
    search = pd.MultiIndex.from_frame(keys).get_indexer(pd.MultiIndex.from_frame(rows[["start", "day"]]))
    codes, airports = pd.factorize(pd.concat([flights.src, flights.dst, rows.airport]))
    src, dst, place = np.split(codes, [len(flights), 2 * len(flights)])
    shape = len(airports), len(keys)
    asked = rows.due.isna().to_numpy()
    last = np.full(shape, -1)
    last[place[asked], search[asked]] = rows["last"][asked]
    wanted = last >= 0
    left = np.count_nonzero(wanted)

    # Known arrivals at one place and moment come in together, like the passengers of a flight.
    known = pd.DataFrame({"place": place, "due": rows.due, "search": search, "n": rows.n_flights})[~asked]
    aboard, known_to, known_due = {}, [], []
    for i, ((to, due), group) in enumerate(known.groupby(["place", "due"]), len(flights)):
        aboard[i] = np.full(len(keys), NEVER, "int32")
        np.minimum.at(aboard[i], group.search.to_numpy(), group.n.to_numpy("int32"))
        known_to.append(to)
        known_due.append(due)
    to = np.concatenate([dst, np.array(known_to, "int64")])
    due = np.concatenate([flights.due.to_numpy("int64"), np.array(known_due, "int64")])

    # Who arrives in time for a departure comes before it.
    arriving = np.flatnonzero(due + CONNECTION < end)
    moments = np.concatenate([due[arriving] + CONNECTION, flights.leaves.to_numpy("int64")])
    events = np.concatenate([arriving, -1 - np.arange(len(flights))])
    order = np.lexsort([events < 0, moments])
    fewest = np.full(shape, NEVER, "int32")
    reached, n_flights = np.full(shape, NEVER), np.full(shape, NEVER)
    visited, settled = [False] * len(airports), -NEVER
    for moment, event in zip(moments[order].tolist(), events[order].tolist()):
        if not left and moment > settled:
            break
        if event < 0:
            if visited[src[-1 - event]]:
                here = fewest[src[-1 - event]]
                aboard[-1 - event] = here + (here < NEVER)
        elif event in aboard:
            count, at = aboard.pop(event), to[event]
            better = count < fewest[at]
            if better.any():
                visited[at] = True
                first = better & wanted[at] & (reached[at] >= due[event])
                if first.any():
                    left -= np.count_nonzero(reached[at][first] == NEVER)
                    settled = moment
                    reached[at][first] = due[event]
                    n_flights[at][first] = count[first]
                np.minimum(fewest[at], count, out=fewest[at])

    def result(place, search, **values):
        return pd.DataFrame({"start": keys.start.to_numpy()[search], "day": keys.day.to_numpy()[search], "airport": airports[place], **values})

    found = np.nonzero(reached < NEVER)
    parts = [result(*found, due=reached[found], n_flights=n_flights[found])]
    still = wanted & (reached == NEVER) & (last > window)
    goes_on = still.any(axis=0)
    if goes_on.any():
        asked, here = np.nonzero(still), np.nonzero((fewest < NEVER) & goes_on)
        parts.append(result(*asked, window=window + 1, last=last[asked]))
        parts.append(result(*here, window=window + 1, due=end - CONNECTION, n_flights=fewest[here]))
        for event, count in aboard.items():
            (who,) = np.nonzero((count < fewest[to[event]]) & goes_on)
            if len(who):
                parts.append(result(np.full(len(who), to[event]), who, window=window + 1, due=due[event], n_flights=count[who]))
    columns = [c.split()[0] for c in SEARCH_ROWS.split(", ")]
    return pd.concat(parts).reindex(columns=columns).astype({c: "Int64" for c in ("window", "last", "due", "n_flights")})


def earliest_arrivals(scheduled: DataFrame, starts: DataFrame) -> DataFrame:
    """The earliest arrival from each start, and the fewest flights that reach it.

    ``scheduled`` is a :func:`timetable`; ``starts`` holds ``start`` (an airport) and ``day`` (days since
    1970), from whose midnight on one can leave, and may hold ``airport``, the one to reach; without it,
    every airport is.  Returns start, day, airport, due, n_flights; the start itself has no flights.
    Unreachable airports have no row.
    """
    scheduled = store_rows(scheduled.groupBy("src", "dst", "leaves").agg(F.min("due").alias("due")), "timetable")
    if "airport" not in starts.columns:
        airports = scheduled.select(F.explode(F.array("src", "dst")).alias("airport"))
        starts = starts.crossJoin(airports.unionByName(starts.select(F.col("start").alias("airport"))).distinct())
    starts = starts.select("start", F.col("day").cast("long"), "airport").distinct()
    size = scheduled.agg(F.count("*").alias("n"), F.min("leaves").alias("first"), F.max("leaves").alias("last")).first()
    origin = (size.first or 0) // DAY * DAY
    days = ((size["last"] or 0) - origin) // DAY + 1
    length = max(1, days * WINDOW_FLIGHTS // max(size.n, 1)) * DAY

    def window(minute):
        return F.greatest(F.floor((minute - origin) / length), F.lit(0).cast("long"))

    def sweep(key, rows, flights):
        if rows.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in SEARCH_ROWS.split(", ")])
        return sweep_window(flights, rows, key[0], origin + (key[0] + 1) * length)

    flights = scheduled.withColumn("window", window(F.col("leaves")))
    lasts = scheduled.groupBy(F.col("dst").alias("airport")).agg(window(F.max("due") + CONNECTION).alias("last"))
    asked = starts.join(lasts, "airport", "left").withColumn("window", window(F.col("day") * DAY))
    asked = asked.withColumn("last", F.greatest("last", "window"))
    begun = asked.select("window", "start", "day").distinct().withColumn("airport", F.col("start"))
    begun = begun.withColumn("due", F.col("day") * DAY - CONNECTION).withColumn("n_flights", F.lit(0))
    under_way = cut_lineage(asked.unionByName(begun, allowMissingColumns=True))
    found = under_way.where(F.lit(False))
    while not under_way.isEmpty():
        busy = flights.join(under_way.select("window").distinct(), "window", "left_semi")
        swept = under_way.groupBy("window").cogroup(busy.groupBy("window")).applyInPandas(sweep, SEARCH_ROWS)
        swept = cut_lineage(swept)
        found = found.unionByName(swept.where(F.col("window").isNull()))
        under_way = swept.where(F.col("window").isNotNull())
    return found.select("start", "day", "airport", "due", "n_flights")


def requested_arrivals(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Two rows per valid trip request: the earliest arrival of each leg, null where none is possible.

    ``flights`` are cleaned flights with both scheduled times.  A leg between equal airports has no journey.
    """
    asked = trips.parse_trip_requests(requests).where(F.col("status") == "ok")
    legs = [
        F.struct(F.lit(n).alias("leg"), F.col(a).alias("start"), F.col(b).alias("airport"), F.unix_date(on).cast("long").alias("day"))
        for n, a, b, on in ((1, "x", "y", "first_date"), (2, "y", "z", "second_date"))
    ]
    legs = asked.select("request_id", F.inline(F.array(*legs)))
    apart = F.col("start") != F.col("airport")
    found = earliest_arrivals(timetable(flights), legs.where(apart)).where(apart)
    minute = F.col("due") % DAY
    return legs.join(found, ["start", "day", "airport"], "left").select(
        "request_id",
        "leg",
        F.date_from_unix_date(F.floor(F.col("due") / DAY).cast("int")).alias("arrival_date"),
        F.when(F.col("due").isNotNull(), F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)).alias("arrival_time"),
        "n_flights",
    )
