"""Earliest arrivals equal a plain search over the same flights."""

import datetime as dt
import random
from pathlib import Path

import pytest

from flightlens.plans import flights as plans
from flightlens.operators import journeys
from flightlens.session import checkpoint_dir

MIDNIGHT = dt.datetime(1970, 1, 1)


def search(scheduled, start, day):
    """Earliest arrival and fewest flights per airport, one flight more at a time."""
    best = {start: (day * 1440 - 30, 0)}
    while True:
        found = dict(best)
        for src, dst, leaves, due in scheduled:
            if src in best and leaves >= best[src][0] + 30 and due < found.get(dst, (float("inf"),))[0]:
                found[dst] = (due, best[src][1] + 1)
        if found == best:
            return best
        # An arrival found in this step uses one flight more than the step before.
        best = found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_leg_equals_a_plain_search(spark, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    cleaned = plans.cleaned(spark, data_dir, ("crs_dep_time", "crs_arr_time"))
    scheduled = [tuple(r) for r in journeys.timetable(cleaned).where("leaves >= 13879 * 1440").collect()]
    asked = plans.parse_trip_requests(spark, data_dir).where("status = 'ok'").collect()
    legs = {(r.request_id, 1): (r.x, r.y, r.first_date) for r in asked} | {(r.request_id, 2): (r.y, r.z, r.second_date) for r in asked}
    expected, searched = {}, {}
    for key, (a, b, date) in legs.items():
        day = (date - MIDNIGHT.date()).days
        if (a, day) not in searched:
            searched[a, day] = search(scheduled, a, day)
        due, n = searched[a, day].get(b, (None, None)) if a != b else (None, None)
        at = None if due is None else MIDNIGHT + dt.timedelta(minutes=due)
        expected[key] = (at and at.date(), at and at.strftime("%H:%M"), n)
    rows = plans.earliest_arrivals(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {(r.request_id, r.leg): (r.arrival_date, r.arrival_time, r.n_flights) for r in rows} == expected


def test_connections_midnight_and_fewest_flights(spark):
    day = dt.date(2008, 3, 1)
    flights = [
        ("AAA", "BBB", day, "0900", "1000"),
        ("BBB", "CCC", day, "1029", "1100"),  # a minute too early to connect
        ("BBB", "CCC", day, "1030", "1300"),
        ("AAA", "DDD", day, "0000", "1000"),
        ("DDD", "EEE", day, "1030", "1100"),
        ("EEE", "CCC", day, "1200", "1300"),  # due at the same time, but a flight more
        ("CCC", "FFF", day, "2300", "2400"),
        ("FFF", "GGG", day + dt.timedelta(9), "2400", "0100"),
        ("GGG", "HHH", day, "0800", None),
    ]
    scheduled = journeys.timetable(
        spark.createDataFrame(flights, "origin string, dest string, flight_date date, crs_dep_time string, crs_arr_time string")
    )
    starts = spark.createDataFrame([("AAA", (day - MIDNIGHT.date()).days)], "start string, day long")
    midnight = (day - MIDNIGHT.date()).days * 1440
    got = {r.airport: (r.due - midnight, r.n_flights) for r in journeys.earliest_arrivals(scheduled, starts).collect()}
    assert got["CCC"] == (780, 2) and got["FFF"] == (1440, 3) and got["GGG"] == (10 * 1440 + 60, 4) and "HHH" not in got
    assert journeys.earliest_arrivals(scheduled, starts.limit(0)).count() == 0


def test_searches_go_on_from_window_to_window(spark, monkeypatch):
    rng = random.Random(5)
    rows = set()
    for _ in range(700):
        leaves = rng.randrange(40 * 1440)
        # Many connect with no minute to spare, and some cross midnight.
        rows.add((*rng.sample("ABCDEFGHIJKLMNOP", 2), leaves // 30 * 30, leaves // 30 * 30 + rng.choice([0, 30, 60, 300, 1400])))
    starts = [(a, day) for a in "ABCQ" for day in (-3, 0, 7, 38, 60)]
    scheduled = spark.createDataFrame(sorted(rows), "src string, dst string, leaves long, due long")
    expected = {(a, day, to): found for a, day in starts for to, found in search(sorted(rows), a, day).items()}
    for size in (150, 100_000):
        monkeypatch.setattr(journeys, "WINDOW_FLIGHTS", size)
        found = journeys.earliest_arrivals(scheduled, spark.createDataFrame(starts, "start string, day long")).collect()
        assert {(r.start, r.day, r.airport): (r.due, r.n_flights) for r in found} == expected
        assert len(found) == len(expected)


def test_rows_kept_grow_with_the_flights_and_searches(spark):
    """A traveller who waits for weeks takes no row per route and day."""
    names = [f"{i:03d}" for i in range(60)]
    flights = [(a, b, day * 1440 + 600, day * 1440 + 700) for day in (0, 900) for a in names for b in names if a != b]
    scheduled = spark.createDataFrame(flights, "src string, dst string, leaves long, due long")
    starts = spark.createDataFrame([("000", 1, "001")], "start string, day long, airport string")
    before = stored_bytes(spark)
    assert [tuple(r) for r in journeys.earliest_arrivals(scheduled, starts).collect()] == [("000", 1, "001", 900 * 1440 + 700, 1)]
    assert stored_bytes(spark) - before < 1_000_000


def stored_bytes(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
