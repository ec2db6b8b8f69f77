"""Ten hand-written flights with known answers for every ranking and trip question."""

import datetime as dt
from fractions import Fraction

import pytest

from flightlens.plans import flights as q
from flightlens.sources.feed import RECORD_COLUMNS

# Invented flights: (date, carrier, flight, origin, dest, scheduled time, dep delay, arr delay).
FLIGHTS = [
    ("2008-02-28", "C1", "10", "AAA", "BBB", "0700", "0.00", "-5.00"),  # 1 wins a tie by leaving earlier
    ("2008-02-28", "C2", "20", "AAA", "BBB", "1159", "4.00", "-5.00"),  # 2 last AM minute
    ("2008-02-28", "C1", "11", "AAA", "BBB", "1200", "2.00", "-20.00"),  # 3 noon cannot be a first leg
    ("2008-03-01", "QQ (1)", "30", "BBB", "CCC", "1200", "10.00", "3.00"),  # 4 two days on, over the leap day
    ("2008-03-01", "C2", "21", "BBB", "CCC", "2400", None, "8.00"),  # 5 2400 is PM; no departure delay
    ("2008-03-01", "C1", "12", "BBB", "AAA", "1800", "-3.00", "-2.00"),  # 6 round trip
    ("2008-02-29", "C1", "13", "BBB", "CCC", "1500", "1.00", "-30.00"),  # 7 only one day on
    ("2008-02-28", "C2", "22", "AAA", "BBB", "0600", "90.00", None),  # 8 dropped from every result
    ("2008-12-30", "C1", "14", "AAA", "BBB", "0800", "6.00", "7.00"),  # 9 its second leg is next year
    ("2009-01-01", "C2", "23", "BBB", "CCC", "1300", "5.00", "0.00"),  # 10 outside 2008
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    rows = []
    for i, (d, c, n, o, de, t, dd, ad) in enumerate(FLIGHTS, start=1):
        rows.append(
            dict(record_id=i, loaded_at=dt.datetime(2009, 2, 1), flight_date=dt.date.fromisoformat(d),
                 carrier=c, tail_num=None, flight_num=n, origin=o, origin_city_name="X, XX", origin_state="XX",
                 dest=de, dest_city_name="Y, YY", dest_state="YY", crs_dep_time=t, dep_time=None,
                 dep_delay=dd, crs_arr_time="0000", arr_time=None, arr_delay=ad,
                 cancelled=0, cancellation_code=None, diverted=0, distance=100.0)
        )
    schema = (
        "record_id long, loaded_at timestamp, flight_date date, carrier string, tail_num string, "
        "flight_num string, origin string, origin_city_name string, origin_state string, dest string, "
        "dest_city_name string, dest_state string, crs_dep_time string, dep_time string, dep_delay string, "
        "crs_arr_time string, arr_time string, arr_delay string, cancelled int, cancellation_code string, "
        "diverted int, distance double"
    )
    spark.createDataFrame([tuple(r[c] for c in RECORD_COLUMNS) for r in rows], schema).coalesce(1).write.parquet(
        str(folder / "flight_records.parquet")
    )
    spark.createDataFrame(
        [(1, dt.datetime(2008, 1, 1), " aaa", "BBB ", "ccc", "28/02/2008"),
         (2, dt.datetime(2008, 1, 1), "AAA", "BBB", "CCC", "27/02/2008")],
        "request_id long, requested_at timestamp, from_airport string, via_airport string, to_airport string, "
        "first_day string",
    ).coalesce(1).write.parquet(str(folder / "trip_requests.parquet"))
    return str(folder)


def _close(a, b):
    return abs(Fraction(a).limit_denominator(1000) - b) < Fraction(1, 10**6)


def test_rankings(spark, data_dir):
    assert [(r.airport, r.n_flights) for r in q.top_airports(spark, data_dir).collect()] == [
        ("BBB", 9), ("AAA", 5), ("CCC", 4)
    ]
    got = [(r.carrier, r.avg_arr_delay) for r in q.top_carriers_by_arrival_delay(spark, data_dir).collect()]
    assert got == [("C1", -10.0), ("C2", 1.0), ("QQ (1)", 3.0)]
    w1 = [(r.origin, r.rank, r.carrier, r.avg_dep_delay)
          for r in q.top_carriers_by_origin(spark, data_dir).orderBy("origin", "rank").collect()]
    assert [(o, k, c) for o, k, c, _ in w1] == [
        ("AAA", 1, "C1"), ("AAA", 2, "C2"), ("BBB", 1, "C1"), ("BBB", 2, "C2"), ("BBB", 3, "QQ (1)")
    ]
    assert _close(w1[0][3], Fraction(8, 3)) and w1[1][3] == 4.0 and w1[2][3] == -1.0
    w2 = [(r.origin, r.dest, r.avg_dep_delay)
          for r in q.top_destinations_by_origin(spark, data_dir).orderBy("origin", "rank").collect()]
    assert w2[0] == ("AAA", "BBB", 3.0) and w2[1] == ("BBB", "AAA", -3.0)
    assert w2[2][1] == "CCC" and _close(w2[2][2], Fraction(16, 3))
    w3 = [(r.origin, r.dest, r.carrier, r.avg_arr_delay)
          for r in q.top_carriers_by_route(spark, data_dir).orderBy("origin", "dest", "rank").collect()]
    assert w3 == [
        ("AAA", "BBB", "C1", -6.0), ("AAA", "BBB", "C2", -5.0), ("BBB", "AAA", "C1", -2.0),
        ("BBB", "CCC", "C1", -30.0), ("BBB", "CCC", "QQ (1)", 3.0), ("BBB", "CCC", "C2", 4.0),
    ]


def test_best_flights_and_trips(spark, data_dir):
    best = {(r.carrier, r.flight_num) for r in q.best_flights(spark, data_dir).collect()}
    assert best == {("C1", "10"), ("C1", "11"), ("QQ (1)", "30"), ("C1", "12"), ("C1", "13"), ("C1", "14"),
                    ("C2", "23")}
    trips = {(r.leg1_flight_num, r.leg2_flight_num) for r in q.two_leg_trips(spark, data_dir).collect()}
    assert trips == {("10", "30"), ("10", "12")}
    planned = q.plan_trips(spark, data_dir).collect()
    assert [(r.request_id, r.leg1_flight_num, r.leg2_flight_num, r.leg2_date) for r in planned] == [
        (1, "10", "30", dt.date(2008, 3, 1))
    ]
    text = sorted((r.leg, r.sentence) for r in q.trip_itinerary_text(spark, data_dir).collect())
    assert text == [(1, "AAA - BBB : C1 10 at 07:00, delay: -5.00"), (2, "BBB - CCC : QQ (1) 30 at 12:00, delay: 3.00")]
    missing = {r.request_id: r.reason for r in q.unanswered_trip_requests(spark, data_dir).collect()}
    assert missing == {2: "no_first_leg"}
    hubs = [(r.y, r.n_trips, r.n_origins, r.n_destinations) for r in q.hub_connection_counts(spark, data_dir).collect()]
    assert hubs == [("BBB", 2, 1, 2)]
