"""Connections, rivals, service periods and cleaned CSV files on hand-written rows."""

import datetime as dt
import glob

from flightlens.operators import carriers, connections
from flightlens.plans import ingest
from flightlens.sources import csv_members

FLIGHT = (
    "flight_date date, carrier string, origin string, dest string, crs_dep_time string, crs_arr_time string, "
    "dep_delay double, arr_delay double"
)
D = dt.date(2008, 1, 31)
NEXT = dt.date(2008, 2, 1)


def test_connections_reach_past_midnight_and_break_only_when_left_behind(spark):
    flights = spark.createDataFrame(
        [
            (D, "C1", "AAA", "HUB", "2200", "2400", 0.0, 30.0),  # due at the end of the day, arrives 00:30
            (NEXT, "C1", "HUB", "BBB", "0030", "0100", 0.0, 0.0),  # leaves in that minute: reached
            (NEXT, "C1", "HUB", "CCC", "0029", "0100", 0.0, 0.0),  # 29 minutes: no connection
            (NEXT, "C1", "HUB", "DDD", "0300", "0400", -151.0, 0.0),  # 180 minutes, left 00:29: missed
            (NEXT, "C1", "HUB", "EEE", "0301", "0400", 0.0, 0.0),  # 181 minutes: no connection
            (NEXT, "C2", "HUB", "FFF", "0100", "0200", 0.0, 0.0),  # another carrier
            (NEXT, "C1", "HUB", "GGG", "0100", "0200", None, 0.0),  # no departure delay
        ],
        FLIGHT,
    )
    assert [tuple(r) for r in connections.missed_connections(flights).collect()] == [("HUB", "C1", 2, 1, 0.5)]


def test_late_arrivals_carry_over_by_the_slope_over_days(spark):
    rows = []
    for day, late in ((D, 10.0), (NEXT, 30.0)):
        rows.append((day, "C1", "AAA", "HUB", "0700", "0800", 0.0, late))
        rows.append((day, "C1", "HUB", "BBB", "0900", "1000", late / 2 + 1, 0.0))
        rows.append((day, "C1", "HUB", "BBB", "0800", "0900", 99.0, 0.0))  # same hour as the arrival: not later
    got = connections.hub_delay_propagation(spark.createDataFrame(rows, FLIGHT)).where("hub = 'HUB'").collect()
    assert len(got) == 1
    assert (got[0].hour, got[0].n_days, got[0].avg_arr_delay, got[0].avg_dep_delay) == (9, 2, 20.0, 11.0)
    assert abs(got[0].carry_over - 0.5) < 1e-12 and abs(got[0].correlation - 1) < 1e-12


def test_rivals_and_service_periods(spark):
    days = [dt.date(2007, 11, 3), dt.date(2007, 12, 3), dt.date(2008, 1, 9), dt.date(2008, 4, 1)]
    rows = [(d, "C1", "AAA", "BBB", "0700", "0800", 0.0, 4.0) for d in days]
    rows.append((days[0], "C2", "AAA", "BBB", "0700", "0800", 0.0, 1.0))
    flights = spark.createDataFrame(rows, FLIGHT)
    like = {r.carrier: tuple(r)[1:] for r in carriers.delay_like_for_like(flights).collect()}
    assert like == {"C1": (4, 4.0, 1, 3.0), "C2": (1, 1.0, 1, -3.0)}
    periods = carriers.route_service_periods(flights).where("carrier = 'C1'").orderBy("first_month").collect()
    assert [tuple(r)[3:] for r in periods] == [
        (dt.date(2007, 11, 1), dt.date(2008, 1, 1), 3, 3, None, False),
        (dt.date(2008, 4, 1), dt.date(2008, 4, 1), 1, 1, 2, True),
    ]


def test_cleaned_csv_files_keep_every_text(spark, tmp_path):
    # Made-up member: its header lacks most names and holds a column beyond the layout.
    lines = [
        '"FlightDate","Extra","UniqueCarrier","OriginCityName","TailNum","ArrDelay"',
        '2008-01-31,x,"C1"," A ""quoted"", city\\ ",,5.00',
        '2007-01-31,x,"C2","",  N1 ,-1.00',
        '2007-01-31,x,"C3","",N1,NA',
    ]
    table = spark.createDataFrame(
        [("a.zip", "m.csv", i + 1, line) for i, line in enumerate(lines)],
        "archive string, member string, line_no int, line string",
    )
    out = str(tmp_path / "csv")
    csv_members.write_named_columns(table, out)
    back = csv_members.read_named_columns(spark, out).orderBy("line_no").collect()
    assert [(r.line_no, r.flight_year, r.UniqueCarrier, r.OriginCityName, r.TailNum, r.Dest) for r in back] == [
        (2, 2008, "C1", ' A "quoted", city\\ ', "", None),
        (3, 2007, "C2", "", "  N1 ", None),
    ]
    for name in glob.glob(f"{out}/flight_year=*/*.csv"):
        with open(name) as f:
            assert f.readline().strip() == ",".join(["archive", "member", "line_no", *csv_members.LAYOUT_COLUMNS])


def test_cleaned_csv_has_the_ingested_lines(spark, odd_dir, tmp_path):
    out = ingest.export_cleaned_csv(spark, odd_dir, str(tmp_path / "csv"))
    written = csv_members.named_columns(ingest.csv_lines(spark, odd_dir)).drop("flight_year")
    assert out.columns == written.columns and len(out.columns) == 58
    assert out.exceptAll(written).isEmpty() and written.exceptAll(out).isEmpty()
    keys = ingest.ingest_monthly_csv(spark, odd_dir).select(ingest.LINE_KEY)
    assert keys.exceptAll(out.select(ingest.LINE_KEY)).isEmpty() and keys.count() == out.count()
