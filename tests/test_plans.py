"""Physical plans: pushed filters, pruned columns, per-group limits, no Python in core questions."""

import contextlib
import io
import re

import pytest

from flightlens.plans import flights, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize(
    "name",
    [
        "top_airports",
        "top_carriers_by_arrival_delay",
        "top_carriers_by_origin",
        "top_destinations_by_origin",
        "top_carriers_by_route",
        "best_flights",
        "route_delay_rollup",
    ],
)
def test_core_questions_stay_in_the_jvm(spark, sf001, name):
    fn = getattr(flights, name, None) or getattr(reports, name)
    plan = _plan(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_operators(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(flights.top_airports(spark, sf001))
    assert "WindowGroupLimit" in _plan(flights.top_carriers_by_origin(spark, sf001))
    assert "WindowGroupLimit" in _plan(flights.top_carriers_by_route(spark, sf001))


def test_columns_are_pruned_at_the_scan(spark, sf001):
    (schema,) = _read_schemas(_plan(flights.top_airports(spark, sf001)))
    assert "dep_delay" not in schema and "crs_dep_time" not in schema and "tail_num" not in schema
    assert "arr_delay" in schema
    (schema,) = _read_schemas(_plan(flights.best_flights(spark, sf001)))
    assert "crs_dep_time" in schema and "dep_delay" not in schema


def test_filters_reach_the_scan(spark, sf001):
    from flightlens.operators.trips import in_year

    plan = _plan(flights.best_flights(spark, sf001).where(in_year("flight_date", 2008)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(flight_date,2008-01-01\)", plan)
    lookup = reports.lookup_best_flight(spark, sf001, "AAA", "BBB", "2008-02-28", "AM")
    plan = _plan(lookup)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(origin,AAA\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(flight_date,2008-02-28\)", plan)


def test_cleaning_collapses_versions_before_the_shuffle(spark, sf001):
    plan = _plan(flights.clean_flight_records(spark, sf001), "simple")
    assert "partial_max" in plan
