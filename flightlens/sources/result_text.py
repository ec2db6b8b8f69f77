"""Key-tab-value text result files: typed import and ordered export.

A result line holds key fields joined by single spaces, one tab, then value
fields joined by single spaces; there is no header.  Six kinds exist, named
by the folder before the file name:

==========================  ==================================  ===========================
kind                        key                                 value
==========================  ==================================  ===========================
airport_counts              airport (three characters)          count (integer)
carrier_arrival             carrier (the whole key)             mean arrival delay
origin_carrier_departure    origin, carrier (the rest)          mean departure delay
route_departure             origin, dest (may be empty)         mean departure delay
route_carrier_arrival       origin, dest, carrier (the rest)    mean arrival delay
best_legs                   origin, dest, AM/PM, yyyy-MM-dd     carrier, flight, HH:mm, delay
==========================  ==================================  ===========================

Carrier codes may hold a space (``AB (1)``), so a carrier takes "the rest"
of its key, and in best legs every value field but the last three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators.ranking import dense_positions

# A decimal number as written in result files, exponent allowed.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[0-9]+\z"
KINDS = [
    "airport_counts",
    "carrier_arrival",
    "origin_carrier_departure",
    "route_departure",
    "route_carrier_arrival",
    "best_legs",
]
IMPORTED_COLUMNS = [
    "source",
    "line_no",
    "kind",
    "origin",
    "dest",
    "carrier",
    "am_pm",
    "flight_date",
    "flight_num",
    "departure_time",
    "value",
]


def _rest(arr: Column, start: int, drop_last: int = 0) -> Column:
    """Elements from ``start`` (0-based) to the end less ``drop_last``, joined by spaces."""
    length = F.size(arr) - F.lit(start + drop_last)
    return F.array_join(F.slice(arr, start + 1, length), " ")


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Every result line with its typed fields and a ``valid`` flag.

    Columns: source, line_no, line, kind, origin, dest, carrier, am_pm,
    flight_date, flight_num, departure_time, value, valid.
    """
    parts = F.split(F.col("line"), "\t", -1)
    kf = F.split(F.get(parts, 0), " ", -1)
    vf = F.split(F.get(parts, 1), " ", -1)
    one_tab = F.size(parts) == 2
    nk = F.size(kf)
    nv = F.size(vf)
    k0, k1, k2, k3 = (F.get(kf, i) for i in range(4))
    single_value = F.get(vf, 0)
    decimal_value = F.when((nv == 1) & single_value.rlike(DECIMAL_PATTERN), single_value.cast("double"))
    kind = F.substring_index(F.col("source"), "/", 1)

    def by_kind(**per_kind) -> Column:
        expr = None
        for k, v in per_kind.items():
            expr = F.when(kind == k, v) if expr is None else expr.when(kind == k, v)
        return expr

    last = F.get(vf, nv - 1)
    best_date = F.when(k3.rlike(fields.ISO_DATE_PATTERN), F.try_to_date(k3, "yyyy-MM-dd"))
    parsed = lines.select(
        "source",
        "line_no",
        "line",
        kind.alias("kind"),
        one_tab.alias("one_tab"),
        by_kind(
            airport_counts=k0,
            origin_carrier_departure=k0,
            route_departure=k0,
            route_carrier_arrival=k0,
            best_legs=k0,
        ).alias("origin"),
        by_kind(route_departure=k1, route_carrier_arrival=k1, best_legs=k1).alias("dest"),
        by_kind(
            carrier_arrival=F.get(parts, 0),
            origin_carrier_departure=_rest(kf, 1),
            route_carrier_arrival=_rest(kf, 2),
            best_legs=_rest(vf, 0, drop_last=3),
        ).alias("carrier"),
        by_kind(best_legs=k2).alias("am_pm"),
        by_kind(best_legs=best_date).alias("flight_date"),
        by_kind(best_legs=F.get(vf, nv - 3)).alias("flight_num"),
        by_kind(best_legs=F.get(vf, nv - 2)).alias("departure_time"),
        by_kind(
            airport_counts=F.when((nv == 1) & single_value.rlike(INTEGER_PATTERN), single_value.cast("double")),
            carrier_arrival=decimal_value,
            origin_carrier_departure=decimal_value,
            route_departure=decimal_value,
            route_carrier_arrival=decimal_value,
            best_legs=F.when(last.rlike(DECIMAL_PATTERN), last.cast("double")),
        ).alias("value"),
        by_kind(
            airport_counts=(nk == 1) & fields.is_airport_code(k0),
            carrier_arrival=F.lit(True),
            origin_carrier_departure=nk >= 2,
            route_departure=nk == 2,
            route_carrier_arrival=nk >= 3,
            best_legs=(nk == 4)
            & fields.is_airport_code(k0)
            & fields.is_airport_code(k1)
            & k2.isin("AM", "PM")
            & best_date.isNotNull()
            & (nv >= 4),
        ).alias("shape_ok"),
    )
    valid = F.col("one_tab") & F.coalesce(F.col("shape_ok"), F.lit(False)) & F.col("value").isNotNull()
    return parsed.withColumn("valid", valid).drop("one_tab", "shape_ok")


def import_result_text(lines: DataFrame) -> DataFrame:
    """Valid result lines of all six kinds as one typed table."""
    return parse_result_lines(lines).where("valid").select(*IMPORTED_COLUMNS)


def result_text_rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail to parse, with source and line number, for quarantine."""
    return parse_result_lines(lines).where(~F.col("valid")).select("source", "line_no", "line")


def result_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Key-tab-value lines in key order, numbered from 1.

    Doubles are written with Spark's string form, which reads back as the
    same double.  Numbering uses a distributed sort (see
    :func:`flightlens.operators.ranking.dense_positions`).
    """
    text = F.concat(
        fields.compound_key(*[F.col(k).cast("string") for k in keys]),
        F.lit("\t"),
        fields.compound_key(*[F.col(v).cast("string") for v in values]),
    )
    keyed = df.select(*[F.col(k) for k in keys], text.alias("line"))
    numbered = dense_positions(keyed, list(keys), "line_no")
    return numbered.select("line_no", "line")


def write_result_text(df: DataFrame, keys: Sequence[str], values: Sequence[str], path: str) -> None:
    """Write key-tab-value lines, sorted by key, as text into a new folder."""
    text = F.concat(
        fields.compound_key(*[F.col(k).cast("string") for k in keys]),
        F.lit("\t"),
        fields.compound_key(*[F.col(v).cast("string") for v in values]),
    )
    df.orderBy(*keys).select(text.alias("value")).write.mode("errorifexists").text(path)
