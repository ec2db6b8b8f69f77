"""Feed quality: format rules, odd airport codes and counts through cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.sources.feed import FLIGHT_KEY, dedupe_records

SPAN_START = dt.date(2006, 1, 1)
SPAN_END = dt.date(2008, 12, 31)


def validate_flight_fields(records: DataFrame) -> DataFrame:
    """Records that break at least one format rule, with the rule names.

    Rules: bad_origin, bad_dest (not three characters), bad_crs_dep_time,
    bad_dep_delay, bad_arr_delay (text present but not a number),
    self_route, out_of_span (outside 2006-2008).
    """
    recs = dedupe_records(records)

    def bad_delay(c: str):
        return F.col(c).isNotNull() & ~F.coalesce(fields.is_number_text(c), F.lit(False))

    rules = {
        "bad_arr_delay": bad_delay("arr_delay"),
        "bad_crs_dep_time": fields.pad_clock("crs_dep_time").isNull(),
        "bad_dep_delay": bad_delay("dep_delay"),
        "bad_dest": ~F.coalesce(fields.is_airport_code("dest"), F.lit(False)),
        "bad_origin": ~F.coalesce(fields.is_airport_code("origin"), F.lit(False)),
        "out_of_span": ~F.coalesce(
            (F.col("flight_date") >= F.lit(SPAN_START)) & (F.col("flight_date") <= F.lit(SPAN_END)), F.lit(False)
        ),
        "self_route": F.coalesce(F.col("origin") == F.col("dest"), F.lit(False)),
    }
    names = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]),
        lambda x: x.isNotNull(),
    )
    flagged = recs.select("record_id", names.alias("rules"))
    return flagged.where(F.size("rules") > 0).withColumn("n_rules", F.size("rules").cast("int"))


def invalid_airport_codes(flights: DataFrame) -> DataFrame:
    """Codes that are not three characters long, per side, with their flight counts."""
    ends = flights.select(
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("side"), F.col("origin").alias("code")),
                F.struct(F.lit("dest").alias("side"), F.col("dest").alias("code")),
            )
        ).alias("e")
    ).select("e.side", "e.code")
    return (
        ends.where(~F.coalesce(fields.is_airport_code("code"), F.lit(False)))
        .groupBy("side", "code")
        .agg(F.count("*").alias("n_flights"))
    )


def counts_through_cleaning(records: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Per year of flight_date: stored rows, distinct records, distinct flights, cleaned flights.

    Staged aggregations instead of several distinct counts: first per
    (flight, record), then per flight, then per year, each with a partial
    step, so a record repeated many times never reaches one task as rows.
    """
    per_record = records.groupBy(*FLIGHT_KEY, "record_id").agg(F.count("*").alias("n_rows"))
    per_flight = per_record.groupBy(*FLIGHT_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_records")
    )
    per_year = per_flight.groupBy(F.year("flight_date").alias("year")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_flights"),
    )
    if cleaned is None:
        return per_year
    kept = cleaned.groupBy("year").agg(F.count("*").alias("n_cleaned"))
    return per_year.join(kept, "year", "left").select(
        "year", "n_rows", "n_records", "n_flights", F.coalesce("n_cleaned", F.lit(0)).alias("n_cleaned")
    )


def load_lag_by_month(records: DataFrame) -> DataFrame:
    """Per flight month: records, flights, corrections and the load-time span."""
    per_record = records.groupBy(*FLIGHT_KEY, "record_id").agg(F.min("loaded_at").alias("loaded_at"))
    per_flight = per_record.groupBy(*FLIGHT_KEY).agg(
        F.count("*").alias("n_records"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        per_flight.groupBy(
            F.year("flight_date").alias("year"), F.month("flight_date").alias("month")
        )
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_flights"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .select(
            "year",
            "month",
            "n_records",
            "n_flights",
            (F.col("n_records") - F.col("n_flights")).alias("n_corrections"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def normalize_departure_times(records: DataFrame) -> DataFrame:
    """Per record: padded time, half-day, clock text and minute of day."""
    recs = records.dropDuplicates(["record_id"]).select("record_id", "crs_dep_time")
    hhmm = fields.pad_clock("crs_dep_time")
    return recs.select(
        "record_id",
        hhmm.alias("hhmm"),
        fields.half_day(hhmm).alias("half_day"),
        fields.format_clock(hhmm).alias("clock"),
        fields.minute_of_day(hhmm).alias("minute_of_day"),
    )
