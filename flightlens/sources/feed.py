"""The typed flight feed: repeats, versions and the cleaned flight table.

The feed delivers one row per version of a scheduled flight.  Exact repeats
share a ``record_id``; a correction is a later version of the same flight
(same :data:`FLIGHT_KEY`) with a new ``record_id`` and a later ``loaded_at``.
Every analysis starts from the *cleaned flights*: the current version of each
flight, kept only when it carries a numeric arrival delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import fields

FLIGHT_KEY = ["flight_date", "carrier", "flight_num", "origin", "dest"]

CLEANED_COLUMNS = [
    "record_id",
    "flight_date",
    "year",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_delay",
    "arr_delay",
]

RECORD_COLUMNS = [
    "record_id",
    "loaded_at",
    "flight_date",
    "carrier",
    "tail_num",
    "flight_num",
    "origin",
    "origin_city_name",
    "origin_state",
    "dest",
    "dest_city_name",
    "dest_state",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "distance",
]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies of a record are identical rows.

    Planned as a hash aggregate with a map-side partial step, so a record
    delivered many times collapses inside each task before the shuffle.
    """
    return records.dropDuplicates(["record_id"]).select(*RECORD_COLUMNS)


def current_versions(records: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of every flight: largest ``loaded_at``, then ``record_id``.

    One aggregation keyed by the flight: ``max`` over a struct led by the
    version order picks the winner, and partial aggregation collapses repeats
    and older versions before the shuffle.  ``columns`` are carried along.
    The aggregation sorts its rows; a hash of the key comes first, because
    numbers that hardly repeat sort much faster than the key's own columns.
    """
    carried = [c for c in columns if c not in FLIGHT_KEY and c not in ("loaded_at", "record_id")]
    latest = F.max(F.struct("loaded_at", "record_id", *carried)).alias("v")
    return records.groupBy(F.xxhash64(*FLIGHT_KEY), *FLIGHT_KEY).agg(latest).select(
        *FLIGHT_KEY,
        F.col("v.loaded_at").alias("loaded_at"),
        F.col("v.record_id").alias("record_id"),
        *[F.col(f"v.{c}").alias(c) for c in carried],
    )


OPTIONAL_COLUMNS = ("crs_dep_time", "dep_delay")
CARRIED_COLUMNS = (*OPTIONAL_COLUMNS, "crs_arr_time")


def clean_flights(records: DataFrame, carry: tuple[str, ...] = OPTIONAL_COLUMNS) -> DataFrame:
    """The cleaned flights: one typed row per current flight with an arrival delay.

    Columns: record_id, flight_date, year, carrier, flight_num, origin, dest,
    crs_dep_time (padded ``HHmm`` or null), dep_delay, arr_delay.

    ``carry`` names the optional columns to keep (crs_dep_time, dep_delay;
    crs_arr_time, padded alike, only on request).
    The version choice is one aggregation over a struct, which the optimizer
    cannot prune, so a question that needs neither passes ``carry=()`` and
    shuffles only keys, ids and arrival delays.
    """
    carry = tuple(c for c in CARRIED_COLUMNS if c in carry)
    latest = current_versions(records, [*carry, "arr_delay"])
    extras = {
        "crs_dep_time": fields.pad_clock("crs_dep_time").alias("crs_dep_time"),
        "dep_delay": fields.parse_number("dep_delay").alias("dep_delay"),
        "crs_arr_time": fields.pad_clock("crs_arr_time").alias("crs_arr_time"),
    }
    return (
        latest.withColumn("arr_delay", fields.parse_number("arr_delay"))
        .where(F.col("arr_delay").isNotNull())
        .select(
            "record_id",
            "flight_date",
            F.year("flight_date").alias("year"),
            "carrier",
            "flight_num",
            "origin",
            "dest",
            *[extras[c] for c in carry],
            "arr_delay",
        )
    )


def version_history(records: DataFrame) -> DataFrame:
    """Every version of every flight with the time span in which it was the current one.

    Versions of a flight follow each other by ``loaded_at``, then
    ``record_id``.  The versions current at a moment T are those with
    ``valid_from`` at or before T and ``valid_to`` null or after T.

    The rows are dealt out by flight once; removing repeats and ordering the
    versions both happen inside that partitioning.
    """
    versions = (
        records.select(*FLIGHT_KEY, "record_id", "loaded_at", "dep_delay", "arr_delay", "cancelled", "diverted")
        .repartition(*FLIGHT_KEY)
        .dropDuplicates([*FLIGHT_KEY, "record_id"])
    )
    flight = Window.partitionBy(*FLIGHT_KEY).orderBy("loaded_at", "record_id")
    delay = fields.parse_number("arr_delay")
    # The next version exists when its record_id does, whatever its other fields.
    return versions.select(
        "record_id",
        *FLIGHT_KEY,
        F.row_number().over(flight).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(flight).alias("valid_to"),
        F.lead("record_id").over(flight).isNull().alias("is_current"),
        "dep_delay",
        "arr_delay",
        "cancelled",
        "diverted",
        (delay - F.lag(delay).over(flight)).alias("arr_delay_change"),
    )


def cleaning_report(records: DataFrame) -> DataFrame:
    """Counts of the cleaning steps in one row.

    Columns: n_read (stored rows), n_exact_repeats (rows beyond the first of
    each record_id), n_superseded (distinct records replaced by a later
    version), n_missing_arrival (current flights without a numeric arrival
    delay), n_cleaned.
    """
    per_flight = records.groupBy(*FLIGHT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        F.max(F.struct("loaded_at", "record_id", "arr_delay")).alias("v"),
    )
    kept = fields.parse_number(F.col("v.arr_delay")).isNotNull()
    return per_flight.agg(
        F.sum("n_rows").alias("n_read"),
        (F.sum("n_rows") - F.sum("n_records")).alias("n_exact_repeats"),
        (F.sum("n_records") - F.count("*")).alias("n_superseded"),
        F.count_if(~kept).alias("n_missing_arrival"),
        F.count_if(kept).alias("n_cleaned"),
    )


def write_cleaned(cleaned: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write cleaned flights partitioned by year into a new folder."""
    (
        cleaned.sortWithinPartitions("year", "flight_date", "origin")
        .write.mode("errorifexists")
        .partitionBy("year")
        .format(fmt)
        .save(path)
    )
