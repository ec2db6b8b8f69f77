"""The current version of every flight, kept as a keyed table fed by daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.plans.flights import records
from flightlens.sources import feed
from flightlens.sources.tables import KeyedTable

CURRENT_COLUMNS = [
    *feed.FLIGHT_KEY,
    "record_id",
    "loaded_at",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "diverted",
]
# Versions compete by load time, then by record id.
VERSION_ORDER = ["loaded_at", "record_id"]


def current_flights(all_records: DataFrame) -> DataFrame:
    """The winning version of every flight key, all versions taking part."""
    return feed.current_versions(all_records, ["dep_delay", "arr_delay", "cancelled", "diverted"]).select(
        *CURRENT_COLUMNS
    )


def merge_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every flight over the whole feed.

    This is the state :func:`run_merge_corrections` converges to after
    applying every daily load; it is computed here in one aggregation.
    """
    return current_flights(records(spark, data_dir))


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("flight_month", (F.year("flight_date") * 100 + F.month("flight_date")).cast("int"))


def _utc_day(ts):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _day_range(day: str):
    """loaded_at bounds of one UTC day, as absolute instants the scan can use."""
    import datetime as dt

    start = (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * 86400
    return F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(start + 86400))


def run_merge_corrections(
    spark: SparkSession, all_records: DataFrame, table_path: str, max_days: int | None = None
) -> list[str]:
    """Apply the feed's daily loads (UTC day of ``loaded_at``) to a keyed table, in day order.

    The table is keyed by the flight and partitioned by flight month, so a
    load only rewrites the months its rows fall in.  Each commit publishes a
    new table version recording the last load day applied and its number of records.  A
    restart applies that day again if it has grown since, and continues with
    the next; applying a record twice changes nothing because versions compete
    by (loaded_at, record_id).
    Loads are selected by ``loaded_at`` ranges, which reach the Parquet scan,
    so a run reads only the row groups of the days it applies when the feed
    is stored in load order.  ``max_days`` bounds the days applied in this
    call.  Returns the days applied.
    """
    table = KeyedTable(spark, table_path, feed.FLIGHT_KEY, partition_by="flight_month")
    manifest = table.manifest()
    done, size = (manifest["batch"].split("#") if manifest else (None, 0))
    pending = all_records
    if done is not None:
        pending = pending.where(F.col("loaded_at") >= _day_range(done)[0])
    # Distinct load days still to apply: bounded by the calendar, not by the rows.
    counts = pending.groupBy(_utc_day(F.col("loaded_at")).alias("d")).agg(F.count("*").alias("n")).collect()
    sizes = {str(r.d): r.n for r in counts if str(r.d) != done or r.n > int(size)}
    days = sorted(sizes)
    if max_days is not None:
        days = days[:max_days]
    applied = []
    for day in days:
        start, end = _day_range(day)
        batch = all_records.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        table.upsert(_with_partition(current_flights(batch)), order_by=[F.col(c) for c in VERSION_ORDER], batch=f"{day}#{sizes[day]:015d}")
        applied.append(day)
    return applied


def read_current_flights(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the merged table."""
    return KeyedTable(spark, table_path, feed.FLIGHT_KEY, partition_by="flight_month").read().select(
        *CURRENT_COLUMNS
    )
