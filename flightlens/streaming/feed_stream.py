"""Keep results current while the flight feed streams in.

The feed carries corrections: a later version of a flight replaces the
earlier one, which can add, remove or change a cleaned flight.
:func:`flight_changes` holds the current version of every flight in a keyed
table inside the stream's checkpoint folder and turns each micro-batch into
*change rows*: ``op = -1`` for the cleaned row that stops counting and
``op = +1`` for the one that starts.  Exact repeats and versions older than the
stored one produce nothing, however late they come.

Sinks apply the changes inside ``foreachBatch`` to keyed tables
(:class:`flightlens.sources.tables.KeyedTable`):

* additive results (airport counts, per-day sums) add the changes and
  record the micro-batch id in the published version, so a batch replayed
  after a restart is skipped rather than counted twice;
* the best-flight table recomputes only the keys the batch touched from a
  table of current cleaned flights, which is idempotent by construction.

A stream with a new checkpoint has no versions yet and reads the feed from its
start, so its first batch replaces what an earlier stream left in the tables.

The table of versions grows with the number of flights because a correction may
arrive at any time; a micro-batch rewrites only the months its rows fall in.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators import trips
from flightlens.sources.feed import FLIGHT_KEY, RECORD_COLUMNS
from flightlens.sources.tables import KeyedTable
from flightlens.streaming.identity import stream_id

#: What a version of a flight holds besides the flight's key, led by the order of versions.
VERSION_FIELDS = ["loaded_at", "record_id", "crs_dep_time", "dep_delay", "arr_delay"]


def flight_month() -> Column:
    return (F.year("flight_date") * 100 + F.month("flight_date")).cast("int")


def _newer_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The latest version of every stored or arrived flight, beside the one it replaces.

    Stored flights for which nothing newer arrived stay as they are.  A flight may arrive in several versions.
    """
    columns = arrived.columns
    none = F.lit(None)
    both = stored.select(*FLIGHT_KEY, "flight_month", F.struct("latest", "replaced", "changed_in").alias("old"), none.alias("new")).unionByName(
        arrived.select(*FLIGHT_KEY, "flight_month", none.alias("old"), F.struct("latest", "replaced", "changed_in").alias("new"))
    )
    sides = both.groupBy(*FLIGHT_KEY, "flight_month").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    newer = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new.latest") > F.col("old.latest")))
    return sides.select(
        *FLIGHT_KEY,
        "flight_month",
        F.when(newer, F.col("new.latest")).otherwise(F.col("old.latest")).alias("latest"),
        F.when(newer, F.col("old.latest")).otherwise(F.col("old.replaced")).alias("replaced"),
        F.when(newer, F.col("new.changed_in")).otherwise(F.col("old.changed_in")).alias("changed_in"),
    ).select(*columns)


def flight_changes(records: DataFrame, versions_path: str, batch_id: int) -> DataFrame:
    """Change rows of the cleaned flights from one micro-batch of feed rows.

    The batch is merged into the table of current versions, in the months it
    touches, by one aggregation over both.  Every flight there remembers
    the batch that last changed it and the version this replaced, so a batch
    replayed after a restart yields the same changes again.
    """
    table = KeyedTable(records.sparkSession, versions_path, FLIGHT_KEY, partition_by="flight_month")
    if not table.holds_batch(batch_id):
        latest = F.struct(*VERSION_FIELDS)
        arrived = records.select(
            *FLIGHT_KEY,
            flight_month().alias("flight_month"),
            latest.alias("latest"),
            F.when(F.lit(False), latest).alias("replaced"),
            F.lit(batch_id).cast("long").alias("changed_in"),
        )
        table.upsert(arrived, batch=batch_id, merge=_newer_versions)
    ops = F.array(
        F.struct(F.lit(-1).alias("op"), F.col("replaced").alias("v")), F.struct(F.lit(1).alias("op"), F.col("latest").alias("v"))
    )
    changed = table.read().where(F.col("changed_in") == batch_id).select(*FLIGHT_KEY, F.inline(ops))
    return changed.select(
        "op",
        F.col("v.record_id").alias("record_id"),
        *FLIGHT_KEY,
        fields.pad_clock("v.crs_dep_time").alias("crs_dep_time"),
        fields.parse_number("v.dep_delay").alias("dep_delay"),
        fields.parse_number("v.arr_delay").alias("arr_delay"),
    ).where(F.col("arr_delay").isNotNull())


def _start(stream: DataFrame, sink, checkpoint: str, trigger: dict | None):
    """Run ``sink`` on the changes of each micro-batch; the current versions are kept beside the stream's progress."""

    def apply(records: DataFrame, batch_id: int) -> None:
        sink(flight_changes(records, f"{checkpoint.rstrip('/')}/flight_versions", batch_id), batch_id)

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


# -- sinks ------------------------------------------------------------------------


def popularity_sink(table_path: str):
    """foreachBatch function adding airport count changes to a keyed table."""

    def apply(changes: DataFrame, batch_id: int) -> None:
        table = KeyedTable(changes.sparkSession, table_path, ["airport"])
        airports = changes.select("op", F.explode(F.array("origin", "dest")).alias("airport"))
        _add_and_publish(table, airports.groupBy("airport").agg(F.sum("op").alias("n_flights")), batch_id, stream_id(changes))

    return apply


def daily_delay_sink(table_path: str):
    """foreachBatch function adding per-(carrier, day) arrival delay changes."""

    def apply(changes: DataFrame, batch_id: int) -> None:
        table = KeyedTable(changes.sparkSession, table_path, ["carrier", "flight_date"], partition_by="flight_month")
        deltas = changes.groupBy("carrier", "flight_date", flight_month().alias("flight_month")).agg(
            F.sum("op").alias("n_flights"), F.sum(F.col("op") * F.col("arr_delay")).alias("sum_arr_delay")
        )
        _add_and_publish(table, deltas, batch_id, stream_id(changes))

    return apply


def _add_and_publish(table: KeyedTable, deltas: DataFrame, batch_id: int, writer: str | None) -> None:
    """Add ``n_flights`` and the sums beside it to the stored values of their keys and publish a version.

    Only the stored partitions the deltas touch are read.  Keys whose count
    falls to zero are deleted.  A batch already recorded is skipped.
    """
    sums = [c for c in deltas.columns if c == "n_flights" or c.startswith("sum_")]
    keys = [c for c in deltas.columns if c not in sums]

    def add(stored: DataFrame, new: DataFrame) -> DataFrame:
        total = stored.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        return total.where(F.col("n_flights") > 0)

    table.upsert(deltas, batch=batch_id, replace=table.written_by_other(writer), writer=writer, merge=add)


def read_daily_delay(spark, table_path: str) -> DataFrame:
    t = KeyedTable(spark, table_path, ["carrier", "flight_date"], partition_by="flight_month")
    return t.read().select(
        "carrier", "flight_date", "n_flights", (F.col("sum_arr_delay") / F.col("n_flights")).alias("avg_arr_delay")
    )


def best_flights_sink(current_path: str, best_path: str):
    """foreachBatch function keeping current cleaned flights and their best flights.

    The batch's changes replace or delete flights in the current-flight
    table; then the best flights of the months touched are recomputed from
    that table.  Both tables rewrite these months and nothing else.
    """

    def apply(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        writer = stream_id(changes)
        changes = changes.withColumn("flight_month", flight_month())
        months = [r.flight_month for r in changes.select("flight_month").distinct().collect()]
        current = KeyedTable(spark, current_path, FLIGHT_KEY, partition_by="flight_month")
        current.upsert(
            changes.where(F.col("op") == 1).drop("op"),
            replace=current.written_by_other(writer),
            writer=writer,
            merge=lambda stored, _: _flights_after(stored, changes),
            partitions=months,
        )
        best = KeyedTable(spark, best_path, trips.BEST_KEY, partition_by="flight_month")
        best.upsert(
            trips.best_flights(current.read(partitions=months)).withColumn("flight_month", flight_month()),
            batch=batch_id,
            replace=best.written_by_other(writer),
            writer=writer,
            merge=lambda _, recomputed: recomputed,
            partitions=months,
        )

    return apply


def _flights_after(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored flights once ``changes`` apply: a new row wins over the removal of the old one, and both over the old row."""
    key = [*FLIGHT_KEY, "flight_month"]
    rest = [c for c in stored.columns if c not in key]
    rows = stored.withColumn("op", F.lit(None).cast("int")).unionByName(changes)
    last = rows.groupBy(*key).agg(F.max(F.struct("op", *rest)).alias("last"))
    return last.where(F.coalesce("last.op", F.lit(1)) == 1).select(*key, *[F.col(f"last.{c}").alias(c) for c in rest])


def read_best_flights(spark, best_path: str) -> DataFrame:
    t = KeyedTable(spark, best_path, trips.BEST_KEY, partition_by="flight_month")
    return t.read().drop("flight_month")


# -- queries ------------------------------------------------------------------------


def start_popularity_stream(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the airport popularity stream; returns the StreamingQuery."""
    return _start(stream, popularity_sink(table_path), checkpoint, trigger)


def start_daily_delay_stream(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    return _start(stream, daily_delay_sink(table_path), checkpoint, trigger)


def start_best_flights_stream(
    stream: DataFrame, current_path: str, best_path: str, checkpoint: str, trigger: dict | None = None
):
    return _start(stream, best_flights_sink(current_path, best_path), checkpoint, trigger)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark):
    """Streams started inside keep their state in RocksDB, on the executors' disks instead of in their heaps."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def start_dedupe_stream(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Pass each record_id on once, however late a repeat arrives, into Parquet files.

    The file sink and the checkpoint give exactly-once output across restarts.
    The ids seen grow with the feed, so they are kept on disk.
    """
    deduped = stream.dropDuplicates(["record_id"]).select(*RECORD_COLUMNS)
    w = deduped.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    with state_on_disk(stream.sparkSession):
        return w.outputMode("append").trigger(**(trigger or {"availableNow": True})).start()


def hourly_delay_windows(stream: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Hourly windows of departure delay per origin, by scheduled departure time.

    Event time is the flight date plus its scheduled ``HHmm`` (``2400`` is
    the next midnight).  A watermark ``lateness`` behind the latest event
    time seen closes windows, which are then written once (append mode).
    Spark drops a row whose event time is behind the watermark of the
    previous micro-batch; a row that is only behind the watermark of the
    current batch may still join its window before the window closes.
    """
    hhmm = fields.pad_clock("crs_dep_time")
    event = F.timestamp_add("MINUTE", fields.minute_of_day(hhmm), F.col("flight_date").cast("timestamp"))
    rows = stream.select(
        "origin", event.alias("scheduled_at"), fields.parse_number("dep_delay").alias("dep_delay")
    ).where(F.col("scheduled_at").isNotNull() & F.col("dep_delay").isNotNull())
    return (
        rows.withWatermark("scheduled_at", lateness)
        .groupBy("origin", F.window("scheduled_at", "1 hour").alias("w"))
        .agg(F.count("*").alias("n_flights"), F.avg("dep_delay").alias("avg_dep_delay"))
        .select(
            "origin",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_flights",
            "avg_dep_delay",
        )
    )


def start_hourly_windows(stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "30 days", trigger=None):
    """Write each window once it closes.  The open windows of all origins are kept on disk."""
    w = hourly_delay_windows(stream, lateness).writeStream.format("parquet").option("path", out_path)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    with state_on_disk(stream.sparkSession):
        return w.trigger(**(trigger or {"availableNow": True})).start()
