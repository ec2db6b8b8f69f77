"""Ingest CSV members as they arrive, as a stream with a checkpoint.

Each micro-batch holds whole members (one or more files of lines).  It is
parsed by the same rules as the batch ingest and upserted by line key into
the cleaned-flight and quarantine tables, recording the micro-batch id, so a
member delivered twice, or a batch replayed after a restart, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlens.plans.ingest import LINE_KEY, run_csv_ingest
from flightlens.sources import csv_members
from flightlens.sources.tables import KeyedTable
from flightlens.streaming.identity import stream_id


def csv_ingest_sink(out_dir: str):
    def apply(lines: DataFrame, batch_id: int) -> None:
        run_csv_ingest(lines.sparkSession, lines, out_dir, batch=batch_id, writer=stream_id(lines))

    return apply


def start_csv_ingest_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream; ``lines`` is a streaming DataFrame in the csv_lines layout."""
    w = lines.writeStream.foreachBatch(csv_ingest_sink(out_dir)).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_ingested(spark, out_dir: str) -> DataFrame:
    """The cleaned rows ingested so far, in the batch ingest's columns."""
    table = KeyedTable(spark, f"{out_dir}/flights", LINE_KEY, partition_by="year")
    return table.read().select(*csv_members.INGESTED_COLUMNS)
