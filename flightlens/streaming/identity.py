"""Which stream a micro-batch belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stream_id(batch: DataFrame) -> str | None:
    """The id that Spark keeps in the stream's checkpoint, inside ``foreachBatch``.

    It stays the same across restarts and changes with a new checkpoint,
    whose batch ids count from 0 again.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
