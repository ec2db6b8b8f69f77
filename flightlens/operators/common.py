"""Small join helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a scalar result) to every row.

    The one-row side is broadcast: its size is fixed at one row, whatever the
    data size.
    """
    return (
        rows.withColumn("__one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one")
        .drop("__one")
    )
