"""Running totals over a sorted column without a whole-group window.

A window ``partitionBy(group).orderBy(x)`` puts every row of a group in one
task.  Here the rows are range-partitioned by (group, x) over many tasks and
checkpointed, so every later step reads the very same partitions.  Each task
computes running sums for its own piece of a group; the pieces' totals (one
row per task and group) give each piece the offset of the pieces before it.
No task ever holds more than one partition of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import cut_lineage


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, Column],
) -> DataFrame:
    """Add, per group, running sums (inclusive) in the given order.

    ``order`` must be a total order within each group.  ``sums`` maps an
    output column name to the Column being summed.  The group columns must
    be non-null.
    """
    by = list(by)
    inputs = df.select("*", *[c.alias(f"__v_{name}") for name, c in sums.items()])
    ordered = cut_lineage(inputs.orderBy(*[F.col(b) for b in by], *order).withColumn("__pid", F.spark_partition_id()))
    piece = Window.partitionBy("__pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ordered
    for name in sums:
        within = within.withColumn(f"__r_{name}", F.sum(f"__v_{name}").over(piece))
    totals = ordered.groupBy("__pid", *by).agg(*[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in sums])
    before = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid",
        *by,
        *[F.coalesce(F.sum(f"__t_{name}").over(before), F.lit(0)).alias(f"__o_{name}") for name in sums],
    )
    joined = within.join(offsets, ["__pid", *by])
    out = joined
    for name in sums:
        out = out.withColumn(name, F.col(f"__o_{name}") + F.col(f"__r_{name}"))
    helpers = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helpers)
