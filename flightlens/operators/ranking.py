"""Top-k and top-k-per-group over aggregated results.

Both keep Spark's own physical operators: a global top-k plans as
``TakeOrderedAndProject`` (each task keeps its k best, one task merges
k x tasks rows), and a per-group top-k with ``row_number`` plans with
``WindowGroupLimit`` so each partition is cut to k per group before the
window's own sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.running import running_totals


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` (a total order), numbered from 1."""
    order = _order(order_by)
    best = df.orderBy(*order).limit(k)
    # Numbering k rows: the window holds at most k rows in one partition.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """Up to ``k`` rows per group by ``order_by``, ranked 1..k consecutively."""
    w = Window.partitionBy(*group_by).orderBy(*_order(order_by))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def dense_positions(df: DataFrame, order_by: Sequence[Column | str], col: str = "position") -> DataFrame:
    """Number every row 1..n by a total order, without a single-partition window.

    The numbering is a distributed running count over a range-partitioned
    sort (:func:`flightlens.operators.running.running_totals`).
    """
    return running_totals(df, [], _order(order_by), {col: F.lit(1).cast("long")})
