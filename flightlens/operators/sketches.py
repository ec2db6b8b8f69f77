"""Approximate aggregates with stated error bounds.

* Quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
  task, merged), with rank error at most 1 / accuracy.
* Distinct counts: Spark's ``approx_count_distinct`` (HyperLogLog++), with
  relative standard deviation ``rsd``.
* Heavy hitters: a Misra-Gries summary of ``k`` counters per task, built in
  one pass over Arrow batches; summaries are summed per key after a shuffle
  of at most ``k`` rows per task.  Each estimate undercounts by at most
  N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.operators.common import attach_row
from flightlens.session import cut_lineage


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, plus the exact group size."""
    q = F.percentile_approx(value, list(probs), accuracy).alias("q")
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count("*").alias("n_flights"), q)
    return agg.select(*by, "n_flights", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values per group and the exact row count."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_records"),
        F.approx_count_distinct(value, rsd).alias("est_distinct"),
    )


def _misra_gries(keys: Sequence[str], k: int):
    def run(batches):
        counters: dict[tuple, int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            if pdf.empty:
                continue
            for key, c in pdf.groupby(list(keys), dropna=False, sort=False).size().items():
                key = key if isinstance(key, tuple) else (key,)
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {kk: c - cut for kk, c in counters.items() if c > cut}
        rows = [(*kk, c, False) for kk, c in counters.items()]
        rows.append((*([None] * len(keys)), total, True))
        yield pd.DataFrame(rows, columns=[*keys, "n", "is_total"])

    return run


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float, k: int = 2000) -> DataFrame:
    """Keys with an estimated count of at least ``share`` of all rows.

    Columns: keys..., est (undercount at most N / (k + 1)), n_total.
    With ``k`` > 1 / (share of slack), every key above ``share`` + 1 / (k + 1)
    is reported and none below ``share``.
    """
    keys = list(keys)
    schema = T.StructType(
        [df.schema[c] for c in keys]
        + [T.StructField("n", T.LongType()), T.StructField("is_total", T.BooleanType())]
    )
    # Written once, as totals and estimates both read the summaries.
    partial = cut_lineage(df.select(*keys).mapInPandas(_misra_gries(keys, k), schema))
    totals = partial.where("is_total").agg(F.sum("n").alias("n_total"))
    est = partial.where(~F.col("is_total")).groupBy(*keys).agg(F.sum("n").alias("est"))
    return attach_row(est, totals).where(F.col("est") >= F.lit(share) * F.col("n_total"))
