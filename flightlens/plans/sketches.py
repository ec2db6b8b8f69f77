"""Approximate questions that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import sketches
from flightlens.plans.flights import cleaned, records
from flightlens.sources import feed

# Route heavy hitters: report estimates of at least this share; with k
# counters the estimate undercounts by at most 1 / (k + 1) of all flights,
# so every route with 0.5 % is found and none under 0.4 % is reported.
HEAVY_REPORT_SHARE = 0.004
HEAVY_COUNTERS = 2000


def approx_delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per carrier (rank error 0.1 %)."""
    return sketches.approx_quantiles(
        cleaned(spark, data_dir, ()), ["carrier"], "arr_delay", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], 1000
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tail numbers per carrier and year, over distinct records."""
    recs = feed.dedupe_records(records(spark, data_dir)).withColumn("year", F.year("flight_date"))
    est = sketches.approx_distinct(recs, ["carrier", "year"], "tail_num", rsd=0.01)
    return est.select("carrier", "year", "n_records", F.col("est_distinct").alias("est_aircraft"))


def approx_route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least half a percent of all cleaned flights, in one pass."""
    hits = sketches.heavy_hitters(
        cleaned(spark, data_dir, ()), ["origin", "dest"], HEAVY_REPORT_SHARE, HEAVY_COUNTERS
    )
    return hits.select("origin", "dest", F.col("est").alias("est_flights"))
