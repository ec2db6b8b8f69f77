"""Key-tab-value result text files: import, export and the jobs that write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import reconcile
from flightlens.plans import flights
from flightlens.sources import result_text
from flightlens.sources.tables import read_input


def import_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid result lines as one typed table."""
    return result_text.import_result_text(read_input(spark, data_dir, "result_lines"))


def reconcile_earlier_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier result lines against today's results, key by key."""
    current = reconcile.current_results(flights.cleaned(spark, data_dir))
    return reconcile.reconcile(import_result_text(spark, data_dir), current)


def export_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-carrier mean arrival delays as numbered key-tab-value lines."""
    rows = flights.route_carrier_arrival_delay(spark, data_dir)
    return result_text.result_lines(rows, ["origin", "dest", "carrier"], ["avg_arr_delay"])


def run_import_result_text(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Write one typed table per kind, and the lines that fail to parse."""
    parsed = result_text.parse_result_lines(lines)
    good = parsed.where("valid").select(*result_text.IMPORTED_COLUMNS)
    good.write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/by_kind")
    parsed.where(~F.col("valid")).select("source", "line_no", "line").write.mode("errorifexists").parquet(
        f"{out_dir}/rejected"
    )


def run_export_result_text(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write route-carrier mean arrival delays as text lines in key order."""
    rows = flights.route_carrier_arrival_delay(spark, data_dir)
    result_text.write_result_text(rows, ["origin", "dest", "carrier"], ["avg_arr_delay"], out_dir)
