"""Raw monthly CSV ingest: questions over CSV lines and the jobs that publish them.

The questions read the ``csv_lines`` table (one row per line of a member).
The jobs take any DataFrame of that layout, such as the output of
:func:`flightlens.sources.archives.read_archive_lines`, and write tables.
"""

from __future__ import annotations

import argparse
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.operators import aggregates, ranking, trips
from flightlens.session import build_session, checkpoint_dir
from flightlens.sources import archives, csv_members
from flightlens.sources.result_text import write_result_text
from flightlens.sources.tables import KeyedTable, read_input

LINE_KEY = ["archive", "member", "line_no"]


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "csv_lines")


def ingest_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept flight rows of every CSV member, fields picked by header name."""
    return csv_members.ingest_monthly_csv(csv_lines(spark, data_dir)).select(*csv_members.INGESTED_COLUMNS)


def ingest_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_members.ingest_line_counts(csv_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_members.quarantine_bad_lines(csv_lines(spark, data_dir))


def export_cleaned_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the kept lines as cleaned CSV files per year, and return what the files hold.

    Without ``out_dir`` they go to a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or f"{checkpoint_dir(spark)}/cleaned-csv-{uuid.uuid4().hex}"
    csv_members.write_named_columns(csv_lines(spark, data_dir), out_dir)
    return csv_members.read_named_columns(spark, out_dir).drop("flight_year")


def rank_csv_airports(kept: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest three-character codes among kept CSV rows."""
    pop = aggregates.airport_popularity(kept).where(fields.is_airport_code("airport"))
    return ranking.top_k(pop, [F.col("n_flights").desc(), F.col("airport").asc()], k).select(
        "rank", "airport", "n_flights"
    )


def top_airports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean and rank the ten busiest airports straight from CSV lines."""
    return rank_csv_airports(csv_members.ingest_monthly_csv(csv_lines(spark, data_dir)))


# -- jobs ----------------------------------------------------------------------


def run_csv_ingest(spark: SparkSession, lines: DataFrame, out_dir: str, batch=None, writer=None) -> dict:
    """Ingest CSV lines into keyed tables under ``out_dir``.

    Writes ``flights`` (kept rows, keyed by archive, member and line number,
    partitioned by year, with the first 55 raw fields) and ``quarantine``
    (malformed lines and rows without an arrival delay).  Both are upserts
    by line key, so re-running after a stop, or feeding a member twice,
    neither loses nor repeats a line.  Members that are new are added to the
    tables without rewriting the others.  Returns the counts of lines read
    (``.csv`` members), malformed lines, rows dropped for a missing arrival
    delay and rows kept.
    """
    # A member delivered twice in one batch brings each line twice.
    classified = csv_members.classify_lines(lines.dropDuplicates(LINE_KEY)).drop("text", "header").persist()
    try:
        parsed = csv_members.parse_flights(classified)
        kept = parsed.where(F.col("arr_delay").isNotNull()).select(
            *csv_members.INGESTED_COLUMNS, "raw_fields"
        )
        once = {"batch": batch, "writer": writer, "arrives_by": csv_members.MEMBER_KEY}
        KeyedTable(spark, f"{out_dir}/flights", LINE_KEY, partition_by="year").upsert(kept, **once)
        bad = classified.where(F.col("kind") == "malformed").select(
            *LINE_KEY, F.lit("malformed").alias("reason"), "line"
        ).unionByName(
            parsed.where(F.col("arr_delay").isNull()).select(
                *LINE_KEY, F.lit("missing_arrival_delay").alias("reason"), "line"
            )
        )
        KeyedTable(spark, f"{out_dir}/quarantine", LINE_KEY).upsert(bad, **once)
        counts = (
            csv_members.count_lines(classified)
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("n_malformed").alias("n_malformed"),
                F.sum("n_missing_arrival").alias("n_missing_arrival"),
                F.sum("n_kept").alias("n_kept"),
            )
            .collect()[0]
        )
    finally:
        classified.unpersist()
    return {k: int(v or 0) for k, v in counts.asDict().items()}


def run_top_airports_from_csv(spark: SparkSession, lines: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """The whole popularity job from CSV lines.

    Writes the cleaned rows partitioned by year to ``out_dir/cleaned``,
    counts from that written table (so the count reads the cleaned data,
    not the raw lines), and writes the ranking as key-tab-value text to
    ``out_dir/top_airports``.  Returns the ranking read back.
    """
    kept = csv_members.ingest_monthly_csv(lines).select(*csv_members.INGESTED_COLUMNS, "raw_fields")
    kept.write.mode("errorifexists").partitionBy("year").parquet(f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    ranked = rank_csv_airports(cleaned, k)
    write_result_text(ranked, ["airport"], ["n_flights"], f"{out_dir}/top_airports")
    return ranked


#: Per result kind: its key and its value columns, as they are written to text files.
RESULT_FIELDS = {
    "airport_counts": (["airport"], ["n_flights"]),
    "carrier_arrival": (["carrier"], ["avg_arr_delay"]),
    "origin_carrier_departure": (["origin", "carrier"], ["avg_dep_delay"]),
    "route_departure": (["origin", "dest"], ["avg_dep_delay"]),
    "route_carrier_arrival": (["origin", "dest", "carrier"], ["avg_arr_delay"]),
    "best_legs": (trips.BEST_KEY, ["carrier", "flight_num", "departure_time", "arr_delay"]),
}
RESULT_COLUMNS = ["origin", "dest", "carrier", "am_pm", "flight_date", "flight_num", "departure_time"]


def six_results(flights: DataFrame) -> dict[str, DataFrame]:
    """The published results by kind, over flights that may repeat."""
    return {
        "airport_counts": aggregates.airport_popularity(flights),
        "carrier_arrival": aggregates.carrier_arrival_delay(flights),
        "origin_carrier_departure": aggregates.origin_carrier_departure_delay(flights),
        "route_departure": aggregates.route_departure_delay(flights),
        "route_carrier_arrival": aggregates.route_carrier_arrival_delay(flights),
        "best_legs": trips.best_flights(flights.where(F.col("flight_date").isNotNull())),
    }


def run_archives_to_results(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """From a folder of zip archives to all published results.

    Writes under ``out_dir``: ``csv``, the archives' CSV members as plain
    files; ``flights``, the cleaned flights with a folder per year;
    ``tables/<kind>``, each result; and ``text/<kind>``, the same as
    key-tab-value text in key order.  Returns all results in one table: kind,
    the key and description columns (null where a kind lacks them) and
    value.
    """
    archives.extract_csv_members(archives.read_archive_lines(spark, archive_dir), f"{out_dir}/csv")
    kept = csv_members.ingest_monthly_csv(archives.read_extracted_members(spark, f"{out_dir}/csv"))
    cleaned = kept.select(*csv_members.INGESTED_COLUMNS).withColumn("crs_dep_time", fields.pad_clock("crs_dep_time"))
    cleaned.write.partitionBy("year").parquet(f"{out_dir}/flights")
    results = six_results(spark.read.parquet(f"{out_dir}/flights"))

    def in_common_columns(kind: str, rows: DataFrame) -> DataFrame:
        value = RESULT_FIELDS[kind][1][-1]
        rows = rows.withColumnRenamed("airport", "origin") if kind == "airport_counts" else rows
        types = {"flight_date": "date"}
        held = [F.col(c) if c in rows.columns else F.lit(None).cast(types.get(c, "string")).alias(c) for c in RESULT_COLUMNS]
        return rows.select(F.lit(kind).alias("kind"), *held, F.col(value).cast("double").alias("value"))

    for kind, rows in results.items():
        rows.write.parquet(f"{out_dir}/tables/{kind}")
        results[kind] = spark.read.parquet(f"{out_dir}/tables/{kind}")
        write_result_text(results[kind], *RESULT_FIELDS[kind], f"{out_dir}/text/{kind}")
    return reduce(DataFrame.unionByName, [in_common_columns(*item) for item in results.items()])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="From zip archives of monthly on-time files to all published results.")
    parser.add_argument("archive_dir", help="folder holding the zip archives")
    parser.add_argument("out_dir", help="new folder for the extracted files, flights and results")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    run_archives_to_results(build_session(args.master), args.archive_dir, args.out_dir).groupBy("kind").count().show()


if __name__ == "__main__":
    main()
