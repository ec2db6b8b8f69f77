"""Jobs that write tables: cleaning, publishing, result text export and import."""

from compare import assert_same_rows, duckdb_rows
from flightlens.plans import distributions, flights, publish, reports, results
from flightlens.plans.reference_sql import reference_sql
from flightlens.sources.tables import KeyedTable


def test_clean_feed_writes_by_year_and_reports_counts(spark, odd_dir, tmp_path):
    out = str(tmp_path / "cleaned")
    report = flights.run_clean_feed(spark, odd_dir, out)
    written = spark.read.parquet(out)
    assert set(written.columns) == set(flights.feed.CLEANED_COLUMNS)
    assert_same_rows(
        written.select(*flights.feed.CLEANED_COLUMNS), duckdb_rows(odd_dir, reference_sql("clean_flight_records"))
    )
    counts = duckdb_rows(
        odd_dir,
        "SELECT count(*) AS n, count(DISTINCT record_id) AS r, "
        "count(DISTINCT (flight_date, carrier, flight_num, origin, dest)) AS f FROM flight_records",
    ).iloc[0]
    assert report["n_read"] == counts.n
    assert report["n_exact_repeats"] == counts.n - counts.r
    assert report["n_superseded"] == counts.r - counts.f
    assert report["n_cleaned"] == written.count()
    assert report["n_cleaned"] + report["n_missing_arrival"] == counts.f


def test_publish_all_results_publishes_versions(spark, sf0001, tmp_path):
    out = str(tmp_path / "published")
    first = {r.table: r for r in publish.publish_all_results(spark, sf0001, out).collect()}
    assert first["top_airports"].n_rows == flights.top_airports(spark, sf0001).count()
    assert first["best_flights"].n_rows == flights.best_flights(spark, sf0001).count()
    for query, keys in (
        (reports.airport_rank_by_year, ["year", "airport"]),
        (distributions.fit_power_law_by_year, ["year"]),
        (distributions.route_popularity_fit, ["fit"]),
        (distributions.delay_tail_fit_by_carrier, ["carrier"]),
    ):
        expected = query(spark, sf0001)
        published = KeyedTable(spark, f"{out}/{query.__name__}", keys).read()
        assert_same_rows(published.select(expected.columns), expected.toPandas())
    again = {r.table: r for r in publish.publish_all_results(spark, sf0001, out).collect()}
    assert again["best_flights"].version == 2 and again["best_flights"].n_rows == first["best_flights"].n_rows
    stored = KeyedTable(spark, f"{out}/origin_carrier_departure_delay", ["origin", "carrier"]).read()
    assert dict(stored.dtypes)["avg_dep_delay"] == "decimal(12,4)"
    serving = KeyedTable(spark, f"{out}/carrier_depart_delay", ["airport", "carrier"]).read()
    assert serving.columns == ["airport", "carrier", "dep_delay"]
    assert serving.count() == serving.select("airport", "carrier").distinct().count() == stored.count()


def test_export_and_import_jobs(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    results.run_export_result_text(spark, sf0001, out)
    import os

    lines = []
    for name in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, name), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    keys = [tuple(ln.split("\t")[0].split(" ", 2)) for ln in lines]
    assert len(lines) == flights.route_carrier_arrival_delay(spark, sf0001).count()
    assert keys == sorted(keys)
    imported = str(tmp_path / "imported")
    source = flights.read_input(spark, sf0001, "result_lines")
    results.run_import_result_text(spark, source, imported)
    by_kind = spark.read.parquet(f"{imported}/by_kind")
    rejected = spark.read.parquet(f"{imported}/rejected")
    assert by_kind.count() + rejected.count() == source.count()
    assert by_kind.count() == results.import_result_text(spark, sf0001).count()


def test_publishing_again_replaces_results_of_corrected_flights(spark, sf0001, tmp_path):
    from flightlens.plans.flights import cleaned

    day = "timestamp '2008-01-01'"
    earlier = tmp_path / "earlier"
    spark.read.parquet(f"{sf0001}/flight_records.parquet").where(f"loaded_at < {day}").write.parquet(
        str(earlier / "flight_records.parquet")
    )
    spark.read.parquet(f"{sf0001}/trip_requests.parquet").write.parquet(str(earlier / "trip_requests.parquet"))
    publish.publish_all_results(spark, str(earlier), str(tmp_path / "out"))
    summary = publish.publish_all_results(spark, sf0001, str(tmp_path / "out")).collect()
    (row,) = [r for r in summary if r.table == "cleaned_flights"]
    assert row.n_rows == cleaned(spark, sf0001).count()
