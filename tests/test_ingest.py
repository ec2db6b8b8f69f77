"""CSV members from zip archives: reading, parsing rules and the ingest jobs."""

import zipfile

from pyspark.sql import functions as F

from flightlens.plans import ingest
from flightlens.sources import archives, csv_members
from flightlens.sources.tables import KeyedTable

# Header names of a short layout; the parser finds fields by name, so the
# test members use a few columns in two different orders and widths.
HEADER_A = '"Year","FlightDate","UniqueCarrier","FlightNum","Origin","OriginCityName","Dest","CRSDepTime","DepDelay","ArrDelay"'
HEADER_B = (
    '"FlightDate","UniqueCarrier","FlightNum","Origin","OriginCityName","Dest","DestCityName",'
    '"CRSDepTime","DepDelay","ArrDelay","Extra1","Extra2"'
)

# Invented flight lines, including the awkward cases the parser must handle.
MEMBER_A = [
    HEADER_A,
    '2008,2008-02-28,"C1",10,"AAA","Alpha, XX","BBB","0700",0.00,-5.00',
    '2008,2008-02-28,"QQ (1)",30,"BBB","Beta ""Two"", YY","CCC","700", -3.00,NaN',
    "",
    '2008,2008-02-29,"C2",11,"AAA","Alpha","CCC","2400",,7.00',
    '2008,2008-03-01,"C2",12,"AAA","Unclosed, XX,"CCC","1200",1.00,2.00',
    '2008,2008-03-01,"C2",13,"AAA","","DD","1200",1.00',
    '2008,2008-13-01,"C3",14,"AB","Odd","CCC","1300",NA,4',
]
MEMBER_B = [
    HEADER_B + "\r",
    '2007-01-05,"C1",20,"CCC","Gamma, ZZ","AAA","Alpha, XX","1015",5.00,6.00,,\r',
    "\r",
    '2007-01-06,"C1",21,"CCC","Gamma, ZZ","AAA","Alpha, XX","1015",5.00,NA,,\r',
]


def _write_archives(root):
    (root / "2008").mkdir(parents=True)
    (root / "2007").mkdir(parents=True)
    with zipfile.ZipFile(root / "2008" / "a.zip", "w") as zf:
        zf.writestr("a_2008_02.csv", "\n".join(MEMBER_A) + "\n")
        zf.writestr("readme_a.html", "<html>not a flight</html>\n")
    with zipfile.ZipFile(root / "2007" / "b.zip", "w") as zf:
        zf.writestr("b_2007_01.csv", "\n".join(MEMBER_B) + "\n")
    return root


def test_archive_lines_round_trip(spark, tmp_path):
    root = _write_archives(tmp_path / "ontime")
    lines = archives.read_archive_lines(spark, str(root), root=str(root))
    got = {(r.archive, r.member, r.line_no): r.line for r in lines.collect()}
    assert got[("2008/a.zip", "a_2008_02.csv", 1)] == HEADER_A
    assert got[("2007/b.zip", "b_2007_01.csv", 3)] == "\r"
    assert sum(1 for k in got if k[1] == "a_2008_02.csv") == len(MEMBER_A)
    assert sum(1 for k in got if k[1] == "readme_a.html") == 1
    assert lines.select("line_id").distinct().count() == lines.count()


def test_each_member_is_read_by_a_task_of_its_own(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "many.zip", "w") as zf:
        for i in range(6):
            zf.writestr(f"m{i}.csv", "".join(f"{i},{n}\n" for n in range(30_000)) + "no line break at the end")
    lines = archives.read_archive_lines(spark, str(tmp_path))
    tasks = lines.withColumn("task", F.spark_partition_id()).groupBy("member").agg(F.collect_set("task").alias("p"), F.count("*").alias("n"), F.max("line_no").alias("last"))
    found = tasks.collect()
    assert all(len(r.p) == 1 and r.n == r["last"] == 30_001 for r in found)
    assert len({r.p[0] for r in found}) == 6


def test_a_large_file_is_split_and_its_lines_keep_their_numbers(spark, tmp_path):
    (tmp_path / "2008").mkdir()
    texts = [f"{i}," + "x" * (i % 97) + "\r" * (i % 2) for i in range(1, 60_001)]
    texts[500] = texts[59_000] = ""
    for name in ("big file", "b"):
        (tmp_path / "2008" / f"{name}_2008_1.csv").write_text("\n".join(texts) + "\n", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        lines = archives.read_raw_csv(spark, str(tmp_path), [2008])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    stored = [p for p in lines.inputFiles() if p.endswith(".parquet")]
    assert len(stored) > 10
    found = lines.where("member = 'big file_2008_1.csv'").orderBy("line_no").select("line_no", "line").collect()
    assert [tuple(r) for r in found] == list(enumerate(texts, 1))
    assert lines.count() == 120_000


def test_from_archives_to_results(spark, tmp_path):
    """The job's files: extracted members, flights by year, and text in key order."""
    root = _write_archives(tmp_path / "ontime")
    found = ingest.run_archives_to_results(spark, str(root), str(tmp_path / "out"))
    direct = csv_members.ingest_monthly_csv(archives.read_archive_lines(spark, str(root)))
    counts = {r.origin: r.value for r in found.where("kind = 'airport_counts'").collect()}
    assert sum(counts.values()) == 2 * direct.count()
    assert {r[0] for r in found.select("kind").distinct().collect()} == set(ingest.RESULT_FIELDS)
    written = spark.read.text(f"{tmp_path}/out/text/airport_counts").collect()
    assert [r.value for r in written] == [f"{k}\t{int(v)}" for k, v in sorted(counts.items())]
    years = {r.year for r in spark.read.parquet(f"{tmp_path}/out/flights").select("year").distinct().collect()}
    assert years == {r.year for r in direct.select("year").distinct().collect()}
    extracted = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(f"{tmp_path}/out/csv")
    assert extracted.count() == len(MEMBER_A) + len(MEMBER_B)


def test_parsing_rules_on_invented_members(spark, tmp_path):
    root = _write_archives(tmp_path / "ontime")
    lines = archives.read_archive_lines(spark, str(root), root=str(root))
    rows = {(r.member, r.line_no): r for r in csv_members.ingest_monthly_csv(lines).collect()}
    assert rows[("a_2008_02.csv", 2)].carrier == "C1" and rows[("a_2008_02.csv", 2)].arr_delay == -5.0
    assert rows[("a_2008_02.csv", 5)].dep_delay is None and rows[("a_2008_02.csv", 5)].crs_dep_time == "2400"
    odd = rows[("a_2008_02.csv", 8)]
    assert odd.flight_date is None and odd.year is None and odd.origin == "AB" and odd.arr_delay == 4.0
    b = csv_members.ingest_monthly_csv(lines).where("member = 'b_2007_01.csv'").collect()
    assert [(r.line_no, r.origin, r.dest, r.arr_delay) for r in b] == [(2, "CCC", "AAA", 6.0)]
    bad = {(r.member, r.line_no): r.reason for r in csv_members.quarantine_bad_lines(lines).collect()}
    assert bad == {
        ("a_2008_02.csv", 3): "missing_arrival_delay",
        ("a_2008_02.csv", 6): "malformed",
        ("a_2008_02.csv", 7): "malformed",
        ("b_2007_01.csv", 4): "missing_arrival_delay",
    }
    counts = {r.member: r for r in csv_members.ingest_line_counts(lines).collect()}
    assert set(counts) == {"a_2008_02.csv", "b_2007_01.csv"}
    for r in counts.values():
        assert r.n_lines == r.n_header + r.n_empty + r.n_malformed + r.n_missing_arrival + r.n_kept
    assert (counts["a_2008_02.csv"].n_kept, counts["a_2008_02.csv"].n_columns) == (3, 10)
    assert (counts["b_2007_01.csv"].n_empty, counts["b_2007_01.csv"].n_columns) == (1, 12)


def test_ingest_job_survives_a_rerun(spark, tmp_path):
    root = _write_archives(tmp_path / "ontime")
    lines = archives.read_archive_lines(spark, str(root), root=str(root))
    out = str(tmp_path / "out")
    first = lines.where("archive = '2008/a.zip'")
    ingest.run_csv_ingest(spark, first, out)
    # A stop and a restart that feeds the first archive again, then the rest.
    counts = ingest.run_csv_ingest(spark, lines, out)
    assert counts == {"n_lines": 12, "n_malformed": 2, "n_missing_arrival": 2, "n_kept": 4}
    table = KeyedTable(spark, f"{out}/flights", ingest.LINE_KEY, partition_by="year").read()
    expected = csv_members.ingest_monthly_csv(lines)
    assert table.count() == expected.count() == 4
    assert table.select(*ingest.LINE_KEY).distinct().count() == 4
    quarantined = KeyedTable(spark, f"{out}/quarantine", ingest.LINE_KEY).read()
    assert quarantined.count() == 4


def test_top_airports_job_writes_tables_and_text(spark, tmp_path):
    root = _write_archives(tmp_path / "ontime")
    lines = archives.read_archive_lines(spark, str(root), root=str(root))
    out = str(tmp_path / "job")
    ranked = {r.airport: (r.rank, r.n_flights) for r in ingest.run_top_airports_from_csv(spark, lines, out).collect()}
    assert ranked == {"AAA": (1, 3), "CCC": (2, 3), "BBB": (3, 1)}
    text = [r.value for r in spark.read.text(f"{out}/top_airports").collect()]
    assert sorted(text) == ["AAA\t3", "BBB\t1", "CCC\t3"]
    assert spark.read.parquet(f"{out}/cleaned").where("year = 2008").count() == 2


def test_raw_csv_files_by_year_and_renamed_headers(spark, tmp_path):
    root = tmp_path / "raw"
    (root / "2008").mkdir(parents=True)
    (root / "2007").mkdir(parents=True)
    (root / "2008" / "perf_2008_02.csv").write_text("\n".join(MEMBER_A) + "\n")
    (root / "2007" / "perf_2007_01.csv").write_text("\n".join(MEMBER_B) + "\n")
    (root / "2007" / "notes_2007_01.txt").write_text("not a flight file\n")
    lines = archives.read_raw_csv(spark, str(root), [2007, 2008])
    assert {r.member for r in lines.select("member").distinct().collect()} == {"perf_2008_02.csv", "perf_2007_01.csv"}
    assert csv_members.ingest_monthly_csv(lines).count() == 4
    only_2008 = archives.read_raw_csv(spark, str(root), [2008])
    assert csv_members.ingest_monthly_csv(only_2008).count() == 3
    # A layout whose headers name the fields differently.
    renamed = {**csv_members.FIELD_NAMES, "carrier": "Carrier"}
    header = MEMBER_A[0].replace('"UniqueCarrier"', '"Carrier"')
    (root / "2009").mkdir()
    (root / "2009" / "perf_2009_01.csv").write_text("\n".join([header, *MEMBER_A[1:]]) + "\n")
    kept = csv_members.ingest_monthly_csv(archives.read_raw_csv(spark, str(root), [2009]), renamed).collect()
    assert sorted(r.carrier for r in kept) == ["C1", "C2", "C3"]
    wide = spark.createDataFrame([tuple(range(60))], ",".join(f"c{i} int" for i in range(60)))
    assert csv_members.first_columns(wide).columns == [f"c{i}" for i in range(55)]


def test_long_and_oddly_quoted_fields(spark):
    # Invented fields: text around closed quotes is data; only an open quote or a missing field is not.
    fields = ["x" * 100_000, '"' + "y, " * 50_000 + '"', 'ab "cd" ef', '"say ""hi"""', ""]
    lines = ["a,b,c", *(f"1,{f},2" for f in fields), '1,"open,2', "1,2"]
    rows = [("z.zip", "m.csv", i + 1, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "archive string, member string, line_no int, line string")
    found = csv_members.classify_lines(table).orderBy("line_no").select("kind", "values").collect()
    assert [r.kind for r in found] == ["header"] + ["data"] * len(fields) + ["malformed"] * 2
    assert [r["values"][1] for r in found[1:-2]] == fields


def test_a_member_twice_in_one_batch_is_stored_once(spark, tmp_path):
    members = [("z.zip", "a.csv", i + 1, line) for i, line in enumerate(MEMBER_A)]
    table = spark.createDataFrame(members * 2, "archive string, member string, line_no int, line string")
    counts = ingest.run_csv_ingest(spark, table, str(tmp_path / "twice"))
    assert counts["n_kept"] == KeyedTable(spark, str(tmp_path / "twice/flights"), ingest.LINE_KEY, partition_by="year").read().count()
    assert counts["n_lines"] == len(MEMBER_A)
