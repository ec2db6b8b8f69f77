"""Monthly on-time CSV members, one row per text line, parsed into flights.

Input rows carry ``archive``, ``member``, ``line_no`` and ``line`` (see
:mod:`flightlens.sources.archives` for reading them from zip or plain CSV
files).  Line 1 of each member is its header; the header names the columns,
so 55- and 75-column layouts read alike.

Parsing stays in the JVM: a full-match regular expression decides whether a
line is well-formed CSV (comma separated, double-quote quoting, ``""`` for a
quote inside quotes), and ``regexp_extract_all`` splits it into fields.  Each
data line is joined to its member's header (one row per member) to find
fields by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import fields

# One CSV field: runs of plain and of quoted text.  Possessive runs neither
# recurse nor backtrack, so a field may have any length.
_FIELD = r'(?:[^",]++|"[^"]*+")*+'
# A whole well-formed line: fields separated by commas.
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field followed by a comma, applied to the line with one comma appended.
_FIELD_THEN_COMMA = rf"({_FIELD}),"

# Flight fields by their header names in the public on-time layout.
FIELD_NAMES = {
    "flight_date": "FlightDate",
    "carrier": "UniqueCarrier",
    "flight_num": "FlightNum",
    "origin": "Origin",
    "dest": "Dest",
    "crs_dep_time": "CRSDepTime",
    "dep_delay": "DepDelay",
    "arr_delay": "ArrDelay",
}
KEPT_RAW_COLUMNS = 55
# Header names of those columns, in the order of the public on-time layout.
LAYOUT_COLUMNS = """
    Year Quarter Month DayofMonth DayOfWeek FlightDate UniqueCarrier AirlineID Carrier TailNum FlightNum
    Origin OriginCityName OriginState OriginStateFips OriginStateName OriginWac Dest DestCityName DestState
    DestStateFips DestStateName DestWac CRSDepTime DepTime DepDelay DepDelayMinutes DepDel15
    DepartureDelayGroups DepTimeBlk TaxiOut WheelsOff WheelsOn TaxiIn CRSArrTime ArrTime ArrDelay
    ArrDelayMinutes ArrDel15 ArrivalDelayGroups ArrTimeBlk Cancelled CancellationCode Diverted
    CRSElapsedTime ActualElapsedTime AirTime Flights Distance DistanceGroup CarrierDelay WeatherDelay
    NASDelay SecurityDelay LateAircraftDelay
""".split()

MEMBER_KEY = ["archive", "member"]
INGESTED_COLUMNS = [
    "archive",
    "member",
    "line_no",
    "flight_date",
    "year",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_delay",
    "arr_delay",
]


def split_fields(text: Column) -> Column:
    """The raw fields of a well-formed line, quotes still on."""
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_THEN_COMMA), 1)


def unquote(f: Column) -> Column:
    """Remove a field's surrounding quotes and undouble the quotes inside."""
    return F.when(
        f.startswith('"') & f.endswith('"'),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f)


def _unquote_all(arr: Column) -> Column:
    return F.transform(arr, unquote)


def first_columns(df: DataFrame, n: int = KEPT_RAW_COLUMNS) -> DataFrame:
    """Cut a wide table to its first ``n`` columns, the common prefix of all layouts."""
    return df.select(df.columns[:n])


def classify_lines(lines: DataFrame, field_names: dict[str, str] = FIELD_NAMES) -> DataFrame:
    """Every line of every ``.csv`` member with its parse outcome.

    Columns: archive, member, line_no, line (as stored), text (one trailing
    carriage return removed), kind (header, empty, malformed, data), values
    (fields of data lines, quotes still on: only the fields picked later are
    unquoted), header (unquoted header names), n_columns.
    """
    csv = lines.where(F.col("member").endswith(".csv")).withColumn(
        "text", F.regexp_replace("line", r"\r\z", "")
    )
    header = _unquote_all(split_fields(F.col("text")))
    # Field positions are found once per member, on the header row.
    headers = csv.where(F.col("line_no") == 1).select(
        *MEMBER_KEY,
        header.alias("header"),
        *[F.array_position(header, name).cast("int").alias(_pos(name)) for name in field_names.values()],
    )
    with_header = csv.join(headers, MEMBER_KEY, "left").withColumn("n_columns", F.size("header"))
    well_formed = F.col("text").rlike(WELL_FORMED)
    split = F.when((F.col("line_no") != 1) & (F.col("text") != "") & well_formed, split_fields(F.col("text")))
    # Exploding a one-element array makes the split a Generate step: the
    # optimizer cannot copy the regular expressions into every later field
    # pick or pushed-down filter, so each line is tokenised exactly once.
    tokens = with_header.select("*", F.explode(F.array(split)).alias("tokens"))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("text") == "", "empty")
        .when(F.col("tokens").isNull(), "malformed")
        .when(F.size("tokens") != F.col("n_columns"), "malformed")
        .otherwise("data")
    )
    classified = tokens.withColumn("kind", kind)
    return classified.select(
        *MEMBER_KEY,
        "line_no",
        "line",
        "text",
        "kind",
        F.when(F.col("kind") == "data", F.col("tokens")).alias("values"),
        "header",
        "n_columns",
        *[_pos(name) for name in field_names.values()],
    )


def _pos(name: str) -> str:
    return f"pos_{name}"


def _field(name: str) -> Column:
    pos = F.col(_pos(name))
    return F.when(pos > 0, unquote(F.get(F.col("values"), pos - 1)))


def parse_flights(classified: DataFrame, field_names: dict[str, str] = FIELD_NAMES) -> DataFrame:
    """Data lines as flight fields picked by header name.

    ``field_names`` maps each flight field to its header name; pass another
    mapping for files whose headers name the fields differently (it must
    also be given to :func:`classify_lines`).
    """
    data = classified.where(F.col("kind") == "data")
    picked = {k: _field(v) for k, v in field_names.items()}
    flight_date = fields.iso_date(picked["flight_date"])
    return data.select(
        *MEMBER_KEY,
        "line_no",
        "line",
        flight_date.alias("flight_date"),
        F.year(flight_date).alias("year"),
        picked["carrier"].alias("carrier"),
        picked["flight_num"].alias("flight_num"),
        picked["origin"].alias("origin"),
        picked["dest"].alias("dest"),
        picked["crs_dep_time"].alias("crs_dep_time"),
        fields.parse_number(picked["dep_delay"]).alias("dep_delay"),
        fields.parse_number(picked["arr_delay"]).alias("arr_delay"),
        _unquote_all(F.slice("values", 1, KEPT_RAW_COLUMNS)).alias("raw_fields"),
    )


def ingest_monthly_csv(lines: DataFrame, field_names: dict[str, str] = FIELD_NAMES) -> DataFrame:
    """Kept flights of the CSV members: well-formed lines with a numeric ArrDelay."""
    return parse_flights(classify_lines(lines, field_names), field_names).where(F.col("arr_delay").isNotNull())


def named_columns(lines: DataFrame) -> DataFrame:
    """Kept lines with the layout's first 55 columns as text under their header names.

    Fields are unquoted and otherwise unchanged.  A missing value is an empty
    text; null means that the member's header lacks the name.  ``flight_year``
    is the year of the flight date.
    """
    known = set(FIELD_NAMES.values())
    names = FIELD_NAMES | {name: name for name in LAYOUT_COLUMNS if name not in known}
    data = classify_lines(lines, names).where(F.col("kind") == "data")
    kept = data.where(fields.parse_number(_field("ArrDelay")).isNotNull())
    # All fields are unquoted in one step; one expression per column would be too much generated code.
    texts = kept.select("*", F.explode(F.array(_unquote_all(F.col("values")))).alias("texts"))

    def text(name: str) -> Column:
        return F.when(F.col(_pos(name)) > 0, F.get("texts", F.col(_pos(name)) - 1))

    return texts.select(
        *MEMBER_KEY,
        "line_no",
        *[text(name).alias(name) for name in LAYOUT_COLUMNS],
        F.year(fields.iso_date(_field("FlightDate"))).alias("flight_year"),
    )


# Texts are written as they are: empty ones quoted, nulls as nothing between commas.
CSV_LAYOUT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_named_columns(lines: DataFrame, path: str) -> None:
    """Write :func:`named_columns` as CSV files with a header, one new folder per year."""
    named_columns(lines).write.partitionBy("flight_year").options(**CSV_LAYOUT).csv(path)


def read_named_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read back the files of :func:`write_named_columns`, empty texts and nulls told apart."""
    columns = ["archive string", "member string", "line_no int", *[f"{name} string" for name in LAYOUT_COLUMNS]]
    reader = spark.read.schema(", ".join([*columns, "flight_year int"])).options(**CSV_LAYOUT)
    return reader.option("nullValue", "\0").option("emptyValue", "").csv(path)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become flights, with the reason and the stored line."""
    classified = classify_lines(lines)
    malformed = classified.where(F.col("kind") == "malformed").select(
        *MEMBER_KEY, "line_no", F.lit("malformed").alias("reason"), "line"
    )
    missing = (
        parse_flights(classified)
        .where(F.col("arr_delay").isNull())
        .select(*MEMBER_KEY, "line_no", F.lit("missing_arrival_delay").alias("reason"), "line")
    )
    return malformed.unionByName(missing)


def ingest_line_counts(lines: DataFrame) -> DataFrame:
    """Per member: lines read, header, empty, malformed, missing arrival delay, kept."""
    return count_lines(classify_lines(lines))


def count_lines(classified: DataFrame) -> DataFrame:
    """Per-member line counts of already classified lines."""
    arrival_ok = fields.is_number_text(_field(FIELD_NAMES["arr_delay"]))
    data = F.col("kind") == "data"
    return classified.groupBy(*MEMBER_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("kind") == "header").alias("n_header"),
        F.count_if(F.col("kind") == "empty").alias("n_empty"),
        F.count_if(F.col("kind") == "malformed").alias("n_malformed"),
        F.count_if(data & ~F.coalesce(arrival_ok, F.lit(False))).alias("n_missing_arrival"),
        F.count_if(data & F.coalesce(arrival_ok, F.lit(False))).alias("n_kept"),
        F.max("n_columns").cast("int").alias("n_columns"),
    )
