"""Read zip archives and plain CSV files into one row per text line.

Archives: Spark lists the files, tasks list the members from each archive's
index, and every member is then read by a task of its own, as a stream.  So
one archive with many members keeps many tasks busy, and memory does not grow
with a member's size.  Python on the executors opens the archives itself,
because a zip file must be read out of order: from a mounted folder, or from a
URI that pyarrow can open, such as ``hdfs://`` or ``s3://``.

Plain files are read by Spark's own text scan, which splits large ones.

Both give the layout of the ``csv_lines`` table: archive, member, line_no
(1-based within the member), line (without its line break; a carriage return
before the break is kept), plus a ``line_id`` hash.  Members that are not CSV
are given too; the CSV parser ignores them.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.session import checkpoint_dir, cut_lineage

MEMBERS_SCHEMA = "archive string, member string"
LINES_SCHEMA = "archive string, member string, line_no int, line string"

_CHUNK_ROWS = 20000


def open_file(path: str, mode: str = "rb") -> BinaryIO:
    """Open a mounted path or a URI, for reading (``rb``, seekable) or writing (``wb``)."""
    path = re.sub(r"^file:/*", "/", path)
    if "://" not in path:
        return open(path, mode)
    from pyarrow.fs import FileSystem

    system, name = FileSystem.from_uri(path)
    return system.open_input_file(name) if mode == "rb" else system.open_output_stream(name)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path in files["path"]:
            with open_file(path) as f, zipfile.ZipFile(f) as archive:
                names = [i.filename for i in archive.infolist() if not i.is_dir()]
            yield pd.DataFrame({"archive": path, "member": names}, dtype=object)


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for members in batches:
        for path, member in zip(members["archive"], members["member"]):
            with open_file(path) as f, zipfile.ZipFile(f) as archive, archive.open(member) as content:
                start = 1
                while lines := [x.removesuffix(b"\n").decode("utf-8", "replace") for x in islice(content, _CHUNK_ROWS)]:
                    yield pd.DataFrame({"archive": path, "member": member, "line_no": range(start, start + len(lines)), "line": lines})
                    start += len(lines)


def _with_ids(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_id", F.xxhash64("archive", "member", "line_no"))


def read_archive_lines(spark: SparkSession, path: str, glob: str = "*.zip", root: str | None = None) -> DataFrame:
    """Lines of every archive under ``path`` whose name matches ``glob``.

    ``root``, when given, is removed from the front of archive paths so they
    read as relative names (``ontime/2006/...``).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    members = cut_lineage(files.mapInPandas(_list_members, MEMBERS_SCHEMA))
    # A number given here is kept as it is, where the session would merge partitions this small.
    lines = members.repartition(max(1, members.count())).mapInPandas(_read_members, LINES_SCHEMA)
    if root is not None:
        prefix = re.sub(r"^file:/*", "/", root.rstrip("/") + "/")
        lines = lines.withColumn("archive", F.regexp_replace("archive", r"^(file:)?/*" + re.escape(prefix.lstrip("/")), ""))
    return _with_ids(lines)


def extract_csv_members(lines: DataFrame, path: str) -> None:
    """Write each ``.csv`` member of :func:`read_archive_lines` as one plain file; other members are skipped.

    The files lie in folders named after their archive and member.
    """
    members = lines.where(F.col("member").endswith(".csv")).select("archive", "member", "line_no", "line")
    ordered = members.sortWithinPartitions("archive", "member", "line_no").drop("line_no")
    ordered.write.partitionBy("archive", "member").option("lineSep", "\n").text(path)


def _number_lines(scan: DataFrame) -> DataFrame:
    """Number the lines of every file from 1, however the scan splits it.

    ``scan`` has the lines as ``value``.  They are stored once with the part of
    the file they come from and their place in the scan.  A part's first line
    follows the lines of all earlier parts, which are few and counted apart.
    (Two scans could split the files differently when executors come and go.)
    """
    spark = scan.sparkSession
    stored = f"{checkpoint_dir(spark)}/raw-lines-{uuid.uuid4().hex}"
    scan.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
    ).write.parquet(stored)
    lines = spark.read.parquet(stored)
    parts = lines.groupBy("file", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    numbered = lines.join(starts, ["file", "part"])
    return numbered.withColumn("line_no", (F.col("place") + F.col("shift")).cast("int")).withColumnRenamed("value", "line")


def read_extracted_members(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files written by :func:`extract_csv_members`."""
    scan = spark.read.schema("value string, archive string, member string").option("lineSep", "\n").text(path)
    return _with_ids(_number_lines(scan).select("archive", "member", "line_no", "line"))


def read_raw_csv(spark: SparkSession, root: str, years, pattern: str = "*_{year}_*.csv") -> DataFrame:
    """Lines of the monthly CSV files of the given years, one scan for all years.

    Files are found as ``<root>/<year>/<pattern>``; every file is one member
    and its folder stands for the archive, so the lines feed the same parser
    as zipped members.
    """
    paths = [f"{root.rstrip('/')}/{y}/{pattern.format(year=y)}" for y in years]
    numbered = _number_lines(spark.read.option("lineSep", "\n").text(paths))
    folder, name = (F.regexp_extract("file", r"^(.*)/([^/]*)$", i) for i in (1, 2))
    return _with_ids(numbered.select(F.url_decode(folder).alias("archive"), F.url_decode(name).alias("member"), "line_no", "line"))
