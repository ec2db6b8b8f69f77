"""Write page captures to WARC archives and index them in global order.

Records are written in the order in which pages arrive.  Reading an archive
back gives a run of captures, sorted by URL key and time.  Runs are cut at
common keys, and each range of keys merges its parts of all runs with a loser
tree, so every URL's history comes out in one piece and in order without
sorting all captures together.

Archives are written by Spark's text writer, with the two line breaks that end
a WARC record as line separator, and read as binary files, so both work on any
file system that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.session import cut_lineage

END = "\r\n\r\n"
CHUNK = 1 << 20

#: Captures of one archive at most; at usual page sizes some tens of megabytes.
ARCHIVE_ROWS = 10_000

#: Captures that one range of keys holds, about, and the keys looked at for each cut.
RANGE_ROWS, LOOKED_AT = 200_000, 20


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: eight groups of 20 bits, four characters each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_text() -> Column:
    """A WARC record of the columns that :func:`write_archives` prepares, without its end."""
    revisit = F.col("original") != F.col("id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    name = lambda c: F.concat(F.lit("<urn:capture:"), c, F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("id"))),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
        line("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", name(F.col("original"))),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_rows: int = ARCHIVE_ROWS) -> None:
    """Write one WARC record per row of ``pages`` to gzip archives in a new ``folder``.

    ``pages`` has ``id``, ``url``, ``payload`` and ``at``, a timestamp.  Of
    records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is the response and the others revisit it, without
    their payload.  A null payload counts as empty, and a null url gives a
    record without one.
    """
    full = pages.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("size", F.octet_length("payload").cast("long"))
    full = full.withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    latest = full.where(f"size >= {least_bytes}").groupBy("digest").agg(F.max("id").alias("original"))
    records = full.join(latest, "digest", "left").withColumn(
        "original", F.when(F.col("size") >= least_bytes, F.col("original")).otherwise(F.col("id"))
    )
    writer = records.select(record_text().alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", archive_rows).text(folder)


class Archive:
    """Reads a gzip archive a chunk at a time."""

    def __init__(self, packed: memoryview):
        self.packed, self.at = packed, 0
        self.inflate = zlib.decompressobj(31)
        self.held = b""
        self.offset = 0

    def more(self) -> bytes:
        while True:
            if self.inflate.eof and self.inflate.unused_data:
                rest, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
            else:
                rest = self.inflate.unconsumed_tail or bytes(self.packed[self.at : self.at + CHUNK])
                self.at += 0 if self.inflate.unconsumed_tail else CHUNK
            if not rest:
                return b""
            if out := self.inflate.decompress(rest, CHUNK):
                return out

    def header(self) -> bytes | None:
        """Everything up to the next empty line, or None at the end."""
        while (to := self.held.find(END.encode())) < 0:
            if not (new := self.more()):
                return None
            self.held += new
        out, self.held = self.held[:to], self.held[to + 4 :]
        self.offset += to + 4
        return out

    def body(self, size: int) -> Iterator[bytes]:
        self.offset += size
        while size:
            if not self.held and not (new := self.more()):
                raise ValueError("the archive ends within a record")
            self.held = self.held or new
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def capture_id(name: str) -> int:
    return int(name.removeprefix("<urn:capture:").removesuffix(">"))


def read_records(packed: memoryview) -> Iterator[dict]:
    """Every record's index entry; a payload that doesn't fit its digest is an error."""
    archive = Archive(packed)
    while True:
        offset = archive.offset
        if (head := archive.header()) is None:
            return
        warc = fields(head)
        http = archive.header()
        size = int(fields(http)["Content-Length"])
        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if warc["WARC-Type"] == "response":
            sha1 = hashlib.sha1()
            for part in archive.body(size):
                sha1.update(part)
            if base64.b32encode(sha1.digest()).decode() != digest:
                raise ValueError(f"payload of {warc['WARC-Record-ID']} doesn't fit its digest")
        b"".join(archive.body(4))
        refers_to = warc.get("WARC-Refers-To")
        yield {
            "url_key": url_key(warc.get("WARC-Target-URI", "")),
            "captured_at": warc["WARC-Date"],
            "id": capture_id(warc["WARC-Record-ID"]),
            "record_type": warc["WARC-Type"],
            "payload_bytes": size,
            "payload_digest": digest,
            "refers_to": refers_to and capture_id(refers_to),
            "offset": offset,
        }


def url_key(url: str) -> str:
    """The URL with its host reversed, for sorting: ``http://www.a.org/b?c`` is ``org,a)/b?c``."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    query = "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{host}{f':{port}' if port not in (None, 80, 443) else ''}){parts.path or '/'}{'?' + query if query else ''}"


ENTRY = (
    "run string, place long, url_key string, captured_at string, id long, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, offset long"
)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of each archive as a run, sorted by URL key, time and id."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                run = pd.DataFrame(read_records(memoryview(content.as_buffer())))
                if len(run):
                    run = run.sort_values(["url_key", "captured_at", "id"], ignore_index=True)
                    run["refers_to"] = run["refers_to"].astype("Int64")
                    run.insert(0, "run", path.rsplit("/", 1)[-1])
                    run.insert(1, "place", range(len(run)))
                    yield pa.RecordBatch.from_pandas(run, preserve_index=False)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(index, ENTRY)


class LoserTree:
    """Merges sorted runs; every inner node remembers the loser of its match."""

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        n = len(self.runs)
        self.losers = [-1] * n
        winners = [-1] * n + list(range(n))
        for node in range(n - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.beats(a, b) else (b, a)
        self.best = winners[1] if n > 1 else n - 1

    def beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) < (y, b))

    def __iter__(self) -> Iterator[tuple]:
        n = len(self.runs)
        while self.best >= 0 and (head := self.heads[self.best]) is not None:
            yield head
            self.heads[self.best] = next(self.runs[self.best], None)
            # Only the matches on the way from the winner's run to the root are played again.
            node, best = (self.best + n) // 2, self.best
            while node:
                if self.beats(self.losers[node], best):
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.best = best


def merge_runs(runs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All captures with their ``range`` and their ``position`` in it, which together give the global order.

    Ranges are cut by URL key, time and id, so that a URL with very many
    captures spreads over several ranges.
    """
    runs = cut_lineage(runs)
    count = runs.count()
    ranges = -(-count // range_rows)
    keys = runs.select("url_key", "captured_at", "id")
    looked_at = keys.where(F.expr(f"pmod(xxhash64(id, run, place), {count}) < {ranges * LOOKED_AT}")) if ranges > 1 else keys.limit(0)
    # About LOOKED_AT keys for every range_rows captures.
    seen = sorted(map(tuple, looked_at.collect()))
    cuts = [seen[i * len(seen) // ranges] for i in range(1, ranges)] if seen else []

    @F.arrow_udf("int")
    def range_of(url: pa.Array, at: pa.Array, id: pa.Array) -> pa.Array:
        rows = zip(url.to_pylist(), at.to_pylist(), id.to_pylist())
        return pa.array([bisect_right(cuts, row) for row in rows], pa.int32())

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["run", "place"], ignore_index=True)
        entries = list(zip(part["url_key"], part["captured_at"], part["id"], part.index))
        starts = [*part.index[part["run"] != part["run"].shift()], len(part)]
        order = [entry[-1] for entry in LoserTree(entries[a:b] for a, b in zip(starts, starts[1:]))]
        return part.loc[order].assign(position=range(len(part)))

    ranged = runs.withColumn("range", range_of("url_key", "captured_at", "id"))
    return ranged.groupBy("range").applyInPandas(merge, f"{ENTRY}, range int, position long").drop("place")


def index_captures(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and return the merged index read back from them."""
    write_archives(pages, folder, least_bytes)
    return merge_runs(read_runs(pages.sparkSession, folder))
