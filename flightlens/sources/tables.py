"""Reading input tables, and keyed serving tables with versioned upserts.

A keyed table is a folder of immutable Parquet data folders plus a manifest
per version (``_versions/<n>.json``).  A manifest names, for every partition
value, the data folders holding that partition's current rows.  An upsert
rewrites only the partitions its batch touches, or adds a folder to them if it
replaces no row, and then publishes a new
manifest with one atomic rename, so readers always see a complete version and
a failed write leaves the previous version intact.  Rewriting a table that is
being read never happens: each version writes into a fresh folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.sources import storage

_PART = "__partition"
_ALL = "*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: A partition of so many data folders is rewritten as one by the next upsert that touches it.
MAX_FOLDERS = 32


def _partition_name(value) -> str:
    return _NULL_PARTITION if value is None else str(value)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class KeyedTable:
    """A table with a primary key, updated by upserts into new versions.

    ``keys`` are the primary-key columns.  ``partition_by`` optionally names one
    integer column (such as a year) so that upserts only rewrite the
    partitions their rows fall in; the column must be part of the key or a
    function of it, so that a key never moves between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = partition_by

    # -- versions -------------------------------------------------------------

    def _versions_dir(self) -> str:
        return f"{self.path}/_versions"

    def versions(self) -> list[int]:
        names = storage.list_names(self.spark, self._versions_dir())
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def manifest(self, version: int | None = None) -> dict | None:
        if version is None:
            version = self.latest_version()
        if version is None:
            return None
        return json.loads(
            storage.read_text(self.spark, f"{self._versions_dir()}/{version:08d}.json")
        )

    # -- reading --------------------------------------------------------------

    def read(self, version: int | None = None, partitions: Sequence[int] | None = None) -> DataFrame:
        """The rows of one version (the newest by default).

        ``partitions`` restricts the read to some partition values, which
        prunes whole folders before any file is opened.
        """
        m = self.manifest(version)
        if m is None:
            raise FileNotFoundError(f"no published version of table {self.path}")
        names = None if partitions is None else [_partition_name(p) for p in partitions]
        return self._read_manifest(m, names)

    def _read_manifest(self, m: dict, names: Sequence[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(m["schema"]))
        dirs = m["partitions"]
        if names is not None:
            wanted = set(names)
            dirs = {k: v for k, v in dirs.items() if k in wanted}
        if not dirs:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{d}" for folders in dirs.values() for d in _folders(folders)]
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writing --------------------------------------------------------------

    def upsert(
        self,
        rows: DataFrame,
        order_by: Sequence[Column] | None = None,
        delete_keys: DataFrame | None = None,
        batch: str | int | None = None,
        replace: bool = False,
        writer: str | None = None,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        partitions: Sequence[int | None] | None = None,
        arrives_by: Sequence[str] | None = None,
        unique: bool = False,
    ) -> int | None:
        """Publish a new version where ``rows`` replace the stored rows by key.

        Without ``order_by`` an incoming row always replaces the stored row of
        its key, and of incoming rows that repeat a key one is kept.  With ``order_by``, the
        stored and incoming rows of a key compete and the largest by those
        columns wins, which makes the upsert idempotent and independent of how
        loads are batched.  ``delete_keys`` removes keys (after the merge).  With
        ``replace`` the new version holds the incoming rows alone.

        ``merge`` decides otherwise: given the stored rows of the partitions
        touched and the incoming rows, both in the columns of ``rows``, it
        returns the rows that these partitions hold from now on.  For a table
        without stored rows it gets none.  ``partitions`` names the partitions
        touched, if they are known or may lose all their rows; otherwise they
        are those of ``rows`` and ``delete_keys``.

        ``arrives_by`` names key columns whose values mostly arrive once, such
        as the file that a line comes from.  If none of the incoming values is
        stored, the rows are added without rewriting the stored ones.  It goes
        with none of ``order_by``, ``delete_keys`` and ``merge``.

        ``unique`` says that no two of the ``rows`` share a key, which spares
        a large table the shuffle that looks for repeats.

        ``batch`` is an increasing marker of the input applied (a batch id or
        a load day).  When the newest version already records a marker at or
        beyond it, nothing is written: replaying a batch after a restart adds
        nothing.  Markers are compared only within one ``writer``, such as a
        stream, whose batches another writer's do not continue.  Returns the
        new version number, or None when skipped.
        """
        if self.holds_batch(batch, writer):
            return None
        current = self.manifest()
        if replace:
            current = None

        if replace:
            # Nothing stored stays, so the partitions are those that get written.
            touched_names = []
        elif self.partition_by is not None and partitions is not None:
            touched_names = [_partition_name(p) for p in partitions]
        elif self.partition_by is not None:
            touched_df = rows.select(self.partition_by)
            if delete_keys is not None:
                touched_df = touched_df.unionByName(delete_keys.select(self.partition_by))
            # The distinct partition values of one batch: bounded by the number
            # of partitions (years or months), never by the number of rows.
            touched_names = sorted({_partition_name(r[0]) for r in touched_df.distinct().collect()})
        else:
            touched_names = [_ALL]

        if current is not None:
            stored = self._read_manifest(current, None if self.partition_by is None else touched_names)
        else:
            stored = None

        adds = arrives_by is not None and stored is not None and self._only_adds(current, touched_names, stored, rows, arrives_by)
        if adds:
            stored = None
        if merge is not None:
            stored = rows.where(F.lit(False)) if stored is None else stored
            merged = merge(stored, rows).select(*rows.columns)
        else:
            merged = self._merge(stored, rows, order_by, unique)
        if delete_keys is not None:
            merged = merged.join(delete_keys.select(*self.keys).distinct(), self.keys, "left_anti")

        version = (self.latest_version() or 0) + 1
        data_rel = f"data/v={version:08d}-{uuid.uuid4().hex[:12]}"
        data_abs = f"{self.path}/{data_rel}"
        if self.partition_by is not None:
            # The rows of a partition meet before they are written.  Otherwise every
            # task writes a small file into every partition.
            (
                merged.withColumn(_PART, F.col(self.partition_by))
                .hint("rebalance", _PART)
                .sortWithinPartitions(_PART)
                .write.partitionBy(_PART)
                .parquet(data_abs)
            )
            written = {
                n.split("=", 1)[1]: f"{data_rel}/{n}"
                for n in storage.list_names(self.spark, data_abs)
                if n.startswith(_PART + "=")
            }
        else:
            merged.write.parquet(data_abs)
            written = {_ALL: data_rel}
        parts = dict(current["partitions"]) if current is not None else {}
        if not adds:
            for name in touched_names:
                parts.pop(name, None)
        for name, folder in written.items():
            parts[name] = [*_folders(parts.get(name, [])), folder]

        manifest = {
            "version": version,
            "keys": self.keys,
            "partition_by": self.partition_by,
            "schema": rows.schema.json(),
            "partitions": parts,
            "batch": batch if batch is not None else (current or {}).get("batch"),
            "writer": writer if writer is not None else (current or {}).get("writer"),
        }
        storage.mkdirs(self.spark, self._versions_dir())
        if not storage.write_text_atomically(
            self.spark, f"{self._versions_dir()}/{version:08d}.json", json.dumps(manifest)
        ):
            raise RuntimeError(f"another writer published version {version} of {self.path}")
        return version

    def written_by_other(self, writer: str | None) -> bool:
        """True when the newest version comes from another named writer."""
        last = (self.manifest() or {}).get("writer")
        return writer is not None and last is not None and last != writer

    def holds_batch(self, batch: str | int | None, writer: str | None = None) -> bool:
        """True when the newest version records this writer's ``batch`` or a later one."""
        last = (self.manifest() or {}).get("batch")
        if batch is None or last is None or self.written_by_other(writer):
            return False
        return _marker_key(last) >= _marker_key(batch)

    def _only_adds(self, current: dict, touched: Sequence[str], stored: DataFrame, rows: DataFrame, by: Sequence[str]) -> bool:
        """True when no stored row shares its values of ``by`` with an incoming row, and no partition has too many folders."""
        if any(len(_folders(current["partitions"].get(name, []))) >= MAX_FOLDERS for name in touched):
            return False
        return stored.select(*by).distinct().join(rows.select(*by).distinct(), list(by), "left_semi").isEmpty()

    def _merge(self, stored: DataFrame | None, rows: DataFrame, order_by, unique: bool) -> DataFrame:
        if order_by is None:
            rows = rows if unique else rows.dropDuplicates(self.keys)
            if stored is None:
                return rows
            return stored.join(rows.select(*self.keys), self.keys, "left_anti").unionByName(rows)
        both = rows if stored is None else stored.unionByName(rows)
        w = Window.partitionBy(*self.keys).orderBy(*[c.desc() for c in order_by])
        return both.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def _folders(entry: str | Sequence[str]) -> list[str]:
    """The data folders of a manifest's partition; older manifests name a single one."""
    return [entry] if isinstance(entry, str) else list(entry)


def _marker_key(marker):
    return (0, marker) if isinstance(marker, int) else (1, str(marker))
