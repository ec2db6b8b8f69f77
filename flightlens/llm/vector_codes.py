"""Short codes for vectors: one codebook entry for each part of a vector.

A vector is scaled to integers and cut into equal parts.  Each part position
has a small codebook, learned in a few rounds that give every part its nearest
entry and move each entry to the mean of its parts.  All arithmetic is in
integers, so results are exact and do not depend on how rows are spread.

The nearest entry is found by an equal-average search.  By Cauchy-Schwarz, two
parts of ``d`` components whose sums differ by ``g`` are at least ``g * g / d``
apart in squared distance.  With the entries sorted by sum, the search goes
outward from a part's own sum and stops on either side once that bound exceeds
the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.vectors import matrix
from flightlens.session import cut_lineage

#: A scaled component beyond this, either way, could overflow the 64-bit sums of squares.
LARGEST = 1 << 24

#: Vectors searched at a time.
ROWS = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the index of its nearest entry (the lowest among ties) and their squared distance."""
    width = parts.shape[1]
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], parts.sum(1)
    start = np.searchsorted(sums, own)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))

    def compare(rows: np.ndarray, places: np.ndarray) -> None:
        entry = order[places]
        gap = parts[rows] - entries[entry]
        distance = np.einsum("ij,ij->i", gap, gap)
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
        best[rows[nearer]], found[rows[nearer]] = distance[nearer], entry[nearer]

    # The entry next to a part's own sum gives a first distance, so that the bound can stop the search early.
    compare(np.arange(len(parts)), np.minimum(start, len(entries) - 1))
    open_rows = {-1: np.arange(len(parts)), 1: np.arange(len(parts))}
    for reach in range(len(entries)):
        for side, rows in open_rows.items():
            places = start[rows] + (reach if side > 0 else -1 - reach)
            inside = (places >= 0) & (places < len(entries))
            rows, places = rows[inside], places[inside]
            gap = own[rows] - sums[places]
            near = gap * gap <= best[rows] * width
            open_rows[side] = rows[near]
            compare(rows[near], places[near])
        if not any(map(len, open_rows.values())):
            break
    return found, best


def scaled(vectors: pa.Array | pa.ChunkedArray, scale: int, parts: int) -> np.ndarray:
    """The vectors as integers, cut into parts: rows x parts x components."""
    whole = np.floor(matrix(vectors) * scale)
    if whole.size and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a component times {scale} is beyond {LARGEST} either way")
    return whole.astype(np.int64).reshape(len(whole), parts, -1)


def finite_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null or empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def _part_sums(vectors: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """Per part position and entry: how many parts are nearest to it, and their sum per component."""
    held = vectors.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = held.value
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                cut = scaled(batch.column(0).slice(at, ROWS), scale, len(books))
                for i, book in enumerate(books):
                    entry = nearest_entries(cut[:, i], book)[0]
                    counts[i] += np.bincount(entry, minlength=len(book))
                    np.add.at(sums[i], entry, cut[:, i])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])}
        )

    found = vectors.mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    # Decimals, as sums over very many rows could pass 64 bits.
    total = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(books.shape[2])]
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*total).alias("sums"))


def learn_codebooks(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> np.ndarray:
    """Codebooks, parts x entries x components, from all rows of ``vectors``.

    They start as the parts of the rows with the smallest keys (null keys
    last, equal keys in the order of their vectors), so fewer rows than
    ``entries`` give smaller codebooks.  In each round an entry becomes the
    mean of its parts, rounded down; an entry without parts stays.
    """
    first = vectors.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0][1]) % parts:
        raise ValueError(f"vectors of {len(first[0][1])} components can't be cut into {parts} equal parts")
    books = scaled(pa.array([row[1] for row in first]), scale, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        # At most parts * entries rows, whatever the size of the table.
        for row in _part_sums(vectors.select(vector), books, scale).collect():
            books[row.part, row.entry] = [int(total) // row.n for total in row.sums]
    return books


def encode_vectors(
    vectors: DataFrame, books: np.ndarray, vector: str = "embedding", scale: int = 256, code: str = "code", error: str = "error"
) -> DataFrame:
    """Add the code of each vector, two hex digits for each part, and its squared error as a long.

    Other columns pass through; columns named like the new ones are replaced.
    """
    held = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("code string, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        digits = np.array([f"{i:02x}" for i in range(256)], object)
        for batch in batches:
            codes, errors = [], [np.empty(0, np.int64)]
            for at in range(0, len(batch), ROWS):
                cut = scaled(batch.slice(at, ROWS), scale, len(held.value))
                found = [nearest_entries(cut[:, i], book) for i, book in enumerate(held.value)]
                codes.extend(reduce(np.add, [digits[entry] for entry, _ in found]))
                errors.append(sum(distance for _, distance in found))
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors))], ["code", "error"])

    found = vectors.withColumn("_found", encode(F.col(vector)))
    return found.withColumns({code: F.col("_found.code"), error: F.col("_found.error")}).drop("_found")


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", **settings: int
) -> tuple[DataFrame, np.ndarray]:
    """The code and error of every vector, the error over its label, and the codebooks.

    Rows whose vector is null or empty or holds null or non-finite components
    are left out; zero vectors, repeated rows and null keys are coded like any
    other.  Null labels count as one label.  An empty table gives an empty
    result.  Vectors of different lengths are an error.  ``settings`` are those
    of ``learn_codebooks``.
    """
    kept = finite_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label")), "vector")
    books = learn_codebooks(kept, "key", "vector", **settings)
    coded = cut_lineage(encode_vectors(kept, books, "vector", settings.get("scale", 256)).drop("vector"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("key").alias(key), "code", "error", "label_error"), books
