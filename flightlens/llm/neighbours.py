"""Approximate nearest neighbours with an inverted multi-index.

Each half of a unit vector is quantised on its own, so a few centroids per
half make many cells.  A query visits cells in the order of the summed
distance of their two centroids, with a heap, until they hold enough vectors,
and ranks what it finds by exact cosine.  How many are enough is measured: for
some of the queries the true neighbours are found by a search of all vectors,
and the wanted share of them must lie in the cells visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.vectors import matrix, unit, usable
from flightlens.session import cut_lineage

#: Vectors, and queries, of one cell that travel together.
PACK = 1024


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def train_centroids(points: np.ndarray, k: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Up to ``k`` centroids by k-means from random distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        own = squared_distances(points, centres).argmin(1)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (points.shape[1] + 1) // 2
    return points[:, :middle], points[:, middle:]


def visit_cells(left: np.ndarray, right: np.ndarray, filled: dict[int, int], enough: int) -> list[int]:
    """Cells with vectors in them, by summed distance, until they hold ``enough``.

    ``left`` and ``right`` are a query's distances to the centroids of either
    half; ``filled`` counts the vectors of each cell.  With both sides sorted,
    the next best pair is always next to one already visited.
    """
    first, second = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    l, r = left[first].tolist(), right[second].tolist()
    heap, waiting, out, held = [(l[0] + r[0], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heappop(heap)
        cell = int(first[i]) * len(r) + int(second[j])
        if n := filled.get(cell):
            out.append(cell)
            held += n
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(l) and b < len(r) and (a, b) not in waiting:
                waiting.add((a, b))
                heappush(heap, (l[a] + r[b], a, b))
    return out


def best_matches(asked: np.ndarray, points: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, float]]:
    """Places and cosines of the ``k`` best of ``points`` for one query, ties to the smaller id."""
    scores = points @ asked
    scores[ids == own] = -2
    bar = np.partition(scores, -k)[-k] if len(scores) > k else -2
    near = np.flatnonzero((scores >= bar - 1e-9) & (ids != own))
    # Summed row by row, equal vectors get equal scores wherever they stand.
    exact = (points[near] * asked).sum(1)
    order = np.lexsort((ids[near], -exact))[:k]
    return [(int(near[i]), float(exact[i])) for i in order]


def cells_needed(placed: DataFrame, asked: DataFrame, books: list[np.ndarray], filled: dict[int, int], k: int) -> list[int]:
    """For each true neighbour of the given few queries: the vectors in the cells up to its own."""
    queries = asked.toArrow()
    ids, points = queries.column("id").to_numpy(), unit(matrix(queries.column("v")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, cells, rows = batch.column("id").to_numpy(), batch.column("cell").to_numpy(), unit(matrix(batch.column("v")))
            found = [(i, int(cells[j]), s) for i, q in enumerate(points) for j, s in best_matches(q, rows, own, ids[i], k)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["q", "cell", "s"])

    order = Window.partitionBy("q").orderBy(F.desc("s"))
    best = placed.mapInArrow(search, "q long, cell long, s double").withColumn("r", F.row_number().over(order)).where(f"r <= {k}")
    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    counts[list(filled)] = list(filled.values())
    distances = [squared_distances(x, c) for x, c in zip(halves(points), books)]
    out = []
    for row in best.select("q", "cell").collect():
        summed = np.add.outer(distances[0][row.q], distances[1][row.q]).ravel()
        out.append(int(counts[summed <= summed[row.cell]].sum()))
    return out


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    centroids: int = 16,
    sample_rows: int = 20_000,
    recall: float = 0.95,
    audits: int = 200,
) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` that ``queries`` holds for.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision, nearest first, ties to the smaller id; a
    query is never its own neighbour.  Null, zero and non-finite vectors take
    no part.  Where fewer other vectors exist, all are returned.

    The centroids are fitted on at most ``sample_rows`` vectors, those with
    the smallest hash of their id; every vector is indexed.  Queries visit as
    many vectors as the share ``recall`` of the true neighbours of ``audits``
    queries needs: a few where vectors cluster, many where they don't.  Of
    equal vectors only the ``k + 1`` with the smallest ids are indexed: no
    other copy can be among the nearest ``k``.
    """
    rows = usable(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), queries.alias("asks")), "v")
    rows = rows.where("id is not null").withColumn("v", F.col("v").cast("array<double>"))
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    indexed = rows.select("id", "v").withColumn("copy", copy).where(f"copy <= {k + 1}").drop("copy")
    sample = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    books = [train_centroids(x, centroids) for x in halves(unit(matrix(sample.column("v"))))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [squared_distances(x, c).argmin(1) for x, c in zip(halves(unit(matrix(batch.column("v")))), books)]
            yield batch.append_column("cell", pa.array(near[0] * len(books[1]) + near[1], pa.int32()))

    placed = cut_lineage(indexed.mapInArrow(place, "id long, v array<double>, cell int"))
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"))
    # One number per cell, and at most centroids squared cells.
    filled = {r.cell: r.n for r in sizes.collect()}
    asking = rows.where("asks").select("id", "v")
    needed = cells_needed(placed, asking.orderBy(F.xxhash64("id"), "id").limit(audits), books, filled, k)
    enough = max(k + 1, int(np.quantile(needed, recall, method="higher"))) if needed else k + 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (squared_distances(x, c) for x, c in zip(halves(unit(matrix(batch.column("v")))), books))
            visits = [visit_cells(a, b, filled, enough) for a, b in zip(left, right)]
            yield batch.append_column("cells", pa.array(visits, pa.list_(pa.int32())))

    visits = asking.mapInArrow(route, "id long, v array<double>, cells array<int>").select("id", "v", F.explode("cells").alias("cell"))
    visits = cut_lineage(visits)
    # Members and queries of a large cell are cut into packs, and each pack of one side meets each of the other
    # in a group of its own, so that no task gathers a whole cell.
    packs = (
        sizes.withColumnRenamed("n", "members")
        .join(visits.groupBy("cell").agg(F.count("*").alias("queries")), "cell")
        .select("cell", *(F.ceil(F.col(c) / PACK).cast("int").alias(c) for c in ("members", "queries")))
    )
    own, other = F.expr("pmod(xxhash64(id), members)").cast("int"), F.expr("pmod(xxhash64(id), queries)").cast("int")
    members = placed.join(packs, "cell").select("cell", own.alias("m"), F.explode(F.expr("sequence(0, queries - 1)")).alias("q"), "id", "v")
    asked = visits.join(packs, "cell").select("cell", F.explode(F.expr("sequence(0, members - 1)")).alias("m"), other.alias("q"), "id", "v")

    def rank(members: pa.Table, queries: pa.Table) -> pa.Table:
        if not members.num_rows or not queries.num_rows:
            return RANKED.empty_table()
        ids, points = members.column("id").to_numpy(), unit(matrix(members.column("v")))
        found = [
            (i, int(ids[j]), s)
            for i, q in zip(queries.column("id").to_pylist(), unit(matrix(queries.column("v"))))
            for j, s in best_matches(q, points, ids, i, k)
        ]
        return pa.table([pa.array(x) for x in zip(*found)], schema=RANKED) if found else RANKED.empty_table()

    keys = ("cell", "m", "q")
    found = members.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


RANKED = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
