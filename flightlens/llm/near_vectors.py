"""Near-duplicate vectors by small-world graphs, one per shard.

The vectors of a label are dealt to shards, and each shard's vectors are built
into a hierarchical navigable small-world graph.  Every vector of the label is
looked up in every shard of it.  Before a graph is used, its answers for
vectors with few and with many links are compared with an exhaustive search,
and its beam is widened until they agree.  Links are verified by their exact cosine, and
linked vectors form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import Forest, connected_components
from flightlens.llm.vectors import matrix, unit, usable
from flightlens.session import cut_lineage


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, nearest by cosine."""

    def __init__(self, points: np.ndarray, neighbours: int = 12, beam: int = 40, seed: int = 5, detour: float = 0.01):
        self.points = points.astype(np.float32)
        self.most = neighbours
        self.beam = beam
        self.detour = detour
        rng = np.random.default_rng(seed)
        heights = np.minimum((-np.log(rng.random(len(points)) + 1e-300) / np.log(neighbours)).astype(int), 8)
        self.links: list[dict[int, np.ndarray]] = [{} for _ in range(int(heights.max(initial=0)) + 1)]
        self.entry = -1
        self.top = -1
        for node, height in enumerate(heights.tolist()):
            self._insert(node, height)

    def search(self, q: np.ndarray, level: int, entries: list[int], beam: int) -> list[tuple[float, int]]:
        """Up to ``beam`` nearest nodes of a level as (cosine, node), found by best-first search."""
        links, points = self.links[level], self.points
        seen = set(entries)
        found = [(float(points[e] @ q), e) for e in entries]
        ahead = [(-s, e) for s, e in found]
        found.sort()
        ahead.sort()
        while ahead:
            s, node = heappop(ahead)
            if len(found) >= beam and -s < found[0][0]:
                break
            new = [x for x in links[node].tolist() if x not in seen]
            if not new:
                continue
            seen.update(new)
            for cosine, x in zip((points[new] @ q).tolist(), new):
                if len(found) < beam:
                    heappush(found, (cosine, x))
                elif cosine > found[0][0]:
                    heapreplace(found, (cosine, x))
                else:
                    continue
                heappush(ahead, (-cosine, x))
        return found

    def _choose(self, near: list[tuple[float, int]], most: int) -> np.ndarray:
        """Nearest first, but those closer to a chosen one than to the node come last, to keep ways out."""
        order = [x for _, x in sorted(near, reverse=True)]
        own = [s for s, _ in sorted(near, reverse=True)]
        among = self.points[order] @ self.points[order].T
        chosen, passed = [], []
        for i in range(len(order)):
            if len(chosen) == most:
                break
            (passed if chosen and among[i, chosen].max() > own[i] else chosen).append(i)
        chosen += passed[: most - len(chosen)]
        return np.array([order[i] for i in chosen], np.int64)

    def _insert(self, node: int, height: int) -> None:
        q = self.points[node]
        entries = [self.entry]
        for level in range(self.top, -1, -1):
            if level > height:
                entries = [max(self.search(q, level, entries, 1))[1]]
                continue
            near = self.search(q, level, entries, self.beam)
            entries = [x for _, x in near]
            most = self.most * (2 if level == 0 else 1)
            links = self.links[level]
            links[node] = self._choose(near, self.most)
            for x in links[node].tolist():
                both = np.append(links[x], node)
                if len(both) > most:
                    both = self._choose(list(zip((self.points[both] @ self.points[x]).tolist(), both.tolist())), most)
                links[x] = both
        for level in range(self.top + 1, height + 1):
            self.links[level][node] = np.empty(0, np.int64)
        if height > self.top:
            self.top, self.entry = height, node

    def within(self, q: np.ndarray, least: float, beam: int) -> np.ndarray:
        """The nodes with a cosine of ``least`` or more that a beam search and its surroundings reach.

        A beam as wide as the graph means an exhaustive search.
        """
        q = q.astype(np.float32)
        if beam >= len(self.points):
            return np.flatnonzero(self.points @ q >= least)
        entries = [self.entry]
        for level in range(self.top, 0, -1):
            entries = [max(self.search(q, level, entries, 1))[1]]
        hits = np.array([x for s, x in self.search(q, 0, entries, beam) if s >= least], np.int64)
        # More nodes may lie within reach than the beam found: follow links as long as they lead to new ones,
        # also over nodes just out of reach, which can stand between two groups of hits.
        seen = np.zeros(len(self.points), bool)
        seen[hits] = True
        edge, found = hits, [hits]
        while len(edge):
            new = self.around(edge)
            new = np.unique(new[~seen[new]])
            seen[new] = True
            cosines = self.points[new] @ q
            edge = new[cosines >= least - self.detour]
            found.append(new[cosines >= least])
        return np.concatenate(found)

    @cached_property
    def both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The lowest level's links in both directions, so that nodes no link leads to are found, too."""
        out = [(node, x) for node, links in self.links[0].items() for x in links.tolist()]
        a, b = np.array(out, np.int64).reshape(-1, 2).T
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.argsort(a, kind="stable")
        return np.searchsorted(a[order], np.arange(len(self.points) + 1)), b[order]

    def around(self, nodes: np.ndarray) -> np.ndarray:
        first, other = self.both_ways
        counts = first[nodes + 1] - first[nodes]
        skipped = np.cumsum(counts) - counts
        return other[np.arange(counts.sum()) + np.repeat(first[nodes] - skipped, counts)]

    def audited_beam(self, least: float, recall: float, audits: int = 1000, sampled: int = 3000) -> int:
        """The first beam, doubled as needed, that finds the wanted share of links in groups of every size.

        Half of the audited vectors are points of the graph, half are moved a
        little away from one, as vectors of other shards are.  They are
        classed by their number of links, and every class must reach
        ``recall`` as the mean of its vectors' own shares: the many links of
        a large group would outweigh all that small ones miss.
        """
        rng = np.random.default_rng(6)
        asked = self.points[rng.permutation(len(self.points))[:sampled]]
        aside = rng.normal(size=asked.shape).astype(np.float32)
        aside -= (aside * asked).sum(1, keepdims=True) * asked
        aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-12)
        cosine = (1 + least) / 2
        asked[1::2] = cosine * asked[1::2] + np.sqrt(1 - cosine * cosine) * aside[1::2]
        links = np.array([np.count_nonzero(self.points @ q >= least) for q in asked])
        sizes = np.frexp(links)[1]
        classes = [np.flatnonzero(sizes == size)[:audits] for size in np.unique(sizes[links > 0])]
        beam = 16
        while beam < len(self.points) // 8:
            if all(self._reaches(recall, asked[own], links[own], least, beam) for own in classes):
                return beam
            beam *= 2
        return len(self.points)

    def _reaches(self, recall: float, asked: np.ndarray, links: np.ndarray, least: float, beam: int) -> bool:
        """Whether the mean share of links found is ``recall`` or more; stops once it cannot be."""
        spare = (1 - recall) * len(asked) + 1e-9
        for q, n in zip(asked, links):
            spare -= 1 - len(self.within(q, least, beam)) / n
            if spare < 0:
                return False
        return True


def link_near_vectors(
    vectors: DataFrame,
    least: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    shard_rows: int = 20_000,
    recall: float = 0.999,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null label link when their cosine is ``least`` or
    more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the vector that has it.  Vectors that are null, zero or hold null or
    non-finite components link with nothing.  Repeated rows count as vectors
    of their own with one id.

    Equal vectors are folded into one before the search, so any number of
    copies costs a single lookup.  Each shard streams through one task: first
    its own vectors, at most about ``shard_rows``, then the queries.  Only
    links that join something leave a task.
    """
    valid = usable(vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), F.col(label).alias("l")), "v")
    valid = valid.where("l is not null and id is not null")
    distinct = cut_lineage(valid.groupBy("l", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    shards = distinct.groupBy("l").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = distinct.join(shards, "l").withColumn("own", F.expr("pmod(xxhash64(id), shards)").cast("int"))
    stored = dealt.select("l", F.col("own").alias("shard"), F.lit(0).alias("asks"), "id", "copies", "v")
    asking = dealt.select("l", F.explode(F.expr("sequence(0, shards - 1)")).alias("shard"), F.lit(1).alias("asks"), "id", "copies", "v")
    lined_up = stored.union(asking).repartition("l", "shard").sortWithinPartitions("l", "shard", "asks", "id")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph = None, [], None
        for batch in batches:
            where = list(zip(*(batch.column(c).to_pylist() for c in ("l", "shard", "asks"))))
            cuts = [0, *(i for i in range(1, len(where)) if where[i] != where[i - 1]), len(where)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                ids, copies = part.column("id").to_numpy(), part.column("copies").to_numpy()
                points = unit(matrix(part.column("v")))
                if where[a][:2] != shard:
                    shard, held, graph = where[a][:2], [], None
                if where[a][2] == 0:
                    held.append((ids, copies, points))
                    continue
                if graph is None:
                    own_ids, own_copies, own = map(np.concatenate, zip(*held))
                    graph = SmallWorld(own)
                    # The graph works in single precision; what it finds is checked in double.
                    beam = graph.audited_beam(least - 1e-5, recall)
                counts, forest = np.zeros(len(ids), np.int64), Forest()
                for i, q in enumerate(points):
                    near = graph.within(q, least - 1e-5, beam)
                    near = near[own[near] @ q >= least]
                    same = own_ids[near] == ids[i]
                    # A vector's own copies link with it even where rounding puts their cosine under the bar.
                    counts[i] = own_copies[near[~same]].sum()
                    for x in own_ids[near[~same]].tolist():
                        forest.join(int(ids[i]), x)
                a_ids, b_ids = np.array(forest.links, np.int64).reshape(-1, 2).T
                none = np.full(len(ids), None)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids, a_ids]), pa.int64()),
                        pa.array([*none, *b_ids], pa.int64()),
                        pa.array(np.concatenate([counts, np.zeros(len(a_ids), np.int64)]), pa.int64()),
                    ],
                    ["a", "b", "n"],
                )

    found = cut_lineage(lined_up.mapInArrow(look_up, "a long, b long, n long"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    classes = (
        distinct.join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("l", "v", (F.col("n") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("v"), F.col(label).alias("l"))
    return rows.join(classes, ["l", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
