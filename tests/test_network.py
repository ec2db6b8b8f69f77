"""Route network: reachability against a plain BFS, PageRank against a dense solve."""

from collections import defaultdict, deque

import numpy as np
import pytest

from compare import duckdb_rows
from flightlens.plans import network
from flightlens.plans.reference_sql import reference_sql

EDGES_SQL = """
SELECT origin AS src, dest AS dst, count(*) AS w
FROM cleaned_flights
WHERE length(origin) = 3 AND length(dest) = 3 AND origin <> dest {extra}
GROUP BY origin, dest
"""


def _edges(data_dir, extra=""):
    body = reference_sql("clean_flight_records").replace("SELECT * FROM cleaned_flights", EDGES_SQL.format(extra=extra))
    return duckdb_rows(data_dir, body)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reachable_airports_match_breadth_first_search(spark, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    edges = _edges(data_dir, "AND year = 2008")
    adj = defaultdict(set)
    for s, d in zip(edges.src, edges.dst):
        adj[s].add(d)
    expected = {}
    for start in list(adj):
        seen = {start: 0}
        queue = deque([start])
        while queue:
            a = queue.popleft()
            if seen[a] == 4:
                continue
            for b in adj[a]:
                if b not in seen:
                    seen[b] = seen[a] + 1
                    queue.append(b)
        for b, legs in seen.items():
            if b != start:
                expected[(start, b)] = legs
    got = {(r.from_airport, r.to_airport): r.min_legs for r in network.reachable_airports(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pagerank_matches_a_dense_solution(spark, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    edges = _edges(data_dir)
    names = sorted(set(edges.src) | set(edges.dst))
    idx = {a: i for i, a in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in zip(edges.src, edges.dst, edges.w):
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (
            (pr[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(axis=0) + pr[out == 0].sum() / n
        )
        if np.max(np.abs(nxt - pr)) < 1e-16:
            pr = nxt
            break
        pr = nxt
    got = {r.airport: r.pagerank for r in network.airport_pagerank(spark, data_dir).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in idx.items():
        assert abs(got[a] - pr[i]) <= 1e-6 * pr[i]
