"""Capture index, vector operators and the pipeline on small tables."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import captures, near_vectors, neighbours
from flightlens.llm.components import connected_components

BAD_VECTORS = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def vectors(spark, seed=1, n=400):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 8))
    points = centres[rng.integers(0, 40, n)] + rng.normal(size=(n, 8)) * 0.12
    points[10:40] = points[9]  # equal vectors
    rows = [(i, p.tolist(), None if i % 50 == 49 else i % 3, "x") for i, p in enumerate(points)]
    rows += [(n + i, v, 0, "y") for i, v in enumerate(BAD_VECTORS)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string")


def cosines(points):
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit @ unit.T


def test_vector_links_equal_all_pairs(spark):
    points, table = vectors(spark)
    near = cosines(points) >= 0.98
    labels = np.array([-i - 1 if i % 50 == 49 else i % 3 for i in range(len(points))])
    near &= labels[:, None] == labels
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in near_vectors.link_near_vectors(table, shard_rows=60).collect()}
    assert len(found) == len(points) + len(BAD_VECTORS)
    group = np.arange(len(points))
    while (new := np.minimum(group, np.where(near, group, len(points)).min(1))).tolist() != group.tolist():
        group = new
    for i in range(len(points)):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum(), group[i])
    assert all(found[len(points) + i].n_links == 0 and found[len(points) + i].kept for i in range(len(BAD_VECTORS)))
    assert near_vectors.link_near_vectors(table.limit(0)).count() == 0


def test_a_large_group_hides_no_missed_pairs(spark):
    rng = np.random.default_rng(3)
    ends = rng.normal(size=(1000, 24))
    group = rng.normal(size=24) + rng.normal(size=(1000, 24)) * 0.02
    points = rng.permutation(np.vstack([group, ends, ends + rng.normal(size=ends.shape) * 0.1]))
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors.link_near_vectors(table).collect()}
    links = (cosines(points) >= 0.98).sum(1) - 1
    paired = np.flatnonzero(links == 1)
    assert len(paired) > 1900 and sum(found[i] == 1 for i in paired.tolist()) >= 0.999 * len(paired)


def test_neighbours_are_exact_in_score_and_near_in_recall(spark):
    points, table = vectors(spark, 2, 1000)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    table_of = cosines(points)
    hits = 0
    for query in range(0, 1000, 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert all(r.score == pytest.approx(table_of[query, r.vec_id], abs=1e-12) and r.vec_id != query for r in mine)
        true = sorted(((-round(s, 12), i) for i, s in enumerate(table_of[query]) if i != query))[:5]
        hits += len({i for _, i in true} & {r.vec_id for r in mine})
    assert hits >= 0.9 * 250
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100)}


def test_loser_tree_merges_runs():
    rng = random.Random(3)
    for n in range(6):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(0, 9))) for _ in range(n)]
        assert list(captures.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_captures_round_trip_in_global_order(spark, tmp_path):
    rng = random.Random(5)
    bodies = ["", "a", "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n", "é" * 2_000_000, *(f"<p>{i}</p>\r\n\r\n" for i in range(20)), None]
    rows = [(i, rng.choice([None, "not a url [", *(f"http://www.h{k}.org/p?b=2&a=1" for k in range(4))]), rng.choice(bodies)) for i in range(200)]
    pages = spark.createDataFrame(rows, "id long, url string, payload string").withColumn("at", F.timestamp_seconds(F.col("id") * 7 % 50))
    captures.write_archives(pages, str(tmp_path / "archives"), least_bytes=1, archive_rows=30)
    index = captures.merge_runs(captures.read_runs(spark, str(tmp_path / "archives")), range_rows=30).orderBy("range", "position").collect()
    order = [(r.url_key, r.captured_at, r.id) for r in index]
    assert len(index) == len(rows) and order == sorted(order) and index[-1]["range"] > 2 and len({r.run for r in index}) >= 7
    latest = {body or "": i for i, _, body in rows}
    found = {r.id: r for r in index}
    for i, _, body in rows:
        payload = (body or "").encode()
        response = not payload or latest[body] == i
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if response else ("revisit", latest[body]))


def test_pipeline_stages_keep_the_columns_and_decode_exactly(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
    rows = corpus_pipeline.run(spark, sf0001).select("exact", "n_tokens").collect()
    assert rows and all(r.exact for r in rows)
