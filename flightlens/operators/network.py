"""The route network: reachability within a few legs and PageRank.

Both iterate joins between a small per-airport table and the route list
(one row per directed route, aggregated from the flights first), so no step
touches flight rows.  Iterations cut their lineage in the shared checkpoint
folder, so a lost executor recomputes at most a few steps and plans stay
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.common import attach_row
from flightlens.session import cut_lineage


def route_edges(flights: DataFrame) -> DataFrame:
    """Directed routes with their flight counts: src, dst, w."""
    return flights.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count("*").alias("w")
    )


def reachable_pairs(edges: DataFrame, max_legs: int = 4) -> DataFrame:
    """Pairs (from, to) joined by a path of 1 to ``max_legs`` routes, with the fewest legs.

    Breadth-first by levels: the pairs first reached at level k are extended
    by one route, and pairs already known are removed with an anti-join, so
    each pair is carried once.  Self pairs are dropped.
    """
    links = cut_lineage(edges.select("src", "dst").distinct())
    frontier = cut_lineage(
        links.where(F.col("src") != F.col("dst")).select(
            F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"), F.lit(1).alias("min_legs")
        )
    )
    # The pairs known so far are the union of the checkpointed frontiers, so
    # the union itself needs no checkpoint.
    known = frontier
    for legs in range(2, max_legs + 1):
        step = (
            frontier.join(links, frontier.to_airport == links.src)
            .select("from_airport", F.col("dst").alias("to_airport"))
            .where(F.col("from_airport") != F.col("to_airport"))
            .distinct()
        )
        new = step.join(known.select("from_airport", "to_airport"), ["from_airport", "to_airport"], "left_anti")
        frontier = cut_lineage(new.withColumn("min_legs", F.lit(legs)))
        known = known.unionByName(frontier)
    return known.select("from_airport", "to_airport", F.col("min_legs").cast("int"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """PageRank with weighted out-links; dangling nodes spread their rank evenly.

    PR(v) = (1 - d) / N + d * (sum over a of PR(a) w(a, v) / W(a)
                               + sum over dangling a of PR(a) / N).

    Because dangling nodes spread their rank like the teleport term (evenly),
    PR is proportional to the fixed point of the leaky iteration
    x = (1 - d) / N + d * P^T x, in which dangling nodes send nothing.  Each
    step is therefore one join of the rank table with the transition list
    and one aggregation by destination (with a zero from every node, so
    nodes without in-links keep their row); the scores are normalised to
    sum to 1 at the end.  ``check_every`` steps run
    per Spark job, then the largest relative change (one number) decides
    whether to stop below ``tol``; the distance to the fixed point is at most
    d / (1 - d) times the last change, so ``tol`` = 1e-8 keeps the
    scores within about 6e-8 relative of the solution.
    """
    # Nodes and transitions both read the routes.
    edges = cut_lineage(edges)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = cut_lineage(
        edges.select(F.col("src").alias("airport")).union(edges.select(F.col("dst").alias("airport"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("pagerank", F.lit(None).cast("double"))
    trans = cut_lineage(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    ranks = cut_lineage(nodes.select("airport", F.lit(1.0 / n).alias("pr")))
    zeros = nodes.select("airport", F.lit(0.0).alias("c"))
    base = (1.0 - damping) / n
    for _ in range(0, max_iter, check_every):
        prev = ranks
        for _ in range(check_every):
            # Every node contributes a zero, so nodes without in-links keep a
            # row: one aggregation, no join with the node list.
            sent = ranks.join(trans, ranks.airport == trans.src).select(
                F.col("dst").alias("airport"), (F.col("pr") * F.col("p")).alias("c")
            )
            ranks = (
                sent.unionByName(zeros)
                .groupBy("airport")
                .agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("pr"))
            )
        ranks = cut_lineage(ranks)
        change = (
            ranks.join(prev.select("airport", F.col("pr").alias("old")), "airport")
            .agg(F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr")).alias("d"))
            .collect()[0]
            .d
        )
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change:.1e} after {max_iter} steps")
    total = ranks.agg(F.sum("pr").alias("t"))
    return attach_row(ranks, total).select("airport", (F.col("pr") / F.col("t")).alias("pagerank"))
