"""Connected components and PageRank on edge tables.

Neighbours are always aggregated rather than collected into lists, and each pass is checkpointed to
shared storage, so neither a high-degree node nor a lost executor forces the loop to restart.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.operators.joins import get_rows_per_salt, skew_join
from playmart.operators.relational import assign_identity, union_all
from playmart.warehouse import Snapshots, materialize

log = logging.getLogger(__name__)

# A multiple of 2 and 3, so that extrapolation also removes the error from cycles of these lengths.
_CHECKPOINT_INTERVAL = 6
_EXTRAPOLATE_AFTER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, the smallest node in that component.

    Takes undirected edges ``src``, ``dst``. Alternates the large-star and small-star operations of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which roughly halves path
    lengths in each iteration.
    """
    snapshots = Snapshots(edges.sparkSession)
    fingerprint = {"edges": "count(*)", "digest": "bit_xor(xxhash64(node, smaller))"}
    oriented_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS smaller"
    )
    current_edges = snapshots.save(oriented_edges.distinct(), **fingerprint)
    prev_fingerprint = None
    while snapshots.measures != prev_fingerprint:
        prev_fingerprint = snapshots.measures
        current_edges = snapshots.save(
            _small_star(snapshots.save(_large_star(current_edges))), **fingerprint
        )
    roots = current_edges.selectExpr("smaller AS node", "smaller").distinct()
    return current_edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("smaller")).toDF("smaller", "lowest")
    )
    joined = skew_join(edges, min_neighbours, "smaller", spread_by="node")
    return joined.selectExpr("node", "coalesce(lowest, smaller) AS smaller")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("smaller").alias("lowest"))
    other_neighbours = skew_join(
        edges, min_neighbours, "node", spread_by="smaller"
    ).filter("smaller <> lowest")
    return (
        min_neighbours.union(other_neighbours.select("smaller", "lowest"))
        .toDF("node", "smaller")
        .distinct()
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to within a relative error of `tolerance`.

    Takes distinct nodes, and edges ``src``, ``dst``, ``weight`` between them. Dangling nodes use the
    same teleport distribution as all others, so the scores are proportional to the solution of
    ``x = teleport + flow(x)`` for any ``teleport``. If a run of iterations changes no score by more
    than a fraction e of what the node receives from teleportation alone in two iterations, every
    relative error is at most e. This is the convergence criterion; there is no fixed iteration count.

    Rank sinks (nodes that link only to each other) converge slowest, by a factor of exactly `damping`
    per iteration. That error term is removed by extrapolation (Haveliwala et al., "Computing PageRank
    using Power Extrapolation", 2003) once the other terms have decayed.
    """
    indexed_nodes, transitions = _build_transitions(nodes, edges, damping)
    in_weights = transitions.groupBy(expr("target AS id")).agg(
        expr("sum(share) AS intake")
    )
    initial_scores = indexed_nodes.join(in_weights, "id", "left").selectExpr(
        "id", "lanes", "intake", "1D AS score"
    )
    snapshots = Snapshots(edges.sparkSession)
    scores = snapshots.save(initial_scores, has_hubs="some(lanes > 1)")
    # Without hubs, one iteration's aggregation and the next iteration's join share the same partitioning.
    join_keys = ["id", "lane"] if snapshots.measures["has_hubs"] else ["id"]
    teleport = 1 - damping
    decay = damping**_CHECKPOINT_INTERVAL

    for checkpoint_num in count(1):
        teleport_scores = scores.selectExpr(
            "id", "lanes", "intake", "score AS before", f"{teleport!r}D AS score"
        )
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(scores, transitions, teleport_scores, join_keys)
        scores = snapshots.save(
            scores,
            change="coalesce(max(abs(score - before) / (1 + coalesce(intake, 0))), 0)",
            total="coalesce(sum(score), 1)",
            jumping=f"avg(score * if(lanes IS NULL, 1, 1 - {damping}D))",
        )
        error = snapshots.measures["change"] / teleport
        log.debug("PageRank is within %g of its limit", error)
        # Normalizing by the total, which is also approximate, can double the error.
        if error <= tolerance / 2.1:
            break
        if checkpoint_num == _EXTRAPOLATE_AFTER:
            extrapolated_sql = f"(score - {decay!r}D * before) / {1 - decay!r}D"
            scores = scores.withColumn("score", expr(extrapolated_sql))
        else:
            teleport = snapshots.measures["jumping"]
    total = snapshots.measures["total"]
    return indexed_nodes.join(scores, "id").selectExpr(
        "node", f"score / {total!r}D AS score"
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Assign node IDs and compute the ``share`` of its source's score that each edge propagates.

    A hub's edges are salted by ``lane``, so that they are not all joined to its score in one task.
    """
    out_weights = edges.groupBy(expr("src AS node")).agg(
        expr("sum(weight) AS outflow"),
        expr(f"ceil(count(*) / {get_rows_per_salt(edges.sparkSession)}) AS lanes"),
    )
    indexed_nodes = materialize(
        assign_identity(nodes.join(out_weights, "node", "left"), "id")
    )
    out_edges = skew_join(
        edges, indexed_nodes.withColumnRenamed("node", "src"), "src", spread_by="dst"
    )
    targets = indexed_nodes.selectExpr("node AS dst", "id AS target")
    transitions = skew_join(
        out_edges, targets, "dst", spread_by="src", keys_from=edges
    ).selectExpr(
        "id",
        "pmod(hash(dst), lanes) AS lane",
        "target",
        f"{damping}D * weight / outflow AS share",
    )
    return indexed_nodes, materialize(transitions)


def _propagate_scores(
    scores: DataFrame,
    transitions: DataFrame,
    teleport_scores: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    salted_scores = scores.selectExpr(
        "id", "score", "explode(sequence(0, lanes - 1)) AS lane"
    )
    scored_edges = transitions.join(salted_scores.hint("shuffle_hash"), join_keys)
    contributions = union_all(
        [
            scored_edges.selectExpr("target AS id", "score * share AS score"),
            teleport_scores,
        ]
    )
    passthrough_cols = [
        expr(f"max({name}) AS {name}") for name in ("lanes", "intake", "before")
    ]
    return contributions.groupBy("id").agg(
        expr("sum(score) AS score"), *passthrough_cols
    )
