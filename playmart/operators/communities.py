"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

Nodes get integer IDs, and each level's graph is partitioned into blocks once and cached. Each sweep
then shuffles only a few rows per node, plus a few bytes per edge for the messages that carry each
node's community to its neighbours.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playmart.operators.joins import sample_keys, get_rows_per_salt, skew_join
from playmart.session import add_library_to_worker_path
from playmart.warehouse import Snapshots, materialize

log = logging.getLogger(__name__)

# Limits memory use per task. Larger graphs are split into more blocks.
_EDGES_PER_BLOCK = 500_000
_MESSAGE_DTYPE = np.dtype(
    [
        ("community", "<i8"),
        ("seat", "<i4"),
        ("lane", "<i4"),
        ("volume", "<f8"),
        ("weight", "<f8"),
        ("stays", "?"),
    ]
)
_STATE_SCHEMA = (
    "node bigint, lane int, lanes int, degree double, community bigint, proposed bigint, "
    "gain double, contribution double"
)


@dataclass(frozen=True)
class _PartitionedGraph:
    """A graph whose `nodes` and `ties` are cached in one partition per ``block``.

    `ties` holds each edge in both directions. A hub's edges are salted, with each salt (``lane``)
    assigned to a different block.
    """

    nodes: DataFrame
    ties: DataFrame
    blocks: int
    total: float
    has_hubs: bool


def find_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign a ``community`` to each ``node`` of the undirected edges ``src``, ``dst``, ``weight``.

    Nodes move to the neighbouring community with the highest modularity gain. Each community is then
    contracted into one node of a smaller graph, until a level gains less than `min_gain`. A community
    is labelled with the name of a node, which is not necessarily one of its members.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    names = _assign_node_ids(
        edges.selectExpr("stack(2, src, dst) AS name")
        .where("name IS NOT NULL")
        .distinct()
    )
    graph = _merged(edges, names.select("name", "node"))
    assignments = None
    prev_modularity = float("-inf")
    while True:
        with _partition_graph(graph, names) as level:
            labels, modularity = _move_nodes(level, min_gain)
        log.info("communities reach a modularity of %.3f", modularity)
        if assignments is None:
            assignments = labels
        elif modularity > prev_modularity:
            assignments = materialize(_relabel(assignments, labels, "community"))
        if modularity < prev_modularity + min_gain:
            return _relabel(assignments, names, "node", "community")
        graph = _merged(graph, labels)
        prev_modularity = modularity


def _assign_node_ids(names: DataFrame) -> DataFrame:
    """Assign each ``name`` its sort rank as ``node``, so that IDs break ties in the same order as names."""
    position_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS place",
    )
    sorted_names = materialize(
        names.orderBy("name").selectExpr("name", *position_exprs)
    )
    partition_stats = sorted_names.groupBy("part").agg(
        expr("count(*) AS size"), expr("max(place) AS last_place")
    )
    offsets = partition_stats.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - last_place AS shift"
    )
    return materialize(
        sorted_names.join(broadcast(offsets), "part").selectExpr(
            "place + shift AS node", "name"
        )
    )


def _merged(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract the graph to one edge per pair of labels, summing the edge weights."""
    pairs = _relabel(edges, labels, "src", "dst").selectExpr(
        "if(src > dst, dst, src) AS src", "if(src > dst, src, dst) AS dst", "weight"
    )
    return materialize(pairs.groupBy("src", "dst").agg(expr("sum(weight) AS weight")))


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in `columns` with their labels."""
    relabelled, spread_by = df, ", ".join(df.columns)
    for column in columns:
        keys = sample_keys(df, [column])
        labelled = skew_join(
            relabelled,
            labels.toDF(column, "label"),
            column,
            spread_by=spread_by,
            keys_from=keys,
        )
        relabelled = labelled.drop(column).withColumnRenamed("label", column)
    return relabelled.select(df.columns)


@contextmanager
def _partition_graph(graph: DataFrame, names: DataFrame) -> Iterator[_PartitionedGraph]:
    """Partition and cache the graph for one level. Edges with a null endpoint only contribute to degrees."""
    spark = graph.sparkSession
    directed_edges = graph.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "double(weight) AS weight"
    )
    num_edges, total_weight = directed_edges.selectExpr(
        "count(*)", "sum(weight)"
    ).first()
    num_blocks = max(
        spark.sparkContext.defaultParallelism, num_edges // _EDGES_PER_BLOCK + 1
    )
    directed_edges = directed_edges.where("src IS NOT NULL")
    salt_count = expr(
        f"int(least(ceil(sum(_weight) / {get_rows_per_salt(spark)}), {num_blocks})) AS lanes"
    )
    snapshots = Snapshots(spark)
    hubs = snapshots.save(
        sample_keys(directed_edges, ["src"])
        .groupBy("src")
        .agg(salt_count)
        .where("lanes > 1"),
        hubs="count(*)",
    )

    def with_salt_count(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        return skew_join(
            df,
            hubs.toDF(node_col, output_col),
            node_col,
            spread_by=", ".join(df.columns),
        ).fillna(1, output_col)

    partitioned_edges = (
        with_salt_count(
            with_salt_count(directed_edges, "src", "lanes"), "dst", "dst_lanes"
        )
        .selectExpr(
            f"int((src + pmod(hash(dst), lanes)) % {num_blocks}) AS block",
            "src",
            "dst",
            "dst_lanes",
            "weight",
        )
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    degrees = partitioned_edges.groupBy(expr("src AS node")).agg(
        expr("coalesce(sum(weight), 0) AS degree"),
        expr("coalesce(sum(if(src = dst, weight, 0)), 0) AS looped"),
    )
    nodes = _replicate_per_salt(
        with_salt_count(degrees.join(names, "node"), "node", "lanes"), num_blocks
    ).persist()
    try:
        # Populate the cache now, since downstream plans cannot rely on its partitioning until then.
        nodes.count()
        yield _PartitionedGraph(
            nodes,
            partitioned_edges,
            num_blocks,
            total_weight or 1.0,
            snapshots.measures["hubs"] > 0,
        )
    finally:
        nodes.unpersist()
        partitioned_edges.unpersist()


def _replicate_per_salt(nodes: DataFrame, num_blocks: int) -> DataFrame:
    replicas = nodes.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
    return replicas.selectExpr(
        "*", f"int((node + lane) % {num_blocks}) AS block"
    ).repartitionById(num_blocks, "block")


def _move_nodes(level: _PartitionedGraph, min_gain: float) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities until a sweep gains less than `min_gain`.

    Each sweep computes the modularity of its input labels while proposing the next ones.
    Simultaneous moves can reduce modularity, so the better of the last two labellings is returned.
    """
    spark = level.nodes.sparkSession
    assignments = level.nodes.selectExpr(
        "block", "node", "lane", "node AS community", "degree AS volume"
    )
    prev_state, prev_modularity = None, float("-inf")
    for sweep, snapshots in enumerate(cycle([Snapshots(spark), Snapshots(spark)])):
        state = snapshots.save(
            _run_sweep(level, assignments, sweep),
            modularity="coalesce(sum(contribution), 0)",
        )
        modularity = snapshots.measures["modularity"]
        log.debug("sweep %d starts from a modularity of %.6f", sweep, modularity)
        if modularity < prev_modularity + min_gain:
            break
        assignments = _apply_moves(level, state)
        prev_state = state
        prev_modularity = modularity
    best_state = state if modularity >= prev_modularity else prev_state
    return best_state.where("lane = 0").select("node", "community"), max(
        modularity, prev_modularity
    )


def _apply_moves(level: _PartitionedGraph, state: DataFrame) -> DataFrame:
    """Assign each replica its node's proposed ``community`` and that community's updated ``volume``."""
    nodes = state.where("lanes = 1").selectExpr(
        "node", "lanes", "degree", "proposed AS community"
    )
    if level.has_hubs:
        hubs = state.where("lanes > 1").groupBy("node", "lanes", "degree")
        nodes = nodes.union(
            hubs.agg(expr("max((gain, proposed = community, proposed)).proposed"))
        )
    volumes = nodes.groupBy("community").agg(expr("sum(degree) AS volume"))
    return _replicate_per_salt(
        skew_join(nodes.drop("degree"), volumes, "community", spread_by="node"),
        level.blocks,
    )


def _run_sweep(
    level: _PartitionedGraph, assignments: DataFrame, sweep: int
) -> DataFrame:
    """Compute each replica's ``proposed`` community and each block's ``contribution`` to current modularity."""
    add_library_to_worker_path(assignments.sparkSession)
    num_blocks = level.blocks
    total_weight = level.total
    edges = level.ties.where("src <> dst AND weight IS NOT NULL")
    senders = edges.groupBy("block").cogroup(assignments.groupBy("block"))
    messages = senders.applyInPandas(
        lambda edges, assignments: _build_messages(edges, assignments, num_blocks),
        "block int, offers binary",
    )
    nodes = level.nodes.selectExpr(
        "* EXCEPT (name)",
        f"(node + lane) div {num_blocks} AS seat",
        f"pmod(hash(name, {sweep}), 4) = 0 AS rests",
    )
    receivers = nodes.groupBy("block").cogroup(
        messages.repartitionById(num_blocks, "block").groupBy("block")
    )
    return receivers.applyInPandas(
        lambda nodes, messages: _select_best_communities(
            nodes, messages, total_weight, sweep
        ),
        _STATE_SCHEMA,
    )


def _build_messages(
    edges: pd.DataFrame, assignments: pd.DataFrame, num_blocks: int
) -> pd.DataFrame:
    """Build messages that send each node's community to its neighbours and itself, one row per target block.

    Within a block, receivers are addressed by local index (``seat``) and salt (``lane``), which is more
    compact than the node ID. All messages for one community go to the same replica of a hub, so the
    replica with the highest gain can choose the hub's move.
    """
    assignments = assignments[["node", "lane", "community", "volume"]]
    labelled_edges = edges.merge(assignments, left_on="src", right_on="node")
    neighbour_messages = labelled_edges.assign(
        node=labelled_edges.dst,
        lane=labelled_edges.community % labelled_edges.dst_lanes,
        stays=False,
    )
    self_messages = assignments.assign(weight=0.0, stays=True)
    messages = pd.concat(
        [neighbour_messages[self_messages.columns], self_messages], ignore_index=True
    )
    messages["seat"], messages["block"] = divmod(
        messages.node + messages.lane, num_blocks
    )
    by_block = messages.sort_values("community").groupby("block")
    return pd.DataFrame(
        [(block, _serialize_messages(rows)) for block, rows in by_block],
        columns=["block", "offers"],
    )


def _serialize_messages(messages: pd.DataFrame) -> bytes:
    """Serialize messages, delta-encoding the sorted community IDs and byte-shuffling for better compression."""
    records = np.rec.fromarrays(
        [messages[name] for name in _MESSAGE_DTYPE.names], dtype=_MESSAGE_DTYPE
    )
    records["community"] = np.diff(records["community"], prepend=0)
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        compressor.compress(
            records.view(np.uint8).reshape(len(records), -1).T.tobytes()
        )
        + compressor.flush()
    )


def _deserialize_messages(payload: bytes) -> np.ndarray:
    records = (
        np.frombuffer(zlib.decompress(payload), np.uint8)
        .reshape(_MESSAGE_DTYPE.itemsize, -1)
        .T.flatten()
        .view(_MESSAGE_DTYPE)
    )
    records["community"] = records["community"].cumsum()
    return records


def _select_best_communities(
    nodes: pd.DataFrame, received: pd.DataFrame, total_weight: float, sweep: int
) -> pd.DataFrame:
    """Select the highest-gain community for each node in a block. Only hubs keep ``gain``, to compare replicas."""
    messages = pd.DataFrame(
        np.concatenate([_deserialize_messages(payload) for payload in received.offers])
    )
    aggregated = messages.groupby(["seat", "lane", "community"], as_index=False).agg(
        {"weight": "sum", "volume": "first", "stays": "max"}
    )
    current_communities = aggregated.loc[
        aggregated.stays, ["seat", "lane", "community"]
    ].rename(columns={"community": "home"})
    candidates = aggregated.merge(
        current_communities.merge(nodes, on=["seat", "lane"]), on=["seat", "lane"]
    )
    degree = candidates.degree
    volume = candidates.volume
    is_current = candidates.stays
    # With simultaneous moves, two nodes could swap communities indefinitely. To prevent this, the first sweep
    # only lets a node join a higher-degree one, and each later sweep freezes a varying quarter of the nodes.
    has_higher_degree = (volume > degree) | (
        (volume == degree) & (candidates.community < candidates.home)
    )
    can_move = has_higher_degree if sweep == 0 else ~candidates.rests
    matches_salt = candidates.community % candidates.lanes == candidates.lane
    gain = candidates.weight - degree / total_weight * (volume - degree * is_current)
    candidates["gain"] = gain.where(matches_salt & (is_current | can_move), -np.inf)
    contribution = (
        candidates.weight + candidates.looped - degree / total_weight * volume
    ) / total_weight
    top_candidates = candidates[
        candidates.gain == candidates.groupby("node").gain.transform("max")
    ]
    best = top_candidates.sort_values(["node", "stays", "community"]).drop_duplicates(
        "node", keep="last", ignore_index=True
    )
    return best[["node", "lane", "lanes", "degree"]].assign(
        community=best.home,
        proposed=best.community,
        gain=best.gain.where(best.lanes > 1),
        contribution=pd.Series([contribution[is_current & matches_salt].sum()]),
    )
