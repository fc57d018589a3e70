"""Connected components and community detection by graph contraction.

A graph is an edge list of (node, neighbour) rows. Each iteration merges nodes into neighbours and materialises the
contracted graph, which keeps later iterations cheap and truncates the lineage. Edges of high-degree nodes are
aggregated before each shuffle and salted in each join. Node tables grow with the graph, so they are never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import (
    KeySummary,
    SaltingPlan,
    hint_shuffle_hash,
    summarise_keys,
)
from reelmart.runtime.scratch import materialise, materialise_with_metrics, release

# Number of edges a task holds in memory at once (a few hundred megabytes).
_CHUNK_EDGES = 2_000_000
_ROUNDING_TOLERANCE = 1e-12


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each (node, neighbour) edge in both directions."""
    both_directions = (
        "array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour))"
    )
    return edges.selectExpr(
        f"inline({both_directions})",
        *(name for name in edges.columns if name not in ("node", "neighbour")),
    )


def star_edges(
    members: DataFrame, group_by: list[str], member_column: str
) -> DataFrame:
    """Link each member to its group's minimum member, which gives the same connectivity as linking all pairs."""
    joined = summarise_keys(
        members, group_by, neighbour=F.min(member_column)
    ).attach_by_shuffle(members)
    return joined.selectExpr(f"{member_column} AS node", "neighbour").where(
        "node != neighbour"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node with an edge, return its ``component`` (the minimum node id in it) and the component ``size``.

    Node ids are longs, and edges need only be given in one direction. In each iteration, every task finds the
    components of its own chunk of edges, and each node takes the candidate label with the lowest hash. This removes
    at least a constant fraction of the nodes, so even a long chain takes a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    graph, label_history = materialise(edges), []
    for seed in count():
        candidates = _components_within_chunks(graph, seed)
        nodes = summarise_keys(
            candidates,
            ["node"],
            n_rows=F.sum("degree"),
            label=F.min_by("label", "label_hash"),
        )
        label_history.append(nodes.table.select("node", "label"))
        contracted = (
            _relabel(graph, label_history[-1], nodes.spread)
            .where("node != neighbour")
            .distinct()
        )
        next_graph, metrics = materialise_with_metrics(contracted, edges=F.count("*"))
        release(graph)
        graph = next_graph
        if not metrics["edges"]:
            return canonicalise_labels(_resolve_final_labels(label_history)).toDF(
                "node", "component", "size"
            )


def _components_within_chunks(edges: DataFrame, seed: int) -> DataFrame:
    """Within each chunk of edges, compute every node's degree and ``label``, its lowest-hash reachable node."""

    # Nested so that they are pickled by value and executors do not need this package installed.
    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            if (n_edges := n_edges + batch.num_rows) >= _CHUNK_EDGES:
                yield label_chunk(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield label_chunk(chunk)

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, neighbour, *hashes = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        hashes, first_idx, endpoints, degree = np.unique(
            np.concatenate(hashes),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        nodes = np.concatenate([node, neighbour])[first_idx]
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(hashes))
        # Union-find: link each edge's larger root to its smaller one, compress paths and drop intra-component edges.
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, next_root := root[root]):
                root = next_root
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {
                "node": nodes,
                "degree": degree,
                "label": nodes[root],
                "label_hash": hashes[root],
            }
        )

    # Hashing a long is collision-free, so the hash uniquely identifies the node.
    hashed = edges.selectExpr(
        "node", "neighbour", f"xxhash64({seed}, node)", f"xxhash64({seed}, neighbour)"
    )
    return hashed.mapInArrow(
        label_chunks, "node long, degree long, label long, label_hash long"
    )


def detect_communities(graph: DataFrame) -> DataFrame:
    """Assign community labels by greedy modularity optimisation. Edges have a ``weight`` and must be symmetric.

    Communities are merged until no merge improves modularity. This leaves some nodes misassigned, so individual
    nodes are then moved until no move improves it. Simultaneous moves can cancel out each other's gains; such an
    iteration is rolled back and retried with half as many nodes, always including the one with the highest gain.
    """
    total_weight = graph.agg(F.sum("weight")).first()[0] or 1
    nodes = _summarise_node_strength(graph)
    (proposals, metrics), sample_modulus = (
        _propose_labels(
            graph, nodes, _merge_communities(graph, nodes, total_weight), total_weight
        ),
        1,
    )
    for attempt in count():
        if (metrics["gain"] or 0) <= _ROUNDING_TOLERANCE:
            return proposals.select("node", "label")
        should_move = f"xxhash64(node) = {metrics['keenest']}L OR pmod(xxhash64({attempt}, node), {sample_modulus}) = 0"
        trial, trial_metrics = _propose_labels(
            graph,
            nodes,
            proposals.selectExpr("node", f"IF({should_move}, wish, label) AS label"),
            total_weight,
        )
        if (
            trial_metrics["modularity"]
            > metrics["modularity"] + _ROUNDING_TOLERANCE / 2
        ):
            proposals, metrics, trial, sample_modulus = (
                trial,
                trial_metrics,
                proposals,
                max(1, sample_modulus // 2),
            )
        else:
            sample_modulus *= 2
        release(trial)


def _summarise_node_strength(graph: DataFrame) -> KeySummary:
    return summarise_keys(graph, ["node"], strength=F.sum("weight").cast("double"))


def _merge_communities(
    graph: DataFrame, nodes: KeySummary, total_weight: float
) -> DataFrame:
    """Merge communities until modularity stops improving, and return each node's ``label``.

    In each iteration, a node selects the neighbour with the highest gain and merges into it if that neighbour has a
    higher strength (weighted degree) and is not itself merging. Gains are discounted by the neighbour's strength to
    stop a hub from absorbing all of its neighbours.
    """
    label_history = []
    while True:
        merges = hint_shuffle_hash(_select_merges(graph, nodes, total_weight))
        labels, metrics = materialise_with_metrics(
            nodes.table.join(merges, "node", "left").selectExpr(
                "node", "coalesce(target, node) AS label", "gain"
            ),
            merges=F.count("gain"),
        )
        if not metrics["merges"]:
            return _resolve_final_labels(label_history or [labels.drop("gain")])
        label_history.append(labels.drop("gain"))
        merged = _relabel(graph, label_history[-1], nodes.spread)
        next_graph = materialise(
            merged.groupBy("node", "neighbour").agg(F.expr("sum(weight) AS weight"))
        )
        if len(label_history) > 1:
            release(graph, nodes.table)
        graph = next_graph
        nodes = _summarise_node_strength(next_graph)


def _propose_labels(
    graph: DataFrame, nodes: KeySummary, labels: DataFrame, total_weight: float
) -> tuple[DataFrame, dict]:
    """Propose for each node the label (``wish``), its own or a neighbour's, that contributes most to modularity.

    Also return metrics: ``modularity`` up to a constant, the maximum ``gain``, and the hash of the node with that
    gain (``keenest``).
    """
    members = nodes.table.join(hint_shuffle_hash(labels), "node")
    communities = summarise_keys(members, ["label"], volume=F.sum("strength"))
    with_volume = communities.attach_by_shuffle(members.drop("n_rows"))
    labelled_edges = nodes.spread.join(graph, hint_shuffle_hash(with_volume))
    neighbour_labels = labelled_edges.selectExpr(
        "neighbour AS node", "label", "volume", "weight"
    )
    own_labels = with_volume.selectExpr(
        "node", "label", "volume - strength", "0", "true"
    )
    candidates = (
        neighbour_labels.withColumn("own", F.lit(False))
        .union(own_labels)
        .groupBy("node", "label")
    )
    label_weights = candidates.agg(
        F.min("volume").alias("others"),
        F.sum("weight").alias("tie"),
        F.bool_or("own").alias("own"),
    )
    contribution = f"(tie - strength * others / {total_weight}) / {total_weight}"
    best = F.expr(
        f"max(struct({contribution} AS surplus, own, xxhash64(label), label)) AS best"
    )
    current = F.expr(
        f"max(IF(own, struct({contribution} AS surplus, label), NULL)) AS present"
    )
    proposals = (
        nodes.attach_by_shuffle(label_weights).groupBy("node").agg(best, current)
    )
    return materialise_with_metrics(
        proposals.selectExpr(
            "node",
            "present.*",
            "best.label AS wish",
            "2 * (best.surplus - present.surplus) AS gain",
        ),
        modularity=F.sum("surplus"),
        gain=F.max("gain"),
        keenest=F.expr("max_by(xxhash64(node), struct(gain, node))"),
    )


def _select_merges(
    graph: DataFrame, nodes: KeySummary, total_weight: float
) -> DataFrame:
    """Return the nodes to merge in this iteration, each with its ``target`` and modularity ``gain``."""
    with_strength = nodes.attach_by_shuffle(graph)
    candidates = with_strength.selectExpr(
        "neighbour AS node", "node AS target", "weight", "strength AS pull"
    )
    proposals = (
        nodes.attach_by_shuffle(candidates)
        .selectExpr(
            "*",
            f"2 * (weight - strength * pull / {total_weight}) / {total_weight} AS gain",
            "pull > strength OR pull = strength AND xxhash64(target) > xxhash64(node) AS uphill",
        )
        .where("gain > 0 AND node != target")
        .groupBy("node")
        .agg(
            F.expr(
                "max(struct(gain / sqrt(pull), xxhash64(target), target, gain, uphill)) AS best"
            )
        )
        .where("best.uphill")
        .selectExpr("node", "best.target", "best.gain")
    )
    return proposals.join(
        hint_shuffle_hash(proposals.selectExpr("node AS target")), "target", "left_anti"
    )


def canonicalise_labels(labels: DataFrame) -> DataFrame:
    """Replace each arbitrary label with the minimum node id in its group, and add the group size."""
    groups = summarise_keys(labels, ["label"], least=F.min("node"))
    return groups.attach_by_shuffle(labels).select("node", "least", "n_rows")


def _relabel(graph: DataFrame, labels: DataFrame, salting: SaltingPlan) -> DataFrame:
    """Replace both endpoints of each edge with their labels. Each join relabels one endpoint and reverses the edge."""
    other_columns = [
        name for name in graph.columns if name not in ("node", "neighbour")
    ]
    for _ in range(2):
        labelled_edges = salting.join(graph, hint_shuffle_hash(labels))
        graph = labelled_edges.selectExpr(
            "neighbour AS node", "label AS neighbour", *other_columns
        )
    return graph


def _resolve_final_labels(label_history: list[DataFrame]) -> DataFrame:
    """Compose the label mappings of all iterations, starting from the last because it is the smallest."""
    resolved = label_history[-1]
    for labels in reversed(label_history[:-1]):
        final_labels = hint_shuffle_hash(resolved.toDF("label", "final_label"))
        resolved = labels.join(final_labels, "label", "left").selectExpr(
            "node", "coalesce(final_label, label) AS label"
        )
    return materialise(resolved) if len(label_history) > 1 else resolved
