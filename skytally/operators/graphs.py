"""Graph algorithms on edge DataFrames: connected components, PageRank and shortest paths."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.chunks import key_change_mask, whole_groups
from skytally.operators.skew import Lookup
from skytally.session import TASK_ROWS
from skytally.workspace import materialize, materialize_and_count, materialize_and_sum


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with ``leader``, the smallest node in its component.

    Each value of ``group_keys`` defines a separate graph. Graphs that fit in a task are batched and solved in
    one pass. Otherwise the edges are split into chunks that are solved independently; a node shared by two
    chunks connects their leaders, producing a much smaller contracted graph that is solved recursively.
    """
    max_task_rows = TASK_ROWS.of(edges.sparkSession)
    edges, edge_count = materialize_and_count(
        edges.select(
            *group_keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
    )
    if (
        edge_count <= max_task_rows
        or edges.groupBy(*group_keys)
        .count()
        .filter(F.col("count") > max_task_rows)
        .isEmpty()
    ):
        graphs = (
            edges.repartition(*group_keys).sortWithinPartitions(*group_keys)
            if group_keys
            else edges.coalesce(1)
        )
        return _components_per_chunk(
            graphs,
            group_keys,
            lambda batch: key_change_mask(batch, group_keys),
            max_task_rows,
        )

    sorted_edges = edges.repartitionByRange(*group_keys, "a", "b").sortWithinPartitions(
        *group_keys, "a"
    )
    local_components = materialize(
        _components_per_chunk(
            sorted_edges,
            group_keys,
            lambda batch: np.ones(len(batch), bool),
            max_task_rows,
        )
    )
    parents = local_components.groupBy(*group_keys, "node").agg(
        F.min("leader").alias("parent")
    )
    cross_chunk_edges = local_components.join(parents, [*group_keys, "node"]).filter(
        F.col("leader") != F.col("parent")
    )
    contracted = cross_chunk_edges.select(
        *group_keys, F.col("parent").alias("a"), F.col("leader").alias("b")
    ).distinct()
    leaders = connected_components(contracted, group_keys).withColumnRenamed(
        "node", "parent"
    )
    resolved = parents.join(leaders, [*group_keys, "parent"], "left")
    return resolved.select(
        *group_keys, "node", F.coalesce("leader", "parent").alias("leader")
    )


def _components_per_chunk(
    edges: DataFrame,
    group_keys: Sequence[str],
    boundary_mask_fn: Callable[[pa.RecordBatch], np.ndarray],
    chunk_size: int,
) -> DataFrame:
    """Compute components within each chunk of about ``chunk_size`` sorted edges, as (group keys, node, leader)."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_groups(batches, boundary_mask_fn, chunk_size):
            # Node IDs are ordered by graph and then by value, so the smallest ID is also the smallest node.
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]])
            graph_ids = np.tile(key_change_mask(chunk, group_keys).cumsum(), 2)
            ranks = pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int64)
            _, node_indices, node_ids = np.unique(
                graph_ids * len(endpoints) + ranks,
                return_index=True,
                return_inverse=True,
            )
            leader_indices = node_indices[
                label_components(len(node_indices), *node_ids.reshape(2, -1))
            ]
            columns = {
                name: chunk[name].take(node_indices % len(chunk)) for name in group_keys
            }
            yield pa.record_batch(
                {
                    **columns,
                    "node": endpoints.take(node_indices),
                    "leader": endpoints.take(leader_indices),
                }
            )

    result = edges.withColumnsRenamed({"a": "node", "b": "leader"})
    return edges.mapInArrow(label_batches, result.schema.toNullable())


def label_components(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each zero-based node ID to the smallest ID in its component, using union-find with path compression."""
    root = np.arange(node_count)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return node, weight_in, weight_out and PageRank score for the weighted edges (source, target, weight).

    Dangling nodes distribute their score evenly. Iteration stops when the total change in scores is below
    ``tolerance``. Runs in a single task if the edge count is small enough, and with distributed joins otherwise.
    """
    edges, edge_count = materialize_and_count(
        edges.select("source", "target", "weight")
    )
    zero = F.lit(0).cast(edges.schema["weight"].dataType)
    endpoints = edges.select("target", "weight", zero).union(
        edges.select("source", zero, "weight")
    )
    nodes = endpoints.toDF("node", "in", "out").groupBy("node")
    nodes = nodes.agg(F.sum("in").alias("weight_in"), F.sum("out").alias("weight_out"))
    if edge_count <= TASK_ROWS.of(edges.sparkSession):
        return nodes.join(_page_rank_single_task(edges, damping, tolerance), "node")
    return nodes.join(_page_rank_distributed(edges, nodes, damping, tolerance), "node")


def _page_rank_single_task(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    def run_power_iteration(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [table["source"].to_numpy(), table["target"].to_numpy()],
            return_inverse=True,
        )
        (source, target), weight = endpoints.reshape(2, -1), table["weight"].to_numpy()
        share = damping * weight / np.bincount(source, weight)[source]
        score = np.full(len(nodes), 1 / len(nodes))
        delta = np.inf
        while delta >= tolerance:
            incoming = np.bincount(target, score[source] * share, len(nodes))
            new_score = incoming + (1 - incoming.sum()) / len(nodes)
            score, delta = new_score, np.abs(new_score - score).sum()
        return pa.table({"node": nodes, "score": score})

    node_type = edges.schema["source"].dataType.simpleString()
    return edges.groupBy().applyInArrow(
        run_power_iteration, f"node {node_type}, score double"
    )


def _page_rank_distributed(
    edges: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank with iterative joins.

    Dangling-node scores are not redistributed. This only scales the result, which the final normalization corrects.
    """
    out_weights = nodes.select(F.col("node").alias("source"), "weight_out")
    share = (damping * F.col("weight") / F.col("weight_out")).alias("share")
    transitions = materialize(
        edges.join(out_weights, "source").select(
            F.col("source").alias("node"), "target", share
        )
    )
    scores, node_count = materialize_and_count(
        nodes.select("node", F.lit(1.0).alias("score"))
    )
    delta = float("inf")
    while delta >= tolerance * node_count:
        contributions = transitions.join(scores, "node").groupBy(
            F.col("target").alias("node")
        )
        incoming = contributions.agg(
            F.sum(F.col("score") * F.col("share")).alias("received")
        )
        new_score = 1 - damping + F.coalesce("received", F.lit(0.0))
        next_scores = scores.join(incoming, "node", "left").select(
            "node",
            new_score.alias("score"),
            F.abs(new_score - F.col("score")).alias("moved"),
        )
        scores, delta = materialize_and_sum(next_scores, F.col("moved"))
    return scores.select(
        "node", (F.col("score") / scores.agg(F.sum("score")).first()[0]).alias("score")
    )


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return origin, destination, hops and first_stop for the shortest paths over directed edges (source, target).

    Runs a breadth-first search from all origins at once. Ties are broken by the smallest first stop.
    """
    edge_lookup = Lookup(
        edges.select(F.col("source").alias("destination"), "target"), "destination"
    )
    direct_paths = edge_lookup.rows.select("destination", "target", F.lit(1), "target")
    paths = direct_paths.toDF("origin", "destination", "hops", "first_stop")
    hops = 1
    found_new_paths = True
    while found_new_paths:
        frontier = edge_lookup.join_to(paths.filter(F.col("hops") == hops))
        hops += 1
        extended_paths = frontier.select("origin", "target", F.lit(hops), "first_stop")
        candidates = paths.union(extended_paths).filter(
            F.col("origin") != F.col("destination")
        )
        shortest = candidates.groupBy("origin", "destination").agg(
            F.min(F.struct("hops", "first_stop")).alias("best")
        )
        paths, found_new_paths = materialize_and_sum(
            shortest.select("origin", "destination", "best.*"),
            (F.col("hops") == hops).cast("int"),
        )
    return paths
