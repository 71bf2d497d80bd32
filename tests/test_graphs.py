"""Tests comparing graph algorithms with simple reference solutions."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from skytally.operators import graphs
from tests.brute_force import find_connected_components
from tests.builders import count_occurrences, make_df, collect_records


def test_connected_components_handles_long_chains_and_isolates_scopes(
    spark, either_method
):
    rng = random.Random(1)
    edges = {
        "chain": list(pairwise(rng.sample(range(60), 60))),
        "star": [(99, n) for n in range(50)] * 2,
        "pairs": [(1, 2), (4, 3), (5, 5)],
    }
    edges_df = make_df(
        spark,
        "scope string, a int, b int",
        [(scope, *edge) for scope in edges for edge in edges[scope]],
    )
    expected = [
        (scope, *pair)
        for scope in edges
        for pair in find_connected_components(edges[scope]).items()
    ]
    assert count_occurrences(
        graphs.connected_components(edges_df, ["scope"])
    ) == Counter(expected)


def test_page_rank_converges_to_fixed_point(spark, either_method):
    rng = random.Random(2)
    num_nodes = 12
    damping = 0.3
    # The last two nodes are dangling (no outgoing edges).
    edges = [
        (a, b, rng.randint(1, 9))
        for a in range(num_nodes - 2)
        for b in rng.sample(range(num_nodes), 6)
        if a != b
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[target, source] = weight
    weights[:, -2:] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * weights / weights.sum(axis=0),
        [(1 - damping) / num_nodes] * num_nodes,
    )
    ranks = collect_records(
        graphs.page_rank(
            make_df(spark, "source int, target int, weight bigint", edges),
            damping,
            1e-7,
        )
    )
    assert {row["node"]: row["score"] for row in ranks} == pytest.approx(
        dict(enumerate(expected)), rel=1e-6
    )


def test_shortest_hops_respects_direction_and_breaks_ties_by_lowest_first_hop(spark):
    edges_df = make_df(
        spark,
        "source int, target int",
        [(1, 3), (1, 2), (2, 4), (3, 4), (4, 5), (5, 4)],
    )
    assert count_occurrences(graphs.shortest_hops(edges_df)) == Counter(
        [
            (1, 2, 1, 2),
            (1, 3, 1, 3),
            (2, 4, 1, 4),
            (3, 4, 1, 4),
            (4, 5, 1, 5),
            (5, 4, 1, 4),
        ]
        + [(1, 4, 2, 2), (2, 5, 2, 4), (3, 5, 2, 4), (1, 5, 3, 2)]
    )
