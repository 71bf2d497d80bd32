"""Brute-force reference implementations for verifying the distributed operators."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence


def haversine_distance_m(a: Mapping, b: Mapping) -> float:
    lon_a, lat_a, lon_b, lat_b = (
        math.radians(row[name]) for row in (a, b) for name in ("longitude", "latitude")
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_008.8
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def group_by_key(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def runs(timestamps: Iterable, max_gap_s: int) -> list[list]:
    sessions = []
    for timestamp in sorted(timestamps):
        if not sessions or (timestamp - sessions[-1][-1]).total_seconds() > max_gap_s:
            sessions.append([])
        sessions[-1].append(timestamp)
    return sessions


def find_connected_components(edges: Sequence[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
