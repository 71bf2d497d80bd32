"""Exact Jaccard similarity join, using a prefix tree, of two collections of ordered sets that fit in one task.

One collection is indexed in a path-compressed trie. The other probes it in a single depth-first traversal, so the
overlap with a path is computed once for all sets below it. A probe is pruned from a subtree as soon as the remaining
tokens, in the probe and on the longest path below, cannot reach the overlap required by the subtree's smallest set.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skytally.llm.words import segment_starts

_TOKEN_BATCH_SIZE = 8192


class OrderedSets(NamedTuple):
    """Concatenated sets of ascending, zero-based token ids. ``sizes`` also counts the omitted tokens unique to a set."""

    tokens: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


class _Node:
    """A trie node with its incoming ``edge`` of tokens. ``longest`` includes the edge; ``members`` are sets ending here."""

    def __init__(self, edge: np.ndarray, max_path_length: int, min_set_size: int):
        self.edge = edge
        self.longest = max_path_length
        self.smallest = min_set_size
        self.children: dict[int, _Node] = {}
        self.members: list[int] = []

    def split(self, length: int) -> "_Node":
        """Move the first ``length`` tokens of the edge to a new parent node and return it."""
        parent = _Node(self.edge[:length], self.longest, self.smallest)
        self.edge, self.longest = self.edge[length:], self.longest - length
        parent.children[self.edge[0]] = self
        return parent


def find_similar_sets(
    indexed: OrderedSets, probes: OrderedSets, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set ids, each with the ids of the probes for which 100 * intersection >= percent * union."""
    probe_index = _ProbeIndex(
        probes, max(indexed.tokens.max(initial=0), probes.tokens.max(initial=0)) + 1
    )

    def meets_threshold(
        overlap: np.ndarray, probe_ids: np.ndarray, size: int
    ) -> np.ndarray:
        return (100 + percent) * overlap >= percent * (probes.sizes[probe_ids] + size)

    all_probe_ids = np.arange(len(probes.sizes))
    stack = [
        (node, all_probe_ids, np.zeros_like(all_probe_ids))
        for node in _build_prefix_tree(indexed).children.values()
    ]
    while stack:
        node, probe_ids, overlap = stack.pop()
        max_overlap = overlap + np.minimum(
            node.longest, probe_index.remaining(probe_ids, node.edge[0])
        )
        is_candidate = meets_threshold(max_overlap, probe_ids, node.smallest)
        if is_candidate.any():
            probe_ids = probe_ids[is_candidate]
            overlap = overlap[is_candidate] + probe_index.overlap(probe_ids, node.edge)
            for set_id in node.members:
                yield set_id, probe_ids[
                    meets_threshold(overlap, probe_ids, indexed.sizes[set_id])
                ]
            stack.extend(
                (child, probe_ids, overlap) for child in node.children.values()
            )


def _build_prefix_tree(sets: OrderedSets) -> _Node:
    root = _Node(sets.tokens[:0], 0, 0)
    for set_id, (start, length, size) in enumerate(
        zip(segment_starts(sets.lengths), sets.lengths, sets.sizes)
    ):
        node = root
        suffix = sets.tokens[start : start + length]
        while len(suffix):
            child = node.children.get(suffix[0]) or _Node(suffix, len(suffix), size)
            mismatches = np.flatnonzero(
                child.edge[: len(suffix)] != suffix[: len(child.edge)]
            )
            prefix_length = (
                mismatches[0] if len(mismatches) else min(len(suffix), len(child.edge))
            )
            if prefix_length < len(child.edge):
                child = child.split(prefix_length)
            child.longest, child.smallest = max(child.longest, len(suffix)), min(
                child.smallest, size
            )
            node.children[suffix[0]] = child
            node, suffix = child, suffix[prefix_length:]
        node.members.append(set_id)
    return root


class _ProbeIndex:
    """A bitmap index from tokens to probes, plus all probe tokens in a single sorted array."""

    def __init__(self, probes: OrderedSets, vocab_size: int):
        probe_ids = np.repeat(np.arange(len(probes.lengths)), probes.lengths)
        self.universe = vocab_size
        self.keys = probe_ids * vocab_size + probes.tokens
        self.ends = np.cumsum(probes.lengths)
        self.holders = np.zeros((vocab_size, len(probes.lengths) // 8 + 1), np.uint8)
        byte_offsets = probes.tokens * self.holders.shape[1] + probe_ids // 8
        np.add.at(
            self.holders.reshape(-1),
            byte_offsets,
            (128 >> probe_ids % 8).astype(np.uint8),
        )

    def remaining(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        """Count each probe's tokens that are greater than or equal to ``token``."""
        return self.ends[probe_ids] - np.searchsorted(
            self.keys, probe_ids * self.universe + token
        )

    def overlap(self, probe_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        batches = (
            tokens[start : start + _TOKEN_BATCH_SIZE]
            for start in range(0, len(tokens), _TOKEN_BATCH_SIZE)
        )
        counts = (
            np.unpackbits(self.holders[batch], axis=1).sum(axis=0, dtype=np.uint16)
            for batch in batches
        )
        return sum(count[probe_ids].astype(np.int64) for count in counts)
