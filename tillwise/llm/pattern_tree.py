"""An array-backed frequent-pattern tree (FP-tree), in which paths with a common prefix share nodes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import concat_ranges


class PatternTree(NamedTuple):
    """Per-node arrays: item (a row of `items`), parent index (-1 if none) and total weight of paths through it."""

    items: np.ndarray
    parents: np.ndarray
    weights: np.ndarray

    def ancestry(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every (node, ancestor) pair once, batched by distance: parents, then grandparents, and so on."""
        nodes = np.arange(len(self.parents))
        ancestors = self.parents
        while (has_ancestor := ancestors >= 0).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parents[ancestors]


def build_tree(
    items: np.ndarray, offsets: np.ndarray, path_counts: np.ndarray
) -> PatternTree:
    """Build a tree from non-empty paths concatenated in `items` and weighted by `path_counts`.

    Each path shares nodes only for its common prefix with the previous path. Sorted input therefore gives the
    smallest tree; any other order gives a larger tree that represents the same paths.
    """
    lengths = np.diff(offsets)
    depths = concat_ranges(0, lengths)
    prev_lengths = np.concatenate([[0], lengths[:-1]]).repeat(lengths)
    is_mismatch = (depths >= prev_lengths) | (
        items != items[np.arange(len(items)) - prev_lengths]
    ).any(axis=1)
    mismatch_counts = is_mismatch.cumsum()
    is_new_node = mismatch_counts > (mismatch_counts - is_mismatch)[
        offsets[:-1]
    ].repeat(lengths)

    # An item in a shared prefix maps to the most recently created node at the same depth.
    depth_order = np.argsort(depths, kind="stable")
    node_starts = np.flatnonzero(is_new_node[depth_order])
    node_ids = np.empty(len(items), np.int64)
    node_ids[depth_order] = is_new_node[depth_order].cumsum() - 1
    first_indices = depth_order[node_starts]
    parents = np.where(depths[first_indices] > 0, node_ids[first_indices - 1], -1)
    return PatternTree(
        items[first_indices],
        parents,
        np.add.reduceat(path_counts.repeat(lengths)[depth_order], node_starts),
    )
