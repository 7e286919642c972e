"""Merge a bucket's connected components in tiles of bounded size, without emitting the candidate pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import lengths_to_offsets, concat_ranges
from tillwise.llm.minhash import SimilarityConfig

# Number of top-ranked candidates to verify first for each node. One edge usually makes the rest redundant.
_INITIAL_ATTEMPTS = 16


def find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the tile's similarity graph as (source, target) edges, fewer than the tile has rows.

    Expects the columns node, component, is_source, outward, sketch and shingles. Each source is compared with all
    targets by odd sketch, and candidates are verified on the full shingle sets unless they are already connected.
    """
    # Sort for determinism, so that a retried task produces the same forest.
    tile = tile.sort_by([("node", "ascending"), ("is_source", "ascending")])
    nodes, outward, is_source = (
        tile[name].to_numpy() for name in ("node", "outward", "is_source")
    )
    sketches = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(nodes), -1)
    )
    shingle_sets = _ShingleSets(tile["shingles"].combine_chunks())
    components = tile["component"].to_numpy().copy()
    targets, edges = np.flatnonzero(~is_source), []

    for source in np.flatnonzero(is_source):
        size = shingle_sets.sizes[source]
        candidates = targets[components[targets] != components[source]]
        candidates = candidates[
            similarity.is_reached(
                np.minimum(outward[source], outward[candidates]),
                size,
                shingle_sets.sizes[candidates],
            )
        ]
        hamming_distances = np.bitwise_count(
            sketches[candidates] ^ sketches[source]
        ).sum(axis=1)
        candidates = candidates[
            np.argsort(hamming_distances)[
                : np.count_nonzero(hamming_distances <= similarity.most_odd_bits)
            ]
        ]
        batch_size = _INITIAL_ATTEMPTS
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            for target in batch[
                similarity.is_reached(
                    shingle_sets.common(source, batch), size, shingle_sets.sizes[batch]
                )
            ]:
                if components[target] != components[source]:
                    edges.append((nodes[source], nodes[target]))
                    components[components == components[source]] = components[target]
            candidates = candidates[components[candidates] != components[source]]
            batch_size = 4 * batch_size
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["source", "target"]
    )


class _ShingleSets:
    """The shingle sets of a tile, dictionary-encoded so that a membership test is an array lookup."""

    def __init__(self, shingles: pa.ListArray):
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.sizes)
        unique_shingles, self._numbers = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        self._last_owner = np.full(len(unique_shingles), -1)

    def common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the shingles that `row` shares with each of `other_rows`."""
        self._last_owner[self._numbers[self._starts[row] : self._starts[row + 1]]] = row
        is_shared = (
            self._last_owner[
                self._numbers[
                    concat_ranges(self._starts[other_rows], self.sizes[other_rows])
                ]
            ]
            == row
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[other_rows])[:-1], dtype=np.int64
        )
