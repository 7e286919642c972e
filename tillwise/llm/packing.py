"""Pack documents into fixed-length training sequences without splitting any document that fits in one.

Pieces are hash-partitioned into groups of bounded size. Each group is packed with best-fit decreasing, then refined
by a local search that swaps pieces between underfull bins to increase the sum of squared loads and eliminate bins.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.plans.staging import stage
from tillwise.workers import ship_library

# Approximate number of pieces packed per task. A group wastes little space beyond its last, partially filled sequence.
PIECES_PER_GROUP = 20_000

Bin = list[int]


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of (doc_id, piece, length, ...), e.g. from `tokenize_into_pieces`.

    Each sequence holds at most `capacity` tokens, contiguous from offset 0; a longer piece raises ValueError. Ties
    on length are broken by id, so the result is independent of partitioning. Duplicate rows are packed separately
    and rows with a null length are dropped. Other columns are passed through, except that existing `sequence_id`
    and `offset` columns are overwritten.
    """
    ship_library(pieces.sparkSession)
    pieces = stage(
        pieces.drop("sequence_id", "offset").filter(col("length").isNotNull()), "pieces"
    )
    num_pieces, max_length = pieces.agg(count("*"), F.max("length")).first()
    if num_pieces and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )

    group_id = pmod(xxhash64("doc_id", "piece"), lit(num_pieces // group_pieces + 1))
    grouped_df = pieces.withColumns(
        {"sequence_id": shiftleft(group_id, 32), "offset": lit(0).cast("long")}
    )
    return grouped_df.groupBy("sequence_id").applyInArrow(
        lambda table: _pack_group(table, capacity), grouped_df.schema
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, doc_ids, offsets) with each sequence's token ids and document start offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
        "ids"
    )
    columns = [
        ids,
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def pack_best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        remaining, bin_idx = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(length)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_idx))
    return bins


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move tokens from the least-loaded bins to other underfull bins and return the non-empty bins.

    The search stops when the total free capacity is less than one bin, which proves the packing optimal, or when
    no swap between any two bins increases the sum of squared loads.
    """
    bins = [sorted(lengths) for lengths in bins]
    excess_bins = len(bins) - math.ceil(sum(map(sum, bins)) / capacity)
    search = _SwapSearch(bins, capacity) if excess_bins else None
    improved = True
    while excess_bins and improved:
        improved = False
        for donor in search.underfull():
            while excess_bins and search.drain_once(donor):
                improved = True
                excess_bins = excess_bins - (not bins[donor])
    return [lengths for lengths in bins if lengths]


class _SwapSearch:
    """Vectorized search for a donor bin's best swap, over flat arrays of the bundles of all underfull bins."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._fills = np.array([sum(lengths) for lengths in bins])
        self._tokens = self._holders = np.zeros(0, np.int64)
        self._list(range(len(bins)))

    def underfull(self) -> list[int]:
        """Return the indices of bins that are neither empty nor full, in ascending order of load."""
        return sorted(np.unique(self._holders).tolist(), key=self._fills.__getitem__)

    def drain_once(self, donor: int) -> bool:
        """Apply the best improving swap that moves tokens out of `donor`, and return whether one was found.

        Moving d tokens changes the sum of squared loads by 2d(receiver load + d - donor load).
        """
        if not 0 < self._fills[donor] < self._capacity:
            return False
        donor_bundles = _enumerate_bundles(self._bins[donor])
        bundle_sizes = np.zeros(self._capacity + 1, np.int64)
        bundle_sizes[list(donor_bundles)] = list(donor_bundles)
        loads = self._fills[self._holders]
        deltas = (
            np.maximum.accumulate(bundle_sizes)[self._tokens + self._capacity - loads]
            - self._tokens
        )
        gains = np.where(
            (deltas > 0) & (self._holders != donor),
            deltas * (loads + deltas - self._fills[donor]),
            0,
        )
        best = gains.argmax()
        if gains[best] <= 0:
            return False

        receiver = self._holders[best]
        incoming_size = self._tokens[best]
        outgoing = donor_bundles[incoming_size + deltas[best]]
        incoming = _enumerate_bundles(self._bins[receiver])[incoming_size]
        for source, target, lengths in (
            (donor, receiver, outgoing),
            (receiver, donor, incoming),
        ):
            for length in lengths:
                self._bins[source].remove(length)
                insort(self._bins[target], length)
        self._fills[[donor, receiver]] += (-deltas[best], deltas[best])
        unchanged = (self._holders != donor) & (self._holders != receiver)
        self._tokens, self._holders = self._tokens[unchanged], self._holders[unchanged]
        self._list([donor, receiver])
        return True

    def _list(self, bin_indices: Iterable[int]) -> None:
        underfull = [
            bin_idx
            for bin_idx in bin_indices
            if 0 < self._fills[bin_idx] < self._capacity
        ]
        bundles = [
            (size, bin_idx)
            for bin_idx in underfull
            for size in _enumerate_bundles(self._bins[bin_idx])
        ]
        bundle_sizes, bundle_bins = np.array(bundles, np.int64).reshape(-1, 2).T
        self._tokens, self._holders = np.append(self._tokens, bundle_sizes), np.append(
            self._holders, bundle_bins
        )


def _enumerate_bundles(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Map each achievable token count to one bundle (a subset of at most two of the bin's pieces) with that sum."""
    distinct = sorted(set(lengths))
    pairs = [
        (a, b)
        for a, b in combinations_with_replacement(distinct, 2)
        if a != b or lengths.count(a) > 1
    ]
    return {sum(bundle): bundle for bundle in [*pairs, *zip(distinct), ()]}


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one group. On input, `sequence_id` holds the first id of the group's range."""
    pieces = pieces.sort_by(
        [(column, "ascending") for column in ("length", "doc_id", "piece")]
    )
    bins = improve_by_swaps(
        pack_best_fit_decreasing(pieces["length"].to_pylist(), capacity), capacity
    )

    piece_counts = np.array([len(lengths) for lengths in bins])
    lengths = np.concatenate(bins)
    token_offsets = lengths_to_offsets(lengths)[:-1]
    assignments = {
        "sequence_id": pieces["sequence_id"][0].as_py()
        + np.arange(len(bins)).repeat(piece_counts),
        "offset": token_offsets
        - token_offsets[lengths_to_offsets(piece_counts)[:-1]].repeat(piece_counts),
    }
    length_order = np.argsort(lengths, kind="stable")
    for name, values in assignments.items():
        pieces = pieces.drop_columns(name).append_column(
            name, pa.array(values[length_order])
        )
    return pieces
