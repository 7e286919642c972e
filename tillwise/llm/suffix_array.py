"""Non-recursive suffix array construction by linear grouping (GSACA; Baier, CPM 2016).

The algorithm is sequential within a text, so it is vectorised across texts: each NumPy operation performs one
step for all of them.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings delimited by `offsets`, as positions in `data`."""
    # Prepend a sentinel smaller than any byte to each text. It also terminates the preceding text.
    symbols = np.insert(data.astype(np.int16) + 1, offsets[:-1], 0)
    bounds = offsets + np.arange(len(offsets))
    text_ids = offsets_to_segment_ids(bounds)
    group_ids, prefix_end = _group_by_lyndon_prefix(text_ids * 257 + symbols, bounds)
    return np.delete(
        _sort_within_groups(group_ids, prefix_end, bounds) - text_ids - 1, bounds[:-1]
    )


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is a range of slots, identified by its first slot."""

    def __init__(self, keys: np.ndarray):
        positions = np.arange(len(keys))
        self.suffix_at = np.sort(keys << 32 | positions) & 0xFFFFFFFF
        starts, sizes = find_runs(run_start_mask(keys[self.suffix_at]))
        self.slot_of, self.group_of, self.size = np.zeros((3, len(keys)), np.int32)
        self.slot_of[self.suffix_at] = positions
        self.group_of[self.suffix_at] = starts.repeat(sizes)
        self.size[starts] = sizes

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current ones, one group per rank, in rank order."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | ranks
        order = keys.argsort()
        suffixes, keys = suffixes[order], keys[order]
        run_starts, n_moved = find_runs(run_start_mask(keys >> 32))
        old_groups = keys[run_starts] >> 32
        n_remaining = self.size[old_groups] - n_moved
        self.size[old_groups] = n_remaining

        sources = self.slot_of[suffixes]
        targets = concat_ranges(old_groups + n_remaining, n_moved)
        self.suffix_at[sources] = -1
        displaced = self.suffix_at[targets]
        displaced = displaced[displaced >= 0]
        free_slots = sources[sources < (old_groups + n_remaining).repeat(n_moved)]
        self.suffix_at[free_slots], self.slot_of[displaced] = displaced, free_slots
        self.suffix_at[targets], self.slot_of[suffixes] = suffixes, targets

        run_starts, sizes = find_runs(run_start_mask(keys))
        self.group_of[suffixes] = targets[run_starts].repeat(sizes)
        self.size[targets[run_starts]] = sizes


def _group_by_lyndon_prefix(
    keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their longest Lyndon prefix, returning each suffix's group ID and prefix end position.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. A group's prefix
    is final by the time it is processed, and is appended to the prefix of each member's previous smaller suffix.
    Unprocessed suffixes form a linked list, so the previous smaller suffix is the left neighbour of a run of members.
    """
    groups = _SuffixGroups(keys)
    left = np.arange(-1, len(keys), dtype=np.int32)
    prefix_end = np.arange(1, len(keys) + 1, dtype=np.int32)
    sentinels = bounds[:-1]
    last_slots = bounds[1:] - 1
    while (is_active := last_slots > sentinels).any():
        sentinels = sentinels[is_active]
        last_slots = last_slots[is_active]
        first_slots = groups.group_of[groups.suffix_at[last_slots]]
        members = np.sort(
            groups.suffix_at[concat_ranges(first_slots, last_slots - first_slots + 1)]
        )
        last_slots = first_slots - 1

        neighbours = left[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = neighbours[1:] != members[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        previous_smaller = neighbours[run_starts].astype(np.int64)
        ends = prefix_end[members[run_starts + run_lengths - 1]]
        prefix_end[previous_smaller], left[ends] = ends, previous_smaller
        groups.promote(previous_smaller, run_lengths)
    return groups.group_of, prefix_end


def _sort_within_groups(
    group_ids: np.ndarray, prefix_end: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes within each group and return the suffix at each slot.

    The order within a group is that of the smaller suffixes following the common prefix. A single ascending
    scan, in which each suffix emits those whose prefix ends where it begins, thus fills every slot before reading it.
    """
    suffixes = np.delete(np.arange(len(group_ids)), bounds[:-1])
    ends = prefix_end[suffixes].astype(np.int64)
    suffixes_by_end = np.sort(ends << 32 | suffixes) & 0xFFFFFFFF
    bucket_offsets = lengths_to_offsets(np.bincount(ends, minlength=len(group_ids) + 1))

    order = np.zeros(len(group_ids), np.int64)
    next_free_slot = np.arange(len(group_ids), dtype=np.int32)
    cursors = bounds[:-1]
    limits = bounds[1:]
    current_suffixes = bounds[1:]
    while len(cursors):
        bucket_starts = bucket_offsets[current_suffixes]
        emitted = suffixes_by_end[
            concat_ranges(
                bucket_starts, bucket_offsets[current_suffixes + 1] - bucket_starts
            )
        ]
        emitted_groups = group_ids[emitted]
        slots = next_free_slot[emitted_groups]
        order[slots], next_free_slot[emitted_groups] = emitted, slots + 1
        is_active = cursors + 1 < limits
        cursors = cursors[is_active] + 1
        limits = limits[is_active]
        current_suffixes = order[cursors]
    return order
