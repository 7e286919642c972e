"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

For n sequences, `offsets` always has n + 1 entries: sequence i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hashes(symbol_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` symbols. The input symbols must already be hashed."""
    hashes, current_width = symbol_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    ends = lengths.cumsum()
    shifts = (starts - ends + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_run_start[1:])
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = is_run_start.nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(is_run_start)
    return starts, ends - starts


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each sequence with `ufunc`, returning 0 for empty sequences."""
    is_nonempty = offsets[1:] > offsets[:-1]
    results = np.zeros(len(is_nonempty), dtype)
    results[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return results


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's distinct values in ascending order, with their counts and offsets."""
    sorted_values = values.copy()
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:], strict=False):
        sorted_values[start:end].sort()
    is_run_start = run_start_mask(sorted_values)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts, counts = find_runs(is_run_start)
    return sorted_values[starts], counts, np.searchsorted(starts, offsets)


def merge_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each key's overlapping or adjacent half-open spans of 32-bit positions into sorted (keys, starts, ends)."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    starts = np.sort((key_indices << 32) + starts)
    ends = np.sort((key_indices << 32) + ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    run_starts, run_lengths = find_runs(is_run_start)
    return (
        unique_keys[starts[run_starts] >> 32],
        starts[run_starts] & 0xFFFFFFFF,
        ends[run_starts + run_lengths - 1] & 0xFFFFFFFF,
    )


def iter_batch_ranges(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of whole sequences with at most `max_values` values; a longer sequence gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert byte sequences to an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
