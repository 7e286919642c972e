"""Word-level substring deduplication across documents using recompression (Jeż, J. ACM 2016).

Each recompression round replaces every run of identical symbols, and then every pair of a "left" and a "right"
symbol, with a new symbol. Symbol IDs and left/right assignments are content hashes, so they are consistent
across executors without shuffling a dictionary, and Spark runs all rounds in one stage.

Identical windows are parsed identically except at their boundaries, where the parse depends on the surrounding
text. A window's anchor is the longest symbol in its context-independent core, so documents that share a window
also share its anchor. Candidate duplicates are then verified by fingerprinting the text around each shared anchor.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    run_start_mask,
    mix64,
    concat_ranges,
    find_runs,
    rolling_hashes,
)
from tillwise.llm.segments import (
    Segments,
    remove_byte_ranges,
    build_segment_records,
    match_segments,
    build_span_lists,
    attach_segments,
)
from tillwise.llm.texts import TextChunk, documents, map_texts, count_text_bytes
from tillwise.plans.staging import stage, stage_and_clean_up

# Approximate number of symbols per window after the last round. Each round keeps three quarters of the symbols.
_FINAL_SYMBOLS = 16


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns (doc_id, n_words, spans, text), where `spans` lists the removed ranges as half-open word positions.
    Words are split on ASCII whitespace and compared without normalisation. Each word is removed with its
    trailing whitespace; all other formatting is preserved. Duplicates are detected on the original input.
    Repeats within a document and texts shorter than a window are kept. Rows with the same `doc_id` count as
    one document: they are not deduplicated against each other, and each row is returned.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = documents(docs)
    duplicates = stage_and_clean_up(
        docs.sparkSession,
        "repeated-words",
        lambda: _find_duplicate_windows(texts, window),
    )
    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, text string"
    return map_texts(
        attach_segments(texts, duplicates, "left"),
        partial(_remove_duplicate_spans, width=window),
        schema,
    )


def compute_window_anchors(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the longest context-independent symbol in each window of `width` consecutive symbols."""
    window_ids = np.arange(max(len(symbols) - width + 1, 0))
    anchors = np.empty(len(window_ids), np.uint64)
    lengths = np.ones(len(symbols), np.uint64)
    first, last = window_ids, window_ids + width - 1
    n_rounds = max(1, round(math.log(width / _FINAL_SYMBOLS, 4 / 3)))

    for step in range(2 * n_rounds):
        is_start, new_symbols, can_merge_left, can_merge_right = (
            _compress_pairs(symbols, step) if step % 2 else _compress_runs(symbols)
        )
        parent = is_start.cumsum() - 1
        # Drop a boundary symbol from the core if it could merge with text outside the window.
        next_first = parent[first] + can_merge_left[first]
        next_last = parent[last] - can_merge_right[last]
        is_exhausted = next_first > next_last
        if is_exhausted.any():
            anchors[window_ids[is_exhausted]] = _find_longest_symbols(
                symbols, lengths, first[is_exhausted], last[is_exhausted]
            )
            window_ids = window_ids[~is_exhausted]
            next_first = next_first[~is_exhausted]
            next_last = next_last[~is_exhausted]
        symbols = new_symbols
        first = next_first
        last = next_last
        lengths = np.bincount(parent, lengths).astype(np.uint64)

    anchors[window_ids] = _find_longest_symbols(symbols, lengths, first, last)
    return anchors


def _compress_runs(symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """Replace each run of identical symbols with a single symbol.

    Returns a mask of where new symbols start, the new symbols, and masks of the input symbols that could
    merge to the left and to the right.
    """
    is_start = run_start_mask(symbols)
    starts, run_lengths = find_runs(is_start)
    new_symbols = symbols[starts]
    merged_runs = np.flatnonzero(run_lengths > 1)
    new_symbols[merged_runs] = mix64(
        new_symbols[merged_runs] + run_lengths[merged_runs].view(np.uint64)
    )
    can_merge = np.ones(len(symbols), bool)
    return is_start, new_symbols, can_merge, can_merge


def _compress_pairs(symbols: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    """Replace each left-right pair with a single symbol, returning the same fields as `_compress_runs`.

    Each round uses a different bit of a symbol's hash to classify it as left or right.
    """
    is_right = (symbols & (1 << step // 2)) != 0
    is_start = np.ones(len(symbols), bool)
    is_start[1:] = is_right[1:] <= is_right[:-1]
    starts, sizes = find_runs(is_start)
    new_symbols = symbols[starts]
    pairs = np.flatnonzero(sizes == 2)
    new_symbols[pairs] = mix64(
        new_symbols[pairs] * GOLDEN_GAMMA + symbols[starts[pairs] + 1]
    )
    return is_start, new_symbols, is_right, ~is_right


def _find_longest_symbols(
    symbols: np.ndarray, lengths: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the hash of the longest symbol in each inclusive range [`first`, `last`], breaking ties by symbol ID."""
    ranks = np.append(np.minimum(lengths, 255) << 56 | symbols >> 8, np.uint64(0))
    core_indices, window_counts = find_runs(run_start_mask(first, last))
    bounds = np.column_stack([first[core_indices], last[core_indices] + 1]).ravel()
    return mix64(np.maximum.reduceat(ranks, bounds)[::2]).repeat(window_counts)


def _find_duplicate_windows(texts: DataFrame, width: int) -> DataFrame:
    matches = stage(
        match_segments(
            texts, partial(_segment_chunk, width=width), count_text_bytes(texts) / width
        ),
        "word-segments",
    )
    is_copy = col("anchor").isNull()
    variants = matches.filter(~is_copy)
    n_windows = variants.agg(F.sum("windows")).first()[0] or 0
    verified = match_segments(
        attach_segments(texts, variants, "inner"),
        partial(_split_variants_into_windows, width=width),
        n_windows,
    )
    return matches.unionByName(verified).filter(is_copy)


def _segment_chunk(chunk: TextChunk, width: int) -> np.ndarray:
    words = chunk.words()
    symbols = words.hashes()
    anchors = compute_window_anchors(symbols, width)
    fingerprints = rolling_hashes(symbols, width)
    return build_segment_records(
        chunk["doc_id"], words.offsets, width, anchors, fingerprints
    )


def _split_variants_into_windows(chunk: TextChunk, width: int) -> np.ndarray:
    words = chunk.words()
    variants = Segments.attached_to(chunk, words.offsets, width)
    positions = concat_ranges(
        words.offsets[variants.row] + variants.start, variants.windows
    )
    return variants.single_windows(
        chunk["doc_id"], rolling_hashes(words.hashes(), width)[positions]
    )


def _remove_duplicate_spans(chunk: TextChunk, width: int) -> dict:
    words = chunk.words()
    row_ids, starts, ends = Segments.attached_to(chunk, words.offsets, width).covered(
        width
    )
    word_starts = np.append(words.starts, len(chunk.data))
    byte_starts = word_starts[words.offsets[row_ids] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[row_ids] + ends], chunk.offsets[row_ids + 1]
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": np.diff(words.offsets),
        "spans": build_span_lists(chunk, row_ids, starts, ends),
        "text": to_binary_array(
            *remove_byte_ranges(chunk, row_ids, byte_starts, byte_ends)
        ).view(pa.string()),
    }
