"""Byte-level substring deduplication across documents using suffix arrays.

A suffix array of the whole corpus would not fit in memory, so suffixes are sharded by the minimiser of their
leading bytes: identical substrings have the same minimiser and land in the same shard. Text whose minimiser occurs
in no other document is skipped. Exact copies of a segment are removed by fingerprint, and the first occurrence is
sharded only if another document contains a variant of it. A suffix array is built for each shard by linear
grouping, which makes identical substrings adjacent.

A minimiser whose text exceeds the shard size, as happens with boilerplate, is split into sub-shards by substring
fingerprint within its task. A hot minimiser with too much text for one task is salted into parts that are searched
separately, and only the first occurrences from each part are then compared across parts.

Long texts are hashed in slices. Only the first occurrence of a substring in each slice is sharded, and its result
is applied to the other occurrences, so a periodic text costs no more than its period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    run_start_mask,
    merge_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_ranges,
    concat_ranges,
    find_runs,
    rolling_min,
)
from tillwise.llm.segments import (
    Segments,
    remove_byte_ranges,
    build_segment_records,
    match_segments,
    build_span_lists,
    attach_segments,
)
from tillwise.llm.suffix_array import build_suffix_arrays
from tillwise.llm.texts import (
    TextChunk,
    iter_chunks,
    documents,
    read_uint64_windows,
    map_chunks,
    map_texts,
    count_text_bytes,
)
from tillwise.plans.skew import with_group_totals
from tillwise.plans.staging import stage, stage_and_clean_up

SHARD_BYTES = 2048
# Approximate limit on the text that a task processes at once for a single minimiser.
PART_BYTES = 1 << 20
_SAMPLES_PER_PART = 64

# Approximate size of a batch of shards sorted together, and the approximate number of texts it is sorted as.
_BATCH_BYTES, _LOCKSTEP_TEXTS = 1 << 20, 1 << 10
# Hashing holds several 64-bit values per byte, so it uses smaller chunks than word-level processing.
_HASHED_BYTES = 1 << 15
_SLICE_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every `length`-byte substring of UTF-8 text that also occurs in a document with a smaller `doc_id`.

    Returns (doc_id, n_bytes, spans, kept), where `spans` lists the maximal removed ranges as half-open byte
    positions. `kept` is binary because a span boundary may fall inside a character. Duplicates are detected on
    the original input and never cross document boundaries. Repeats within a document and texts shorter than
    `length` are kept. Rows with the same `doc_id` count as one document: they are not deduplicated against each
    other, and each row is returned. The result does not depend on `shard_bytes`.
    """
    if length < 16:
        raise ValueError("strings must have at least 16 bytes")
    texts = documents(docs)
    duplicates = stage_and_clean_up(
        docs.sparkSession,
        "repeated-bytes",
        lambda: _find_duplicate_substrings(texts, length, shard_bytes),
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        attach_segments(texts, duplicates, "left"),
        partial(_remove_duplicate_spans, width=length),
        schema,
    )


def _find_duplicate_substrings(
    texts: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    expected_segments = (
        2 * count_text_bytes(texts) / (width - _minimiser_bytes(width) + 2)
    )
    matches = stage(
        match_segments(
            texts,
            partial(_segment_chunk, width=width),
            expected_segments,
            _HASHED_BYTES,
        ),
        "byte-segments",
    )
    is_copy = col("anchor").isNull()
    variants = matches.filter(~is_copy)

    hot_anchors = stage(_find_hot_anchors(variants, width), "crowds")
    excerpts = _extract_excerpts(texts, variants, width, thinned=True).join(
        broadcast(hot_anchors), "anchor", "left"
    )
    is_hot = col("parts").isNotNull()
    salted_anchor = xxhash64("anchor", pmod(xxhash64("doc_id", "start"), col("parts")))
    salted = excerpts.withColumns(
        {
            "anchor": when(is_hot, salted_anchor).otherwise(col("anchor")),
            "is_part": is_hot,
        }
    )
    results = _search_excerpts(salted.drop("parts"), width, shard_bytes)
    if not hot_anchors.isEmpty():
        results = stage(results, "searched")
        cross_part_shards = _build_sub_shards(
            texts, results.filter(col("text").isNotNull()), width, shard_bytes
        )
        results = results.union(
            _search_excerpts(
                cross_part_shards.withColumn("is_part", lit(False)), width, shard_bytes
            )
        )
    return matches.filter(is_copy).unionByName(
        results.filter(col("text").isNull()).drop("text")
    )


def _find_hot_anchors(variants: DataFrame, width: int) -> DataFrame:
    """Return (anchor, parts) for minimisers whose text exceeds one part, so at most one row per `PART_BYTES`.

    Segments are sampled in proportion to their size. The estimate only affects load balancing, not the result.
    """
    size = col("windows") + width - 1
    bytes_per_sample = lit(max(PART_BYTES // _SAMPLES_PER_PART, 1))
    sampled = variants.filter(
        pmod(xxhash64("start", "doc_id"), bytes_per_sample) < size
    )
    n_parts = ceil(F.sum(greatest(size, bytes_per_sample)) / PART_BYTES)
    return (
        sampled.groupBy("anchor").agg(n_parts.alias("parts")).filter(col("parts") > 1)
    )


def _search_excerpts(excerpts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Find duplicates per anchor. Rows with a non-null `text` are instead excerpts still to be compared across parts."""

    def search_partition(chunks: Iterator[TextChunk]) -> Iterator[pa.RecordBatch]:
        pending = []
        for rows in _rebatch_by_anchor(chunks):
            shards, first_occurrences = _split_into_shards(rows, width, shard_bytes)
            yield first_occurrences
            pending.append(shards)
            if sum(batch["text"].nbytes for batch in pending) > _BATCH_BYTES:
                *full_batches, remainder = _batch_shards(pa.concat_batches(pending))
                pending = [remainder]
                yield from map(find_duplicates, full_batches)
        if any(map(len, pending)):
            yield find_duplicates(pa.concat_batches(pending))

    def find_duplicates(shards: pa.RecordBatch) -> pa.RecordBatch:
        duplicates = _search(shards, width)
        return duplicates.append_column("text", pa.nulls(len(duplicates), pa.binary()))

    by_anchor = excerpts.repartition("anchor").sortWithinPartitions("anchor")
    return map_chunks(
        by_anchor,
        search_partition,
        "doc_id long, start int, windows int, anchor long, text binary",
        _BATCH_BYTES,
    )


def _extract_excerpts(
    texts: DataFrame, segments: DataFrame, width: int, thinned: bool = False
) -> DataFrame:
    matched_texts = attach_segments(texts, segments, "inner")
    extract = partial(_extract_chunk_excerpts, width=width, thinned=thinned)
    return map_texts(
        matched_texts, extract, "doc_id long, start long, anchor long, text binary"
    )


def _build_sub_shards(
    texts: DataFrame, hot_excerpts: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Reshard the substrings of `hot_excerpts` whose fingerprint also occurs in another document.

    Each new anchor holds at most about `shard_bytes`. A segment whose occurrences exceed one shard is salted
    across several, and its first occurrence is replicated to each of them.
    """
    n_windows = (
        hot_excerpts.agg(F.sum(octet_length("text") - width + 1)).first()[0] or 0
    )
    shared = stage(
        match_segments(
            hot_excerpts, partial(_cut_singly, width=width), n_windows, _HASHED_BYTES
        ),
        "strings",
    )
    location = struct("doc_id", "start")
    excerpts = stage(
        _extract_excerpts(texts, _merge_adjacent_substrings(shared, width), width),
        "excerpts",
    )
    aggregations = {"shard": (F.sum, octet_length("text")), "first": (F.min, location)}
    excerpts = with_group_totals(excerpts, "anchor", "doc_id", **aggregations)

    n_parts = ceil(col("shard") / shard_bytes)
    all_parts = sequence(lit(0), n_parts - 1)
    assigned_part = array(pmod(xxhash64("doc_id", "start"), n_parts))
    salted = excerpts.withColumn(
        "part",
        explode(when(location == col("first"), all_parts).otherwise(assigned_part)),
    )
    return salted.select(
        "doc_id", "start", xxhash64("anchor", "part").alias("anchor"), "text"
    )


def _merge_adjacent_substrings(substrings: DataFrame, width: int) -> DataFrame:
    """Merge up to `width` adjacent substrings into a segment when their first occurrences are also adjacent.

    Returns each segment and its first occurrence under the same anchor. Sharding the substrings individually
    would sort each byte `width` times.
    """
    with_first = with_group_totals(
        substrings, "anchor", "doc_id", first=(F.min, struct("doc_id", "start"))
    )
    source_doc_id = col("first.doc_id")
    source_start = col("first.start")
    duplicates = with_first.filter(col("doc_id") > source_doc_id)
    merged = duplicates.groupBy(
        "doc_id",
        source_doc_id.alias("source"),
        col("start") - source_start,
        floor(source_start / width),
    ).agg(
        F.min("start").alias("start"),
        F.min(source_start).alias("at"),
        (F.max(source_start) - F.min(source_start) + 1).alias("windows"),
    )
    anchor = xxhash64("source", "at", "windows").alias("anchor")
    merged = stage(
        merged.select("doc_id", "start", "source", "at", "windows", anchor), "stretches"
    )
    first_occurrences = merged.select("source", "at", "windows", "anchor").distinct()
    return merged.select(substrings.columns).union(first_occurrences)


def _rebatch_by_anchor(excerpts: Iterator[TextChunk]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by anchor so that no anchor is split across batches."""
    pending = None
    for chunk in excerpts:
        rows = chunk.rows
        if pending is not None:
            n_complete = np.searchsorted(
                pending["anchor"].to_numpy(), chunk["anchor"][0]
            )
            if n_complete:
                yield pending[:n_complete]
            rows = pa.concat_batches([pending[n_complete:], rows])
        pending = rows
    if pending is not None:
        yield pending


def _split_into_shards(
    excerpts: pa.RecordBatch, width: int, shard_bytes: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Build one shard per anchor, splitting oversized or salted anchors into sub-shards.

    Returns the shards and the first occurrences of the substrings under salted anchors.
    """
    (chunk,) = iter_chunks([excerpts], excerpts.nbytes)
    starts, sizes = find_runs(run_start_mask(chunk["anchor"]))
    needs_split = (
        chunk.offsets[starts + sizes] - chunk.offsets[starts] > shard_bytes
    ).repeat(sizes) | chunk["is_part"]
    positions, first_positions, is_duplicate = _find_first_occurrences(
        chunk, np.flatnonzero(needs_split), width
    )

    # Shard each substring with its first occurrence. Each adds one byte if it extends a run, otherwise `width` bytes.
    duplicates = positions[is_duplicate]
    sources = first_positions[is_duplicate]
    added_bytes = sum(
        np.where(abs(np.diff(side, prepend=-width)) > 1, width, 1)
        for side in (duplicates, sources)
    )
    shard_ids = np.tile(added_bytes.cumsum() // shard_bytes, 2)
    sub_shards = _build_excerpts_at(
        chunk,
        shard_ids ^ chunk["anchor"][needs_split.argmax()],
        np.concatenate([duplicates, sources]),
        width,
    )

    unsplit = excerpts.filter(~needs_split).drop_columns("is_part")
    cross_part_positions = positions[positions == first_positions]
    cross_part_positions = cross_part_positions[
        chunk["is_part"].repeat(np.diff(chunk.offsets))[cross_part_positions]
    ]
    shards = pa.concat_batches(
        [unsplit, sub_shards.select(unsplit.schema.names).cast(unsplit.schema)]
    )
    return shards, _build_excerpts_at(
        chunk, np.zeros_like(cross_part_positions), cross_part_positions, width
    )


def _find_first_occurrences(
    chunk: TextChunk, row_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the first occurrence, by fingerprint, of each substring in the given rows.

    Returns each substring's position, the position of its first occurrence, and whether that is in an earlier document.
    """
    window_counts = np.diff(chunk.offsets)[row_ids] - width + 1
    doc_ids = chunk["doc_id"][row_ids]
    positions = concat_ranges(chunk.offsets[row_ids], window_counts)
    blocks = read_uint64_windows(chunk.data)
    fingerprints = np.zeros(len(positions), np.uint64)
    for offset in _block_offsets(width):
        fingerprints = mix64(fingerprints + blocks[positions + offset])
    order = fingerprints.argsort()
    starts, sizes = find_runs(run_start_mask(fingerprints[order]))
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].repeat(window_counts)
    earliest = np.empty_like(positions)
    earliest[order] = np.minimum.reduceat(
        (doc_ranks << 32 | positions)[order], starts
    ).repeat(sizes)
    return positions, earliest & 0xFFFFFFFF, doc_ranks > earliest >> 32


def _build_excerpts_at(
    chunk: TextChunk, anchors: np.ndarray, positions: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build excerpts from the substrings at `positions` under new anchors, merging adjacent ones that share an anchor."""
    anchors, starts, ends = merge_spans(anchors, positions, positions + 1)
    row_ids = np.searchsorted(chunk.offsets, starts, "right") - 1
    lengths = ends - starts + width - 1
    columns = {
        "doc_id": chunk["doc_id"][row_ids],
        "start": (starts - chunk.offsets[row_ids] + chunk["start"][row_ids]).astype(
            np.int32
        ),
        "windows": (ends - starts).astype(np.int32),
        "anchor": anchors,
        "text": to_binary_array(
            np.frombuffer(chunk.data, np.uint8)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        ),
    }
    return pa.record_batch(columns)


def _batch_shards(shards: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Group shards into batches of about `_BATCH_BYTES` for sorting, without splitting any shard."""
    (chunk,) = iter_chunks([shards], shards.nbytes)
    bounds = np.append(np.flatnonzero(run_start_mask(chunk["anchor"])), len(chunk))
    return [
        shards[bounds[start] : bounds[end]]
        for start, end in iter_batch_ranges(chunk.offsets[bounds], _BATCH_BYTES)
    ]


def _search(excerpts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Find substrings that also occur in an earlier document by comparing adjacent suffix array entries."""
    (chunk,) = iter_chunks([excerpts], excerpts.nbytes)
    shard_offsets = np.append(
        chunk.offsets[:-1][run_start_mask(chunk["anchor"])], len(chunk.data)
    )
    # Coalesce small shards, since the vectorised sort is fastest on many texts of equal length.
    coalesced_offsets = shard_offsets[
        [
            0,
            *(
                end
                for _, end in iter_batch_ranges(
                    shard_offsets, len(chunk.data) // _LOCKSTEP_TEXTS
                )
            ),
        ]
    ]
    suffixes = build_suffix_arrays(
        np.frombuffer(chunk.data, np.uint8), coalesced_offsets
    )

    row_ids = offsets_to_segment_ids(chunk.offsets)[suffixes]
    in_bounds = suffixes + width <= chunk.offsets[row_ids + 1]
    suffixes, row_ids = suffixes[in_bounds], row_ids[in_bounds]
    blocks = read_uint64_windows(chunk.data)
    starts, sizes = find_runs(
        run_start_mask(*(blocks[suffixes + offset] for offset in _block_offsets(width)))
    )
    doc_ids = chunk["doc_id"][row_ids]
    is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, starts).repeat(sizes)

    positions = (suffixes - chunk.offsets[row_ids] + chunk["start"][row_ids])[
        is_duplicate
    ]
    doc_ids, starts, ends = merge_spans(doc_ids[is_duplicate], positions, positions + 1)
    columns = {
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "windows": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(columns | {"anchor": pa.nulls(len(starts), pa.int64())})


def _minimiser_bytes(width: int) -> int:
    """Return the minimiser length: half of `width`, rounded down to a multiple of eight bytes.

    This is long enough to be rare, yet short enough to be shared by many adjacent substrings.
    """
    return width // 16 * 8


def _block_offsets(width: int) -> list[int]:
    return [*range(0, width - 8, 8), width - 8]


def _hash_substrings(blocks: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-byte substring at each position by combining the eight-byte block hashes in `blocks`."""
    count = max(len(blocks) - width + 1, 0)
    hashes = blocks[:count].copy()
    for offset in _block_offsets(width)[1:]:
        hashes *= GOLDEN_GAMMA
        hashes += blocks[offset : offset + count]
    return mix64(hashes)


def _segment_chunk(chunk: TextChunk, width: int) -> np.ndarray:
    if len(chunk) > 1 or len(chunk.data) < _SLICE_BYTES + width:
        return _segment_single_pass(chunk, width)
    slice_records = []
    for start, data in _iter_overlapping_slices(chunk.data, width):
        slice_records.append(
            _segment_single_pass(
                TextChunk(chunk.rows, data, np.array([0, len(data)])), width
            )
        )
        slice_records[-1]["start"] += start
    return np.concatenate(slice_records)


def _segment_single_pass(chunk: TextChunk, width: int) -> np.ndarray:
    blocks = mix64(read_uint64_windows(chunk.data) + GOLDEN_GAMMA)
    minimiser_width = _minimiser_bytes(width)
    minimisers = rolling_min(
        _hash_substrings(blocks, minimiser_width), width - minimiser_width + 1
    )
    records = build_segment_records(
        chunk["doc_id"],
        chunk.offsets,
        width,
        minimisers,
        _hash_substrings(blocks, width),
    )
    records["anchor"] = mix64(records["anchor"])
    return records


def _iter_overlapping_slices(text: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, slice) pairs that overlap so that each `width`-byte substring lies in exactly one slice."""
    for start in range(0, len(text) - width + 1, _SLICE_BYTES):
        yield start, text[start : start + _SLICE_BYTES + width - 1]


def _resegment_long_texts(
    segments: Segments,
    chunk: TextChunk,
    width: int,
    selector: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Segments:
    """Rebuild the segments of long texts from the substrings chosen by `selector`, leaving other segments unchanged.

    `selector` receives each slice's substring fingerprints and a mask of those covered by an existing segment.
    """
    is_long = np.diff(chunk.offsets)[segments.row] > _SLICE_BYTES
    segment_batches = [
        [
            field[~is_long]
            for field in (
                segments.row,
                segments.start,
                segments.windows,
                segments.anchor,
            )
        ]
    ]
    for row in np.unique(segments.row[is_long]):
        indices = np.flatnonzero(segments.row == row)
        indices = indices[np.argsort(segments.start[indices])]
        starts = segments.start[indices]
        ends = np.maximum.accumulate(
            segments.start[indices] + segments.windows[indices]
        )
        for slice_start, data in _iter_overlapping_slices(
            chunk.data[chunk.offsets[row] : chunk.offsets[row + 1]], width
        ):
            fingerprints = _hash_substrings(
                mix64(read_uint64_windows(data) + GOLDEN_GAMMA), width
            )
            positions = slice_start + np.arange(len(fingerprints))
            preceding = np.searchsorted(starts, positions, "right") - 1
            is_selected = selector(
                fingerprints, (preceding >= 0) & (positions < ends[preceding])
            )
            run_starts, run_lengths = find_runs(run_start_mask(is_selected, preceding))
            run_starts, run_lengths = (
                run_starts[is_selected[run_starts]],
                run_lengths[is_selected[run_starts]],
            )
            segment_batches.append(
                [
                    np.full(len(run_starts), row),
                    positions[run_starts],
                    run_lengths,
                    segments.anchor[indices[preceding[run_starts]]],
                ]
            )
    return Segments(*map(np.concatenate, zip(*segment_batches, strict=True)))


def _select_first_per_fingerprint(
    fingerprints: np.ndarray, covered: np.ndarray
) -> np.ndarray:
    is_first = np.zeros(len(covered), bool)
    is_first[
        np.flatnonzero(covered)[np.unique(fingerprints[covered], return_index=True)[1]]
    ] = True
    return is_first


def _select_matching_fingerprints(
    fingerprints: np.ndarray, covered: np.ndarray
) -> np.ndarray:
    return np.isin(fingerprints, fingerprints[covered])


def _extract_chunk_excerpts(chunk: TextChunk, width: int, thinned: bool) -> dict:
    variants = Segments.attached_to(chunk, chunk.offsets, width)
    variants = (
        _resegment_long_texts(variants, chunk, width, _select_first_per_fingerprint)
        if thinned
        else variants
    )
    lengths = variants.windows + width - 1
    data = np.frombuffer(chunk.data, np.uint8)[
        concat_ranges(chunk.offsets[variants.row] + variants.start, lengths)
    ]
    text = to_binary_array(data, lengths_to_offsets(lengths))
    return {
        "doc_id": chunk["doc_id"][variants.row],
        "start": variants.start,
        "anchor": variants.anchor,
        "text": text,
    }


def _cut_singly(excerpts: TextChunk, width: int) -> np.ndarray:
    """Build one segment record per substring.

    The record's fingerprint is set to `doc_id`, so a substring shared across documents matches as a variant, not a copy.
    """
    window_counts = np.diff(excerpts.offsets) - width + 1
    fingerprints = _hash_substrings(
        mix64(read_uint64_windows(excerpts.data) + GOLDEN_GAMMA), width
    )
    segments = Segments(
        np.arange(len(excerpts)), excerpts["start"], window_counts, excerpts["anchor"]
    )
    records = segments.single_windows(
        excerpts["doc_id"],
        fingerprints[concat_ranges(excerpts.offsets[:-1], window_counts)],
    )
    records["fingerprint"] = records["doc_id"]
    return records


def _remove_duplicate_spans(chunk: TextChunk, width: int) -> dict:
    duplicates = Segments.attached_to(chunk, chunk.offsets, width)
    row_ids, starts, ends = _resegment_long_texts(
        duplicates, chunk, width, _select_matching_fingerprints
    ).covered(width)
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": np.diff(chunk.offsets),
        "spans": build_span_lists(chunk, row_ids, starts, ends),
        "kept": to_binary_array(
            *remove_byte_ranges(
                chunk,
                row_ids,
                chunk.offsets[row_ids] + starts,
                chunk.offsets[row_ids] + ends,
            )
        ),
    }
