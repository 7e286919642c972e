"""Find spans that may duplicate an earlier document. Shared by both substring deduplicators.

A *window* is a fixed number of consecutive words or bytes. Each window has a content-defined *anchor*, so
identical windows have the same anchor. Consecutive windows with the same anchor form a *segment*, and only
one compact record per segment is shuffled. Each segment is classified as one of:

* a *copy*, if an earlier document has an identical segment: all its windows are duplicates;
* a *variant*, if another document has a different segment with the same anchor: it needs further comparison;
* otherwise an original, which is omitted from the output.

Records are shuffled in compressed batches and deduplicated map-side before every shuffle. A task therefore
routes only one document's segments to an anchor's bucket, even if a third of the corpus shares that anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tillwise.llm.arrays import (
    run_start_mask,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from tillwise.llm.selection import split_by_ids
from tillwise.llm.texts import CHUNK_BYTES, TextChunk, map_chunks

RECORD_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("fingerprint", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("state", "u1"),
    ]
)
# A witness is a marker record indicating that an earlier stage already found variants for its anchor.
_OPEN, _WITNESS, _COPY, _VARIANT = range(4)

# Target number of records that a task processes at a time.
BLOCK_RECORDS = 1 << 19
# A block is split into at most 2^FAN_OUT_BITS batches. Larger bucket counts require multiple shuffle stages.
FAN_OUT_BITS = 12

_PACKED_RECORDS_SCHEMA = "route long, records int, content binary"


def build_segment_records(
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    width: int,
    anchors: np.ndarray,
    fingerprints: np.ndarray,
) -> np.ndarray:
    """Build segment records for concatenated documents from the anchor and fingerprint of the window at each position.

    A segment's fingerprint is the sum of its window fingerprints. Windows that cross document boundaries are dropped.
    """
    is_start = run_start_mask(anchors)
    boundaries = np.concatenate([offsets, offsets - width + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts, window_counts = find_runs(is_start)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    fingerprint_sums = np.add.reduceat(fingerprints, starts)
    records = _build_records(
        anchors[starts],
        fingerprint_sums,
        doc_ids[doc_indices],
        starts - offsets[doc_indices],
        window_counts,
    )
    return records.compress(starts + width <= offsets[doc_indices + 1])


@dataclass(frozen=True)
class Segments:
    """Segments in a text chunk, as parallel arrays of row index, first window position, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def attached_to(cls, chunk: TextChunk, offsets: np.ndarray, width: int) -> Segments:
        """Read the segments added by `attach_segments`, clipped to each text in case different texts share an id."""
        segment_lists = chunk.rows["segments"]
        row = np.arange(len(chunk)).repeat(
            pc.list_value_length(segment_lists).fill_null(0).to_numpy()
        )
        start, window_counts, anchor = (
            field.fill_null(0).to_numpy().astype(np.int64)
            for field in segment_lists.flatten().flatten()
        )
        window_counts = np.minimum(
            window_counts, np.diff(offsets)[row] - width + 1 - start
        )
        in_bounds = window_counts > 0
        return cls(
            row[in_bounds],
            start[in_bounds],
            window_counts[in_bounds],
            anchor[in_bounds],
        )

    def covered(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, start, end) for the merged spans that the windows cover."""
        return merge_spans(self.row, self.start, self.start + self.windows + width - 1)

    def single_windows(
        self, doc_ids: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        """Build one record per window, mixing its fingerprint into the anchor so only identical windows share one."""
        anchors = mix64(self.anchor.view(np.uint64).repeat(self.windows) + fingerprints)
        window_doc_ids = doc_ids[self.row].repeat(self.windows)
        return _build_records(
            anchors,
            fingerprints,
            window_doc_ids,
            concat_ranges(self.start, self.windows),
            1,
        )


def match_segments(
    texts: DataFrame,
    segment_fn: Callable[[TextChunk], np.ndarray],
    expected_records: float,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return (doc_id, start, windows, anchor) for the copies and variants among the records from `segment_fn`.

    Copies have a null anchor, and adjacent copies are merged. `expected_records` is only used to size the buckets.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = math.ceil(
        math.log2(max(2, num_partitions, expected_records / BLOCK_RECORDS))
    )
    levels = [*range(FAN_OUT_BITS, bucket_bits, FAN_OUT_BITS), bucket_bits]
    first_stage, *later_stages = [
        _ShuffleStage(route_fn, level, bucket_bits)
        for route_fn in (_route_by_anchor, _route_by_document)
        for level in levels
    ]
    block_records = BLOCK_RECORDS

    def segment_and_partition(chunks: Iterator[TextChunk]) -> Iterator[pa.RecordBatch]:
        return map(
            first_stage.send,
            _iter_record_blocks(map(segment_fn, chunks), block_records),
        )

    # A record's route depends on its block, so sort the input to ensure that a retried task builds the same blocks.
    packed_df = map_chunks(
        texts.sortWithinPartitions("doc_id"),
        segment_and_partition,
        _PACKED_RECORDS_SCHEMA,
        chunk_bytes,
    )
    for shuffle_stage in later_stages:
        packed_df = shuffle_stage.relay(packed_df)
    return packed_df.groupBy("route").applyInArrow(
        _unpack_to_table, "doc_id long, start int, windows int, anchor long"
    )


def attach_segments(texts: DataFrame, segments: DataFrame, how: str) -> DataFrame:
    """Add each document's segments as an array column, whose size is bounded by the text length.

    `how` is the join type, "inner" or "left". Texts without segments are not shuffled.
    """
    segment_lists = segments.groupBy("doc_id").agg(
        collect_list(struct("start", "windows", "anchor")).alias("segments")
    )
    candidates_df, unmatched_df = split_by_ids(texts, segments)
    joined_df = candidates_df.join(segment_lists.hint("merge"), "doc_id", how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def remove_byte_ranges(
    chunk: TextChunk, row: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Return the chunk's data and offsets after removing sorted, disjoint byte ranges from the given rows."""
    retained_ranges = zip(
        [0, *ends.tolist()], [*starts.tolist(), len(chunk.data)], strict=True
    )
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(row, np.arange(len(chunk) + 1))
    ]
    return (
        b"".join(chunk.data[start:end] for start, end in retained_ranges),
        chunk.offsets - removed_before,
    )


def build_span_lists(
    chunk: TextChunk, row: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build a list of (start, end) spans for each row of the chunk."""
    offsets = np.searchsorted(row, np.arange(len(chunk) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle that partitions records by the top `level` bits of their partition key, out of `bits` bucket bits."""

    address: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    level: int
    bits: int

    def relay(self, parcels: DataFrame) -> DataFrame:
        return parcels.groupBy("route").applyInArrow(
            lambda table: pa.table(self.send(_unpack_records(table))),
            _PACKED_RECORDS_SCHEMA,
        )

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        records, partition_keys = self.address(records)
        prefixes = (partition_keys >> (64 - self.level)).astype(
            np.min_scalar_type((1 << self.level) - 1)
        )
        order = np.argsort(prefixes, kind="stable")
        starts, lengths = find_runs(run_start_mask(prefixes[order]))
        # Salt the low bits, which later stages resolve, to balance the load across routes.
        salt_bits = self.bits - self.level
        salts = np.add.reduceat(partition_keys[order], starts) & ((1 << salt_bits) - 1)
        routes = prefixes[order[starts]].astype(np.int64) << salt_bits | salts.view(
            np.int64
        )
        payloads = [
            _pack_records(records.take(order[start : start + n]))
            for start, n in zip(starts, lengths, strict=True)
        ]
        columns = {
            "route": routes,
            "records": lengths.astype(np.int32),
            "content": pa.array(payloads, pa.binary()),
        }
        return pa.record_batch(columns)


def _route_by_anchor(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Route unresolved records to their anchor's bucket and spread resolved records evenly over the same buckets."""
    records = _mark_duplicates(records)
    partition_keys = records["anchor"].copy()
    is_resolved = records["state"] >= _COPY
    unresolved_keys = np.sort(partition_keys[~is_resolved])
    hashes = mix64(
        mix64(records["doc_id"][is_resolved].view(np.uint64))
        + records["start"][is_resolved].astype(np.uint64)
    )
    partition_keys[is_resolved] = unresolved_keys[hashes % max(len(unresolved_keys), 1)]
    return records, partition_keys


def _route_by_document(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Route copies and variants by `doc_id`. Records still unresolved after grouping by anchor are dropped as originals."""
    records = _mark_duplicates(records)
    records = records.compress(records["state"] >= _COPY)
    return records, mix64(records["doc_id"].astype(np.uint64))


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Mark the copies and variants detectable within these records, and emit one witness per anchor with variants."""
    unresolved = np.flatnonzero(records["state"] < _COPY)
    unresolved = unresolved[np.argsort(records["anchor"][unresolved])]
    _, sizes = find_runs(run_start_mask(records["anchor"][unresolved]))
    has_shared_anchor = np.zeros(len(records), bool)
    has_shared_anchor[unresolved[(sizes > 1).repeat(sizes)]] = True

    candidates = records.compress(has_shared_anchor)
    candidates = candidates.take(
        np.lexsort((candidates["fingerprint"], candidates["anchor"]))
    )
    is_witness = candidates["state"] == _WITNESS
    starts, sizes = find_runs(
        run_start_mask(candidates["anchor"], candidates["fingerprint"], is_witness)
    )
    min_doc_ids = np.minimum.reduceat(candidates["doc_id"], starts).repeat(sizes)

    starts, sizes = find_runs(run_start_mask(candidates["anchor"]))
    has_variants = np.logical_or.reduceat(
        is_witness | (min_doc_ids != min_doc_ids[starts].repeat(sizes)), starts
    )
    witnesses = _build_records(
        candidates["anchor"][starts[has_variants]], 0, 0, 0, 0, _WITNESS
    )
    candidates["state"] = np.select(
        [candidates["doc_id"] > min_doc_ids, has_variants.repeat(sizes)],
        [_COPY, _VARIANT],
        _OPEN,
    )
    candidates["fingerprint"][candidates["state"] != _OPEN] = 0
    candidates["anchor"][candidates["state"] == _COPY] = 0
    return np.concatenate(
        [
            records.compress(~has_shared_anchor),
            candidates.compress(~is_witness),
            witnesses,
        ]
    )


def _unpack_to_table(parcels: pa.Table) -> pa.Table:
    records = _unpack_records(parcels)
    copies, variants = (
        records.compress(records["state"] == state) for state in (_COPY, _VARIANT)
    )
    doc_ids, starts, ends = merge_spans(
        copies["doc_id"], copies["start"], copies["start"] + copies["windows"]
    )
    copies = _build_records(
        np.zeros(len(starts), np.uint64), 0, doc_ids, starts, ends - starts, _COPY
    )
    matches = np.concatenate([copies, variants])
    anchors = pa.array(
        matches["anchor"].astype(np.int64), mask=matches["state"] == _COPY
    )
    return pa.table(
        {name: matches[name].copy() for name in ("doc_id", "start", "windows")}
        | {"anchor": anchors}
    )


def _build_records(anchor: np.ndarray, *other_fields: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(anchor), RECORD_DTYPE)
    for name, values in zip(RECORD_DTYPE.names, (anchor, *other_fields), strict=False):
        records[name] = values
    return records


def _iter_record_blocks(
    batches: Iterable[np.ndarray], size: int
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= size:
            block = np.concatenate(buffer)
            buffer = []
            count = 0
            yield block
    if count:
        yield np.concatenate(buffer)


def _pack_records(records: np.ndarray) -> bytes:
    """Compress records with zstd, byte-shuffling them first so the mostly constant high bytes compress well."""
    return pa.compress(
        records.view(np.uint8).reshape(-1, RECORD_DTYPE.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack_records(parcels: pa.Table) -> np.ndarray:
    offsets = lengths_to_offsets(parcels["records"].to_numpy()).tolist()
    record_bytes = np.empty((offsets[-1], RECORD_DTYPE.itemsize), np.uint8)
    for start, end, payload in zip(
        offsets, offsets[1:], parcels["content"], strict=False
    ):
        decompressed = pa.decompress(
            payload.as_buffer(), (end - start) * RECORD_DTYPE.itemsize, "zstd"
        )
        record_bytes[start:end] = (
            np.frombuffer(decompressed, np.uint8).reshape(RECORD_DTYPE.itemsize, -1).T
        )
    return record_bytes.reshape(-1).view(RECORD_DTYPE)
