"""Compute the document frequency of each id pair with an external merge sort.

Each task converts a few megabytes of documents into one *spill* of (pair, document, link count) records. Records
are sorted by pair and partitioned by a radix of the left id into zstd-compressed *runs*, which store each pair once,
ahead of its postings. Only the pair lists are merged, so a pair that occurs in every document costs one entry per run.

At each level of the merge tree, a heap merges about `fan_in` runs with the same radix. Pairs are ordered by left id
first, so all pairs for an id are adjacent and their maximum is found in the same pass. The global counts are then
propagated back down the tree to each spill and aggregated per document. A task holds at most one spill or `fan_in`
runs, and a run's length is bounded by the number of distinct pairs in its radix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillwise.llm.arrays import run_start_mask, find_runs
from tillwise.plans.staging import stage

ID_BITS = 20
FAN_IN = 128

# `size` is the number of documents in the run's spill. Postings refer to documents by their index within the spill.
RUN_SCHEMA = pa.schema(
    {
        "size": pa.int32(),
        "radix": pa.int32(),
        "tally": pa.binary(),
        "postings": pa.binary(),
    }
)

_RADIX_BITS = 6
_PAIR_BITS = 2 * ID_BITS
_TALLY_SCHEMA = "radix int, run long, tally binary"


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs as integer keys that sort by radix, left id and right id. The radix is the left id's low bits."""
    left = left.astype(np.int64)
    rotated = (
        left & (1 << _RADIX_BITS) - 1
    ) << ID_BITS - _RADIX_BITS | left >> _RADIX_BITS
    return rotated << ID_BITS | right


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode keys from `encode_pair_keys` into left and right ids."""
    high_bits = keys >> ID_BITS & (1 << ID_BITS - _RADIX_BITS) - 1
    return high_bits << _RADIX_BITS | _extract_radix(keys), keys & (1 << ID_BITS) - 1


class Tally(NamedTuple):
    """Sorted pair keys, their document frequencies, and whether each frequency is the maximum for its left id."""

    pairs: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    def packed(self) -> bytes:
        return _compress_columns(
            np.diff(self.pairs, prepend=0), self.documents << 1 | self.best
        )

    @classmethod
    def unpacked(cls, payload: bytes) -> Tally:
        deltas, flagged_counts = _decompress_columns(payload)
        return cls(
            deltas.cumsum(), flagged_counts >> 1, (flagged_counts & 1).astype(bool)
        )

    def of(self, pairs: np.ndarray) -> Tally:
        """Look up the entries for a subset of this tally's pairs."""
        indices = np.searchsorted(self.pairs, pairs)
        return Tally(pairs, self.documents[indices], self.best[indices])


def build_spill_runs(
    pairs: np.ndarray, doc_indices: np.ndarray, link_counts: np.ndarray, num_docs: int
) -> pa.RecordBatch:
    """Build the runs for `num_docs` documents. Input must be sorted by `doc_indices` and may have duplicate pairs."""
    order = _stable_argsort(pairs)
    pairs = pairs[order]
    doc_indices = doc_indices[order]
    record_starts = np.flatnonzero(run_start_mask(pairs, doc_indices))
    pairs = pairs[record_starts]
    doc_indices = doc_indices[record_starts]
    link_counts = np.add.reduceat(link_counts[order], record_starts)

    rows = []
    for start, length in zip(
        *find_runs(run_start_mask(_extract_radix(pairs))), strict=True
    ):
        run_slice = slice(start, start + length)
        pair_starts, doc_counts = find_runs(run_start_mask(pairs[run_slice]))
        tally = Tally(
            pairs[run_slice][pair_starts], doc_counts, np.zeros(len(pair_starts), bool)
        )
        postings = _compress_columns(
            np.diff(doc_indices[run_slice], prepend=0) % num_docs,
            link_counts[run_slice],
        )
        rows.append(
            {
                "size": num_docs,
                "radix": _extract_radix(pairs[start]),
                "tally": tally.packed(),
                "postings": postings,
            }
        )
    return pa.RecordBatch.from_pylist(rows, RUN_SCHEMA)


def merge_tallies(tallies: Iterable[Tally]) -> Tally:
    """Sum tallies with a heap-based k-way merge that processes one left id at a time."""
    merged, get_left_id = [], itemgetter(0)
    for _, group in groupby(
        heapq.merge(*map(_iter_by_left_id, tallies), key=get_left_id), get_left_id
    ):
        _, pairs, counts = zip(*group, strict=True)
        unique_pairs, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
        doc_counts = np.zeros(len(unique_pairs), np.int64)
        np.add.at(doc_counts, inverse, np.concatenate(counts))
        merged.append((unique_pairs, doc_counts, doc_counts == doc_counts.max()))
    return Tally(*map(np.concatenate, zip(*merged, strict=True)))


class PairCounts:
    """Global pair counts computed from stored `build_spill_runs` rows, each tagged with a numeric `spill` id."""

    def __init__(self, stored_runs: DataFrame, fan_in: int = FAN_IN):
        if fan_in < 2:
            raise ValueError(f"a merge takes at least two runs; got {fan_in}")
        self._postings = stored_runs.select(
            "spill", "size", "radix", "tally", "postings"
        )
        self._levels: list[DataFrame] = []
        tallies = stored_runs.select("radix", col("spill").alias("run"), "tally")
        num_runs = tallies.select("run").distinct().count()
        while num_runs > 1 or not self._levels:
            num_runs = max(-(-num_runs // fan_in), 1)
            self._levels.append(
                tallies.withColumn("parent", pmod(xxhash64("run"), lit(num_runs)))
            )
            tallies = stage(
                self._levels[-1]
                .groupBy("radix", "parent")
                .applyInArrow(_merge_child_runs, _TALLY_SCHEMA),
                "merged-runs",
            )
        self._totals = tallies

    @property
    def pairs(self) -> DataFrame:
        """Return (left_id, right_id, documents, is_best) for every observed pair."""
        return self._totals.mapInArrow(
            _unpack_pair_batches,
            "left_id long, right_id long, documents long, is_best boolean",
        )

    @property
    def contributions(self) -> DataFrame:
        """Return (spill, place, n_links, n_best, count_sum) per document, for every spill with at least one link."""
        global_counts = self._totals
        for level in reversed(self._levels):
            cogrouped = level.groupBy("radix", "parent").cogroup(
                global_counts.groupBy("radix", "run")
            )
            global_counts = cogrouped.applyInArrow(
                _propagate_global_counts, _TALLY_SCHEMA
            )
        spills = self._postings.groupBy("spill").cogroup(global_counts.groupBy("run"))
        return spills.applyInArrow(
            _sum_document_contributions,
            "spill long, place long, n_links long, n_best long, count_sum long",
        )


def _merge_child_runs(children: pa.Table) -> pa.Table:
    merged = merge_tallies(Tally.unpacked(run.as_py()) for run in children["tally"])
    return pa.table(
        {
            "radix": children["radix"][:1],
            "run": children["parent"][:1],
            "tally": [merged.packed()],
        }
    )


def _propagate_global_counts(children: pa.Table, parent: pa.Table) -> pa.Table:
    """Look up the global counts for each child run's pairs in the parent tally."""
    totals = Tally.unpacked(parent["tally"][0].as_py())
    child_totals = [
        totals.of(Tally.unpacked(run.as_py()).pairs).packed()
        for run in children["tally"]
    ]
    return pa.table(
        {"radix": children["radix"], "run": children["run"], "tally": child_totals}
    )


def _sum_document_contributions(spill: pa.Table, answers: pa.Table) -> pa.Table:
    num_docs = spill["size"][0].as_py()
    totals_by_radix = dict(
        zip(answers["radix"].to_pylist(), answers["tally"].to_pylist(), strict=True)
    )
    sums = {
        name: np.zeros(num_docs, np.int64)
        for name in ("n_links", "n_best", "count_sum")
    }
    for run in spill.to_pylist():
        posting_counts = Tally.unpacked(run["tally"]).documents
        totals = Tally.unpacked(totals_by_radix[run["radix"]])
        deltas, link_counts = _decompress_columns(run["postings"])
        doc_indices = deltas.cumsum() % num_docs
        np.add.at(sums["n_links"], doc_indices, link_counts)
        np.add.at(
            sums["n_best"],
            doc_indices,
            link_counts * totals.best.repeat(posting_counts),
        )
        np.add.at(
            sums["count_sum"],
            doc_indices,
            link_counts * totals.documents.repeat(posting_counts),
        )
    return pa.table(
        {
            "spill": pa.repeat(spill["spill"][0], num_docs),
            "place": np.arange(num_docs),
            **sums,
        }
    )


def _unpack_pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["tally"]:
            pairs, doc_counts, is_best = Tally.unpacked(run.as_py())
            yield pa.record_batch(
                [*decode_pair_keys(pairs), doc_counts, is_best],
                ["left_id", "right_id", "documents", "is_best"],
            )


def _iter_by_left_id(tally: Tally) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    left = tally.pairs >> ID_BITS
    starts, lengths = find_runs(run_start_mask(left))
    for left_id, start, end in zip(
        left[starts].tolist(), starts.tolist(), (starts + lengths).tolist(), strict=True
    ):
        yield left_id, tally.pairs[start:end], tally.documents[start:end]


def _extract_radix(pairs: np.ndarray) -> np.ndarray:
    return pairs >> _PAIR_BITS - _RADIX_BITS


def _stable_argsort(pairs: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Indices are packed into the keys if they fit, as np.sort is several times faster."""
    index_bits = 63 - _PAIR_BITS
    if len(pairs) >> index_bits:
        return np.argsort(pairs, kind="stable")
    return np.sort(pairs << index_bits | np.arange(len(pairs))) & (1 << index_bits) - 1


def _compress_columns(first: np.ndarray, second: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress two columns of non-negative integers."""
    values = np.concatenate([first, second])
    byte_width = np.min_scalar_type(values.max()).itemsize
    byte_planes = (
        values.astype(f"<u{byte_width}").view(np.uint8).reshape(-1, byte_width).T
    )
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_columns(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return (
        np.ascontiguousarray(byte_planes.T)
        .view(f"<u{payload[0]}")
        .astype(np.int64)
        .reshape(2, -1)
    )
