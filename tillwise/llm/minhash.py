"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

An odd sketch is a bitmap in which each MinHash sample flips one bit. Samples shared by two documents cancel in the
XOR of their sketches, so it encodes only the symmetric difference and gives precise estimates at high similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, log

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    segment_unique,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_reduce,
    rolling_hashes,
)
from tillwise.llm.texts import TextChunk

# 64-bit counts, as a Spark column or a NumPy array.
Counts = TypeVar("Counts", Column, np.ndarray)

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch array<long>"
)
SHINGLE_SET_SCHEMA = "node long, shingles array<long>"

_SAMPLES_PER_BAND = 6
_MIN_SAMPLES = 384
# Maximum LSH false negative rate: the probability that a pair exactly at the threshold shares no band.
_MISS_RATE = 1e-7
# Prune a pair only if its estimate is this many MinHash standard errors below the threshold.
_MARGIN = 7


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near duplicates if the Jaccard similarity of their word shingles is at least `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0.6 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "odd sketches need a threshold from 0.6 to 1, and shingles need a word"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**_SAMPLES_PER_BAND, _MISS_RATE)
        return math.ceil(math.log(_MISS_RATE, band_miss_rate))

    @property
    def samples(self) -> int:
        return max(_MIN_SAMPLES, self.bands * _SAMPLES_PER_BAND)

    @property
    def least_estimate(self) -> float:
        return self.threshold - _MARGIN * math.sqrt(
            self.threshold * (1 - self.threshold) / self.samples
        )

    @property
    def sketch_words(self) -> int:
        """Sketch size in 64-bit words, giving about four bits per differing sample for a pair at `least_estimate`."""
        return int(4 * 2 * self.samples * (1 - self.least_estimate)) // 64 + 1

    @property
    def most_odd_bits(self) -> float:
        """Hamming distance between two sketches at which `estimate` drops to `least_estimate`."""
        n_bits = 64 * self.sketch_words
        n_differing = 2 * self.samples * (1 - self.least_estimate)
        return n_bits / 2 * -math.expm1(-2 * n_differing / n_bits)

    def estimate(self, left: str, right: str) -> Column:
        """Estimate Jaccard similarity from two sketch columns; 0 or less means no more similar than chance."""
        n_bits = 64 * self.sketch_words
        hamming_distance = expr(
            " + ".join(
                f"bit_count({left}[{i}] ^ {right}[{i}])"
                for i in range(self.sketch_words)
            )
        )
        n_differing = (
            -n_bits / 2 * log(greatest(1 - 2 * hamming_distance / n_bits, lit(1e-30)))
        )
        return 1 - n_differing / (2 * self.samples)

    def is_plausible(self, left: str, right: str) -> Column:
        """Check whether two sketch columns are similar enough to warrant comparing the full shingle sets."""
        return self.estimate(left, right) >= self.least_estimate

    def is_reached(
        self, overlap: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        """Check whether two sets sharing `overlap` shingles meet the Jaccard threshold, using integer arithmetic."""
        return overlap * 10**6 >= (left_size + right_size - overlap) * round(
            self.threshold * 10**6
        )

    def shingle_sets(self, chunk: TextChunk) -> dict:
        """Compute the `SHINGLE_SET_SCHEMA` columns for a chunk."""
        shingles, offsets = self._shingles(chunk)
        return {
            "node": chunk["doc_id"],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    def sketches(self, chunk: TextChunk) -> dict:
        """Compute the `SKETCH_SCHEMA` columns for a chunk. `set_id` is a 128-bit fingerprint of the shingle set."""
        shingles, offsets = self._shingles(chunk)
        samples = mix64(
            _compute_minhashes(shingles, offsets, self.samples)
            | np.arange(self.samples, dtype=np.uint64) << 32
        )
        bands = (
            samples[:, : self.bands * _SAMPLES_PER_BAND]
            .reshape(len(chunk), self.bands, -1)
            .sum(axis=2)
        )

        n_bits = 64 * self.sketch_words
        rows = np.arange(len(chunk) + 1)
        flip_counts = np.bincount(
            ((samples % n_bits).view(np.int64) + rows[:-1, None] * n_bits).ravel(),
            None,
            len(chunk) * n_bits,
        )
        fingerprint_halves = [
            segment_reduce(np.add, hashes, offsets, np.uint64)
            for hashes in (shingles, mix64(shingles + GOLDEN_GAMMA))
        ]
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_id": to_binary_array(
                np.column_stack(fingerprint_halves).tobytes(), rows * 16
            ),
            "bands": to_list_array(bands.ravel().view(np.int64), rows * self.bands),
            "sketch": to_list_array(
                np.packbits(flip_counts & 1).view(np.int64), rows * self.sketch_words
            ),
        }

    def _shingles(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and their offsets. Short texts are zero-padded to one shingle."""
        words = chunk.words(lower=True)
        pad_width = self.shingle_words - 1
        counts = np.diff(words.offsets)
        padded = np.insert(words.hashes(), words.offsets[1:].repeat(pad_width), 0)
        counts = np.maximum(counts - pad_width, counts > 0)
        positions = concat_ranges(
            words.offsets[:-1] + pad_width * np.arange(len(chunk)), counts
        )
        shingles, _, offsets = segment_unique(
            rolling_hashes(padded, self.shingle_words)[positions],
            lengths_to_offsets(counts),
        )
        return shingles, offsets


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Compute each set's MinHash signature using `count` 32-bit permutations. Empty sets get all zeros."""
    values = (shingles >> 32).astype(np.uint32)
    non_empty = offsets[1:] > offsets[:-1]
    multipliers = mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    minhashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in multipliers
    ]
    signatures = np.zeros((len(non_empty), count), np.uint64)
    signatures[non_empty] = np.array(minhashes).T
    return signatures
