"""Bloom filter cascades: exact membership tests over a known universe of keys (Larisch et al., IEEE S&P 2017).

The first level holds the member keys. The second holds the first level's false positives from the rest of the
universe, the third holds the second level's false positives among the members, and so on until none remain. A key
is a member if it passes an odd number of levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    expr,
    md5,
    shiftright,
    unhex,
)

from tillwise.llm.arrays import to_list_array, mix64
from tillwise.plans.frames import anti_join
from tillwise.plans.staging import stage, staging_scope
from tillwise.workers import ship_library

# Maximum size of a level that is collected or broadcast; enough for 400 million keys.
MAX_LEVEL_BYTES = 1 << 27

_MIN_WORDS = 16
_MAX_LEVELS = 200


def fingerprint(key: Column | str) -> Column:
    """Return the 128-bit MD5 fingerprint that identifies a key in a cascade."""
    return unhex(md5(key))


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter; `seed` makes its hash functions independent of those of other levels."""

    seed: int
    probes: int
    words: np.ndarray

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        positions = _bit_positions(keys, self.seed, self.probes, len(self.words))
        return (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact within the universe it was built over; other keys may be misclassified."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        first_error_rate: float = 2**-10,
    ) -> BloomCascade:
        """Build a cascade from two tables of `key` fingerprints. The universe may have duplicates and is scanned once."""
        spark, levels = members_df.sparkSession, []
        with staging_scope(spark):
            include_df, exclude_df = stage(
                members_df.select("key").distinct(), "listed"
            ), universe_df.select("key")
            while count := include_df.count():
                if len(levels) == _MAX_LEVELS:
                    raise RuntimeError("the cascade does not converge")
                levels.append(
                    _build_level(
                        include_df,
                        count,
                        len(levels),
                        first_error_rate if not levels else 2**-4,
                    )
                )
                false_positives_df = exclude_df.filter(
                    cls((levels[-1],)).contains_each(spark, array("key"))[0]
                )
                if len(levels) == 1:
                    false_positives_df = anti_join(
                        false_positives_df.distinct(), include_df, "key"
                    )
                include_df, exclude_df = (
                    stage(false_positives_df, "mistaken"),
                    include_df,
                )
        return cls(tuple(levels))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each fingerprint, given as a row of two 64-bit integers, for membership."""
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.accepts(keys[candidate_indices])
            ]
            is_member[candidate_indices] ^= True
        return is_member

    def contains_each(self, spark: SparkSession, fingerprints: Column) -> Column:
        """Apply `contains` to a column of fingerprint arrays, broadcasting the cascade to avoid a join or shuffle."""
        ship_library(spark)
        broadcast_cascade = spark.sparkContext.broadcast(self)

        def check_membership(fingerprint_lists: pa.Array) -> pa.Array:
            offsets = fingerprint_lists.offsets.to_numpy()
            return to_list_array(
                broadcast_cascade.value.contains(
                    _fingerprints_to_uint64(fingerprint_lists.flatten())
                ),
                offsets - offsets[0],
            )

        return arrow_udf(check_membership, "array<boolean>")(fingerprints)


def _build_level(
    keys_df: DataFrame, count: int, seed: int, error_rate: float
) -> BloomLevel:
    """Build one Bloom filter by computing bit positions on the executors and aggregating each word with `bit_or`."""
    ship_library(keys_df.sparkSession)
    optimal_words = math.ceil(count * math.log2(1 / error_rate) / math.log(2) / 64)
    num_words = min(max(optimal_words, _MIN_WORDS), MAX_LEVEL_BYTES // 8)
    if 64 * num_words < 2 * count:
        raise ValueError(f"{count} keys do not fit a level of {MAX_LEVEL_BYTES} bytes")
    num_hashes = min(round(64 * num_words / count * math.log(2)), 16)

    def compute_bit_positions(fingerprints: pa.Array) -> pa.Array:
        positions = _bit_positions(
            _fingerprints_to_uint64(fingerprints), seed, num_hashes, num_words
        )
        return to_list_array(
            positions.ravel(), np.arange(len(positions) + 1) * num_hashes
        )

    positions_df = keys_df.select(
        explode(arrow_udf(compute_bit_positions, "array<long>")("key")).alias("bit")
    )
    nonzero_words = (
        positions_df.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return BloomLevel(seed, num_hashes, words)


def _bit_positions(
    keys: np.ndarray, seed: int, num_hashes: int, num_words: int
) -> np.ndarray:
    hash_seeds = np.arange(num_hashes, dtype=np.uint64) + (seed << 8)
    return (
        mix64(mix64(keys[:, :1] + hash_seeds) ^ keys[:, 1:]) % (64 * num_words)
    ).view(np.int64)


def _fingerprints_to_uint64(fingerprints: pa.Array) -> np.ndarray:
    if not len(fingerprints):
        return np.zeros((0, 2), np.uint64)
    fixed_binary = fingerprints.cast(pa.binary(16))
    return np.frombuffer(
        fixed_binary.buffers()[1],
        np.uint64,
        2 * len(fixed_binary),
        16 * fixed_binary.offset,
    ).reshape(-1, 2)
