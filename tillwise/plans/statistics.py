"""Table statistics available without a scan: the most frequent keys and the bucketing key.

Statistics only affect query plans. Results are the same if they are wrong or missing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import Any, NamedTuple, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, rand, when

Value = TypeVar("Value")

# Number of candidates a frequent-items sketch tracks per item it must return.
_CANDIDATE_FACTOR = 8
_MAX_CACHE_ENTRIES = 256


class KeyCounts(NamedTuple):
    """A table's estimated row count, and (value, count) pairs for the most frequent values of tracked columns."""

    rows: float
    heaviest: Mapping[str, Sequence[tuple[int, float]]]

    def plus(self, other: KeyCounts, capacity: int) -> KeyCounts:
        """Add the counts from `other`, keeping at most `capacity` values per column."""
        sums = {
            key: Counter(dict(top)) + Counter(dict(other.heaviest[key]))
            for key, top in self.heaviest.items()
        }
        return KeyCounts(
            self.rows + other.rows,
            {key: counts.most_common(capacity) for key, counts in sums.items()},
        )


class KeySample(NamedTuple):
    """Settings for finding the top `capacity` values of each of `keys` in one pass over a `fraction` of the rows."""

    keys: tuple[str, ...]
    fraction: float
    capacity: int

    @property
    def draw(self) -> Column:
        return rand(0) < self.fraction if self.keys else lit(False)

    def aggregates(self, sampled: Column) -> list[Column]:
        """Build bounded-size aggregates over the rows sampled by `draw`, suitable for `DataFrame.observe`."""
        sizes = lit(self.capacity), lit(self.capacity * _CANDIDATE_FACTOR)
        top_k = [
            call_function("approx_top_k", when(sampled, col(key)), *sizes).alias(key)
            for key in self.keys
        ]
        return [F.count(when(sampled, 1)).alias("sampled"), *top_k]

    def counts(self, metrics: Mapping[str, Any]) -> KeyCounts:
        """Scale the results of `aggregates` up to estimates for the whole table."""
        top_values = {
            key: [
                (value, count / self.fraction)
                for value, count in metrics[key]
                if value is not None and count > 1
            ]
            for key in self.keys
        }
        return KeyCounts(metrics["sampled"] / self.fraction, top_values)

    def scan(self, df: DataFrame) -> KeyCounts:
        """Estimate key counts by sampling a table that had no metrics collected at write time."""
        sample = df.select(*self.keys).sample(self.fraction, seed=0)
        return self.counts(sample.agg(*self.aggregates(lit(True))).first().asDict())


class TableStats(NamedTuple):
    """Planning statistics for a table. `key_counts` returns the counts for the columns listed in `weighed`.

    `in_full_tasks` means that partitions are already large and balanced, so each task can write its own files.
    """

    weighed: Sequence[str] = ()
    key_counts: Callable[[], KeyCounts] | None = None
    bucket_key: str | None = None
    in_full_tasks: bool = False


_stats_by_df: WeakKeyDictionary[DataFrame, TableStats] = WeakKeyDictionary()
_version_cache: dict[Hashable, Any] = {}


def with_stats(df: DataFrame, stats: TableStats) -> DataFrame:
    """Attach statistics to this DataFrame instance. Derived DataFrames do not inherit them."""
    _stats_by_df[df] = stats
    return df


def get_stats(df: DataFrame) -> TableStats:
    return _stats_by_df.get(df, TableStats())


def counted_rows(df: DataFrame) -> int:
    """Return the estimated row count of the whole table, or 0 if it has no key statistics."""
    stats = get_stats(df)
    return int(stats.key_counts().rows) if stats.weighed else 0


def filter_with_stats(df: DataFrame, condition: Column) -> DataFrame:
    """Filter `df` and keep its statistics: a key that is not hot in the full table is safe in any subset."""
    return with_stats(df.filter(condition), get_stats(df))


def get_or_compute(version: Hashable, compute: Callable[[], Value]) -> Value:
    """Return the result cached in this process for the input `version`, calling `compute` on a cache miss."""
    if (value := _version_cache.get(version)) is None:
        if len(_version_cache) >= _MAX_CACHE_ENTRIES:
            _version_cache.clear()
        value = _version_cache[version] = compute()
    return value
