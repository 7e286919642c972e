"""Exact, skew-aware window functions that spread each hot key across multiple tasks.

A window sends all rows of a key to a single task, and one key (the house card, the flagship store)
can account for a third of a table. `apply_by_key` therefore runs the same logic on two subsets of its input:

* regular keys are shuffled once, or not at all if the table is bucketed by them, and use standard windows;
* hot keys are range-partitioned into slices by sort order. Windows run within each slice, and a small
  table of slice summaries propagates counts, sums and last values across slice boundaries.

Sort order is ascending with nulls first; to sort descending, order by a negated column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillwise.plans.frames import source_bytes
from tillwise.plans.skew import HotKeys, SkewSettings, find_hot_keys
from tillwise.plans.staging import stage
from tillwise.plans.statistics import get_stats

# Target on-disk bytes per window task. Each sort holds the data uncompressed, at several times this size.
WINDOW_TASK_BYTES = 8 * 2**20
_MAX_TASKS = 100_000

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"


class KeyWindows:
    """Window functions for keys that fit in one task. `within` lists additional partition columns."""

    def __init__(self, key: str, order_by: Sequence[str]):
        self._key = key
        self._order = list(order_by)

    def number(self, df: DataFrame, name: str, within: Sequence[str] = ()) -> DataFrame:
        """Add each row's dense rank, starting at 1. Tied rows share a rank."""
        return df.withColumn(
            name, dense_rank().over(self._ordered(within)).cast("long")
        )

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the cumulative sum of `value`, including the current row."""
        cumulative_window = self._ordered(()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, F.sum(value).over(cumulative_window))

    def previous(
        self, df: DataFrame, name: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add a struct of the previous row's sort columns, or null for the first row."""
        return df.withColumn(
            name, lag(struct(*self._order)).over(self._ordered(within))
        )

    def totals(
        self, df: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Add aggregates computed over each row's entire group."""
        # Using the same ordering as the other window functions lets Spark compute them all in one pass.
        unbounded_window = self._ordered(within).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: value.over(unbounded_window) for name, value in aggregates.items()}
        )

    def ties(self) -> WindowSpec:
        """Return a window over rows with equal key and sort values, which are always in the same task."""
        return self._group(self._order)

    def _group(self, within: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(self._key, *within)

    def _ordered(self, within: Sequence[str]) -> WindowSpec:
        return self._group(within).orderBy(
            *(column for column in self._order if column not in within)
        )


class _SlicedWindows(KeyWindows):
    """Window functions for keys that `_range_partition_into_slices` has spread across multiple tasks."""

    def number(self, df: DataFrame, name: str, within: Sequence[str] = ()) -> DataFrame:
        df = self._carry(df, within, count_distinct(struct(*self._order)), F.sum)
        return self._add_carry(super().number(df, name, within), name)

    def count_on(self, df: DataFrame, name: str) -> DataFrame:
        """Offset the per-slice row numbers in `name` so that they are consecutive across slices."""
        return self._add_carry(self._carry(df, (), F.count("*"), F.sum), name)

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        df = self._carry(df, (), F.sum(value), F.sum)
        return self._add_carry(super().running_sum(df, name, value), name)

    def previous(
        self, df: DataFrame, name: str, within: Sequence[str] = ()
    ) -> DataFrame:
        df = self._carry(df, within, F.max(struct(*self._order)), last)
        return (
            super()
            .previous(df, name, within)
            .withColumn(name, coalesce(name, _CARRY_COLUMN))
            .drop(_CARRY_COLUMN)
        )

    def totals(
        self, df: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        totals_struct = struct(
            *(value.alias(name) for name, value in aggregates.items())
        )
        multi_slice_totals = (
            df.groupBy(self._key, *within)
            .agg(
                when(F.min(_SLICE_COLUMN) < F.max(_SLICE_COLUMN), totals_struct).alias(
                    _CARRY_COLUMN
                )
            )
            .filter(col(_CARRY_COLUMN).isNotNull())
        )
        df = super().totals(self._attach(df, multi_slice_totals), within, **aggregates)
        return df.withColumns(
            {name: coalesce(col(_CARRY_COLUMN)[name], name) for name in aggregates}
        ).drop(_CARRY_COLUMN)

    def _group(self, within: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(self._key, _SLICE_COLUMN, *within)

    def _carry(
        self,
        df: DataFrame,
        within: Sequence[str],
        summary: Column,
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add a column that combines the summaries of all preceding slices in each row's group."""
        preceding_window = (
            super()
            ._group(within)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summary_df = df.groupBy(self._key, *within, _SLICE_COLUMN).agg(
            summary.alias(_CARRY_COLUMN)
        )
        return self._attach(
            df,
            summary_df.withColumn(
                _CARRY_COLUMN, combine(_CARRY_COLUMN).over(preceding_window)
            ),
        )

    @staticmethod
    def _attach(df: DataFrame, summary_df: DataFrame) -> DataFrame:
        summary_df = stage(summary_df, "slice-summaries")
        join_conditions = [
            df[name].eqNullSafe(summary_df[name])
            for name in summary_df.columns
            if name != _CARRY_COLUMN
        ]
        return df.join(summary_df, join_conditions, "left").select(
            df["*"], summary_df[_CARRY_COLUMN]
        )

    @staticmethod
    def _add_carry(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(
            name, coalesce(col(name) + col(_CARRY_COLUMN), name, _CARRY_COLUMN)
        ).drop(_CARRY_COLUMN)


def apply_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transform: Callable[[DataFrame, KeyWindows], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply `transform(df, windows)` separately to regular and hot keys, and union the results.

    `transform` must process each key independently. `df` is read more than once, so stage it first if it is
    expensive to compute, and pass `hot` if there is a cheaper way to find the hot keys.
    """

    def apply_to_regular_keys(subset_df: DataFrame) -> DataFrame:
        partitioned_df = (
            subset_df
            if get_stats(df).bucket_key == key
            else subset_df.repartition(*get_partition_count_args(df), key)
        )
        return transform(partitioned_df, KeyWindows(key, order_by))

    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return apply_to_regular_keys(df)
    is_hot = col(key).isin(list(hot))
    regular_df = apply_to_regular_keys(df.filter(~is_hot | col(key).isNull()))
    sliced_df = _range_partition_into_slices(df.filter(is_hot), key, order_by)
    if (
        num_partitions := max(get_partition_count_args(sliced_df), default=0)
    ) > SkewSettings.of(df.sparkSession).partitions:
        sliced_df = sliced_df.repartition(num_partitions, key, _SLICE_COLUMN)
    return regular_df.unionByName(transform(sliced_df, _SlicedWindows(key, order_by)))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a global row number, starting at 1, without sorting the table in a single task.

    If the ordering has no ties, pass `keep` to select the columns to return. The rows are then shuffled only once.
    """
    keyed_df = df.withColumn("_table", lit(0))
    windows = _SlicedWindows("_table", order_by)
    if keep is None:
        return windows.number(
            _range_partition_into_slices(keyed_df, "_table", order_by), name
        ).drop("_table", _SLICE_COLUMN)
    sorted_df = keyed_df.repartitionByRange(
        *get_partition_count_args(df), *order_by
    ).sortWithinPartitions(*order_by)
    # The lower 33 bits of this ID hold the row index within the partition.
    row_number = monotonically_increasing_id() % 2**33 + 1
    sliced_df = stage(
        sorted_df.select(
            *keep,
            "_table",
            spark_partition_id().alias(_SLICE_COLUMN),
            row_number.alias(name),
        ),
        "slices",
    )
    return windows.count_on(sliced_df, name).drop("_table", _SLICE_COLUMN)


def top_n_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `count` rows per key, ranked in `rank_column`. The ordering must have no ties.

    Below the window group limit threshold, Spark keeps only `count` rows per key in each map task, which
    reduces hot keys before the shuffle. Larger counts fall back to `apply_by_key`.
    """
    if count < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_column, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        )
        return ranked_df.filter(col(rank_column) <= count)

    def select_top_n(subset_df: DataFrame, windows: KeyWindows) -> DataFrame:
        top_df = windows.number(subset_df, rank_column).filter(
            col(rank_column) <= count
        )
        return top_df.select(*df.columns, col(rank_column).cast("int"))

    return apply_by_key(
        df.withColumn("_order", struct(*order_by)), key, ["_order"], select_top_n
    )


def get_partition_count_args(df: DataFrame, copies: int = 1) -> list[int]:
    """Return `[num_partitions]` for `copies` times the source size of `df`, or `[]` if Spark's default is enough."""
    spark = df.sparkSession
    num_partitions = min(copies * source_bytes(df) // WINDOW_TASK_BYTES, _MAX_TASKS)
    default_partitions = min(
        spark.sparkContext.defaultParallelism, SkewSettings.of(spark).partitions
    )
    return [num_partitions] if num_partitions > default_partitions else []


def _range_partition_into_slices(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices. Boundaries are sampled, so the result is staged to keep them stable across reads."""
    partitioned_df = df.repartitionByRange(
        *get_partition_count_args(df), key, *order_by
    )
    return stage(
        partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
    )
