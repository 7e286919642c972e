"""Utilities for combining DataFrames and running Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without the Python worker that `createDataFrame([])` requires."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, and typically an overestimate for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of `df`, excluding those of unknown size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits so that every read assigns the same rows to the same tasks.

    Otherwise Spark recomputes the splits for each query, based on the number of cores available at the time.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def count_nulls(columns: Iterable[str]) -> Column:
    """Build an aggregate that counts nulls across all the given columns."""
    return sum(count_if(col(column).isNull()) for column in columns)


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining its expression into each downstream filter."""
    return df.withColumn(name, explode(array(value)))


def semi_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Return rows of `left` whose join key is present in `right`.

    Spark cannot split a hot key on the right side of a semi or anti join, so the keys are deduplicated first.
    """
    return left.join(right.select(*join_keys).distinct(), list(join_keys), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Return rows of `left` whose join key is absent from `right`, deduplicating right-side keys to avoid skew."""
    return left.join(right.select(*join_keys).distinct(), list(join_keys), "left_anti")


def with_match_flag(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add a flag for whether each row matches `keys_df` on all of its columns. The keys must be unique."""
    joined_df = df.join(keys_df.withColumn(name, lit(True)), keys_df.columns, "left")
    return joined_df.withColumn(name, col(name).isNotNull())


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `func` on each item concurrently, so that small independent Spark jobs can use idle executors."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
