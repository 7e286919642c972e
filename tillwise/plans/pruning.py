"""Filters by which a batch or a delivery skips the parts of a stored table that cannot concern it.

Parquet holds such a filter against the least and greatest value of every row group and page, and a list of ids also
against the row group's Bloom filter, which rules out ids that lie between the stored ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2

from tillwise.functions.times import time_bucket
from tillwise.plans.bitmaps import IdBitmap, split_by_bitmap
from tillwise.plans.frames import (
    any_of,
    estimate_size_bytes,
    can_broadcast,
    semi_join,
    anti_join,
)
from tillwise.plans.skew import find_hot_keys
from tillwise.plans.staging import stage
from tillwise.plans.statistics import get_stats, filter_with_stats, with_stats
from tillwise.schema import ID, TIME

# A filter names up to this many ids one by one, and otherwise up to this many ranges.
_MAX_IN_LIST_IDS = 1_000
_MAX_RANGES = 16


class CoveringRanges:
    """A few ranges that cover the times or ids of a batch.

    Both grow with arrival, so most rows fall in one recent range, and an old correction adds a narrow one.
    """

    def __init__(self, batch: DataFrame, column: str):
        data_type = batch.schema[column].dataType
        value = col(column)
        place = (
            time_bucket(value, timedelta(seconds=1)) if data_type == TIME else value
        ).cast("double")
        newest = batch.agg(F.max(place)).first()[0] or 0.0
        # Cells widen with age, and 64-bit values fill at most 256 of them.
        cell = floor(4 * log2(newest - place + 1))
        bounds = [
            F.min(place),
            F.max(place),
            F.min(value).cast("string"),
            F.max(value).cast("string"),
        ]
        cells = sorted(
            row[1:]
            for row in batch.filter(value.isNotNull())
            .groupBy(cell)
            .agg(*bounds)
            .collect()
        )

        by_gap = sorted(
            range(1, len(cells)),
            key=lambda index: cells[index - 1][1] - cells[index][0],
        )
        starts = sorted([0, *by_gap[: _MAX_RANGES - 1]]) if cells else []
        self._ranges = [
            (
                lit(cells[start][2]).cast(data_type),
                lit(cells[end - 1][3]).cast(data_type),
            )
            for start, end in zip(starts, [*starts[1:], len(cells)], strict=False)
        ]

    def touches(
        self, start: str, end: str | None = None, margin: timedelta | None = None
    ) -> Column:
        """Whether the column `start`, or the interval from it to `end`, comes within `margin` of a range."""
        widened = (
            [(first - margin, last + margin) for first, last in self._ranges]
            if margin
            else self._ranges
        )
        return any_of(
            (col(start) <= last) & (col(end or start) >= first)
            for first, last in widened
        )


def should_prune(stored: DataFrame, key: str) -> bool:
    """Whether `key` is an id, in a table that is not read as quickly as a file is opened."""
    opening_cost = (
        stored.sparkSession._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    return (
        stored.schema[key].dataType == ID
        and estimate_size_bytes(stored) >= opening_cost
    )


def prune_by_ids(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """At least the stored rows whose id `key` occurs in the batch, reading only the parts that can hold one."""
    if not should_prune(stored, key):
        return stored
    ids = [
        str(row[0])
        for row in batch.select(key).dropna().distinct().take(_MAX_IN_LIST_IDS + 1)
    ]
    if len(ids) > _MAX_IN_LIST_IDS:
        return filter_with_stats(stored, CoveringRanges(batch, key).touches(key))
    return filter_with_stats(
        stored, expr(f"{key} IN ({', '.join(ids)})" if ids else "false")
    )


def prefilter_by_batch(stored: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """At least the rows of `touched_by`, for a join with the batch that follows anyway. None of them is shuffled."""
    candidates = prune_by_ids(stored, batch, key[0])
    return (
        split_by_bitmap(candidates, batch, key[0])[0]
        if _needs_bitmap(stored, batch, *key)
        else candidates
    )


def semi_join_batch(stored: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """The stored rows whose key occurs in the batch, looked for `near` its first column.

    If the batch is too large to broadcast, only the rows that a bitmap of its ids leaves in doubt are shuffled.
    """
    if len(key) > 1 or not _needs_bitmap(stored, batch, *key):
        return semi_join(prefilter_by_batch(stored, batch, *key), batch, *key)
    candidates = prune_by_ids(stored, batch, *key).select(
        *key, *stored.drop(*key).columns
    )
    bitmap = IdBitmap(batch, *key)
    found = bitmap.certain(candidates)
    return (
        found
        if bitmap.is_exact
        else found.unionByName(semi_join(bitmap.doubtful(candidates), batch, *key))
    )


def semi_join_batch_for_reuse(
    stored: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """`touched_by` for an id that may hold much of the table, and for rows that will be read several times.

    If a bitmap can pick them all, they stay where they are, and are good for as long as `stored` is. Otherwise they
    are staged, and the rows of hot ids at least are not shuffled for that.
    """
    if should_prune(stored, key) and (bitmap := IdBitmap(batch, key)).is_exact:
        return with_stats(
            bitmap.certain(prune_by_ids(stored, batch, key)),
            get_stats(stored)._replace(bucket_key=None),
        )
    is_hot = col(key).isin(list(find_hot_keys(stored, key)))
    wanted = [
        value for (value,) in batch.filter(is_hot).select(key).distinct().collect()
    ]
    others = semi_join_batch(stored.filter(~is_hot), batch, key).select(stored.columns)
    return stage(others.unionByName(stored.filter(col(key).isin(wanted))), "picked")


def anti_join_batch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows whose id does not occur in the batch. Only those in doubt are shuffled, and only once."""
    if not _needs_bitmap(stored, batch, key):
        return anti_join(stored, batch, key).select(stored.columns)
    bitmap = IdBitmap(batch, key)
    if bitmap.is_exact:
        return bitmap.absent(stored)
    return bitmap.absent(stored).unionByName(
        stage(anti_join(bitmap.doubtful(stored), batch, key), "untouched")
    )


def _needs_bitmap(stored: DataFrame, batch: DataFrame, *key: str) -> bool:
    return should_prune(stored, key[0]) and not can_broadcast(batch.select(*key))
