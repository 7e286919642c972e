"""Find the k-th smallest value of a column without sorting or shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, lit, percentile_approx, when

SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class RankQuery:
    """A query for the `rank`-th smallest (1-based) of the `count` non-null doubles in `values`."""

    values: Column
    rank: int
    count: int


def estimate_values(
    rows: DataFrame, positions: Sequence[RankQuery], accuracy: int = SKETCH_ACCURACY
) -> list[float]:
    """Estimate the value at each requested rank in one scan, with a rank error of at most `count / accuracy`."""
    return [estimate for _, estimate, _ in _estimate_pivots(rows, positions, accuracy)]


def exact_values(
    rows: DataFrame, positions: Sequence[RankQuery], accuracy: int = SKETCH_ACCURACY
) -> list[float]:
    """Find the exact value at each requested rank, using quickselect with pivots from a quantile sketch.

    Each pass estimates three pivots around the target rank and counts the values below them. Either a
    pivot has that rank, or the search continues between two pivots, on about `2 / accuracy` of the
    values. A hundred billion rows take three passes, and only pivots and counts are collected to the driver.
    """
    resolved: dict[int, float] = {}
    pending = dict(enumerate(positions))
    while pending:
        queries = list(pending.values())
        pivots = _estimate_pivots(rows, queries, accuracy)
        counts = rows.agg(*map(_count_pivot_ranks, queries, pivots)).first()
        results = dict(
            zip(pending, map(_narrow_search, queries, pivots, counts), strict=True)
        )
        pending = {
            index: result
            for index, result in results.items()
            if isinstance(result, RankQuery)
        }
        resolved |= {
            index: result for index, result in results.items() if index not in pending
        }
    return [resolved[index] for index in range(len(positions))]


def _estimate_pivots(
    rows: DataFrame, positions: Sequence[RankQuery], accuracy: int
) -> Sequence[list[float]]:
    def build_pivot_expr(position: RankQuery) -> Column:
        target_quantile = (position.rank - 0.5) / position.count
        quantiles = [
            max(target_quantile - 2 / accuracy, 0.0),
            target_quantile,
            min(target_quantile + 2 / accuracy, 1.0),
        ]
        return percentile_approx(position.values, quantiles, accuracy)

    return rows.agg(*map(build_pivot_expr, positions)).first()


def _count_pivot_ranks(position: RankQuery, pivots: list[float]) -> Column:
    values = position.values
    return array(
        *(
            array(count_if(values < pivot), count_if(values <= pivot))
            for pivot in pivots
        )
    )


def _narrow_search(
    position: RankQuery, pivots: list[float], counts: list[list[int]]
) -> float | RankQuery:
    """Return the pivot at the target rank, or a query narrowed to the interval between the adjacent pivots."""
    values, rank = position.values, position.rank
    above_last_pivot, rank_offset = lit(True), 0
    for pivot, (count_lt, count_le) in zip(pivots, counts, strict=True):
        if rank <= count_lt:
            return RankQuery(
                when(above_last_pivot & (values < pivot), values),
                rank - rank_offset,
                count_lt - rank_offset,
            )
        if rank <= count_le:
            return pivot
        above_last_pivot = values > pivot
        rank_offset = count_le
    return RankQuery(
        when(above_last_pivot, values), rank - rank_offset, position.count - rank_offset
    )
