"""The 27 customer segments: three levels each of average check, visit frequency and churn."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, elt, lit

from tillwise.functions.times import subtract_days, timestamp_literal
from tillwise.operators.ageing import (
    CUSTOMER_AGEING_EXPRESSIONS,
    FREQUENCY_LABELS,
    LEVEL_LABELS,
    with_ageing_measures,
)
from tillwise.operators.visits import compute_metrics_by_snapshot
from tillwise.plans.frames import run_concurrently
from tillwise.plans.quantiles import RankQuery, estimate_values, exact_values
from tillwise.plans.staging import stage

# Percent rank thresholds for the middle and top levels of average check and visit frequency.
RANK_CUTOFFS = (Fraction("0.65"), Fraction("0.9"))

# Sentinel values used in reports for customers with no segment and customers who had not yet visited.
NO_SEGMENT = 0
NOT_YET_CUSTOMER_SEGMENT = -1

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_average_check",
    "customer_average_check_segment",
    "customer_frequency",
    "customer_frequency_segment",
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_segment",
    "customer_segment",
    "customer_primary_store",
]


def segment_customers(
    metrics: DataFrame, now: date | None, *, exact: bool = True
) -> DataFrame:
    """Add churn, the three levels and the segment to staged or stored customer metrics."""
    return with_ageing_measures(
        rank_customers(metrics, exact=exact), CUSTOMER_AGEING_EXPRESSIONS, now
    )


def rank_customers(metrics: DataFrame, *, exact: bool = True) -> DataFrame:
    """Add the levels of average check and visit frequency, which do not depend on the analysis date.

    A percent rank reaches a cutoff exactly when the value exceeds the value at a known rank, so four
    quantiles are enough to label all customers without a global sort. With `exact=False` they come
    from a single quantile sketch, with a rank error of up to 0.01% of the customer count.
    """
    # Nulls are treated as the largest value, and frequency is ranked by descending visit interval.
    average_check = coalesce("customer_average_check", lit(math.inf))
    frequency = -coalesce("customer_frequency", lit(math.inf))
    check_level, frequency_level = _compute_rank_levels(
        metrics, [average_check, frequency], exact
    )
    return metrics.withColumns(
        {
            "customer_average_check_segment": _level_to_label(
                check_level, LEVEL_LABELS
            ),
            "customer_frequency_segment": _level_to_label(
                frequency_level, FREQUENCY_LABELS
            ),
        }
    )


def reported_segment() -> Column:
    """Return the customer's segment for reporting, replacing null with `NO_SEGMENT`."""
    return coalesce("customer_segment", lit(NO_SEGMENT))


def compute_snapshot_metrics(
    transactions: DataFrame, cards: DataFrame, snapshot_filters: Sequence[Column]
) -> list[DataFrame]:
    """Compute and stage customer metrics for a series of cumulative snapshots, returning one DataFrame each."""
    metrics = stage(
        compute_metrics_by_snapshot(transactions, cards, snapshot_filters),
        "snapshots",
        partition_by="snapshot",
    )
    return [
        metrics.filter(col("snapshot") == index).drop("snapshot")
        for index in range(len(snapshot_filters))
    ]


def get_month_starts(now: datetime | None, months: int) -> list[date]:
    """Return the first day of each of the last `months` months, including the month of `now`, oldest first."""
    if now is None:
        return []
    current_month = now.year * 12 + now.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(current_month - months + 1, current_month + 1)
    ]


def count_segment_transitions(
    transactions: DataFrame, cards: DataFrame, now: datetime | None, days: int
) -> DataFrame:
    """Count customers by their segment `days` before `now` and their current segment."""
    cutoff = subtract_days(now, days)
    previous_metrics, current_metrics = compute_snapshot_metrics(
        transactions,
        cards,
        [col("transaction_datetime") <= timestamp_literal(cutoff), lit(True)],
    )
    previous_segments, current_segments = run_concurrently(
        cards.sparkSession,
        lambda args: segment_customers(*args),
        [(previous_metrics, cutoff), (current_metrics, now)],
    )
    transitions = (
        current_segments.select("customer_id", reported_segment().alias("to_segment"))
        .join(
            previous_segments.select(
                "customer_id", reported_segment().alias("from_segment")
            ),
            "customer_id",
            "left",
        )
        .fillna({"from_segment": NOT_YET_CUSTOMER_SEGMENT})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customer_count"))
    )
    from_segment_total = F.sum("customer_count").over(
        Window.partitionBy("from_segment")
    )
    return transitions.withColumn(
        "from_share", col("customer_count") / from_segment_total
    )


def _compute_rank_levels(
    metrics: DataFrame, measures: Sequence[Column], exact: bool
) -> list[Column]:
    """For each measure, return the number of `RANK_CUTOFFS` that a customer's percent rank reaches."""
    customer_count = metrics.count()
    if customer_count < 2:
        return [lit(0) for _ in measures]
    ranks = [math.ceil(cutoff * (customer_count - 1)) for cutoff in RANK_CUTOFFS]
    rank_queries = [
        RankQuery(measure, rank, customer_count)
        for measure in measures
        for rank in ranks
    ]
    thresholds = iter(
        (exact_values if exact else estimate_values)(metrics, rank_queries)
    )
    return [
        sum((measure > next(thresholds)).cast("int") for _ in ranks)
        for measure in measures
    ]


def _level_to_label(level: Column, labels: Sequence[str]) -> Column:
    return elt(level + 1, *map(lit, labels))
