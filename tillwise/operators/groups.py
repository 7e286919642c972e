"""Measures per customer and product group: affinity, churn, stability, margin and discount usage.

The measures have two definitions. The classic definition, which the chain's campaigns have always used,
counts receipt lines as purchases, scales the mean margin by the number of distinct amounts paid, and weights
a discounted line by its entire receipt. The corrected definition computes each measure as its name implies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillwise.functions.numbers import multiply_money, safe_divide
from tillwise.functions.times import SECONDS_PER_DAY, seconds_between
from tillwise.operators.ageing import GROUP_AGEING_EXPRESSIONS, with_ageing_measures
from tillwise.operators.history import (
    CUSTOMER_GROUP_KEY,
    buying_seconds,
    filter_known_groups,
    min_discount,
    purchase_frequency,
)
from tillwise.plans.ordered import KeyWindows, apply_by_key
from tillwise.plans.skew import HotKeys

GROUP_MEASURES = [
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_rate",
    "group_margin",
    "group_discount_share",
    "group_min_discount",
    "group_average_discount",
]
GROUP_COLUMNS = [*CUSTOMER_GROUP_KEY, *GROUP_MEASURES]

_TIME_COLUMN = "transaction_datetime"
_TIME_ORDER_COLUMNS = [_TIME_COLUMN, "transaction_id"]


def compute_group_measures(
    history: DataFrame,
    sku_group: DataFrame,
    as_of: datetime | None,
    *,
    corrected: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute all `GROUP_COLUMNS` by adding the churn rate at `as_of` to `compute_time_independent_group_measures`."""
    return with_ageing_measures(
        compute_time_independent_group_measures(
            history, sku_group, corrected=corrected, hot=hot
        ),
        GROUP_AGEING_EXPRESSIONS,
        as_of,
    )


def compute_time_independent_group_measures(
    history: DataFrame,
    sku_group: DataFrame,
    *,
    corrected: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute measures per customer and known group with a dated purchase, shuffling the history only once.

    Each row also includes its first and last purchase dates, `group_purchase`, `group_frequency` and
    `purchase_count` (the number of transactions). `hot` lists the skewed customer keys, if known.
    """
    purchases = count("*") if corrected else F.sum("line_count")
    first_time = F.min(_TIME_COLUMN)
    last_time = F.max(_TIME_COLUMN)
    receipts_in_period = F.max("receipts_through") - F.min("receipts_before")
    mean_deviation = safe_divide(
        F.sum("stray_seconds"),
        count("stray_seconds") * buying_seconds(first_time, last_time),
    )

    def aggregate_measures(df: DataFrame, windows: KeyWindows) -> DataFrame:
        df = _with_receipt_counts(df, windows)
        df = (
            _with_own_discounts(df)
            if corrected
            else _with_receipt_discounts(df, windows)
        )
        df = _with_purchase_gaps(df, windows, purchases)
        return df.groupBy(*CUSTOMER_GROUP_KEY).agg(
            first_time.alias("first_group_purchase_date"),
            last_time.alias("last_group_purchase_date"),
            count("*").alias("purchase_count"),
            purchases.alias("group_purchase"),
            purchase_frequency(first_time, last_time, purchases).alias(
                "group_frequency"
            ),
            safe_divide(purchases, receipts_in_period).alias("group_affinity_index"),
            coalesce(mean_deviation, lit(1.0)).alias("group_stability_rate"),
            (earned_margin() if corrected else classic_margin()).alias("group_margin"),
            safe_divide(F.sum("discount_weight"), purchases).alias(
                "group_discount_share"
            ),
            min_discount().alias("group_min_discount"),
            safe_divide(F.sum("discounted_paid"), F.sum("discounted_gross")).alias(
                "group_average_discount"
            ),
        )

    measures = apply_by_key(
        history, "customer_id", _TIME_ORDER_COLUMNS, aggregate_measures, hot
    )
    dated_measures = measures.filter(col("last_group_purchase_date").isNotNull())
    return filter_known_groups(dated_measures, sku_group)


def purchase_gaps(
    history: DataFrame, sku_group: DataFrame, *, hot: HotKeys | None = None
) -> DataFrame:
    """Compute the days between consecutive purchases of a group and their relative deviation from the usual gap."""

    def compute_gaps(df: DataFrame, windows: KeyWindows) -> DataFrame:
        return _with_purchase_gaps(df, windows, F.sum("line_count")).select(
            *CUSTOMER_GROUP_KEY,
            "transaction_id",
            col("previous.transaction_id").alias("previous_transaction_id"),
            (col("gap_seconds") / SECONDS_PER_DAY).alias("gap_days"),
            (col("stray_seconds") / col("buying_seconds")).alias("deviation"),
        )

    gaps = apply_by_key(
        history, "customer_id", _TIME_ORDER_COLUMNS, compute_gaps, hot
    ).filter(col("gap_days").isNotNull())
    return filter_known_groups(gaps, sku_group).select(gaps.columns)


def classic_margin() -> Column:
    """Aggregate history rows to their mean margin multiplied by the number of distinct amounts paid."""
    return safe_divide(
        earned_margin() * count_distinct("group_summ_paid"), count("margin")
    )


def earned_margin() -> Column:
    """Aggregate history rows to their total margin (amount paid minus cost)."""
    return F.sum("margin").cast("double")


def _with_receipt_counts(df: DataFrame, windows: KeyWindows) -> DataFrame:
    """Add the customer's cumulative receipt counts, exclusive and inclusive of each row's timestamp.

    Subtracting two counts then gives the number of receipts between two purchases without a range join.
    """
    df = windows.number(df, "receipt_number")
    df = windows.totals(
        df,
        [_TIME_COLUMN],
        first_number=F.min("receipt_number"),
        last_number=F.max("receipt_number"),
    )
    has_timestamp = col(_TIME_COLUMN).isNotNull()
    return df.withColumns(
        {
            "receipts_before": when(has_timestamp, col("first_number") - 1),
            "receipts_through": when(has_timestamp, col("last_number")),
        }
    )


def _with_receipt_discounts(df: DataFrame, windows: KeyWindows) -> DataFrame:
    """Add discount columns that weight each discounted line by the group count and totals of its receipt."""
    receipt_window = windows.ties()
    discounted_lines = col("discounted_lines")
    return df.withColumns(
        {
            "discount_weight": discounted_lines * count("*").over(receipt_window),
            "discounted_paid": when(
                discounted_lines > 0,
                multiply_money(
                    F.sum("group_summ_paid").over(receipt_window), discounted_lines
                ),
            ),
            "discounted_gross": when(
                discounted_lines > 0,
                multiply_money(
                    F.sum("group_summ").over(receipt_window), discounted_lines
                ),
            ),
        }
    )


def _with_own_discounts(df: DataFrame) -> DataFrame:
    """Add discount columns that count each history row with a discounted line once, using its own amounts."""
    has_discount = col("discounted_lines") > 0
    return df.withColumns(
        {
            "discount_weight": has_discount.cast("int"),
            "discounted_paid": when(has_discount, col("group_summ_paid")),
            "discounted_gross": when(has_discount, col("group_summ")),
        }
    )


def _with_purchase_gaps(
    df: DataFrame, windows: KeyWindows, purchases: Column
) -> DataFrame:
    """Add the gap since the customer last bought the group. Its deviation is `stray_seconds / buying_seconds`.

    Division is deferred so the numerators sum without rounding error and a stability of exactly 1 never falls below 1.
    """
    df = windows.previous(df, "previous", ["group_id"])
    df = windows.totals(
        df,
        ["group_id"],
        first_time=F.min(_TIME_COLUMN),
        last_time=F.max(_TIME_COLUMN),
        purchases=purchases,
    )
    gap_seconds = seconds_between(col("previous")[_TIME_COLUMN], col(_TIME_COLUMN))
    period_seconds = buying_seconds(col("first_time"), col("last_time"))
    return df.withColumns(
        {
            "gap_seconds": gap_seconds,
            "buying_seconds": period_seconds,
            "stray_seconds": F.abs(period_seconds - gap_seconds * col("purchases")),
        }
    )
