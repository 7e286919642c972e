"""Margins per customer and product group, limited to recent days or recent transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.functions.times import subtract_days, timestamp_literal
from tillwise.operators.groups import classic_margin, earned_margin
from tillwise.operators.history import CUSTOMER_GROUP_KEY, filter_known_groups
from tillwise.operators.visits import get_latest_visits


def compute_recent_pair_margins(
    history: DataFrame, sku_group: DataFrame, now: datetime | None, days: int
) -> DataFrame:
    """Return the all-time classic margin of customer-group pairs last purchased at most `days` before `now`."""
    is_recent = col("last_purchase") >= timestamp_literal(subtract_days(now, days))
    return (
        _aggregate_all_time_margins(history, sku_group)
        .filter(is_recent)
        .drop("last_purchase")
    )


def compute_current_pair_margins(
    history: DataFrame,
    visits: DataFrame,
    sku_group: DataFrame,
    now: datetime | None,
    count: int,
    days: int,
) -> DataFrame:
    """Return the all-time classic margin of customer-group pairs purchased at or after a recent transaction.

    That transaction must be among the customer's `count` latest, be in the history, and fall within `days` of `now`.
    """
    is_recent = col("transaction_datetime") >= timestamp_literal(
        subtract_days(now, days)
    )
    # Null timestamps rank first, so keep them. Older transactions cannot outrank recent ones, so filter them out early.
    latest_visits = get_latest_visits(
        visits.filter(is_recent | col("transaction_datetime").isNull()), count
    )
    customer_cutoffs = (
        latest_visits.join(history.filter(is_recent), "transaction_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.min("transaction_datetime").alias("current_since"))
    )
    return (
        _aggregate_all_time_margins(history, sku_group)
        .join(customer_cutoffs, "customer_id")
        .filter(col("last_purchase") >= col("current_since"))
        .select(*CUSTOMER_GROUP_KEY, "group_margin")
    )


def compute_earned_margins_by_days(
    history: DataFrame, now: datetime | None, days: int
) -> DataFrame:
    """Return the margin earned from `days` before `now` up to `now`, both inclusive."""
    return _aggregate_earned_margins(
        history.filter(
            col("transaction_datetime").between(
                timestamp_literal(subtract_days(now, days)), timestamp_literal(now)
            )
        )
    )


def compute_earned_margins_by_transactions(
    history: DataFrame, visits: DataFrame, count: int
) -> DataFrame:
    """Return the margin earned in each customer's `count` latest dated transactions, counting unpriced ones too."""
    latest_visits = get_latest_visits(
        visits.filter(col("transaction_datetime").isNotNull()), count
    )
    return _aggregate_earned_margins(
        history.join(latest_visits, "transaction_id", "left_semi")
    )


def _aggregate_all_time_margins(history: DataFrame, sku_group: DataFrame) -> DataFrame:
    return (
        filter_known_groups(history, sku_group)
        .groupBy(*CUSTOMER_GROUP_KEY)
        .agg(
            classic_margin().alias("group_margin"),
            F.max("transaction_datetime").alias("last_purchase"),
        )
    )


def _aggregate_earned_margins(history: DataFrame) -> DataFrame:
    return history.groupBy(*CUSTOMER_GROUP_KEY).agg(
        F.count("*").alias("purchase_count"), earned_margin().alias("group_margin")
    )
