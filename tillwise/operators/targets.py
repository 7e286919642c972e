"""Offer targets per customer: a higher average check or more visits."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.functions.numbers import money_mean, safe_divide, round_half_away
from tillwise.functions.times import timestamp_literal, is_in_date_range
from tillwise.operators.history import build_customer_visits
from tillwise.operators.visits import get_latest_visits, recency_order
from tillwise.plans.statistics import filter_with_stats

METHOD_BY_PERIOD = 1
METHOD_BY_COUNT = 2


class CheckGoal(NamedTuple):
    """Parameters for a target check: `coefficient` times the average check of the baseline transactions.

    Method 1 uses the transactions in `period`, two day-first dates such as `05.02.2021 21.04.2022`. Method 2
    uses the latest N transactions, where N is `transactions`.
    """

    method: int
    coefficient: float
    period: str = ""
    transactions: int = 0


class VisitGoal(NamedTuple):
    """A campaign that requires `added_visits` more visits than usual between two dates."""

    start_date: date
    end_date: date
    added_visits: int


def get_date_bounds(transactions: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest transaction dates."""
    return transactions.agg(
        F.min("transaction_datetime").cast("date").alias("first_date"),
        F.max("transaction_datetime").cast("date").alias("last_date"),
    )


def parse_period(period: str) -> tuple[date, date]:
    """Parse a `DD.MM.YYYY DD.MM.YYYY` period into its start and end dates."""
    try:
        start, end = (
            datetime.strptime(date_text, "%d.%m.%Y").date()
            for date_text in period.split()
        )
    except ValueError as error:
        raise ValueError(
            f"a period is two dates, as in '05.02.2021 21.04.2022'; got {period!r}"
        ) from error
    return start, end


def compute_target_checks(
    transactions: DataFrame,
    cards: DataFrame,
    goal: CheckGoal,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Compute `required_check_measure` for every customer with a baseline transaction.

    In classic mode, the period ends at 00:00 on its last day, and the count method uses the latest
    transactions across the whole chain. With `corrected=True`, both boundary days are fully included,
    and the count method uses each customer's own latest dated transactions.
    """
    if goal.method == METHOD_BY_PERIOD:
        baseline = build_customer_visits(
            _filter_by_period(transactions, *parse_period(goal.period), corrected),
            cards,
        )
    elif goal.method == METHOD_BY_COUNT:
        baseline = _get_latest_transactions(
            transactions, cards, goal.transactions, corrected
        )
    else:
        raise ValueError(
            f"unknown method {goal.method!r}: use {METHOD_BY_PERIOD} for a period or {METHOD_BY_COUNT} for a count"
        )
    target = money_mean(
        F.sum("transaction_summ"), F.count("transaction_summ"), goal.coefficient
    )
    return baseline.groupBy("customer_id").agg(target.alias("required_check_measure"))


def required_visits(goal: VisitGoal) -> Column:
    """Return a customer's visit target: their baseline visit count for the campaign duration plus `added_visits`.

    The target is null for a customer whose `customer_frequency` is zero or null.
    """
    baseline_visits = safe_divide(
        lit((goal.end_date - goal.start_date).days), col("customer_frequency")
    )
    return (round_half_away(baseline_visits) + goal.added_visits).alias(
        "required_transactions_count"
    )


def compute_target_visit_counts(customers: DataFrame, goal: VisitGoal) -> DataFrame:
    """Return the campaign dates and `required_visits` for every customer."""
    start = lit(goal.start_date).alias("start_date")
    end = lit(goal.end_date).alias("end_date")
    return customers.select("customer_id", start, end, required_visits(goal))


def _filter_by_period(
    transactions: DataFrame, start: date, end: date, corrected: bool
) -> DataFrame:
    timestamp = col("transaction_datetime")
    if corrected:
        _validate_period(start, end)
        return filter_with_stats(transactions, is_in_date_range(timestamp, start, end))
    # Clamp at most one bound to the data's date range, trying the start first. A clamped period is not validated.
    first_date, last_date = get_date_bounds(transactions).first()
    if first_date and start < first_date:
        start = first_date
    elif last_date and end > last_date:
        end = last_date
    else:
        _validate_period(start, end)
    return filter_with_stats(
        transactions,
        timestamp.between(timestamp_literal(start), timestamp_literal(end)),
    )


def _validate_period(start: date, end: date) -> None:
    if start >= end:
        raise ValueError(
            f"the period must start before it ends; got {start:%d.%m.%Y} to {end:%d.%m.%Y}"
        )


def _get_latest_transactions(
    transactions: DataFrame, cards: DataFrame, count: int, corrected: bool
) -> DataFrame:
    if count < 0:
        raise ValueError(f"the number of transactions cannot be negative; got {count}")
    if corrected:
        dated_transactions = filter_with_stats(
            transactions, col("transaction_datetime").isNotNull()
        )
        return get_latest_visits(
            build_customer_visits(dated_transactions, cards), count
        )
    return (
        transactions.orderBy(*recency_order())
        .limit(count)
        .join(cards, "customer_card_id")
    )
