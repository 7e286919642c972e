"""Misuse detection for loyalty cards whose usage is inconsistent with a single shopper."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    months_between,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from tillwise.functions.times import timestamp_literal, time_bucket
from tillwise.models.fitting import fit_logistic
from tillwise.plans.frames import with_match_flag
from tillwise.plans.staging import stage

# Maps each signal to its (event count, exposure) columns.
SIGNALS = {
    "staff_use": ("repeat_receipts", "active_days"),
    "shared_use": ("hours_in_two_stores", "active_hours"),
    "roaming": ("further_stores", "active_months"),
    "returns": ("return_receipts", "receipt_count"),
}

_CARD_KEY = "customer_card_id"
_STORE_KEY = "transaction_store_id"


def compute_misuse_scores(
    cards: DataFrame, transactions: DataFrame, checks: DataFrame, threshold: float
) -> DataFrame:
    """Score every used card on each of `SIGNALS`, and flag those whose highest score reaches `threshold`.

    A score is the Poisson z-score of a card's event count against the average rate at the same exposure,
    floored at zero. Cards are weighted equally in that average, so high-volume cards do not skew the baseline.
    """
    usage = stage(
        _aggregate_card_usage(transactions, checks).join(cards, _CARD_KEY), "card-usage"
    )
    rates = usage.agg(
        *(
            avg(try_divide(*columns)).alias(signal)
            for signal, columns in SIGNALS.items()
        )
    ).first()
    scores = {
        signal: _poisson_z_score(*columns, rates[signal] or 0.0)
        for signal, columns in SIGNALS.items()
    }
    named_scores = [
        struct(score.alias("score"), lit(signal).alias("signal"))
        for signal, score in scores.items()
    ]
    top_signal = greatest(*named_scores)
    return usage.select(
        _CARD_KEY,
        "customer_id",
        "receipt_count",
        *(score.alias(f"{signal}_score") for signal, score in scores.items()),
        top_signal["score"].alias("misuse_score"),
        when(top_signal["score"] > 0, top_signal["signal"]).alias("main_signal"),
        (top_signal["score"] >= threshold).alias("flagged"),
    )


def calibrate_misuse_scores(
    scores: DataFrame, audits: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Calibrate the output of `compute_misuse_scores` to the probability that an audit finds misuse.

    Training uses each card's latest verdict from audits closed by `as_of`. `later_verdict` is the latest verdict
    from audits closed after `as_of`, if any.
    """
    closed_at = col("closed_at")
    audit_record = struct("closed_at", "audit_id", "verdict")
    period_filters = {
        "known_verdict": closed_at <= timestamp_literal(as_of),
        "later_verdict": closed_at > timestamp_literal(as_of),
    }
    latest_verdicts = [
        F.max(when(in_period, audit_record))["verdict"].alias(name)
        for name, in_period in period_filters.items()
    ]
    cards = stage(
        scores.join(
            audits.dropna().groupBy(_CARD_KEY).agg(*latest_verdicts), _CARD_KEY, "left"
        ),
        "audited-cards",
    )
    features = [
        log1p(column)
        for column in (
            "receipt_count",
            "misuse_score",
            *(f"{s}_score" for s in SIGNALS),
        )
    ]
    probability = fit_logistic(
        cards.dropna(subset="known_verdict"), features, col("known_verdict") != "clean"
    )
    return cards.select(
        _CARD_KEY,
        "customer_id",
        "main_signal",
        probability.alias("misuse_probability"),
        *period_filters,
    )


def _poisson_z_score(event_column: str, exposure_column: str, rate: float) -> Column:
    expected = col(exposure_column) * rate
    return greatest((col(event_column) - expected) / sqrt(expected + 1), lit(0.0))


def _aggregate_card_usage(transactions: DataFrame, checks: DataFrame) -> DataFrame:
    """Roll up hourly usage into event and exposure counts per card."""
    transaction_time = col("transaction_datetime")
    return_transaction_ids = (
        checks.filter(col("sku_amount") < 0).select("transaction_id").distinct()
    )
    hourly_usage = (
        with_match_flag(transactions, return_transaction_ids, "returns")
        .groupBy(
            _CARD_KEY,
            to_date(transaction_time).alias("day"),
            time_bucket(transaction_time, timedelta(hours=1)),
        )
        .agg(
            count("*").alias("receipts"),
            count(transaction_time).alias("dated_receipts"),
            count_if(col("returns") | (col("transaction_summ") < 0)).alias(
                "return_receipts"
            ),
            (F.min(_STORE_KEY) < F.max(_STORE_KEY)).alias("two_stores"),
        )
    )
    active_days = count_distinct("day")
    card_activity = hourly_usage.groupBy(_CARD_KEY).agg(
        F.sum("receipts").alias("receipt_count"),
        F.sum("return_receipts").alias("return_receipts"),
        active_days.alias("active_days"),
        (F.sum("dated_receipts") - active_days).alias("repeat_receipts"),
        count("day").alias("active_hours"),
        count_if(col("two_stores") & col("day").isNotNull()).alias(
            "hours_in_two_stores"
        ),
        coalesce(floor(months_between(F.max("day"), F.min("day"))) + 1, lit(1)).alias(
            "active_months"
        ),
    )
    store_counts = transactions.groupBy(_CARD_KEY).agg(
        (count_distinct(_STORE_KEY) - 1).alias("further_stores")
    )
    return card_activity.join(store_counts, _CARD_KEY)
