"""Customer churn and spend prediction.

Both models forecast from a cutoff time. They are trained on earlier cutoffs whose outcomes were known by
then, so no data after the cutoff leaks into a prediction. The training cutoffs are spaced half a horizon
apart and extend back to the first recorded visit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    try_divide,
    when,
)

from tillwise.functions.numbers import money_or_zero
from tillwise.functions.times import days_between, timestamp_literal
from tillwise.models.fitting import fit_least_absolute, fit_logistic
from tillwise.plans.staging import stage

# Horizon length and spacing between cutoffs, in time buckets (ticks) counted back from the prediction cutoff.
_HORIZON_TICKS, _CUT_TICKS = 10, 5

# Number of visits in the last horizon at which a customer's recent spend and the model are weighted equally.
_CREDIBILITY_VISITS = 50


def predict_churn(
    visits: DataFrame, cut: datetime | None, horizon_days: int
) -> DataFrame:
    """Return the probability of no visit in the horizon, and the actual outcome, for each customer seen by `cut`.

    If the history is too short to train on, warn and fall back to a probability that increases with the
    days since the last visit.
    """
    training, customers = _build_activity_features(visits, cut, horizon_days)
    count_columns = [
        "idle_days",
        "known_days",
        "visits",
        "latest_visits",
        "recent_visits",
        "longer_visits",
    ]
    features = [*map(log1p, count_columns), log1p(_missed_visits())]
    churned = col("next_visits") == 0
    recency_baseline = col("idle_days") / (col("idle_days") + horizon_days)
    probability = fit_logistic(training, features, churned, fallback=recency_baseline)
    return customers.select(
        "customer_id", churned.alias("churned"), probability.alias("churn_probability")
    )


def predict_spend(
    visits: DataFrame, cut: datetime | None, horizon_days: int
) -> DataFrame:
    """Return the predicted median spend and the actual spend in the horizon for each customer seen by `cut`.

    The model adjusts the last horizon's spend using the customer's visit rates and typical check. The
    correction shrinks for very frequent customers, whose own history is the better predictor.
    """
    training, customers = _build_activity_features(visits, cut, horizon_days)
    recent_spend = col("recent_spend").cast("double")
    activity_weighted_check = col("typical_check") / (
        1 + exp(least(_missed_visits() - 3, lit(50)))
    )
    expected_visits = (
        col("visits") * horizon_days / greatest("known_days", lit(horizon_days / 2))
    )
    model_weight = _CREDIBILITY_VISITS / (_CREDIBILITY_VISITS + col("recent_visits"))
    features = [
        recent_spend,
        activity_weighted_check * col("recent_visits"),
        activity_weighted_check * expected_visits,
    ]
    correction = fit_least_absolute(
        training,
        [model_weight * feature for feature in features],
        col("next_spend").cast("double") - recent_spend,
        scale=F.abs(recent_spend) + col("typical_check") * (1 + expected_visits) + 1,
    )
    forecast = greatest(recent_spend + correction, lit(0.0))
    return customers.select(
        "customer_id",
        col("next_spend").alias("actual_spend"),
        forecast.alias("predicted_spend"),
    )


def _missed_visits() -> Column:
    """Estimate the number of visits missed since the last one, based on the customer's historical visit rate."""
    return (
        col("idle_days") * col("visits") / (col("known_days") - col("idle_days") + 30)
    )


def _build_activity_features(
    visits: DataFrame, cut: datetime | None, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-customer features and next-horizon labels as two DataFrames: the training cutoffs and `cut`."""
    ticks_ago = col("tick") - col("cut_tick")
    cutoff_age_days = col("cut_tick") * horizon_days / _HORIZON_TICKS
    before_cutoff = ticks_ago >= 0
    after_cutoff = ticks_ago < 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    def count_visits(condition: Column) -> Column:
        return coalesce(sum_if("receipts", condition), lit(0))

    def in_lookback(horizons: float) -> Column:
        return before_cutoff & (ticks_ago < round(horizons * _HORIZON_TICKS))

    typical_check = exp(
        try_divide(
            sum_if("log_checks", before_cutoff),
            sum_if("positive_checks", before_cutoff),
        )
    )
    activity = (
        _aggregate_visits_by_time_bucket(visits, cut, horizon_days)
        .withColumn(
            "cut_tick",
            explode(sequence(lit(0), col("tick") + _HORIZON_TICKS, lit(_CUT_TICKS))),
        )
        .groupBy("customer_id", "cut_tick")
        .agg(
            F.min(when(before_cutoff, col("least_age") - cutoff_age_days)).alias(
                "idle_days"
            ),
            F.max(col("greatest_age") - cutoff_age_days).alias("known_days"),
            count_visits(before_cutoff).alias("visits"),
            count_visits(in_lookback(0.3)).alias("latest_visits"),
            count_visits(in_lookback(1)).alias("recent_visits"),
            count_visits(in_lookback(3)).alias("longer_visits"),
            money_or_zero(sum_if("spend", in_lookback(1))).alias("recent_spend"),
            coalesce(typical_check, lit(0.0)).alias("typical_check"),
            count_visits(after_cutoff).alias("next_visits"),
            money_or_zero(sum_if("spend", after_cutoff)).alias("next_spend"),
        )
        .filter(col("visits") > 0)
    )
    activity = stage(activity, "activity")
    return activity.filter(col("cut_tick") >= _HORIZON_TICKS), activity.filter(
        col("cut_tick") == 0
    )


def _aggregate_visits_by_time_bucket(
    visits: DataFrame, cut: datetime | None, horizon_days: int
) -> DataFrame:
    """Pre-aggregate visits per customer and time bucket to bound the number of rows replicated for each cutoff."""
    age_days = days_between(col("transaction_datetime"), timestamp_literal(cut))
    amount = col("transaction_summ")
    return (
        visits.filter(age_days >= -horizon_days)
        .groupBy(
            "customer_id", floor(age_days * _HORIZON_TICKS / horizon_days).alias("tick")
        )
        .agg(
            F.min(age_days).alias("least_age"),
            F.max(age_days).alias("greatest_age"),
            count("*").alias("receipts"),
            F.sum(amount).alias("spend"),
            F.sum(when(amount > 0, log(amount))).alias("log_checks"),
            count_if(amount > 0).alias("positive_checks"),
        )
    )
