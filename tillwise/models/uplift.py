"""Discount uplift on repeat visits, estimated from observational data.

No campaign was randomised, so each past shopping day is an observation: the treatment is a discount and
the outcome is a repeat visit. Separate models are fitted to treated and control days, with each day
weighted by its propensity to be in the opposite group. These overlap weights adjust only for confounding
captured by the features; validate a campaign with a control group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    log1p,
    to_date,
    when,
)

from tillwise.functions.times import timestamp_literal
from tillwise.models.fitting import fit_logistic
from tillwise.plans.staging import stage


def estimate_discount_uplift(
    history: DataFrame, as_of: datetime | None, return_days: int, min_discount: float
) -> DataFrame:
    """Estimate each customer's probability of a repeat visit within `return_days`, using their latest shopping day.

    It is predicted with and without a discount of at least `min_discount` on the day's total. `uplift` is the
    difference, and `expected_margin_gain` is the uplift times the customer's average margin per shopping day.
    If the treated or control days all have the same outcome, warn and fall back to that group's base rate.
    """
    shopping_days = stage(
        _aggregate_shopping_days(history, as_of, min_discount), "shopping-days"
    )
    training = shopping_days.filter(
        datediff(timestamp_literal(as_of).cast("date"), "day") > return_days
    )
    numeric_columns = [
        "days_since_previous",
        "earlier_days",
        "known_days",
        "gross",
        "line_count",
    ]
    features = [
        *map(log1p, numeric_columns),
        col("earlier_discounted") / (col("earlier_days") + 1),
    ]
    discounted = col("discounted")
    has_repeat_visit = coalesce(col("days_to_next") <= return_days, lit(False))

    propensity = fit_logistic(training, features, discounted)
    overlap_weight = when(discounted, 1 - propensity).otherwise(propensity)
    control_probability = fit_logistic(
        training.filter(~discounted), features, has_repeat_visit, overlap_weight
    )
    treatment_probability = fit_logistic(
        training.filter(discounted), features, has_repeat_visit, overlap_weight
    )
    return (
        shopping_days.filter(col("days_to_next").isNull())
        .select(
            "customer_id",
            control_probability.alias("return_probability"),
            treatment_probability.alias("discounted_probability"),
            "day_margin",
        )
        .withColumn("uplift", col("discounted_probability") - col("return_probability"))
        .withColumn("expected_margin_gain", col("uplift") * col("day_margin"))
        .drop("day_margin")
    )


def _aggregate_shopping_days(
    history: DataFrame, as_of: datetime | None, min_discount: float
) -> DataFrame:
    """Aggregate by customer and day, keeping days where purchases exceed returns. The daily grain bounds window size."""
    transaction_time = col("transaction_datetime")
    day = col("day")
    gross = col("group_summ").cast("double")
    paid = col("group_summ_paid").cast("double")
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        history.filter(transaction_time <= timestamp_literal(as_of))
        .groupBy("customer_id", to_date(transaction_time).alias("day"))
        .agg(
            F.sum("group_summ").cast("double").alias("gross"),
            coalesce(F.sum(gross - paid), lit(0.0)).alias("discount"),
            F.sum("line_count").alias("line_count"),
            F.sum("margin").cast("double").alias("margin"),
        )
        .filter(col("gross") > 0)
        .withColumn(
            "discounted", F.round(col("discount") / col("gross"), 9) >= min_discount
        )
        .withColumns(
            {
                "days_since_previous": coalesce(
                    datediff(day, lag(day).over(customer_window)), lit(0)
                ),
                "days_to_next": datediff(lead(day).over(customer_window), day),
                "known_days": datediff(day, F.min(day).over(customer_window)),
                "earlier_days": count("*").over(preceding_window),
                "earlier_discounted": count_if("discounted").over(preceding_window),
                "day_margin": avg("margin").over(customer_window),
            }
        )
    )
