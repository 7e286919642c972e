"""Offer uplift modelling from web-shop campaigns with a randomised control group.

Because assignment is random, the difference between the treatment and control models' order probabilities
estimates the offer's causal effect. Features come from the customer's store purchases before the offer's start date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    exp,
    log1p,
    sqrt,
    to_date,
)

from tillwise.functions.times import timestamp_literal
from tillwise.models.fitting import fit_logistic
from tillwise.operators.history import CUSTOMER_GROUP_KEY
from tillwise.plans.frames import with_match_flag
from tillwise.plans.skew import skew_join
from tillwise.plans.staging import stage


def estimate_experiment_uplift(
    offers: DataFrame, orders: DataFrame, history: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return control and treatment order probabilities and the actual outcome for offers starting after `cutoff`.

    The models are trained only on offers that ended by `cutoff`. Offers are deduplicated, keeping the lowest id,
    and those with a null field, such as the discount depth or end date, are dropped.
    """
    dedup_columns = [column for column in offers.columns if column != "offer_id"]
    offers = stage(
        offers.dropna().groupBy(dedup_columns).agg(F.min("offer_id").alias("offer_id")),
        "offers",
    )
    orders_in_period = skew_join(
        orders, offers, ["group_id", "customer_id"], "order_id"
    ).filter(col("ordered_at").between(col("valid_from"), col("valid_until")))
    outcomes = with_match_flag(
        offers, orders_in_period.select("offer_id").distinct(), "ordered"
    )
    offer_features = _build_pre_offer_features(offers, history)
    examples = stage(
        outcomes.join(offer_features, "offer_id", "left").fillna(
            0, offer_features.columns
        ),
        "offer-outcomes",
    )

    features = [
        *map(log1p, ["idle_days", "lines", "group_lines", "missed_visits"]),
        col("discount_share"),
    ]
    features += [sqrt("group_share"), exp(-col("missed_visits"))]
    training = examples.filter(col("valid_until") <= timestamp_literal(cutoff))
    in_control = col("in_control")
    ordered = col("ordered")
    control_probability = fit_logistic(training.filter(in_control), features, ordered)
    treatment_probability = fit_logistic(
        training.filter(~in_control),
        [*features, log1p(F.abs("offer_discount_depth"))],
        ordered,
    )
    return examples.filter(col("valid_from") > timestamp_literal(cutoff)).select(
        "offer_id",
        *CUSTOMER_GROUP_KEY,
        "in_control",
        "ordered",
        control_probability.alias("order_probability"),
        treatment_probability.alias("offered_probability"),
        (treatment_probability - control_probability).alias("uplift"),
    )


def _build_pre_offer_features(offers: DataFrame, history: DataFrame) -> DataFrame:
    """Build features from purchases before each offer. A customer has at most one row per day and group in the join."""
    grouping_keys = [
        "customer_id",
        col("group_id").alias("bought"),
        to_date("transaction_datetime").alias("day"),
    ]
    daily_purchases = history.groupBy(grouping_keys).agg(
        F.sum("line_count").alias("lines"),
        F.sum("discounted_lines").alias("discounted"),
    )
    age_days = datediff(to_date("valid_from"), "day")
    in_group = (col("bought") == col("group_id")).cast("int")
    lines = F.sum("lines")
    group_lines = F.sum(in_group * col("lines"))
    prior_purchases = daily_purchases.join(offers, "customer_id").filter(age_days > 0)
    return prior_purchases.groupBy("offer_id").agg(
        F.min(age_days).alias("idle_days"),
        lines.alias("lines"),
        group_lines.alias("group_lines"),
        (
            F.min(age_days)
            * count_distinct("day")
            / (F.max(age_days) - F.min(age_days) + 30)
        ).alias("missed_visits"),
        (F.sum("discounted") / lines).alias("discount_share"),
        (group_lines / lines).alias("group_share"),
    )
