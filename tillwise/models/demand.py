"""Weekly demand forecasts and discount response models per product group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    to_date,
    when,
)

from tillwise.functions.numbers import safe_divide
from tillwise.models.fitting import fit_least_squares
from tillwise.plans.skew import find_hot_keys, lookup_join, skew_join
from tillwise.plans.staging import stage

# Lookback windows for promotional spikes, the current demand level and a group's usual share of chain-wide demand.
_SURGE_WEEKS = 2
_LEVEL_WEEKS = 8
_SHARE_WEEKS = 26


def forecast_weekly_demand(
    transactions: DataFrame,
    checks: DataFrame,
    products: DataFrame,
    first_week: date | None,
    horizon_weeks: int,
) -> DataFrame:
    """Forecast each group's receipt line count for `horizon_weeks` from `first_week` (a Monday), alongside actuals.

    The baseline is the group's trailing eight-week mean. A single regression, pooled over all groups and
    all earlier weeks, estimates how far demand reverts to the group's usual share of chain-wide demand and
    how much of a recent spike persists.
    """
    start = lit(first_week).cast("date")
    week = floor(datediff(to_date("transaction_datetime"), start) / 7).cast("int")
    receipts = transactions.withColumn("week", week).filter(col("week") < horizon_weeks)
    line_counts = (
        lookup_join(checks, receipts, "transaction_id")
        .groupBy("sku_id", "week")
        .count()
    )
    demand = (
        line_counts.join(products, "sku_id")
        .groupBy("group_id", "week")
        .agg(F.sum("count").alias("count"))
    )
    features = stage(
        _build_forecast_features(stage(demand, "weekly-demand"), horizon_weeks),
        "demand-outlooks",
    )

    level = col("level")
    weeks_ahead = col("ahead")
    correction = fit_least_squares(
        features.filter(col("origin") + weeks_ahead < 0),
        [col("usual") - level, (col("surge") - level) / (weeks_ahead + 1)],
        col("actual_lines") - level,
        weight=1 / (col("usual") + 1),
    )
    return features.filter(col("origin") == 0).select(
        "group_id",
        date_add(start, weeks_ahead * 7).alias("week_start"),
        "actual_lines",
        greatest(level + correction, lit(0.0)).alias("predicted_lines"),
    )


def fit_discount_response(checks: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount rate for each group."""
    gross = col("sku_summ")
    discount = col("sku_discount")
    # Divide as decimals before casting, so equal discount rates on different prices produce the same value.
    observations = checks.filter(
        (col("sku_amount") > 0) & (gross > 0) & discount.between(0, gross)
    ).select(
        "transaction_id",
        "sku_id",
        (discount / gross).cast("double").alias("x"),
        log("sku_amount").alias("y"),
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    slope = when(x_varies & y_varies, regr_slope("y", "x")).when(x_varies, 0.0)
    return (
        skew_join(
            observations,
            products,
            "sku_id",
            "transaction_id",
            hot=find_hot_keys(checks, "sku_id"),
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("line_count"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
        )
    )


def _build_forecast_features(demand: DataFrame, horizon_weeks: int) -> DataFrame:
    """Build one row per group, forecast `origin` and weeks `ahead`, with pre-origin features and the actual demand."""
    origin = col("origin")
    earliest_week = demand.agg(F.min("week")).first()[0] or 0

    def get_line_count(week: Column) -> Column:
        return coalesce(col("lines")[week], lit(0))

    def compute_trailing_mean(window_weeks: int) -> Column:
        prior_weeks = sequence(origin - window_weeks, origin - 1)
        recorded_weeks = least(lit(window_weeks), origin - earliest_week)
        return (
            aggregate(
                prior_weeks, lit(0.0), lambda acc, week: acc + get_line_count(week)
            )
            / recorded_weeks
        )

    # Each group's time series has at most one entry per calendar week.
    group_features = (
        demand.groupBy("group_id")
        .agg(
            map_from_entries(collect_list(struct("week", "count"))).alias("lines"),
            F.min("week").alias("first"),
        )
        .filter(col("first") < 0)
        .withColumn("origin", explode(sequence(col("first") + 1, lit(0))))
        .withColumns(
            {
                "surge": compute_trailing_mean(_SURGE_WEEKS),
                "level": compute_trailing_mean(_LEVEL_WEEKS),
                "long": compute_trailing_mean(_SHARE_WEEKS),
            }
        )
    )
    chain_growth = group_features.groupBy("origin").agg(
        safe_divide(F.sum("level"), F.sum("long")).alias("growth")
    )
    return (
        group_features.join(chain_growth, "origin")
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_weeks - 1))))
        .select(
            "group_id",
            "origin",
            "ahead",
            "surge",
            "level",
            coalesce(col("long") * col("growth"), lit(0.0)).alias("usual"),
            get_line_count(origin + col("ahead")).alias("actual_lines"),
        )
    )
