"""Machine learning jobs for scoring, forecasting and clustering.

By default, forecasts cover a historical holdout period, so each row has both the prediction and the actual value.
With `holdout=False`, they start at the analysis date and cover the future.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.times import subtract_days
from tillwise.marts import open_marts
from tillwise.models.clusters import cluster_customers
from tillwise.models.demand import fit_discount_response, forecast_weekly_demand
from tillwise.models.experiments import estimate_experiment_uplift
from tillwise.models.lookalikes import TARGET_SIMILARITY_RATIO, find_nearest_customers
from tillwise.models.misuse import calibrate_misuse_scores, compute_misuse_scores
from tillwise.models.outlook import predict_churn, predict_spend
from tillwise.models.recommendations import recommend_skus
from tillwise.models.uplift import estimate_discount_uplift
from tillwise.sources.tables import open_tables


def churn_prediction(
    spark: SparkSession, data_dir: str, *, days: int = 100, holdout: bool = True
) -> DataFrame:
    """Predict customer churn, defined as no visit in the next `days` days."""
    marts = open_marts(spark, data_dir)
    predictions = predict_churn(
        marts.visits, subtract_days(marts.tables.now, days if holdout else 0), days
    )
    return predictions if holdout else predictions.drop("churned")


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, *, days: int = 100, holdout: bool = True
) -> DataFrame:
    """Forecast each customer's spend over the next `days` days, for use in sizing offers."""
    marts = open_marts(spark, data_dir)
    predictions = predict_spend(
        marts.visits, subtract_days(marts.tables.now, days if holdout else 0), days
    )
    return predictions if holdout else predictions.drop("actual_spend")


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    days: int = 100,
    holdout: bool = True,
) -> DataFrame:
    """Recommend `count` previously unpurchased SKUs to each customer, based on all customers' purchases."""
    marts = open_marts(spark, data_dir)
    analysis_time = marts.tables.now
    recommendations = recommend_skus(
        marts.visits,
        marts.tables.checks,
        subtract_days(analysis_time, days if holdout else 0),
        analysis_time,
        count,
    )
    return recommendations if holdout else recommendations.drop("purchased_later")


def group_demand_forecast(
    spark: SparkSession, data_dir: str, *, weeks: int = 4, holdout: bool = True
) -> DataFrame:
    """Forecast each product group's weekly demand, measured in receipt lines, for the next `weeks` weeks."""
    tables = open_tables(spark, data_dir)
    analysis_time = tables.now
    first_week = analysis_time and analysis_time.date() - timedelta(
        days=analysis_time.weekday(), weeks=weeks if holdout else 0
    )
    forecast = forecast_weekly_demand(
        tables.card_transactions,
        tables.checks,
        tables.product_matrix,
        first_week,
        weeks,
    )
    return forecast if holdout else forecast.drop("actual_lines")


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model purchased quantity as a function of discount depth for each product group."""
    tables = open_tables(spark, data_dir)
    return fit_discount_response(tables.checks, tables.product_matrix)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 6,
    seed: int = 1,
    marts_dir: str | None = None,
) -> DataFrame:
    """Cluster customers by their product group mix, to complement the rule-based segments."""
    return cluster_customers(
        open_marts(spark, data_dir, marts_dir).periods, clusters, seed
    )


def similar_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    target: float = TARGET_SIMILARITY_RATIO,
    marts_dir: str | None = None,
) -> DataFrame:
    """Find each customer's `count` nearest neighbours by purchased groups, to build a lookalike audience.

    The search continues until it reaches 90% recall and `target` times the true nearest neighbours' total similarity.
    """
    return find_nearest_customers(
        open_marts(spark, data_dir, marts_dir).periods, count, target
    )


def offer_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    return_days: int = 30,
    min_discount: float = 0.05,
    marts_dir: str | None = None,
) -> DataFrame:
    """Estimate a discount's uplift on repeat visits, so offers can target the customers who respond."""
    marts = open_marts(spark, data_dir, marts_dir)
    return estimate_discount_uplift(
        marts.history, marts.tables.now, return_days, min_discount
    )


def past_offer_uplift(
    spark: SparkSession, data_dir: str, *, days: int = 150, marts_dir: str | None = None
) -> DataFrame:
    """Train an uplift model on the web shop's randomised campaigns and evaluate it on the last `days` days."""
    marts = open_marts(spark, data_dir, marts_dir)
    tables = marts.tables
    return estimate_experiment_uplift(
        tables["past_offers"],
        tables["web_orders"],
        marts.history,
        subtract_days(tables.now, days),
    )


def card_misuse_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 6
) -> DataFrame:
    """Score cards for staff, shared or fraudulent use, so `exclude_cards` can remove them from segments and offers."""
    tables = open_tables(spark, data_dir)
    return compute_misuse_scores(
        tables.cards, tables.card_transactions, tables.checks, threshold
    )


def card_audit_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's misuse probability from completed audits, to prioritise future audits."""
    tables = open_tables(spark, data_dir)
    return calibrate_misuse_scores(
        card_misuse_scores(spark, data_dir), tables["card_audits"], tables.now
    )
