"""Exact and approximate reports on stores, cohorts, baskets and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.marts import open_marts
from tillwise.operators import baskets, estimates
from tillwise.operators.audits import aggregate_store_sales
from tillwise.operators.identity import resolve_identities
from tillwise.operators.reports import (
    assign_abc_classes,
    compute_cohort_retention,
    summarize_monthly_margins,
)
from tillwise.operators.segments import CUSTOMER_COLUMNS, segment_customers
from tillwise.plans.staging import stage
from tillwise.sources.tables import open_tables
from tillwise.sources.warehouse import Warehouse


def store_group_margin_report(
    spark: SparkSession, data_dir: str, *, marts_dir: str | None = None
) -> DataFrame:
    """Report monthly revenue, margin, transactions and customers by store and group, with subtotals."""
    marts = open_marts(spark, data_dir, marts_dir)
    return summarize_monthly_margins(marts.history, marts.hot_customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend in subsequent months for each monthly cohort of new customers."""
    return compute_cohort_retention(open_marts(spark, data_dir).visits)


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's products as A, B or C by their share of its revenue."""
    tables = open_tables(spark, data_dir)
    return assign_abc_classes(
        stage(
            aggregate_store_sales(tables.card_transactions, tables.checks),
            "store-sales",
        )
    )


def basket_sku_rules(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Mine association rules between products, with confidence and lift, to support cross-selling."""
    return baskets.compute_association_rules(
        open_tables(spark, data_dir).checks, min_baskets
    )


def sku_copurchase_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 5,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on the co-purchase graph to find anchor products for cross-selling."""
    return baskets.compute_sku_pagerank(
        open_tables(spark, data_dir).checks, min_baskets, steps, damping
    )


def frequent_group_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    min_baskets: int = 10,
) -> DataFrame:
    """Find all frequent itemsets of product groups in receipts, as candidates for bundles."""
    tables = open_tables(spark, data_dir)
    return baskets.find_frequent_itemsets(
        tables.checks, tables.product_matrix, min_support, min_baskets
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to a person or household by transitively matching emails and phone numbers."""
    return resolve_identities(open_tables(spark, data_dir).personal_data)


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using a single sketch, allowing small errors near the rank thresholds."""
    marts = open_marts(spark, data_dir)
    segments = segment_customers(
        stage(marts.customer_metrics, "customer-metrics"), marts.tables.now, exact=False
    )
    return segments.select(CUSTOMER_COLUMNS).drop(
        "customer_inactive_period", "customer_churn_rate", "customer_primary_store"
    )


def approx_group_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each group's distinct buyers per month, quarter and year.

    The monthly sketches are stored as `group_buyer_sketches` and can be merged to cover any longer period.
    """
    marts = open_marts(spark, data_dir)
    sketches = estimates.build_monthly_buyer_sketches(
        marts.visits, marts.tables.checks, marts.tables.product_matrix
    )
    return estimates.estimate_reach_from_sketches(
        Warehouse(spark, output_dir).replace("group_buyer_sketches", sketches)
    )


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt totals per store and month, to set realistic targets."""
    return estimates.estimate_check_quantiles(
        open_tables(spark, data_dir).card_transactions
    )


def approx_top_skus(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.004
) -> DataFrame:
    """Find heavy-hitter products (roughly `min_share` or more of all line items), with estimated counts."""
    return estimates.find_heavy_hitter_skus(
        open_tables(spark, data_dir).checks, min_share
    )
