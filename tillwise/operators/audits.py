"""Data quality checks for receipt and price list issues that constraints do not catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillwise.functions.numbers import money_or_zero, sum_money
from tillwise.plans.skew import lookup_join
from tillwise.schema import STORE_SKU


def find_receipt_problems(transactions: DataFrame, checks: DataFrame) -> DataFrame:
    """Reconcile receipt headers with their lines and return the first problem found for each invalid receipt."""
    imbalance = col("sku_summ_paid") + col("sku_discount") - col("sku_summ")
    line_totals = checks.groupBy("transaction_id").agg(
        count("*").alias("line_count"),
        sum_money("sku_summ").alias("lines_summ"),
        bool_or(imbalance.isNull()).alias("incomplete"),
        bool_or(imbalance != 0).alias("unbalanced"),
    )
    headers = transactions.select(
        "transaction_id", "transaction_summ", lit(True).alias("has_header")
    )
    problem = (
        when(col("has_header").isNull(), "no_header")
        .when(col("line_count").isNull(), "no_lines")
        .when(col("transaction_summ").isNull() | col("incomplete"), "missing_amount")
        .when(col("transaction_summ") != col("lines_summ"), "total_differs")
        .when(col("unbalanced"), "line_unbalanced")
    )
    return (
        headers.join(line_totals, "transaction_id", "full")
        .select(
            "transaction_id",
            problem.alias("problem"),
            "transaction_summ",
            "line_count",
            "lines_summ",
        )
        .filter(col("problem").isNotNull())
        .fillna({"line_count": 0})
    )


def aggregate_store_sales(transactions: DataFrame, checks: DataFrame) -> DataFrame:
    """Aggregate lines sold and amount paid per store and SKU. Lines without a header get a null store."""
    return (
        lookup_join(checks, transactions, "transaction_id")
        .groupBy(*STORE_SKU)
        .agg(
            count("*").alias("lines_sold"),
            sum_money("sku_summ_paid").alias("summ_paid"),
        )
    )


def find_price_problems(prices: DataFrame, sales: DataFrame) -> DataFrame:
    """Find missing, duplicate, conflicting and below-cost prices, with affected sales from `aggregate_store_sales`."""
    price_stats = prices.groupBy(*STORE_SKU).agg(
        count("*").alias("price_rows"),
        (
            _has_multiple_values("sku_purchase_price")
            | _has_multiple_values("sku_retail_price")
        ).alias("conflicting"),
        F.min(col("sku_retail_price") - col("sku_purchase_price")).alias("margin"),
    )
    problem = (
        when(col("price_rows").isNull(), "unlisted")
        .when(col("conflicting"), "conflicting")
        .when(col("price_rows") > 1, "repeated")
        .when(col("margin").isNull(), "missing_price")
        .when(col("margin") < 0, "below_cost")
    )
    return (
        price_stats.join(sales, STORE_SKU, "full")
        .select(
            *STORE_SKU,
            problem.alias("problem"),
            "price_rows",
            "lines_sold",
            money_or_zero("summ_paid").alias("summ_paid"),
        )
        .filter(col("problem").isNotNull())
        .fillna({"price_rows": 0, "lines_sold": 0})
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that checks for multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
