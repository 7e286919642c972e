"""Cross-sell offers: high-margin SKUs from high-affinity groups, at a discount covered by the margin."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    struct,
    when,
)

from tillwise.functions.numbers import (
    discount_depth,
    exceeds_with_tolerance,
    safe_divide,
)
from tillwise.operators.history import CUSTOMER_GROUP_KEY
from tillwise.operators.rewards import affinity_order
from tillwise.plans.ordered import top_n_per_key
from tillwise.plans.skew import HotKeys, skew_join
from tillwise.plans.staging import stage

_STORE_KEY = "transaction_store_id"


class CrossSellRules(NamedTuple):
    """Eligibility thresholds for cross-sell offers.

    Up to `group_count` groups are selected from those whose churn rate is at most `churn_limit` and whose
    stability rate is below `stability_limit`. The SKU's share of the customer's purchases must be
    below `sku_share_limit`, and `margin_share` times its relative margin must cover the discount.
    """

    group_count: int
    churn_limit: float
    stability_limit: float
    sku_share_limit: float
    margin_share: float


def find_top_chain_groups(groups: DataFrame, rules: CrossSellRules) -> list[int]:
    """Return group IDs of the chain's top `group_count` stable customer-group pairs by affinity. IDs may repeat."""
    ranked_pairs = groups.filter(_is_stable_pair(rules)).orderBy(
        desc("group_affinity_index"), *CUSTOMER_GROUP_KEY
    )
    return [
        row.group_id for row in ranked_pairs.select("group_id").take(rules.group_count)
    ]


def assign_groups(customers: DataFrame, group_ids: list[int]) -> DataFrame:
    """Assign the same ranked groups to every customer."""
    exploded = customers.select(
        "customer_id", posexplode(lit(group_ids).cast("array<bigint>"))
    )
    return exploded.select(
        "customer_id",
        (col("pos") + 1).alias("group_rank"),
        col("col").alias("group_id"),
    )


def find_best_margin_skus(
    customers: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    group_ids: list[int],
    hot_stores: HotKeys,
) -> DataFrame:
    """Find the highest margin in each customer's primary store for each given group, and a SKU with that margin.

    The SKU is the group's highest `sku_id` with that margin in any store. It is selected once
    per store and group before the join to customers.
    """
    margins = _compute_listed_margins(prices, products).filter(
        col("group_id").isin(group_ids)
    )
    max_margins = margins.groupBy(_STORE_KEY, "group_id").agg(
        F.max("sku_margin").alias("sku_margin")
    )
    skus_by_margin = margins.groupBy("group_id", "sku_margin").agg(
        F.max("sku_id").alias("sku_id")
    )
    best_skus = max_margins.join(skus_by_margin, ["group_id", "sku_margin"])
    return skew_join(
        _select_primary_stores(customers),
        best_skus,
        _STORE_KEY,
        "customer_id",
        hot=hot_stores,
    )


def filter_previously_bought(
    candidates: DataFrame,
    group_ids: list[int],
    history: DataFrame,
    checks: DataFrame,
    sku_share_limit: float,
) -> DataFrame:
    """Keep candidate SKUs that appear on the customer's receipts for the group with a share below the limit.

    The share is computed over all lines of those receipts and rounded down to 0 or 100. History is read only
    for the candidates' `group_ids`, and line counts are pre-aggregated per receipt before the shuffle.
    """
    receipts = _join_group_receipts(
        candidates, history.filter(col("group_id").isin(group_ids)), checks, "left"
    )
    sku_shares = (
        receipts.join(checks.groupBy("transaction_id").count(), "transaction_id")
        .groupBy(*CUSTOMER_GROUP_KEY, _STORE_KEY, "sku_id")
        .agg(F.sum("sku_lines").alias("sku_lines"), F.sum("count").alias("all_lines"))
        .withColumn(
            "sku_share", when(col("sku_lines") == col("all_lines"), 100).otherwise(0)
        )
    )
    return sku_shares.filter(
        (col("sku_lines") > 0) & (col("sku_share") < sku_share_limit)
    )


def price_offers(
    candidates: DataFrame,
    groups: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    margin_share: float,
    hot_stores: HotKeys,
) -> DataFrame:
    """Return one offer per candidate and primary-store price row whose margin covers the discount.

    The discount is expressed as a fraction. `hot_stores` lists the skewed store keys.
    """
    return (
        skew_join(
            candidates.join(groups, CUSTOMER_GROUP_KEY),
            prices,
            ["sku_id", _STORE_KEY],
            "customer_id",
            hot=hot_stores,
        )
        .withColumn(
            "offer_discount_depth", discount_depth(col("group_min_discount")) / 100
        )
        .filter(_is_discount_affordable(margin_share))
        .join(products.select("sku_id", "sku_name"), "sku_id")
        .select("customer_id", "sku_name", "offer_discount_depth")
    )


def build_personal_offers(
    customers: DataFrame,
    groups: DataFrame,
    history: DataFrame,
    checks: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    rules: CrossSellRules,
) -> DataFrame:
    """Build offers from each customer's top groups and primary store. Shares and discount depths are percentages."""
    top_groups = top_n_per_key(
        groups.filter(_is_stable_pair(rules)),
        "customer_id",
        affinity_order(),
        rules.group_count,
        "group_rank",
    )
    best_listing = F.max(
        struct("sku_margin", "sku_id", "sku_retail_price", "sku_purchase_price")
    )
    best_skus = (
        _compute_listed_margins(prices, products)
        .groupBy(_STORE_KEY, "group_id")
        .agg(best_listing.alias("best"))
    )
    candidates = (
        top_groups.join(_select_primary_stores(customers), "customer_id")
        .join(
            stage(best_skus.select(_STORE_KEY, "group_id", "best.*"), "best-listings"),
            [_STORE_KEY, "group_id"],
        )
        .withColumn("offer_discount_depth", discount_depth(col("group_min_discount")))
        .filter(_is_discount_affordable(rules.margin_share))
        .select(*CUSTOMER_GROUP_KEY, "sku_id", "purchase_count", "offer_discount_depth")
    )
    return (
        _join_group_receipts(candidates, history, checks, "inner")
        .groupBy(
            *CUSTOMER_GROUP_KEY, "sku_id", "purchase_count", "offer_discount_depth"
        )
        .agg(
            (count_distinct("transaction_id") * 100 / col("purchase_count")).alias(
                "sku_share"
            )
        )
        .filter(col("sku_share") < rules.sku_share_limit)
        .join(products.select("sku_id", "sku_name"), "sku_id")
        .select(
            *CUSTOMER_GROUP_KEY,
            "sku_id",
            "sku_name",
            "sku_share",
            "offer_discount_depth",
        )
    )


def _join_group_receipts(
    candidates: DataFrame, history: DataFrame, checks: DataFrame, how: str
) -> DataFrame:
    """Join each candidate to the customer's receipts for its group, adding the SKU's line count as `sku_lines`."""
    candidates = stage(candidates, "picks")
    receipts = skew_join(
        history.select(*CUSTOMER_GROUP_KEY, "transaction_id"),
        candidates,
        ["group_id", "customer_id"],
        "transaction_id",
    )
    candidate_lines = checks.join(
        stage(candidates.select("sku_id").distinct(), "picked-skus"),
        "sku_id",
        "left_semi",
    )
    sku_line_counts = candidate_lines.groupBy("transaction_id", "sku_id").agg(
        count("*").alias("sku_lines")
    )
    return receipts.join(sku_line_counts, ["transaction_id", "sku_id"], how)


def _is_stable_pair(rules: CrossSellRules) -> Column:
    return (col("group_churn_rate") <= rules.churn_limit) & (
        col("group_stability_rate") < rules.stability_limit
    )


def _select_primary_stores(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", col("customer_primary_store").alias(_STORE_KEY)
    )


def _unit_margin() -> Column:
    return col("sku_retail_price") - col("sku_purchase_price")


def _compute_listed_margins(prices: DataFrame, products: DataFrame) -> DataFrame:
    product_prices = prices.join(products.select("sku_id", "group_id"), "sku_id")
    return product_prices.withColumn("sku_margin", _unit_margin()).filter(
        col("sku_margin").isNotNull()
    )


def _is_discount_affordable(margin_share: float) -> Column:
    return ~exceeds_with_tolerance(
        col("offer_discount_depth"),
        margin_share * safe_divide(_unit_margin(), col("sku_retail_price")),
    )
