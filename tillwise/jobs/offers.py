"""Reward and personalised offer jobs. If `marts_dir` is set, marts are read from it instead of being recomputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.marts import Marts, open_marts
from tillwise.offers import (
    COUNT_CHECK_CAMPAIGN,
    CROSS_SELL_CAMPAIGN,
    PERIOD_CHECK_CAMPAIGN,
    STANDARD_REWARD_RULES,
    VISIT_CAMPAIGN,
    CheckCampaign,
    CrossSellCampaign,
    VisitCampaign,
    with_named_rewards,
    with_rewards,
)
from tillwise.operators import cross_sell
from tillwise.operators.cross_sell import CrossSellRules
from tillwise.operators.history import CUSTOMER_GROUP_KEY
from tillwise.operators.rewards import (
    RewardRules,
    select_best_groups,
    compute_discount_limits,
)
from tillwise.operators.targets import (
    CheckGoal,
    VisitGoal,
    get_date_bounds,
    compute_target_checks,
    compute_target_visit_counts,
)
from tillwise.plans.frames import union_all
from tillwise.schema import MONEY_TOTAL
from tillwise.sources.tables import open_tables


def reward_discount_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    margin_share: float = 30,
    marts_dir: str | None = None,
) -> DataFrame:
    """Return the required reward discount and the maximum the margin allows, per customer and group."""
    return compute_discount_limits(
        open_marts(spark, data_dir, marts_dir).groups, margin_share
    )


def reward_best_group(
    spark: SparkSession,
    data_dir: str,
    *,
    churn_limit: float = 1500,
    share_limit: float = 99,
    banned_groups: Sequence[int] | None = (1, 2, 7),
    marts_dir: str | None = None,
) -> DataFrame:
    """Select each customer's highest-affinity eligible group, excluding `banned_groups` and ignoring margins."""
    marts = open_marts(spark, data_dir, marts_dir)
    return select_best_groups(
        marts.customer_ids, marts.groups, churn_limit, share_limit, banned_groups
    )


def reward_determination(
    spark: SparkSession,
    data_dir: str,
    *,
    reward: RewardRules = STANDARD_REWARD_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Select each customer's reward: the highest-affinity group whose margin covers the discount."""
    marts = open_marts(spark, data_dir, marts_dir)
    return with_rewards(marts.customer_ids, marts, reward)


def reward_determination_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    reward: RewardRules = STANDARD_REWARD_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Select each customer's reward using the corrected metrics, treating the share limit as a percentage."""
    marts = open_marts(spark, data_dir, marts_dir)
    return with_rewards(marts.customer_ids, marts, reward, corrected=True)


def transaction_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last transaction dates, which bound any campaign's base period."""
    return get_date_bounds(open_tables(spark, data_dir).card_transactions)


def target_check(
    spark: SparkSession,
    data_dir: str,
    *,
    goal: CheckGoal = PERIOD_CHECK_CAMPAIGN.goal,
    corrected: bool = False,
) -> DataFrame:
    """Compute each customer's target average check using the goal's method, ordered by customer ID."""
    tables = open_tables(spark, data_dir)
    targets = compute_target_checks(
        tables.card_transactions, tables.counted_cards, goal, corrected=corrected
    )
    return targets.orderBy("customer_id")


def target_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    goal: VisitGoal = VISIT_CAMPAIGN.goal,
    marts_dir: str | None = None,
) -> DataFrame:
    """Compute each customer's target visit count for a campaign."""
    return compute_target_visit_counts(
        open_marts(spark, data_dir, marts_dir).customer_metrics, goal
    )


def offers_average_check(
    spark: SparkSession,
    data_dir: str,
    *,
    goal: CheckGoal = PERIOD_CHECK_CAMPAIGN.goal,
    reward: RewardRules = PERIOD_CHECK_CAMPAIGN.reward,
    corrected: bool = False,
    marts_dir: str | None = None,
) -> DataFrame:
    """Generate offers to raise the average check. The goal's method sets the target (period-based by default)."""
    return CheckCampaign(goal, reward, corrected).offers(
        open_marts(spark, data_dir, marts_dir)
    )


def offers_average_check_by_count(
    spark: SparkSession, data_dir: str, *, marts_dir: str | None = None
) -> DataFrame:
    """Run `offers_average_check` with the standard goal for method 2, which uses the latest transactions chain-wide."""
    return offers_average_check(
        spark, data_dir, **COUNT_CHECK_CAMPAIGN._asdict(), marts_dir=marts_dir
    )


def offers_average_check_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    period_goal: CheckGoal = PERIOD_CHECK_CAMPAIGN.goal,
    count_goal: CheckGoal = COUNT_CHECK_CAMPAIGN.goal,
    reward: RewardRules = STANDARD_REWARD_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Generate corrected average-check offers both by period (full days) and by transaction count (per customer)."""
    marts = open_marts(spark, data_dir, marts_dir)

    def compute_targets(goal: CheckGoal) -> DataFrame:
        targets = compute_target_checks(
            marts.tables.card_transactions,
            marts.tables.counted_cards,
            goal,
            corrected=True,
        )
        return targets.select(lit(goal.method).alias("check_method"), "*")

    return with_named_rewards(
        union_all(map(compute_targets, (period_goal, count_goal))),
        marts,
        reward,
        corrected=True,
    )


def offers_visit_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    goal: VisitGoal = VISIT_CAMPAIGN.goal,
    reward: RewardRules = VISIT_CAMPAIGN.reward,
    corrected: bool = False,
    marts_dir: str | None = None,
) -> DataFrame:
    """Generate offers to increase visit frequency during a campaign period."""
    return VisitCampaign(goal, reward, corrected).offers(
        open_marts(spark, data_dir, marts_dir)
    )


def offers_visit_frequency_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    goal: VisitGoal = VISIT_CAMPAIGN.goal,
    reward: RewardRules = VISIT_CAMPAIGN.reward,
    marts_dir: str | None = None,
) -> DataFrame:
    """Generate visit offers with rewards based on the corrected metrics, treating the share limit as a percentage."""
    return offers_visit_frequency(
        spark, data_dir, goal=goal, reward=reward, corrected=True, marts_dir=marts_dir
    )


def offers_cross_sell(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CrossSellRules = CROSS_SELL_CAMPAIGN.rules,
    marts_dir: str | None = None,
) -> DataFrame:
    """Offer high-margin products from the top groups chain-wide, with the discount as a fraction."""
    return CrossSellCampaign(rules).offers(open_marts(spark, data_dir, marts_dir))


def offers_cross_sell_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CrossSellRules = CROSS_SELL_CAMPAIGN.rules,
    marts_dir: str | None = None,
) -> DataFrame:
    """Offer high-margin products from each customer's own groups and store, with the discount as a percentage."""
    return CrossSellCampaign(rules, corrected=True).offers(
        open_marts(spark, data_dir, marts_dir)
    )


def cross_sell_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CrossSellRules = CROSS_SELL_CAMPAIGN.rules,
    marts_dir: str | None = None,
) -> DataFrame:
    """Assign the chain's top stable groups to every customer (cross-sell step 1)."""
    marts = open_marts(spark, data_dir, marts_dir)
    return cross_sell.assign_groups(
        marts.customer_ids, cross_sell.find_top_chain_groups(marts.groups, rules)
    )


def cross_sell_best_sku(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CrossSellRules = CROSS_SELL_CAMPAIGN.rules,
    marts_dir: str | None = None,
) -> DataFrame:
    """Select each group's highest-margin SKU in the customer's primary store (cross-sell step 2)."""
    marts = open_marts(spark, data_dir, marts_dir)
    best_skus = _get_best_margin_skus(
        marts, cross_sell.find_top_chain_groups(marts.groups, rules)
    )
    return best_skus.select(
        *CUSTOMER_GROUP_KEY, "sku_id", col("sku_margin").cast(MONEY_TOTAL)
    )


def cross_sell_sku_share(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: CrossSellRules = CROSS_SELL_CAMPAIGN.rules,
    marts_dir: str | None = None,
) -> DataFrame:
    """Filter to previously purchased SKUs within the SKU share limit (cross-sell step 3)."""
    marts = open_marts(spark, data_dir, marts_dir)
    history = marts.history_table
    group_ids = cross_sell.find_top_chain_groups(marts.groups, rules)
    best_skus = _get_best_margin_skus(marts, group_ids)
    eligible_skus = cross_sell.filter_previously_bought(
        best_skus, group_ids, history, marts.tables.checks, rules.sku_share_limit
    )
    return eligible_skus.select(
        *CUSTOMER_GROUP_KEY, "sku_id", "sku_lines", "all_lines", "sku_share"
    )


def _get_best_margin_skus(marts: Marts, group_ids: list[int]) -> DataFrame:
    tables = marts.tables
    prices = tables.trade_points
    products = tables.product_matrix
    return cross_sell.find_best_margin_skus(
        marts.customer_metrics, prices, products, group_ids, marts.hot_stores
    )
