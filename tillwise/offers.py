"""Build the three types of personalised offer from the marts.

With `corrected=True`, offers use the corrected group measures and interpret share limits as percentages.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillwise.marts import Marts
from tillwise.operators import cross_sell
from tillwise.operators.cross_sell import CrossSellRules
from tillwise.operators.history import CUSTOMER_GROUP_KEY
from tillwise.operators.rewards import RewardRules, choose_rewards
from tillwise.operators.targets import (
    METHOD_BY_COUNT,
    METHOD_BY_PERIOD,
    CheckGoal,
    VisitGoal,
    compute_target_checks,
    compute_target_visit_counts,
)
from tillwise.plans.staging import stage

STANDARD_REWARD_RULES = RewardRules(churn_limit=3, share_limit=70, margin_share=30)


class CheckCampaign(NamedTuple):
    """Campaign that rewards a check above the customer's average."""

    goal: CheckGoal
    reward: RewardRules
    corrected: bool = False

    def offers(self, marts: Marts) -> DataFrame:
        tables = marts.tables
        targets = compute_target_checks(
            tables.card_transactions,
            tables.counted_cards,
            self.goal,
            corrected=self.corrected,
        )
        if self.goal.method == METHOD_BY_COUNT and not self.corrected:
            targets = stage(targets, "targets")
            marts = marts.of_customers(targets)
        return with_named_rewards(targets, marts, self.reward, corrected=self.corrected)


class VisitCampaign(NamedTuple):
    """Campaign that rewards increased visit frequency within a period."""

    goal: VisitGoal
    reward: RewardRules
    corrected: bool = False

    def offers(self, marts: Marts) -> DataFrame:
        targets = compute_target_visit_counts(marts.customer_metrics, self.goal)
        return with_named_rewards(targets, marts, self.reward, corrected=self.corrected)


class CrossSellCampaign(NamedTuple):
    """Campaign that offers a discount on a high-margin product."""

    rules: CrossSellRules
    corrected: bool = False

    def offers(self, marts: Marts) -> DataFrame:
        tables, rules = marts.tables, self.rules
        customers = marts.customer_metrics
        history = marts.history_table
        prices = tables.trade_points
        products = tables.product_matrix
        if self.corrected:
            groups = marts.corrected_groups
            return cross_sell.build_personal_offers(
                customers, groups, history, tables.checks, prices, products, rules
            )
        measures = [
            "group_affinity_index",
            "group_churn_rate",
            "group_stability_rate",
            "group_min_discount",
        ]
        groups = stage(marts.groups.select(*CUSTOMER_GROUP_KEY, *measures), "groups")
        group_ids = cross_sell.find_top_chain_groups(groups, rules)
        candidates = cross_sell.find_best_margin_skus(
            customers, prices, products, group_ids, marts.hot_stores
        )
        candidates = cross_sell.filter_previously_bought(
            candidates, group_ids, history, tables.checks, rules.sku_share_limit
        )
        return cross_sell.price_offers(
            candidates, groups, prices, products, rules.margin_share, marts.hot_stores
        )


Campaign = CheckCampaign | VisitCampaign | CrossSellCampaign

# Default campaigns, used when a job is given no other parameters.
PERIOD_CHECK_CAMPAIGN = CheckCampaign(
    CheckGoal(METHOD_BY_PERIOD, coefficient=1.5, period="05.02.2021 21.04.2022"),
    RewardRules(churn_limit=4, share_limit=61, margin_share=25),
)
COUNT_CHECK_CAMPAIGN = CheckCampaign(
    CheckGoal(METHOD_BY_COUNT, coefficient=1.15, transactions=100),
    STANDARD_REWARD_RULES,
)
VISIT_CAMPAIGN = VisitCampaign(
    VisitGoal(date(2022, 9, 1), date(2022, 9, 30), added_visits=3),
    RewardRules(churn_limit=1500, share_limit=99, margin_share=15),
)
CROSS_SELL_CAMPAIGN = CrossSellCampaign(
    CrossSellRules(
        group_count=3,
        churn_limit=1500,
        stability_limit=1,
        sku_share_limit=150,
        margin_share=150,
    )
)


def with_rewards(
    customers: DataFrame, marts: Marts, rules: RewardRules, *, corrected: bool = False
) -> DataFrame:
    """Add each customer's reward as `group_id` and `offer_discount_depth`, both null if there is none."""
    if corrected:
        return choose_rewards(
            customers, marts.corrected_groups, rules.share_in_percent()
        )
    return choose_rewards(customers, marts.groups, rules)


def with_named_rewards(
    targets: DataFrame, marts: Marts, rules: RewardRules, *, corrected: bool = False
) -> DataFrame:
    """Turn targets into offers by adding the reward's `group_name` and `offer_discount_depth`."""
    offers = with_rewards(targets, marts, rules, corrected=corrected).join(
        marts.tables.sku_group, "group_id", "left"
    )
    return offers.select(*targets.columns, "group_name", "offer_discount_depth")


def filter_redeemable_offers(offers: DataFrame, target_column: str) -> DataFrame:
    """Keep the offers that can be sent out: those with a non-null `target_column` and a reward."""
    return offers.dropna(subset=[target_column, "offer_discount_depth"])


def to_common_offer_schema(offers: DataFrame) -> DataFrame:
    """Normalise rewards or offers of any type to a common schema, filling missing columns with null."""

    def resolve_column(name: str, data_type: str, *source_columns: str) -> Column:
        available_columns = [
            col(column) for column in source_columns if column in offers.columns
        ]
        return (
            (available_columns[0] if available_columns else lit(None))
            .cast(data_type)
            .alias(name)
        )

    return offers.select(
        "customer_id",
        resolve_column("group_id", "long", "group_id"),
        resolve_column(
            "target_value",
            "double",
            "required_check_measure",
            "required_transactions_count",
        ),
        resolve_column("item_name", "string", "group_name", "sku_name"),
        "offer_discount_depth",
    )
