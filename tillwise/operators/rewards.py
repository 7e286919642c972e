"""Reward selection: the product group and discount to offer each customer."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillwise.functions.numbers import discount_depth, exceeds_with_tolerance
from tillwise.operators.history import CUSTOMER_GROUP_KEY


class RewardRules(NamedTuple):
    """Eligibility rules for offering a product group as a reward.

    A group's churn rate must not exceed `churn_limit`, its discount share must be below `share_limit`, and
    the discount may use up to `margin_share` percent of its margin per transaction.
    """

    churn_limit: float
    share_limit: float
    margin_share: float

    def share_in_percent(self) -> RewardRules:
        """Return a copy of the rules with `share_limit` converted from a percentage to a ratio."""
        return self._replace(share_limit=self.share_limit / 100)


def compute_discount_limits(groups: DataFrame, margin_share: float) -> DataFrame:
    """Return the required reward discount and the maximum the margin allows, per customer and group."""
    return groups.select(
        *CUSTOMER_GROUP_KEY,
        "purchase_count",
        _max_discount(margin_share).alias("max_discount"),
        _required_discount().alias("discount_depth"),
    )


def select_best_groups(
    customers: DataFrame,
    groups: DataFrame,
    churn_limit: float,
    share_limit: float,
    excluded_group_ids: Sequence[int] | None,
) -> DataFrame:
    """Return each customer's highest-affinity group that is within the limits and not excluded, or null if none."""
    eligible_groups = groups.filter(
        _is_within_limits(churn_limit, share_limit)
        & ~col("group_id").isin(list(excluded_group_ids or ()))
    )
    return _select_top_group_per_customer(
        customers, eligible_groups, "group_affinity_index"
    )


def get_reward_candidates(groups: DataFrame, rules: RewardRules) -> DataFrame:
    """Return the customer-group pairs that satisfy the rules, with their affinity and discount percentage."""
    return groups.filter(_is_reward_candidate(rules)).select(
        *CUSTOMER_GROUP_KEY,
        "group_affinity_index",
        _required_discount().alias("offer_discount_depth"),
    )


def choose_rewards(
    customers: DataFrame, groups: DataFrame, rules: RewardRules
) -> DataFrame:
    """Return each customer's highest-affinity candidate group and its discount; both are null if there is none."""
    return _select_top_group_per_customer(
        customers, get_reward_candidates(groups, rules), "offer_discount_depth"
    )


def build_churn_report(
    customers: DataFrame, groups: DataFrame, rules: RewardRules
) -> DataFrame:
    """Report each customer's churn, segment, number of groups above the churn limit, and best eligible reward."""
    candidate = when(
        _is_reward_candidate(rules),
        struct(*affinity_order(), _required_discount().alias("depth")),
    )
    lapsed_count = count_if(col("group_churn_rate") > rules.churn_limit)
    per_customer = groups.groupBy("customer_id").agg(
        lapsed_count.alias("lapsed"), F.min(candidate).alias("reward")
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_inactive_period",
        "customer_churn_rate",
        "customer_segment",
        coalesce("lapsed", lit(0)).alias("lapsed_groups"),
        col("reward.group_id").alias("reward_group_id"),
        col("reward.depth").alias("offer_discount_depth"),
    )


def compare_reward_rules(
    customers: DataFrame, groups: DataFrame, rule_sets: Sequence[RewardRules]
) -> DataFrame:
    """Compute reward coverage and discount depth for each rule set in a single pass over the groups."""
    candidate = struct(*affinity_order(), _required_discount().alias("depth"))
    aggregations, summaries = [], []
    for index, rules in enumerate(rule_sets):
        reward_column = f"reward_{index}"
        first_choice_column = f"wish_{index}"
        aggregations += [
            F.min(when(_is_reward_candidate(rules), candidate)).alias(reward_column),
            F.min(
                when(_is_within_limits(rules.churn_limit, rules.share_limit), candidate)
            ).alias(first_choice_column),
        ]
        summaries.append(
            _aggregate_reward_coverage(
                rules, col(reward_column), col(first_choice_column)
            )
        )
    customer_rewards = customers.select("customer_id").join(
        groups.groupBy("customer_id").agg(*aggregations), "customer_id", "left"
    )
    return customer_rewards.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def affinity_order() -> list[Column]:
    """Return sort keys for a customer's groups: affinity descending, then group id ascending."""
    return [-col("group_affinity_index"), col("group_id")]


def _aggregate_reward_coverage(
    rules: RewardRules, reward: Column, first_choice: Column
) -> Column:
    return struct(
        *(lit(value).alias(name) for name, value in rules._asdict().items()),
        count("*").alias("customer_count"),
        count(reward).alias("rewarded_count"),
        count_if(reward["depth"] == 0).alias("zero_depth_count"),
        count_if(reward["group_id"] != first_choice["group_id"]).alias(
            "fallback_count"
        ),
        avg(reward["depth"]).alias("mean_depth"),
    )


def _select_top_group_per_customer(
    customers: DataFrame, candidates: DataFrame, value_column: str
) -> DataFrame:
    top_groups = candidates.groupBy("customer_id").agg(
        F.min(struct(*affinity_order(), value_column)).alias("best")
    )
    return customers.join(top_groups, "customer_id", "left").select(
        *customers.columns, "best.group_id", f"best.{value_column}"
    )


def _is_within_limits(churn_limit: float, share_limit: float) -> Column:
    return (col("group_churn_rate") <= churn_limit) & (
        col("group_discount_share") < share_limit
    )


def _is_reward_candidate(rules: RewardRules) -> Column:
    return _is_within_limits(
        rules.churn_limit, rules.share_limit
    ) & exceeds_with_tolerance(_max_discount(rules.margin_share), _required_discount())


def _required_discount() -> Column:
    return discount_depth(col("group_min_discount"))


def _max_discount(margin_share: float) -> Column:
    return col("group_margin") * margin_share / (col("purchase_count") * 100)
