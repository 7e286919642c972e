"""Around a campaign: its parameters, quotas, control group and mailing list, and afterwards its effect."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.functions.delimited import NULL_TOKEN, QUOTE
from tillwise.functions.times import is_in_date_range
from tillwise.marts import open_marts
from tillwise.offers import (
    PERIOD_CHECK_CAMPAIGN,
    STANDARD_REWARD_RULES,
    VISIT_CAMPAIGN,
    filter_redeemable_offers,
    with_named_rewards,
    with_rewards,
)
from tillwise.operators.campaigns import (
    allocate_with_quota,
    build_contact_list,
    assign_control_group,
    compute_lift_by_segment,
    evaluate_offer_outcomes,
    build_customer_profiles,
)
from tillwise.operators.feed import sales_between
from tillwise.operators.history import build_customer_visits
from tillwise.operators.rewards import (
    RewardRules,
    choose_rewards,
    compare_reward_rules,
    get_reward_candidates,
)
from tillwise.operators.targets import VisitGoal, required_visits
from tillwise.plans.staging import stage, staging_scope
from tillwise.sources.tables import open_tables
from tillwise.sources.warehouse import Warehouse

_ASSIGNMENT_TABLE = "campaign_assignment"

REWARD_SWEEP_RULES = (
    STANDARD_REWARD_RULES,
    PERIOD_CHECK_CAMPAIGN.reward,
    VISIT_CAMPAIGN.reward,
    RewardRules(churn_limit=1, share_limit=50, margin_share=10),
)


def reward_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    rewards: Sequence[RewardRules] = REWARD_SWEEP_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Compare reward reach and discount depth across several rule sets before launching a campaign."""
    marts = open_marts(spark, data_dir, marts_dir)
    return compare_reward_rules(marts.customer_ids, marts.groups, rewards)


def reward_allocation_with_quotas(
    spark: SparkSession,
    data_dir: str,
    *,
    quota_share: float = 0.02,
    reward: RewardRules = STANDARD_REWARD_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Allocate rewards by descending affinity, capping each product group at `quota_share` of the customers."""
    marts = open_marts(spark, data_dir, marts_dir)
    customers = stage(marts.customer_ids, "customers")
    quota = math.ceil(Fraction(str(quota_share)) * customers.count())
    return customers.join(
        allocate_with_quota(get_reward_candidates(marts.groups, reward), quota),
        "customer_id",
        "left",
    )


def campaign_control_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    control_share: float = 0.1,
    seed: int = 1,
    reward: RewardRules = STANDARD_REWARD_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Hold out a repeatable random share of each segment's rewarded customers as the control group."""
    marts = open_marts(spark, data_dir, marts_dir)
    eligible_customers = marts.customers.join(
        get_reward_candidates(marts.groups, reward), "customer_id", "left_semi"
    )
    return assign_control_group(eligible_customers, control_share, seed)


def campaign_contact_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    goal: VisitGoal = VISIT_CAMPAIGN.goal,
    reward: RewardRules = VISIT_CAMPAIGN.reward,
    control_share: float = 0,
    seed: int = 1,
    marts_dir: str | None = None,
) -> DataFrame:
    """Write the visit campaign's mailing list to `<output_dir>/contact_list.csv`, with one folder per channel.

    With `control_share`, that share of each segment is left off the list, and `campaign_assignment` records who
    was offered what and who was held out. The assignment is drawn once per set of parameters: writing the list
    again gives the same list, however the tables have changed.
    """
    marts = open_marts(spark, data_dir, marts_dir)
    warehouse = Warehouse(spark, output_dir)

    def build_contacts(customers: DataFrame) -> DataFrame:
        targets = customers.select(
            "customer_id", "customer_primary_store", required_visits(goal)
        )
        offers = filter_redeemable_offers(
            with_named_rewards(targets, marts, reward), "required_transactions_count"
        )
        return stage(build_contact_list(offers, marts.tables.personal_data), "contacts")

    def build_assignment() -> DataFrame:
        customers = marts.customers
        contacts = build_contacts(customers)
        control_split = assign_control_group(
            customers.join(contacts, "customer_id", "left_semi"), control_share, seed
        )
        date_columns = {
            "start_date": lit(goal.start_date),
            "end_date": lit(goal.end_date),
        }
        return contacts.join(control_split, "customer_id").withColumns(date_columns)

    if control_share:
        with staging_scope(spark):
            assignment = warehouse.build(
                _ASSIGNMENT_TABLE,
                repr((goal, reward, control_share, seed)),
                build_assignment,
            )
        recipients = assignment.filter("NOT in_control").drop(
            "customer_segment", "in_control", "start_date", "end_date"
        )
    elif _ASSIGNMENT_TABLE in warehouse:
        raise ValueError(
            f"{output_dir} holds a campaign with a control group, which this list would mail"
        )
    else:
        recipients = build_contacts(marts.customer_metrics)
    warehouse.folder.publish(
        "contact_list.csv", partial(_write_contacts_by_channel, recipients)
    )
    return recipients


def campaign_effect(
    spark: SparkSession, data_dir: str, *, campaign_dir: str | None = None
) -> DataFrame:
    """Measure a campaign from the till feed: the extra visits and spend per segment, against its control group.

    `campaign_dir` is where `campaign_contact_list` launched it with a `control_share`. Without one, this is a
    rehearsal: the standard campaign is drawn up with a tenth held out, and since nobody was mailed, the result
    shows what differences chance alone produces.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, campaign_dir)
    if campaign_dir is None:
        campaign_contact_list(
            spark, data_dir, warehouse.folder.path(""), control_share=0.1
        )
    if _ASSIGNMENT_TABLE not in warehouse:
        raise FileNotFoundError(
            f"no campaign with a control group was launched in {campaign_dir}"
        )
    assignment = warehouse.read(_ASSIGNMENT_TABLE)
    start_date, end_date = (
        assignment.select("start_date", "end_date").first() or VISIT_CAMPAIGN.goal[:2]
    )
    sales = stage(sales_between(tables.transaction_feed, start_date, end_date), "sales")
    return compute_lift_by_segment(
        assignment, build_customer_visits(sales, tables.counted_cards)
    )


def offers_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    added_visits: int = VISIT_CAMPAIGN.goal.added_visits,
    reward: RewardRules = VISIT_CAMPAIGN.reward,
) -> DataFrame:
    """Backtest the visit campaign on the last `days` full days to find who would have qualified without an offer.

    Offers use only the data available at the start of that period. Each row shows the customer's visits during
    the period, their spend on the reward's product group, and what the discount would have cost.
    """
    marts = open_marts(spark, data_dir)
    tables = marts.tables
    transaction_time = col("transaction_datetime")
    # The fallback date is arbitrary: without an analysis date, churn rates are unknown and no offers are generated.
    analysis_date = (tables.now or datetime(2000, 1, 1)).date()
    goal = VisitGoal(
        analysis_date - timedelta(days=days),
        analysis_date - timedelta(days=1),
        added_visits,
    )
    marts_at_start = marts.as_of(tables.now and goal.start_date)
    targets = marts_at_start.customer_metrics.select(
        "customer_id", required_visits(goal)
    )
    offers = filter_redeemable_offers(
        with_rewards(targets, marts_at_start, reward), "required_transactions_count"
    )
    in_period = is_in_date_range(transaction_time, goal.start_date, goal.end_date)
    return evaluate_offer_outcomes(
        offers, marts.visits.filter(in_period), marts.history.filter(in_period)
    )


def customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_groups: int = 3,
    reward: RewardRules = STANDARD_REWARD_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Write `customer_profiles`: each registered customer's cards, segment, top product groups and reward."""
    marts = open_marts(spark, data_dir, marts_dir)
    groups = stage(marts.groups, "groups")
    customer_rewards = choose_rewards(marts.customers, groups, reward)
    profiles = build_customer_profiles(
        marts.tables.personal_data,
        marts.tables.cards,
        customer_rewards,
        groups,
        top_groups,
    )
    return Warehouse(spark, output_dir).replace("customer_profiles", profiles)


def _write_contacts_by_channel(contacts: DataFrame, path: str) -> None:
    contacts.write.partitionBy("channel").csv(
        path,
        header=True,
        nullValue=NULL_TOKEN,
        escape=QUOTE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
