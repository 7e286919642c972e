"""Campaign operations: contact lists, control groups, quota-based reward allocation and outcome measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_arrays,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from tillwise.functions.numbers import money_or_zero
from tillwise.functions.text_rules import PLACEHOLDER_PHONE, matches_text_rule
from tillwise.operators.history import CUSTOMER_GROUP_KEY
from tillwise.operators.rewards import affinity_order
from tillwise.operators.segments import reported_segment
from tillwise.plans.ordered import KeyWindows, apply_by_key, top_n_per_key
from tillwise.plans.staging import stage, staging_scope


def build_contact_list(offers: DataFrame, personal_data: DataFrame) -> DataFrame:
    """Join offers to each registered customer's name and channel: valid email, else valid phone, else the till."""
    email = col("customer_primary_email")
    phone = col("customer_primary_phone")
    has_valid_email = matches_text_rule(email, "email")
    has_valid_phone = matches_text_rule(phone, "phone") & (phone != PLACEHOLDER_PHONE)
    contacts = personal_data.select(
        "customer_id",
        when(has_valid_email, "email")
        .when(has_valid_phone, "sms")
        .otherwise("till")
        .alias("channel"),
        when(has_valid_email, email).when(has_valid_phone, phone).alias("contact"),
        "customer_name",
    )
    return contacts.join(offers, "customer_id")


def build_customer_profiles(
    personal_data: DataFrame,
    cards: DataFrame,
    rewarded_customers: DataFrame,
    groups: DataFrame,
    num_top_groups: int,
) -> DataFrame:
    """Build one row per registered customer with their cards, segment, store, top product groups and reward."""
    customer_cards = cards.groupBy("customer_id").agg(
        sort_array(collect_list("customer_card_id")).alias("card_ids")
    )
    top_groups = (
        top_n_per_key(groups, "customer_id", affinity_order(), num_top_groups, "place")
        .groupBy("customer_id")
        .agg(
            sort_array(collect_list(struct("place", "group_id")))["group_id"].alias(
                "top_group_ids"
            )
        )
    )
    empty_array = array().cast("array<bigint>")
    return (
        personal_data.select("customer_id")
        .join(customer_cards, "customer_id", "left")
        .join(rewarded_customers, "customer_id", "left")
        .join(top_groups, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("card_ids", empty_array).alias("card_ids"),
            "customer_segment",
            "customer_primary_store",
            coalesce("top_group_ids", empty_array).alias("top_group_ids"),
            col("group_id").alias("reward_group_id"),
            "offer_discount_depth",
        )
    )


def assign_control_group(
    customers: DataFrame, control_fraction: float, seed: int
) -> DataFrame:
    """Mark `share` of each segment, to the nearest customer, as the control group.

    The draw is a hash of seed and id, so it is repeatable and unrelated to anything else about a customer.
    """

    def add_control_flag(df: DataFrame, windows: KeyWindows) -> DataFrame:
        df = windows.totals(windows.number(df, "place"), segment_size=count("*"))
        in_control = col("place") <= F.round(col("segment_size") * control_fraction)
        return df.select(
            "customer_id", "customer_segment", in_control.alias("in_control")
        )

    sampling_hash = xxhash64(lit(seed), "customer_id")
    hashed_customers = customers.select(
        "customer_id",
        reported_segment().alias("customer_segment"),
        sampling_hash.alias("draw"),
    )
    return apply_by_key(
        stage(hashed_customers, "draws"),
        "customer_segment",
        ["draw", "customer_id"],
        add_control_flag,
    )


def compute_lift_by_segment(
    assignments: DataFrame, campaign_visits: DataFrame
) -> DataFrame:
    """Compute visit and spend lift of treatment over control per segment, using `assign_control_group` output.

    Lift is the difference in per-customer means, including customers with no visits. Each lift comes with its
    standard error, which is null unless both groups have at least two customers.
    """
    outcomes = campaign_visits.groupBy("customer_id").agg(
        count("*").alias("visits"),
        F.sum("transaction_summ").cast("double").alias("spend"),
    )
    in_control = col("in_control")

    def build_lift_columns(metric: str) -> list[Column]:
        treatment = when(~in_control, col(metric))
        control = when(in_control, col(metric))
        variance = sum(
            try_divide(var_samp(group), count(group)) for group in (treatment, control)
        )
        return [
            (avg(treatment) - avg(control)).alias(f"{metric}_lift"),
            sqrt(variance).alias(f"{metric}_error"),
        ]

    return (
        assignments.join(outcomes, "customer_id", "left")
        .fillna(0, ["visits", "spend"])
        .groupBy("customer_segment")
        .agg(
            count_if(~in_control).alias("offered_count"),
            count_if(in_control).alias("control_count"),
            *build_lift_columns("visits"),
            *build_lift_columns("spend"),
        )
    )


def evaluate_offer_outcomes(
    offers: DataFrame, visits: DataFrame, history: DataFrame
) -> DataFrame:
    """Check each offer's visit target against `visits` and compute the cost of its discount from `history`."""
    visit_counts = visits.groupBy("customer_id").agg(count("*").alias("visit_count"))
    spend_totals = history.groupBy(*CUSTOMER_GROUP_KEY).agg(
        F.sum("group_summ").alias("group_spend")
    )
    is_target_met = col("visit_count") >= col("required_transactions_count")
    group_spend = money_or_zero(col("group_spend"))
    return (
        offers.join(visit_counts, "customer_id", "left")
        .join(spend_totals, CUSTOMER_GROUP_KEY, "left")
        .fillna({"visit_count": 0})
        .select(
            *CUSTOMER_GROUP_KEY,
            "required_transactions_count",
            "offer_discount_depth",
            "visit_count",
            is_target_met.alias("target_met"),
            group_spend.alias("group_spend"),
            when(is_target_met, group_spend * col("offer_discount_depth") / 100)
            .otherwise(0.0)
            .alias("reward_cost"),
        )
    )


def allocate_with_quota(candidates: DataFrame, quota: int) -> DataFrame:
    """Return the accepted candidates, allowing at most one reward per customer and `quota` per group.

    The result matches a greedy allocation in order of descending affinity, then customer and group ID.
    It is computed in parallel by deferred acceptance: every customer applies to their best available group,
    and a group that exceeds its quota sets a cutoff at its first excess applicant. Each iteration finalizes
    at least one group's cutoff. A group with a cutoff stays full, so the number of cutoffs never exceeds
    the customer count divided by `quota`.
    """
    candidates = stage(
        candidates.withColumn("priority", -col("group_affinity_index")), "candidates"
    )
    cutoffs: dict[int, Row] = {}

    def find_first_over_quota(df: DataFrame, windows: KeyWindows) -> DataFrame:
        first_rejected = windows.number(df, "place").filter(col("place") == quota + 1)
        return first_rejected.select("group_id", "priority", "customer_id")

    while True:
        applications = (
            candidates.filter(_is_before_quota_cutoff(cutoffs))
            .groupBy("customer_id")
            .agg(
                F.min(struct("priority", "group_id", "offer_discount_depth")).alias(
                    "best"
                )
            )
            .select("customer_id", "best.*")
        )
        with staging_scope(candidates.sparkSession):
            staged_applications = stage(applications, "applications")
            new_cutoffs = apply_by_key(
                staged_applications,
                "group_id",
                ["priority", "customer_id"],
                find_first_over_quota,
            ).collect()
        if not new_cutoffs:
            return applications.drop("priority")
        cutoffs |= {row.group_id: row for row in new_cutoffs}


def _is_before_quota_cutoff(cutoffs: dict[int, Row]) -> Column:
    """Return a predicate that is true if a candidate ranks before its group's cutoff or the group has none."""
    if not cutoffs:
        return lit(True)

    def get_cutoff_value(field: str, data_type: str) -> Column:
        values = lit([row[field] for row in cutoffs.values()]).cast(
            f"array<{data_type}>"
        )
        return map_from_arrays(lit(list(cutoffs)).cast("array<bigint>"), values)[
            col("group_id")
        ]

    cutoff_priority = get_cutoff_value("priority", "double")
    cutoff_customer_id = get_cutoff_value("customer_id", "bigint")
    is_before_cutoff = (col("priority") < cutoff_priority) | (
        (col("priority") == cutoff_priority) & (col("customer_id") < cutoff_customer_id)
    )
    return coalesce(is_before_cutoff, lit(True))
