import csv
import math
from pathlib import Path
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.builders import append_rows, create_df, read_rows
from tests.compare import assert_rows_equal
from tillwise.jobs.campaigns import (
    campaign_contact_list,
    campaign_control_sample,
    campaign_effect,
    offers_backtest,
    reward_allocation_with_quotas,
)
from tillwise.operators.campaigns import allocate_with_quota, assign_control_group
from tillwise.schema import STORED_TABLES
from tillwise.sources.warehouse import Warehouse


@pytest.mark.usefixtures("sliced_hot_keys")
def test_quota_allocation_with_skewed_group_preferences(spark):
    rng = Random(6)
    candidates = [
        (customer_id, group_id, rng.choice([1, 2]) / group_id, 5.0)
        for customer_id in range(200)
        for group_id in (1, 2, 3)
    ]
    schema = "customer_id bigint, group_id bigint, group_affinity_index double, offer_discount_depth double"
    expected = [
        (customer_id, *reward)
        for customer_id, reward in brute_force.allocate(candidates, 60).items()
    ]
    assert_rows_equal(
        allocate_with_quota(create_df(spark, schema, candidates), 60), expected
    )


def test_control_group_is_pseudorandom_and_independent_of_partitioning(spark, request):
    customers_df = spark.range(5_000).select(
        col("id").alias("customer_id"), lit(1).alias("customer_segment")
    )

    def get_control_ids(df, seed):
        return {
            row.customer_id
            for row in assign_control_group(df, 0.1, seed)
            .filter("in_control")
            .collect()
        }

    control_ids = get_control_ids(customers_df, seed=1)
    assert len(control_ids) == 500 and 2_300 < sum(control_ids) / 500 < 2_700
    assert len(control_ids & get_control_ids(customers_df, seed=2)) < 100
    request.getfixturevalue("sliced_hot_keys")
    assert get_control_ids(customers_df.repartition(7), seed=1) == control_ids


def test_contacts_only_treatment_group_and_recovers_injected_lift(
    spark, sample_dir, chain, output_dir
):
    data_dir = chain(**{name: read_rows(sample_dir, name) for name in STORED_TABLES})
    campaign_contact_list(spark, data_dir, output_dir, control_share=0.2)
    contacted = spark.read.csv(
        f"{output_dir}/contact_list.csv", header=True, multiLine=True, escape='"'
    )
    contacted = [int(row.customer_id) for row in contacted.collect()]
    assignment = dict(
        Warehouse(spark, output_dir)
        .read("campaign_assignment")["customer_id", "in_control"]
        .collect()
    )
    assert sorted(contacted) == sorted(
        customer_id for customer_id, in_control in assignment.items() if not in_control
    )
    assert 0.15 < mean(assignment.values()) < 0.25

    card_by_customer = {
        customer_id: card_id for card_id, customer_id in read_rows(sample_dir, "cards")
    }
    visits = enumerate([*assignment, *contacted, *contacted], 10**9)
    sales = [
        (
            n,
            n,
            1,
            False,
            card_by_customer[customer_id],
            50,
            "2022-09-09",
            1,
            "2022-09-09",
        )
        for n, customer_id in visits
    ]
    append_rows(data_dir, "transaction_feed", sales)
    append_rows(
        data_dir, "card_transactions", [(sale[0], *sale[4:8]) for sale in sales]
    )
    effect_df = campaign_effect(spark, data_dir, campaign_dir=output_dir).filter(
        "control_count > 0"
    )
    assert_rows_equal(
        effect_df.select("visits_lift", "spend_lift").distinct(), [(2.0, 100.0)]
    )

    rerun_df = campaign_contact_list(spark, data_dir, output_dir, control_share=0.2)
    assert sorted(row.customer_id for row in rerun_df.collect()) == sorted(contacted)
    with pytest.raises(ValueError, match="control group"):
        campaign_contact_list(spark, data_dir, output_dir)


def test_contact_list_is_partitioned_by_channel(spark, awkward_dir, output_dir):
    campaign_contact_list(spark, awkward_dir, output_dir)
    contacts_df = campaign_contact_list(spark, awkward_dir, output_dir)
    written_rows = []
    for path in Path(output_dir, "contact_list.csv").glob("channel=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            channel = path.parent.name.removeprefix("channel=")
            written_rows += [
                (int(row["customer_id"]), channel, row["customer_name"])
                for row in csv.DictReader(file)
            ]
    assert {channel for _, channel, _ in written_rows} == {"email", "sms", "till"}
    assert_rows_equal(
        written_rows,
        contacts_df.select("customer_id", "channel", "customer_name").fillna("NULL"),
    )
