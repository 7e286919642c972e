"""Test physical plans for scalability: scan and shuffle counts, skew handling and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tests.builders import settings
from tests.compare import assert_rows_equal
from tillwise.jobs import marts, offers, quality, reports
from tillwise.marts import open_marts
from tillwise.operators.groups import compute_group_measures
from tillwise.operators.history import (
    build_customer_visits,
    build_priced_lines,
    purchase_history,
)
from tillwise.operators.reports import summarize_monthly_margins
from tillwise.plans.skew import HOT_KEY_MIN_ROWS_CONF, salted_join, with_group_totals
from tillwise.plans.staging import stage
from tillwise.schema import MONEY


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    marts_dir = str(tmp_path_factory.mktemp("marts"))
    marts.materialize_marts(spark, awkward_dir, marts_dir)
    return marts_dir


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield get_plan


@pytest.mark.parametrize(
    "job",
    [
        offers.offers_average_check,
        offers.offers_average_check_corrected,
        offers.offers_visit_frequency,
        offers.offers_cross_sell,
        offers.offers_cross_sell_corrected,
        offers.cross_sell_groups,
        marts.group_margin_by_count,
        reports.store_group_margin_report,
    ],
)
def test_plan_has_no_single_partition_broadcast_cross_join_or_python_udf(
    spark, awkward_dir, stored, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir, marts_dir=stored))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    ("job", "wide_scans", "narrow_scans"),
    [
        (marts.group_margin_by_count, 1, 0),
        (offers.offers_average_check_by_count, 1, 0),
        (offers.offers_cross_sell, 1, 2),
        (offers.offers_cross_sell_corrected, 1, 1),
    ],
)
def test_receipt_lines_are_priced_once_per_job(
    spark, awkward_dir, written_plans, job, wide_scans, narrow_scans
):
    """Any additional scan reads only IDs and is aggregated per receipt before the shuffle."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        stage(job(spark, awkward_dir), "result")
    plan_lines = "\n".join(written_plans).splitlines()
    scan_indices = [i for i, line in enumerate(plan_lines) if "/checks.parquet" in line]
    narrow_indices = [i for i in scan_indices if "sku_amount" not in plan_lines[i]]
    assert (len(scan_indices) - len(narrow_indices), len(narrow_indices)) == (
        wide_scans,
        narrow_scans,
    )
    for scan_index in narrow_indices:
        shuffle_index = max(
            i for i in range(scan_index) if "Exchange hashpartitioning" in plan_lines[i]
        )
        assert "HashAggregate" in plan_lines[shuffle_index + 1]


def test_groups_mart_shuffles_history_once(spark, awkward_dir, stored, plan_of):
    source = open_marts(spark, awkward_dir, stored)
    plan = plan_of(
        compute_group_measures(
            source.history, source.tables.sku_group, source.tables.now
        )
    )
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id", plan)) == 1


def test_customer_metrics_shuffle_visits_once(spark, awkward_dir, plan_of):
    plan = plan_of(open_marts(spark, awkward_dir).customer_metrics)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "customer_id",
        *["customer_card_id"] * 2,
    ]


def create_skewed_product_tables(spark):
    row_id = col("id")
    amounts = {
        name: lit(1).cast(MONEY)
        for name in ("sku_amount", "sku_summ", "sku_summ_paid", "sku_discount")
    }
    receipts = spark.range(0, 60_000, 1, 8).select(
        xxhash64(row_id).alias("transaction_id"), row_id
    )
    checks = receipts.withColumns(
        {"sku_id": when(row_id % 3 == 0, 0).otherwise(row_id % 1_000), **amounts}
    )
    visits = receipts.selectExpr(
        "transaction_id",
        "id AS customer_id",
        "id DIV 60000 AS transaction_store_id",
        "NULL AS transaction_datetime",
    )
    products = spark.range(1_000).selectExpr("id AS sku_id", "id AS group_id")
    prices = products.selectExpr(
        "sku_id", "sku_id DIV 1000 AS transaction_store_id", "1 AS sku_purchase_price"
    )
    return visits, checks, products, prices.withColumn("sku_retail_price", lit(2))


def test_aqe_splits_skewed_sku_partition_in_price_join(spark, plan_of):
    visits, checks, products, prices = create_skewed_product_tables(spark)
    scaled_down_conf = {
        HOT_KEY_MIN_ROWS_CONF: "100000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, scaled_down_conf):
        line_count_df = purchase_history(visits, checks, products, prices).agg(
            F.sum("line_count")
        )
        assert line_count_df.collect() == [(60_000,)]
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[transaction_store_id#\w+, sku_id",
        plan_of(line_count_df),
    )


@pytest.fixture
def unaided(spark):
    """Disable automatic broadcast joins, AQE skew join handling and partition coalescing."""
    conf = {
        HOT_KEY_MIN_ROWS_CONF: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.usefixtures("unaided")
def test_hot_card_is_spread_across_partitions_without_aqe_skew_join(spark):
    receipts = spark.range(30_000).selectExpr(
        "id AS transaction_id", "if(id % 3 = 0, 0, id % 997) AS customer_card_id"
    )
    cards = spark.range(990).selectExpr(
        "id AS customer_card_id", "id DIV 2 AS customer_id"
    )
    skewed_df = receipts.join(cards, "customer_card_id")
    assert max_partition_size(skewed_df) > 10_000
    for balanced_df in (
        build_customer_visits(receipts, cards),
        salted_join(receipts, cards, *reversed(receipts.columns)),
    ):
        assert max_partition_size(balanced_df) < 2_500
        assert_rows_equal(balanced_df, skewed_df)


@pytest.mark.usefixtures("unaided")
def test_hot_sku_is_spread_across_partitions_without_aqe_skew_join(spark):
    lines = build_priced_lines(*create_skewed_product_tables(spark))
    assert lines.count() == 60_000 and max_partition_size(lines) < 5_000


@pytest.mark.usefixtures("unaided")
def test_group_totals_spread_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "greatest(id, 9999) AS key")
    totals = with_group_totals(
        df, "key", "id", first=(F.min, "id"), size=(F.sum, lit(1))
    )
    assert max_partition_size(totals) < 2_500
    expected = [
        (9_999, n, 0, 10_000) if n < 10_000 else (n, n, n, 1) for n in range(30_000)
    ]
    assert_rows_equal(totals, expected)


def test_segments_are_assigned_without_sort_or_shuffle(spark, awkward_dir, plan_of):
    assert not re.search(
        "Sort|Exchange|Window", plan_of(open_marts(spark, awkward_dir).customers)
    )


def test_latest_visits_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(marts.customer_recent_stores(spark, awkward_dir)),
    )


def test_date_filter_is_pushed_down_to_receipts_scan(spark, awkward_dir, plan_of):
    plan = plan_of(marts.group_margin_recent_days(spark, awkward_dir))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(transaction_datetime", plan
    )
    assert "sku_discount" not in plan


def test_validation_rule_pushes_down_table_name_filter(spark, awkward_dir, plan_of):
    assert "EqualTo(table_name,personal_data)" in plan_of(
        quality.validate_phones(spark, awkward_dir)
    )


def test_monthly_margins_shuffle_history_once_and_match_with_hot_keys(
    spark, awkward_dir, stored, plan_of
):
    report = reports.store_group_margin_report(spark, awkward_dir, marts_dir=stored)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_of(report)) == [
        "sales_month",
        "customer_id",
    ]
    history = open_marts(spark, awkward_dir, stored).history
    customers = sorted(
        customer for (customer,) in history.select("customer_id").distinct().collect()
    )
    assert_rows_equal(
        summarize_monthly_margins(history, dict.fromkeys(customers[::2], 2.0)), report
    )
