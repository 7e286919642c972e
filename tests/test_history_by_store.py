"""Tests that purchase history is priced and aggregated by store when the price table cannot be broadcast."""

import re

import pytest
from pyspark.sql.functions import input_file_name

from tests.awkward import generate_edge_case_tables
from tests.builders import settings
from tests.compare import assert_rows_equal
from tillwise.jobs.marts import purchase_history_mart
from tillwise.marts import open_marts
from tillwise.operators import history
from tillwise.plans import ordered

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.usefixtures("sliced_hot_keys")
def test_matches_plain_joins_with_duplicate_null_and_hot_keys(
    spark, chain, output_dir, monkeypatch
):
    tables = generate_edge_case_tables(seed=7)
    for name in (
        "cards",
        "card_transactions",
        "checks",
        "product_matrix",
        "trade_points",
    ):
        rows = tables[name]
        rows_with_nulls = [
            (*row[:i], None, *row[i + 1 :]) for row in rows[:3] for i in range(len(row))
        ]
        tables[name] = [*rows, *rows[::3], *rows_with_nulls]
    tables["checks"] += tables["checks"][:1] * len(tables["checks"])
    data_dir = chain(**tables)
    expected = open_marts(spark, data_dir).history.collect()
    monkeypatch.setattr(history, "LINES_PER_TASK", len(tables["checks"]) // 6)
    with settings(spark, NO_BROADCAST_CONF):
        purchase_history_mart(spark, data_dir, output_dir)
    assert_rows_equal(open_marts(spark, data_dir, output_dir).history, expected)


def test_large_history_is_written_after_two_shuffles(
    spark, awkward_dir, written_plans, monkeypatch
):
    monkeypatch.setattr(history, "counted_rows", lambda df: 6 * history.LINES_PER_TASK)
    with settings(spark, NO_BROADCAST_CONF):
        purchase_history_mart(spark, awkward_dir)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", re.sub(r"#\w+", "", written_plans[-1])
    )
    assert shuffles[:2] == ["transaction_store_id, _salt, 6", "transaction_id, 6"]


def test_staged_history_is_aggregated_without_extra_shuffle(
    spark, awkward_dir, written_plans
):
    with settings(spark, NO_BROADCAST_CONF):
        staged_df = open_marts(spark, awkward_dir).history_table
    assert "hashpartitioning(customer_id" not in written_plans[-1]
    assert_rows_equal(staged_df, open_marts(spark, awkward_dir).history)


@pytest.fixture
def unequal_stores(chain, sliced_hot_keys, monkeypatch):
    """Create 6,000 single-line receipts skewed across one large and 70 small stores, sized for 20 tasks."""
    monkeypatch.setattr(history, "LINES_PER_TASK", 300)
    store_ids = [0] * 1_100 + [*range(1, 71)] * 70
    return chain(
        cards=[(1, 1)],
        product_matrix=[(1, "Tea", 1)],
        trade_points=[(store_id, 1, 6, 10) for store_id in set(store_ids)],
        card_transactions=[
            (receipt_id, 1, 10, "2022-03-13", store_id)
            for receipt_id, store_id in enumerate(store_ids)
        ],
        checks=[(receipt_id, 1, 1, 10, 10, 0) for receipt_id in range(len(store_ids))],
    )


def rows_per_file(df):
    return [count for _, count in df.groupBy(input_file_name()).count().collect()]


def test_history_write_tasks_are_balanced_under_store_skew(
    spark, unequal_stores, output_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        row_counts = rows_per_file(
            purchase_history_mart(spark, unequal_stores, output_dir)
        )
    assert sum(row_counts) == 6_000 and max(row_counts) < 1.2 * history.LINES_PER_TASK


def test_history_staging_tasks_are_balanced_under_store_skew(
    spark, unequal_stores, written_plans
):
    with settings(spark, NO_BROADCAST_CONF):
        row_counts = rows_per_file(open_marts(spark, unequal_stores).history_table)
    assert sum(row_counts) == 6_000 and max(row_counts) < 1.2 * history.LINES_PER_TASK
    assert "hashpartitioning(customer_id" not in written_plans[-1]


def test_groups_mart_prices_large_input_by_store_without_hot_customers(
    spark, awkward_dir, written_plans, monkeypatch
):
    expected = open_marts(spark, awkward_dir).groups.collect()
    monkeypatch.setattr(
        ordered, "source_bytes", lambda df: 6 * ordered.WINDOW_TASK_BYTES
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(open_marts(spark, awkward_dir).groups, expected)
    assert any("collect_list(_entry" in plan for plan in written_plans)


@pytest.mark.usefixtures("sliced_hot_keys")
def test_customer_exceeding_task_size_is_hot_key_in_large_history(
    spark, chain, monkeypatch
):
    receipts = [
        (receipt_id, max(receipt_id, 9), 10, "2022-03-13", 1)
        for receipt_id in range(100)
    ]
    data_dir = chain(
        cards=[(card_id, card_id) for card_id in range(100)], card_transactions=receipts
    )
    monkeypatch.setattr(
        ordered, "source_bytes", lambda df: 4 * ordered.WINDOW_TASK_BYTES
    )
    assert list(open_marts(spark, data_dir).hot_customers) == [9]
