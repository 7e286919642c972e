"""Tests for marts, which are snapshots that change atomically and only when rebuilt."""

from pathlib import Path

import pytest

from tests.awkward import NOW
from tests.compare import assert_rows_equal
from tillwise.jobs.marts import customers_mart, materialize_marts, purchase_history_mart
from tillwise.jobs.offers import offers_average_check, reward_determination
from tillwise.sources.named_tables import publish_view


def test_publish_view_does_not_replace_unrelated_table(spark):
    spark.range(3).write.saveAsTable("suppliers")
    with pytest.raises(ValueError, match="another table named"):
        publish_view(spark, "default", "suppliers", "SELECT 1 AS id")
    assert spark.table("suppliers").count() == 3


def test_missing_marts_dir_raises_instead_of_rebuilding(spark, awkward_dir, output_dir):
    with pytest.raises(FileNotFoundError, match="no mart is stored"):
        reward_determination(spark, awkward_dir, marts_dir=output_dir)


def test_duplicate_prices_weight_lines_without_join_fanout(spark, chain):
    data_dir = chain(
        cards=[(1, 1)],
        product_matrix=[(1, "Bag", 1)],
        trade_points=[(1, 1, 2, 3)] * 100_000,
        card_transactions=[(1, 1, 3, NOW, 1)],
        checks=[(1, 1, 1, 3, 3, 0)] * 100_000,
    )
    assert_rows_equal(
        purchase_history_mart(spark, data_dir),
        [(1, 1, NOW, 1, 2e10, 3 * 10**10, 3 * 10**10)],
    )
