"""Tests that large tables are written without a shuffle, to the same partitions as small tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tillwise.plans import bitmaps
from tillwise.sources import stored
from tillwise.sources.warehouse import Warehouse

# Receipts whose IDs follow date order, then edge cases: late, duplicate, undated, negative ID and null ID.
RECEIPT_TIMES = [
    (receipt_id, "2022-03-13" if receipt_id < 100 else "2022-04-01")
    for receipt_id in range(10, 200)
]
RECEIPT_TIMES += [
    (5, "2021-12-31"),
    (20, "2022-01-05"),
    (6, None),
    (-1, "2022-05-01"),
    (None, "2022-06-01"),
]
HEADERS = [(receipt_id, 1, 10, timestamp, 1) for receipt_id, timestamp in RECEIPT_TIMES]
LINES = [(receipt_id, 1, 1, 10, 10, 0) for receipt_id in [*range(-2, 202), None] * 2]


def expected_month(receipt_id):
    return min(
        (
            timestamp[:7]
            for header_id, timestamp in RECEIPT_TIMES
            if receipt_id is not None and header_id == receipt_id and timestamp
        ),
        default="undated",
    )


@pytest.fixture
def large_chain(chain, monkeypatch):
    monkeypatch.setattr(stored, "LARGE_TABLE_BYTES", 1, raising=False)
    return chain(
        card_transactions=HEADERS,
        checks=LINES,
        trade_points=[(store_id, 1, 6, 10) for store_id in range(9)],
    )


def test_only_out_of_sequence_lines_are_joined_to_headers(
    spark, large_chain, output_dir, monkeypatch
):
    joined_counts = []
    original_join = stored.lookup_join

    def count_and_join(df, *args):
        joined_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(stored, "lookup_join", count_and_join)
    stored.open_stored_tables(spark, large_chain, output_dir).seed(["checks"])
    line_months_df = (
        Warehouse(spark, output_dir)
        .read("checks", with_partition=True)
        .select("transaction_id", "sales_month")
    )
    assert_rows_equal(
        line_months_df,
        [(receipt_id, expected_month(receipt_id)) for receipt_id, *_ in LINES],
    )
    assert sum(joined_counts) < len(LINES) / 4


def test_bitmap_word_collisions_do_not_mislabel_ids(spark):
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, None]
    labels = {row_id: str(row_id // 50) for row_id in ids if row_id and row_id % 7}
    ids_df = create_df(spark, "id long", list(zip(ids)))
    labels_df = create_df(spark, "id long, tag string", list(labels.items()))
    labelled_df, unlabelled_df = bitmaps.label_by_bitmap(
        ids_df, labels_df, "id", F.min("tag").alias("tag"), words=2
    )
    assert set() < set(map(tuple, labelled_df.collect())) < set(labels.items())
    assert_rows_equal(labelled_df.select("id").union(unlabelled_df), ids_df)


def test_large_header_and_price_tables_are_written_without_shuffle(
    spark, large_chain, output_dir, written_plans
):
    tables = stored.open_stored_tables(spark, large_chain, output_dir)
    expected = {
        name: tables.tables[name].collect()
        for name in ("card_transactions", "trade_points")
    }
    tables.seed(expected)
    assert not re.search(r"Exchange hashpartitioning", "".join(written_plans))
    for name, rows in expected.items():
        assert_rows_equal(tables.warehouse.read(name), rows)
