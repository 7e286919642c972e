"""Test erasing customers from the stored tables, their log and the marts. All names are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import list_data_files, build_delivered_lines, create_df
from tests.compare import Database, assert_rows_equal
from tillwise.erasure import ERASURE_LEDGER_TABLE
from tillwise.jobs.definitions import build_definition_query
from tillwise.jobs.retention import erase_customers, erase_lapsed_customers
from tillwise.marts import MART_COLUMNS
from tillwise.operators.retention import lapsed_customers
from tillwise.plans.skew import without_keys
from tillwise.sources.stored import open_stored_tables
from tillwise.sources.tables import open_tables
from tillwise.sources.warehouse import Warehouse


@pytest.fixture
def small_chain(chain):
    """Write a dataset of retention edge cases.

    Customer 1 last purchased one second before the retention cutoff, and customer 2 exactly at it.
    Customer 3 is active on a second card, 4 has only an undated receipt, and 5 has no card.
    """
    receipts = [
        (1, 10, "2021-08-31T15:29:59"),
        (2, 10, None),
        (3, 20, "2021-08-31T15:30:00"),
        (4, 30, "2020-10-01"),
        (5, 31, "2022-08-01"),
        (6, 40, None),
        (7, 11, "2021-02-01"),
    ]
    return chain(
        personal_data=[
            (customer, "Anna", None, None, None) for customer in (1, 3, 4, 5)
        ],
        cards=[(10, 1), (11, 1), (20, 2), (30, 3), (31, 3), (40, 4)],
        sku_group=[(1, "Tea")],
        product_matrix=[(1, "Green", 1)],
        trade_points=[(1, 1, 5, 10)],
        card_transactions=[
            (transaction_id, card, 10 * transaction_id, time, 1)
            for transaction_id, card, time in receipts
        ],
        checks=[
            (transaction_id, 1, 1, 10, 10, 0)
            for transaction_id in (1, 1, 2, 3, 4, 5, 7, 99)
        ],
        date_formation_analysis=[("2022-08-31T15:30:00",), ("2020-01-01",), (None,)],
        import_lines=build_delivered_lines(("cards", "cards", ["12,1", "50,5"])),
        transaction_feed=[(1, 7, 2, True, None, None, None, None, "2022-09-01")],
    )


def database_after_erasure(data_dir):
    """Return a reference database with the `lapsed` customers removed and all original customer IDs in `known`."""
    customer_ids_sql = (
        "SELECT customer_id FROM personal_data UNION SELECT customer_id FROM cards"
    )
    lapsed_receipts_sql = "(FROM card_transactions JOIN cards USING (customer_card_id) JOIN lapsed USING (customer_id))"
    database = Database(data_dir).exchange(
        lapsed=build_definition_query("lapsed_customers"), known=customer_ids_sql
    )
    return database.exchange(
        personal_data="FROM personal_data ANTI JOIN lapsed USING (customer_id)",
        cards="FROM cards ANTI JOIN lapsed USING (customer_id)",
        card_transactions=f"FROM card_transactions ANTI JOIN {lapsed_receipts_sql} USING (transaction_id)",
        checks=f"FROM checks ANTI JOIN {lapsed_receipts_sql} USING (transaction_id)",
    )


def expected_erasure_report(database):
    mart_ids_sql = " UNION ALL ".join(
        f"SELECT customer_id FROM ({build_definition_query(f'{name}_mart')})"
        for name in MART_COLUMNS
    )
    return database.query(f"""
        SELECT customer_id, cards_erased IS NOT NULL, coalesce(cards_erased, 0), coalesce(transactions_erased, 0),
               coalesce(lines_erased, 0), coalesce(mart_rows, 0), customer_segment
        FROM known
        LEFT JOIN lapsed USING (customer_id)
        LEFT JOIN (SELECT customer_id, count(*) AS mart_rows FROM ({mart_ids_sql}) GROUP BY ALL) USING (customer_id)
        LEFT JOIN ({build_definition_query("customers_mart")}) USING (customer_id)
    """)


def read_values_from_all_files(folder, column):
    tables = (pq.ParquetFile(path).read() for path in Path(folder).rglob("*.parquet"))
    return {
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }


def test_erasure_purges_rows_from_all_files_of_new_warehouse_and_is_idempotent(
    spark, small_chain, output_dir
):
    report = erase_lapsed_customers(spark, small_chain, output_dir).collect()
    assert_rows_equal(
        [row for row in report if row.erased], [(1, True, 2, 3, 4, 0, None)]
    )
    assert read_values_from_all_files(output_dir, "transaction_id") == {
        None,
        3,
        4,
        5,
        6,
        99,
    }
    assert read_values_from_all_files(output_dir, "customer_card_id") == {
        None,
        20,
        30,
        31,
        40,
    }
    tables_with_erased_id = [
        folder.name
        for folder in Path(output_dir).iterdir()
        if 1 in read_values_from_all_files(folder, "customer_id")
    ]
    assert tables_with_erased_id == [ERASURE_LEDGER_TABLE]

    files = list_data_files(output_dir)
    assert_rows_equal(
        erase_lapsed_customers(spark, small_chain, output_dir),
        [row for row in report if not row.erased],
    )
    assert list_data_files(output_dir) == files


def test_all_customers_can_be_erased(spark, chain):
    data_dir = chain(
        cards=[(1, 1)],
        card_transactions=[(1, 1, 10, "2020-01-01", 1)],
        checks=[(1, 1, 1, 10, 10, 0)],
        date_formation_analysis=[("2022-01-01",)],
    )
    assert_rows_equal(
        erase_lapsed_customers(spark, data_dir), [(1, True, 1, 1, 1, 0, None)]
    )


def test_erasure_requires_analysis_date_valid_retention_period_and_warehouse(
    spark, small_chain
):
    tables = open_tables(spark, small_chain)
    assert lapsed_customers(tables.card_transactions, tables.cards, None, 365).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        erase_lapsed_customers(spark, small_chain, retention_days=-1)
    with pytest.raises(ValueError, match="no warehouse"):
        erase_customers(spark, small_chain, customer_ids=[1])


def test_snapshots_are_retained_after_another_writer_commits(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    Warehouse(spark, output_dir).replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(1))
    assert not warehouse.discard_own_snapshots()
    assert read_values_from_all_files(output_dir, "id") == {0, 1, 2}


def test_anti_join_returns_same_rows_with_and_without_hot_keys(spark):
    df = create_df(
        spark,
        "id long, part long",
        [(1, 1), (1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (None, 1)],
    )
    keys_df = create_df(
        spark, "id long, part long", [(1, 1), (1, 1), (3, 1), (None, 1)]
    )
    for hot_keys in ({}, {1: 2.0, 2: 1.5}):
        assert_rows_equal(
            without_keys(df, keys_df, hot_keys), [(1, 2), (2, 1), (4, 1), (None, 1)]
        )
