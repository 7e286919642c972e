"""Test that incremental mart updates from the change log match a full rebuild and process only changed data."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.builders import (
    append_rows,
    build_delivered_lines,
    create_df,
    snapshot_to_parquet,
)
from tests.compare import Database, assert_rows_equal
from tillwise.jobs import updates
from tillwise.jobs.marts import exclude_cards
from tillwise.marts import MART_COLUMNS, open_marts
from tillwise.plans.pruning import semi_join_batch_for_reuse
from tillwise.schema import SCHEMAS
from tillwise.sources.stored import open_stored_tables
from tillwise.sources.warehouse import Append, Warehouse


def update(spark, folder, rebuild_beyond=math.inf, **options):
    outcomes_df = updates.update_marts(
        spark, folder, rebuild_beyond=rebuild_beyond, **options
    )
    return {mart: tuple(outcome) for mart, *outcome in outcomes_df.collect()}


def assert_matches_full_rebuild(spark, chain, folder, marts_dir=None):
    database = Database(snapshot_to_parquet(spark, chain, folder))
    marts = open_marts(spark, folder, marts_dir or folder)
    counted_card_ids = [
        card.customer_card_id for card in marts.tables.counted_cards.collect()
    ]
    database.exchange(
        cards=f"SELECT * FROM cards WHERE customer_card_id IN {counted_card_ids}"
    )
    for name in MART_COLUMNS:
        database.assert_defines(f"{name}_mart", marts.stored(name))


@pytest.fixture
def small_warehouse(spark, chain):
    """Return a factory for a warehouse with one receipt per month.

    The feed voids the February receipt, and the deliveries reprice the March and April receipts.
    """

    def create_warehouse():
        folder = chain(
            cards=[(1, 1), (2, 2), (3, 3)],
            sku_group=[(1, "Tea"), (2, "Bread")],
            product_matrix=[(1, "Green", 1), (2, "Rye", 2), (3, "Black", 1)],
            trade_points=[(1, 1, 5, 10), (1, 2, 5, 10), (1, 3, 5, 10)],
            card_transactions=[
                (n, card_id, 10 * n, f"2022-0{n}-01", 1)
                for n, card_id in enumerate([1, 2, 1, 3, 3], 1)
            ],
            checks=[
                (transaction_id, sku_id, 1, 10, 10, 0)
                for transaction_id, sku_id in enumerate([1, 1, 2, 3, 1], 1)
            ],
            date_formation_analysis=[("2022-08-31",)],
            import_lines=build_delivered_lines(
                ("trade_points", "prices", ["1,2,7,10", "1,3,5,12", "2,1,9,10"])
            ),
            transaction_feed=[(1, 2, 2, True, None, None, None, None, "2022-09-01")],
        )
        open_stored_tables(spark, folder, folder).seed(
            ["cards", "checks", "trade_points"]
        )
        return folder

    return create_warehouse


def unlogged_price(spark, folder):
    Warehouse(spark, folder).commit(
        Append(
            "trade_points", create_df(spark, SCHEMAS["trade_points"], [(1, 1, 6, 10)])
        )
    )


# Each event occurs in addition to the voided receipt. The letters give the expected outcome for the history,
# periods, customers and groups marts (k = kept, u = updated, r = rebuilt).
EVENTS = {
    "history ahead": (
        lambda spark, folder: updates.restate_history_months(spark, folder, folder),
        "kuuu",
    ),
    "marts ahead": (
        lambda spark, folder: updates.refresh_customers_mart(spark, folder, folder),
        "uuru",
    ),
    "unlogged commit": (unlogged_price, "rrur"),
    "new plain file": (
        lambda spark, folder: append_rows(folder, "sku_group", [(3, "Jam")]),
        "urur",
    ),
    "excluded card": (
        lambda spark, folder: exclude_cards(spark, folder, card_ids=[3]),
        "rrrr",
    ),
    "too much touched": (lambda spark, folder: None, "rrrr"),
}


def test_empty_tables_produce_empty_marts(spark, chain):
    folder = chain()
    assert set(update(spark, folder).values()) == {("rebuilt", None, None)}
    assert set(update(spark, folder).values()) == {("kept", 0, 0)}
    assert all(
        open_marts(spark, folder, folder).stored(name).isEmpty()
        for name in MART_COLUMNS
    )


@pytest.mark.usefixtures("sliced_hot_keys")
@pytest.mark.parametrize("ids", [[0, 0, 7, None], [7], []])
def test_semi_join_returns_each_match_once_for_hot_and_regular_keys(spark, ids):
    rows = [(number, number if number % 2 else 0) for number in range(400)] + [
        (400, None)
    ]
    batch_df = create_df(spark, "holder long", [(value,) for value in ids])
    matched_df = semi_join_batch_for_reuse(
        create_df(spark, "number long, holder long", rows), batch_df, "holder"
    )
    assert_rows_equal(
        matched_df, [row for row in rows if row[1] is not None and row[1] in ids]
    )
