from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from tests.compare import Database, assert_rows_equal
from tillwise.filesystem import Folder
from tillwise.jobs.marts import customers_mart
from tillwise.jobs.offers import target_visits
from tillwise.jobs.reports import approx_customer_segments
from tillwise.jobs.segments import segment_history_backfill, segment_migration
from tillwise.operators.segments import get_month_starts


def day_at_offset(offset):
    return datetime(2022, 1, 1) + timedelta(days=offset)


@pytest.fixture
def shoppers(chain):
    """Return a factory that writes each customer's (day, store, amount) visits to a dataset with day 100 as its analysis date."""

    def write_dataset(visits):
        rows = [
            (card, amount, day_at_offset(day), store)
            for card, card_visits in visits.items()
            for day, store, amount in card_visits
        ]
        return chain(
            cards=[(card, card) for card in visits],
            card_transactions=[
                (transaction_id, *row) for transaction_id, row in enumerate(rows)
            ],
            date_formation_analysis=[(day_at_offset(100),)],
        )

    return write_dataset


def customers_as_of(data_dir, comparison, as_of, columns):
    database = Database(data_dir).exchange(
        card_transactions=f"SELECT * FROM card_transactions WHERE transaction_datetime {comparison} '{as_of}'",
        date_formation_analysis=f"SELECT TIMESTAMP '{as_of}' AS analysis_formation",
    )
    return database.defined("customers_mart", columns)


def test_percent_rank_at_cutoff_is_assigned_to_upper_segment(spark, shoppers):
    customers = customers_mart(
        spark, shoppers({card: [(0, 1, card)] for card in range(1, 22)})
    )
    segments = [
        row.customer_average_check_segment
        for row in customers.orderBy("customer_id").collect()
    ]
    assert segments == ["Low"] * 13 + ["Medium"] * 5 + ["High"] * 3


def test_churn_segments_and_primary_stores(spark, shoppers):
    data_dir = shoppers(
        {
            1: [(50, 1, 10)],
            2: [(80, 1, 10), (90, 2, 10)],
            3: [(30, 2, 10), (50, 1, 10)],
            4: [(90, 1, 10), (101, 1, 10)],
            5: [
                *((day, 1, 10) for day in range(4)),
                *((day, 2, 10) for day in (98, 99, 100)),
            ],
        }
    )
    customers = customers_mart(spark, data_dir)
    assert_rows_equal(
        customers.select(
            "customer_churn_rate", "customer_churn_segment", "customer_primary_store"
        ),
        [
            (None, None, 1),
            (2, "Medium", 2),
            (5, "High", 1),
            (-2 / 11, None, 1),
            (0, "Low", 2),
        ],
    )


def test_target_visits_round_half_up_and_are_null_for_single_visit(spark, shoppers):
    data_dir = shoppers({1: [(0, 1, 10), (23.2, 1, 10)], 2: [(0, 1, 10)]})
    assert_rows_equal(
        target_visits(spark, data_dir).drop("start_date", "end_date"),
        [(1, 3 + 3), (2, None)],
    )


def test_month_starts_cross_year_boundary():
    assert get_month_starts(datetime(2022, 1, 31), 3) == [
        date(2021, 11, 1),
        date(2021, 12, 1),
        date(2022, 1, 1),
    ]


def test_backfill_skips_completed_snapshots_unless_listed_in_redo(
    spark, awkward_dir, output_dir, monkeypatch
):
    table_dir = Path(output_dir, "segment_history")
    original_publish = Folder.publish

    def list_snapshots():
        return {
            (folder.name, *sorted(folder.glob("part-*")))
            for folder in table_dir.iterdir()
        }

    def interrupt_august_publish(folder, name, write):
        def write_then_interrupt(path):
            write(path)
            raise InterruptedError("stopped by the test")

        original_publish(
            folder, name, write_then_interrupt if name.endswith("08-01") else write
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", interrupt_august_publish)
        segment_history_backfill(spark, awkward_dir, output_dir, months=3)
    initial_snapshots = list_snapshots()
    history = segment_history_backfill(spark, awkward_dir, output_dir, months=3)
    rows = history.collect()
    all_snapshots = list_snapshots()
    assert (len(initial_snapshots), len(all_snapshots)) == (
        2,
        3,
    ) and initial_snapshots < all_snapshots

    assert_rows_equal(
        segment_history_backfill(
            spark, awkward_dir, output_dir, months=3, redo=[date(2022, 7, 1)]
        ),
        rows,
    )
    assert [name for name, *_ in all_snapshots - list_snapshots()] == [
        "snapshot_date=2022-07-01"
    ]
    assert_rows_equal(spark.read.parquet(str(table_dir)).select(history.columns), rows)
