from pathlib import Path

import pytest
from tests.compare import Database, assert_rows_equal
from tillwise.jobs import updates
from tillwise.jobs.marts import materialize_marts
from tillwise.plans.staging import get_shared_folder
from tillwise.sources.warehouse import Warehouse


def test_upsert_leaves_only_staged_changes_in_shared_folder(
    spark, awkward_dir, output_dir
):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("*/*"))
    merged_df = updates.upsert_price_list(spark, awkward_dir, output_dir)
    assert [
        path.name.partition("-")[0]
        for path in set(shared_dir.glob("*/*")) - existing_paths
    ] == ["changes"]
    Database(awkward_dir).assert_defines("upsert_price_list", merged_df)


def test_feed_merge_is_idempotent_after_interruption(
    spark, awkward_dir, output_dir, stop_at_commit
):
    database = Database(awkward_dir)
    warehouse = Warehouse(spark, output_dir)
    stop_at_commit(2, after=True)
    with pytest.raises(InterruptedError):
        updates.merge_receipt_feed(spark, awkward_dir, output_dir)
    updates.merge_receipt_feed(spark, awkward_dir, output_dir)
    assert_rows_equal(
        warehouse.read("card_transactions"), database.defined("merged_transactions")
    )
    assert_rows_equal(warehouse.read("checks"), database.defined("merged_checks"))
    winning_ids, applied_ids = (
        set(database.defined(name, "message_id"))
        for name in ("winning_messages", "applied_messages")
    )
    assert_rows_equal(
        warehouse.read("receipt_feed_quarantine").select("message_id"),
        winning_ids - applied_ids,
    )
