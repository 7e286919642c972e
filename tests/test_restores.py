"""Test restoring tables from their exports. All names and malformed records are synthetic."""

import re
from pathlib import Path

import pytest

from tests.builders import list_data_files, read_rows
from tests.compare import assert_rows_equal
from tillwise.jobs.restores import restore_from_export, restore_tables
from tillwise.plans import ordered
from tillwise.schema import STORED_TABLES
from tillwise.sources.stored import open_stored_tables
from tillwise.sources.tables import open_tables
from tillwise.sources.warehouse import Warehouse


def test_interrupted_restore_resumes_and_recovers_all_rows(
    spark, chain, output_dir, stop_at_commit
):
    data_dir = chain(
        personal_data=[(1, "Ёлка", None, "a@shop.test", None)],
        cards=[(10, 1)],
        sku_group=[(1, "NULL"), (2, ""), (3, None), (4, 'say "hi",\r\n' * 5_000)],
        product_matrix=[(7, " padded\\ \r", 4)],
        trade_points=[(1, 7, "0.0000000000001", None)] * 2,
        card_transactions=[(100, 10, -5.5, "2022-03-13 02:30:00", 1)],
        checks=[
            (100, 7, 1, 5, 5, 0),
            (100, 7, 1, 5, 5, 0),
            (999, 7, None, None, None, None),
        ],
        date_formation_analysis=[(None,)],
    )
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        restore_from_export(spark, data_dir, output_dir)
    committed_files = list_data_files(Path(output_dir, "tables", "sku_group"))
    assert committed_files and not Path(output_dir, "tables", "cards").exists()

    report = restore_from_export(spark, data_dir, output_dir)
    assert committed_files == list_data_files(Path(output_dir, "tables", "sku_group"))
    assert_rows_equal(
        report.filter("multiline_records = 1").select("table_name"),
        [("sku_group",), ("product_matrix",)],
    )
    for name in STORED_TABLES:
        assert_rows_equal(
            open_tables(spark, f"{output_dir}/tables")[name], read_rows(data_dir, name)
        )


def test_rejected_table_blocks_child_tables_until_its_file_is_fixed(
    spark, tmp_path, output_dir
):
    file_contents = {
        "sku_group": "1;Tea\n1;Tea\n2;Baker's\nx;Tea",
        "product_matrix": "7;Green;1",
        "checks": "1;7;1;5;5;0",
    }
    for name in STORED_TABLES:
        (tmp_path / f"{name}.txt").write_text(file_contents.get(name, ""))

    def restore_and_get_rejections():
        report = restore_tables(
            spark, str(tmp_path), output_dir, delimiter=";", extension="txt"
        )
        assert report.count() == 8
        return report.filter("NOT restored").select(
            "table_name", "record_count", "bad_records", "reason"
        )

    orphans = [(name, 1, 1, "missing_parent") for name in ("product_matrix", "checks")]
    assert_rows_equal(
        restore_and_get_rejections(),
        [("sku_group", 4, 3, "bad_text, bad_value, repeated_key"), *orphans],
    )
    assert all(open_tables(spark, output_dir)[name].isEmpty() for name in file_contents)
    (tmp_path / "sku_group.txt").write_text("1;Tea")
    assert restore_and_get_rejections().isEmpty()
    assert_rows_equal(open_tables(spark, output_dir).checks, [(1, 7, 1, 5, 5, 0)])


def test_restore_does_not_overwrite_existing_warehouse(spark, awkward_dir, output_dir):
    Warehouse(spark, output_dir).replace("cards", open_tables(spark, awkward_dir).cards)
    with pytest.raises(FileExistsError, match="restore into a new folder"):
        restore_tables(spark, awkward_dir, output_dir)


@pytest.mark.parametrize("tasks", [6, 18])
def test_line_to_header_join_partition_count_scales_with_input_size(
    spark, chain, output_dir, written_plans, monkeypatch, tasks
):
    lines = [(receipt, 1, 1, 10, 10, 0) for receipt in (1, 1, 2, None)]
    data_dir = chain(card_transactions=[(1, 1, 10, "2022-03-13", 1)], checks=lines)
    monkeypatch.setattr(
        ordered, "source_bytes", lambda df: tasks * ordered.WINDOW_TASK_BYTES
    )
    open_stored_tables(spark, data_dir, output_dir).seed(["checks"])
    assert re.search(
        rf"hashpartitioning\(transaction_id#\w+, {tasks}\)", "".join(written_plans)
    )
    line_partitions = (
        Warehouse(spark, output_dir)
        .read("checks", with_partition=True)
        .select("transaction_id", "sales_month")
    )
    assert_rows_equal(
        line_partitions,
        [(1, "2022-03"), (1, "2022-03"), (2, "undated"), (None, "undated")],
    )
