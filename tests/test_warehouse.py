import shutil
import time
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.builders import list_data_files, get_parent_dirs, create_df, settings
from tests.compare import assert_rows_equal
from tillwise.filesystem import Folder
from tillwise.plans.frames import run_concurrently
from tillwise.plans.staging import get_shared_folder, stage, staging_scope
from tillwise.sources import table_files
from tillwise.sources.layouts import Layout
from tillwise.sources.stored import TableDiff
from tillwise.sources.warehouse import (
    COMMIT_GRACE_SECONDS_CONF,
    Append,
    Merge,
    Replace,
    Warehouse,
)

TENS_LAYOUT = Layout("tens", "key DIV 10")


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "key bigint, value string", pairs)


def test_changes_apply_in_order(warehouse, rows):
    warehouse.commit(Replace("t", rows((1, "a"), (1, "b"), (2, "c"), (3, "d"))))
    warehouse.commit(Merge("t", rows((1, "e")), rows((1, ""), (2, "")).select("key")))
    warehouse.commit(Append("t", rows((2, "f"), (4, "g"))))
    warehouse.commit(Merge("t", rows(), rows((4, "")).select("key")))
    assert_rows_equal(warehouse.read("t"), [(1, "e"), (2, "f"), (3, "d")])


def test_replace_exposes_current_rows_as_parquet_and_archives_old_rows(
    spark, output_dir, warehouse, rows
):
    warehouse.replace("t", rows((1, "old")))
    assert_rows_equal(warehouse.replace("t", rows((1, "new"))), [(1, "new")])
    assert_rows_equal(spark.read.parquet(f"{output_dir}/t"), [(1, "new")])
    assert_rows_equal(spark.read.parquet(f"{output_dir}/_replaced/t/*"), [(1, "old")])


def test_failed_commit_publishes_no_changes(warehouse, rows):
    warehouse.commit(Replace("t", rows((1, "old"))), marks={"step": 1})
    failing_df = rows((1, "x")).selectExpr(
        "CAST(raise_error(value) AS STRING) AS value"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.commit(
            Replace("t", rows((1, "new"))), Replace("u", failing_df), marks={"step": 2}
        )
    assert_rows_equal(warehouse.read("t"), [(1, "old")])
    assert "u" not in warehouse
    assert warehouse.mark("step") == 1


def test_merge_rewrites_only_partitions_with_deleted_rows(
    spark, output_dir, warehouse, rows, capsys
):
    warehouse.commit(
        Replace(
            "t", rows((1, "a"), (11, "b"), (12, "c"), (21, "d"), (31, "e")), TENS_LAYOUT
        )
    )
    files_before = list_data_files(output_dir)
    keys_df = rows((11, ""), (31, ""), (2, "")).select("key")
    warehouse.commit(Merge("t", rows((11, "f"), (22, "g"), (41, "h")), keys_df))
    assert get_parent_dirs(files_before - list_data_files(output_dir)) == {
        "t/tens=1",
        "t/tens=3",
    }
    assert get_parent_dirs(list_data_files(output_dir) - files_before) == {
        "t/tens=1",
        "t/tens=2",
        "t/tens=4",
    }
    expected = [(1, "a"), (11, "f"), (12, "c"), (21, "d"), (22, "g"), (41, "h")]
    assert_rows_equal(spark.read.parquet(f"{output_dir}/t").drop("tens"), expected)
    warehouse.read("t").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_empty_change_is_noop_and_emptied_table_keeps_schema(
    spark, output_dir, warehouse, rows
):
    df = rows((11, "a"))
    warehouse.commit(Replace("t", df, TENS_LAYOUT), Replace("u", df))
    files_before = list_data_files(output_dir)
    versions = [warehouse.state(table).version for table in "tu"]
    warehouse.commit(
        Merge("t", rows(), rows((2, "")).select("key")), Append("u", rows())
    )
    assert (files_before, versions) == (
        list_data_files(output_dir),
        [warehouse.state(table).version for table in "tu"],
    )
    warehouse.commit(Merge("t", rows(), df.select("key")))
    assert spark.read.parquet(f"{output_dir}/t").select("key", "value").collect() == []


def test_new_instance_recovers_commit_interrupted_between_renames(
    spark, output_dir, rows, monkeypatch
):
    warehouse = Warehouse(spark, output_dir)
    original_move = Folder.move
    warehouse.commit(
        Replace("t", rows((1, ""), (2, "kept"), (11, "")), TENS_LAYOUT),
        Replace("u", rows()),
    )
    warehouse.commit(Replace("log", rows()))
    for fail_at in range(8):
        rename_counter, new_df = count(), rows((1, str(fail_at)), (11, str(fail_at)))

        def move_or_fail(
            folder, name, new_name, fail_at=fail_at, rename_counter=rename_counter
        ):
            if next(rename_counter) == fail_at:
                raise InterruptedError("stopped by the test")
            original_move(folder, name, new_name)

        monkeypatch.setattr(Folder, "move", move_or_fail)
        with pytest.raises(InterruptedError):
            warehouse.commit(
                Merge("t", new_df, new_df.select("key")),
                Replace("u", new_df),
                Append("log", new_df.coalesce(1)),
            )
        warehouse = Warehouse(spark, output_dir)
        assert_rows_equal(
            warehouse.read("t"), [*warehouse.read("u").collect(), (2, "kept")]
        )
        assert_rows_equal(
            warehouse.read("log"),
            [(key, str(step)) for key in (1, 11) for step in range(fail_at + 1)],
        )


def test_commit_from_another_application_is_recovered_after_grace_period(
    spark, output_dir, rows, stop_at_commit
):
    stop_at_commit(1, after=True)
    with pytest.raises(InterruptedError):
        Warehouse(spark, output_dir).replace("t", rows((1, "a")))
    copied_dir = shutil.copytree(output_dir, f"{output_dir}-copy")
    start_time = time.monotonic()
    with settings(spark, {COMMIT_GRACE_SECONDS_CONF: "1"}):
        assert (
            "t" in Warehouse(spark, copied_dir) and time.monotonic() - start_time >= 1
        )
    assert_rows_equal(spark.read.parquet(f"{copied_dir}/t"), [(1, "a")])


def test_replace_does_not_overwrite_unmanaged_files(output_dir, warehouse, rows):
    unmanaged_file = Path(output_dir, "t", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("precious")
    with pytest.raises(FileExistsError, match="not this warehouse's"):
        warehouse.replace("t", rows())
    assert unmanaged_file.read_text() == "precious"


def test_concurrent_commits_in_one_application_are_not_lost(spark, output_dir):
    steps = [f"step-{number}" for number in range(24)]
    run_concurrently(
        spark, lambda step: Warehouse(spark, output_dir).commit(marks={step: 1}), steps
    )
    assert all(map(Warehouse(spark, output_dir).mark, steps))


def test_table_is_rebuilt_only_when_inputs_or_table_change(warehouse, rows):
    assert_rows_equal(
        warehouse.build("t", "monday", lambda: rows((1, "a"))), [(1, "a")]
    )
    assert_rows_equal(
        warehouse.build("t", "monday", lambda: rows((1, "b"))), [(1, "a")]
    )
    assert_rows_equal(
        warehouse.build("t", "tuesday", lambda: rows((1, "c"))), [(1, "c")]
    )
    warehouse.commit(Append("t", rows((2, "d"))))
    assert_rows_equal(
        warehouse.build("t", "tuesday", lambda: rows((1, "e"))), [(1, "e")]
    )


def test_rejects_invalid_changes_and_unknown_tables(warehouse, rows):
    df = rows((1, "a"))
    warehouse.commit(Replace("t", df))
    warehouse.commit(Merge("t", df, df.select("key")))
    with pytest.raises(ValueError, match="do not fit"):
        warehouse.commit(Append("t", df.drop("value")))
    with pytest.raises(ValueError, match="one change per table"):
        warehouse.commit(Append("t", df), Merge("t", df, df.select("value")))
    with pytest.raises(KeyError, match="no table 'u'"):
        warehouse.read("u")


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3), "outside")
    with staging_scope(spark):
        inner_path = Path(
            urlparse(stage(spark.range(3), "inside").inputFiles()[0]).path
        )
        assert inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.usefixtures("pruned_lookups")
def test_merge_shuffles_only_delete_candidates(spark, warehouse, rows, monkeypatch):
    colliding_key = 7 + 2**26
    existing_rows = [(key, "old") for key in (*range(-5, 300), 8, colliding_key, None)]
    warehouse.commit(
        Replace(
            "table",
            rows(*existing_rows),
            Layout("half", "pmod(coalesce(key, 0), 2)", "key"),
        )
    )
    shuffled_counts = []
    original_gather = table_files._gathered

    def count_and_gather(df, layout):
        shuffled_counts.append(df.count())
        return original_gather(df, layout)

    monkeypatch.setattr(table_files, "_gathered", count_and_gather)
    keys_df = rows((7, ""), (8, ""), (-3, ""), (None, "")).select("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse.commit(Merge("table", rows((7, "new")), keys_df))
    assert_rows_equal(
        warehouse.read("table"),
        [(7, "new"), *(row for row in existing_rows if row[0] not in (7, 8, -3))],
    )
    assert shuffled_counts == [2]


@pytest.mark.usefixtures("pruned_lookups")
@pytest.mark.parametrize("checksums_collide", [False, True])
def test_checksum_based_diff_is_exact(
    spark, warehouse, monkeypatch, written_plans, checksums_collide
):
    schema = "key long, value long"
    unchanged_rows = [(1, 5), (1, None)]
    warehouse.commit(
        Replace(
            "rows",
            create_df(
                spark, schema, [*unchanged_rows, (2, 5), (3, 5), (3, 5), (4, 5), (9, 9)]
            ),
            TENS_LAYOUT,
        )
    )
    if checksums_collide:
        monkeypatch.setattr(F, "hash", lambda *columns: expr("hash(key)"))
    restated_df = create_df(spark, schema, [*unchanged_rows, (2, 6), (3, 5), (5, 5)])
    images_df = TableDiff(
        warehouse, "rows", restated_df, spark.range(6).toDF("key")
    ).images
    assert_rows_equal(
        images_df.filter("image = 'before'").select("key", "value"),
        [(2, 5), (3, 5), (3, 5), (4, 5)],
    )
    assert_rows_equal(
        images_df.filter("image = 'after'").select("key", "value"),
        [(2, 6), (3, 5), (5, 5)],
    )
    assert any("hash(key" in plan for plan in written_plans)


@pytest.mark.usefixtures("pruned_lookups")
def test_delete_shuffles_only_rows_with_ambiguous_bitmap_matches(
    spark, warehouse, monkeypatch
):
    collision_offset, shuffled_keys = 2**26, []

    def record_and_write(df, path, layout, retained, *args):
        shuffled_keys.extend(row.key for row in retained.scattered.collect())
        return table_files.write_files(df, path, layout, retained, *args)

    def assert_and_anti_join(df, keys_df, hot):
        assert_rows_equal(
            df.select("key"),
            [(1,), (2,), (collision_offset + 1,), (collision_offset + 2,)],
        )
        return df.join(keys_df, keys_df.columns, "left_anti")

    keys = [
        (1,),
        (2,),
        (3,),
        (100,),
        (100,),
        (101,),
        (collision_offset + 1,),
        (collision_offset + 2,),
    ]
    warehouse.commit(Replace("rows", create_df(spark, "key long", keys), TENS_LAYOUT))
    monkeypatch.setattr("tillwise.sources.warehouse.write_files", record_and_write)
    monkeypatch.setattr("tillwise.sources.warehouse.without_keys", assert_and_anti_join)
    warehouse.commit(
        warehouse.withdrawal(
            "rows",
            create_df(spark, "key long", [(1,), (100,), (collision_offset + 2,)]),
        )
    )
    assert_rows_equal(
        warehouse.read("rows"), [(2,), (3,), (101,), (collision_offset + 1,)]
    )
    assert sorted(shuffled_keys) == [2, collision_offset + 1]
