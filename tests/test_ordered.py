"""Test that sliced windows match standard windows and distribute each hot key across multiple tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tests.builders import create_df, settings
from tests.compare import assert_rows_equal
from tillwise.plans import ordered
from tillwise.plans.ordered import (
    KeyWindows,
    apply_by_key,
    top_n_per_key,
    with_global_row_number,
)
from tillwise.plans.skew import find_hot_keys, lookup_join
from tillwise.plans.staging import stage


@pytest.fixture(scope="module")
def rows(spark):
    """Build a DataFrame with hot keys 1 and 2, frequent ties in `time`, and nulls in `time`, `kind` and `value`."""
    rng = Random(1)
    data = [
        (
            rng.choice([1, 1, 2, 2, rng.randrange(3, 30)]),
            rng.choice([None, 5, 5, 5, rng.randrange(10)]),
            row_id,
            rng.choice([None, "a", "b", f"rare{row_id % 40}"]),
            rng.choice([None, rng.randrange(-9, 10)]),
        )
        for row_id in range(400)
    ]
    return stage(
        create_df(
            spark, "key bigint, time int, id bigint, kind string, value bigint", data
        ),
        "rows",
    )


def test_hot_keys_must_exceed_both_thresholds(rows, request):
    assert find_hot_keys(rows, "key") == {}
    request.getfixturevalue("sliced_hot_keys")
    assert sorted(find_hot_keys(rows, "key")) == [1, 2]
    assert find_hot_keys(rows.limit(0), "key") == {}


@pytest.mark.usefixtures("sliced_hot_keys")
@pytest.mark.parametrize(
    ("order", "work"),
    [
        (["time", "id"], lambda df, windows: windows.number(df, "out")),
        (["time", "id"], lambda df, windows: windows.number(df, "out", ["kind"])),
        (["time"], lambda df, windows: windows.number(df, "out")),
        (
            ["time", "id"],
            lambda df, windows: windows.running_sum(df, "out", col("value")),
        ),
        (["time", "id"], lambda df, windows: windows.previous(df, "out", ["kind"])),
        (["time", "id"], lambda df, windows: windows.totals(df, out=F.sum("value"))),
        (
            ["time", "id"],
            lambda df, windows: windows.totals(df, ["kind"], out=F.max("value")),
        ),
        (
            ["time"],
            lambda df, windows: df.withColumn("out", F.count("*").over(windows.ties())),
        ),
    ],
    ids=[
        "number",
        "number within",
        "tied numbers",
        "running sum",
        "previous",
        "totals",
        "totals within",
        "ties",
    ],
)
def test_sliced_windows_match_standard_windows(rows, order, work):
    def apply_window(df, windows):
        return work(df, windows).select("id", "out")

    assert_rows_equal(
        apply_by_key(rows, "key", order, apply_window),
        apply_window(rows, KeyWindows("key", order)),
    )


@pytest.mark.usefixtures("sliced_hot_keys")
def test_hot_key_is_split_into_balanced_slices(spark):
    single_key_df = spark.range(4_000).withColumn("key", lit(1))
    slice_sizes = apply_by_key(
        single_key_df,
        "key",
        ["id"],
        lambda df, _: df.groupBy(df.columns[1:]).count().select("count"),
    )
    assert max(row["count"] for row in slice_sizes.collect()) < 1_600


@pytest.mark.usefixtures("sliced_hot_keys")
def test_global_row_number_is_sequential_across_table(rows):
    numbered = with_global_row_number(
        rows.withColumn("down", -col("id")), ["down"], "place"
    )
    assert_rows_equal(
        numbered.select("id", "place"),
        [(row_id, 400 - row_id) for row_id in range(400)],
    )


@pytest.mark.usefixtures("sliced_hot_keys")
def test_top_n_is_unchanged_above_window_group_limit_threshold(spark, rows):
    order = [-col("time"), col("id")]
    expected = top_n_per_key(rows, "key", order, 50, "rank").collect()
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert_rows_equal(top_n_per_key(rows, "key", order, 50, "rank"), expected)


def test_lookup_join_keeps_duplicate_hot_key_rows_distributed(spark):
    lines = spark.range(0, 300_000, 1, 6).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    headers = spark.range(300_000).select(col("id").alias("key"), lit(1).alias("found"))
    joined = lookup_join(lines, headers, "key")
    assert joined.count() == 300_000
    assert joined.filter("key = 0").select(spark_partition_id()).distinct().count() == 6


def test_window_partition_size_does_not_grow_with_table_size(spark, monkeypatch):
    def get_max_partition_size(num_rows):
        keys_df = stage(
            spark.range(num_rows).select(xxhash64("id").alias("key"), "id"), "keys"
        )
        numbered = apply_by_key(
            keys_df,
            "key",
            ["id"],
            lambda df, windows: windows.number(df, "place"),
            hot={},
        )
        partition_sizes = [
            count
            for _, count in numbered.groupBy(spark_partition_id())
            .sum("place")
            .collect()
        ]
        assert sum(partition_sizes) == num_rows
        return max(partition_sizes)

    monkeypatch.setattr(ordered, "WINDOW_TASK_BYTES", 2**16)
    assert get_max_partition_size(240_000) < 1.5 * get_max_partition_size(60_000)


@pytest.mark.usefixtures("sliced_hot_keys")
def test_global_row_number_without_ties_avoids_second_shuffle(rows, capsys):
    numbered = with_global_row_number(
        rows.withColumn("down", -col("id")), ["down"], "place", keep=["id"]
    )
    numbered.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(numbered, [(row_id, 400 - row_id) for row_id in range(400)])


@pytest.mark.usefixtures("sliced_hot_keys")
def test_large_hot_key_uses_more_tasks_than_shuffle_partitions(spark, monkeypatch):
    def select_row_numbers(df, windows):
        return windows.number(df, "place").select("place")

    monkeypatch.setattr(ordered, "WINDOW_TASK_BYTES", 2**13)
    single_key_df = stage(
        spark.range(40_000).select(lit(1).alias("key"), xxhash64("id").alias("id")),
        "one-key",
    )
    numbered = apply_by_key(
        single_key_df, "key", ["id"], select_row_numbers, hot={1: 4.0}
    )
    partition_stats = (
        numbered.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("place"))
        .collect()
    )
    assert sum(row_number_sum for _, _, row_number_sum in partition_stats) == sum(
        range(40_001)
    )
    assert max(size for _, size, _ in partition_stats) < 40_000 / 6
