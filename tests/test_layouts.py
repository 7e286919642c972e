"""Tests that month partitioning, bucketing, key statistics and Bloom filters avoid unnecessary work."""

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.builders import (
    append_rows,
    list_data_files,
    build_delivered_lines,
    get_parent_dirs,
    settings,
)
from tests.compare import assert_rows_equal
from tillwise.jobs import marts
from tillwise.jobs.updates import restate_history_months
from tillwise.marts import open_marts
from tillwise.plans import ordered
from tillwise.plans.pruning import semi_join_batch
from tillwise.plans.skew import HOT_KEY_MIN_ROWS_CONF, find_hot_keys
from tillwise.sources.layouts import choose_bucket_count
from tillwise.sources.stored import open_stored_tables
from tillwise.sources.warehouse import Append, Warehouse

MONTH_PARTITIONED_TABLES = ("card_transactions", "checks", "purchase_history")
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "9999"}


@pytest.fixture
def half_year(chain):
    """Create one receipt per month for six months, an undated receipt and a line with a late-arriving header."""
    timestamps = [*(f"2022-0{month}-15" for month in range(1, 7)), None]
    return chain(
        cards=[(1, 1)],
        sku_group=[(1, "Tea")],
        product_matrix=[(1, "Green", 1)],
        trade_points=[(1, 1, 4, 10)],
        card_transactions=[
            (receipt_id, 1, 10, timestamp, 1)
            for receipt_id, timestamp in enumerate(timestamps, 1)
        ],
        checks=[(receipt_id, 1, 1, 10, 10, 0) for receipt_id in range(1, 9)],
        date_formation_analysis=[("2022-06-20",)],
        import_lines=build_delivered_lines(
            ("card_transactions", "late", ["8,1,10,20.02.2022 9:00:00,1"])
        ),
    )


def read_receipt_months(output_dir, table):
    return dict(
        duckdb.sql(
            f"SELECT transaction_id, sales_month FROM '{output_dir}/{table}/*/*.parquet'"
        ).fetchall()
    )


def test_correction_rewrites_only_affected_month_partitions(
    spark, half_year, output_dir, stop_at_commit
):
    assert (
        restate_history_months(spark, half_year, output_dir)
        .agg(F.sum("row_count"))
        .first()[0]
        == 7
    )
    files_before = {
        table: list_data_files(Path(output_dir, table))
        for table in MONTH_PARTITIONED_TABLES
    }
    append_rows(
        half_year,
        "transaction_feed",
        [(1, 3, 2, False, 1, 10, "2022-04-01", 1, "2022-07-01")],
    )
    append_rows(half_year, "check_feed", [(1, 1, 1, 1, 10, 9, 1, "2022-07-01")])
    stop_at_commit(1, after=True)
    with pytest.raises(InterruptedError):
        restate_history_months(spark, half_year, output_dir)

    versions = {
        table: Warehouse(spark, output_dir).state(table).version
        for table in MONTH_PARTITIONED_TABLES
    }
    report_df = restate_history_months(spark, half_year, output_dir).filter(
        "paid_before IS DISTINCT FROM paid_after"
    )
    assert_rows_equal(
        report_df,
        [
            ("2022-03", 0, 1, 0, 0, 10, None, 6, None),
            ("2022-04", 1, 0, 0, 2, 10, 19, 6, 11),
        ],
    )
    for table in MONTH_PARTITIONED_TABLES:
        assert Warehouse(spark, output_dir).state(table).version == versions[table]
        changed_partitions = get_parent_dirs(
            files_before[table] ^ list_data_files(Path(output_dir, table))
        )
        assert changed_partitions == {"sales_month=2022-03", "sales_month=2022-04"}
        assert (
            read_receipt_months(output_dir, table).items()
            >= {3: "2022-04", 7: "undated"}.items()
        )


def test_date_range_prunes_month_partitions(spark, half_year, capsys):
    def get_pruned_tables(**options):
        margins_df = marts.group_margin_recent_days(
            spark, half_year, days=40, **options
        )
        with settings(spark, UNTRUNCATED_PLAN_CONF):
            margins_df.explain()
        assert_rows_equal(margins_df, [(1, 1, 2, 12)])
        partition_filter_pattern = (
            r"/(\w+)\], PartitionFilters: \[[^]]*>= 2022-05\)[^]]*<= 2022-06\)"
        )
        return sorted(re.findall(partition_filter_pattern, capsys.readouterr().out))

    open_stored_tables(spark, half_year, half_year).seed(["checks"])
    assert get_pruned_tables() == ["card_transactions", "checks"]
    marts.purchase_history_mart(spark, half_year, half_year)
    assert get_pruned_tables(marts_dir=half_year) == ["purchase_history"]


def test_writes_record_key_counts_so_reads_skip_sampling(
    spark, output_dir, monkeypatch
):
    def create_receipts_df(count, hot_card_id):
        card_id = (
            when(col("id") % 2 == 0, hot_card_id)
            .otherwise(col("id"))
            .alias("customer_card_id")
        )
        timestamp = (
            lit("2022-01-01").cast("timestamp_ntz").alias("transaction_datetime")
        )
        store_id = col("id").alias("transaction_store_id")
        return spark.range(count).select(
            xxhash64("id").alias("transaction_id"), card_id, timestamp, store_id
        )

    def find_hot_cards():
        return find_hot_keys(
            Warehouse(spark, output_dir).read("card_transactions"), "customer_card_id"
        )

    monkeypatch.setattr(type(spark.range(0)), "sample", None)
    with settings(
        spark, {HOT_KEY_MIN_ROWS_CONF: "2000", "spark.sql.shuffle.partitions": "10"}
    ):
        Warehouse(spark, output_dir).replace(
            "card_transactions", create_receipts_df(20_000, -1)
        )
        assert find_hot_cards() == {-1: pytest.approx(5, rel=0.1)}
        Warehouse(spark, output_dir).commit(
            Append("card_transactions", create_receipts_df(30_000, -2))
        )
        assert find_hot_cards() == {
            -1: pytest.approx(2, rel=0.1),
            -2: pytest.approx(3, rel=0.1),
        }


@pytest.mark.usefixtures("sliced_hot_keys")
def test_plain_files_are_sampled_once_per_table_and_version(
    spark, half_year, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    sampled_columns = []
    original_sample = dataframe_cls.sample

    def record_and_sample(df, fraction, seed):
        sampled_columns.append(df.columns)
        return original_sample(df, fraction, seed=seed)

    def build_and_get_sampled_columns():
        sampled_columns.clear()
        open_marts(spark, half_year).history.count()
        return sorted(sampled_columns)

    monkeypatch.setattr(dataframe_cls, "sample", record_and_sample)
    assert build_and_get_sampled_columns() == [
        ["customer_card_id", "transaction_store_id"],
        ["transaction_id", "sku_id"],
    ]
    assert build_and_get_sampled_columns() == []
    append_rows(half_year, "checks", [(1, 1, 1, 10, 10, 0)])
    assert build_and_get_sampled_columns() == [["transaction_id", "sku_id"]]


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.usefixtures("pruned_lookups")
def test_small_batch_skips_row_groups_without_matching_keys(spark, output_dir):
    def create_cards_df(start, end, num_partitions=1):
        """Create cards with hashed IDs so that min/max statistics cannot prune any file."""
        return spark.range(start, end, 1, num_partitions).selectExpr(
            "xxhash64(id) AS customer_card_id", "id AS customer_id"
        )

    stored_df = Warehouse(spark, output_dir).replace(
        "cards", create_cards_df(0, 80_000, 16)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            count_scanned_rows(
                semi_join_batch(
                    stored_df, create_cards_df(80_000, 80_200), "customer_card_id"
                )
            )
            == 0
        )
        matched_df = semi_join_batch(
            stored_df, create_cards_df(79_998, 80_200), "customer_card_id"
        )
        assert count_scanned_rows(matched_df) <= 5_000 and matched_df.count() == 2


@pytest.mark.parametrize("megabytes", [40, 400, 2_400, 100_000])
def test_bucket_size_fits_one_task(megabytes):
    assert megabytes / choose_bucket_count(megabytes * 2**20) < 10
