"""Idempotent jobs that update the stored tables and marts. Each table is updated in a single commit.

The point-of-sale (POS) feeds are assumed to contain every message since the tables in `data_dir` were written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.marts import Marts, open_output_marts
from tillwise.operators.feed import receipt_totals
from tillwise.operators.groups import GROUP_COLUMNS
from tillwise.operators.records import checked_records, set_aside
from tillwise.operators.segments import CUSTOMER_COLUMNS
from tillwise.operators.upserts import (
    get_latest_changes,
    upsert_customers,
    upsert_prices,
)
from tillwise.plans.frames import anti_join
from tillwise.plans.pruning import semi_join_batch
from tillwise.plans.staging import stage, stage_and_clean_up
from tillwise.refresh import (
    MONTH_REPORT,
    merge_feeds,
    refresh_customers,
    refresh_groups,
    restate_months,
)
from tillwise.schema import (
    CARD_TRANSACTIONS,
    CHECKS,
    PERSONAL_DATA,
    STORE_SKU,
    TRADE_POINTS,
    TableSpec,
)
from tillwise.sources.stored import StoredTables, open_stored_tables
from tillwise.sources.tables import open_tables
from tillwise.sources.warehouse import Replace, Warehouse
from tillwise.upkeep import REBUILD_BEYOND, bring_up_to_date


def upsert_personal_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming customer records into `personal_data` and return the table with each row's merge outcome.

    Records that are malformed or fail validation go to `personal_data_quarantine`.
    """
    return upsert_customers(
        *_upsert(
            spark, data_dir, output_dir, PERSONAL_DATA, [PERSONAL_DATA.primary_key]
        )
    )


def upsert_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming prices into `trade_points` and return the table with each row's merge outcome.

    Records that are malformed or reference no known product go to `trade_points_quarantine`.
    """
    return upsert_prices(*_upsert(spark, data_dir, output_dir, TRADE_POINTS, STORE_SKU))


def merge_receipt_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply POS sales, corrections and voids to `card_transactions` and `checks`.

    Returns every receipt header after the merge, with its line item totals. Messages that cannot be applied go to
    `receipt_feed_quarantine`. Once the tables exist in `output_dir`, new sales are appended to their monthly
    partitions, and only partitions with corrected or voided receipts are rewritten.
    """
    warehouse = Warehouse(spark, output_dir)
    merge_feeds(open_tables(spark, data_dir), warehouse)
    return receipt_totals(
        warehouse.read(CARD_TRANSACTIONS.name), warehouse.read(CHECKS.name)
    )


def restate_history_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the POS feeds to the receipts and purchase history, and report the changes per month.

    Headers, line items and history are partitioned by month and updated in one commit; unaffected partitions are not
    rewritten. The report covers every month in the old or new history, with its added, removed and changed rows, and
    its revenue and margin before and after. It stays the same until new feed messages arrive.
    """
    warehouse = Warehouse(spark, output_dir)
    restate_months(open_tables(spark, data_dir), warehouse)
    return warehouse.read(MONTH_REPORT)


def update_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    marts_dir: str | None = None,
    rebuild_beyond: float = REBUILD_BEYOND,
) -> DataFrame:
    """Sync the four marts with the warehouse tables in `data_dir`, regardless of which jobs changed the tables.

    The marts are stored in `marts_dir`, which defaults to `data_dir`. Only receipts affected by the change log are
    repriced, and only their customers' metrics are recomputed, unless the affected fraction of receipts exceeds
    `rebuild_beyond`. Returns each mart's action (`kept`, `updated` or `rebuilt`) and the affected counts. The counts
    are null if the log cannot determine them, as on an initial build or after a full table overwrite.
    """
    outcomes = bring_up_to_date(
        open_output_marts(spark, data_dir, marts_dir or data_dir), rebuild_beyond
    )
    return spark.createDataFrame(
        outcomes,
        "mart string, action string, touched_receipts long, touched_customers long",
    )


def reprice_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rebuild_beyond: float = REBUILD_BEYOND,
) -> DataFrame:
    """Upsert incoming prices into `trade_points`, propagate them to the four marts, and return the purchase history.

    Correcting a purchase price restates the cost of past sales, and adding a missing price backfills the sales that
    were excluded without it. The marts are updated as in `update_marts`; missing ones are built first.
    """
    stored_tables = open_stored_tables(spark, data_dir, output_dir)
    stored_tables.seed([TRADE_POINTS.name])
    marts = Marts(stored_tables.tables, stored_tables.warehouse)
    bring_up_to_date(marts, rebuild_beyond)
    upsert_price_list(spark, data_dir, stored_tables.warehouse.folder.path(""))
    bring_up_to_date(marts, rebuild_beyond)
    return marts.stored("purchase_history")


def move_analysis_date(
    spark: SparkSession, data_dir: str, *, to: datetime, marts_dir: str | None = None
) -> DataFrame:
    """Set `to` as the analysis date of the warehouse at `data_dir` and of its marts (in `marts_dir`, if given).

    No receipts are scanned and no customer or group rows are rewritten, because churn and segments are derived from
    the date at read time. Returns the new date.
    """
    marts = open_output_marts(spark, data_dir, marts_dir or data_dir)
    StoredTables(marts.tables, Warehouse(spark, data_dir)).set_analysis_date(to)
    marts.move_date(to)
    return marts.tables.date_formation_analysis


def refresh_customers_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the customers mart from the POS feeds, as of their latest message.

    Metrics are recomputed only for customers whose receipts changed since the last refresh, whether or not the feeds
    have since been merged into the tables. All customers are then re-ranked. Any other change to the tables, such as
    an import, triggers a full rebuild first.
    """
    marts = open_output_marts(spark, data_dir, output_dir)
    refresh_customers(marts)
    return marts.customers.select(CUSTOMER_COLUMNS)


def refresh_groups_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the history, periods and groups marts from the POS feeds, and return the groups mart.

    Only receipts that changed since the last refresh are repriced, and only their customers' metrics are recomputed
    from the stored history. Other customers' date-dependent group metrics are derived at read time. Any other change
    to the tables, such as an import, triggers a full rebuild first.
    """
    marts = open_output_marts(spark, data_dir, output_dir)
    refresh_groups(marts)
    return marts.groups.select(GROUP_COLUMNS)


def _upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: TableSpec,
    key: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Upsert a table's incoming records on `key`; return the pre-merge table and the applied changes."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stored_tables = StoredTables(tables, warehouse)
    stored_tables.seed([spec.name])

    def merge_changes() -> DataFrame:
        records = checked_records(tables.import_lines, spec, tables)
        changes_df = stage(get_latest_changes(records, spec, key), "changes")
        preimage_df = stage(
            semi_join_batch(warehouse.read(spec.name), changes_df, *key), "replaced"
        )
        quarantine_write = Replace(f"{spec.name}_quarantine", set_aside(records))
        warehouse.commit(
            quarantine_write,
            *stored_tables.restating({spec.name: changes_df}, changes_df.select(*key)),
        )
        return changes_df.withColumn("is_new", lit(True)).unionByName(
            preimage_df.withColumn("is_new", lit(False))
        )

    change_log_df = stage_and_clean_up(spark, "changes", merge_changes)
    changes_df, preimage_df = (
        change_log_df.filter(col("is_new") == is_new).select(spec.columns)
        for is_new in (True, False)
    )
    return (
        anti_join(warehouse.read(spec.name), changes_df, *key).unionByName(preimage_df),
        changes_df,
    )
