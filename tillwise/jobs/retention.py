"""Jobs that erase customer data on request or once the retention period has expired.

Erasure deletes a customer, their cards, and those cards' receipts and line items from the stored tables,
`table_changes` and the four marts. Streams that read the tables restart from scratch. Incoming data, feeds,
quarantines, exports, stored reports and streaming checkpoints are not modified.

Superseded files are deleted only if the same call created the warehouse. Otherwise a warning lists the two folders
that the storage owner must purge to complete the erasure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.erasure import run_erasure
from tillwise.operators.retention import get_known_customer_ids, lapsed_customers
from tillwise.sources.stored import open_stored_tables
from tillwise.sources.tables import Tables


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retention_days: int = 365,
) -> DataFrame:
    """Erase customers in `output_dir` whose last visit was more than `retention_days` before the analysis date.

    A new `output_dir` is first seeded from `data_dir`. Customers without a dated transaction are retained, and nobody
    is erased if there is no analysis date. Returns every registered customer or cardholder with an `erased` flag,
    counts of deleted cards, transactions and line items, and their remaining rows and segment in the marts.
    Rerunning completes an interrupted run and returns the same report; after a completed run it deletes nothing more.
    """
    if retention_days < 0:
        raise ValueError("the retention period cannot be negative")

    def select_inactive_customers(tables: Tables) -> DataFrame:
        return lapsed_customers(
            tables.card_transactions, tables.cards, tables.now, retention_days
        )

    return run_erasure(
        open_stored_tables(spark, data_dir, output_dir), select_inactive_customers
    )


def erase_customers(
    spark: SparkSession, data_dir: str, *, customer_ids: Sequence[int]
) -> DataFrame:
    """Erase the given customers from the warehouse at `data_dir` and report what was deleted for each.

    Unknown IDs are ignored. Plain Parquet tables are rejected because the library treats them as read-only.
    """
    stored_tables = open_stored_tables(spark, data_dir, data_dir)
    if "personal_data" not in stored_tables.warehouse:
        raise ValueError(f"{data_dir} is no warehouse with stored customers")

    def select_requested_customers(tables: Tables) -> DataFrame:
        return get_known_customer_ids(tables.personal_data, tables.cards).filter(
            col("customer_id").isin(list(customer_ids))
        )

    return run_erasure(stored_tables, select_requested_customers).filter("erased")
