"""Erase customers from the stored tables, the change log and the marts in a single commit."""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.marts import MART_COLUMNS, Marts
from tillwise.operators.retention import (
    CustomerRecordIds,
    build_erasure_report,
    get_known_customer_ids,
)
from tillwise.operators.segments import rank_customers
from tillwise.plans.frames import anti_join
from tillwise.plans.skew import skew_join
from tillwise.plans.staging import stage, staging_scope
from tillwise.sources.stored import CHANGE_LOG, HEADERS, LINES, StoredTables
from tillwise.sources.tables import EXCLUDED_CARDS, Tables
from tillwise.sources.warehouse import Append, Change, Replace

# Audit table of all erased customers, with their `erasure_id` and row counts. Also the name of the warehouse
# mark that counts completed erasures.
ERASURE_LEDGER_TABLE = "erased_customers"


def run_erasure(
    stored: StoredTables, select_customers: Callable[[Tables], DataFrame]
) -> DataFrame:
    """Erase the customers whose IDs `select_customers` returns, and return the report from `build_erasure_report`.

    Missing tables and missing or stale marts are materialized first. An interrupted erasure keeps its ID in the
    ledger, so the next call also reports its customers.
    """
    warehouse = stored.warehouse
    tables = stored.tables
    marts = Marts(tables, warehouse)
    erasure_id = (warehouse.mark(ERASURE_LEDGER_TABLE) or 0) + 1
    stored.seed()
    marts.store_all(keep_current=True)
    with staging_scope(warehouse.spark):
        record_ids = CustomerRecordIds(
            select_customers(tables), tables.cards, tables.card_transactions
        )
        ledger_entries_df = record_ids.counted(tables.checks).withColumn(
            "erasure_id", lit(erasure_id)
        )
        deletes = (
            []
            if record_ids.customers.isEmpty()
            else [
                *_plan_table_deletes(stored, record_ids),
                *_plan_mart_deletes(marts, record_ids),
            ]
        )
        warehouse.commit(*deletes, Append(ERASURE_LEDGER_TABLE, ledger_entries_df))

    erased_df = warehouse.read(ERASURE_LEDGER_TABLE).filter(
        col("erasure_id") == erasure_id
    )
    if not warehouse.discard_own_snapshots() and not erased_df.isEmpty():
        folders = " and ".join(map(warehouse.location, ("_replaced", "_drafts")))
        warnings.warn(
            f"files of earlier runs still hold the erased rows; purge {folders}",
            stacklevel=2,
        )
    marts.commit(versions={name: marts.inputs_version(name) for name in MART_COLUMNS})
    warehouse.commit(marks={ERASURE_LEDGER_TABLE: erasure_id})
    return build_erasure_report(
        erased_df,
        get_known_customer_ids(tables.personal_data, tables.cards),
        map(marts.stored, MART_COLUMNS),
    )


def _plan_table_deletes(
    stored: StoredTables, record_ids: CustomerRecordIds
) -> list[Change]:
    """Plan deletes from the stored tables, with child tables ordered before their parents.

    Receipts previously linked to the erased cards are also purged from the change log, including their line items.
    """
    cards_df = record_ids.cards.select("customer_card_id")
    receipts_df = record_ids.receipts.select("transaction_id")
    delete_keys = {
        LINES: receipts_df,
        HEADERS: receipts_df,
        "cards": cards_df,
        "personal_data": record_ids.customers,
    }
    if EXCLUDED_CARDS in stored.warehouse:
        delete_keys[EXCLUDED_CARDS] = cards_df
    logged_headers_df = stored.warehouse.read(CHANGE_LOG).filter(
        col("table_name") == HEADERS
    )
    past_receipts_df = skew_join(
        logged_headers_df, cards_df, "customer_card_id", "transaction_id"
    ).select("transaction_id")
    all_receipts_df = stage(receipts_df.union(past_receipts_df), "receipts")
    return stored.erasing(
        delete_keys,
        logged_keys=delete_keys | {LINES: all_receipts_df, HEADERS: all_receipts_df},
    )


def _plan_mart_deletes(marts: Marts, record_ids: CustomerRecordIds) -> list[Change]:
    """Plan deletes from the marts and re-rank the remaining customers.

    Receipts are not repriced, because only the ranks depend on other customers.
    """
    remaining_metrics_df = stage(
        anti_join(marts.customer_metrics, record_ids.customers, "customer_id"),
        "customer-metrics",
    )
    unranked_marts = [name for name in MART_COLUMNS if name != "customers"]
    deletes = [
        marts.warehouse.withdrawal(name, record_ids.customers)
        for name in unranked_marts
    ]
    return [*deletes, Replace("customers", rank_customers(remaining_metrics_df))]
