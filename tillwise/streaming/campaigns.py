"""Streams that track offer progress and redemptions for an active campaign.

A void or correction can retract a receipt or reassign it to another customer. Each stream therefore
persists the qualifying receipts, and each micro-batch recomputes results for the affected customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from tillwise.functions.times import is_in_date_range
from tillwise.operators.feed import winning_messages
from tillwise.operators.history import build_customer_visits
from tillwise.plans.ordered import KeyWindows, apply_by_key
from tillwise.plans.pruning import semi_join_batch
from tillwise.plans.staging import stage
from tillwise.sources.layouts import partition_by_month
from tillwise.sources.warehouse import Change, Merge, Warehouse
from tillwise.streaming.runner import TableStream

_EVENT_ORDER_COLUMNS = ["transaction_datetime", "transaction_id"]


def stream_visit_offer_progress(
    messages: DataFrame,
    offers: DataFrame,
    cards: DataFrame,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
) -> TableStream:
    """Maintain `visit_offer_progress`: each offer's campaign visit count and the time its target was reached."""
    table = "visit_offer_progress"
    targets = offers.select("customer_id", "required_transactions_count")
    in_campaign = is_in_date_range(col("transaction_datetime"), start_date, end_date)
    initial_progress = {
        "visit_count": lit(0).cast("long"),
        "reached_at": lit(None).cast("timestamp_ntz"),
    }
    warehouse.seed({table: targets.withColumns(initial_progress)})

    def build_changes(latest_messages: DataFrame) -> list[Change]:
        qualifying_receipts = _join_receipts_to_offers(
            latest_messages.filter(in_campaign), cards, targets
        )
        upsert, affected_customers, visits = _prepare_receipt_upsert(
            warehouse, f"{table}_receipts", latest_messages, qualifying_receipts
        )
        progress = (
            semi_join_batch(targets, affected_customers, "customer_id")
            .join(
                apply_by_key(
                    visits, "customer_id", _EVENT_ORDER_COLUMNS, _count_visits
                ),
                "customer_id",
                "left",
            )
            .fillna({"visit_count": 0})
        )
        return [upsert, Merge(table, progress, affected_customers)]

    return TableStream(
        warehouse, table, winning_messages(messages), build_changes, "update"
    )


def stream_check_offer_redemptions(
    messages: DataFrame, offers: DataFrame, cards: DataFrame, warehouse: Warehouse
) -> TableStream:
    """Maintain `check_offer_redemptions`: each customer's earliest receipt that meets their target check amount."""
    table = "check_offer_redemptions"
    targets = offers.select(
        "customer_id", "required_check_measure", "offer_discount_depth"
    )
    receipt = struct(
        "transaction_id",
        "transaction_datetime",
        "transaction_summ",
        "offer_discount_depth",
    )

    def build_changes(latest_messages: DataFrame) -> list[Change]:
        qualifying_receipts = _join_receipts_to_offers(
            latest_messages, cards, targets
        ).filter(col("transaction_summ") >= col("required_check_measure"))
        upsert, affected_customers, receipts = _prepare_receipt_upsert(
            warehouse, f"{table}_receipts", latest_messages, qualifying_receipts
        )
        earliest = receipts.groupBy("customer_id").agg(
            min_by(receipt, struct(*_EVENT_ORDER_COLUMNS)).alias("receipt")
        )
        return [
            upsert,
            Merge(
                table, earliest.select("customer_id", "receipt.*"), affected_customers
            ),
        ]

    return TableStream(
        warehouse, table, winning_messages(messages), build_changes, "update"
    )


def _join_receipts_to_offers(
    latest_messages: DataFrame, cards: DataFrame, targets: DataFrame
) -> DataFrame:
    current = latest_messages.filter(
        ~col("voided") & col("transaction_datetime").isNotNull()
    )
    visits = build_customer_visits(
        current,
        semi_join_batch(cards, current, "customer_card_id").join(
            targets, "customer_id"
        ),
    )
    return visits.select(*targets.columns, *_EVENT_ORDER_COLUMNS, "transaction_summ")


def _prepare_receipt_upsert(
    warehouse: Warehouse,
    table: str,
    latest_messages: DataFrame,
    qualifying_receipts: DataFrame,
) -> tuple[Merge, DataFrame, DataFrame]:
    """Return the receipts table merge, the affected customers, and all their receipts after the merge."""
    qualifying_receipts = stage(qualifying_receipts, "counting")
    existing = warehouse.read_or_empty(table, qualifying_receipts)
    superseded = semi_join_batch(existing, latest_messages, "transaction_id")
    affected_customers = stage(
        superseded.unionByName(qualifying_receipts).select("customer_id").distinct(),
        "customers",
    )
    unchanged = semi_join_batch(existing, affected_customers, "customer_id").join(
        latest_messages, "transaction_id", "left_anti"
    )
    upsert = Merge(
        table,
        qualifying_receipts,
        latest_messages.select("transaction_id"),
        partition_by_month(*_EVENT_ORDER_COLUMNS),
    )
    return upsert, affected_customers, unchanged.unionByName(qualifying_receipts)


def _count_visits(visits: DataFrame, windows: KeyWindows) -> DataFrame:
    reaches_target = col("visit_number") == col("required_transactions_count")
    return (
        windows.number(visits, "visit_number")
        .groupBy("customer_id")
        .agg(
            count("*").alias("visit_count"),
            F.max(when(reaches_target, col("transaction_datetime"))).alias(
                "reached_at"
            ),
        )
    )
