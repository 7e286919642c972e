"""Streams that build current transactions, assembled receipts and purchase history from the till feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillwise.functions.numbers import sum_money
from tillwise.operators.feed import LINE_KEY, lines_of, winning_messages
from tillwise.operators.history import (
    HISTORY_COLUMNS,
    build_customer_visits,
    purchase_history,
)
from tillwise.plans.frames import semi_join, union_all
from tillwise.plans.pruning import CoveringRanges, semi_join_batch
from tillwise.plans.skew import skew_join
from tillwise.plans.staging import stage
from tillwise.schema import CARD_TRANSACTIONS
from tillwise.sources.layouts import MONTH_COLUMN, partition_by_month, month_partition
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Append, Change, Merge, Warehouse
from tillwise.streaming.runner import TableStream

_SALE_MONTH_LAYOUT = partition_by_month("transaction_datetime", "transaction_id")
_ARRIVAL_MONTH_LAYOUT = partition_by_month("received_at", "message_id")


def stream_current_transactions(
    messages: DataFrame, warehouse: Warehouse
) -> TableStream:
    """Maintain `current_transactions`: the latest revision of each transaction, excluding voided transactions.

    Spark's state store holds the latest revisions, including voids; a micro-batch writes only those it changed.
    """
    table = "current_transactions"
    key_column, *value_columns = CARD_TRANSACTIONS.columns

    def build_changes(latest_messages: DataFrame) -> list[Change]:
        current = latest_messages.filter(~col("voided")).select(
            key_column, "message_id", "revision", *value_columns
        )
        return [
            Merge(
                table, current, latest_messages.select(key_column), _SALE_MONTH_LAYOUT
            )
        ]

    return TableStream(
        warehouse, table, winning_messages(messages), build_changes, "update"
    )


def stream_assembled_receipts(
    messages: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    join_tolerance: timedelta,
) -> TableStream:
    """Maintain `assembled_receipts`: each header joined to the lines received within `join_tolerance` of it.

    Unmatched lines go to `assembled_receipts_unmatched_lines`. Both feeds are logged, and each micro-batch
    reassembles the affected messages from the log rows near its arrival times. Unlike a watermarked join,
    this emits the latest receipts immediately and drops no data when one feed lags.
    """
    table = "assembled_receipts"
    header_log = f"{table}_header_log"
    line_log = f"{table}_line_log"

    def build_changes(batch: DataFrame) -> list[Change]:
        new_headers, new_lines = _split_feeds(batch, messages, lines)
        arrival_ranges = CoveringRanges(batch, "received_at")
        # A new row can affect rows within `join_tolerance`, which in turn depend on rows within `join_tolerance` of them.
        in_update_range, in_read_range = (
            arrival_ranges.touches("received_at", margin=factor * join_tolerance)
            for factor in (1, 2)
        )

        def union_with_log(log_table: str, new_rows: DataFrame) -> DataFrame:
            logged_rows = warehouse.read_or_empty(log_table, new_rows).filter(
                in_read_range
            )
            return semi_join(logged_rows, batch, "message_id").unionByName(new_rows)

        headers = stage(
            union_with_log(header_log, new_headers).dropDuplicates(["message_id"]),
            "headers",
        )
        header_times = headers.select(
            "message_id", col("received_at").alias("header_at")
        )
        within_tolerance = (
            F.abs(col("received_at") - col("header_at")) <= join_tolerance
        )
        distinct_lines = stage(
            union_with_log(line_log, new_lines).dropDuplicates(LINE_KEY), "lines"
        )
        joined_lines = skew_join(
            distinct_lines, header_times, "message_id", "line_no", "left"
        )
        joined_lines = stage(
            joined_lines.withColumn("matched", coalesce(within_tolerance, lit(False))),
            "lines",
        )

        affected_headers = headers.filter(in_update_range)
        affected_lines = joined_lines.filter(in_update_range)
        unmatched = affected_lines.filter(~col("matched")).select(lines.columns)
        receipts = _assemble_receipts(affected_headers, joined_lines.filter("matched"))
        return [
            Merge(
                table,
                receipts,
                affected_headers.select("message_id"),
                _ARRIVAL_MONTH_LAYOUT,
            ),
            Merge(
                f"{table}_unmatched_lines",
                unmatched,
                affected_lines.select(LINE_KEY),
                _ARRIVAL_MONTH_LAYOUT,
            ),
            Append(header_log, new_headers),
            Append(line_log, new_lines),
        ]

    return TableStream(warehouse, table, _union_feeds(messages, lines), build_changes)


def stream_till_purchase_history(
    messages: DataFrame, lines: DataFrame, tables: Tables, warehouse: Warehouse
) -> TableStream:
    """Maintain `till_purchase_history`: the purchase history of the current receipts in the feeds.

    Each micro-batch reprices the transactions with a new header or line and replaces their existing rows.
    """
    table = "till_purchase_history"
    latest_messages_table = f"{table}_winners"
    line_log = f"{table}_line_log"

    def build_changes(batch: DataFrame) -> list[Change]:
        new_headers, new_lines = _split_feeds(batch, messages, lines)
        incoming = new_headers.drop("received_at")
        existing = warehouse.read_or_empty(latest_messages_table, incoming)
        affected_dfs = [
            semi_join_batch(existing, new_headers, "transaction_id"),
            semi_join_batch(existing, new_lines, "message_id"),
        ]
        latest_messages = stage(
            winning_messages(union_all([incoming, *affected_dfs])), "winners"
        )

        current = latest_messages.filter(~col("voided"))
        logged_lines = semi_join_batch(
            warehouse.read_or_empty(line_log, new_lines), current, "message_id"
        )
        checks = lines_of(current, logged_lines.unionByName(new_lines))
        visits = build_customer_visits(current, tables.cards)
        history = purchase_history(
            visits, checks, tables.product_matrix, tables.trade_points
        )
        transaction_ids = latest_messages.select("transaction_id")
        return [
            Merge(
                table,
                history.select(HISTORY_COLUMNS),
                transaction_ids,
                _SALE_MONTH_LAYOUT,
            ),
            Merge(
                latest_messages_table,
                latest_messages,
                transaction_ids,
                _SALE_MONTH_LAYOUT,
            ),
            Append(line_log, new_lines),
        ]

    return TableStream(warehouse, table, _union_feeds(messages, lines), build_changes)


def _union_feeds(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Union headers and lines into one stream so that a single checkpoint tracks the progress of both."""
    return messages.unionByName(lines, allowMissingColumns=True)


def _split_feeds(
    batch: DataFrame, messages: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    is_line = col("line_no").isNotNull()
    return batch.filter(~is_line).select(messages.columns), batch.filter(
        is_line
    ).select(lines.columns)


def _assemble_receipts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("message_id").agg(
        count("*").alias("line_count"), sum_money("sku_summ").alias("lines_summ")
    )
    is_balanced = col("lines_summ") == col("transaction_summ")
    return (
        headers.filter(~col("voided"))
        .withColumn(MONTH_COLUMN, month_partition("received_at"))
        .join(totals, "message_id", "left")
        .select(
            "message_id",
            "transaction_id",
            "line_count",
            "lines_summ",
            is_balanced.alias("balanced"),
            MONTH_COLUMN,
        )
        .fillna({"line_count": 0, "balanced": False})
    )
