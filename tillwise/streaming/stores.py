"""Streaming aggregation of daily sales per store from the till feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from tillwise.functions.numbers import money_mean, sum_money
from tillwise.sources.layouts import partition_by_month, month_partition
from tillwise.sources.warehouse import Append, Change, Merge, Warehouse
from tillwise.streaming.runner import TableStream

STORE_DAY_KEY = ["transaction_store_id", "sales_date"]
DAILY_SALES_COLUMNS = [
    *STORE_DAY_KEY,
    "receipt_count",
    "revenue",
    "average_check",
    "late_count",
]


def stream_store_daily_sales(
    messages: DataFrame, warehouse: Warehouse, allowed_lateness: timedelta
) -> TableStream:
    """Maintain `store_daily_sales`: daily totals of new sales per store, ignoring corrections and voids.

    A message received more than `allowed_lateness` after its sale contributes only to `late_count` and is
    appended to `store_daily_sales_late_messages`. Lateness comes from the message's own timestamps, and
    resent messages are deduplicated by ID in Spark's state store, so no data is dropped by a watermark.
    """
    table = "store_daily_sales"
    first_revisions = messages.filter((col("revision") == 1) & ~col("voided"))
    new_sales = first_revisions.dropna(
        subset=["transaction_datetime", "transaction_store_id"]
    )
    is_late = col("received_at") - col("transaction_datetime") > allowed_lateness
    on_time_amount = when(~is_late, col("transaction_summ"))
    sales_date = to_date("transaction_datetime").alias("sales_date")

    def build_changes(sales: DataFrame) -> list[Change]:
        batch_totals = sales.groupBy("transaction_store_id", sales_date).agg(
            count_if(~is_late).alias("receipt_count"),
            count_if(is_late).alias("late_count"),
            count(on_time_amount).alias("summed_count"),
            sum_money(on_time_amount).alias("revenue"),
        )
        in_batch_dates = col("sales_date").isin(
            [row.sales_date for row in sales.select(sales_date).distinct().collect()]
        )
        existing_totals = (
            warehouse.read_or_empty(table, batch_totals)
            .filter(in_batch_dates)
            .join(batch_totals, STORE_DAY_KEY, "left_semi")
        )
        totals = _merge_daily_totals(
            existing_totals.select(batch_totals.columns).unionByName(batch_totals)
        )
        return [
            Merge(
                table,
                totals,
                existing_totals.select(*STORE_DAY_KEY, month_partition("sales_date")),
                partition_by_month("sales_date"),
            ),
            Append(f"{table}_late_messages", sales.filter(is_late)),
        ]

    return TableStream(
        warehouse, table, new_sales.dropDuplicates(["message_id"]), build_changes
    )


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*STORE_DAY_KEY).agg(
        *(
            F.sum(column).alias(column)
            for column in ("receipt_count", "late_count", "summed_count")
        ),
        sum_money("revenue").alias("revenue"),
        money_mean(F.sum("revenue"), F.sum("summed_count")).alias("average_check"),
    )
