"""Data retention: find customers inactive beyond the retention period and the records stored about them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from tillwise.functions.times import subtract_days, timestamp_literal
from tillwise.plans.frames import union_all
from tillwise.plans.pruning import prune_by_ids, semi_join_batch
from tillwise.plans.skew import skew_join
from tillwise.plans.staging import stage

ERASED_COUNT_COLUMNS = ("cards_erased", "transactions_erased", "lines_erased")


def lapsed_customers(
    transactions: DataFrame, cards: DataFrame, now: datetime | None, days: int
) -> DataFrame:
    """Return ids of customers whose latest dated transaction across all cards is more than `days` before `now`.

    Customers with no dated transaction are excluded, and the result is empty if `now` is None.
    """
    last_visit_by_card = transactions.groupBy("customer_card_id").agg(
        F.max("transaction_datetime").alias("last_visit")
    )
    last_visit_by_customer = (
        last_visit_by_card.join(cards, "customer_card_id")
        .groupBy("customer_id")
        .agg(F.max("last_visit").alias("last"))
    )
    return last_visit_by_customer.filter(
        col("last") < timestamp_literal(subtract_days(now, days))
    ).select("customer_id")


class CustomerRecordIds:
    """Staged ids for a set of `customers`, their `cards`, and the `receipts` of those cards."""

    def __init__(self, customers: DataFrame, cards: DataFrame, transactions: DataFrame):
        self.customers = stage(customers.select("customer_id").distinct(), "customers")
        self.cards = stage(
            semi_join_batch(cards, self.customers, "customer_id"), "cards"
        )
        card_ids = self.cards.select("customer_card_id").distinct()
        receipts = skew_join(
            transactions, card_ids, "customer_card_id", "transaction_id"
        )
        self.receipts = stage(
            receipts.select("transaction_id", "customer_card_id"), "receipts"
        )

    def counted(self, lines: DataFrame) -> DataFrame:
        """Return each customer's row counts as `ERASED_COUNT_COLUMNS`, pre-aggregating before every join."""
        per_receipt = (
            prune_by_ids(lines, self.receipts, "transaction_id")
            .groupBy("transaction_id")
            .count()
        )
        per_card = (
            self.receipts.join(per_receipt, "transaction_id", "left")
            .groupBy("customer_card_id")
            .agg(count("*").alias("receipts"), F.sum("count").alias("lines"))
        )
        per_customer = (
            self.cards.join(per_card, "customer_card_id", "left")
            .groupBy("customer_id")
            .agg(count("*"), F.sum("receipts"), F.sum("lines"))
            .toDF("customer_id", *ERASED_COUNT_COLUMNS)
        )
        return self.customers.join(per_customer, "customer_id", "left").fillna(0)


def get_known_customer_ids(personal_data: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the ids of all registered customers and cardholders, without deduplicating."""
    return personal_data.select("customer_id").union(cards.select("customer_id"))


def build_erasure_report(
    erased: DataFrame, remaining: DataFrame, marts: Iterable[DataFrame]
) -> DataFrame:
    """Report erased row counts, current mart row count and segment for each `erased` or `remaining` customer."""

    def select_audit_columns(mart: DataFrame) -> DataFrame:
        segment = (
            col("customer_segment")
            if "customer_segment" in mart.columns
            else lit(None).cast("int")
        )
        return mart.select(
            "customer_id", lit(1).alias("mart_rows"), segment.alias("customer_segment")
        )

    combined = erased.withColumn("erased", lit(True))
    for df in (
        remaining.withColumn("erased", lit(False)),
        union_all(map(select_audit_columns, marts)),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*ERASED_COUNT_COLUMNS, "mart_rows")
    )
    return combined.groupBy("customer_id").agg(
        bool_or("erased").alias("erased"),
        *totals,
        F.max("customer_segment").alias("customer_segment"),
    )
