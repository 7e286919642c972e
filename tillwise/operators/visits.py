"""Customer spend, visit frequency and store metrics computed from receipt headers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.functions.numbers import (
    descending_id_key,
    money_mean,
    sum_money,
    safe_divide,
)
from tillwise.functions.times import (
    SECONDS_PER_DAY,
    descending_time_key,
    seconds_between,
)
from tillwise.operators.history import build_customer_visits
from tillwise.plans.ordered import (
    KeyWindows,
    apply_by_key,
    top_n_per_key,
    get_partition_count_args,
)
from tillwise.plans.skew import HotKeys, find_weighted_hot_keys

# If a customer's latest N visits are all to the same store, it is their primary store.
RECENT_VISIT_COUNT = 3

# Approximate size in bytes of a purchase history, as a multiple of its receipt headers.
_HISTORY_SIZE = 5

_STORE_COLUMN = "transaction_store_id"
_RECENCY_COLUMNS = ["time_order", "id_order"]


def recency_order() -> list[Column]:
    """Return transaction sort keys: timestamp descending with nulls first, then ID descending."""
    return [
        descending_time_key(col("transaction_datetime")),
        descending_id_key("transaction_id"),
    ]


def get_latest_visits(visits: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` transactions for each customer, ranked in `visit_rank`."""
    return top_n_per_key(visits, "customer_id", recency_order(), count, "visit_rank")


def compute_store_shares(visits: DataFrame) -> DataFrame:
    """Rank each customer's stores by their share of the customer's transactions."""
    store_totals = visits.groupBy("customer_id", _STORE_COLUMN).agg(
        F.count("*").alias("transaction_count"),
        F.max("transaction_datetime").alias("last_visit"),
    )
    # No skew handling is needed: after aggregation, even the house card has only one row per store.
    customer_window = Window.partitionBy("customer_id")
    return store_totals.select(
        "customer_id",
        _STORE_COLUMN,
        "transaction_count",
        (
            col("transaction_count") / F.sum("transaction_count").over(customer_window)
        ).alias("store_share"),
        "last_visit",
        row_number()
        .over(customer_window.orderBy(*_store_preference_order()))
        .alias("store_rank"),
    )


def customer_metrics(
    transactions: DataFrame, cards: DataFrame, *, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each customer's visit totals, average check, visit frequency and primary store, shuffling visits once."""

    def compute_metrics(rows: DataFrame, windows: KeyWindows) -> DataFrame:
        return compute_metrics_from_aggregates(_aggregate_visits(rows, windows))

    hot = hot_customers(transactions, cards) if hot is None else hot
    return _apply_by_customer(
        build_customer_visits(transactions, cards), compute_metrics, hot
    )


def compute_metrics_by_snapshot(
    transactions: DataFrame, cards: DataFrame, snapshots: Sequence[Column]
) -> DataFrame:
    """Compute `customer_metrics` for several snapshots in one shuffle, indexed from 0 in `snapshot`.

    Each snapshot is a predicate on visits and must include all visits of the previous snapshot. Visits are
    aggregated once, under the first matching snapshot, and the partial aggregates are then merged cumulatively.
    """
    first_snapshot = coalesce(
        *(when(predicate, index) for index, predicate in enumerate(snapshots))
    )
    matched_df = transactions.withColumn("snapshot", first_snapshot).filter(
        col("snapshot").isNotNull()
    )

    def compute_metrics(rows: DataFrame, windows: KeyWindows) -> DataFrame:
        matching_snapshots = explode(sequence("snapshot", lit(len(snapshots) - 1)))
        aggregates = _aggregate_visits(rows, windows, ["snapshot"]).withColumn(
            "snapshot", matching_snapshots
        )
        return compute_metrics_from_aggregates(
            merge_visit_aggregates(aggregates, ["snapshot"]), ["snapshot"]
        )

    return _apply_by_customer(
        build_customer_visits(matched_df, cards),
        compute_metrics,
        hot_customers(matched_df, cards),
    )


def aggregate_store_visits(visits: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate visits by customer and store. Use `merge_visit_aggregates` to combine results across periods."""
    return _apply_by_customer(visits, partial(_aggregate_visits, within=within), None)


def hot_customers(transactions: DataFrame, cards: DataFrame) -> HotKeys:
    """Find customers with too many receipts for one task. Receipts are counted per card before the join."""
    receipt_counts = transactions.groupBy("customer_card_id").count()
    partition_args = get_partition_count_args(transactions, copies=_HISTORY_SIZE)
    return find_weighted_hot_keys(
        receipt_counts.join(cards, "customer_card_id"),
        "customer_id",
        col("count"),
        *partition_args,
    )


def merge_visit_aggregates(
    aggregates: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates by customer and store. The inputs must not count the same visit timestamp twice."""
    return aggregates.groupBy("customer_id", _STORE_COLUMN, *within).agg(
        *_visit_merge_expressions()
    )


def compute_metrics_from_aggregates(
    aggregates: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute `customer_metrics` from one aggregate row per customer and store."""
    customer_totals = aggregates.groupBy("customer_id", *within).agg(
        *_visit_merge_expressions(),
        min_by(_STORE_COLUMN, struct(*_store_preference_order())).alias(
            "most_visited_store"
        ),
    )
    recent_stores = array_distinct(col("recent_visits")[_STORE_COLUMN])
    primary_store = when(size(recent_stores) == 1, recent_stores[0]).otherwise(
        col("most_visited_store")
    )
    active_seconds = seconds_between(col("first_visit"), col("last_visit"))
    return customer_totals.select(
        "customer_id",
        *within,
        "transaction_count",
        "revenue",
        "first_visit",
        "last_visit",
        "visit_times",
        money_mean(col("revenue"), col("summed_count")).alias("customer_average_check"),
        safe_divide(active_seconds, col("visit_times") * SECONDS_PER_DAY).alias(
            "customer_frequency"
        ),
        primary_store.alias("customer_primary_store"),
    )


def _apply_by_customer(
    visits: DataFrame,
    transform: Callable[[DataFrame, KeyWindows], DataFrame],
    hot: HotKeys | None,
) -> DataFrame:
    with_sort_keys = visits.withColumns(
        dict(zip(_RECENCY_COLUMNS, recency_order(), strict=True))
    )
    return apply_by_key(with_sort_keys, "customer_id", _RECENCY_COLUMNS, transform, hot)


def _aggregate_visits(
    rows: DataFrame, windows: KeyWindows, within: Sequence[str] = ()
) -> DataFrame:
    rows = windows.previous(
        windows.number(rows, "visit_rank", within), "later_visit", within
    )
    time_key = col("time_order")
    is_new_time = time_key.isNotNull() & ~time_key.eqNullSafe(
        col("later_visit.time_order")
    )
    recent_visits = array(*map(_visit_at_rank, range(1, RECENT_VISIT_COUNT + 1)))
    return rows.groupBy("customer_id", _STORE_COLUMN, *within).agg(
        F.count("*").alias("transaction_count"),
        F.count("transaction_summ").alias("summed_count"),
        count_if(is_new_time).alias("visit_times"),
        sum_money("transaction_summ").alias("revenue"),
        F.min("transaction_datetime").alias("first_visit"),
        F.max("transaction_datetime").alias("last_visit"),
        array_compact(recent_visits).alias("recent_visits"),
    )


def _visit_at_rank(rank: int) -> Column:
    """Build an aggregate that selects the visit at `rank`, if any. Fixed-width values avoid a sort-based aggregation."""
    time_key, id_key = (
        F.max(when(col("visit_rank") == rank, col(key))).alias(key)
        for key in _RECENCY_COLUMNS
    )
    return when(id_key.isNotNull(), struct(time_key, id_key, _STORE_COLUMN))


def _visit_merge_expressions() -> list[Column]:
    recent_visits = F.slice(
        sort_array(flatten(collect_list("recent_visits"))), 1, RECENT_VISIT_COUNT
    )
    return [
        *(
            F.sum(column).alias(column)
            for column in ("transaction_count", "summed_count", "visit_times")
        ),
        sum_money("revenue").alias("revenue"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        recent_visits.alias("recent_visits"),
    ]


def _store_preference_order() -> list[Column]:
    return [
        -col("transaction_count"),
        descending_time_key(col("last_visit")),
        col(_STORE_COLUMN),
    ]
