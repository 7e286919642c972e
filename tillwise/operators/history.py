"""Build the purchase history and purchase periods from receipts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillwise.functions.numbers import sum_money, safe_divide
from tillwise.functions.times import SECONDS_PER_DAY, seconds_between
from tillwise.plans.frames import can_broadcast
from tillwise.plans.skew import (
    KeyPartitioning,
    SkewSettings,
    plan_balanced_partitioning,
    find_hot_keys,
    join_and_aggregate,
    skew_join,
    allow_skew_split,
)
from tillwise.plans.staging import stage
from tillwise.plans.statistics import TableStats, counted_rows, get_stats, with_stats
from tillwise.schema import STORE_SKU

CUSTOMER_GROUP_KEY = ["customer_id", "group_id"]

HISTORY_COLUMNS = [
    "customer_id",
    "transaction_id",
    "transaction_datetime",
    "group_id",
    "group_cost",
    "group_summ",
    "group_summ_paid",
]
PERIOD_COLUMNS = [
    *CUSTOMER_GROUP_KEY,
    "first_group_purchase_date",
    "last_group_purchase_date",
    "group_purchase",
    "group_frequency",
    "group_min_discount",
]

# Target receipt lines per task for the price join and aggregation. Each line needs about 1 KB of memory.
LINES_PER_TASK = 500_000

_CARD_KEY = "customer_card_id"
_RECEIPT_COLUMNS = [
    "customer_id",
    "transaction_id",
    "transaction_datetime",
    "transaction_store_id",
]


def plan_store_salting(
    transactions: DataFrame, checks: DataFrame, prices: DataFrame
) -> KeyPartitioning | None:
    """Plan how to partition lines by store. Return None if no line count is available or prices can be broadcast."""
    if can_broadcast(prices) or not (line_count := counted_rows(checks)):
        return None
    spark = checks.sparkSession
    min_tasks = min(
        spark.sparkContext.defaultParallelism, SkewSettings.of(spark).partitions
    )
    num_tasks = max(line_count // LINES_PER_TASK, min_tasks)
    lines_per_receipt = max(
        round(line_count / (counted_rows(transactions) or line_count)), 1
    )
    return plan_balanced_partitioning(
        "transaction_store_id",
        num_tasks,
        (transactions, lines_per_receipt),
        (prices, 1),
    )


def build_customer_visits(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Join receipt headers to their cardholders, dropping receipts with an unknown card.

    Receipts for a hot card, such as the house card, are distributed across multiple tasks.
    """
    return skew_join(transactions, cards, _CARD_KEY, "transaction_id")


def build_priced_lines(
    visits: DataFrame, checks: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich each receipt line with its customer, product group and the selling store's prices.

    Lines without a matching header, product or price are dropped. Duplicate price rows duplicate the line.
    """
    lines = _with_header_and_price(checks, visits, prices.join(products, "sku_id"))
    return lines.select(
        *_RECEIPT_COLUMNS,
        "group_id",
        "sku_id",
        "sku_amount",
        "sku_summ",
        "sku_summ_paid",
        "sku_discount",
        "sku_purchase_price",
        "sku_retail_price",
    )


def purchase_history(
    visits: DataFrame,
    checks: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    spread: KeyPartitioning | None = None,
) -> DataFrame:
    """Sum the cost, gross and paid amounts of `build_priced_lines` rows per customer, transaction and product group.

    Duplicate prices are pre-aggregated into a line weight to avoid join fan-out. In addition to
    `HISTORY_COLUMNS`, each row includes its store, exact `margin` and a summary of its lines' discounts.
    Downstream marts need nothing else, so the lines are joined only once. If `spread` is given, a receipt's
    lines stay in one partition during the price join and are aggregated without another shuffle.
    """
    price_totals = prices.groupBy(*STORE_SKU).agg(
        count("*").alias("listings"), F.sum("sku_purchase_price").alias("unit_cost")
    )
    # The casts reserve precision for the multiplications and subtraction; otherwise Spark would reduce the scale.
    weight = col("listings").cast("decimal(13,0)")
    discount = col("sku_discount")
    cost = F.sum(col("unit_cost").cast("decimal(25,13)") * col("sku_amount"))
    paid = sum_money(col("sku_summ_paid") * weight)
    aggregations = [
        cost.cast("double").alias("group_cost"),
        sum_money(col("sku_summ") * weight).alias("group_summ"),
        paid.alias("group_summ_paid"),
        (paid.cast("decimal(34,13)") - cost.cast("decimal(37,16)")).alias("margin"),
        F.sum("listings").alias("line_count"),
        F.sum(when(discount > 0, col("listings")).otherwise(0)).alias(
            "discounted_lines"
        ),
        F.max(
            when(discount == 0, 0).when(discount > 0, 1).when(discount < 0, -1)
        ).alias("discount_sign"),
        F.min(when(discount != 0, safe_divide(discount, col("sku_summ")))).alias(
            "discount_rate"
        ),
    ]
    product_prices = price_totals.join(products, "sku_id")
    grouping_keys = [*_RECEIPT_COLUMNS, "group_id"]
    if spread is None:
        return (
            _with_header_and_price(checks, visits, allow_skew_split(product_prices))
            .groupBy(grouping_keys)
            .agg(*aggregations)
        )

    regular_lines, hot_lines = _split_hot_receipts(checks, visits, product_prices)
    lines = regular_lines.repartition(spread.tasks, "transaction_id").join(
        visits.hint("merge"), "transaction_id"
    )
    history = join_and_aggregate(
        lines,
        product_prices,
        STORE_SKU,
        grouping_keys,
        aggregations,
        spread_by="transaction_id",
        spread=spread,
    )
    return (
        history
        if hot_lines is None
        else history.unionByName(hot_lines.groupBy(grouping_keys).agg(*aggregations))
    )


def build_history_from_tables(
    transactions: DataFrame,
    cards: DataFrame,
    checks: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    *,
    whole: bool = False,
) -> DataFrame:
    """Build the `purchase_history` for all receipts.

    Headers bucketed like their lines are joined to them without a shuffle, and customers are joined afterwards.
    Set `whole` when reading the full history: it can save shuffles, but may prevent filter pushdown to the receipts.
    """
    if not get_stats(transactions).bucket_key:
        partitioning = (
            plan_store_salting(transactions, checks, prices) if whole else None
        )
        history = purchase_history(
            build_customer_visits(transactions, cards),
            checks,
            products,
            prices,
            partitioning,
        )
        has_full_tasks = (
            partitioning is not None
            and 2 * counted_rows(checks) >= partitioning.tasks * LINES_PER_TASK
        )
        return with_stats(history, TableStats(in_full_tasks=has_full_tasks))
    card_history = purchase_history(
        transactions.withColumnRenamed(_CARD_KEY, "customer_id"),
        checks,
        products,
        prices,
    )
    hot_cards = find_hot_keys(transactions, _CARD_KEY)
    history = skew_join(
        card_history.withColumnRenamed("customer_id", _CARD_KEY),
        cards,
        _CARD_KEY,
        "transaction_id",
        hot=hot_cards,
    )
    return history.select(card_history.columns)


def compute_purchase_periods(
    history: DataFrame, sku_group: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the purchase date range, frequency and minimum discount per customer and known product group.

    `group_purchase` counts receipt lines, not transactions. In addition to `PERIOD_COLUMNS`, each row includes
    the discount summary required by `merge_periods`. `within` lists additional grouping columns.
    """
    transaction_time = col("transaction_datetime")
    single_purchases = filter_known_groups(history, sku_group).withColumns(
        {
            "first_group_purchase_date": transaction_time,
            "last_group_purchase_date": transaction_time,
            "group_purchase": col("line_count"),
        }
    )
    return merge_periods(single_purchases, within)


def merge_periods(periods: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge periods computed from disjoint sets of lines into one per customer and group."""
    first_time = F.min("first_group_purchase_date")
    last_time = F.max("last_group_purchase_date")
    return periods.groupBy(*CUSTOMER_GROUP_KEY, *within).agg(
        first_time.alias("first_group_purchase_date"),
        last_time.alias("last_group_purchase_date"),
        F.sum("group_purchase").alias("group_purchase"),
        purchase_frequency(first_time, last_time, F.sum("group_purchase")).alias(
            "group_frequency"
        ),
        min_discount().alias("group_min_discount"),
        F.max("discount_sign").alias("discount_sign"),
        F.min("discount_rate").alias("discount_rate"),
    )


def filter_known_groups(df: DataFrame, sku_group: DataFrame) -> DataFrame:
    """Keep the rows whose product group is in the catalogue."""
    return df.join(sku_group, "group_id", "left_semi")


def buying_seconds(first: Column, last: Column) -> Column:
    """Return the length of the purchase period in seconds: first to last purchase, plus one day."""
    return seconds_between(first, last) + SECONDS_PER_DAY


def purchase_frequency(first: Column, last: Column, purchases: Column) -> Column:
    """Return the average number of days per purchase."""
    return buying_seconds(first, last) / (purchases * SECONDS_PER_DAY)


def min_discount() -> Column:
    """Aggregate history rows to their minimum non-zero discount fraction, or 0 if the maximum discount is 0."""
    return when(F.max("discount_sign") == 0, 0.0).otherwise(F.min("discount_rate"))


def _with_header_and_price(
    checks: DataFrame, visits: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join lines to their header and price. All three tables grow, so broadcasting is left to Spark's size statistics.

    Lines for a hot SKU, such as the carrier bag, are distributed across multiple tasks for the price join.
    """
    regular_lines, hot_lines = _split_hot_receipts(checks, visits, prices)
    lines = regular_lines.join(visits.hint("merge"), "transaction_id")
    lines = skew_join(
        lines, prices, STORE_SKU, "transaction_id", hot=find_hot_keys(checks, "sku_id")
    )
    return lines if hot_lines is None else lines.unionByName(hot_lines)


def _split_hot_receipts(
    checks: DataFrame, visits: DataFrame, prices: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return regular receipt lines unchanged, and hot receipt lines joined to header and price (None if absent).

    A receipt with a large share of all lines would skew both joins. Its header is joined to its store's
    prices first, producing a small lookup table that its lines can join without a shuffle.
    """
    hot_receipts = find_hot_keys(checks, "transaction_id")
    if not hot_receipts:
        return checks, None
    is_hot = col("transaction_id").isin(list(hot_receipts))
    hot_receipt_prices = stage(
        visits.filter(is_hot).join(prices, "transaction_store_id"), "hot-receipt-prices"
    )
    return checks.filter(~is_hot), checks.filter(is_hot).join(
        hot_receipt_prices, ["transaction_id", "sku_id"]
    )
