"""Management reports over receipts and marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    month,
    size,
    struct,
    when,
    xxhash64,
    year,
)

from tillwise.functions.numbers import (
    exceeds_with_tolerance,
    money_or_zero,
    sum_money,
    safe_divide,
)
from tillwise.functions.times import period_start
from tillwise.operators.segments import reported_segment
from tillwise.plans.ordered import KeyWindows, apply_by_key, get_partition_count_args
from tillwise.plans.skew import HotKeys, find_hot_keys

# Exclusive upper bounds for classes A and B on the cumulative revenue share of higher-ranked products.
ABC_CUTOFFS = (0.8, 0.95)

_STORE_KEY = "transaction_store_id"


def summarize_segments(rewarded_customers: DataFrame) -> DataFrame:
    """Aggregate size, revenue and rewarded customers per segment from the customers mart with reward `group_id`s."""
    segments = rewarded_customers.groupBy(
        reported_segment().alias("customer_segment")
    ).agg(
        count("*").alias("customer_count"),
        F.sum("transaction_count").alias("transaction_count"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        count("group_id").alias("rewarded_count"),
    )
    # At most 28 rows remain, so it is safe to collect them into one array alongside the grand total.
    segments_with_total = segments.agg(
        collect_list(struct("*")).alias("segments"), F.sum("revenue").alias("total")
    )
    return segments_with_total.select(inline("segments"), "total").select(
        "customer_segment",
        "customer_count",
        "transaction_count",
        "revenue",
        safe_divide(col("revenue"), col("total")).alias("revenue_share"),
        "rewarded_count",
    )


def summarize_monthly_margins(
    history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Roll up revenue, margin, transaction counts and customer counts by month, store and group.

    A single shuffle co-locates each customer's rows. Aggregating per receipt and then per customer turns distinct
    counts into plain counts. Customers in `hot_keys` are salted by transaction id and counted with `collect_set`.
    """
    rollup_columns = ["sales_month", _STORE_KEY, "group_id"]
    customer_id = col("customer_id")
    hot_keys = find_hot_keys(history, "customer_id") if hot_keys is None else hot_keys
    is_hot = customer_id.isin(list(hot_keys))
    partition_columns = [customer_id, "lane"] if hot_keys else [customer_id]
    salt = when(is_hot, xxhash64("transaction_id"))
    amount_sums = [
        sum_money("summ_paid").alias("summ_paid"),
        F.sum("margin").alias("margin"),
    ]
    customer_count = count_if(col("lane").isNull()) + size(
        collect_set(when(is_hot, customer_id))
    )
    grain = (
        when(col(_STORE_KEY).isNull(), "month")
        .when(col("group_id").isNull(), "store")
        .otherwise("group")
    )
    return (
        _with_month(history, "sales_month")
        .withColumnRenamed("group_summ_paid", "summ_paid")
        .withColumn("lane", salt)
        .repartition(
            *get_partition_count_args(history, copies=len(rollup_columns)),
            *partition_columns,
        )
        .withColumn("width", explode(lit([3, 2, 1])))
        .withColumns(
            {
                rollup_columns[index]: when(
                    col("width") > index, col(rollup_columns[index])
                )
                for index in (1, 2)
            }
        )
        .groupBy(*rollup_columns, customer_id, "lane", "width", "transaction_id")
        .agg(*amount_sums)
        .groupBy(*rollup_columns, customer_id, "lane")
        .agg(*amount_sums, count("*").alias("transaction_count"))
        .groupBy(*rollup_columns)
        .agg(
            *amount_sums,
            F.sum("transaction_count").alias("transaction_count"),
            customer_count.alias("customer_count"),
        )
        .withColumn("margin", col("margin").cast("double"))
        .select(grain.alias("grain"), "*")
    )


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by month of first visit and month offset."""
    # Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    monthly_spend = (
        _with_month(visits, "month")
        .groupBy("customer_id", "month")
        .agg(F.sum("transaction_summ").alias("spend"))
    )
    cohort_metrics = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (_month_number("month") - _month_number("cohort_month")).alias(
                "month_offset"
            ),
        )
        .agg(
            count("*").alias("active_customers"),
            money_or_zero(F.sum("spend")).alias("revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    retention = col("active_customers") / cohort_size
    return cohort_metrics.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        retention.alias("retention"),
        "revenue",
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank each store's products with positive revenue and classify them by the share of revenue ranked above them."""
    paid = col("summ_paid")

    def rank_products(df: DataFrame, windows: KeyWindows) -> DataFrame:
        df = windows.running_sum(windows.number(df, "sku_rank"), "paid_so_far", paid)
        return windows.totals(df, store_paid=F.sum(paid)).select(
            _STORE_KEY,
            "sku_id",
            paid,
            col("sku_rank").cast("int"),
            safe_divide(
                _cast_for_exact_subtraction(col("paid_so_far"))
                - _cast_for_exact_subtraction(paid),
                col("store_paid"),
            ).alias("share_before"),
        )

    ranked = apply_by_key(
        sales.filter(paid > 0).withColumn("best_first", -paid),
        _STORE_KEY,
        ["best_first", "sku_id"],
        rank_products,
    )
    within_a, within_b = (
        exceeds_with_tolerance(lit(cutoff), col("share_before"))
        for cutoff in ABC_CUTOFFS
    )
    return ranked.withColumn(
        "abc_class", when(within_a, "A").when(within_b, "B").otherwise("C")
    )


def _with_month(df: DataFrame, column_name: str) -> DataFrame:
    timestamp = col("transaction_datetime")
    return df.filter(timestamp.isNotNull()).withColumn(
        column_name, period_start(timestamp, "month")
    )


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)


def _cast_for_exact_subtraction(total: Column) -> Column:
    """Cast a monetary total to one digit below maximum decimal precision, so subtraction preserves its scale."""
    return total.cast("decimal(37,13)")
