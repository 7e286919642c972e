"""Approximate aggregations for tables too large to count exactly. Sketches are built map-side and merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillwise.functions.times import period_start
from tillwise.plans.skew import skew_join
from tillwise.plans.staging import stage

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
REACH_PRECISION = 14
REACH_GRAINS = ("month", "quarter", "year")

# Bounds a quantile's rank error at 0.1% of the transaction count.
QUANTILE_ACCURACY = 1_000
CHECK_QUANTILES = {"check_p50": 0.5, "check_p65": 0.65, "check_p90": 0.9}

# This many counters keep a SKU's estimation error below 0.05% of its shard's line count.
TRACKED_SKUS = 6_000
_SKU_SHARDS = 64


def build_monthly_buyer_sketches(
    visits: DataFrame, checks: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of distinct buyers per product group and month."""
    transaction_time = col("transaction_datetime")
    return (
        skew_join(checks, products, "sku_id", "transaction_id")
        .groupBy("transaction_id")
        .agg(collect_set("group_id").alias("group_ids"))
        .join(visits.filter(transaction_time.isNotNull()), "transaction_id")
        .withColumn("group_id", explode("group_ids"))
        .groupBy(
            "group_id", period_start(transaction_time, "month").alias("sales_month")
        )
        .agg(hll_sketch_agg("customer_id", REACH_PRECISION).alias("buyers"))
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per group by month, quarter and year using only the monthly sketches."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("sales_month", grain).alias("period_start")
        )
        for grain in REACH_GRAINS
    ]
    return (
        sketches.select("group_id", inline(array(*periods)), "buyers")
        .groupBy("group_id", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("customer_estimate"))
    )


def estimate_check_quantiles(transactions: DataFrame) -> DataFrame:
    """Count transactions and estimate the `CHECK_QUANTILES` of their amounts per store and month.

    The sketch operates on doubles, so a second scan retrieves each quantile's amount at full decimal precision.
    """
    grouping_keys = ["transaction_store_id", "sales_month"]
    amount = col("transaction_summ")
    valid_transactions = transactions.dropna(
        subset=["transaction_summ", "transaction_datetime"]
    ).withColumns(
        {
            "sales_month": period_start(col("transaction_datetime"), "month"),
            "rounded": amount.cast("double"),
        }
    )
    approx_quantiles = valid_transactions.groupBy(*grouping_keys).agg(
        count("*").alias("transaction_count"),
        percentile_approx(
            "rounded", list(CHECK_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_amounts = [
        F.min(when(col("rounded") == col("quantiles")[index], amount)).alias(name)
        for index, name in enumerate(CHECK_QUANTILES)
    ]
    return (
        valid_transactions.join(
            stage(approx_quantiles, "check-quantiles"), grouping_keys
        )
        .groupBy(*grouping_keys, "transaction_count")
        .agg(*quantile_amounts)
    )


def find_heavy_hitter_skus(checks: DataFrame, min_share: float) -> DataFrame:
    """Find the SKUs estimated to account for at least `min_share` of all receipt lines.

    SKUs are hashed into shards, each with its own frequent-item sketch, so no single task merges all sketches.
    """
    top_k = math.ceil(1 / min_share)
    shards = checks.groupBy(pmod(xxhash64("sku_id"), lit(_SKU_SHARDS))).agg(
        expr(f"approx_top_k(sku_id, {top_k}, {max(top_k, TRACKED_SKUS)})").alias("top"),
        count("*").alias("lines"),
    )
    combined_shards = shards.agg(
        flatten(collect_list("top")).alias("top"), F.sum("lines").alias("total_lines")
    )
    sku_estimates = combined_shards.select(
        inline("top").alias("sku_id", "line_estimate"), "total_lines"
    )
    return sku_estimates.filter(col("line_estimate") >= min_share * col("total_lines"))
