"""Product recommendations from a latent factor model of all customers' purchases.

Each factor is a probability distribution over products. The factors and each customer's mixture weights
are fitted by expectation maximisation, with each iteration linear in the number of distinct purchases.
Customers are recommended the most probable products under their mixture, excluding those already purchased.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    collect_set,
    exp,
    explode,
    lit,
    log,
    pmod,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.times import timestamp_literal
from tillwise.operators.baskets import build_baskets
from tillwise.plans.blocks import block_nested_loop_search
from tillwise.plans.frames import semi_join, anti_join, union_all
from tillwise.plans.ordered import top_n_per_key
from tillwise.plans.skew import HotKeys, find_hot_keys, skew_join
from tillwise.plans.staging import stage
from tillwise.workers import ship_library

NUM_FACTORS = 8
NUM_ITERATIONS = 6
# Number of top products per factor that every customer is scored against. Only these candidates are broadcast.
TOP_PRODUCTS_PER_FACTOR = 1_024

_SCORES_PER_BATCH = 1 << 20
_EXACT_BLOCK = 8_192
_SCORE_SCHEMA = "customer_id bigint, sku_id bigint, score double"

# Pseudo-count used to smooth each factor towards the chain-wide purchase distribution.
_PRIOR_PURCHASES = 500
# Log-odds between a customer's best- and worst-fitting factors. Using a fixed value instead of the raw likelihoods
# separates the factors even when millions of customers make the initial estimates nearly identical.
_SHARPNESS = 5


def recommend_skus(
    visits: DataFrame,
    checks: DataFrame,
    cutoff: datetime | None,
    as_of: datetime | None,
    count: int,
) -> DataFrame:
    """Recommend `count` new products per customer from purchases up to `cutoff`, flagging those bought by `as_of`."""
    buyers = stage(_collect_customer_products(visits, checks, cutoff, as_of), "buyers")
    purchases = buyers.select("customer_id", explode("owned").alias("sku_id"))
    hot_products = find_hot_keys(purchases, "sku_id")

    initial_factor = pmod(xxhash64("customer_id"), lit(NUM_FACTORS))
    customer_factors = buyers.withColumn(
        "blend",
        array(
            *(
                (initial_factor == factor).cast("double")
                for factor in range(NUM_FACTORS)
            )
        ),
    )
    for _ in range(NUM_ITERATIONS):
        product_factors = _estimate_product_factors(customer_factors)
        customer_factors = buyers.join(
            _estimate_customer_factors(purchases, product_factors, hot_products),
            "customer_id",
        )

    recommendations = rank_new_products(
        customer_factors.select("customer_id", "owned", "blend"), product_factors, count
    ).join(buyers, "customer_id")
    purchased_later = array_contains("bought_later", col("sku_id"))
    return recommendations.select(
        "customer_id",
        "offer_rank",
        "sku_id",
        "score",
        purchased_later.alias("purchased_later"),
    )


def rank_new_products(
    members: DataFrame,
    products: DataFrame,
    count: int,
    leaders: int = TOP_PRODUCTS_PER_FACTOR,
) -> DataFrame:
    """Rank the exact top `count` unpurchased products (sku_id, chances) per customer (customer_id, owned, blend).

    The candidates are the top `leaders` products of each factor. Any other product's score is bounded by the
    weighted sum of the lowest probabilities in those lists, so only customers with fewer than `count` unpurchased
    candidates above that threshold require a full catalogue scan.
    """

    def rank_scores(scores: DataFrame) -> DataFrame:
        return top_n_per_key(
            scores, "customer_id", [-col("score"), "sku_id"], count, "offer_rank"
        )

    if products.count() <= NUM_FACTORS * leaders:
        return rank_scores(
            _score_products(members, products.toArrow().to_pandas(), count)
        )
    top_per_factor = [
        products.orderBy(probability.desc(), "sku_id").limit(leaders)
        for probability in _factor_columns("chances")
    ]
    candidates = (
        union_all(top_per_factor).dropDuplicates(["sku_id"]).toArrow().to_pandas()
    )
    members = stage(members, "members")
    probability_bounds = np.sort(np.stack(candidates.chances), axis=0)[
        -leaders
    ].tolist()
    threshold = sum(
        weight * probability
        for weight, probability in zip(
            _factor_columns("blend"), probability_bounds, strict=True
        )
    )

    scores = stage(_score_products(members, candidates, count), "scores")
    above_threshold = scores.join(members, "customer_id").filter(
        col("score") > threshold * (1 + 2.0**-22)
    )
    resolved_customers = stage(
        above_threshold.groupBy("customer_id").count().filter(col("count") == count),
        "settled",
    )
    unresolved_customers = anti_join(members, resolved_customers, "customer_id")
    search_block = partial(_select_top_products, count=count)
    full_scan_scores = block_nested_loop_search(
        unresolved_customers, products, search_block, _SCORE_SCHEMA, _EXACT_BLOCK
    )
    return rank_scores(
        semi_join(scores, resolved_customers, "customer_id").unionByName(
            full_scan_scores
        )
    )


def _collect_customer_products(
    visits: DataFrame,
    checks: DataFrame,
    cutoff: datetime | None,
    as_of: datetime | None,
) -> DataFrame:
    """Collect each customer's distinct products before and after `cutoff`. Array sizes are bounded by the catalogue."""
    transaction_time = col("transaction_datetime")
    return (
        build_baskets(checks, "sku_id")
        .join(
            visits.filter(transaction_time <= timestamp_literal(as_of)),
            "transaction_id",
        )
        .withColumn("sku_id", explode("items"))
        .groupBy("customer_id")
        .agg(
            sort_array(
                collect_set(
                    when(transaction_time <= timestamp_literal(cutoff), col("sku_id"))
                )
            ).alias("owned"),
            collect_set(
                when(transaction_time > timestamp_literal(cutoff), col("sku_id"))
            ).alias("bought_later"),
        )
        .filter(size("owned") > 0)
    )


def _factor_columns(column: str) -> list[Column]:
    return [col(column)[factor] for factor in range(NUM_FACTORS)]


def _estimate_product_factors(members: DataFrame) -> DataFrame:
    """Estimate each product's per-factor probabilities (`chances`) from the customers' mixture weights."""
    weighted_counts = (
        members.select(explode("owned").alias("sku_id"), "blend")
        .groupBy("sku_id")
        .agg(array(*map(F.sum, _factor_columns("blend"))).alias("votes"))
    )
    weighted_counts, factor_counts = stage(
        weighted_counts, "taste-votes"
    ), _factor_columns("votes")
    totals = [
        total or 0.0
        for total in weighted_counts.agg(*map(F.sum, factor_counts)).first()
    ]
    prior = sum(factor_counts) * (_PRIOR_PURCHASES / max(sum(totals), 1.0))
    probabilities = [
        (factor_count + prior) / (total + _PRIOR_PURCHASES)
        for factor_count, total in zip(factor_counts, totals, strict=True)
    ]
    return weighted_counts.select("sku_id", array(*probabilities).alias("chances"))


def _estimate_customer_factors(
    purchases: DataFrame, product_factors: DataFrame, hot_products: HotKeys
) -> DataFrame:
    """Estimate each customer's mixture weights (`blend`) as a softmax of their rescaled per-factor log-likelihoods."""
    max_loglik = array_max("fits")
    min_loglik = array_min("fits")
    odds = transform(
        "fits",
        lambda loglik: exp(
            _SHARPNESS * (loglik - max_loglik) / (max_loglik - min_loglik + 1e-9)
        ),
    )
    return (
        skew_join(purchases, product_factors, "sku_id", "customer_id", hot=hot_products)
        .groupBy("customer_id")
        .agg(
            array(
                *(F.sum(log(probability)) for probability in _factor_columns("chances"))
            ).alias("fits")
        )
        .withColumn("odds", odds)
        .select(
            "customer_id",
            transform("odds", lambda x: x / sum(_factor_columns("odds"))).alias(
                "blend"
            ),
        )
    )


def _score_products(
    members: DataFrame, products: pd.DataFrame, count: int
) -> DataFrame:
    ship_library(members.sparkSession)
    broadcast_products = members.sparkSession.sparkContext.broadcast(products)

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _select_top_products(batch, broadcast_products.value, count)
            for batch in batches
        )

    return members.mapInPandas(score_batches, _SCORE_SCHEMA)


def _select_top_products(
    members: pd.DataFrame, products: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Score products using each customer's mixture weights and keep the top `count` not yet purchased."""
    products = products.sort_values("sku_id")
    results = []
    sku_ids = pd.Index(products.sku_id)
    probabilities = np.stack(products.chances)
    batch_size = _SCORES_PER_BATCH // len(products) + 1
    for customers in (
        members.iloc[start : start + batch_size]
        for start in range(0, len(members), batch_size)
    ):
        # Cast to float32 so that floating-point summation order cannot break ties between equal products.
        scores = (np.stack(customers.blend) @ probabilities.T).astype(np.float32)
        row_indices = np.arange(len(customers))
        purchased_indices = sku_ids.get_indexer(
            np.concatenate(customers.owned.to_numpy())
        )
        scores[
            row_indices.repeat(customers.owned.map(len))[purchased_indices >= 0],
            purchased_indices[purchased_indices >= 0],
        ] = -1
        for _ in range(min(count, len(sku_ids))):
            top_indices = scores.argmax(axis=1)
            results.append(
                customers[["customer_id"]].assign(
                    sku_id=sku_ids[top_indices], score=scores[row_indices, top_indices]
                )
            )
            scores[row_indices, top_indices] = -1
    return pd.concat(results).astype({"score": float}).query("score >= 0")
