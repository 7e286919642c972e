"""Market basket analysis: frequent SKU pairs, SKU centrality and frequent itemsets of product groups.

Basket items are deduplicated, so basket size is bounded by the catalogue regardless of a receipt's line count.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from tillwise.plans.frames import union_all
from tillwise.plans.graphs import page_rank
from tillwise.plans.ordered import top_n_per_key
from tillwise.plans.skew import salted_join, skew_join
from tillwise.plans.staging import stage

# Baskets with more SKUs than this are prefix-filtered and repartitioned before being exploded into pairs.
WIDE_BASKET_THRESHOLD = 256

_SKU_PAIR_KEY = ["sku_id", "other_sku_id"]


def build_baskets(lines: DataFrame, item_col: str) -> DataFrame:
    """Collect the sorted distinct `item_col` values purchased in each transaction, excluding returns."""
    purchased_lines = lines.filter(col("sku_amount") > 0)
    return purchased_lines.groupBy("transaction_id").agg(
        sort_array(collect_set(item_col)).alias("items")
    )


def find_frequent_pairs(
    baskets: DataFrame, min_baskets: int, wide_basket: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return SKU pairs that co-occur in at least `min_baskets` of the staged baskets, in both directions.

    A regular basket contributes a bounded number of pairs to a map-side aggregation. Wide baskets are
    handled by `_count_pairs_with_prefix_filter`. Counts are exact in both cases.
    """
    is_wide = size("items") > wide_basket
    if baskets.filter(is_wide).isEmpty():
        pair_counts = _count_pairs(baskets, wide_basket)
    else:
        pair_counts = _count_pairs_with_prefix_filter(
            baskets.filter(~is_wide), baskets.filter(is_wide), min_baskets, wide_basket
        )
    directed_pairs = [
        struct(col(a).alias("sku_id"), col(b).alias("other_sku_id"))
        for a, b in (_SKU_PAIR_KEY, _SKU_PAIR_KEY[::-1])
    ]
    return pair_counts.filter(col("basket_count") >= min_baskets).select(
        inline(array(*directed_pairs)), "basket_count"
    )


def compute_association_rules(checks: DataFrame, min_baskets: int) -> DataFrame:
    """Compute confidence and lift of the association rule `sku_id` -> `other_sku_id` for all frequent pairs."""
    baskets = stage(build_baskets(checks, "sku_id"), "baskets")
    sku_counts = stage(
        baskets.select(explode("items").alias("sku_id")).groupBy("sku_id").count(),
        "sku-baskets",
    )
    confidence = col("basket_count") / col("count")
    return (
        find_frequent_pairs(baskets, min_baskets)
        .join(sku_counts, "sku_id")
        .join(sku_counts.toDF("other_sku_id", "other_count"), "other_sku_id")
        .select(
            *_SKU_PAIR_KEY,
            "basket_count",
            confidence.alias("confidence"),
            (confidence * baskets.count() / col("other_count")).alias("lift"),
        )
    )


def compute_sku_pagerank(
    checks: DataFrame, min_baskets: int, num_iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over the graph of frequent SKU pairs, with edges weighted by co-occurrence count."""
    pairs = find_frequent_pairs(
        stage(build_baskets(checks, "sku_id"), "baskets"), min_baskets
    )
    edges = stage(pairs.toDF("source", "target", "weight"), "pairs")
    return page_rank(edges, num_iterations, damping).toDF(
        "sku_id", "partner_count", "score"
    )


def find_frequent_itemsets(
    checks: DataFrame, products: DataFrame, min_support: float, min_baskets: int
) -> DataFrame:
    """Find all product group itemsets that meet both the `min_support` fraction and the `min_baskets` count.

    Itemsets grow by one group per pass. Identical baskets are merged first. Only frequent itemsets are extended,
    and only with groups that were frequent in the previous pass, so a basket's subsets are never enumerated.
    """
    lines = skew_join(checks, products, "sku_id", "transaction_id")
    baskets = (
        build_baskets(lines, "group_id")
        .groupBy("items")
        .agg(count("*").alias("copies"))
    )
    baskets = stage(baskets, "group-baskets")
    total_baskets = baskets.agg(F.sum("copies")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    projected_baskets = baskets.withColumn("prefix", F.slice("items", 1, 0))
    levels = [
        stage(_find_frequent_extensions(projected_baskets, min_count), "frequent-sets")
    ]
    while not (
        extendable_prefixes := levels[-1].filter(size("extensions") > 1)
    ).isEmpty():
        projected_baskets = stage(
            _extend_prefixes(projected_baskets, extendable_prefixes), "branches"
        )
        levels.append(
            stage(
                _find_frequent_extensions(projected_baskets, min_count), "frequent-sets"
            )
        )

    return (
        union_all(levels)
        .select("prefix", inline("extensions"))
        .select(
            array_append("prefix", col("item")).alias("group_ids"),
            "basket_count",
            (col("basket_count") / total_baskets).alias("support"),
        )
    )


def _later_items() -> Column:
    return F.slice("items", col("pos") + 2, size("items"))


def _count_pairs(baskets: DataFrame, prefix_length: int) -> DataFrame:
    """Count co-occurrences of each of a basket's first `prefix_length` SKUs with every subsequent SKU."""
    return (
        baskets.select(
            "items",
            posexplode(F.slice("items", 1, prefix_length)).alias("pos", "sku_id"),
        )
        .select("sku_id", explode(_later_items()).alias("other_sku_id"))
        .groupBy(*_SKU_PAIR_KEY)
        .agg(count("*").alias("basket_count"))
    )


def _count_pairs_with_prefix_filter(
    regular_baskets: DataFrame, wide_baskets: DataFrame, min_baskets: int, width: int
) -> DataFrame:
    """Count pairs by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

    Each SKU is pruned from its `min_baskets - 1` widest baskets, which empties the largest ones. A frequent
    pair still co-occurs in its narrowest shared basket, so it remains a candidate. Its count is then completed
    by looking up the few baskets its SKUs were pruned from. The rest of each wide basket is split into chunks
    of `width` leading SKUs that are processed in separate tasks.
    """
    basket_items = wide_baskets.select(
        "transaction_id", size("items").alias("size"), explode("items").alias("sku_id")
    )
    pruned_items = top_n_per_key(
        basket_items,
        "sku_id",
        [-col("size"), "transaction_id"],
        min_baskets - 1,
        "place",
    )
    skipped_baskets = stage(
        pruned_items.groupBy("sku_id").agg(
            collect_list("transaction_id").alias("skipped")
        ),
        "skipped",
    )
    chunks = (
        basket_items.join(pruned_items, ["transaction_id", "sku_id"], "left_anti")
        .groupBy("transaction_id")
        .agg(sort_array(collect_list("sku_id")).alias("items"))
        .withColumn("start", explode(sequence(lit(1), size("items"), lit(width))))
        .withColumn("items", F.slice("items", "start", size("items")))
        .repartition(
            int(wide_baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "transaction_id",
            "start",
        )
    )
    candidate_pairs = stage(
        _count_pairs(regular_baskets.unionByName(chunks.drop("start")), width),
        "candidate-pairs",
    )

    recovered_pairs = (
        candidate_pairs.join(skipped_baskets, "sku_id")
        .join(skipped_baskets.toDF("other_sku_id", "other_skipped"), "other_sku_id")
        .select(
            *_SKU_PAIR_KEY,
            explode(array_union("skipped", "other_skipped")).alias("transaction_id"),
        )
        .join(basket_items, ["transaction_id", "sku_id"], "left_semi")
        .join(
            basket_items.withColumnRenamed("sku_id", "other_sku_id"),
            ["transaction_id", "other_sku_id"],
            "left_semi",
        )
        .select(*_SKU_PAIR_KEY, lit(1).alias("basket_count"))
    )
    return (
        candidate_pairs.unionByName(recovered_pairs)
        .groupBy(*_SKU_PAIR_KEY)
        .agg(F.sum("basket_count").alias("basket_count"))
    )


def _find_frequent_extensions(
    projected_baskets: DataFrame, min_count: int
) -> DataFrame:
    """For each prefix, collect the items that extend it in at least `min_count` baskets."""
    return (
        projected_baskets.select("prefix", explode("items").alias("item"), "copies")
        .groupBy("prefix", "item")
        .agg(F.sum("copies").alias("basket_count"))
        .filter(col("basket_count") >= min_count)
        .groupBy("prefix")
        .agg(collect_list(struct("item", "basket_count")).alias("extensions"))
    )


def _extend_prefixes(
    projected_baskets: DataFrame, frequent_extensions: DataFrame
) -> DataFrame:
    """Append each frequent item to the prefix, keep the frequent items after it, and merge identical projections.

    The join is salted because the key is skewed: most baskets share a few prefixes, and all start with the empty one.
    """
    return (
        salted_join(projected_baskets, frequent_extensions, "prefix", "items")
        .withColumn("items", array_intersect("items", "extensions.item"))
        .select("*", posexplode("items").alias("pos", "item"))
        .filter(col("pos") < size("items") - 1)
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            _later_items().alias("items"),
        )
        .agg(F.sum("copies").alias("copies"))
    )
