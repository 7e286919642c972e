"""Approximate nearest-neighbour search over customers, by cosine similarity of their purchases per product group.

This is a multi-pass sorted-neighbourhood search. Each pass sorts the customers by their top product groups,
with perturbed weights, and compares them within fixed-size blocks. The cost is linear in the number of
customers, even if a third of them have identical vectors, and every similarity is computed exactly.

The number of passes required depends on the data, so it is chosen adaptively: exact neighbours are computed
for a random evaluation sample, and passes are added until both recall and total similarity on that sample
reach their targets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    exp,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.plans.blocks import block_nested_loop_search
from tillwise.plans.ordered import top_n_per_key, with_global_row_number
from tillwise.plans.staging import stage
from tillwise.workers import ship_library

# Minimum total similarity of the results, as a fraction of the exact neighbours' total similarity.
TARGET_SIMILARITY_RATIO = 0.98
# Minimum fraction of the exact neighbours to find. A tie with the lowest-ranked exact neighbour counts as a hit.
TARGET_RECALL = 0.9
BLOCK_SIZE = 512

_EVAL_SAMPLE_SIZE = 500
_PASSES_PER_BATCH = 4
_MAX_PASSES = 256
_EXACT_BLOCK = 2_048
# Tolerance for floating-point error when different vectors have the same cosine similarity.
_TIE_TOLERANCE = 1e-12

_VECTOR_COLUMNS = ["customer_id", "purchases.group_id", "purchases.group_purchase"]
_MATCH_SCHEMA = "customer_id bigint, neighbour_id bigint, similarity double"


def find_nearest_customers(
    periods: DataFrame,
    count: int,
    target: float = TARGET_SIMILARITY_RATIO,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to `count` approximate nearest neighbours per customer, ranked by descending similarity.

    Fall back to an exact search if `target` or `TARGET_RECALL` is not met within `_MAX_PASSES` passes.
    """
    ship_library(periods.sparkSession)
    purchases = sort_array(collect_list(struct("group_id", "group_purchase")))
    vectors = stage(
        periods.groupBy("customer_id").agg(purchases.alias("purchases")), "vectors"
    )
    eval_sample = stage(
        vectors.orderBy(xxhash64("customer_id")).limit(_EVAL_SAMPLE_SIZE), "panel"
    )
    ground_truth = stage(
        _find_exact_neighbours(eval_sample, vectors, count), "true-best"
    )
    min_total_similarity = target * _total_similarity(ground_truth)

    neighbours = None
    for first_pass in range(0, _MAX_PASSES, _PASSES_PER_BATCH):
        new_matches = _find_top_matches_per_block(
            _assign_blocks(vectors, first_pass, block_size), count
        )
        candidates = (
            new_matches
            if neighbours is None
            else new_matches.unionByName(neighbours.drop("neighbour_rank"))
        )
        neighbours = stage(
            _rank_matches(candidates.repartition("customer_id"), count), "nearest"
        )
        recall = _compute_recall(neighbours, ground_truth)
        if (
            recall >= TARGET_RECALL
            and _total_similarity(
                neighbours.join(eval_sample, "customer_id", "left_semi")
            )
            >= min_total_similarity
        ):
            break
    else:
        all_vectors = vectors.select(*_VECTOR_COLUMNS)
        search_block = partial(_find_top_matches, count=count)
        neighbours = _rank_matches(
            block_nested_loop_search(
                all_vectors, all_vectors, search_block, _MATCH_SCHEMA, _EXACT_BLOCK
            ),
            count,
        )
    return neighbours.select(
        "customer_id", "neighbour_rank", "neighbour_id", "similarity"
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = matches.groupBy("customer_id", "neighbour_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_key(
        deduplicated,
        "customer_id",
        [-col("similarity"), "neighbour_id"],
        count,
        "neighbour_rank",
    )


def _total_similarity(matches: DataFrame) -> float:
    return round(matches.agg(F.sum("similarity")).first()[0] or 0.0, 9)


def _compute_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, counting a match as a hit if it is at least as similar as the lowest-ranked exact neighbour."""
    thresholds = ground_truth.groupBy("customer_id").agg(
        F.min("similarity").alias("bar")
    )
    hits = matches.join(thresholds, "customer_id").filter(
        col("similarity") >= col("bar") - _TIE_TOLERANCE
    )
    num_expected = ground_truth.count()
    return hits.count() / num_expected if num_expected else 1.0


def _assign_blocks(vectors: DataFrame, first_pass: int, block_size: int) -> DataFrame:
    """Assign each vector a `block` for every pass in the batch starting at `first_pass`."""
    num_customers = max(vectors.count(), 1)
    passes = sequence(lit(first_pass), lit(first_pass + _PASSES_PER_BATCH - 1))
    keyed = vectors.withColumn("sorting", explode(passes)).withColumn(
        "profile", _blocking_sort_key()
    )
    ordered = with_global_row_number(
        keyed, ["sorting", "profile", "customer_id"], "place", keep=vectors.columns
    )
    # Blocks are evenly sized and never span two passes, which avoids single-customer blocks.
    block = expr(
        f"(place - 1) * CAST({math.ceil(num_customers / block_size)} AS DECIMAL(18)) DIV {num_customers}"
    )
    return ordered.select(block.alias("block"), "customer_id", "purchases")


def _blocking_sort_key() -> Column:
    """Build a sort key from a customer's group ids by descending purchases, then their max-normalised amounts.

    After the first pass, each group is scaled by a factor between 1/e and e before sorting.
    """

    def weight_purchase(purchase: Column) -> Column:
        jitter = when(
            col("sorting") > 0, xxhash64("sorting", purchase.group_id) / 2.0**63
        ).otherwise(0.0)
        share = purchase.group_purchase / array_max("purchases.group_purchase")
        return struct(
            -share * exp(jitter),
            purchase.group_id.alias("group_id"),
            share.alias("share"),
        )

    sorted_purchases = sort_array(transform("purchases", weight_purchase))
    return struct(
        sorted_purchases["group_id"].alias("groups"),
        sorted_purchases["share"].alias("shares"),
    )


def _find_top_matches_per_block(blocks: DataFrame, count: int) -> DataFrame:
    """Return each customer's top `count` matches within each block, using one matrix multiplication per block."""
    grouped = blocks.select("block", *_VECTOR_COLUMNS).groupBy("block")
    return grouped.applyInPandas(
        lambda block: _find_top_matches(block, block, count), _MATCH_SCHEMA
    )


def _find_exact_neighbours(
    eval_sample: DataFrame, vectors: DataFrame, count: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small customer sample in a single scan of `vectors`."""
    query_vectors = eval_sample.select(*_VECTOR_COLUMNS).toArrow().to_pandas()

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_find_top_matches(query_vectors, batch, count) for batch in batches)

    return _rank_matches(
        vectors.select(*_VECTOR_COLUMNS).mapInPandas(search_batches, _MATCH_SCHEMA),
        count,
    )


def _find_top_matches(
    seekers: pd.DataFrame, others: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return the `count` most similar customers in `others` for each row of `seekers`, excluding self-matches."""
    groups = pd.Index(np.unique(np.concatenate(seekers.group_id.to_numpy())))
    (left, left_sq_norms), (right, right_sq_norms) = _build_purchase_matrix(
        seekers, groups
    ), _build_purchase_matrix(others, groups)
    similarities = left @ right.T / np.sqrt(np.outer(left_sq_norms, right_sq_norms))
    query_ids = seekers.customer_id.to_numpy()
    candidate_ids = others.customer_id.to_numpy()
    similarities[query_ids[:, None] == candidate_ids] = -1
    k = min(count, len(others))
    top_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    matches = pd.DataFrame(
        {
            "customer_id": query_ids.repeat(k),
            "neighbour_id": candidate_ids[top_indices].ravel(),
        }
    )
    matches["similarity"] = np.take_along_axis(
        similarities, top_indices, axis=1
    ).ravel()
    return matches[matches.similarity >= 0]


def _build_purchase_matrix(
    customers: pd.DataFrame, groups: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the purchase matrix restricted to `groups`, and the squared norm of each customer's full vector."""
    row_indices = np.arange(len(customers)).repeat(customers.group_id.map(len))
    column_indices = groups.get_indexer(np.concatenate(customers.group_id.to_numpy()))
    amounts = np.concatenate(customers.group_purchase.to_numpy()).astype(float)
    matrix = np.zeros((len(customers), len(groups)))
    in_groups = column_indices >= 0
    matrix[row_indices[in_groups], column_indices[in_groups]] = amounts[in_groups]
    return matrix, np.bincount(row_indices, amounts**2)
