import math
from collections import Counter
from itertools import permutations
from random import Random

import pytest

from tests import brute_force
from tests.builders import create_df
from tests.compare import Database, assert_rows_equal
from tillwise.jobs.reports import frequent_group_sets, sku_copurchase_rank
from tillwise.operators.baskets import find_frequent_pairs


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_pair_counts_are_exact_for_wide_baskets(spark, min_baskets):
    rng = Random(2)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 4, 5, 12, 30])))
        for _ in range(40)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    baskets_df = create_df(
        spark, "transaction_id bigint, items array<bigint>", list(enumerate(baskets))
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_rows_equal(
        find_frequent_pairs(baskets_df, min_baskets, wide_basket=4), expected
    )


def test_very_wide_basket_avoids_pair_explosion(spark):
    baskets = [list(range(50_000)), *[[7, 49_999]] * 4]
    baskets_df = create_df(
        spark, "transaction_id bigint, items array<bigint>", list(enumerate(baskets))
    )
    assert_rows_equal(
        find_frequent_pairs(baskets_df, 5), [(7, 49_999, 5), (49_999, 7, 5)]
    )


def test_copurchase_pagerank_matches_power_iteration(spark, data_dir):
    edges = Database(data_dir).defined(
        "basket_sku_rules", "sku_id, other_sku_id, basket_count"
    )
    assert_rows_equal(
        sku_copurchase_rank(spark, data_dir), brute_force.page_rank(edges, steps=20)
    )


def test_frequent_itemsets_match_brute_force(spark, data_dir):
    baskets = Database(data_dir).query(
        """SELECT list(group_id) FROM checks JOIN product_matrix USING (sku_id)
           WHERE sku_amount > 0 GROUP BY transaction_id"""
    )
    expected = brute_force.frequent_itemsets(
        [groups for (groups,) in baskets], max(10, math.ceil(len(baskets) / 200))
    )
    assert max(len(groups) for groups, _, _ in expected) >= 3
    assert_rows_equal(frequent_group_sets(spark, data_dir), expected)
