"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, when

from tests.compare import Database
from tillwise.jobs.reports import (
    approx_check_quantiles,
    approx_group_reach,
    approx_top_skus,
)
from tillwise.operators.estimates import find_heavy_hitter_skus

EXACT_REACH_SQL = """
SELECT group_id, grain, date_trunc(grain, transaction_datetime)::DATE, count(DISTINCT customer_id)
FROM (
    SELECT *, unnest(['month', 'quarter', 'year']) AS grain
    FROM checks JOIN product_matrix USING (sku_id) JOIN card_transactions USING (transaction_id)
    JOIN cards USING (customer_card_id)
    WHERE transaction_datetime IS NOT NULL
)
GROUP BY ALL
"""
SORTED_CHECKS_SQL = """
SELECT transaction_store_id, date_trunc('month', transaction_datetime)::DATE,
       list(transaction_summ ORDER BY transaction_summ)
FROM card_transactions
WHERE transaction_datetime IS NOT NULL AND transaction_summ IS NOT NULL
GROUP BY ALL
"""


def test_approx_group_reach_is_within_error_bound(spark, data_dir):
    exact_counts = {
        row[:3]: row[3] for row in Database(data_dir).query(EXACT_REACH_SQL)
    }
    estimates = {
        row[:3]: row[3] for row in approx_group_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts_by_store_month = {
        row[:2]: row[2] for row in Database(data_dir).query(SORTED_CHECKS_SQL)
    }
    rows = approx_check_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(amounts_by_store_month)
    for store_id, month, count, *estimates in rows:
        amounts = amounts_by_store_month[store_id, month]
        rank_tolerance = 0.01 * count + 1
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.65, 0.9), estimates, strict=True):
            assert estimate in amounts
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_approx_top_skus_are_within_error_bound(spark, data_dir):
    line_counts = dict(
        Database(data_dir).query("SELECT sku_id, count(*) FROM checks GROUP BY sku_id")
    )
    total = sum(line_counts.values())
    rows = approx_top_skus(spark, data_dir).collect()
    assert {row.sku_id for row in rows} >= {
        sku for sku, count in line_counts.items() if count >= 0.005 * total
    }
    for sku, estimate, total_lines in rows:
        assert (
            total_lines == total
            and line_counts[sku] >= 0.003 * total
            and abs(estimate - line_counts[sku]) <= 0.001 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    sku = when(row_id % 3 == 0, -1).when(row_id % 150 == 1, -2).otherwise(row_id)
    rows = find_heavy_hitter_skus(
        spark.range(3_000_000).select(sku.alias("sku_id")), 0.004
    ).collect()
    estimates = {row.sku_id: row.line_estimate for row in rows}
    assert estimates.keys() == {-1, -2}
    assert abs(estimates[-1] - 1_000_000) <= 300 and abs(estimates[-2] - 20_000) <= 300
