"""Tests for exact deduplication."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_edge_case_corpus,
    read_sample_rows,
)
from tillwise.llm import exact_dedup, jobs
from tillwise.llm.exact_dedup import FILTER_BLOCKS, copy_groups, drop_exact_duplicates

CORPUS = (
    generate_edge_case_corpus()
    + generate_edge_case_corpus()[:3]
    + [(2001, "😀 b"), (2000, "😀\tb"), (2002, "😀b")]
)


@pytest.mark.parametrize("filter_blocks", [1, FILTER_BLOCKS])
def test_groups_are_exact_even_with_saturated_filter(spark, filter_blocks):
    assert_rows_equal(
        copy_groups(create_docs_df(spark, CORPUS), filter_blocks),
        brute_force.exact_duplicate_groups(CORPUS),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_docs_df(spark, CORPUS)
    expected_ids = {row[1] for row in brute_force.exact_duplicate_groups(CORPUS)}
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result, {row for row in docs.collect() if row.doc_id in expected_ids}
    )


def test_most_unique_rows_skip_the_shuffle(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(least(id, 19899)) AS text"
    )
    digests = exact_dedup._compute_digests(docs)
    unique_df, candidates_df = exact_dedup._split_duplicate_candidates(
        digests, exact_dedup._build_duplicate_filter(digests, 4096), 4096
    )
    assert 101 <= candidates_df.count() < 300
    assert (
        "Exchange hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        copy_groups(create_docs_df(spark, [])).collect()
        == drop_exact_duplicates(create_docs_df(spark, [])).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force.exact_duplicate_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(jobs.exact_dedup(spark, sample_dir), expected)
