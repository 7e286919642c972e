"""Tests for near-duplicate detection and grouping."""

import random

import pytest
from pyspark.sql.functions import array, lit

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_edge_case_corpus,
    apply_random_edits,
    random_words,
    read_sample_rows,
)
from tillwise.llm import jobs, near_dedup
from tillwise.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from tillwise.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tillwise.llm.texts import documents, map_texts


def numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_groups_match_brute_force(spark):
    docs = generate_edge_case_corpus() + generate_edge_case_corpus()[28:34]
    assert_rows_equal(
        find_near_duplicate_groups(create_docs_df(spark, docs)),
        brute_force.near_duplicate_groups(docs, 80),
    )


def test_finds_all_edges_in_large_cluster_near_threshold(spark, monkeypatch):
    """The first documents in each bucket are the least similar, so the edges are between the remaining documents."""
    monkeypatch.setattr(near_dedup, "TILE_NODES", 16)
    rng = random.Random(3)
    base = random_words(rng, 300)
    texts = [
        apply_random_edits(rng, base, edits) for edits in [8] * 40 + [5] * 60 + [4] * 40
    ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    expected = brute_force.near_duplicate_groups(docs, 85)
    assert 10 < sum(row[3] for row in expected) < 120
    assert_rows_equal(
        find_near_duplicate_groups(create_docs_df(spark, docs), SimilarityConfig(0.85)),
        expected,
    )


@pytest.mark.parametrize("ending", ["", " more"], ids=["same text", "longer text"])
def test_finds_all_edges_in_two_large_clusters_with_duplicate_ids(spark, ending):
    rng, texts = random.Random(3), []
    for base in (random_words(rng, 300), random_words(rng, 300)):
        texts += [
            apply_random_edits(rng, base, edits)
            for edits in [8] * 20 + [5] * 30 + [3] * 20
        ]
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    duplicated_docs = docs + [(doc_id, text + ending) for doc_id, text in docs]
    rows = find_near_duplicate_groups(
        create_docs_df(spark, duplicated_docs), SimilarityConfig(0.85)
    ).collect()
    components = {row.doc_id: row.component_id for row in rows}
    assert [
        row
        for row in brute_force.near_duplicate_groups(docs, 85)
        if components[row[0]] != components[row[2]]
    ] == []
    if not ending:
        assert_rows_equal(rows, brute_force.near_duplicate_groups(duplicated_docs, 85))


def test_threshold_is_inclusive_and_columns_are_preserved(spark):
    other_text = numbered_words(104).replace("w", "v")
    docs = create_docs_df(
        spark,
        [
            (1, numbered_words(104)),
            (2, numbered_words(84)),
            (3, other_text),
            (4, other_text.partition(" v83")[0]),
        ],
    )
    assert_rows_equal(drop_near_duplicates(docs), docs.filter("doc_id IN (1, 3, 4)"))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).collect() == []


def test_odd_sketches_estimate_high_similarities_within_tolerance(spark):
    config = SimilarityConfig(0.85)
    sizes = range(1_000, 799, -10)
    docs = documents(
        create_docs_df(spark, [(size, numbered_words(size + 4)) for size in sizes])
    )
    sketches = map_texts(docs, config.sketches, SKETCH_SCHEMA)
    reference_sketch = array(*map(lit, sketches.filter("doc_id = 1000").first().sketch))
    estimates = (
        sketches.withColumn("whole", reference_sketch)
        .select("doc_id", config.estimate("sketch", "whole"))
        .collect()
    )
    assert dict(estimates) == pytest.approx(
        {size: size / 1_000 for size in sizes}, abs=0.05
    )


def test_sample_report_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 85
    )
    assert_rows_equal(jobs.near_dedup(spark, sample_dir), expected)
