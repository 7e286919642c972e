"""Tests for the quality classifier and its gradient-boosted trees."""

import math
import re
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_docs_df,
    generate_edge_case_corpus,
    read_sample_rows,
)
from tillwise.llm import jobs, quality
from tillwise.llm.boosting import BoostingConfig
from tillwise.llm.quality import (
    FEATURE_NAMES,
    score_quality,
    extract_features,
    train_quality_model,
)
from tillwise.llm.texts import iter_chunks


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def reference_statistics(text):
    def ratio(numerator, items):
        return numerator / max(len(items), 1)

    data = text.encode()
    words = data.lower().split()
    lines = re.findall(rb"[^\r\n]+", data)
    byte_classes = {
        "lower_case": string.ascii_lowercase.encode(),
        "upper_case": string.ascii_uppercase.encode(),
        "digit": string.digits.encode(),
        "non_ascii": range(128, 256),
        "space": string.whitespace.encode(),
        "full_stop": b".",
        "comma": b",;:",
        "exclamation": b"!?",
        "bracket": b"()<>[]{}",
        "symbol": b"#$%&*+/=@\\^_`|~",
        "control": {*range(32), 127} - set(string.whitespace.encode()),
    }
    features = {
        f"{name}_share": ratio(sum(byte in members for byte in data), data)
        for name, members in byte_classes.items()
    }
    for n in (1, 2, 5):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        features[f"distinct_{n}gram_share"] = ratio(len(set(ngrams)), ngrams)
        features[f"top_{n}gram_share"] = ratio(
            max(Counter(ngrams).values(), default=0), ngrams
        )
    return features | {
        "words": len(words),
        "lines": len(lines),
        "byte_entropy": -sum(
            count / len(data) * math.log2(count / len(data))
            for count in Counter(data).values()
        ),
        "mean_word_length": ratio(sum(map(len, words)), words),
        "longest_word": max(map(len, words), default=0),
        "mean_line_length": ratio(len(data), lines),
        "finished_line_share": ratio(sum(line[-1] in b'.!?"' for line in lines), lines),
        "distinct_line_share": ratio(len(set(lines)), lines),
        "stutter_share": ratio(
            sum(left == right for left, right in pairwise(words)), words
        ),
    }


def reference_boosting_probabilities(features, labels, config):
    """Return predicted probabilities for the training rows, using boosted trees with exhaustive split search."""

    def leaf_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + config.l2)

    def grow_tree(mask, depth):
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in features.T
            for threshold in np.unique(column)
        ]
        valid_splits = [
            split
            for split in splits
            if depth and min(map(np.count_nonzero, split)) >= config.min_leaf_rows
        ]
        best_split = max(
            [(mask,), *valid_splits], key=lambda split: sum(map(leaf_score, split))
        )
        if len(best_split) == 1:
            return (
                mask
                * -config.learning_rate
                * gradients[mask].sum()
                / (hessians[mask].sum() + config.l2)
            )
        return sum(grow_tree(child_mask, depth - 1) for child_mask in best_split)

    margins = np.full(
        len(labels), math.log((sum(labels == 1) + 1) / (sum(labels == 0) + 1))
    )
    for _ in range(config.trees):
        predicted = 1 / (1 + np.exp(-margins))
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        margins += grow_tree(np.ones(len(labels), bool), config.depth)
    return 1 / (1 + np.exp(-margins))


def test_batched_features_match_per_text_reference():
    texts = [text or "" for _, text in generate_edge_case_corpus()]
    texts += [
        "".join(map(chr, range(300))),
        'One.\r\nOne.\n\n"Two"\nend',
        "end END",
        "end\n",
    ]
    rows = np.concatenate(
        [
            extract_features(chunk)
            for chunk in iter_chunks([pa.record_batch({"text": texts})], 20_000)
        ]
    )
    for text, row in zip(texts, rows, strict=True):
        assert dict(zip(FEATURE_NAMES, row, strict=True)) == pytest.approx(
            reference_statistics(text)
        )


@pytest.mark.parametrize("seed", range(3))
def test_histogram_splits_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    config = BoostingConfig(trees=6, depth=3, min_leaf_rows=25)
    features = rng.integers(0, 8, (600, 4)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] - 3 * features[:, 2] + rng.normal(0, 8, 600) > 0
    ).astype(int)
    scores = config.fit(features, labels).probabilities(features)
    assert scores == pytest.approx(
        reference_boosting_probabilities(features, labels, config)
    )


def test_trees_learn_feature_interaction_and_predictions_match_manual_traversal():
    features = np.random.default_rng(0).random((3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = BoostingConfig(trees=30).fit(features[:2_000], labels[:2_000])
    scores = model.probabilities(features[2_000:])
    assert np.mean((scores > 0.5) == labels[2_000:]) > 0.97

    for row, score in zip(features[2_000:2_020], scores):
        margin = model.prior
        for feature, threshold, leaves in zip(
            model.feature, model.threshold, model.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaves[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = jobs.quality_scores(spark, sample_dir).collect()
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.92
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels, docs = (
        jobs.read_table(spark, sample_dir, name) for name in ("labels", "documents")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), rows)


def test_scores_all_edge_case_rows_based_only_on_text(spark):
    docs = generate_edge_case_corpus() + generate_edge_case_corpus()[:2]
    labels = [(doc_id, int(len(text or "") > 300)) for doc_id, text in docs] + [
        (None, 1),
        (5_000, 0),
        (1, None),
    ]
    model = train_quality_model(
        create_docs_df(spark, docs), create_labels_df(spark, labels), max_rows=120
    )
    scores = score_quality(create_docs_df(spark, docs), model).collect()
    assert sorted(row.doc_id for row in scores) == sorted(doc_id for doc_id, _ in docs)
    score_by_text = {}
    for doc_id, score in scores:
        assert 0 <= score <= 1 and score_by_text.setdefault(
            dict(docs)[doc_id] or "", score
        ) == pytest.approx(score)
    assert score_by_text[""] < 0.3


@pytest.mark.parametrize("count", [0, 1, 2, 300, 20_000, 30_000])
def test_prefilter_bounds_row_count_and_keeps_lowest_hashes(spark, count):
    hashed_df = spark.range(20_000, numPartitions=16).select(
        col("id").alias("doc_id"), xxhash64("id").alias("draw")
    )
    all_hashes, filtered_hashes = (
        sorted(row.draw for row in df.collect())
        for df in (hashed_df, quality._prefilter_by_hash(hashed_df, count))
    )
    assert filtered_hashes[:count] == all_hashes[:count]
    assert len(filtered_hashes) <= 3 * count + 10


def test_training_treats_conflicting_labels_as_negative_counts_duplicate_docs_and_ignores_extra_columns(
    spark,
):
    docs = create_docs_df(
        spark, [(1, "good"), (1, "good"), (2, "disputed"), (3, "unknown grade")]
    )
    labels = create_labels_df(spark, [(1, 1), (1, 1), (1, 1), (2, 1), (2, 0), (3, 7)])
    colliding_columns = {name: lit(name) for name in ("text", "label", "statistics")}
    assert train_quality_model(
        docs, labels.withColumns(colliding_columns)
    ).prior == pytest.approx(math.log((2 + 1) / (1 + 1)))


def test_handles_empty_labels_and_documents(spark):
    docs = create_docs_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs, create_labels_df(spark, []))
    assert_rows_equal(score_quality(docs, model), [(1, 0.5), (2, 0.5)])
    assert score_quality(create_docs_df(spark, []), model).collect() == []
    untrained_model = train_quality_model(
        create_docs_df(spark, []), create_labels_df(spark, [(1, 1)])
    )
    assert_rows_equal(score_quality(docs, untrained_model), [(1, 0.5), (2, 0.5)])
