"""Tests for rule-based quality filtering. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql.functions import avg, col, lit

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import create_docs_df, generate_edge_case_corpus, random_words
from tillwise.llm import jobs
from tillwise.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    find_best_condition,
    learn_decision_list,
)
from tillwise.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality_documents,
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(set(words)),
        len(repeated_positions),
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip(" \t\r")[-1] in ".!?" for line in lines),
        *(
            len(re.findall(pattern, text))
            for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]", "[!?]")
        ),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_labelled_corpus(count):
    """Return (doc_id, text, label) rows of clean (label 1), symbol-heavy and all-uppercase (label 0) text."""
    rng, transforms = random.Random(6), [
        str,
        str,
        str,
        lambda word: word + "###",
        str.upper,
    ]
    return [
        (n, " ".join(map(transforms[n % 5], random_words(rng, 80))), int(n % 5 < 3))
        for n in range(count)
    ]


def test_text_statistics_match_reference_counts(spark):
    half_repeated_text = " ".join(
        f"w{n}" for n in [*range(13), *range(100, 126), *range(13)]
    )
    extra_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x.\n\n \nx.\r\nx.\n \n<#>?",
        "ab c d a bc d",
    ]
    extra_texts += [half_repeated_text, half_repeated_text + " w0 w1 w2"]
    rows = generate_edge_case_corpus() + list(enumerate(extra_texts, 2_000))
    rows += rows[:2]
    stats_df = compute_text_statistics(create_docs_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_rows_equal(
        stats_df, [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    )
    assert [reference_counts(text)[-1] for text in extra_texts[-2:]] == [False, True]


def test_million_word_text_avoids_quadratic_runtime(spark):
    docs = spark.range(250_000, 250_001).selectExpr(
        "id AS doc_id", "repeat('a b c d\n', id) || 'e' AS text"
    )
    assert_rows_equal(
        compute_text_statistics(docs).select(
            "n_words", "n_repeat_words", "n_dup_lines"
        ),
        [(10**6 + 1, 10**6, 249_999)],
    )


def test_report_matches_reference_sql_without_shuffle_or_python_udfs(
    spark, sample_dir, capsys
):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = conn.sql(jobs.read_reference_sql("base_quality_counts"))
    report = jobs.quality_rules(spark, sample_dir)
    assert_rows_equal(report.select(expected.columns), expected.fetchall())
    assert report.filter("base_failed AND kept").isEmpty()
    report.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    predictions = (
        apply_quality_rules(docs, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
    )
    keep_rate_by_label = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.15


def test_learned_rules_drop_low_quality_documents_and_export_to_sql(spark):
    rows = generate_labelled_corpus(150)
    docs = create_docs_df(spark, [row[:2] for row in rows]).withColumns(
        {"keep": lit(0), "n_words": lit(0)}
    )
    labels = create_df(
        spark, "doc_id long, text string, quality int", rows[:100]
    ).withColumn("keep", lit(False))
    rules = learn_quality_rules(docs, labels)
    assert [rule.keep for rule in rules.rules] == [
        False,
        False,
    ] and rules.keep_otherwise
    assert_rows_equal(
        drop_low_quality_documents(docs, rules), docs.filter("doc_id % 5 < 3")
    )
    assert apply_quality_rules(docs, rules).filter(f"kept <> ({rules.sql()})").isEmpty()
    assert (
        learn_quality_rules(docs.union(docs).repartition(5), labels.union(labels))
        == rules
    )


def test_handles_edge_case_labels_and_respects_max_examples(spark):
    rows = generate_labelled_corpus(60)
    docs = create_docs_df(spark, [row[:2] for row in rows])

    def learn_rules(labels, **options):
        return learn_quality_rules(
            docs, create_df(spark, "doc_id long, quality int", labels), **options
        )

    assert (
        learn_rules([])
        == learn_rules([(None, 0), (1, None), (2, 7), (999, 0)])
        == DecisionList()
    )
    assert learn_rules([(1, 1), (1, 0)]) == DecisionList((), keep_otherwise=False)
    assert (
        learn_rules(
            [(doc_id, label) for doc_id, _, label in rows], max_examples=2
        ).rules
        == ()
    )
    empty_df = create_docs_df(spark, [])
    assert (
        apply_quality_rules(
            empty_df, learn_quality_rules(empty_df, docs.withColumn("quality", lit(1)))
        ).collect()
        == []
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 1.0), Condition("y", False, 2.0)), True),
            Rule((Condition("x", True, 0.0),), False),
        )
    )
    points = create_df(
        spark, "x double, y double", [(2.0, 2.0), (2.0, 3.0), (1.0, 0.0), (0.0, 0.0)]
    )
    assert [
        tuple(verdict) for (verdict,) in points.select(rules.verdict()).collect()
    ] == [
        (True, "x > 1.0 AND y <= 2.0"),
        (False, "x > 0.0"),
        (False, "x > 0.0"),
        (True, None),
    ]


def test_best_condition_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    for _ in range(30):
        columns, is_positive = {
            name: rng.integers(0, 6, 40).astype(float) for name in "abc"
        }, rng.random(40) < 0.4

        def foil_gain(condition, columns=columns, is_positive=is_positive):
            covered_labels = is_positive[condition.holds(columns[condition.statistic])]
            return (
                covered_labels.sum()
                * math.log2(covered_labels.mean() / is_positive.mean())
                if covered_labels.any()
                else 0
            )

        candidates = [
            Condition(name, above, threshold)
            for name in columns
            for above in (False, True)
            for threshold in range(6)
        ]
        assert math.isclose(
            foil_gain(find_best_condition(columns, is_positive)),
            max(map(foil_gain, candidates)),
        )


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(2)
    features = rng.random((6_000, 5))
    is_low_quality = (features[:, 0] > 0.6) & (features[:, 1] <= 0.3) | (
        features[:, 2] > 0.9
    )
    decision_list = learn_decision_list(
        list("abcde"), features, is_low_quality == (rng.random(6_000) < 0.03)
    )
    assert sorted(
        "".join(sorted(c.statistic for c in rule.conditions))
        for rule in decision_list.rules[:2]
    ) == ["ab", "c"]
    assert len(decision_list.rules) <= 4 and decision_list.keep_otherwise
