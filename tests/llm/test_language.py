"""Tests for language identification on synthetic languages and the sample dataset."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_docs_df,
    generate_edge_case_corpus,
    random_words,
    read_sample_rows,
)
from tillwise.llm import jobs
from tillwise.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "su"),
    "bb": ("ber", "ung", "sch", "ä"),
    "cc": ("да", "ни", "ко", "ка"),
}


def generate_text(seed, **words):
    rng = random.Random(seed)
    return " ".join(
        word
        for language, count in words.items()
        for word in random_words(rng, count, SYLLABLES[language])
    )


def create_labelled_df(spark, rows):
    return create_df(spark, "doc_id long, text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, **{language: 2_000}), language)
        for i, language in enumerate(SYLLABLES)
    ]
    return train_language_model(
        create_labelled_df(spark, [*rows, (7, "ignored", None), (8, None, "empty")])
    )


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"aa": 300},
        {"aa": 300, "bb": 100},
        {"cc": 100, "bb": 100, "aa": 40},
        {"bb": 40_000, "aa": 200},
    ]
    parts = [
        {
            language: generate_text(9, **{language: count})
            for language, count in mixture.items()
        }
        for mixture in mixtures
    ]
    docs = create_docs_df(
        spark,
        [(doc_id, " ".join(texts.values())) for doc_id, texts in enumerate(parts)],
    )
    for row in identify_languages(docs, model).collect():
        sizes = {
            language: len(text.encode()) for language, text in parts[row.doc_id].items()
        }
        proportions = {
            language: size / sum(sizes.values()) for language, size in sizes.items()
        }
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.02)
        assert (row.lang_pred, row.score) == (
            max(sizes, key=sizes.get),
            pytest.approx(max(proportions.values()), abs=0.02),
        )


def test_language_count_is_limited_only_by_penalty(spark):
    rng = random.Random(4)
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr"]
    texts = ["".join(rng.choices(letters, k=4_000)) for letters in alphabets]
    six_language_model = train_language_model(
        create_labelled_df(spark, list(zip(range(6), texts, alphabets, strict=True)))
    )
    docs = create_docs_df(
        spark, [(count, "".join(texts[:count])) for count in (1, 2, 4, 6)]
    )
    for row in identify_languages(docs, six_language_model).collect():
        assert dict(row.mixture) == pytest.approx(
            dict.fromkeys(alphabets[: row.doc_id], 1 / row.doc_id), abs=0.01
        )
    assert_rows_equal(
        filter_by_language(docs.filter("doc_id <> 2"), six_language_model).select(
            "doc_id"
        ),
        [(1,)],
    )


def brute_force_mixture(text, model):
    """Return the best-scoring mixture over all language subsets, processing each segment and n-gram individually."""
    data = text.encode().lower()
    buckets = [
        int.from_bytes(data[i : i + 4], "little") * 0x9E3779B1 % 2**32 >> 16
        for i in range(len(data))
    ]
    log_likelihoods = [
        model.log_likelihood[:, buckets[i : i + 40]].sum(axis=1) / 4
        for i in range(0, len(data), 40)
    ]
    candidates = []
    for size in range(1, len(model.languages) + 1):
        for subset in combinations(range(len(model.languages)), size):
            likelihoods, weights = np.exp(np.array(log_likelihoods, float))[
                :, subset
            ], np.full(size, 1 / size)
            for _ in range(200):
                weights = (
                    likelihoods * weights / (likelihoods @ weights)[:, None]
                ).mean(axis=0)
            score = np.log(likelihoods @ weights).sum() - (size - 1) * (
                model.penalty + np.log(len(log_likelihoods)) / 2
            )
            candidates.append(
                (
                    score,
                    {
                        model.languages[i]: weight
                        for i, weight in zip(subset, weights, strict=True)
                    },
                )
            )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def test_mixtures_match_brute_force(spark, model):
    rng = random.Random(7)
    texts = [
        generate_text(
            seed, **{language: rng.choice([1, 2, 5, 40]) for language in SYLLABLES}
        )
        for seed in range(40)
    ]
    for row in identify_languages(
        create_docs_df(spark, list(enumerate(texts))), model
    ).collect():
        assert dict(row.mixture) == pytest.approx(
            brute_force_mixture(texts[row.doc_id], model), abs=1e-3
        )


def test_single_foreign_word_does_not_add_language(spark, model):
    docs = create_docs_df(
        spark, [(1, f"{generate_text(1, aa=50)} berung {generate_text(2, aa=50)}")]
    )
    (row,) = identify_languages(docs, model).collect()
    assert list(map(tuple, row.mixture)) == [("aa", 1.0)]


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    docs = generate_edge_case_corpus() + generate_edge_case_corpus()[:2]
    rows = identify_languages(create_docs_df(spark, docs), model).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(
        0 <= row.score <= 1 and row.lang_pred in {*SYLLABLES, "und"} for row in rows
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in docs
    ]
    assert_rows_equal([(row.doc_id, row.lang_pred == "und") for row in rows], expected)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = create_docs_df(
        spark,
        [
            (1, generate_text(1, aa=9)),
            (2, generate_text(2, bb=9)),
            (3, "123"),
            (4, None),
        ],
    )
    assert_rows_equal(filter_by_language(docs, model), docs.filter("doc_id <= 2"))
    assert_rows_equal(
        filter_by_language(docs, model, ["bb"]), docs.filter("doc_id = 2")
    )


def test_handles_ties_and_empty_input(spark, model):
    docs = create_docs_df(spark, [(1, "same")])
    tied_model = train_language_model(
        create_labelled_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    assert identify_languages(docs, tied_model).first()[1:3] == ("yy", 0.5)
    assert filter_by_language(docs, tied_model).isEmpty()
    assert tuple(
        identify_languages(
            docs, train_language_model(create_labelled_df(spark, []))
        ).first()
    ) == (1, "und", 0.0, [])
    assert identify_languages(create_docs_df(spark, []), model).collect() == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = jobs.language_id(spark, sample_dir).collect()
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )

    masked_lang = when(
        col("doc_id").isin([row.doc_id for row in rows if row.held_out]), "xx"
    ).otherwise(col("lang"))
    docs = jobs.read_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(jobs.language_id(spark, str(tmp_path)), rows)
