"""Tests for license scanning. The license notices in the test documents are synthetic."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_edge_case_corpus,
    read_sample_rows,
)
from tillwise.llm import jobs
from tillwise.llm.licenses import BASE_PHRASE_TEMPLATES, LicenseTemplate, scan_licenses

LICENSE_NOTICE_TEXTS = [
    "CC BY",
    "cc-by cc by CC_BY, cc\nby cc",
    "All rights reserved. GNU General Public License; all rights, reserved",
    "all rights are reserved, general public, acc by, cc byé, ccby",
    "ALL RİGHTS RESERVED",
    "filler " * 30_000 + "general public license",
]


def expected_base_columns(doc_id, text):
    words = brute_force.terms(text)
    matches = [
        (start, phrase.label)
        for phrase, phrase_words in (
            (phrase, phrase.text.split()) for phrase in BASE_PHRASE_TEMPLATES
        )
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_report(report, docs):
    rows = report.collect()
    assert_rows_equal(
        [row[:6] for row in rows], [expected_base_columns(*doc) for doc in docs]
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_matches_base_phrases_in_edge_case_and_duplicate_rows(spark, tmp_path):
    docs = generate_edge_case_corpus() + list(enumerate(LICENSE_NOTICE_TEXTS, 2_000))
    create_docs_df(spark, docs + docs[-4:]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_report(jobs.license_scan(spark, str(tmp_path)), docs)


def test_sample_report_matches_brute_force(spark, sample_dir):
    assert_report(
        jobs.license_scan(spark, sample_dir),
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
    )


def test_matches_edited_notices_across_alignment_diagonals(spark):
    words = [f"w{i}" for i in range(20)]
    texts = {
        1: ["x", *words, "y"],
        2: [*words[:10], "two", "more", *words[10:]],
        3: words[:9] + words[11:],
        4: words[:10],
        5: words[10:] + words[:10],
        6: words + words,
        7: [*words[:10], *["far"] * 9, *words[10:]],
    }
    docs = create_docs_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    rows = scan_licenses(docs, [LicenseTemplate("own", " ".join(words), 0.7)]).collect()
    matches_by_doc = {
        row.doc_id: [(match.start, match.end, match.score) for match in row.matches]
        for row in rows
    }
    assert matches_by_doc == {
        1: [(1, 21, 1.0)],
        2: [(0, 22, 20 / 22)],
        3: [(0, 18, 0.9)],
        4: [],
        5: [],
        6: [(0, 20, 1.0), (20, 40, 1.0)],
        7: [],
    }


def test_labels_standard_notices(spark):
    text = "Redistribution and use in source and in binary forms, with or without changes, are permitted provided that"
    docs = create_docs_df(
        spark,
        [
            (1, f"{text} the following conditions are met"),
            (2, "Licensed under CC BY-SA 4.0."),
        ],
    )
    labels = {
        row.doc_id: {match.label for match in row.matches}
        for row in scan_licenses(docs).collect()
    }
    assert labels == {1: {"bsd"}, 2: {"cc-by", "cc-by-sa"}}


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(create_docs_df(spark, []), [LicenseTemplate("none", "...")])
