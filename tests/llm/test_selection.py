"""Tests for selecting and excluding documents by ID."""

import pytest

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import create_docs_df
from tillwise.llm import selection
from tillwise.llm.texts import documents


@pytest.mark.parametrize("words", [1, selection.BITMAP_WORDS])
def test_selection_is_exact_even_with_saturated_bitmap(spark, monkeypatch, words):
    monkeypatch.setattr(selection, "BITMAP_WORDS", words)
    docs = create_docs_df(spark, [(doc_id, "text") for doc_id in range(-300, 300)])
    ids = create_df(spark, "doc_id long", [(doc_id,) for doc_id in range(-300, 900, 3)])
    assert_rows_equal(
        selection.exclude_documents(docs, ids), docs.filter("doc_id % 3 <> 0")
    )
    assert_rows_equal(
        selection.select_documents(documents(docs), ids),
        documents(docs).filter("doc_id % 3 = 0"),
    )
