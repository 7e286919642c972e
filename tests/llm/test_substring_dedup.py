"""Tests for word-level and byte-level substring deduplication."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_edge_case_corpus,
    random_words,
    read_sample_rows,
)
from tillwise.llm import jobs, segments, substring_dedup, suffix_dedup
from tillwise.llm.arrays import mix64, lengths_to_offsets
from tillwise.llm.substring_dedup import remove_repeated_words, compute_window_anchors
from tillwise.llm.suffix_array import build_suffix_arrays
from tillwise.llm.suffix_dedup import remove_repeated_bytes
from tillwise.llm.texts import iter_chunks

CORPUS = generate_edge_case_corpus() + generate_edge_case_corpus()[20:30]


def expected_words(docs, width):
    tokenized = [(doc_id, tuple(brute_force.words(text))) for doc_id, text in docs]
    return [
        (
            doc_id,
            len(words),
            brute_force.mask_to_spans(mask),
            [word for word, is_duplicate in zip(words, mask) if not is_duplicate],
        )
        for (doc_id, words), mask in zip(
            tokenized, brute_force.duplicate_window_masks(tokenized, width)
        )
    ]


def expected_bytes(docs, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    return [
        (
            doc_id,
            len(data),
            brute_force.mask_to_spans(mask),
            bytes(byte for byte, is_duplicate in zip(data, mask) if not is_duplicate),
        )
        for (doc_id, data), mask in zip(
            encoded, brute_force.duplicate_window_masks(encoded, width)
        )
    ]


def total_span_length(spans):
    return sum(end - start for start, end in spans)


@pytest.mark.parametrize("window", [3, 50])
def test_word_dedup_matches_brute_force(spark, window):
    rows = remove_repeated_words(create_docs_df(spark, CORPUS), window).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.spans)),
            brute_force.words(row.text),
        )
        for row in rows
    ]
    assert_rows_equal(actual, expected_words(CORPUS, window))


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 2048), (50, 150), (17, 6_000)]
)
def test_byte_dedup_matches_brute_force(spark, length, shard_bytes):
    rows = remove_repeated_bytes(
        create_docs_df(spark, CORPUS), length, shard_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert_rows_equal(actual, expected_bytes(CORPUS, length))


def test_byte_dedup_matches_brute_force_on_long_periodic_texts(spark):
    rng = random.Random(8)
    line, other_line = (" ".join(random_words(rng, 12)) for _ in range(2))
    texts = [
        line * 2_000,
        "ab" * 70_000,
        "x" + "ba" * 50_000 + line * 900,
        (line + other_line) * 900,
        other_line + line[:70],
    ]
    docs = list(enumerate(texts))
    rows = remove_repeated_bytes(create_docs_df(spark, docs)).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert_rows_equal(actual, expected_bytes(docs, 50))


def test_byte_dedup_scales_to_ten_megabyte_single_character_runs(spark):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "repeat('=', 10000000 + id) || repeat('!', id) AS text"
    )
    deduped_df = remove_repeated_bytes(docs).selectExpr(
        "doc_id", "size(spans)", "length(kept)"
    )
    assert_rows_equal(deduped_df, [(0, 0, 10_000_000), (1, 1, 1)])


def docs_with_shared_passage(count):
    rng = random.Random(5)
    passage = random_words(rng, 30)
    return [
        (doc_id, " ".join(random_words(rng, 8) + passage + random_words(rng, 8)))
        for doc_id in range(count)
    ]


def test_hot_minimizer_variants_are_deduplicated_by_suffix_array_search(
    spark, monkeypatch
):
    """With no suffix array matches, small shards must remove the same spans as shards that never split a minimizer."""
    original_search = suffix_dedup._search
    monkeypatch.setattr(
        suffix_dedup,
        "_search",
        lambda excerpts, width: original_search(excerpts, width)[:0],
    )
    docs = create_docs_df(spark, docs_with_shared_passage(60))
    small_shard_rows, large_shard_rows = (
        sorted(remove_repeated_bytes(docs, 50, size).collect())
        for size in (150, 1 << 20)
    )
    assert [row.spans for row in small_shard_rows] == [
        row.spans for row in large_shard_rows
    ]


def test_shard_size_is_bounded_when_many_documents_share_a_substring(
    spark, monkeypatch
):
    original_search = suffix_dedup._search

    def search_with_size_check(excerpts, width):
        assert (
            excerpts.to_pandas().groupby("anchor").text.sum().map(len).max()
            <= 3 * 1_024
        )
        return original_search(excerpts, width)

    monkeypatch.setattr(suffix_dedup, "_search", search_with_size_check)
    docs = docs_with_shared_passage(400) + [(400, "=" * 4_000), (401, "=" * 5_000)]
    rows = remove_repeated_bytes(create_docs_df(spark, docs), 50, 1_024).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert_rows_equal(actual, expected_bytes(docs, 50))


def test_hot_key_that_fits_in_one_task_skips_per_substring_shuffle(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_cut_singly", None)
    docs = docs_with_shared_passage(400)
    rows = remove_repeated_bytes(create_docs_df(spark, docs)).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert_rows_equal(actual, expected_bytes(docs, 50))


def test_finds_duplicates_across_parts_of_split_hot_key(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 300)
    docs = CORPUS + [
        (doc_id + 10_000, text) for doc_id, text in docs_with_shared_passage(200)
    ]
    rows = remove_repeated_bytes(create_docs_df(spark, docs)).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert_rows_equal(actual, expected_bytes(docs, 50))


def test_small_blocks_and_multi_stage_shuffle_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(segments, "BLOCK_RECORDS", 400)
    monkeypatch.setattr(segments, "FAN_OUT_BITS", 2)
    rows = remove_repeated_words(create_docs_df(spark, CORPUS, partitions=7)).collect()
    actual = [(row.doc_id, row.n_words, list(map(tuple, row.spans))) for row in rows]
    assert_rows_equal(actual, [row[:3] for row in expected_words(CORPUS, 50)])


def test_shuffle_routing_is_independent_of_record_order():
    (chunk,) = iter_chunks(
        [pa.record_batch(dict(zip(["doc_id", "text"], zip(*CORPUS))))], size=1 << 30
    )
    records = substring_dedup._segment_chunk(chunk, 50)
    stage = segments._ShuffleStage(segments._route_by_anchor, level=3, bits=6)

    def group_by_route(block):
        packed = pa.table(stage.send(block))
        return {
            packed["route"][n].as_py(): sorted(
                segments._unpack_records(packed[n : n + 1]).tolist()
            )
            for n in range(8)
        }

    assert group_by_route(records) == group_by_route(
        np.random.default_rng(0).permutation(records)
    )


def test_preserves_whitespace_around_remaining_words(spark):
    docs = create_docs_df(spark, [(1, "a b c"), (2, " x\ty  a\nb c\n\nz \n")])
    assert {
        row.doc_id: row.text for row in remove_repeated_words(docs, 3).collect()
    } == {1: "a b c", 2: " x\ty  z \n"}


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_returns_each_distinct_text_for_duplicate_doc_id(spark, remove):
    text = " ".join(random_words(random.Random(0), 80))
    rows = remove(create_docs_df(spark, [(1, text), (2, text), (2, "short")])).collect()
    assert sorted(
        (row.doc_id, total_span_length(row.spans) / row[1]) for row in rows
    ) == [(1, 0), (2, 0), (2, 1)]


def test_sample_word_report_matches_brute_force(spark, sample_dir):
    expected = expected_words(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    expected_report = [
        (
            doc_id,
            size,
            total_span_length(spans),
            brute_force.sha256(" ".join(remaining)),
        )
        for doc_id, size, spans, remaining in expected
    ]
    assert_rows_equal(jobs.substring_dedup(spark, sample_dir), expected_report)


def test_sample_byte_report_matches_brute_force(spark, sample_dir):
    expected = expected_bytes(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    expected_report = [
        (
            doc_id,
            size,
            total_span_length(spans),
            len(spans),
            brute_force.sha256(remaining),
        )
        for doc_id, size, spans, remaining in expected
    ]
    assert_rows_equal(jobs.suffix_array_dedup(spark, sample_dir), expected_report)


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 4), max_size=70), min_size=4, max_size=4),
    st.sampled_from([1, 2, 9, 50]),
)
def test_equal_windows_have_equal_anchors_in_any_context(parts, width):
    prefix, shared, middle, suffix = parts
    symbols = prefix + shared * 3 + middle + shared * 3 + suffix
    anchors = compute_window_anchors(mix64(np.array(symbols, np.uint64)), width)
    anchor_by_window = {}
    for start, anchor in enumerate(anchors):
        assert (
            anchor_by_window.setdefault(tuple(symbols[start : start + width]), anchor)
            == anchor
        )


def test_anchor_density_is_low():
    anchors = compute_window_anchors(mix64(np.arange(1, 20_000, dtype=np.uint64)), 50)
    assert len(set(anchors.tolist())) < len(anchors) / 12


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.one_of(st.binary(max_size=40), st.text("ab\0", max_size=60).map(str.encode)),
        min_size=1,
    )
)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    suffix_arrays = [
        sorted(range(len(text)), key=lambda start: text[start:]) for text in texts
    ]
    expected = [
        offset + start
        for offset, suffix_array in zip(offsets, suffix_arrays)
        for start in suffix_array
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )
