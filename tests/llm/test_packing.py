"""Tests for tokenization and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_docs_df,
    generate_edge_case_corpus,
    read_sample_rows,
)
from tillwise.llm import jobs
from tillwise.llm.packing import (
    assemble_sequences,
    pack_best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from tillwise.llm.texts import iter_chunks
from tillwise.llm.tokens import CachingWordEncoder, tokenize_into_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)
ENCODER = CachingWordEncoder(Path(VOCABULARY).read_text(encoding="utf-8"))

FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0  　'.é1日😀",
    "  ",
    " the",
    "s",
    "'ll",
    "<|endoftext|>",
]


def token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def expected_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = np.array([*token_ids(text), 0], "<u4")
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_word_encoder_matches_tokenizer(texts):
    (chunk,) = iter_chunks([pa.record_batch({"text": texts})])
    ids, offsets = ENCODER.encode(chunk)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = (
        generate_edge_case_corpus()
        + generate_edge_case_corpus()[:2]
        + [(2_000, " a" * 255), (2_001, " a" * 256), (2_002, " a" * 511)]
    )
    packed = pack_pieces(
        tokenize_into_pieces(create_docs_df(spark, docs), VOCABULARY, 256),
        256,
        group_pieces=400,
    )
    rows = packed.collect()
    assert_rows_equal(
        [(*row[:4], bytes(row.ids)) for row in rows], expected_pieces(docs, 256)
    )
    validate_and_count_sequences(rows, 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in rows
    )


def test_swaps_reduce_best_fit_bin_count():
    bins = pack_best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert len(bins) == 3
    assert sorted(improve_by_swaps(bins, 10)) == [[2, 3, 5], [3, 3, 4]]


@pytest.mark.parametrize("seed", range(5))
def test_swaps_preserve_pieces_and_increase_sum_of_squared_loads(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(400, 900) for _ in range(600)]
    before = pack_best_fit_decreasing(lengths, 2048)
    after = improve_by_swaps(before, 2048)
    assert sorted(length for lengths in after for length in lengths) == sorted(lengths)
    assert max(map(sum, after)) <= 2048 and len(after) < len(before)
    assert sum(sum(lengths) ** 2 for lengths in after) > sum(
        sum(lengths) ** 2 for lengths in before
    )


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count using dynamic programming over the best (bin count, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        ]
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in transitions
            )
        )
    return best[-1][0]


def test_small_packings_are_near_optimal():
    rng = random.Random(1)
    cases = [[rng.randint(20, 45) for _ in range(9)] for _ in range(200)]
    extra_bins = [
        len(improve_by_swaps(pack_best_fit_decreasing(lengths, 100), 100))
        - optimal_bin_count(lengths, 100)
        for lengths in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 6


def test_swap_search_converges_to_local_optimum():
    rng = random.Random(2)
    bins = improve_by_swaps(
        pack_best_fit_decreasing([rng.randint(600, 900) for _ in range(300)], 2048),
        2048,
    )
    assert len(bins) > sum(map(sum, bins)) / 2048 + 1
    subset_sums = [
        [sum(subset) for size in range(3) for subset in combinations(lengths, size)]
        for lengths in bins
    ]
    for (src_load, src_sums), (dst_load, dst_sums) in permutations(
        zip(map(sum, bins), subset_sums, strict=True), 2
    ):
        assert not any(
            max(src_load - dst_load, 0) < src_sum - dst_sum <= 2048 - dst_load
            for src_sum in src_sums
            for dst_sum in dst_sums
        )


def test_overwrites_existing_offset_and_sequence_id_columns(spark):
    pieces = create_df(
        spark,
        "doc_id long, piece int, length long, offset string, sequence_id int",
        [(1, 0, 4, "a", 9)],
    )
    assert_rows_equal(pack_pieces(pieces, 10), [(1, 0, 4, 0, 0)])


def test_handles_empty_input_and_rejects_invalid_input(spark):
    assert jobs.packing_plan(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, 11)]), 10
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            create_docs_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = jobs.best_fit_packing(spark, sample_dir).collect()
    pieces = expected_pieces(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        validate_and_count_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )
