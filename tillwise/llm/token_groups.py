"""Align a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B) by splitting text at shared token boundaries.

Neither tokenizer merges across a single space followed by non-whitespace, so the "words" between such spaces are
aligned independently, once per distinct word. Memory for aligning a long text thus scales with its distinct words.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_ranges,
    concat_ranges,
    segment_reduce,
)
from tillwise.llm.pair_counts import ID_BITS, encode_pair_keys
from tillwise.llm.texts import TextChunk, byte_class_mask

# SentencePiece's space marker, and the bytes that a byte-level vocabulary maps to themselves.
_PIECE_SPACE = "▁"
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Bytes that cannot start a whitespace character in UTF-8.
_NON_SPACE_BYTE_CLASS = r"[^\x00-\x20\xC2\xE1-\xE3]"

_MAX_CACHE_BYTES = 1 << 25
_SLICE_BYTES = 1 << 17
_WORDS_PER_CALL = 64

COUNT_COLUMNS = ("n_a", "n_b", "n_groups")

# Cached alignment of one word. A word that fails to round-trip through either tokenizer has no groups.
_ENTRY_SCHEMA = pa.schema(
    {
        "word": pa.binary(),
        **dict.fromkeys(COUNT_COLUMNS, pa.int32()),
        "groups": pa.string(),
        "pairs": pa.list_(pa.int64()),
        "links": pa.list_(pa.int64()),
    }
)


class Vocabularies(NamedTuple):
    """The contents of a `tokenizers` JSON file (A) and of a SentencePiece model that adds a leading space (B)."""

    a: str
    b: bytes


class AlignedTexts(NamedTuple):
    """Per-text `COUNT_COLUMNS` and `groups`, plus link counts: `pairs[i]` has `links[i]` links in text `places[i]`."""

    columns: dict[str, np.ndarray | pa.Array]
    pairs: np.ndarray
    places: np.ndarray
    links: np.ndarray


def read_vocabularies(byte_bpe_file: str, sentencepiece_file: str) -> Vocabularies:
    """Read both vocabulary files, rejecting tokenizers whose tokens could span word boundaries."""
    vocabularies = Vocabularies(
        Path(byte_bpe_file).read_text(encoding="utf-8"),
        Path(sentencepiece_file).read_bytes(),
    )
    config = json.loads(vocabularies.a)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    extra_steps = [config.get(step) for step in ("normalizer", "truncation", "padding")]
    if (
        not is_plain_byte_level
        or any(extra_steps)
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(f"{byte_bpe_file} is not a plain byte-level BPE vocabulary")
    pieces = _decode_sentencepiece_vocabulary(
        SentencePieceProcessor(model_proto=vocabularies.b)
    )
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError(f"{sentencepiece_file} has pieces that span words")
    if max(len(pieces), len(config["model"]["vocab"])) > 1 << ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} entries")
    return vocabularies


@lru_cache(maxsize=1)
def aligner_for(vocabularies: Vocabularies) -> TokenAligner:
    """Return one aligner per worker process, so its word cache is reused across tasks."""
    return TokenAligner(vocabularies)


class TokenAligner:
    """Aligns texts word by word, caching word alignments up to a fixed memory limit."""

    def __init__(self, vocabularies: Vocabularies):
        self._a = Tokenizer.from_str(vocabularies.a)
        self._b = SentencePieceProcessor(model_proto=vocabularies.b)
        self._a.encode_special_tokens = True
        self._spellings = [
            pa.array(tokens, pa.binary())
            for tokens in (
                _decode_bpe_vocabulary(self._a),
                _decode_sentencepiece_vocabulary(self._b),
            )
        ]
        self._known = pa.RecordBatch.from_pylist([], _ENTRY_SCHEMA)

    def align(self, chunk: TextChunk) -> AlignedTexts:
        """Align a chunk of texts. Each must be empty or already have its leading space prepended."""
        boundaries = np.zeros(len(chunk.data) + 1, bool)
        boundaries[_find_word_starts(chunk.data)] = boundaries[chunk.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = to_binary_array(chunk.data, boundaries).dictionary_encode()
        entries = self._look_up(encoded.dictionary)
        word_ids, offsets = encoded.indices.to_numpy(), np.searchsorted(
            boundaries, chunk.offsets
        )

        is_aligned = (
            segment_reduce(
                np.minimum, entries["n_groups"].to_numpy()[word_ids], offsets
            )
            > 0
        )
        word_ids, offsets = word_ids[
            is_aligned.repeat(np.diff(offsets))
        ], lengths_to_offsets(np.diff(offsets) * is_aligned)
        columns = {
            name: segment_reduce(np.add, entries[name].to_numpy()[word_ids], offsets)
            for name in COUNT_COLUMNS
        }
        columns["groups"] = pc.binary_join(
            to_list_array(entries["groups"].take(word_ids), offsets), ";"
        )

        text_indices, word_ids, word_counts = _count_distinct_per_sequence(
            word_ids, offsets
        )
        pairs = entries["pairs"].take(word_ids)
        links = entries["links"].take(word_ids).flatten().to_numpy()
        sizes = pairs.value_lengths().to_numpy()
        return AlignedTexts(
            columns,
            pairs.flatten().to_numpy(),
            text_indices.repeat(sizes),
            links * word_counts.repeat(sizes),
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.RecordBatch:
        cache_indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        batch_ranges = iter_batch_ranges(
            lengths_to_offsets(pc.binary_length(new_words).to_numpy()), _SLICE_BYTES
        )
        entries = pa.concat_batches(
            [
                self._known,
                *(
                    self._align_words(new_words[start:end])
                    for start, end in batch_ranges
                ),
            ]
        )
        if entries.nbytes <= _MAX_CACHE_BYTES:
            self._known = entries
        return entries.take(cache_indices)

    def _align_words(self, words: pa.BinaryArray) -> pa.RecordBatch:
        """Encode and align the concatenated words. If they do not round-trip, bisect to isolate the failing words."""
        data, offsets = _flatten_binary_array(words)
        is_batch_start = ~np.isin(offsets[:-1], _find_word_starts(data))
        is_batch_start[::_WORDS_PER_CALL] = True
        bounds = [*offsets[:-1][is_batch_start].tolist(), len(data)]
        texts = [
            data[start:end].decode()
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]
        a_ids = (
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        b_ids = (self._b.encode(text[1:]) for text in texts)
        token_ids = [
            np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids)
        ]

        decoded = [
            _flatten_binary_array(tokens.take(ids))
            for tokens, ids in zip(self._spellings, token_ids, strict=True)
        ]
        if all(decoded_bytes == data for decoded_bytes, _ in decoded):
            return _build_word_entries(
                words,
                offsets,
                token_ids,
                [token_offsets for _, token_offsets in decoded],
            )
        if len(words) == 1:
            empty_entry = {
                **dict.fromkeys(COUNT_COLUMNS, 0),
                "groups": "",
                "pairs": [],
                "links": [],
            }
            return pa.RecordBatch.from_pylist(
                [{"word": data, **empty_entry}], _ENTRY_SCHEMA
            )
        mid = len(words) // 2
        return pa.concat_batches(
            [self._align_words(words[:mid]), self._align_words(words[mid:])]
        )


def _build_word_entries(
    words: pa.BinaryArray,
    offsets: np.ndarray,
    token_ids: list[np.ndarray],
    token_offsets: list[np.ndarray],
) -> pa.RecordBatch:
    """Build one alignment entry per word from each tokenizer's token ids and their byte offsets."""
    group_offsets = np.intersect1d(*token_offsets, assume_unique=True)
    word_group_offsets = np.searchsorted(group_offsets, offsets)
    group_token_offsets = [
        np.searchsorted(bounds, group_offsets) for bounds in token_offsets
    ]
    grouped = list(zip(token_ids, group_token_offsets, strict=True))
    joined_ids = [
        pc.binary_join(to_list_array(pa.array(ids).cast(pa.string()), bounds), ",")
        for ids, bounds in grouped
    ]

    # Deduplicate ids within each group before pairing, so a long run of one character stays linear in its token count.
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        _count_distinct_per_sequence(*side) for side in grouped
    )
    b_group_offsets = np.searchsorted(b_groups, np.arange(len(group_offsets)))
    match_counts = np.diff(b_group_offsets)[a_groups]
    b_indices = concat_ranges(b_group_offsets[a_groups], match_counts)
    word_link_offsets = lengths_to_offsets(match_counts)[
        np.searchsorted(a_groups, word_group_offsets)
    ]

    columns = [
        words,
        *(np.diff(bounds[word_group_offsets]) for bounds in group_token_offsets),
        np.diff(word_group_offsets),
        pc.binary_join(
            to_list_array(
                pc.binary_join_element_wise(*joined_ids, "|"), word_group_offsets
            ),
            ";",
        ),
        to_list_array(
            encode_pair_keys(a_ids.repeat(match_counts), b_ids[b_indices]),
            word_link_offsets,
        ),
        to_list_array(
            a_counts.repeat(match_counts) * b_counts[b_indices], word_link_offsets
        ),
    ]
    return pa.record_batch(columns, schema=_ENTRY_SCHEMA)


def _count_distinct_per_sequence(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (sequence index, value, count) for the distinct 32-bit values in each sequence."""
    keys, counts = np.unique(
        offsets_to_segment_ids(offsets) << 32 | values, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _find_word_starts(data: bytes) -> np.ndarray:
    is_space = byte_class_mask(data, " ")
    return (
        np.flatnonzero(
            ~is_space[:-2]
            & is_space[1:-1]
            & byte_class_mask(data, _NON_SPACE_BYTE_CLASS)[2:]
        )
        + 1
    )


def _flatten_binary_array(items: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    (joined,) = pc.binary_join(to_list_array(items, np.array([0, len(items)])), b"")
    return joined.as_py(), lengths_to_offsets(pc.binary_length(items).to_numpy())


def _decode_bpe_vocabulary(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of each token id. The vocabulary maps unprintable bytes, in order, to U+0100 and up."""
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable_bytes, 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocabulary(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for piece_id, piece in pieces
    ]
