"""Tokenize a corpus with a byte-level BPE vocabulary and split documents into pieces that fit the sequence length."""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tillwise.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tillwise.llm.texts import TextChunk, documents, map_texts, byte_class_mask

# Larger chunks contain more repeated words, so deduplication saves more work.
_CHUNK_BYTES = 1 << 22
_MAX_CACHE_BYTES = 1 << 22
_WORDS_PER_CALL = 256
# Bytes that cannot start a whitespace character in UTF-8.
_NON_SPACE_BYTE_CLASS = r"[^\x00-\x20\xC2\xE1-\xE3]"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the ids into pieces of at most `max_tokens`.

    Returns (doc_id, piece, start, length, ids), where `ids` holds little-endian uint32 values. Only documents over
    the limit are split, and only the first piece can be short. A null or empty text yields just `eos_id`, and
    duplicate rows yield duplicate pieces. `tokenizer_file` is a `tokenizers` JSON file, needed only on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _read_vocabulary(tokenizer_file)
    )

    def tokenize_chunk(chunk: TextChunk) -> dict:
        ids, offsets = _get_cached_encoder(vocabulary.value).encode(chunk)
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_tokens)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (doc_lengths - piece_counts * max_tokens).repeat(piece_counts) + (
            piece_indices + 1
        ) * max_tokens
        starts = np.maximum(ends - max_tokens, 0)
        return {
            "doc_id": chunk["doc_id"].repeat(piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                ids, lengths_to_offsets(ends - starts) * ids.itemsize
            ),
        }

    texts = documents(docs).withColumn("text", make_valid_utf8("text"))
    return map_texts(
        texts,
        tokenize_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
        _CHUNK_BYTES,
    )


class CachingWordEncoder:
    """Produces exactly the tokenizer's ids, caching them per word to avoid repeated encoding.

    The byte-level pre-tokenizer always splits before a space followed by non-whitespace, and uses no lookbehind.
    The "words" between these split points can therefore be encoded independently or concatenated in any order.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._known = (
            pa.array([], pa.binary()),
            np.zeros(0, "<u4"),
            np.zeros(0, np.int64),
        )

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        boundaries = np.zeros(len(chunk.data) + 1, bool)
        boundaries[_find_safe_split_points(chunk.data)] = boundaries[chunk.offsets] = (
            True
        )
        boundaries = np.flatnonzero(boundaries)
        words = to_binary_array(chunk.data, boundaries).dictionary_encode()

        cached_words, ids, counts = self._known
        cache_indices = (
            pc.index_in(words.dictionary, cached_words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids, new_counts = self._encode_words(new_words)
        ids = np.concatenate([ids, new_ids])
        counts = np.concatenate([counts, new_counts])
        if cached_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known = (pa.concat_arrays([cached_words, new_words]), ids, counts)

        word_ids = words.indices.to_numpy()
        starts = lengths_to_offsets(counts)[cache_indices][word_ids]
        lengths = counts[cache_indices][word_ids]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, chunk.offsets)],
        )

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word, batching tokenizer calls where safe."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = words.buffers()[2][: offsets[-1]].to_pybytes() if len(words) else b""
        is_batch_start = ~np.isin(offsets[:-1], _find_safe_split_points(data)) | (
            lengths == 1
        )
        is_batch_start[::_WORDS_PER_CALL] = True
        bounds = [*offsets[:-1][is_batch_start].tolist(), len(data)]

        id_batches = [np.zeros(0, "<u4")]
        for start, end in zip(bounds, bounds[1:], strict=False):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [data[start:end].decode()], add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, "<u4"))
        ids = np.concatenate(id_batches)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_safe_split_points(data: bytes) -> np.ndarray:
    return np.flatnonzero(
        byte_class_mask(data, " ")[:-1]
        & byte_class_mask(data, _NON_SPACE_BYTE_CLASS)[1:]
    )


def _read_vocabulary(path: str) -> str:
    vocabulary = Path(path).read_text(encoding="utf-8")
    config = json.loads(vocabulary)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_byte_level or any(
        config.get(step) for step in ("normalizer", "truncation", "padding")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return vocabulary


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: str) -> CachingWordEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return CachingWordEncoder(vocabulary)
