"""A positional inverted index of a corpus, stored as Parquet, with exact phrase and proximity search.

The index is sharded by document: a shard covers a few megabytes of whole documents and has one posting list per
term. This bounds the posting list size even for the most frequent term and keeps phrase matching local to a shard.
Each shard is a single Parquet row and cannot span input splits, so the task that reads it can search it without
shuffling any posting lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, xxhash64

from tillwise.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    iter_batch_ranges,
    concat_ranges,
    find_runs,
)
from tillwise.llm.texts import (
    SPACES_AND_PUNCTUATION,
    TextChunk,
    WordSpans,
    iter_chunks,
    documents,
    map_chunks,
    count_text_bytes,
)
from tillwise.plans.frames import union_all
from tillwise.plans.staging import new_scratch_path, stage
from tillwise.workers import ship_library

SHARD_BYTES = 1 << 22
# Approximate size of the query text in each broadcast block.
QUERY_BLOCK_BYTES = 1 << 22

# Per shard: space-separated terms, posting list lengths, concatenated posting lists, and documents in position order.
_SHARD_SCHEMA = "terms string, frequencies binary, positions binary, doc_ids array<long>, n_words array<long>"
# Write one row group per shard, since a reader may decode an entire row group at once.
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
}
_MATCHES_SCHEMA = "doc_id long, item_id string, start long, end long"
_POSITION_DTYPE = np.dtype("<u4")
_CANDIDATE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class InvertedIndex:
    """A sharded positional index. Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased."""

    stored: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> InvertedIndex:
        """Index all words in one pass without a shuffle, writing to the new directory `path` or a scratch path."""
        path = path or new_scratch_path(docs.sparkSession, "index")
        map_chunks(
            documents(docs), _index_shards, _SHARD_SCHEMA, shard_bytes
        ).write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> InvertedIndex:
        """Open an existing index at `path`."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """Return (doc_id, n_words) for every indexed row without reading the posting lists."""
        return self.stored.select(inline(arrays_zip("doc_ids", "n_words"))).toDF(
            "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return (doc_id, item_id, start, end) for the merged word spans that match each item's windows.

        A window is `window` consecutive words of an item's `text`, or the whole text if it is shorter. It matches
        when its words appear in order with at most `slop` intervening words in total. Items with a null id or
        no words match nothing. Spans are half-open, and `item_id` is returned as a string.
        """
        if window < 1 or slop < 0:
            raise ValueError("a window needs a word, and the slop cannot be negative")
        items = items.select(
            col("item_id").cast("string"), col("text").cast("string")
        ).dropna()
        n_blocks = count_text_bytes(items) // block_bytes + 1
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        return union_all(
            self._search_block(items.filter(block_id == i), window, slop)
            for i in range(n_blocks)
        )

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        ship_library(spark)
        broadcast_phrases = spark.sparkContext.broadcast(
            _Phrases.of(items.distinct().toArrow(), window)
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    yield _Shard(shard, broadcast_phrases.value).search(slop)

        matches = stage(
            self.stored.mapInArrow(search_shards, _MATCHES_SCHEMA), "matches"
        )
        broadcast_phrases.destroy()
        return matches


def _tokenize(chunk: TextChunk) -> tuple[WordSpans, pa.DictionaryArray]:
    words = chunk.words(SPACES_AND_PUNCTUATION, lower=True)
    return words, words.strings().dictionary_encode()


def _index_shards(shards: Iterator[TextChunk]) -> Iterator[pa.RecordBatch]:
    for chunk in shards:
        words, terms = _tokenize(chunk)
        term_ids = terms.indices.to_numpy().astype(np.int64)
        yield pa.record_batch(
            {
                "terms": pc.binary_join(
                    _to_singleton_list_array(terms.dictionary), " "
                ),
                "frequencies": [
                    np.bincount(term_ids).astype(_POSITION_DTYPE).tobytes()
                ],
                "positions": [
                    np.sort(term_ids << 32 | np.arange(len(term_ids)))
                    .astype(_POSITION_DTYPE)
                    .tobytes()
                ],
                "doc_ids": _to_singleton_list_array(chunk["doc_id"]),
                "n_words": _to_singleton_list_array(np.diff(words.offsets)),
            }
        )


def _to_singleton_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


@dataclass(frozen=True)
class _Phrases:
    """Query windows for a block of items. Each is `words[start:start + length]`, a slice of indices into `terms`."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        empty_chunk = TextChunk(
            pa.RecordBatch.from_pylist([], items.schema), b"", np.zeros(1, np.int64)
        )
        chunk = next(
            iter_chunks(items.combine_chunks().to_batches(), items.nbytes), empty_chunk
        )
        words, terms = _tokenize(chunk)
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        item_idx = np.arange(len(chunk)).repeat(n_windows)
        start = concat_ranges(words.offsets[:-1], n_windows)
        length = np.minimum(n_words, window)[item_idx]
        term_ids = terms.indices.to_numpy().astype(np.int64)
        return cls(
            chunk.rows["item_id"], terms.dictionary, term_ids, item_idx, start, length
        )


class _Shard:
    """The posting lists from one shard that are needed to search a block of phrases."""

    def __init__(self, row: pa.StructScalar, phrases: _Phrases):
        self.phrases = phrases
        doc_ids, n_words = (
            row[name].values.to_numpy() for name in ("doc_ids", "n_words")
        )
        self.doc_ids = doc_ids[n_words > 0]
        self.n_words = n_words[n_words > 0]
        self.firsts = lengths_to_offsets(self.n_words)[:-1]

        sizes, positions = (
            np.frombuffer(row[name].as_py(), _POSITION_DTYPE)
            for name in ("frequencies", "positions")
        )
        term_lookup = pc.index_in(
            phrases.terms, pc.split_pattern(row["terms"], " ").values
        )
        term_ids = np.flatnonzero(term_lookup.is_valid())
        shard_term_ids = term_lookup.drop_null().to_numpy()
        self.frequency = np.zeros(len(phrases.terms), np.int64)
        self.frequency[term_ids] = sizes[shard_term_ids]
        positions = positions[
            concat_ranges(
                lengths_to_offsets(sizes)[shard_term_ids], self.frequency[term_ids]
            )
        ]
        # Pack all postings into one sorted (term, position) array, with a sentinel to keep searches in bounds.
        self.entries = np.append(
            term_ids.repeat(self.frequency[term_ids]) << 32 | positions,
            len(phrases.terms) << 32,
        )

    def search(self, slop: int) -> pa.RecordBatch:
        """Match each phrase whose terms all occur in this shard, generating candidates from its rarest term."""
        phrase, by_rarity = self._present_phrases()
        rarest_term = self.phrases.words[self.phrases.start[phrase] + by_rarity[:, 0]]
        list_starts = lengths_to_offsets(self.frequency)[rarest_term]
        sizes = self.frequency[rarest_term]

        matches = [np.zeros((4, 0), np.int64)]
        for lo, hi in iter_batch_ranges(
            lengths_to_offsets(sizes * (slop + 1)), _CANDIDATE_BATCH_SIZE
        ):
            row = np.arange(lo, hi).repeat(sizes[lo:hi])
            start = (
                self.entries[concat_ranges(list_starts[lo:hi], sizes[lo:hi])]
                & 0xFFFFFFFF
            ) - by_rarity[row, 0]
            row = row.repeat(slop + 1)
            start = (start[:, None] - np.arange(slop + 1)).ravel()
            row, start = row[start >= 0], start[start >= 0]
            for offsets in by_rarity.T[1:]:
                expected = start + offsets[row]
                within_slop = (
                    self._next_position(phrase[row], offsets[row], expected)
                    <= expected + slop
                )
                row, start = row[within_slop], start[within_slop]
            matches.append(_merge_matches(self._follow(phrase[row], start, slop)))

        item, doc, start, end = _merge_matches(np.concatenate(matches, axis=1))
        spans = {"start": start - self.firsts[doc], "end": end - self.firsts[doc]}
        return pa.record_batch(
            {"doc_id": self.doc_ids[doc], "item_id": self.phrases.item_ids.take(item)}
            | spans
        )

    def _present_phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrases whose terms all occur in this shard, and their word offsets by ascending term frequency.

        Short phrases are padded by repeating the offset of their last word.
        """
        frequency = self.frequency[self.phrases.words]
        start = self.phrases.start
        length = self.phrases.length
        missing_cumsum = lengths_to_offsets(frequency == 0)
        phrase = np.flatnonzero(missing_cumsum[start + length] == missing_cumsum[start])
        offsets = np.minimum(np.arange(length.max(initial=1)), length[phrase, None] - 1)
        return phrase, np.take_along_axis(
            offsets, frequency[start[phrase, None] + offsets].argsort(axis=1), axis=1
        )

    def _next_position(
        self, phrase: np.ndarray, offset: np.ndarray | int, min_position: np.ndarray
    ) -> np.ndarray:
        """Return the first position at or after `min_position` of the phrase's word at `offset`.

        If there is none, the result is larger than any valid position.
        """
        term_key = self.phrases.words[self.phrases.start[phrase] + offset] << 32
        return (
            self.entries[
                np.searchsorted(
                    self.entries, term_key + np.minimum(min_position, 0xFFFFFFFF)
                )
            ]
            - term_key
        )

    def _follow(self, phrase: np.ndarray, start: np.ndarray, slop: int) -> np.ndarray:
        """Keep the candidates whose words appear in order, within `slop`, in a single document.

        Return an array with four rows: item, document, start and end.
        """
        first_word_matches = self._next_position(phrase, 0, start) == start
        phrase = phrase[first_word_matches]
        start = start[first_word_matches]
        length = self.phrases.length[phrase]
        end = start + 1
        for offset in range(1, length.max(initial=0)):
            active = length > offset
            end[active] = self._next_position(phrase[active], offset, end[active]) + 1
        doc = np.searchsorted(self.firsts, start, "right") - 1
        is_match = end <= np.minimum(
            start + length + slop, self.firsts[doc] + self.n_words[doc]
        )
        return np.array([self.phrases.item[phrase], doc, start, end])[:, is_match]


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches for each (item, document) pair."""
    item, doc, start, end = matches[:, np.lexsort(matches[::-1])]
    max_end = np.maximum.accumulate(item << 32 | end) & 0xFFFFFFFF
    is_run_start = run_start_mask(item, doc)
    is_run_start[1:] |= start[1:] > max_end[:-1]
    run_starts, run_lengths = find_runs(is_run_start)
    return np.array(
        [
            item[run_starts],
            doc[run_starts],
            start[run_starts],
            max_end[run_starts + run_lengths - 1],
        ]
    )
