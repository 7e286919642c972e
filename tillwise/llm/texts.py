"""Documents as they reach a task: chunks of whole UTF-8 texts, and the words in them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    iter_batch_ranges,
    concat_ranges,
)
from tillwise.session import apply_defaults
from tillwise.workers import ship_library

# What separates words: ASCII white space, or every ASCII character but digits and lower-case letters.
SPACES = r"\x20\x09-\x0D"
SPACES_AND_PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# Small enough for a chunk's working arrays to stay in the processor's cache.
CHUNK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def documents(docs: DataFrame, *more: Column | str) -> DataFrame:
    """`doc_id`, a `text` that is never null, and the columns `more`, of the rows that have an id."""
    apply_defaults(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text, *more
    )


def count_text_bytes(texts: DataFrame) -> int:
    """The size of all texts together."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class TextChunk:
    """Some rows, with the bytes of their `text` column end to end in `data`."""

    rows: pa.RecordBatch
    data: bytes
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.rows.num_rows

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy(zero_copy_only=False)

    def words(self, separators: str = SPACES, lower: bool = False) -> WordSpans:
        """Split at the characters of a regex class, after lower-casing A-Z if asked."""
        data = self.data.lower() if lower else self.data
        inside = byte_class_mask(data, f"[^{separators}]")
        joined = np.zeros(len(data) + 1, bool)
        np.logical_and(inside[1:], inside[:-1], out=joined[1:-1])
        joined[self.offsets] = False
        starts = np.flatnonzero(inside > joined[:-1])
        ends = np.flatnonzero(inside > joined[1:]) + 1
        return WordSpans(
            data, inside, starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class WordSpans:
    """The words of some texts as byte ranges of `data`; `offsets` says which words belong to which text."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.StringArray:
        letters = np.frombuffer(self.data, np.uint8).compress(self.inside)
        return to_binary_array(
            letters, lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        blocks = read_uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )

        longer = np.flatnonzero(lengths > 8)
        counts = (lengths[longer] - 1) >> 3
        word = longer.repeat(counts)
        skipped = concat_ranges(1, counts) << 3
        rest = (
            blocks[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        rest = mix64(mix64(rest) + skipped.view(np.uint64))
        hashes[longer] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
        return hashes


def byte_class_mask(data: bytes, character_class: str) -> np.ndarray:
    """Whether each byte is in a regex class."""
    table = bytearray(256)
    for match in re.findall(character_class.encode(), bytes(range(256))):
        table[match[0]] = 1
    return np.frombuffer(data.translate(table), bool)


def read_uint64_windows(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """The rows in chunks of about `size` bytes of text. No text is ever cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch["text"].cast(pa.large_binary())
        _, bounds, data = column.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        for first, last in iter_batch_ranges(offsets, size):
            start = int(offsets[first])
            end = int(offsets[last])
            content = data[start:end].to_pybytes() if end > start else b""
            yield TextChunk(
                batch.slice(first, last - first),
                content,
                offsets[first : last + 1] - start,
            )


def map_chunks(
    texts: DataFrame,
    work: Callable[[Iterator[TextChunk]], Iterable[pa.RecordBatch]],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Run `work` over the chunks of each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker outlives its task, and Arrow's own allocator would hold on to the memory of its greatest peak.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from work(iter_chunks(batches, size))
        pa.system_memory_pool().release_unused()

    ship_library(texts.sparkSession)
    return texts.mapInArrow(run, schema)


def map_texts(
    texts: DataFrame,
    work: Callable[[TextChunk], dict],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each chunk into the columns that `work` returns for it."""
    return map_chunks(
        texts,
        lambda some: (pa.record_batch(work(chunk)) for chunk in some),
        schema,
        size,
    )
