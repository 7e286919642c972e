"""Detect and drop training documents that overlap with a benchmark, using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_set,
    expr,
    greatest,
    sort_array,
    struct,
)

from tillwise.llm.inverted_index import InvertedIndex
from tillwise.llm.selection import exclude_documents
from tillwise.plans.staging import stage_and_clean_up


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Compute `indexed_overlap` using a temporary index of `docs`."""

    def compute_overlap() -> DataFrame:
        return indexed_overlap(InvertedIndex.build(docs), benchmark, window, slop)

    return stage_and_clean_up(docs.sparkSession, "overlap", compute_overlap)


def indexed_overlap(
    index: InvertedIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, matches) per indexed document for a benchmark of (item_id, text).

    `matches` lists the (start, end, item_id) spans from `InvertedIndex.search`, `n_hit` counts the words covered by
    any span, and `item_ids` are distinct and sorted as strings. Null text is treated as empty in both inputs. Items
    with a null id are ignored, and duplicate items count once. Rows with the same `doc_id` produce one output row.
    """
    match = struct("start", "end", "item_id").alias("match")
    matches = index.search(benchmark, window, slop).select("doc_id", match)
    combined = index.documents.select("doc_id", "n_words").unionByName(
        matches, allowMissingColumns=True
    )
    per_doc = combined.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        sort_array(collect_set("match")).alias("matches"),
    )
    item_ids = sort_array(array_distinct("matches.item_id")).alias("item_ids")
    return per_doc.select(
        "doc_id",
        "n_words",
        _count_covered_words("matches").alias("n_hit"),
        item_ids,
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any window of the benchmark, preserving all input columns."""
    return exclude_documents(
        docs, benchmark_overlap(docs, benchmark, window, slop).filter(col("n_hit") > 0)
    )


def _count_covered_words(sorted_spans: str) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        return struct(
            (acc.words + end - greatest(acc.end, span.start)).alias("words"),
            end.alias("end"),
        )

    return aggregate(
        sorted_spans, expr("named_struct('words', 0L, 'end', 0L)"), add_span
    ).words
