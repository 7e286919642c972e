"""Filter documents by id without shuffling the text of the whole corpus.

The ids are mapped into a bounded-size bitmap, which is broadcast as a prefilter. Only rows that match it enter the
exact join. A very large id set saturates the bitmap, so more rows are shuffled, but the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
)

from tillwise.llm.texts import documents
from tillwise.plans.staging import stage

# Maximum bitmap size, in 64-bit words.
BITMAP_WORDS = 1 << 22


def select_documents(texts: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the (doc_id, text) rows whose `doc_id` is in `selected_ids`."""
    candidates_df, _ = split_by_ids(texts, selected_ids)
    return candidates_df.join(selected_ids.hint("merge"), "doc_id", "left_semi")


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows, with all their columns, whose `doc_id` is non-null and not in `excluded_ids`."""
    candidates_df, unmatched_df = split_by_ids(
        documents(docs, struct("*").alias("row")).drop("text"), excluded_ids
    )
    return unmatched_df.unionByName(
        candidates_df.join(excluded_ids.hint("merge"), "doc_id", "left_anti")
    ).select("row.*")


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `doc_id` may be in `ids` (false positives are possible) and definite non-matches."""
    word_idx = pmod(shiftright("doc_id", 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = stage(
        ids.groupBy(word_idx.alias("word")).agg(bit_or(bit_mask).alias("bits")),
        "id-bitmap",
    )
    joined_df = df.withColumn("word", word_idx).join(broadcast(bitmap), "word", "left")
    is_candidate = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_candidate).select(df.columns), joined_df.filter(
        ~is_candidate
    ).select(df.columns)
