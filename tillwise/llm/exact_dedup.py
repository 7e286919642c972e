"""Exact deduplication by two-pass Bloom filtering, in built-in functions only.

Texts are equal if they are identical once ASCII white space is deleted. The first pass enters every text's
SHA-256 in a blocked Bloom filter and notes the bits that are set twice. The second probes those bits: a
row that misses one is certainly unique and passes straight through, and only the others are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    expr,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
    when,
)

from tillwise.llm.texts import documents
from tillwise.plans.skew import with_group_totals
from tillwise.plans.staging import stage

# The most 64-bit blocks of the filter that are ever broadcast.
FILTER_BLOCKS = 1 << 22

_WHITESPACE = " \t\n\x0b\x0c\r"
_ROWS_PER_BLOCK = 2
# A digest sets one bit in each 16-bit quarter of its block.
_NUM_PROBES = 4


def copy_groups(docs: DataFrame, filter_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Of equal texts the one with the most code points stays, and among those the smallest `doc_id`. Null, empty
    and blank texts are all equal. A repeated row counts in `group_size` and is reported each time. With more
    repeated texts than `filter_blocks` can tell apart, more rows are shuffled, and the result is the same.
    """
    digests = _compute_digests(docs)
    unique, suspects = _split_duplicate_candidates(
        digests, _build_duplicate_filter(digests, filter_blocks), filter_blocks
    )
    alone = unique.select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).alias("group_size"),
        "text_sha256",
    )
    return alone.unionByName(_resolve_duplicates(suspects)).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_blocks: int = FILTER_BLOCKS
) -> DataFrame:
    """The rows that `copy_groups` keeps, with all their columns; of a repeated row, one."""
    digests = _compute_digests(docs)
    repeats = _build_duplicate_filter(digests, filter_blocks)
    winners = (
        _split_duplicate_candidates(digests, repeats, filter_blocks)[1]
        .groupBy("text_sha256")
        .agg(F.min(_dedup_sort_key()).alias("best"))
    )

    rows = documents(docs, struct("*").alias("row")).select(
        "doc_id", _text_digest().alias("text_sha256"), "row"
    )
    unique, suspects = _split_duplicate_candidates(rows, repeats, filter_blocks)
    key = ["doc_id", "text_sha256"]
    kept = suspects.join(
        winners.select("best.doc_id", "text_sha256"), key, "left_semi"
    ).dropDuplicates(key)
    return unique.unionByName(kept).select("row.*")


def _text_digest() -> Column:
    return sha2(
        reduce(lambda text, space: replace(text, lit(space)), _WHITESPACE, col("text")),
        256,
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    rows = documents(docs).select(
        "doc_id",
        length("text").alias("code_points"),
        _text_digest().alias("text_sha256"),
    )
    return stage(rows, "digests")


def _block_index(blocks: int) -> Column:
    return conv(substring("text_sha256", 1, 15), 16, 10).cast("long") % blocks


def _probe_mask() -> Column:
    probes = [
        f"shiftleft(1L, {16 * n} + int(conv(substr(text_sha256, {16 + n}, 1), 16, 10)))"
        for n in range(_NUM_PROBES)
    ]
    return expr(" | ".join(probes))


def _build_duplicate_filter(digests: DataFrame, filter_blocks: int) -> DataFrame:
    """(block, twice): the bits that two rows set, in at most `filter_blocks` rows.

    The filter of all rows grows with them and stays distributed. Only its repeated bits are folded together.
    """
    needed = digests.count() // _ROWS_PER_BLOCK + 1
    blocks = filter_blocks * -(-needed // filter_blocks)
    patterns = digests.groupBy(
        _block_index(blocks).alias("block"), _probe_mask().alias("bits")
    ).count()

    def enter(state: Column, pattern: Column) -> Column:
        again = when(pattern["count"] > 1, pattern.bits).otherwise(
            pattern.bits.bitwiseAND(state.once)
        )
        return struct(
            state.once.bitwiseOR(pattern.bits).alias("once"),
            state.twice.bitwiseOR(again).alias("twice"),
        )

    empty = expr("named_struct('once', 0L, 'twice', 0L)")
    twice = aggregate(collect_list(struct("bits", "count")), empty, enter).twice
    repeated = (
        patterns.groupBy("block")
        .agg(twice.alias("twice"))
        .filter(bit_count("twice") >= _NUM_PROBES)
    )
    folded = repeated.groupBy((col("block") % filter_blocks).alias("block")).agg(
        bit_or("twice").alias("twice")
    )
    return stage(folded, "repeat-filter")


def _split_duplicate_candidates(
    rows: DataFrame, repeats: DataFrame, filter_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """The rows whose digest is certainly unique, and the others. Neither is shuffled."""
    probed = rows.withColumn("block", _block_index(filter_blocks)).join(
        broadcast(repeats), "block", "left"
    )
    suspect = bit_count(coalesce("twice", lit(0)).bitwiseAND(_probe_mask())).eqNullSafe(
        _NUM_PROBES
    )
    return probed.filter(~suspect).select(rows.columns), probed.filter(suspect).select(
        rows.columns
    )


def _dedup_sort_key() -> Column:
    return struct((-col("code_points")).alias("shortness"), "doc_id")


def _resolve_duplicates(suspects: DataFrame) -> DataFrame:
    totals = {"best": (F.min, _dedup_sort_key()), "group_size": (F.sum, lit(1))}
    groups = with_group_totals(suspects, "text_sha256", "doc_id", **totals)
    return groups.select(
        "doc_id", col("best.doc_id").alias("keep_id"), "group_size", "text_sha256"
    )
