"""Broadcast bitmaps for testing rows against a large set of IDs without shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
)

from tillwise.plans.staging import stage

_MAX_BITMAP_WORDS = 1 << 20


class IdBitmap:
    """A broadcast bitmap of the ID column `key` in `ids`, limited to `words` 64-bit words.

    Each word covers a block of 64 consecutive IDs and records the block index unless several blocks collide on it.
    Only matches on a word with a collision are ambiguous. These become more common as the bitmap saturates.
    """

    def __init__(self, ids: DataFrame, key: str, words: int = _MAX_BITMAP_WORDS):
        block = shiftright(key, 6)
        bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
        self._word = pmod(block, lit(words))
        agg_exprs = bit_or(bit_mask).alias("_bits"), when(
            F.min(block) == F.max(block), F.min(block)
        ).alias("_run")
        self._bitmap = stage(
            ids.dropna(subset=key).groupBy(self._word.alias("_word")).agg(*agg_exprs),
            "id-bitmap",
        )
        self._is_hit = coalesce(col("_bits").bitwiseAND(bit_mask), lit(0)) != 0
        # True if the ID is present, false if absent, null if ambiguous.
        self._occurs = self._is_hit & (col("_run") == block)

    @cached_property
    def is_exact(self) -> bool:
        """Whether the bitmap has no collisions, so that no match is ambiguous."""
        return self._bitmap.filter(col("_run").isNull()).isEmpty()

    def certain(self, df: DataFrame) -> DataFrame:
        """Return rows whose ID is definitely present."""
        return self._where(df, self._occurs.eqNullSafe(True))

    def doubtful(self, df: DataFrame) -> DataFrame:
        """Return ambiguous matches, which must be checked against the original IDs."""
        return self._where(df, self._occurs.isNull())

    def possible(self, df: DataFrame) -> DataFrame:
        """Return both definite (`certain`) and ambiguous (`doubtful`) matches."""
        return self._where(df, ~self._occurs.eqNullSafe(False))

    def absent(self, df: DataFrame) -> DataFrame:
        """Return rows whose ID is definitely absent or null."""
        return self._where(df, self._occurs.eqNullSafe(False))

    def split(
        self, df: DataFrame, *, drop_certain: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into (hits, misses) by whether their bit is set. `drop_certain` excludes definite matches."""
        is_hit = (
            self._is_hit & ~self._occurs.eqNullSafe(True)
            if drop_certain
            else self._is_hit
        )
        return self._where(df, is_hit), self._where(df, ~self._is_hit)

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        joined_df = df.withColumn("_word", self._word).join(
            broadcast(self._bitmap), "_word", "left"
        )
        return joined_df.filter(condition).select(df.columns)


def split_by_bitmap(
    df: DataFrame, ids: DataFrame, key: str, words: int = _MAX_BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `key` may be in `ids` and those whose `key` is definitely absent or null."""
    bitmap = IdBitmap(ids, key, words)
    return bitmap.possible(df), bitmap.absent(df)


def label_by_bitmap(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    label: Column,
    partition_args: Sequence[int] = (),
    words: int = _MAX_BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Label rows without shuffling them. Return the labelled rows and the remaining rows, which still need a join.

    `label` is an aggregate over `lookup_df` per ID. Each of up to `words` broadcast words stores one label and a mask
    of the IDs known to have it in a block of 64. The more adjacent IDs share a label, the fewer rows need a join.
    """
    block = shiftright(key, 6)
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    word_index = pmod(block, lit(words))
    ids = (
        lookup_df.dropna(subset=key)
        .withColumn("_word", word_index)
        .repartition(*partition_args, "_word")
    )
    labels = ids.groupBy("_word", key).agg(label)
    label_column = labels.columns[-1]
    candidates = labels.groupBy("_word", block.alias("_run"), label_column).agg(
        bit_or(bit_mask).alias("_bits")
    )
    coverage_rank = row_number().over(
        Window.partitionBy("_word").orderBy(
            bit_count("_bits").desc(), "_run", label_column
        )
    )
    bitmap = stage(
        candidates.withColumn("_place", coverage_rank)
        .filter("_place = 1")
        .drop("_place"),
        "label-bitmap",
    )

    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    has_label = (
        (col("_run") == block) & (col("_bits").bitwiseAND(bit_mask) != 0)
    ).eqNullSafe(True)
    return joined_df.filter(has_label).select(
        *df.columns, label_column
    ), joined_df.filter(~has_label).select(df.columns)
