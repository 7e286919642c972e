"""Exact block nested loop search, used as a fallback for rows that a cheaper search could not resolve."""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from tillwise.workers import ship_library


def block_nested_loop_search(
    queries: DataFrame,
    candidates: DataFrame,
    select_best: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply `select_best` to every pair of query and candidate blocks, each of about `block_size` rows.

    Both inputs are hash-partitioned on their first column. A task holds at most two blocks, and nothing is broadcast.
    """
    ship_library(candidates.sparkSession)
    block_counts = {
        "seekers": max(math.ceil(queries.count() / block_size), 1),
        "table": max(math.ceil(candidates.count() / block_size), 1),
    }

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        df = df.withColumn(side, pmod(F.hash(df.columns[0]), lit(block_counts[side])))
        return df.withColumn(
            other_side, explode(sequence(lit(0), lit(block_counts[other_side] - 1)))
        ).groupBy(*block_counts)

    def search(query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            select_best(query_pdf, candidate_pdf)
            if len(query_pdf) and len(candidate_pdf)
            else pd.DataFrame()
        )

    # Re-alias the candidate columns to avoid ambiguous references when both inputs share a source.
    candidates = candidates.toDF(*candidates.columns)
    return (
        group_by_block_pair(queries, "seekers", "table")
        .cogroup(group_by_block_pair(candidates, "table", "seekers"))
        .applyInPandas(search, schema)
    )
