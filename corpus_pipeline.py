"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the `documents` schema. Every stage drops rows with a null `doc_id`, treats null text as empty, passes other columns
through unchanged, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.jobs import packing_plan, read_table
from tillwise.llm.language import filter_by_language, train_language_model
from tillwise.llm.near_dedup import drop_near_duplicates
from tillwise.plans.staging import stage_and_clean_up
from tillwise.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the `lang` labels and drop texts with no letters or no majority language.

    Rows with a null `lang` are classified like any other. If every label is null, all rows are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row per group: the longest, then the lowest `doc_id`."""
    return drop_exact_duplicates(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster linked by a Jaccard similarity of at least 0.8 on five-word shingles.

    Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a `benchmark` item, including any duplicate rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, whole or chunked, into sequences of at most 2,048 tokens. Duplicate rows are each packed."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_duplicate),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_and_clean_up(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
