"""Jobs that run each operator on a full corpus and return one summary row per document, piece or page.

The data directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url), each stored as `<name>.parquet`. Reports contain counts and digests instead
of text so that runs can be compared; the operators themselves return the text, spans and token ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from tillwise.llm.alignment import align_tokenizers
from tillwise.llm.decontamination import benchmark_overlap
from tillwise.llm.divergence import source_divergence
from tillwise.llm.exact_dedup import copy_groups
from tillwise.llm.language import identify_languages, train_language_model
from tillwise.llm.licenses import BASE_PHRASE_TEMPLATES, NOTICE_TEMPLATES, scan_licenses
from tillwise.llm.minhash import SimilarityConfig
from tillwise.llm.near_dedup import find_near_duplicate_groups
from tillwise.llm.packing import pack_pieces
from tillwise.llm.quality import MAX_TRAINING_ROWS, score_quality, train_quality_model
from tillwise.llm.quality_rules import (
    MAX_EXAMPLES,
    apply_quality_rules,
    learn_quality_rules,
)
from tillwise.llm.substring_dedup import remove_repeated_words
from tillwise.llm.suffix_dedup import remove_repeated_bytes
from tillwise.llm.texts import SPACES
from tillwise.llm.token_groups import Vocabularies, read_vocabularies
from tillwise.llm.tokens import tokenize_into_pieces
from tillwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    create_rule_table,
)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read a report's DuckDB reference query from `sql/<name>.sql`."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Report each document's duplicate word count and a digest of the remaining text with whitespace normalized."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"), window)
    normalized_text = trim(
        regexp_replace("text", rf"[{SPACES}]{{2,}}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        _n_removed(),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base license phrase positions, license labels and highest match score."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"),
        BASE_PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match.template < len(BASE_PHRASE_TEMPLATES)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Report each document's duplicate byte and span counts and a digest of the remaining bytes."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"), length)
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score document quality with a model trained on at most `max_training_rows` labels, holding out 20%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_index(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
    )
    model = train_quality_model(docs, labels, max_rows=max_training_rows)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained on the corpus, holding out 25%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_index(4) == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def decontamination(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Report how many words in each document overlap a benchmark n-gram, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and whether the document is kept."""
    return copy_groups(read_table(spark, data_dir, "documents"))


def url_filter(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Report whether each page is allowed or blocked, and by which rule. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, rules)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `packing_plan` on all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return the assigned sequence, offset and token id checksum for every document piece.

    The vocabulary defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    byte_bpe_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Report how two tokenizers align on each document and how common its aligned pairs are across the corpus.

    The tokenizer files default to `byte_bpe_50k.json` and `piece_bpe_32k.model` in `$TOKENIZER_DIR`.
    """

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    docs = read_table(spark, data_dir, "documents")
    vocabularies = _load_vocabularies(byte_bpe_file, piece_model_file)
    aligned = align_tokenizers(docs, vocabularies, keep_of_groups=hash_groups).documents
    return aligned.withColumnRenamed("groups", "groups_sha256")


def token_translations(
    spark: SparkSession,
    data_dir: str,
    byte_bpe_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Report the document frequency of token id pairs aligned across two tokenizers, and each id's best matches."""
    docs = read_table(spark, data_dir, "documents")
    vocabularies = _load_vocabularies(byte_bpe_file, piece_model_file)
    return align_tokenizers(docs, vocabularies, keep_of_groups=F.length).pairs


def source_divergence_audit(
    spark: SparkSession, data_dir: str, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Report how each source's word distribution diverges from others in its language, and its most typical terms."""
    return source_divergence(
        read_table(spark, data_dir, "documents"), min_documents, top_terms
    )


def quality_rules(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Check each document against the fixed quality rules and rules learned from at most `max_examples` labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(
        docs, read_table(spark, data_dir, "labels"), max_examples
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def _load_vocabularies(
    byte_bpe_file: str | None, piece_model_file: str | None
) -> Vocabularies:
    return read_vocabularies(
        byte_bpe_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        piece_model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _n_removed() -> Column:
    total = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return total.alias("n_removed")
