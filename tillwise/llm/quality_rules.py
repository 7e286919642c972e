"""Interpretable quality filters: two fixed rules followed by a decision list learned from labelled documents.

Statistics and rules are row-level built-in expressions, so evaluating a corpus takes a single scan with no shuffle
or Python worker. Only a bounded sample of labelled statistics is collected to the driver to learn the list.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.decision_list import DecisionList, learn_decision_list, make_verdict
from tillwise.llm.texts import SPACES, documents

# Maximum number of labelled documents used to learn rules.
MAX_EXAMPLES = 20_000

# Fixed rule thresholds: the minimum word count, and the maximum percentage of words covered by repeated n-grams.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
NGRAM_SIZE = 3

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": "A-Z",
    "n_digits": "0-9",
    "n_exclamations": "!?",
}
_SENTENCE_TERMINATORS = ".!?"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_finished_lines",
    *_CHARACTER_CLASSES,
)

# Features available to the learned rules, each defined by its (numerator, denominator) count columns.
RATIO_STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "finished_line_share": ("n_finished_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_statistics(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return `doc_id`, `extra_cols`, `COUNT_COLUMNS`, `RATIO_STATISTICS` and `base_failed` for every row.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Lines are split on line feeds
    and blank lines are ignored; `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words
    covered by a trigram that occurs more than once in the text. All statistics are 0 for a null or empty text, as is
    any ratio with a zero denominator. Duplicate rows are preserved. Each text is processed whole, which takes about
    200 bytes of heap per word.
    """
    text = col("text")
    words = regexp_extract_all(text, lit(f"[^{SPACES}]+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    char_counts = [
        regexp_count(text, lit(f"[{chars}]")).alias(name)
        for name, chars in _CHARACTER_CLASSES.items()
    ]
    # The `inline` generator is evaluated once per row, however many downstream filters and columns reference it.
    count_structs = array(
        struct(
            _bind_once(words, _word_counts),
            _bind_once(lines, _line_counts),
            struct(*char_counts),
        )
    )
    texts = documents(docs, *extra_cols)
    counts_df = texts.select(
        "*", inline(count_structs).alias("_words", "_lines", "_characters")
    )
    counts_df = counts_df.select(
        *texts.drop("text").columns, "_words.*", "_lines.*", "_characters.*"
    )
    ratios = {
        name: coalesce(try_divide(*count_cols), lit(0.0))
        for name, count_cols in RATIO_STATISTICS.items()
    }
    counts_df = counts_df.withColumns(
        {name: col(name).cast("long") for name in COUNT_COLUMNS}
    )
    return counts_df.withColumns(
        {**ratios, "base_failed": _is_too_short() | _is_too_repetitive()}
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules from `labels` of (doc_id, quality) to keep (1) or drop (0) documents that pass the fixed rules.

    Null and other labels are ignored, and conflicting labels resolve to 0. If more than `max_examples` documents are
    labelled, those with the lowest id hashes are used, so the rules are deterministic. Duplicate rows count once.
    With no examples, the decision list is empty and keeps every document.
    """
    texts = documents(docs)
    quality = col("quality").try_cast("double")
    valid_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min(quality) == 1).alias("keep"))
    )
    sampled_labels = _sample_by_hash(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_examples,
    )
    examples = compute_text_statistics(
        texts.join(broadcast(sampled_labels), "doc_id"), "keep"
    ).filter(~col("base_failed"))
    examples = examples.select(
        xxhash64("doc_id").alias("draw"), "keep", *RATIO_STATISTICS
    ).distinct()
    training_data = np.array(sorted(examples.take(max_examples)), float).reshape(
        -1, len(examples.columns)
    )
    return learn_decision_list(
        list(RATIO_STATISTICS), training_data[:, 2:], training_data[:, 1] == 1
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, *extra_cols: Column | str
) -> DataFrame:
    """Return `compute_text_statistics` plus a `kept` flag and the text of the matching `rule` (null if none matches).

    The fixed rules run first, so a null or empty text is never kept. A value equal to a threshold does not exceed it.
    """
    verdict = (
        when(_is_too_short(), make_verdict(False, f"n_words < {MIN_WORDS}"))
        .when(
            _is_too_repetitive(),
            make_verdict(False, f"repeated_word_share > {MAX_REPEATED_PERCENT / 100}"),
        )
        .otherwise(rules.verdict())
    )
    return compute_text_statistics(docs, *extra_cols).withColumns(
        {"kept": verdict["kept"], "rule": verdict["rule"]}
    )


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all their original columns."""
    return (
        apply_quality_rules(docs, rules, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )


def _is_too_short() -> Column:
    return col("n_words") < MIN_WORDS


def _is_too_repetitive() -> Column:
    return 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")


def _sample_by_hash(df: DataFrame, count: int) -> DataFrame:
    """Return up to `count` rows with the lowest id hashes. A loose prefilter limits the input to the final task."""
    id_hash = xxhash64("doc_id")
    fraction = (2 * count + 100) / max(df.count(), 1)
    return df.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(count)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once."""
    return transform(array(value), lambda x: func(x))[0]


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        size(array_distinct(words)).alias("n_distinct_words"),
        when(size(words) > NGRAM_SIZE, _count_repeated_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    terminated_lines = F.filter(
        lines,
        lambda line: F.right(rtrim(line, lit(" \t\r")), lit(1)).isin(
            *_SENTENCE_TERMINATORS
        ),
    )
    return struct(
        size(lines).alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
        size(terminated_lines).alias("n_finished_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent; their starts give the coverage."""
    num_ngrams = size(words) - (NGRAM_SIZE - 1)
    shifted = [
        F.slice(words, shift + 1, num_ngrams).alias(f"word{shift}")
        for shift in range(NGRAM_SIZE)
    ]
    ngrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), num_ngrams).alias("start"))
    )

    def get_starts_if_equal(left: Column, right: Column) -> Column:
        starts = array(left["start"], right["start"])
        for shift in range(NGRAM_SIZE):
            starts = when(left[f"word{shift}"] == right[f"word{shift}"], starts)
        return starts

    def count_covered_words(starts: Column) -> Column:
        span_lengths = _zip_with_next(
            starts, lambda start, next_start: least(next_start - start, lit(NGRAM_SIZE))
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    duplicate_starts = _bind_once(
        ngrams,
        lambda sorted_ngrams: array_compact(
            _zip_with_next(sorted_ngrams, get_starts_if_equal)
        ),
    )
    return _bind_once(sort_array(flatten(duplicate_starts)), count_covered_words)


def _zip_with_next(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each element and its successor. The last element is paired with null."""
    return zip_with(items, F.slice(items, 2, size(items)), combine)
