"""License notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to its occurrences in the templates. A hit votes for its
diagonal: the document position minus the template position. A verbatim notice puts all its votes on one diagonal,
while insertions and deletions shift votes to nearby diagonals, which are merged into a band.
The span of each band is then verified word by word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tillwise.llm.texts import SPACES_AND_PUNCTUATION, documents
from tillwise.plans.staging import stage

# Templates are broadcast, so cap their total word count.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = f"[^{SPACES_AND_PUNCTUATION}]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice to search for. A `min_score` of 1 requires an exact phrase match."""

    label: str
    text: str
    min_score: float = 1.0

    @property
    def words(self) -> list[str]:
        return re.findall(_WORD_PATTERN, self.text.encode().lower().decode())


# Phrases that flag a document as licensed.
BASE_PHRASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# Names of common public licenses and the opening text of their standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0", 0.6),
    LicenseTemplate("apache", "Apache License 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.7,
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.7,
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    ngram_size: int = 3,
    max_gap: int = 4,
) -> DataFrame:
    """Find all template matches in each document and return (doc_id, n_words, matches).

    A match is (start, end, template, label, score), with half-open word positions and the template's index.
    The score is the number of words matched in order, divided by the greater of the template length and the span
    length. Up to `max_gap` words may be inserted or deleted at any one position. ASCII case and punctuation are
    ignored. Overlapping matches are all returned, and documents with no matches get an empty array. Rows that share
    a `doc_id` are treated as one document and produce one output row.
    """
    texts = documents(docs)
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    ngram_sizes = sorted(
        {min(ngram_size, len(template.words)) for template in templates}
    )
    hits = stage(_find_ngram_hits(texts, template_ngrams, ngram_sizes), "license-hits")

    matches = _verify_matches(
        _merge_diagonals(hits.filter(col("template").isNotNull()), max_gap)
    )
    word_counts = hits.filter(col("position") == 0).select("doc_id", "n_words")
    per_document = word_counts.unionByName(matches, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    return per_document.agg(
        F.max("n_words").alias("n_words"),
        sort_array(collect_set("match")).alias("matches"),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Build a lookup table of hashed template n-grams. A template shorter than `ngram_size` is a single n-gram."""
    tokenized = [template.words for template in templates]
    if (
        not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates that each have a word, and at most {MAX_TEMPLATE_WORDS} words in all"
        )
    rows = [
        {
            "template": index,
            "label": template.label,
            "min_score": float(template.min_score),
            "length": len(words),
        }
        | {"offset": offset, "expected": words[offset : offset + ngram_size]}
        for index, (template, words) in enumerate(
            zip(templates, tokenized, strict=True)
        )
        for offset in range(max(len(words) - ngram_size + 1, 1))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "gram", xxhash64("expected")
    )


def _find_ngram_hits(
    texts: DataFrame, template_ngrams: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return n-grams whose hash matches a template n-gram. Position 0 is always kept to preserve the word count."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        "doc_id", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    )
    last_position = greatest(F.size("words") - ngram_sizes[0], lit(0))
    positions = tokenized.withColumn(
        "position", explode(sequence(lit(0), last_position))
    )

    hashes = [
        xxhash64(*(get("words", col("position") + i) for i in range(size)))
        for size in ngram_sizes
    ]
    joined = positions.withColumn("gram", explode(array(*hashes))).join(
        broadcast(template_ngrams), "gram", "left"
    )
    return joined.filter(col("template").isNotNull() | (col("position") == 0)).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "position",
        F.slice("words", col("position") + 1, array_size("expected")).alias("found"),
        *template_ngrams.drop("gram").columns,
    )


def _merge_diagonals(hits: DataFrame, max_gap: int) -> DataFrame:
    """Merge nearby diagonals into bands and collect their votes in document order. Exact phrases allow no gaps."""
    group_cols = ["doc_id", "template", "label", "min_score", "length"]
    vote = struct("position", "offset", "found", "expected")
    diagonal = (col("position") - col("offset")).alias("diagonal")
    diagonals = (
        hits.repartition("doc_id")
        .groupBy(*group_cols, diagonal)
        .agg(collect_set(vote).alias("votes"))
    )

    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    allowed_gap = when(col("min_score") < 1, max_gap).otherwise(0)
    is_new_band = col("diagonal") - lag("diagonal").over(window) > allowed_gap
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(window)
    )
    return banded.groupBy(*group_cols, "band").agg(
        sort_array(flatten(collect_list("votes"))).alias("votes")
    )


def _verify_matches(bands: DataFrame) -> DataFrame:
    """Return (doc_id, match) for bands that reach `min_score` when compared word by word in template order."""

    def extend_span(span: Column, vote: Column) -> Column:
        ngram_size = F.size(vote.found)
        doc_end = (vote.position + ngram_size).cast("long")
        template_end = vote.offset + ngram_size
        n_new_words = least(ngram_size, doc_end - span.end, template_end - span.reached)
        extended = struct(
            when(span.words == 0, vote.position).otherwise(span.start).alias("start"),
            doc_end.alias("end"),
            template_end.alias("reached"),
            (span.words + n_new_words).alias("words"),
        )
        return when(
            (vote.found == vote.expected) & (n_new_words > 0), extended
        ).otherwise(span)

    empty_span = expr(
        "named_struct('start', 0L, 'end', 0L, 'reached', 0L, 'words', 0L)"
    )
    spans = bands.withColumn("span", aggregate("votes", empty_span, extend_span))
    score = col("span.words") / greatest("length", col("span.end") - col("span.start"))
    match = struct("span.start", "span.end", "template", "label", score.alias("score"))
    return spans.filter(score >= col("min_score")).select(
        "doc_id", match.alias("match")
    )
