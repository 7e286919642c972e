"""Measure vocabulary divergence between the sources of a language and find each source's distinctive terms.

A language's vocabulary consists of the terms that meet a minimum document frequency. Each source, and the language
as a whole, assigns every vocabulary term a share p: its smoothed relative frequency in parts per billion. The
divergence of two sources is their triangular discrimination, the sum of floor((p - q)^2 / (p + q)) over the
vocabulary. All calculations use integer arithmetic.

Term counts are sparse, so the sum is not computed term by term. It starts from a baseline in which every term is
absent from both sources, and is then adjusted for each source's terms as if the sources were disjoint, which needs
only a histogram of shares. Finally, it is corrected for shared terms. Each term's list of (source, share), sorted by
source, is inserted into a frequent-pattern tree (FP-tree), and a correction is computed once per (node, ancestor)
pair for all terms on that path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.llm.arrays import run_start_mask, offsets_to_segment_ids, find_runs
from tillwise.llm.pattern_tree import build_tree
from tillwise.llm.texts import TextChunk, documents, map_texts
from tillwise.plans.ordered import top_n_per_key
from tillwise.plans.skew import find_weighted_hot_keys, salted_join, skew_join
from tillwise.plans.staging import stage

# Every non-letter ASCII character is a term separator.
TERM_SEPARATORS = r"\x00-\x40\x5B-\x60\x7B-\x7F"
SHARE_UNITS = 1_000_000_000
PSEUDO_COUNT = 2

_CHUNK_BYTES = 1 << 21
_BLOCK_CELLS = 1 << 20
_GROUP_COLUMNS = ["lang", "source"]
_PAIR_PARTS_SCHEMA = "first long, second long, value long"


def source_divergence(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Return (lang, source, part, item, value, rank) for documents with `lang` and `source` columns.

    Part "pair" ranks the language's other sources by their divergence from this one. Part "term" ranks the source's
    `top_terms` most overrepresented terms relative to the language. Ranks start at 1 and are ordered by descending
    value, with ties broken by item in ascending UTF-8 order. The vocabulary includes terms that occur in at least
    `min_documents` of the language's documents.

    Null texts, languages and sources are treated as empty strings, and duplicate rows count as separate documents.
    A source with no vocabulary terms still gets pair rows, and if the vocabulary is empty their values are all 0.
    A language with a single source produces no rows. Only A-Z are lowercased.
    """
    texts = documents(
        docs,
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in _GROUP_COLUMNS
        ),
    )
    term_counts = stage(_count_frequent_terms(texts, min_documents), "term-counts")
    groups = stage(_compute_group_stats(texts, term_counts), "sources")
    hot_sources = find_weighted_hot_keys(groups, "source", col("own_terms"))
    shares = skew_join(
        term_counts, groups, _GROUP_COLUMNS, "term", hot=hot_sources
    ).withColumn("share", _share("count", "words"))

    group_lookup = groups.select("group", *_GROUP_COLUMNS)
    ranked = _rank_source_pairs(shares, groups).unionByName(
        _rank_terms(shares, top_terms)
    )
    return ranked.join(group_lookup, "group").select(
        *_GROUP_COLUMNS, "part", "item", "value", "rank"
    )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count vocabulary terms per source. Aggregating first limits each window partition to one row per source."""
    schema = "lang string, source string, term string, count long, documents long"
    partial_counts = map_texts(texts, _count_terms, schema, _CHUNK_BYTES)
    term_counts = partial_counts.groupBy(*_GROUP_COLUMNS, "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    term_window = Window.partitionBy("term", "lang")
    totals = {
        "documents": F.sum("documents").over(term_window),
        "lang_count": F.sum("count").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
    }
    return (
        term_counts.withColumns(totals)
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms(chunk: TextChunk) -> dict:
    words = chunk.words(TERM_SEPARATORS, lower=True)
    terms = words.strings().dictionary_encode()
    langs, sources = (
        chunk.rows[name].dictionary_encode().indices.to_numpy()
        for name in _GROUP_COLUMNS
    )
    doc_order = np.lexsort((sources, langs))
    group_ids = run_start_mask(langs[doc_order], sources[doc_order]).cumsum()

    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | doc_order.argsort()[offsets_to_segment_ids(words.offsets)]
    )
    term_ids = occurrences >> 32
    doc_idx = occurrences & 0xFFFFFFFF
    starts, counts = find_runs(run_start_mask(term_ids, group_ids[doc_idx]))
    return {
        **{
            name: chunk.rows[name].take(doc_order[doc_idx[starts]])
            for name in _GROUP_COLUMNS
        },
        "term": terms.dictionary.take(term_ids[starts]),
        "count": counts,
        "documents": np.add.reduceat(
            run_start_mask(occurrences), starts, dtype=np.int64
        ),
    }


def _compute_group_stats(texts: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return totals, the smoothed share of an `absent` term and an increasing group id for each (lang, source)."""
    totals = term_counts.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("count").alias("words"),
        F.count("*").alias("own_terms"),
        count_if("is_first").alias("first_terms"),
    )
    lang_window = Window.partitionBy("lang")
    return (
        texts.select(_GROUP_COLUMNS)
        .distinct()
        .join(totals, _GROUP_COLUMNS, "left")
        .fillna(0)
        .withColumns(
            {
                "terms": F.sum("first_terms").over(lang_window),
                "lang_words": F.sum("words").over(lang_window),
            }
        )
        .withColumn("absent", when(col("terms") > 0, _share("0", "words")).otherwise(1))
        .orderBy(_GROUP_COLUMNS)
        .withColumn("group", monotonically_increasing_id())
    )


def _share(count: str, total_words: str) -> Column:
    """Compute a term's smoothed share, using a decimal product to avoid 64-bit overflow on large corpora."""
    numerator = f"CAST({count} + {PSEUDO_COUNT} AS DECIMAL(20, 0)) * {SHARE_UNITS}"
    return expr(f"1 + {numerator} DIV ({total_words} + {PSEUDO_COUNT} * terms)")


def _rank_terms(shares: DataFrame, top_terms: int) -> DataFrame:
    overrepresented = shares.withColumn(
        "usual", _share("lang_count", "lang_words")
    ).filter(col("share") > col("usual"))
    score = expr("(share - usual) * (share - usual) DIV (share + usual)").alias("value")
    scored = overrepresented.select(
        "group", lit("term").alias("part"), col("term").alias("item"), score
    )
    return top_n_per_key(scored, "group", [-col("value"), "item"], top_terms, "rank")


def _rank_source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    contributions = _disjoint_baseline(shares, groups).unionByName(
        _shared_term_corrections(shares)
    )
    divergences = contributions.groupBy("first", "second").agg(
        F.sum("value").alias("value")
    )
    directed_pairs = divergences.selectExpr(
        "stack(2, first, second, second, first) AS (group, other)", "value"
    )
    source_names = groups.select(
        col("group").alias("other"), col("source").alias("item")
    )
    rank = (
        row_number()
        .over(Window.partitionBy("group").orderBy(desc("value"), "item"))
        .alias("rank")
    )
    return directed_pairs.join(source_names, "other").select(
        "group", lit("pair").alias("part"), "item", "value", rank
    )


def _disjoint_baseline(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each source's contribution to its pairwise divergences, assuming no terms are shared.

    Both collected lists are bounded. Shares sum to about one billion, so a source has fewer than 45,000 distinct
    values, and a language's source list is about as long as the output for a single source.
    """
    histograms = shares.groupBy("group", "share").count()
    histograms = histograms.groupBy("group").agg(
        collect_list(struct("share", "count")).alias("histogram")
    )
    lang_sources = groups.groupBy("lang").agg(
        collect_list(struct("group", "absent")).alias("roster")
    )
    sources = (
        groups.select("lang", "group", "absent", "terms")
        .repartition("group")
        .join(histograms, "group", "left")
    )
    return salted_join(sources, lang_sources, "lang", "group").mapInArrow(
        _sum_absent_term_divergence, _PAIR_PARTS_SCHEMA
    )


def _sum_absent_term_divergence(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for source in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        group_id, absent, n_terms = (
            source[name][0].as_py() for name in ("group", "absent", "terms")
        )
        lang_sources = _structs_to_matrix(source["roster"])
        histogram = _structs_to_matrix(source["histogram"])
        other_ids, other_absent = lang_sources[lang_sources[:, 0] != group_id].T
        # Terms absent from both sources are counted once, by the source with the lower group id.
        values = (
            n_terms * (group_id < other_ids) - histogram[:, 1].sum()
        ) * _triangular_discrimination(absent, other_absent)
        for block in np.array_split(
            histogram, len(histogram) * len(other_ids) // _BLOCK_CELLS + 1
        ):
            values += block[:, 1] @ _triangular_discrimination(
                block[:, :1], other_absent
            )
        yield _to_pair_parts_batch(
            np.minimum(group_id, other_ids), np.maximum(group_id, other_ids), values
        )


def _shared_term_corrections(shares: DataFrame) -> DataFrame:
    """Compute baseline corrections for terms that occur in multiple sources.

    Identical paths are aggregated first, then range-partitioned so that the paths in a task share prefixes.
    """
    path = sort_array(collect_list(struct("group", "share", "absent"))).alias("path")
    path_counts = (
        shares.groupBy("lang", "term")
        .agg(path)
        .filter(size("path") > 1)
        .groupBy("path")
        .count()
    )
    return path_counts.orderBy("path").mapInArrow(
        _traverse_prefix_trees, _PAIR_PARTS_SCHEMA
    )


def _traverse_prefix_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        offsets = batch["path"].offsets.to_numpy()
        tree = build_tree(
            _structs_to_matrix(batch["path"]),
            offsets - offsets[0],
            batch["count"].to_numpy(),
        )
        groups, group_idx = np.unique(tree.items[:, 0], return_inverse=True)
        for nodes, ancestors in tree.ancestry():
            (_, p, p_absent), (_, q, q_absent) = (
                tree.items[ancestors].T,
                tree.items[nodes].T,
            )
            baseline = (
                _triangular_discrimination(p, q_absent)
                + _triangular_discrimination(p_absent, q)
                - _triangular_discrimination(p_absent, q_absent)
            )
            pairs, pair_idx = np.unique(
                group_idx[ancestors] * len(groups) + group_idx[nodes],
                return_inverse=True,
            )
            corrections = np.zeros(len(pairs), np.int64)
            np.add.at(
                corrections,
                pair_idx,
                tree.weights[nodes] * (_triangular_discrimination(p, q) - baseline),
            )
            yield _to_pair_parts_batch(
                groups[pairs // len(groups)], groups[pairs % len(groups)], corrections
            )


def _triangular_discrimination(p: np.ndarray | int, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _structs_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Flatten lists of structs into a matrix with one row per struct."""
    return np.column_stack([field.to_numpy() for field in lists.flatten().flatten()])


def _to_pair_parts_batch(
    first: np.ndarray, second: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"first": first, "second": second, "value": values})
