"""Mixture-model language identification with support for multilingual documents.

Each language is a distribution over hashed byte n-grams, estimated from the full labelled corpus. Documents are split
into short segments, each assumed to be in one language. Expectation-maximisation (EM) estimates the mixture weights,
and an additional language is selected only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from tillwise.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from tillwise.llm.texts import TextChunk, iter_chunks, documents, map_chunks
from tillwise.workers import ship_library

UNDETERMINED = "und"

# The model stores one value per language and bucket. These limits cap the collected and broadcast model at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_NGRAM_BYTES = 4
_SEGMENT_BYTES = 40
# Interpolation weight of the background distribution pooled over all languages.
_SMOOTHING = 0.05
# EM has converged for a document once no mixture weight changes by more than this.
_EM_TOLERANCE = 1e-4

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram log-likelihoods, indexed by `[language, bucket]`, and the model selection penalty.

    A document may contain any number of languages. Each additional language must improve the log-likelihood by
    `penalty` nats plus half the log of the segment count, following the Bayesian information criterion (BIC).
    """

    languages: tuple[str, ...]
    log_likelihood: np.ndarray
    penalty: float = 8.0


def train_language_model(labelled: DataFrame, label: str = "lang") -> LanguageModel:
    """Train an n-gram model on rows with a non-null `label` column. If there are none, the model is empty."""
    texts = documents(labelled, col(label).cast("string").alias("lang")).filter(
        col("lang").isNotNull()
    )
    languages = sorted(
        row.lang for row in texts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"column {label!r} has more than {MAX_LANGUAGES} languages")
    lang_to_index = {language: index for index, language in enumerate(languages)}
    n_cells = len(languages) << _BUCKET_BITS

    def count_ngrams(chunks: Iterator[TextChunk]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for chunk in chunks:
            lang_offsets = (
                np.array([lang_to_index[language] for language in chunk["lang"]])
                << _BUCKET_BITS
            )
            np.add.at(
                counts,
                lang_offsets.repeat(np.diff(chunk.offsets)) + _hash_ngrams(chunk),
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    totals = (
        map_chunks(texts, count_ngrams, "cell long, grams long")
        .groupBy("cell")
        .sum("grams")
        .toArrow()
    )
    counts = np.zeros(n_cells)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    counts = counts.reshape(len(languages), 1 << _BUCKET_BITS)

    observed = np.flatnonzero(counts.any(axis=1))
    ngram_probs = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    background = ngram_probs.sum(axis=0) / max(len(observed), 1) + 1 / (
        counts.sum() + 1
    )
    log_probs = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background / background.sum()
    )
    return LanguageModel(
        tuple(languages[index] for index in observed), log_probs.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, mixture) for every row, including duplicates, based only on its text.

    `mixture` lists the selected languages by descending share, with ties broken alphabetically. `lang_pred` is the
    top language, and `score` is its share, or its posterior probability if it is the only one selected. Text that is
    null or has no letters gets "und", score 0 and an empty mixture, as does all text if the model is empty.
    """
    return (
        documents(docs)
        .select("doc_id", _prediction_column(docs, model).alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with a score above `min_score`, preserving all columns.

    The default threshold requires a strict majority, so text split evenly between two languages is dropped.
    """
    target_languages = list(model.languages if languages is None else languages)
    predictions = documents(docs, struct("*").alias("row")).withColumn(
        "verdict", _prediction_column(docs, model)
    )
    is_match = col("verdict.lang_pred").isin(target_languages) & (
        col("verdict.score") > min_score
    )
    return predictions.filter(is_match).select("row.*")


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_chunk(chunk, broadcast_model.value)
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    is_scorable = col("text").rlike(r"\p{L}") & lit(bool(model.languages))
    return arrow_udf(predict, _PREDICTION_SCHEMA)(
        when(is_scorable, col("text")).otherwise("")
    )


def _hash_ngrams(chunk: TextChunk) -> np.ndarray:
    """Return the hash bucket of the n-gram at each byte, lowercasing A-Z and truncating at the end of each text."""
    padded = chunk.data.lower() + bytes(_NGRAM_BYTES)
    ngrams = np.ndarray(len(chunk.data), "<u4", padded, strides=(1,)).copy()
    for remaining in range(1, _NGRAM_BYTES):
        ngrams[chunk.offsets[chunk.offsets >= remaining] - remaining] &= (
            1 << 8 * remaining
        ) - 1
    return (ngrams * 0x9E3779B1 >> 32 - _BUCKET_BITS).astype(np.intp)


def _predict_chunk(chunk: TextChunk, model: LanguageModel) -> pa.StructArray:
    n_segments = -(-np.diff(chunk.offsets) // _SEGMENT_BYTES)
    non_empty = n_segments > 0
    selected = np.full((len(chunk), max(1, len(model.languages))), len(model.languages))
    shares = np.zeros(selected.shape)
    scores = np.zeros(len(chunk))
    if non_empty.any():
        starts = (
            chunk.offsets[:-1].repeat(n_segments)
            + concat_ranges(0, n_segments) * _SEGMENT_BYTES
        )
        buckets = _hash_ngrams(chunk)
        # N-grams overlap, so divide by their length to count each byte only once.
        segment_loglik = (
            np.array(
                [
                    np.add.reduceat(row.take(buckets), starts)
                    for row in model.log_likelihood
                ]
            )
            / _NGRAM_BYTES
        )
        selected[non_empty], shares[non_empty], scores[non_empty] = _select_languages(
            segment_loglik, n_segments[non_empty], model
        )

    labels = pa.array([*model.languages, UNDETERMINED])
    present = shares > 0
    components = pa.StructArray.from_arrays(
        [labels.take(selected[present]), shares[present]], ["lang", "share"]
    )
    mixtures = to_list_array(components, lengths_to_offsets(present.sum(axis=1)))
    return pa.StructArray.from_arrays(
        [labels.take(selected[:, 0]), scores, mixtures],
        ["lang_pred", "score", "mixture"],
    )


def _select_languages(
    segment_loglik: np.ndarray, n_segments: np.ndarray, model: LanguageModel
) -> tuple[np.ndarray, ...]:
    """Return each document's languages, shares and score, given `segment_loglik[language, segment]` in nats.

    The most likely single language is compared with mixtures of the top k languages, ranked by weight in the full
    mixture. The full mixture's log-likelihood is an upper bound for any subset, so the search stops for a document
    once that bound minus the next penalty cannot beat its best result.
    """
    segment_loglik = (segment_loglik - segment_loglik.max(axis=0)).astype(np.float64)
    likelihoods = np.exp(segment_loglik)
    single_loglik = np.add.reduceat(
        segment_loglik, lengths_to_offsets(n_segments)[:-1], axis=1
    )
    weights, upper_bound = _fit_mixture_weights(likelihoods, n_segments)
    ranked = np.argsort(-weights, axis=0, kind="stable")
    likelihoods = np.take_along_axis(
        likelihoods, ranked.repeat(n_segments, axis=1), axis=0
    )

    best_loglik = single_loglik.max(axis=0)
    selected = ranked.copy()
    shares = np.zeros(ranked.shape)
    selected[0], shares[0], scores = (
        single_loglik.argmax(axis=0),
        1,
        1 / np.exp(single_loglik - best_loglik).sum(axis=0),
    )
    for k in range(2, len(ranked) + 1):
        penalty = (k - 1) * (model.penalty + np.log(n_segments) / 2)
        can_improve = upper_bound - penalty > best_loglik
        if not can_improve.any():
            break
        weights, loglik = _fit_mixture_weights(
            likelihoods[:k, can_improve.repeat(n_segments)], n_segments[can_improve]
        )
        is_better = loglik - penalty[can_improve] > best_loglik[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        best_loglik[improved], scores[improved] = (
            loglik[is_better] - penalty[improved],
            weights.max(axis=0)[is_better],
        )
        selected[0, improved], shares[:k, improved] = (
            ranked[0, improved],
            weights[:, is_better],
        )

    order = np.argsort(-shares, axis=0, kind="stable")
    return (
        np.take_along_axis(selected, order, 0).T,
        np.take_along_axis(shares, order, 0).T,
        scores,
    )


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `weights[language, document]` with EM and return them with each document's log-likelihood."""
    weights = np.full((len(likelihoods), len(n_segments)), 1 / len(likelihoods))
    active = np.arange(len(n_segments))
    active_likelihoods = likelihoods
    while len(active):
        counts = n_segments[active]
        joint = active_likelihoods * weights[:, active].repeat(counts, axis=1)
        new_weights = (
            np.add.reduceat(
                joint / joint.sum(axis=0), lengths_to_offsets(counts)[:-1], axis=1
            )
            / counts
        )
        unconverged = (
            np.abs(new_weights - weights[:, active]).max(axis=0) > _EM_TOLERANCE
        )
        weights[:, active] = new_weights
        active = active[unconverged]
        active_likelihoods = active_likelihoods.compress(
            unconverged.repeat(counts), axis=1
        )
    joint = likelihoods * weights.repeat(n_segments, axis=1)
    return weights, np.add.reduceat(
        np.log(joint.sum(axis=0)), lengths_to_offsets(n_segments)[:-1]
    )
