"""A quality classifier that uses gradient-boosted trees on document-level text features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillwise.llm.arrays import (
    run_start_mask,
    segment_unique,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_reduce,
    rolling_hashes,
)
from tillwise.llm.boosting import BoostingConfig, Forest
from tillwise.llm.texts import SPACES, TextChunk, documents, map_texts, byte_class_mask
from tillwise.plans.staging import stage

# Maximum number of labelled documents used for training.
MAX_TRAINING_ROWS = 100_000

_BYTE_CLASSES = {
    "lower_case": "[a-z]",
    "upper_case": "[A-Z]",
    "digit": "[0-9]",
    "non_ascii": r"[\x80-\xFF]",
    "space": f"[{SPACES}]",
    "full_stop": "[.]",
    "comma": "[,;:]",
    "exclamation": "[!?]",
    "bracket": r"[()<>\[\]{}]",
    "symbol": r"[#$%&*+/=@\\^_`|~]",
    "control": r"[\x00-\x08\x0E-\x1F\x7F]",
}
_NGRAM_SIZES = (1, 2, 5)

FEATURE_NAMES = (
    "words",
    "lines",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "byte_entropy",
    "mean_word_length",
    "longest_word",
    "mean_line_length",
    "finished_line_share",
    "distinct_line_share",
    "stutter_share",
    *(f"{kind}_{n}gram_share" for n in _NGRAM_SIZES for kind in ("distinct", "top")),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a binary classifier on `labels` of (doc_id, quality). Null labels and any other than 0 or 1 are ignored.

    If more than `max_rows` documents are labelled, those with the lowest id hashes are used, so training is
    deterministic. Conflicting labels resolve to 0, and each duplicate row in `docs` counts as a separate example.
    With no labels, the model scores every text 0.5.
    """

    def featurize_chunk(chunk: TextChunk) -> dict:
        vectors = to_list_array(
            extract_features(chunk).ravel(),
            np.arange(len(chunk) + 1) * len(FEATURE_NAMES),
        )
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "statistics": vectors,
        }

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return df.orderBy(xxhash64("doc_id")).limit(max_rows)

    texts = documents(docs)
    quality = col("quality").cast("int")
    valid_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("label"))
    )
    matched_labels = stage(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    training_docs = texts.join(
        broadcast(sample_by_hash(_prefilter_by_hash(matched_labels, max_rows))),
        "doc_id",
    )
    examples = sample_by_hash(
        map_texts(
            training_docs,
            featurize_chunk,
            "doc_id long, label int, statistics array<double>",
        )
    ).toArrow()
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return boosting.fit(features, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return (doc_id, score) for every row, including duplicates. The score is the probability of label 1.

    Scores depend only on the text. A null or empty text is scored on an all-zero feature vector.
    """

    def score_chunk(chunk: TextChunk) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "score": model.probabilities(extract_features(chunk)),
        }

    return map_texts(documents(docs), score_chunk, "doc_id long, score double")


def extract_features(chunk: TextChunk) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order."""
    features = (
        _compute_byte_features(chunk)
        | _compute_word_features(chunk)
        | _compute_line_features(chunk)
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float64
    )


def _prefilter_by_hash(df: DataFrame, count: int) -> DataFrame:
    """Keep the `count` rows with the lowest id hashes plus roughly as many more, so a single task can sort them."""
    fraction = 2 * count / max(df.count(), 1)
    while fraction < 1:
        candidates = df.filter(xxhash64("doc_id") < int(fraction * 2**64) - 2**63)
        if candidates.count() >= count:
            return candidates
        fraction *= 2
    return df


def _compute_byte_features(chunk: TextChunk) -> dict[str, np.ndarray]:
    text_lengths = np.diff(chunk.offsets)
    bin_indices = (np.arange(len(chunk)) << 8).repeat(text_lengths) + np.frombuffer(
        chunk.data, np.uint8
    )
    byte_freqs = _safe_ratio(
        np.bincount(bin_indices, minlength=len(chunk) << 8).reshape(-1, 256),
        text_lengths[:, None],
    )
    features = {
        f"{name}_share": byte_freqs[:, byte_class_mask(bytes(range(256)), pattern)].sum(
            axis=1
        )
        for name, pattern in _BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(byte_freqs * np.log2(byte_freqs + (byte_freqs == 0))).sum(
            axis=1
        )
    }


def _compute_word_features(chunk: TextChunk) -> dict[str, np.ndarray]:
    words = chunk.words(lower=True)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    repeats_previous = ~run_start_mask(hashes)
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    features = {
        "words": word_counts,
        "mean_word_length": _safe_ratio(
            segment_reduce(np.add, lengths, words.offsets), word_counts
        ),
        "longest_word": segment_reduce(np.maximum, lengths, words.offsets),
        "stutter_share": _safe_ratio(
            segment_reduce(np.add, repeats_previous, words.offsets), word_counts
        ),
    }
    for n in _NGRAM_SIZES:
        ngram_counts = np.maximum(word_counts - n + 1, 0)
        ngram_hashes = rolling_hashes(hashes, n)[
            concat_ranges(words.offsets[:-1], ngram_counts)
        ]
        _, frequencies, offsets = segment_unique(
            ngram_hashes, lengths_to_offsets(ngram_counts)
        )
        features[f"distinct_{n}gram_share"] = _safe_ratio(
            np.diff(offsets), ngram_counts
        )
        features[f"top_{n}gram_share"] = _safe_ratio(
            segment_reduce(np.maximum, frequencies, offsets), ngram_counts
        )
    return features


def _compute_line_features(chunk: TextChunk) -> dict[str, np.ndarray]:
    lines = chunk.words(separators=r"\r\n")
    line_counts = np.diff(lines.offsets)
    has_terminator = byte_class_mask(
        np.frombuffer(chunk.data, np.uint8)[lines.ends - 1].tobytes(), '[.!?"]'
    )
    return {
        "lines": line_counts,
        "mean_line_length": _safe_ratio(np.diff(chunk.offsets), line_counts),
        "finished_line_share": _safe_ratio(
            segment_reduce(np.add, has_terminator, lines.offsets), line_counts
        ),
        "distinct_line_share": _safe_ratio(
            np.diff(segment_unique(lines.hashes(), lines.offsets)[2]), line_counts
        ),
    }


def _safe_ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)
