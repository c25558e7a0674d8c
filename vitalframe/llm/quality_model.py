"""Quality classifier: an additive model with pairwise interactions over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.additive_model import AdditiveModel, fit_additive_model
from vitalframe.llm.frames import bounded_sample, materialize
from vitalframe.llm.words import (
    GOLDEN_GAMMA,
    SPLITMIX_MULTIPLIERS,
    is_run_start,
    split_words,
    text_slices,
)

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "lower_case": string.ascii_lowercase,
    "digits": string.digits,
    "stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "bars": "|",
    "symbols": "#*$%&<>@^~=+_\\",
    "brackets": "()[]{}",
}

FEATURES = (
    *CHARACTER_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``FEATURES`` per full text, all zeros if the text is null or has no words."""
    features = np.zeros((len(texts), len(FEATURES)))
    for chunk in text_slices(texts):
        words = split_words(texts[chunk])
        hashes = words.hashes()
        lengths = words.ends - words.starts
        for row in np.flatnonzero(words.counts):
            word_slice = slice(*words.first[row : row + 2])
            features[chunk.start + row] = _compute_features(
                words.text(row), hashes[word_slice], lengths[word_slice]
            )
    return features


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` (0 or 1) on the ``text`` of up to ``max_documents`` rows.

    The inputs are joined on ``doc_id``. Other label values, null ids and labels with no matching
    document are ignored. Multiple labels for one id are averaged, and duplicate documents count
    once. With no training data, the model scores every document 0.5.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        bounded_sample(mean_labels, max_documents, "doc_id"), "training-labels"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", _features_column("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy()
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``, the probability of good quality predicted from ``text`` alone.

    Rows are scored independently, without a shuffle. Null text is scored as an empty string.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return documents.withColumn("score", score("text"))


def _features_column(text_col: str) -> Column:
    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    return featurize(text_col)


def _compute_features(
    text: bytes, word_hashes: np.ndarray, word_lengths: np.ndarray
) -> list[float]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    n_words = len(word_hashes)
    run_starts = np.flatnonzero(is_run_start(np.sort(word_hashes)))
    trigrams = np.sort(
        word_hashes[:-2] * np.uint64(GOLDEN_GAMMA)
        + word_hashes[1:-1] * SPLITMIX_MULTIPLIERS[0]
        + word_hashes[2:]
    )
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    return [
        *byte_freqs @ _BYTE_CLASS_MATRIX,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        n_words,
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        np.count_nonzero(word_lengths >= 12) / n_words,
        len(run_starts) / n_words,
        np.diff(run_starts, append=n_words).max() / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        n_words / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    ]
