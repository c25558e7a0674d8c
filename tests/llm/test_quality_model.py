"""Tests for the additive quality classifier, using held-out accuracy."""

import math
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import collect_column, create_df, collect_tuples
from vitalframe.llm.additive_model import BINS, fit_additive_model
from vitalframe.llm.quality_model import (
    CHARACTER_CLASSES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from vitalframe.llm.queries import quality_scores, read_corpus_table
from vitalframe.schemas import INT, LONG, build_schema


def labels(spark, rows):
    schema = build_schema(doc_id=LONG, quality=INT)
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    expected = read_column_by_key(medium_tables, "labels", "doc_id", "quality")
    actual = collect_by_id(
        quality_scores(spark, medium_tables), "held_out", "score", "predicted"
    )
    assert all(
        row == (is_held_out(n), row[1], row[1] >= 0.3) for n, row in actual.items()
    )
    assert (
        np.mean(
            [actual[n][2] == label for n, label in expected.items() if is_held_out(n)]
        )
        > 0.95
    )

    flipped = [
        {"doc_id": n, "quality": label ^ is_held_out(n)}
        for n, label in expected.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert (
        collect_by_id(
            quality_scores(spark, str(tmp_path)), "held_out", "score", "predicted"
        )
        == actual
    )


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == targets[4000:])

    additive, pairwise = (
        fit_additive_model(features[:4000], targets[:4000], pairs=n) for n in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert compute_accuracy(additive) < 0.6 < 0.95 < compute_accuracy(pairwise)


def test_handles_edge_case_rows_and_spam_at_end_of_long_text(spark):
    rows = [
        (n, random_sentence(n, 80) if n % 2 else "BUY!! " * (40 + n)) for n in range(80)
    ]
    rows += [(None, None), (100, ""), (1, random_sentence(1, 80))]
    rows += [(101, random_sentence(1, 900) + " BUY!!" * 10**6)]
    label_rows = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (3, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_quality_model(docs, with_conflicting_columns(labels(spark, label_rows)))
    scores = collect_tuples(score_quality(docs, model), "doc_id", "score")
    assert len(scores) == len(rows)
    scores = dict(scores)
    assert 0 <= scores[None] == scores[100] <= 1
    assert scores[101] < 0.3 < 0.9 < scores[1]


def test_handles_empty_or_single_class_training_data(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, {1: "some text"})
    empty_model = fit_quality_model(empty_df, labels(spark, []))
    assert collect_column(score_quality(docs, empty_model), "score") == [0.5]
    assert score_quality(empty_df, empty_model).count() == 0
    positive_only_model = fit_quality_model(docs, labels(spark, [(1, 1)]))
    assert collect_column(score_quality(docs, positive_only_model), "score")[0] > 0.5


def compute_reference_features(text):
    data = text.encode()
    words = [word.encode() for word in brute_force.words_of(text)]
    lines = [line.strip() for line in data.split(b"\n") if line.strip()]
    trigrams = brute_force.word_ngrams(words, 3)
    n_words = len(words)
    return [
        *(
            np.mean([chr(byte) in chars for byte in data])
            for chars in CHARACTER_CLASSES.values()
        ),
        -sum(n / len(data) * math.log2(n / len(data)) for n in Counter(data).values()),
        n_words,
        sum(map(len, words)) / n_words,
        sum(len(word) <= 3 for word in words) / n_words,
        sum(len(word) >= 12 for word in words) / n_words,
        len(set(words)) / n_words,
        max(Counter(words).values()) / n_words,
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
        n_words / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.?"' for line in lines) / len(lines),
    ]


def test_features_and_scores_match_reference_implementation(spark, small_tables):
    docs = read_corpus_table(spark, small_tables)
    model = fit_quality_model(docs, read_corpus_table(spark, small_tables, "labels"))
    assert any(len(term.features) == 2 for term in model.terms)
    for text, score in collect_tuples(score_quality(docs, model), "text", "score"):
        (features,), log_odds = extract_text_features(pa.array([text])), model.intercept
        assert features == pytest.approx(compute_reference_features(text))
        bins = [
            bisect_left(edges, value) for edges, value in zip(model.edges, features)
        ]
        for feature_indices, table in model.terms:
            log_odds += table[
                tuple(bins[i] * len(table) // BINS for i in feature_indices)
            ]
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))
