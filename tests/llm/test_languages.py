"""Tests for language identification, using held-out accuracy and synthetic multilingual texts."""

import random
import zlib

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, collect_tuples
from vitalframe.llm.languages import fit_language_model, identify_languages, viterbi
from vitalframe.llm.queries import document_languages

TRANSLATION_TABLES = {
    "aa": {},
    "bb": str.maketrans("aeioubd", "yäöüåwz"),
    "cc": str.maketrans("bdfgklmnprstaeiou", "бдфгклмнпрстаеиоу"),
}


def written(lang, seed, n_words):
    return random_sentence(seed, n_words).translate(TRANSLATION_TABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, written(lang, n, 300), lang)
        for n, lang in enumerate(["aa", *TRANSLATION_TABLES] * 3)
    ]
    rows += [(None, None, "aa"), (50, "unlabelled", None)]
    return fit_language_model(with_conflicting_columns(documents(spark, rows)))


def test_query_predicts_held_out_languages(spark, medium_tables):
    expected = read_column_by_key(medium_tables, "documents", "doc_id", "lang")
    actual = collect_by_id(
        document_languages(spark, medium_tables), "held_out", "lang_pred", "score"
    )
    held_out = {n for n in expected if zlib.crc32(str(n).encode()) % 4 == 2}
    assert {n for n, row in actual.items() if row[0]} == held_out
    assert np.mean([actual[n][1] == expected[n] for n in held_out]) > 0.98
    assert all(0 <= row[2] <= 1 for row in actual.values())


def test_spans_split_on_language_change_but_ignore_single_foreign_word(model):
    first = f"{written('aa', 90, 20)} {written('bb', 91, 1)} {written('aa', 92, 20)}"
    second = written("bb", 93, 15).upper()
    third = written("cc", 94, 1)
    text = f"😀 {first}. {second}, {third}!"
    ((lang, score, spans),) = model.identify([text])
    assert [(name, text[start:end]) for name, start, end in spans] == [
        ("aa", first),
        ("bb", second),
        ("cc", third),
    ]
    assert lang == "aa"
    assert 0.6 < score < 0.8


def test_handles_edge_case_rows_unknown_scripts_and_long_text(spark, model):
    long_text = f"{written('aa', 1, 2000)} {written('bb', 2, 300_000)}"
    rows = [(None, None), (1, ""), (1, ""), (2, "12 + ́²"), (3, "中文"), (4, long_text)]
    result = identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    assert collect_tuples(result, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in (None, 1, 1, 2)),
        (3, "aa", 0),
        (4, "bb", pytest.approx(0.99, abs=0.01)),
    ]


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_column(
        identify_languages(documents(spark, {1: "text"}), empty_model), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), empty_model).count() == 0


@pytest.mark.parametrize("penalty", [0.0, 3.0, 400.0])
def test_batched_viterbi_finds_best_path_for_each_text(penalty):
    offsets = np.cumsum([0, 1, 0, 63, 64, 700, 2, 0])
    scores = (
        np.random.default_rng(1).integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    )
    scores[0, ::50] = -np.inf
    labels = viterbi(scores, offsets, penalty)
    for start, end in zip(offsets, offsets[1:]):
        path = labels[start:end]
        text_scores = scores[:, start:end]
        path_score = text_scores[
            path, np.arange(len(path))
        ].sum() - penalty * np.count_nonzero(np.diff(path))
        assert path_score == brute_force.best_path_value(text_scores, penalty)


def test_held_out_labels_do_not_affect_predictions(spark, small_tables, folder):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    relabel_expr = "IF(crc32(binary(string(doc_id))) % 4 = 2, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", relabel_expr).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert_same_rows(
        document_languages(spark, folder), document_languages(spark, small_tables)
    )


def test_spans_match_reference_implementation(model):
    def score_word(word):
        codes = [0, 0, *map(ord, word.lower()), 0]
        totals = np.zeros(len(model.languages))
        for i in range(2, len(codes) - 1):
            hashed = 1
            for code in (codes[i], codes[i - 1], codes[i + 1], codes[i - 2]):
                hashed = (hashed + code + 1) * 0x9E3779B1 % 2**32
                totals += model.log_probabilities[:, hashed >> 16] / 4
        totals[[(lang == "cc") != (word >= "Ѐ") for lang in model.languages]] = -np.inf
        return np.where(
            np.isinf(totals), totals, (totals - totals.max()).clip(-model.word_limit)
        )

    rng = random.Random(1)
    for seed in range(20):
        parts = (
            written(rng.choice([*TRANSLATION_TABLES]), seed + n, rng.randint(1, 9))
            for n in range(5)
        )
        words = " ".join(parts).split()
        ((_, _, spans),) = model.identify([text := ", ".join(words)])
        path = [
            model.languages.index(lang)
            for lang, start, end in spans
            for _ in text[start:end].split()
        ]
        scores = np.array([*map(score_word, words)]).T
        path_score = scores[path, range(len(words))].sum() - model.switch_penalty * (
            len(spans) - 1
        )
        assert path_score == pytest.approx(
            brute_force.best_path_value(scores, model.switch_penalty)
        )


def test_distinguishes_300_languages(spark):
    def make_text(lang_index, seed):
        letters = [chr(0x4E00 + 8 * lang_index + n) for n in range(8)]
        return "".join(random.Random(seed).choices([" ", *letters], k=200))

    docs = documents(spark, [(n, make_text(n, 1), f"l{n}") for n in range(300)])
    predictions = fit_language_model(docs).identify(
        [make_text(n, 2) for n in range(0, 300, 7)]
    )
    assert [lang for lang, *_ in predictions] == [f"l{n}" for n in range(0, 300, 7)]
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs, max_languages=299)
