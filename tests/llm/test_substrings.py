"""Compare substring deduplication with a brute-force reference that hashes every n-gram."""

import hashlib
import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_words,
    random_sentence,
    session_setting,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, records, collect_tuples
from vitalframe.llm.queries import repeated_passages
from vitalframe.llm.substrings import DifferenceCover, remove_repeated_passages
from vitalframe.llm.words import split_words


def collect_remaining_words(df):
    return {row["doc_id"]: brute_force.words_of(row["text"]) for row in records(df)}


def test_query_matches_brute_force_and_shuffles_texts_once(spark, medium_tables):
    texts = read_column_by_key(medium_tables, "documents", "doc_id", "text")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = repeated_passages(spark, medium_tables)
        actual = {row.doc_id: row[1:] for row in result.collect()}
    for doc_id, remaining_words in brute_force.remove_duplicate_ngrams(
        texts, 50
    ).items():
        n_words = len(brute_force.words_of(texts[doc_id]))
        digest = hashlib.sha256(" ".join(remaining_words).encode()).hexdigest()
        assert actual.pop(doc_id) == (n_words, n_words - len(remaining_words), digest)
    assert not actual
    assert get_physical_plan(result).count("ReusedExchange") == 2


def test_removes_50_word_duplicates_at_any_offset_but_keeps_49(spark):
    texts = []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = random_words(
                f"{first_offset} {second_offset}",
                49 if (first_offset + second_offset) % 7 == 0 else 50,
            )
            for offset in (first_offset, second_offset):
                texts.append(" ".join(random_words(len(texts), offset) + passage))
    corpus = dict(enumerate(texts))
    actual = collect_remaining_words(remove_repeated_passages(documents(spark, corpus)))
    assert actual == brute_force.remove_duplicate_ngrams(corpus, 50)


def test_removes_overlapping_duplicates_across_arrow_batches(spark):
    rng = random.Random(1)
    doc_ids = rng.sample(range(-500, 500), 300)
    corpus = {
        doc_id: " ".join(rng.choices("aab", k=rng.randrange(40))) for doc_id in doc_ids
    }
    cover = DifferenceCover(7, (1, 2, 4))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        result = remove_repeated_passages(documents(spark, corpus), 12, cover)
        assert collect_remaining_words(result) == brute_force.remove_duplicate_ngrams(
            corpus, 12
        )


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    passage = random_sentence(1, 50)
    repetitive_text = "so " * 300_000
    rows = [(None, passage), (1, None), (2, ""), (3, passage), (3, passage)]
    rows += [
        (4, f"one\n\n{passage}\ttwo  three"),
        (5, repetitive_text),
        (6, repetitive_text),
    ]
    result = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    assert collect_tuples(result, "doc_id", "text", "n_removed", "removed") == [
        (None, passage, 0, []),
        (1, "", 0, []),
        (2, "", 0, []),
        (3, passage, 0, []),
        (3, passage, 0, []),
        (4, "one\n\ntwo  three", 50, [{"start": 1, "end": 51}]),
        (5, repetitive_text, 0, []),
        (6, "", 300_000, [{"start": 0, "end": 300_000}]),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_difference_cover_is_validated_and_samples_a_fifth_of_positions():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    _, starts = DifferenceCover().anchors(
        split_words(pa.array([random_sentence(1, 3119)])), 50
    )
    assert len(starts) == 600
