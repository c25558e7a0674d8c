"""Prefix refinement and the source audit against dense sums in Python's whole numbers."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from vitalframe.llm import divergence, frames, frequent_terms
from vitalframe.llm.divergence import audit_sources, shares
from vitalframe.llm.frequent_terms import count_frequent_terms
from vitalframe.llm.queries import source_divergence

FINDING_COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def make_documents_with_ids(spark, rows):
    return documents(spark, [(i // 2 or None, *row) for i, row in enumerate(rows)])


def make_edge_case_rows():
    """Generate rows whose terms are prefixes of each other, split mid-character, or very long."""
    rng = random.Random(1)
    fragments = ["ab", "AB", *"aÉé会～😀\xa0  1_`{@\0"]
    rows = [
        (
            "".join(rng.choices(fragments, k=rng.randrange(40))),
            rng.choice(["en", "en", "EN", "", None]),
            rng.choice(["web"] * 4 + ["～", "😀", "", None]),
        )
        for _ in range(400)
    ]
    rows += [("x" * 300, "en", "web")] * 3 + [("x" * 299 + "y", "en", "web")] * 2
    rows += [(None, "en", "silent"), ("", "none", "a"), ("1 2 rare", "none", "b")]
    return rows + [(random_sentence(2, 50_000), "en", "web"), ("alone", "one", "only")]


def test_query_matches_brute_force(spark, medium_tables):
    column_names = ("text", "lang", "source")
    columns = (
        read_column_by_key(medium_tables, "documents", "doc_id", name).values()
        for name in column_names
    )
    expected = brute_force.compute_source_divergence(list(zip(*columns)), 3, 200)
    result = source_divergence(spark, medium_tables)
    assert result.dtypes[4:] == [("value", "bigint"), ("rank", "int")]
    assert collect_tuples(result, *FINDING_COLUMNS) == expected
    assert max(row[-1] for row in expected) == 200


@pytest.mark.parametrize(
    ("min_documents", "first_bytes", "filter_words"), [(3, 1, 99), (1, 50, 1)]
)
def test_refinement_keeps_exactly_the_frequent_terms(
    spark, monkeypatch, min_documents, first_bytes, filter_words
):
    monkeypatch.setattr(frequent_terms, "MAX_FILTER_WORDS", filter_words)
    docs = make_documents_with_ids(spark, make_edge_case_rows()).repartition(5)
    actual = collect_tuples(count_frequent_terms(docs, min_documents, first_bytes), "*")
    expected = brute_force.frequent_term_counts(make_edge_case_rows(), min_documents)
    assert actual == sorted((*key, count) for key, count in expected.items())


def test_prunes_extensions_of_infrequent_prefixes(spark, monkeypatch):
    counted_prefixes = []
    original_fn = frequent_terms._survivors

    def record_prefixes(candidates, min_documents):
        counted_prefixes.append(
            {prefix.decode() for (prefix,) in collect_tuples(candidates, "prefix")}
        )
        return original_fn(candidates, min_documents)

    monkeypatch.setattr(frequent_terms, "_survivors", record_prefixes)
    texts = ["walked talks talked talking", "walks talk walked", "walking walked"]
    result = count_frequent_terms(documents(spark, enumerate(texts)))
    assert counted_prefixes == [{"walk", "talk"}, {"walked", "walks", "walking"}]
    assert collect_tuples(result, "term", "count") == [("walked", 3)]


def test_edge_cases_across_many_blocks_and_tiles_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 20)
    monkeypatch.setattr(divergence, "TILE_PAIRS", 9)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, make_edge_case_rows())
    )
    actual = collect_tuples(audit_sources(docs, top_terms=2), *FINDING_COLUMNS)
    assert actual == brute_force.compute_source_divergence(make_edge_case_rows(), 3, 2)
    assert ("none", "a", "pair", "b", 0, 1) in actual


def test_breaks_ties_by_byte_order_and_ranks_all_pairs(spark):
    rows = [("～ 😀 b", "x", "a")] * 3 + [("c", "x", f"s{n}") for n in range(205)]
    actual = collect_tuples(
        audit_sources(make_documents_with_ids(spark, rows)), *FINDING_COLUMNS
    )
    assert actual == brute_force.compute_source_divergence(rows, 3, 200)
    term_ranks = [(row[3], row[5]) for row in actual if row[1:3] == ("a", "term")]
    assert term_ranks == [("b", 1), ("～", 2), ("😀", 3)]
    assert max(rank for *_, rank in actual) == 205


def test_shares_stay_exact_for_trillions_of_words():
    count = 1_234_567_890_123
    total = 20_000_000_000_003
    assert shares(np.array([count, 0]), total).tolist() == [
        1 + 10**9 * (count + 1) // total,
        1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(audit_sources(documents(spark, [])), *FINDING_COLUMNS) == []
