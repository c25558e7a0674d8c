"""Tests for token alignment and pair counts, checked against byte ranges from both tokenizers."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.support import (
    make_edge_case_texts,
    collect_by_id,
    documents,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples
from vitalframe.llm import pair_counts
from vitalframe.llm.alignment import Aligner, align_documents, count_links
from vitalframe.llm.pair_counts import PairCounts
from vitalframe.llm.perfect_hash import ABSENT, PerfectHash
from vitalframe.llm.queries import (
    default_piece_model_file,
    default_tokenizer_file,
    token_alignments,
)
from vitalframe.llm.tokens import vocab_entry_to_bytes

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@pytest.fixture(scope="module")
def aligner():
    return Aligner(default_tokenizer_file(), default_piece_model_file())


def expected_rows(texts):
    """Return the METRIC_COLUMNS values and groups for each text, plus counts per linked pair."""
    a_tokenizer = Tokenizer.from_file(default_tokenizer_file())
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=default_piece_model_file())

    def piece_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text):
        a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        sides = [
            (token_id, vocab_entry_to_bytes(a_tokenizer.id_to_token(token_id)))
            for token_id in a_ids
        ]
        sides = sides, [
            (token_id, piece_bytes(token_id)) for token_id in b_tokenizer.encode(text)
        ]
        decoded = {b"".join(token_bytes for _, token_bytes in side) for side in sides}
        return sides if decoded == {f" {text}".encode()} else ([], [])

    tokenized = [tokenize(text or "") for text in texts]
    aligned = [brute_force.align_tokens(*sides) for sides in tokenized]
    counts = Counter(link for _, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = [
        (
            *map(len, (*sides, groups, links)),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            ";".join(groups),
        )
        for sides, (groups, links) in zip(tokenized, aligned)
    ]
    return rows, counts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.sets(st.integers(-50, 50)))
def test_perfect_hash_is_minimal_and_detects_unknown_keys(keys, probe_keys):
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(np.array([*{*keys}], np.int64))) == list(
        range(len({*keys}))
    )
    assert set(perfect_hash.slots(np.array([*probe_keys - {*keys}], np.int64))) <= {
        ABSENT
    }


def test_perfect_hash_handles_500k_similar_keys():
    keys = pair_counts.encode_pair_keys(*np.divmod(np.arange(500_000), 700))
    assert np.array_equal(np.sort(PerfectHash.of(keys).slots(keys)), np.arange(500_000))


def test_pair_counts_sum_across_deep_tree_aggregation_and_multiple_waves(
    spark, monkeypatch
):
    monkeypatch.setattr(pair_counts, "FAN_IN", 2)
    pairs_df = spark.range(3000, numPartitions=7)
    pairs_df = pairs_df.selectExpr(
        "shiftleft(id % 7, 32) + id % 40 AS pair", "id % 3 + 1 AS count"
    )
    counts = PairCounts.of(pairs_df, wave_pairs=100)
    expected = Counter()
    for i in range(3000):
        expected[i % 7, i % 40] += i % 3 + 1
    max_counts = {b: max(expected[a, b] for a in range(7)) for b in range(40)}
    assert collect_tuples(counts.rows(), "a_id", "b_id", "count", "is_best") == sorted(
        (a, b, count, count == max_counts[b]) for (a, b), count in expected.items()
    )
    assert [len(wave.value.counts) for wave in counts.waves()] == [105, 105, 70]


def test_query_matches_brute_force_without_shuffling_text(spark, small_tables):
    texts = read_column_by_key(small_tables, "documents", "doc_id", "text")
    rows, _ = expected_rows(texts.values())
    result = token_alignments(spark, small_tables)
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    assert collect_by_id(result, *METRIC_COLUMNS, "groups_sha256") == {
        doc_id: (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*metrics, groups) in zip(texts, rows)
    }


@pytest.mark.parametrize("wave_pairs", [4000, pair_counts.PAIRS_PER_WAVE])
def test_aligns_edge_case_long_and_duplicate_texts_for_any_wave_size(
    spark, aligner, wave_pairs
):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        random_sentence(1, 40_000),
        "twice",
        "twice",
        *make_edge_case_texts(2, 300),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts))).selectExpr(
        "*", "'' AS n_best"
    )
    counts = count_links(docs.repartition(3), aligner, wave_pairs)
    rows, expected_counts = expected_rows(texts)
    assert len(expected_counts) > 4000
    assert {
        (a, b): count for a, b, count, _ in collect_tuples(counts.rows(), "*")
    } == expected_counts
    actual = collect_by_id(
        align_documents(docs, aligner, counts), *METRIC_COLUMNS, "groups", "row"
    )
    assert actual == {doc_id: (*row, "mine") for doc_id, row in enumerate(rows)}
    assert actual[0] == actual[1] == actual[3] == (0, 0, 0, 0, 0, 0, "", "mine")


def test_handles_empty_input_and_unseen_pairs(spark, aligner):
    empty_df = documents(spark, [])
    counts = count_links(empty_df, aligner)
    assert counts.rows().count() == 0
    assert collect_tuples(align_documents(empty_df, aligner, counts), "groups") == []
    unseen_df = align_documents(documents(spark, [(None, "the")] * 2), aligner, counts)
    assert (
        collect_tuples(unseen_df, *METRIC_COLUMNS, "groups")
        == [(1, 1, 1, 1, 0, 0, "262|272")] * 2
    )
