"""Tests for tokenisation and packing: exact round trips and genetic search versus best-fit decreasing."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import create_df, records, collect_tuples
from vitalframe.llm.grouping_genetics import Island
from vitalframe.llm.packing import EvolutionSettings, assemble_sequences, pack_pieces
from vitalframe.llm.queries import default_tokenizer_file, packed_pieces
from vitalframe.llm.tokens import TokenEncoder, tokenize_into_pieces
from vitalframe.schemas import LONG, build_schema

EDGE_CASE_CHARS = " \n\xa0\u2003'sé1!"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(Path(default_tokenizer_file()).read_text(encoding="utf-8"))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_triplet_lengths(n_bins):
    """Return triplets of lengths that exactly fill ``n_bins`` bins of 1000, an optimum greedy packing misses."""
    rng, lengths = random.Random(1), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def make_pieces_df(spark, lengths):
    rows = [
        {"doc_id": n, "piece": 0, "length": length} for n, length in enumerate(lengths)
    ]
    return create_df(spark, build_schema(doc_id=LONG, piece=LONG, length=LONG), rows)


def count_contiguous_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_query_packs_every_token_once_and_is_no_worse_than_greedy(
    spark, small_tables, tokenizer
):
    rows = records(packed_pieces(spark, small_tables))
    expected = []
    for doc_id, text in read_column_by_key(
        small_tables, "documents", "doc_id", "text"
    ).items():
        ids = np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    n_greedy_bins = brute_force.best_fit_decreasing(
        [row["length"] for row in rows], 1024
    )
    assert count_contiguous_sequences(rows, 1024) <= n_greedy_bins


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a" + " a" * 6),
        (4, random_sentence(1, 3000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "twice"), (5, "twice")])
    )
    pieces = tokenize_into_pieces(docs, default_tokenizer_file(), capacity=8, end_id=2)
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS position", "2 AS offset", "3 AS row"), 8
    )
    packed_rows = records(packed)
    count_contiguous_sequences(packed_rows, 8)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed))
    }
    restored = {}
    for row in sorted(packed_rows, key=lambda row: row["start"]):
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")[row["offset"] :][
            : row["length"]
        ]
        restored.setdefault(row["doc_id"], []).extend(ids)
    assert restored.pop(5) == [*encode_token_ids(tokenizer, "twice"), 2] * 2
    assert restored == {
        doc_id: [*encode_token_ids(tokenizer, text), 2] for doc_id, text in rows
    }


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(80)
    evolution = EvolutionSettings(shard_pieces=120, children=60)
    packed = pack_pieces(make_pieces_df(spark, lengths), 1000, evolution)
    assert count_contiguous_sequences(records(packed), 1000) <= 86
    assert brute_force.best_fit_decreasing(lengths, 1000) > 90
    rerun = pack_pieces(make_pieces_df(spark, lengths).repartition(5), 1000, evolution)
    assert collect_tuples(rerun, *rerun.columns) == collect_tuples(
        packed, *packed.columns
    )


def test_handles_empty_table_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(make_pieces_df(spark, []), 10).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [0, 10, 11, None]), 10)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_crossover_produces_valid_packings_that_respect_lower_bound(lengths):
    island = Island(np.array(lengths), 20, np.random.default_rng(0))
    recipient, *_, donor = island.founders(6)
    assert recipient.max() + 1 == brute_force.best_fit_decreasing(lengths, 20)
    for _ in range(5):
        recipient, donor = donor, island.crossover(recipient, donor)
        loads = np.bincount(donor, lengths)
        assert 0 < loads.min() <= loads.max() <= 20
        assert len(loads) >= island.lower_bound() >= sum(lengths) / 20


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x52F))
        | st.text(EDGE_CASE_CHARS)
    )
)
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_handles_special_tokens_long_runs_and_other_vocabularies(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    texts = ["a<|endoftext|>b", "x" * 50_000, " " * 1_100_000 + "x", "Plain text."]
    actual = TokenEncoder(tokenizer_json).encode(pa.array(texts))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert [ids.tolist() for ids in actual] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_packing_preserves_order_at_shard_granularity(spark):
    pieces = spark.range(600).selectExpr(
        "hash(id) AS doc_id",
        "0 AS piece",
        "pmod(hash(id, 1), 100) + 1 AS length",
        "id AS slot",
    )
    packed = pack_pieces(pieces, 100, EvolutionSettings(shard_pieces=50), order="slot")
    rows = collect_tuples(packed, "sequence_id", "offset", "length", "slot")
    sequence_lengths = {}
    assert [slot // 50 for *_, slot in rows] == [i // 50 for i in range(600)]
    for sequence_id, offset, length, _ in rows:
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) == 100
    assert sum(sequence_lengths.values()) > 88 * len(sequence_lengths)
