"""Compare the BPE encoder and the decoder with the sentencepiece library on full texts."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    make_edge_case_texts,
    collect_by_id,
    documents,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples
from vitalframe.llm import merge_agenda
from vitalframe.llm.queries import default_piece_model_file, piece_round_trips
from vitalframe.llm.sentence_pieces import (
    PieceModel,
    decode_ids,
    encode_texts,
    round_trip,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_piece_model_file())


@pytest.fixture(scope="module")
def unchecked():
    return PieceModel.from_file(default_piece_model_file(), checked=False)


def encoded(model, texts):
    return model.encode(pa.array(texts, pa.string())).to_pylist()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_library_in_one_pass_without_shuffle(
    spark, medium_tables, library
):
    result = piece_round_trips(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    expected = {}
    for doc_id, text in read_column_by_key(
        medium_tables, "documents", "doc_id", "text"
    ).items():
        ids = library.encode(text)
        expected[doc_id] = (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids)),
        )
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁aeint\r.")))
def test_encode_matches_library_on_arbitrary_texts(library, unchecked, texts):
    assert encoded(unchecked, texts) == [library.encode(text) for text in texts]


@pytest.mark.parametrize("widths", [(2,), (8, 400)])
def test_heap_and_vectorized_merges_agree_on_ties(
    library, unchecked, monkeypatch, widths
):
    monkeypatch.setattr(merge_agenda, "_WIDTHS", widths)
    texts = make_edge_case_texts(1, 500) + [
        char * n for char in " a-=" for n in range(1, 300, 7)
    ]
    assert encoded(unchecked, texts) == library.encode(texts)


def test_encodes_very_long_texts_and_unbroken_runs(library, unchecked):
    texts = [random_sentence(1, 100_000), random_sentence(2, 20_000).replace(" ", "")]
    texts += [" " * 100_001, "a" * 100_001]
    assert encoded(unchecked, texts) == library.encode(texts)


def test_decode_matches_library_on_random_ids(library, unchecked):
    rng = random.Random(2)
    byte_token_ids = [3 + byte for byte in " A▁é😀".encode() + b"\xed\xa0\xc0\xff"]
    id_pool = [
        0,
        1,
        2,
        *byte_token_ids,
        *library.piece_to_id(["▁", "▁▁", "▁the", "in", "�"]),
    ]
    rows = [rng.choices(id_pool, k=rng.randrange(9)) for _ in range(5000)]
    actual = unchecked.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
    assert actual == [library.decode(row) for row in rows]
    with pytest.raises(ValueError, match="ids must be"):
        unchecked.decode(pa.array([[32_000]]))


def test_mismatch_with_library_raises():
    model = PieceModel.from_file(default_piece_model_file())
    model._neighbours[ord("t"), ord("h")] = False
    with pytest.raises(RuntimeError, match="encodes"):
        encoded(model, ["the"])
    model._adds_space = False
    with pytest.raises(RuntimeError, match="decodes"):
        model.decode(pa.array([[272]]))


def test_non_default_model_options_are_applied_or_rejected():
    serialized = Path(default_piece_model_file()).read_bytes()
    no_dummy_prefix = b"\x1a\x02\x18\x00"
    remove_extra_whitespaces = b"\x1a\x02\x20\x01"
    unigram = b"\x12\x02\x18\x01"
    texts = make_edge_case_texts(3, 100)
    model = PieceModel(serialized + no_dummy_prefix)
    library = SentencePieceProcessor(model_proto=serialized + no_dummy_prefix)
    assert encoded(model, texts) == library.encode(texts)
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts
    for override, error_pattern in (
        (remove_extra_whitespaces, "squeezes"),
        (unigram, "merge type"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            PieceModel(serialized + override)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    model = PieceModel.from_file(default_piece_model_file())
    rows = [
        (None, " two  blanks"),
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (4, "same"),
        (4, "same"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS ids", "0 AS trip"
    )
    assert collect_tuples(
        round_trip(docs_df, model), "doc_id", "decoded", "lossless", "row", "trip"
    ) == [
        (None, " two  blanks", True, "mine", 0),
        (1, "", True, "mine", 0),
        (2, "", True, "mine", 0),
        (3, "a b", False, "mine", 0),
        (4, "same", True, "mine", 0),
        (4, "same", True, "mine", 0),
    ]
    two_step_df = decode_ids(encode_texts(docs_df, model), model)
    columns = ("doc_id", "ids", "decoded")
    assert collect_tuples(two_step_df, *columns) == collect_tuples(
        round_trip(docs_df, model), *columns
    )
    null_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(NULL, 1, 272, NULL))) AS ids"
    )
    assert collect_tuples(decode_ids(null_ids_df, model), "decoded") == [
        ("",),
        ("the",),
    ]
    assert collect_tuples(round_trip(documents(spark, [(1, None)]), model), "ids") == [
        ([],)
    ]
    assert collect_tuples(round_trip(documents(spark, []), model), "ids") == []
