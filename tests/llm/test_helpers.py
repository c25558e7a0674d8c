"""Tests for word hashing, sampling, lookup joins and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import session_setting
from tests.support import collect_column, create_df, get_physical_plan, collect_tuples
from vitalframe.llm import frames
from vitalframe.llm.components import connected_components, merge_labels
from vitalframe.llm.words import RollingHasher, split_words, text_slices
from vitalframe.schemas import LONG, build_schema

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\0",
    "\xa0",
    "\x1c",
    "x" * 7,
    "x" * 31,
    " ",
    "\t",
    "\n",
    "\v",
    "\r",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [brute_force.words_of(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    for n in (1, 3):
        ngrams = brute_force.word_ngrams(
            [word for doc_words in expected for word in doc_words], n
        )
        hashes = RollingHasher(words.hashes())(np.arange(len(ngrams)), n).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_text_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * 500, None, "", "y" * 5000, "z"] * 3)
    chunks = [texts[text_slice].to_pylist() for text_slice in text_slices(texts, 1000)]
    assert len(chunks) > 3
    assert [text for chunk in chunks for text in chunk] == texts.to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_merge_labels_matches_union_find(edges):
    labels = merge_labels(np.arange(20), *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == brute_force.components(range(20), edges)


def test_connected_components_with_chain_star_self_loops_and_nulls(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(100, 900)),
        (7, 7),
        (50, 50),
    ]
    rows = [{"node": a, "parent": b} for a, b in [*edges, *edges, (None, 3)]]
    result = connected_components(
        create_df(spark, build_schema(node=LONG, parent=LONG), rows)
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert collect_tuples(result, "node", "parent") == sorted(
        p for p in expected.items() if p[0] != p[1]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(5000, numPartitions=n) for n in (1, 7)
    )
    sample = frames.bounded_sample(single_partition_df, 50, "id").collect()
    assert len(sample) == 50
    assert sample == frames.bounded_sample(multi_partition_df, 50, "id").collect()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_broadcasts_only_small_tables_and_returns_same_rows(spark, how):
    df = spark.range(20).selectExpr("id % 5 AS key")
    lookup_df = spark.range(3).toDF("key")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        broadcast_df, shuffled_df = (
            frames.look_up(df, lookup_df, ["key"], how, at_most=n) for n in (3, 10**9)
        )
        assert [
            "SortMergeJoin" in get_physical_plan(joined)
            for joined in (broadcast_df, shuffled_df)
        ] == [False, True]
        assert collect_column(broadcast_df, "key") == collect_column(shuffled_df, "key")
