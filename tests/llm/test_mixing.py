"""Tests for Pfair source mixing against an earliest-deadline-first reference and the fairness bound."""

import re
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    session_setting,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import collect_column, get_physical_plan, records, collect_tuples
from vitalframe.llm import frames, mixing
from vitalframe.llm.mixing import (
    mix_sources,
    build_period_schedule,
    ordered_mixture,
    select_mixture,
    build_explicit_weights,
    compute_tempered_weights,
)
from vitalframe.llm.queries import source_mixture


def make_source_documents(spark, doc_counts, text="x"):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(n, text, None, source) for n, source in enumerate(sources)]
    )


def assert_shares_within_one_block(mixed):
    """Assert that after every selected row, each source is within one block of its target character share."""
    weights = dict(collect_tuples(mixed, "source", "target_weight"))
    char_counts = Counter()
    rows = collect_tuples(
        mixed.where("selected"), "slot", "block_offset", "source", "length"
    )
    for slot, offset, source, length in rows:
        assert slot * 4096 + offset == char_counts.total()
        char_counts[source] += length
        assert all(
            abs(char_counts[name] - w * char_counts.total()) < 4096
            for name, w in weights.items()
        )
    assert rows


@pytest.mark.parametrize(
    "parts", [[1], [0, 3, 2], [90] + [1] * 11, [13, 8, 5, 3, 2, 1, 1]]
)
def test_period_schedule_matches_earliest_deadline_first(spark, parts):
    order = collect_column(build_period_schedule(spark, parts), "stream", "phase")
    assert order == brute_force.earliest_deadline_first(parts, sum(parts))


@pytest.mark.parametrize("local_levels", [5, 14])
def test_period_schedule_is_unchanged_when_distributed_across_tasks(
    spark, monkeypatch, local_levels
):
    monkeypatch.setattr(mixing, "_LOCAL_LEVELS", local_levels)
    weights = [311, 97, 40, *(n * n % 11 for n in range(90))]
    rows = collect_tuples(build_period_schedule(spark, weights), "phase", "stream")
    assert rows == list(
        enumerate(brute_force.earliest_deadline_first(weights, sum(weights)))
    )


def test_lag_stays_below_one_block_and_mixture_length_is_maximal(spark):
    weights = {"web": 17, "code": 5, "books": 1, "news": 1}
    docs = make_source_documents(
        spark, {"web": 900, "code": 101, "books": 90, "news": 30}
    )
    mixed = mix_sources(docs, weights, block_size=1).where("selected")
    block_counts = Counter()
    rows = collect_tuples(mixed, "slot", "source", "block", "release", "deadline")
    for i, (slot, source, block, release, deadline) in enumerate(rows):
        assert (slot, block) == (i, block_counts[source])
        assert release <= slot < deadline
        block_counts[source] += 1
        assert all(
            abs(24 * block_counts[name] - weight * (i + 1)) < 24
            for name, weight in weights.items()
        )
    assert block_counts["code"] == 101
    assert (
        brute_force.earliest_deadline_first([*weights.values()], len(rows) + 1)[-1] == 1
    )


def test_query_assigns_contiguous_offsets_per_source_regardless_of_partitioning(
    spark, small_tables
):
    result = source_mixture(spark, small_tables)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result))
    doc_lengths = read_column_by_key(small_tables, "documents", "doc_id", "n_chars")
    source_offsets, doc_offsets = Counter(), Counter()
    for row in sorted(
        records(result), key=lambda row: (row["slot"], row["block_offset"])
    ):
        assert (
            row["block"] * 4096 + row["block_offset"] == source_offsets[row["source"]]
        )
        assert row["start"] == doc_offsets[row["doc_id"]]
        source_offsets[row["source"]] += row["length"]
        doc_offsets[row["doc_id"]] += row["length"]
    assert doc_offsets == doc_lengths
    assert_shares_within_one_block(result)
    with session_setting(spark, "spark.sql.shuffle.partitions", 3):
        rerun = source_mixture(spark, small_tables)
        assert collect_tuples(rerun, *rerun.columns) == collect_tuples(
            result, *result.columns
        )


def test_fairness_bound_holds_for_documents_spanning_thirty_blocks(spark):
    doc_lengths = {
        "books": [123_457] * 9,
        "web": [1 + n * 7919 % 9000 for n in range(400)],
    }
    doc_lengths |= {"code": [30 * 4096, 1, 4095, 4097] * 3, None: [700] * 300}
    rows = [
        (length, source)
        for source, lengths in doc_lengths.items()
        for length in lengths
    ]
    docs = documents(
        spark, [(n, "x" * length, None, name) for n, (length, name) in enumerate(rows)]
    )
    assert_shares_within_one_block(
        mix_sources(docs, {"web": 9, "books": 5, "code": 2, None: 1})
    )


def test_period_does_not_grow_with_corpus_size(spark):
    doc_counts = {"huge": 80, "a": 10, "b": 9, "tiny": 1}
    small, large = (
        compute_tempered_weights(make_source_documents(spark, doc_counts, "x" * n))
        for n in (1000, 32_000)
    )
    assert collect_tuples(small, "source", "weight") == collect_tuples(
        large, "source", "weight"
    )


def test_tempering_downweights_dominant_sources_and_preserves_small_ones(spark):
    docs = make_source_documents(
        spark, {"huge": 800, "a": 100, "b": 98, "tiny": 1, None: 1}
    )
    for exponent, expected_weight in [(0, 100), (0.5, 200), (1, 400)]:
        weights = dict(
            collect_tuples(compute_tempered_weights(docs, exponent), "source", "weight")
        )
        assert weights == {
            "huge": expected_weight,
            "a": 50,
            "b": 49,
            "tiny": 1,
            None: 1,
        }


def test_schedules_1000_small_sources_alongside_dominant_source(spark):
    small_sources = dict.fromkeys([None, "", *(f"site{n:03}" for n in range(998))], 2)
    docs = make_source_documents(spark, {**small_sources, "web": 1000})
    mixed = mix_sources(
        docs, build_explicit_weights(docs, {"web": 55}, 2), block_size=1
    ).where("selected")
    rows = collect_tuples(
        mixed, "slot", "source", "block", "release", "deadline", "target_weight"
    )
    weights = {**small_sources, "web": 55}
    block_counts = Counter()
    assert Counter(row[1] for row in rows) == {**small_sources, "web": 56}
    for i, (slot, source, block, release, deadline, target_weight) in enumerate(rows):
        weight = weights[source]
        assert (slot, block, target_weight) == (i, block_counts[source], weight / 2055)
        assert (release, deadline) == (
            block * 2055 // weight,
            -(-(block + 1) * 2055 // weight),
        )
        assert 2055 * block > weight * i - 2055 and 2055 * block < weight * (i + 1)
        block_counts[source] += 1
    names = [*weights]
    order = brute_force.earliest_deadline_first([*weights.values()], len(rows))
    assert [row[1] for row in rows] == [names[stream] for stream in order]


def test_keeps_sources_smaller_than_a_block_and_downsamples_dominant_source(spark):
    small_sources = {f"site{n}": 2 for n in range(1000)}
    docs = make_source_documents(spark, {**small_sources, "web": 1000}, "x" * 512)
    assert Counter(collect_column(select_mixture(docs), "source")) == {
        **small_sources,
        "web": 56,
    }


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_select_mixture_downsamples_any_number_of_sources(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    doc_counts = {f"site{n}": 1 if n % 3 else 12 for n in range(900)} | {None: 12}
    docs = with_conflicting_columns(make_source_documents(spark, doc_counts))
    selected = select_mixture(docs, block_size=2)
    mixed = ordered_mixture(docs, block_size=2)
    assert selected.columns == docs.columns
    assert collect_tuples(selected, "doc_id") == collect_tuples(mixed, "doc_id")
    selected_counts = Counter(collect_column(selected, "source"))
    assert all(
        selected_counts[name] == (1 if count == 1 else 8)
        for name, count in doc_counts.items()
    )


def test_handles_edge_case_rows_and_zero_weight_or_missing_sources(spark):
    rows = [
        (None, None, None, "it's"),
        (1, "", None, "it's"),
        *[(2, "x", None, None)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (3, "x", None, "spam")]))
    mixed = mix_sources(
        docs, {"it's": 1, "spam": 0, "absent": 9, None: 1}, block_size=1
    )
    assert collect_tuples(
        mixed, "slot", "source", "target_weight", "selected", "size"
    ) == [
        (None, "spam", 0, False, "mine"),
        *(
            (slot, source, 0.5, True, "mine")
            for slot, source in enumerate(["it's", None] * 2)
        ),
    ]
    assert collect_column(mix_sources(docs, {"absent": 1}), "selected") == [False] * 5


def test_long_document_takes_one_slot_per_block(spark):
    docs = make_source_documents(spark, {"long": 2}, "x" * 100_000)
    docs = docs.union(make_source_documents(spark, {"short": 300}, "x" * 1000))
    mixed = mix_sources(docs, {"long": 1, "short": 1}, block_size=1000).where(
        "selected"
    )
    assert Counter(collect_column(mixed, "source")) == {"long": 200, "short": 200}


@pytest.mark.parametrize(
    "weights", [None, {"web": 2, "spam": 0, "gone": 5, None: 1}, {"code": 1}]
)
def test_select_mixture_matches_ordered_mixture_without_shuffle(spark, weights):
    sources = ["web"] * 6 + ["code", "spam", None]
    rows = [(n, "x" * (n * 37 % 200), None, sources[n % 9]) for n in range(900)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, None, None, "code")])
    )
    selected = select_mixture(docs, weights, block_size=64, seed=3)
    mixed = ordered_mixture(docs, weights, block_size=64, seed=3)
    assert not re.search("Exchange|Python|Pandas|Arrow", get_physical_plan(selected))
    assert selected.columns == docs.columns
    assert 0 < selected.count() < len(rows)
    assert collect_tuples(selected, "doc_id", "text", "length") == collect_tuples(
        mixed, "doc_id", "text", "length"
    )


def test_duplicate_rows_are_selected_together(spark):
    docs = documents(spark, [(1, "x", None, "web")] * 9 + [(2, "x", None, "code")])
    assert select_mixture(docs, {"web": 1, "code": 1}, block_size=1).count() == 10


def test_handles_empty_table_and_rejects_non_integer_weights(spark):
    empty_df = documents(spark, [])
    assert select_mixture(empty_df).count() == 0
    assert mix_sources(empty_df, compute_tempered_weights(empty_df)).count() == 0
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(empty_df, {"web": 0.7})
