"""Tests for text interleaving: content preservation, scheduling order and the fairness bound."""

import re
from collections import Counter, defaultdict

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, records
from vitalframe.llm.interleaving import interleave_texts
from vitalframe.llm.queries import mixed_corpus


def collect_and_check_parts(mixture_df, block_size):
    """Collect parts by position, asserting no gaps and each source within one block of its target."""
    parts = sorted(records(mixture_df), key=lambda part: part["position"])
    weights = {part["source"]: part["target_weight"] for part in parts}
    char_counts = Counter()
    for part in parts:
        assert part["position"] == char_counts.total()
        char_counts[part["source"]] += len(part["text"])
        assert all(
            abs(char_counts[s] - w * char_counts.total()) < block_size
            for s, w in weights.items()
        )
    return parts


def reassemble_texts(parts):
    texts = defaultdict(str)
    for part in parts:
        assert part["start"] == len(texts[part["doc_id"]])
        texts[part["doc_id"]] += part["text"]
    return texts


def test_edge_case_documents_split_losslessly_in_earliest_deadline_order(spark):
    null_source_texts = {
        1: "a😀\r\n " * 30_000,
        2: "x",
        3: None,
        4: "",
        None: random_sentence(0, 900),
    }
    web_texts = {n: random_sentence(n, 700) for n in range(10, 110)}
    rows = [
        (doc_id, text, None, None) for doc_id, text in null_source_texts.items()
    ] * 2
    rows += [(doc_id, text, None, "web") for doc_id, text in web_texts.items()]
    rows.append((5, "never chosen", None, "spam"))
    docs = with_conflicting_columns(documents(spark, rows))
    parts = collect_and_check_parts(
        interleave_texts(docs, {"web": 2, None: 1, "spam": 0}), 4096
    )

    texts = reassemble_texts(parts)
    assert not texts.keys() & {3, 4, 5}
    assert all(
        (null_source_texts | web_texts)[doc_id].startswith(text)
        for doc_id, text in texts.items()
    )
    assert (
        sum(
            text != (null_source_texts | web_texts)[doc_id]
            for doc_id, text in texts.items()
        )
        <= 2
    )
    schedule = list(
        {part["slot"]: int(part["source"] is None) for part in parts}.values()
    )
    assert schedule == brute_force.earliest_deadline_first([2, 1], len(schedule))
    assert (
        sum(schedule)
        == sum(len(text or "") for text in null_source_texts.values()) // 4096
    )


def test_empty_input_returns_no_rows(spark):
    assert interleave_texts(documents(spark, []), {"web": 1}).count() == 0


def test_query_preserves_original_texts(spark, small_tables):
    mixture_df = mixed_corpus(spark, small_tables)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(mixture_df))
    assert get_physical_plan(mixture_df).count("Exchange") == 1
    original_texts = read_column_by_key(small_tables, "documents", "doc_id", "text")
    texts = reassemble_texts(collect_and_check_parts(mixture_df, 4096))
    assert texts and all(
        original_texts[doc_id].startswith(text) for doc_id, text in texts.items()
    )
