"""Tests for the quality rules, using brute-force counts and hosts with known boilerplate."""

import random
import re

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    random_sentence,
    session_setting,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples
from vitalframe.llm.line_rules import apply_quality_rules
from vitalframe.llm.minhash import drop_near_duplicates
from vitalframe.llm.queries import quality_rules

TEXT_AND_HOST_COLUMNS = ("text", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "n_removed_words", "kept")


def test_query_matches_brute_force_without_python_udfs_or_shuffling_text(
    spark, medium_tables
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = quality_rules(spark, medium_tables)
        plan = get_physical_plan(result)
    assert not re.search("Python|Pandas|Arrow", plan)
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and not any(
        re.search(r"[\[ ]text#\d+[,\]]", node) for node in shuffle_inputs
    )

    texts, hosts = (
        read_column_by_key(medium_tables, "documents", "doc_id", c)
        for c in TEXT_AND_HOST_COLUMNS
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force.evaluate_quality_rules(
        texts, hosts
    )


def test_counts_match_brute_force_for_edge_case_and_long_texts(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A",
        "\n",
        "\r",
        "\v",
        "#<",
        "\xa0",
        "😀",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "so " * 100_000, random_sentence(1, 200_000), "line\n" * 50_000]
    actual = collect_by_id(
        apply_quality_rules(documents(spark, enumerate(texts))), *COUNT_COLUMNS
    )
    assert actual == {
        doc_id: brute_force.compute_text_stats(text)
        for doc_id, text in enumerate(texts)
    }


def test_removes_line_only_from_hosts_where_it_is_frequent(spark):
    notice = random_sentence(0, 80)
    body = random_sentence(1, 60)
    pages = {
        n: f"Page {n}\t of  99\n{random_sentence(n, 60)}\n\n{notice}"
        for n in range(10, 14)
    }
    rows = [(n, text, None, "a") for n, text in pages.items()]
    rows += [(1, f" PAGE 7 OF 1\r\n{body}\n\n{notice.upper()}", None, "a")]
    rows += [
        (2, f"{notice}\nlittle else", None, "a"),
        (3, f"{notice}\nlittle else", None, "b"),
    ]
    rows += [(n, random_sentence(2, 60), None, "b") for n in range(100, 600)]
    rows += [(n, f"menu\n{random_sentence(n, 60)}", None, None) for n in range(20, 25)]
    actual = collect_by_id(
        apply_quality_rules(documents(spark, rows)), "text", "n_removed_words", "kept"
    )
    assert actual[1] == (f"{body}\n", 84, True)
    assert actual[2] == ("little else", 80, False)
    assert actual[3] == (f"{notice}\nlittle else", 0, True)
    assert actual[100] == (random_sentence(2, 60), 0, True)
    assert actual[20] == (random_sentence(20, 60), 1, True)


def test_removes_menus_and_keeps_one_copy_of_each_article_for_any_host_size(spark):
    texts, hosts, articles = {}, {}, []
    for host_size, copy_counts in {300: (4, 5, 12), 3000: (5, 12, 20)}.items():
        pages = [random_sentence(host_size + n, 50) for n in range(host_size)]
        for copies in copy_counts:
            articles.append(
                "\n".join(
                    random_sentence(f"{host_size} {copies} {n}", 40) for n in range(8)
                )
            )
            pages += [f"{articles[-1]}\n{random_sentence(n, 3)}" for n in range(copies)]
        for page in pages:
            texts[len(texts)], hosts[len(hosts)] = f"Home | About\n{page}", str(
                host_size
            )
    result = apply_quality_rules(
        documents(spark, [(n, texts[n], None, hosts[n]) for n in texts])
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force.evaluate_quality_rules(
        texts, hosts
    )
    kept_rows = collect_tuples(result.where("kept"), "doc_id", "text")
    assert not any("Home" in text for _, text in kept_rows)
    assert [sum(article in text for _, text in kept_rows) for article in articles] == [
        4,
        1,
        1,
        1,
        1,
        1,
    ]
    deduplicated = collect_tuples(
        drop_near_duplicates(documents(spark, kept_rows)), "text"
    )
    assert [
        sum(article in text for (text,) in deduplicated) for article in articles
    ] == [1] * 6


def test_keeps_article_despite_quoting_page_and_copies_failing_base_rules(
    spark, folder
):
    article = random_sentence(1, 200)
    texts = {n: f"{article}\n{random_sentence(n, 3)}" for n in range(5)}
    texts |= {
        n: f"{article}\n{article}\n{random_sentence(n, 3)}" for n in range(10, 40)
    }
    texts |= {99: f"{article}\n{random_sentence(99, 300)}"}
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    actual = collect_by_id(
        quality_rules(spark, folder), "base_failed", "n_removed_words", "kept"
    )
    assert (
        sorted(actual[n] for n in range(5))
        == [(False, 0, True)] + [(False, 200, False)] * 4
    )
    assert actual[99] == (False, 200, True)


def test_handles_edge_case_rows_conflicting_columns_and_empty_table(spark):
    rows = [
        (None, random_sentence(1, 50)),
        (1, random_sentence(1, 49)),
        (2, None),
        *[(3, random_sentence(2, 50))] * 2,
    ]
    result = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    assert collect_tuples(result, "doc_id", "kept", "words") == [
        (None, True, "mine"),
        (1, False, "mine"),
        (2, False, "mine"),
        (3, True, "mine"),
        (3, True, "mine"),
    ]
    assert apply_quality_rules(documents(spark, [])).count() == 0
