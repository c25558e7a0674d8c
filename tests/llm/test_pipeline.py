"""Tests for each stage of the corpus pipeline. The documents and the secret they contain are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import (
    Stopped,
    collect_column,
    get_file_mtimes,
    records,
    stopped_inside,
    table,
    collect_tuples,
)
from vitalframe.llm.__main__ import main
from vitalframe.llm.queries import default_tokenizer_file


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    rows = [
        (n, f"Home | About\n{random_sentence(n, 600)}", "en", "big")
        for n in range(100, 160)
    ]
    rows += [(n, random_sentence(n, 600), None, None) for n in range(200, 210)]
    rows += [(1, None), (2, ""), (3, "so " * 100_000), (None, random_sentence(4, 60))]
    rows += [(5, f"{random_sentence(5, 90)} password={'0a' * 10}")] * 2
    rows += [(300, random_sentence(100, 590), "en", "other")]
    docs = with_conflicting_columns(documents(spark, rows))
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(records(docs))
    filtered, deduplicated, redacted, mixed = (
        {row["doc_id"]: row for row in rows} for rows in outputs[:4]
    )

    assert all(
        list(rows[0]) == [*DOCUMENT_SCHEMA.names, "n_chars"] for rows in outputs[:3]
    )
    assert list(outputs[3][0]) == [*DOCUMENT_SCHEMA.names, "n_chars", "slot"]
    assert all(
        row["n_chars"] == len(row["text"]) for rows in outputs[:4] for row in rows
    )
    assert {row[0] for row in rows} - filtered.keys() == {1, 2, 3}
    assert filtered[100]["text"] == random_sentence(100, 600)
    assert filtered.keys() - deduplicated.keys() == {300}
    assert len(outputs[1]) == len(deduplicated) == len(redacted)
    assert [n for n in deduplicated if deduplicated[n] != redacted[n]] == [5]
    assert redacted[5]["text"].endswith("password=[REDACTED]")
    assert 35 < sum(row["source"] == "big" for row in mixed.values()) < 55

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids_by_doc = {}
    for row in sorted(outputs[4], key=lambda row: row["piece"]):
        ids_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    restored = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    }
    assert restored == {doc_id: row["text"] for doc_id, row in mixed.items()}
    assert all(row["slot"] == mixed[row["doc_id"]]["slot"] for row in outputs[4])
    first_pieces = sorted(
        (row["sequence_id"], row["slot"]) for row in outputs[4] if row["offset"] == 0
    )
    assert [slot for _, slot in first_pieces] == sorted(
        slot for _, slot in first_pieces
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 3, 4, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 4, 4]),
        ("source_mixture", [None, 1, 2, 3, 4, 4]),
        ("packing", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, expected):
    rows = [
        (None, random_sentence(1, 60)),
        (1, None),
        (2, ""),
        (3, random_sentence(3, 100_000)),
    ]
    rows += [(4, random_sentence(4, 60))] * 2
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, with_conflicting_columns(documents(spark, rows)), folder)
    if name == "packing":
        assert collect_column(result.filter("piece = 0"), "doc_id") == expected
    else:
        assert collect_tuples(result, "doc_id", "text") == [
            (doc_id, dict(rows)[doc_id]) for doc_id in expected
        ]


def test_handles_empty_table_and_resumes_interrupted_run(spark, tmp_path):
    pq.write_table(table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet")
    paths = str(tmp_path), str(tmp_path / "out")
    with stopped_inside("out/secret_scan"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, *paths)
    mtimes_before = get_file_mtimes(tmp_path / "out" / "near_duplicates")
    assert corpus_pipeline.run(spark, *paths).count() == 0
    assert get_file_mtimes(tmp_path / "out" / "near_duplicates") == mtimes_before

    pq.write_table(
        table(DOCUMENT_SCHEMA, [{"doc_id": 1}]), tmp_path / "documents.parquet"
    )
    with stopped_inside("out/quality_rules"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, *paths)


def test_cli_runs_single_operator(spark, small_tables, folder):
    main(["document_languages", "--input", small_tables, "--output", folder], spark)
    n_documents = pq.read_metadata(f"{small_tables}/documents.parquet").num_rows
    assert pq.read_table(f"{folder}/document_languages").num_rows == n_documents
