"""Compare corpus queries with reference SQL on the sample tables plus synthetic edge-case rows."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import random_sentence
from tests.support import assert_same_rows, run_sql
from vitalframe.llm import duckdb_sql, queries

REFERENCE_SQL = {
    queries.embedding_duplicates: duckdb_sql.VECTOR_COMPONENTS,
    queries.document_duplicates: duckdb_sql.DOCUMENT_COMPONENTS,
    queries.quality_rules: duckdb_sql.QUALITY_RULE_RESULTS,
    queries.repeated_passages: duckdb_sql.DEDUPLICATED_WORDS,
    queries.source_divergence: duckdb_sql.SOURCE_DIVERGENCE,
}


def make_edge_case_documents():
    text_a = random_sentence(1, 200)
    text_b = random_sentence(2, 200)
    notice = random_sentence(3, 70)
    rows = [
        (None, text_a),
        (-1, None),
        (-2, ""),
        (-3, " \n\t"),
        (-4, "Few É"),
        (-5, "fEW\vÉ"),
    ]
    rows += [
        (-6, "few é"),
        (-7, text_a),
        (-7, text_a),
        (-7, text_b),
        (-8, f"{text_a} end"),
        (-9, text_b[9:]),
    ]
    rows += [
        (-20 - n, f"Page {n}\n{notice}\n{random_sentence(10 + n, 10 * n)}")
        for n in range(6)
    ]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in rows]


def make_edge_case_embeddings():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    chained_vectors = [[math.cos(0.3 * n), math.sin(0.3 * n)] for n in (2, 0, 4, 1, 3)]
    rows = [
        (-1 - n, vector)
        for n, vector in enumerate(invalid_vectors * 2 + chained_vectors)
    ]
    rows += [
        (None, [1.0, 0.0]),
        (-50, [-1.0, 0.0]),
        (-50, [-1.0, 0.0]),
        (-50, [2.0, 0.0]),
    ]
    return [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]


@pytest.fixture(scope="module")
def corpus(small_tables, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in {
        "documents": make_edge_case_documents(),
        "embeddings": make_edge_case_embeddings(),
    }.items():
        base_table = pq.read_table(f"{small_tables}/{name}.parquet")
        combined = pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )
        pq.write_table(combined, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_same_rows(query(spark, corpus), run_sql(corpus, REFERENCE_SQL[query]))
