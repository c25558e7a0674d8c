"""Check that corpus operators that shuffle return the same result after shuffle output is lost."""

import pytest

from tests.support import assert_same_rows, losing_shuffle_output
from vitalframe.llm import queries

SHUFFLE_QUERIES = [
    queries.embedding_duplicates,
    queries.document_duplicates,
    queries.quality_rules,
    queries.source_mixture,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.token_alignments,
    queries.source_divergence,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_tables, query):
    expected = query(spark, small_tables).toArrow()
    with losing_shuffle_output(spark) as session:
        assert_same_rows(query(session, small_tables), expected)
