"""Check that jobs which sample, salt or number rows return the same result after losing shuffle output."""

from tests.support import (
    collect_column,
    losing_shuffle_output,
    readings,
    collect_tuples,
)
from tests.test_cleaning import reference_clean, make_skewed_rows
from vitalframe import Settings
from vitalframe.operators.joins import salted_join
from vitalframe.operators.numbering import with_position
from vitalframe.schemas import SAMPLES_SCHEMA
from vitalframe.tiers.cleaning import clean


def test_cleaning_skewed_series_with_duplicates_survives_shuffle_loss(spark):
    rows = make_skewed_rows(5, 300, copies=4000)
    with losing_shuffle_output(spark) as session:
        cleaned_df = clean(readings(session, *rows).repartition("ts"), block_rows=300)
        assert collect_tuples(cleaned_df, *SAMPLES_SCHEMA.names) == reference_clean(
            rows, Settings()
        )


def test_row_numbering_after_salted_join_survives_shuffle_loss(spark):
    with losing_shuffle_output(spark) as session:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        df = (
            session.range(30_000)
            .selectExpr("id", "least(id % 90, 60) AS key")
            .repartition("id")
        )
        lookup_df = session.range(61).selectExpr("id AS key", "-id AS name")
        numbered_df = with_position(
            salted_join(df, lookup_df, ["key"], rows_per_shard=500), ["id"]
        )
        assert collect_column(numbered_df, "position", "id") == list(range(1, 30_001))
