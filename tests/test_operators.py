"""Tests for the generic operators against plain Python or Spark reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    minute,
    collect_tuples,
)
from vitalframe.operators import joins
from vitalframe.operators.changes import compare
from vitalframe.operators.joins import salted_join
from vitalframe.operators.numbering import with_position
from vitalframe.operators.quantiles import compute_quantiles
from vitalframe.operators.runs import find_flagged_runs, merge_spans
from vitalframe.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and auto-broadcast joins so small data is shuffled like large data."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark
    for name in conf_overrides:
        spark.conf.unset(name)


def test_positions_are_consecutive_across_partitions(as_if_large):
    numbered_df = with_position(as_if_large.range(5000).repartition(7), [F.desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_tuples(numbered_df, "position", "id") == [
        (n + 1, 4999 - n) for n in range(5000)
    ]


def test_with_position_handles_empty_input(spark):
    assert with_position(spark.range(0), ["id"]).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 10 THEN id % 301 END AS key"
    df = spark.range(4000).selectExpr("id", key_expr)
    lookup_df = spark.range(250).selectExpr("id % 200 AS key", "id AS found")
    joined_df = salted_join(df, lookup_df, ["key"], how, rows_per_shard=100)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_with_duplicate_rows(as_if_large):
    df = as_if_large.range(0, 8000, numPartitions=40).selectExpr("0L AS key")
    joined_df = salted_join(
        df, as_if_large.range(9).toDF("key"), ["key"], rows_per_shard=100
    )
    rows_per_task = collect_column(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_task) == 8000
    assert max(rows_per_task) < 8000 / 3


def test_salted_join_splits_hottest_key_when_hot_key_limit_is_exceeded(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 50)
    df = as_if_large.range(9000).selectExpr(
        "id", "IF(id % 3 > 0, 999, id % 900) AS key"
    )
    joined_df = salted_join(
        df, as_if_large.range(1000).toDF("key"), ["key"], rows_per_shard=1
    )
    rows_per_task = collect_column(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_task) == 9000
    assert max(rows_per_task) < 9000 / 3


def test_flagged_runs_cross_hour_boundaries_and_end_at_gaps(spark):
    rng = random.Random(3)
    rows, offset_mins = [], 0
    while len(rows) < 3000:
        flag = rng.random() < 0.5
        for _ in range(rng.choice([1, 1, 3, 70, 200])):
            offset_mins += rng.choice([1] * 60 + [0.001, 20, 20.01, 300])
            rows.append(
                {
                    "key": "a",
                    "ts": minute(offset_mins),
                    "flag": flag,
                    "size": rng.randrange(99),
                }
            )
    samples_df = create_df(
        spark, build_schema(key=STRING, ts=TIMESTAMP_NTZ, flag=BOOLEAN, size=LONG), rows
    )

    for max_gap_mins in (None, 20):
        run_id = 0
        for row, next_row in zip(rows, [*rows[1:], {"ts": None, "flag": None}]):
            row |= {"run": run_id, "next_ts": next_row["ts"]}
            if row["flag"] != next_row["flag"]:
                run_id += 1
            elif (
                max_gap_mins
                and (next_row["ts"] - row["ts"]).total_seconds() > max_gap_mins * 60
            ):
                run_id += 1
        runs = [list(group) for _, group in groupby(rows, lambda row: row["run"])]
        expected = [
            (
                run[0]["ts"],
                len(run),
                run[-1]["next_ts"],
                min(row["size"] for row in run),
            )
            for run in runs
            if run[0]["flag"]
        ]
        runs_df = find_flagged_runs(
            samples_df, ["key"], "flag", max_gap_mins, lowest=["size"]
        )
        assert (
            collect_tuples(runs_df, "start_ts", "samples", "next_ts", "size")
            == expected
        )


def test_merge_spans_handles_nested_spans(spark):
    schema = build_schema(
        key=STRING, start_ts=TIMESTAMP_NTZ, end_ts=TIMESTAMP_NTZ, samples=LONG
    )
    rows = [
        {"key": "a", "start_ts": minute(start), "end_ts": minute(end), "samples": 1}
        for start, end in [(0, 500), (10, 20), (400, 410), (530, 530), (561, 600)]
    ]
    merged_df = merge_spans(create_df(spark, schema, rows), ["key"], 30)
    assert collect_tuples(merged_df, "start_ts", "end_ts", "samples") == [
        (minute(0), minute(530), 4),
        (minute(561), minute(600), 1),
    ]


def test_quantiles_are_exact(spark):
    df = spark.range(1000).selectExpr("floor(sqrt(id)) AS key", "id * id % 37 AS value")
    actual = collect_tuples(
        compute_quantiles(df, ["key"], "value", low=0.05, mid=0.5), "key", "low", "mid"
    )
    groups = groupby(collect_tuples(df, "key", "value"), lambda row: row[0])
    assert actual == [
        (
            key,
            *np.quantile(
                [value for _, value in group], [0.05, 0.5], method="inverted_cdf"
            ),
        )
        for key, group in groups
    ]


def test_compare_uses_null_safe_equality(spark):
    def make_snapshot(*pairs):
        rows = [{"key": key, "value": value} for key, value in pairs]
        return create_df(spark, build_schema(key=LONG, value=STRING), rows)

    old_df = make_snapshot((None, None), (1, None), (2, None))
    new_df = make_snapshot((None, None), (1, "set"), (3, None))
    changes = collect_column(compare(old_df, new_df, ["key"]), "change", "key")
    assert changes == ["unchanged", "updated", "deleted", "inserted"]
