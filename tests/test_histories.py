"""Tests for full-history analytics, checked against naive reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    START,
    assert_same_rows,
    day,
    make_daily_rows,
    days,
    create_df,
    make_hourly_rows,
    hours,
    losing_shuffle_output,
    minute,
    get_physical_plan,
    make_reading_rows,
    readings,
    records,
    collect_tuples,
)
from vitalframe.analytics import histories, queries
from vitalframe.operators.as_of import as_of_join
from vitalframe.operators.change_points import find_optimal_segment_starts
from vitalframe.operators.decay import with_decayed_mean
from vitalframe.operators.periodogram import periodogram
from vitalframe.operators.time_blocks import TimeBlocks
from vitalframe.schemas import INPUT_SCHEMAS
from vitalframe.sources.tables import read_table
from vitalframe.tiers.feeds import read_daily_feed, read_hourly_feed

BLOCK_SIZES = [None, 1, 7, 300]


def make_skewed_rows(seed):
    """Generate one hot user with a third of its rows at one timestamp, plus a few small users."""
    rng = random.Random(seed)
    timestamps = [minute(rng.randrange(2000) / 7) for _ in range(600)] + [
        minute(50)
    ] * 300
    users = ["shared"] * 900 + rng.choices(["ann", "Ann", "bob"], k=60)
    return [
        {"user_id": user, "ts": ts, "heart_rate": rng.choice([None, 55.5, 70.1, 180])}
        for user, ts in zip(users, timestamps + rng.choices(timestamps, k=60))
    ]


def test_time_blocks_split_hot_key_and_hot_timestamp(spark):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, id % 999, -1) AS key", "IF(id % 3 = 1, 500, id) AS time"
    )
    blocks = TimeBlocks.of(df, "key", "time", block_rows=1000)
    sizes = collect_tuples(blocks.place(df).groupBy(*blocks.partition).count(), "count")
    assert sum(size for (size,) in sizes) == 30_000
    assert max(sizes)[0] < 1500


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_report_as_of_join_matches_brute_force_with_ties_and_corrections(
    spark, block_rows
):
    rng, rows = random.Random(1), make_skewed_rows(1)
    reports = [
        {
            "user_id": rng.choice(["shared"] * 6 + ["ann", "idle"]),
            "report_id": report_id,
            "local_date": day(rng.randrange(3) + (row["ts"] - START).seconds // 1800),
            "avg_hr": rng.choice([None, 60.0 + report_id]),
            "received_at": row["ts"] + timedelta(microseconds=rng.choice([0, 0, 1])),
        }
        for report_id, row in enumerate(rng.choices(rows, k=80))
    ]
    expected = []
    for row in rows:
        candidates = [r for r in reports if r["user_id"] == row["user_id"]]
        candidates = [r for r in candidates if r["received_at"] <= row["ts"]]
        latest = max(
            candidates, key=lambda r: (r["local_date"], r["report_id"]), default={}
        )
        expected.append(
            (row["user_id"], row["ts"], latest.get("report_id"), latest.get("avg_hr"))
        )
    feed_df = create_df(spark, INPUT_SCHEMAS["daily_feed"], reports * 2)
    result_df = histories.join_report_as_of(
        readings(spark, *rows), feed_df, block_rows=block_rows
    )
    assert collect_tuples(
        result_df, "user_id", "ts", "report_id", "report_avg_hr"
    ) == sorted(expected)


def test_as_of_join_picks_latest_version_and_never_matches_nulls(spark):
    left_df = spark.sql("VALUES (1, 0), (1, 5), (1, NULL), (NULL, 5) AS t(key, time)")
    versions_sql = "VALUES (1, 1, 'z'), (1, 5, 'a'), (1, NULL, 'b'), (NULL, 0, 'c') AS t(key, since, v)"
    result_df = as_of_join(
        left_df, spark.sql(versions_sql), "key", "time", "since", block_rows=2
    )
    assert collect_tuples(result_df, "key", "time", "v") == [
        (None, 5, None),
        (1, None, None),
        (1, 0, None),
        (1, 5, "a"),
    ]
    with pytest.raises(ValueError, match="time"):
        as_of_join(left_df, left_df, "key", "time", "time")


def reference_decayed_means(rows, half_life):
    """Compute the running count and exponentially decayed mean per (user, ts) by recurrence."""
    states, result = {}, {}
    for row in sorted(rows, key=lambda row: row["ts"]):
        last_ts, weight, total, count = states.get(row["user_id"], (row["ts"], 0, 0, 0))
        if row["heart_rate"] is not None:
            decay = 0.5 ** ((row["ts"] - last_ts) / half_life)
            weight = weight * decay + 1
            total = total * decay + row["heart_rate"]
            count = count + 1
            states[row["user_id"]] = row["ts"], weight, total, count
        result[row["user_id"], row["ts"]] = count, total / weight if count else None
    return result


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
@pytest.mark.parametrize("half_life", [timedelta(days=1), timedelta(seconds=3)])
def test_decayed_mean_matches_reference_recurrence(spark, half_life, block_rows):
    years_later = [minute(10**7), minute(10**7 + 1), minute(10**8)]
    rows = make_skewed_rows(2) + make_reading_rows(
        "shared", ts=years_later, heart_rate=[None, 99, None]
    )
    rows += make_reading_rows("silent", heart_rate=[None, None])
    expected = reference_decayed_means(rows, half_life)
    actual = with_decayed_mean(
        readings(spark, *rows),
        "user_id",
        "ts",
        "heart_rate",
        half_life,
        block_rows=block_rows,
    )
    actual = collect_tuples(actual, "user_id", "ts", "values_seen", "decayed_mean")
    assert len(actual) == len(rows)
    for user, ts, count, mean in actual:
        expected_count, expected_mean = expected[user, ts]
        assert (count, mean) == (
            expected_count,
            expected_mean and pytest.approx(expected_mean, rel=1e-11),
        )


def test_cross_block_state_is_correct_after_shuffle_output_loss(spark, small_tables):
    expected = queries.decayed_hr_baseline(spark, small_tables).toArrow()
    with losing_shuffle_output(spark) as session:
        readings_df = read_table(session, small_tables, "readings")
        assert_same_rows(
            histories.compute_decayed_baselines(readings_df, block_rows=200), expected
        )


def segmentation_cost(tenths, starts):
    segments = (tenths[start:end] for start, end in pairwise([*starts, len(tenths)]))
    squared_errors = (
        sum(x * x for x in segment) - Fraction(sum(segment) ** 2, len(segment))
        for segment in segments
    )
    return sum(squared_errors) / 100 + 50 * len(starts)


def enumerate_segmentations(length):
    yield [0]
    for start in range(3, length - 2):
        yield from ([*prefix, start] for prefix in enumerate_segmentations(start))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([600, 650, 700, 701, 800, 21474836470]), min_size=1, max_size=17
    )
)
def test_pruned_search_finds_optimal_segmentation_and_breaks_ties(tenths):
    best = min(
        enumerate_segmentations(len(tenths)),
        key=lambda starts: (segmentation_cost(tenths, starts), starts[::-1]),
    )
    assert find_optimal_segment_starts([x / 10 for x in tenths], 50, 3) == best
    assert find_optimal_segment_starts([x / 10 - 1e6 for x in tenths], 50, 3) == best


def test_detects_synthetic_level_shifts_across_missing_days(spark):
    noise = [0.5, -0.5] * 15
    heart_rates = [
        level + jitter for level, jitter in zip([60] * 10 + [72] * 6 + [61] * 14, noise)
    ]
    daily_df = days(
        spark,
        *make_daily_rows("bob", avg_hr=[50, None, 90]),
        avg_hr=[None, *heart_rates],
    )
    assert collect_tuples(histories.segment_heart_rate_levels(daily_df), "*") == [
        ("ann", 1, day(2), day(11), 10, 60, None),
        ("ann", 2, day(12), day(17), 6, 72, 60),
        ("ann", 3, day(18), day(31), 14, 61, 72),
        ("bob", 1, day(1), day(3), 2, 70, None),
    ]


def test_level_shifts_match_unpruned_search(spark, small_tables):
    series = defaultdict(list)
    segment_lengths = defaultdict(list)
    for user, _, heart_rate in collect_tuples(
        read_daily_feed(spark, small_tables), "user_id", "local_date", "avg_hr"
    ):
        if heart_rate is not None:
            series[user].append(round(10 * heart_rate))
    shifts_df = queries.hr_level_shifts(spark, small_tables)
    for user, _, length in collect_tuples(shifts_df, "user_id", "segment_no", "days"):
        segment_lengths[user].append(length)
    assert segment_lengths.keys() == series.keys()
    for user, tenths in series.items():
        best = {0: (0, [])}
        for end in range(min(3, len(tenths)), len(tenths) + 1):
            starts = [start for start in best if start == 0 or start <= end - 3]
            cost, start = min(
                (best[i][0] + segmentation_cost(tenths[i:end], [0]), i) for i in starts
            )
            best[end] = cost, [*best[start][1], end - start]
        assert segment_lengths[user] == best[len(tenths)][1]


def test_gap_estimates_match_dense_linear_solve(spark, odd_tables):
    series, expected = defaultdict(dict), {}
    for row in records(read_hourly_feed(spark, odd_tables)):
        for metric in ("avg_hr", "avg_spo2"):
            if row[metric] is not None:
                hour = 24 * row["local_date"].toordinal() + row["local_hour"]
                series[row["user_id"], metric][hour] = row[metric]
    for key, values_by_hour in series.items():
        observed, values = np.array([*values_by_hour]), np.array(
            [*values_by_hour.values()]
        )
        if len(observed) < 24:
            continue
        missing = np.setdiff1d(np.arange(observed.min(), observed.max()), observed)
        observed_cov, cross_cov = (
            0.8 * 0.8 ** abs(t[:, None] - observed) for t in (observed, missing)
        )
        weights = np.linalg.solve(
            observed_cov + 0.2 * np.eye(len(observed)), cross_cov.T
        ).T
        means = values.mean() + weights @ (values - values.mean())
        std_errors = np.sqrt(
            values.var(ddof=1) * (1 - (weights * cross_cov).sum(axis=1))
        )
        for hour, mean, std_error in zip(missing, means, std_errors):
            expected[*key, hour] = [
                observed[observed > hour].min() - observed[observed < hour].max() - 1,
                mean,
                std_error,
            ]
    result_df = queries.estimate_hourly_gaps(spark, odd_tables)
    assert "Python" not in get_physical_plan(result_df)
    for user, metric, date, hour, *actual_stats in collect_tuples(result_df, "*"):
        expected_stats = expected.pop((user, metric, 24 * date.toordinal() + hour))
        assert actual_stats == pytest.approx(expected_stats, rel=1e-9, abs=1e-9)
    assert not expected


def test_smoother_outperforms_forward_fill_on_masked_hours(spark, small_tables):
    observed_df = read_hourly_feed(spark, small_tables).filter(
        "avg_hr BETWEEN 30 AND 220"
    )
    is_masked = "pmod(hash(user_id, local_date, local_hour DIV 4), 5) = 0"
    last_value_expr = f"last(IF({is_masked}, NULL, avg_hr)) IGNORE NULLS"
    forward_fill_expr = f"{last_value_expr} OVER (PARTITION BY user_id ORDER BY local_date, local_hour) AS filled"
    estimates_df = histories.impute_missing_hours(
        observed_df.filter(f"NOT {is_masked}"), ["avg_hr"]
    )
    joined_df = observed_df.selectExpr("*", forward_fill_expr).join(
        estimates_df, ["user_id", "local_date", "local_hour"]
    )
    rmse_exprs = [
        f"sqrt(avg(pow({column} - avg_hr, 2)))" for column in ("estimate", "filled")
    ]
    num_masked, smoother_rmse, forward_fill_rmse = joined_df.selectExpr(
        "count(1)", *rmse_exprs
    ).first()
    assert num_masked > 100
    assert smoother_rmse < 0.85 * forward_fill_rmse


def test_constant_series_is_imputed_exactly_across_multi_year_gap(spark):
    rows = make_hourly_rows(local_date=[day(801)], avg_hr=[70.1]) + make_hourly_rows(
        "bob", avg_hr=[1, None, 2]
    )
    result_df = histories.impute_missing_hours(hours(spark, *rows, avg_hr=[70.1] * 24))
    assert collect_tuples(
        result_df.groupBy("gap_hours", "estimate", "std_error").count(), "*"
    ) == [(799 * 24, 70.1, 0, 799 * 24)]


def test_circadian_cycles_match_direct_least_squares(spark, small_tables):
    series, expected = defaultdict(list), {}
    readings_df = read_table(spark, small_tables, "readings").filter(
        "heart_rate IS NOT NULL"
    )
    for user, ts, heart_rate in collect_tuples(
        readings_df, "user_id", "ts", "heart_rate"
    ):
        series[user].append(
            ((ts - START) / timedelta(hours=1), min(max(heart_rate, 30), 220))
        )
    for user, points in series.items():
        t, y = np.array(points).T
        if len(set(t // 1)) < 48 or y.min() == y.max():
            continue
        fits, t = [], t - t[0] // 24 * 24
        for period in histories.CIRCADIAN_PERIOD_HOURS:
            angles = 2 * np.pi * t / period
            design_matrix = np.stack(
                [np.ones_like(t), np.cos(angles), np.sin(angles)], axis=1
            )
            (intercept, a, b), (residual,), *_ = np.linalg.lstsq(design_matrix, y)
            peak = math.atan2(b, a) / (2 * np.pi) % 1 * period
            fits.append((residual, period, intercept, math.hypot(a, b), peak))
        residual, *fit = min(fits)
        expected[user] = pytest.approx(
            (len(y), *fit, 1 - residual / len(y) / y.var()), rel=1e-8
        )
    result_df = queries.circadian_rhythm(spark, small_tables)
    assert "Python" not in get_physical_plan(result_df)
    assert len(expected) > 1
    assert {row[0]: row[1:] for row in collect_tuples(result_df, "*")} == expected


def test_recovers_synthetic_cycle_from_irregular_samples(spark):
    rng = random.Random(4)
    offsets = [rng.randrange(400, 20_000) for _ in range(300)]
    heart_rates = [
        70 + 9 * math.cos(2 * math.pi * (offset / 60 - 17.5) / 24.75)
        for offset in offsets
    ]
    timestamps = [*map(minute, offsets)]
    flat_rows = make_reading_rows("flat", ts=timestamps, heart_rate=[255, 221] * 150)
    short_history_rows = make_reading_rows("brief", heart_rate=[60, 70] * (30 * 47))
    readings_df = readings(
        spark, *flat_rows, *short_history_rows, ts=timestamps, heart_rate=heart_rates
    )
    (actual,) = collect_tuples(histories.estimate_circadian_cycles(readings_df), "*")
    assert actual == pytest.approx(("ann", 300, 24.75, 70, 9, 17.5, 1))


def test_periodogram_skips_period_sampled_at_only_two_phases(spark):
    twice_a_day = [minute(720 * n + n % 2) for n in range(60)]
    readings_df = readings(spark, ts=twice_a_day, heart_rate=[60, 80] * 30)
    fits_df = periodogram(readings_df, "user_id", "ts", "heart_rate", [23, 24])
    assert collect_tuples(fits_df, "period_hours") == [(23,)]


def test_cycles_aggregate_across_mixed_batches_without_exploding_periods(spark):
    def make_sinusoid_rows(user, period_hours):
        heart_rates = [
            70 + 5 * math.cos(2 * math.pi * (n - 3) / period_hours) for n in range(200)
        ]
        return make_reading_rows(
            user, ts=[minute(60 * n) for n in range(200)], heart_rate=heart_rates
        )

    readings_df = readings(
        spark, *make_sinusoid_rows("ann", 22), *make_sinusoid_rows("bob", 26)
    ).repartition(5)
    cycles_df = histories.estimate_circadian_cycles(readings_df)
    assert "explode([72000000000" not in get_physical_plan(cycles_df)
    ann, bob = collect_tuples(cycles_df, "*")
    assert ann == pytest.approx(("ann", 200, 22, 70, 5, 3, 1))
    assert bob == pytest.approx(("bob", 200, 26, 70, 5, 3, 1))
