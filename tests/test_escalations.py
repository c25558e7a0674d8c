"""Tests for low-oxygen escalations: timers, late corrections, crash recovery and batch parity."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    counting_input,
    write_landing_file,
    minute,
    readings,
    run_sql,
    make_constant_readings,
    stopped_inside,
    collect_tuples,
)
from vitalframe.alerts.duckdb_sql import ESCALATIONS
from vitalframe.alerts.escalations import (
    EPISODE_KEY,
    compute_escalations,
    find_low_oxygen_episodes,
    get_oxygen_samples,
)
from vitalframe.sources.tables import read_table
from vitalframe.streaming.escalations import LiveOxygenEscalations

MICROSECOND_IN_MINUTES = 1 / 60e6


def sample(user_id, offset_minutes, spo2):
    return {
        "user_id": user_id,
        "ts": minute(offset_minutes),
        "spo2": spo2,
        "received_at": minute(offset_minutes),
    }


@pytest.fixture
def deliver(spark, folder):
    """Return a helper that lands rows and runs a new job, optionally after an injected failure."""

    def run_job(*rows, fail_at=None):
        write_landing_file(f"{folder}/landing", "readings", rows)
        if fail_at:
            with stopped_inside(fail_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                LiveOxygenEscalations(spark, folder).catch_up(f"{folder}/landing")
        job = LiveOxygenEscalations(spark, folder)
        job.catch_up(f"{folder}/landing")
        return job

    return run_job


def collect_events(job):
    return collect_tuples(
        job.notifications.read(), "user_id", "wait_minutes", "event", "min_spo2"
    )


def test_timer_escalates_idle_device_and_late_readings_correct_result(deliver):
    job = deliver(sample("ann", 0, 92), sample("eve", 0, 91), sample("bob", 5, None))
    assert set(collect_tuples(job.result(), "status")) == {("pending",)}
    assert job.state_rows[-1] == 4

    job = deliver(
        sample("bob", 5 + MICROSECOND_IN_MINUTES, None),
        sample("eve", 5, 93),
        fail_at="/spells",
    )
    assert collect_events(job) == [("ann", 5, "escalated", 92)]
    assert job.state_rows[-1] == 1

    job = deliver(sample("bob", 9000, 97), fail_at="/notifications")
    assert collect_events(job) == [
        ("ann", 5, "escalated", 92),
        ("ann", 15, "escalated", 92),
    ]
    assert job.state_rows[-1] == 0

    job = deliver(sample("ann", 5, 0), sample("ann", 15, 93), fail_at="/revisions")
    assert [event[1:3] for event in collect_events(job)] == [
        (5, "corrected"),
        (5, "escalated"),
        (15, "escalated"),
        (15, "withdrawn"),
    ]
    assert collect_tuples(job.result(), "*") == [
        ("ann", minute(0), 5, minute(5), minute(15), "escalated", 70, "critical"),
        ("ann", minute(0), 15, minute(15), minute(15), "recovered", 70, "critical"),
        ("eve", minute(0), 5, minute(5), minute(5), "recovered", 91, "warning"),
        ("eve", minute(0), 15, minute(15), minute(5), "recovered", 91, "warning"),
    ]


def test_deadline_has_microsecond_precision(deliver):
    job = deliver(
        sample("ann", 7 * MICROSECOND_IN_MINUTES, 92),
        sample("bob", 5 + 7 * MICROSECOND_IN_MINUTES, None),
    )
    assert collect_tuples(job.result(), "wait_minutes", "status") == [
        (5, "pending"),
        (15, "pending"),
    ]
    job = deliver(sample("bob", 5 + 8 * MICROSECOND_IN_MINUTES, None))
    assert collect_tuples(job.result(), "wait_minutes", "status") == [
        (5, "escalated"),
        (15, "pending"),
    ]


def test_streaming_result_matches_batch_after_each_out_of_order_delivery(
    spark, deliver
):
    rng, delivered = random.Random(3), []
    offsets = [
        weeks * 10_080 + offset for weeks in (0, 1, 5) for offset in range(-70, 70, 2)
    ]
    for _ in range(4):
        rows = [
            sample(user, rng.choice(offsets), rng.choice([None, 85, 91, 92.9, 93, 97]))
            for user, count in zip("abcdefgh", (1, 1, 2, 3, 5, 10, 40, 200))
            for _ in range(count)
        ]
        job = deliver(*rows)
        delivered += rows
        assert_same_rows(job.result(), compute_escalations(readings(spark, *delivered)))
    net_escalations = Counter()
    for *key, event in collect_tuples(job.notifications.read(), *EPISODE_KEY, "event"):
        net_escalations[tuple(key)] += {
            "escalated": 1,
            "withdrawn": -1,
            "corrected": 0,
        }[event]
    assert net_escalations == Counter(
        collect_tuples(job.result().filter("status = 'escalated'"), *EPISODE_KEY)
    )


def test_batch_result_matches_reference_sql_and_is_independent_of_block_size(
    spark, odd_tables
):
    readings_df = read_table(spark, odd_tables, "readings")
    assert_same_rows(compute_escalations(readings_df), run_sql(odd_tables, ESCALATIONS))
    samples_df = get_oxygen_samples(readings_df)
    assert_same_rows(
        find_low_oxygen_episodes(samples_df, block_rows=9),
        find_low_oxygen_episodes(samples_df),
    )


def test_episode_spans_long_gaps_between_readings(spark):
    readings_df = readings(
        spark, sample("ann", 0, 92), sample("ann", 10**6, 80), sample("ann", 10**7, 99)
    )
    recovered_ts = minute(0) + timedelta(minutes=10**7)
    assert (
        collect_tuples(compute_escalations(readings_df), "recovered_ts", "min_spo2")
        == [(recovered_ts, 92)] * 2
    )


def test_empty_input_produces_no_episodes(spark, folder):
    assert (
        collect_tuples(
            LiveOxygenEscalations(spark, folder).replay(readings(spark)), "*"
        )
        == []
    )


def test_hours_without_low_samples_are_shuffled_only_on_write(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("vitalframe.sources.batch_tables.MAX_BROADCAST_KEY_BYTES", 0)
    low_spo2_df = readings(spark, sample("0", 59, 91), sample("1", 70.5, 0))
    readings_df = make_constant_readings(spark, 5000).unionByName(low_spo2_df)
    job = LiveOxygenEscalations(spark, folder)
    with counting_input(spark) as metrics:
        job.record(readings_df, 0)
    assert metrics.shuffled < 1.5 * readings_df.count()
    job.apply(readings_df, 0)
    assert collect_tuples(
        job.result().filter("wait_minutes = 5"), "recovered_ts", "min_spo2"
    ) == [
        (minute(60), 91),
        (minute(71), 70),
    ]
