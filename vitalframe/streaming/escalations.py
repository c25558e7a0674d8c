"""Escalate low blood oxygen using event-time timers that fire even if a device stops reporting."""

from collections.abc import Iterator
from datetime import date, datetime
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from vitalframe.alerts.escalations import (
    EPISODE_KEY,
    with_severity,
    find_low_oxygen_episodes,
    get_oxygen_samples,
    with_status,
)
from vitalframe.functions import clock, named_exprs, named
from vitalframe.functions.values import clamp
from vitalframe.operators.changes import compare
from vitalframe.operators.joins import salted_join
from vitalframe.operators.sizing import spread
from vitalframe.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    USER_DAY_KEY,
    USER_HOUR_KEY,
    TIMESTAMP_NTZ,
    build_schema,
)
from vitalframe.sources.batch_tables import (
    AppendTable,
    CompactingAppendTable,
    UpsertTable,
    make_start_date_filter,
    make_key_filter,
)
from vitalframe.sources.folders import materialize
from vitalframe.streaming.chained import ChainedJob
from vitalframe.streaming.live import TableStreamingJob
from vitalframe.tiers.cleaning import with_calendar_columns

# Episodes are stored by recovery date. Open episodes use this sentinel date.
_OPEN_EPISODE_DATE = date.max

_EPISODE_KEY_SCHEMA = build_schema(
    user_id=STRING, start_ts=TIMESTAMP_NTZ, wait_minutes=INT
)
_SPO2_SAMPLES_SCHEMA = build_schema(
    user_id=STRING, ts=TIMESTAMP_NTZ, spo2=DOUBLE, local_date=DATE, local_hour=INT
)
_EPISODES_SCHEMA = build_schema(
    _EPISODE_KEY_SCHEMA,
    due_ts=TIMESTAMP_NTZ,
    recovered_ts=TIMESTAMP_NTZ,
    status=STRING,
    min_spo2=DOUBLE,
    levels=ArrayType(build_schema(ts=TIMESTAMP_NTZ, spo2=DOUBLE)),
    local_date=DATE,
)
_TIMER_KEY_SCHEMA = build_schema(user_id=STRING, wait_minutes=INT)
_NO_DEADLINE = 0

_EVENT_TYPE_EXPR = """
    CASE WHEN new.status = 'escalated' AND old.status IS DISTINCT FROM 'escalated' THEN 'escalated'
         WHEN old.status = 'escalated' AND new.status IS DISTINCT FROM 'escalated' THEN 'withdrawn'
         WHEN old.status = 'escalated' AND old.min_spo2 <> new.min_spo2 THEN 'corrected' END"""


class LiveOxygenEscalations(ChainedJob, TableStreamingJob):
    """Tracks the status of every low-oxygen episode and emits one notification per escalation.

    Stream time is the latest reading timestamp across all users. Readings update the stored
    episodes no matter how late they arrive. The state store holds only the deadlines of pending
    episodes, at most one per user and wait period. An episode is escalated when the watermark
    passes its deadline.
    """

    input_table = "readings"

    @cached_property
    def table(self) -> UpsertTable:
        """The low-oxygen episodes table."""
        return UpsertTable(
            self.spark,
            f"{self.folder}/spells",
            _EPISODES_SCHEMA,
            [*EPISODE_KEY, "local_date"],
        )

    @cached_property
    def notifications(self) -> AppendTable:
        """The ``escalated`` events, plus ``corrected`` or ``withdrawn`` events from late data."""
        schema = build_schema(_EPISODE_KEY_SCHEMA, event=STRING, min_spo2=DOUBLE)
        return AppendTable(self.spark, f"{self.folder}/notifications", schema)

    @cached_property
    def _samples(self) -> CompactingAppendTable:
        """All clamped samples, including duplicates. A batch reads only the days it affects."""
        return CompactingAppendTable(
            self.spark, f"{self.folder}/samples", _SPO2_SAMPLES_SCHEMA
        )

    @cached_property
    def _marks(self) -> CompactingAppendTable:
        """Marker samples, sufficient to rebuild the episodes: low values and possible recoveries."""
        return CompactingAppendTable(
            self.spark, f"{self.folder}/marks", _SPO2_SAMPLES_SCHEMA
        )

    @cached_property
    def _revisions(self) -> AppendTable:
        schema = build_schema(
            _EPISODES_SCHEMA, deleted=BOOLEAN, event=STRING, deadline=LONG
        )
        return AppendTable(self.spark, f"{self.folder}/revisions", schema)

    @cached_property
    def _ticks(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/ticks", build_schema(ts=TIMESTAMP_NTZ)
        )

    def now(self) -> datetime | None:
        """Return the current stream time."""
        last_batch_id = self._ticks.last_batch()
        return (
            None
            if last_batch_id is None
            else self._ticks.read([last_batch_id]).first().ts
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance stream time, store the samples, and log the resulting episode changes.

        A retried batch appends another tick, because Spark would not fire timers without new input.
        """
        tick_df = batch_df.selectExpr(
            f"greatest(max(ts), {clock.timestamp_literal(self.now())}) AS ts"
        )
        self._ticks.append((self._ticks.last_batch() or 0) + 1, tick_df)
        if not self._revisions.has(batch_id):
            clamped_df = batch_df.withColumns(
                named_exprs(spo2=clamp("spo2", self.settings.spo2_range))
            )
            self._samples.append(
                batch_id, with_calendar_columns(clamped_df.where("spo2 IS NOT NULL"))
            )
            self._marks.append(batch_id, self._new_marks(batch_id))
            self._revisions.append(
                batch_id, self._revised(self._marks.written_by(batch_id))
            )

    def follow(self) -> DataFrame:
        """Stream episode changes, plus the key of each fired timer with a null ``start_ts``."""
        revisions_df = self._revisions.stream()
        ticks_df = self._ticks.stream().selectExpr(
            "'' AS user_id",
            "0 AS wait_minutes",
            f"{_NO_DEADLINE}L AS deadline",
            f"timestamp_millis({_timer_millis_expr('ts')} + 1) AS stamp",
        )
        # Only ticks carry an event time, and it never decreases, so no row is late.
        fired_timers_df = (
            revisions_df.where("deadline IS NOT NULL")
            .select(*_TIMER_KEY_SCHEMA.names, "deadline")
            .unionByName(ticks_df, allowMissingColumns=True)
            .withWatermark("stamp", "1 millisecond")
            .groupBy(*_TIMER_KEY_SCHEMA.names)
            .applyInPandasWithState(
                _make_timer_state_func(),
                _TIMER_KEY_SCHEMA,
                "deadline long",
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return revisions_df.unionByName(fired_timers_df, allowMissingColumns=True)

    def store(self, emitted_df: DataFrame, batch_id: int) -> None:
        """Apply changes, escalate pending episodes whose timers fired, and append notifications."""
        fired_timers_df = emitted_df.where("start_ts IS NULL").select(
            *_TIMER_KEY_SCHEMA.names
        )
        changes_df = emitted_df.where("start_ts IS NOT NULL").drop("deadline")
        if not fired_timers_df.isEmpty():
            overdue_df = self.table.read(
                make_start_date_filter(_OPEN_EPISODE_DATE),
                make_key_filter(fired_timers_df, *_TIMER_KEY_SCHEMA.names),
            )
            escalation_exprs = named_exprs(
                status="'escalated'", deleted="false", event="'escalated'"
            )
            changes_df = changes_df.unionByName(
                overdue_df.withColumns(escalation_exprs)
            )
        self.notifications.append(batch_id, changes_df.where("event IS NOT NULL"))
        self.table.commit(batch_id, changes_df)

    def result(self) -> DataFrame:
        """Return deadline, recovery, status, minimum SpO2 and severity per episode and wait period.

        Timers have millisecond precision. An episode overdue by less than that is returned as
        escalated immediately, and persisted as such once stream time reaches the next millisecond.
        """
        now = clock.timestamp_literal(self.now())
        is_overdue_within_ms = f"due_ts < {now} AND {_timer_millis_expr('due_ts')} = {_timer_millis_expr(now)}"
        status_exprs = named_exprs(
            status=f"IF(status = 'pending' AND {is_overdue_within_ms}, 'escalated', status)"
        )
        return with_severity(self.table.read().withColumns(status_exprs), self.settings)

    def _new_marks(self, batch_id: int) -> DataFrame:
        """Return new markers: samples that are low, follow a low one, or are first in their hour.

        Hours with no low value are reduced to their first sample before any shuffle. Only samples
        in the remaining hours are sorted.
        """
        day_filter = make_key_filter(
            self._samples.written_by(batch_id), *USER_DAY_KEY, exactly=False
        )
        is_low = f"spo2 < {self.settings.low_spo2}"
        is_current_batch = f"batch = {batch_id}"
        agg_exprs = named(
            ts="min(ts)",
            spo2="min_by(spo2, ts)",
            first_fresh=f"min(ts) FILTER (WHERE {is_current_batch})",
            has_low=f"bool_or({is_low})",
            count="count(1)",
        )
        hourly_df = (
            self._samples.read(day_filter, with_batch=True)
            .groupBy(*USER_HOUR_KEY)
            .agg(*agg_exprs)
        )
        hourly_df = materialize(hourly_df.where("first_fresh IS NOT NULL"))
        first_samples_df = hourly_df.where("NOT has_low AND ts = first_fresh").select(
            *_SPO2_SAMPLES_SCHEMA.names
        )
        (row_count,) = (
            hourly_df.where("has_low").selectExpr("coalesce(sum(count), 0)").first()
        )
        low_hour_samples_df = self._samples.read(
            make_key_filter(hourly_df.where("has_low"), *USER_HOUR_KEY), with_batch=True
        )
        hour_window = f"OVER (PARTITION BY {', '.join(USER_HOUR_KEY)} ORDER BY ts)"
        flag_exprs = named_exprs(
            is_mark=f"{is_low} OR lag({is_low}) {hour_window} IS NOT FALSE",
            is_new=f"{is_current_batch} OR lag({is_current_batch}) {hour_window}",
        )
        return (
            spread(low_hour_samples_df, row_count, *USER_HOUR_KEY)
            .groupBy(*USER_HOUR_KEY, "ts")
            .agg(*named(spo2="min(spo2)", batch="max(batch)"))
            .withColumns(flag_exprs)
            .where("is_mark AND is_new")
            .select(*_SPO2_SAMPLES_SCHEMA.names)
            .unionByName(first_samples_df)
        )

    def _revised(self, new_markers_df: DataFrame) -> DataFrame:
        """Recompute each user's episodes from their earliest new marker and return the changes.

        Episodes that ended before that marker are not read. The others supply their own earlier
        samples from the stored ``levels``.
        """
        user_starts_df = new_markers_df.groupBy("user_id").agg(*named(since="min(ts)"))
        (start_date,) = new_markers_df.selectExpr("min(local_date)").first()
        scan_filters = make_start_date_filter(
            start_date or _OPEN_EPISODE_DATE
        ), make_key_filter(new_markers_df, "user_id")

        def read_affected_rows(table: UpsertTable, end_col: str) -> DataFrame:
            candidates_df = salted_join(
                table.read(*scan_filters), user_starts_df, ["user_id"]
            )
            return candidates_df.where(f"{end_col} IS NULL OR {end_col} >= since").drop(
                "since"
            )

        existing_df = materialize(read_affected_rows(self.table, "recovered_ts"))
        existing_levels_df = existing_df.selectExpr("user_id", "inline(levels)")
        markers_df = read_affected_rows(self._marks, "ts").select(
            *existing_levels_df.columns
        )
        samples_df = materialize(
            get_oxygen_samples(
                markers_df.unionByName(existing_levels_df), self.settings
            )
        )
        date_exprs = named_exprs(
            local_date=f"coalesce(date(recovered_ts), DATE '{_OPEN_EPISODE_DATE}')"
        )
        episodes_df = with_status(
            find_low_oxygen_episodes(samples_df, self.settings), self.now()
        ).withColumns(date_exprs)
        return _build_change_records(compare(existing_df, episodes_df, EPISODE_KEY))


def _build_change_records(diff_df: DataFrame) -> DataFrame:
    """Build upsert and delete records with their notification ``event`` and timer ``deadline``."""
    deadline_expr = f"""
        CASE WHEN new.status = 'pending' THEN {_timer_millis_expr("new.due_ts")}
             WHEN old.status = 'pending' THEN {_NO_DEADLINE} END"""
    needs_delete = "old IS NOT NULL AND old.local_date IS DISTINCT FROM new.local_date"
    return (
        diff_df.where("change <> 'unchanged'")
        .withColumns(named_exprs(deleted="explode(array(false, true))"))
        .where(f"IF(deleted, {needs_delete}, new IS NOT NULL)")
        .withColumns(named_exprs(spell="IF(deleted, old, new)", deadline=deadline_expr))
        .withColumns(
            named_exprs(
                event=f"IF(deleted AND new IS NOT NULL, NULL, {_EVENT_TYPE_EXPR})"
            )
        )
        .select(*EPISODE_KEY, "spell.*", "deleted", "event", "deadline")
    )


def _timer_millis_expr(ts_expr: str) -> str:
    """Return SQL for a wall-clock time in epoch milliseconds, rounded up and clamped for timers."""
    elapsed = f"{ts_expr} - {clock.timestamp_literal(datetime(1970, 1, 1))} + INTERVAL 999 MICROSECONDS"
    return f"least(greatest(({elapsed}) div INTERVAL 1 MILLISECOND, 1), {9 * 10**12})"


def _make_timer_state_func():
    """Return the state function, nested so that it is serialized by value to the executors."""

    def update_timer_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame([key], columns=_TIMER_KEY_SCHEMA.names)
        elif (
            deadline := int(max(pdf.deadline.max() for pdf in pdf_iter))
        ) == _NO_DEADLINE:
            state.remove()
        else:
            state.update((deadline,))
            state.setTimeoutTimestamp(deadline)

    return update_timer_state
