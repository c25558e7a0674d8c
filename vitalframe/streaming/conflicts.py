"""Reconcile device reports against samples using a stream-stream interval join."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs
from vitalframe.operators.sizing import spread
from vitalframe.quality import conflicts
from vitalframe.quality.conflicts import (
    IS_SAMPLE_FEED,
    PERIOD_KEY,
    PARTIAL_AGGREGATES_SCHEMA,
)
from vitalframe.schemas import BOOLEAN, LONG, USER_DAY_KEY, build_schema
from vitalframe.sources.batch_tables import (
    AppendTable,
    CompactingAppendTable,
    UpsertTable,
    make_key_filter,
)
from vitalframe.sources.tables import split_by_arrival, read_table_stream
from vitalframe.streaming.chained import ChainedJob
from vitalframe.streaming.live import REPLAY_BATCHES, compute_arrival_cutoffs

# In epoch hours: the latest period on each side of the join, and a bound on the join's watermark.
_PROGRESS_SCHEMA = build_schema(reported=LONG, sampled=LONG, watermark=LONG)

# A batch with more periods than this is a backlog, which would overload the join state.
BACKLOG_PERIODS = 50_000


class LiveReportConflicts(ChainedJob):
    """Maintains a verdict for every report, regardless of arrival order or lateness.

    Reports and hourly sample aggregates are matched by an interval join, which evicts them from
    state once both streams have advanced by ``join_horizon_hours``. A day that starts at or before
    that watermark is closed. Its late rows go through a batch version of the same join, which reads
    only their user and day from the archive. On either path, each report is joined to each matching
    aggregate exactly once.

    A backlog is evaluated against the watermark it produces. Days that would be evicted immediately
    therefore never enter the state, so state size scales with the horizon, not with the backlog.
    """

    input_tables = ("readings", "hourly_feed", "daily_feed")

    @cached_property
    def table(self) -> UpsertTable:
        """The highest report and the sample aggregates for each period."""
        return UpsertTable(
            self.spark, f"{self.folder}/verdicts", PARTIAL_AGGREGATES_SCHEMA, PERIOD_KEY
        )

    @cached_property
    def _archive(self) -> CompactingAppendTable:
        return CompactingAppendTable(
            self.spark, f"{self.folder}/archive", PARTIAL_AGGREGATES_SCHEMA
        )

    @cached_property
    def _progress(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/progress", _PROGRESS_SCHEMA)

    @cached_property
    def _log(self) -> AppendTable:
        """Join input rows (flagged ``to_join``) and partial aggregates that are ready to merge."""
        return AppendTable(
            self.spark,
            f"{self.folder}/log",
            build_schema(PARTIAL_AGGREGATES_SCHEMA, to_join=BOOLEAN),
        )

    def source(
        self, landing_folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Union the three input streams, each read from its table's subfolder once that exists."""
        streams = (
            read_table_stream(
                self.spark, f"{landing_folder}/{{{table}}}", table, files_per_batch
            )
            for table in self.input_tables
        )
        return conflicts.union_feeds(*streams)

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Archive the aggregated batch, log open days for the join, and batch-join closed days."""
        if self._log.has(batch_id):
            return
        self._archive.append(
            batch_id, conflicts.aggregate_by_period(batch_df, batch_id, self.settings)
        )
        incoming_df = self._archive.written_by(batch_id)
        is_open = (
            f"unix_date(local_date) * 24L > {self._advance(incoming_df, batch_id)}"
        )
        closed_days_df = self._archive.read(
            make_key_filter(incoming_df.filter(f"NOT {is_open}"), *USER_DAY_KEY)
        )
        late_matches_df = conflicts.join_reports_to_samples(
            closed_days_df, also=f"{batch_id} IN (delivery, sampled_delivery)"
        )
        partials_df = late_matches_df.unionByName(
            incoming_df.filter(f"NOT {IS_SAMPLE_FEED}")
        )
        on_time_df = incoming_df.filter(is_open).withColumns(
            named_exprs(to_join="true")
        )
        self._log.append(
            batch_id,
            on_time_df.unionByName(
                partials_df.withColumns(named_exprs(to_join="false"))
            ),
        )

    def follow(self) -> DataFrame:
        """Stream all partial aggregates.

        Each report is itself a partial aggregate, so it appears immediately as unmatched.
        """
        log_df = self._log.stream()
        horizon = f"{self.settings.join_horizon_hours} hours"
        joined_df = conflicts.join_reports_to_samples(log_df.filter("to_join"), horizon)
        return joined_df.unionByName(log_df.filter("NOT to_join").drop("to_join"))

    def store(self, emitted_df: DataFrame, batch_id: int) -> None:
        """Merge new partial aggregates into the stored aggregates for their periods."""
        existing_df = self.table.read(make_key_filter(emitted_df, *PERIOD_KEY))
        partials_df = spread(
            emitted_df.unionByName(existing_df), emitted_df.count(), *USER_DAY_KEY
        )
        self.table.upsert(batch_id, conflicts.merge_partial_aggregates(partials_df))

    def result(self) -> DataFrame:
        """Return the reported and sampled heart rates and the verdict per feed, user and period."""
        return conflicts.compute_verdicts(self.table.read(), self.settings)

    def replay(
        self, archives: Mapping[str, DataFrame], num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Replay the three archived tables through a new job, like ``TableStreamingJob.replay``.

        Batches run in arrival order and split the arrival time range of the first non-empty table.
        """
        landing_folder = f"{self.folder}/replayed"
        candidate_cutoffs = (
            compute_arrival_cutoffs(archives[table], num_batches)
            for table in self.input_tables
        )
        cutoffs = next(filter(None, candidate_cutoffs), [])
        batches_by_table = {
            table: split_by_arrival(archives[table], cutoffs)
            for table in self.input_tables
        }
        for batch_index in range(len(cutoffs) + 1):
            for table in self.input_tables:
                batches_by_table[table][batch_index].write.parquet(
                    f"{landing_folder}/{table}/{batch_index}"
                )
            self.catch_up(landing_folder)
        return self.result()

    def _advance(self, incoming_df: DataFrame, batch_id: int) -> int:
        """Record the streams' event-time progress and return the watermark for this batch."""
        previous_progress = (
            self._progress.read([batch_id - 1]).first() if batch_id else (0, 0, 0)
        )
        last_report_hour, last_sample_hour, watermark = previous_progress
        progress_df = incoming_df.selectExpr(
            f"greatest(max(IF({IS_SAMPLE_FEED}, NULL, {clock.HOUR_NUMBER})), {last_report_hour}) AS reported",
            f"greatest(max(IF({IS_SAMPLE_FEED}, {clock.HOUR_NUMBER}, NULL)), {last_sample_hour}) AS sampled",
        )
        candidate_watermark = (
            f"least(reported, sampled) - {self.settings.join_horizon_hours}"
        )
        watermark_exprs = named_exprs(
            watermark=f"greatest({candidate_watermark}, {watermark})"
        )
        self._progress.append(batch_id, progress_df.withColumns(watermark_exprs))
        is_backlog = incoming_df.count() > BACKLOG_PERIODS
        return (
            self._progress.read([batch_id]).first().watermark
            if is_backlog
            else watermark
        )
