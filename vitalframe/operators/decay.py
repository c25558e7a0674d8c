"""Exponentially weighted moving averages with time-based decay, computed by a prefix scan.

Only weight ratios matter, so each value gets a fixed weight of 2 ** (time / half-life) and the
mean is the ratio of two cumulative sums. These weights would overflow after 1,023 half-lives, so
time is measured from the start of a fixed-length interval called an *era*. The scan state holds an
era and its two sums. States are merged by rescaling the older one to the newer one's era. This is
associative, so the same scan works on rows within a block and on a long series' block aggregates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, named
from vitalframe.operators.time_blocks import IS_BOUNDARY_BLOCK, TimeBlocks

# After a full era, a value's relative weight is far below double precision.
HALF_LIVES_PER_ERA = 256


def with_decayed_mean(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    half_life: timedelta,
    *,
    block_rows: int | None = None,
) -> DataFrame:
    """Add ``values_seen`` and ``decayed_mean`` over a key's non-null values up to each row's time.

    Rows with the same timestamp are all included and get the same result. Rows with a null value
    carry the mean forward across gaps of any length. The mean is null before the first non-null
    value. ``time_col`` must not contain nulls.
    """
    half_life_us = half_life // timedelta(microseconds=1)
    if half_life_us < 1:
        raise ValueError(f"the half-life must be positive, not {half_life}")
    time_us = clock.to_micros(time_col)
    era_us = f"{HALF_LIVES_PER_ERA * half_life_us}L"
    weight = (
        f"IF({value_col} IS NULL, NULL, pow(2, {time_us} % {era_us} / {half_life_us}D))"
    )

    def with_weights(blocks_df: DataFrame, condition: str = "true") -> DataFrame:
        weight_cols = named_exprs(
            _era=f"{time_us} DIV {era_us}", _weight=f"IF({condition}, {weight}, NULL)"
        )
        sum_cols = named_exprs(
            _total=f"_weight * {value_col}", _count="bigint(_weight IS NOT NULL)"
        )
        return blocks_df.withColumns(weight_cols).withColumns(sum_cols)

    blocks = TimeBlocks.of(df, key, time_col, block_rows)
    block_totals_df = (
        with_weights(blocks.place(df.select(key, time_col, value_col), only_long=True))
        .groupBy(key, "_block", "_era")
        .agg(*named(_weight="sum(_weight)", _total="sum(_total)", _count="sum(_count)"))
    )
    carry_df = (
        _prefix_scan(block_totals_df.repartition(key), [key], "_block")
        .groupBy(key, "_block")
        .agg(*named(_carry="max_by(struct(_state, _seen), _era)"))
    )
    partitioned_df = blocks.place(df).repartition(*blocks.partition)
    local_df = _prefix_scan(
        with_weights(partitioned_df, condition=f"NOT {IS_BOUNDARY_BLOCK}"),
        blocks.partition,
        time_col,
    )
    merged_state = named_exprs(
        _state=f"coalesce({_merge('_carry._state', '_state')}, _carry._state)"
    )
    result_cols = named(
        values_seen="_seen + coalesce(_carry._seen, 0)",
        decayed_mean="_state.total / _state.weight",
    )
    return (
        blocks.with_carry(local_df, carry_df)
        .withColumns(merged_state)
        .select(*df.columns, *result_cols)
    )


def _prefix_scan(df: DataFrame, partition_cols: Sequence[str], order: str) -> DataFrame:
    """Add the cumulative ``_state`` and value count ``_seen``. All windows share one sort."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}"
    era_window = f"OVER ({partition_by}, _era ORDER BY {order})"
    prior_eras_window = f"OVER ({partition_by} ORDER BY _era RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_window = f"OVER ({partition_by} ORDER BY _era, {order})"
    era_state = "IF(_weight IS NULL, NULL, struct(_era AS era, _weight AS weight, _total AS total))"
    return (
        df.withColumns(
            named_exprs(
                _weight=f"sum(_weight) {era_window}", _total=f"sum(_total) {era_window}"
            )
        )
        .withColumns(named_exprs(_own=era_state))
        .withColumns(named_exprs(_earlier=f"max(_own) {prior_eras_window}"))
        .withColumns(
            named_exprs(
                _state=f"last({_merge('_earlier', '_own')}) IGNORE NULLS {running_window}",
                _seen=f"sum(_count) {running_window}",
            )
        )
    )


def _merge(older: str, newer: str) -> str:
    """Return SQL that merges two scan states, evaluating to null if the newer state is null."""
    decay_factor = f"pow(2, ({older}.era - {newer}.era) * {HALF_LIVES_PER_ERA})"
    weight, total = (
        f"{newer}.{name} + coalesce({older}.{name} * {decay_factor}, 0) AS {name}"
        for name in ("weight", "total")
    )
    return f"IF({newer} IS NULL, NULL, struct({newer}.era AS era, {weight}, {total}))"
