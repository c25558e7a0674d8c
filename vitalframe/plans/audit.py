"""Audit stored tiers against the raw readings to find missing or stale days."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named
from vitalframe.functions.digests import checksums_match
from vitalframe.plans.processing import Tiers
from vitalframe.schemas import DOUBLE, SAMPLES_SCHEMA, USER_DAY_KEY
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.batch_tables import KEY_SIZE_EXPR, MAX_BROADCAST_KEY_BYTES
from vitalframe.sources.datasets import Dataset, store
from vitalframe.sources.folders import materialize, create_work_folder
from vitalframe.tiers.cleaning import clean
from vitalframe.tiers.rollups import daily_tier, build_hourly_tier

TOLERANCE = 1e-9

_STATUS = "CASE WHEN stored_rows = 0 THEN 'missing' WHEN paired THEN 'current' ELSE 'stale' END"
_NEEDS_ROW_COMPARISON = "stored_rows = expected_rows AND NOT paired"


def audit_tiers(
    readings: DataFrame, tiers: Tiers, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stored and expected row counts and a status per tier and user-day in ``readings``.

    A day is ``missing`` if it has no stored rows, ``current`` if they match the rows recomputed
    from the readings, and ``stale`` otherwise. A missing or partially written tier is treated as
    empty. The stored tiers are not modified.
    """
    folder = create_work_folder(readings.sparkSession, "audit")
    minute = store(clean(readings, settings), f"{folder}/minute")
    hourly = store(build_hourly_tier(minute, settings), f"{folder}/hourly")
    expected = {"minute": minute, "hourly": hourly, "daily": daily_tier(hourly)}
    audits = [
        _compare_days(tier, expected[name]).selectExpr(f"'{name}' AS tier", "*")
        for name, tier in tiers._asdict().items()
    ]
    return reduce(DataFrame.unionByName, audits)


def _compare_days(tier: Dataset, expected: DataFrame) -> DataFrame:
    """Compare user-days by row count and checksum, shuffling rows only for inconclusive days."""
    columns = tier.schema.names
    df = expected.selectExpr(*columns, "false AS is_stored")
    if tier.is_complete():
        df = df.union(tier.read().selectExpr(*columns, "true AS is_stored"))
    aggregates = named(
        stored_rows="count_if(is_stored)",
        expected_rows="count_if(NOT is_stored)",
        paired=checksums_match(columns, "IF(is_stored, 1, -1)"),
    )
    days = materialize(
        df.groupBy(*USER_DAY_KEY).agg(*aggregates).filter("expected_rows > 0")
    )
    (key_bytes,) = (
        days.filter(_NEEDS_ROW_COMPARISON)
        .selectExpr(f"sum(coalesce({KEY_SIZE_EXPR}, 1))")
        .first()
    )
    if key_bytes:
        inconclusive_keys = days.filter(_NEEDS_ROW_COMPARISON).selectExpr(
            "user_id AS _user", "local_date AS _date"
        )
        keys = (
            F.broadcast(inconclusive_keys)
            if key_bytes <= MAX_BROADCAST_KEY_BYTES
            else inconclusive_keys
        )
        inconclusive_df = df.join(
            keys, F.expr("user_id <=> _user AND local_date <=> _date"), "semi"
        )
        days = days.filter(f"NOT ({_NEEDS_ROW_COMPARISON})").unionByName(
            _match_rows(tier, inconclusive_df)
        )
    return days.select(
        *USER_DAY_KEY, "stored_rows", "expected_rows", *named(status=_STATUS)
    )


def _match_rows(tier: Dataset, df: DataFrame) -> DataFrame:
    """Match stored and expected rows by grouping on their values, so a day need not fit in a task.

    Minute rows have no unique key, so the grouping also includes their sensor values, rounded to
    a precision coarser than the tolerance.
    """
    double_cols = [field.name for field in tier.schema if field.dataType == DOUBLE]
    rounded_exprs = {
        f"{name}_cell": f"rint({name} * 1e8)"
        for name in double_cols
        if name in SAMPLES_SCHEMA.names
    }
    within_tolerance = " AND ".join(map(_all_close_expr, double_cols))
    all_matched = "bool_and(stored = expected AND alike)"
    return (
        df.groupBy(
            *(name for name in tier.schema.names if name not in double_cols),
            *named(**rounded_exprs),
        )
        .agg(
            *named(
                stored="count_if(is_stored)",
                expected="count_if(NOT is_stored)",
                alike=within_tolerance,
            )
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            *named(
                stored_rows="sum(stored)",
                expected_rows="sum(expected)",
                paired=all_matched,
            )
        )
    )


def _all_close_expr(value: str) -> str:
    within_tolerance = f"max({value}) - min({value}) <= {TOLERANCE}"
    return f"(count({value}) = 0 OR count({value}) = count(1) AND {within_tolerance})"
