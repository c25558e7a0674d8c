"""Reconciliation of hourly and daily device reports against the same user's samples.

Samples are pre-aggregated by hour and reports are deduplicated to one per period, so each user has
at most a few dozen rows per day regardless of input volume. A *partial aggregate* pairs a report
with some of its period's sample totals. The totals are additive, so a verdict is computed from the
sum of a report's partial aggregates, regardless of when they arrive.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import clock, named_exprs, exact, named
from vitalframe.functions.values import clamp
from vitalframe.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    USER_DAY_KEY,
    USER_HOUR_KEY,
    build_schema,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers.cleaning import with_calendar_columns

PERIOD_KEY = ("feed", *USER_HOUR_KEY)
IS_SAMPLE_FEED = "feed = 'samples'"

# A redelivered report repeats its partial aggregates; ``delivery`` distinguishes it from the original.
_REPORT = (*PERIOD_KEY, "report_id", "delivery", "reported_hr")
_TOTAL_COLUMNS = ("samples", "hr_units", "hr_values")
PARTIAL_AGGREGATES_SCHEMA = build_schema(
    feed=STRING,
    user_id=STRING,
    local_date=DATE,
    local_hour=INT,
    report_id=LONG,
    delivery=LONG,
    reported_hr=DOUBLE,
    samples=LONG,
    hr_units=DOUBLE,
    hr_values=LONG,
)

# The start of a row's period as an event time free of time zone shifts, as watermarks require.
_EVENT_TIME_EXPR = f"timestamp_seconds({clock.HOUR_NUMBER} * 3600)"
_PERIOD_JOIN_CONDITION = """
    user_id = sampled_user AND local_date = sampled_date
    AND sampled_at >= starts_at AND sampled_at <= starts_at + INTERVAL 23 HOURS
    AND (feed = 'daily' OR local_hour = sampled_hour)
"""


def union_feeds(
    readings: DataFrame, hourly_reports: DataFrame, daily_reports: DataFrame
) -> DataFrame:
    """Union the heart rates of three batch or streaming feeds. Daily periods start at hour 0."""
    samples = with_calendar_columns(readings)
    feeds = (
        hourly_reports.selectExpr(
            "'hourly' AS feed", *USER_HOUR_KEY, "report_id", "avg_hr AS heart_rate"
        ),
        daily_reports.selectExpr("'daily'", *USER_DAY_KEY, "0", "report_id", "avg_hr"),
        samples.selectExpr("'samples'", *USER_HOUR_KEY, "bigint(NULL)", "heart_rate"),
    )
    return reduce(DataFrame.union, feeds)


def aggregate_by_period(
    feed_df: DataFrame, delivery_id: int = 0, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate ``union_feeds`` output to hourly sample totals and each period's highest-ID report."""
    sample_hr_expr = (
        f"IF({IS_SAMPLE_FEED}, {clamp('heart_rate', settings.heart_rate_range)}, NULL)"
    )
    return feed_df.groupBy(*PERIOD_KEY).agg(
        *named(
            report_id="max(report_id)",
            delivery=f"{delivery_id}L",
            reported_hr="max_by(heart_rate, report_id)",
            samples=f"count_if({IS_SAMPLE_FEED})",
            hr_units=f"coalesce(sum({exact.units(sample_hr_expr, settings.sensor_places)}), 0)",
            hr_values=f"count({sample_hr_expr})",
        )
    )


def join_reports_to_samples(
    periods: DataFrame, watermark_delay: str | None = None, also: str = "true"
) -> DataFrame:
    """Interval-join reports to the hourly sample totals they cover, returning partial aggregates.

    ``periods`` is the output of ``aggregate_by_period``. For streams, ``watermark_delay`` applies
    to both sides. ``also`` is an extra join condition, which may reference ``sampled_delivery``.
    """
    reports = periods.filter(f"NOT {IS_SAMPLE_FEED}").select(
        *_REPORT, *named(starts_at=_EVENT_TIME_EXPR)
    )
    sample_totals = periods.filter(IS_SAMPLE_FEED).select(
        *named(
            sampled_user="user_id", sampled_date="local_date", sampled_hour="local_hour"
        ),
        *named(sampled_at=_EVENT_TIME_EXPR, sampled_delivery="delivery"),
        *_TOTAL_COLUMNS,
    )
    if watermark_delay:
        reports = reports.withWatermark("starts_at", watermark_delay)
        sample_totals = sample_totals.withWatermark("sampled_at", watermark_delay)
    return reports.join(
        sample_totals, F.expr(f"{_PERIOD_JOIN_CONDITION} AND {also}")
    ).select(*PARTIAL_AGGREGATES_SCHEMA.names)


def merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Sum the partial aggregates per report, and keep the highest-ID report for each period."""
    report_totals = partial_aggregates.groupBy(*_REPORT).agg(
        *named(**{name: f"sum({name})" for name in _TOTAL_COLUMNS})
    )
    latest_expr = f"max(struct({', '.join(name for name in PARTIAL_AGGREGATES_SCHEMA.names if name not in PERIOD_KEY)}))"
    return (
        report_totals.groupBy(*PERIOD_KEY)
        .agg(*named(newest=latest_expr))
        .select(*PERIOD_KEY, "newest.*")
    )


def compute_verdicts(
    period_totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each period's reported and sampled heart rates, with a reconciliation status.

    ``period_totals`` is the output of ``merge_partial_aggregates``.
    """
    mean_expr = (
        f"bround(try_divide(hr_units, hr_values * 1e{settings.sensor_places}), 1)"
    )
    diff_expr = f"abs({exact.units('reported_hr')} - {exact.units('sampled_hr')})"
    status_expr = f"""
        CASE WHEN samples = 0 THEN 'unmatched'
             WHEN {diff_expr} IS NULL THEN 'unknown'
             WHEN {diff_expr} > {exact.units(str(settings.conflict_hr))} THEN 'conflict'
             ELSE 'agreed' END"""
    output_columns = (
        "feed",
        "user_id",
        "period_start",
        "report_id",
        "reported_hr",
        "samples",
        "sampled_hr",
    )
    comparison_df = period_totals.withColumns(
        named_exprs(period_start=clock.HOUR_START, sampled_hr=mean_expr)
    )
    return comparison_df.select(*output_columns, *named(status=status_expr))


def reconcile_reports(
    readings: DataFrame,
    hourly_reports: DataFrame,
    daily_reports: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the verdict for the highest-ID report per feed, user and period, in a single batch."""
    periods = aggregate_by_period(
        union_feeds(readings, hourly_reports, daily_reports), settings=settings
    )
    reports = periods.filter(f"NOT {IS_SAMPLE_FEED}")
    return compute_verdicts(
        merge_partial_aggregates(join_reports_to_samples(periods).unionByName(reports)),
        settings,
    )
