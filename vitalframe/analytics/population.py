"""Population-level metrics: cohort reports, normal ranges, active users and heavy hitters."""

from pyspark.sql import DataFrame

from vitalframe.functions import clock, named_exprs, exact, named
from vitalframe.functions.values import null_if_out_of_range
from vitalframe.operators.moments import Moments, with_overall_moments
from vitalframe.operators.quantiles import (
    median,
    compute_quantiles,
    with_cumulative_counts,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers.baselines import with_baselines

STEP_GOAL = 8000
ACTIVITY_WINDOW_DAYS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}

# 2^14 buckets give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# Tracking this many ids keeps the frequent-items sketch's error below 0.05% of all rows.
_MAX_TRACKED_ACCOUNTS = 6000
_SKETCH_MERGE_GROUPS = 256


def with_cohort(df: DataFrame, wearers_df: DataFrame) -> DataFrame:
    """Add each user's ``cohort``, defaulting to ``unknown`` if it is missing or null."""
    joined_df = df.join(wearers_df.select("user_id", "cohort"), "user_id", "left")
    return joined_df.withColumns(named_exprs(cohort="coalesce(cohort, 'unknown')"))


def aggregate_cohort_weeks(
    daily_df: DataFrame, wearers_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate heart rate, activity, sleep and low SpO2 by cohort and week, with totals.

    A null grouping column marks a total row. All metrics are made additive first, so one pass
    computes every grouping set: a user is counted only on their first day, per week or overall,
    and the median is computed from a histogram of step counts.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY local_date)"
    with_week_df = daily_df.withColumns(named_exprs(week_start=clock.WEEK_START))
    lagged_df = with_week_df.withColumns(
        named_exprs(week_before=f"lag(week_start) {user_window}")
    )
    agg_exprs = {
        "count": "count(1)",
        "new_users": "count_if(week_before IS NULL)",
        "week_users": "count_if(week_before IS DISTINCT FROM week_start)",
        "hr_units": f"sum({exact.units('avg_hr')})",
        "hr_days": "count(avg_hr)",
        "goal_days": f"count_if(total_steps >= {STEP_GOAL})",
        "short_sleep_days": f"count_if(sleep_mins < {settings.short_sleep_hrs} * 60)",
        "low_spo2_days": f"count_if(min_spo2 < {settings.low_spo2})",
    }
    group_cols = ["cohort", "week_start"]
    grouping_sets = [
        [*cols, "total_steps"] for cols in (group_cols, ["cohort"], ["week_start"], [])
    ]
    histogram_df = (
        with_cohort(lagged_df, wearers_df)
        .groupBy(*group_cols, "total_steps")
        .agg(*named(**agg_exprs))
        .groupingSets(grouping_sets, *group_cols, "total_steps")
        .agg(*named(**{name: f"sum({name})" for name in agg_exprs}))
    )
    zero_total_df = daily_df.sparkSession.range(1).select(
        *named(**dict.fromkeys(agg_exprs, "0"))
    )
    histogram_df = histogram_df.unionByName(zero_total_df, allowMissingColumns=True)
    return (
        with_cumulative_counts(histogram_df, group_cols, "total_steps")
        .groupBy(*group_cols)
        .agg(
            *named(
                users="sum(IF(week_start IS NULL, new_users, week_users))",
                user_days="sum(count)",
                mean_hr=f"try_divide(sum(hr_units), sum(hr_days) * 1e{exact.MEASURE_PLACES})",
                median_steps=median("total_steps"),
                goal_days="sum(goal_days)",
                short_sleep_days="sum(short_sleep_days)",
                low_spo2_days="sum(low_spo2_days)",
            )
        )
    )


def compare_baselines(
    hourly_df: DataFrame, wearers_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count hours per cohort flagged by the personal baseline, the population baseline or both."""
    population_moments = Moments("avg_hr", settings.baseline_min_values)
    scored_df = with_overall_moments(
        with_baselines(hourly_df, settings), hourly_df, population_moments
    )
    count_exprs = {
        "hours": "count(personal)",
        "personal_only": "count_if(personal AND NOT population)",
        "population_only": "count_if(population AND NOT personal)",
        "flagged_by_both": "count_if(personal AND population)",
    }
    user_counts_df = (
        scored_df.selectExpr(
            "user_id",
            f"abs(hr_z) >= {settings.spike_z} AS personal",
            f"(abs({population_moments.z_score}) >= {settings.spike_z}) IS TRUE AS population",
        )
        .groupBy("user_id")
        .agg(*named(**count_exprs))
        .filter("hours > 0")
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    return (
        with_cohort(user_counts_df, wearers_df)
        .groupBy("cohort")
        .agg(*named(users="count(1)", **sum_exprs))
    )


def compute_normal_ranges(
    readings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute population percentiles of in-range heart rate and SpO2 by hour of day."""
    heart_rate_expr = null_if_out_of_range("heart_rate", settings.heart_rate_range)
    spo2_expr = null_if_out_of_range("spo2", settings.spo2_range)
    values_df = readings_df.selectExpr(
        "hour(ts) AS local_hour",
        f"stack(2, 'heart_rate', {heart_rate_expr}, 'spo2', {spo2_expr}) AS (metric, value)",
    ).filter("value IS NOT NULL")
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return compute_quantiles(values_df, ["metric", "local_hour"], "value", **quantiles)


def estimate_active_users(activity_df: DataFrame) -> DataFrame:
    """Estimate distinct users over the 1-, 7- and 30-day windows ending on each active date.

    ``activity_df`` must have ``user_id`` and ``local_date``. It is aggregated into one HyperLogLog
    sketch per date before any shuffle, and longer windows are unions of those sketches.
    """
    sketches_df = activity_df.groupBy("local_date").agg(
        *named(sketch=f"hll_sketch_agg(xxhash64(user_id), {_HLL_PRECISION})")
    )
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    }
    return (
        sketches_df.selectExpr(
            "*",
            f"explode(sequence(0, {max(ACTIVITY_WINDOW_DAYS.values()) - 1})) AS age",
        )
        .groupBy(*named(local_date="date_add(local_date, age)"))
        .agg(*named(active="min(age) = 0", **estimate_exprs))
        .filter("active")
        .drop("active")
    )


def find_heavy_hitters(
    readings_df: DataFrame, min_share: float = 0.01, margin: float = 0.001
) -> DataFrame:
    """Find accounts with at least ``min_share`` of all readings, without shuffling by user id.

    Counts come from frequent-items sketches, merged in two stages so that no single task has to
    merge a sketch from every input split. Accounts up to ``margin`` below ``min_share`` are also
    returned, to allow for the sketch's error.
    """
    if not 0.001 <= margin < min_share:
        raise ValueError("the margin must be at least 0.001 and less than the share")
    threshold = min_share - margin
    merged_sketch_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ACCOUNTS})"
    return (
        readings_df.selectExpr(
            "user_id", f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merger"
        )
        .groupBy("merger")
        .agg(
            *named(
                sketch=f"approx_top_k_accumulate(user_id, {_MAX_TRACKED_ACCOUNTS})",
                n="count(1)",
            )
        )
        # Group by a constant: a global aggregate would fail in any task that receives no sketch.
        .groupBy(*named(everyone="true"))
        .agg(*named(sketch=merged_sketch_expr, total_rows="sum(n)"))
        .selectExpr(
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_ACCOUNTS}))",
        )
        .filter(f"count >= {threshold}D * total_rows")
        .selectExpr("item AS user_id", "count AS estimated_rows", "total_rows")
    )
