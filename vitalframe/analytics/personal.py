"""Per-user baselines, typical ranges and outlier detection."""

from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, exact, named, evaluate_once
from vitalframe.functions.values import in_range
from vitalframe.operators.moments import Moments, with_trailing_moments
from vitalframe.operators.quantiles import compute_quantiles
from vitalframe.schemas import USER_HOUR_KEY
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers.baselines import HOUR_ORDER

SIGMA_CLIP_THRESHOLD = 3

_Z_SCORE_METRICS = {"hr_z": "avg_hr", "spo2_z": "avg_spo2", "steps_z": "total_steps"}


def find_outlier_hours(
    hourly_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hours where heart rate, SpO2 or steps are outliers against the user's trailing baseline."""
    moments_by_score = {
        score_col: Moments(metric_col, settings.baseline_min_values)
        for score_col, metric_col in _Z_SCORE_METRICS.items()
    }
    moments_df = with_trailing_moments(
        hourly_df,
        "user_id",
        HOUR_ORDER,
        settings.baseline_rows,
        *moments_by_score.values(),
    )
    outlier_count_expr = " + ".join(
        f"IF(abs({score_col}) >= {settings.spike_z}, 1, 0)"
        for score_col in moments_by_score
    )
    z_score_cols = named(
        **{
            score_col: moments.z_score
            for score_col, moments in moments_by_score.items()
        }
    )
    scored_df = moments_df.select(*USER_HOUR_KEY, *z_score_cols).withColumns(
        named_exprs(deviating=evaluate_once(outlier_count_expr))
    )
    return scored_df.filter("deviating > 0")


def compute_weekly_rhythm(hourly_df: DataFrame) -> DataFrame:
    """Aggregate each user's heart rate, steps and sleep by weekday and hour."""
    return hourly_df.groupBy(
        "user_id", *named(weekday="weekday(local_date)"), "local_hour"
    ).agg(
        *named(
            hours="count(1)",
            mean_hr=exact.mean("avg_hr"),
            median_hr="median(avg_hr)",
            mean_steps="avg(total_steps)",
            mean_sleep_mins="avg(sleep_mins)",
        )
    )


def compute_typical_heart_rates(
    readings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 5th, 50th and 95th heart-rate percentiles per user and sleep state."""
    sleep_state_expr = (
        "CASE is_sleep WHEN 1 THEN 'asleep' WHEN 0 THEN 'awake' ELSE 'unknown' END"
    )
    valid_df = readings_df.filter(in_range("heart_rate", settings.heart_rate_range))
    heart_rates_df = valid_df.withColumns(named_exprs(state=sleep_state_expr))
    return compute_quantiles(
        heart_rates_df, ["user_id", "state"], "heart_rate", p05=0.05, p50=0.5, p95=0.95
    )


def compute_sigma_clipped_baselines(
    hourly_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each user's heart-rate mean and standard deviation after iterative sigma clipping.

    Hours at least ``SIGMA_CLIP_THRESHOLD`` standard deviations from the mean are dropped
    repeatedly until no outliers remain. Each user's hours are aggregated into a histogram of
    distinct values, and the loop runs over that array in a single expression, so extra iterations
    need no extra table scans. Every iteration but the last removes at least one bin, so the
    number of bins bounds the number of iterations.
    """
    histograms_df = (
        hourly_df.filter("avg_hr IS NOT NULL")
        .selectExpr("user_id", f"CAST({exact.units('avg_hr')} AS BIGINT) AS level")
        .repartition("user_id")
        .groupBy("user_id", "level")
        .count()
        .groupBy("user_id")
        .agg(*named(hours="sum(count)", bins="collect_list(struct(level, count))"))
        .filter(f"hours >= {settings.baseline_min_values}")
    )

    # Evaluated in integer arithmetic, a level is an inlier if
    # (n * level - total)^2 / n < k^2 * variance_numerator / (n - 1).
    variance_numerator = "(m.n * m.squares - m.total * m.total)"
    scaled_deviation = "(m.n * bin.level - m.total)"
    is_inlier = f"{scaled_deviation} * {scaled_deviation} * (m.n - 1) < {SIGMA_CLIP_THRESHOLD**2} * m.n * {variance_numerator}"
    clipped_bins_expr = _with_histogram_moments(
        "state.bins",
        f"filter(state.bins, bin -> {is_inlier} OR {variance_numerator} = 0)",
    )
    converged_state_expr = f"""
        aggregate(
            bins,
            struct(bins, size(bins) + 1 AS size_before, -1 AS rounds),
            (state, _) -> IF(
                size(state.bins) = state.size_before,
                state,
                struct(
                    {clipped_bins_expr} AS bins, size(state.bins) AS size_before, state.rounds + 1 AS rounds
                )
            )
        )"""

    scale = f"1e{exact.MEASURE_PLACES}"
    variance_expr = f"coalesce(try_divide({variance_numerator}, m.n * (m.n - 1D)), 0)"
    inlier_stats_expr = f"struct(m.n, m.total / (m.n * {scale}) AS mean, sqrt({variance_expr}) / {scale} AS std)"
    return (
        histograms_df.withColumns(
            named_exprs(settled=evaluate_once(converged_state_expr))
        )
        .withColumns(
            named_exprs(kept=_with_histogram_moments("settled.bins", inlier_stats_expr))
        )
        .selectExpr(
            "user_id",
            "hours",
            "kept.n AS kept_hours",
            "settled.rounds",
            "kept.mean AS robust_mean",
            "kept.std AS robust_std",
        )
    )


def _with_histogram_moments(bins_expr: str, result_expr: str) -> str:
    """Wrap ``result_expr`` so it can use a histogram's exact ``m.n``, ``m.total`` and ``m.squares``."""
    decimal_zero = "CAST(0 AS DECIMAL(38, 0))"
    weighted_level = "CAST(entry.count * entry.level AS DECIMAL(19, 0))"
    return f"""
        aggregate(
            {bins_expr},
            struct(0L AS n, {decimal_zero} AS total, {decimal_zero} AS squares),
            (m, entry) -> struct(
                m.n + entry.count AS n,
                m.total + {weighted_level} AS total,
                m.squares + {weighted_level} * entry.level AS squares
            ),
            m -> {result_expr}
        )"""
