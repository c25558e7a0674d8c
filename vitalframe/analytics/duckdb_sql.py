"""Reference DuckDB SQL for the analyses, used by the tests to validate the Spark jobs."""

from vitalframe.alerts.duckdb_sql import trailing_slopes
from vitalframe.tiers.duckdb_sql import (
    DAYS,
    HOURS,
    READINGS,
    WEEK_WINDOW,
    clamped,
    running_count_sql,
    round_half_even_sql,
    to_hundredths_sql,
    rounded_mean_sql,
    with_baselines_sql,
    z_score,
)

SLEEP_SESSIONS = f"""
WITH moments AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS starts
    FROM (SELECT DISTINCT user_id, ts FROM readings WHERE is_sleep = 1)
), sessions AS (
    SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS span
    FROM (SELECT *, {running_count_sql("starts")} AS n FROM moments)
    GROUP BY user_id, n
)
SELECT user_id, start_ts, end_ts, samples, {round_half_even_sql("span", "3600000000", 2)} AS span_hrs,
       end_ts::DATE AS wake_date,
       row_number() OVER (PARTITION BY user_id, end_ts::DATE ORDER BY span DESC, start_ts) = 1
           AS is_main
FROM sessions
"""

RESTING_HR = f"""
WITH nights AS (
    SELECT user_id, (ts + INTERVAL 12 HOURS)::DATE AS local_date, count(*) AS samples,
           {rounded_mean_sql("heart_rate", 1)} AS resting_hr
    FROM ({READINGS})
    WHERE is_sleep = 1 AND heart_rate BETWEEN 30 AND 220
    GROUP BY 1, 2
    HAVING count(*) >= 30
)
SELECT user_id, local_date AS night_date, samples, resting_hr,
       coalesce({round_half_even_sql("rise", "run", 3)}, 0) AS trend_slope, (rise >= run) IS TRUE AS rising
FROM nights
LEFT JOIN ({trailing_slopes("nights", "resting_hr")}) USING (user_id, local_date)
"""

OXYGEN_DIPS = f"""
WITH samples AS (
    SELECT user_id, ts, min(spo2) AS spo2 FROM ({READINGS})
    WHERE spo2 BETWEEN 70 AND 100
    GROUP BY user_id, ts
), lows AS (
    SELECT *, lag(spo2) OVER w >= 93 OR ts > lag(ts) OVER w + INTERVAL 5 MINUTES AS starts
    FROM samples
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY spo2 < 93
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples, min(spo2) AS min_spo2,
       IF(min(spo2) < 90, 'critical', 'warning') AS severity
FROM (SELECT *, {running_count_sql("starts")} AS n FROM lows)
GROUP BY user_id, n
"""

SPIKES_IN_CONTEXT = f"""
WITH minutes AS (
    SELECT user_id, date_trunc('minute', ts) AS minute_ts,
           max(heart_rate) FILTER (heart_rate BETWEEN 30 AND 220) AS peak_hr,
           max(steps) FILTER (steps BETWEEN 0 AND 300) AS steps,
           bool_or(is_sleep = 1) IS TRUE AS asleep
    FROM ({READINGS})
    GROUP BY ALL
)
SELECT user_id, minute_ts, peak_hr, coalesce(sum(steps) OVER w, 0)::BIGINT AS recent_steps,
       count(*) FILTER (peak_hr >= 150) OVER w AS recent_high_minutes, asleep
FROM minutes
WINDOW w AS (PARTITION BY user_id ORDER BY minute_ts RANGE INTERVAL 10 MINUTES PRECEDING)
QUALIFY peak_hr >= 150
"""

DEVIATING_HOURS = f"""
SELECT *, len([z FOR z IN [hr_z, spo2_z, steps_z] IF abs(z) >= 3])::INT AS deviating
FROM (
    SELECT user_id, local_date, local_hour, {z_score("avg_hr")} AS hr_z,
           {z_score("avg_spo2")} AS spo2_z, {z_score("total_steps")} AS steps_z
    FROM ({HOURS})
    WINDOW {WEEK_WINDOW}
)
WHERE deviating > 0
"""

WEEKLY_RHYTHM = f"""
SELECT user_id, (isodow(local_date) - 1)::INT AS weekday, local_hour, count(*) AS hours,
       avg(avg_hr) AS mean_hr, median(avg_hr) AS median_hr, avg(total_steps) AS mean_steps,
       avg(sleep_mins) AS mean_sleep_mins
FROM ({HOURS})
GROUP BY ALL
"""

SIGMA_CLIPPED_BASELINES = f"""
WITH RECURSIVE steps AS (
    SELECT user_id, count(*) AS hours, 0 AS rounds, list({to_hundredths_sql("avg_hr")}) AS kept
    FROM ({HOURS})
    WHERE avg_hr IS NOT NULL
    GROUP BY user_id
    HAVING count(*) >= 24
    UNION ALL
    SELECT user_id, hours, rounds + 1,
           [x FOR x IN kept IF (n * x - s) * (n * x - s) * (n - 1) < 9 * n * (n * q - s * s)]
               AS rest
    FROM (
        SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q
        FROM steps
    )
    WHERE len(rest) BETWEEN 1 AND n - 1
)
SELECT user_id, hours, len(kept) AS kept_hours, rounds, list_avg(kept) / 100 AS robust_mean,
       list_stddev_samp(kept) / 100 AS robust_std
FROM steps
QUALIFY rounds = max(rounds) OVER (PARTITION BY user_id)
"""

COHORT_WEEKS = f"""
SELECT cohort, week_start, count(DISTINCT user_id) AS users, count(*) AS user_days,
       avg(avg_hr) AS mean_hr, median(total_steps) AS median_steps,
       count(*) FILTER (total_steps >= 8000) AS goal_days,
       count(*) FILTER (sleep_mins < 360) AS short_sleep_days,
       count(*) FILTER (min_spo2 < 93) AS low_spo2_days
FROM (
    SELECT days.*, coalesce(wearers.cohort, 'unknown') AS cohort,
           date_trunc('week', local_date)::DATE AS week_start
    FROM ({DAYS}) AS days
    LEFT JOIN wearers USING (user_id)
)
GROUP BY CUBE (cohort, week_start)
"""

BASELINE_COMPARISON = f"""
WITH scored AS (
    SELECT user_id, abs({z_score("avg_hr")}) >= 3 AS personal,
           abs({z_score("avg_hr", "everyone")}) >= 3 AS population
    FROM ({HOURS})
    WINDOW {WEEK_WINDOW}, everyone AS ()
)
SELECT coalesce(wearers.cohort, 'unknown') AS cohort, count(DISTINCT user_id) AS users,
       count(*) AS hours, count(*) FILTER (personal AND NOT population) AS personal_only,
       count(*) FILTER (population AND NOT personal) AS population_only,
       count(*) FILTER (personal AND population) AS flagged_by_both
FROM scored
LEFT JOIN wearers USING (user_id)
WHERE personal IS NOT NULL
GROUP BY 1
"""

SPIKE_RULE_SCORES = f"""
WITH cases AS (
    SELECT coalesce(wearers.cohort, 'unknown') AS cohort, is_anomaly = 1 AS episode, max_hr, hr_z
    FROM hour_labels
    JOIN ({with_baselines_sql(HOURS)}) USING (user_id, local_date, local_hour)
    LEFT JOIN wearers USING (user_id)
    WHERE is_anomaly IN (0, 1)
)""" + " UNION ALL ".join(
    f"""
SELECT '{rule}' AS rule, cohort,
       count(*) FILTER (({condition}) IS TRUE AND episode) AS true_alarms,
       count(*) FILTER (({condition}) IS TRUE AND NOT episode) AS false_alarms,
       count(*) FILTER (({condition}) IS NOT TRUE AND episode) AS missed,
       count(*) FILTER (({condition}) IS NOT TRUE AND NOT episode) AS true_quiet,
       true_alarms / nullif(true_alarms + false_alarms, 0) AS alert_precision,
       true_alarms / nullif(true_alarms + missed, 0) AS alert_recall
FROM cases
GROUP BY ROLLUP (cohort)
"""
    for rule, condition in (
        ("hr_max", "max_hr >= 150"),
        ("hr_z", "abs(hr_z) >= 3"),
        ("hr_spike", "max_hr >= 150 OR abs(hr_z) >= 3"),
    )
)

TYPICAL_HEART_RATES = f"""
SELECT user_id, coalesce(['awake', 'asleep'][is_sleep + 1], 'unknown') AS state,
       count(*) AS value_count, quantile_disc(heart_rate, 0.05) AS p05,
       quantile_disc(heart_rate, 0.5) AS p50, quantile_disc(heart_rate, 0.95) AS p95
FROM ({READINGS})
WHERE heart_rate BETWEEN 30 AND 220
GROUP BY ALL
"""

NORMAL_RANGES = f"""
SELECT metric, hour(ts)::INT AS local_hour, count(*) AS value_count,
       quantile_disc(value, 0.01) AS p01, quantile_disc(value, 0.05) AS p05,
       quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.95) AS p95,
       quantile_disc(value, 0.99) AS p99
FROM (
    SELECT 'heart_rate' AS metric, ts, heart_rate AS value FROM ({READINGS})
    WHERE heart_rate BETWEEN 30 AND 220
    UNION ALL SELECT 'spo2', ts, spo2 FROM ({READINGS}) WHERE spo2 BETWEEN 70 AND 100
)
GROUP BY ALL
"""

AS_OF_REPORTS = f"""
WITH known AS (
    SELECT moments.user_id, ts, report_id, local_date AS report_date,
           IF(isnan(avg_hr), NULL, avg_hr) AS report_avg_hr,
           IF(isnan(avg_spo2), NULL, avg_spo2) AS report_avg_spo2
    FROM (SELECT DISTINCT user_id, received_at AS ts FROM daily_feed) moments
    JOIN daily_feed ON daily_feed.user_id = moments.user_id AND received_at <= ts
    QUALIFY row_number() OVER (
        PARTITION BY moments.user_id, ts ORDER BY local_date DESC, report_id DESC
    ) = 1
)
SELECT r.user_id, r.ts, heart_rate, spo2, report_id, report_date, report_avg_hr, report_avg_spo2
FROM ({READINGS}) r
ASOF LEFT JOIN known ON r.user_id = known.user_id AND r.ts >= known.ts
"""

# The weights overflow if the history is longer than about 1,000 days.
DECAYED_BASELINES = f"""
WITH weighted AS (
    SELECT user_id, ts, {clamped("heart_rate", 30, 220)} AS heart_rate,
           pow(2, (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY user_id)) / 864e8) AS weight
    FROM ({READINGS})
)
SELECT user_id, ts, heart_rate, count(heart_rate) OVER past AS values_seen,
       CASE WHEN values_seen >= 24 THEN sum(weight * heart_rate) OVER past
           / sum(weight) FILTER (heart_rate IS NOT NULL) OVER past END AS hr_baseline
FROM weighted
WINDOW past AS (PARTITION BY user_id ORDER BY ts)
"""
