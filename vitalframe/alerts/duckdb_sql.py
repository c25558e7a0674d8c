"""Reference DuckDB SQL for the alerts, used by the tests to validate the Spark jobs."""

from vitalframe.tiers.duckdb_sql import (
    DAYS,
    HOURS,
    MOVING_AVERAGES,
    READINGS,
    clamped,
    round_half_even_sql,
    to_hundredths_sql,
    with_baselines_sql,
)

PRIORITY_ORDER = """
    severity = 'critical' DESC, local_date,
    list_position(
        ['hr_spike', 'low_spo2', 'low_activity', 'sleep_reduction', 'rhr_rising_trend'], type
    ),
    user_id, local_hour
"""
ALERT_COLUMNS = (
    "user_id, type, severity, local_date, local_hour, value, hr_z, trend_slope"
)


def format_decimal(value: str, places: int, sign: str = "") -> str:
    """Return a SQL expression that formats an already rounded number as a string."""
    return f"printf('%{sign}.{places}f', {value})"


def slopes(points_sql: str, group_by: str) -> str:
    """Build a query for the least-squares slope ``rise / run`` of each group.

    ``points_sql`` must provide the columns ``day`` and ``y``.
    """
    return f"""
SELECT {group_by}, count(*) AS points, count(*) * sum(x * h) - sum(x) * sum(h) AS rise,
       100 * (count(*) * sum(x * x) - sum(x) * sum(x)) AS run
FROM (
    SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY day) AS x, {to_hundredths_sql("y")} AS h
    FROM ({points_sql})
    WHERE y IS NOT NULL
)
GROUP BY {group_by}
HAVING count(*) >= 2
"""


def latest_slopes(table: str, column: str, num_rows: int) -> str:
    """Build a query for the slope of ``column`` over each user's latest ``num_rows`` rows."""
    points_sql = f"""
        SELECT user_id, local_date AS day, {column} AS y FROM {table}
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY local_date DESC) <= {num_rows}"""
    return slopes(points_sql, "user_id")


def trailing_slopes(table: str, column: str) -> str:
    """Build a query for the slope of ``column`` over a trailing seven-row window per user."""
    points_sql = f"""
        SELECT user_id, local_date, unnest(frame, recursive := true)
        FROM (
            SELECT *, list({{day: local_date, y: {column}}}) OVER (
                PARTITION BY user_id ORDER BY local_date ROWS 6 PRECEDING
            ) AS frame
            FROM {table}
        )"""
    return slopes(points_sql, "user_id, local_date")


def build_alerts_sql(hourly_sql: str, daily_sql: str) -> str:
    """Build a query for all alerts, including the exact ratios ``total / n`` and ``rise / run``."""

    def latest_below_threshold_sql(
        column: str, window_rows: int, threshold: int, max_alerts: int
    ) -> str:
        return f"""
            SELECT * FROM (
                SELECT user_id, local_date, sum({to_hundredths_sql(column)}) OVER frame AS total,
                       100 * count({column}) OVER frame AS n
                FROM days
                WINDOW frame AS (PARTITION BY user_id ORDER BY local_date ROWS {window_rows - 1} PRECEDING)
            )
            WHERE n >= 300 AND total < {threshold} * n
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY local_date DESC) <= {max_alerts}"""

    return f"""
WITH days AS ({daily_sql})
SELECT user_id, 'hr_spike' AS type, IF(max_hr >= 160, 'critical', 'warning') AS severity,
       local_date, local_hour, max_hr AS value, hr_z, {to_hundredths_sql("max_hr")} AS total, 100 AS n
FROM ({hourly_sql})
WHERE max_hr >= 150 OR abs(hr_z) >= 3
UNION ALL BY NAME
SELECT user_id, 'low_spo2' AS type, IF(min_spo2 < 90, 'critical', 'warning') AS severity,
       local_date, min_spo2 AS value, {to_hundredths_sql("min_spo2")} AS total, 100 AS n
FROM days
WHERE min_spo2 < 93
UNION ALL BY NAME
SELECT *, 'low_activity' AS type, 'warning' AS severity, {round_half_even_sql("total", "n", 0)} AS value
FROM ({latest_below_threshold_sql("total_steps", 7, 3000, 3)})
UNION ALL BY NAME
SELECT short.*, 'sleep_reduction' AS type, 'warning' AS severity,
       {round_half_even_sql("total", "n", 2)} AS value,
       coalesce({round_half_even_sql("fit.rise", "fit.run", 4)}, 0) AS trend_slope,
       coalesce(fit.rise, 0) AS rise, coalesce(fit.run, 1) AS run
FROM ({latest_below_threshold_sql("sleep_hrs", 5, 6, 2)}) AS short
LEFT JOIN ({latest_slopes("days", "sleep_hrs", 10)}) AS fit USING (user_id)
UNION ALL BY NAME
SELECT user_id, 'rhr_rising_trend' AS type, 'warning' AS severity, local_date,
       {round_half_even_sql("rise", "run", 3)} AS trend_slope, rise, run
FROM ({latest_slopes("days", "avg_hr", 7)})
JOIN (SELECT user_id, max(local_date) AS local_date FROM days GROUP BY user_id) USING (user_id)
WHERE rise >= run
"""


ALERTS = build_alerts_sql(with_baselines_sql(HOURS), DAYS)


def _select_alerts_by_type(alert_type: str, metric_columns: str) -> str:
    columns = f"user_id, type, severity, local_date, {metric_columns}"
    return f"SELECT {columns} FROM ({ALERTS}) WHERE type = '{alert_type}'"


HR_SPIKES = _select_alerts_by_type("hr_spike", "local_hour, value, hr_z")
LOW_OXYGEN = _select_alerts_by_type("low_spo2", "value")
LOW_ACTIVITY = _select_alerts_by_type("low_activity", "value")
SHORT_SLEEP = _select_alerts_by_type("sleep_reduction", "value, trend_slope")
RISING_HR = _select_alerts_by_type("rhr_rising_trend", "trend_slope")

ALERTS_WITH_MESSAGES = f"""
SELECT *, CASE type
    WHEN 'hr_spike' THEN format(
        'Unusual heart rate at {{}}: peak {{}} bpm, z-score {{}} against the personal baseline.',
        when_text, value_text, z_text)
    WHEN 'low_spo2' THEN format(
        'Blood oxygen fell to {{}}% on {{}}; see a clinician if it stays low.',
        value_text, when_text)
    WHEN 'low_activity' THEN format(
        'Steps averaged {{}} a day over 7 days, short of 3,000; try to move a little more.',
        value_text)
    WHEN 'sleep_reduction' THEN format(
        'Sleep averaged {{}} hours over 5 days and is now changing by {{}} hours a day.',
        value_text, slope_text)
    ELSE format('Resting heart rate has climbed {{}} bpm a day over 7 days, ', slope_text)
        || 'as it can with illness, strain or hard training.'
    END AS message
FROM (
    SELECT *,
        CASE WHEN type IN ('hr_spike', 'low_activity')
             THEN coalesce({format_decimal(round_half_even_sql("total", "n", 0), 0)}, 'n/a')
             ELSE {format_decimal(round_half_even_sql("total", "n", 1), 1)} END AS value_text,
        CASE type WHEN 'hr_spike' THEN coalesce({format_decimal("IF(hr_z = 0, 0, hr_z)", 2)}, 'n/a') END
            AS z_text,
        CASE type WHEN 'sleep_reduction' THEN {format_decimal(round_half_even_sql("rise", "run", 3), 3, "+")}
             ELSE {format_decimal(round_half_even_sql("rise", "run", 1), 1)} END AS slope_text,
        CASE type WHEN 'hr_spike' THEN printf('%02d:00 on %s', local_hour, local_date::TEXT)
             WHEN 'low_spo2' THEN local_date::TEXT END AS when_text
    FROM alerts
)
"""

MESSAGES = f"""
WITH alerts AS ({ALERTS})
SELECT user_id, type, local_date, local_hour, value_text, z_text, slope_text, when_text, message
FROM ({ALERTS_WITH_MESSAGES})
"""

ALERT_COUNTS = f"""
SELECT user_id, type, severity, count(*) AS alert_count, count(DISTINCT who) AS user_count,
       min(local_date) AS first_date, max(local_date) AS last_date
FROM (SELECT *, user_id AS who FROM ({ALERTS}))
GROUP BY CUBE (user_id, type, severity)
"""

FIRST_PAGE = f"""
SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS position, {ALERT_COLUMNS},
       count(*) OVER () AS total
FROM ({ALERTS})
QUALIFY position <= 50
"""

SPIKE_EPISODES = f"""
SELECT user_id, min(hour) AS start_ts, max(hour) + INTERVAL 1 HOUR AS end_ts, count(*) AS hours,
       max(value) AS peak_hr, max(abs(hr_z)) AS peak_abs_z, min(severity) AS severity
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY user_id ORDER BY hour)) AS island
    FROM (SELECT *, local_date + to_hours(local_hour) AS hour FROM ({HR_SPIKES}))
)
GROUP BY user_id, island
"""

REPLAYED_RISING_HR = f"""
WITH days AS ({DAYS})
SELECT user_id, local_date, {round_half_even_sql("rise", "run", 3)} AS trend_slope, points::INT AS points,
       lag(rise >= run) OVER (PARTITION BY user_id ORDER BY local_date) IS NOT TRUE AS is_onset
FROM days
LEFT JOIN ({trailing_slopes("days", "avg_hr")}) USING (user_id, local_date)
QUALIFY rise >= run
"""


def _build_backtest_sql(
    rule: str, table: str, metric: str, comparison: str, *thresholds: float
) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{rule}' AS rule, {threshold}::DOUBLE AS threshold, count({metric}) AS judged,
               count(*) FILTER ({metric} {comparison} {threshold}) AS flagged,
               count(DISTINCT user_id) FILTER ({metric} {comparison} {threshold}) AS flagged_users
        FROM {table}""" for threshold in thresholds)


THRESHOLD_BACKTEST = f"""
WITH hours AS ({with_baselines_sql(HOURS)}), days AS ({DAYS}), averages AS ({MOVING_AVERAGES})
{_build_backtest_sql("hr_max", "hours", "max_hr", ">=", 140, 150, 160, 170)}
UNION ALL {_build_backtest_sql("hr_z", "hours", "abs(hr_z)", ">=", 2, 2.5, 3, 3.5, 4)}
UNION ALL {_build_backtest_sql("low_spo2", "days", "min_spo2", "<", 88, 90, 92, 93, 95)}
UNION ALL {_build_backtest_sql("low_activity", "averages", "steps_7d", "<", 2000, 3000, 5000, 8000)}
UNION ALL {_build_backtest_sql("sleep_reduction", "averages", "sleep_5d", "<", 5, 6, 7)}
"""

ESCALATIONS = f"""
WITH samples AS MATERIALIZED (
    SELECT *, spo2 < 93 AND lag(spo2 >= 93, 1, true) OVER w AS starts,
           min(ts) FILTER (spo2 >= 93) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS recovered_ts
    FROM (
        SELECT user_id, ts, min({clamped("spo2", 70, 100)}) AS spo2
        FROM ({READINGS})
        WHERE spo2 IS NOT NULL
        GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), spells AS (
    SELECT user_id, ts AS start_ts, unnest([5, 15]) AS wait_minutes, recovered_ts
    FROM samples
    WHERE starts
), due AS (
    SELECT *, start_ts + to_minutes(wait_minutes) AS due_ts FROM spells
)
SELECT d.user_id, start_ts, wait_minutes, due_ts, d.recovered_ts,
       CASE WHEN d.recovered_ts <= due_ts THEN 'recovered'
            WHEN due_ts < (SELECT max(ts) FROM readings) THEN 'escalated'
            ELSE 'pending' END AS status,
       min(spo2) AS min_spo2, IF(min(spo2) < 90, 'critical', 'warning') AS severity
FROM due d
JOIN samples s ON s.user_id = d.user_id AND ts BETWEEN start_ts AND least(due_ts, d.recovered_ts)
GROUP BY 1, 2, 3, 4, 5
"""
