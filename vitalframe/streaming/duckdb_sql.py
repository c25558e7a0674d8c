"""DuckDB reference queries that the tests compare with the streaming jobs' final results."""

from vitalframe.alerts.duckdb_sql import ALERTS, HR_SPIKES
from vitalframe.serving.duckdb_sql import SNAPSHOTS
from vitalframe.tiers.duckdb_sql import (
    DAILY_ROLLUP,
    HOURLY_MEASURES,
    MINUTE_TIER,
    READINGS,
    clamped,
    running_count_sql,
)

_SAMPLE_COLUMNS = "user_id, ts, heart_rate, spo2, steps, is_sleep"
_CLAMPED_READINGS = f"""
SELECT * REPLACE (
    {clamped("heart_rate", 30, 220)} AS heart_rate,
    {clamped("spo2", 70, 100)} AS spo2,
    {clamped("steps", 0, 300)} AS steps
)
FROM ({READINGS})
"""

DISTINCT_READINGS = f"SELECT DISTINCT {_SAMPLE_COLUMNS} FROM ({READINGS})"
CLEAN_READINGS = f"SELECT {_SAMPLE_COLUMNS} FROM ({MINUTE_TIER})"
DAILY_AGGREGATES = f"SELECT * EXCLUDE (hr_baseline) FROM ({DAILY_ROLLUP})"
ACTIVE_SPIKE_ALERTS = HR_SPIKES
LATEST_SNAPSHOTS = SNAPSHOTS

HOURLY_AGGREGATES = f"""
SELECT user_id, ts::DATE AS local_date, hour(ts)::INT AS local_hour, count(*) AS samples,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOURS) AS late_samples, {HOURLY_MEASURES}
FROM ({_CLAMPED_READINGS})
GROUP BY 1, 2, 3
"""

OXYGEN_ALERTS = f"""
SELECT user_id, 'low_spo2' AS type, IF(min(spo2) < 90, 'critical', 'warning') AS severity,
       ts::DATE AS local_date, min(spo2) AS value, min(ts) AS first_low_ts,
       min(ts) FILTER (spo2 < 90) AS first_critical_ts
FROM ({_CLAMPED_READINGS})
WHERE spo2 < 93
GROUP BY user_id, ts::DATE
"""

WEAR_SESSIONS = f"""
WITH moments AS (
    SELECT user_id, ts, count(*) AS copies,
           ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS starts
    FROM readings
    GROUP BY user_id, ts
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, sum(copies)::BIGINT AS samples,
       lead(min(ts)) OVER (PARTITION BY user_id ORDER BY n) AS next_start_ts
FROM (SELECT *, {running_count_sql("starts")} AS n FROM moments)
GROUP BY user_id, n
"""

ACTIVE_TREND_ALERTS = f"""
SELECT user_id, type, severity, local_date, value, trend_slope
FROM ({ALERTS})
WHERE type IN ('low_activity', 'sleep_reduction', 'rhr_rising_trend')
"""
