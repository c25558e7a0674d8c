"""DuckDB reference queries that the tests use to validate the Spark batch jobs."""

from vitalframe.alerts.duckdb_sql import (
    ALERT_COLUMNS,
    ALERTS,
    ALERTS_WITH_MESSAGES,
    PRIORITY_ORDER,
    build_alerts_sql,
)
from vitalframe.serving.duckdb_sql import SUMMARIES_FROM_READINGS
from vitalframe.tiers import duckdb_sql as tiers

_IN_PREVIOUS_RUN = "received_at < DATE '2025-03-31'"
_PREVIOUS_HOURLY = tiers.with_baselines_sql(
    tiers.latest_hourly_reports_sql(_IN_PREVIOUS_RUN)
)

DAILY_TIER = tiers.daily_tier_sql(tiers.READINGS)

ALERTS_FROM_READINGS = f"""
WITH hourly AS MATERIALIZED ({tiers.HOURLY_TIER}),
     alerts AS ({build_alerts_sql("FROM hourly", tiers.daily_rollup_sql("FROM hourly"))})
SELECT {ALERT_COLUMNS}, message FROM ({ALERTS_WITH_MESSAGES})
"""

PRIORITISED_ALERTS = f"""
WITH alerts AS ({ALERTS})
SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS position, {ALERT_COLUMNS},
       IF(severity = 'critical', 3, 2) AS severity_rank, message
FROM ({ALERTS_WITH_MESSAGES})
"""

EXPORT_MANIFEST = f"""
SELECT unnest(['per_user', 'combined']) AS copy, user_id, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts, count(heart_rate) AS hr_values,
       count(spo2) AS spo2_values, max(heart_rate) AS max_hr,
       coalesce(sum(steps), 0)::BIGINT AS total_steps
FROM ({tiers.READINGS})
GROUP BY user_id
"""

RAW_SAMPLES = (
    f"SELECT user_id, ts, heart_rate, spo2, steps, is_sleep FROM ({tiers.READINGS})"
)

DAILY_TIER_WITH_LOADS = f"""
WITH loads AS (
    SELECT user_id, ts::DATE AS local_date,
           1 + (received_at >= DATE '2025-03-31')::INT + (received_at >= DATE '2025-04-05')::INT
               AS n
    FROM readings
)
SELECT * FROM ({DAILY_TIER})
JOIN (
    SELECT user_id, local_date, min(n) AS first_load, max(n) AS last_load FROM loads GROUP BY ALL
) USING (user_id, local_date)
"""

MERGED_DAILY_REPORTS = f"""
SELECT user_id, local_date, report_id, avg_hr, max_hr, min_spo2, avg_spo2, total_steps, sleep_mins,
       1 + (received_at >= DATE '2025-03-01')::INT + (received_at >= DATE '2025-03-31')::INT
           AS stored_in_load
FROM ({tiers.DAYS})
"""

RECONCILED_ALERTS = f"""
WITH old AS (
    SELECT *, coalesce(local_hour, -1) AS slot
    FROM ({build_alerts_sql(_PREVIOUS_HOURLY, tiers.latest_daily_reports_sql(_IN_PREVIOUS_RUN))})
), new AS (
    SELECT *, coalesce(local_hour, -1) AS slot FROM ({ALERTS})
)
SELECT user_id, type, local_date, nullif(slot, -1) AS local_hour,
       CASE WHEN old.severity IS NULL THEN 'raised'
            WHEN new.severity IS NULL THEN 'withdrawn'
            WHEN (old.severity, old.value, old.hr_z, old.trend_slope) IS DISTINCT FROM
                 (new.severity, new.value, new.hr_z, new.trend_slope) THEN 'changed'
            ELSE 'unchanged' END AS status,
       old.severity AS old_severity, old.value AS old_value,
       new.severity AS new_severity, new.value AS new_value
FROM old
FULL JOIN new USING (user_id, type, local_date, slot)
"""

BACKFILLED_BASELINES = f"""
SELECT {tiers.BASELINE_COLUMNS}, backfilled
FROM (
    SELECT *, false AS backfilled FROM ({_PREVIOUS_HOURLY})
    UNION ALL SELECT *, true FROM ({tiers.with_baselines_sql(tiers.HOURS)})
)
WHERE backfilled = (local_date BETWEEN DATE '2025-03-27' AND DATE '2025-04-02')
"""

CONTROL_TOTALS = f"""
WITH figures(tier, hr, spo2, steps, sleep, peak, trough, day) AS (
    SELECT 'raw', heart_rate, spo2, {tiers.clamped("steps", 0, 300)}, is_sleep, heart_rate, spo2,
           ts::DATE
    FROM ({tiers.READINGS})
    UNION ALL
    SELECT 'minute', heart_rate, spo2, steps, is_sleep, heart_rate, spo2, local_date
    FROM ({tiers.MINUTE_TIER})
    UNION ALL
    SELECT 'hourly', avg_hr, avg_spo2, total_steps, sleep_mins, max_hr, min_spo2, local_date
    FROM ({tiers.HOURLY_TIER})
    UNION ALL
    SELECT 'daily', avg_hr, avg_spo2, total_steps, sleep_mins, max_hr, min_spo2, local_date
    FROM ({DAILY_TIER})
)
SELECT tier, count(day) AS row_count, count(day) - count(hr) AS missing_hr,
       count(day) - count(spo2) AS missing_spo2, coalesce(sum(steps), 0)::BIGINT AS total_steps,
       coalesce(sum(sleep), 0)::BIGINT AS sleep_mins, max(peak) AS max_hr, min(trough) AS min_spo2,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT unnest(['raw', 'minute', 'hourly', 'daily']) AS tier) LEFT JOIN figures USING (tier)
GROUP BY tier
"""

ERASURE_RECEIPT = f"""
WITH stored(dataset, user_id) AS (
    SELECT 'raw', user_id FROM readings
    UNION ALL SELECT 'minute', user_id FROM ({tiers.MINUTE_TIER})
    UNION ALL SELECT 'hourly', user_id FROM ({tiers.HOURLY_TIER})
    UNION ALL SELECT 'daily', user_id FROM ({DAILY_TIER})
    UNION ALL SELECT 'alerts', user_id FROM ({ALERTS_FROM_READINGS})
    UNION ALL SELECT 'summaries', user_id FROM ({SUMMARIES_FROM_READINGS})
), everyone AS (
    SELECT unnest(['raw', 'minute', 'hourly', 'daily', 'alerts', 'summaries']) AS dataset,
           user_id, user_id NOT IN (SELECT user_id FROM wearers) AS erased
    FROM (SELECT DISTINCT user_id FROM readings)
)
SELECT dataset, user_id, erased, coalesce(held, 0) AS rows_before,
       IF(erased, 0, coalesce(held, 0)) AS rows_after
FROM everyone
LEFT JOIN (SELECT *, count(*) AS held FROM stored GROUP BY ALL) USING (dataset, user_id)
"""
