"""DuckDB SQL reference implementations of the quality jobs, used to test the Spark results."""

from vitalframe.tiers.duckdb_sql import (
    DAYS,
    HOURS,
    READINGS,
    clamped,
    running_count_sql,
    filled,
    to_hundredths_sql,
    rounded_mean_sql,
)

FAULTS_PER_USER = f"""
SELECT user_id, count(*) AS row_count,
       count(*) - count(heart_rate) AS hr_missing, count(*) - count(spo2) AS spo2_missing,
       count(*) - count(steps) AS steps_missing, count(*) - count(is_sleep) AS sleep_missing,
       count(*) FILTER (heart_rate NOT BETWEEN 30 AND 220) AS hr_out_of_range,
       count(*) FILTER (spo2 NOT BETWEEN 70 AND 100) AS spo2_out_of_range,
       count(*) FILTER (steps NOT BETWEEN 0 AND 300) AS steps_out_of_range,
       count(*) - count(DISTINCT ts) AS repeated_times,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (received_at < ts) AS early_rows
FROM ({READINGS})
GROUP BY user_id
"""

CLEANING_AUDIT = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts, heart_rate, spo2, steps, is_sleep
    ) AS n
    FROM ({READINGS})
), sensors AS (
    SELECT user_id, ts, n, unnest(['heart_rate', 'spo2']) AS sensor,
           unnest([heart_rate, spo2]) AS raw, unnest([30, 70]) AS low, unnest([220, 100]) AS high
    FROM numbered
), neighbours AS (
    SELECT *,
        arg_max(raw, n) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS before,
        arg_min(raw, n) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS after
    FROM sensors
    WINDOW series AS (PARTITION BY user_id, sensor ORDER BY n)
), stages AS (
    SELECT *, IF(sensor = 'spo2', filled, median(filled) OVER (
        PARTITION BY user_id, sensor ORDER BY n ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )) AS middle
    FROM (SELECT *, coalesce(raw, before, after) AS filled FROM neighbours)
)
SELECT user_id, ts::DATE AS local_date, sensor, count(raw) AS measured,
       count(before) FILTER (raw IS NULL) AS forward_filled,
       count(after) FILTER (raw IS NULL AND before IS NULL) AS backward_filled,
       count(middle) FILTER (filled IS NULL) AS median_filled,
       count(*) FILTER (middle IS NULL) AS still_missing,
       count(*) FILTER (abs(middle - filled) > 0.001) AS smoothed,
       count(*) FILTER (middle NOT BETWEEN low AND high) AS clamped
FROM stages
GROUP BY ALL
"""

DROPOUTS = f"""
WITH samples AS (
    SELECT user_id, ts, unnest(['heart_rate', 'spo2']) AS sensor,
           unnest([count(heart_rate) = 0, count(spo2) = 0]) AS missing
    FROM ({READINGS})
    GROUP BY user_id, ts
), islands AS (
    SELECT *, {running_count_sql("NOT missing", "user_id, sensor")} AS island,
           lead(ts) OVER (PARTITION BY user_id, sensor ORDER BY ts) AS next_ts
    FROM samples
)
SELECT user_id, sensor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
       last(next_ts ORDER BY ts) AS recovered_ts
FROM islands
WHERE missing
GROUP BY user_id, sensor, island
HAVING count(*) > 10
"""

LATEST_DELIVERIES = f"""
SELECT user_id, ts, heart_rate, spo2, steps, is_sleep, received_at,
       count(*) OVER moment AS copies,
       count(DISTINCT (heart_rate, spo2, steps, is_sleep)) OVER moment > 1 AS conflict
FROM ({READINGS})
WINDOW moment AS (PARTITION BY user_id, ts)
QUALIFY row_number() OVER (moment ORDER BY received_at DESC, heart_rate, spo2, steps, is_sleep) = 1
"""

MINUTE_GRID = f"""
WITH minutes AS (
    SELECT user_id, date_trunc('minute', ts) AS minute_ts, count(*) AS samples,
           avg(heart_rate) FILTER (heart_rate BETWEEN 30 AND 220) AS heart_rate,
           avg(spo2) FILTER (spo2 BETWEEN 70 AND 100) AS spo2
    FROM ({READINGS})
    GROUP BY ALL
), grid AS (
    SELECT user_id,
           unnest(generate_series(min(minute_ts), max(minute_ts), INTERVAL 1 MINUTE)) AS minute_ts
    FROM minutes
    GROUP BY user_id
)
SELECT user_id, minute_ts, coalesce(samples, 0) AS samples,
       {filled("heart_rate")}, {filled("spo2")}
FROM grid
LEFT JOIN minutes USING (user_id, minute_ts)
WINDOW w AS (PARTITION BY user_id ORDER BY minute_ts)
"""

WEAR_PER_DAY = """
WITH samples AS (
    SELECT user_id, ts::DATE AS local_date, date_trunc('minute', ts) AS minute, is_sleep,
           coalesce(device_models.sample_minutes, 1) AS sample_minutes
    FROM readings
    LEFT JOIN wearers USING (user_id)
    LEFT JOIN device_models USING (model_id)
)
SELECT user_id, local_date, sample_minutes, count(DISTINCT minute) AS sampled_minutes,
       least(count(DISTINCT minute) * sample_minutes / 1440, 1) AS coverage,
       CASE WHEN count(is_sleep) > 0
            THEN least(sample_minutes * count(DISTINCT minute) FILTER (is_sleep = 1), 1440)
       END AS sleep_mins
FROM samples
GROUP BY user_id, local_date, sample_minutes
"""

REPORT_VERDICTS = f"""
WITH reports AS (
    SELECT 'hourly' AS feed, user_id, local_date + to_hours(local_hour) AS period_start, report_id,
           avg_hr AS reported_hr
    FROM ({HOURS})
    UNION ALL
    SELECT 'daily', user_id, local_date::TIMESTAMP, report_id, avg_hr FROM ({DAYS})
), sampled AS (
    SELECT unnest(['hourly', 'daily']) AS feed, user_id, ts,
           unnest([date_trunc('hour', ts), date_trunc('day', ts)]) AS period_start,
           {clamped("heart_rate", 30, 220)} AS heart_rate
    FROM ({READINGS})
), compared AS (
    SELECT reports.*, count(ts) AS samples, {rounded_mean_sql("heart_rate", 1)} AS sampled_hr
    FROM reports LEFT JOIN sampled USING (feed, user_id, period_start)
    GROUP BY ALL
)
SELECT *, CASE WHEN samples = 0 THEN 'unmatched'
               WHEN reported_hr IS NULL OR sampled_hr IS NULL THEN 'unknown'
               WHEN abs({to_hundredths_sql("reported_hr")} - {to_hundredths_sql("sampled_hr")}) > 1000
                   THEN 'conflict'
               ELSE 'agreed' END AS status
FROM compared
"""
