"""DuckDB reference queries for the serving views, used in tests to verify the Spark jobs."""

from vitalframe.alerts.duckdb_sql import (
    ALERTS,
    ALERTS_WITH_MESSAGES,
    PRIORITY_ORDER,
    latest_slopes,
    format_decimal,
)
from vitalframe.tiers.duckdb_sql import (
    DAILY_TIER,
    DAYS,
    HOURLY_TIER,
    HOURS,
    WEEK_WINDOW,
    round_half_even_sql,
    to_hundredths_sql,
    rounded_mean_sql,
)

_IS_KNOWN_USER = "user_id IN (SELECT user_id FROM daily_feed)"
_DAY_COLUMNS = "local_date, avg_hr, max_hr, min_spo2, avg_spo2, total_steps, sleep_hrs"
_SUMMARY_COLUMNS = """
    last_updated, avg_hr_today, avg_spo2_today, total_steps_today, sleep_hrs_last_night,
    hr_baseline, seven_day_avg_steps, seven_day_avg_sleep_hrs
"""
_RANKED_DAYS = f"""
SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY local_date DESC))::INT AS recency
FROM ({DAYS})
"""


def _fixed(value: str, places: int) -> str:
    return format_decimal(
        round_half_even_sql(to_hundredths_sql(value), "100", places), places
    )


USERS = """
SELECT user_id, row_number() OVER (ORDER BY user_id) AS position
FROM (SELECT DISTINCT user_id FROM daily_feed)
"""


def _snapshots(days_sql: str) -> str:
    return f"""
SELECT user_id, local_date AS last_updated, avg_hr AS avg_hr_today, avg_spo2 AS avg_spo2_today,
       total_steps AS total_steps_today, sleep_hrs AS sleep_hrs_last_night,
       trunc(avg(total_steps) OVER seven)::BIGINT AS seven_day_avg_steps,
       {rounded_mean_sql("sleep_hrs", 2, "OVER seven")} AS seven_day_avg_sleep_hrs
FROM ({days_sql})
WINDOW seven AS (PARTITION BY user_id ORDER BY local_date ROWS 6 PRECEDING)
QUALIFY local_date = max(local_date) OVER (PARTITION BY user_id)
"""


def _summaries_sql(hours_sql: str, days_sql: str) -> str:
    return f"""
WITH baselines AS (
    SELECT user_id, local_date, local_hour, {rounded_mean_sql("avg_hr", 1, "OVER week")} AS baseline
    FROM ({hours_sql})
    WINDOW {WEEK_WINDOW}
    QUALIFY count(avg_hr) OVER week >= 24
), closing AS (
    SELECT user_id, local_date AS last_updated, arg_max(baseline, local_hour) AS hr_baseline
    FROM baselines
    GROUP BY ALL
)
SELECT user_id, {_SUMMARY_COLUMNS}
FROM ({_snapshots(days_sql)})
LEFT JOIN closing USING (user_id, last_updated)
"""


SNAPSHOTS = _snapshots(DAYS)
SUMMARIES = _summaries_sql(HOURS, DAYS)
SUMMARIES_FROM_READINGS = _summaries_sql(HOURLY_TIER, DAILY_TIER)


def _profiles_sql(alerts_sql: str, extra_fields: str = "") -> str:
    return f"""
SELECT user_id, struct_pack({_SUMMARY_COLUMNS}) AS summary,
       coalesce(len(listed), 0) AS alert_count, coalesce(listed, []) AS alerts
FROM ({SUMMARIES})
LEFT JOIN (
    SELECT user_id, list(
        struct_pack(type, severity, local_date, local_hour, value, hr_z, trend_slope{extra_fields})
        ORDER BY {PRIORITY_ORDER}
    ) AS listed
    FROM ({alerts_sql})
    GROUP BY user_id
) USING (user_id)
"""


PROFILES = _profiles_sql(ALERTS)
_FORMATTED_ALERTS = f"WITH alerts AS ({ALERTS}) FROM ({ALERTS_WITH_MESSAGES})"
_PROFILES_WITH_MESSAGES = _profiles_sql(_FORMATTED_ALERTS, ", message")

RECENT_DAYS = (
    f"SELECT user_id, recency, {_DAY_COLUMNS} FROM ({_RANKED_DAYS}) WHERE recency <= 7"
)

_METRICS = {
    "heart_rate": "avg_hr",
    "steps": "total_steps",
    "sleep_hrs": "sleep_hrs",
    "spo2": "avg_spo2",
}

TRENDS = f"WITH days AS ({DAYS})" + " UNION ALL ".join(f"""
SELECT user_id, '{metric}' AS metric, {round_half_even_sql("weekly.rise", "weekly.run", 4)} AS slope_7d,
       {round_half_even_sql("monthly.rise", "monthly.run", 4)} AS slope_30d
FROM (SELECT DISTINCT user_id FROM days)
LEFT JOIN ({latest_slopes("days", column, 7)}) AS weekly USING (user_id)
LEFT JOIN ({latest_slopes("days", column, 30)}) AS monthly USING (user_id)
""" for metric, column in _METRICS.items())

REQUEST_STATUSES = f"""
SELECT request_id, CASE reason WHEN 'ok' THEN 200 WHEN 'bad_range' THEN 422 ELSE 404 END AS status,
       reason
FROM (
    SELECT request_id, CASE
        WHEN endpoint NOT IN ('users', 'summary', 'alerts', 'profile', 'daily', 'trend')
            THEN 'unknown_endpoint'
        WHEN endpoint = 'alerts' AND max_alerts NOT BETWEEN 1 AND 500
          OR endpoint = 'daily' AND max_days NOT BETWEEN 1 AND 30
            THEN 'bad_range'
        WHEN endpoint IN ('profile', 'daily', 'trend') AND (user_id <> '' AND {_IS_KNOWN_USER}) IS NOT TRUE
          OR endpoint IN ('summary', 'alerts') AND user_id <> '' AND NOT {_IS_KNOWN_USER}
            THEN 'unknown_user'
        ELSE 'ok' END AS reason
    FROM api_requests
)
"""

ALERT_RESPONSES = f"""
WITH alerts AS (
    SELECT *, row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS position FROM ({ALERTS})
), asked AS (
    SELECT request_id, coalesce(user_id, '') AS who, coalesce(severity, '') AS level,
           coalesce(alert_type, '') AS kind, coalesce(max_alerts, 50) AS page_size
    FROM api_requests
    WHERE endpoint = 'alerts' AND page_size BETWEEN 1 AND 500 AND (who = '' OR {_IS_KNOWN_USER})
), matches AS (
    SELECT * FROM asked
    JOIN (SELECT *, unnest(list_distinct([user_id, ''])) AS who FROM alerts) USING (who)
    WHERE level IN ('', severity) AND kind IN ('', type)
)
SELECT request_id,
       (count(position) OVER (PARTITION BY request_id ORDER BY position))::INT AS page_position,
       count(position) OVER (PARTITION BY request_id) AS total,
       user_id, type, severity, local_date, local_hour, value
FROM asked
LEFT JOIN matches USING (request_id)
QUALIFY page_position <= asked.page_size
"""

USER_LIST_RESPONSES = f"""
WITH listed AS ({USERS})
SELECT request_id, 200 AS status, (SELECT count(*) FROM listed) AS users_returned,
       (SELECT arg_min(user_id, position) FROM listed) AS first_user_id,
       (SELECT arg_max(user_id, position) FROM listed) AS last_user_id
FROM api_requests
WHERE endpoint = 'users'
"""

SUMMARY_RESPONSES = f"""
WITH summaries AS ({SUMMARIES})
SELECT request_id, asked.user_id,
       IF(asked.user_id <> '' AND last_updated IS NULL, 404, 200) AS status,
       IF(asked.user_id <> '', (last_updated IS NOT NULL)::BIGINT, (SELECT count(*) FROM summaries))
           AS users_returned,
       {_SUMMARY_COLUMNS}
FROM api_requests AS asked
LEFT JOIN summaries ON nullif(asked.user_id, '') = summaries.user_id
WHERE endpoint = 'summary'
"""

DAILY_RESPONSES = f"""
SELECT request_id, recency, (count(*) OVER (PARTITION BY request_id))::INT AS days_returned,
       user_id, {_DAY_COLUMNS}
FROM api_requests
JOIN ({_RANKED_DAYS}) USING (user_id)
WHERE endpoint = 'daily' AND coalesce(max_days, 7) BETWEEN recency AND 30
"""

PROFILE_RESPONSES = f"""
SELECT request_id, profiles.*
FROM api_requests
JOIN ({_PROFILES_WITH_MESSAGES}) AS profiles USING (user_id)
WHERE endpoint = 'profile' AND user_id <> ''
"""

TREND_RESPONSES = f"""
SELECT request_id, trends.*
FROM api_requests
JOIN ({TRENDS}) AS trends USING (user_id)
WHERE endpoint = 'trend' AND user_id <> ''
"""

CARDS = f"""
WITH summaries AS ({SUMMARIES}), cards (user_id, card, value, unit, compare) AS (
    SELECT user_id, 'heart_rate', avg_hr_today, 'bpm', hr_baseline FROM summaries
    UNION ALL SELECT user_id, 'spo2', avg_spo2_today, '%', NULL FROM summaries
    UNION ALL
    SELECT user_id, 'steps', coalesce(total_steps_today, 0), '', coalesce(seven_day_avg_steps, 0)
    FROM summaries
    UNION ALL
    SELECT user_id, 'sleep', sleep_hrs_last_night, 'hrs', seven_day_avg_sleep_hrs FROM summaries
)
SELECT *, IF(card = 'steps', format('{{:,}}', value::BIGINT), coalesce({_fixed("value", 1)}, '—'))
    AS value_text
FROM cards
"""

CHART_SERIES = f"""
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ({_RANKED_DAYS}) WHERE recency <= 14
), points AS (
    SELECT user_id, unnest(['heart_rate', 'steps', 'sleep_hrs']) AS metric,
           (n - recency)::INT AS point, local_date,
           unnest([avg_hr, total_steps, sleep_hrs]) AS value, n
    FROM shown
), axes AS (
    SELECT user_id, metric, 0.97 * min(value) AS low, 1.03 * max(value) AS high
    FROM points
    GROUP BY ALL
)
SELECT user_id, metric, point, local_date, value,
       (value - low) / coalesce(nullif(high - low, 0), 1) AS scaled,
       CASE WHEN point % ((n + 6) // 7) = 0 THEN strftime(local_date, '%m-%d') END AS label
FROM points
JOIN axes USING (user_id, metric)
"""

DAILY_LOG = f"""
SELECT user_id, recency, local_date::TEXT AS date_text, {_fixed("avg_hr", 1)} AS avg_hr_text,
       {_fixed("max_hr", 1)} AS max_hr_text, {_fixed("avg_spo2", 2)} AS spo2_text,
       format('{{:,}}', total_steps) AS steps_text, {_fixed("sleep_hrs", 1)} AS sleep_text
FROM ({_RANKED_DAYS})
WHERE recency <= 10
"""

ALERT_LISTS = f"""
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY {PRIORITY_ORDER}))::INT AS list_position,
       type, severity,
       concat_ws(' · ', local_date, printf('%02d:00', local_hour), {_fixed("value", 1)}) AS caption
FROM ({ALERTS})
WHERE {_IS_KNOWN_USER}
QUALIFY list_position <= 12
"""


def _format_slope_sql(slope: str) -> str:
    magnitude = format_decimal(
        round_half_even_sql(f"round(abs({slope}) * 10000)", "10000", 3), 3
    )
    return f"coalesce(['-', '', '+'][sign({slope}) + 2] || {magnitude}, 'n/a')"


TREND_DIRECTIONS = f"""
SELECT user_id, metric,
       CASE WHEN slope_7d > 0.05 THEN 'up' WHEN slope_7d < -0.05 THEN 'down' ELSE 'flat' END
           AS direction,
       {_format_slope_sql("slope_7d")} AS slope_7d_text, {_format_slope_sql("slope_30d")} AS slope_30d_text
FROM ({TRENDS})
"""

OVERVIEWS = f"""
WITH counts AS (
    SELECT user_id, count(local_hour) AS hourly, count(*) - count(local_hour) AS daily
    FROM ({ALERTS})
    GROUP BY user_id
)
SELECT s.*, coalesce(hourly, 0) AS hourly_alerts, coalesce(daily, 0) AS daily_alerts,
       slope_7d AS hr_slope_7d, slope_30d AS hr_slope_30d
FROM ({SUMMARIES}) s
LEFT JOIN counts USING (user_id)
JOIN ({TRENDS}) USING (user_id)
WHERE metric = 'heart_rate'
"""
