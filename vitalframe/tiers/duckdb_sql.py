"""DuckDB SQL reference implementations of the tiers, used in tests to verify the Spark jobs.

These queries use whole-series windows, sliding frames and decimals. They share none of the Spark
jobs' scaling optimizations, so the two implementations are independent checks on each other.
"""


def round_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides two exact numbers and rounds the result half-even."""
    scaled = f"(({numerator}) * {10**scale})::DOUBLE / nullif({denominator}, 0)::DOUBLE"
    return f"(round_even({scaled}, 0)::HUGEINT / {10**scale})"


def to_hundredths_sql(expr: str) -> str:
    """Return SQL that converts a measure to an exact integer number of hundredths."""
    return f"(({expr})::DECIMAL(28, 2) * 100)::HUGEINT"


def rounded_mean_sql(expr: str, scale: int, over_clause: str = "") -> str:
    """Return SQL for the exact mean of values with up to six decimal places, rounded half-even."""
    scaled_sum = f"sum(({expr}::DECIMAL(28, 6) * 1000000)::HUGEINT) {over_clause}"
    return round_half_even_sql(
        scaled_sum, f"1000000 * count({expr}) {over_clause}", scale
    )


def z_score(expr: str, window: str = "week") -> str:
    """Return SQL for the z-score over a named window, rounded to 2 decimal places."""
    score = f"({expr} - avg({expr}) OVER {window}) / stddev_samp({expr}) OVER {window}"
    has_variance = f"min({expr}) OVER {window} < max({expr}) OVER {window}"
    has_min_values = f"count({expr}) OVER {window} >= 24"
    return f"CASE WHEN {has_min_values} AND {has_variance} THEN round_even(round(100 * {score}, 8), 0) / 100 END"


def clamped(expr: str, low: int, high: int) -> str:
    """Return SQL that clamps a value to a range, preserving nulls."""
    return f"IF({expr} < {low}, {low}, IF({expr} > {high}, {high}, {expr}))"


def running_count_sql(condition: str, partition_by: str = "user_id") -> str:
    """Return SQL for a running count of matching rows in ``ts`` order, including the current row."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY ts ROWS UNBOUNDED PRECEDING"
    return f"sum(IF({condition}, 1, 0)) OVER ({window_spec})"


def _nan_to_null_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in columns
    )


def latest_hourly_reports_sql(predicate: str = "true") -> str:
    """Return SQL for the latest report matching ``predicate`` per user and hour, by ``report_id``."""
    return f"""
SELECT * REPLACE ({_nan_to_null_sql("avg_hr", "max_hr", "min_spo2", "avg_spo2")})
FROM hourly_feed
WHERE {predicate}
QUALIFY row_number() OVER (PARTITION BY user_id, local_date, local_hour ORDER BY report_id DESC) = 1
"""


def latest_daily_reports_sql(predicate: str = "true") -> str:
    """Return SQL for the latest report matching ``predicate`` per user and day, by ``report_id``."""
    return f"""
SELECT * REPLACE ({_nan_to_null_sql("avg_hr", "max_hr", "min_spo2", "avg_spo2")}),
       {round_half_even_sql("sleep_mins", "60", 2)} AS sleep_hrs
FROM daily_feed
WHERE {predicate}
QUALIFY row_number() OVER (PARTITION BY user_id, local_date ORDER BY report_id DESC) = 1
"""


def filled(sensor: str) -> str:
    """Return SQL to forward-fill, then backfill, a sensor by up to five rows over window ``w``."""
    neighbours = (
        f"{func}({sensor}, {offset}) OVER w"
        for func in ("lag", "lead")
        for offset in range(1, 6)
    )
    return f"coalesce({sensor}, {', '.join(neighbours)}) AS {sensor}"


def minute_tier_sql(readings_sql: str) -> str:
    """Return SQL that builds the cleaned minute tier from a readings query."""
    return f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts, heart_rate, spo2, steps, is_sleep
    ) AS n
    FROM ({readings_sql})
), filled AS (
    SELECT * REPLACE ({filled("heart_rate")}, {filled("spo2")})
    FROM numbered
    WINDOW w AS (PARTITION BY user_id ORDER BY n)
), smoothed AS (
    SELECT *, median(heart_rate) OVER (
        PARTITION BY user_id ORDER BY n ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    ) AS middle
    FROM filled
)
SELECT user_id, ts, {clamped("middle", 30, 220)} AS heart_rate, {clamped("spo2", 70, 100)} AS spo2,
       {clamped("steps", 0, 300)} AS steps, is_sleep, ts::DATE AS local_date,
       hour(ts)::INT AS local_hour, (isodow(ts) - 1)::INT AS weekday
FROM smoothed
"""


HOURLY_MEASURES = f"""
    {rounded_mean_sql("heart_rate", 1)} AS avg_hr, max(heart_rate) AS max_hr,
    min(spo2) AS min_spo2, {rounded_mean_sql("spo2", 2)} AS avg_spo2,
    coalesce(sum(steps), 0)::BIGINT AS total_steps,
    coalesce(sum(is_sleep), 0)::BIGINT AS sleep_mins
"""
WEEK_WINDOW = (
    "week AS (PARTITION BY user_id ORDER BY local_date, local_hour ROWS 167 PRECEDING)"
)


def with_baselines_sql(hourly_sql: str) -> str:
    """Return SQL that adds rolling baselines and the heart rate z-score to an hourly query."""

    def baseline_sql(agg_func: str, column: str) -> str:
        return f"CASE WHEN count({column}) OVER week >= 24 THEN {agg_func}({column}) OVER week END"

    return f"""
SELECT *, {baseline_sql("avg", "avg_hr")} AS hr_baseline,
       {baseline_sql("stddev_samp", "avg_hr")} AS hr_std_baseline,
       {baseline_sql("avg", "avg_spo2")} AS spo2_baseline,
       {baseline_sql("avg", "total_steps")} AS step_baseline,
       {z_score("avg_hr")} AS hr_z
FROM ({hourly_sql})
WINDOW {WEEK_WINDOW}
"""


def hourly_tier_sql(readings_sql: str) -> str:
    """Return SQL that builds the hourly tier from a readings query."""
    return with_baselines_sql(f"""
SELECT user_id, local_date, local_hour, {HOURLY_MEASURES}
FROM ({minute_tier_sql(readings_sql)})
GROUP BY user_id, local_date, local_hour
""")


def daily_rollup_sql(hourly_sql: str) -> str:
    """Return SQL that rolls up hourly rows with baselines to daily rows."""
    return f"""
SELECT user_id, local_date, {rounded_mean_sql("avg_hr", 1)} AS avg_hr, max(max_hr) AS max_hr,
       min(min_spo2) AS min_spo2, {rounded_mean_sql("avg_spo2", 2)} AS avg_spo2,
       coalesce(sum(total_steps), 0)::BIGINT AS total_steps,
       coalesce(sum(sleep_mins), 0)::BIGINT AS sleep_mins,
       last(hr_baseline ORDER BY local_hour) FILTER (hr_baseline IS NOT NULL) AS hr_baseline,
       {round_half_even_sql("coalesce(sum(sleep_mins), 0)", "60", 2)} AS sleep_hrs
FROM ({hourly_sql})
GROUP BY user_id, local_date
"""


def daily_tier_sql(readings_sql: str) -> str:
    """Return SQL that builds the daily tier from a readings query."""
    return daily_rollup_sql(hourly_tier_sql(readings_sql))


READINGS = f"SELECT * REPLACE ({_nan_to_null_sql('heart_rate', 'spo2')}) FROM readings"
HOURS = latest_hourly_reports_sql()
DAYS = latest_daily_reports_sql()

MINUTE_TIER = minute_tier_sql(READINGS)
HOURLY_TIER = hourly_tier_sql(READINGS)
DAILY_TIER = daily_tier_sql(READINGS)
DAILY_ROLLUP = daily_rollup_sql(with_baselines_sql(HOURS))

DAY_PERIODS = """
SELECT user_id, ts, (hour(ts) >= 22 OR hour(ts) < 6)::INT AS sleep_period,
       (hour(ts) BETWEEN 7 AND 9 OR hour(ts) BETWEEN 17 AND 19)::INT AS active_period,
       coalesce(readings.is_sleep, sleep_period) AS is_sleep, readings.is_sleep IS NULL AS inferred
FROM readings
"""

BASELINE_COLUMNS = """
    user_id, local_date, local_hour, avg_hr,
    hr_baseline, hr_std_baseline, spo2_baseline, step_baseline, hr_z
"""
ROLLING_BASELINES = f"SELECT {BASELINE_COLUMNS} FROM ({with_baselines_sql(HOURS)})"

CALENDAR_BASELINES = f"""
SELECT user_id, local_date, local_hour, count(avg_hr) OVER week AS hours_used,
       CASE WHEN count(avg_hr) OVER week >= 24 THEN avg(avg_hr) OVER week END AS hr_baseline,
       CASE WHEN count(avg_hr) OVER week >= 24 THEN stddev_samp(avg_hr) OVER week END
           AS hr_std_baseline,
       {z_score("avg_hr")} AS hr_z
FROM ({HOURS})
WINDOW week AS (
    PARTITION BY user_id ORDER BY local_date + to_hours(local_hour)
    RANGE INTERVAL 167 HOURS PRECEDING
)
"""

MOVING_AVERAGES = f"""
SELECT user_id, local_date, total_steps, sleep_hrs,
       CASE WHEN count(total_steps) OVER seven >= 3 THEN avg(total_steps) OVER seven END
           AS steps_7d,
       CASE WHEN count(sleep_hrs) OVER five >= 3
            THEN sum({to_hundredths_sql("sleep_hrs")}) OVER five / (100 * count(sleep_hrs) OVER five)
       END AS sleep_5d
FROM ({DAYS})
WINDOW seven AS (PARTITION BY user_id ORDER BY local_date ROWS 6 PRECEDING),
       five AS (PARTITION BY user_id ORDER BY local_date ROWS 4 PRECEDING)
"""

UNIFIED_DAYS = f"""
SELECT user_id, local_date, source,
       (count(*) OVER (PARTITION BY user_id, local_date))::INT AS source_count,
       avg_hr, max_hr, min_spo2, avg_spo2, total_steps, sleep_mins
FROM (
    SELECT *, 'minute' AS source, 1 AS preference FROM ({DAILY_TIER})
    UNION ALL BY NAME SELECT *, 'hourly' AS source, 2 AS preference FROM ({DAILY_ROLLUP})
    UNION ALL BY NAME SELECT *, 'daily' AS source, 3 AS preference FROM ({DAYS})
)
QUALIFY row_number() OVER (PARTITION BY user_id, local_date ORDER BY preference) = 1
"""
