"""Alert rules: one over hourly rows and four over daily rows.

Each alert has the columns of ``schemas.ALERTS_SCHEMA``, null where a column does not apply to its
rule, plus the unrounded ``statistic`` and ``slope`` used to format its message.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, exact
from vitalframe.functions.values import severity
from vitalframe.schemas import ALERTS_SCHEMA
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.tiers import days as windows

TREND_TYPES = ("low_activity", "sleep_reduction", "rhr_rising_trend")
DAILY_TYPES = ("low_spo2", *TREND_TYPES)
ALERT_TYPES = ("hr_spike", *DAILY_TYPES)


@dataclass(frozen=True)
class AlertRule:
    """An alert's trigger condition and output fields, as SQL expressions over an input row."""

    fires: str
    critical: str = "false"
    statistic: str = "NULL"
    value_places: int | None = None
    slope: str = "NULL"
    slope_places: int = 0
    local_hour: str = "NULL"
    hr_z: str = "NULL"

    def verdict(self, alert_type: str) -> str:
        """Return a struct expression with the alert's fields and a ``fires`` flag."""
        statistic = f"CAST({self.statistic} AS DOUBLE)"
        slope = f"CAST({self.slope} AS DOUBLE)"
        skip_rounding = self.value_places is None
        return f"""struct(
            {self.fires} AS fires,
            '{alert_type}' AS type,
            {severity(self.critical)} AS severity,
            CAST({self.local_hour} AS INT) AS local_hour,
            {statistic if skip_rounding else f"bround({statistic}, {self.value_places})"} AS value,
            CAST({self.hr_z} AS DOUBLE) AS hr_z,
            bround({slope}, {self.slope_places}) AS trend_slope,
            {statistic} AS statistic,
            {slope} AS slope
        )"""


def evaluate_rules(df: DataFrame, rules: Mapping[str, AlertRule]) -> DataFrame:
    """Evaluate all rules against each row in one pass and return the triggered alerts."""
    alert_structs = ", ".join(
        rule.verdict(alert_type) for alert_type, rule in rules.items()
    )
    return (
        df.filter(" OR ".join(f"({rule.fires})" for rule in rules.values()))
        .selectExpr("user_id", "local_date", f"inline(array({alert_structs}))")
        .filter("fires")
        .selectExpr(*ALERTS_SCHEMA.names, "statistic", "slope")
    )


def spike_conditions(settings: Settings = DEFAULTS) -> dict[str, str]:
    """Return the absolute and z-score conditions for an hour. Either one triggers a spike alert."""
    return {
        "hr_max": f"max_hr >= {settings.spike_hr}",
        "hr_z": f"abs(hr_z) >= {settings.spike_z}",
    }


def build_spike_rule(settings: Settings = DEFAULTS) -> AlertRule:
    """Build the rule for hours with a high peak heart rate or a mean far above or below baseline."""
    return AlertRule(
        fires=" OR ".join(spike_conditions(settings).values()),
        critical=f"max_hr >= {settings.critical_hr}",
        statistic="max_hr",
        local_hour="local_hour",
        hr_z="hr_z",
    )


def hourly_alerts(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ``hr_spike`` alerts for hourly rows that include baselines."""
    return evaluate_rules(hourly, {"hr_spike": build_spike_rule(settings)})


def daily_alerts(
    daily: DataFrame, settings: Settings = DEFAULTS, types: Sequence[str] = DAILY_TYPES
) -> DataFrame:
    """Return alerts for the selected daily rules. Spark prunes columns only the other rules need.

    * ``low_spo2``: every day with minimum blood oxygen below the threshold.
    * ``low_activity``: a user's latest days with a low moving average of steps, however old.
    * ``sleep_reduction``: the same for sleep, with the user's current sleep trend.
    * ``rhr_rising_trend``: a user's latest day, if their mean heart rate is trending upward.
    """
    return build_alerts_from_averages(
        windows.with_moving_averages(daily, settings), settings, types
    )


def moving_average_conditions(settings: Settings = DEFAULTS) -> tuple[str, str]:
    """Return the low-activity and short-sleep conditions on a day's moving averages."""
    return (
        f"steps_average < {settings.low_steps}",
        f"sleep_average < {settings.short_sleep_hrs}",
    )


def build_alerts_from_averages(
    daily: DataFrame, settings: Settings = DEFAULTS, types: Sequence[str] = DAILY_TYPES
) -> DataFrame:
    """Compute ``daily_alerts`` for daily rows that already include moving averages."""
    is_low_activity, is_short_sleep = moving_average_conditions(settings)
    rules = {
        "low_spo2": AlertRule(
            fires=f"min_spo2 < {settings.low_spo2}",
            critical=f"min_spo2 < {settings.critical_spo2}",
            statistic="min_spo2",
        ),
        "low_activity": AlertRule(
            fires=f"{is_low_activity} AND low_days_since <= {settings.activity_alerts}",
            statistic="steps_average",
            value_places=0,
        ),
        "sleep_reduction": AlertRule(
            fires=f"{is_short_sleep} AND short_days_since <= {settings.sleep_alerts}",
            statistic="sleep_average",
            value_places=2,
            slope="coalesce(sleep_slope, 0)",
            slope_places=4,
        ),
        "rhr_rising_trend": AlertRule(
            fires=f"recency = 1 AND hr_slope >= {settings.rising_hr_slope}",
            slope="hr_slope",
            slope_places=3,
        ),
    }

    def latest_slope_expr(value_col: str, index_col: str, num_rows: int) -> str:
        return exact.slope(
            f"IF(recency <= {num_rows}, {value_col}, NULL)",
            index_col,
            windows.FULL_HISTORY_WINDOW,
        )

    running_window = (
        f"OVER ({windows.LATEST_FIRST_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    )
    indexed = daily.withColumns(
        named_exprs(
            recency=windows.RECENCY_RANK_EXPR,
            hr_index=windows.non_null_index_expr("avg_hr"),
            sleep_index=windows.non_null_index_expr("sleep_hrs"),
        )
    )
    metrics = indexed.withColumns(
        named_exprs(
            low_days_since=f"count_if({is_low_activity}) {running_window}",
            short_days_since=f"count_if({is_short_sleep}) {running_window}",
            hr_slope=latest_slope_expr("avg_hr", "hr_index", settings.rising_hr_rows),
            sleep_slope=latest_slope_expr(
                "sleep_hrs", "sleep_index", settings.sleep_trend_rows
            ),
        )
    )
    return evaluate_rules(
        metrics, {alert_type: rules[alert_type] for alert_type in types}
    )


def build_all_alerts(
    hourly: DataFrame, daily: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the alerts of all five rules. ``hourly`` must include baselines."""
    return hourly_alerts(hourly, settings).unionByName(daily_alerts(daily, settings))
