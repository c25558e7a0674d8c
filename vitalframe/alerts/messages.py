"""Build notification messages for alerts."""

from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, text
from vitalframe.settings import DEFAULTS, Settings

# Format values from the unrounded statistic to avoid double rounding.
_MESSAGE_FIELD_EXPRS = {
    "value_text": f"""
        CASE type
            WHEN 'hr_spike' THEN coalesce({text.format_fixed("statistic", 0)}, 'n/a')
            WHEN 'low_activity' THEN {text.format_fixed("statistic", 0)}
            ELSE {text.format_fixed("statistic", 1)}
        END""",
    "z_text": f"CASE type WHEN 'hr_spike' THEN coalesce({text.format_fixed('hr_z', 2)}, 'n/a') END",
    "slope_text": f"""
        CASE type
            WHEN 'sleep_reduction' THEN {text.format_fixed("slope", 3, signed=True)}
            WHEN 'rhr_rising_trend' THEN {text.format_fixed("slope", 1)}
        END""",
    "when_text": f"""
        CASE type
            WHEN 'hr_spike'
                THEN {text.format_hour("local_hour")} || ' on ' || {text.format_iso_date("local_date")}
            WHEN 'low_spo2' THEN {text.format_iso_date("local_date")}
        END""",
}
MESSAGE_FIELDS = tuple(_MESSAGE_FIELD_EXPRS)


def with_messages(alerts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each alert's ``message`` and the formatted fields used to build it."""
    message_expr = f"""
        CASE type
            WHEN 'hr_spike' THEN
                'Unusual heart rate at ' || when_text || ': peak ' || value_text
                || ' bpm, z-score ' || z_text || ' against the personal baseline.'
            WHEN 'low_spo2' THEN
                'Blood oxygen fell to ' || value_text || '% on ' || when_text
                || '; see a clinician if it stays low.'
            WHEN 'low_activity' THEN
                'Steps averaged ' || value_text || ' a day over {settings.activity_rows} days, '
                || 'short of {settings.low_steps:,.0f}; try to move a little more.'
            WHEN 'sleep_reduction' THEN
                'Sleep averaged ' || value_text || ' hours over {settings.sleep_rows} days '
                || 'and is now changing by ' || slope_text || ' hours a day.'
            WHEN 'rhr_rising_trend' THEN
                'Resting heart rate has climbed ' || slope_text || ' bpm a day over '
                || '{settings.rising_hr_rows} days, '
                || 'as it can with illness, strain or hard training.'
        END"""
    return alerts.withColumns(named_exprs(**_MESSAGE_FIELD_EXPRS)).withColumns(
        named_exprs(message=message_expr)
    )
