"""Configurable ranges, window sizes and thresholds for all jobs."""

from dataclasses import dataclass, fields
from typing import NamedTuple


class Range(NamedTuple):
    """Inclusive range of valid sensor values."""

    low: float
    high: float


@dataclass(frozen=True)
class Settings:
    """Configuration for the cleaning stages, per-user baselines and alert rules.

    Window sizes ending in ``_rows`` count a user's rows, not elapsed time: a minute, hour or day
    without data does not count towards the window.
    """

    # Cleaning: gap-fill limit, rolling median window size and valid sensor ranges.
    fill_rows: int = 5
    median_rows: int = 5
    heart_rate_range: Range = Range(30, 220)
    spo2_range: Range = Range(70, 100)
    steps_range: Range = Range(0, 300)

    # Sensor values are rounded to this many decimal places before averaging.
    # Means are exact while a group's sum stays below 2 ** 53 units of the last decimal place.
    sensor_places: int = 6

    # Per-user baselines: a week of hourly rows, with at least a day's worth of non-null values.
    baseline_rows: int = 168
    baseline_min_values: int = 24

    # Heart-rate spike thresholds, in bpm and in standard deviations from the baseline.
    spike_hr: float = 150
    critical_hr: float = 160
    spike_z: float = 3

    # Low blood oxygen thresholds, in percent.
    low_spo2: float = 93
    critical_spo2: float = 90

    # Minutes without a normal reading before a low-oxygen alert is escalated.
    first_escalation_minutes: int = 5
    second_escalation_minutes: int = 15

    # Tolerance in bpm between a report and the samples in its period, and the hours for which the
    # streaming join retains both sides. Later rows are still processed, at a higher cost.
    conflict_hr: float = 10
    join_horizon_hours: int = 72

    # Low activity, in steps per day, and how many of a user's latest low days are reported.
    low_steps: float = 3000
    activity_rows: int = 7
    activity_alerts: int = 3

    # Short sleep, in hours, and how many of a user's latest short-sleep days are reported.
    short_sleep_hrs: float = 6
    sleep_rows: int = 5
    sleep_trend_rows: int = 10
    sleep_alerts: int = 2

    # Minimum number of values for a moving average of steps or sleep.
    average_min_values: int = 3

    # Rising heart rate, in bpm per day.
    rising_hr_slope: float = 1
    rising_hr_rows: int = 7

    # Alerts of equal severity are listed oldest first unless this is set.
    newest_alerts_first: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if field.type is int and not (isinstance(value, int) and value >= 1):
                raise ValueError(
                    f"{field.name} must be a whole number from 1, not {value!r}"
                )
            if field.type is float and not isinstance(value, int | float):
                raise ValueError(f"{field.name} must be a number, not {value!r}")
            if field.type is Range and not (
                isinstance(value, Range) and value.low <= value.high
            ):
                raise ValueError(
                    f"{field.name} must be a Range from low to high, not {value!r}"
                )
        if self.median_rows % 2 == 0:
            raise ValueError("median_rows must be odd, so that the window has a centre")

    @property
    def cleaning_reach(self) -> int:
        """Number of raw rows on either side that can affect a cleaned row."""
        return self.fill_rows + self.median_rows // 2


DEFAULTS = Settings()
