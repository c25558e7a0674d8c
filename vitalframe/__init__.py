"""Cleaning, rollups, alerts and reports for wearable-sensor data, on Apache Spark."""

from vitalframe.settings import DEFAULTS, Range, Settings

__all__ = ["DEFAULTS", "Range", "Settings"]
