"""Wall-clock arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert a ``TIMESTAMP_NTZ`` through the
session time zone, which shifts readings taken during a DST transition. Interval arithmetic does not.
"""

from datetime import datetime

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

LATE_ARRIVAL = "received_at - ts > INTERVAL 24 HOURS"
HOUR_NUMBER = "(unix_date(local_date) * 24L + local_hour)"
HOUR_START = "(CAST(local_date AS TIMESTAMP_NTZ) + local_hour * INTERVAL 1 HOUR)"
WEEK_START = "date_sub(local_date, weekday(local_date))"


def timestamp_literal(timestamp: datetime | None) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, or a typed NULL if ``timestamp`` is None."""
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        if timestamp
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def to_micros(ts: str) -> str:
    """Return SQL for the number of microseconds from ``_EPOCH`` to ``ts``."""
    return f"(({ts} - {_EPOCH}) div INTERVAL 1 MICROSECOND)"


def slot(ts: str, minutes: int = 1) -> str:
    """Return SQL for the index of the ``minutes``-long time bucket that contains ``ts``."""
    return f"(({ts} - {_EPOCH}) div INTERVAL {minutes} MINUTES)"


def slot_start(slot_index: str, minutes: int = 1) -> str:
    """Return SQL for the start timestamp of the time bucket with the given ``slot`` index."""
    return f"({_EPOCH} + ({slot_index}) * INTERVAL {minutes} MINUTES)"
