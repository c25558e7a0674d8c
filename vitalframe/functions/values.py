"""Row-level SQL expressions for sensor values."""

from vitalframe.settings import Range

SLEEP_HOURS = "bround(sleep_mins / 60, 2)"


def clamp(value: str, bounds: Range) -> str:
    """Clamp ``value`` to ``bounds``, preserving nulls."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {bounds.low}), {bounds.high}))"


def in_range(value: str, bounds: Range) -> str:
    """Check whether ``value`` is within ``bounds``, inclusive. Return null for a null input."""
    return f"({value} >= {bounds.low} AND {value} <= {bounds.high})"


def null_if_out_of_range(value: str, bounds: Range) -> str:
    """Return ``value`` if it is within ``bounds``, otherwise null."""
    return f"IF({in_range(value, bounds)}, {value}, NULL)"


def severity(is_critical: str) -> str:
    """Return ``critical`` where ``is_critical`` is true, otherwise ``warning``."""
    return f"IF({is_critical}, 'critical', 'warning')"
