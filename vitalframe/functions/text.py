"""Locale-independent formatting of numbers, dates and times for reports. Nulls are preserved."""


def format_fixed(value: str, places: int, signed: bool = False) -> str:
    """Round ``value`` half-even and format it with ``places`` decimals and no thousands separator.

    Values that round to zero have no minus sign. With ``signed``, non-negative results get a plus.
    """
    pattern = f"%{'+' if signed else ''}.{places}f"
    return _format_nullable(
        pattern, value, f"bround(CAST({value} AS DOUBLE), {places})"
    )


def format_thousands(value: str) -> str:
    """Format an integer with commas as thousands separators."""
    return _format_nullable("%,d", value, f"CAST({value} AS BIGINT)")


def format_hour(hour: str) -> str:
    """Format an hour of the day as ``HH:00``."""
    return _format_nullable("%02d:00", hour, hour)


def format_iso_date(day: str) -> str:
    """Format a date as ``YYYY-MM-DD``."""
    return f"CAST({day} AS STRING)"


def format_iso_timestamp(ts: str) -> str:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, with fractional seconds if present."""
    return f"replace(CAST({ts} AS STRING), ' ', 'T')"


def format_month_day(day: str) -> str:
    """Format a date as ``MM-DD``."""
    return f"right({format_iso_date(day)}, 5)"


def _format_nullable(pattern: str, value: str, format_arg: str) -> str:
    return f"IF({value} IS NULL, NULL, format_string('{pattern}', {format_arg}))"
