"""Deterministic means and slopes that do not depend on partitioning or row order.

Sensor values have few decimal places, so their means often land exactly on a rounding tie or an
alert threshold, where floating-point summation order would decide the result. These expressions
sum scaled integers and divide once. The result is the double nearest to the true value:
``bround`` rounds it half-even just as it would the exact decimal, and threshold comparisons are
exact.

``agg_clause`` is appended to each aggregate: empty for a plain ``groupBy``, otherwise an ``OVER``
or ``FILTER`` clause.
"""

# Maximum decimal places of a measure in a tier or report. Raw values have their own setting.
MEASURE_PLACES = 2


def units(value: str, places: int = MEASURE_PLACES) -> str:
    """Scale ``value`` by ``10 ** places`` and round it to an integer, stored as a double."""
    return f"rint({value} * 1e{places})"


def mean(value: str, agg_clause: str = "", places: int = MEASURE_PLACES) -> str:
    """Return the mean of the non-null values, or null if there are none."""
    return f"try_divide(sum({units(value, places)}) {agg_clause}, count({value}) {agg_clause} * 1e{places})"


def slope(value: str, index: str, agg_clause: str = "") -> str:
    """Return the least-squares slope of the non-null values, or null if there are fewer than two.

    ``index`` must increase by one between consecutive non-null values, but may start anywhere.
    """
    n = f"count({value}) {agg_clause}"
    sum_x = f"sum(IF({value} IS NULL, NULL, {index})) {agg_clause}"
    sum_y = f"sum({units(value)}) {agg_clause}"
    sum_xy = f"sum({index} * {units(value)}) {agg_clause}"
    return (
        f"try_divide(12 * ({n} * {sum_xy} - {sum_x} * {sum_y}), "
        f"(power({n}, 4) - power({n}, 2)) * 1e{MEASURE_PLACES})"
    )
