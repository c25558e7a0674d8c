"""Reusable Spark SQL expressions.

Each helper takes and returns a SQL string, which is sent to the JVM in one call regardless of
its length. This keeps planning fast, especially in streaming jobs, which replan every micro-batch.
``named`` and ``named_exprs`` convert the strings to columns. Only column names and numbers are
ever interpolated; user-supplied strings go through the ``Column`` API.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def named_exprs(**expressions: str) -> dict[str, Column]:
    """Build a mapping from keyword to column for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def evaluate_once(expression: str) -> str:
    """Wrap ``expression`` in a generator so that Spark evaluates it exactly once per row.

    The optimiser inlines a regular column's expression into every filter and lambda that uses it,
    which is very slow for an expensive expression. Generator output is never inlined.
    """
    return f"explode(array({expression}))"
