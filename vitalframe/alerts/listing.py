"""Sort, filter, paginate and count alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.alerts.messages import with_messages
from vitalframe.alerts.rules import ALERT_TYPES
from vitalframe.functions import named_exprs, named
from vitalframe.operators.numbering import with_position
from vitalframe.schemas import ALERTS_SCHEMA, PRIORITISED_ALERTS_SCHEMA
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.folders import materialize

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500

SEVERITY_RANK = "CASE severity WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 ELSE 1 END"


def priority_sort_keys(settings: Settings = DEFAULTS) -> list[str]:
    """Return ascending sort keys that define a total order: severity, date, rule, user and hour."""
    date_key = (
        "-unix_date(local_date)" if settings.newest_alerts_first else "local_date"
    )
    rule_key = f"array_position(array{ALERT_TYPES}, type)"
    return [f"-({SEVERITY_RANK})", date_key, rule_key, "user_id", "local_hour"]


def priority_rank_expr(partition_by: str, settings: Settings = DEFAULTS) -> str:
    """Return an expression for an alert's 1-based priority rank within its partition."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(priority_sort_keys(settings))})"


def collect_by_priority_expr(alert_expr: str, settings: Settings = DEFAULTS) -> str:
    """Return an aggregate that collects ``alert_expr`` in priority order. Use on bounded groups."""
    entry = f"struct(struct({', '.join(priority_sort_keys(settings))}) AS priority, {alert_expr} AS alert)"
    return f"sort_array(collect_list({entry})).alert"


def prioritise(alerts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sort alerts by priority and add ``position``, ``severity_rank`` and ``message``."""
    # Materialize first: a global sort reads its input twice, and alerts are far fewer than source rows.
    ordered = with_position(materialize(alerts), _priority_sort_columns(settings))
    ranked = with_messages(ordered, settings).withColumns(
        named_exprs(severity_rank=SEVERITY_RANK)
    )
    return ranked.selectExpr(*PRIORITISED_ALERTS_SCHEMA.names)


def filter_alerts(
    alerts: DataFrame,
    user_id: str | None = None,
    severity: str | None = None,
    alert_type: str | None = None,
) -> DataFrame:
    """Return the alerts that match all given filters. None and empty strings are ignored."""
    for column, value in {
        "user_id": user_id,
        "severity": severity,
        "type": alert_type,
    }.items():
        if value:
            alerts = alerts.filter(F.col(column) == value)
    return alerts


def get_first_page(
    alerts: DataFrame,
    limit: int = DEFAULT_PAGE_SIZE,
    *,
    user_id: str | None = None,
    severity: str | None = None,
    alert_type: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top ``limit`` matching alerts by priority, each with the ``total`` match count."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be from 1 to {MAX_PAGE_SIZE}, not {limit}")
    matches = materialize(filter_alerts(alerts, user_id, severity, alert_type))
    page = (
        matches.orderBy(*_priority_sort_columns(settings))
        .limit(limit)
        .selectExpr(
            f"posexplode({collect_by_priority_expr('struct(*)', settings)}) AS (place, alert)"
        )
        .selectExpr("place + 1L AS position", "alert.*")
        .withColumn("total", matches.selectExpr("count(1)").scalar())
    )
    return with_messages(page, settings).selectExpr(
        "position", *ALERTS_SCHEMA.names, "total", "message"
    )


def count_by_filter(alerts: DataFrame) -> DataFrame:
    """Return alert count, user count and date range for each combination of user, type and severity.

    A null dimension is a subtotal over all its values. The grand total row is returned even when
    there are no alerts.
    """
    grouping_sets = [
        ["user_id", *dims]
        for dims in (["type", "severity"], ["type"], ["severity"], [])
    ]
    per_user = alerts.groupingSets(grouping_sets, "user_id", "type", "severity").agg(
        *named(
            alert_count="count(1)",
            user_count="1L",
            first_date="min(local_date)",
            last_date="max(local_date)",
        )
    )
    # Summing the per-user rows gives exact user counts without a distinct count.
    with_rollup_rows = per_user.withColumns(
        named_exprs(user_id="explode(array(user_id, NULL))")
    )
    zero_counts = alerts.sparkSession.range(1).selectExpr(
        "0L AS alert_count", "0L AS user_count"
    )
    return (
        with_rollup_rows.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("user_id", "type", "severity")
        .agg(
            *named(
                alert_count="sum(alert_count)",
                user_count="sum(user_count)",
                first_date="min(first_date)",
                last_date="max(last_date)",
            )
        )
    )


def _priority_sort_columns(settings: Settings) -> list[Column]:
    return [F.expr(key) for key in priority_sort_keys(settings)]
