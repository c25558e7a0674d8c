"""Build responses for a table of read API requests in batch.

Each distinct response is computed once and joined to the matching requests. Requests are skewed
towards a few users, so that final join is salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.alerts.listing import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    collect_by_priority_expr,
    priority_rank_expr,
)
from vitalframe.alerts.rules import ALERT_TYPES
from vitalframe.functions import named_exprs, named
from vitalframe.operators.joins import salted_join
from vitalframe.schemas import SUMMARY_FIELDS
from vitalframe.serving.users import (
    DAY_FIELDS,
    DEFAULT_RECENT_DAYS,
    MAX_RECENT_DAYS,
    get_recent_days,
)
from vitalframe.settings import DEFAULTS, Settings
from vitalframe.sources.folders import materialize

ENDPOINTS = ("users", "summary", "alerts", "profile", "daily", "trend")

_PAGE_SIZE_EXPR = f"coalesce(max_alerts, {DEFAULT_PAGE_SIZE})"
_DAY_COUNT_EXPR = f"coalesce(max_days, {DEFAULT_RECENT_DAYS})"
_IS_VALID_PAGE_SIZE = f"{_PAGE_SIZE_EXPR} BETWEEN 1 AND {MAX_PAGE_SIZE}"
_IS_VALID_DAY_COUNT = f"{_DAY_COUNT_EXPR} BETWEEN 1 AND {MAX_RECENT_DAYS}"
_IS_ALL_USERS_REQUEST = "coalesce(user_id, '') = ''"

_REASON_EXPR = f"""
    CASE WHEN endpoint NOT IN {ENDPOINTS} THEN 'unknown_endpoint'
         WHEN endpoint = 'alerts' AND NOT {_IS_VALID_PAGE_SIZE} THEN 'bad_range'
         WHEN endpoint = 'daily' AND NOT {_IS_VALID_DAY_COUNT} THEN 'bad_range'
         WHEN endpoint = 'users' THEN 'ok'
         WHEN {_IS_ALL_USERS_REQUEST} THEN IF(endpoint IN ('summary', 'alerts'), 'ok', 'unknown_user')
         ELSE IF(known, 'ok', 'unknown_user') END
"""
_STATUS_EXPR = "CASE reason WHEN 'ok' THEN 200 WHEN 'bad_range' THEN 422 ELSE 404 END"

# Request filter columns. An empty string is a wildcard.
_FILTER_COLUMNS = ["user_filter", "severity_filter", "type_filter"]
_PAGE_FIELDS = ("user_id", "type", "severity", "local_date", "local_hour", "value")
_SEVERITIES = ("critical", "warning", "info")
_PAGE_SHARDS = 256


def check_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each request's ``status`` and ``reason``, given the distinct known ``users``."""
    known_users = users.selectExpr("user_id", "true AS known")
    return (
        salted_join(
            requests.drop("severity", "alert_type"), known_users, ["user_id"], "left"
        )
        .selectExpr("request_id", f"{_REASON_EXPR} AS reason")
        .selectExpr("request_id", f"{_STATUS_EXPR} AS status", "reason")
    )


def build_user_list_responses(requests: DataFrame, user_list: DataFrame) -> DataFrame:
    """Return the user count and the first and last user IDs for each ``users`` request."""
    agg_exprs = "count(1) AS users_returned, min(user_id) AS first_user_id, max(user_id) AS last_user_id"
    user_list_requests = requests.filter("endpoint = 'users'")
    responses = user_list_requests.withColumn(
        "answer", user_list.selectExpr(f"struct({agg_exprs})").scalar()
    )
    return responses.selectExpr("request_id", "200 AS status", "answer.*")


def build_summary_responses(
    requests: DataFrame, user_summaries: DataFrame
) -> DataFrame:
    """Return the requested user's summary for each ``summary`` request.

    A request for all users is served from the stored summaries, so only their count is returned.
    """
    summary_requests = requests.filter("endpoint = 'summary'").select(
        "request_id", "user_id"
    )
    responses = salted_join(
        summary_requests, user_summaries.filter("user_id <> ''"), ["user_id"], "left"
    )
    is_known_user = "last_updated IS NOT NULL"
    user_count = user_summaries.selectExpr("count(1)").scalar()
    return responses.withColumn("user_count", user_count).selectExpr(
        "request_id",
        "user_id",
        f"IF({_IS_ALL_USERS_REQUEST} OR {is_known_user}, 200, 404) AS status",
        f"IF({_IS_ALL_USERS_REQUEST}, user_count, CAST({is_known_user} AS BIGINT)) AS users_returned",
        *SUMMARY_FIELDS.names,
    )


def build_view_responses(
    requests: DataFrame, endpoint: str, view: DataFrame
) -> DataFrame:
    """Join each request to its user's rows in ``view``, for an endpoint taking only a user ID."""
    endpoint_requests = requests.filter(F.col("endpoint") == endpoint).select(
        "request_id", "user_id"
    )
    responses = salted_join(
        endpoint_requests.filter("user_id <> ''"), view, ["user_id"]
    )
    return responses.select("request_id", *view.columns)


def build_daily_responses(requests: DataFrame, days: DataFrame) -> DataFrame:
    """Return the user's most recent days for each valid ``daily`` request, one row per day."""
    daily_requests = requests.filter(
        f"endpoint = 'daily' AND {_IS_VALID_DAY_COUNT}"
    ).selectExpr("request_id", "user_id", f"{_DAY_COUNT_EXPR} AS wanted")
    histories = (
        get_recent_days(days, MAX_RECENT_DAYS)
        .groupBy("user_id")
        .agg(
            *named(
                history=f"sort_array(collect_list(struct(recency, {', '.join(DAY_FIELDS)})))"
            )
        )
    )
    return (
        salted_join(daily_requests, histories, ["user_id"])
        .selectExpr(
            "request_id",
            "user_id",
            "least(wanted, size(history)) AS days_returned",
            "slice(history, 1, wanted) AS answer",
        )
        .selectExpr("request_id", "user_id", "days_returned", "inline(answer)")
        .selectExpr("request_id", "recency", "days_returned", "user_id", *DAY_FIELDS)
    )


def build_alert_responses(
    requests: DataFrame,
    alerts: DataFrame,
    users: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a page of alerts for each valid ``alerts`` request, one row per alert.

    A request that matches nothing gets a single row with ``page_position`` and ``total`` set to 0.
    """
    alert_requests = requests.filter(
        f"endpoint = 'alerts' AND {_IS_VALID_PAGE_SIZE}"
    ).select(
        "request_id",
        *named(
            user_filter="coalesce(user_id, '')",
            severity_filter="coalesce(severity, '')",
            type_filter="coalesce(alert_type, '')",
            wanted=_PAGE_SIZE_EXPR,
        ),
    )
    known_users = users.selectExpr("user_id AS user_filter", "true AS known")
    filters = materialize(
        alert_requests.groupBy(*_FILTER_COLUMNS)
        .agg(*named(longest="max(wanted)", count="count(1)"))
        .join(known_users, "user_filter", "left")
        .filter("known OR user_filter = ''")
    )
    pages = _build_max_pages(alerts, filters, settings)
    responses = filters.select(*_FILTER_COLUMNS).join(pages, _FILTER_COLUMNS, "left")
    return (
        salted_join(alert_requests, responses, _FILTER_COLUMNS, counts=filters)
        .selectExpr(
            "request_id",
            "total",
            "posexplode_outer(slice(page, 1, wanted)) AS (place, alert)",
        )
        .selectExpr(
            "request_id",
            "coalesce(place + 1, 0) AS page_position",
            "coalesce(total, 0) AS total",
            "alert.*",
        )
    )


def _build_max_pages(
    alerts: DataFrame, filters: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the ``total`` match count and largest requested ``page`` per filter with matches.

    Filters are exploded into the severities and types they match, so the join produces only
    matching alert-filter pairs. A filter without a user matches a large share of all alerts, so it
    is replicated across shards and only the top alerts of each shard go into the final ranking.
    """

    def explode_filter_expr(name: str, values: tuple[str, ...]) -> str:
        return f"explode(filter(array{values}, value -> {name}_filter IN ('', value)))"

    last_shard = f"IF(user_filter = '', {_PAGE_SHARDS - 1}, 0)"
    exploded_filters = (
        filters.selectExpr(
            *_FILTER_COLUMNS,
            "longest",
            f"{explode_filter_expr('severity', _SEVERITIES)} AS severity",
        )
        .selectExpr("*", f"{explode_filter_expr('type', ALERT_TYPES)} AS type")
        .selectExpr("*", f"explode(sequence(0, {last_shard})) AS shard")
    )
    partition_keys = ", ".join([*_FILTER_COLUMNS, "shard"])
    shard_size = f"count(1) OVER (PARTITION BY {partition_keys})"
    top_alerts_per_shard = (
        alerts.selectExpr(*_PAGE_FIELDS)
        .withColumns(
            named_exprs(user_filter="explode(array_distinct(array(user_id, '')))")
        )
        .withColumns(named_exprs(shard=f"pmod(hash(user_id), {last_shard} + 1)"))
        .join(exploded_filters, ["user_filter", "severity", "type", "shard"])
        .withColumns(
            named_exprs(
                place=priority_rank_expr(partition_keys, settings), size=shard_size
            )
        )
        .filter("place <= longest")
    )
    sorted_alerts_expr = collect_by_priority_expr(
        f"struct({', '.join(_PAGE_FIELDS)})", settings
    )
    agg_exprs = named(
        total="sum(IF(place = 1, size, 0))",
        page=f"slice({sorted_alerts_expr}, 1, max(longest))",
    )
    return top_alerts_per_shard.groupBy(*_FILTER_COLUMNS).agg(*agg_exprs)
