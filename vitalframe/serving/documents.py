"""JSON documents served by the read API: user profiles, recent days and trends."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from vitalframe.alerts.messages import with_messages
from vitalframe.functions import named
from vitalframe.schemas import (
    ALERTS_SCHEMA,
    DAYS_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    SUMMARIES_SCHEMA,
    build_schema,
)
from vitalframe.serving import users
from vitalframe.settings import DEFAULTS, Settings

# Maps column names to JSON keys where the two differ.
JSON_KEYS = {
    "local_date": "date",
    "local_hour": "hour",
    "seven_day_avg_steps": "7d_avg_steps",
    "seven_day_avg_sleep_hrs": "7d_avg_sleep_hrs",
    "slope_7d": "7d_slope",
    "slope_30d": "30d_slope",
}

_ALERT_WITH_MESSAGE_SCHEMA = build_schema(ALERTS_SCHEMA, message=STRING)
_SLOPES_SCHEMA = build_schema(**dict.fromkeys(users.TREND_WINDOW_ROWS, DOUBLE))


def to_json_expr(*columns: str) -> str:
    """Return a SQL expression that serialises the columns to a JSON object, keeping null fields."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"


def _alias_to_json_keys(columns: Iterable[str], prefix: str = "") -> list[str]:
    return [f"{prefix}{name} AS `{JSON_KEYS.get(name, name)}`" for name in columns]


def _build_json_schema(fields: Iterable[StructField]) -> StructType:
    return build_schema(
        **{JSON_KEYS.get(field.name, field.name): field.dataType for field in fields}
    )


class DocumentType(NamedTuple):
    """A document type's schema and the SQL expression that counts its entries."""

    schema: StructType
    entries: str


DOCUMENT_TYPES = {
    "profile": DocumentType(
        build_schema(
            user_id=STRING,
            summary=_build_json_schema(SUMMARIES_SCHEMA),
            alert_count=LONG,
            alerts=ArrayType(_build_json_schema(_ALERT_WITH_MESSAGE_SCHEMA)),
        ),
        "size(alerts)",
    ),
    "daily": DocumentType(
        build_schema(
            user_id=STRING,
            days=LONG,
            data=ArrayType(
                _build_json_schema(DAYS_SCHEMA[name] for name in users.DAY_FIELDS)
            ),
        ),
        "size(data)",
    ),
    "trend": DocumentType(
        build_schema(
            user_id=STRING,
            trends=build_schema(
                **dict.fromkeys(users.METRICS, _build_json_schema(_SLOPES_SCHEMA))
            ),
        ),
        "size(array_compact(array(trends.*)))",
    ),
}


def build_summary_documents(user_summaries: DataFrame) -> DataFrame:
    """Build a standalone summary document per user."""
    return user_summaries.selectExpr(*_alias_to_json_keys(SUMMARIES_SCHEMA.names))


def build_profile_documents(
    user_summaries: DataFrame, alerts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each user's profile: their summary and all alerts with messages, in priority order."""
    return users.profiles(
        user_summaries,
        with_messages(alerts, settings),
        settings,
        summary_fields=_alias_to_json_keys(SUMMARIES_SCHEMA.names),
        alert_fields=_alias_to_json_keys(_ALERT_WITH_MESSAGE_SCHEMA.names),
    )


def build_daily_documents(
    days: DataFrame, num_days: int = users.DEFAULT_RECENT_DAYS
) -> DataFrame:
    """Build a document per user with their latest daily metrics, newest first."""
    entry = f"struct(recency, struct({', '.join(_alias_to_json_keys(users.DAY_FIELDS))}) AS day)"
    return (
        users.get_recent_days(days, num_days)
        .groupBy("user_id")
        .agg(*named(days="count(1)", data=f"sort_array(collect_list({entry})).day"))
    )


def build_trend_documents(days: DataFrame) -> DataFrame:
    """Build a document per user with trend slopes nested by metric."""
    metric_structs = ", ".join(
        f"struct({', '.join(_alias_to_json_keys(_SLOPES_SCHEMA.names, f'{metric}.'))}) AS {metric}"
        for metric in users.METRICS
    )
    return users.compute_trend_slopes(days).selectExpr(
        "user_id", f"struct({metric_structs}) AS trends"
    )
