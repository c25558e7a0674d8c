"""Schema definitions and validation for input tables and stored results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

USER_DAY_KEY = ("user_id", "local_date")
USER_HOUR_KEY = ("user_id", "local_date", "local_hour")
ALERT_KEY = ("user_id", "type", "local_date", "local_hour")


def build_schema(*parts: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def without(schema: StructType, *names: str) -> StructType:
    """Return a copy of ``schema`` with the named columns dropped."""
    return build_schema(field for field in schema if field.name not in names)


_DAY_KEY_SCHEMA = build_schema(user_id=STRING, local_date=DATE)
_HOUR_KEY_SCHEMA = build_schema(_DAY_KEY_SCHEMA, local_hour=INT)

MEASURES_SCHEMA = build_schema(
    avg_hr=DOUBLE,
    max_hr=DOUBLE,
    min_spo2=DOUBLE,
    avg_spo2=DOUBLE,
    total_steps=LONG,
    sleep_mins=LONG,
)

SAMPLES_SCHEMA = build_schema(
    user_id=STRING,
    ts=TIMESTAMP_NTZ,
    heart_rate=DOUBLE,
    spo2=DOUBLE,
    steps=LONG,
    is_sleep=INT,
)
HOURLY_REPORTS_SCHEMA = build_schema(
    _HOUR_KEY_SCHEMA, build_schema(report_id=LONG), MEASURES_SCHEMA
)
DAILY_REPORTS_SCHEMA = build_schema(
    _DAY_KEY_SCHEMA, build_schema(report_id=LONG), MEASURES_SCHEMA
)

INPUT_SCHEMAS = {
    "readings": build_schema(SAMPLES_SCHEMA, received_at=TIMESTAMP_NTZ),
    "hourly_feed": build_schema(HOURLY_REPORTS_SCHEMA, received_at=TIMESTAMP_NTZ),
    "daily_feed": build_schema(DAILY_REPORTS_SCHEMA, received_at=TIMESTAMP_NTZ),
    "upload_lines": build_schema(file_id=LONG, line_no=INT, line_text=STRING),
    "hour_labels": build_schema(_HOUR_KEY_SCHEMA, label_id=LONG, is_anomaly=INT),
    "api_requests": build_schema(
        request_id=LONG,
        endpoint=STRING,
        user_id=STRING,
        severity=STRING,
        alert_type=STRING,
        max_alerts=INT,
        max_days=INT,
    ),
    "wearers": build_schema(user_id=STRING, cohort=STRING, model_id=LONG),
    "device_models": build_schema(model_id=LONG, sample_minutes=INT),
}

BASELINES_SCHEMA = build_schema(
    hr_baseline=DOUBLE,
    hr_std_baseline=DOUBLE,
    spo2_baseline=DOUBLE,
    step_baseline=DOUBLE,
    hr_z=DOUBLE,
)
HOURLY_BASELINES_SCHEMA = build_schema(
    _HOUR_KEY_SCHEMA, build_schema(avg_hr=DOUBLE), BASELINES_SCHEMA
)
DAYS_SCHEMA = build_schema(_DAY_KEY_SCHEMA, MEASURES_SCHEMA, sleep_hrs=DOUBLE)

MINUTE_TIER_SCHEMA = build_schema(
    SAMPLES_SCHEMA, local_date=DATE, local_hour=INT, weekday=INT
)
HOURLY_TIER_SCHEMA = build_schema(_HOUR_KEY_SCHEMA, MEASURES_SCHEMA, BASELINES_SCHEMA)
DAILY_TIER_SCHEMA = build_schema(
    _DAY_KEY_SCHEMA, MEASURES_SCHEMA, hr_baseline=DOUBLE, sleep_hrs=DOUBLE
)

ALERT_FIELDS = build_schema(
    type=STRING,
    severity=STRING,
    local_date=DATE,
    local_hour=INT,
    value=DOUBLE,
    hr_z=DOUBLE,
    trend_slope=DOUBLE,
)
ALERTS_SCHEMA = build_schema(build_schema(user_id=STRING), ALERT_FIELDS)
PRIORITISED_ALERTS_SCHEMA = build_schema(
    build_schema(position=LONG), ALERTS_SCHEMA, severity_rank=INT, message=STRING
)

SUMMARY_FIELDS = build_schema(
    last_updated=DATE,
    avg_hr_today=DOUBLE,
    avg_spo2_today=DOUBLE,
    total_steps_today=LONG,
    sleep_hrs_last_night=DOUBLE,
    hr_baseline=DOUBLE,
    seven_day_avg_steps=LONG,
    seven_day_avg_sleep_hrs=DOUBLE,
)
SUMMARIES_SCHEMA = build_schema(build_schema(user_id=STRING), SUMMARY_FIELDS)

_UPCASTABLE_TYPES = {
    INT: (ByteType(), ShortType()),
    LONG: (ByteType(), ShortType(), INT),
    DOUBLE: (ByteType(), ShortType(), INT),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType, name: str = "input") -> DataFrame:
    """Select the columns of ``schema`` from ``df``, replacing NaN with null.

    Narrower integer types are upcast. Any other mismatch raises a single ``SchemaError`` listing
    every invalid column, before any data is read.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, select_exprs = [], []
    for field in schema:
        column = field.name
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(column)
        if actual_type is None:
            errors.append(f"{column} is missing")
        elif actual_type in _UPCASTABLE_TYPES.get(field.dataType, ()):
            column = f"CAST({column} AS {expected_type})"
        elif actual_type != field.dataType:
            errors.append(
                f"{column} is {actual_type.simpleString()}, expected {expected_type}"
            )
        if field.dataType == DOUBLE:
            column = f"nanvl({column}, NULL)"
        select_exprs.append(f"{column} AS {field.name}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)
