"""Validate the lines of CSV uploads against the readings schema.

A file's first line is its header. With ``by_name``, columns may appear in any order as long as
``user_id`` and ``timestamp`` are present; otherwise the standard header is required. Each line is
assigned one ``outcome``: ``header``, ``accepted``, or the first of the ``REJECTION_REASONS`` that
applies.

With ``exported``, validation also accepts what this library's own exports may contain: fractional
seconds, scientific notation, and quoted IDs with line breaks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named, evaluate_once
from vitalframe.functions.csv_fields import full_match, split_fields, unquote
from vitalframe.operators.joins import salted_join
from vitalframe.schemas import LONG, SAMPLES_SCHEMA, STRING, build_schema
from vitalframe.sources.folders import materialize

CSV_COLUMNS = ("user_id", "timestamp", "heart_rate", "spo2", "steps", "is_sleep")
REJECTION_REASONS = ("bad_header", "blank", "wrong_width", "bad_key", "bad_value")

VALIDATED_FILE_LINES_SCHEMA = build_schema(
    build_schema(file_id=STRING, line_no=LONG, outcome=STRING),
    SAMPLES_SCHEMA,
    line_text=STRING,
)

TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
NUMBER_PATTERN = r"-?\d++(?:\.\d++)?"
INTEGER_PATTERN = r"-?\d++"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_EXPORTED_TIMESTAMP_PATTERN = TIMESTAMP_PATTERN + r"(?:\.\d{1,6})?"
_EXPORTED_NUMBER_PATTERN = NUMBER_PATTERN + r"(?:E-?\d{1,3})?|-?Infinity"

# Detect lines that open or close a multiline quoted field, and the last line of a multiline ID.
_HAS_UNBALANCED_QUOTES = (
    """(length(line_text) - length(replace(line_text, '"'))) % 2 = 1"""
)
_CLOSES_QUOTED_ID = r"""line_text RLIKE r'",\d{4}-[^",]++(?:,[^",]*+){4}\z'"""

MAX_BROADCAST_SPLITS = 500_000


def _cast_if_matches(field: str, pattern: str, column: str) -> str:
    cast_expr = f"try_cast({field} AS {SAMPLES_SCHEMA[column].dataType.simpleString()})"
    return f"IF({full_match(field, pattern)}, {cast_expr}, NULL)"


def _build_value_exprs(exported: bool) -> dict[str, str]:
    """Build the expression that parses each reading column. Empty or invalid fields become null."""
    ts_pattern, number_pattern = (
        (_EXPORTED_TIMESTAMP_PATTERN, _EXPORTED_NUMBER_PATTERN)
        if exported
        else (TIMESTAMP_PATTERN, NUMBER_PATTERN)
    )
    return {
        "user_id": "IF(user_id_field = '', NULL, user_id_field)",
        "ts": _cast_if_matches("timestamp_field", ts_pattern, "ts"),
        "heart_rate": _cast_if_matches(
            "heart_rate_field", number_pattern, "heart_rate"
        ),
        "spo2": _cast_if_matches("spo2_field", number_pattern, "spo2"),
        "steps": _cast_if_matches("steps_field", INTEGER_PATTERN, "steps"),
        "is_sleep": "CASE is_sleep_field WHEN '0' THEN 0 WHEN '1' THEN 1 END",
    }


_OUTCOME_EXPR = """
    CASE WHEN usable IS NOT TRUE THEN 'bad_header'
         WHEN line_no = 1 THEN 'header'
         WHEN line_text = '' THEN 'blank'
         WHEN fields IS NULL OR size(fields) <> width THEN 'wrong_width'
         WHEN user_id IS NULL OR ts IS NULL THEN 'bad_key'
         WHEN heart_rate IS NULL AND heart_rate_field NOT IN ('', 'NaN')
           OR spo2 IS NULL AND spo2_field NOT IN ('', 'NaN')
           OR steps IS NULL AND steps_field <> ''
           OR is_sleep IS NULL AND is_sleep_field <> '' THEN 'bad_value'
         ELSE 'accepted' END
"""
IS_REJECTED = f"outcome IN {REJECTION_REASONS}"


def validate_numbered_lines(lines: DataFrame, by_name: bool = False) -> DataFrame:
    """Validate uploads stored as a table of ``file_id``, ``line_no`` and ``line_text``."""
    layouts = _with_layout(extract_headers(lines), by_name)
    return _validate_lines(salted_join(lines, layouts, ["file_id"], "left"))


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, with any byte-order mark removed."""
    header_expr = f"regexp_replace(line_text, '^{_BYTE_ORDER_MARK}', '') AS header"
    return lines.filter("line_no = 1").selectExpr("file_id", header_expr)


def validate_file_lines(
    lines: DataFrame, by_name: bool = False, exported: bool = False
) -> DataFrame:
    """Validate lines read directly by ``sources.uploads``, where ``file_id`` is the file path.

    The first pass aggregates each file split to one row to derive headers and line numbers. The
    second pass rereads and parses the files, so no copy of them is stored. Both passes must see the
    same splits, which holds within a micro-batch or under ``pin_file_splits``.
    """
    lines = lines.withColumns(named_exprs(serial="monotonically_increasing_id()"))
    file_window = "OVER (PARTITION BY file_id ORDER BY split ROWS UNBOUNDED PRECEDING)"
    # With collect_set present, Spark computes the ``top`` string by hash aggregation. Without it,
    # Spark sorts every line.
    split_aggs = named(
        start="min(serial)",
        size="count(1)",
        top="min_by(line_text, serial)",
        ragged=(
            f"array_max(collect_set({_HAS_UNBALANCED_QUOTES}))" if exported else "false"
        ),
    )
    splits = materialize(
        lines.groupBy("file_id", "split")
        .agg(*split_aggs)
        .selectExpr(
            "file_id",
            "split",
            f"sum(size) {file_window} - size + 1 - start AS shift",
            f"first(top) {file_window} AS header",
            "bool_or(ragged) OVER (PARTITION BY file_id) AS ragged",
        )
    )
    n_splits, n_unbalanced_splits = splits.selectExpr(
        "count(1)", "count_if(ragged)"
    ).first()
    layouts = _with_layout(splits, by_name)
    layouts = F.broadcast(layouts) if n_splits <= MAX_BROADCAST_SPLITS else layouts
    numbered_lines = lines.join(layouts, ["file_id", "split"])
    numbered_lines = numbered_lines.withColumns(named_exprs(line_no="serial + shift"))
    if n_unbalanced_splits:
        numbered_lines = numbered_lines.filter("NOT ragged").unionByName(
            _merge_multiline_ids(numbered_lines.filter("ragged"))
        )
    return _validate_lines(numbered_lines, exported)


def accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed readings, with their source file and line number."""
    return validated_lines.filter("outcome = 'accepted'").selectExpr(
        "file_id", "line_no", *SAMPLES_SCHEMA.names
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection ``reason``."""
    return validated_lines.filter(IS_REJECTED).selectExpr(
        "file_id", "line_no", "line_text", "outcome AS reason"
    )


def build_file_report(validated_lines: DataFrame) -> DataFrame:
    """Report each file's header validity, missing columns and data line counts by outcome."""
    outcome_counts = {
        outcome: f"count_if(line_no > 1 AND outcome = '{outcome}')"
        for outcome in (*REJECTION_REASONS, "accepted")
    }
    return validated_lines.groupBy("file_id", "missing_columns", "usable").agg(
        *named(data_lines="count_if(line_no > 1)", **outcome_counts)
    )


def _with_layout(headers: DataFrame, by_name: bool) -> DataFrame:
    """Replace ``header`` with its column positions, width, missing columns and ``usable`` flag."""
    names_expr = f"transform({split_fields('header')}, name -> {unquote('name')})"
    position_exprs = {
        f"{name}_at": f"CAST(array_position(names, '{name}') AS INT)"
        for name in CSV_COLUMNS
    }
    has_key_columns = (
        "array_contains(names, 'user_id') AND array_contains(names, 'timestamp')"
    )
    return (
        headers.withColumns(named_exprs(names=names_expr))
        .withColumns(
            named_exprs(
                usable=(
                    has_key_columns
                    if by_name
                    else f"header = '{','.join(CSV_COLUMNS)}'"
                ),
                width="size(names)",
                missing_columns=f"array_join(array_except(array{CSV_COLUMNS}, names), ',')",
                **position_exprs,
            )
        )
        .drop("header", "names")
    )


def _merge_multiline_ids(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a multiline quoted ID into a single record.

    An opening quote with no matching closing line invalidates only its own line.
    """
    role_expr = f"""
        CASE WHEN NOT {_HAS_UNBALANCED_QUOTES} THEN NULL
             WHEN {_CLOSES_QUOTED_ID} THEN 0
             WHEN startswith(line_text, '"') THEN line_no
             ELSE -1 END"""
    file_window = "IGNORE NULLS OVER (PARTITION BY file_id ORDER BY line_no)"
    opening_line_no = f"lag(role) {file_window}"
    is_closed = f"coalesce(role, lead(role) {file_window}) = 0"
    record_id = f"IF({opening_line_no} > 0 AND {is_closed}, {opening_line_no}, line_no)"
    sorted_lines = "sort_array(collect_list(struct(line_no, line_text)))"
    merge_aggs = {name: f"min({name})" for name in lines.columns if name != "file_id"}
    merge_aggs["line_text"] = rf"concat_ws('\n', {sorted_lines}.line_text)"
    with_record_ids = lines.withColumns(named_exprs(role=role_expr)).withColumns(
        named_exprs(record=record_id)
    )
    return (
        with_record_ids.groupBy("file_id", "record")
        .agg(*named(**merge_aggs))
        .drop("record")
    )


def _validate_lines(lines: DataFrame, exported: bool = False) -> DataFrame:
    field_exprs = {
        f"{name}_field": unquote(f"get(fields, {name}_at - 1)") for name in CSV_COLUMNS
    }
    return (
        lines.withColumns(
            named_exprs(fields=f"IF(usable, {split_fields('line_text')}, NULL)")
        )
        .withColumns(named_exprs(**field_exprs))
        .withColumns(named_exprs(**_build_value_exprs(exported)))
        .withColumns(named_exprs(outcome=evaluate_once(_OUTCOME_EXPR)))
        .selectExpr(
            "file_id",
            "line_no",
            "outcome",
            *SAMPLES_SCHEMA.names,
            f"IF({IS_REJECTED}, line_text, NULL) AS line_text",
            "usable IS TRUE AS usable",
            f"coalesce(missing_columns, '{','.join(CSV_COLUMNS)}') AS missing_columns",
        )
    )
