"""DuckDB reference implementation of the ingestion rules, used by tests to verify the Spark jobs."""

_COLUMNS = ["user_id", "timestamp", "heart_rate", "spo2", "steps", "is_sleep"]
_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _fields(line: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({line} || ',', '({_FIELD_PATTERN},)+') THEN [
            IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all({line} || ',', '{_FIELD_PATTERN},', 1)
        ] END"""


_NAMED_FIELDS = ", ".join(
    f"coalesce(fields[list_position(names, '{name}')], '') AS {name}_text"
    for name in _COLUMNS
)

VALIDATED_LINES = rf"""
WITH headers AS (
    SELECT file_id, regexp_replace(line_text, '^\x{{FEFF}}', '') AS header
    FROM upload_lines
    WHERE line_no = 1
), split AS (
    SELECT *, {_fields("header")} AS names, {_fields("line_text")} AS fields
    FROM upload_lines
    LEFT JOIN headers USING (file_id)
), picked AS (
    SELECT *, {_NAMED_FIELDS}, list_has_all(names, ['user_id', 'timestamp']) IS TRUE AS usable
    FROM split
)
SELECT *, CASE
    WHEN line_no <= 1 THEN NULL
    WHEN NOT usable THEN 'bad_header'
    WHEN line_text = '' THEN 'blank'
    WHEN len(fields) IS DISTINCT FROM len(names) THEN 'wrong_width'
    WHEN user_id_text = '' OR timestamp_text LIKE '0000%' OR timestamp_text IS DISTINCT FROM
         strftime(try_strptime(timestamp_text, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S')
        THEN 'bad_key'
    WHEN regexp_full_match(heart_rate_text, '|NaN|-?[0-9]+(\.[0-9]+)?')
     AND regexp_full_match(spo2_text, '|NaN|-?[0-9]+(\.[0-9]+)?')
     AND regexp_full_match(steps_text, '|-?[0-9]+')
     AND (steps_text = '' OR try_cast(steps_text AS BIGINT) IS NOT NULL)
     AND is_sleep_text IN ('', '0', '1')
        THEN 'accepted'
    ELSE 'bad_value' END AS outcome
FROM picked
"""

READING_COLUMNS = """
    user_id_text AS user_id, try_cast(timestamp_text AS TIMESTAMP) AS ts,
    try_cast(nullif(heart_rate_text, 'NaN') AS DOUBLE) AS heart_rate,
    try_cast(nullif(spo2_text, 'NaN') AS DOUBLE) AS spo2,
    try_cast(steps_text AS BIGINT) AS steps, try_cast(is_sleep_text AS INT) AS is_sleep
"""

READINGS_BY_NAME = f"""
SELECT file_id, line_no, {READING_COLUMNS} FROM ({VALIDATED_LINES}) WHERE outcome = 'accepted'
"""

QUARANTINE = f"""
SELECT file_id, line_no, line_text, coalesce(outcome, 'bad_header') AS reason
FROM ({VALIDATED_LINES})
WHERE NOT usable OR outcome <> 'accepted'
"""

FILE_REPORT = f"""
SELECT file_id,
       coalesce(array_to_string(
           [name FOR name IN {_COLUMNS} IF list_contains(names, name) IS NOT TRUE], ','
       ), '') AS missing_columns,
       usable, count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'bad_header') AS bad_header,
       count(*) FILTER (outcome = 'blank') AS blank,
       count(*) FILTER (outcome = 'wrong_width') AS wrong_width,
       count(*) FILTER (outcome = 'bad_key') AS bad_key,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM ({VALIDATED_LINES})
GROUP BY file_id, names, usable
"""

EXTRA_FIELDS = rf"""
WITH extras AS (
    SELECT *,
           regexp_full_match(value_text, '-?[0-9]+') AND try_cast(value_text AS BIGINT) IS NOT NULL
               AS is_integer,
           strftime(try_strptime(value_text, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') AS as_time
    FROM (
        SELECT file_id, line_no, generate_subscripts(names, 1)::INT AS column_no,
               unnest(names) AS column_name, unnest([nullif(f, '') FOR f IN fields]) AS value_text
        FROM ({VALIDATED_LINES})
        WHERE line_no > 1 AND list_has_any(names, {_COLUMNS})
          AND len(fields) = len(names) AND fields <> names
    )
    WHERE NOT list_contains({_COLUMNS}, column_name)
), types AS (
    SELECT file_id, column_no, CASE
        WHEN bool_and(is_integer) THEN 'integer'
        WHEN bool_and(regexp_full_match(value_text, 'NaN|-?[0-9]+(\.[0-9]+)?')) THEN 'number'
        WHEN bool_and(value_text IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(value_text IS NOT DISTINCT FROM as_time AND value_text NOT LIKE '0000%')
            THEN 'timestamp'
        ELSE 'text' END AS kind
    FROM extras
    WHERE value_text IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, line_no, column_no, column_name, value_text,
       coalesce(kind, 'empty') AS inferred_type
FROM extras LEFT JOIN types USING (file_id, column_no)
"""
