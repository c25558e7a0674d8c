"""Preserve the values of uploaded columns that are not in the readings schema.

Vendors add columns such as battery level or firmware version. A single table stores them all,
regardless of file layout, with each field as both raw text and a typed ``VARIANT``. Spark's
schema aggregation then infers the narrowest type that fits all values in a column.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

from vitalframe.functions import named_exprs, named, evaluate_once
from vitalframe.functions.csv_fields import full_match, split_fields, unquote
from vitalframe.ingest.lines import (
    CSV_COLUMNS,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    extract_headers,
)
from vitalframe.operators.joins import salted_join
from vitalframe.schemas import INT, LONG, STRING, build_schema
from vitalframe.sources.datasets import Dataset

_COLUMN_SCHEMA = build_schema(column_no=INT, column_name=STRING)
FIELDS_SCHEMA = build_schema(
    build_schema(file_id=LONG, line_no=INT),
    _COLUMN_SCHEMA,
    value_text=STRING,
    value=VariantType(),
)
PROFILES_SCHEMA = build_schema(
    build_schema(file_id=LONG), _COLUMN_SCHEMA, inferred_type=STRING, n_values=LONG
)

# (inferred type name, regex to match, SQL type inside the VARIANT), narrowest type first.
TYPE_INFERENCE_RULES = (
    ("integer", INTEGER_PATTERN, "BIGINT"),
    ("number", f"NaN|{NUMBER_PATTERN}", "DOUBLE"),
    ("boolean", "true|false", "BOOLEAN"),
    ("timestamp", TIMESTAMP_PATTERN, "TIMESTAMP_NTZ"),
)


class ExtraFields(NamedTuple):
    """Tables of extra column values (``fields``) and their ``profiles`` per file and column."""

    fields: Dataset
    profiles: Dataset

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "ExtraFields":
        """Return the two tables located under ``folder``."""
        return cls(
            Dataset(spark, f"{folder}/extra_fields", FIELDS_SCHEMA),
            Dataset(spark, f"{folder}/extra_columns", PROFILES_SCHEMA),
        )

    def write(self, lines: DataFrame) -> None:
        """Overwrite both tables with the extra fields found in the numbered upload lines.

        A file is included if its header has any known column, even if it cannot be loaded. A line
        is included if it is correctly quoted, has as many fields as the header and is not a
        repeated header. Columns are identified by position, since their names may be empty or
        duplicated. Empty fields become null.
        """
        layouts = _get_file_layouts(lines)
        self.fields.write(_fields(lines, layouts))
        self.profiles.write(_profile_extra_columns(self.fields.read(), layouts))

    def read(self) -> DataFrame:
        """Return every field with the ``inferred_type`` of its file and column."""
        column_types = self.profiles.read().select(
            "file_id", "column_no", "inferred_type"
        )
        typed_fields = salted_join(
            self.fields.read(), column_types, ["file_id", "column_no"], salt=["line_no"]
        )
        return typed_fields.select(*FIELDS_SCHEMA.names, "inferred_type")

    def per_line(self) -> DataFrame:
        """Collect each line's extra fields into a single ``VARIANT`` object.

        Query it with, for example, ``variant_get(extras, '$.battery', 'int')``. For duplicate column
        names, the first column is kept. Join to readings on ``file_id`` and ``line_no``.
        """
        grouped = self.fields.read().groupBy("file_id", "line_no", "column_name")
        deduplicated = grouped.agg(*named(value="min_by(value, column_no)"))
        extras_expr = "to_variant_object(map_from_entries(collect_list(struct(column_name, value))))"
        return deduplicated.groupBy("file_id", "line_no").agg(
            *named(extras=extras_expr)
        )


def _parse_fields(line: str) -> str:
    return evaluate_once(
        f"transform({split_fields(line)}, field -> {unquote('field')})"
    )


def _get_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the header ``names`` and ``extras`` of files with both known and unknown columns."""
    indexed_columns = "transform(names, (name, at) -> struct(at + 1 AS column_no, name AS column_name))"
    return (
        extract_headers(lines)
        .selectExpr("file_id", f"{_parse_fields('header')} AS names")
        .withColumns(
            named_exprs(
                extras=f"filter({indexed_columns}, c -> c.column_name NOT IN {CSV_COLUMNS})"
            )
        )
        .filter("size(extras) BETWEEN 1 AND size(names) - 1")
    )


def _fields(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    cast_exprs = [
        f"IF({full_match('value_text', pattern)}, try_cast(value_text AS {sql_type}), NULL)"
        for _, pattern, sql_type in TYPE_INFERENCE_RULES
    ]
    variant_expr = f"coalesce({', '.join(f'{expr}::VARIANT' for expr in (*cast_exprs, 'value_text'))})"
    return (
        salted_join(lines.filter("line_no > 1"), layouts, ["file_id"])
        .withColumns(named_exprs(texts=_parse_fields("line_text")))
        .filter("array_size(texts) = size(names) AND texts <> names")
        .selectExpr("file_id", "line_no", "texts", "inline(extras)")
        .withColumns(named_exprs(value_text="nullif(texts[column_no - 1], '')"))
        .withColumns(named_exprs(value=variant_expr))
    )


def _profile_extra_columns(fields: DataFrame, layouts: DataFrame) -> DataFrame:
    """Infer the type and count the values of every extra column, even in files with no valid lines."""
    type_cases = " ".join(
        f"WHEN '{sql_type}' THEN '{type_name}'"
        for type_name, _, sql_type in TYPE_INFERENCE_RULES
    )
    type_expr = f"CASE schema_of_variant_agg(value) WHEN 'VOID' THEN 'empty' {type_cases} ELSE 'text' END"
    declared_columns = layouts.selectExpr("file_id", "inline(extras)")
    return (
        fields.unionByName(declared_columns, allowMissingColumns=True)
        .groupBy("file_id", *_COLUMN_SCHEMA.names)
        .agg(*named(inferred_type=type_expr, n_values="count(value_text)"))
    )
