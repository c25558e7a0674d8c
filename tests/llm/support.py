"""Helpers for building small synthetic test corpora."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df, records
from vitalframe.schemas import LONG, STRING, build_schema

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING)

# Column names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row count hash hub parent size length score kept words slot offset".split()
)
SPECIAL_COLUMN_NAMES = ["a.b", "two words"]


def random_words(seed, count):
    """Generate ``count`` random words that are unlikely to contain a repeated phrase."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_sentence(seed, count):
    return " ".join(random_words(seed, count))


def make_edge_case_texts(seed, count):
    """Generate tokenizer edge cases: whitespace, control characters, rare scripts, special tokens."""
    rng = random.Random(seed)
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "\x01",
        "\xa0",
        "a",
        "in",
        "the",
        "ing",
        "'s",
    ]
    fragments += [
        "e\u0301",
        "会",
        "员",
        "ᚠ",
        "😀",
        "𝔘",
        "\ufffd",
        "1",
        "23",
        ");",
        "--",
        "<s>",
        "<0x41>",
    ]
    fragments += ["<|endoftext|>", "<unk>", "é"]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def documents(spark, rows):
    """Create a documents DataFrame from an id-to-text mapping or tuples of the leading columns."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return create_df(
        spark, DOCUMENT_SCHEMA, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    )


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES + SPECIAL_COLUMN_NAMES, F.lit("mine"))
    )


def collect_by_id(df, *columns, key="doc_id"):
    return {row[key]: tuple(row[name] for name in columns) for row in records(df)}


def read_column_by_key(data_dir, table_name, key, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key].to_pylist(), table[column].to_pylist(), strict=True))


@contextmanager
def session_setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
