"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` schema; the mixing stage also adds a ``slot`` column.
Every stage processes texts of any length without truncation, ignores extra columns regardless of
their names, and returns an empty DataFrame for empty input.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.line_rules import apply_quality_rules
from vitalframe.llm.minhash import MinHashSettings, drop_near_duplicates
from vitalframe.llm.mixing import ordered_mixture
from vitalframe.llm.packing import pack_pieces
from vitalframe.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    default_tokenizer_file,
    read_corpus_table,
)
from vitalframe.llm.secrets import bootstrap_samples, fit_secret_model, redact_secrets
from vitalframe.llm.tokens import tokenize_into_pieces
from vitalframe.sources.datasets import Dataset
from vitalframe.sources.folders import Folder, create_work_folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or mostly boilerplate documents.

    Null and empty texts count as too short. Rows with a null source are grouped as one source.
    Duplicate rows count as one document and get the same result. Among near-duplicates that would
    be dropped as boilerplate, the one with the lowest digest retains the shared lines.
    """
    return _to_document_schema(apply_quality_rules(docs).filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on 5-word shingles).

    The threshold is inclusive. Null and empty texts never match another document, and rows with a
    null id are all kept. Rows that share an id are deduplicated to one.
    """
    return _to_document_schema(
        drop_near_duplicates(docs, MinHashSettings(threshold=0.8, shingle_words=5))
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, leaving the rest of the document intact.

    All rows are kept, including duplicates. Null texts stay null, and overlapping secrets share
    one placeholder.
    """
    return _to_document_schema(
        redact_secrets(docs, fit_secret_model(bootstrap_samples(docs)))
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cap dominant sources at their target weights and assign each document a ``slot``.

    Null and empty texts have size 1, and rows with a null source are grouped as one source.
    Duplicate rows are ordered consecutively, and deadline ties are broken by source name.
    """
    return _to_document_schema(ordered_mixture(_to_document_schema(docs)), "slot")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces, with their token ids, into sequences.

    If the input has a bigint ``slot`` column, ``sequence_id`` follows that order. A null or empty
    text yields only the end-of-document id. All rows are packed, including duplicates, and ties are
    broken by ``doc_id``.
    """
    order_cols = ["slot"] if ("slot", "bigint") in docs.dtypes else []
    tokenizer_file = default_tokenizer_file()
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, keep=order_cols
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS, order="slot" if order_cols else None)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result under ``output``.

    Rerunning with the same ``output`` skips stages that already completed for the same input.
    If ``output`` is omitted, results are kept in the shared work folder until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir)
    run_id = _compute_content_hash(docs) if output else None
    output_root = Folder(spark, output or create_work_folder(spark, "corpus"))
    for stage_name, stage_fn in STAGES:
        stage_folder = output_root.child(stage_name)
        if not (stage_folder.is_complete() and stage_folder.run() == run_id):
            result = stage_fn(spark, docs, sf_dir)
            Dataset(*stage_folder, result.schema).write(result, run=run_id)
        docs = spark.read.parquet(stage_folder.path)
    return docs


def _compute_content_hash(docs: DataFrame) -> str:
    """Return a hash of the documents' content that is independent of row order."""
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in ("doc_id", "text", "lang", "source")
    )
    row_hashes = docs.selectExpr(f"xxhash64({hash_args}) AS hash")
    checksums = row_hashes.selectExpr(
        "count(1)", "bit_xor(hash)", "sum(hash % 1000003)"
    ).first()
    return hashlib.sha256(repr(tuple(checksums)).encode()).hexdigest()[:32]


def _to_document_schema(df: DataFrame, *extra_cols: str) -> DataFrame:
    n_chars = F.length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars, *extra_cols)
