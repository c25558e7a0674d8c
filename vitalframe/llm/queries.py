"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession

from vitalframe.llm.alignment import Aligner, align_documents, count_links
from vitalframe.llm.divergence import audit_sources
from vitalframe.llm.embeddings import near_duplicate_vectors
from vitalframe.llm.frames import materialize
from vitalframe.llm.interleaving import interleave_texts
from vitalframe.llm.languages import fit_language_model, identify_languages
from vitalframe.llm.line_rules import apply_quality_rules
from vitalframe.llm.main_text import extract_main_text, fit_block_labeller
from vitalframe.llm.minhash import MinHashSettings, near_duplicates
from vitalframe.llm.mixing import mix_sources, build_explicit_weights
from vitalframe.llm.packing import pack_pieces
from vitalframe.llm.quality_model import fit_quality_model, score_quality
from vitalframe.llm.sentence_pieces import PieceModel, round_trip
from vitalframe.llm.substrings import remove_repeated_passages
from vitalframe.llm.tokens import tokenize_into_pieces
from vitalframe.sources.tables import get_table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.3

# Target mixture weights, by character count. Unlisted sources each get the default weight.
SOURCE_WEIGHTS = {"src0": 4, "src1": 3, "src2": 3, "src3": 1, "src4": 1}
DEFAULT_SOURCE_WEIGHT = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, table))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_piece_model_file() -> str:
    """Return the path of the SentencePiece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.95) and its cluster."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, without menus, ads, comments or markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard similarity >= 0.85)."""
    return near_duplicates(
        read_corpus_table(spark, data_dir), MinHashSettings(threshold=0.85)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, amount of source boilerplate removed and filter result."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    return apply_quality_rules(documents).drop("source", "text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character range and slot per document and block in the SOURCE_WEIGHTS mixture."""
    documents = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(
        documents.selectExpr("doc_id", "source", "length(text) AS n_chars"), "sizes"
    )
    weights = build_explicit_weights(doc_sizes, SOURCE_WEIGHTS, DEFAULT_SOURCE_WEIGHT)
    return mix_sources(doc_sizes, weights, size="n_chars")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected document segment's text and position in the SOURCE_WEIGHTS mixture."""
    documents = read_corpus_table(spark, data_dir)
    return interleave_texts(
        documents,
        build_explicit_weights(documents, SOURCE_WEIGHTS, DEFAULT_SOURCE_WEIGHT),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out the labels of 20% of the ids from training."""
    held_out = _in_fold_expr(0, of=5)
    documents = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    return score_quality(documents, fit_quality_model(documents, labels)).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}) AS predicted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token id checksum, sequence and offset."""
    documents = read_corpus_table(spark, data_dir)
    pieces = tokenize_into_pieces(
        documents, default_tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out 25% of the ids from training."""
    held_out = _in_fold_expr(2, of=4)
    documents = read_corpus_table(spark, data_dir)
    model = fit_language_model(documents.filter(f"NOT {held_out}"))
    spans = (
        "array_join(transform(spans, s -> concat_ws(':', s.lang, s.start, s.end)), ',')"
    )
    return identify_languages(documents, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score", f"{spans} AS spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word repeats of earlier documents and return word counts and a hash of the rest."""
    normalized_text = r"trim(regexp_replace(text, r'\s{2,}|[\x09-\x0D]', ' '))"
    return remove_repeated_passages(read_corpus_table(spark, data_dir), 50).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, with corpus-wide link counts."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    aligner = Aligner(default_tokenizer_file(), default_piece_model_file())
    return align_documents(
        documents, aligner, count_links(documents, aligner)
    ).selectExpr(
        "bigint(doc_id) AS doc_id",
        *("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids and of the decoded text."""
    model = PieceModel.from_file(default_piece_model_file())
    return round_trip(read_corpus_table(spark, data_dir), model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "lossless",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and list 200 top terms."""
    return audit_sources(
        read_corpus_table(spark, data_dir), min_documents=3, top_terms=200
    )


def _in_fold_expr(fold: int, of: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {of} <=> {fold})"
