"""Find terms with a minimum document frequency per language, using iceberg prefix refinement.

A prefix's document frequency is at least that of any term starting with it. Prefixes are therefore
counted level by level, doubling in length each time, and extensions of an infrequent prefix are
pruned before the shuffle. A term is complete at the first level whose prefix length exceeds its
own, and is kept if it meets the threshold at that level.

The texts are scanned once. Each document belongs to one batch, so document frequencies can be
summed across batches, and even the most common prefix has only one row per batch and language.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.llm.frames import materialize
from vitalframe.llm.words import (
    split_bytes,
    sizes_to_offsets,
    is_run_start,
    text_slices,
)
from vitalframe.sources.datasets import Dataset
from vitalframe.sources.folders import create_work_folder

# Maximum size of the broadcast Bloom filter of frequent prefixes, in 64-bit words.
MAX_FILTER_WORDS = 1 << 22

_PREFIXES_PER_WORD = 6
_SLICE_BYTES = 16 << 20
_PREFIX_COUNT_SCHEMA = """level int, lang string, prefix binary, documents long, sources array<string>,
    counts array<long>"""


def count_frequent_terms(
    documents: DataFrame, min_documents: int = 3, initial_prefix_bytes: int = 4
) -> DataFrame:
    """Return the non-zero ``count`` of each frequent ``term`` per ``lang`` and ``source``.

    A term is a run of any length of lowercased ASCII letters and non-ASCII characters. It is
    frequent if it occurs in at least ``min_documents`` rows of the language, including duplicate
    rows. A null text, language or source is treated as empty, other columns are ignored, and empty
    input produces no terms. ``initial_prefix_bytes`` sets the prefix length of the first level and
    does not affect the result.
    """
    if min_documents < 1 or initial_prefix_bytes < 1:
        raise ValueError("min_documents and first_bytes must be positive")

    def count_partition_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                yield from _count_prefixes(batch[row_slice], initial_prefix_bytes)

    texts = documents.select(
        *group_columns(), F.col("text").cast("binary").alias("text")
    )
    partial_counts = texts.mapInArrow(count_partition_prefixes, _PREFIX_COUNT_SCHEMA)
    spark = documents.sparkSession
    dataset = Dataset(
        spark, create_work_folder(spark, "prefix-tallies"), partial_counts.schema
    )
    dataset.write(partial_counts, ["level"])

    prefix_counts, terms_by_level = dataset.read(), []
    candidates = prefix_counts.filter("level = 0")
    for level in count():
        frequent_prefixes = materialize(
            _survivors(candidates, min_documents), "prefixes"
        )
        terms_by_level.append(frequent_prefixes.filter("source IS NOT NULL"))
        incomplete = frequent_prefixes.filter("source IS NULL")
        if not (n_incomplete := incomplete.count()):
            break
        extensions = prefix_counts.filter(f"level = {level + 1}")
        candidates = _filter_by_parent_prefix(
            extensions, incomplete, n_incomplete, initial_prefix_bytes << level
        )
    terms = reduce(DataFrame.unionByName, terms_by_level)
    return terms.selectExpr("lang", "source", "string(prefix) AS term", "count")


def group_columns() -> list:
    """Return the ``lang`` and ``source`` columns, with nulls replaced by empty strings."""
    return named(
        lang="coalesce(string(lang), '')", source="coalesce(string(source), '')"
    )


def _survivors(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Return the frequent prefixes: one row per source if complete, else one with a null source."""
    document_frequency = "sum(documents) OVER (PARTITION BY prefix, lang)"
    source_counts = "inline_outer(arrays_zip(sources, counts)) AS (source, count)"
    return (
        candidates.withColumns(named_exprs(documents=document_frequency))
        .filter(f"documents >= {min_documents}")
        .selectExpr("prefix", "lang", source_counts)
        .groupBy("prefix", "lang", "source")
        .agg(*named(count="sum(count)"))
    )


def _filter_by_parent_prefix(
    extensions: DataFrame, parents: DataFrame, n_parents: int, width: int
) -> DataFrame:
    """Keep the ``extensions`` whose first ``width`` bytes match a Bloom filter of ``parents``.

    False positives are infrequent, like their parent prefix, so they are dropped when counted.
    """
    n_words = min(n_parents // _PREFIXES_PER_WORD + 1, MAX_FILTER_WORDS)
    prefix_hash = f"xxhash64(lang, substr(prefix, 1, {width}))"
    word_index = f"pmod(shiftright({prefix_hash}, 12), {n_words})"
    bitmask = f"shiftleft(1L, int({prefix_hash} & 63)) | shiftleft(1L, int(shiftright({prefix_hash}, 6) & 63))"
    bloom_filter = parents.groupBy(*named(word=word_index)).agg(
        *named(bits=f"bit_or({bitmask})")
    )
    probed = extensions.withColumns(named_exprs(word=word_index, wanted=bitmask)).join(
        F.broadcast(bloom_filter), "word"
    )
    return probed.filter("(bits & wanted) = wanted").select(*extensions.columns)


def _split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenise ``texts`` into dictionary-encoded terms and the row index of each occurrence."""
    encoded = texts.fill_null(b"").to_pylist()
    byte_values = np.frombuffer(b" ".join([b"", *encoded, b""]).lower(), np.uint8)
    in_term = (byte_values >= 0x80) | (byte_values - np.uint8(ord("a")) < 26)
    boundaries = np.flatnonzero(in_term[1:] != in_term[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    terms_per_row = np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in encoded]))
    )
    terms = split_bytes(byte_values[in_term], sizes_to_offsets(ends - starts))
    return terms.dictionary_encode(), np.repeat(np.arange(len(texts)), terms_per_row)


def _count_prefixes(
    batch: pa.RecordBatch, initial_prefix_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Count documents per level, language and prefix, and complete-term occurrences per source."""
    occurrences, rows = _split_terms(batch["text"])
    term_ids = occurrences.indices.to_numpy()
    vocabulary = occurrences.dictionary
    lengths = pc.binary_length(vocabulary).to_numpy()
    langs, sources = (batch[name].dictionary_encode() for name in ("lang", "source"))
    lang_ids = langs.indices.to_numpy()
    source_ids = sources.indices.to_numpy()
    n_rows = len(batch)
    n_langs = len(langs.dictionary)
    n_sources = len(sources.dictionary)
    level = 0
    while len(term_ids):
        width = initial_prefix_bytes << level
        prefixes = pc.binary_slice(vocabulary, 0, width).dictionary_encode()
        prefix_ids = prefixes.indices.to_numpy().astype(np.int64)[term_ids]
        postings = np.sort(prefix_ids * n_rows + rows)
        posting_prefixes, posting_rows = np.divmod(
            postings[is_run_start(postings)], n_rows
        )
        prefix_lang_keys, doc_counts = np.unique(
            posting_prefixes * n_langs + lang_ids[posting_rows], return_counts=True
        )

        is_complete = (lengths < width)[term_ids]
        group_ids = (lang_ids.astype(np.int64) * n_sources + source_ids)[
            rows[is_complete]
        ]
        occurrence_keys = prefix_ids[is_complete] * (n_langs * n_sources) + group_ids
        term_keys, counts = np.unique(occurrence_keys, return_counts=True)
        offsets = np.append(
            np.searchsorted(term_keys, prefix_lang_keys * n_sources), len(term_keys)
        ).astype(np.int32)
        source_names = sources.dictionary.take(term_keys % n_sources)
        yield pa.record_batch(
            {
                "level": np.full(len(prefix_lang_keys), level, np.int32),
                "lang": langs.dictionary.take(prefix_lang_keys % n_langs),
                "prefix": prefixes.dictionary.take(prefix_lang_keys // n_langs).cast(
                    pa.binary()
                ),
                "documents": doc_counts,
                "sources": pa.ListArray.from_arrays(offsets, source_names),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )
        term_ids = term_ids[~is_complete]
        rows = rows[~is_complete]
        level = level + 1
