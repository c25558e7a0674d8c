"""Term distribution divergence between the sources of each language, and their distinctive terms.

Distributions are smoothed probabilities scaled by 10^9, and the chi-squared divergence is computed
in integer arithmetic, so results are exact under any partitioning. Each language's terms are
hash-partitioned into blocks of bounded size. Each block emits a partial sum for every pair of
sources along with its local top terms, so neither a hot source nor a common term causes task skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, named
from vitalframe.llm.frames import look_up, materialize
from vitalframe.llm.frequent_terms import count_frequent_terms, group_columns

SCALE = 10**9

# Approximate per-task targets: the number of term counts read and of source-pair sums returned.
BLOCK_COUNTS = 200_000
TILE_PAIRS = 1_000_000

_RANKING_BUCKETS = 256
_FINDINGS_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("lang", "source", "part", "item")]
    + [("value", pa.int64())]
)


def audit_sources(
    documents: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its own terms by divergence.

    A language's vocabulary is the V terms that ``count_frequent_terms`` finds in untruncated texts.
    A term with count c out of N in-vocabulary occurrences has the scaled probability
    1 + floor(SCALE (c + 1) / (N + V)). Given the source's probability p and a reference probability
    q, the term's chi-squared contribution is floor((p - q)^2 / q).

    Where ``part`` is 'pair', ``item`` is another source in the language, which supplies q, and
    ``value`` is the sum of all V contributions, or 0 if there are no terms. Where ``part`` is
    'term', ``item`` is a term used by the source whose p exceeds the language-wide q, and ``value``
    is its contribution; only the ``top_terms`` highest are returned. ``rank`` starts at 1 and orders
    by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. A source without terms still gets
    its 'pair' rows. Duplicate rows are counted separately, other columns are ignored, and empty
    input yields no rows.
    """
    counts = count_frequent_terms(documents, min_documents)
    zero_counts = documents.select(*group_columns(), *named(count="0L")).distinct()
    source_totals = (
        counts.drop("term")
        .unionByName(zero_counts)
        .groupBy("lang", "source")
        .agg(*named(total="sum(count)", n_counts="count(1)"))
    )
    source_totals = materialize(source_totals, "source-totals")
    vocab_sizes = counts.groupBy("lang").agg(*named(n_terms="count(DISTINCT term)"))
    layouts = source_totals.groupBy("lang").agg(
        *named(
            blocks=f"ceil(sum(n_counts) / {BLOCK_COUNTS})",
            tiles=f"least(count(1), ceil(pow(count(1), 2) / {TILE_PAIRS}))",
        )
    )
    layouts = materialize(
        layouts.join(vocab_sizes, "lang", "left").fillna(0), "languages"
    )
    n_langs = layouts.count()

    def group_by_block(df: DataFrame, block_expr: str, *columns: str):
        blocked_df = look_up(df, layouts, ["lang"], at_most=n_langs)
        blocked_df = blocked_df.withColumns(named_exprs(block=block_expr))
        tile_expr = "explode(sequence(0, tiles - 1)) AS tile"
        return blocked_df.selectExpr("lang", "block", tile_expr, *columns).groupBy(
            "block", "tile", "lang"
        )

    def compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
        return _TermBlock(terms, sources).findings(top_terms)

    term_blocks = group_by_block(
        counts, "pmod(xxhash64(term), blocks)", "source", "term", "count"
    )
    all_blocks_expr = "explode(sequence(0, blocks - 1))"
    cogrouped = term_blocks.cogroup(
        group_by_block(
            source_totals, all_blocks_expr, "source", "total", "n_terms", "tiles"
        )
    )
    schema = "lang string, source string, part string, item string, value long"
    grouped_partials = cogrouped.applyInArrow(compare_sources, schema).groupBy(
        "lang", "source", "part", "item"
    )
    return _rank_findings(grouped_partials.agg(*named(value="sum(value)")), top_terms)


def _rank_findings(findings: DataFrame, top_terms: int) -> DataFrame:
    """Rank in two stages, by hash bucket first, so no single task receives every block's candidates."""
    for bucket_key in (f", pmod(xxhash64(item), {_RANKING_BUCKETS})", ""):
        window_spec = (
            f"PARTITION BY lang, source, part{bucket_key} ORDER BY value DESC, item"
        )
        findings = findings.withColumns(
            named_exprs(rank=f"row_number() OVER ({window_spec})")
        )
        findings = findings.filter(f"part = 'pair' OR rank <= {top_terms}")
    return findings


def shares(counts: np.ndarray, smoothed_totals: np.ndarray | int) -> np.ndarray:
    """Compute 1 + floor(SCALE (count + 1) / total), using Python ints to avoid int64 overflow."""
    totals = np.maximum(np.atleast_1d(smoothed_totals), 1).astype(object)
    return ((counts.astype(object) + 1) * SCALE // totals + 1).astype(np.int64)


def _share_differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute chi-squared contributions.

    The probabilities sum to about SCALE, so neither a contribution nor their sum overflows int64.
    """
    return (p - q) ** 2 // q


class _TermBlock:
    """One block of a language's terms with their nonzero counts, plus the totals of all sources."""

    def __init__(self, terms: pa.Table, sources: pa.Table) -> None:
        sources = sources.sort_by("source")
        (self._layout,) = sources.select(["lang", "n_terms", "tile", "tiles"])[
            :1
        ].to_pylist()
        self._names = sources["source"].combine_chunks()
        encoded_terms = terms["term"].combine_chunks().dictionary_encode()
        self._terms = encoded_terms.dictionary
        self._term_of = encoded_terms.indices.to_numpy()
        self._source_of = pc.index_in(
            terms["source"].combine_chunks(), self._names
        ).to_numpy()

        counts = terms["count"].to_numpy()
        totals = sources["total"].to_numpy()
        lang_counts = np.zeros(len(self._terms), np.int64)
        np.add.at(lang_counts, self._term_of, counts)
        smoothed_totals = totals + self._layout["n_terms"]
        self._used = shares(counts, smoothed_totals[self._source_of])
        self._unused = shares(np.zeros_like(totals), smoothed_totals)
        self._overall = shares(lang_counts, totals.sum() + self._layout["n_terms"])

    def findings(self, top_terms: int) -> pa.Table:
        """Return the partial pairwise divergences and the top terms of each source in the tile."""
        tables = []
        for source in range(
            self._layout["tile"], len(self._names), self._layout["tiles"]
        ):
            source_rows = np.flatnonzero(self._source_of == source)
            term_ids = self._term_of[source_rows]
            p = self._used[source_rows]
            other_sources = np.delete(np.arange(len(self._names)), source)
            partial_sums = self._gap_sums(source, term_ids, p)[other_sources]
            tables.append(
                self._rows(
                    source, "pair", self._names.take(other_sources), partial_sums
                )
            )

            overrepresented = p > self._overall[term_ids]
            contributions = _share_differences(
                p[overrepresented], self._overall[term_ids[overrepresented]]
            )
            candidates = self._rows(
                source,
                "term",
                self._terms.take(term_ids[overrepresented]),
                contributions,
            )
            sort_order = pc.sort_indices(
                candidates, [("value", "descending"), ("item", "ascending")]
            )
            tables.append(candidates.take(sort_order[:top_terms]))
        return pa.concat_tables(tables).combine_chunks()

    def _gap_sums(
        self, source: int, term_ids: np.ndarray, term_probs: np.ndarray
    ) -> np.ndarray:
        """Sum the contributions as if all reference counts were zero, then correct for nonzero ones."""
        p = np.full(len(self._terms), self._unused[source])
        p[term_ids] = term_probs
        distinct_probs, frequencies = np.unique(p, return_counts=True)
        sums = np.zeros(len(self._names), np.int64)
        for prob, frequency in zip(distinct_probs, frequencies, strict=True):
            sums += frequency * _share_differences(prob, self._unused)
        p = p[self._term_of]
        corrections = _share_differences(p, self._used) - _share_differences(
            p, self._unused[self._source_of]
        )
        np.add.at(sums, self._source_of, corrections)
        return sums

    def _rows(
        self, source: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        keys = (self._layout["lang"], self._names[source].as_py(), part)
        key_columns = [pa.repeat(key, len(items)) for key in keys]
        return pa.table([*key_columns, items, values], schema=_FINDINGS_SCHEMA)
