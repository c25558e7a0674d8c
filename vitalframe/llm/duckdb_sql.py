"""Reference DuckDB SQL implementations of the corpus jobs, used to verify the Spark jobs in tests.

The queries enumerate every n-gram and compare all pairs, so they only suit small tables.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_DOCUMENTS_CTE = """docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, source, coalesce(text, '') AS text FROM documents
)"""

# Find the smallest id in each connected component. ``links`` must list edges in both directions.
_COMPONENT_ROOTS_CTE = """reached(id, root) AS (
    SELECT id, id FROM links GROUP BY id HAVING id <= min(other)
    UNION
    SELECT other, root FROM reached JOIN links USING (id)
), roots AS (
    SELECT id, min(root) AS root FROM reached GROUP BY id
)"""


def _ngrams_cte(width: int, text_expr: str = "text") -> str:
    """Build a CTE of each word in ``docs`` and the n-gram of up to ``width`` words it starts."""
    return f"""phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = {width} AS is_full
    FROM (
        SELECT n, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT n, doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS words FROM docs)
    )
    WINDOW ahead AS (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )
)"""


def _covered_words_cte(width: int, condition: str) -> str:
    """Build CTEs that flag words ``covered`` by a ``width``-word n-gram matching ``condition``."""
    return f"""{_ngrams_cte(width)}, words AS (
    SELECT n, place, word, bool_or(marked) OVER behind AS covered
    FROM (SELECT n, place, word, (is_full AND {condition}) IS TRUE AS marked FROM phrases)
    WINDOW behind AS (PARTITION BY n ORDER BY place ROWS {width - 1} PRECEDING)
)"""


VECTOR_COMPONENTS = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS n, vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE vec_id IS NOT NULL
      AND len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.n, a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.n <> b.n
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), {_COMPONENT_ROOTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.n = vectors.n) AS n_links,
       coalesce(root, vec_id) AS component_id, coalesce(root = vec_id, true) AS kept
FROM vectors LEFT JOIN roots ON id = vec_id
"""

DOCUMENT_COMPONENTS = f"""
WITH RECURSIVE {_DOCUMENTS_CTE},
{_ngrams_cte(5, f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")},
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY n) AS size
    FROM (SELECT DISTINCT n, doc_id, phrase FROM phrases WHERE is_full OR place = 1)
), links AS MATERIALIZED (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.phrase = b.phrase AND a.doc_id <> b.doc_id
    GROUP BY a.n, a.doc_id, a.size, b.n, b.doc_id, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_COMPONENT_ROOTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.n = docs.n) AS n_shingles,
       coalesce(root, doc_id) AS component_id, coalesce(root = doc_id, true) AS kept
FROM docs LEFT JOIN roots ON id = doc_id
"""

QUALITY_RULE_RESULTS = f"""
WITH {_DOCUMENTS_CTE}, {_covered_words_cte(3, "count(*) OVER (PARTITION BY n, phrase) > 1")},
lines AS MATERIALIZED (
    SELECT n, source, md5(text) AS content, line,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), {_WORD_PATTERN}) AS normal
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, {_WORD_PATTERN})
), word_counts AS MATERIALIZED (
    SELECT n, count(word) AS n_words, CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS word_chars,
           count(*) FILTER (covered) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM docs LEFT JOIN words USING (n)
    GROUP BY n
), counted_lines AS (
    SELECT *, len(normal) AS size,
           count(DISTINCT content) OVER (PARTITION BY source, normal) > 4 AS frequent
    FROM lines JOIN word_counts USING (n)
), weighed_lines AS (
    SELECT *, IF(base_failed, NULL, 100 * risk > 70 * n_words OR n_words - risk < 25) AS victim
    FROM (SELECT *, sum(size) FILTER (frequent) OVER (PARTITION BY n) AS risk FROM counted_lines)
), judged_lines AS (
    SELECT n, line, size, frequent AND NOT (
               count(DISTINCT content) FILTER (NOT victim) OVER holders
                   < least(5, count(DISTINCT content) FILTER (victim) OVER holders)
               AND content = min(content) FILTER (victim) OVER holders
           ) AS removed
    FROM weighed_lines
    WINDOW holders AS (PARTITION BY source, normal)
), line_counts AS (
    SELECT n, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           CAST(coalesce(sum(size) FILTER (removed), 0) AS BIGINT) AS lost
    FROM docs LEFT JOIN judged_lines USING (n)
    GROUP BY n
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, n_repeat_words, base_failed, n_removed_lines, lost AS n_removed_words,
       lost > 0 AND (100 * lost > 70 * n_words OR n_words - lost < 25) AS depleted,
       NOT (base_failed OR depleted) AS kept
FROM docs JOIN word_counts USING (n) JOIN line_counts USING (n)
"""

DEDUPLICATED_WORDS = f"""
WITH {_DOCUMENTS_CTE}, {_covered_words_cte(50, "doc_id > min(doc_id) OVER (PARTITION BY phrase)")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), ''))
           AS kept_sha256
FROM docs LEFT JOIN words USING (n)
GROUP BY n, doc_id
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents
), terms AS MATERIALIZED (
    SELECT n, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM terms GROUP BY ALL HAVING count(DISTINCT n) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS MATERIALIZED (
    SELECT lang, source, term, count(n)::HUGEINT AS uses
    FROM sources JOIN kept USING (lang) LEFT JOIN terms USING (lang, source, term)
    GROUP BY ALL
), own AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
), overall AS (
    SELECT lang, term,
           1 + 1000000000 * (sum(uses) + 1) // sum(sum(uses) + 1) OVER (PARTITION BY lang) AS q
    FROM counts
    GROUP BY lang, term
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, (
        SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0)
        FROM own x JOIN own y USING (lang, term)
        WHERE lang = a.lang AND x.source = a.source AND y.source = b.source
    ) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM own JOIN overall USING (lang, term)
    WHERE uses > 0 AND p > q
)
SELECT * REPLACE (value::BIGINT AS value),
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 200
"""
