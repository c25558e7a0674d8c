"""Quality rules that remove per-host boilerplate lines and flag documents with too little left.

Only built-in Spark expressions are used. Lines are shuffled as hashes, and the text itself is only
shuffled if the caller reads the cleaned text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named, evaluate_once
from vitalframe.llm.frames import nest, materialize, unnest
from vitalframe.operators.joins import salted_join

_ROW_KEY = ["identity", "host", "content"]
_LINE_KEY = ["host", "line"]
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The lowest hash decides which text retains a line. MD5 is reproducible in any SQL engine.
_CONTENT_HASH = "bigint(conv(substr(md5(coalesce(text, '')), 1, 15), 16, 10))"

# Normalize case, numbers and whitespace before comparing lines.
_NORMALIZED_LINE = r"""
    trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0'), r'\s{2,}|[\x09-\x0D]', ' '))
"""

_HASHED_LINES = f"""
    filter(
        transform(transform(lines, line -> {_NORMALIZED_LINE}), (normal, at) -> struct(
            at AS line_no,
            xxhash64(normal) AS line,
            octet_length(normal) - octet_length(replace(normal, ' ')) + int(normal <> '') AS size)),
        hashed -> hashed.size > 0)
"""

# Pack each word trigram into a long: its hash in the upper 32 bits, its position in the lower 32.
_SORTED_TRIGRAMS = """
    sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 32) + at))
"""

# Expand trigrams with matching hashes to their text, so hash collisions cannot affect the count.
_SORTED_REPEAT_CANDIDATES = """
    sort_array(transform(
        transform(
            filter(windows, (one, i) -> shiftright(one ^ get(windows, i - 1), 32) = 0
                                     OR shiftright(one ^ get(windows, i + 1), 32) = 0),
            one -> int(one & 2147483647)),
        at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at AS at)))
"""

_REPEAT_STARTS = """
    sort_array(filter(suspects, (one, i) -> one.phrase = get(suspects, i - 1).phrase
                                         OR one.phrase = get(suspects, i + 1).phrase).at)
"""

_REPEAT_WORD_COUNT = """
    aggregate(transform(starts, (at, i) -> least(3, at - get(starts, i - 1))), 0L, (a, b) -> a + b)
"""

_REMOVED_WORD_COUNT = "coalesce(aggregate(removed.size, 0L, (a, b) -> a + b), 0)"

_CLEAN_TEXT = r"""
    IF(removed IS NULL, text, transform(array(split(text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed.line_no), i -> lines[i]),
        '\n'))[0])
"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the quality rules.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. A line is frequent if it appears
    in more than ``max_line_documents`` of a host's documents, regardless of host size. A document
    is depleted if removing frequent lines drops more than ``max_removed_percent`` of its words or
    leaves fewer than ``min_words_left``.

    The lines of a widely duplicated article are also frequent, but unlike with a menu, removing
    them depletes the documents. So if most documents containing a line would be depleted, and the
    rest alone would not make it frequent, the line is retained in one of the depleted documents.
    Documents that fail the base checks are excluded from this decision.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_removed_percent: int = 70
    min_words_left: int = 25

    @property
    def failed(self) -> str:
        """SQL predicate for documents that fail the base checks."""
        too_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return f"(n_words < {self.min_words} OR {too_repetitive})"

    @property
    def depleted(self) -> str:
        """SQL predicate for depleted documents, given the removed word count in ``lost``."""
        exceeds_max_removed = f"100 * lost > {self.max_removed_percent} * n_words"
        return f"(lost > 0 AND ({exceeds_max_removed} OR n_words - lost < {self.min_words_left}))"


def apply_quality_rules(
    documents: DataFrame, rules: LineRules = LineRules(), host_col: str = "source"
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add a ``kept`` flag, without dropping any rows.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    original text and determine ``base_failed``. ``n_removed_lines`` and ``n_removed_words``
    determine ``depleted``. ``kept`` is true if neither flag is set. Input columns with these names
    are overwritten.

    A null text has zero words and stays null. Rows with a null host are grouped as one host.
    Identical texts count as one document regardless of id, so exact duplicates are left to
    deduplication rather than treated as boilerplate. Blank lines are never removed. Long texts are
    not truncated, and empty input gives empty output.
    """
    keyed_docs = nest(
        documents,
        identity=F.xxhash64("doc_id"),
        host=F.xxhash64(host_col),
        content=F.expr(_CONTENT_HASH),
        text=F.col("text"),
    )
    # Keep the text outside the row struct so Spark can prune the column once it is not needed.
    keyed_docs = keyed_docs.withColumn("row", F.col("row").withField("text", F.lit("")))
    profiles = materialize(
        _profile_documents(keyed_docs).withColumns(
            named_exprs(base_failed=rules.failed)
        ),
        "profiles",
    )
    rule_results = (
        profiles.drop("lines")
        .distinct()
        .join(_find_boilerplate_lines(profiles, rules), _ROW_KEY, "left")
    )
    return unnest(
        keyed_docs.join(rule_results, _ROW_KEY).withColumns(
            named_exprs(lost=_REMOVED_WORD_COUNT)
        ),
        text=_CLEAN_TEXT,
        **{name: name for name in (*_COUNT_COLUMNS, "base_failed")},
        n_removed_lines="bigint(coalesce(array_size(removed), 0))",
        n_removed_words="lost",
        depleted=rules.depleted,
        kept=f"NOT (base_failed OR {rules.depleted})",
    )


def _profile_documents(df: DataFrame) -> DataFrame:
    """Compute text metrics and hashed ``lines`` for each row, in O(n log n) time for n words."""
    text_expr = "coalesce(text, '')"
    intermediate_exprs = {
        "words": rf"regexp_extract_all({text_expr}, r'\S+', 0)",
        "windows": _SORTED_TRIGRAMS,
        "suspects": _SORTED_REPEAT_CANDIDATES,
        "starts": _REPEAT_STARTS,
        "lines": rf"split({text_expr}, '\n')",
        "worded": r"filter(lines, line -> line RLIKE r'\S')",
    }
    for name, expression in intermediate_exprs.items():
        df = df.selectExpr("*", f"{evaluate_once(expression)} AS {name}")
    profile_cols = named(
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(regexp_count({text_expr}, '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(worded) - size(array_distinct(worded)))",
        n_repeat_words=_REPEAT_WORD_COUNT,
        lines=_HASHED_LINES,
    )
    return df.select(*_ROW_KEY, *profile_cols)


def _find_boilerplate_lines(profiles: DataFrame, rules: LineRules) -> DataFrame:
    """Return one row per document with boilerplate, listing the lines to drop in ``removed``."""
    document_cols = [*_ROW_KEY, "n_words", "base_failed"]
    lines = profiles.selectExpr(*document_cols, "inline(lines)")
    frequency_aggs = named(documents="count(DISTINCT content)", count="count(1)")
    frequent_lines = lines.groupBy(*_LINE_KEY).agg(*frequency_aggs)
    frequent_lines = materialize(
        frequent_lines.filter(f"documents > {rules.max_line_documents}"),
        "frequent-lines",
    )
    candidates = (
        salted_join(
            lines, frequent_lines.select(*_LINE_KEY), _LINE_KEY, counts=frequent_lines
        )
        .groupBy(*document_cols)
        .agg(*named(removed="collect_set(struct(line_no, line, size))"))
        .withColumns(named_exprs(lost=_REMOVED_WORD_COUNT))
        .withColumns(named_exprs(depleted=rules.depleted))
    )
    candidates = materialize(candidates, "frequent-holdings").selectExpr(
        *document_cols, "depleted", "inline(removed)"
    )
    depletion_aggs = named(
        victims="count_if(depleted)",
        survivors="count_if(NOT depleted)",
        keeper="min(content) FILTER (WHERE depleted)",
    )
    retained_lines = (
        candidates.filter("NOT base_failed")
        .select(*_LINE_KEY, "content", "depleted")
        .distinct()
        .groupBy(*_LINE_KEY)
        .agg(*depletion_aggs)
        .filter(f"victims > survivors AND survivors <= {rules.max_line_documents}")
    )
    joined = salted_join(
        candidates, retained_lines, _LINE_KEY, "left", counts=frequent_lines
    )
    lines_to_remove = joined.filter("content IS DISTINCT FROM keeper")
    return lines_to_remove.groupBy(*_ROW_KEY).agg(
        *named(removed="collect_set(struct(line_no, size))")
    )
