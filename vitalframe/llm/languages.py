"""Language identification at the document level and, for mixed-language text, the span level.

A word is a run of letters in one script, and only languages that use that script are candidates for
it. Each candidate scores the word from its hashed character n-grams. Viterbi decoding over those
scores, with a penalty for each language switch, labels the spans.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from vitalframe.llm.frames import uniform_hash_expr, nest, unnest
from vitalframe.llm.words import (
    sizes_to_offsets,
    ragged_range,
    is_run_start,
    text_slices,
)

UNDETERMINED = "und"

# The main Unicode blocks of each script. All other letters share a single fallback script.
SCRIPTS = {
    "latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "gurmukhi": ((0x0A00, 0x0A7F),),
    "gujarati": ((0x0A80, 0x0AFF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "kannada": ((0x0C80, 0x0CFF),),
    "malayalam": ((0x0D00, 0x0D7F),),
    "sinhala": ((0x0D80, 0x0DFF),),
    "thai": ((0x0E00, 0x0E7F),),
    "lao": ((0x0E80, 0x0EFF),),
    "tibetan": ((0x0F00, 0x0FFF),),
    "myanmar": ((0x1000, 0x109F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "ethiopic": ((0x1200, 0x139F),),
    "khmer": ((0x1780, 0x17FF),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = len(SCRIPTS) + 2
_GRAM_BITS, _ORDERS = 16, 4
_NUM_COUNT_BINS = (1 << _GRAM_BITS) + _MARK
# A language uses a script if more than this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.05
_WORDS_PER_LANE = 64

_SPAN_TYPE = pa.struct(
    [("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN_TYPE))]
)


class _Words(NamedTuple):
    """A tokenized batch. Words are ranges in ``codes``: lowercase code points, 0 between words."""

    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and script usage for each language.

    ``word_limit`` caps the penalty that a single word can give a language that uses its script, and
    ``switch_penalty`` is the cost of a language switch. Both are in natural log units.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    switch_penalty: float = 12.0
    word_limit: float = 6.0

    def identify(self, texts: Sequence[str | None]) -> list[tuple]:
        """Return the dominant language, a score from 0 to 1, and the spans of each text."""
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        words = _split_words(texts)
        if not self.languages or not len(words.starts):
            return predictions
        scores = self._word_scores(words)
        labels = viterbi(scores, words.first, self.switch_penalty)
        text_ids = ragged_range(np.diff(words.first))[0]
        span_starts = np.flatnonzero(is_run_start(text_ids, labels))
        is_known_script = self.uses_script.any(axis=0)[words.scripts]
        letter_counts = np.add.reduceat(words.ends - words.starts, span_starts)
        known_letter_counts = np.add.reduceat(
            (words.ends - words.starts) * is_known_script, span_starts
        )
        span_scores = np.add.reduceat(scores, span_starts, axis=1)
        likelihoods = np.exp(span_scores - span_scores.max(axis=0), dtype=float)
        span_weights = (
            known_letter_counts
            * likelihoods[labels[span_starts], np.arange(len(span_starts))]
            / likelihoods.sum(axis=0)
        )
        span_ends = np.append(span_starts[1:], len(labels)) - 1
        span_offsets = np.searchsorted(span_starts, words.first)
        for row in np.flatnonzero(np.diff(span_offsets)):
            row_spans = slice(*span_offsets[row : row + 2])
            lang_weights = np.bincount(
                labels[span_starts[row_spans]], span_weights[row_spans]
            )
            spans = zip(
                [self.languages[label] for label in labels[span_starts[row_spans]]],
                (words.starts[span_starts[row_spans]] - words.bounds[row]).tolist(),
                (words.ends[span_ends[row_spans]] - words.bounds[row]).tolist(),
                strict=True,
            )
            score = min(lang_weights.max() / letter_counts[row_spans].sum(), 1.0)
            predictions[row] = (
                self.languages[lang_weights.argmax()],
                score,
                list(spans),
            )
        return predictions

    def _word_scores(self, words: _Words) -> np.ndarray:
        """Return a (languages, words) score matrix. Words in unknown scripts score 0 throughout."""
        ngrams = _hash_ngrams(words.codes)
        scores = np.empty((len(self.languages), len(words.starts)), np.float32)
        for row, log_probs in zip(scores, self.log_probabilities, strict=True):
            letter_scores = sum(log_probs.take(hashes) for hashes in ngrams) * (
                words.codes > 0
            )
            row[:] = np.add.reduceat(letter_scores, words.starts) / _ORDERS
        is_known_script = self.uses_script.any(axis=0)[words.scripts]
        script_mismatch = ~self.uses_script[:, words.scripts] & is_known_script
        scores = np.where(script_mismatch, -np.inf, scores * is_known_script)
        return np.where(
            script_mismatch,
            -np.inf,
            np.maximum(scores - scores.max(axis=0), -self.word_limit),
        )


def fit_language_model(
    documents: DataFrame, docs_per_language: int = 5_000, max_languages: int = 2_000
) -> LanguageModel:
    """Fit an n-gram model on ``text``, sampling about ``docs_per_language`` rows per ``lang``.

    Rows with a null in either column are skipped. Counting runs on the executors, and only a
    fixed-size table is collected per language. Each table takes 256 KiB in every Python worker and
    a few times that on the driver. To bound memory when ``lang`` does not actually hold languages,
    ``ValueError`` is raised if it has more than ``max_languages`` distinct values.
    """
    labelled = documents.select("doc_id", "lang", "text").where("lang IS NOT NULL")
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages"
        )
    languages = tuple(lang for lang, _ in doc_counts)
    counts = np.zeros((len(languages), _NUM_COUNT_BINS), np.float32)
    if languages:
        lang_id = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
            "int"
        )
        fraction = F.lit([docs_per_language / n_docs for _, n_docs in doc_counts])[
            lang_id
        ]
        sample = labelled.where(F.expr(uniform_hash_expr("doc_id")) < fraction).select(
            lang_id.alias("lang"), "text"
        )
        partition_counts = sample.mapInArrow(
            _count_ngrams_and_scripts, "lang int, cell long, count long"
        )
        totals = (
            partition_counts.groupBy("lang", "cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[totals["lang"].to_numpy(), totals["cell"].to_numpy()] = totals[
            "count"
        ].to_numpy()

    ngram_counts, script_counts = np.split(counts, [1 << _GRAM_BITS], axis=1)
    probs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    # Interpolate with the mean over all languages, so smoothing is independent of sample size.
    smoothed = 0.98 * probs + 0.02 * probs.sum(axis=0) / max(len(languages), 1) + 1e-7
    uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(languages, np.log(smoothed), uses_script)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``spans``, using only each row's full ``text``.

    Each span has a ``lang`` and the code point offsets ``start`` (its first letter) and ``end``
    (just past its last). ``lang_pred`` is the language with the most letters, weighted by the
    model's confidence in each span, and ``score`` is that weighted count as a fraction of all
    letters. Ties, such as for an unknown script, go to the most frequent training language. If the
    text is null or has no letters, or the model has no languages, the result is ``und`` with score
    0 and no spans.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def identify(texts: pa.Array) -> pa.Array:
        chunks = text_slices(texts, (4 << 20) // max(len(model.languages), 8))
        predictions = [
            pred
            for chunk in chunks
            for pred in model.identify(texts[chunk].to_pylist())
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    predicted = nest(documents, verdict=identify("text"))
    return unnest(
        predicted,
        lang_pred="verdict.lang",
        score="verdict.score",
        spans="verdict.spans",
    )


def viterbi(scores: np.ndarray, text_offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best state for each column of ``scores``. Texts start at ``text_offsets``.

    The forward pass is vectorized over short chunks (lanes), each initialized from the final scores
    of the previous lane. Lanes whose initial scores changed are recomputed until convergence, which
    exactly matches the sequential result. Since no state carries over a deficit of more than
    ``penalty``, two passes usually suffice.
    """
    n_states, n_words = scores.shape
    n_lanes = -(-n_words // _WORDS_PER_LANE)
    padded = np.zeros((n_states, n_lanes * _WORDS_PER_LANE), scores.dtype)
    padded[:, :n_words] = scores
    floors = np.full(padded.shape[1], -penalty, scores.dtype)
    floors[text_offsets[text_offsets < n_words]] = 0
    emissions = padded.reshape(n_states, n_lanes, _WORDS_PER_LANE).transpose(2, 0, 1)
    lane_floors = floors.reshape(n_lanes, _WORDS_PER_LANE).T

    trellis = np.empty(emissions.shape, scores.dtype)
    initial_scores = np.zeros((n_states, n_lanes), scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        prev_scores = initial_scores[:, stale_lanes]
        steps = emissions.take(stale_lanes, axis=2)
        for step, floor in zip(
            steps, lane_floors.take(stale_lanes, axis=1), strict=True
        ):
            step += np.maximum(prev_scores, floor)
            step -= step.max(axis=0)
            prev_scores = step
        trellis[:, :, stale_lanes] = steps
        stale_lanes = (
            np.flatnonzero((initial_scores[:, 1:] != trellis[-1, :, :-1]).any(axis=0))
            + 1
        )
        initial_scores[:, 1:] = trellis[-1, :, :-1]
    return _backtrack(
        trellis.transpose(1, 2, 0).reshape(n_states, -1)[:, :n_words],
        text_offsets,
        penalty,
    )


def _backtrack(
    trellis: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Recover each text's best path span by span, jumping back to where a switch was cheaper."""
    n_words = trellis.shape[1]
    last_switch = np.maximum.accumulate(
        np.where(trellis < -penalty, np.arange(n_words), -1), axis=1
    )
    labels = np.full(n_words, -1)
    has_words = np.diff(text_offsets) > 0
    starts = text_offsets[:-1][has_words]
    positions = text_offsets[1:][has_words] - 1
    while len(positions):
        best_states = trellis[:, positions].argmax(axis=0)
        positions = np.maximum(last_switch[best_states, positions], starts - 1)
        labels[positions + 1] = best_states
        starts, positions = starts[positions >= starts], positions[positions >= starts]
    span_starts = np.flatnonzero(labels >= 0)
    return np.repeat(labels[span_starts], np.diff(span_starts, append=n_words))


def _get_script(character: str) -> int:
    if not character.isalpha():
        return _MARK if unicodedata.category(character).startswith("M") else _NO_LETTER
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        if any(low <= ord(character) <= high for low, high in blocks):
            return script_id
    return _OTHER_SCRIPT


def _split_words(texts: Sequence[str | None]) -> _Words:
    texts = [text or "" for text in texts]
    code_points = np.frombuffer(
        " ".join([" ", *texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points))
    script_lookup = np.zeros(unique_points[-1] + 1, np.uint8)
    lowercase_lookup = np.zeros(unique_points[-1] + 1, np.uint32)
    script_lookup[unique_points] = [_get_script(chr(point)) for point in unique_points]
    lowercase_lookup[unique_points] = [
        ord(chr(point).lower()[0]) for point in unique_points
    ]
    scripts = script_lookup.take(code_points)
    if _MARK in script_lookup:
        # A combining mark inherits the script of the preceding character.
        scripts = scripts[
            np.maximum.accumulate((scripts != _MARK) * np.arange(len(scripts)))
        ]
    script_changes = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = script_changes[scripts[script_changes] > 0]
    ends = script_changes[scripts[script_changes - 1] > 0]
    bounds = sizes_to_offsets([len(text) + 1 for text in texts]) + 2
    codes = lowercase_lookup.take(code_points) * (scripts > 0)
    return _Words(
        codes, bounds, starts, ends, scripts[starts], np.searchsorted(starts, bounds)
    )


def _hash_ngrams(codes: np.ndarray) -> list[np.ndarray]:
    """Hash the n-gram around each letter, one array per order. No n-gram spans two words."""
    prev_codes = np.roll(codes, 1)
    hashes = np.ones(len(codes), np.uint32)
    ngrams = []
    for neighbour in (
        codes,
        prev_codes,
        np.roll(codes, -1),
        np.roll(prev_codes, 1) * (prev_codes > 0),
    ):
        hashes = (hashes + neighbour + 1) * np.uint32(0x9E3779B1)
        ngrams.append((hashes >> (32 - _GRAM_BITS)).astype(np.intp))
    return ngrams


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and word scripts per language in a partition, with the n-gram bins first."""
    totals = {}
    for batch in batches:
        lang_ids = batch["lang"].to_numpy()
        for lang_id in np.unique(lang_ids):
            texts = batch["text"].filter(lang_ids == lang_id)
            for chunk in text_slices(texts):
                words = _split_words(texts[chunk].to_pylist())
                bins = [hashes[words.codes > 0] for hashes in _hash_ngrams(words.codes)]
                bins.append(words.scripts.astype(np.intp) + (1 << _GRAM_BITS))
                chunk_counts = sum(
                    np.bincount(indices, minlength=_NUM_COUNT_BINS) for indices in bins
                )
                totals[lang_id] = totals.get(lang_id, 0) + chunk_counts
    for lang_id, counts in totals.items():
        bins = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": np.full(len(bins), lang_id), "cell": bins, "count": counts[bins]}
        )
