"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that every residue is the difference of two members.
Whatever the offset between two copies of a passage, they therefore align on a cover position within
one period. Short *anchors* are hashed only at those positions, about one word in five, yet every
shared window still contains an anchor that was hashed in both documents.

Only anchors found in at least two documents are extended to the full windows around them. Windows
are grouped by a 96-bit fingerprint rather than compared pairwise, so the cost per copy is the same
whether a passage occurs in two documents or in millions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs, named
from vitalframe.llm.frames import select_ids_and_texts
from vitalframe.llm.words import (
    SPLITMIX_MULTIPLIERS,
    RollingHasher,
    Words,
    ragged_range,
    is_run_start,
    split_words,
    text_slices,
)

# Slice size for the map-side combine, which resolves duplicates before fingerprints are shuffled.
_COMBINE_SLICE_BYTES = 8 << 20

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class DifferenceCover:
    """The word positions, modulo ``period``, at which anchors are hashed."""

    # The perfect difference set of the projective plane of order five.
    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def anchor_words(self, window_words: int) -> int:
        """Return the maximum anchor length that guarantees an aligned anchor in every window."""
        return window_words - self.period + 1

    def anchors(self, words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's text index and first word index, skipping texts shorter than a window."""
        n_positions = words.counts - self.anchor_words(window_words) + 1
        n_positions[words.counts < window_words] = 0
        text_idx, period_idx = ragged_range(-(-n_positions // self.period))
        positions = (
            period_idx[:, None] * self.period + np.array(self.residues) % self.period
        )
        rows, columns = np.nonzero(positions < n_positions[text_idx, None])
        return text_idx[rows], words.first[text_idx[rows]] + positions[rows, columns]


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 50,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Only ``doc_id`` and ``text`` are read. Each output row has ``doc_id``, the remaining ``text``
    with its whitespace preserved, the input's ``n_words``, ``n_removed``, and the ``removed``
    half-open ranges of word indices. Windows are matched against the original input, and duplicates
    within a document are kept. Null text is treated as empty. Rows that share an id are not
    deduplicated against each other, and rows with a null id are excluded from matching and passed
    through. Texts are never truncated, and empty input produces empty output.
    """
    if cover.anchor_words(window_words) < 1:
        raise ValueError(
            f"windows of {window_words} words need a period no longer than that"
        )
    texts = select_ids_and_texts(documents)
    # All three passes reuse this single shuffle of the texts.
    partitioned = texts.filter("doc_id IS NOT NULL").repartition("doc_id")

    anchors = _hash_anchors(partitioned, window_words, cover)
    shared_anchors = _collect_hashes(
        anchors, "leads OR count(1) OVER (PARTITION BY hash, follower) > 1"
    )
    windows = _extend_anchors(
        partitioned.join(shared_anchors, "doc_id"), window_words, cover
    )
    min_doc_id = "min(doc_id) OVER (PARTITION BY hash, check, follower)"
    duplicates = _collect_hashes(windows, f"doc_id > {min_doc_id}")

    joined = partitioned.join(duplicates, "doc_id", "left")
    all_texts = joined.unionByName(
        texts.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return _remove_windows(all_texts, window_words)


def _hash_anchors(
    texts: DataFrame, window_words: int, cover: DifferenceCover
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _COMBINE_SLICE_BYTES):
                words = split_words(batch["text"][chunk])
                text_idx, starts = cover.anchors(words, window_words)
                hashes = RollingHasher(words.hashes())(
                    starts, cover.anchor_words(window_words)
                )
                yield _combine_fingerprints(
                    batch["doc_id"][chunk].to_numpy()[text_idx], hash=hashes.view("i8")
                )

    schema = "hash long, doc_id long, follows boolean, leads boolean"
    return texts.sortWithinPartitions("doc_id").mapInArrow(hash_batches, schema)


def _extend_anchors(
    texts: DataFrame, window_words: int, cover: DifferenceCover
) -> DataFrame:
    """Fingerprint every window that contains one of the document's shared anchor ``hashes``."""

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _COMBINE_SLICE_BYTES):
                words = split_words(batch["text"][chunk])
                word_hashes = words.hashes()
                hasher = RollingHasher(word_hashes)
                text_idx, starts = cover.anchors(words, window_words)
                anchor_hashes = hasher(starts, cover.anchor_words(window_words)).view(
                    "i8"
                )
                is_shared = np.isin(
                    anchor_hashes, batch["hashes"][chunk].flatten().to_numpy()
                )
                text_idx = text_idx[is_shared]
                starts = starts[is_shared]
                min_starts = np.maximum(
                    starts - cover.period + 1, words.first[text_idx]
                )
                max_starts = np.minimum(
                    starts, words.first[text_idx + 1] - window_words
                )
                window_starts = np.flatnonzero(
                    _coverage_mask(min_starts, max_starts + 1, len(word_hashes))
                )
                text_idx = np.searchsorted(words.first, window_starts, "right") - 1
                yield _combine_fingerprints(
                    batch["doc_id"][chunk].to_numpy()[text_idx],
                    hash=hasher(window_starts, window_words).view("i8"),
                    check=RollingHasher(word_hashes, SPLITMIX_MULTIPLIERS[0])(
                        window_starts, window_words
                    ).astype("i4"),
                ).drop_columns("leads")

    schema = "hash long, check int, doc_id long, follows boolean"
    return texts.sortWithinPartitions("doc_id").mapInArrow(fingerprint_windows, schema)


def _combine_fingerprints(
    doc_ids: np.ndarray, **fingerprint: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate to one row per fingerprint and document. Input must be sorted by ``doc_ids``.

    ``follows`` is true if a smaller id in this slice has the same fingerprint, and ``leads`` is
    true if a larger one does.
    """
    order = np.lexsort(list(fingerprint.values()))
    columns = {
        name: values[order]
        for name, values in (fingerprint | {"doc_id": doc_ids}).items()
    }
    is_distinct = is_run_start(*columns.values())
    columns = {name: values[is_distinct] for name, values in columns.items()}
    follows = ~is_run_start(*(columns[name] for name in fingerprint))
    return pa.record_batch(
        columns | {"follows": follows, "leads": np.roll(follows, -1)}
    )


def _collect_hashes(fingerprints: DataFrame, condition: str) -> DataFrame:
    """Collect each document's ``hashes`` for which ``follows`` or ``condition`` is true.

    A ``follows`` row is already a known duplicate, so it is salted with its id and each window
    partition sees one document per input slice. This avoids skew: no task receives every document
    that contains a common passage. Slices are taken from sorted rows, which keeps them
    deterministic across task retries.
    """
    return (
        fingerprints.withColumns(named_exprs(follower="IF(follows, doc_id, NULL)"))
        .withColumns(named_exprs(chosen=condition))
        .filter("follows OR chosen")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*named(hashes="collect_list(hash)"))
    )


def _remove_windows(texts: DataFrame, window_words: int) -> DataFrame:
    """Remove the windows whose hash is among the document's ``hashes``."""

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                words, duplicate_hashes = (
                    split_words(batch["text"][chunk]),
                    batch["hashes"][chunk],
                )
                hasher = RollingHasher(words.hashes())
                removed = [[] for _ in range(len(duplicate_hashes))]
                for row in np.flatnonzero(duplicate_hashes.is_valid()):
                    starts = np.arange(
                        words.first[row], words.first[row + 1] - window_words + 1
                    )
                    window_hashes = hasher(starts, window_words).view("i8")
                    matches = np.flatnonzero(
                        np.isin(window_hashes, duplicate_hashes[row].values.to_numpy())
                    )
                    removed[row] = _merge_ranges(matches, window_words)
                deduped_texts = [
                    _remove_word_ranges(words, row, ranges)
                    for row, ranges in enumerate(removed)
                ]
                n_removed = [
                    sum(end - start for start, end in ranges) for ranges in removed
                ]
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "text": pa.array(deduped_texts, pa.string()),
                    "n_words": words.counts,
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "removed": pa.array(removed, _SPANS_TYPE),
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(remove_duplicates, _RESULT_SCHEMA)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def _merge_ranges(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges of a fixed ``length``, given ascending ``starts``."""
    is_range_start = np.diff(starts, prepend=-length - 1) > length
    ends = starts[np.roll(is_range_start, -1)] + length
    return list(zip(starts[is_range_start].tolist(), ends.tolist(), strict=True))


def _remove_word_ranges(words: Words, row: int, ranges: list[tuple[int, int]]) -> bytes:
    """Return one text with the given word ranges and their trailing whitespace removed."""
    first_word, end_word = words.first[row : row + 2]
    pos = words.bounds[row]
    text_end = words.bounds[row + 1] - 1
    parts = []
    for start, end in ranges:
        parts.append(words.data[pos : words.starts[first_word + start]])
        pos = (
            words.starts[first_word + end] if first_word + end < end_word else text_end
        )
    return b"".join([*parts, words.data[pos:text_end]])
