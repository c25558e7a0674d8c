"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

Each leaf block is encoded as a feature vector: the cues on its tag path, a histogram of its hashed
words and a few structural features. The network reads a page's blocks in both directions, so each
is classified in the context of the whole page. It is trained on a bounded sample and then applied
to every page without a shuffle.
"""

import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.frames import bounded_sample
from vitalframe.llm.html_blocks import Page, parse_page
from vitalframe.llm.html_examples import (
    NEUTRAL_NAMES,
    Example,
    generate_synthetic_example,
    label_from_markup,
    label_from_text,
)
from vitalframe.llm.lstm import Weights, embed, init_weights, compute_logits, train
from vitalframe.llm.words import (
    sizes_to_offsets,
    ragged_range,
    split_words,
    text_slices,
)

WORD_BUCKETS = 32

_EMBEDDED, _HIDDEN = 32, 16
_BATCH_PAGES, _CHUNK_BLOCKS = 32, 2048


class _BlockFeatures(NamedTuple):
    """Per-block features: bit-packed path cues, plus the word histogram and structural features."""

    paths: np.ndarray
    measures: np.ndarray

    def dense(self, rows) -> np.ndarray:
        return np.hstack([np.unpackbits(self.paths[rows], axis=1), self.measures[rows]])


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier: ``cues`` mapped to their input bits, and the LSTM ``weights``."""

    cues: dict[str, int]
    weights: Weights

    def main_texts(self, html_docs: Sequence[str | None]) -> list[str]:
        """Return the blocks of each page that are labelled as main text, joined by blank lines."""
        pages = [parse_page(html) for html in html_docs]
        lengths = np.array([len(page.blocks) for page in pages], int)
        if not lengths.any():
            return [""] * len(pages)
        features = _featurize_pages(pages, self.cues)
        chunks = (
            slice(start, start + _CHUNK_BLOCKS)
            for start in range(0, lengths.sum(), _CHUNK_BLOCKS)
        )
        embeddings = np.vstack(
            [embed(self.weights, features.dense(chunk)) for chunk in chunks]
        )
        is_main = iter((compute_logits(self.weights, embeddings, lengths) > 0).tolist())
        return [
            "\n\n".join([block.text for block in page.blocks if next(is_main)])
            for page in pages
        ]


def fit_block_labeller(
    pages_df: DataFrame,
    gold_text_col: str | None = None,
    max_pages: int = 300,
    composed_pages: int = 3_000,
    epochs: int = 6,
) -> BlockLabeller:
    """Train a labeller on up to ``max_pages`` ``html`` values, using whole pages and all cues.

    Labels come from the known main text in ``gold_text_col`` where available, and otherwise from
    the page's markup wherever it is explicit. ``composed_pages`` synthetic pages with random
    layouts are added, so training works on any table, even an empty one. Training is deterministic
    for the same input pages.
    """
    gold_col = F.col(gold_text_col) if gold_text_col else F.lit(None).cast("string")
    non_null_df = pages_df.select("html", gold_col.alias("gold")).filter(
        "html IS NOT NULL"
    )
    real_examples = []
    for html, gold_text in bounded_sample(non_null_df, max_pages, "html").collect():
        page = parse_page(html)
        real_examples.append(
            label_from_markup(page)
            if gold_text is None
            else label_from_text(page, gold_text)
        )
    corpus = " ".join(
        block.text for example in real_examples for block in example.page.blocks
    )
    words = corpus.split() or NEUTRAL_NAMES
    rng = random.Random(0)
    synthetic_examples = [
        generate_synthetic_example(rng, words) for _ in range(composed_pages)
    ]

    examples = synthetic_examples + real_examples
    vocabulary = dict.fromkeys(
        [
            *_build_cue_vocabulary(synthetic_examples),
            *_build_cue_vocabulary(real_examples),
        ]
    )
    cue_masks = {cue: 1 << bit for bit, cue in enumerate(vocabulary)}
    features = _featurize_pages([example.page for example in examples], cue_masks)
    labels = np.concatenate([example.labels for example in examples])
    batches = list(_iter_batches([len(example.labels) for example in examples], epochs))
    inputs = (
        (features.dense(rows), lengths, labels[rows]) for rows, lengths in batches
    )
    weights = init_weights(features.dense(slice(0)).shape[1], _EMBEDDED, _HIDDEN)
    return BlockLabeller(cue_masks, train(weights, inputs, len(batches)))


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace ``text`` with the main blocks of ``html``, in order, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed to one space. Each
    page is processed in full and independently. A page that is null, empty or has no main text
    yields an empty string.
    """

    @F.arrow_udf("string")
    def extract(html_docs: pa.Array) -> pa.Array:
        text_chunks = (
            labeller.main_texts(html_docs[chunk].to_pylist())
            for chunk in text_slices(html_docs)
        )
        return pa.array([text for texts in text_chunks for text in texts], pa.string())

    return pages_df.withColumn("text", extract("html"))


def _leaf_cue(tag: str) -> str:
    return f">{tag}"


def _extract_element_cues(page: Page) -> list[tuple[str, ...]]:
    """Return each element's cues, prefixing those of layout wrappers, whose meaning differs."""
    cues = [element.cues for element in page.elements]
    for index in page.frames():
        cues[index] = tuple(
            cue if cue in ("article", "main") else f"^{cue}" for cue in cues[index]
        )
    return cues


def _build_cue_vocabulary(examples: list[Example]) -> list[str]:
    """Return the cues that occur on at least three pages, by descending document frequency."""
    counts = Counter()
    for page, _ in examples:
        cues = set().union(*_extract_element_cues(page))
        counts.update(
            cues
            | {_leaf_cue(page.elements[block.element].tag) for block in page.blocks}
        )
    return sorted(
        (cue for cue in counts if counts[cue] >= 3), key=lambda cue: (-counts[cue], cue)
    )


def _featurize_pages(pages: list[Page], cue_masks: dict[str, int]) -> _BlockFeatures:
    mask_bytes = len(cue_masks) // 8 + 1
    paths, structural_features = bytearray(), []
    for page in pages:
        blocks, elements = page
        path_masks, char_counts = [0], [0] * len(elements)
        for element, element_cues in zip(
            elements[1:], _extract_element_cues(page)[1:], strict=True
        ):
            mask = path_masks[element.parent]
            for cue in element_cues:
                mask |= cue_masks.get(cue, 0)
            path_masks.append(mask)
        for block in blocks:
            char_counts[elements[block.element].parent] += len(block.text)
        page_chars, prev_depth = sum(char_counts), 0
        for text, element, link_density, ancestor_depth in blocks:
            tag, _, parent, depth = elements[element]
            paths += (path_masks[element] | cue_masks.get(_leaf_cue(tag), 0)).to_bytes(
                mask_bytes
            )
            depth_deltas = (prev_depth - ancestor_depth, depth - ancestor_depth)
            structural_features.append(
                (
                    len(text) / 50,
                    link_density,
                    char_counts[parent] / page_chars,
                    *depth_deltas,
                )
            )
            prev_depth = depth

    texts = pa.array(
        [block.text for page in pages for block in page.blocks], pa.large_string()
    )
    words = split_words(texts)
    block_indices, _ = ragged_range(words.counts)
    flat_indices = block_indices * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).view(
        np.int64
    )
    histograms = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    numeric_features = [
        histograms / (words.counts[:, None] + 4),
        np.log1p(np.reshape(structural_features, (-1, 5))),
    ]
    numeric_features = np.minimum(np.hstack(numeric_features, dtype=np.float32), 3)
    return _BlockFeatures(
        np.frombuffer(paths, np.uint8).reshape(-1, mask_bytes), numeric_features
    )


def _iter_batches(
    lengths: list[int], epochs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and sequence lengths of shuffled batches of whole pages."""
    page_rows = [
        np.arange(start, end)
        for start, end in pairwise(sizes_to_offsets(lengths))
        if start < end
    ]
    rng = random.Random(0)
    for _ in range(epochs):
        rng.shuffle(page_rows)
        for batch in batched(page_rows, _BATCH_PAGES):
            yield np.concatenate(batch), np.array([len(rows) for rows in batch])
