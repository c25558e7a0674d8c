"""Token alignment between two tokenizers, based on overlapping byte spans.

This is the first step in cross-vocabulary distillation or embedding transfer. The first pass counts
how often each pair of token ids overlaps, producing ``PairCounts``. The second pass realigns the
documents and looks up the count of each link. Texts and tokens are never shuffled.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs
from vitalframe.llm.frames import nest, materialize, unnest
from vitalframe.llm.pair_counts import PAIRS_PER_WAVE, PairCounts, encode_pair_keys
from vitalframe.llm.sentence_pieces import PieceModel
from vitalframe.llm.tokens import TokenEncoder, vocab_entry_to_bytes
from vitalframe.llm.words import (
    split_bytes,
    flatten_bytes,
    sizes_to_offsets,
    spell,
    text_slices,
)

_SIZE_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
_SUM_FIELDS = ("n_best", "count_sum")

# Smaller than tokenizer B's standalone slice size, because each task here holds two tokenizers.
_PIECE_SLICE_BYTES = 2 << 20

# Separator after an id in serialized groups: within a side, after side A, after side B, at the end.
_SEPARATORS = (",", "|", ";", "")


class Tokens(NamedTuple):
    """Concatenated token ``ids`` of several texts, their byte ``sizes``, and per-text ``offsets``."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "Tokens":
        """Drop the tokens of texts where ``text_mask`` is false, leaving those texts empty."""
        if text_mask.all():
            return self
        token_counts = np.diff(self.offsets)
        token_mask = np.repeat(text_mask, token_counts)
        return Tokens(
            self.ids[token_mask],
            self.sizes[token_mask],
            sizes_to_offsets(token_counts * text_mask),
        )


@dataclass(frozen=True)
class Alignment:
    """Two tokenizations of the same texts, and the ordered links between overlapping tokens.

    Link ``i`` connects token ``link_a[i]`` of ``a`` to token ``link_b[i]`` of ``b``. ``closing``
    holds the indices of the links whose tokens end at the same byte, which ends a group.
    """

    a: Tokens
    b: Tokens
    link_a: np.ndarray
    link_b: np.ndarray
    closing: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> "Alignment":
        """Align two tokenizations. Each token boundary on either side ends exactly one link."""
        end_flags = np.zeros(a.sizes.sum() + 1, np.uint8)
        end_flags[np.cumsum(a.sizes)] = 1
        end_flags[np.cumsum(b.sizes)] += 2
        end_flags = end_flags[np.flatnonzero(end_flags > 0)]
        link_a = sizes_to_offsets(end_flags & 1)[:-1]
        link_b = sizes_to_offsets(end_flags >> 1)[:-1]
        return cls(a, b, link_a, link_b, np.flatnonzero(end_flags == 3))

    @cached_property
    def link_offsets(self) -> np.ndarray:
        """The offset of each text's first link."""
        return np.searchsorted(self.link_a, self.a.offsets)

    def pairs(self) -> pa.Array:
        """Encode the two token ids of each link as a single integer key."""
        return pa.array(
            encode_pair_keys(self.a.ids[self.link_a], self.b.ids[self.link_b])
        )

    def sizes(self) -> list[np.ndarray]:
        """Return the per-text counts of A tokens, B tokens, groups and links."""
        group_offsets = np.searchsorted(self.closing, self.link_offsets)
        return list(
            np.diff([self.a.offsets, self.b.offsets, group_offsets, self.link_offsets])
        )

    def sums(self, link_values: np.ndarray) -> np.ndarray:
        """Sum ``link_values`` over the links of each text."""
        return np.diff(sizes_to_offsets(link_values)[self.link_offsets])

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups. ``id_strings`` holds every id and separator combination."""
        last_a = self.link_a[self.closing]
        last_b = self.link_b[self.closing]
        a_indices = self.a.ids * len(_SEPARATORS)
        b_indices = self.b.ids * len(_SEPARATORS)
        a_indices[last_a] += 1
        b_indices[last_b] += 2
        b_indices[np.unique(self.b.offsets)[1:] - 1] += 1
        run_lengths = np.diff(
            np.stack([last_a, last_b], axis=1), axis=0, prepend=-1
        ).ravel()
        from_a = np.repeat(np.tile([True, False], len(self.closing)), run_lengths)
        indices = np.empty(len(from_a), np.int32)
        indices[np.flatnonzero(from_a)], indices[np.flatnonzero(~from_a)] = (
            a_indices,
            b_indices,
        )
        return spell(id_strings, indices, self.a.offsets + self.b.offsets).cast(
            pa.string()
        )


class Aligner:
    """Aligns a byte-level ``tokenizers`` model (side A) with a SentencePiece BPE model (side B).

    Both encode the text with a leading space and treat special token strings as plain text.
    The model files are read on the driver and shipped to the executors.
    """

    def __init__(self, byte_level_file: str, piece_model_file: str) -> None:
        config = json.loads(Path(byte_level_file).read_text(encoding="utf-8"))
        self._a = TokenEncoder(json.dumps(config | {"added_tokens": []}))
        self._b = PieceModel.from_file(piece_model_file, checked=False)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        surfaces = [
            vocab_entry_to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
        self._a_surfaces = pa.array(surfaces, pa.large_binary())

    @cached_property
    def notation(self) -> pa.Array:
        """The lookup table of id and separator strings for ``Alignment.written``."""
        ids = range(max(len(self._a_surfaces), len(self._b.surfaces)))
        return pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS],
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> Iterator[Alignment]:
        """Align a batch in consecutive slices of whole texts, to bound memory usage."""
        for outer_slice in text_slices(texts, _PIECE_SLICE_BYTES):
            chunk = texts[outer_slice].fill_null("")
            pieces = self._b.encode(chunk)
            for inner_slice in text_slices(chunk):
                yield self._align(
                    pc.binary_replace_slice(chunk[inner_slice], 0, 0, " "),
                    pieces[inner_slice],
                )

    def _align(self, prefixed_texts: pa.Array, pieces: pa.ListArray) -> Alignment:
        encoded = self._a.encode(prefixed_texts)
        sides = (
            (
                self._a_surfaces,
                np.concatenate(encoded, dtype=np.int64),
                list(map(len, encoded)),
            ),
            (
                self._b.surfaces,
                pieces.flatten().to_numpy(),
                pieces.value_lengths().to_numpy(),
            ),
        )
        tokens, is_lossless = [], np.ones(len(prefixed_texts), bool)
        for surfaces, ids, token_counts in sides:
            (data, byte_offsets), offsets = flatten_bytes(
                surfaces.take(ids)
            ), sizes_to_offsets(token_counts)
            round_trips = pc.equal(
                split_bytes(data, byte_offsets[offsets]),
                prefixed_texts.cast(pa.large_binary()),
            )
            is_lossless &= round_trips.to_numpy(zero_copy_only=False)
            tokens.append(Tokens(ids, np.diff(byte_offsets), offsets))
        return Alignment.of(*(side.of_texts(is_lossless) for side in tokens))


def count_links(
    documents: DataFrame, aligner: Aligner, pairs_per_wave: int = PAIRS_PER_WAVE
) -> PairCounts:
    """Count the links between each A id and each B id across the full texts of ``documents``.

    Duplicate rows are counted separately, texts without tokens contribute nothing, and empty input
    yields no pairs. About ``pairs_per_wave`` distinct pairs are broadcast at a time.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = [
                alignment.pairs().value_counts()
                for alignment in aligner.align(batch["text"])
            ]
            grouped = pa.Table.from_struct_array(
                pa.chunked_array(slice_counts)
            ).group_by("values", False)
            totals = grouped.aggregate([("counts", "sum")]).select(
                ["values", "counts_sum"]
            )
            yield from totals.rename_columns(["pair", "count"]).to_batches()

    texts_df = documents.selectExpr("make_valid_utf8(text) AS text")
    return PairCounts.of(
        texts_df.mapInArrow(count_pairs, "pair long, count long"), pairs_per_wave
    )


def align_documents(
    documents: DataFrame, aligner: Aligner, pair_counts: PairCounts
) -> DataFrame:
    """Add the token alignment of the full, untruncated ``text`` to each row of ``documents``.

    A group ends at each token boundary shared by both sides. ``groups`` lists the token ids as
    ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens whose byte spans overlap. The other output
    columns are ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``count_sum`` (``pair_counts`` summed
    over the links) and ``n_best`` (the number of links with the highest count for their B id,
    including ties). An unseen pair has a count of 0 and is never best. Input columns with these
    names are overwritten.

    A text that is null, empty or does not round-trip byte for byte on both sides has no tokens: its
    counts are 0 and its ``groups`` is empty. Duplicate rows get identical results, and empty input
    yields empty output. The texts are scanned once per broadcast wave of ``pair_counts``.
    """
    df = nest(documents, **dict.fromkeys(_SUM_FIELDS, F.lit(0).cast("long")))
    for wave_index, wave in enumerate(pair_counts.waves()):
        if wave_index:
            df = materialize(df.drop("found"), "aligned")
        df = df.withColumn(
            "found", _align_with_wave(F.make_valid_utf8("row.text"), aligner, wave)
        )
        df = df.withColumns(
            named_exprs(**{name: f"{name} + found.{name}" for name in _SUM_FIELDS})
        )
    size_exprs = {name: f"found.{name}" for name in _SIZE_FIELDS}
    return unnest(
        df, **size_exprs, **{name: name for name in _SUM_FIELDS}, groups="found.groups"
    )


def _align_with_wave(text: Column, aligner: Aligner, wave: Broadcast) -> Column:
    field_names = [*_SIZE_FIELDS, *_SUM_FIELDS]

    @F.arrow_udf(
        f"struct<{', '.join(f'{name}: long' for name in field_names)}, groups: string>"
    )
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for alignment in aligner.align(texts):
                pairs = alignment.pairs().dictionary_encode()
                counts, is_best = wave.value.look_up(pairs.dictionary.to_numpy())
                sums = [
                    alignment.sums(values[pairs.indices.to_numpy()])
                    for values in (is_best, counts)
                ]
                columns = [
                    *alignment.sizes(),
                    *sums,
                    alignment.written(aligner.notation),
                ]
                yield pa.StructArray.from_arrays(columns, [*field_names, "groups"])

    return align(text)
