"""Shuffle-free encoding and decoding with a SentencePiece BPE model.

No merge can span a pair of bytes that are not adjacent in any vocabulary piece. Each batch of texts
is split at all such boundaries, and each distinct fragment is merged only once, using a priority
queue ordered by score. Every fragment and every decoded text is validated against the
``sentencepiece`` library, as is a sample of whole texts from each batch to verify the splits. A
misinterpreted model or text therefore fails the job instead of corrupting the corpus.
"""

import codecs
import struct
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitalframe.llm.frames import nest, unnest
from vitalframe.llm.merge_agenda import MergeQueue
from vitalframe.llm.words import (
    split_bytes,
    flatten_bytes,
    sizes_to_offsets,
    spell,
    text_slices,
)

# Larger slices contain more duplicate fragments, which only need to be merged once.
ENCODING_SLICE_BYTES = 8 << 20

_CACHE_BYTES = 4 << 20
_WHOLE_TEXT_STRIDE = 32
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_RULES, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Appending this to a serialized model disables the dummy prefix (a space added before each text).
_NO_DUMMY_PREFIX_PROTO = bytes([_NORMALIZER << 3 | 2, 2, _ADDS_SPACE << 3, 0])


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no text normalization.

    Any other kind of model raises ``ValueError``. When ``checked`` is true, a result that differs
    from the ``sentencepiece`` library's raises ``RuntimeError``.
    """

    def __init__(self, model_proto: bytes, checked: bool = True) -> None:
        fields = list(_fields(model_proto))
        entries = [
            dict(_fields(payload)) for number, payload in fields if number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        payload for number, payload in fields if number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        texts = [entry[_TEXT].decode().replace(_SPACE_MARK, " ") for entry in entries]
        self._kinds = np.array(
            [entry.get(_KIND, _NORMAL) for entry in entries], np.int8
        )
        vocab = {
            texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(self._kinds == _NORMAL).tolist()
        }
        unsupported_checks = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites texts": normalizer.get(_RULES) or denormalizer.get(_RULES),
            "squeezes spaces": normalizer.get(_SQUEEZES_SPACES, True),
            "has no leading space marks": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_MARKS_SPACES, True),
            "has user-defined or unused pieces": set(self._kinds.tolist())
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "merges unknown characters": set("".join(vocab)) - vocab.keys(),
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise ValueError(f"unsupported model: it {' and '.join(reasons)}")

        scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        self._agenda = MergeQueue(vocab, scores)
        self._adds_space = bool(normalizer.get(_ADDS_SPACE, True))
        self._serialized = model_proto if checked else None
        self._libraries = {}
        self._remembered = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

        self._byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        char_ids = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        # Never split before a UTF-8 continuation byte, even in an out-of-vocabulary character.
        self._neighbours = np.zeros((256, 256), bool)
        self._neighbours[:, 0x80:0xC0] = True
        for pair in {pair for text in vocab for pair in pairwise(text.encode())}:
            self._neighbours[pair] = True

        special_surfaces = {
            _CONTROL: b"",
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        }
        surfaces = [
            special_surfaces.get(kind, text.encode())
            for kind, text in zip(self._kinds, texts)
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())

    @classmethod
    def from_file(cls, path: str, checked: bool = True) -> "PieceModel":
        """Load a model file on the driver. The model is sent to the executors with each job."""
        return cls(Path(path).read_bytes(), checked)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without BOS or EOS. Null or empty texts have none."""
        texts = texts.fill_null("").cast(pa.string())
        normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
        if self._adds_space:
            normalized = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(normalized, 0, 0, " ")
            )
        data, text_offsets = flatten_bytes(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = split_bytes(data, boundaries).dictionary_encode()
        fragment_ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        offsets = fragment_ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        encoded = pa.ListArray.from_arrays(offsets, fragment_ids.values)
        self._check(texts[::_WHOLE_TEXT_STRIDE], encoded[::_WHOLE_TEXT_STRIDE])
        return encoded

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null lists and null ids are treated as empty."""
        lengths = pc.list_value_length(encoded).fill_null(0).to_numpy()
        values = encoded.flatten()
        offsets = sizes_to_offsets(lengths)
        if values.null_count:
            offsets = sizes_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = values.drop_null().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError(f"ids must be from 0 to {len(self.surfaces) - 1}")

        # Concatenating surface forms is correct unless a row has a control token or invalid UTF-8.
        control_positions = np.flatnonzero(self._kinds[ids] == _CONTROL)
        control_rows = set(
            (np.searchsorted(offsets, control_positions, side="right") - 1).tolist()
        )
        ids_by_row = np.split(ids, offsets[1:-1])
        texts = []
        for row, text_bytes in enumerate(
            spell(self.surfaces, ids, offsets).to_pylist()
        ):
            text = text_bytes.decode(errors="replace")
            text_ids = ids_by_row[row]
            if row in control_rows or "\N{REPLACEMENT CHARACTER}" in text:
                text = self._run_by_run(text_ids)
                text_ids = text_ids[self._kinds[text_ids] != _CONTROL]
            strip_prefix = (
                self._adds_space
                and len(text_ids)
                and self._kinds[text_ids[0]] == _NORMAL
            )
            texts.append(text.removeprefix(" ") if strip_prefix else text)
            if self._serialized and texts[-1] != self._library().decode(
                ids_by_row[row].tolist()
            ):
                raise RuntimeError(
                    "the sentencepiece library decodes some ids differently"
                )
        return pa.array(texts, pa.string())

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of each fragment, running BPE only on cache misses.

        The cache keeps the fragments seen first, as these tend to be the most frequent.
        """
        cached, cached_ids = self._remembered
        dict_encoded = pa.concat_arrays([cached, fragments]).dictionary_encode()
        uncached = dict_encoded.dictionary[len(cached) :]
        uncached_ids = self._merge(uncached)
        self._check(uncached, uncached_ids, _NO_DUMMY_PREFIX_PROTO)
        ids = pa.concat_arrays([cached_ids, uncached_ids])
        cache_size = np.searchsorted(
            flatten_bytes(dict_encoded.dictionary)[1][1:], _CACHE_BYTES
        )
        self._remembered = dict_encoded.dictionary[:cache_size], ids[:cache_size]
        return ids.take(dict_encoded.indices[len(cached) :])

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        data, byte_offsets = flatten_bytes(fragments)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_symbol = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self._byte_ids[data], char_ids)[is_symbol]
        ids, offsets = self._agenda.merge(
            symbols, sizes_to_offsets(is_symbol)[byte_offsets]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _check(
        self, texts: pa.Array, encoded: pa.ListArray, overrides: bytes = b""
    ) -> None:
        if self._serialized and len(texts):
            strings = (
                texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            )
            expected = self._library(overrides).encode(strings, num_threads=1)
            if not encoded.equals(pa.array(expected, encoded.type)):
                raise RuntimeError(
                    "the sentencepiece library encodes some text differently"
                )

    def _run_by_run(self, ids: np.ndarray) -> str:
        """Decode each run of same-type pieces separately, replacing every invalid UTF-8 byte."""
        codecs.register_error("each-byte", lambda error: ("�", error.start + 1))
        runs = (list(run) for _, run in groupby(ids.tolist(), self._kinds.__getitem__))
        chunks = (b"".join(self.surfaces.take(run).to_pylist()) for run in runs)
        return "".join(chunk.decode(errors="each-byte") for chunk in chunks)

    def _library(self, overrides: bytes = b"") -> SentencePieceProcessor:
        if overrides not in self._libraries:
            model_proto = self._serialized + overrides
            self._libraries[overrides] = SentencePieceProcessor(model_proto=model_proto)
        return self._libraries[overrides]


def encode_texts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of ``text``, without BOS or EOS.

    Null or empty texts have no ids. Long texts are not truncated and take O(n log n) time at worst.
    Merges with equal scores are applied leftmost first. Each row is encoded independently,
    duplicates included, and keeps its other columns. Empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.encode, _iter_text_slices(batches))

    return documents.withColumn("ids", encode(F.make_valid_utf8("text")))


def decode_ids(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``, of any length.

    Null lists, null ids and control tokens decode to empty text, each invalid UTF-8 byte becomes
    U+FFFD, and an out-of-vocabulary id raises an error. Rows and other columns are preserved as in
    ``encode_texts``.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded_df.withColumn("decoded", decode("ids"))


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single Python UDF.

    ``lossless`` indicates whether the decoded text equals the input, treating null as empty. It is
    false for texts that contain the model's whitespace marker, U+2581. Edge cases are handled as in
    ``encode_texts``.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(model.encode, _iter_text_slices(batches)):
            yield pa.StructArray.from_arrays(
                [ids, model.decode(ids)], ["ids", "decoded"]
            )

    return unnest(
        nest(documents, trip=encode_and_decode(F.make_valid_utf8("text"))),
        ids="trip.ids",
        decoded="trip.decoded",
        lossless="trip.decoded = coalesce(row.text, '')",
    )


def _iter_text_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[chunk]
        for texts in batches
        for chunk in text_slices(texts, ENCODING_SLICE_BYTES)
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message, as whole numbers or raw bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
