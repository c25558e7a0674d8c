"""Tokenization with a ``tokenizers`` file, and splitting of documents to fit a sequence length."""

import json
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from vitalframe.llm.frames import select_ids_and_texts
from vitalframe.llm.words import sizes_to_offsets, ragged_range, text_slices
from vitalframe.schemas import build_schema

# The byte-level pre-tokenizer regex, minus the rule that splits off the last character of a
# whitespace run. That rule needs a slow lookahead, so a sentinel is inserted there beforehand.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_LAST_WHITESPACE_PATTERN = r"([\s\p{Zs}])([\s\p{Zs}][^\s\p{Zs}])"
_MARK, _MARK_ID = "\x01", 2**31

# Blocks that are stable across Unicode versions. Regex engines may disagree on other characters.
_STABLE_CHAR_RANGES = r"\t\n\r -~\x{A0}-\x{52F}\x{1E00}-\x{2027}\x{20AC}\x{3001}-\x{30FF}\x{4E00}-\x{9FA5}"
_MAX_FAST_PATH_RUN = 4096

# Printable bytes map to themselves; the others map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class TokenEncoder:
    """Encode texts to the same ids as ``tokenizers``, without adding special tokens.

    A plain byte-level BPE vocabulary whose ids are in merge order is also loaded into ``tiktoken``,
    which produces the same ids several times faster. The encoder falls back to ``tokenizers`` for
    texts on which the two could disagree, and for any other kind of tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._ranks = _get_mergeable_ranks(config)
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._needs_care = "|".join(
            [f"[^{_STABLE_CHAR_RANGES}]", *added_token_patterns]
        )
        self._quick = self._careful = None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Null texts have no ids."""
        texts = texts.fill_null("")
        needs_fallback = pc.match_substring_regex(texts, self._needs_care).to_pylist()
        marked_texts = pc.replace_substring_regex(
            texts, _LAST_WHITESPACE_PATTERN, rf"\1{_MARK}\2"
        ).to_pylist()
        return [
            (
                self._by_tokenizers(texts[row].as_py())
                if needs_fallback[row] or not self._ranks or _may_have_long_run(text)
                else self._by_tiktoken(text)
            )
            for row, text in enumerate(marked_texts)
        ]

    def _by_tokenizers(self, text: str) -> np.ndarray:
        self._careful = self._careful or Tokenizer.from_str(self._definition)
        return np.array(
            self._careful.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _by_tiktoken(self, marked_text: str) -> np.ndarray:
        self._quick = self._quick or tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={_MARK: _MARK_ID},
        )
        ids = self._quick.encode_to_numpy(marked_text, allowed_special="all")
        return ids[ids != _MARK_ID]


def vocab_entry_to_bytes(entry: str) -> bytes:
    """Convert a byte-level vocabulary entry to the raw bytes it represents."""
    return entry.translate(_REMAPPED_BYTES).encode("latin-1")


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity`` ids.

    Each output row has the ``doc_id``, the zero-based ``piece`` number, the piece's ``start`` token
    offset in the document, its ``length``, and its ``ids`` packed as little-endian uint32. Only the
    first piece can be shorter than ``capacity``. Null text is treated as empty and yields just
    ``end_id``. Rows are split independently, even if their id is duplicated or null, and empty
    input produces no pieces. Other columns are dropped unless listed in ``keep``. The tokenizer
    file is read on the driver and sent to the executors.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    encoder = TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    end_token = np.array([end_id], np.uint32)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                encoded = encoder.encode(batch["text"][chunk])
                id_arrays = [array for ids in encoded for array in (ids, end_token)]
                token_counts = np.array([len(ids) for ids in encoded])
                text_idx, piece_idx = ragged_range(token_counts // capacity + 1)
                ends = token_counts[text_idx] % capacity + 1 + piece_idx * capacity
                lengths = np.minimum(ends, capacity)
                columns = {
                    "doc_id": batch["doc_id"][chunk].take(text_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": _as_binary(np.concatenate(id_arrays, dtype="<u4"), lengths),
                }
                passthrough_columns = {
                    name: batch[name][chunk].take(text_idx) for name in keep
                }
                yield pa.record_batch(columns | passthrough_columns)

    schema = build_schema(
        StructType.fromDDL(_PIECE_SCHEMA), (documents.schema[name] for name in keep)
    )
    return select_ids_and_texts(documents, *keep).mapInArrow(tokenize_batches, schema)


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * sizes_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _may_have_long_run(text: str) -> bool:
    """Check for a long span with no spaces or only whitespace, which can overwhelm tiktoken."""
    starts = range(0, len(text) - _MAX_FAST_PATH_RUN, _MAX_FAST_PATH_RUN)
    spans = (text[start : start + _MAX_FAST_PATH_RUN] for start in starts)
    return any(" " not in span or span.isspace() for span in spans)


def _get_mergeable_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain byte-level BPE ranked by id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config[name] for name in ("normalizer", "truncation", "padding")
    ]
    unsupported_options += [
        model.get(name) for name in ("dropout", "continuing_subword_prefix")
    ]
    unsupported_options += [
        model.get("end_of_word_suffix"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    is_byte_level_bpe = (
        model.get("type") == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    )
    if any(unsupported_options) or not (
        is_byte_level_bpe and pre_tokenizer.get("use_regex", True)
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    alphabet = [chr(code_point) for code_point in (*_PRINTABLE_BYTES, *_REMAPPED_BYTES)]
    if ids != sorted(set(ids)) or not all(
        token in model["vocab"] for token in alphabet
    ):
        return None
    return {
        vocab_entry_to_bytes(token): model["vocab"][token]
        for token in (*alphabet, *merged_tokens)
    }
