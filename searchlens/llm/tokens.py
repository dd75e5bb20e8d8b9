"""Batch-encode texts with a ``tokenizers`` vocabulary, producing the same IDs as per-text encoding but much faster.

Most tokenizers never merge across the space before a word, or between a word and its trailing punctuation. Texts are
split at those boundaries, each distinct piece is encoded once per worker, and the token IDs are assembled in NumPy.
"""

import os
import string
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlens.llm.ragged import Ragged

_MAX_CACHED_PIECES = 650_000
_MAX_CACHED_PIECE_LENGTH = 64
_PIECES_PER_CALL = 256
_EMPTY_CACHE = pa.record_batch(
    {"piece": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
)
# In UTF-8, a whitespace character is either a single byte <= 0x20 or starts with one of these lead bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_DELIMITER_BYTES = b".,\n"
_SEPARATOR = " separate"
_PROBE_TEXT = " It's one.\nOf\nthe  2024 12 e.g. tests,\n \n   isn't it? ΟΔΟΣ é é . . . 中 文\t x = y \n"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so executors don't need access to the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    @property
    def size(self) -> int:
        """The maximum token ID plus one."""
        return _get_encoder(self.definition).size

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype (uint16 or uint32) that fits every token ID."""
        return _get_encoder(self.definition).dtype

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token IDs of each text, appending ``end_id`` if given. Null text is treated as empty."""
        ids = _get_encoder(self.definition).encode(texts)
        if end_id is None:
            return ids
        if not 0 <= end_id <= np.iinfo(self.dtype).max:
            raise ValueError(
                f"The end id {end_id} does not fit the type {self.dtype} of the vocabulary's ids."
            )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )


class _Encoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._known = _EMPTY_CACHE

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._ends_word = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._separator = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        probe = " a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe])).values.tolist() != expected_ids:
            # This tokenizer depends on context across word boundaries, so disable splitting.
            self._begins_word[:] = self._ends_word[:] = False
            self._known = _EMPTY_CACHE

    def encode(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.from_binary(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        space_positions = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
        is_boundary[space_positions] = self._begins_word[
            text_bytes.values[space_positions + 1]
        ]
        for delimiter in _DELIMITER_BYTES:
            preceding_positions = np.flatnonzero(text_bytes.values[1:] == delimiter)
            is_boundary[preceding_positions + 1] = self._ends_word[
                text_bytes.values[preceding_positions]
            ]
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        ids_by_piece = self._look_up(pieces.dictionary)
        return Ragged(
            pieces.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
        ).expand(ids_by_piece)

    def _look_up(self, pieces: pa.Array) -> Ragged:
        """Return token IDs for distinct pieces. The cache uses Arrow arrays, which need a fifth of a dict's memory."""
        matches = pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        uncached = pieces.take(cache_misses)
        batches = (
            uncached[start : start + _PIECES_PER_CALL]
            for start in range(0, len(uncached), _PIECES_PER_CALL)
        )
        new_entries = pa.concat_batches([_EMPTY_CACHE, *map(self._tokenize, batches)])
        ids = pa.concat_arrays([self._known["ids"], new_entries["ids"]]).take(
            cache_indices
        )
        # Frequent words tend to be cached early, so evict the newest entries first.
        cacheable = new_entries.filter(
            pc.less_equal(
                pc.binary_length(new_entries["piece"]), _MAX_CACHED_PIECE_LENGTH
            )
        )
        self._known = pa.concat_batches([self._known[:_MAX_CACHED_PIECES], cacheable])
        return Ragged.from_binary(ids, self.dtype)

    def _tokenize(self, pieces: pa.Array) -> pa.RecordBatch:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        words = list(filter(self._may_follow_word, texts))
        ids_by_word = dict(zip(words, self._tokenize_together(words)))
        ids = [ids_by_word.get(text) or self._ids(text).tobytes() for text in texts]
        return pa.record_batch({"piece": pieces, "ids": pa.array(ids, pa.binary())})

    def _may_follow_word(self, piece: bytes) -> bool:
        return len(piece) > 1 and piece[0] == ord(" ") and self._begins_word[piece[1]]

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            self.dtype,
        )

    def _tokenize_together(self, pieces: list[bytes]) -> list[bytes]:
        """Join pieces with a separator word and tokenize them in one call.

        Falls back to one call per piece if the separator is not a single token or its ID also occurs in a piece.
        """
        ids = self._ids(_SEPARATOR.encode().join(pieces))
        separator_positions = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(separator_positions) != len(pieces) - 1:
            return [self._ids(piece).tobytes() for piece in pieces]
        packed_ids = ids.tobytes()
        itemsize = self.dtype.itemsize
        bounds = [
            -itemsize,
            *(separator_positions * itemsize).tolist(),
            len(packed_ids),
        ]
        return [packed_ids[start + itemsize : end] for start, end in pairwise(bounds)]


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def ids_crc32(ids: Column | str, dtype: np.dtype) -> Column:
    """Compute the CRC-32 of packed token IDs as little-endian 32-bit integers, regardless of their stored width."""

    @F.arrow_udf("long")
    def checksum(packed_ids: pa.Array) -> pa.Array:
        uint32_rows = (
            np.frombuffer(row.as_buffer(), dtype).astype("<u4") for row in packed_ids
        )
        return pa.array([zlib.crc32(row) for row in uint32_rows], pa.int64())

    return checksum(ids)
