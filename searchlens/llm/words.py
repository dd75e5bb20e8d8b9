"""Vectorized word tokenization and shingling over the UTF-8 bytes of a batch of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchlens.llm.hashing import GOLDEN_GAMMA, hash_spans, mix64
from searchlens.llm.ragged import Ragged


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as byte spans.

    Word ``i`` spans ``lengths[i]`` bytes of ``data`` from ``starts[i]``. ``offsets`` groups the words by text.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word in each text."""
        return Ragged(hash_spans(self.data, self.starts, self.lengths), self.offsets)

    def shingles(self, width: int) -> Ragged:
        """Return a 64-bit hash of each shingle of ``width`` consecutive words, in order.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        word_hashes = self.hashes()
        starts = word_hashes.offsets[:-1] + np.arange(len(word_hashes)) * width
        padded = np.zeros(
            len(word_hashes.values) + (len(word_hashes) + 1) * width, np.uint64
        )
        padded[Ragged.ranges(starts, word_hashes.lengths).values] = word_hashes.values
        combined = padded[:-width].copy()
        for shift in range(1, width):
            combined *= GOLDEN_GAMMA
            combined += padded[shift : shift - width]
        shingle_counts = np.maximum(
            word_hashes.lengths - width + 1, word_hashes.lengths > 0
        )
        return Ragged.ranges(starts, shingle_counts).look_up(mix64(combined))


def _find_word_spans(texts: Ragged, word_mask: np.ndarray) -> Words:
    is_boundary = np.concatenate([[True], ~(word_mask[:-1] & word_mask[1:]), [True]])
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(word_mask & is_boundary[: len(word_mask)])
    ends = np.flatnonzero(word_mask & is_boundary[1 : len(word_mask) + 1]) + 1
    return Words(
        texts.values, starts, ends - starts, np.searchsorted(starts, texts.offsets)
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only ASCII letters."""
    raw = Ragged.from_binary(pc.ascii_lower(texts))
    return _find_word_spans(
        raw,
        (raw.values != ord(" "))
        & ((raw.values < ord("\t")) | (raw.values > ord("\r"))),
    )


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase sequences of Unicode letters, marks and digits."""
    raw = Ragged.from_binary(pc.utf8_lower(texts))
    data = raw.values
    word_mask = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_codes, inverse = np.unique(code_points, return_inverse=True)
    is_word_char = np.array(
        [unicodedata.category(chr(code))[0] in "LMN" for code in unique_codes.tolist()],
        bool,
    )
    word_mask[non_ascii_indices] = is_word_char[
        inverse[np.cumsum(data[non_ascii_indices] >= 0xC0) - 1]
    ]
    return _find_word_spans(raw, word_mask)
