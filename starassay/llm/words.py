"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starassay.llm.arrays import binary_array, get_binary_buffers, lengths_to_offsets

# Sets of bytes that separate words. Non-ASCII characters are always part of a word.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, with ASCII letters lowercased.

    Attributes:
        vocabulary: The distinct words.
        ids: The ``vocabulary`` index of every word in every text, in order.
        offsets: Offsets of each text's words in ``ids``.
        starts, ends: Byte offsets of each word in the concatenated texts.
        byte_offsets: Byte offsets of each text in the concatenated texts.
    """

    def __init__(self, texts: pa.Array, separators: bytes = NOT_ALPHANUMERIC) -> None:
        data, self.byte_offsets = get_binary_buffers(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

        word_bytes = data.translate(_LOWER_CASE, separators)
        encoded = binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word in ``vocabulary``, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def padded(
        self, values: np.ndarray, filler: int, gap: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word values with ``gap`` copies of ``filler`` after each text, and the new offsets."""
        padded_values = np.insert(values, np.repeat(self.offsets[1:], gap), filler)
        return padded_values, self.offsets + gap * np.arange(len(self.offsets))
