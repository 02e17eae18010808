"""Compute the CRC-32 of every word n-gram in a batch of texts without building n-gram strings.

A CRC is linear: the checksum of ``a + b`` is the checksum of ``b`` XORed with the checksum of ``a``
*shifted* by the length of ``b``. Each distinct word is therefore hashed once, and extending an
n-gram by one word takes four table lookups, vectorized over all positions in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np

from starassay.llm.arrays import concat_ranges
from starassay.llm.words import TokenizedTexts

_CHECKSUM_BYTES = 4


def ngram_checksums(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield checksums and a validity mask for each n-gram size from 1 to ``max_n``.

    Both arrays have one entry per word: the checksum of the space-joined n-gram ending at that
    word, and whether that n-gram lies entirely within the word's text.
    """
    vocab = words.vocabulary.to_pylist()
    word_crcs = np.fromiter(map(crc32, vocab), np.uint32, len(vocab))
    lengths = np.fromiter(map(len, vocab), np.int64, len(vocab))
    space_crcs = np.full(len(vocab), crc32(b" "), np.uint32)
    space_prefixed_crcs = (_ChecksumShifter(lengths)(space_crcs) ^ word_crcs)[words.ids]
    shift_past_word = _ChecksumShifter(lengths + 1, words.ids)

    checksums = word_crcs[words.ids]
    word_positions = concat_ranges(0, words.counts)
    for prefix_length in range(max_n):
        if prefix_length:
            checksums = shift_past_word(np.roll(checksums, 1)) ^ space_prefixed_crcs
        yield checksums, word_positions >= prefix_length


class _ChecksumShifter:
    """Shifts the n-th checksum in an array by ``lengths[indices][n]`` bytes."""

    def __init__(
        self, lengths: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        unique_lengths, table_ids = np.unique(lengths, return_inverse=True)
        self._tables = np.array(
            [_build_shift_table(length) for length in unique_lengths.tolist()],
            np.uint32,
        ).ravel()
        self._starts = table_ids[indices] * (_CHECKSUM_BYTES * 256)

    def __call__(self, checksums: np.ndarray) -> np.ndarray:
        shifted = np.zeros_like(checksums)
        for byte in range(_CHECKSUM_BYTES):
            shifted ^= self._tables[256 * byte :][
                self._starts + (checksums >> 8 * byte & 255)
            ]
        return shifted


@lru_cache(maxsize=1024)
def _build_shift_table(length: int) -> np.ndarray:
    """Build the table that shifts a checksum by ``length`` bytes, keyed by byte index and value."""
    zeros = bytes(length)
    table = np.zeros((_CHECKSUM_BYTES, 1), np.uint32)
    zeros_crc = crc32(zeros)
    for bit in range(8):
        basis = [
            crc32(zeros, 1 << 8 * byte + bit) ^ zeros_crc
            for byte in range(_CHECKSUM_BYTES)
        ]
        table = np.hstack((table, table ^ np.array(basis, np.uint32)[:, None]))
    return table
