"""MinHash signatures and exact Jaccard similarity for sets of word n-grams."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starassay.llm.arrays import (
    binary_array,
    get_binary_buffers,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from starassay.llm.words import TokenizedTexts

# Approximate limit on the number of elements in an intermediate matrix.
_MATRIX_CELLS = 2**19


class Shingles:
    """The ``width``-word shingles of a batch of texts.

    A shorter text with at least one word is a single shingle.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._words = TokenizedTexts(texts)
        self._width = width
        word_counts = self._words.counts
        self.counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        self._stream, offsets = self._words.padded(
            self._words.ids, filler=-1, gap=width
        )
        self._starts = concat_ranges(offsets[:-1], self.counts)

    def min_hashes(self, multipliers: np.ndarray) -> np.ndarray:
        """Return the MinHash per odd 32-bit multiplier and text, or 0 if there are no shingles."""
        hashes = (self._hashes() >> np.uint64(32)).astype(np.uint32)
        nonempty = np.flatnonzero(self.counts)
        starts = lengths_to_offsets(self.counts)[nonempty]
        signatures = np.zeros((len(multipliers), len(self.counts)), np.uint32)
        chunk_size = _MATRIX_CELLS // (len(hashes) + 1) + 1
        for row in range(0, len(multipliers), chunk_size):
            products = multipliers[row : row + chunk_size, None] * hashes
            signatures[row : row + chunk_size, nonempty] = np.minimum.reduceat(
                products, starts, axis=1
            )
        return signatures

    def distinct_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each distinct (shingle, text) pair.

        Hashes are stable across batches.
        """
        hashes = np.empty(len(self._encoded.dictionary), np.int64)
        hashes[self._encoded.indices.to_numpy()] = self._hashes().view(np.int64)
        shingle_ids, text_idx = self._members
        return hashes[shingle_ids], text_idx

    def jaccard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of text pairs from their words, not from hashes."""
        sizes, bits = self._sizes, self._bit_sets
        overlap = np.zeros(len(first), np.int64)
        chunk_size = _MATRIX_CELLS // bits.shape[1] + 1
        for start in range(0, len(first), chunk_size):
            chunk = slice(start, start + chunk_size)
            overlap[chunk] = np.bitwise_count(
                bits[first[chunk]] & bits[second[chunk]]
            ).sum(axis=1)
        return overlap / (sizes[first] + sizes[second] - overlap)

    def consensus(self) -> tuple[str, np.ndarray]:
        """Return a digest of the majority shingle set and each text's similarity to that set."""
        shingle_ids, text_idx = self._members
        is_majority = 2 * np.bincount(shingle_ids) > len(self.counts)
        overlap = np.bincount(text_idx, is_majority[shingle_ids], len(self.counts))
        packed_ids, _ = get_binary_buffers(self._encoded.dictionary.filter(is_majority))
        majority_shingles = np.frombuffer(packed_ids, self._stream.dtype).reshape(
            -1, self._width
        )
        digest = sha256(
            np.sort(combine_hashes(self._word_hashes[majority_shingles].T))
        ).hexdigest()
        return digest, overlap / (self._sizes + len(majority_shingles) - overlap)

    def _hashes(self) -> np.ndarray:
        windows = sliding_window_view(self._word_hashes[self._stream], self._width)
        return combine_hashes(windows.T)[self._starts]

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        """Hashes indexed by word id, with a trailing entry for padding."""
        return np.append(self._words.hashes, np.uint64(0))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        """All shingles, dictionary-encoded by their packed word ids."""
        windows = sliding_window_view(self._stream, self._width)[self._starts]
        byte_offsets = np.arange(len(windows) + 1) * self._width * windows.itemsize
        return binary_array(windows.tobytes(), byte_offsets).dictionary_encode()

    @cached_property
    def _members(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted, distinct (shingle id, text index) pairs."""
        num_texts = len(self.counts)
        shingle_ids = self._encoded.indices.to_numpy().astype(np.int64)
        pair_keys = np.sort(
            shingle_ids * num_texts + np.repeat(np.arange(num_texts), self.counts)
        )
        return np.divmod(pair_keys[run_start_mask(pair_keys)], num_texts)

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.bincount(self._members[1], minlength=len(self.counts))

    @cached_property
    def _bit_sets(self) -> np.ndarray:
        """One bitset per text, marking the shingles it shares with at least one other text."""
        shingle_ids, text_idx = self._members
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        bit_idx = np.cumsum(run_start_mask(shingle_ids[is_shared]), dtype=np.uint64)
        bits = np.zeros(
            (len(self.counts), int(bit_idx.max(initial=0)) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            bits, (text_idx[is_shared], bit_idx // 64), np.uint64(1) << bit_idx % 64
        )
        return bits
