"""Encode n-grams as matrices of word codes and assign them to shards.

Texts are split on whitespace, with A to Z lowercased and one end token appended. A matrix has one
column per n-gram with the **last** word in row 0, so its leading rows form the suffixes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from xxhash import xxh3_64_intdigest

from starassay.llm.arrays import combine_hashes, stable_argsort, run_start_mask
from starassay.llm.words import WHITESPACE, TokenizedTexts

# The code of the padding before a text's first word.
BOS_CODE = 0
_SIGN_BIT = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, available to every task. All other words are stored in the shards.

    A lexicon word's code is its 1-based index; any other word's is its hash with the sign bit set.
    Small codes make the shuffled n-grams compress well.
    """

    hashes: np.ndarray

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Convert word hashes to word codes."""
        codes = hashes | _SIGN_BIT
        if len(self.hashes):
            sort_order, sorted_hashes = self._by_hash
            indices = np.minimum(
                np.searchsorted(sorted_hashes, hashes), len(sort_order) - 1
            )
            in_lexicon = sorted_hashes[indices] == hashes
            codes[in_lexicon] = sort_order[indices[in_lexicon]] + 1
        return codes

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        sort_order = np.argsort(self.hashes)
        return sort_order, self.hashes[sort_order]


@dataclass(frozen=True, eq=False)
class FrequentNgrams:
    """The most frequent n-grams that are longer than one word and shorter than the model's order.

    These suffixes are hot keys, so the n-grams ending in them are spread across all shards. No
    single shard then has a suffix's complete statistics, so every task gets a copy.

    Attributes:
        table: One column per n-gram, sorted by the hash in row 0. The other rows hold its ``COUNT``
            and, as a context, its ``TOTAL`` and its log10 backoff weight bit-cast to int64.
    """

    table: np.ndarray

    COUNT, TOTAL = 1, 2

    @staticmethod
    def hashes_of(ngrams: np.ndarray) -> np.ndarray:
        """Return the hash used as each n-gram's lookup key."""
        return combine_hashes(ngrams).view(np.int64)

    def including(self, hashes: np.ndarray, counts: np.ndarray) -> FrequentNgrams:
        """Return a copy with the given n-grams added, their totals and backoff weights set to 0."""
        new_entries = np.vstack((hashes, counts, np.zeros((2, len(hashes)), np.int64)))
        table = np.hstack((self.table, new_entries))
        return FrequentNgrams(table.take(np.argsort(table[0]), axis=1))

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's column index in the table, or -1 if it is missing."""
        keys = self.table[0]
        hashes = self.hashes_of(ngrams)
        if len(keys) == 0:
            return np.full(len(hashes), -1)
        indices = np.searchsorted(keys, hashes)
        return np.where(keys.take(indices, mode="clip") == hashes, indices, -1)

    def completed(
        self,
        values: ArrayLike,
        ngrams: np.ndarray,
        rows: int | slice = slice(COUNT, None),
    ) -> np.ndarray:
        """Return a copy of a shard's ``values``, using the table's ``rows`` for frequent n-grams."""
        indices = self.places(ngrams)
        values = np.array(values)
        values[..., indices >= 0] = self.table[rows, indices[indices >= 0]]
        return values


NO_FREQUENT_NGRAMS = FrequentNgrams(np.empty((4, 0), np.int64))


class Tokens:
    """The tokens of a batch of texts.

    Attributes:
        spellings: The distinct tokens. The last is the end token, represented by an empty string.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts(texts, WHITESPACE)
        eos_token = pa.array([b""], self.words.vocabulary.type)
        self.spellings = pa.concat_arrays([self.words.vocabulary, eos_token])

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each token in ``spellings``."""
        return np.append(np.bincount(self.words.ids), len(self.words.counts))


def hashes_of(spellings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash that identifies each token."""
    words = spellings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def extract_ngrams(
    tokens: Tokens, codes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the one ending at each position, and text offsets.

    ``codes`` is aligned with ``tokens.spellings``. A text's first position contains only padding
    and serves as the context of its first token.
    """
    words = tokens.words
    codes, ranks = np.unique(np.append(codes, BOS_CODE), return_inverse=True)
    eos_rank, bos_rank = ranks[-2:]
    stream, offsets = words.padded(ranks[words.ids], filler=eos_rank, gap=2)
    rows = []
    for _ in range(order):
        stream = np.roll(stream, 1)
        stream[offsets[:-1]] = bos_rank
        rows.append(stream)
    first_indices, ngram_indices = _distinct_columns(rows, len(codes))
    return codes[[row[first_indices] for row in rows]], ngram_indices, offsets


def distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    encoded = pa.array(ngrams.ravel()).dictionary_encode()
    codes, ranks = np.unique(encoded.dictionary, return_inverse=True)
    rows = ranks[encoded.indices.to_numpy()].reshape(ngrams.shape)
    first_indices, inverse = _distinct_columns(list(rows), len(codes))
    return ngrams[:, first_indices], inverse


def sum_by_ngram(ngrams: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct n-grams and the per-n-gram sums of ``values``, as floats."""
    distinct, inverse = distinct_ngrams(ngrams)
    return distinct, *(
        np.bincount(inverse, column, distinct.shape[1]) for column in values
    )


def shards_of(
    ngrams: np.ndarray, num_shards: int, frequent_ngrams: FrequentNgrams
) -> np.ndarray:
    """Return each n-gram's shard, which also holds all of its infrequent suffixes.

    The shard key is the last word. To avoid skew, it extends to the last two words if that word is
    in the lexicon, to the last three if those two are in ``frequent_ngrams``, and so on.
    """
    previous = (
        np.where(ngrams[0] >= 0, ngrams[1], 0)
        if len(ngrams) > 1
        else np.zeros_like(ngrams[0])
    )
    keys = combine_hashes([ngrams[0], previous])
    is_hot_key = ngrams[0] >= 0
    for length in range(2, len(ngrams)):
        is_hot_key &= frequent_ngrams.places(ngrams[:length]) >= 0
        keys[is_hot_key] = combine_hashes(ngrams[: length + 1, is_hot_key])
    return (keys >> np.uint64(32)).astype(np.int64) % num_shards


def _distinct_columns(
    rows: list[np.ndarray], base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct column, and the inverse indices.

    All values must be less than ``base``.
    """
    ranks = rows[0]
    for row in rows[1:] or [0]:
        keys = ranks * base + row
        sort_order = stable_argsort(keys)
        is_first = run_start_mask(keys[sort_order])
        ranks = np.empty_like(sort_order)
        ranks[sort_order] = np.cumsum(is_first) - 1
    return sort_order[is_first], ranks
