"""An FM-index over integer symbols with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000), and
Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015), for the layout of the wavelet tree.
"""

from __future__ import annotations

import numpy as np

from starassay.llm.arrays import lengths_to_offsets, stable_argsort, run_start_mask


class FmIndex:
    """An index over a text of positive symbols that stores every ``sample_rate``-th position.

    It consists of the Burrows-Wheeler transform in a wavelet tree and a sampled suffix array. A
    *row* is an index into the full suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._transform = _WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = _BitVector(is_sampled)
        self._positions = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase ``symbols[end - length : end]``.

        Uses backward search. Phrase symbols must not exceed the largest symbol in the text.
        """
        bounds = np.tile([[0], [self._transform.size]], len(ends))
        for matched_len in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > matched_len) & (bounds[0] < bounds[1]))
            prev_symbols = symbols[ends[active] - matched_len - 1]
            bounds[:, active] = self._transform.sorted_place(
                bounds[:, active], prev_symbols
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.bits(rows)
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Each round sorts only the suffixes that are still tied, a set that shrinks quickly for prose.
    """
    size, ranks = len(text), text.astype(np.int64)
    base = max(size, int(text.max()) + 1)
    order = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks.take(suffixes + prefix_len, mode="clip")
        key_order = stable_argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_first = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_len *= 2
    return order


class _BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - int(self._before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class _WaveletTree:
    """One bit vector per level, least significant bit first, so the leaves are sorted by symbol."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's rank at its position plus the count of all smaller symbols.

        ``symbols`` defaults to those at ``positions``, which gives the last-to-first (LF) mapping.
        """
        for level, vector in enumerate(self._levels):
            bits = vector.bits(positions) if symbols is None else symbols >> level & 1
            ones = vector.rank(positions)
            positions = np.where(bits, vector.zeros + ones, positions - ones)
        return positions
