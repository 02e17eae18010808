"""What a SentencePiece model does to a text before it looks for pieces.

The model's *character map* is a trie of byte sequences with a replacement for each. Going from the
left, the longest sequence that matches is replaced, so a letter is composed with all its marks.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starassay.llm.arrays import (
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    parent_indices_at,
    concat_ranges,
)
from starassay.llm.tokens.piece_model import SPACE_MARKER, PieceType, PieceModel

_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")
_SPACES = re.compile(" {2,}")


class Normalizer:
    """Normalizes UTF-8 texts for tokenization, using plain spaces instead of space markers."""

    def __init__(self, model: PieceModel) -> None:
        self._trims = model.trims_spaces
        self._prefix = " " * model.adds_prefix
        protected = [
            p.text.encode() for p in model.pieces if p.kind is PieceType.USER_DEFINED
        ]
        self._map = (
            CharacterMap(model.character_map, protected)
            if model.character_map
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        mapped_texts = self._map.apply(texts).to_pylist() if self._map else raw_texts
        pairs = zip(raw_texts, mapped_texts, strict=True)
        normalized = [
            self._spaced(_decode_utf8(mapped)) if raw else "" for raw, mapped in pairs
        ]
        return pa.array(normalized, "string")

    def _spaced(self, text: str) -> str:
        if self._trims and not (
            text := _SPACES.sub(" ", text).lstrip(" ").rstrip(f" {SPACE_MARKER}")
        ):
            return ""
        return self._prefix + text.replace(SPACE_MARKER, " ")


class CharacterMap:
    """Precompiled character map, stored as the trie size, a double-array trie and the replacements.

    Each trie unit stores its byte label in bits 0 to 7, an end-of-sequence flag in bit 8, and the
    child offset from bit 9 up. The child unit with label 0 stores the sequence's value.

    Args:
        protected: Byte sequences to leave unchanged, even if the map has a replacement for them.
    """

    def __init__(self, compiled: bytes, protected: list[bytes]) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._is_end = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%s))" % protected_pattern) if protected else None
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Replace every leftmost-longest match in each text."""
        content, text_offsets = get_binary_buffers(texts)
        data = np.frombuffer(content, np.uint8)
        lengths, values = self._longest_matches(data, text_offsets)
        for start, end in pairwise(text_offsets.tolist()) if self._protected else ():
            for match in self._protected.finditer(content, start, end):
                lengths[match.start()], values[match.start()] = len(match[1]), -1
        starts = _select_non_overlapping(np.flatnonzero(lengths), lengths)
        starts = starts[values[starts] >= 0]
        ends = starts + lengths[starts]
        values = values[starts]
        replacement_lengths = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )

        # Interleave the unchanged spans with the replacements.
        source_offsets, counts = np.empty((2, 2 * len(starts) + 1), np.int64)
        source_offsets[::2], source_offsets[1::2] = (
            np.append(0, ends),
            len(data) + values,
        )
        counts[::2], counts[1::2] = (
            np.append(starts, len(data)) - source_offsets[::2],
            replacement_lengths,
        )
        rewritten = np.append(data, self._replacements)[
            concat_ranges(source_offsets, counts)
        ]
        shifts = lengths_to_offsets(replacement_lengths - (ends - starts))[
            np.searchsorted(starts, text_offsets)
        ]
        return binary_array(rewritten.tobytes(), text_offsets + shifts)

    def _longest_matches(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length (0 if none) and value of the longest match at each byte offset.

        Trie traversal is vectorised across start offsets. Each stops at a mismatch or the end of its text.
        """
        lengths, values = matches = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        remaining = text_offsets[parent_indices_at(text_offsets, starts) + 1] - starts
        nodes, depth = np.zeros_like(starts), 0
        while len(starts):
            next_bytes = data.take(starts + depth, mode="clip")
            nodes = self._children[nodes] ^ next_bytes
            active = np.flatnonzero(
                (self._labels[nodes] == next_bytes) & (remaining > depth)
            )
            starts = starts[active]
            remaining = remaining[active]
            nodes = nodes[active]
            depth = depth + 1
            terminal = np.flatnonzero(self._is_end[nodes])
            lengths[starts[terminal]] = depth
            values[starts[terminal]] = self._values[self._children[nodes[terminal]]]
        return matches


def _select_non_overlapping(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right and return their start offsets."""
    ends = starts + lengths[starts]
    is_selected = starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    # Only a match that starts inside another depends on whether that earlier match is selected.
    known_covered_ends = np.maximum.accumulate(ends * is_selected)
    last_end = 0
    for i in np.flatnonzero(~is_selected & (starts >= known_covered_ends)).tolist():
        if starts[i] >= last_end:
            is_selected[i], last_end = True, ends[i]
    return starts[is_selected]


def _decode_utf8(text: bytes) -> str:
    """Decode UTF-8, replacing each individual invalid byte with U+FFFD."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub("�", text.decode(errors="surrogateescape"))
