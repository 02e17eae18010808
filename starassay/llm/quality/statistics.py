"""Document-level features for classifying text quality in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from starassay.llm.arrays import (
    get_binary_buffers,
    combine_hashes,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from starassay.llm.words import WHITESPACE, TokenizedTexts

# Byte categories whose proportions are features. Each byte belongs to the first matching category.
_BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": string.punctuation.encode(),
    "control": bytes(range(128)),
    "non_ascii": bytes(range(256)),
}
_KIND_OF_BYTE = bytes(
    next(kind for kind, members in enumerate(_BYTE_KINDS.values()) if byte in members)
    for byte in range(256)
)
_SENTENCE_ENDS = list(b'.!?"')
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 15
_SHORT_LINE_BYTES = 30
_PHRASE_WORDS = 3

FEATURES = (
    "bytes",
    *(f"{kind}_share" for kind in _BYTE_KINDS),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "lines",
    "mean_line_bytes",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Ratios and means with a zero denominator are 0."""
    data, offsets = get_binary_buffers(texts)
    features = _byte_statistics(data, offsets) | _word_statistics(TokenizedTexts(texts))
    features |= _line_statistics(TokenizedTexts(texts, b"\r\n"), data)
    return np.stack([features[name] for name in FEATURES], axis=1, dtype=np.float32)


def _byte_statistics(data: bytes, offsets: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(offsets)
    kinds = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    flat_indices = np.repeat(np.arange(len(sizes)) * len(_BYTE_KINDS), sizes)
    flat_indices += kinds
    counts = np.bincount(flat_indices, minlength=len(sizes) * len(_BYTE_KINDS)).reshape(
        len(sizes), -1
    )
    shares = zip(_BYTE_KINDS, _share(counts.T, sizes), strict=True)
    return {"bytes": sizes} | {f"{kind}_share": share for kind, share in shares}


def _word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    counts = words.counts
    distinct_counts, mode_counts = _distinct_and_mode_counts(
        words.ids, offsets_to_parent_indices(words.offsets), len(counts)
    )

    ngram_counts = np.maximum(counts - _PHRASE_WORDS + 1, 0)
    hashes = words.hashes[words.ids]
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    ngram_hashes = combine_hashes(
        hashes[starts + offset] for offset in range(_PHRASE_WORDS)
    )
    doc_indices = np.repeat(np.arange(len(counts)), ngram_counts)
    distinct_ngram_counts, _ = _distinct_and_mode_counts(
        ngram_hashes, doc_indices, len(counts)
    )
    return {
        "words": counts,
        "mean_word_bytes": _mean(lengths, words),
        "short_word_share": _mean(lengths <= _SHORT_WORD_BYTES, words),
        "long_word_share": _mean(lengths >= _LONG_WORD_BYTES, words),
        "distinct_word_share": _share(distinct_counts, counts),
        "top_word_share": _share(mode_counts, counts),
        "repeated_phrase_share": _share(
            ngram_counts - distinct_ngram_counts, ngram_counts
        ),
    }


def _line_statistics(lines: TokenizedTexts, data: bytes) -> dict[str, np.ndarray]:
    lengths = lines.ends - lines.starts
    counts = lines.counts
    last_bytes = np.frombuffer(data, np.uint8)[lines.ends - 1]
    distinct_counts, _ = _distinct_and_mode_counts(
        lines.ids, offsets_to_parent_indices(lines.offsets), len(counts)
    )
    return {
        "lines": counts,
        "mean_line_bytes": _mean(lengths, lines),
        "short_line_share": _mean(lengths <= _SHORT_LINE_BYTES, lines),
        "finished_line_share": _mean(np.isin(last_bytes, _SENTENCE_ENDS), lines),
        "repeated_line_share": _share(counts - distinct_counts, counts),
    }


def _distinct_and_mode_counts(
    values: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct count and mode frequency, comparing only the low 40 bits."""
    keys = np.sort(doc_indices << 40 | values.astype(np.int64) & (2**40 - 1))
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_doc_indices = keys[run_starts] >> 40
    mode_counts = np.zeros(num_docs, np.int64)
    np.maximum.at(mode_counts, run_doc_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(run_doc_indices, minlength=num_docs), mode_counts


def _mean(values: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    prefix_sums = np.concatenate(([0], np.cumsum(values)))
    return _share(np.diff(prefix_sums[tokens.offsets]), tokens.counts)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
