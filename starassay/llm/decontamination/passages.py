"""Find and remove passages that documents share with a benchmark.

A *window* is an n-gram of ``window`` words from a benchmark item. A shorter item with at least one
word is a single window. Words are runs of letters, digits and non-ASCII characters, with A to Z
lowercased.

The corpus is never shuffled. Each task reads it in shards of a few megabytes, builds an FM-index
per shard, and searches it for the candidate windows from the encoded ``benchmark``. Task memory is
bounded regardless of the size of either table.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.llm.arrays import (
    lists_from_parent_indices,
    lengths_to_offsets,
    parent_indices_at,
    index_in,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from starassay.llm.decontamination.benchmark import EncodedBenchmark, WindowBatch
from starassay.llm.decontamination.fm_index import FmIndex
from starassay.llm.tasks import Columns, add_text_derived_columns, filter_by_text
from starassay.llm.words import TokenizedTexts

_WINDOW = 10
# The symbol appended to every document in a shard. Word symbols start above this value.
_SEPARATOR = 1
# Approximate number of (document, item) pairs to materialize before deduplicating.
_PAIRS_AT_ONCE = 2**21
_FINDINGS = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<first_word: long, end_word: long, first_byte: int, end_byte: int>>
"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = _WINDOW
) -> DataFrame:
    """Annotate each full text with its overlap with the ``(item_id, text)`` rows of ``benchmark``.

    Adds ``n_words``; ``n_hit``, the number of words covered by a window match; ``item_ids``, the
    matching items as sorted strings; and ``spans``, the matched ranges with adjacent ones merged.
    Span offsets are zero-based and end-exclusive.

    A null text in either table has no words. Items that share an id count as one item, and a null
    id becomes the empty string. Each document row is evaluated independently, including duplicates.
    Other columns pass through unless an output column has the same name. Other ``benchmark``
    columns are not read. An empty benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    return add_text_derived_columns(
        docs,
        partial(_scan_batch, EncodedBenchmark.encode(benchmark, window)),
        _FINDINGS,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = _WINDOW
) -> DataFrame:
    """Return the rows where ``find_contamination`` finds no match, with columns unchanged."""
    encoded = EncodedBenchmark.encode(benchmark, window)
    return filter_by_text(docs, lambda texts: _scan_batch(encoded, texts)["n_hit"] == 0)


def remove_spans(findings: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_contamination`` from ``text``, preserving nulls."""
    clean_segments_sql = """
        zip_with(
            array_prepend(spans.end_byte, 0), array_append(spans.first_byte, octet_length(text)),
            (from, to) -> CAST(substring(CAST(text AS BINARY), from + 1, to - from) AS STRING))
    """
    return findings.withColumn(
        "text", F.expr(f"nvl2(text, array_join({clean_segments_sql}, ''), NULL)")
    )


def _scan_batch(benchmark: EncodedBenchmark, texts: pa.Array) -> Columns:
    shard = _IndexedShard(words := TokenizedTexts(texts))
    for phrases in benchmark.candidates(words):
        shard.search(phrases)
    return shard.findings()


class _IndexedShard:
    """A batch of documents indexed as one text, with the matches accumulated across searches."""

    def __init__(self, words: TokenizedTexts) -> None:
        self._words = words
        self._symbols, self._offsets = words.padded(
            words.ids + _SEPARATOR + 1, _SEPARATOR
        )
        # Difference array: matches starting at each position minus matches ending there.
        self._depth_change = np.zeros(len(self._symbols), np.int64)
        self._items_hit = [
            pa.schema({"doc": pa.int64(), "item_id": pa.string()}).empty_table()
        ]

    def search(self, phrases: WindowBatch) -> None:
        """Find and record every occurrence of the given windows."""
        phrase_idx, first_rows, match_counts, lengths = self._matches(phrases)
        starts = self._index.locate(concat_ranges(first_rows, match_counts))
        np.add.at(self._depth_change, starts, 1)
        np.subtract.at(self._depth_change, starts + np.repeat(lengths, match_counts), 1)
        groups = np.repeat(phrases.groups[phrase_idx], match_counts)
        self._note_items(
            *_distinct_pairs(parent_indices_at(self._offsets, starts), groups),
            phrases.item_ids,
        )

    def findings(self) -> Columns:
        """Return the results per document, merging overlapping and adjacent matches."""
        words = self._words
        num_docs = len(self._words.counts)
        is_covered = np.cumsum(self._depth_change) > 0
        boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
        doc_idx = parent_indices_at(self._offsets, boundaries[::2])
        starts = boundaries[::2] - doc_idx
        ends = boundaries[1::2] - doc_idx
        spans = struct_array(
            first_word=starts - words.offsets[doc_idx],
            end_word=ends - words.offsets[doc_idx],
            first_byte=words.starts[starts] - words.byte_offsets[doc_idx],
            end_byte=words.ends[ends - 1] - words.byte_offsets[doc_idx],
        )
        pairs = pa.concat_tables(self._items_hit).group_by(
            ["doc", "item_id"], use_threads=False
        )
        unique_pairs = pairs.aggregate([]).sort_by(
            [("doc", "ascending"), ("item_id", "ascending")]
        )
        item_ids = unique_pairs["item_id"].combine_chunks()
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(doc_idx, ends - starts, num_docs).astype(np.int64),
            "item_ids": lists_from_parent_indices(
                item_ids, unique_pairs["doc"].to_numpy(), num_docs
            ),
            "spans": lists_from_parent_indices(spans, doc_idx, num_docs),
        }

    def _note_items(
        self, docs: np.ndarray, groups: np.ndarray, item_ids: pa.ListArray
    ) -> None:
        """Record a match between each of ``docs`` and every item in its group."""
        items = item_ids.values.dictionary_encode()
        offsets = item_ids.offsets.to_numpy()
        sizes = np.diff(offsets)[groups]
        splits = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // _PAIRS_AT_ONCE))
            + 1
        )
        for chunk_docs, chunk_groups, chunk_sizes in np.split(
            np.array([docs, groups, sizes]), splits, axis=1
        ):
            members = items.indices.to_numpy()[
                concat_ranges(offsets[chunk_groups], chunk_sizes)
            ]
            doc_idx, item_idx = _distinct_pairs(
                np.repeat(chunk_docs, chunk_sizes), members
            )
            self._items_hit.append(
                pa.table({"doc": doc_idx, "item_id": items.dictionary.take(item_idx)})
            )

    def _matches(self, phrases: WindowBatch) -> list[np.ndarray]:
        """Return the index, first row, match count and length of each matching phrase."""
        word_ids = index_in(phrases.words, self._words.vocabulary)
        offsets = lengths_to_offsets(phrases.lengths)
        candidates = np.flatnonzero(
            np.diff(lengths_to_offsets(word_ids < 0)[offsets]) == 0
        )
        ends = offsets[candidates + 1]
        lengths = phrases.lengths[candidates]
        first_rows, counts = self._index.search(
            word_ids + _SEPARATOR + 1, ends, lengths
        )
        return [
            column[counts > 0] for column in (candidates, first_rows, counts, lengths)
        ]

    @cached_property
    def _index(self) -> FmIndex:
        return FmIndex(self._symbols)


def _distinct_pairs(
    docs: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (document index, 32-bit value) pairs."""
    pairs = np.sort(docs << 32 | values)
    return np.divmod(pairs[run_start_mask(pairs)], 2**32)
