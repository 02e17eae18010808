"""Encode a benchmark once so that each shard can look up a small set of candidate windows.

Each window is indexed by its *anchor*: its rarest short n-gram, or the whole window if it is
shorter than that. A window can only match where its anchor does, and anchors rarely match by
chance. The lookup cost scales with the shard size, not the number of windows.

Items often share an instruction or a passage, so windows are deduplicated and stored with the
*group* of items that contain them. All windows of a shared passage reference the same group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.llm.arrays import (
    binary_array,
    get_binary_buffers,
    combine_hashes,
    list_array,
    lengths_to_offsets,
    parent_indices_at,
    concat_ranges,
    stable_argsort,
    run_start_mask,
)
from starassay.llm.shared_files import create_file, open_file, qualify_path
from starassay.llm.tasks import Columns, map_batches, iter_text_blocks, text_bytes
from starassay.llm.words import TokenizedTexts
from starassay.toolkit.scratch import new_scratch_path

# Target bytes of text per benchmark part. An encoded part can be up to four times as large.
_PART_BYTES = 2**24
# Number of parts a worker caches in memory. The rest are reread for every shard.
_RESIDENT_PARTS = 5
# With millions of windows, even rare bigrams would produce false positives in every shard.
_ANCHOR_WORDS = 4


class WindowBatch(NamedTuple):
    """A batch of distinct windows, stored as their ``lengths`` and a flat array of ``words``.

    Attributes:
        groups: For each window, the index of its item list in ``item_ids``.
    """

    item_ids: pa.ListArray
    groups: np.ndarray
    lengths: np.ndarray
    words: pa.Array


@dataclass(frozen=True)
class EncodedBenchmark:
    """An encoded benchmark whose ``parts`` are files readable by every task."""

    parts: tuple[str, ...]
    window: int
    anchor_lengths: frozenset[int]

    @classmethod
    def encode(cls, items: DataFrame, window: int) -> EncodedBenchmark:
        """Split the items into windows and write them as part files, one task per part."""
        if window < 1:
            raise ValueError("a window has at least one word")
        spark = items.sparkSession
        part_bytes = _PART_BYTES
        output_dir = qualify_path(spark, new_scratch_path(spark))

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in iter_text_blocks(batches, 2 * part_bytes):
                part = _BenchmarkPart.of(block, window)
                part.write(path := f"{output_dir}/{uuid4().hex}.arrow")
                yield {"path": [path], "lengths": [part.anchor_lengths(window)]}

        item_id = F.expr("coalesce(CAST(item_id AS STRING), '') AS item_id")
        texts = items.select(item_id, text_bytes())
        (total_bytes,) = texts.selectExpr("coalesce(sum(length(text)), 0)").first()
        repartitioned = texts.distinct().repartition(total_bytes // part_bytes + 1)
        manifest = map_batches(
            repartitioned, write_parts, "path string, lengths array<int>"
        ).collect()
        lengths = frozenset(length for part in manifest for length in part.lengths)
        return cls(tuple(part.path for part in manifest), window, lengths)

    def candidates(self, shard: TokenizedTexts) -> Iterator[WindowBatch]:
        """Yield the windows whose anchor occurs in ``shard``, one batch per part with a match."""
        if not self.anchor_lengths:
            return
        shard_hashes = np.sort(
            np.concatenate([_ngram_hashes(shard, n) for n in self.anchor_lengths])
        )
        shard_hashes = shard_hashes[run_start_mask(shard_hashes)]
        cached_parts = _resident(self.parts[:_RESIDENT_PARTS])
        for i, path in enumerate(self.parts):
            part = (
                cached_parts[i] if i < len(cached_parts) else _BenchmarkPart.read(path)
            )
            if len((phrases := part.anchored_in(shard_hashes, self.window)).lengths):
                yield phrases


class _BenchmarkPart(NamedTuple):
    """Items in ``TokenizedTexts`` layout, with their window ``starts`` sorted by ``anchors``.

    Attributes:
        groups: The group index of each window.
        members, member_offsets: The flattened item indices of all groups, and each group's offset.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    groups: np.ndarray
    members: np.ndarray
    member_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window: int) -> _BenchmarkPart:
        words = TokenizedTexts(items["text"])
        window_counts = np.maximum(
            words.counts - window + 1, np.minimum(words.counts, 1)
        )
        starts, item_groups = _distinct_windows(
            words, concat_ranges(words.offsets[:-1], window_counts), window
        )
        lengths = np.minimum(words.counts, window)[
            parent_indices_at(words.offsets, starts)
        ]

        log_freq = np.log(np.bincount(words.ids))[words.ids]
        ngram_log_freq = sum(_iter_ngram_columns(log_freq, _ANCHOR_WORDS))
        rarest = starts
        for shift in range(1, window - _ANCHOR_WORDS + 1):
            candidate = np.where(
                shift + _ANCHOR_WORDS <= lengths, starts + shift, starts
            )
            rarest = np.where(
                ngram_log_freq[candidate] < ngram_log_freq[rarest], candidate, rarest
            )
        anchors = np.empty(len(starts), np.uint64)
        sizes = np.minimum(lengths, _ANCHOR_WORDS)
        for size in np.flatnonzero(np.bincount(sizes)):
            anchors[sizes == size] = _ngram_hashes(words, size)[rarest[sizes == size]]
        order = np.argsort(anchors)
        item_fields = (items["item_id"], words.vocabulary, words.ids, words.offsets)
        packed, byte_offsets = get_binary_buffers(item_groups.dictionary)
        members = np.frombuffer(packed, np.int32)
        group_fields = (
            item_groups.indices.to_numpy()[order],
            members,
            byte_offsets // members.itemsize,
        )
        return cls(*item_fields, anchors[order], starts[order], *group_fields)

    @classmethod
    def read(cls, path: str) -> _BenchmarkPart:
        with open_file(path) as stream:
            batch = pa.ipc.open_stream(stream.read()).read_next_batch()
        item_ids, vocabulary, *numeric_columns = (
            column.flatten() for column in batch.columns
        )
        return cls(
            item_ids, vocabulary, *(column.to_numpy() for column in numeric_columns)
        )

    def write(self, path: str) -> None:
        batch = pa.record_batch(
            [list_array(field, [0, len(field)]) for field in self], self._fields
        )
        with (
            create_file(path) as stream,
            pa.ipc.new_stream(stream, batch.schema) as writer,
        ):
            writer.write_batch(batch)

    def anchor_lengths(self, window: int) -> list[int]:
        lengths = np.minimum(np.diff(self.offsets), min(window, _ANCHOR_WORDS))
        return np.unique(lengths[lengths > 0]).tolist()

    def anchored_in(self, shard_hashes: np.ndarray, window: int) -> WindowBatch:
        left = np.searchsorted(self.anchors, shard_hashes)
        in_bounds = np.flatnonzero(left < len(self.anchors))
        matched = in_bounds[self.anchors[left[in_bounds]] == shard_hashes[in_bounds]]
        counts = (
            np.searchsorted(self.anchors, shard_hashes[matched], "right")
            - left[matched]
        )
        starts = self.starts[window_idx := concat_ranges(left[matched], counts)]
        item_idx = parent_indices_at(self.offsets, starts)
        lengths = np.minimum(self.offsets[item_idx + 1] - starts, window)
        words = self.vocabulary.take(self.ids[concat_ranges(starts, lengths)])
        groups, group_idx = np.unique(self.groups[window_idx], return_inverse=True)
        sizes = self.member_offsets[groups + 1] - self.member_offsets[groups]
        item_ids = self.item_ids.take(
            self.members[concat_ranges(self.member_offsets[groups], sizes)]
        )
        return WindowBatch(
            list_array(item_ids, lengths_to_offsets(sizes)), group_idx, lengths, words
        )


def _distinct_windows(
    words: TokenizedTexts, starts: np.ndarray, window: int
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return one start per distinct window and the packed indices of the items containing it."""
    window_ids = _ngram_ids(words, window)[starts]
    order = stable_argsort(window_ids)
    starts = starts[order].astype(np.int32)
    is_first = run_start_mask(window_ids[order])
    item_idx = parent_indices_at(words.offsets, starts).astype(np.int32)
    is_new_pair = is_first | run_start_mask(item_idx)
    byte_offsets = (
        np.flatnonzero(np.append(is_first[is_new_pair], True)) * item_idx.itemsize
    )
    return (
        starts[is_first],
        binary_array(item_idx[is_new_pair].tobytes(), byte_offsets).dictionary_encode(),
    )


def _ngram_ids(words: TokenizedTexts, length: int) -> np.ndarray:
    """Return a collision-free id for the n-gram at each word, truncated at the end of its text."""
    ids, prefix_len = words.ids.astype(np.int64), 1
    remaining = -concat_ranges(-words.counts, words.counts)
    while shift := min(prefix_len, length - prefix_len):
        next_ids = np.where(shift < remaining, np.roll(ids, -shift) + 1, 0)
        _, ids = np.unique(ids << 32 | next_ids, return_inverse=True)
        prefix_len += shift
    return ids


def _ngram_hashes(words: TokenizedTexts, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word."""
    return combine_hashes(_iter_ngram_columns(words.hashes[words.ids], length))


def _iter_ngram_columns(values: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield ``length`` shifted arrays, where array ``i`` holds element ``i`` of every n-gram."""
    return (np.roll(values, -shift) for shift in range(length))


@lru_cache(maxsize=1)
def _resident(paths: tuple[str, ...]) -> list[_BenchmarkPart]:
    return [_BenchmarkPart.read(path) for path in paths]
