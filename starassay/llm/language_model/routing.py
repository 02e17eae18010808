"""Route n-grams to their shards.

The shard count scales with the corpus, while the task count scales with the cluster. Shards are
therefore assigned to *hosts*, a few per task, and parcels are shuffled by host. If a host has
several shards, its task unpacks incoming parcels one buffer at a time, re-keys them by shard and
relies on Spark's sort within partitions to group each shard's parcels.

N-grams are pre-aggregated before both steps, and a shard's parcels are also read one buffer at a
time. Task memory is thus bounded by one buffer and one shard, regardless of the number of parcels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starassay.llm.arrays import run_start_mask
from starassay.llm.language_model.ngrams import (
    NO_FREQUENT_NGRAMS,
    FrequentNgrams,
    shards_of,
)
from starassay.llm.tasks import get_shuffle_partitions

# Bytes of text to tokenize at a time.
_BLOCK_BYTES = 2**22
_HOSTS_PER_TASK = 4
# N-grams to buffer per host, and the minimum and maximum total buffer size.
_PARCEL_NGRAMS = 256
_BUFFER_LIMITS = (2**20, 2**22)
_BYTES_PER_NGRAM = 8


@dataclass(frozen=True)
class RoutingConfig:
    """Partitioning and buffer settings for routing. They do not affect the probabilities.

    Attributes:
        buffer: The number of n-grams a task pre-aggregates before emitting them.
    """

    shards: int
    hosts: int
    tasks: int
    buffer: int
    block_bytes: int
    phrases: FrequentNgrams

    @classmethod
    def of(
        cls, rows: DataFrame, shards: int, phrases: FrequentNgrams = NO_FREQUENT_NGRAMS
    ) -> RoutingConfig:
        """Build a config from the shard count and the session's number of shuffle partitions."""
        num_tasks = get_shuffle_partitions(rows)
        num_hosts = min(shards, _HOSTS_PER_TASK * num_tasks)
        fan_out = max(num_hosts, shards // num_hosts)
        buffer_size = int(np.clip(_PARCEL_NGRAMS * fan_out, *_BUFFER_LIMITS))
        return cls(shards, num_hosts, num_tasks, buffer_size, _BLOCK_BYTES, phrases)

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        return shards_of(ngrams, self.shards, self.phrases)

    @property
    def is_direct(self) -> bool:
        """Whether each host has exactly one shard, so the second routing step can be skipped."""
        return self.hosts == self.shards

    def buffers(self, rows: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Combine record batches of parcels into tables of about one buffer each."""
        groups = batch_by_size(
            rows, lambda batch: batch.nbytes, _BYTES_PER_NGRAM * self.buffer
        )
        return map(pa.Table.from_batches, groups)


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield the items in order, in batches with a total size of at most ``limit``.

    An item larger than ``limit`` gets its own batch.
    """
    batch, remaining = [], limit
    for item in items:
        if batch and size(item) > remaining:
            yield batch
            batch, remaining = [], limit
        batch.append(item)
        remaining -= size(item)
    if batch:
        yield batch


def group_sorted_batches(
    column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batches)`` for each value of a sorted column, without materializing a group."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(keys)), len(keys)]
            ):
                yield int(keys[start]), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_slices(), itemgetter(0))
    )
