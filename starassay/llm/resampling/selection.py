"""Select the n-th smallest key of a distributed table without a global sort or shuffle.

Each partition reports the median of its remaining keys. The median of those medians, weighted by
key count, has at least a quarter of all remaining keys on either side, so each pass discards at
least a quarter, and usually half. See Saukas and Song, "Efficient Selection Algorithms on
Distributed Memory Computers" (SC 1998).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starassay.llm.tasks import Columns, map_batches, store_step

Key = tuple

_PARTITION_KEYS = 2**21


class PartitionMedian(NamedTuple):
    """The median of a partition of ``size`` keys."""

    key: Key
    size: int


def nth_smallest(keys: DataFrame, n: int, partition_keys: int = _PARTITION_KEYS) -> Key:
    """Return the ``n``-th row (1-based) of the materialized ``keys``, ordered by all columns.

    Duplicate rows are allowed. A column may contain nulls only if the preceding column
    distinguishes null from non-null values.

    Args:
        partition_keys: Maximum keys per partition. A task with more splits them into several.
    """
    medians, _ = _compute_partition_medians(keys, F.lit(True), partition_keys)
    n_materialized = n_remaining = _size(medians)
    if not 1 <= n <= n_remaining:
        raise ValueError(f"there is no key number {n} among {n_remaining}")
    key = F.struct(*keys.columns)
    lower_filter = F.lit(True)
    upper_filter = F.lit(True)
    while True:
        pivot = weighted_median(medians)
        pivot_literal = key_literal(keys, pivot)
        # A single pass counts both sides of the pivot and finds the medians for the next iteration.
        candidates = keys.where(lower_filter & upper_filter & (key != pivot_literal))
        below, above = _compute_partition_medians(
            candidates, key < pivot_literal, partition_keys
        )
        pivot_rank = n_remaining - _size(above)
        if n <= _size(below):
            medians, upper_filter = below, key < pivot_literal
        elif n > pivot_rank:
            medians = above
            lower_filter = key > pivot_literal
            n = n - pivot_rank
        else:
            return pivot
        n_remaining = _size(medians)
        # Periodically materialize the remaining keys to keep the total work linear.
        if n_materialized > max(4 * n_remaining, partition_keys):
            keys = store_step(keys.where(lower_filter & upper_filter))
            n_materialized = n_remaining


def weighted_median(medians: Iterable[PartitionMedian]) -> Key:
    """Return the smallest median whose cumulative size covers at least half of all keys."""
    sorted_medians = sorted(medians)
    cumulative_sizes = list(accumulate(median.size for median in sorted_medians))
    return sorted_medians[
        bisect_left(cumulative_sizes, (cumulative_sizes[-1] + 1) // 2)
    ].key


def key_literal(keys: DataFrame, key: Key) -> Column:
    """Convert ``key`` to a struct literal matching the schema of ``keys``, for comparisons."""
    fields = zip(key, keys.schema, strict=True)
    return F.struct(
        *[F.lit(part).cast(field.dataType).alias(field.name) for part, field in fields]
    )


def _compute_partition_medians(
    keys: DataFrame, is_below: Column, partition_keys: int
) -> tuple[list[PartitionMedian], list[PartitionMedian]]:
    """Return per-partition medians for the keys that satisfy ``is_below`` and for the rest."""
    column_names = keys.columns
    sort_keys = [(name, "ascending") for name in column_names]

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partition in _partitions(batches, partition_keys):
            for mask in (partition["_below"], pc.invert(partition["_below"])):
                if size := len(subset := partition.filter(mask)):
                    median_index = pc.sort_indices(subset, sort_keys).slice(
                        (size - 1) // 2, 1
                    )
                    yield subset.take(median_index).append_column("_size", [[size]])

    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in keys.dtypes)
    flagged = keys.withColumn("_below", is_below)
    medians = map_batches(
        flagged, compute_medians, f"{key_schema}, _below boolean, _size long"
    )
    below, above = [], []
    for *key, below_flag, size in medians.collect():
        (below if below_flag else above).append(PartitionMedian(tuple(key), size))
    return below, above


def _partitions(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        while buffered_rows >= rows:
            table = pa.Table.from_batches(buffer)
            yield table[:rows]
            buffer = table[rows:].to_batches()
            buffered_rows = buffered_rows - rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _size(medians: Iterable[PartitionMedian]) -> int:
    return sum(median.size for median in medians)
