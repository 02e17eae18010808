"""Merge-on-read streaming tables whose update cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starassay.functions.columns import is_in, named_exprs
from starassay.settings import COMPACTION_INTERVAL
from starassay.toolkit.files import StoragePath, parallel_file_io
from starassay.toolkit.scratch import materialize_bucketed
from starassay.toolkit.skew import can_broadcast, latest_per_key, lookup_join

# Reduces change log rows to the current table state, dropping the extra ``batch`` column.
Reducer = Callable[[DataFrame], DataFrame]

_COMPACTED_BATCH_ID = -1
_KEYS_PER_LOOKUP = 10_000


def keep_all(changes: DataFrame) -> DataFrame:
    """Return all rows without the ``batch`` column. This is the reducer for append-only tables."""
    return changes.drop("batch")


def make_upsert_reducer(
    keys: Sequence[str], order_by: Sequence[str] = ("batch",), where: str = "true"
) -> Reducer:
    """Build a reducer that keeps each key's latest row, or deletes the key if that row fails ``where``."""
    return (
        lambda changes: latest_per_key(changes, keys, order_by)
        .where(where)
        .drop("batch")
    )


def make_aggregate_reducer(keys: Sequence[str], **aggregates: str) -> Reducer:
    """Build a reducer that merges partial aggregates, such as sums or minima, by key."""
    return lambda changes: changes.groupBy(*keys).agg(*named_exprs(**aggregates))


@dataclass(frozen=True)
class ChangeLog:
    """A table that stores each batch's changes in a partition and merges them on read with ``fold``.

    Every ``COMPACTION_INTERVAL`` batches, the log is compacted into a new generation. Generations
    alternate between two directories, so compaction never overwrites the one it is reading.

    Attributes:
        key: The lookup column for ``changes_of``. Every file is sorted by it.
    """

    spark: SparkSession
    path: str
    fold: Reducer = keep_all
    key: str | None = None

    def exists(self) -> bool:
        """Return whether the first batch has started writing."""
        return bool(self._newest())

    def changes(self) -> DataFrame:
        """Return the raw change rows, so callers can filter by key before reducing."""
        if not (generation := self._newest()):
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        schema = StructType.fromJson(generation["schema"]).add("batch", "long")
        with parallel_file_io(self.spark):
            return self.spark.read.schema(schema).parquet(
                f"{self.path}/{generation['turn']}"
            )

    def changes_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the ``changes`` whose key appears in the materialized ``lookup_df``.

        Small key sets are pushed down to the Parquet reader, which skips non-matching pages. Larger
        sets would touch most pages anyway, so they use a semi join against a full scan.
        """
        keys = lookup_df.select(self.key).distinct()
        if len(key_rows := keys.take(_KEYS_PER_LOOKUP + 1)) <= _KEYS_PER_LOOKUP:
            return self.changes().where(is_in(self.key, [key for (key,) in key_rows]))
        return lookup_join(self.changes(), keys, [self.key], "left_semi")

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the reduced ``changes_of``, bucketed by key so aggregations share one shuffle."""
        keys = lookup_df.select(self.key)
        if can_broadcast(keys) or keys.count() <= _KEYS_PER_LOOKUP:
            return self.fold(
                materialize_bucketed(self.changes_of(lookup_df), [self.key])
            )
        matched = self.changes().join(keys.hint("merge"), self.key, "left_semi")
        return self.fold(materialize_bucketed(matched, [self.key], shuffled=True))

    def read(self) -> DataFrame:
        """Return the current table state."""
        return self.fold(self.changes())

    def append(self, changes: DataFrame, batch: int) -> ChangeLog:
        """Append a batch idempotently: a replay after a restart overwrites the earlier attempt."""
        generation = self._newest()
        if not generation or batch >= generation[
            "first_batch"
        ] + COMPACTION_INTERVAL.of(self.spark):
            generation = self._begin_generation(generation, batch, changes.schema)
        sorted_changes = changes.sortWithinPartitions(self.key) if self.key else changes
        sorted_changes.write.parquet(
            f"{self.path}/{generation['turn']}/batch={batch}", "overwrite"
        )
        return self

    def _begin_generation(
        self, previous: dict[str, Any], batch: int, schema: StructType
    ) -> dict[str, Any]:
        generation_dir = "odd" if previous.get("turn") == "even" else "even"
        if previous:
            compacted = self.read().selectExpr("*", f"{_COMPACTED_BATCH_ID} AS batch")
            compacted = compacted.orderBy("batch", self.key) if self.key else compacted
            writer = compacted.write.option("partitionOverwriteMode", "static")
            writer.parquet(f"{self.path}/{generation_dir}", "overwrite", "batch")
        generation = {
            "turn": generation_dir,
            "first_batch": batch,
            "schema": schema.jsonValue(),
        }
        StoragePath(self.spark, self.path).write_note(
            f"_{generation_dir}.json", **generation
        )
        return generation

    def _newest(self) -> dict[str, Any]:
        table_dir = StoragePath(self.spark, self.path)
        generations = [
            table_dir.read_note(f"_{generation_dir}.json")
            for generation_dir in ("even", "odd")
        ]
        return max(
            generations, key=lambda generation: generation.get("first_batch", -1)
        )
