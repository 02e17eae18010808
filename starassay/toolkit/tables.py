"""Result tables stored as plain directories, written with Spark's overwrite modes for any reader.

A sidecar metadata file, ``_<name>.json``, stores the schema and marks the last write as complete.
A non-empty directory that never had this file is not a result table and is never overwritten.
Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starassay.functions.columns import union_all
from starassay.toolkit.files import StoragePath, ManagedFolder, parallel_file_io
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join

_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Without a null sentinel, the CSV reader also parses quoted empty strings as null.
_READ_OPTIONS = _FORMAT_OPTIONS | {"csv": _FORMAT_OPTIONS["csv"] | {"nullValue": "\0"}}
FORMATS = tuple(_FORMAT_OPTIONS)

_POINTER = "_staged.json"
# Approximate maximum rows per hash bucket when a merge splits a partition.
_ROWS_PER_SLICE = 500_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A stored table that supports full overwrites and, if partitioned, merges.

    Attributes:
        partition_by: A non-null date column to partition the table by.
        fmt: ``parquet``, ``json`` or ``csv``.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    fmt: str = "parquet"

    def __post_init__(self) -> None:
        if self.fmt not in FORMATS:
            raise ValueError(
                f"unknown format {self.fmt!r}; choose from {', '.join(FORMATS)}"
            )

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return bool(self._parent.read_note(self._note))

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is valid until the next write to the table."""
        df = self._stored()
        if pointer := self._folder.read_note(_POINTER):
            unaffected_df = df.where(~_among(pointer["column"], pointer["touched"]))
            df = unaffected_df.unionByName(self._staged_rows(pointer))
        return df.select(
            *[f"`{name.replace('`', '``')}`" for name in self._layout()["columns"]]
        )

    def replace(self, rows: DataFrame) -> Table:
        """Overwrite the entire table with ``rows``."""
        if not (self._parent.has(self._note) or self._folder.is_unused()):
            raise FileExistsError(
                f"{self.path} holds something other than a result table"
            )
        self._parent.write_note(self._note)
        self._save(self._clustered(rows), "static")
        self._parent.write_note(
            self._note, schema=rows.schema.jsonValue(), columns=rows.columns
        )
        return self

    def merge(self, rows: DataFrame, replacing: DataFrame) -> Table:
        """Delete existing rows whose key appears in ``replacing`` and insert ``rows``.

        The columns of ``replacing`` form the merge key. New data for the affected partitions is
        staged and recorded in a pointer file before they are overwritten. Until that completes,
        ``read`` follows the pointer, so a crash leaves the old table or the new one, never a mix.
        """
        if (partition_col := self.partition_by) is None:
            raise ValueError("only a table with partition_by can be merged into")
        if not self.exists():
            return self.replace(rows)
        self._apply_staged()
        existing_df = self._stored()
        new_df = materialize(rows)
        key_cols = replacing.columns
        delete_keys_df = replacing
        if partition_col not in key_cols:
            matched_df = lookup_join(existing_df, replacing, key_cols, "left_semi")
            delete_keys_df = materialize(
                matched_df.select(partition_col, *key_cols).distinct()
            )
        affected_partitions = self._partitions(
            delete_keys_df.select(partition_col).union(new_df.select(partition_col))
        )
        affected_df = existing_df.where(_among(partition_col, affected_partitions))
        if partition_col in key_cols:
            retained_df = lookup_join(affected_df, replacing, key_cols, "left_anti")
            merged_df = self._clustered(retained_df.unionByName(new_df))
        else:
            merged_df = self._upserted(affected_df, delete_keys_df, new_df)

        staging = ManagedFolder(self.spark, self.path, "_staged")
        writer = merged_df.sortWithinPartitions(partition_col).write.options(
            **_FORMAT_OPTIONS["parquet"]
        )
        writer.parquet(f"{staging.path}/rows")
        self._folder.write_note(
            _POINTER,
            folder=staging.name,
            column=partition_col,
            touched=affected_partitions,
        )
        self._apply_staged()
        staging.close()
        return self

    def _upserted(
        self, existing_df: DataFrame, delete_keys_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Return ``existing_df`` with deletes and inserts applied, clustered by partition.

        Delete keys are co-partitioned with the data, so deleting and clustering share one shuffle.
        """
        partition_col = self.partition_by
        key_sql = ", ".join(delete_keys_df.columns)
        dfs_by_role = {"stored": existing_df, "new": new_df, "dropped": delete_keys_df}
        tagged_df = union_all(
            df.selectExpr("*", f"'{role}' AS _role") for role, df in dfs_by_role.items()
        )
        (max_partition_rows,) = (
            tagged_df.groupBy(partition_col)
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()
        )
        num_buckets = max_partition_rows // _ROWS_PER_SLICE + 1
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            tagged_df.selectExpr(
                "*", f"pmod(xxhash64({key_sql}), {num_buckets}) AS _slice"
            )
            .repartition(shuffle_partitions, partition_col, "_slice")
            .selectExpr(
                "*",
                f"max(_role = 'dropped') OVER (PARTITION BY {key_sql}, _slice) AS _gone",
            )
            .where("_role = 'new' OR NOT _gone")
            .drop("_role", "_slice", "_gone")
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to limit files per partition while splitting large ones across tasks."""
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def _apply_staged(self) -> None:
        if pointer := self._folder.read_note(_POINTER):
            staged_df = self._staged_rows(pointer)
            partition_col = pointer["column"]
            self._save(staged_df, "dynamic")
            # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
            for empty_partition in set(pointer["touched"]) - set(
                self._partitions(staged_df)
            ):
                empty_df = staged_df.drop(partition_col).limit(0)
                empty_df.write.save(
                    f"{self.path}/{partition_col}={empty_partition}",
                    self.fmt,
                    "overwrite",
                )
            self._folder.write_note(_POINTER)

    def _save(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = rows.write.options(
            partitionOverwriteMode=overwrite_mode, **_FORMAT_OPTIONS[self.fmt]
        )
        with parallel_file_io(self.spark):
            writer.save(self.path, self.fmt, "overwrite", self.partition_by)
        _log.info("wrote %s", self.path)

    def _stored(self) -> DataFrame:
        with parallel_file_io(self.spark):
            reader = self.spark.read.options(**_READ_OPTIONS[self.fmt])
            return reader.load(self.path, self.fmt, self._schema())

    def _staged_rows(self, pointer: dict[str, Any]) -> DataFrame:
        reader = self.spark.read.schema(self._schema())
        return reader.parquet(f"{self.path}/{pointer['folder']}/rows")

    def _partitions(self, rows: DataFrame) -> list[str]:
        """Collect the sorted partition values in ``rows``; there is at most one per date."""
        return sorted(
            str(day) for (day,) in rows.select(self.partition_by).distinct().collect()
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout()["schema"])

    def _layout(self) -> dict[str, Any]:
        if metadata := self._parent.read_note(self._note):
            return metadata
        raise FileNotFoundError(f"no table has been written to {self.path}")

    @property
    def _note(self) -> str:
        return f"_{posixpath.basename(self._folder.path)}.json"

    @cached_property
    def _folder(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    @cached_property
    def _parent(self) -> StoragePath:
        return StoragePath(self.spark, f"{self._folder.path}/..")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, path).replace(rows).read()


def _among(partition_col: str, partitions: list[str]) -> Column:
    values_sql = ", ".join(f"'{value}'" for value in partitions)
    return F.expr(
        f"string({partition_col}) IN ({values_sql})" if partitions else "false"
    )
