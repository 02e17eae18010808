"""A single table with upserts by key, whose cost scales with the change rather than the table.

Changed keys are scattered, so even a few of them would touch every partition of a table. Instead,
each upsert is a ``SnapshotStore`` patch: the new rows, the keys they replace, and a pointer file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starassay.toolkit.files import StoragePath, read_records
from starassay.toolkit.publishing import SnapshotStore

_KEY_METADATA_FILE = "_key.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by the non-null columns in ``key``.

    Writes are atomic: an interruption leaves either the old or the new version. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """Return the keyed table initialized at ``path``, or ``None`` if there isn't one."""
        table_dir = StoragePath(spark, path)
        metadata = table_dir.is_folder() and table_dir.read_note(_KEY_METADATA_FILE)
        return cls(spark, path, tuple(metadata["key"])) if metadata else None

    def exists(self) -> bool:
        """Return whether the table has a published snapshot."""
        return bool(self._publication.current())

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is unaffected by the next write."""
        return self._publication.read("rows")

    def replace(self, rows: DataFrame) -> KeyedTable:
        """Overwrite the table with ``rows``, failing if the path contains unrelated data."""
        if self.at(self.spark, self.path) != self:
            table_dir = StoragePath(self.spark, self.path)
            # Ignore hidden files, which an interrupted metadata write may have left behind.
            if table_dir.last_name("[!.]*") or not (
                table_dir.is_folder() or table_dir.is_unused()
            ):
                raise FileExistsError(
                    f"{self.path} holds something other than rows by {self.key}"
                )
            table_dir.add_note(_KEY_METADATA_FILE, key=self.key)
        self._publication.upsert(None, rows=rows)
        return self

    def merge(self, rows: DataFrame, replacing: DataFrame) -> KeyedTable:
        """Delete existing rows whose key appears in ``replacing`` and insert ``rows``.

        Both inputs are read more than once, so they should be materialized. If both are empty,
        nothing is written to an existing table.
        """
        if not self.exists():
            return self.replace(rows)
        if not (replacing.isEmpty() and rows.isEmpty()):
            aligned_df = rows.select(self.read().columns)
            self._publication.upsert(replacing.select(*self.key), rows=aligned_df)
        return self

    @property
    def _publication(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.path, self.key)


def read_current_records(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None
) -> DataFrame:
    """Like ``read_records``, but ``path`` may also be a ``KeyedTable`` with those columns."""
    table = KeyedTable.at(spark, path)
    return (
        table.read().select(schema.names)
        if table
        else read_records(spark, path, schema, fmt)
    )
