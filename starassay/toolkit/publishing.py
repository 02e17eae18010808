"""Atomic multi-table publishing using blue/green snapshots and a pointer file.

Tables are plain Parquet directories at ``<table>/side=<blue|green>/patch=<n>``. A full snapshot is
written to patch 0 of the inactive side. An incremental update is written to the next patch of the
active side and contains only the rows for the changed keys. The ``replaced`` table stores those
keys as tombstones, which hide their rows in earlier patches.

The current pointer is the last file in ``releases``. It records a side and its latest patch, and is
created atomically once all tables are complete, so an interrupted write leaves readers on the
previous snapshot. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starassay.session import run_concurrently
from starassay.settings import MAX_PATCHES
from starassay.toolkit.files import StoragePath
from starassay.toolkit.skew import lookup_join

_REPLACED = "replaced"
_WRITE_MANIFEST_FILE = "_written.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """A published version, readable until the second full snapshot after it starts being written.

    Attributes:
        author: ID of the run that wrote the snapshot.
        base_bytes: Size of patch 0 on the snapshot's side.
        patch_bytes: Combined size of all later patches.
    """

    number: int
    side: str
    patch: int
    author: str
    tables: Sequence[str] = ()
    base_bytes: int = 0
    patch_bytes: int = 0
    published_at: str = ""


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned tables under ``path`` that all share the non-null ``key`` columns."""

    spark: SparkSession
    path: str
    key: Sequence[str]

    def current(self) -> Snapshot | None:
        """Return the latest published snapshot, if any."""
        pointer_name = self._releases().last_name("*.json")
        return pointer_name and Snapshot(**self._releases().read_note(pointer_name))

    def release(self, number: int) -> Snapshot | None:
        """Return snapshot ``number``, or ``None`` if it is missing or its side was overwritten."""
        metadata = self._releases().read_note(_format_pointer_name(number))
        snapshot = Snapshot(**metadata) if metadata else None
        return (
            snapshot
            if snapshot and all(self._holds(t, snapshot) for t in snapshot.tables)
            else None
        )

    def read(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a table as of ``snapshot`` (default: current), isolated from later snapshots."""
        snapshot = snapshot or self.current()
        if not (snapshot and table in snapshot.tables and self._holds(table, snapshot)):
            raise FileNotFoundError(
                f"{self.path} has no table {table} in release {snapshot}"
            )
        if snapshot.patch == 0:
            return _stored(self.spark, self.folder(table, snapshot))
        return self.spark.sql(
            self._rows(table, f"'{snapshot.side}'", str(snapshot.patch))
        )

    def live_sql(self, table: str) -> str:
        """Return SQL that resolves the pointer and data files at query time, for use in a view."""
        pointer_sql = f"""
            SELECT max(from_json(value, 'number BIGINT, side STRING, patch INT')) AS latest
            FROM text.{_quote_path(self._releases())}"""
        side, patch = (
            f"(SELECT latest.{field} FROM pointer)" for field in ("side", "patch")
        )
        return f"WITH pointer AS ({pointer_sql}) {self._rows(table, side, patch)}"

    def draft(
        self, author: str | None = None, replacing: DataFrame | None = None
    ) -> PendingSnapshot:
        """Start a full snapshot, or an incremental update of the materialized keys ``replacing``.

        An update is compacted into a full snapshot once the patches exceed the base in size or
        reach ``MAX_PATCHES``. An interrupted run can reuse its completed tables by passing the
        same ``author``.
        """
        latest = self.current()
        author = author or uuid4().hex
        if latest is None:
            return PendingSnapshot(self, Snapshot(1, "blue", 0, author))
        can_patch = (
            latest.patch < MAX_PATCHES.of(self.spark)
            and latest.patch_bytes <= latest.base_bytes
        )
        if replacing is not None and can_patch:
            snapshot = replace(
                latest, number=latest.number + 1, patch=latest.patch + 1, author=author
            )
        else:
            inactive_side = "green" if latest.side == "blue" else "blue"
            snapshot = Snapshot(latest.number + 1, inactive_side, 0, author)
        return PendingSnapshot(self, snapshot, replacing)

    def upsert(self, replacing: DataFrame | None, /, **tables: DataFrame) -> Snapshot:
        """Publish ``tables``, overwriting the keys in ``replacing``, or all rows if ``None``."""
        pending = self.draft(replacing=replacing)
        run_concurrently(
            self.spark, *[partial(pending.write, *table) for table in tables.items()]
        )
        return pending.publish([*tables])

    def folder(self, table: str, snapshot: Snapshot) -> StoragePath:
        """Return the partition directory of ``table`` written by ``snapshot``."""
        return StoragePath(
            self.spark,
            f"{self.path}/{table}/side={snapshot.side}/patch={snapshot.patch}",
        )

    def point_to(self, snapshot: Snapshot) -> None:
        """Make a fully written snapshot current by creating its pointer file."""
        self._releases().add_note(
            _format_pointer_name(snapshot.number), **asdict(snapshot)
        )
        _log.info("published %s in %s", snapshot, self.path)

    def _rows(self, table: str, side: str, patch: str) -> str:
        rows_sql, tombstones_sql = (
            f"""(SELECT * FROM parquet.{_quote_path(StoragePath(self.spark, f"{self.path}/{name}"))}
            WHERE side = {side} AND patch <= {patch})"""
            for name in (table, _REPLACED)
        )
        join_condition = " AND ".join(
            f"stored.{name} = replaced.{name}" for name in self.key
        )
        return f"""
            SELECT * EXCEPT (side, patch) FROM {rows_sql} AS stored LEFT ANTI JOIN {tombstones_sql} AS replaced
            ON {join_condition} AND stored.patch < replaced.patch"""

    def _holds(self, table: str, snapshot: Snapshot) -> bool:
        manifest = self.folder(table, replace(snapshot, patch=0)).read_note(
            _WRITE_MANIFEST_FILE
        )
        return manifest.get("number") == snapshot.number - snapshot.patch

    def _releases(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/releases")


@dataclass(frozen=True)
class PendingSnapshot:
    """A staged snapshot that is invisible to readers until published."""

    publication: SnapshotStore
    release: Snapshot
    replacing: DataFrame | None = None

    def has(self, table: str) -> bool:
        """Return whether this snapshot's run has finished writing ``table``."""
        manifest = self._folder(table).read_note(_WRITE_MANIFEST_FILE)
        return self._signature().items() <= manifest.items()

    def write(self, table: str, rows: DataFrame) -> None:
        """Stage a table. For an incremental update, pass only the rows for the replaced keys."""
        if self._carries_over:
            current_df = self.publication.read(table)
            keys = self.publication.key
            rows = lookup_join(
                current_df, self.replacing, keys, "left_anti"
            ).unionByName(rows)
        self._save(table, rows)

    def read(self, table: str) -> DataFrame:
        """Read back the rows that were passed to ``write``."""
        staged_df = _stored(self.publication.spark, self._folder(table))
        if self._carries_over:
            return lookup_join(
                staged_df, self.replacing, self.publication.key, "left_semi"
            )
        return staged_df

    def publish(self, tables: Sequence[str]) -> Snapshot:
        """Atomically publish ``tables``. An update must include every already published table."""
        spark, key, snapshot = (
            self.publication.spark,
            self.publication.key,
            self.release,
        )
        if missing := [
            table for table in {*tables, *snapshot.tables} if not self.has(table)
        ]:
            raise RuntimeError(f"cannot publish without the tables {sorted(missing)}")
        keys_df = _stored(spark, self._folder(tables[0])).select(*key)
        if snapshot.patch:
            self._save(_REPLACED, self.replacing.to(keys_df.schema))
        elif snapshot.number == 1:
            # Views need at least one file to infer the table's schema.
            self._save(_REPLACED, keys_df.limit(0))
        total_bytes = snapshot.patch_bytes + sum(
            self._folder(table).size() for table in tables
        )
        size_stats = {"patch_bytes" if snapshot.patch else "base_bytes": total_bytes}
        snapshot = replace(
            snapshot,
            tables=[*tables],
            published_at=str(datetime.now(UTC)),
            **size_stats,
        )
        self.publication.point_to(snapshot)
        return snapshot

    def _save(self, table: str, rows: DataFrame) -> None:
        latest = self.publication.current()
        output_dir = self._folder(table)
        if latest and latest.number >= self.release.number:
            raise FileExistsError(
                f"another job has published {latest} since this one began"
            )
        if not output_dir.is_unused():
            output_dir.write_note(_WRITE_MANIFEST_FILE)
        rows.write.option("compression", "zstd").parquet(output_dir.path, "overwrite")
        output_dir.write_note(
            _WRITE_MANIFEST_FILE, schema=rows.schema.jsonValue(), **self._signature()
        )

    def _signature(self) -> dict[str, object]:
        return {"number": self.release.number, "author": self.release.author}

    def _folder(self, table: str) -> StoragePath:
        return self.publication.folder(table, self.release)

    @property
    def _carries_over(self) -> bool:
        return self.replacing is not None and self.release.patch == 0


def _stored(spark: SparkSession, directory: StoragePath) -> DataFrame:
    schema = StructType.fromJson(directory.read_note(_WRITE_MANIFEST_FILE)["schema"])
    return spark.read.schema(schema).parquet(directory.path)


def _format_pointer_name(number: int) -> str:
    return f"{number:08d}.json"


def _quote_path(directory: StoragePath) -> str:
    return f"`{directory.qualified_path().replace('`', '``')}`"
