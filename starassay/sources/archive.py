"""Read and write the event archive, partitioned by day, as Parquet or gzipped JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.rules import DayRange
from starassay.sources.schemas import ARCHIVE_EVENT
from starassay.toolkit.files import parallel_file_io, read_records
from starassay.toolkit.tables import Table

SHARD_FORMATS = ("parquet", "json")
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        "compression": "gzip",
        # Gzip is not splittable, so each file is read by a single task.
        "maxRecordsPerFile": 200_000,
    },
}


def archive_table(spark: SparkSession, path: str) -> Table:
    """Return the day-partitioned archive table that new events can be merged into."""
    return Table(spark, path, partition_by="day")


def read_event_archive(
    spark: SparkSession, path: str, days: DayRange | None = None, fmt: str | None = None
) -> DataFrame:
    """Read nested events from the partitions in ``days``, or from all partitions by default.

    ``path`` is an ``archive_table``, a directory of ``day=...`` partitions, or files with a ``day``
    column. The range filters on ``day``, not event time, and partitions outside it are pruned.
    """
    table = archive_table(spark, path)
    events = (
        table.read()
        if table.exists()
        else read_records(spark, path, ARCHIVE_EVENT, fmt)
    )
    return events.where(days.holds()) if days else events


def write_event_shards(events: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write nested events to the new directory ``path``, partitioned by ``day``."""
    rebalanced = events.hint("rebalance", "day")
    with parallel_file_io(events.sparkSession):
        rebalanced.write.save(
            path, format=fmt, partitionBy="day", **_WRITE_OPTIONS[fmt]
        )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten nested events into the schema operators expect, with logins and names as strings."""
    return events.selectExpr(
        "id",
        "type",
        "actor.id AS actor_id",
        "actor.avatar_url",
        "actor.login AS actor",
        "repo.id AS repo_id",
        "repo.name AS repo",
        "org.login AS org",
        "payload",
        "created_at",
        "day",
    )
