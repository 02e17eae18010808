"""Create streaming sources and run jobs that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starassay.session import session_settings
from starassay.settings import REPLAY_BATCHES, STATE_PARTITIONS
from starassay.streaming.change_log import ChangeLog, Reducer, keep_all
from starassay.streaming.daily_rows import DayPartitionedTable
from starassay.toolkit.scratch import materialize, scratch_scope
from starassay.toolkit.tables import Table

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup per write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: ChangeLog | DayPartitionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


@dataclass(frozen=True)
class StreamJob:
    """The checkpoint location, output tables and trigger of a streaming job.

    Attributes:
        output: The job's dedicated directory. Reusing it resumes from the checkpoint.
        interval: Trigger interval, e.g. ``"5 minutes"``. If unset, the job stops once caught up.
    """

    spark: SparkSession
    output: str
    interval: str | None = None

    def log(
        self, name: str, reducer: Reducer = keep_all, key: str | None = None
    ) -> ChangeLog:
        """Return the named change log in the job's output directory."""
        return ChangeLog(self.spark, f"{self.output}/{name}", reducer, key)

    def daily_rows(
        self, name: str, schema: StructType, dedup_keys: Sequence[str]
    ) -> DayPartitionedTable:
        """Return the named day-partitioned table in the job's output directory."""
        return DayPartitionedTable(
            self.spark, f"{self.output}/{name}", schema, dedup_keys
        )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

        Each batch is materialized to avoid recomputation. After a restart, the last batch may be
        replayed with the same id, which both table types handle idempotently.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(materialize(batch_df, self.spark), batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        settings = _STATE_STORE_CONF | {
            "spark.sql.shuffle.partitions": _partitions(self.spark)
        }
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.output}/_checkpoint")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, at most ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Process files moved into the directory regardless of their modification time.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay_as_stream(df: DataFrame, order_by: Sequence[str], output: str) -> DataFrame:
    """Replay a static DataFrame, unchanged, as a stream of ``REPLAY_BATCHES`` micro-batches.

    The rows are staged under ``output`` once, range-partitioned by ``order_by``, so a restart sees
    the same files and resumes after the last committed batch.
    """
    spark = df.sparkSession
    staging_table = Table(spark, f"{output}/arrivals")
    num_partitions = _partitions(spark)
    if not staging_table.exists():
        staging_table.replace(
            df.repartitionByRange(REPLAY_BATCHES.of(spark) * num_partitions, *order_by)
        )
    return read_parquet_stream(
        spark, staging_table.path, df.schema, files_per_batch=num_partitions
    )


def _partitions(spark: SparkSession) -> int:
    return STATE_PARTITIONS.of(spark) or spark.sparkContext.defaultParallelism
