"""An append-only table partitioned by day, so each batch reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starassay.toolkit.files import StoragePath, parallel_file_io


@dataclass(frozen=True)
class DayPartitionedTable:
    """A Parquet table partitioned by ``day`` and ``batch``, with ``identity`` as its unique key."""

    spark: SparkSession
    path: str
    schema: StructType
    identity: Sequence[str]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only the partitions in ``days`` without listing any others."""
        return self._stored(days).select(*self.schema.names)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Insert new rows from the already deduplicated ``df``. Replaying a batch is idempotent."""
        existing_rows = self._stored(collect_distinct_days(df)).where(
            f"batch < {batch_id}"
        )
        new_rows = df.join(existing_rows, list(self.identity), "left_anti")
        rebalanced = new_rows.selectExpr(
            *self.schema.names, f"{batch_id} AS batch"
        ).hint("rebalance", "day")
        writer = rebalanced.write.option("partitionOverwriteMode", "dynamic")
        with parallel_file_io(self.spark):
            writer.parquet(self.path, "overwrite", ["day", "batch"])

    def _stored(self, days: Collection[date] | None) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema]).add("batch", "long"))
        paths = [self.path]
        table_dir = StoragePath(self.spark, self.path)
        if days is not None:
            paths = [
                f"{self.path}/day={day}" for day in days if table_dir.has(f"day={day}")
            ]
        if paths:
            reader = reader.option("basePath", self.path)
        with parallel_file_io(self.spark):
            return reader.parquet(*paths)


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct ``day`` values, whose low cardinality makes this safe for the driver."""
    return {day for (day,) in df.select("day").distinct().collect()}
