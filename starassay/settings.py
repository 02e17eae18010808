"""Cluster-specific tuning parameters, exposed as ``spark.starassay.*`` Spark settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Number of incremental updates by key before published results or a keyed table are fully rewritten.
MAX_PATCHES = IntSetting("spark.starassay.maxPatches", 200)
# Number of partitions to shuffle raw JSON into before parsing; 0 skips the shuffle.
PARSE_TASKS = IntSetting("spark.starassay.parseTasks", 0)
# Number of random forest training tasks. Changing it affects the sampling and therefore the model.
TRAINING_TASKS = IntSetting("spark.starassay.trainingTasks", 2)
# Number of state partitions for a new streaming job; 0 uses one per core.
STATE_PARTITIONS = IntSetting("spark.starassay.statePartitions", 0)
# Number of micro-batches used to replay a stored table as a stream.
REPLAY_BATCHES = IntSetting("spark.starassay.replayBatches", 3)
# Number of micro-batches between compactions of a streaming job's change log.
COMPACTION_INTERVAL = IntSetting("spark.starassay.foldEveryBatches", 100)
