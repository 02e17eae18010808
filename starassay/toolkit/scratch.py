"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written step outlives any executor and cuts lineage. Unlike a cached or checkpointed frame it
also comes back with its true size, which Spark checks before it broadcasts one side of a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starassay.session import session_settings
from starassay.toolkit.files import StoragePath, TemporaryFolder

# Dictionary encoding can shrink a file 100x, which would defeat the broadcast size check.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# A bucket is skewed if it exceeds the mean by more than this many rows. Results smaller than
# _SMALL_STEP_BYTES aren't worth checking for skew.
_MAX_EXCESS_ROWS = 5_000_000
_SMALL_STEP_BYTES = 2**22

_innermost_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starassay-"))
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        _application_folders[checkpoint_dir] = TemporaryFolder(
            spark, checkpoint_dir
        ).path
    return _application_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or application ends."""
    return f"{_innermost_scope.get() or get_application_dir(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's intermediate results on exit. Save anything needed later to a table."""
    with closing(TemporaryFolder(spark, get_checkpoint_dir(spark))) as scope_dir:
        token = _innermost_scope.set(scope_dir.path)
        try:
            yield
        finally:
            _innermost_scope.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    return _read_materialized(new_scratch_path(spark), df, spark)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], shuffled: bool = False
) -> DataFrame:
    """Materialize ``df`` bucketed by ``keys``, so aggregations and joins on them avoid a shuffle.

    Set ``shuffled`` if ``df`` comes directly from a shuffle on those keys. A skewed key is written
    by multiple tasks, and the result is then returned unbucketed so that the key stays distributed.
    """
    spark = df.sparkSession
    table_name = f"starassay_step_{uuid4().hex}"
    output_dir = StoragePath(spark, new_scratch_path(spark))
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df if shuffled else df.hint("rebalance", *keys)
    writer = partitioned_df.write.options(
        **_WRITE_OPTIONS, compression="zstd"
    ).bucketBy(num_buckets, *keys)
    # Bucketing requires a catalog table. The DataFrame stays bucketed after the table is dropped.
    writer.option("path", output_dir.qualified_path()).saveAsTable(
        table_name, "parquet"
    )
    try:
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    if output_dir.size() < _SMALL_STEP_BYTES:
        return bucketed_df
    unbucketed_df = spark.read.schema(df.schema).parquet(output_dir.path)
    counts_df = unbucketed_df.groupBy(F.pmod(F.hash(*keys), F.lit(num_buckets))).count()
    (excess_rows,) = counts_df.selectExpr(
        f"coalesce(max(count) - sum(count) / {num_buckets}, 0)"
    ).first()
    return unbucketed_df if excess_rows > _MAX_EXCESS_ROWS else bucketed_df


def enable_bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow shuffle-free joins on a superset of the ``materialize_bucketed`` keys."""
    return session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def keeps_only_its_result[**P](
    algorithm: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Wrap an iterative DataFrame function to materialize its result and delete intermediates."""

    @wraps(algorithm)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = args[0].sparkSession
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            return _read_materialized(path, algorithm(*args, **kwargs), spark)

    return wrapper


def materialize_split(
    df: DataFrame, condition: str
) -> tuple[DataFrame | None, DataFrame | None]:
    """Compute ``df`` once and return the rows matching ``condition`` and the remaining rows.

    The parts are written separately, so Spark knows the size of each. An empty part is ``None``.
    """
    spark = df.sparkSession
    output_dir = StoragePath(spark, new_scratch_path(spark))
    tagged_df = df.selectExpr("*", f"IF({condition}, 'met', 'rest') AS part")
    tagged_df.write.options(**_WRITE_OPTIONS).partitionBy("part").parquet(
        output_dir.path
    )
    reader = spark.read.schema(df.schema)
    matched_df, unmatched_df = (
        (
            reader.parquet(f"{output_dir.path}/{partition}")
            if output_dir.has(partition)
            else None
        )
        for partition in ("part=met", "part=rest")
    )
    return matched_df, unmatched_df


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df``, returning ``None`` if it is empty. The check needs no extra Spark job."""
    return materialize_split(df, "true")[0]


def _read_materialized(path: str, df: DataFrame, spark: SparkSession) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
