"""Helpers for running vectorised Python over text in Spark tasks, in blocks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from io import BytesIO
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starassay.llm.arrays import lengths_to_offsets
from starassay.llm.shared_files import create_file, qualify_path
from starassay.session import session_settings
from starassay.toolkit.scratch import get_application_dir, materialize

Columns = Mapping[str, Any]

BLOCK_BYTES = 2**21
# Per-row overhead added to the text size, which bounds the row count in blocks of tiny texts.
_ROW_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_apps_with_package: set[str] = set()


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.expr("CAST(coalesce(text, '') AS BINARY) AS text")


def row_tiebreaker(docs: DataFrame) -> Column:
    """Return a JSON column, ``others``, that breaks ties between rows with the same id and text."""
    other_columns = [
        name for name in docs.columns if name.lower() not in ("doc_id", "text")
    ]
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in other_columns]
    return F.to_json(F.struct(*quoted_columns, F.isnull("text"))).alias("others")


def add_text_derived_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each block of ``text_bytes``.

    Only the text column is sent to Python, and there is no shuffle. All rows and columns are
    preserved, except that new columns replace existing ones with the same name.
    """
    temp_column = "_" * (max(map(len, docs.columns)) + 1)
    result_df = docs.withColumn(
        temp_column, _apply_text_udf(docs.sparkSession, func, schema)
    )
    return (
        result_df.drop(*arrow_schema(schema).names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying a vectorised ``predicate`` to each block of ``text_bytes``."""
    result = _apply_text_udf(
        docs.sparkSession, lambda texts: {"ok": predicate(texts)}, "ok boolean"
    )
    return docs.where(result["ok"])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(func(group), output_schema))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns | None],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, for two cogrouped DataFrames. ``func`` may return ``None`` to emit no rows."""
    prepare_workers(left.sparkSession)
    output_schema = arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        columns = func(left_group, right_group)
        return (
            output_schema.empty_table()
            if columns is None
            else pa.table(to_record_batch(columns, output_schema))
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, up to ``block_bytes`` of text per block. Larger texts get their own block."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            budget_end = (
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes, "right"))
                - 1
            )
            end = max(budget_end, start if pending else start + 1)
            pending.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if end < len(batch):
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion, without waiting for GC."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})


def store_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and lower the Arrow batch size if it is not set.

    Spark's default 64 MiB batch is buffered several times on both the JVM and Python sides of a worker.
    """
    _distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors, unless it was already supplied as a ``--py-files`` archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _apps_with_package or not package_dir.is_dir():
        return
    with ZipFile(buffer := BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = qualify_path(
        spark, f"{get_application_dir(spark)}/{package_dir.name}-sources.zip"
    )
    with create_file(path) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(path)
    _apps_with_package.add(sc.applicationId)


def _apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    prepare_workers(spark)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield to_record_batch(func(block["text"]), output_schema).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(text_bytes())


def _release_memory() -> None:
    """Release unused Arrow memory, since a reused worker would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
