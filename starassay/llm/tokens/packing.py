"""Pack tokenized documents into fixed-length training sequences, stored as NumPy files.

Each task tokenizes its documents and packs them in pools of several million tokens. That is enough
to keep padding negligible, so no shuffle is needed. Each pool is written as a two-file *shard*:

- ``<shard>.ids.npy``: the token id matrix, one row per sequence, which a trainer can memory-map.
- ``<shard>.segments.npz``: ``position_ids``, a matrix that restarts at 0 in every segment and is 0
  in the padding; per segment, in row-major order, ``cu_seqlens`` (its end offset within the row),
  ``doc_id`` with ``has_doc_id``, ``doc_number`` (within the shard) and ``doc_offset`` (its token
  offset within the document); and ``row_offsets``, the offsets of each row's segments in those arrays.

The Parquet table ``manifest`` lists the shards and is committed only after all of them are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starassay.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from starassay.llm.shared_files import create_file, open_file, qualify_path
from starassay.llm.tasks import (
    Columns,
    map_batches,
    get_shuffle_partitions,
    iter_text_blocks,
    text_bytes,
)
from starassay.llm.tokens.best_fit import best_fit_decreasing
from starassay.llm.tokens.codec import Codec, shared_codec
from starassay.llm.tokens.piece_model import PieceModel

_MANIFEST_SCHEMA = "shard string, n_docs long, n_sequences long, n_tokens long"
_SEQUENCE_SCHEMA = """
    shard string, row int, n_tokens int, input_ids array<int>, cu_seqlens array<int>,
    doc_ids array<long>, doc_numbers array<int>, doc_offsets array<long>
"""
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        length: Sequence length in tokens.
        end_id: EOS token id appended to every document. Defaults to the model's EOS id.
        pad_id: Token id used to pad a sequence after its last segment. Defaults to the model's
            padding id, or its unknown token id if it has none.
        pool_tokens: Number of tokens to buffer before packing them into one shard.
    """

    length: int = 2048
    end_id: int | None = None
    pad_id: int | None = None
    pool_tokens: int = 2**23

    def __post_init__(self) -> None:
        if self.length < 1 or min(self.end_id or 0, self.pad_id or 0) < 0:
            raise ValueError("a sequence has at least one id, and no id is negative")

    def completed_by(self, model: PieceModel) -> PackingConfig:
        """Return a copy with any unset token ids filled in from the model."""
        end_id, pad_id = (
            next((token_id for token_id in candidates if token_id is not None), None)
            for candidates in ((self.end_id, model.end_id), (self.pad_id, model.pad_id))
        )
        if end_id is None:
            raise ValueError(
                "the model has no piece that ends a text, so end_id must be given"
            )
        return replace(
            self, end_id=end_id, pad_id=model.unknown_id if pad_id is None else pad_id
        )


_DEFAULT_PACKING = PackingConfig()


class _TokenPool(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def write_packed(
    docs: DataFrame,
    path: str,
    config: PackingConfig = _DEFAULT_PACKING,
    model_path: str | None = None,
) -> DataFrame:
    """Write documents as packed sequences to a new shared directory and return the manifest.

    Nothing is truncated. A document that fits in a sequence is never split; a longer one is split
    into full sequences plus a remainder. Null or empty text yields only the EOS token. Rows are not
    deduplicated, and null or duplicate ids are preserved. Only ``doc_id`` (an integer) and ``text``
    are read. Empty input produces an empty manifest. Fails if the directory already has a manifest.
    """
    codec, path = shared_codec(docs.sparkSession, model_path), qualify_path(
        docs.sparkSession, path
    )
    config = config.completed_by(codec.value.model)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        task_context = TaskContext.get()
        for shard_index, pool in enumerate(
            _iter_token_pools(batches, codec.value, config)
        ):
            shard = f"{task_context.partitionId():06d}-{shard_index:04d}"
            ids, segments = _pack(pool, config)
            _write_shard(f"{path}/{shard}", ids, segments)
            yield {
                "shard": [shard],
                "n_docs": [len(pool.lengths)],
                "n_sequences": [len(ids)],
                "n_tokens": [len(pool.tokens)],
            }

    input_df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    # A deterministic order keeps retries idempotent: a retried task overwrites the same files.
    sorted_df = input_df.sortWithinPartitions("doc_id", F.xxhash64("text"))
    map_batches(sorted_df, write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its name and its document, sequence and token counts."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read a packed directory as one row per sequence.

    ``input_ids`` includes the padding after ``n_tokens``. ``cu_seqlens`` runs from 0 to
    ``n_tokens``; position ids restart at each offset in ``position_resets``. The other arrays have
    one entry per segment.
    """
    path = qualify_path(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch["shard"].to_pylist():
                yield from _read_shard_sequences(path, shard)

    shards = read_manifest(spark, path).select("shard")
    repartitioned = shards.repartition(get_shuffle_partitions(shards))
    resets = F.expr("slice(cu_seqlens, 1, size(cu_seqlens) - 1)")
    return map_batches(repartitioned, read_shards, _SEQUENCE_SCHEMA).withColumn(
        "position_resets", resets
    )


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], codec: Codec, config: PackingConfig
) -> Iterator[_TokenPool]:
    def concat_pools(pools: list[_TokenPool]) -> _TokenPool:
        doc_ids, lengths, tokens = zip(*pools, strict=True)
        return _TokenPool(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
        )

    buffer: list[_TokenPool] = []
    for block in iter_text_blocks(batches):
        ids, offsets = codec.encode(block["text"])
        max_id = max(len(codec.model.pieces) - 1, config.end_id, config.pad_id)
        downcast_ids = ids.astype(np.uint16 if max_id < 2**16 else np.uint32)
        tokens = np.insert(downcast_ids, offsets[1:], config.end_id)
        doc_ids = pa.array(block["doc_id"].to_pylist(), pa.int64())
        buffer.append(_TokenPool(doc_ids, np.diff(offsets) + 1, tokens))
        if sum(len(pool.tokens) for pool in buffer) >= config.pool_tokens:
            yield concat_pools(buffer)
            buffer = []
    if buffer:
        yield concat_pools(buffer)


def _pack(
    pool: _TokenPool, config: PackingConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Pack a pool into sequences and return the token id matrix and its segment metadata."""
    segments_per_doc = -(-pool.lengths // config.length)
    doc_idx = np.repeat(np.arange(len(segments_per_doc)), segments_per_doc)
    doc_offsets = concat_ranges(0, segments_per_doc) * config.length
    sizes = np.minimum(pool.lengths[doc_idx] - doc_offsets, config.length)
    row_idx = best_fit_decreasing(sizes, config.length)

    order = np.lexsort((-sizes, row_idx))
    doc_idx, doc_offsets, sizes, row_idx = (
        arr[order] for arr in (doc_idx, doc_offsets, sizes, row_idx)
    )
    row_offsets = lengths_to_offsets(np.bincount(row_idx))
    segment_offsets = lengths_to_offsets(sizes)
    ends = segment_offsets[1:] - segment_offsets[row_offsets[row_idx]]
    source_offsets = lengths_to_offsets(pool.lengths)[doc_idx] + doc_offsets

    shape = (len(row_offsets) - 1, config.length)
    position_range = np.arange(config.length, dtype=np.min_scalar_type(config.length))
    ids = np.full(shape, config.pad_id, pool.tokens.dtype)
    position_ids = np.zeros(shape, position_range.dtype)
    for row, end, size, source_offset in np.stack(
        (row_idx, ends, sizes, source_offsets), axis=1
    ).tolist():
        ids[row, end - size : end] = pool.tokens[source_offset : source_offset + size]
        position_ids[row, end - size : end] = position_range[:size]
    return ids, {
        "position_ids": position_ids,
        "cu_seqlens": ends.astype(np.int32),
        "row_offsets": row_offsets,
        "doc_id": pool.doc_ids.fill_null(0).to_numpy()[doc_idx],
        "has_doc_id": pool.doc_ids.is_valid().to_numpy(zero_copy_only=False)[doc_idx],
        "doc_number": doc_idx,
        "doc_offset": doc_offsets,
    }


def _write_shard(
    path_prefix: str, ids: np.ndarray, segments: dict[str, np.ndarray]
) -> None:
    with create_file(f"{path_prefix}.ids.npy") as stream:
        np.save(stream, ids)
    np.savez_compressed(archive := BytesIO(), **segments)
    with create_file(f"{path_prefix}.segments.npz") as stream:
        stream.write(archive.getvalue())


def _read_shard_sequences(path: str, shard: str) -> Iterator[Columns]:
    def load(suffix: str) -> np.ndarray:
        with open_file(f"{path}/{shard}.{suffix}") as stream:
            return np.load(BytesIO(stream.read()))

    ids = load("ids.npy")
    segments = load("segments.npz")
    (n_rows, seq_len), offsets, ends = (
        ids.shape,
        segments["row_offsets"],
        segments["cu_seqlens"],
    )
    metadata_columns = {
        "shard": pa.repeat(shard, n_rows),
        "row": np.arange(n_rows),
        "n_tokens": ends[offsets[1:] - 1],
        "cu_seqlens": list_array(
            np.insert(ends, offsets[:-1], 0), offsets + np.arange(n_rows + 1)
        ),
        "doc_ids": list_array(
            pa.array(segments["doc_id"], mask=~segments["has_doc_id"]), offsets
        ),
        "doc_numbers": list_array(segments["doc_number"], offsets),
        "doc_offsets": list_array(segments["doc_offset"], offsets),
    }
    batch_size = _TOKENS_PER_BATCH // seq_len + 1
    for start in range(0, n_rows, batch_size):
        batch_ids = ids[start : start + batch_size]
        input_ids = list_array(
            batch_ids.ravel().astype(np.int32), np.arange(len(batch_ids) + 1) * seq_len
        )
        batch = {
            name: column[start : start + batch_size]
            for name, column in metadata_columns.items()
        }
        yield batch | {"input_ids": input_ids}
