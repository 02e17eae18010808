"""Serialize int64 matrices to binary values, so Spark shuffles each as a single row.

A *parcel* is the binary payload of matrix columns that one task sends to one destination; see
``routing``. Packing is vectorized: it takes a few array operations for any number of destinations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from starassay.llm.arrays import (
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    stable_argsort,
    run_start_mask,
)

# Varint encoding: each byte holds seven data bits, and the high bit is set if more bytes follow.
_CONTINUATION_BIT = 128
_VARINT_SIZE_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack_by_shard(
    matrix: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted distinct ``shards`` and one parcel per shard, preserving column order."""
    order = stable_argsort(shards)
    starts = np.flatnonzero(run_start_mask(shards[order]))
    return shards[order[starts]], pack(
        matrix.take(order, axis=1), np.append(starts, len(order))
    )


def pack(matrix: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Encode each column range as a parcel.

    Small values and consecutive repeats in row 0 take one byte each.
    """
    previous = np.roll(matrix[0], 1)
    previous[offsets[:-1]] = 0
    rows = [row.view(np.uint64) for row in (matrix[0] ^ previous, *matrix[1:])]
    sizes = [_sizes(row) for row in rows]
    byte_offsets = lengths_to_offsets(np.sum(sizes, axis=0, dtype=np.int64))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1].copy()
    for row, size in zip(rows, sizes, strict=True):
        _write_varints(data, positions, row)
        positions += size
    return binary_array(data.data, byte_offsets[offsets])


def unpack(parcels: pa.ChunkedArray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the parcels into one matrix and return it with each parcel's column offsets."""
    buffer, byte_offsets = get_binary_buffers(parcels.combine_chunks())
    data = np.frombuffer(buffer, np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    matrix = np.empty((rows, len(ends) // rows), np.int64)
    for row_index, row in enumerate(matrix):
        _read_varints(data, ends[row_index::rows], row)
    offsets = np.searchsorted(ends, byte_offsets) // rows
    prefix_xor = np.bitwise_xor.accumulate(np.append(0, matrix[0]))
    matrix[0] = prefix_xor[1:] ^ np.repeat(prefix_xor[offsets[:-1]], np.diff(offsets))
    return matrix, offsets


def compress(matrix: np.ndarray) -> bytes:
    """Split a large matrix into byte planes and compress it with Zstandard."""
    planes = [
        (row >> shift).astype(np.uint8) for row in matrix for shift in range(0, 64, 8)
    ]
    return bytes([len(matrix)]) + zstandard.compress(b"".join(planes), 1)


def decompress(payload: bytes) -> np.ndarray:
    """Restore a matrix serialized by ``compress``."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    return np.stack(planes.swapaxes(0, 1), axis=2).view("<i8")[..., 0]


def _sizes(values: np.ndarray) -> np.ndarray:
    sizes = np.ones(len(values), np.uint8)
    for threshold in _VARINT_SIZE_THRESHOLDS[
        _VARINT_SIZE_THRESHOLDS <= values.max(initial=0)
    ]:
        sizes += values >= threshold
    return sizes


def _write_varints(data: np.ndarray, positions: np.ndarray, values: np.ndarray) -> None:
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7


def _read_varints(data: np.ndarray, ends: np.ndarray, out: np.ndarray) -> None:
    """Decode varints into ``out``, reading backwards from the last byte of each."""
    out[:] = data[ends]
    pending = np.flatnonzero(data[ends - 1] >= _CONTINUATION_BIT)
    lookback = 1
    while len(pending):
        out[pending] = (
            out[pending] << 7 | data[ends[pending] - lookback] - _CONTINUATION_BIT
        )
        lookback += 1
        pending = pending.compress(data[ends[pending] - lookback] >= _CONTINUATION_BIT)
