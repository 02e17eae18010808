"""Zone maps for nearest-centroid search over integer points.

A *zone* is a block of consecutive points on the Hilbert curve with its bounding box. The box alone
prunes most centroids for the whole zone. It never prunes a nearest centroid, including ties, so how
points are split into zones affects performance only.

Testing a box against every centroid costs about as much as comparing a zone's points with them.
Pruning is therefore hierarchical: groups of zones have bounding boxes too, and each passes only the
remaining candidates to its subgroups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa

from starassay.llm.arrays import list_array
from starassay.llm.tasks import Columns

# Doubles represent every integer up to this limit, so their fast matrix product is exact below it.
_MAX_EXACT_DOUBLE_INT = 2**53
# Maximum number of subgroups that a group of zones is split into.
_FAN_OUT = 8


@dataclass(frozen=True)
class BoundingBox:
    """An axis-aligned bounding box, defined by the minimum and maximum along each axis."""

    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def around(boxes: Sequence[BoundingBox]) -> BoundingBox:
        """Return the smallest box that encloses all of ``boxes``."""
        lows, highs = zip(*((box.low, box.high) for box in boxes), strict=True)
        return BoundingBox(np.min(lows, axis=0), np.max(highs, axis=0))

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the centroids that may be nearest to a point in the box.

        The reference centroid has the smallest maximum distance to the box. Another centroid is
        pruned if its minimum distance exceeds that bound, or if it is farther than the reference
        even at its most favourable corner.
        """
        low, high, centroids = to_exact_dtype(self.low, self.high, centroids)
        min_distances = _squared_norms(
            np.maximum(np.maximum(low - centroids, centroids - high), 0)
        )
        max_distances = _squared_norms(np.maximum(centroids - low, high - centroids))
        indices = np.flatnonzero(min_distances <= max_distances.min())
        reference = centroids[max_distances.argmin()]
        candidates = centroids[indices]
        corners = np.where(candidates > reference, high, low)
        return indices[
            _squared_norms(corners - candidates) <= _squared_norms(corners - reference)
        ]


@dataclass(frozen=True)
class Zone(BoundingBox):
    """A block of points and its bounding box.

    Attributes:
        packed: The points as deltas from ``low``, in the smallest unsigned integer type that fits.
    """

    vec_ids: pa.Array
    packed: bytes

    @cached_property
    def points(self) -> np.ndarray:
        """The decoded points, one per row."""
        byte_width = len(self.packed) // (len(self.vec_ids) * len(self.low))
        deltas = np.frombuffer(self.packed, f"u{byte_width}").reshape(
            len(self.vec_ids), -1
        )
        return deltas.astype(np.int64) + self.low

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        indices = self.candidates(centroids)
        points, candidates = to_exact_dtype(self.points, centroids[indices])
        partial_distances = _squared_norms(candidates) - 2 * (points @ candidates.T)
        return indices[partial_distances.argmin(axis=1)], partial_distances.min(
            axis=1
        ) + _squared_norms(points)


def nearest_by_zone(
    zones: Sequence[Zone], centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``Zone.nearest`` for each zone. Runs faster when the zones are in Hilbert order."""
    if len(zones) <= 1:
        yield from (zone.nearest(centroids) for zone in zones)
        return
    indices = BoundingBox.around(zones).candidates(centroids)
    candidates = centroids[indices]
    for group in batched(zones, ceil(len(zones) / _FAN_OUT)):
        for nearest, distances in nearest_by_zone(group, candidates):
            yield indices[nearest], distances


def zone_schema(id_type: str) -> str:
    """Return the DDL schema of a table with one row per zone."""
    return f"vec_ids array<{id_type}>, low array<long>, high array<long>, packed binary"


def split_into_zones(vec_ids: pa.Array, points: np.ndarray, zone_size: int) -> Columns:
    """Split Hilbert-sorted points into zones, returned as columns matching ``zone_schema``."""
    starts = np.arange(0, len(points), zone_size)
    lows = np.minimum.reduceat(points, starts)
    highs = np.maximum.reduceat(points, starts)
    packed = []
    for start, low in zip(starts, lows, strict=True):
        deltas = points[start : start + zone_size] - low
        packed.append(deltas.astype(np.min_scalar_type(deltas.max())).tobytes())
    bound_offsets = np.arange(len(starts) + 1) * points.shape[1]
    return {
        "vec_ids": list_array(vec_ids, np.append(starts, len(points))),
        "low": list_array(lows.ravel(), bound_offsets),
        "high": list_array(highs.ravel(), bound_offsets),
        "packed": packed,
    }


def iter_zones(batches: Iterable[pa.RecordBatch]) -> Iterator[Zone]:
    """Yield a ``Zone`` for each row of record batches matching ``zone_schema``."""
    for batch in batches:
        for vec_ids, low, high, packed in zip(*batch.columns, strict=True):
            bounds = low.values.to_numpy(), high.values.to_numpy()
            yield Zone(*bounds, vec_ids.values, packed.as_py())


def to_exact_dtype(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast integer points to doubles if distances stay exact, otherwise to Python integers."""
    max_abs = max(int(np.abs(array).max()) for array in arrays)
    fits_in_double = arrays[0].shape[-1] * (2 * max_abs) ** 2 <= _MAX_EXACT_DOUBLE_INT
    return [array.astype(float if fits_in_double else object) for array in arrays]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
