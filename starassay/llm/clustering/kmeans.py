"""K-means (Lloyd's algorithm) over zone maps, using integer arithmetic.

Vectors are quantized, sorted once along a Hilbert curve and stored in ``zones``. Each iteration
scans the zones without shuffling them: the centroids are sent to every task, which returns one
partial sum per centroid. Integer sums are order-independent, so the clusters are identical for any
partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs
from starassay.llm.arrays import list_array, stable_argsort, run_start_mask
from starassay.llm.clustering.hilbert import HilbertGrid
from starassay.llm.clustering.zones import (
    split_into_zones,
    nearest_by_zone,
    zone_schema,
    iter_zones,
)
from starassay.llm.tasks import Columns, map_batches, store_step

_LARGEST_LONG = 2**63 - 1
# Differences between components of this magnitude still fit in a long.
_LARGEST_COMPONENT = 2**61
_LOT_DIGITS = 16


@dataclass(frozen=True)
class KMeansConfig:
    """K-means clustering parameters.

    Attributes:
        clusters: The number of centroids. Every task holds all of them in memory.
        iterations: The maximum number of centroid updates.
        dimensions: The length of a vector.
        scale: A component ``x`` is quantized to the integer ``floor(scale * x)``.
        seed: The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``.
        zone_size: The maximum number of vectors per zone.
        grid_sample: The number of vectors sampled to fit the Hilbert grid.

    ``zone_size`` and ``grid_sample`` affect performance only.
    """

    clusters: int = 16
    iterations: int = 3
    dimensions: int = 64
    scale: float = 64
    seed: int = 1
    zone_size: int = 128
    grid_sample: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions, self.zone_size) < 1
            or not self.scale > 0
        ):
            raise ValueError(
                "clusters, dimensions, zone_size and scale must be positive"
            )

    def points(self, embeddings: pa.Array) -> np.ndarray:
        """Quantize valid embeddings to an integer matrix with one row per vector."""
        values = (
            embeddings.flatten().to_numpy().astype(float).reshape(-1, self.dimensions)
        )
        with np.errstate(over="ignore"):
            scaled = np.floor(self.scale * values)
        return scaled.clip(-_LARGEST_COMPONENT, _LARGEST_COMPONENT).astype(np.int64)


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    Attributes:
        members: One row per vector, with its ``vec_id``, ``cluster`` and squared ``distance``.
        clusters: One row per ``cluster``, with its ``centroid``, ``size`` and ``inertia`` (the sum
            of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


_DEFAULTS = KMeansConfig()


def cluster_vectors(
    vectors: DataFrame, settings: KMeansConfig = _DEFAULTS
) -> ClusteringResult:
    """Cluster ``(vec_id, embedding)`` rows with k-means.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and
    updates each centroid to the floor of its vectors' mean. Empty clusters keep their centroid. A
    final assignment pass follows the last iteration.

    Vectors that are null, have the wrong length or have a null or non-finite component are dropped.
    With fewer vectors than clusters, each vector seeds one cluster; empty input returns no rows.
    Duplicate rows count separately and may each seed a centroid. A null id is hashed as an empty
    string, and vectors sharing an id are picked as seeds in ascending order. Scaled components are
    clipped to [-2^61, 2^61], and a distance or inertia that overflows a long is null. Other columns
    are not read.
    """
    valid_df = vectors.select("vec_id", "embedding").where(
        f"""size(embedding) = {settings.dimensions}
        AND forall(embedding, x -> abs(double(x)) < double('infinity'))"""
    )
    sample = _sample_by_hash(valid_df, vectors.count(), settings)
    centroids = sample[: settings.clusters]
    if len(centroids) == 0:
        members = valid_df.limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance"
        )
    else:
        zones = _store_zones(valid_df, HilbertGrid.around(sample), settings)
        for _ in range(settings.iterations):
            previous = centroids
            centroids = _update_centroids(zones, centroids)
            if np.array_equal(previous, centroids):
                break
        members = store_step(_assign_clusters(zones, centroids))
    return ClusteringResult(members, _summarize_clusters(centroids, members))


def _sample_by_hash(
    valid_df: DataFrame, rows: int, settings: KMeansConfig
) -> np.ndarray:
    """Return the lowest-hash points, in hash order, to seed the centroids and fit the grid.

    Hashes are uniform, so filtering to a small fraction of their range avoids collecting a full
    top-k from every task. The fraction is increased until it contains enough vectors.
    """
    sample_size = max(settings.clusters, settings.grid_sample)
    hash_expr = f"sha2(concat('{settings.seed}:', coalesce(string(vec_id), '')), 256)"
    hashed_df = valid_df.select("embedding", *named_exprs(lot=hash_expr))
    fraction = 2 * sample_size / (rows + 1)
    while True:
        upper_bound = f"{int(fraction * 16**_LOT_DIGITS):0{_LOT_DIGITS}x}"
        candidates = (
            hashed_df if fraction >= 1 else hashed_df.where(f"lot < '{upper_bound}'")
        )
        sample = candidates.orderBy("lot", "embedding").limit(sample_size).toArrow()
        if len(sample) == sample_size or fraction >= 1:
            return settings.points(sample["embedding"].combine_chunks())
        fraction *= 8


def _store_zones(
    valid_df: DataFrame, grid: HilbertGrid, settings: KMeansConfig
) -> DataFrame:
    """Sort the vectors by Hilbert index, split them into zones and store the result."""

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            positions = grid.positions(settings.points(batch["embedding"]))
            yield batch.append_column("position", positions)

    def build_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            points = settings.points(batch["embedding"])
            yield split_into_zones(batch["vec_id"], points, settings.zone_size)

    (_, id_type), (_, vector_type) = valid_df.dtypes
    schema = f"vec_id {id_type}, embedding {vector_type}, position binary"
    indexed_df = map_batches(valid_df, add_positions, schema).withColumn(
        "origin", F.spark_partition_id()
    )
    # The id and source partition spread duplicates of a frequent vector across tasks to avoid skew.
    partitioned_df = indexed_df.repartitionByRange("position", "vec_id", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("position").select(
        "vec_id", "embedding"
    )
    return store_step(map_batches(sorted_df, build_zones, zone_schema(id_type)))


def _update_centroids(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sizes = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, object)
        for batch in batches:
            batch_zones = list(iter_zones([batch]))
            nearest = np.concatenate(
                [indices for indices, _ in nearest_by_zone(batch_zones, centroids)]
            )
            cluster_ids, totals = _sums_by_cluster(
                np.vstack([zone.points for zone in batch_zones]), nearest
            )
            sums[cluster_ids] += totals
            sizes += np.bincount(nearest, minlength=len(sizes))
        cluster, axis = np.nonzero(np.broadcast_to(sizes[:, None], sums.shape))
        yield {
            "cluster": cluster,
            "axis": axis,
            "n": sizes[cluster],
            "total": sums[cluster, axis],
        }

    partial_sums = map_batches(
        zones,
        compute_partial_sums,
        "cluster int, axis int, n long, total decimal(38, 0)",
    )
    means = partial_sums.groupBy("cluster", "axis").agg(
        *named_exprs(mean="(sum(total) - pmod(sum(total), sum(n))) DIV sum(n)")
    )
    cluster, axis, mean = (column.to_numpy() for column in means.toArrow().columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, axis] = mean
    return new_centroids


def _sums_by_cluster(
    points: np.ndarray, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``clusters`` and their point sums as arbitrary-precision integers."""
    if len(points) * int(np.abs(points).max()) > _LARGEST_LONG:
        points = points.astype(object)
    order = stable_argsort(clusters)
    starts = np.flatnonzero(run_start_mask(clusters[order]))
    return clusters[order[starts]], np.add.reduceat(points[order], starts).astype(
        object
    )


def _assign_clusters(zones: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            assignments = nearest_by_zone(list(iter_zones([batch])), centroids)
            nearest, distances = map(np.concatenate, zip(*assignments, strict=True))
            overflows = distances > _LARGEST_LONG
            distance_array = pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )
            yield {
                "vec_id": batch["vec_ids"].flatten(),
                "cluster": nearest,
                "distance": distance_array,
            }

    id_type = zones.schema["vec_ids"].dataType.elementType.simpleString()
    return map_batches(zones, assign, f"vec_id {id_type}, cluster int, distance long")


def _summarize_clusters(centroids: np.ndarray, members: DataFrame) -> DataFrame:
    n_clusters, dimensions = centroids.shape
    centroid_data = {
        "cluster": np.arange(n_clusters, dtype=np.int32),
        "centroid": list_array(
            centroids.ravel(), np.arange(n_clusters + 1) * dimensions
        ),
    }
    totals = members.groupBy("cluster").agg(
        *named_exprs(size="count(*)", inertia=exact_sum("distance"))
    )
    centroids_df = members.sparkSession.createDataFrame(pa.table(centroid_data))
    return centroids_df.join(totals, "cluster", "left").selectExpr(
        "cluster",
        "centroid",
        "coalesce(size, 0) AS size",
        "nvl2(size, inertia, 0) AS inertia",
    )


def exact_sum(column: str) -> str:
    """Return a SQL sum of ``column`` that is null if any value is null or it overflows a long."""
    return f"IF(count({column}) = count(*), try_sum({column}), NULL)"
