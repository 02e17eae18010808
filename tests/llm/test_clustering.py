"""Test k-means with zone map pruning against an integer reference version of Lloyd's algorithm."""

from __future__ import annotations

import math
from dataclasses import replace
from hashlib import sha256
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starassay.llm.clustering import kmeans
from starassay.llm.clustering.hilbert import hilbert_indices
from starassay.llm.clustering.kmeans import KMeansConfig, cluster_vectors
from starassay.llm.clustering.zones import (
    BoundingBox,
    split_into_zones,
    nearest_by_zone,
    iter_zones,
)
from starassay.llm.queries import embedding_clusters, read_table
from starassay.llm.queries_sql import EMBEDDING_CLUSTERS
from starassay.llm.tasks import store_step
from tests.llm.corpus import (
    to_multiset,
    run_reference_sql,
    table,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(
    rows: list[tuple], config: KMeansConfig
) -> tuple[list[tuple], list[list[int]]]:
    """Return each valid row's (id, cluster, squared distance), along with the centroids."""

    def hash_sort_key(row: tuple) -> tuple:
        seeded_id = f"{config.seed}:{'' if row[0] is None else row[0]}"
        return sha256(seeded_id.encode()).hexdigest(), row[1]

    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if len(vector or ()) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    points = [
        (vec_id, [math.floor(config.scale * x) for x in v])
        for vec_id, v in sorted(valid_rows, key=hash_sort_key)
    ]
    centroids = [point for _, point in points[: config.clusters]]
    for _ in range(config.iterations):
        groups = [[] for _ in centroids]
        for _, point in points:
            groups[nearest(point, centroids)[0]].append(point)
        centroids = [
            (
                [sum(axis) // len(group) for axis in zip(*group, strict=True)]
                if group
                else centroid
            )
            for group, centroid in zip(groups, centroids, strict=True)
        ]
    return [(vec_id, *nearest(point, centroids)) for vec_id, point in points], centroids


def long_or_none(value: int) -> int | None:
    return value if value < 2**63 else None


def assert_matches_reference_kmeans(
    spark, rows: list[tuple], config: KMeansConfig
) -> None:
    select_exprs = ("*", "1 AS cluster", "2 AS position", "3 AS lot", "4 AS origin")
    result = cluster_vectors(
        with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA)).selectExpr(
            *select_exprs
        ),
        config,
    )
    members, centroids = reference_kmeans(rows, config)
    assert to_multiset(result.members) == to_multiset(
        (vec_id, n, long_or_none(distance)) for vec_id, n, distance in members
    )
    distances_by_cluster = [
        [distance for _, cluster, distance in members if cluster == n]
        for n in range(len(centroids))
    ]
    assert sorted(result.clusters.collect()) == [
        (n, centroids[n], len(distances), long_or_none(sum(distances)))
        for n, distances in enumerate(distances_by_cluster)
    ]


def capture_materialized_zones(spark, rows: list[tuple], config: KMeansConfig):
    """Cluster the rows and return the materialised zones table and the final centroids."""
    materialized_dfs = []

    def store_step_spy(df):
        materialized_dfs.append(store_step(df))
        return materialized_dfs[-1]

    with patch.object(kmeans, "store_step", store_step_spy):
        clusters_df = cluster_vectors(
            table(spark, rows, VECTOR_SCHEMA), config
        ).clusters
    return materialized_dfs[0], np.array(
        [row.centroid for row in sorted(clusters_df.collect())]
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    padding = -dimensions * bits % 8
    positions = [
        int.from_bytes(row.tobytes()) >> padding for row in hilbert_indices(cells, bits)
    ]
    assert sorted(positions) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1) == 1
    ).all()


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), st.sampled_from([3, 300, 2**26, 2**61]))
def test_bounding_box_never_prunes_first_nearest_centroid(data, max_coordinate):
    point_strategy = st.lists(
        st.integers(-max_coordinate, max_coordinate), min_size=3, max_size=3
    )
    points, centroids = (
        data.draw(st.lists(point_strategy, min_size=1, max_size=9)) for _ in range(2)
    )
    zone_columns = split_into_zones(
        pa.array(range(len(points))), np.array(points), zone_size=2
    )
    results = nearest_by_zone(
        list(iter_zones([pa.record_batch(zone_columns)])), np.array(centroids)
    )
    assignments = [
        pair
        for clusters, distances in results
        for pair in zip(clusters, distances, strict=True)
    ]
    assert assignments == [nearest(point, centroids) for point in points]


def test_centroid_tied_at_one_corner_is_not_pruned():
    box = BoundingBox(low=np.array([0, 0]), high=np.array([2, 2]))
    assert box.candidates(np.array([[3, 3], [1, 1], [4, 4], [50, 0]])).tolist() == [
        0,
        1,
    ]


def test_grouping_adjacent_zones_skips_most_box_centroid_checks():
    rng = np.random.default_rng(0)
    points, centroids = (rng.integers(256, size=(n, 2)) for n in (8_192, 500))
    points = points[np.lexsort(hilbert_indices(points, 8).T[::-1])]
    zone_columns = split_into_zones(pa.array(range(len(points))), points, zone_size=16)
    zones = list(iter_zones([pa.record_batch(zone_columns)]))
    with patch.object(
        BoundingBox, "candidates", autospec=True, side_effect=BoundingBox.candidates
    ) as candidates_spy:
        actual = np.hstack(
            [np.vstack(pair) for pair in nearest_by_zone(zones, centroids)]
        )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(actual, [distances.argmin(axis=1), distances.min(axis=1)])
    num_checks = sum(len(call.args[1]) for call in candidates_spy.call_args_list)
    assert num_checks < len(zones) * len(centroids) / 4


@pytest.mark.parametrize("zone_size", [1, 7, 1_000])
def test_edge_cases_and_ties_match_reference(spark, zone_size):
    rng = np.random.default_rng(zone_size)
    rows = list(enumerate(rng.uniform(-1, 1, (300, 3)).tolist()))
    rows += [
        (None, [0.1, 0.2, 0.3]),
        (None, [0.0, -0.0, 0.9]),
        *[(7, [0.5, 0.5, 0.5])] * 150,
    ]
    invalid_vectors = (
        None,
        [],
        [0.0] * 4,
        [0, None, 0],
        [0, math.nan, 0],
        [-math.inf, 0, 0],
    )
    rows += [(400 + n, vector) for n in range(200) for vector in invalid_vectors]
    config = KMeansConfig(
        clusters=9, dimensions=3, scale=3, zone_size=zone_size, grid_sample=20
    )
    assert_matches_reference_kmeans(spark, rows, config)


def test_small_duplicate_and_empty_inputs_match_reference(spark):
    config = KMeansConfig(dimensions=2)
    assert_matches_reference_kmeans(
        spark, [(1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [-2.0, 0.0])], config
    )
    assert_matches_reference_kmeans(spark, [(1, None)], config)
    assert_matches_reference_kmeans(spark, [], config)


def test_large_components_stay_exact_and_long_overflow_returns_null(spark):
    rows = [(n, [(-1) ** n * 3e16 + 64 * n, n * 1e6]) for n in range(40)] + [
        (40, [0.0, 0.5])
    ]
    assert_matches_reference_kmeans(spark, rows, KMeansConfig(clusters=4, dimensions=2))
    overflow_df = table(spark, [(1, [1e308]), (2, [-1e308])], VECTOR_SCHEMA)
    result = cluster_vectors(overflow_df, KMeansConfig(clusters=1, dimensions=1))
    assert to_multiset(result.members) == to_multiset([(1, 0, None), (2, 0, None)])


def test_hilbert_ordered_zones_prune_most_centroids_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centers = rng.uniform(-1, 1, (16, 64))
    vectors = centers[rng.integers(16, size=8_000)] + rng.normal(0, 0.01, (8_000, 64))
    zones_df, centroids = capture_materialized_zones(
        spark, list(enumerate(vectors.tolist())), KMeansConfig(zone_size=32)
    )
    candidate_counts = [
        len(zone.candidates(centroids))
        for zone in iter_zones(zones_df.toArrow().to_batches())
    ]
    assert np.mean(candidate_counts) < 16 / 4


def test_duplicate_vectors_do_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, [0.5, 0.5]) for n in range(4_000)]
    zones_df, _ = capture_materialized_zones(session, rows, KMeansConfig(dimensions=2))
    zone_sizes_df = zones_df.selectExpr(
        "_metadata.file_name AS file", "size(vec_ids) AS n"
    )
    assert (
        max(n for _, n in zone_sizes_df.groupBy("file").sum("n").collect())
        < len(rows) / 4
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        replace(KMeansConfig(), clusters=0)


def test_query_matches_sql_and_reference_kmeans_on_sample_data(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    members, centroids = reference_kmeans(rows, KMeansConfig())
    inertia = [
        sum(distance for _, cluster, distance in members if cluster == n)
        for n in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    actual = to_multiset(embedding_clusters(spark, sample_dir))
    assert actual == run_reference_sql(EMBEDDING_CLUSTERS, sample_dir, "embeddings")
    assert actual == to_multiset(
        (vec_id, n, distance, inertia[n], sum(inertia), digests[n])
        for vec_id, n, distance in members
    )
