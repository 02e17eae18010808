"""Test lockstep rings against an all-pairs reference, and intermediate row counts on large rings."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starassay.graph.rings import LockstepGraph
from starassay.toolkit.scratch import materialize
from tests.builders import BASE_TIME, make_df

StarTimes = dict[tuple[str, str], int]


def reference_rings(
    star_times: StarTimes, min_repos: int
) -> set[tuple[str, str, int, int]]:
    lockstep_counts = Counter(
        (left[0], right[0])
        for left, right in combinations(sorted(star_times), 2)
        if left[1] == right[1] and abs(star_times[left] - star_times[right]) <= 600
    )
    neighbours, rings = defaultdict(set), {}
    for (left, right), repo_count in lockstep_counts.items():
        if repo_count >= min_repos:
            neighbours[left].add(right)
            neighbours[right].add(left)
            ring = rings.get(left, {left}) | rings.get(right, {right})
            rings |= dict.fromkeys(ring, ring)
    return {
        (actor, min(ring), len(ring), len(neighbours[actor]))
        for actor, ring in rings.items()
    }


def make_mixed_campaigns() -> StarTimes:
    """Generate star times for burst and gradual campaigns.

    Includes missing stars, unrelated accounts and time gaps exactly at the threshold.
    """
    rng, star_times = Random(4), {}
    for campaign, gap_seconds in enumerate(
        [0, 1, 30, 60, 100, 150, 300, 301, 600, 601] * 2
    ):
        start_times = {
            f"r{campaign}-{n}": rng.randrange(3_000) for n in range(rng.randint(3, 7))
        }
        for member in range(12):
            actor = f"a{campaign}-{member}" if member else f"shared{campaign % 7}"
            for repo, start in start_times.items():
                if rng.random() < 0.9:
                    star_times[actor, repo] = start + gap_seconds * (
                        member + rng.randrange(2)
                    )
        for repo in rng.sample(sorted(start_times), 2):
            star_times[f"stranger{campaign % 3}", repo] = rng.randrange(5_000)
    return star_times


def materialize_stars(spark, star_times: StarTimes) -> DataFrame:
    rows = [
        (*edge, BASE_TIME + timedelta(seconds=seconds))
        for edge, seconds in star_times.items()
    ]
    return materialize(
        make_df(spark, rows, "actor string, repo string, star_time timestamp_ntz")
    )


def delivery(spark, num_accounts: int, seconds: int) -> DataFrame:
    """Generate stars for four repositories, one per day, with accounts spaced evenly over `seconds`."""
    offset = f"make_dt_interval(repo, 0, 7, CAST(id * {seconds} / {num_accounts} AS DECIMAL(18, 6)))"
    stars = spark.range(num_accounts).selectExpr(
        "id", "explode(sequence(1, 4)) AS repo"
    )
    return stars.selectExpr(
        "string(id) AS actor",
        "string(repo) AS repo",
        f"TIMESTAMP_NTZ '2023-03-01 00:00:00' + {offset} AS star_time",
    )


@pytest.mark.parametrize(
    ("min_repos", "max_history"), [(3, 64), (3, 5), (3, 0), (1, 4)]
)
def test_rings_match_all_pairs_reference_for_any_max_history(
    spark, min_repos, max_history
):
    star_times = make_mixed_campaigns()
    expected = reference_rings(star_times, min_repos)
    graph = LockstepGraph(
        materialize_stars(spark, star_times),
        min_repos=min_repos,
        max_history=max_history,
    )
    assert sorted(graph.rings().collect()) == sorted(expected)
    assert sorted(graph.accounts().collect()) == sorted(
        (row[0], row[3]) for row in expected
    )


def test_large_burst_ring_is_counted_without_pairwise_comparison(spark):
    # Each burst crosses a time bucket boundary. Enumerating the edges would take five billion rows.
    rings = LockstepGraph(delivery(spark, 100_000, seconds=500)).rings()
    summary = rings.groupBy("ring_id", "ring_size", "n_links").count().collect()
    assert summary == [("0", 100_000, 99_999, 100_000)]


def test_gradual_ring_intermediate_row_counts_do_not_exceed_input(spark):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        row_counts.append(spark.read.schema("unused int").parquet(path).count())

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        rings = LockstepGraph(delivery(spark, 2_000, seconds=2_000)).rings().collect()
    expected = [
        (str(n), "0", 2_000, min(n, 600) + min(1_999 - n, 600)) for n in range(2_000)
    ]
    assert sorted(rings) == sorted(expected)
    assert max(row_counts) <= 4 * 2_000
