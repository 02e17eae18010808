"""Shuffle tests for actor similarity within a cohort."""

from __future__ import annotations

from tests.shuffles.plans import run_asserting_column_not_shuffled


def test_trait_sets_are_not_exploded_before_shuffle(cluster, ring_dir):
    result_df = run_asserting_column_not_shuffled(
        "facet", "actor_similarity", cluster, ring_dir
    )
    assert result_df.selectExpr(
        "min(n_repo_overlap)", "max(n_repo_overlap)"
    ).collect() == [(1.0, 2.5)]
