"""Shuffle tests for post-star engagement."""

from __future__ import annotations

from tests.shuffles.plans import run_asserting_column_not_shuffled


def test_period_boundaries_are_not_shuffled(cluster, ring_dir):
    result_df = run_asserting_column_not_shuffled(
        "is_first", "post_star_engagement", cluster, ring_dir
    )
    assert result_df.selectExpr("sum(accounts)", "sum(silent)").collect() == [(5, 5)]
