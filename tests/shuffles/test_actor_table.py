"""Shuffle tests for the actor summary, including cohorts split into blocks."""

from __future__ import annotations

from unittest.mock import patch

from starassay.queries.options import Run
from tests.compare import assert_matches_sql, assert_same_rows
from tests.shuffles.plans import run_asserting_column_not_shuffled


def test_actor_summary_matches_sql_with_small_blocks_and_many_crawlers(
    cluster, messy_dir
):
    with (
        patch("starassay.toolkit.skew._SETS_PER_BLOCK", 3),
        patch("starassay.operators.actors._MAX_COPIED_TRAITS", 0),
    ):
        result_df = run_asserting_column_not_shuffled(
            "facet", "actor_summary", cluster, messy_dir
        )
    assert_matches_sql("actor_summary", result_df, messy_dir)


def test_actor_summary_combines_activity_and_similarity_without_join(
    cluster, messy_dir
):
    result_df = run_asserting_column_not_shuffled(
        "repo_overlap", "actor_summary", cluster, messy_dir
    )
    evidence = Run(cluster, messy_dir).evidence()
    activity_df = evidence.actor_activity.drop("actions_per_repo")
    with patch("starassay.operators.actors._MAX_COPIED_TRAITS", 0):
        joined_df = activity_df.join(
            evidence.actor_similarity, ["target_repo", "actor"]
        )
    assert result_df.columns[: len(joined_df.columns) + 1] == [
        *joined_df.columns,
        "actions_per_repo",
    ]
    assert_same_rows(result_df[joined_df.columns], joined_df)
