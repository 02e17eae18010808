"""Shuffle tests for rename-aware scoring."""

from __future__ import annotations

from unittest.mock import patch

from starassay.operators.cohorts import stored_by_account
from starassay.queries.scores import rename_aware_scores
from tests.shuffles.plans import run_asserting_column_not_shuffled


def test_rename_aware_scoring_does_not_shuffle_traits(cluster, ring_dir):
    result_df = run_asserting_column_not_shuffled(
        "facet", "rename_aware_scores", cluster, ring_dir
    )
    assert result_df.select("fake_stars", "fake_by_name").collect() == [(5, 5)]


def test_events_without_renames_are_materialized_once(cluster, ring_dir):
    with patch(
        "starassay.plans.activity.stored_by_account", wraps=stored_by_account
    ) as store_spy:
        result_df = rename_aware_scores(cluster, ring_dir)
    assert [call.args[0].count() for call in store_spy.call_args_list] == [13]
    assert result_df.collect() == [("t/t", 5, 5, 4, 1, 0, 100.0, 5, 5)]
