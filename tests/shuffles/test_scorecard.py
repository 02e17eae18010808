"""Shuffle tests for running both detectors."""

from __future__ import annotations

from starassay.plans.activity import detect_from_activity
from tests.shuffles.plans import count_shuffled_rows, run_asserting_column_not_shuffled


def test_both_detectors_run_without_shuffling_traits(cluster, ring_dir):
    result_df = run_asserting_column_not_shuffled(
        "facet", "run_all_detectors", cluster, ring_dir
    )
    assert result_df.select("accounts", "suspected_by_either").collect() == [(5, 5)]


def test_hot_account_does_not_force_shuffle_of_other_payloads(cluster):
    events_df = cluster.range(20_300).selectExpr(
        "'WatchEvent' AS type",
        "IF(id < 300, 'hot', string(id % 100)) AS actor",
        "string(IF(id < 300, id, 0)) AS repo",
        *[f"string(id) AS {name}" for name in ("org", "avatar_url", "payload")],
        "TIMESTAMP_NTZ '2023-03-01 00:00:00' AS created_at",
    )
    actions_df = detect_from_activity(events_df, store_steps=True).actions
    counts_df = actions_df.selectExpr("count(payload)", "count_if(is_target_repo)")
    assert counts_df.collect() == [(300 * 300 + 20_000, 20_300)]
    assert count_shuffled_rows(counts_df) < 2_000
