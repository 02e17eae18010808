"""Shuffle tests for archive-wide scoring without a target list."""

from __future__ import annotations

from starassay import label_from_activity
from starassay.queries.scores import archive_wide_activity_scores
from starassay.rules import CLUSTER, LOW_ACTIVITY, UNKNOWN
from tests.builders import event, make_events_df, make_star_events
from tests.shuffles.plans import (
    count_shuffled_rows,
    run_asserting_column_not_shuffled,
    written_plans,
)


def test_all_repositories_are_scored_without_shuffling_traits(cluster, ring_dir):
    result_df = run_asserting_column_not_shuffled(
        "facet", "archive_wide_activity_scores", cluster, ring_dir
    )
    assert result_df.selectExpr("count(*)", "sum(fake_stars)").collect() == [(3, 13)]


def test_archive_is_scanned_once_for_cohorts_and_activity(cluster, ring_dir):
    with written_plans() as plans:
        archive_wide_activity_scores(cluster, ring_dir)
    assert sum("archive_events" in plan for plan in plans) == 1


def test_repositories_are_joined_only_for_cluster_candidates(cluster):
    ring_events = make_star_events("abcd", ["t/t", "s/a", "s/b"])
    high_activity_events = make_star_events(
        "e", ["t/t", *[f"e/{n}" for n in range(150)]]
    )
    low_activity_events = [event(f"quiet{n}", "t/t") for n in range(150)]
    events_df = make_events_df(
        cluster, [*ring_events, *high_activity_events, *low_activity_events]
    )
    labels_df = label_from_activity(
        events_df, cluster.sql("SELECT 't/t' AS target_repo")
    ).actor_labels
    label_counts = dict(labels_df.groupBy("fake_acct").count().collect())
    assert label_counts == {CLUSTER: 4, UNKNOWN: 1, LOW_ACTIVITY: 150}
    assert count_shuffled_rows(labels_df) < 100
