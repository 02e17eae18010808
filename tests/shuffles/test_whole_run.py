"""Shuffle tests for an end-to-end run of the activity detector."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement
from random import Random
from unittest.mock import patch

from starassay import label_from_activity
from starassay.queries.scores import run_activity_detector
from tests.builders import event, make_events_df
from tests.shuffles.plans import count_shuffled_rows, count_shuffles, written_plans


def test_full_run_shuffles_events_once(cluster, ring_dir):
    with written_plans() as plans:
        scores = run_activity_detector(cluster, ring_dir)
    assert count_shuffles(plans, "payload") == 1
    assert scores.collect() == [("t/t", 5, 5, 4, 1, 0, 100.0)]


def test_large_cohort_shuffle_scales_with_repos_not_pairs(cluster):
    repos = [f"{owner}/{n}" for owner in "az" for n in range(30)]
    actor_repos = {
        str(n): sorted(["t/t", *Random(n).sample(repos, 20)]) for n in range(30)
    }
    events = make_events_df(
        cluster,
        [event(actor, repo) for actor in actor_repos for repo in actor_repos[actor]],
    )
    with patch("starassay.toolkit.skew._SETS_PER_BLOCK", 5):
        pairs = label_from_activity(
            events, cluster.sql("SELECT 't/t' target_repo")
        ).partner_counts
    pair_counts = Counter(
        p
        for starred in actor_repos.values()
        for p in combinations_with_replacement(starred, 2)
    )
    assert sorted(pairs.collect()) == sorted(
        ("t/t", *p, n) for p, n in pair_counts.items() if n > 1
    )
    assert count_shuffled_rows(pairs) <= 30 * 21
