"""Tests for limiting the data replicated per rule set when scoring with multiple rule sets."""

from __future__ import annotations

from starassay import label_from_activity
from starassay.operators.labels import restrict_to_repos
from tests.builders import event, make_events_df, make_star_events


def test_restrict_to_repos_keeps_only_suspected_repos_and_preserves_counts(cluster):
    events = [
        *make_star_events("ab", ["t/t", "s/a"]),
        event("a", "a/own"),
        event("c", "t/t"),
    ]
    suspected_df = cluster.sql("SELECT 't/t' AS target_repo, 's/a' AS repo")
    cohorts = label_from_activity(
        make_events_df(cluster, events), suspected_df.drop("repo")
    ).cohorts
    members_df = restrict_to_repos(cohorts, suspected_df).members.select(
        "actor", "n_repos", "repos"
    )
    assert sorted(members_df.collect()) == [
        ("a", 3, ["s/a"]),
        ("b", 2, ["s/a"]),
        ("c", 1, []),
    ]
