"""Shuffle tests for listing the cohort members linked to suspicious repositories."""

from __future__ import annotations

from starassay.queries.scores import investigate_suspicious_repos
from tests.shuffles.plans import get_query_plan


def test_members_of_repos_without_overlap_are_filtered_at_scan(cluster, ring_dir):
    result_df = investigate_suspicious_repos(cluster, ring_dir)
    conditions = [
        line
        for line in get_query_plan(result_df).splitlines()
        if line.startswith("Condition")
    ]
    assert any("in_overlap" in line for line in conditions)
    assert sorted(result_df.groupBy("repo").count().collect()) == [
        ("s/a", 4),
        ("s/b", 4),
        ("t/t", 5),
    ]
