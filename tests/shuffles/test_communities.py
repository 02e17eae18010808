"""Shuffle tests for community detection iterations."""

from __future__ import annotations

from starassay.graph.communities import sweeps
from tests.shuffles.plans import count_shuffles, written_plans


def test_second_iteration_does_not_shuffle_star_graph(cluster):
    stars_df = cluster.range(60).selectExpr(
        "string(id DIV 3) AS actor", "string(id % 11) AS repo"
    )
    iterations = sweeps(stars_df)
    next(iterations)
    with written_plans() as plans:
        second_iteration = next(iterations)
    assert count_shuffles(plans, "actor", "repo") == 0
    assert (second_iteration.accounts.count(), second_iteration.repos.count()) == (
        20,
        11,
    )
