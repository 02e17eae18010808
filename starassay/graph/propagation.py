"""Personalised PageRank seeded with confirmed fake accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.graph.nodes import OPPOSITE_KIND, as_nodes
from starassay.toolkit.scratch import keeps_only_its_result, materialize
from starassay.toolkit.skew import lookup_join

# Within a query plan, Spark shuffles the edges once per join key and every step reuses the result.
_STEPS_PER_PLAN = 5


@keeps_only_its_result
def suspicion_scores(
    stars: DataFrame, fakes: DataFrame, iterations: int = 20, restart: float = 0.15
) -> DataFrame:
    """Score each node's proximity to the accounts in ``fakes``: ``(kind, name, is_seed, score)``.

    Seeds start at 1. In each iteration every node splits ``1 - restart`` of its score evenly among
    its neighbours and each seed gains ``restart``, so the scores always sum to the number of seeds.

    Because the graph is bipartite, one pass over the edges can propagate the scores of two
    consecutive iterations, which halves the number of passes.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, but is {iterations}")
    seeded_stars = lookup_join(
        stars, fakes.selectExpr("actor", "1D AS base"), ["actor"], "left"
    )
    edges = materialize(
        seeded_stars.selectExpr("actor", "repo", "coalesce(base, 0) AS base")
    )
    kind = "actor"
    scores = edges.groupBy(kind).agg(
        *named_exprs(
            degree="count(*)",
            is_seed="max(base) > 0",
            score="max(base)",
            next_score=f"{restart} * max(base)",
        )
    )
    for remaining_steps in reversed(range(iterations)):
        source_scores = (
            materialize(scores) if remaining_steps % _STEPS_PER_PLAN == 0 else scores
        )
        scores = _propagate_scores(source_scores, kind, edges, restart)
        kind = OPPOSITE_KIND[kind]
    return union_all(
        [
            as_nodes(scores, kind, "is_seed", "score"),
            as_nodes(
                source_scores, OPPOSITE_KIND[kind], "is_seed", "next_score AS score"
            ),
        ]
    )


def _propagate_scores(
    source_scores: DataFrame, kind: str, edges: DataFrame, restart: float
) -> DataFrame:
    """Compute the opposite kind's scores at iterations i + 1 and i + 2.

    ``source_scores`` holds the scores of the ``kind`` nodes at iterations i and i + 1.
    """
    base_score = "max(base)" if kind == "repo" else "0D"
    contributions = source_scores.select(
        kind, *named_exprs(share="score / degree", next_share="next_score / degree")
    )
    return (
        lookup_join(edges, contributions, [kind])
        .groupBy(OPPOSITE_KIND[kind])
        .agg(
            *named_exprs(
                degree="count(*)",
                is_seed=f"{base_score} > 0",
                score=f"{restart} * {base_score} + (1 - {restart}) * sum(share)",
                next_score=f"{restart} * {base_score} + (1 - {restart}) * sum(next_share)",
            )
        )
    )
