"""Approximate densest subgraph of accounts and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import union_all
from starassay.graph.nodes import NODE_KINDS, as_nodes, compute_degrees
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join


def find_densest_block(stars: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Find a subgraph with at least ``1 / (2 + 2 * epsilon)`` of the maximum density.

    Returns ``(kind, name, block_degree, density)``, where density is stars per node. Each iteration
    removes every node whose degree is at most ``1 + epsilon`` times the mean, so the number of
    iterations is logarithmic. The densest subgraph across all iterations is returned. See Bahmani,
    Kumar and Vassilvitskii, "Densest Subgraph in Streaming and MapReduce" (VLDB 2012).
    """
    best_nodes, best_density = None, -1.0
    while True:
        nodes = materialize(
            union_all(
                as_nodes(compute_degrees(stars, k), k, "degree") for k in NODE_KINDS
            )
        )
        mean_degree, *max_degrees = nodes.selectExpr(
            "coalesce(avg(degree), 0)",
            *[
                f"coalesce(max(degree) FILTER (WHERE kind = '{kind}'), 0)"
                for kind in NODE_KINDS
            ],
        ).first()
        if mean_degree / 2 > best_density:
            best_nodes, best_density = nodes, mean_degree / 2
        cutoff = int((1 + epsilon) * mean_degree)
        if min(max_degrees) <= cutoff:
            block = best_nodes.withColumnRenamed("degree", "block_degree")
            return block.withColumn("density", F.lit(best_density))
        for kind in NODE_KINDS:
            remaining_nodes = nodes.where(f"kind = '{kind}' AND degree > {cutoff}")
            stars = lookup_join(
                stars,
                remaining_nodes.selectExpr(f"name AS {kind}"),
                [kind],
                "left_semi",
            )
        stars = materialize(stars.select(*NODE_KINDS))
