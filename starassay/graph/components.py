"""Connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.toolkit.scratch import materialize, materialize_if_nonempty
from starassay.toolkit.set_joins import suffix_for_self_join
from starassay.toolkit.skew import lookup_join, with_group_aggregates


def connected_components(
    input_edges: DataFrame, node_col: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each node's ``group_id`` (the smallest name in its component) and ``group_size``.

    ``input_edges`` holds materialized ``(*scope_cols, <node_col>, <node_col>2)`` rows; use a
    self-loop to include an isolated node. In each iteration, every node takes two hops towards the
    lowest hash in its neighbourhood, and nodes that reach the same leader are contracted. This
    shrinks any graph by a constant factor on average, so even a long chain takes a logarithmic
    number of iterations. See Bögeholz, Brand and Todor, "In-database Connected Component Analysis"
    (ICDE 2020).
    """
    edges = input_edges.selectExpr(
        *scope_cols, f"{node_col} AS node", f"{node_col}2 AS node2"
    )
    leader_maps: list[DataFrame] = []
    while edges is not None:
        min_neighbours = _find_min_neighbours(edges, scope_cols, seed=len(leader_maps))
        leader_maps.append(
            materialize(
                _compose_leader_maps(min_neighbours, min_neighbours, scope_cols)
            )
        )
        edges = materialize_if_nonempty(
            _contract_edges(edges, leader_maps[-1], scope_cols)
        )
    leaders = leader_maps[-1]
    for previous_map in reversed(leader_maps[:-1]):
        leaders = _compose_leader_maps(previous_map, leaders, scope_cols)
    groups = with_group_aggregates(
        materialize(leaders),
        [*scope_cols, "leader"],
        group_id="min(node)",
        group_size="count(*)",
    )
    return groups.selectExpr(
        *scope_cols, f"node AS {node_col}", "group_id", "group_size"
    )


def suspicious_repo_groups(
    suspicious_repos: DataFrame, shared_members: DataFrame
) -> DataFrame:
    """Group each target's suspicious repositories into components connected by shared members.

    The target is excluded because it is linked to all of them. ``shared_members`` includes
    self-pairs, so a repository with no other edges forms a singleton group.
    """
    nodes = suspicious_repos.where("repo <> target_repo").select("target_repo", "repo")
    edges = shared_members.select("target_repo", "repo", "repo2")
    for endpoints in (nodes, suffix_for_self_join(nodes, "target_repo")):
        edges = lookup_join(edges, endpoints, endpoints.columns, "left_semi")
    return connected_components(materialize(edges), "repo", ["target_repo"])


def _find_min_neighbours(
    edges: DataFrame, scope_cols: Sequence[str], seed: int
) -> DataFrame:
    endpoints = [
        f"struct(xxhash64({seed}, {col}) AS lot, {col} AS name)"
        for col in ("node", "node2")
    ]
    return (
        edges.selectExpr("*", f"least({', '.join(endpoints)}) AS lower_end")
        .selectExpr(*scope_cols, "lower_end", "explode(array(node, node2)) AS node")
        .groupBy(*scope_cols, "node")
        .agg(*named_exprs(leader="min(lower_end).name"))
    )


def _compose_leader_maps(
    first: DataFrame, second: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Compose two ``node`` to ``leader`` maps, keeping leaders that have no entry in ``second``."""
    next_leaders = second.toDF(*scope_cols, "leader", "next_leader")
    return lookup_join(first, next_leaders, [*scope_cols, "leader"], "left").selectExpr(
        *scope_cols, "node", "coalesce(next_leader, leader) AS leader"
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    return (
        lookup_join(edges, leaders, [*scope_cols, "node"])
        .transform(
            lookup_join,
            suffix_for_self_join(leaders, *scope_cols),
            [*scope_cols, "node2"],
        )
        .where("leader <> leader2")
        .selectExpr(
            *scope_cols,
            "least(leader, leader2) AS node",
            "greatest(leader, leader2) AS node2",
        )
        .distinct()
    )
