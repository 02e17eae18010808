"""Detect rings of accounts that star in lockstep, without materializing every pair in a ring.

A ring of n accounts has up to n^2 edges, but can be represented by n rows. Three lossless
optimizations keep storage and shuffle volume close to that size:

- Accounts that are in lockstep with each other and with exactly the same stars (``twins``) are
  collapsed into one node with a numeric ID, so a ring that stars in bursts needs no comparisons.
- Each star row carries its account's star history, so a pair is evaluated in the task that joins
  it and immediately aggregated to a count and one neighbour per node.
- That neighbour is the node's representative (``leader``). A second pass keeps one edge per pair
  of connected representatives.

Histories too long to copy onto every star row fall back to ``find_lockstep_pairs``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.functions.times import to_microseconds, time_bucket, within_seconds
from starassay.graph.components import connected_components
from starassay.graph.lockstep import find_lockstep_pairs, pair_stars_within_window
from starassay.session import run_concurrently
from starassay.toolkit.scratch import materialize, materialize_split
from starassay.toolkit.set_joins import suffix_for_self_join
from starassay.toolkit.skew import lookup_join, shuffle_join, with_group_aggregates

_STACK_ENDPOINTS = (
    "stack(2, actor, actor2, twins2, actor2, actor, twins) AS (actor, leader, n_links)"
)


@dataclass(frozen=True)
class LockstepGraph:
    """Graph linking accounts that star at least ``min_repos`` repos within ``seconds`` of each other.

    Attributes:
        stars: Materialized ``(actor, repo, star_time)`` rows without nulls, one per account and repo.
        max_history: Maximum number of stars collected into one row. Does not affect results.
    """

    stars: DataFrame
    seconds: int = 600
    min_repos: int = 3
    max_history: int = 64

    def accounts(self) -> DataFrame:
        """Return ``(actor, n_links)`` for every account with at least one edge."""
        return self._for_every_twin(self._linked_nodes.select("first_twin", "n_links"))

    def rings(self) -> DataFrame:
        """Group linked accounts by connected component: ``(actor, ring_id, ring_size, n_links)``."""
        nodes = self._linked_nodes
        cross_edges = self._short_links(
            nodes.select("actor", "history", "leader"), "leader <> leader2"
        )
        edges = [
            nodes.selectExpr("actor", "leader AS actor2"),
            cross_edges.selectExpr("leader AS actor", "leader2 AS actor2").distinct(),
            *[df.select("actor", "actor2") for df in self._long_links],
        ]
        components = connected_components(materialize(union_all(edges)), "actor").join(
            nodes, "actor"
        )
        aggregates = {"ring_id": "min(first_twin)", "ring_size": "sum(twins)"}
        rings = with_group_aggregates(components, ["group_id"], **aggregates)
        return self._for_every_twin(rings.select("first_twin", *aggregates, "n_links"))

    @cached_property
    def _short_and_long(self) -> tuple[DataFrame, DataFrame | None]:
        """The stars that can contribute to an edge, split by their account's history length."""
        stars = materialize(_filter_cooccurring_stars(self.stars, self.seconds))
        with_length = with_group_aggregates(stars, ["actor"], length="count(*)")
        eligible = with_length.where(f"length >= {self.min_repos}")
        short_stars, long_stars = materialize_split(
            eligible, f"length <= {self.max_history}"
        )
        return short_stars or eligible.limit(0), long_stars

    @cached_property
    def _twins(self) -> DataFrame:
        """One row per eligible account, with its ``history`` (if short) sorted by repo cost."""
        short_stars, long_stars = self._short_and_long
        sorted_expr = "sort_array(collect_list(struct(cost, repo, star_time)))"
        history_expr = f"transform({sorted_expr}, s -> struct(s.repo AS repo, s.star_time AS star_time))"
        histories = short_stars.groupBy("actor").agg(*named_exprs(history=history_expr))
        accounts = with_group_aggregates(
            histories, ["history"], first_twin="min(actor)", twins="count(*)"
        )
        if long_stars is not None:
            singletons = long_stars.selectExpr(
                "actor", "actor AS first_twin", "1L AS twins"
            ).distinct()
            accounts = union_all([accounts, singletons])
        # Hash the IDs: if they were in time order, every node would pick a different representative.
        # Hashes of single longs never collide.
        return materialize(
            accounts.selectExpr("*", "xxhash64(monotonically_increasing_id()) AS node")
        )

    @property
    def _nodes(self) -> DataFrame:
        """One row per group of equivalent accounts, with the numeric node ID as ``actor``.

        Spark uses hash aggregation for ``min`` over numbers; with strings it would sort all pairs.
        """
        canonical = self._twins.where("actor = first_twin")
        return canonical.selectExpr("node AS actor", "first_twin", "twins", "history")

    @cached_property
    def _linked_nodes(self) -> DataFrame:
        """Linked nodes, with per-account ``n_links`` and the lowest own or adjacent ID as ``leader``."""
        nodes = self._nodes
        short_edges, long_edges = run_concurrently(
            nodes.sparkSession,
            lambda: self._short_links(nodes.drop("first_twin")),
            lambda: self._long_links,
        )
        endpoints = [
            df.selectExpr(_STACK_ENDPOINTS) for df in (short_edges, *long_edges)
        ]
        internal_degrees = nodes.where("twins > 1").selectExpr(
            "actor", "twins - 1 AS n_links"
        )
        aggregates = named_exprs(
            n_links="sum(n_links)", leader="least(actor, min(leader))"
        )
        degrees = (
            union_all([*endpoints, internal_degrees]).groupBy("actor").agg(*aggregates)
        )
        return materialize(nodes.join(degrees, "actor"))

    def _short_links(self, nodes: DataFrame, condition: str = "true") -> DataFrame:
        """Return the unique edges between short histories matching ``condition``, unmaterialized.

        A pair is evaluated on the lowest-cost repository where its stars co-occur. Enough further
        matches must follow, so the highest-cost repositories of each history generate no candidate
        pairs (prefix filtering).
        """
        min_other_repos = self.min_repos - 1
        prefix_expr = f"slice(history, 1, size(history) - {min_other_repos})"
        to_micros = (
            f"s -> struct(s.repo AS repo, {to_microseconds('s.star_time')} AS micros)"
        )
        nodes = nodes.selectExpr("*", f"transform(history, {to_micros}) AS timed")
        stars = nodes.selectExpr(
            "*", f"posexplode({prefix_expr}) AS (place, star)"
        ).selectExpr(
            "* EXCEPT (history, timed, place, star)",
            "star.*",
            "slice(timed, 1, place) AS quieter",
            "slice(timed, place + 2, size(timed)) AS busier",
            "timed.repo AS repos",
            "timed.micros AS times",
        )
        other_time = "get(times2, int(array_position(repos2, s.repo)) - 1)"
        in_window = f"s -> abs(s.micros - {other_time}) <= {self.seconds * 10**6}"
        return pair_stars_within_window(stars.hint("merge"), self.seconds).where(
            f"""{condition} AND exists(quieter, {in_window}) IS NOT TRUE
            AND size(filter(busier, {in_window})) >= {min_other_repos}"""
        )

    @cached_property
    def _long_links(self) -> list[DataFrame]:
        """Materialized edges with a long history at either endpoint; empty if no history is long."""
        _, long_stars = self._short_and_long
        if long_stars is None:
            return []
        with_node_ids = lookup_join(
            long_stars, self._twins.select("actor", "node"), ["actor"]
        )
        short_stars = self._nodes.selectExpr(
            "actor", "inline(history)", "false AS is_long"
        )
        stars = with_node_ids.selectExpr(
            "node AS actor", "repo", "star_time", "true AS is_long"
        )
        same_repo_stars = shuffle_join(
            short_stars, long_stars.select("repo").distinct(), ["repo"], "left_semi"
        )
        stars = materialize(union_all([stars, same_repo_stars]))
        edges = find_lockstep_pairs(
            stars, self.seconds, self.min_repos, involving="is_long"
        )
        node_sizes = self._nodes.select("actor", "twins")
        for side in (node_sizes, suffix_for_self_join(node_sizes)):
            edges = lookup_join(edges, side, side.columns[:1])
        return [materialize(edges.select("actor", "actor2", "twins", "twins2"))]

    def _for_every_twin(self, nodes: DataFrame) -> DataFrame:
        members = self._twins.select("actor", "first_twin")
        return lookup_join(members, nodes, ["first_twin"]).drop("first_twin")


def _filter_cooccurring_stars(stars: DataFrame, seconds: int) -> DataFrame:
    """Keep stars with another in the same or an adjacent time bucket, and add the repo's ``cost``.

    A *burst* lasts at most ``seconds`` and is more than that away from any other star. Its stars are
    normalized to its earliest timestamp, which does not change which accounts are in lockstep.
    """
    bucket_cols = named_exprs(slot=time_bucket("star_time", seconds))
    bucketed = stars.select("actor", "repo", "star_time", *bucket_cols)
    adjacent_window, burst_window = (
        f"OVER (PARTITION BY repo ORDER BY slot RANGE BETWEEN {n} PRECEDING AND {n} FOLLOWING)"
        for n in (1, 2)
    )
    repo_window = "OVER (PARTITION BY repo)"
    bucket_stats = (
        bucketed.groupBy("repo", "slot")
        .agg(
            *named_exprs(
                n="count(*)", earliest="min(star_time)", latest="max(star_time)"
            )
        )
        .selectExpr(
            "repo",
            "slot",
            f"sum(n) {adjacent_window} AS company",
            f"min(earliest) {burst_window} AS began",
            f"max(latest) {burst_window} AS ended",
            f"sum(n * CAST(n AS DECIMAL(18))) {repo_window} DIV sum(n) {repo_window} AS cost",
        )
        .where("company > 1")
    )
    is_burst = within_seconds("began", "ended", seconds)
    return lookup_join(bucketed, bucket_stats, ["repo", "slot"]).selectExpr(
        "actor", "repo", "cost", f"IF({is_burst}, began, star_time) AS star_time"
    )
