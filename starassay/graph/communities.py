"""Community detection for repositories that share stargazers."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.graph.nodes import OPPOSITE_KIND
from starassay.toolkit.scratch import (
    keeps_only_its_result,
    materialize,
    materialize_bucketed,
)
from starassay.toolkit.set_joins import suffix_for_self_join
from starassay.toolkit.skew import lookup_join, with_group_aggregates

# Votes (edge weights) are integers, so that sums and ties don't depend on row order.
_VOTES_PER_ACCOUNT = 100_000

# Two communities merge if the edge weight between them exceeds its expected value by more than
# this fraction of the smaller community's internal weight.
_MIN_LINK_STRENGTH = 0.3

# Most of a star seller's accounts star every customer repository, whereas organic users have only
# one or two repositories in common.
_IS_COMMON = "inside >= greatest(4, community_accounts / 2)"
_COMMUNITY_TYPE = """CASE
    WHEN community_size = 1 THEN 'isolated'
    WHEN common_repos >= 4 THEN 'customer_list'
    ELSE 'interest_group' END"""


class Sweep(NamedTuple):
    """Account and repository ``community`` assignments, with their exact modularity."""

    accounts: DataFrame
    repos: DataFrame
    modularity: Fraction


class _CommunitySupport(NamedTuple):
    """Vote totals (``support``) per community for each node of the kind opposite to ``kind``.

    ``chosen`` holds the community assignments of the ``kind`` nodes that cast the votes.
    """

    kind: str
    votes: DataFrame
    chosen: DataFrame | None = None
    support: DataFrame | None = None

    def updated(self, assignments: DataFrame) -> _CommunitySupport:
        """Return a copy with support incrementally updated for nodes that changed community."""
        kind = self.kind
        target_kind = OPPOSITE_KIND[self.kind]
        changes = assignments.selectExpr(kind, "community", "1 AS sign")
        if self.chosen is not None:
            changes = (
                assignments.join(
                    self.chosen.selectExpr(kind, "community AS former").hint("merge"),
                    kind,
                )
                .where("community <> former")
                .selectExpr(
                    kind, "stack(2, community, 1, former, -1) AS (community, sign)"
                )
            )
        num_partitions = int(
            assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        contributions = (
            self.votes.join(changes.hint("merge"), kind)
            .selectExpr(target_kind, "community", "sign * vote AS support")
            .repartition(num_partitions, target_kind)
        )
        if self.support is not None:
            # Spark uses a bucketed scan only if an aggregation directly above it needs the buckets.
            contributions = contributions.unionByName(self._summed(self.support))
        support = materialize_bucketed(
            self._summed(contributions).where("support > 0"),
            [target_kind],
            shuffled=True,
        )
        return self._replace(chosen=assignments, support=support)

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(OPPOSITE_KIND[self.kind], "community").agg(
            *named_exprs(support="sum(support)")
        )


@keeps_only_its_result
def co_star_communities(stars: DataFrame) -> DataFrame:
    """Assign every starred repository to one community.

    Accounts and repositories are alternately assigned to the community where their edge weight most
    exceeds the value expected from its size, until a sweep no longer improves bipartite modularity.
    No node pairs are generated. Every account has the same total weight, so an account with
    thousands of stars doesn't merge unrelated communities. See Barber, "Modularity and Community
    Detection in Bipartite Networks" (Physical Review E, 2007).

    Returns one row per ``repo``: ``community_id`` (the smallest repository name),
    ``community_size``, ``community_accounts``, ``common_repos`` (the number starred by at least
    half of those accounts, and at least four), ``character`` (the community type), ``stargazers``
    and ``inside_share`` (the fraction of the repository's stargazers in its community).
    """
    best = next(
        prev
        for prev, curr in pairwise(sweeps(stars))
        if curr.modularity <= prev.modularity
    )
    return _summarize_communities(stars, best.accounts, best.repos)


def sweeps(stars: DataFrame) -> Iterator[Sweep]:
    """Yield the community assignments after each sweep, indefinitely.

    Votes are bucketed both by account and by repository, and each node's vote totals are updated
    incrementally. A sweep therefore shuffles only the votes of nodes that changed community.
    """
    votes = materialize(
        with_group_aggregates(stars.select("actor", "repo"), ["actor"], size="count(*)")
        .where("size > 1")
        .selectExpr("*", f"greatest({_VOTES_PER_ACCOUNT} DIV size, 1) AS vote")
    )
    total_votes, num_accounts = votes.selectExpr(
        "coalesce(sum(vote), 1)", "count(DISTINCT actor)"
    ).first()
    votes = with_group_aggregates(votes, ["repo"], reach="count(*)")
    votes = votes.selectExpr("* EXCEPT (size)", "size * vote AS actor_votes")
    votes_by_actor = materialize_bucketed(votes, ["actor"])
    votes_by_repo = materialize_bucketed(
        votes_by_actor.select("actor", "repo", "vote"), ["repo"]
    )
    repo_state = _CommunitySupport("actor", votes_by_actor)
    account_state = _CommunitySupport("repo", votes_by_repo)
    accounts = _init_communities(votes_by_actor, num_accounts)
    while True:
        repo_state = repo_state.updated(accounts)
        repos = _assign_best_communities(repo_state, total_votes)
        (scaled_modularity,) = repos.selectExpr("coalesce(sum(surplus), 0)").first()
        yield Sweep(accounts, repos, Fraction(int(scaled_modularity), total_votes**2))
        account_state = account_state.updated(
            _merge_fragments(repo_state.support, repos, total_votes)
        )
        accounts = _assign_best_communities(account_state, total_votes)


def _init_communities(votes: DataFrame, num_accounts: int) -> DataFrame:
    """Initialize each account's community from one of its repositories, ranked by a weighted hash.

    All accounts use the same ranking, so similar accounts tend to start in the same community.
    Hubs starred by most accounts are down-weighted and rarely selected.
    """
    priority = f"pmod(xxhash64(repo), 1000003) * ({num_accounts} + 1 - reach)"
    assignments = votes.groupBy("actor").agg(
        *named_exprs(
            community=f"max_by(xxhash64(repo), struct({priority}, xxhash64(repo)))",
            weight="max(actor_votes)",
        )
    )
    return materialize_bucketed(assignments, ["actor"], shuffled=True)


def _assign_best_communities(state: _CommunitySupport, total_votes: int) -> DataFrame:
    """Given one node kind's assignments, assign each node of the other kind its best community.

    A node's ``surplus`` is its contribution to modularity, scaled by ``total_votes`` squared.
    """
    target_kind = OPPOSITE_KIND[state.kind]
    volumes = materialize(
        state.chosen.groupBy("community").agg(*named_exprs(volume="sum(weight)"))
    )
    candidates = state.support.selectExpr(
        "*", f"sum(support) OVER (PARTITION BY {target_kind}) AS weight"
    )
    surplus = f"CAST(support AS DECIMAL(19)) * {total_votes} - CAST(weight AS DECIMAL(19)) * volume"
    assignments = (
        lookup_join(candidates, volumes, ["community"])
        .groupBy(target_kind)
        .agg(
            *named_exprs(
                best=f"max(struct({surplus} AS surplus, community))",
                weight="max(weight)",
            )
        )
        .selectExpr(target_kind, "best.community", "weight", "best.surplus")
    )
    return materialize_bucketed(assignments, [target_kind], shuffled=True)


def _merge_fragments(
    support: DataFrame, repos: DataFrame, total_votes: int
) -> DataFrame:
    """Merge each community's repositories into the most strongly linked larger community.

    Single-node moves cannot recombine a community that has converged to several fragments. A link
    must be strong relative to the smaller community's internal weight, so that small, dense
    communities aren't absorbed.
    """
    pair_keys = named_exprs(
        community="least(home, community)", community2="greatest(home, community)"
    )
    community_edges = materialize(
        support.withColumnRenamed("community", "home")
        .join(repos.hint("merge"), "repo")
        .groupBy(*pair_keys)
        .agg(
            *named_exprs(
                sent="sum(IF(home <= community, support, 0))",
                received="sum(IF(home > community, support, 0))",
            )
        )
    )
    endpoints = community_edges.selectExpr(
        "community = community2 AS is_inside",
        "stack(2, community, sent, received, community2, received, sent)"
        " AS (community, sent, received)",
    )
    volumes = materialize(
        endpoints.groupBy("community").agg(
            *named_exprs(
                given="sum(sent)",
                taken="sum(received)",
                kept="sum(IF(is_inside, sent, 0))",
            )
        )
    )
    expected_weight = (
        f"given * (taken2 / {total_votes}) + given2 * (taken / {total_votes})"
    )
    merge_targets = materialize(
        lookup_join(
            community_edges.where("community < community2"), volumes, ["community"]
        )
        .transform(lookup_join, suffix_for_self_join(volumes), ["community2"])
        .selectExpr(
            f"sent + received - ({expected_weight}) AS tie",
            "IF(taken2 >= taken, community, community2) AS smaller",
            "IF(taken2 >= taken, community2, community) AS larger",
            "IF(taken2 >= taken, kept, kept2) AS own",
        )
        .where(f"tie > {_MIN_LINK_STRENGTH} * own")
        .groupBy(*named_exprs(community="smaller"))
        .agg(*named_exprs(larger="max_by(larger, struct(tie, larger))"))
    )
    merged = lookup_join(repos, merge_targets, ["community"], "left").selectExpr(
        "repo", "coalesce(larger, community) AS community", "weight"
    )
    return materialize_bucketed(merged, ["repo"])


def _summarize_communities(
    stars: DataFrame, accounts: DataFrame, repos: DataFrame
) -> DataFrame:
    account_communities = accounts.selectExpr("actor", "community AS home")
    account_counts = accounts.groupBy("community").agg(
        *named_exprs(community_accounts="count(*)")
    )
    repo_stats = materialize(
        lookup_join(stars, account_communities, ["actor"], "left")
        .transform(lookup_join, repos, ["repo"], "left")
        .groupBy("repo", *named_exprs(community="coalesce(community, xxhash64(repo))"))
        .agg(*named_exprs(stargazers="count(*)", inside="count_if(home = community)"))
        .transform(lookup_join, account_counts, ["community"], "left")
        .fillna(0, ["community_accounts"])
    )
    return with_group_aggregates(
        repo_stats,
        ["community"],
        community_id="min(repo)",
        community_size="count(*)",
        common_repos=f"count_if({_IS_COMMON})",
    ).selectExpr(
        "repo",
        "community_id",
        "community_size",
        "community_accounts",
        "common_repos",
        f"{_COMMUNITY_TYPE} AS character",
        "stargazers",
        "inside / stargazers AS inside_share",
    )
