"""Detection of accounts that starred exactly the same repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import (
    enable_bloom_filters,
    lookup_join,
    with_group_aggregates,
)


def identical_footprints(
    stars: DataFrame, min_repos: int = 3, min_accounts: int = 3
) -> DataFrame:
    """Group accounts that starred identical sets of at least ``min_repos`` repositories.

    An order-independent checksum prefilters the accounts, so repository lists are collected only
    for likely matches. Grouping on the full lists then rules out checksum collisions.

    Returns ``(actor, group_id, group_size, repos)`` for groups of at least ``min_accounts``.
    """
    checksums = materialize(
        stars.groupBy("actor")
        .agg(*named_exprs(size="count(*)", checksum="bit_xor(xxhash64(repo))"))
        .where(f"size >= {min_repos}")
    )
    checksum_counts = with_group_aggregates(
        checksums, ["size", "checksum"], accounts="count(*)"
    )
    candidates = materialize(
        checksum_counts.where(f"accounts >= {min_accounts}").select("actor")
    )
    # The predicate matches every name. It is needed because Spark builds a runtime Bloom filter
    # only from a join side that has a comparison predicate.
    candidate_stars = lookup_join(
        stars, candidates.where("actor >= ''"), ["actor"], "left_semi"
    )
    with enable_bloom_filters(stars.sparkSession, candidates.count()):
        repo_lists = materialize(
            candidate_stars.groupBy("actor").agg(
                *named_exprs(repos="sort_array(collect_list(repo))")
            )
        )
    return (
        with_group_aggregates(
            repo_lists, ["repos"], group_id="min(actor)", group_size="count(*)"
        )
        .where(f"group_size >= {min_accounts}")
        .select("actor", "group_id", "group_size", "repos")
    )
