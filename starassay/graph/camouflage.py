"""Detection of camouflaged fraud rings, which skip stars, spread them over days and add decoys.

A multi-day window produces too many account pairs to compare directly. Instead, locality-sensitive
hashing (LSH) buckets similar accounts, and each member is compared with its bucket's aggregate
activity, so the cost is linear even for a very large ring. Testing accounts against a group's
repositories and typical times follows Beutel et al., "CopyCatch" (WWW 2013).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.functions.times import SECONDS_PER_DAY, time_bucket, within_seconds
from starassay.graph.components import connected_components
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join, with_group_aggregates


def find_camouflaged_groups(
    stars: DataFrame,
    days: int = 3,
    min_repos: int = 3,
    min_share: float = 0.5,
    min_accounts: int = 3,
    bands: int = 12,
) -> DataFrame:
    """Find groups of accounts that mostly star the same repositories around the same times.

    An account matches its bucket if at least ``min_repos`` and ``min_share`` of its stars are on
    repositories starred by at least half of the bucket, within ``days`` of the median star time.
    Matching accounts are linked into groups when a bucket has at least ``min_accounts`` of them.
    Each account is hashed ``bands`` times; more bands improve recall for loosely connected members.

    Returns one row per member: ``group_id``, ``group_size``, ``group_repos`` (the number of
    repositories starred by at least half of the group), ``group_stars`` (the member's stars on
    those repositories) and ``other_stars``.
    """
    window_seconds = days * SECONDS_PER_DAY
    eligible_stars = materialize(
        with_group_aggregates(stars, ["actor"], size="count(*)").where(
            f"size >= {min_repos}"
        )
    )
    bucket_stars = materialize(
        with_group_aggregates(
            _assign_lsh_buckets(eligible_stars, window_seconds, bands),
            ["bucket"],
            members="count(*)",
        )
        .where(f"members >= {min_accounts}")
        .transform(lookup_join, eligible_stars, ["actor"])
    )
    matching_accounts = materialize(
        with_group_aggregates(
            bucket_stars,
            ["bucket", "repo"],
            stargazers="count(*)",
            usual_time="percentile_approx(star_time, 0.5)",
        )
        .where("2 * stargazers >= members")
        .where(within_seconds("star_time", "usual_time", window_seconds))
        .groupBy("bucket", "actor", "size")
        .count()
        .where(f"count >= greatest({min_repos}, {min_share} * size)")
    )
    edges = materialize(
        with_group_aggregates(
            matching_accounts, ["bucket"], actor2="min(actor)", followers="count(*)"
        )
        .where(f"followers >= {min_accounts}")
        .select("actor", "actor2")
    )
    return _summarize_members(connected_components(edges, "actor"), eligible_stars)


def _assign_lsh_buckets(stars: DataFrame, window_seconds: int, bands: int) -> DataFrame:
    """Assign one ``bucket`` per account and band, keyed by two MinHashes of the account's stars.

    Each star is hashed with its time period. Periods are several times longer than the matching
    window and are offset per band, so few bands put a period boundary between two related stars.
    """
    period_seconds = 5 * window_seconds
    period = time_bucket(
        "star_time", period_seconds, shift=f"band * {period_seconds // bands}L"
    )
    minhashes = ", ".join(
        f"min(xxhash64({seed}, band, repo, period))" for seed in range(2)
    )
    return materialize(
        stars.selectExpr("*", f"explode(sequence(1, {bands})) AS band")
        .selectExpr("*", f"{period} AS period")
        .groupBy("actor", "band")
        .agg(*named_exprs(bucket=f"xxhash64({minhashes})"))
        .drop("band")
    )


def _summarize_members(members: DataFrame, stars: DataFrame) -> DataFrame:
    member_stars = materialize(
        lookup_join(stars.select("actor", "repo"), members, ["actor"])
    )
    group_repos = (
        member_stars.groupBy("group_id", "repo")
        .agg(*named_exprs(is_common="2 * count(*) >= max(group_size)"))
        .where("is_common")
    )
    repo_counts = group_repos.groupBy("group_id").agg(
        *named_exprs(group_repos="count(*)")
    )
    return (
        lookup_join(member_stars, group_repos, ["group_id", "repo"], "left")
        .groupBy("actor", "group_id", "group_size")
        .agg(
            *named_exprs(
                group_stars="count(is_common)",
                other_stars="count_if(is_common IS NULL)",
            )
        )
        .transform(lookup_join, repo_counts, ["group_id"], "left")
        .selectExpr(
            "actor",
            "group_id",
            "group_size",
            "coalesce(group_repos, 0) AS group_repos",
            "group_stars",
            "other_stars",
        )
    )
