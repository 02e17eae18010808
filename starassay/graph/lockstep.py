"""Lockstep detection: accounts that star the same repositories at about the same times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.functions.times import (
    to_microseconds,
    seconds_between,
    time_bucket,
    within_seconds,
)
from starassay.toolkit.scratch import materialize
from starassay.toolkit.set_joins import suffix_for_self_join, select_costliest_items
from starassay.toolkit.skew import lookup_join, salted_join

_SYMMETRIC_PAIRS = "stack(2, actor, actor2, actor2, actor) AS (actor, actor2)"


def find_lockstep_pairs(
    stars: DataFrame,
    window_seconds: int = 600,
    min_repos: int = 3,
    involving: str | None = None,
) -> DataFrame:
    """Find all account pairs with stars within ``window_seconds`` on at least ``min_repos`` repos.

    Uses prefix filtering: a qualifying pair must match on some repository outside both accounts'
    ``min_repos - 1`` hottest ones. Candidate pairs are therefore generated only from the remaining
    stars, by time bucket, and stars on hot repositories are looked up afterwards. This avoids a
    join explosion on a repository that all accounts star at the same time.

    Args:
        involving: A boolean column that is true for all stars of selected accounts. If set, only
            pairs that include one of those accounts are returned.
    """
    # A repository's cost is the size of a star's time bucket, averaged over its stars.
    repo_costs = (
        stars.groupBy(
            "repo", *named_exprs(slot=time_bucket("star_time", window_seconds))
        )
        .count()
        .groupBy("repo")
        .agg(
            *named_exprs(cost="sum(count * CAST(count AS DECIMAL(18))) DIV sum(count)")
        )
    )
    hot_stars = materialize(
        select_costliest_items(stars, repo_costs, "actor", "repo", min_repos - 1)
    )
    prefix_stars = materialize(stars.join(hot_stars, ["actor", "repo"], "left_anti"))
    candidates = materialize(
        _aggregate_by_pair(
            _compute_pair_metrics(
                pair_stars_within_window(prefix_stars, window_seconds, involving)
            )
        )
    )
    hot_matches = (
        lookup_join(candidates.selectExpr(_SYMMETRIC_PAIRS), hot_stars, ["actor"])
        .transform(lookup_join, suffix_for_self_join(stars, "repo"), ["actor2", "repo"])
        .where(within_seconds("star_time", "star_time2", window_seconds))
        .transform(_compute_pair_metrics)
        .distinct()
    )
    pairs = _aggregate_by_pair(union_all([candidates, hot_matches])).where(
        f"repos_in_step >= {min_repos}"
    )
    mean_gap = "double(gap) / repos_in_step AS mean_gap_seconds"
    return pairs.selectExpr("actor", "actor2", "repos_in_step", mean_gap, "first_at")


def pair_stars_within_window(
    stars: DataFrame, window_seconds: int, involving: str | None = None
) -> DataFrame:
    """Self-join stars on the same repository that are at most ``window_seconds`` apart.

    Each pair appears once, with the second star's columns suffixed with ``2``.
    """
    time_cols = named_exprs(
        slot=time_bucket("star_time", window_seconds),
        micros=to_microseconds("star_time"),
    )
    stars = stars.select("*", *time_cols)
    window_micros = window_seconds * 10**6
    if involving:
        left = stars.where(involving)
        slots = "slot - 1, slot, slot + 1"
        pair_filter = f"abs(micros2 - micros) <= {window_micros} AND (actor < actor2 OR NOT {involving}2)"
    else:
        left, slots = stars, "slot, slot + 1"
        pair_filter = f"micros2 - micros >= int(actor >= actor2) AND micros2 - micros <= {window_micros}"
    left = left.selectExpr("* EXCEPT (slot)", f"explode(array({slots})) AS slot")
    return salted_join(
        left, suffix_for_self_join(stars, "repo", "slot"), ["repo", "slot"]
    ).where(pair_filter)


def _compute_pair_metrics(star_pairs: DataFrame) -> DataFrame:
    return star_pairs.selectExpr(
        "least(actor, actor2) AS actor",
        "greatest(actor, actor2) AS actor2",
        "repo",
        "1L AS repos_in_step",
        f"abs({seconds_between('star_time', 'star_time2')}) AS gap",
        "least(star_time, star_time2) AS first_at",
    )


def _aggregate_by_pair(pair_metrics: DataFrame) -> DataFrame:
    agg_exprs = named_exprs(
        repos_in_step="sum(repos_in_step)", gap="sum(gap)", first_at="min(first_at)"
    )
    return pair_metrics.groupBy("actor", "actor2").agg(*agg_exprs)
