"""Analyze suspected accounts across targets. ``labels`` are the activity detector's actor labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, percent
from starassay.operators.labels import IS_SUSPECTED
from starassay.toolkit.scratch import materialize
from starassay.toolkit.set_joins import (
    suffix_for_self_join,
    select_costliest_items,
    find_shared_items,
)
from starassay.toolkit.skew import lookup_join, salted_join, with_group_aggregates


def adjusted_star_ranking(scores: DataFrame) -> DataFrame:
    """Rank targets by raw and real star counts, handling ties like SQL ``RANK``.

    Only distinct star counts are sorted; for S total stars there are at most sqrt(2 * S) + 1.
    """
    unpivot_expr = "stack(2, 'raw', total_users_starring_repo, 'real', real_stars) AS (measure, stars)"
    star_counts = materialize(scores.selectExpr("target_repo", unpivot_expr))
    cumulative_count = "sum(count) OVER (PARTITION BY measure ORDER BY stars DESC)"
    histogram = star_counts.groupBy("measure", "stars").count()
    ranks = histogram.selectExpr(
        "measure", "stars", f"{cumulative_count} - count + 1 AS rank"
    )
    pivot_aggs = {
        f"{measure}_{column}": f"max({column}) FILTER (WHERE measure = '{measure}')"
        for column in ("stars", "rank")
        for measure in ("raw", "real")
    }
    return (
        lookup_join(star_counts, ranks, ["measure", "stars"])
        .groupBy("target_repo")
        .agg(*named_exprs(**pivot_aggs))
        .selectExpr("*", "real_rank - raw_rank AS places_lost")
    )


def owner_score_rollup(labels: DataFrame) -> DataFrame:
    """Roll up star and suspect counts by owner and month; ``*`` marks a rolled-up dimension."""
    stars = labels.select(
        "*",
        *named_exprs(
            owner="substring_index(target_repo, '/', 1)",
            month="left(string(to_date(star_time)), 7)",
        ),
    )
    level_expr = "CASE grouping_id() WHEN 0 THEN 'owner_month' WHEN 1 THEN 'owner' ELSE 'all' END"
    totals = stars.rollup("owner", "month").agg(
        *named_exprs(
            level=level_expr,
            n_targets="count(DISTINCT target_repo)",
            stars="count(*)",
            suspected_stars=f"count_if({IS_SUSPECTED})",
            suspected_accounts=f"count(DISTINCT IF({IS_SUSPECTED}, actor, NULL))",
        )
    )
    return totals.selectExpr(
        "level",
        "coalesce(owner, '*') AS owner",
        "coalesce(month, '*') AS month",
        "* EXCEPT (level, owner, month)",
        f"{percent('suspected_stars', 'stars')} AS p_fake",
    )


def repeat_offenders(labels: DataFrame, min_targets: int = 2) -> DataFrame:
    """Return accounts suspected on at least ``min_targets`` targets, with targets and star times."""
    suspected_filter = f"FILTER (WHERE {IS_SUSPECTED})"
    accounts = labels.groupBy("actor").agg(
        *named_exprs(
            targets_starred="count(*)",
            targets_suspected=f"count_if({IS_SUSPECTED})",
            suspected_targets=f"sort_array(collect_list(target_repo) {suspected_filter})",
            first_star=f"min(star_time) {suspected_filter}",
            last_star=f"max(star_time) {suspected_filter}",
        )
    )
    return accounts.where(f"targets_suspected >= {min_targets}")


def candidate_targets(
    labels: DataFrame, stars: DataFrame, targets: DataFrame, min_suspects: int = 3
) -> DataFrame:
    """Find non-target repositories starred by suspects. ``stars`` comes from ``get_first_stars``."""
    suspects = (
        labels.where(IS_SUSPECTED).selectExpr("actor", "true AS is_suspect").distinct()
    )
    return (
        lookup_join(stars, suspects, ["actor"], "left")
        .groupBy("repo")
        .agg(
            *named_exprs(stargazers="count(*)", suspect_stargazers="count(is_suspect)")
        )
        .where(f"suspect_stargazers >= {min_suspects}")
        .transform(
            lookup_join,
            targets.selectExpr("target_repo AS repo"),
            ["repo"],
            "left_anti",
        )
        .selectExpr("*", f"{percent('suspect_stargazers', 'stargazers')} AS p_suspect")
    )


def shared_suspect_targets(labels: DataFrame, min_shared: int = 2) -> DataFrame:
    """Find pairs of targets with at least ``min_shared`` suspects in common.

    Prefix filtering drops each target's most frequent suspects, so one hot account alone generates
    no candidate pairs. Exact overlaps are then computed from each pair's smaller cohort.
    """
    members = materialize(
        labels.selectExpr("target_repo", "actor", f"{IS_SUSPECTED} AS suspect")
    )
    with_sizes = with_group_aggregates(
        members, ["target_repo"], size="count(*)", total="count_if(suspect)"
    )
    suspects = materialize(with_sizes.where("suspect").drop("suspect"))
    frequencies = suspects.groupBy("actor").agg(*named_exprs(cost="count(*)"))
    hot_suspects = select_costliest_items(
        suspects, frequencies, "target_repo", "actor", min_shared - 1
    )
    prefixes = materialize(
        suspects.join(hot_suspects, ["target_repo", "actor"], "left_anti")
    )
    candidate_pairs = (
        salted_join(prefixes, suffix_for_self_join(prefixes, "actor"), ["actor"])
        .where("size < size2 OR (size = size2 AND target_repo < target_repo2)")
        .selectExpr("target_repo", "target_repo2", "total + total2 AS suspects")
        .distinct()
    )
    return (
        find_shared_items(candidate_pairs, members, "target_repo", "actor")
        .groupBy(*candidate_pairs.columns)
        .agg(
            *named_exprs(
                shared_suspects="count_if(suspect AND suspect2)",
                shared_members="count(*)",
            )
        )
        .where(f"shared_suspects >= {min_shared}")
        .selectExpr(
            "least(target_repo, target_repo2) AS target_repo",
            "greatest(target_repo, target_repo2) AS target_repo2",
            "shared_suspects",
            "shared_members",
            "shared_suspects / (suspects - shared_suspects) AS suspect_jaccard",
        )
    )
