"""Cohort activity per repository, and member overlap between repositories.

Hyperactive members are excluded. Two repositories are *partners* if at least ``min_shared`` of the
remaining members interacted with both; the target is treated like any other repository.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, sorted_set, union_all
from starassay.functions.events import ORG_OR_DEFAULT
from starassay.operators.cohorts import Cohorts, drop_hyperactive
from starassay.toolkit.set_joins import suffix_for_self_join
from starassay.toolkit.skew import shuffle_join, explode_with_item_frequency

# Maps each facet that repositories are compared on to the name of its intersection column.
REPO_OVERLAPS = {
    "events": "events_overlap",
    "dates": "dates_overlap",
    "actors": "actor_overlap",
    "orgs": "org_overlap",
}
# A repository's actors can be a whole cohort, so they are rows of ``repo_members``, not an array.
_ARRAY_OVERLAPS = {
    facet: name for facet, name in REPO_OVERLAPS.items() if facet != "actors"
}
_REPO_KEY = ["target_repo", "repo"]
_MEMBER_REPOS_COLUMNS = ["target_repo", "actor", "repos"]
_IS_IN_REPO_LIST = "array_contains(repos, repo)"

# Timestamps per account and repository: first action, last action and first star, if any.
INTERACTION_TIME_AGGS = {
    "first_at": "min(created_at)",
    "last_at": "max(created_at)",
    "repo_star_time": "min(IF(is_star, created_at, NULL))",
}


def shared_repo_lists(cohorts: Cohorts, min_shared: int) -> DataFrame:
    """Return each member's counts, block and ``repos`` that have at least ``min_shared`` members.

    Most repositories have fewer members, so they cannot form a pair and are pruned. All lists in
    a cohort share one sort order: ascending repository frequency.
    """
    member_columns = [*cohorts.keys, "actor", "n", "n_repos"]
    members = drop_hyperactive(cohorts.members).selectExpr(
        *member_columns, "repos AS items"
    )
    frequent_item = f"IF(holders >= {min_shared}, struct(holders, item), NULL)"
    return (
        explode_with_item_frequency(members, cohorts.keys, "actor")
        .groupBy(*member_columns, "block", "blocks")
        .agg(*named_exprs(repos=f"sort_array(collect_list({frequent_item})).item"))
    )


def repo_activity(
    actions: DataFrame, cohorts: Cohorts, repo_lists: DataFrame | None = None
) -> DataFrame:
    """Aggregate cohort activity and its time range into one row per target and repository.

    If ``repo_lists`` (from ``shared_repo_lists``) is given, only its repositories are included.
    """
    interactions = (
        actions.where("repo IS NOT NULL")
        .groupBy("actor", "repo")
        .agg(
            *named_exprs(
                events="collect_set(event)",
                dates="collect_set(date)",
                orgs=f"collect_set({ORG_OR_DEFAULT})",
                **INTERACTION_TIME_AGGS,
                actions="count(*)",
            )
        )
    )
    members = drop_hyperactive(cohorts.members) if repo_lists is None else repo_lists
    joined = interactions.join(
        members.select(*_MEMBER_REPOS_COLUMNS).hint("merge"), "actor"
    )
    summary = (
        _explode_zipped(joined.where(_IS_IN_REPO_LIST).drop("repos"), *_ARRAY_OVERLAPS)
        .groupBy(*_REPO_KEY)
        .agg(
            *named_exprs(
                events=sorted_set("item.events"),
                min_activity="min(first_at)",
                max_activity="max(last_at)",
                star_time="min(IF(repo = target_repo, repo_star_time, NULL))",
                dates=sorted_set("item.dates"),
                n="sum(IF(is_first_item, actions, 0))",
                orgs=sorted_set("item.orgs"),
                n_actors="count_if(is_first_item)",
            )
        )
    )
    return summary.selectExpr(
        "* EXCEPT (n_actors)",
        "bigint(size(events)) AS n_events",
        "bigint(size(dates)) AS n_dates",
        "n_actors",
        "bigint(size(orgs)) AS n_orgs",
        "n / n_actors AS actions_per_actor",
    )


def aggregate_timed_interactions(actions: DataFrame) -> DataFrame:
    """Count actions as in ``Cohorts.touches``, adding the ``INTERACTION_TIME_AGGS`` timestamps."""
    repo_actions = actions.where("repo IS NOT NULL")
    return repo_actions.groupBy("actor", "repo").agg(
        *named_exprs(n="count(*)", **INTERACTION_TIME_AGGS)
    )


def repo_members(
    cohorts: Cohorts,
    min_shared: int,
    interactions: DataFrame | None = None,
    repo_lists: DataFrame | None = None,
) -> DataFrame:
    """Return one row per target, repository and member.

    ``in_overlap`` is true if the member also interacted with a partner repository. Every member
    interacted with the target, so a repository has partners if and only if it has ``min_shared``
    members, in which case the target is one of them. No pairs need to be generated.

    Pass ``aggregate_timed_interactions`` output as ``interactions`` to include timestamps, and
    ``shared_repo_lists`` output as ``repo_lists`` to avoid recomputing it.
    """
    interactions, time_columns = (
        (cohorts.touches, ())
        if interactions is None
        else (interactions, INTERACTION_TIME_AGGS)
    )
    repo_lists = (
        shared_repo_lists(cohorts, min_shared) if repo_lists is None else repo_lists
    )
    return interactions.join(
        repo_lists.select(*_MEMBER_REPOS_COLUMNS).hint("merge"), "actor"
    ).selectExpr(
        *_REPO_KEY,
        "actor",
        "n",
        f"{_IS_IN_REPO_LIST} AND size(repos) > 1 AS in_overlap",
        *time_columns,
    )


def shared_members(
    cohorts: Cohorts, min_shared: int, repo_lists: DataFrame | None = None
) -> DataFrame:
    """Return each unordered pair of partners with the count and list of their shared members.

    A self-pair counts the repository's own members. Pairs are generated within each member's list,
    whose length is bounded by the hyperactivity rule, and identical lists are deduplicated first.
    Spark prunes the member list column, ``actor_overlap``, unless a caller reads it.

    A cohort whose ``repo_lists`` (from ``shared_repo_lists``) fit in one block is aggregated within
    its partition. For larger cohorts, each list suffix (``tail``) is shuffled by its first
    repository, whose pairs are counted from those suffixes. Frequent repositories sort last, so
    their suffixes are short and mostly duplicates.
    """
    repo_lists = (
        shared_repo_lists(cohorts, min_shared) if repo_lists is None else repo_lists
    )
    block_keys = [*cohorts.keys, "block", "blocks"]
    num_partitions = int(
        repo_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    suffixes = (
        repo_lists.groupBy(*block_keys, "repos")
        .agg(
            *named_exprs(
                copies="count(*)",
                actors="collect_list(IF(size(repos) > 1, actor, NULL))",
            )
        )
        .selectExpr("*", "posexplode(repos) AS (place, repo)")
        .selectExpr(
            "* EXCEPT (repos, place)", "slice(repos, place + 1, size(repos)) AS tail"
        )
    )
    shuffled_suffixes = (
        suffixes.where("blocks > 1")
        .groupBy(*block_keys, "repo", "tail")
        .agg(
            *named_exprs(
                copies="sum(copies)", actors=_collect_actors_where("size(tail) > 1")
            )
        )
        .repartition(num_partitions, *cohorts.keys, "repo")
    )
    agg_exprs = named_exprs(
        shared_actors="sum(copies)",
        actor_overlap=f"sort_array({_collect_actors_where('repo <> repo2')})",
    )
    pairs = union_all(
        df.selectExpr(
            *cohorts.keys, "block", "repo", "copies", "actors", "explode(tail) repo2"
        )
        .groupBy(*group_keys, "repo", "repo2")
        .agg(*agg_exprs)
        for df, group_keys in [
            (suffixes.where("blocks = 1"), [*cohorts.keys, "block"]),
            (shuffled_suffixes, cohorts.keys),
        ]
    )
    return pairs.where(f"shared_actors >= {min_shared}").selectExpr(
        *cohorts.keys,
        "least(repo, repo2) AS repo",
        "greatest(repo, repo2) AS repo2",
        "shared_actors",
        "actor_overlap",
    )


def partner_statistics(
    pair_counts: DataFrame, keys: Sequence[str] = ("target_repo",)
) -> DataFrame:
    """Compute mean member overlap per repository with partners, as a count and share of members.

    ``pair_counts`` is ``shared_members`` output. Each ratio is a single division of exact integers,
    so threshold comparisons are deterministic regardless of row order.
    """
    endpoints = pair_counts.selectExpr(
        *keys,
        "shared_actors",
        "repo <> repo2 AS is_partner",
        "explode(array_distinct(array(repo, repo2))) AS repo",
    )
    return (
        endpoints.groupBy(*keys, "repo")
        .agg(
            *named_exprs(
                n_actors="max(shared_actors)",
                n_partners="count_if(is_partner)",
                total="sum(IF(is_partner, shared_actors, 0))",
            )
        )
        .where("n_partners > 0")
        .selectExpr(
            "* EXCEPT (total)",
            "try_divide(total, n_partners) AS n_actor_overlap",
            "try_divide(total, n_partners * n_actors) AS p_actor_overlap",
        )
    )


def repo_pairs(pair_counts: DataFrame, activity: DataFrame) -> DataFrame:
    """Return both directions of every pair of partners, with their set intersections.

    ``pair_counts`` is ``shared_members`` output, with or without member lists, and ``activity`` is
    materialized ``repo_activity`` output. Shares are relative to the sets of ``repo``, not
    ``repo2``. Each pair is joined to both sides' event types, dates and organisations, but never
    to their members.
    """
    repo_sets = activity.select(
        *_REPO_KEY,
        *named_exprs(
            sets=f"struct({', '.join(_ARRAY_OVERLAPS)})",
            sizes=f"struct({', '.join(f'n_{facet}' for facet in REPO_OVERLAPS)})",
        ),
    )
    pairs = (
        pair_counts.where("repo <> repo2")
        .transform(shuffle_join, repo_sets, _REPO_KEY)
        .transform(
            shuffle_join,
            suffix_for_self_join(repo_sets, "target_repo"),
            ["target_repo", "repo2"],
        )
    )
    intersections = {
        name: f"array_intersect(sets.{facet}, sets2.{facet})"
        for facet, name in _ARRAY_OVERLAPS.items()
    }
    return _symmetrize_pairs(pairs.select("*", *named_exprs(**intersections)))


def repo_clusters(pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the activity and mean partner overlap of each repository that has partners."""
    overlap_totals = (
        _explode_zipped(pairs, *_ARRAY_OVERLAPS.values())
        .groupBy(*_REPO_KEY)
        .agg(
            *named_exprs(
                n_partners="count_if(is_first_item)",
                shared_actors="sum(IF(is_first_item, n_actor_overlap, 0))",
                **{
                    f"shared_{f}": f"count(item.{name})"
                    for f, name in _ARRAY_OVERLAPS.items()
                },
                **{
                    name: sorted_set(f"item.{name}")
                    for name in _ARRAY_OVERLAPS.values()
                },
            )
        )
    )
    overlaps = REPO_OVERLAPS.items()
    return activity.join(overlap_totals, _REPO_KEY).selectExpr(
        *[column for column in activity.columns if column != "actions_per_actor"],
        "n_partners",
        *[f"shared_{facet} / n_partners AS n_{name}" for facet, name in overlaps],
        *[
            f"shared_{facet} / (n_partners * n_{facet}) AS p_{name}"
            for facet, name in overlaps
        ],
        *_ARRAY_OVERLAPS.values(),
        "actions_per_actor",
    )


def _collect_actors_where(condition: str) -> str:
    """Build a SQL aggregate concatenating the ``actors`` arrays of rows matching ``condition``."""
    return f"flatten(collect_list(IF({condition}, actors, NULL)))"


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, with the sizes and shares of its intersections."""
    overlap_columns = [name for name in REPO_OVERLAPS.values() if name in pairs.columns]
    return pairs.selectExpr(
        "target_repo",
        "stack(2, repo, repo2, sizes, repo2, repo, sizes2) AS (repo, repo2, sizes)",
        *overlap_columns,
        "shared_actors AS n_actor_overlap",
        *[f"bigint(size({name})) AS n_{name}" for name in _ARRAY_OVERLAPS.values()],
    ).selectExpr(
        *_REPO_KEY,
        "repo2",
        *overlap_columns,
        *[f"n_{name}" for name in REPO_OVERLAPS.values()],
        *[
            f"n_{name} / sizes.n_{facet} AS p_{name}"
            for facet, name in REPO_OVERLAPS.items()
        ],
    )


def _explode_zipped(df: DataFrame, *array_columns: str) -> DataFrame:
    """Zip and explode array columns, so a group's union is built without buffering every array.

    Every input row produces exactly one output row where ``is_first_item`` is true.
    """
    explode_expr = (
        f"posexplode_outer(arrays_zip({', '.join(array_columns)})) AS (place, item)"
    )
    return df.selectExpr(
        f"* EXCEPT ({', '.join(array_columns)})", explode_expr
    ).selectExpr("* EXCEPT (place)", "coalesce(place, 0) = 0 AS is_first_item")
