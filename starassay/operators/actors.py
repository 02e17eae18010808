"""Summarize each cohort member's activity and measure its similarity to the other members'."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, sorted_set, union_all
from starassay.functions.events import ORG_OR_DEFAULT
from starassay.operators.cohorts import extract_account_traits, collect_facet_values
from starassay.toolkit.scratch import (
    materialize,
    materialize_bucketed,
    materialize_if_nonempty,
)
from starassay.toolkit.set_joins import suffix_for_self_join
from starassay.toolkit.skew import (
    lookup_join,
    salted_join,
    shuffle_join,
    explode_with_item_frequency,
)

# Maps each set column used to compare members to the name of its intersection column.
ACTOR_OVERLAPS = {
    "events": "events_overlap",
    "dates": "dates_overlap",
    "repos": "repo_overlap",
    "orgs": "org_overlap",
}
_MEMBER_KEY = ["target_repo", "actor"]
# Above this count, an account's traits are pruned in cohorts where it has more than all others combined.
_MAX_COPIED_TRAITS = 1_000
# For counting, each trait is encoded as one string: its facet's first letter followed by its value.
_TRAIT_AS_ITEM = "concat(left(facet, 1), value)"
_FACET_OF_ITEM = (
    f"decode(left(item, 1), {', '.join(f"'{f[0]}', '{f}'" for f in ACTOR_OVERLAPS)})"
)
_ITEMS_OF_ACTIVITY = ", ".join(
    f"transform(own.{facet}, value -> concat('{facet[0]}', string(value)))"
    for facet in ACTOR_OVERLAPS
)


def actor_activity(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return one row per target and member with its distinct events, dates, avatars, repos and orgs."""
    accounts = actions.groupBy("actor").agg(
        *named_exprs(
            events=sorted_set("event"),
            min_activity="min(created_at)",
            max_activity="max(created_at)",
            dates=sorted_set("date"),
            n="count(*)",
            actor_avatars=sorted_set("avatar_url"),
            repos=sorted_set("repo"),
            orgs=sorted_set(ORG_OR_DEFAULT),
        )
    )
    return cohort.join(accounts.hint("merge"), "actor").selectExpr(
        *_MEMBER_KEY,
        "events",
        "min_activity",
        "max_activity",
        "star_time",
        "dates",
        "n",
        "actor_avatars",
        "repos",
        "orgs",
        *[f"bigint(size({facet})) AS n_{facet}" for facet in ACTOR_OVERLAPS],
        "n / size(repos) AS actions_per_repo",
    )


def actor_pairs(activity: DataFrame) -> DataFrame:
    """Compute the set intersections for every ordered pair of members in a cohort.

    The result has N * (N - 1) rows for N members, so it is meant for drill-down on cohorts selected
    by an analyst; no label or score depends on it.
    """
    members = materialize(activity.select(*_MEMBER_KEY, *ACTOR_OVERLAPS))
    overlaps = ACTOR_OVERLAPS.items()
    intersections = {
        name: f"array_intersect({facet}, {facet}2)" for facet, name in overlaps
    }
    return (
        salted_join(
            members, suffix_for_self_join(members, "target_repo"), ["target_repo"]
        )
        .where("actor <> actor2")
        .select("*", *named_exprs(**intersections))
        .selectExpr(
            *_MEMBER_KEY,
            "actor2",
            *intersections,
            *[f"bigint(size({name})) AS n_{name}" for name in intersections],
            *[f"size({name}) / size({facet}) AS p_{name}" for facet, name in overlaps],
        )
    )


def actor_similarity(
    actions: DataFrame, cohort: DataFrame, verdicts: DataFrame | None = None
) -> DataFrame:
    """Compute each member's mean overlap with the rest of its cohort, without a pairwise join.

    A value shared with ``k`` other members adds one to ``k`` of the member's intersections, so the
    mean intersection size is the sum of those ``k`` divided by the number of other members.
    A single-member cohort has null means and empty overlaps.

    If ``verdicts`` (one row per member) is given, the output has the ``actor_activity`` columns,
    then the similarity columns, then the verdict columns. The activity arrays are then compared
    directly, so all three share one shuffle and no wide rows are joined.
    """
    accounts = _materialize_trait_sets(actions)
    regular_members, pruned_dfs = _split_skewed_members(accounts, cohort)
    if verdicts is None:
        full_sets = regular_members.join(accounts.hint("merge"), "actor")
        item_sets = union_all(
            df.select(*_MEMBER_KEY, "items", "own") for df in (full_sets, *pruned_dfs)
        )
        items_expr, passthrough_cols, extra_rows = "items", ["own"], None
        leading_cols, trailing_cols = [], []
    else:
        verdict_cols = [
            column for column in verdicts.columns if column not in _MEMBER_KEY
        ]
        full_sets, *skewed_activity_dfs = (
            _pack_into_struct(
                actor_activity(actions, members).drop(*verdict_cols), "own"
            )
            for members in (regular_members, *[df[cohort.columns] for df in pruned_dfs])
        )
        full_sets = full_sets.selectExpr("*", "CAST(NULL AS array<string>) AS items")
        item_sets = union_all(
            [full_sets, *[df.select(*_MEMBER_KEY, "items") for df in pruned_dfs]]
        )
        items_expr, passthrough_cols = (
            f"coalesce(items, concat({_ITEMS_OF_ACTIVITY}))",
            ["own", "verdict"],
        )
        extra_rows = union_all(
            [_pack_into_struct(verdicts, "verdict"), *skewed_activity_dfs]
        )
        leading_cols = ["own.*"]
        trailing_cols = ["verdict.*"]
    # Give every member an empty-string sentinel item, whose frequency equals the cohort size.
    items_expr = f"array_prepend({items_expr}, '')"
    exploded = explode_with_item_frequency(
        item_sets, ["target_repo"], "actor", items_expr, passthrough_cols, extra_rows
    )
    totals = {
        f"shared_{f}": f"sum(IF(facet = '{f}', holders - 1, 0))" for f in ACTOR_OVERLAPS
    }
    overlaps = ACTOR_OVERLAPS.items()
    unions = {overlap: collect_facet_values(facet) for facet, overlap in overlaps}
    structs = {name: f"get(collect_list({name}), 0)" for name in passthrough_cols}
    return (
        exploded.where("holders > 1 OR coalesce(item, '') = ''")
        .selectExpr("*", f"{_FACET_OF_ITEM} AS facet", "substring(item, 2) AS value")
        .groupBy(*_MEMBER_KEY, "block")
        .agg(
            *named_exprs(
                others="max(IF(item = '', holders, 0)) - 1",
                **totals,
                **unions,
                **structs,
            )
        )
        .selectExpr(
            *_MEMBER_KEY,
            *leading_cols,
            *[
                f"try_divide(shared_{facet}, others) AS n_{name}"
                for facet, name in overlaps
            ],
            *[
                f"try_divide(shared_{f}, others * own.n_{f}) AS p_{name}"
                for f, name in overlaps
            ],
            *unions,
            *trailing_cols,
        )
    )


def _pack_into_struct(members: DataFrame, name: str) -> DataFrame:
    """Pack all columns except the member key into one struct column."""
    return members.selectExpr(
        *_MEMBER_KEY, f"struct(* EXCEPT ({', '.join(_MEMBER_KEY)})) AS {name}"
    )


def _materialize_trait_sets(actions: DataFrame) -> DataFrame:
    """Materialize each account's trait set as ``items``, with per-facet counts in ``own``."""
    traits = extract_account_traits(actions, list(ACTOR_OVERLAPS)).where(
        "value IS NOT NULL"
    )
    facet_counts = ", ".join(
        f"count_if(facet = '{facet}') AS n_{facet}" for facet in ACTOR_OVERLAPS
    )
    agg_exprs = named_exprs(
        items=f"collect_list({_TRAIT_AS_ITEM})",
        n_traits="count(*)",
        own=f"struct({facet_counts})",
    )
    return materialize_bucketed(
        traits.groupBy("actor").agg(*agg_exprs), ["actor"], shuffled=True
    )


def _split_skewed_members(
    accounts: DataFrame, members: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Split members into regular ones and any skewed ones that dominate their cohort's trait count.

    Skewed members keep only the ``items`` shared with the rest of the cohort. This bounds the cost
    of a crawler that stars every target by the size of the cohorts it belongs to.
    """
    skewed_cohorts = materialize_if_nonempty(
        members.join(accounts.hint("merge"), "actor")
        .groupBy("target_repo")
        .agg(
            *named_exprs(
                widest="max_by(actor, n_traits)",
                most="max(n_traits)",
                total="sum(n_traits)",
            )
        )
        .where(f"most > greatest(total - most, {_MAX_COPIED_TRAITS})")
        .select("target_repo", "widest")
    )
    if skewed_cohorts is None:
        return members, []
    joined = lookup_join(members, skewed_cohorts, ["target_repo"], "left")
    regular = joined.where("NOT actor <=> widest")
    skewed = joined.where("actor = widest")
    peer_items = (
        joined.where("actor <> widest")
        .join(accounts.hint("merge"), "actor")
        .selectExpr("target_repo", "widest AS actor", "explode(items) AS item")
    )
    skewed_items = accounts.join(skewed, "actor", "left_semi").selectExpr(
        "actor", "explode(items) AS item"
    )
    passthrough_aggs = {
        column: f"max({column})"
        for column in members.columns
        if column not in _MEMBER_KEY
    }
    pruned = (
        union_all(
            [
                skewed,
                shuffle_join(
                    peer_items.distinct(), skewed_items, ["actor", "item"], "left_semi"
                ),
            ]
        )
        .groupBy(*_MEMBER_KEY)
        .agg(*named_exprs(items="collect_list(item)", **passthrough_aggs))
        .join(accounts.drop("items").hint("merge"), "actor")
    )
    return regular.drop("widest"), [materialize(pruned)]
