"""Cohorts: the accounts that starred each target, and their other activity.

``events`` are flat events (see ``sources.archive.flatten_events``) and ``targets`` has a unique
``target_repo`` column. An account's activity is aggregated once, however many targets it
starred. ``scope`` lists extra grouping columns, such as a month; each group is scored separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.functions.events import IS_NOT_BOT, IS_STAR, ORG_OR_DEFAULT
from starassay.functions.json_text import with_json_object
from starassay.settings import PARSE_TASKS
from starassay.sources.schemas import PAYLOAD_AS_JSON
from starassay.toolkit.scratch import materialize, materialize_bucketed
from starassay.toolkit.skew import (
    enable_bloom_filters,
    top_n_per_group,
    can_broadcast,
    lookup_join,
    salted_join,
)

_ACTION_COLUMNS = [
    "actor",
    "event",
    "date",
    "created_at",
    "avatar_url",
    "repo",
    "org",
    "is_star",
]

# Maps each account facet to the SQL expression that extracts its value from an action.
_TRAIT_VALUES = {
    "events": "event",
    "dates": "string(to_date(created_at))",
    "repos": "repo",
    "orgs": ORG_OR_DEFAULT,
}
_IS_REPO_TRAIT = "facet = 'repos' AND value IS NOT NULL"

# The constant payload that the host writes for every star event.
_STAR_ACTION = '"started"'
_STAR_PAYLOAD = f'{{"action":{_STAR_ACTION}}}'


@dataclass(frozen=True)
class Cohorts:
    """The inputs to labelling, materialized once.

    Attributes:
        members: One row per cohort and account with ``star_time``, the counts ``n``, ``n_repos``,
            ``n_dates`` and ``n_orgs``, and the sorted ``repos``, null for a hyperactive account.
        touches: One row per account and repository, with the action count ``n``.
        keys: The columns that identify a cohort.
        account: The columns that identify an account.
    """

    members: DataFrame
    touches: DataFrame
    keys: tuple[str, ...]
    account: tuple[str, ...]


def star_events(events: DataFrame) -> DataFrame:
    """Filter to non-bot star events with a non-null repository."""
    return events.where(f"{IS_STAR} AND {IS_NOT_BOT} AND repo IS NOT NULL")


def get_first_stars(events: DataFrame) -> DataFrame:
    """Return the earliest star per account and repository as ``(actor, repo, star_time)``."""
    return (
        star_events(events)
        .groupBy("actor", "repo")
        .agg(*named_exprs(star_time="min(created_at)"))
    )


def starring_actors(
    events: DataFrame, targets: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the cohort of every target or, without ``targets``, of every starred repository."""
    stars = star_events(events).selectExpr(
        *scope, "repo AS target_repo", "actor", "created_at"
    )
    if targets is not None:
        stars = lookup_join(stars, targets, ["target_repo"], "left_semi")
    return stars.groupBy(*scope, "target_repo", "actor").agg(
        *named_exprs(star_time="min(created_at)", star_events="count(*)")
    )


def filter_cohort_events(
    events: DataFrame,
    cohort: DataFrame,
    scope: Sequence[str] = (),
    shuffled: bool = False,
) -> DataFrame:
    """Filter to events by any cohort member, on any repository, before or after the star.

    ``shuffled`` forces a sort-merge join, partitioning by account for ``materialize_bucketed``.
    """
    non_bot_events = events.where(IS_NOT_BOT)
    account_keys = [*scope, "actor"]
    if shuffled:
        return non_bot_events.join(cohort.hint("merge"), account_keys, "left_semi")
    return lookup_join(non_bot_events, cohort, account_keys, "left_semi")


def stored_by_account(
    events: DataFrame, cohort: DataFrame | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Materialize non-bot events bucketed by account, limited to a materialized cohort if given."""
    account_keys = [*scope, "actor"]
    if cohort is None:
        return materialize_bucketed(events.where(IS_NOT_BOT), account_keys)
    shuffled = not can_broadcast(cohort.select(*account_keys))
    return materialize_bucketed(
        filter_cohort_events(events, cohort, scope, shuffled), account_keys, shuffled
    )


def targets_starred_by(
    events: DataFrame, actors: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the targets starred by any of ``actors``; only these depend on their activity."""
    accounts = actors.select("actor").distinct()
    stars = lookup_join(star_events(events), accounts, ["actor"], "left_semi")
    starred = stars.selectExpr("repo AS target_repo").distinct()
    return starred.join(targets, "target_repo", "left_semi")


def normalize_actions(events: DataFrame) -> DataFrame:
    """Add ``date``, ``is_star`` and ``event`` (the type followed by its action's JSON text)."""
    # Most payloads skip parsing: star payloads, and those that cannot contain the key even escaped.
    may_have_action = r"(contains(payload, 'action') OR contains(payload, r'\u00'))"
    payload_to_parse = (
        f"IF(payload <> '{_STAR_PAYLOAD}' AND {may_have_action}, payload, NULL)"
    )
    action = f"IF(payload = '{_STAR_PAYLOAD}', '{_STAR_ACTION}', coalesce(_payload.action, ''))"
    return with_json_object(
        events, payload_to_parse, PAYLOAD_AS_JSON, "_payload"
    ).selectExpr(
        "* EXCEPT (_payload)",
        f"concat(type, {action}) AS event",
        "to_date(created_at) AS date",
        f"{IS_STAR} AS is_star",
    )


def materialize_member_actions(
    events: DataFrame, cohort: DataFrame, with_payloads: bool = False
) -> DataFrame:
    """Materialize a materialized cohort's normalized actions with one scan and one parse per event.

    Events are filtered to cohort members before parsing, unless that would shuffle unneeded
    payloads. A cohort too large to broadcast is applied to the scan as a Bloom filter.
    The actions are bucketed by account, so aggregating them needs no further shuffle.
    """
    spark = events.sparkSession
    members = cohort.where(IS_NOT_BOT).select("actor")
    columns = [*_ACTION_COLUMNS, "payload"] if with_payloads else _ACTION_COLUMNS
    if can_broadcast(members):
        member_events = filter_cohort_events(events, members)
        num_partitions = PARSE_TASKS.of(spark)
        actions = normalize_actions(
            member_events.repartition(num_partitions)
            if num_partitions
            else member_events
        )[columns]
        return materialize_bucketed(actions, ["actor"])
    if with_payloads:
        actions = normalize_actions(
            filter_cohort_events(events, members, shuffled=True)
        )[columns]
    else:
        projected = normalize_actions(events.where(IS_NOT_BOT))[columns]
        actions = filter_cohort_events(projected, members, shuffled=True)
    with enable_bloom_filters(spark, cohort.count()):
        return materialize_bucketed(actions, ["actor"], shuffled=True)


def cohort_actions(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return each normalized event once for every target that its account starred."""
    return expand_actions_per_target(
        materialize_member_actions(events, cohort, with_payloads=True), cohort
    )


def expand_actions_per_target(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Join ``materialize_member_actions`` output, with payloads, to each account's targets.

    Skewed accounts, with many events and many targets, are salted to spread the join fan-out
    across tasks. The payloads of all other accounts stay in their buckets and are not shuffled.
    """
    members = cohort.select("target_repo", "actor")
    return salted_join(members, actions, ["actor"], bucketed=True).selectExpr(
        "target_repo",
        "actor",
        "event",
        "date",
        "created_at",
        "avatar_url",
        "repo",
        "org",
        "payload",
        "repo <=> target_repo AS is_target_repo",
        "is_star",
    )


def extract_account_traits(
    actions: DataFrame,
    facets: Sequence[str] = ("dates", "repos", "orgs"),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Unpivot facets into ``(actor, facet, value, n)`` rows, so no task collects a whole set."""
    stack_args = ", ".join(f"'{facet}', {_TRAIT_VALUES[facet]}" for facet in facets)
    return (
        actions.selectExpr(
            *scope, "actor", f"stack({len(facets)}, {stack_args}) AS (facet, value)"
        )
        .groupBy(*scope, "actor", "facet", "value")
        .agg(*named_exprs(n="count(*)"))
    )


def collect_facet_values(facet: str) -> str:
    """Build SQL that collects one facet's sorted values from distinct ``(facet, value)`` rows."""
    value = "date(value)" if facet == "dates" else "value"
    return f"sort_array(collect_list(IF(facet = '{facet}', {value}, NULL)))"


def count_account_activity(traits: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count each account's actions and its distinct repositories, dates and organisations."""
    return traits.groupBy(*scope, "actor").agg(
        *named_exprs(
            n_repos=f"count_if({_IS_REPO_TRAIT})",
            n_dates="count_if(facet = 'dates')",
            n_orgs="count_if(facet = 'orgs')",
            n="sum(IF(facet = 'dates', n, 0))",
        )
    )


def summarise_cohorts(
    cohort: DataFrame, traits: DataFrame, max_repos: int, scope: Sequence[str] = ()
) -> Cohorts:
    """Aggregate the members' ``extract_account_traits`` output into the inputs to labelling.

    ``traits`` is read several times, so it should come from a table bucketed by account.
    """
    account_keys = (*scope, "actor")
    interactions = traits.where(_IS_REPO_TRAIT).selectExpr(
        *account_keys, "value AS repo", "n"
    )
    # The limit only truncates the lists of hyperactive accounts, which are set to null below.
    repo_lists = (
        top_n_per_group(interactions, account_keys, ["repo"], max_repos)
        .groupBy(*account_keys)
        .agg(*named_exprs(repos="sort_array(collect_list(repo))"))
    )
    accounts = (
        count_account_activity(traits, scope)
        .join(repo_lists.hint("merge"), list(account_keys), "left")
        .selectExpr(
            "* EXCEPT (repos)", f"IF(n_repos <= {max_repos}, repos, NULL) AS repos"
        )
    )
    members = materialize(cohort.join(accounts.hint("merge"), list(account_keys)))
    return Cohorts(members, interactions, (*scope, "target_repo"), account_keys)


def drop_hyperactive(members: DataFrame) -> DataFrame:
    """Filter to the members that are included in the repository comparison."""
    return members.where("repos IS NOT NULL")


def keep_hyperactive(members: DataFrame) -> DataFrame:
    """Filter to members with too many repositories to be included in the repository comparison."""
    return members.where("repos IS NULL")


def hyperactive_actors(cohorts: Cohorts) -> DataFrame:
    """Return the hyperactive members, each with its share of the cohort's total actions."""
    totals = cohorts.members.groupBy(*cohorts.keys).agg(
        *named_exprs(cohort_actions="sum(n)")
    )
    return lookup_join(
        keep_hyperactive(cohorts.members), totals, cohorts.keys
    ).selectExpr(
        *cohorts.keys, "actor", "n_repos", "n", "n / cohort_actions AS share_of_actions"
    )
