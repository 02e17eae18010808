"""Resolve renamed accounts and repositories, which a name-based detector treats as distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join

_ENTITY_KEY = ["kind", "entity_id"]


def identity_renames(events: DataFrame) -> DataFrame:
    """Return the name history of each renamed account or repository, with its current name."""
    name_history = materialize(
        _aggregate_name_history(events).where("name IS NOT NULL")
    )
    return lookup_join(name_history, _get_latest_names(name_history), _ENTITY_KEY)


def with_current_names(events: DataFrame, history: DataFrame) -> DataFrame:
    """Replace each event's login and repository name with the latest for that id in ``history``.

    ``history`` must include ``events``. A name is unchanged if its id is null or has no known name.
    """
    latest_names = materialize(_get_latest_names(_aggregate_name_history(history)))
    for kind in ("actor", "repo"):
        name_lookup = latest_names.where(f"kind = '{kind}'").selectExpr(
            f"entity_id AS {kind}_id", "current_name"
        )
        events = lookup_join(events, name_lookup, [f"{kind}_id"], "left").selectExpr(
            f"* EXCEPT ({kind}, current_name)",
            f"coalesce(current_name, {kind}) AS {kind}",
        )
    return events


def _aggregate_name_history(events: DataFrame) -> DataFrame:
    unpivoted = events.selectExpr(
        "stack(2, 'actor', actor_id, actor, 'repo', repo_id, repo) AS (kind, entity_id, name)",
        "created_at",
    )
    return (
        unpivoted.where("entity_id IS NOT NULL")
        .groupBy(*_ENTITY_KEY, "name")
        .agg(
            *named_exprs(
                first_seen="min(created_at)", last_seen="max(created_at)", n="count(*)"
            )
        )
    )


def _get_latest_names(name_history: DataFrame) -> DataFrame:
    """Return the latest name only for ids with multiple names, keeping the lookup table small."""
    latest = "max(IF(name IS NULL, NULL, struct(last_seen, name))).name"
    return (
        name_history.groupBy(*_ENTITY_KEY)
        .agg(*named_exprs(spellings="count(*)", current_name=latest))
        .where("spellings > 1")
        .drop("spellings")
    )
