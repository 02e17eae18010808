"""Streaming activity and profile detectors. Event streams use the flattened event schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.functions.events import IS_NOT_BOT, IS_STAR, ORG_OR_DEFAULT
from starassay.operators.cohorts import extract_account_traits, starring_actors
from starassay.operators.profiles import (
    IS_CLEAR,
    IS_FLAGGED,
    enrich_stargazers,
    flag_profiles,
)
from starassay.plans.activity import ActivityClassification
from starassay.rules import (
    DEFAULT_ACTIVITY_RULES,
    DEFAULT_PROFILE_RULES,
    ActivityRules,
    ProfileRules,
)
from starassay.session import run_concurrently
from starassay.sources.stargazers import listed_stars
from starassay.streaming.change_log import make_aggregate_reducer, make_upsert_reducer
from starassay.streaming.runner import LiveTable, StreamJob
from starassay.toolkit.scratch import materialize

_DAILY_COUNTS = {
    "raw_stars": "count(matches_fake_heuristic)",
    "fake_stars": f"count_if({IS_FLAGGED})",
    "real_stars": f"count_if({IS_CLEAR})",
    "unmatched_stars": "count_if(matches_fake_heuristic IS NULL)",
}


def stream_activity_scores(
    events: DataFrame,
    targets: DataFrame,
    job: StreamJob,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
) -> LiveTable:
    """Maintain each target's activity score in ``scores``.

    Any account may star a target later, and any repository may become a target. ``traits``
    therefore stores every account's counts per date, repository and organisation, and ``cohorts``
    stores every cohort; raw events are never stored or reread. One event can change the labels of
    its account's entire cohort, so each batch rescores the targets starred by its accounts, plus
    any unscored targets.

    ``stars`` is a copy of the cohorts keyed by account, so every lookup uses a table's key and
    small batches read little data regardless of history size.
    """
    first_star_reducer = make_aggregate_reducer(
        ["target_repo", "actor"], star_time="min(star_time)"
    )
    traits = job.log(
        "traits",
        make_aggregate_reducer(["actor", "facet", "value"], n="sum(n)"),
        key="actor",
    )
    cohorts = job.log("cohorts", first_star_reducer, key="target_repo")
    stars = job.log("stars", first_star_reducer, key="actor")
    scores = job.log("scores", make_upsert_reducer(["target_repo"]))
    target_repos = targets.select("target_repo")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        members = starring_actors(batch_df).drop("star_events")
        run_concurrently(
            job.spark,
            lambda: traits.append(extract_account_traits(batch_df), batch_id),
            lambda: cohorts.append(members, batch_id),
            lambda: stars.append(members, batch_id),
        )
        targets_to_score = target_repos
        if scores.exists():
            scored = scores.changes().where(f"batch < {batch_id}")
            starred = stars.changes_of(batch_df).select("target_repo").distinct()
            affected = target_repos.join(starred, "target_repo", "left_semi")
            unscored = target_repos.join(scored, "target_repo", "left_anti")
            targets_to_score = materialize(affected.union(unscored).distinct())
        cohort = materialize(cohorts.fold(cohorts.changes_of(targets_to_score)))
        scores.append(
            ActivityClassification(
                cohort, traits.rows_of(cohort), targets_to_score, rules
            ).scores,
            batch_id,
        )

    non_bot_events = events.where(IS_NOT_BOT).select(
        "actor", "type", "repo", "org", "created_at"
    )
    return LiveTable(job.start(non_bot_events, process_batch), scores)


def stream_low_activity_suspects(
    events: DataFrame,
    job: StreamJob,
    max_actions: int = DEFAULT_ACTIVITY_RULES.low_actions,
) -> LiveTable:
    """Maintain ``suspects``: accounts with little activity beyond starring one repository.

    ``min = max`` checks for a single distinct date, repository or organisation, which keeps the
    state per account a fixed size. Once an account exceeds the activity limits, it is deleted by
    a tombstone row with a null ``star_time``.
    """
    suspects = job.log(
        "suspects", make_upsert_reducer(["actor"], where="star_time IS NOT NULL")
    )
    single_value_checks = [
        f"min({x}) = max({x})" for x in ("to_date(created_at)", "repo", ORG_OR_DEFAULT)
    ]
    accounts = (
        events.where(IS_NOT_BOT)
        .groupBy("actor")
        .agg(
            *named_exprs(
                is_narrow=" AND ".join(single_value_checks),
                star_time=f"min(IF({IS_STAR} AND repo IS NOT NULL, created_at, NULL))",
                repo="min(repo)",
                n="count(*)",
            )
        )
    )
    star_time_if_suspect = (
        f"IF(is_narrow AND n <= {max_actions}, star_time, NULL) AS star_time"
    )
    stargazers = accounts.where("star_time IS NOT NULL")
    changes = stargazers.selectExpr("actor", "repo", star_time_if_suspect, "n")
    return LiveTable(job.start(changes, suspects.append, mode="update"), suspects)


def stream_star_history(
    records: DataFrame,
    profiles: DataFrame,
    targets: DataFrame,
    job: StreamJob,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> LiveTable:
    """Classify incoming stars, update ``daily_stars`` and append fake stars to ``alerts``."""
    daily_keys = ["target_repo", "date"]
    daily_stars = job.log(
        "daily_stars",
        make_aggregate_reducer(daily_keys, **{n: f"sum({n})" for n in _DAILY_COUNTS}),
    )
    alerts = job.log("alerts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched = enrich_stargazers(
            listed_stars(batch_df, targets), profiles, how="left"
        )
        classified = materialize(
            flag_profiles(enriched, rules).selectExpr(
                "target_repo",
                "username",
                "starred_at AS date",
                "nvl2(user_url, matches_fake_heuristic, NULL) AS matches_fake_heuristic",
            )
        )
        alerts.append(
            classified.where(IS_FLAGGED).select(*daily_keys, "username"), batch_id
        )
        daily_stars.append(
            classified.groupBy(*daily_keys).agg(*named_exprs(**_DAILY_COUNTS)), batch_id
        )

    return LiveTable(job.start(records, process_batch), daily_stars)
