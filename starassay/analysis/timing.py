"""Temporal analysis of stars: bursts, sessions, dormancy and engagement.

Events are pre-aggregated by day or time bucket, so window partition size is bounded by the time
range even for very active accounts or repositories. ``stars`` comes from ``get_first_stars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.functions.events import IS_CONTRIBUTION, IS_FORK, IS_STAR
from starassay.functions.times import SECONDS_PER_DAY, time_bucket, within_seconds
from starassay.operators.cohorts import stored_by_account
from starassay.toolkit.scratch import (
    enable_bucketed_joins,
    materialize,
    materialize_bucketed,
)
from starassay.toolkit.skew import top_n_per_group, lookup_join


def star_bursts(
    stars: DataFrame, baseline_days: int = 28, min_stars: int = 5, factor: int = 5
) -> DataFrame:
    """Find runs of days when a repository's stars exceed ``factor`` times its trailing daily mean."""
    repo_window = "PARTITION BY repo ORDER BY day_number"
    baseline_window = (
        f"{repo_window} RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    )
    burst_days = (
        stars.groupBy("repo", *named_exprs(day_number="unix_date(to_date(star_time))"))
        .count()
        .selectExpr("*", f"coalesce(sum(count) OVER ({baseline_window}), 0) AS earlier")
        .where(f"count >= {min_stars} AND count * {baseline_days} > {factor} * earlier")
    )
    return (
        burst_days.selectExpr(
            "*", f"day_number - row_number() OVER ({repo_window}) AS run"
        )
        .groupBy("repo", "run")
        .agg(
            *named_exprs(
                start_date="date_from_unix_date(min(day_number))",
                end_date="date_from_unix_date(max(day_number))",
                stars="sum(count)",
                peak_stars="max(count)",
                baseline=f"min_by(earlier, day_number) / {baseline_days}",
            )
        )
        .drop("run")
    )


def star_sprees(
    star_events: DataFrame, gap_seconds: int = 600, min_repos: int = 4
) -> DataFrame:
    """Find sessions in which an account starred at least ``min_repos`` distinct repositories."""
    return sessionize_stars(star_events, gap_seconds, min_repos).where(
        f"n_repos >= {min_repos}"
    )


def sessionize_stars(
    star_events: DataFrame, gap_seconds: int, min_stars: int = 1, **aggregates: str
) -> DataFrame:
    """Return per-account sessions of at least ``min_stars`` stars, with any extra ``aggregates``.

    Time buckets are ``gap_seconds`` wide, so session boundaries can only fall between buckets.
    """
    bucket_keys = ["actor", "slot"]
    stars = star_events.select(
        "*", *named_exprs(slot=time_bucket("created_at", gap_seconds))
    )
    actor_window = "PARTITION BY actor ORDER BY slot"
    is_same_session = within_seconds(
        "first_at", f"lag(last_at) OVER ({actor_window})", gap_seconds
    )
    session_buckets = (
        stars.groupBy(*bucket_keys)
        .agg(
            *named_exprs(
                first_at="min(created_at)", last_at="max(created_at)", n="count(*)"
            )
        )
        .selectExpr("*", f"IF({is_same_session}, NULL, first_at) AS opens_at")
        .selectExpr("*", f"max(opens_at) OVER ({actor_window}) AS started_at")
        .selectExpr(
            *bucket_keys,
            "started_at",
            "sum(n) OVER (PARTITION BY actor, started_at) AS n",
        )
    )
    return (
        lookup_join(stars, session_buckets.where(f"n >= {min_stars}"), bucket_keys)
        .groupBy("actor", "started_at")
        .agg(
            *named_exprs(
                ended_at="max(created_at)", n_repos="count(DISTINCT repo)", **aggregates
            )
        )
    )


def dormant_account_stars(
    events: DataFrame, cohort: DataFrame, min_days: int = 180
) -> DataFrame:
    """Find stars in ``cohort`` that follow at least ``min_days`` days of account inactivity.

    Such a star is the day's first event, so daily min and max timestamps suffice. Member events
    are bucketed by account, and only those of reactivated accounts are shuffled again.
    """
    if min_days < 1:
        raise ValueError(f"min_days must be at least 1, but is {min_days}")
    member_events = stored_by_account(events.select("actor", "created_at"), cohort)
    dated_events = member_events.selectExpr("*", "to_date(created_at) AS date")
    actor_window = "PARTITION BY actor ORDER BY date"
    reactivations = (
        dated_events.groupBy("actor", "date")
        .agg(*named_exprs(star_time="min(created_at)", last_at="max(created_at)"))
        .selectExpr(
            "* EXCEPT (last_at)",
            f"lag(last_at) OVER ({actor_window}) AS previous_at",
            f"lead(star_time) OVER ({actor_window}) AS next_day_at",
        )
        .where(f"star_time - previous_at >= INTERVAL '{min_days}' DAY")
    )
    star_keys = ["actor", "star_time"]
    dormant = materialize(
        lookup_join(cohort.select("target_repo", *star_keys), reactivations, star_keys)
    )
    next_events = (
        dated_events.join(dormant, "actor", "left_semi")
        .transform(
            lookup_join, dormant.drop("target_repo").distinct(), ["actor", "date"]
        )
        .groupBy(*star_keys)
        .agg(
            *named_exprs(
                next_at="min(IF(created_at > star_time, created_at, next_day_at))"
            )
        )
    )
    return lookup_join(dormant, next_events, star_keys).selectExpr(
        "target_repo",
        "actor",
        "star_time",
        "previous_at",
        "extract(DAY FROM star_time - previous_at) AS silent_days",
        "next_at",
    )


def post_star_engagement(
    labels: DataFrame, events: DataFrame, days: int = 30
) -> DataFrame:
    """Summarize member activity within ``days`` days after starring, per target and label.

    Time is bucketed into periods of that length. A star's follow-up window contains an event if
    and only if it contains the last event of the star's period or the first of the next. Joining
    only these boundary events avoids a join explosion for accounts with many stars and events.
    Stars and events are shuffled once by account and stay co-partitioned until the final totals.
    """
    seconds = days * SECONDS_PER_DAY
    member_keys = ["target_repo", "fake_acct", "actor"]
    stars = labels.select(
        *member_keys,
        "star_time",
        *named_exprs(period=time_bucket("star_time", seconds)),
    )
    stars = materialize_bucketed(stars, ["actor"])
    member_events = stored_by_account(
        events.select("actor", "type", "repo", "created_at"), stars
    )
    boundaries = _get_period_boundary_events(member_events, seconds)
    repo_events = boundaries.where("kind IN ('fork', 'contribution')").selectExpr(
        "*", "repo AS target_repo"
    )
    # Keeping two repositories per boundary is enough, since at least one is not the target.
    any_repo_events = top_n_per_group(
        boundaries.where("kind IN ('any', 'work')"),
        ["actor", "period", "kind", "is_first"],
        ["IF(is_first, created_at, NULL)", "created_at DESC"],
        2,
    )
    post_star_events = union_all(
        [
            stars.join(repo_events.hint("merge"), ["actor", "period", "target_repo"]),
            stars.join(any_repo_events.hint("merge"), ["actor", "period"]),
        ]
    ).where(
        f"created_at > star_time AND {within_seconds('created_at', 'star_time', seconds)}"
    )
    flag_aggs = {
        "forked": "count_if(kind = 'fork') > 0",
        "contributed": "count_if(kind = 'contribution') > 0",
        "active_elsewhere": "count_if(kind = 'work' AND repo <> target_repo) > 0",
        "silent": "count(kind) = 0",
    }
    totals = (
        union_all([stars, post_star_events])
        .groupBy(*member_keys)
        .agg(*named_exprs(**flag_aggs))
        .groupBy("target_repo", "fake_acct")
        .agg(
            *named_exprs(
                accounts="count(*)", **{flag: f"count_if({flag})" for flag in flag_aggs}
            )
        )
    )
    with enable_bucketed_joins(events.sparkSession):
        return materialize(totals)


def _get_period_boundary_events(events: DataFrame, seconds: int) -> DataFrame:
    """Return each account's first and last event per period, kind and repository.

    ``period`` is the join key to stars, so first events are assigned to the previous period.
    """
    kinds_expr = f"""array(
        'any',
        IF(NOT {IS_STAR} AND repo IS NOT NULL, 'work', NULL),
        CASE WHEN {IS_FORK} THEN 'fork' WHEN {IS_CONTRIBUTION} THEN 'contribution' END)"""
    group_cols = named_exprs(
        repo="IF(kind = 'any', NULL, repo)", period=time_bucket("created_at", seconds)
    )
    time_ranges = (
        events.selectExpr("*", f"explode({kinds_expr}) AS kind")
        .where("kind IS NOT NULL")
        .groupBy("actor", "kind", *group_cols)
        .agg(*named_exprs(first_at="min(created_at)", last_at="max(created_at)"))
    )
    unpivot_expr = "stack(2, period - 1, true, first_at, period, false, last_at)"
    return time_ranges.selectExpr(
        "actor", "kind", "repo", f"{unpivot_expr} AS (period, is_first, created_at)"
    )
