"""Streaming alerts based on star timing. Event streams use the flattened event schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.analysis.timing import sessionize_stars
from starassay.functions.columns import named_exprs, union_all
from starassay.functions.events import IS_NOT_BOT, IS_FORK, IS_STAR
from starassay.functions.times import seconds_between, time_bucket
from starassay.operators.cohorts import star_events
from starassay.streaming.change_log import make_upsert_reducer
from starassay.streaming.daily_rows import DayPartitionedTable, collect_distinct_days
from starassay.streaming.runner import LiveTable, StreamJob
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join


def stream_burst_alerts(
    events: DataFrame,
    job: StreamJob,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
    min_stargazers: int = 5,
) -> LiveTable:
    """Upsert into ``alerts`` each repository's sliding windows that reach ``min_stargazers``.

    Stars are deduplicated by account before counting, which gives an exact distinct count without
    storing all of a window's accounts in one state row.
    """
    alert_keys = ["repo", "window_start", "window_end"]
    alerts = job.log("alerts", make_upsert_reducer(alert_keys))
    bursts = (
        star_events(events)
        .select(
            "repo", "actor", F.window("created_at", window_duration, slide_duration)
        )
        .selectExpr(
            "repo", "actor", "window.start AS window_start", "window.end AS window_end"
        )
        .dropDuplicates()
        .groupBy(*alert_keys)
        .agg(*named_exprs(stargazers="count(*)"))
        .where(f"stargazers >= {min_stargazers}")
    )
    return LiveTable(job.start(bursts, alerts.append, mode="update"), alerts)


def stream_star_sprees(
    events: DataFrame, job: StreamJob, gap_seconds: int = 600, min_repos: int = 4
) -> LiveTable:
    """Maintain ``sprees``: sessions where an account starred at least ``min_repos`` repositories.

    A late star can merge two sessions of any age, but built-in session windows only merge within
    the watermark. Instead, stars are stored by day in ``stars``, and each batch recomputes the
    sessions that contain its stars.
    """
    star_stream = star_events(events).selectExpr(
        "actor", "repo", "created_at", "to_date(created_at) AS day"
    )
    stars = job.daily_rows("stars", star_stream.schema, star_stream.columns)
    sprees = job.log("sprees", _drop_superseded_sessions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stars.add(batch_df.distinct(), batch_id)
        sessions = _get_affected_sessions(batch_df, stars, gap_seconds)
        sprees.append(sessions.where(f"n_repos >= {min_repos}"), batch_id)

    return LiveTable(job.start(star_stream, process_batch), sprees)


def _get_affected_sessions(
    new_stars: DataFrame, stars: DayPartitionedTable, gap_seconds: int
) -> DataFrame:
    """Return full sessions containing new stars, reading more days only if one crosses midnight."""
    gap_interval = f"INTERVAL '{gap_seconds}' SECOND"

    def collect_days_within_gap(
        df: DataFrame, start_column: str, end_column: str
    ) -> set[date]:
        date_range = f"sequence(to_date({start_column} - {gap_interval}), to_date({end_column} + {gap_interval}))"
        return collect_distinct_days(df.selectExpr(f"explode({date_range}) AS day"))

    accounts = new_stars.select("actor").distinct()
    days = collect_days_within_gap(new_stars, "created_at", "created_at")
    while True:
        account_stars = lookup_join(stars.read(days), accounts, ["actor"], "left_semi")
        tagged_stars = union_all(
            [account_stars, new_stars.selectExpr("*", "true AS is_new")]
        )
        candidate_sessions = sessionize_stars(
            tagged_stars, gap_seconds, is_new="any(is_new)"
        )
        sessions = materialize(candidate_sessions.where("is_new").drop("is_new"))
        if (
            required_days := collect_days_within_gap(sessions, "started_at", "ended_at")
        ) <= days:
            return sessions
        days |= required_days


def _drop_superseded_sessions(changes: DataFrame) -> DataFrame:
    """Drop sessions contained in another session. Sessions only grow, so these are stale."""
    preceding_window = """PARTITION BY actor ORDER BY started_at, ended_at DESC, n_repos DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    flagged = changes.selectExpr(
        "*", f"max(ended_at) OVER ({preceding_window}) >= ended_at AS is_contained"
    )
    return flagged.where("is_contained IS NOT TRUE").drop("batch", "is_contained")


def stream_star_then_fork(
    events: DataFrame, job: StreamJob, max_gap_seconds: int = 600
) -> LiveTable:
    """Append to ``matches`` each star followed by a fork within ``max_gap_seconds``.

    Both events must have the same account and repository, and either may arrive first. Both sides
    are deduplicated, so the join emits each match once. The join key includes a time bucket, so a
    star is compared only with forks close to it in time.
    """
    matches = job.log("matches")

    def build_join_side(predicate: str, time_column: str) -> DataFrame:
        filtered = events.where(f"{predicate} AND {IS_NOT_BOT} AND repo IS NOT NULL")
        deduplicated = filtered.selectExpr(
            "actor", "repo", f"created_at AS {time_column}"
        ).dropDuplicates()
        return deduplicated.select(
            "*", *named_exprs(slot=time_bucket(time_column, max_gap_seconds))
        )

    forks = build_join_side(IS_FORK, "fork_time").selectExpr(
        "* EXCEPT (slot)", "explode(array(slot - 1, slot)) AS slot"
    )
    gap = seconds_between("star_time", "fork_time")
    star_fork_pairs = (
        build_join_side(IS_STAR, "star_time")
        .join(forks, ["actor", "repo", "slot"])
        .where(f"{gap} >= 0 AND {gap} <= {max_gap_seconds}")
        .selectExpr(
            "actor", "repo", "star_time", "fork_time", f"bigint({gap}) AS gap_seconds"
        )
    )
    return LiveTable(job.start(star_fork_pairs, matches.append), matches)
