"""Streaming queries that read from a landing directory or replay a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.functions.columns import named_exprs
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run
from starassay.sources.archive import flatten_events
from starassay.sources.schemas import INPUT_TABLES
from starassay.streaming import alerts, detectors, ingest
from starassay.streaming.runner import StreamJob, read_parquet_stream, replay_as_stream

# Sort columns that reproduce each table's original arrival order.
_ARRIVAL_ORDER = {
    "archive_events": ("day", "id"),
    "archive_lines": ("line_id",),
    "profile_lookups": ("lookup_id",),
    "star_records": ("starred_at", "target_repo", "user"),
}


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Deduplicate and store incoming events, then count the stored events by date and type."""
    lines, job = _create_stream_and_job(
        Run(spark, data_dir, options), "archive_ingest", "archive_lines"
    )
    events = ingest.stream_archive_ingest(lines, job).result()
    return events.groupBy(*named_exprs(date="day"), "type").agg(
        *named_exprs(
            n_events="count(*)", first_at="min(created_at)", last_at="max(created_at)"
        )
    )


def stream_profile_state(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Maintain the latest state of each account from out-of-order profile lookups."""
    lookups, job = _create_stream_and_job(
        Run(spark, data_dir, options), "profile_state", "profile_lookups"
    )
    accounts = ingest.stream_profile_state(lookups, job).result()
    profile_fields = ("updated_at", "followers", "public_repos", "bio", "hireable")
    return accounts.selectExpr(
        "login",
        "lookup_id",
        "fetched_at",
        "is_deleted",
        *[f"profile.{field}" for field in profile_fields],
    )


def stream_activity_scores(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Update each target's activity score as archive events arrive."""
    run = Run(spark, data_dir, options)
    raw_events, job = _create_stream_and_job(run, "activity_scores", "archive_events")
    events = flatten_events(raw_events.where(options.days.holds()))
    rules = options.activity_rules
    return detectors.stream_activity_scores(events, run.targets(), job, rules).result()


def stream_low_activity_suspects(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Maintain a list of low-activity stargazers, removing accounts that become more active."""
    raw_events, job = _create_stream_and_job(
        Run(spark, data_dir, options), "low_activity_suspects", "archive_events"
    )
    events = flatten_events(raw_events.where(options.days.holds()))
    rules = options.activity_rules
    return detectors.stream_low_activity_suspects(
        events, job, rules.low_actions
    ).result()


def stream_star_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify incoming stars and update the daily real and raw star counts."""
    run = Run(spark, data_dir, options)
    star_records, job = _create_stream_and_job(run, "star_history", "star_records")
    return detectors.stream_star_history(
        star_records, run.profiles(), run.targets(), job, options.profile_rules
    ).result()


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Emit an alert whenever many accounts star one repository within an hour."""
    raw_events, job = _create_stream_and_job(
        Run(spark, data_dir, options), "burst_alerts", "archive_events"
    )
    return alerts.stream_burst_alerts(flatten_events(raw_events), job).result()


def stream_star_sprees(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Detect sessions in which one account stars many repositories in quick succession."""
    raw_events, job = _create_stream_and_job(
        Run(spark, data_dir, options), "star_sprees", "archive_events"
    )
    return alerts.stream_star_sprees(flatten_events(raw_events), job).result()


def stream_star_then_fork(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Join stars to forks that follow within minutes, a sign that both were bought together."""
    raw_events, job = _create_stream_and_job(
        Run(spark, data_dir, options), "star_then_fork", "archive_events"
    )
    return alerts.stream_star_then_fork(flatten_events(raw_events), job).result()


def _create_stream_and_job(
    run: Run, name: str, table: str
) -> tuple[DataFrame, StreamJob]:
    """Create a streaming DataFrame for an input table and the job that will consume it."""
    spark = run.spark
    options = run.options
    job_dir = f"{run.output}/streams/{name}"
    if options.landing:
        input_stream = read_parquet_stream(spark, options.landing, INPUT_TABLES[table])
        return input_stream, StreamJob(spark, job_dir, options.interval)
    return replay_as_stream(
        run.table(table), _ARRIVAL_ORDER[table], job_dir
    ), StreamJob(spark, job_dir)
