"""Activity score queries: watch list runs, on-demand scoring, alternative rules and refreshes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starassay.jobs import activity as jobs
from starassay.jobs.scorecard import run_detectors
from starassay.plans import variants
from starassay.plans.activity import label_from_activity
from starassay.plans.combined import detector_metrics
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run

# Default target when no options are passed. Explicit options, e.g. from the CLI, must set ``repo``.
_EXAMPLE_TARGET = Options(repo="quorvane/tessellary")


def run_activity_detector(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Score every target from the event archive and atomically replace all result tables."""
    run = Run(spark, data_dir, options)
    archive_path = run.path("archive_events")
    rules = options.activity_rules
    return jobs.run_activity_detector(
        spark, archive_path, run.targets(), run.output, options.days, rules
    )


def rescore_single_target(
    spark: SparkSession, data_dir: str, options: Options = _EXAMPLE_TARGET
) -> DataFrame:
    """Score one repository, on the watch list or not, overwriting only its stored rows."""
    run = Run(spark, data_dir, options)
    archive_path = run.path("archive_events")
    rules = options.activity_rules
    return jobs.rescore_target(
        spark, archive_path, options.repo, run.output, options.days, rules
    )


def investigate_suspicious_repos(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List each suspicious repository's actors, activity times and labels from stored results."""
    if options.labels:
        return jobs.investigate_suspicious_repos(spark, options.labels)
    output_dir = Run(spark, data_dir, options).output
    run_activity_detector(spark, data_dir, replace(options, output=output_dir))
    return jobs.investigate_suspicious_repos(spark, output_dir)


def publish_label_changes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish a new run over the baseline and list newly flagged, cleared or relabeled accounts."""
    run = Run(spark, data_dir, options)
    archive_path = run.path("archive_events")
    days = options.days
    rules = options.activity_rules
    baseline_days = options.baseline and replace(days, last=options.baseline)
    return jobs.publish_label_changes(
        spark,
        archive_path,
        run.targets(),
        run.output,
        days,
        rules,
        baseline_days,
        options.run_id,
    )


def run_all_detectors(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run both detectors as one resumable job and return a scorecard per target."""
    run = Run(spark, data_dir, options)
    rules = (options.activity_rules, options.profile_rules)
    return run_detectors(
        run, run.output, options.detectors, options.days, *rules, options.run_id
    )


def run_scan_requests(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Validate the queued scan requests and score each over its own date range."""
    run = Run(spark, data_dir, options)
    archive_path = run.path("archive_events")
    requests = run.table("scan_requests")
    return jobs.run_scan_requests(
        spark, archive_path, requests, run.output, options.days, options.activity_rules
    )


def score_by_rule_set(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Score every target under each stored rule set to measure threshold sensitivity."""
    run = Run(spark, data_dir, options)
    return variants.score_rule_sets(run.verdicts(), run.table("rule_sets"))


def refresh_scores_after_delivery(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Merge late-arriving files into a working copy of the archive and rescore affected targets."""
    run = Run(spark, data_dir, options)
    lines = run.documents("archive_lines")
    rules = options.activity_rules
    return jobs.refresh_after_delivery(
        run.working_archive(),
        lines,
        run.targets(),
        run.output,
        options.days,
        rules,
        options.run_id,
    )


def archive_wide_activity_scores(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute activity scores for all starred repositories, regardless of the watch list."""
    events = Run(spark, data_dir, options).events_in_range()
    return label_from_activity(events, rules=options.activity_rules).scores


def monthly_activity_scores(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Backfill monthly scores, computing each from that month's archive events only."""
    run = Run(spark, data_dir, options)
    archive_path = run.path("archive_events")
    rules = options.activity_rules
    return jobs.backfill_monthly_scores(
        spark,
        archive_path,
        run.targets(),
        run.output,
        rules,
        options.redo,
        options.run_id,
    )


def rename_aware_scores(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return scores with account and repository renames resolved, alongside name-based scores."""
    run = Run(spark, data_dir, options)
    rules = options.activity_rules
    return variants.rename_aware_scores(
        run.events(), run.targets(), options.days, rules
    )


def stage_metrics(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write and return row counts per target for each stage of both detectors."""
    run = Run(spark, data_dir, options)
    return run.store(
        "stage_metrics", detector_metrics(run.verdicts(), run.profile_result())
    )
