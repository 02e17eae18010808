"""Queries for each activity detector stage, from cohorts to labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.operators import actors, cohorts, repos
from starassay.operators.labels import OVERLAP_COLUMNS
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run
from starassay.toolkit.scratch import materialize


def starring_actors(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each target's cohort: the non-bot accounts that starred it in the date range."""
    run = Run(spark, data_dir, options)
    return cohorts.starring_actors(run.events_in_range(), run.targets())


def cohort_actions(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write each cohort's actions across all repositories to ``actions`` and return them."""
    run = Run(spark, data_dir, options)
    events = run.events_in_range()
    cohort = materialize(cohorts.starring_actors(events, run.targets()))
    return run.store("actions", cohorts.cohort_actions(events, cohort))


def actor_activity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate event types, dates, repositories and action counts per cohort member."""
    return Run(spark, data_dir, options).evidence().actor_activity


def hyperactive_actors(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return members excluded from the repository comparison for exceeding the repository limit."""
    run = Run(spark, data_dir, options)
    return cohorts.hyperactive_actors(run.verdicts().cohorts)


def actor_pairs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare members pairwise within the cohorts marked for drill-down."""
    run = Run(spark, data_dir, options)
    drill_down_targets = run.table("targets").where("drill_down")
    return actors.actor_pairs(run.evidence(drill_down_targets).actor_activity)


def actor_similarity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute activity similarity between each member and the rest of its cohort."""
    return Run(spark, data_dir, options).evidence().actor_similarity


def suspicious_overlap(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the suspicious repositories each member interacted with, as cluster label evidence."""
    overlap = Run(spark, data_dir, options).verdicts().suspicious_overlap
    return overlap.select("target_repo", "actor", "n_repos", *OVERLAP_COLUMNS)


def actor_labels(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Label stargazers as cluster suspect, low-activity suspect or unknown; write the result."""
    run = Run(spark, data_dir, options)
    return run.store("actor_labels", run.verdicts().actor_labels)


def actor_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each member's label and evidence: activity, similarity and suspicious overlap."""
    return Run(spark, data_dir, options).evidence().actors


def repo_activity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate activity by cohort and repository, excluding hyperactive members."""
    return Run(spark, data_dir, options).evidence().repo_activity


def repo_members(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each repository's cohort members, flagging those shared with a partner repository."""
    run = Run(spark, data_dir, options)
    return repos.repo_members(run.verdicts().cohorts, options.activity_rules.min_shared)


def repo_pairs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return repository pairs that share members, with their overlap metrics."""
    return Run(spark, data_dir, options).evidence().repo_pairs


def repo_clusters(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return activity sets and mean partner overlap for each repository that has partners."""
    return Run(spark, data_dir, options).evidence().repo_clusters


def suspicious_repos(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return repositories flagged for clustered activity by a target's stargazers."""
    return Run(spark, data_dir, options).verdicts().suspicious_repos


def repo_labels(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write repository labels and mean partner overlap; return them without the activity sets."""
    run = Run(spark, data_dir, options)
    stored_labels = run.store("repo_labels", run.evidence().repo_labels)
    return stored_labels.drop(
        "events", "dates", "orgs", "n_events", "n_dates", "n_orgs"
    )
