"""Queries that analyse the activity labels and evaluate their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.analysis import evaluation, suspects, timing
from starassay.jobs.signals import report_signals
from starassay.operators import history
from starassay.operators.cohorts import get_first_stars
from starassay.operators.labels import compute_activity_score
from starassay.plans.combined import combine_account_labels
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run
from starassay.sources.profile_lookups import get_latest_lookups, parse_lookups


def activity_star_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return real and raw star counts by day, with the trailing 30-day share of suspected stars."""
    run = Run(spark, data_dir, options)
    return history.activity_star_history(run.labels())


def adjusted_star_ranking(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rank targets by raw and real star counts to show which ranks are inflated by suspects."""
    run = Run(spark, data_dir, options)
    return suspects.adjusted_star_ranking(
        compute_activity_score(run.labels(), run.targets())
    )


def owner_score_rollup(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Roll up suspected stars by owner and month to find star buying across repositories."""
    run = Run(spark, data_dir, options)
    return suspects.owner_score_rollup(run.labels())


def repeat_offenders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find accounts suspected on multiple targets and write them to ``block_list``."""
    run = Run(spark, data_dir, options)
    return run.store("block_list", suspects.repeat_offenders(run.labels()))


def candidate_targets(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find non-target repositories starred by suspects, as candidates for the next scan."""
    run = Run(spark, data_dir, options)
    stars = get_first_stars(run.events_in_range())
    return suspects.candidate_targets(run.labels(), stars, run.targets())


def shared_suspect_targets(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find pairs of targets starred by the same suspects, which suggests a common seller."""
    run = Run(spark, data_dir, options)
    return suspects.shared_suspect_targets(run.labels())


def post_star_engagement(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarise stargazers' post-star activity on the target and elsewhere, by label."""
    run = Run(spark, data_dir, options)
    return timing.post_star_engagement(run.labels(), run.events())


def detector_agreement(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Cross-tabulate the activity and profile detectors' labels for each target's stargazers."""
    return evaluation.detector_agreement(
        _get_account_verdicts(Run(spark, data_dir, options))
    )


def detector_accuracy(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each rule's precision and recall on manually reviewed accounts."""
    run = Run(spark, data_dir, options)
    return evaluation.detector_accuracy(
        _get_account_verdicts(run), run.table("reviewed_accounts")
    )


def deletion_rate_by_label(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the account deletion rate per target and label from the latest profile lookups."""
    run = Run(spark, data_dir, options)
    latest_lookups = get_latest_lookups(parse_lookups(run.documents("profile_lookups")))
    return evaluation.deletion_rate_by_label(run.labels(), latest_lookups)


def review_sample(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Draw a deterministic sample of unreviewed accounts per target and label for manual review."""
    run = Run(spark, data_dir, options)
    return evaluation.review_sample(run.labels(), run.table("reviewed_accounts"))


def stargazer_signal_report(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write a report of all fraud signals per stargazer and a queue of unreviewed suspects."""
    run = Run(spark, data_dir, options)
    return report_signals(run, run.labels, run.output, options.profile_rules)


def reconcile_star_sources(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile archive stars with the fetched star lists to find records missing from either."""
    run = Run(spark, data_dir, options)
    return evaluation.reconcile_star_sources(
        run.events(), run.stargazers(), run.targets(), options.days
    )


def _get_account_verdicts(run: Run) -> DataFrame:
    return combine_account_labels(run.labels(), run.profile_result().classified)
