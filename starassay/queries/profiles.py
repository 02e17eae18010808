"""Queries for the profile detector and other stargazer profile analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.analysis import stargazers as patterns
from starassay.jobs import profiles as jobs
from starassay.operators import profiles as rule
from starassay.operators.history import sort_chronologically
from starassay.plans.combined import profile_previews
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run
from starassay.sources.profile_lookups import get_current_profiles, parse_lookups


def run_profile_detector(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify every target's stargazers by profile, write the results and return the scores."""
    run = Run(spark, data_dir, options)
    return jobs.run_profile_detector(
        run.stargazers(),
        run.profiles(),
        run.targets(),
        run.output,
        options.profile_rules,
    )


def run_profile_detector_from_responses(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run the profile detector directly on raw API responses, which may include failed requests."""
    run = Run(spark, data_dir, options)
    pages = run.documents("star_pages")
    lookups = run.documents("profile_lookups")
    return jobs.run_profile_detector_from_responses(
        pages, lookups, run.targets(), run.output, options.profile_rules
    )


def listed_stargazers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each target's fetched star list, oldest star first."""
    return sort_chronologically(
        Run(spark, data_dir, options).stargazers(), "starred_at", ["login"]
    )


def flattened_profiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the profile snapshot with each account's raw record and profile URL."""
    return Run(spark, data_dir, options).profiles()


def classified_stargazers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each listed star with its account's profile and the profile rule's classification."""
    return Run(spark, data_dir, options).profile_result().classified.drop("raw_data")


def real_stargazers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each target's star list, excluding flagged stars and deleted accounts."""
    real_stars = rule.real_stargazers(
        Run(spark, data_dir, options).profile_result().classified
    )
    return real_stars.select("target_repo", "username", "starred_at", "user_url")


def flagged_usernames(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the distinct accounts the profile rule flags per target, for reporting to GitHub."""
    return Run(spark, data_dir, options).profile_result().flagged_usernames


def publish_star_report(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish each target's real and raw cumulative star counts as Parquet, CSV and JSON."""
    run = Run(spark, data_dir, options)
    return jobs.write_report(run.profile_result().history, run.output)


def stage_previews(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write and return the first five rows per target from each profile detector stage."""
    run = Run(spark, data_dir, options)
    return run.store("stage_previews", profile_previews(run.profile_result()))


def profile_rule_breakdown(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the stars per target that pass each of the ten conditions or fail only that one."""
    run = Run(spark, data_dir, options)
    return patterns.rule_breakdown(
        run.profile_result().classified, options.profile_rules
    )


def profile_flag_drift(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find stars whose flag changes with a newer profile, such as fakes edited to look real."""
    run = Run(spark, data_dir, options)
    current_profiles = get_current_profiles(
        parse_lookups(run.documents("profile_lookups"))
    )
    return patterns.flag_drift(
        _load_profiled_accounts(run), current_profiles, options.profile_rules
    )


def sampled_profile_score(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate each target's flagged percentage from a reproducible sample within an hourly API quota."""
    run = Run(spark, data_dir, options)
    return patterns.estimate_profile_score(
        _load_profiled_accounts(run), options.profile_rules
    )


def signup_waves(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find dates on which many of a target's stargazers created their accounts."""
    return patterns.signup_waves(_load_profiled_accounts(Run(spark, data_dir, options)))


def login_families(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find groups of a target's stargazers whose logins differ only by a numeric suffix."""
    run = Run(spark, data_dir, options)
    return patterns.login_families(run.stargazers())


def copied_bios(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find duplicate bios among a target's stargazers, a tactic for evading the profile rule."""
    return patterns.copied_bios(_load_profiled_accounts(Run(spark, data_dir, options)))


def account_age_at_star(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize account age at the time of starring for each target's stargazers."""
    return patterns.account_age_at_star(
        _load_profiled_accounts(Run(spark, data_dir, options))
    )


def _load_profiled_accounts(run: Run) -> DataFrame:
    return patterns.join_account_profiles(run.stargazers(), run.profiles())
