"""Queries for approximate aggregations and machine learning models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starassay.analysis import sketches
from starassay.learning import thresholds
from starassay.learning.classifier import classify_accounts, evaluate_test_split
from starassay.learning.expected_stars import estimate_expected_stars
from starassay.learning.features import activity_features, profile_features
from starassay.learning.segments import segment_accounts
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run

_log = logging.getLogger(__name__)


def approx_distinct_stargazers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate each repository's monthly and overall distinct stargazers from stored sketches."""
    run = Run(spark, data_dir, options)
    stored_sketches = run.store(
        "stargazer_sketches", sketches.stargazer_sketches(run.events())
    )
    return sketches.count_stargazers_per_period(stored_sketches)


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate activity quantiles across all accounts to calibrate the detector's thresholds."""
    run = Run(spark, data_dir, options)
    return sketches.activity_quantiles(run.events_in_range())


def learn_profile_classifier(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Train on manually reviewed accounts and predict the probability that each profile is fake."""
    run = Run(spark, data_dir, options)
    return _classify(
        run, "profile_classifier", profile_features(run.table("user_profiles"))
    )


def learn_activity_classifier(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Train on archive activity only and predict the probability that each stargazer is fake."""
    run = Run(spark, data_dir, options)
    return _classify(run, "activity_classifier", activity_features(run.events()))


def tune_profile_thresholds(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Tune the profile rule's thresholds on earlier manual reviews and evaluate on later ones."""
    run = Run(spark, data_dir, options)
    stars = run.profile_result().classified
    reviews = run.table("reviewed_accounts")
    return thresholds.tune_profile_thresholds(stars, reviews, options.profile_rules)


def learn_account_segments(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster stargazers by activity to find account segments that the rules miss."""
    run = Run(spark, data_dir, options)
    return segment_accounts(run.events_in_range())


def learn_expected_stars(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Predict each repository's star count from its real usage and report the excess."""
    run = Run(spark, data_dir, options)
    return estimate_expected_stars(run.events_in_range())


def _classify(run: Run, name: str, features: DataFrame) -> DataFrame:
    """Score every account, then write and log evaluation metrics for the test split."""
    scores = classify_accounts(features, run.table("reviewed_accounts")).scores
    metrics = run.store(f"{name}_quality", evaluate_test_split(scores))
    _log.info("%s on held-out accounts: %s", name, metrics.first())
    return scores.drop("is_fake")
