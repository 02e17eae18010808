"""Resumable job that runs the activity and profile detectors."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from starassay.jobs.progress import ProgressTracker, resumable
from starassay.jobs.results import published_results, register_views, resume_results
from starassay.operators.cohorts import starring_actors
from starassay.operators.monitoring import require_unique
from starassay.plans.activity import ActivityResult
from starassay.plans.combined import combine_account_labels, scorecard
from starassay.plans.profiles import ProfileResult, detect_from_profiles
from starassay.rules import (
    DEFAULT_ACTIVITY_RULES,
    DEFAULT_DAYS,
    DEFAULT_PROFILE_RULES,
    ActivityRules,
    DayRange,
    ProfileRules,
)
from starassay.session import run_concurrently
from starassay.sources.inputs import Inputs
from starassay.toolkit.scratch import scratch_scope

DETECTORS = ("activity", "profile")


def run_detectors(
    inputs: Inputs,
    output: str,
    detectors: Collection[str] = DETECTORS,
    days: DayRange = DEFAULT_DAYS,
    activity_rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    profile_rules: ProfileRules = DEFAULT_PROFILE_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Run the selected detectors, writing each stage to a table under ``output``.

    Stages already completed by an interrupted run are skipped. Returns the combined scorecard, or
    the detector's own scores if only one is selected.
    """
    if not detectors or not set(detectors) <= set(DETECTORS):
        raise ValueError(f"choose detectors from {DETECTORS}, not {detectors!r}")
    spark = inputs.spark
    settings = (inputs.folder, days, activity_rules, profile_rules)
    with resumable(spark, output, "detectors", run_id, settings) as run, scratch_scope(
        spark
    ):
        stages = {
            "activity": lambda: _run_activity_stages(run, inputs, days, activity_rules),
            "profile": lambda: _run_profile_stages(run, inputs, profile_rules),
        }
        results = run_concurrently(
            spark, *[stages[name] for name in DETECTORS if name in detectors]
        )
        labels, scores = zip(*results, strict=True)
        if len(scores) == 1:
            return scores[0]
        return run.stored(
            "scorecard", lambda: scorecard(combine_account_labels(*labels), *scores)
        )


def _run_activity_stages(
    run: ProgressTracker, inputs: Inputs, days: DayRange, rules: ActivityRules
) -> tuple[DataFrame, DataFrame]:
    """Publish all the activity detector's tables, and return its actors and scores."""
    events = inputs.events(days)
    targets = inputs.targets()
    cohort = run.stored("cohort", lambda: starring_actors(events, targets))
    detect = partial(
        ActivityResult.of_cohort, cohort, events, targets, rules, store_steps=True
    )
    release = resume_results(run, detect, targets)
    register_views(run.spark, run.output)
    results = published_results(run.spark, run.output)
    return results.read("actors", release), results.read("scores", release)


def _run_profile_stages(
    run: ProgressTracker, inputs: Inputs, rules: ProfileRules
) -> tuple[DataFrame, DataFrame]:
    """Write the profile detector's tables, and return its classified stargazers and scores."""
    stargazers = inputs.stargazers()
    targets = inputs.targets()

    def classify_stargazers() -> DataFrame:
        profiles = inputs.profiles()
        require_unique(profiles, "username")
        return detect_from_profiles(stargazers, profiles, targets, rules).classified

    result = ProfileResult(
        targets, stargazers, run.stored("classified_stargazers", classify_stargazers)
    )
    run.stored("flagged_usernames", lambda: result.flagged_usernames)
    run.stored("star_history", lambda: result.history)
    return result.classified, run.stored("profile_scores", lambda: result.scores)
