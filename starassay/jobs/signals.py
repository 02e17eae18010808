"""Job that reports all signals per stargazer and queues suspicious accounts for manual review."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starassay.operators.cohorts import get_first_stars
from starassay.plans import signals
from starassay.plans.profiles import detect_from_profiles
from starassay.rules import DEFAULT_PROFILE_RULES, ProfileRules
from starassay.session import run_concurrently
from starassay.sources.inputs import Inputs
from starassay.toolkit.scratch import materialize, scratch_scope
from starassay.toolkit.tables import store


def report_signals(
    inputs: Inputs,
    get_labels: Callable[[], DataFrame],
    output: str,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Overwrite ``signal_report`` and ``review_queue``, and return the stored report.

    ``get_labels`` loads or computes the activity labels and runs concurrently with the other
    signal computations. Reading the queue's files in filename order gives the review order.
    """
    spark = inputs.spark
    events = inputs.events()
    targets = inputs.targets()
    stargazers = inputs.stargazers()
    profiles = inputs.profiles()
    with scratch_scope(spark):
        labels, list_signals, graph_signals = run_concurrently(
            spark,
            lambda: materialize(
                get_labels().select("target_repo", "actor", "fake_acct")
            ),
            lambda: signals.star_list_signals(stargazers, profiles),
            lambda: signals.star_graph_signals(
                events, materialize(get_first_stars(events)), targets
            ),
        )
        classified = detect_from_profiles(
            stargazers, profiles, targets, rules
        ).classified
        all_signals = {
            **signals.detector_signals(labels, classified),
            **list_signals,
            **graph_signals,
        }
        report_rows = signals.signal_report(
            labels, stargazers, all_signals, inputs.table("reviewed_accounts")
        )
        report = store(report_rows, f"{output}/signal_report")
    store(signals.review_queue(report), f"{output}/review_queue")
    return report
