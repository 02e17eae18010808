"""Aggregate all supported fraud signals per stargazer.

Each signal reuses the code, inputs and thresholds of its corresponding report, so the two stay
consistent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.analysis import stargazers as patterns
from starassay.analysis.timing import dormant_account_stars
from starassay.functions.columns import named_exprs, union_all
from starassay.graph.footprints import identical_footprints
from starassay.graph.rings import LockstepGraph
from starassay.operators.profiles import IS_FLAGGED
from starassay.rules import CLUSTER, LOW_ACTIVITY
from starassay.session import run_concurrently
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join

# Maps each signal name to a DataFrame with a ``login`` column. Signals without a ``target_repo``
# column apply to all of the account's targets.
Signals = Mapping[str, DataFrame]

DETECTOR_SIGNALS = ("activity_cluster", "low_activity", "profile")

_STARGAZER_KEY = ["target_repo", "login"]


def detector_signals(labels: DataFrame, classified: DataFrame) -> Signals:
    """Convert activity and profile detector labels to signals."""
    activity_signals = [
        labels.where(f"fake_acct = '{label}'").selectExpr(
            "target_repo", "actor AS login"
        )
        for label in (CLUSTER, LOW_ACTIVITY)
    ]
    profile_signal = classified.where(IS_FLAGGED).selectExpr(
        "target_repo", "username AS login"
    )
    return dict(zip(DETECTOR_SIGNALS, [*activity_signals, profile_signal], strict=True))


def star_list_signals(stargazers: DataFrame, profiles: DataFrame) -> Signals:
    """Compute signals from bio, login and signup patterns shared by a target's stargazers."""
    accounts = materialize(
        patterns.join_account_profiles(
            stargazers, profiles.select("username", "bio", "created_at")
        )
    )
    return {
        "copied_bio": patterns.copied_bio_members(accounts),
        "login_family": patterns.login_family_members(stargazers),
        "signup_wave": patterns.signup_wave_members(accounts),
    }


def star_graph_signals(
    events: DataFrame, stars: DataFrame, targets: DataFrame
) -> Signals:
    """Compute archive-wide signals. ``stars`` is the materialized ``get_first_stars(events)``."""
    repo_stars = stars.withColumnRenamed("repo", "target_repo")
    target_stars = lookup_join(repo_stars, targets, ["target_repo"], "left_semi")
    dormant, same_footprint, lockstep = run_concurrently(
        events.sparkSession,
        lambda: dormant_account_stars(events, materialize(target_stars)),
        lambda: identical_footprints(stars),
        LockstepGraph(stars).accounts,
    )
    return {
        "dormant": dormant.selectExpr("target_repo", "actor AS login"),
        "same_footprint": same_footprint.selectExpr("actor AS login"),
        "lockstep": lockstep.selectExpr("actor AS login"),
    }


def signal_report(
    labels: DataFrame, stargazers: DataFrame, signals: Signals, reviews: DataFrame
) -> DataFrame:
    """Return one row per target and login found in that target's cohort or star list.

    ``signals`` is the sorted array of triggered signals. ``missed_by_detectors`` marks stargazers
    with only non-detector signals. ``reviewed_fake`` is the manual review result, if any.
    A signal outside the cohort's date range does not add a row by itself.
    """
    signal_dfs = [df.withColumn("signal", F.lit(name)) for name, df in signals.items()]
    stargazer_dfs = [
        labels.selectExpr("target_repo", "actor AS login"),
        stargazers.where("login IS NOT NULL").select(*_STARGAZER_KEY),
    ]
    known_logins = union_all(stargazer_dfs).selectExpr(
        "*", "true AS is_known", "string(NULL) AS signal"
    )
    per_target = (
        union_all(
            [known_logins, *(df for df in signal_dfs if "target_repo" in df.columns)]
        )
        .groupBy(*_STARGAZER_KEY)
        .agg(*named_exprs(here="collect_set(signal)", is_known="max(is_known)"))
        .where("is_known")
    )
    reviewed = reviews.selectExpr("login", "is_fake", "string(NULL) AS signal")
    per_account = (
        union_all(
            [reviewed, *(df for df in signal_dfs if "target_repo" not in df.columns)]
        )
        .groupBy("login")
        .agg(*named_exprs(anywhere="collect_set(signal)", reviewed_fake="max(is_fake)"))
    )
    has_detector_signal = f"arrays_overlap(signals, array{DETECTOR_SIGNALS})"
    return lookup_join(per_target, per_account, ["login"], "left").selectExpr(
        *_STARGAZER_KEY,
        "sort_array(concat(here, coalesce(anywhere, array()))) AS signals",
        "bigint(size(signals)) AS n_signals",
        f"n_signals > 0 AND NOT {has_detector_signal} AS missed_by_detectors",
        "reviewed_fake",
    )


def review_queue(report: DataFrame) -> DataFrame:
    """Return unreviewed rows with signals from a materialized ``signal_report``.

    Rows are sorted by descending signal count. The full sort key is unique, which avoids partition
    skew from the many rows with a single signal.
    """
    suspects = report.where("reviewed_fake IS NULL AND n_signals > 0")
    return suspects.orderBy(F.desc("n_signals"), *_STARGAZER_KEY)
