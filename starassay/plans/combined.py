"""Combined results and monitoring for the activity and profile detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, percent, union_all
from starassay.operators.cohorts import keep_hyperactive
from starassay.operators.labels import IS_SUSPECTED, suspicious_repos
from starassay.operators.monitoring import preview_stages, stage_metrics
from starassay.operators.profiles import IS_FLAGGED, real_stargazers
from starassay.plans.activity import ActivityClassification
from starassay.plans.profiles import ProfileResult
from starassay.toolkit.scratch import materialize


def combine_account_labels(labels: DataFrame, classified: DataFrame) -> DataFrame:
    """Full outer join both detectors' labels into ``(target_repo, login, fake_acct, is_flagged)``.

    A detector's column is null if it has no row for the login.
    """
    activity_labels = labels.selectExpr("target_repo", "actor AS login", "fake_acct")
    profile_flags = classified.groupBy(
        "target_repo", *named_exprs(login="username")
    ).agg(*named_exprs(is_flagged=f"bool_or({IS_FLAGGED})"))
    return activity_labels.join(profile_flags, ["target_repo", "login"], "full")


def scorecard(
    account_labels: DataFrame, activity_scores: DataFrame, profile_scores: DataFrame
) -> DataFrame:
    """Return both scores per target, with suspect counts from ``combine_account_labels``."""
    combined = union_all(
        [
            account_labels,
            activity_scores.selectExpr("target_repo", "p_fake AS activity_p_fake"),
            profile_scores.selectExpr("target_repo", "p_fake AS profile_p_fake"),
        ]
    )
    summary = combined.groupBy("target_repo").agg(
        *named_exprs(
            activity_p_fake="max(activity_p_fake)",
            profile_p_fake="max(profile_p_fake)",
            accounts="count(login)",
            suspected_by_both=f"count_if({IS_SUSPECTED} AND is_flagged)",
            suspected_by_either=f"count_if({IS_SUSPECTED} OR is_flagged)",
        )
    )
    return summary.select(
        "*", *named_exprs(combined_p_fake=percent("suspected_by_either", "accounts"))
    )


def detector_metrics(
    activity: ActivityClassification, profiles: ProfileResult
) -> DataFrame:
    """Count rows per target for the nine stages across both detectors.

    The two largest stages, actions and repository pairs, are counted from their aggregates.
    """
    members = activity.cohorts.members
    clusters = materialize(activity.partner_statistics)
    classified = materialize(
        profiles.classified.select("target_repo", "matches_fake_heuristic")
    )
    stages = {
        "stargazers": profiles.stargazers,
        "enriched": classified,
        "real": real_stargazers(classified),
        "cohort": members,
        "actions": members.withColumnRenamed("n", "row_count"),
        "hyperactive": keep_hyperactive(members),
        "repo_pairs": clusters.withColumnRenamed("n_partners", "row_count"),
        "repo_clusters": clusters,
        "suspicious_repos": suspicious_repos(clusters, activity.rules),
    }
    return stage_metrics(stages, profiles.targets)


def profile_previews(profiles: ProfileResult, limit: int = 5) -> DataFrame:
    """Return the earliest ``limit`` stars per target for the three profile detector stages."""
    preview_cols = ("target_repo", "username", "starred_at AS date")
    stages = {
        "stargazers": profiles.stargazers.selectExpr(
            "target_repo", "login AS username", "date"
        ),
        "enriched": profiles.classified.selectExpr(*preview_cols),
        "flagged": profiles.classified.where(IS_FLAGGED).selectExpr(*preview_cols),
    }
    return preview_stages(stages, ["date", "username NULLS LAST"], limit)
