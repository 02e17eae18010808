"""Queries on the activity detector's output tables that don't need to scan the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.operators.labels import IS_SUSPECTED
from starassay.operators.repos import INTERACTION_TIME_AGGS
from starassay.rules import UNKNOWN
from starassay.toolkit.skew import lookup_join

_MEMBER = ["target_repo", "actor"]
_REPO = ["target_repo", "repo"]


def get_suspicious_repo_members(
    members: DataFrame, repo_labels: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each suspicious repository's members with their event counts, timestamps and labels.

    Includes members without a suspected label, and targets that are themselves suspicious.
    """
    # A suspicious repository has partner repositories, so all its members overlap with the target.
    shared_members = members.where("in_overlap OR repo = target_repo")
    repo_members = lookup_join(
        shared_members, repo_labels.where(IS_SUSPECTED), _REPO, "left_semi"
    )
    actor_labels = labels.select(*_MEMBER, "fake_acct", "star_time")
    return lookup_join(repo_members, actor_labels, _MEMBER).select(
        *_REPO,
        "actor",
        "n",
        "in_overlap",
        "fake_acct",
        "star_time",
        *INTERACTION_TIME_AGGS,
    )


def label_changes(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return members of the newer run that were ``flagged``, ``cleared`` or ``relabelled``.

    New members are treated as previously unknown. ``caused_by_others`` marks members whose event
    count is unchanged, meaning the rest of the cohort caused the label change.
    """
    before = old_labels.selectExpr(*_MEMBER, "fake_acct AS old_label", "n AS n_before")
    after = new_labels.selectExpr(*_MEMBER, "fake_acct AS new_label", "n AS n_after")
    change_type = f"""CASE WHEN new_label = '{UNKNOWN}' THEN 'cleared'
        WHEN old_label <> '{UNKNOWN}' THEN 'relabelled' ELSE 'flagged' END"""
    return (
        after.join(before, _MEMBER, "left")
        .where(f"coalesce(old_label, '{UNKNOWN}') <> new_label")
        .selectExpr(
            *_MEMBER,
            "old_label",
            "new_label",
            f"{change_type} AS change",
            "n_before",
            "n_after",
            "n_before <=> n_after AS caused_by_others",
        )
    )
