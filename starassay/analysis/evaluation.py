"""Evaluate the detectors against each other, manual reviews and subsequent events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.functions.events import IS_NOT_BOT
from starassay.operators.cohorts import star_events
from starassay.operators.labels import IS_SUSPECTED
from starassay.rules import CLUSTER, LOW_ACTIVITY, DayRange
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import top_n_per_group, lookup_join

# Each detector's prediction for a ``combine_account_labels`` row; null if it didn't see the login.
_PREDICTIONS = {
    "cluster": f"fake_acct = '{CLUSTER}'",
    "low_activity": f"fake_acct = '{LOW_ACTIVITY}'",
    "activity": IS_SUSPECTED,
    "profile": "is_flagged",
    "combined": f"({IS_SUSPECTED} OR is_flagged) IS TRUE",
}


def detector_agreement(account_labels: DataFrame) -> DataFrame:
    """Return the count and share of ``combine_account_labels`` rows per target and label pair."""
    label_cols = named_exprs(
        activity_label="coalesce(fake_acct, 'absent')",
        profile_label="nvl2(is_flagged, IF(is_flagged, 'flagged', 'clear'), 'absent')",
    )
    return (
        account_labels.groupBy("target_repo", *label_cols)
        .agg(*named_exprs(accounts="count(*)"))
        .selectExpr(
            "*", "accounts / sum(accounts) OVER (PARTITION BY target_repo) AS share"
        )
    )


def detector_accuracy(account_labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall on reviewed accounts it evaluated.

    An account is predicted fake if the rule flags it for any target.
    """
    reviewed_accounts = (
        account_labels.groupBy("login")
        .agg(
            *named_exprs(
                **{
                    f"by_{name}": f"bool_or({sql})"
                    for name, sql in _PREDICTIONS.items()
                }
            )
        )
        .join(reviews, "login")
    )
    confusion_structs = ", ".join(f"""struct('{name}' AS detector,
            count_if(by_{name} AND is_fake) AS tp,
            count_if(by_{name} AND NOT is_fake) AS fp,
            count_if(NOT by_{name} AND is_fake) AS fn,
            count_if(NOT by_{name} AND NOT is_fake) AS tn)""" for name in _PREDICTIONS)
    return reviewed_accounts.selectExpr(
        f"inline(array({confusion_structs}))"
    ).selectExpr(
        "*", "try_divide(tp, tp + fp) AS precision", "try_divide(tp, tp + fn) AS recall"
    )


def deletion_rate_by_label(labels: DataFrame, latest_lookups: DataFrame) -> DataFrame:
    """Compute the account deletion rate per target and label from ``get_latest_lookups`` output."""
    deletion_status = latest_lookups.selectExpr("login AS actor", "is_deleted")
    return (
        lookup_join(labels, deletion_status, ["actor"], "left")
        .groupBy("target_repo", "fake_acct")
        .agg(
            *named_exprs(
                accounts="count(*)",
                deleted="count_if(is_deleted)",
                alive="count_if(NOT is_deleted)",
                unchecked="count_if(is_deleted IS NULL)",
            )
        )
        .selectExpr("*", "try_divide(deleted, deleted + alive) AS deletion_rate")
    )


def review_sample(
    labels: DataFrame, reviews: DataFrame, per_stratum: int = 5
) -> DataFrame:
    """Deterministically sample unreviewed accounts, stratified by target and label, with weights."""
    stratum_keys = ["target_repo", "fake_acct"]
    unreviewed = lookup_join(
        labels, reviews.selectExpr("login AS actor"), ["actor"], "left_anti"
    )
    population = materialize(unreviewed.select(*stratum_keys, "actor"))
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        *named_exprs(stratum_size="count(*)")
    )
    sample_order = "sha2(concat(target_repo, '|', actor), 256)"
    return (
        top_n_per_group(population, stratum_keys, [sample_order], per_stratum)
        .join(stratum_sizes, stratum_keys)
        .selectExpr(
            "target_repo",
            "actor",
            "fake_acct",
            "position AS draw",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
        )
    )


def reconcile_star_sources(
    events: DataFrame, stargazers: DataFrame, targets: DataFrame, date_range: DayRange
) -> DataFrame:
    """Count each target's stargazers found in the event log, the fetched list or both.

    ``date_range`` filters on event time, so ``events`` should include late-arriving shards.
    """
    archive_stars = star_events(events).selectExpr(
        "repo AS target_repo", "actor", "to_date(created_at) AS logged"
    )
    listed_stars = stargazers.selectExpr(
        "target_repo", "login AS actor", "date AS listed"
    )
    accounts = (
        union_all(
            [
                lookup_join(archive_stars, targets, ["target_repo"], "left_semi"),
                listed_stars,
            ]
        )
        .where(f"{IS_NOT_BOT} AND {date_range.holds('coalesce(logged, listed)')}")
        .groupBy("target_repo", "actor")
        .agg(*named_exprs(logged="max(logged)", listed="max(listed)"))
    )
    return (
        union_all([accounts, targets.select("target_repo")])
        .groupBy("target_repo")
        .agg(
            *named_exprs(
                same_date="count_if(logged = listed)",
                other_date="count_if(logged <> listed)",
                archive_only="count_if(logged IS NOT NULL AND listed IS NULL)",
                list_only="count_if(logged IS NULL AND listed IS NOT NULL)",
                archive_coverage="try_divide(count(logged, listed), count(listed))",
            )
        )
    )
