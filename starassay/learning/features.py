"""Numeric account features for the classifiers. No feature depends on manual labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.functions.events import IS_NOT_BOT, IS_CONTRIBUTION, IS_FORK, IS_STAR
from starassay.functions.times import seconds_between
from starassay.operators.cohorts import get_first_stars
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join

_PROFILE_COUNTS = ("followers", "following", "public_gists", "public_repos")
_PROFILE_TEXTS = (
    "bio",
    "blog",
    "email",
    "company",
    "name",
    "location",
    "twitter_username",
)


def profile_features(profiles: DataFrame) -> DataFrame:
    """Compute count, account age and completeness features per ``login`` in a profile snapshot.

    Text fields are encoded as their length, or -1 if null, to distinguish null from empty strings.
    """
    return profiles.select(
        "login",
        *_PROFILE_COUNTS,
        *named_exprs(
            **{
                f"{field}_length": f"coalesce(length({field}), -1)"
                for field in _PROFILE_TEXTS
            },
            texts_filled=" + ".join(
                f"IF({field} <> '', 1, 0)" for field in _PROFILE_TEXTS
            ),
            hireable="coalesce(int(hireable), -1)",
            created_day="unix_date(to_date(created_at))",
            seconds_to_last_edit=f"double({seconds_between('created_at', 'updated_at')})",
            login_length="length(login)",
            login_number_length="length(login) - length(trim(TRAILING '0123456789' FROM login))",
        ),
    )


def activity_features(events: DataFrame) -> DataFrame:
    """Compute activity and star co-occurrence features per ``actor`` with at least one star."""
    accounts = materialize(
        events.where(IS_NOT_BOT)
        .groupBy("actor")
        .agg(
            *named_exprs(
                actions="count(*)",
                stars=f"count_if({IS_STAR})",
                forks=f"count_if({IS_FORK})",
                contributions=f"count_if({IS_CONTRIBUTION})",
                idle_share=f"count_if({IS_STAR} OR {IS_FORK}) / count(*)",
                repos="count(DISTINCT repo)",
                dates="count(DISTINCT to_date(created_at))",
                first_day="unix_date(to_date(min(created_at)))",
                seconds_active=f"double({seconds_between('min(created_at)', 'max(created_at)')})",
            )
        )
        .where("stars > 0")
    )
    return accounts.join(
        _cooccurrence_features(get_first_stars(events), accounts), "actor", "left"
    ).fillna(0)


def _cooccurrence_features(stars: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate stargazer counts and idle ratios over the repositories each account starred.

    ``crowd`` counts a repository's stargazers on one day and ``audience`` counts all of them. An
    account is idle if it only stars and forks.
    """
    idle_flags = accounts.selectExpr("actor", "idle_share = 1 AS is_idle")
    stars = materialize(
        lookup_join(stars, idle_flags, ["actor"]).selectExpr(
            "*", "to_date(star_time) AS date"
        )
    )
    daily_counts = (
        stars.groupBy("repo", "date")
        .agg(*named_exprs(crowd="count(*)", idle="count_if(is_idle)"))
        .selectExpr(
            "*",
            "sum(crowd) OVER (PARTITION BY repo) AS audience",
            "sum(idle) OVER (PARTITION BY repo) AS idle_audience",
        )
    )
    # Use integer per-mille ratios so that their means don't depend on summation order.
    return (
        lookup_join(stars, daily_counts, ["repo", "date"])
        .groupBy("actor")
        .agg(
            *named_exprs(
                mean_crowd="avg(crowd)",
                largest_crowd="max(crowd)",
                smallest_audience="min(audience)",
                crowd_idleness="avg(1000 * idle DIV crowd)",
                audience_idleness="avg(1000 * idle_audience DIV audience)",
                crowd_in_audience="avg(1000 * (crowd - 1) DIV audience)",
            )
        )
    )
