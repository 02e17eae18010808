"""The profile detector: flag accounts with empty profiles, created on the day they starred."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, percent, union_all
from starassay.rules import DEFAULT_PROFILE_RULES, ProfileRules
from starassay.toolkit.skew import lookup_join

IS_FLAGGED = "matches_fake_heuristic = 1"
IS_CLEAR = "matches_fake_heuristic = 0"


def profile_conditions(rules: ProfileRules = DEFAULT_PROFILE_RULES) -> dict[str, str]:
    """Return the rule's ten SQL predicates by name, over the columns of ``enrich_stargazers``.

    Empty strings and ``false`` are valid values, so they don't count as missing. The blog is
    the exception: the host reports a missing one as an empty string.
    """
    return {
        "followers": f"followers < {rules.followers_below}",
        "following": f"following < {rules.following_below}",
        "public_gists": "public_gists = 0",
        "public_repos": f"public_repos < {rules.repos_below}",
        "created": f"to_date(created_at) > DATE '{rules.created_after}'",
        "email": "email IS NULL",
        "bio": "bio IS NULL",
        "blog": "coalesce(blog, '') = ''",
        "same_day": "starred_at = to_date(created_at) AND starred_at = to_date(updated_at)",
        "hireable": "hireable IS NULL",
    }


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL ``conditions`` with AND, coalescing a null result to false."""
    return "coalesce({}, false)".format(" AND ".join(f"({sql})" for sql in conditions))


def deduplicate_stargazers(stargazers: DataFrame) -> DataFrame:
    """Deduplicate by target and login, keeping the earliest star."""
    return (
        stargazers.where("login IS NOT NULL")
        .groupBy("target_repo", "login")
        .agg(
            *named_exprs(date="to_date(min(starred_at))", starred_at="min(starred_at)")
        )
    )


def enrich_stargazers(
    stargazers: DataFrame,
    profiles: DataFrame,
    keep_time: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Join each star to its profile. Unmatched stars are dropped unless ``how`` is ``left``.

    ``starred_at`` becomes the date of the star; ``keep_time`` adds its timestamp as ``star_time``.
    """
    time_columns = ["starred_at AS star_time"] if keep_time else []
    stars = stargazers.selectExpr(
        "target_repo", "login AS username", *time_columns, "date AS starred_at"
    )
    return lookup_join(stars, profiles, ["username"], how).selectExpr(
        "target_repo", "* EXCEPT (target_repo)"
    )


def flag_profiles(
    enriched: DataFrame, rules: ProfileRules = DEFAULT_PROFILE_RULES
) -> DataFrame:
    """Add ``matches_fake_heuristic``: 1 where all ten conditions hold, else 0."""
    matches = all_of(profile_conditions(rules).values())
    return enriched.selectExpr("*", f"int({matches}) AS matches_fake_heuristic")


def real_stargazers(classified: DataFrame) -> DataFrame:
    """Filter to the stars that the rule does not flag."""
    return classified.where(IS_CLEAR)


def flagged_usernames(classified: DataFrame) -> DataFrame:
    """Return one row per target and account with a flagged star."""
    return classified.where(IS_FLAGGED).select("target_repo", "username").distinct()


def compute_profile_score(
    stargazers: DataFrame, classified: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count each target's listed, profiled, flagged and real stars, with the percentage flagged."""
    combined = union_all(
        [
            targets.select("target_repo"),
            stargazers.selectExpr("target_repo", "true AS is_listed"),
            classified.select("target_repo", "username", "matches_fake_heuristic"),
        ]
    )
    counts = combined.groupBy("target_repo").agg(
        *named_exprs(
            listed_stars="count(is_listed)",
            profiled_stars="count(matches_fake_heuristic)",
            fake_stars=f"count_if({IS_FLAGGED})",
            real_stars=f"count_if({IS_CLEAR})",
            fake_accounts=f"count(DISTINCT IF({IS_FLAGGED}, username, NULL))",
        )
    )
    return counts.selectExpr(
        "*", f"{percent('fake_stars', 'profiled_stars')} AS p_fake"
    )
