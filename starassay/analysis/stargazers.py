"""Analyze patterns among a target's stargazers that the profile rule alone doesn't detect.

``stargazers`` is the stargazer list read by ``sources.stargazers``. ``accounts`` is the output of
``join_account_profiles``: one row per target and account, with the earliest star.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, percent
from starassay.operators.profiles import (
    IS_FLAGGED,
    all_of,
    deduplicate_stargazers,
    enrich_stargazers,
    flag_profiles,
    profile_conditions,
)
from starassay.rules import DEFAULT_PROFILE_RULES, ProfileRules
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import top_n_per_group, lookup_join


def join_account_profiles(stargazers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each target's accounts to their profiles, keeping the earliest star's date and time."""
    return enrich_stargazers(
        deduplicate_stargazers(stargazers), profiles, keep_time=True
    )


def signup_waves(accounts: DataFrame, min_accounts: int = 5) -> DataFrame:
    """Find dates on which at least ``min_accounts`` of a target's stargazers signed up."""
    daily_signups = (
        _with_signup_date(accounts)
        .groupBy("target_repo", "signup_date")
        .agg(
            *named_exprs(
                accounts="count(*)",
                same_day_stars="count_if(starred_at = to_date(created_at))",
                first_star="min(star_time)",
                last_star="max(star_time)",
            )
        )
    )
    return daily_signups.selectExpr(
        "target_repo",
        "signup_date",
        "accounts",
        "accounts / sum(accounts) OVER (PARTITION BY target_repo) AS share",
        "same_day_stars",
        "first_star",
        "last_star",
    ).where(f"accounts >= {min_accounts}")


def login_families(stargazers: DataFrame, min_accounts: int = 4) -> DataFrame:
    """Find stems shared by at least ``min_accounts`` of a target's logins with a numeric suffix."""
    return (
        _with_login_stem(stargazers)
        .groupBy("target_repo", "stem")
        .agg(
            *named_exprs(
                accounts="count(*)",
                first_login="min(login)",
                first_star="min(starred_at)",
                last_star="max(starred_at)",
            )
        )
        .where(f"accounts >= {min_accounts}")
    )


def copied_bios(accounts: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Find bios shared by at least ``min_accounts`` stargazers, normalizing case and whitespace."""
    return (
        _with_bio_key(accounts)
        .groupBy("target_repo", "bio_key")
        .agg(
            *named_exprs(
                accounts="count(*)",
                first_created="min(created_at)",
                last_created="max(created_at)",
            )
        )
        .where(f"accounts >= {min_accounts}")
    )


def signup_wave_members(accounts: DataFrame) -> DataFrame:
    """Return ``(target_repo, login)`` for every account counted by ``signup_waves``."""
    return _members(
        _with_signup_date(accounts), signup_waves(accounts), "signup_date", "username"
    )


def login_family_members(stargazers: DataFrame) -> DataFrame:
    """Return ``(target_repo, login)`` for every login counted by ``login_families``."""
    return _members(
        _with_login_stem(stargazers), login_families(stargazers), "stem", "login"
    )


def copied_bio_members(accounts: DataFrame) -> DataFrame:
    """Return ``(target_repo, login)`` for every account counted by ``copied_bios``."""
    return _members(
        _with_bio_key(accounts), copied_bios(accounts), "bio_key", "username"
    )


def account_age_at_star(accounts: DataFrame) -> DataFrame:
    """Summarize account age in days at the time of starring, per target.

    Percentiles are exact, computed from a histogram with one-day bins.
    """
    age_cols = named_exprs(age="greatest(datediff(starred_at, to_date(created_at)), 0)")
    histogram = (
        accounts.groupBy("target_repo", *age_cols)
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY target_repo ORDER BY age) AS no_older",
            "sum(count) OVER (PARTITION BY target_repo) AS total",
        )
    )
    percentiles = {"p10_days": 10, "median_days": 50, "p90_days": 90}
    return histogram.groupBy("target_repo").agg(
        *named_exprs(
            accounts="sum(count)",
            same_day="sum(IF(age = 0, count, 0))",
            under_30_days="sum(IF(age < 30, count, 0))",
            **{
                name: f"min(age) FILTER (WHERE 100 * no_older >= {percentile} * total)"
                for name, percentile in percentiles.items()
            },
        )
    )


def rule_breakdown(
    enriched: DataFrame, rules: ProfileRules = DEFAULT_PROFILE_RULES
) -> DataFrame:
    """Count, per target and condition, the stars that meet it and those that fail only that one.

    ``enriched`` comes from ``enrich_stargazers``, so duplicate stars are counted, as in the score.
    """
    checks = {name: all_of([sql]) for name, sql in profile_conditions(rules).items()}
    results = enriched.select(
        "target_repo", *named_exprs(**{f"met_{name}": checks[name] for name in checks})
    )
    failure_count = " + ".join(f"int(NOT met_{name})" for name in checks)
    count_structs = ", ".join(
        f"""struct('{name}' AS condition, count(*) AS stars, count_if(met_{name}) AS passing,
            count_if(failures = 1 AND NOT met_{name}) AS sole_failures)"""
        for name in checks
    )
    return (
        results.selectExpr("*", f"{failure_count} AS failures")
        .groupBy("target_repo")
        .agg(*named_exprs(tallies=f"array({count_structs})"))
        .selectExpr("target_repo", "inline(tallies)")
    )


def flag_drift(
    accounts: DataFrame,
    newer_profiles: DataFrame,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Return stars whose flag changes when using ``get_current_profiles`` from a later crawl."""
    old_flags = flag_profiles(accounts, rules).selectExpr(
        "target_repo", "username", "starred_at", "matches_fake_heuristic AS old_flag"
    )
    return (
        flag_profiles(lookup_join(old_flags, newer_profiles, ["username"]), rules)
        .selectExpr(
            "target_repo",
            "username AS login",
            "starred_at",
            "fetched_at",
            "old_flag",
            "matches_fake_heuristic AS new_flag",
        )
        .where("old_flag <> new_flag")
    )


def estimate_profile_score(
    accounts: DataFrame,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
    sample_size: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Estimate each target's flagged percentage from a uniform sample of its accounts.

    Accounts are ordered by a seeded hash, so sampling is deterministic. A sample size of 400 gives
    a standard error of at most 2.5 percentage points.
    """
    flags = materialize(
        flag_profiles(accounts, rules).select(
            "target_repo", "username", "matches_fake_heuristic"
        )
    )
    population_sizes = flags.groupBy("target_repo").agg(
        *named_exprs(population="count(*)")
    )
    sample_order = [f"xxhash64({seed}, target_repo, username)", "username"]
    flagged_percent = percent(f"count_if({IS_FLAGGED})", "count(*)")
    sample_stats = (
        top_n_per_group(flags, ["target_repo"], sample_order, sample_size)
        .groupBy("target_repo")
        .agg(*named_exprs(sample_size="count(*)", estimated_p_fake=flagged_percent))
    )
    return population_sizes.join(sample_stats, "target_repo")


def _with_signup_date(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("*", "to_date(created_at) AS signup_date")


def _with_login_stem(stargazers: DataFrame) -> DataFrame:
    suffixed = deduplicate_stargazers(
        stargazers.where(r"login RLIKE r'[^0-9][0-9]+\z'")
    )
    return suffixed.select(
        "*", *named_exprs(stem=_lower_ascii("trim(TRAILING '0123456789' FROM login)"))
    )


def _with_bio_key(accounts: DataFrame) -> DataFrame:
    bio_key = _lower_ascii(r"trim(regexp_replace(bio, r'[ \t\r\n]+', ' '))")
    return accounts.where(r"bio RLIKE r'[^ \t\r\n]'").select(
        "*", *named_exprs(bio_key=bio_key)
    )


def _members(
    df: DataFrame, groups: DataFrame, group_key: str, login_col: str
) -> DataFrame:
    matched = lookup_join(df, groups, ["target_repo", group_key], "left_semi")
    return matched.selectExpr("target_repo", f"{login_col} AS login")


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
