"""Jobs that run the profile detector and publish its report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starassay.functions.columns import create_literal_df
from starassay.jobs.crawls import ingest_profile_lookups, store_page_stars
from starassay.operators.crawls import audit_star_crawl
from starassay.operators.monitoring import require_unique
from starassay.operators.profiles import enrich_stargazers, flag_profiles
from starassay.plans.profiles import ProfileResult, detect_from_profiles
from starassay.rules import DEFAULT_PROFILE_RULES, ProfileRules
from starassay.session import run_concurrently
from starassay.sources.star_pages import parse_pages
from starassay.toolkit.scratch import materialize, scratch_scope
from starassay.toolkit.skew import lookup_join
from starassay.toolkit.tables import Table, store

REPORT_FORMATS = ("parquet", "csv", "json")


def run_profile_detector(
    stargazers: DataFrame,
    profiles: DataFrame,
    targets: DataFrame,
    output: str,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Classify the targets' stargazers, overwrite the result tables and return the stored scores.

    Fails before writing anything if a login has duplicate profiles, as its stars would count twice.
    """
    require_unique(profiles, "username")
    result = detect_from_profiles(stargazers, profiles, targets, rules)
    classified = store(result.classified, f"{output}/classified_stargazers")
    result = ProfileResult(targets, stargazers, classified)
    return _store_summaries(result, result.scores, output)


def run_profile_detector_from_responses(
    pages: DataFrame,
    lookups: DataFrame,
    targets: DataFrame,
    output: str,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Compute and store scores from raw API responses, including each target's crawl state.

    Unknown repositories and incomplete lists are reported in ``crawl_audit`` and don't fail the job.
    """
    spark = pages.sparkSession
    with scratch_scope(spark):
        parsed = materialize(parse_pages(pages))
        stars, crawl_audit, profiles = run_concurrently(
            spark,
            lambda: store_page_stars(parsed, output),
            lambda: store(audit_star_crawl(parsed, targets), f"{output}/crawl_audit"),
            lambda: ingest_profile_lookups(lookups, output),
        )
    stargazers = lookup_join(stars, targets, ["target_repo"], "left_semi")
    enriched = store(
        enrich_stargazers(stargazers, profiles), f"{output}/enriched_stargazers"
    )
    classified = store(
        flag_profiles(enriched, rules), f"{output}/classified_stargazers"
    )
    result = ProfileResult(targets, stargazers, classified)
    crawl_states = crawl_audit.selectExpr("target_repo", "state AS crawl_state")
    # Logins are unique within a crawled list, so flagged accounts equal flagged stars.
    scores = crawl_states.join(result.scores.drop("fake_accounts"), "target_repo")
    return _store_summaries(result, scores, output)


def write_report(
    history: DataFrame, output: str, formats: Sequence[str] = REPORT_FORMATS
) -> DataFrame:
    """Overwrite ``star_report/<format>``, then read back and return the first format.

    Each series is written to a single file, sorted by date; it has at most one row per calendar day.
    The output paths are recorded in ``report_locations``.
    """
    spark = history.sparkSession
    tables = {
        fmt: Table(spark, f"{output}/star_report/{fmt}", fmt=fmt) for fmt in formats
    }
    with scratch_scope(spark):
        by_target = materialize(history).repartition("target_repo")
        sorted_history = by_target.sortWithinPartitions("target_repo", "series", "date")
        run_concurrently(
            spark,
            *[partial(table.replace, sorted_history) for table in tables.values()],
        )
    location_rows = [(fmt, table.path) for fmt, table in tables.items()]
    locations = create_literal_df(
        spark, location_rows, "format string, location string"
    )
    store(locations, f"{output}/report_locations")
    return tables[formats[0]].read()


def _store_summaries(
    result: ProfileResult, scores: DataFrame, output: str
) -> DataFrame:
    stored_scores, *_ = run_concurrently(
        scores.sparkSession,
        lambda: store(scores, f"{output}/profile_scores"),
        lambda: store(result.flagged_usernames, f"{output}/flagged_usernames"),
        lambda: store(result.history, f"{output}/star_history"),
    )
    return stored_scores
