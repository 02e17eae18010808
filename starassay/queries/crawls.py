"""Queries that ingest raw API responses into star lists and profiles, and track crawl progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.jobs import crawls as jobs
from starassay.operators import crawls
from starassay.operators.history import sort_chronologically
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run
from starassay.sources.profile_lookups import parse_lookups
from starassay.sources.star_pages import parse_pages
from starassay.toolkit.keyed import KeyedTable
from starassay.toolkit.skew import latest_per_key


def ingest_star_pages(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Ingest paginated stargazer responses into a table with one row per star."""
    run = Run(spark, data_dir, options)
    return jobs.ingest_star_pages(run.documents("star_pages"), run.output)


def audit_star_crawl(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report each target's crawl completeness, API usage and the page to resume from."""
    run = Run(spark, data_dir, options)
    return crawls.audit_star_crawl(
        parse_pages(run.documents("star_pages")), run.targets()
    )


def refresh_star_lists(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Merge a newer crawl into the stored star lists and return the change log."""
    run = Run(spark, data_dir, options)
    star_lists = KeyedTable(spark, f"{run.output}/star_lists", ("target_repo", "login"))
    if not star_lists.exists():
        stargazers = run.stargazers().where("login IS NOT NULL").drop("date")
        star_lists.replace(latest_per_key(stargazers, star_lists.key, ["starred_at"]))
    pages = run.documents("star_pages")
    return jobs.refresh_star_lists(
        star_lists, pages, run.targets(), run.output, options.run_id
    )


def ingest_profile_lookups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Ingest user API responses into a profile table, excluding deleted accounts."""
    run = Run(spark, data_dir, options)
    return jobs.ingest_profile_lookups(run.documents("profile_lookups"), run.output)


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert newer lookups into the stored profile snapshot and remove deleted accounts."""
    run = Run(spark, data_dir, options)
    profiles = KeyedTable(spark, f"{run.output}/user_profiles", ("login",))
    if not profiles.exists():
        jobs.store_profile_snapshot(run.table("user_profiles"), profiles)
    merged = jobs.upsert_profiles(profiles, run.documents("profile_lookups"))
    return merged.selectExpr("login", "origin", "fetched_at", *crawls.RULE_FIELDS)


def pending_profile_lookups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write and return pending profile lookups with their retry times, oldest star first."""
    run = Run(spark, data_dir, options)
    pending = crawls.pending_lookups(run.stargazers(), run.table("profile_lookups"))
    sorted_pending = sort_chronologically(
        pending, "first_starred", tie_breakers=["login"], keys=()
    )
    return run.store("pending_lookups", sorted_pending)


def profile_version_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the SCD Type 2 history of the profile rule's fields to explain past classifications."""
    run = Run(spark, data_dir, options)
    versions = crawls.profile_versions(parse_lookups(run.documents("profile_lookups")))
    return run.store("profile_versions", versions)
