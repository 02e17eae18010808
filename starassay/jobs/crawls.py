"""Jobs that load raw API responses into star list and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.jobs.progress import resumable
from starassay.operators.crawls import audit_star_crawl, star_list_changes
from starassay.operators.monitoring import require_unique
from starassay.session import run_concurrently
from starassay.sources.profile_lookups import (
    LOOKUP_ORDER,
    get_current_profiles,
    get_latest_lookups,
    parse_lookups,
    get_malformed_lookups,
)
from starassay.sources.schemas import USER_PROFILE
from starassay.sources.star_pages import (
    extract_latest_stars,
    parse_pages,
    get_malformed_page_content,
)
from starassay.toolkit.keyed import KeyedTable
from starassay.toolkit.scratch import materialize, scratch_scope
from starassay.toolkit.skew import lookup_join
from starassay.toolkit.tables import store


def store_page_stars(parsed_pages: DataFrame, output: str) -> DataFrame:
    """Overwrite ``stargazers`` and ``quarantined_pages``, and return the stored stars."""
    stars, _ = run_concurrently(
        parsed_pages.sparkSession,
        lambda: store(extract_latest_stars(parsed_pages), f"{output}/stargazers"),
        lambda: store(
            get_malformed_page_content(parsed_pages), f"{output}/quarantined_pages"
        ),
    )
    return stars


def ingest_star_pages(responses: DataFrame, output: str) -> DataFrame:
    """Parse paginated responses once, quarantine malformed content, and store and return the stars."""
    with scratch_scope(responses.sparkSession):
        return store_page_stars(materialize(parse_pages(responses)), output)


def ingest_profile_lookups(lookups: DataFrame, output: str) -> DataFrame:
    """Overwrite ``profiles`` and ``quarantined_lookups``, and return the stored profiles."""
    with scratch_scope(lookups.sparkSession):
        parsed = materialize(parse_lookups(lookups))
        profiles, _ = run_concurrently(
            lookups.sparkSession,
            lambda: store(get_current_profiles(parsed), f"{output}/profiles"),
            lambda: store(
                get_malformed_lookups(parsed), f"{output}/quarantined_lookups"
            ),
        )
    return profiles


def refresh_star_lists(
    star_lists: KeyedTable,
    responses: DataFrame,
    targets: DataFrame,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Merge a newer crawl into stored ``(target_repo, login, starred_at)``; return the change log.

    The log is stored first and applying it is idempotent, so rerunning the job with the same
    responses completes an interrupted refresh.
    """
    spark = star_lists.spark

    def compute_changes() -> DataFrame:
        parsed = materialize(parse_pages(responses))
        crawl_audit = audit_star_crawl(parsed, targets)
        return star_list_changes(
            star_lists.read(), extract_latest_stars(parsed), crawl_audit
        )

    fingerprint = responses.selectExpr(
        "count(*) AS responses", "max(fetched_at) AS ended_at"
    ).first()
    with resumable(
        spark, output, "star_lists", run_id, fingerprint
    ) as run, scratch_scope(spark):
        change_log = run.stored("star_list_changes", compute_changes)
        changed = change_log.where("change IN ('inserted', 'updated', 'deleted')")
        star_lists.merge(
            changed.where("change <> 'deleted'").drop("change"),
            replacing=changed.select("target_repo", "login"),
        )
    return change_log


def store_profile_snapshot(snapshot: DataFrame, profiles: KeyedTable) -> KeyedTable:
    """Initialize a profile table for later upserts. Any lookup counts as newer than the snapshot."""
    require_unique(snapshot, "login")
    return profiles.replace(
        snapshot.selectExpr(
            *USER_PROFILE.names,
            "'snapshot' AS origin",
            "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
            "CAST(NULL AS BIGINT) AS lookup_id",
        )
    )


def upsert_profiles(profiles: KeyedTable, lookups: DataFrame) -> DataFrame:
    """Insert, replace or delete whole profiles using each login's latest lookup; return the table.

    Lookups that are no newer than the stored row are skipped, so reruns are idempotent. Only
    changed profiles are written, and nothing is written if a login would be duplicated.
    """
    requested_logins = lookups.select("login").distinct()
    existing = lookup_join(profiles.read(), requested_logins, ["login"], "left_semi")
    version_expr = f"struct({', '.join(LOOKUP_ORDER)})"
    fields = [f"profile.{name}" for name in USER_PROFILE.names if name != "login"]
    changes = (
        get_latest_lookups(parse_lookups(lookups), *fields)
        .join(
            existing.selectExpr("login", f"{version_expr} AS applied"), "login", "left"
        )
        .where(f"applied IS NULL OR {version_expr} > applied")
        .selectExpr(
            "* EXCEPT (applied)", "nvl2(applied, 'replaced', 'inserted') AS origin"
        )
    )
    with scratch_scope(profiles.spark):
        changes = materialize(changes)
        require_unique(changes, "login")
        upserts = changes.where("NOT is_deleted").drop("is_deleted")
        return profiles.merge(upserts, replacing=changes.select("login")).read()
