"""Progress tracking and change detection for interrupted or throttled API crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.sources.profile_lookups import LOOKUP_ORDER, filter_conclusive_lookups
from starassay.sources.responses import NOT_FOUND, SERVER_ERROR, THROTTLED
from starassay.sources.star_pages import RESPONSE_ORDER
from starassay.toolkit.ordering import RangePartitionedWindow
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join

# Seconds to wait before retrying a failed request.
THROTTLE_WAIT_SECONDS = 600
SERVER_ERROR_WAIT_SECONDS = 60

# The profile fields that the profile rule reads.
RULE_FIELDS = (
    "created_at",
    "updated_at",
    "bio",
    "blog",
    "email",
    "followers",
    "following",
    "public_gists",
    "public_repos",
    "hireable",
)

_CRAWL_STATE_EXPR = """CASE
    WHEN last_page < first_gap THEN 'complete'
    WHEN not_found > 0 THEN 'not_found'
    WHEN calls = 0 THEN 'not_started'
    ELSE 'partial' END"""

_CHANGE_TYPE_EXPR = """CASE
    WHEN stored_at IS NULL THEN 'inserted'
    WHEN fetched_at = stored_at THEN 'unchanged'
    WHEN fetched_at IS NOT NULL THEN 'updated'
    WHEN state = 'complete' THEN 'deleted'
    ELSE 'kept' END"""


def audit_star_crawl(parsed_pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's crawl state, request metrics and the page to resume from.

    Page 1 and the page after each response get an empty placeholder row. The first gap is then
    the lowest page without a usable response, found without sorting a target's pages.
    """
    responses = lookup_join(parsed_pages, targets, ["target_repo"], "left_semi")
    with_placeholders = union_all(
        [
            responses.selectExpr(
                "* EXCEPT (body, entries)", "entries IS NOT NULL AS is_usable"
            ),
            responses.selectExpr("target_repo", "page_no + 1L AS page_no"),
            targets.selectExpr("target_repo", "1L AS page_no"),
        ]
    )
    request_metrics = {
        "calls": "count(status)",
        "throttled": f"count_if({THROTTLED})",
        "server_errors": f"count_if({SERVER_ERROR})",
        "not_found": f"count_if({NOT_FOUND})",
    }
    recency = f"IF(is_usable, struct({', '.join(RESPONSE_ORDER)}), NULL)"
    page_stats = with_placeholders.groupBy("target_repo", "page_no").agg(
        *named_exprs(
            **request_metrics,
            is_good="count_if(is_usable) > 0",
            is_last=f"max_by(NOT has_next, {recency})",
            quota_left="min(quota_left)",
        )
    )
    target_stats = page_stats.groupBy("target_repo").agg(
        *named_exprs(
            **{metric: f"sum({metric})" for metric in request_metrics},
            good_pages="count_if(is_good)",
            min_quota_left="min(quota_left)",
            first_gap="min(IF(page_no >= 1 AND NOT is_good, page_no, NULL))",
            last_page="min(IF(page_no >= 1 AND is_last, page_no, NULL))",
        )
    )
    return target_stats.selectExpr("*", f"{_CRAWL_STATE_EXPR} AS state").selectExpr(
        "target_repo",
        "state",
        "IF(state IN ('partial', 'not_started'), int(first_gap), NULL) AS resume_page",
        "calls",
        "throttled",
        "server_errors",
        "good_pages",
        "min_quota_left",
    )


def star_list_changes(
    stored: DataFrame, fetched: DataFrame, crawl_audit: DataFrame
) -> DataFrame:
    """Diff the stored and fetched stars of the targets in an ``audit_star_crawl`` result.

    Both lists have one row per target and login. A star missing from ``fetched`` is marked deleted
    only if the crawl was complete, and is kept otherwise.
    """
    join_keys = ["target_repo", "login"]
    joined = stored.selectExpr(*join_keys, "starred_at AS stored_at").join(
        fetched.selectExpr(*join_keys, "starred_at AS fetched_at"), join_keys, "full"
    )
    return lookup_join(joined, crawl_audit, ["target_repo"]).selectExpr(
        *join_keys,
        f"{_CHANGE_TYPE_EXPR} AS change",
        "coalesce(fetched_at, stored_at) AS starred_at",
    )


def pending_lookups(stargazers: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the stargazers without a conclusive lookup, each with its earliest retry time."""
    logins = (
        stargazers.where("login IS NOT NULL")
        .groupBy("login")
        .agg(*named_exprs(first_starred="min(date)"))
    )
    attempt_stats = lookups.groupBy("login").agg(
        *named_exprs(
            attempts="count(*)",
            is_open=f"bool_and({THROTTLED} OR {SERVER_ERROR})",
            last_at="max(fetched_at)",
            status=f"max_by(status, struct({', '.join(LOOKUP_ORDER)}))",
        )
    )
    retry_delay = f"IF({THROTTLED}, {THROTTLE_WAIT_SECONDS}, {SERVER_ERROR_WAIT_SECONDS}) * INTERVAL '1' SECOND"
    return (
        logins.join(attempt_stats, "login", "left")
        .where("coalesce(is_open, true)")
        .selectExpr(
            "login",
            "first_starred",
            "coalesce(attempts, 0) AS attempts",
            "status AS last_status",
            f"last_at + {retry_delay} AS retry_at",
        )
    )


def profile_versions(parsed_lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's rule fields and deletion status."""
    fields = ", ".join(f"profile.{field} AS {field}" for field in RULE_FIELDS)
    states = filter_conclusive_lookups(parsed_lookups).selectExpr(
        "login", *LOOKUP_ORDER, f"struct(is_deleted, {fields}) AS state"
    )
    window = RangePartitionedWindow(["login"], LOOKUP_ORDER)
    changes = materialize(
        window.with_previous(window.sliced(materialize(states)), "state", "earlier")
        .where("NOT state <=> earlier")
        .drop("earlier")
    )
    versions = window.with_next(
        window.with_position(changes, "version"), "fetched_at", "valid_to"
    )
    return versions.selectExpr(
        "login",
        "int(version) AS version",
        "fetched_at AS valid_from",
        "valid_to",
        "state.*",
    )
