"""Parse paginated stargazer API responses, handling retries, overlaps and truncated bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import union_all
from starassay.functions.json_text import with_json_array, with_json_object
from starassay.sources.responses import SUCCEEDED
from starassay.sources.schemas import STAR_ENTRY
from starassay.toolkit.skew import latest_per_key

# Ordering columns used to select the latest response to a repeated request.
RESPONSE_ORDER = ("fetched_at", "response_id")

_IS_VALID_ENTRY = "login IS NOT NULL AND starred_at IS NOT NULL"


def parse_pages(responses: DataFrame) -> DataFrame:
    """Add ``entries``, which is null unless the call succeeded with one complete JSON array."""
    return with_json_array(responses, f"IF({SUCCEEDED}, body, NULL)", "entries")


def extract_latest_stars(parsed: DataFrame) -> DataFrame:
    """Return the latest star per target and login, using each page's latest valid response."""
    entries = _explode_latest_pages(parsed).where(_IS_VALID_ENTRY)
    stars = latest_per_key(
        entries.select("target_repo", "login", "starred_at", "page_no"),
        ["target_repo", "login"],
        ["starred_at", "-bigint(page_no)"],
    )
    return stars.selectExpr(
        "target_repo", "login", "starred_at", "to_date(starred_at) AS date", "page_no"
    )


def get_malformed_page_content(parsed: DataFrame) -> DataFrame:
    """Return malformed bodies of successful responses and invalid entries on the latest pages."""
    source_columns = ("response_id", "target_repo", "page_no")
    malformed_bodies = parsed.where(f"{SUCCEEDED} AND entries IS NULL")
    invalid_entries = _explode_latest_pages(parsed).where(f"NOT ({_IS_VALID_ENTRY})")
    return union_all(
        [
            malformed_bodies.selectExpr(
                *source_columns, "'bad_body' AS reason", "body AS text"
            ),
            invalid_entries.selectExpr(
                *source_columns, "'bad_entry' AS reason", "entry AS text"
            ),
        ]
    )


def _explode_latest_pages(parsed: DataFrame) -> DataFrame:
    page_keys = ["target_repo", "page_no"]
    valid_pages = parsed.where("entries IS NOT NULL").select(
        *page_keys, *RESPONSE_ORDER, "entries"
    )
    latest_pages = latest_per_key(valid_pages, page_keys, RESPONSE_ORDER)
    entries = latest_pages.selectExpr(
        *page_keys, "response_id", "explode(entries) AS entry"
    )
    return with_json_object(entries, "entry", STAR_ENTRY, "star").selectExpr(
        *entries.columns, "star.user.login", "star.starred_at"
    )
