"""Parse user API responses. Only valid profiles and 404 responses are conclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.json_text import with_json_object
from starassay.sources.responses import NOT_FOUND, SUCCEEDED
from starassay.sources.schemas import USER_PROFILE
from starassay.sources.stargazers import flatten_profiles
from starassay.toolkit.skew import latest_per_key

# Ordering columns used to select the latest lookup per login.
LOOKUP_ORDER = ("fetched_at", "lookup_id")

# The profile rule cannot be applied without these fields.
_REQUIRED_PROFILE_FIELDS = (
    "followers",
    "following",
    "public_gists",
    "public_repos",
    "created_at",
    "updated_at",
)


def parse_lookups(lookups: DataFrame) -> DataFrame:
    """Add ``is_deleted`` and ``profile``, which is null unless the body is a valid profile."""
    has_required_fields = " AND ".join(
        f"profile.{field} IS NOT NULL" for field in _REQUIRED_PROFILE_FIELDS
    )
    parsed = with_json_object(
        lookups, f"IF({SUCCEEDED}, body, NULL)", USER_PROFILE, "profile"
    )
    return parsed.selectExpr(
        "* EXCEPT (profile)",
        f"{NOT_FOUND} AS is_deleted",
        f"IF({has_required_fields}, profile, NULL) AS profile",
    )


def filter_conclusive_lookups(parsed: DataFrame) -> DataFrame:
    """Keep the lookups that returned a valid profile or indicate a deleted account."""
    return parsed.where("is_deleted OR profile IS NOT NULL")


def get_latest_lookups(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return each login's latest conclusive lookup: time, id, ``is_deleted`` and ``columns``."""
    conclusive = filter_conclusive_lookups(parsed).selectExpr(
        "login", *LOOKUP_ORDER, "is_deleted", *columns
    )
    return latest_per_key(conclusive, ["login"], LOOKUP_ORDER)


def get_current_profiles(parsed: DataFrame) -> DataFrame:
    """Return the latest profile and fetch time for each account that still exists."""
    existing_accounts = get_latest_lookups(parsed, "profile", "body").where(
        "NOT is_deleted"
    )
    return flatten_profiles(existing_accounts, "fetched_at")


def get_malformed_lookups(parsed: DataFrame) -> DataFrame:
    """Return the successful lookups whose body is not a valid profile."""
    malformed = parsed.where(f"{SUCCEEDED} AND profile IS NULL")
    return malformed.select("lookup_id", "login", "fetched_at", "body")
