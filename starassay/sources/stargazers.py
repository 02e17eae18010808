"""Read ingested star records and profile snapshots from Parquet or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starassay.functions.json_text import with_json_object
from starassay.sources.schemas import STAR_RECORD, USER_PROFILE
from starassay.toolkit.files import infer_format, read_records
from starassay.toolkit.keyed import read_current_records
from starassay.toolkit.skew import lookup_join

# An account's public profile URL is this prefix followed by its login.
PROFILE_URL_PREFIX = "https://github.com/"

_GITHUB_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def read_stargazers(
    spark: SparkSession, path: str, targets: DataFrame, fmt: str | None = None
) -> DataFrame:
    """Read the star records of the target repositories; see ``listed_stars``."""
    return listed_stars(read_records(spark, path, STAR_RECORD, fmt), targets)


def listed_stars(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(target_repo, login, starred_at, date)`` for targets' stars, keeping duplicates."""
    stars = records.selectExpr(
        "target_repo", "user.login", "starred_at", "to_date(starred_at) AS date"
    )
    return lookup_join(stars, targets, ["target_repo"], "left_semi")


def read_user_profiles(
    spark: SparkSession, path: str, fmt: str | None = None
) -> DataFrame:
    """Read a profile snapshot or upserted table into the ``flatten_profiles`` schema.

    JSON lines that are not objects with a login identify no account and are skipped.
    """
    if (fmt or infer_format(path)) == "json":
        lines = spark.read.text(path).toDF("body")
        records = with_json_object(lines, "body", USER_PROFILE, "profile")
    else:
        record = F.struct("*")
        records = read_current_records(spark, path, USER_PROFILE, fmt).select(
            record.alias("profile"),
            F.to_json(record, _GITHUB_JSON_OPTIONS).alias("body"),
        )
    return flatten_profiles(
        records.selectExpr("*", "profile.login").where("login IS NOT NULL")
    )


def flatten_profiles(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten ``(login, profile, body)`` into columns, including the raw JSON and profile URL."""
    fields = [
        f"profile.{name}" for name in USER_PROFILE.names if name not in ("login", "url")
    ]
    return records.selectExpr(
        "login AS username",
        *passthrough_columns,
        *fields,
        "body AS raw_data",
        "profile.url",
        f"concat('{PROFILE_URL_PREFIX}', login) AS user_url",
    )
