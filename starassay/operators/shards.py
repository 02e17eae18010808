"""Data quality checks for the daily event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.functions.events import IS_STAR
from starassay.functions.json_text import with_json_object
from starassay.sources.schemas import PAYLOAD
from starassay.toolkit.scratch import materialize


def summarise_shards(events: DataFrame) -> DataFrame:
    """Compute per-shard statistics for reconciling two copies of an archive."""
    return events.groupBy("day").agg(
        *named_exprs(
            n_rows="count(*)",
            n_stars=f"count_if({IS_STAR})",
            n_actors="count(DISTINCT actor)",
            n_repos="count(DISTINCT repo)",
            null_orgs="count_if(org IS NULL)",
            null_payloads="count_if(payload IS NULL)",
            first_at="min(created_at)",
            last_at="max(created_at)",
        )
    )


def audit_shards(events: DataFrame) -> DataFrame:
    """Count duplicates, late rows, invalid fields and hours covered per day, zero-filling gaps."""
    parsed = with_json_object(events, "payload", PAYLOAD, "document")
    quality_checks = {
        "late_rows": "count_if(to_date(created_at) < day)",
        "null_logins": "count_if(actor IS NULL)",
        "null_repos": "count_if(repo IS NULL)",
        "bad_payloads": "count_if(document IS NULL)",
    }
    hour_bit = "IF(to_date(created_at) = day, shiftleft(1, hour(created_at)), 0)"
    # Aggregate duplicates first so the window processes at most one row per id and shard.
    per_id = (
        parsed.groupBy("id", "day")
        .agg(
            *named_exprs(
                copies="count(*)", hours=f"bit_or({hour_bit})", **quality_checks
            )
        )
        .selectExpr("*", "min(day) OVER (PARTITION BY id) AS first_day")
    )
    per_day = materialize(
        per_id.groupBy("day").agg(
            *named_exprs(
                n_rows="sum(copies)",
                repeated_rows="sum(copies - 1)",
                seen_earlier="count_if(first_day < day)",
                **{check: f"sum({check})" for check in quality_checks},
                hours_covered="bigint(bit_count(bit_or(hours)))",
            )
        )
    )
    calendar = (
        per_day.agg(
            *named_exprs(first_day="min(day)", span="datediff(max(day), min(day))")
        )
        .selectExpr("first_day", "explode(sequence(0, span)) AS days_since")
        .selectExpr("first_day + days_since AS day")
    )
    return calendar.join(per_day, "day", "left").fillna(0)
