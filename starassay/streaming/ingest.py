"""Streaming ingestion of raw archive lines and profile lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.session import run_concurrently
from starassay.sources.archive_lines import QUARANTINE_COLUMNS, parse_lines
from starassay.sources.profile_lookups import (
    LOOKUP_ORDER,
    get_latest_lookups,
    parse_lookups,
    get_malformed_lookups,
)
from starassay.sources.schemas import ARCHIVE_EVENT
from starassay.streaming.change_log import make_upsert_reducer
from starassay.streaming.runner import LiveTable, StreamJob
from starassay.toolkit.skew import latest_per_key


def stream_archive_ingest(lines: DataFrame, job: StreamJob) -> LiveTable:
    """Write deduplicated events to ``events`` and append rejected lines to ``quarantined_lines``.

    Events are deduplicated by id, type and timestamp, and partitioned by event date. A duplicate
    may arrive years later, so the table itself serves as the deduplication state: each batch is
    checked only against the partitions for its own days.
    """
    dedup_keys = ["day", "id", "type", "created_at"]
    events = job.daily_rows("events", ARCHIVE_EVENT, dedup_keys)
    quarantine = job.log("quarantined_lines")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = batch_df.where("reason IS NULL").select(
            *ARCHIVE_EVENT.names, "line_id"
        )
        rejected = batch_df.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
        run_concurrently(
            job.spark,
            lambda: events.add(
                latest_per_key(accepted, dedup_keys, ["line_id"]), batch_id
            ),
            lambda: quarantine.append(rejected, batch_id),
        )

    parsed = parse_lines(lines).withColumn("day", F.to_date("created_at"))
    return LiveTable(job.start(parsed, process_batch), events)


def stream_profile_state(lookups: DataFrame, job: StreamJob) -> LiveTable:
    """Upsert each login's latest conclusive lookup, with its full ``profile``, into ``accounts``.

    Deleted accounts remain as tombstones, so a late-arriving older lookup cannot restore them.
    Malformed bodies are appended to ``quarantined_lookups``.
    """
    accounts = job.log("accounts", make_upsert_reducer(["login"], LOOKUP_ORDER))
    quarantine = job.log("quarantined_lookups")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            job.spark,
            lambda: accounts.append(get_latest_lookups(batch_df, "profile"), batch_id),
            lambda: quarantine.append(get_malformed_lookups(batch_df), batch_id),
        )

    return LiveTable(job.start(parse_lookups(lookups), process_batch), accounts)
