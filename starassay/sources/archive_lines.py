"""Parse raw hourly archive files: one JSON event per line, possibly malformed or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.functions.columns import named_exprs
from starassay.functions.json_text import with_json_object
from starassay.functions.times import parse_iso_date
from starassay.sources.schemas import ARCHIVE_EVENT, ARCHIVE_LINE_DOCUMENT, PAYLOAD
from starassay.toolkit.ordering import RangePartitionedWindow
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import latest_per_key

QUARANTINE_COLUMNS = ("line_id", "file_name", "reason", "line")

_REJECTION_REASON_SQL = r"""CASE
    WHEN line IS NULL OR NOT line RLIKE r'[^ \t\r\n]' THEN 'empty'
    WHEN event IS NULL THEN 'malformed'
    WHEN coalesce(event.id, '') = '' THEN 'bad_id'
    WHEN coalesce(event.type, '') = '' THEN 'bad_type'
    WHEN event.created_at IS NULL THEN 'bad_time' END"""


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped files at ``path`` as ``(line_id, file_name, line)`` rows.

    Lines are numbered in file arrival order, based on modification time.
    """
    order_exprs = {
        "landed_at": "_metadata.file_modification_time",
        "file_name": "_metadata.file_name",
        "block": "_metadata.file_block_start",
        "row": "monotonically_increasing_id()",
    }
    lines = materialize(
        spark.read.text(path).select(
            *named_exprs(delivery="0", line="value", **order_exprs)
        )
    )
    arrival_window = RangePartitionedWindow(["delivery"], list(order_exprs))
    numbered = arrival_window.with_position(arrival_window.sliced(lines), "line_id")
    return numbered.select("line_id", "file_name", "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the archive schema, with a rejection ``reason`` if it is invalid.

    The ``day`` partition comes from the file name, falling back to the event date.
    Supports both batch and streaming DataFrames.
    """
    file_date = parse_iso_date("left(file_name, 10)")
    events = with_json_object(
        lines, "line", ARCHIVE_LINE_DOCUMENT, "event", exact_numbers=True
    )
    has_payload_key = (
        "event IS NOT NULL AND array_contains(json_object_keys(line), 'payload')"
    )
    return with_json_object(events, "event.payload", PAYLOAD, "details").select(
        *named_exprs(
            line_id="line_id",
            file_name="file_name",
            reason=_REJECTION_REASON_SQL,
            line="line",
            id="event.id",
            type="event.type",
            actor="event.actor",
            repo="event.repo",
            org="event.org",
            action="details.action",
            payload=f"coalesce(event.payload, IF({has_payload_key}, 'null', NULL))",
            created_at="event.created_at",
            day=f"coalesce({file_date}, to_date(event.created_at))",
        )
    )


def get_accepted_events(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid events by id, keeping the last line to arrive."""
    valid_events = parsed.where("reason IS NULL").select(
        *ARCHIVE_EVENT.names, "action", "line_id"
    )
    return latest_per_key(valid_events, ["id"], ["line_id"])


def get_rejected_lines(parsed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the lines that are invalid or superseded by a later duplicate."""
    return parsed.join(accepted, "line_id", "left_anti").selectExpr(
        "line_id", "file_name", "coalesce(reason, 'superseded') AS reason", "line"
    )
