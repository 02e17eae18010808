"""Jobs that load raw archive files into the daily event archive, and export it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starassay.functions.columns import named_exprs, union_all
from starassay.jobs.progress import resumable
from starassay.operators.shards import summarise_shards
from starassay.rules import DayRange
from starassay.session import run_concurrently
from starassay.sources.archive import (
    SHARD_FORMATS,
    flatten_events,
    read_event_archive,
    write_event_shards,
)
from starassay.sources.archive_lines import (
    get_accepted_events,
    parse_lines,
    get_rejected_lines,
)
from starassay.sources.schemas import ARCHIVE_EVENT
from starassay.toolkit.publishing import SnapshotStore
from starassay.toolkit.scratch import materialize, scratch_scope
from starassay.toolkit.skew import lookup_join
from starassay.toolkit.tables import Table, store


def get_quarantine_publication(spark: SparkSession, output: str) -> SnapshotStore:
    """Return the snapshot store for rejected ``lines`` and their ``counts`` per file and reason."""
    return SnapshotStore(spark, f"{output}/quarantine", ["file_name"])


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse a batch of lines once and return its valid events, deduplicated by id.

    Rejected lines are quarantined, replacing earlier entries for the same files. Lines and counts
    are updated atomically, at a cost proportional to the batch size.
    """
    parsed = materialize(parse_lines(lines))
    accepted = materialize(get_accepted_events(parsed))
    quarantine = get_quarantine_publication(lines.sparkSession, output)
    draft = quarantine.draft(replacing=parsed.select("file_name").distinct())
    draft.write("lines", get_rejected_lines(parsed, accepted))
    by_reason = draft.read("lines").groupBy("file_name", "reason")
    draft.write("counts", by_reason.agg(*named_exprs(n_lines="count(*)")))
    draft.publish(["lines", "counts"])
    return accepted


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Validate a batch of lines without loading it, and return the quarantine table."""
    with scratch_scope(lines.sparkSession):
        validate_lines(lines, output)
    return get_quarantine_publication(lines.sparkSession, output).read("lines")


def merge_events(archive: Table, events: DataFrame) -> Table:
    """Upsert events by id, replacing all existing copies across shards."""
    return archive.merge(
        events.select(*ARCHIVE_EVENT.names), replacing=events.select("id")
    )


def ingest_lines(lines: DataFrame, archive: Table, output: str) -> DataFrame:
    """Load raw lines into a new or existing archive and return the accepted events, flattened."""
    accepted = validate_lines(lines, output)
    merge_events(archive, accepted)
    return accepted.selectExpr(
        "id",
        "line_id",
        "type",
        "actor.login AS actor",
        "actor.avatar_url",
        "repo.name AS repo",
        "org.login AS org",
        "action",
        "payload",
        "created_at",
        "day",
    )


def merge_delivery(
    lines: DataFrame, archive: Table, output: str, run_id: str | None = None
) -> DataFrame:
    """Merge raw lines into an existing archive and report the changes per day.

    The change summary is stored before the merge, so a resumed run produces the same report.
    """
    spark = archive.spark
    with scratch_scope(spark):
        incoming = validate_lines(lines, output)
        fingerprint = incoming.selectExpr(
            "count(*) AS events", "bit_xor(xxhash64(id, day))"
        ).first()
        with resumable(spark, output, "merge", run_id, tuple(fingerprint)) as run:
            changes = run.stored(
                "merge_changes",
                lambda: _summarize_merge_changes(archive.read(), incoming),
            )
            counts_after = (
                merge_events(archive, incoming)
                .read()
                .selectExpr(
                    "day",
                    "1 AS rows_after",
                    "nvl2(repo.name, 0, 1) AS null_repos_after",
                )
            )
            return store(
                _totals_by_day(changes, counts_after), f"{output}/merge_report"
            )


def export_shards(events: DataFrame, output: str, days: DayRange) -> DataFrame:
    """Export nested events in every shard format, then read back and summarise ``days`` of each.

    The ``<output>/<format>`` directories must not exist yet.
    """
    spark = events.sparkSession

    def export(fmt: str) -> DataFrame:
        write_event_shards(events, f"{output}/{fmt}", fmt)
        shards = flatten_events(read_event_archive(spark, f"{output}/{fmt}", days, fmt))
        return summarise_shards(shards).selectExpr(f"'{fmt}' AS format", "*")

    return union_all(
        run_concurrently(spark, *[partial(export, fmt) for fmt in SHARD_FORMATS])
    )


def _summarize_merge_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    incoming_ids = incoming.selectExpr("id", "id AS replaced_id")
    existing_counts = materialize(
        lookup_join(existing.select("id", "day"), incoming_ids, ["id"], "left")
        .groupBy("day", "replaced_id")
        .agg(*named_exprs(rows_before="count(*)", rows_removed="count(replaced_id)"))
    )
    matched_ids = existing_counts.selectExpr(
        "replaced_id AS id", "true AS was_stored"
    ).distinct()
    incoming_counts = incoming.join(matched_ids, "id", "left").selectExpr(
        "day",
        "nvl2(was_stored, 1, 0) AS rows_updated",
        "nvl2(was_stored, 0, 1) AS rows_inserted",
    )
    return _totals_by_day(existing_counts.drop("replaced_id"), incoming_counts)


def _totals_by_day(*counts: DataFrame) -> DataFrame:
    combined = union_all(counts)
    totals = {
        name: f"coalesce(sum({name}), 0)" for name in combined.columns if name != "day"
    }
    return combined.groupBy("day").agg(*named_exprs(**totals))
