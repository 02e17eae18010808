"""Queries to ingest, correct, export and audit the event archive."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starassay.jobs import archive as jobs
from starassay.operators import identities
from starassay.operators.shards import audit_shards
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run
from starassay.sources.archive import archive_table


def scan_event_shards(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Export daily shards as Parquet and gzipped JSON, and summarise a date range of each."""
    run = Run(spark, data_dir, options)
    export_dir = f"{run.output}/shards/{options.run_id or uuid4().hex}"
    return jobs.export_shards(run.table("archive_events"), export_dir, options.days)


def ingest_archive_lines(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Ingest raw hourly files into typed daily shards, deduplicated to one row per event."""
    run = Run(spark, data_dir, options)
    archive = archive_table(spark, f"{run.output}/delivered_events")
    return jobs.ingest_lines(run.documents("archive_lines"), archive, run.output)


def quarantine_archive_lines(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Quarantine raw lines rejected by ingestion, writing their reasons and per-file counts."""
    run = Run(spark, data_dir, options)
    return jobs.quarantine_lines(run.documents("archive_lines"), run.output)


def merge_delivered_events(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert late and corrected events into a working copy of the archive; return daily counts."""
    run = Run(spark, data_dir, options)
    lines = run.documents("archive_lines")
    return jobs.merge_delivery(lines, run.working_archive(), run.output, options.run_id)


def audit_archive_shards(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report missing days, late rows, duplicates and invalid fields. Check before using scores."""
    run = Run(spark, data_dir, options)
    return audit_shards(run.events())


def identity_renames(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the full name history of renamed accounts and repositories."""
    run = Run(spark, data_dir, options)
    return identities.identity_renames(run.events())
