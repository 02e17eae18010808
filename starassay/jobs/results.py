"""Publish the activity detector's result tables and expose them to Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starassay.jobs.progress import ProgressTracker
from starassay.operators.actors import ACTOR_OVERLAPS
from starassay.operators.labels import (
    IS_SUSPECTED,
    LABEL_COLUMNS,
    compute_activity_score,
)
from starassay.plans.activity import ActivityClassification
from starassay.session import run_concurrently
from starassay.toolkit.publishing import PendingSnapshot, SnapshotStore, Snapshot

# Result tables are named after the ``ActivityResult`` attribute that they hold. The labels table
# must come first, and the scores aggregated from it last.
FULL_RESULTS = ("actors", "actions", "repo_labels", "repo_members", "scores")
BRIEF_RESULTS = ("actor_labels", "scores")

_OVERLAPS = [
    prefix + name for prefix in ("n_", "p_", "") for name in ACTOR_OVERLAPS.values()
]
# Maps each view name to its source table and query template.
_VIEWS = {
    "actor_similarity": (
        "actors",
        f"SELECT target_repo, actor, {', '.join(_OVERLAPS)} FROM {{}}",
    ),
    "repo_clusters": ("repo_labels", "SELECT * EXCEPT (fake_acct) FROM {}"),
    "suspicious_repos": (
        "repo_labels",
        f"""SELECT target_repo, repo, n_actors, n_partners, n_actor_overlap, p_actor_overlap
        FROM {{}} WHERE {IS_SUSPECTED}""",
    ),
    "repo_members": ("repo_members", "SELECT * FROM {}"),
}


def published_results(spark: SparkSession, output: str) -> SnapshotStore:
    """Return the snapshot store for the detector's tables in ``output``."""
    return SnapshotStore(spark, f"{output}/activity", ["target_repo"])


def read_published_labels(
    results: SnapshotStore, snapshot: Snapshot | None = None
) -> DataFrame:
    """Read every member's labels as of ``snapshot``, which defaults to the current one."""
    snapshot = snapshot or results.current()
    table = (snapshot.tables if snapshot else FULL_RESULTS)[0]
    return results.read(table, snapshot).select("target_repo", *LABEL_COLUMNS)


def write_results(
    result: ActivityClassification,
    output: str,
    names: Sequence[str] = FULL_RESULTS,
    only: DataFrame | None = None,
) -> Snapshot:
    """Atomically replace all tables or, given ``only``, just the rows for those targets.

    A partial update writes only those targets' rows, regardless of table size.
    """
    draft = published_results(result.cohort.sparkSession, output).draft(replacing=only)
    _write_missing(draft, names, lambda: result, result.targets)
    return draft.publish(names)


def resume_results(
    run: ProgressTracker,
    detect: Callable[[], ActivityClassification],
    targets: DataFrame,
    prefix: str = "",
) -> Snapshot:
    """Publish the full results within a resumable run, calling ``detect`` only if needed.

    Each table write and the final publish is a separate stage, whose name starts with ``prefix``.
    """
    results = published_results(run.spark, run.output)
    stage = f"{prefix}published"
    author = f"{run.markers.path}/{prefix}"
    recorded_snapshot = results.release(run.notes(stage).get("release", 0))
    for snapshot in (recorded_snapshot, results.current()):
        if snapshot and snapshot.author == author:
            break
    else:

        def record_progress(name: str) -> None:
            run.finish(prefix + name, row_count=draft.read(name).count())

        draft = results.draft(author)
        _write_missing(draft, FULL_RESULTS, detect, targets, record_progress)
        snapshot = draft.publish(FULL_RESULTS)
    run.finish(stage, release=snapshot.number)
    return snapshot


def register_views(
    spark: SparkSession, output: str, database: str | None = None
) -> None:
    """Register ``actor_similarity``, ``repo_clusters``, ``suspicious_repos`` and ``repo_members``.

    Views read the snapshot that is current at query time, even if another application published it.
    They are session-scoped by default. With ``database`` they are persisted in the catalog, along
    with one view per table. Results without evidence tables get none of the four named views.
    """
    results = published_results(spark, output)
    if not (snapshot := results.current()):
        raise FileNotFoundError(f"no results have been published in {output}")
    views, view_prefix = _VIEWS, "TEMPORARY VIEW "
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        table_views = {table: (table, "SELECT * FROM {}") for table in snapshot.tables}
        views, view_prefix = table_views | _VIEWS, f"VIEW {database}."
    statements = [
        f"CREATE OR REPLACE {view_prefix}{name} AS {query.format(f'({results.live_sql(table)})')}"
        for name, (table, query) in views.items()
        if table in snapshot.tables
    ]
    run_concurrently(
        spark, *[partial(spark.sql, statement) for statement in statements]
    )


def _write_missing(
    draft: PendingSnapshot,
    names: Sequence[str],
    detect: Callable[[], ActivityClassification],
    targets: DataFrame | None,
    on_written: Callable[[str], None] = lambda name: None,
) -> None:
    def write_if_missing(name: str, build: Callable[[], DataFrame]) -> None:
        if not draft.has(name):
            draft.write(name, build())
        on_written(name)

    *detail_tables, scores_table = names
    result = None if all(map(draft.has, detail_tables)) else detect()
    writes = [
        partial(write_if_missing, name, partial(getattr, result, name))
        for name in detail_tables
    ]
    run_concurrently(draft.publication.spark, *writes)
    write_if_missing(
        scores_table,
        lambda: compute_activity_score(draft.read(detail_tables[0]), targets),
    )
