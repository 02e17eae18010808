"""Track the completed stages of a run so that it can resume after an interruption."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starassay.toolkit.files import StoragePath
from starassay.toolkit.tables import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks a run that writes to ``output``, with one file in ``markers`` per completed stage."""

    spark: SparkSession
    output: str
    markers: StoragePath

    def is_finished(self, stage: str) -> bool:
        """Return whether this run has completed ``stage``."""
        return bool(self.notes(stage))

    def notes(self, stage: str) -> dict[str, Any]:
        """Return the metadata of a completed stage, such as its ``row_count``."""
        return self.markers.read_note(f"{stage}.json")

    def finish(self, stage: str, **metadata: Any) -> None:
        """Mark ``stage`` as completed. Call this only after its output is safely stored."""
        self.markers.write_note(
            f"{stage}.json", finished_at=str(datetime.now(UTC)), **metadata
        )
        _log.info("%s: finished %s %s", self.markers.path, stage, metadata or "")

    def has_stored(self, stage: str) -> bool:
        """Return whether this run has written the table for ``stage`` and it is still intact."""
        return (
            self.is_finished(stage)
            and Table(self.spark, f"{self.output}/{stage}").exists()
        )

    def stored(
        self, stage: str, build: Callable[[], DataFrame], **table_options: str
    ) -> DataFrame:
        """Read the table ``<output>/<stage>``, building and writing it first if it is incomplete."""
        table = Table(self.spark, f"{self.output}/{stage}", **table_options)
        if not self.has_stored(stage):
            self.finish(stage, row_count=table.replace(build()).read().count())
        return table.read()


@contextmanager
def resumable(
    spark: SparkSession,
    output: str,
    job: str,
    run_id: str | None = None,
    settings: object = None,
) -> Iterator[ProgressTracker]:
    """Yield a progress tracker for a run of ``job``, stored in ``<output>/_runs/<job>/<run_id>``.

    Without a ``run_id``, the last unnamed run is resumed if it was interrupted; otherwise a new one
    starts. ``settings`` are the parameters that the stages depend on. A run is never resumed with
    different settings, which would mix two sets of results.
    """
    runs_dir = StoragePath(spark, f"{output}/_runs/{job}")

    def get_run(name: str) -> ProgressTracker:
        return ProgressTracker(
            spark, output, StoragePath(spark, f"{runs_dir.path}/{name}")
        )

    def has_same_settings(run: ProgressTracker) -> bool:
        return run.notes("start").get("settings") == repr(settings)

    if run_id is None:
        run = get_run(runs_dir.read_note("latest.json").get("name", "none"))
        if run.is_finished("end") or not has_same_settings(run):
            name = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            runs_dir.write_note("latest.json", name=name)
            run = get_run(name)
    elif re.fullmatch(r"[\w.-]+", run_id):
        run = get_run(f"id-{run_id}")
    else:
        raise ValueError(
            f"run id {run_id!r} may hold only letters, digits, '.', '_' and '-'"
        )
    if not run.is_finished("start"):
        run.finish("start", settings=repr(settings))
    if not has_same_settings(run):
        raise ValueError(
            f"run {run_id} began with {run.notes('start')}; use a new run id"
        )
    yield run
    run.finish("end")
