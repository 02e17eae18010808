"""Helpers for creating and configuring a Spark session and running actions concurrently."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A cohort too large to broadcast is still useful as a runtime Bloom filter on the archive scan.
    # Spark caps the filter at 8 MiB regardless of the size of the creation side.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    # Capturing the call site of every column is not worth the overhead in a packaged job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs, so generated code does not need a per-session class loader. Iterative
    # jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Previous config values, per session and key, to restore when ``session_settings`` blocks exit.
_conf_override_stacks: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(
    list
)
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("starassay").config(
        map=_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the session's tuning settings.

    A key's original value is restored when the last block overriding it exits, in any thread.
    """
    with _overrides_lock:
        for key, value in settings.items():
            _conf_override_stacks[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                previous_value = _conf_override_stacks[spark, key].pop()
                if previous_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(action))
            for action in actions
        ]
        return [future.result() for future in futures]
