"""Builders for test input rows and tables. All accounts, repositories and texts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starassay.sources.archive import flatten_events
from starassay.sources.schemas import INPUT_TABLES
from starassay.toolkit.files import StoragePath

BASE_TIME = datetime(2023, 3, 1, 12)

_event_ids = count(1)


def event(
    actor: str | None,
    repo: str | None,
    event_type: str = "WatchEvent",
    at: datetime = BASE_TIME,
    *,
    day: date | None = None,
    org: str | None = "owner",
    payload: str | None = "{}",
    event_id: str | None = None,
) -> dict:
    """Build an archive event row. The organisation defaults to the repository's owner."""
    if org == "owner":
        org = repo and repo.split("/")[0]
    return {
        "id": event_id or str(next(_event_ids)),
        "type": event_type,
        "actor": {"id": None, "login": actor, "avatar_url": None},
        "repo": {"id": None, "name": repo},
        "org": None if org is None else {"login": org},
        "payload": payload,
        "created_at": at,
        "day": day or at.date(),
    }


def make_star_events(
    actors: Iterable[str], repos: Iterable[str], at: datetime = BASE_TIME
) -> list[dict]:
    """Build a star event for every combination of actor and repository."""
    repos = list(repos)
    return [event(actor, repo, at=at) for actor in actors for repo in repos]


def make_targets(*repos: str) -> list[dict]:
    """Build a watch list row for each repository."""
    return [{"target_repo": repo, "drill_down": True} for repo in repos]


def profile(login: str, at: datetime = BASE_TIME, **fields: object) -> dict:
    """Build an empty profile with ``at`` as its creation and last update time."""
    url = f"https://api.host.example/users/{login}"
    return {
        "login": login,
        "created_at": at,
        "updated_at": at,
        **dict.fromkeys(["followers", "following", "public_gists", "public_repos"], 0),
        **dict.fromkeys(["starred_url", "subscriptions_url", "url"], url),
        **fields,
    }


def make_star_record(
    target_repo: str, login: str | None, at: datetime = BASE_TIME
) -> dict:
    """Build one row of a fetched star list."""
    return {"target_repo": target_repo, "user": {"login": login}, "starred_at": at}


def as_json(document: object, **options: object) -> str:
    """Serialise a document to JSON using the host API's timestamp format."""
    return json.dumps(
        document, default=lambda timestamp: f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", **options
    )


def make_archive_lines(events: Iterable[dict]) -> list[dict]:
    """Convert archive events to a batch of raw JSON lines, each assigned to a file for its day."""
    return [
        {
            "line_id": line_id,
            "file_name": f"{row['day']}-0.json.gz",
            "line": as_json(row | {"payload": json.loads(row["payload"])}),
        }
        for line_id, row in enumerate(events)
    ]


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows of one input table as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name])),
        path,
    )


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is DDL or an input table name."""
    struct_type = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    rows = [
        r if isinstance(r, dict) else dict(zip(struct_type.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of flattened events from archive rows."""
    return flatten_events(make_df(spark, events, "archive_events"))


@contextmanager
def stopping_at(ending: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or ``after`` a write, and assert that the block raises.

    ``ending`` is the path suffix of the Spark output directory or metadata file to fail on.
    """

    def inject_failure(write: Callable, get_path: Callable[..., str]) -> Callable:
        def write_or_fail(
            instance: object, name: str, /, *args: object, **kwargs: object
        ) -> None:
            should_fail = get_path(instance, name).endswith(f"/{ending}")
            if after or not should_fail:
                write(instance, name, *args, **kwargs)
            if should_fail:
                raise RuntimeError("stopped for the test")

        return write_or_fail

    data_writers = {
        name: inject_failure(getattr(DataFrameWriter, name), lambda _, path: path)
        for name in ("save", "parquet")
    }
    metadata_writers = {
        name: inject_failure(
            getattr(StoragePath, name),
            lambda folder, file_name: f"{folder.path}/{file_name}",
        )
        for name in ("write_note", "add_note")
    }
    with (
        patch.multiple(DataFrameWriter, **data_writers),
        patch.multiple(StoragePath, **metadata_writers),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
