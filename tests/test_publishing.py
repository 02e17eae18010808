"""Test atomic multi-table publishing: crashes at each write, upserts by key, and live queries."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starassay.toolkit.files import StoragePath
from starassay.toolkit.keyed import KeyedTable
from starassay.toolkit.publishing import SnapshotStore, Snapshot
from tests.builders import make_df

TABLES = ("first", "second")


@pytest.fixture
def publication(spark, output) -> SnapshotStore:
    return SnapshotStore(spark.newSession(), output, ["key"])


def publish_rows(
    store: SnapshotStore, df: DataFrame, keys: str | None = None
) -> Snapshot:
    keys_to_replace = (
        None if keys is None else make_df(store.spark, zip(keys), "key string")
    )
    draft = store.draft(replacing=keys_to_replace)
    for table in TABLES:
        draft.write(table, df)
    return draft.publish(TABLES)


def publish(store: SnapshotStore, keys: str | None = None, **values: int) -> Snapshot:
    df = make_df(store.spark, values.items(), "key string, value int").coalesce(1)
    return publish_rows(store, df, keys)


def content(store: SnapshotStore, snapshot: Snapshot | None = None) -> dict[str, int]:
    """Return the rows as a dict, asserting that both tables match and keys are unique.

    If no snapshot is given, read the second table through a live query.
    """
    first_df, second_df = (store.read(table, snapshot) for table in TABLES)
    if snapshot is None:
        second_df = store.spark.sql(store.live_sql("second"))
    rows = sorted(first_df.collect())
    assert rows == sorted(second_df.collect()) and len(rows) == len(dict(rows))
    return dict(rows)


def run_with_crash_at_write(write_number: int, job: Callable[[], object]) -> bool:
    """Run a job, injecting a crash before its n-th data or metadata write. Return whether it crashed."""
    write_counter = count(1)

    def inject_crash(write: Callable) -> Callable:
        def write_or_crash(*args: object, **kwargs: object) -> None:
            if next(write_counter) == write_number:
                raise InterruptedError
            write(*args, **kwargs)

        return write_or_crash

    with (
        patch.object(DataFrameWriter, "parquet", inject_crash(DataFrameWriter.parquet)),
        patch.object(StoragePath, "write_note", inject_crash(StoragePath.write_note)),
    ):
        try:
            job()
        except InterruptedError:
            return True
    return False


def file_sizes(path: str) -> dict[Path, int]:
    return {
        file: file.stat().st_size for file in Path(path).rglob("*") if file.is_file()
    }


@pytest.mark.parametrize(("keys", "after"), [(None, {"a": 3}), ("a", {"a": 3, "b": 2})])
def test_crash_at_any_write_leaves_all_tables_unchanged(publication, keys, after):
    publish(publication, c=0)
    publish(publication, a=1, b=2)
    for write_number in count(1):
        if not run_with_crash_at_write(
            write_number, lambda: publish(publication, keys, a=3)
        ):
            break
        assert content(publication) == {"a": 1, "b": 2}
    assert write_number > 2 * len(TABLES)
    assert content(publication) == after


def test_updates_upsert_and_delete_keys_and_keep_earlier_snapshots_readable(
    publication,
):
    first = publish(publication, **{f"k{n}": n for n in range(900)}, a=1, b=2)
    original = content(publication)
    original_df = publication.read("first")
    second = publish(publication, "ac", a=3, c=4)
    third = publish(publication, "bc", c=5)
    assert (third.side, third.patch) == (first.side, 2)
    assert content(publication) | {"b": 2} == original | {"a": 3, "c": 5}
    assert "b" not in content(publication)

    publish(publication, d=6)
    assert content(publication, publication.release(second.number)) == original | {
        "a": 3,
        "c": 4,
    }
    assert dict(original_df.collect()) == original
    # This reuses the first snapshot's storage slot (`side`), whose stale patches must be ignored.
    publish(publication, a=7, b=8)
    assert content(publication) == {"a": 7, "b": 8}
    assert publication.release(second.number) is None
    with pytest.raises(FileNotFoundError):
        publication.read("first", second)


def test_patches_are_compacted_when_count_or_size_exceeds_limit(publication):
    publish(publication, a=1, b=2)
    publication.spark.conf.set("spark.starassay.maxPatches", "1")
    assert [publish(publication, "a", a=value).patch for value in (3, 4)] == [1, 0]
    publication.spark.conf.unset("spark.starassay.maxPatches")
    large_df = publication.spark.range(9_000).selectExpr(
        "'c' AS key", "hash(id) AS value"
    )
    assert [
        publish_rows(publication, large_df, "c").patch,
        publish(publication, "c").patch,
    ] == [1, 0]
    assert content(publication) == {"a": 4, "b": 2}


def test_update_write_size_is_independent_of_table_size(spark, tmp_path):
    def measure_update_bytes(num_rows: int) -> int:
        store = SnapshotStore(spark, str(tmp_path / str(num_rows)), ["key"])
        df = spark.range(num_rows).selectExpr(
            "string(id DIV 10) AS key", "hash(id) AS value"
        )
        publish_rows(store, df)
        before = file_sizes(store.path)
        publish(store, "7", **{"7": 0})
        after = file_sizes(store.path)
        assert before.items() <= after.items()
        assert store.read("first").count() == num_rows - 9
        return sum(after.values()) - sum(before.values())

    small_bytes = measure_update_bytes(40_000)
    large_bytes = measure_update_bytes(400_000)
    assert large_bytes <= 1.01 * small_bytes < 10_000


def test_incomplete_or_stale_draft_is_not_published(publication):
    with pytest.raises(FileNotFoundError):
        publication.read("first")
    df = make_df(publication.spark, [("a", 1)], "key string, value int")
    slow_draft = publication.draft("slow")
    slow_draft.write("first", df)
    assert publication.draft("slow").has("first") and not publication.draft().has(
        "first"
    )
    with pytest.raises(RuntimeError, match="second"):
        slow_draft.publish(TABLES)
    snapshot = publish(publication, b=2)
    with pytest.raises(RuntimeError, match="first"):
        slow_draft.publish(["first"])
    with pytest.raises(FileExistsError):
        slow_draft.write("second", df)
    with pytest.raises(FileExistsError):
        publication.point_to(snapshot)
    assert content(publication) == {"b": 2}


def test_scattered_upsert_write_size_is_independent_of_keyed_table_size(
    spark, tmp_path
):
    def measure_upsert_bytes(num_rows: int) -> int:
        table = KeyedTable(spark, str(tmp_path / str(num_rows)), ("repo", "login"))
        key_exprs = "string(id % 3) AS repo", "string(id DIV 3) AS login"
        table.replace(spark.range(num_rows).selectExpr(*key_exprs, "id AS value"))
        before = file_sizes(table.path)
        updates = spark.range(0, 20_000, 1_000, 1).selectExpr(
            "-1L AS value", *key_exprs
        )
        table.merge(updates.where("login <> '0'"), updates).merge(
            *[updates.limit(0)] * 2
        )
        after = file_sizes(table.path)
        assert before.items() <= after.items()
        assert table.read().columns == ["repo", "login", "value"]
        assert table.read().selectExpr("count(*)", "count_if(value < 0)").first() == (
            num_rows - 1,
            19,
        )
        return sum(after.values()) - sum(before.values())

    small_bytes = measure_upsert_bytes(40_000)
    large_bytes = measure_upsert_bytes(400_000)
    assert large_bytes <= 1.01 * small_bytes < 5_000


def test_keyed_table_refuses_to_overwrite_unrelated_data(spark, tmp_path):
    (unrelated_file := tmp_path / "thesis.txt").write_text("made up")
    df = make_df(spark, [("a", "b")], "one string, two string")
    other_table_path = (
        KeyedTable(spark, str(tmp_path / "table"), ("two",)).replace(df).path
    )
    for path in (tmp_path, unrelated_file, other_table_path):
        with pytest.raises(FileExistsError):
            KeyedTable(spark, str(path), ("one",)).replace(df)
