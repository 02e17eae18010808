"""Tests for result tables and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pytest

from starassay import KeyedTable, Table
from starassay.toolkit.scratch import (
    keeps_only_its_result,
    materialize,
    materialize_split,
    scratch_scope,
    get_checkpoint_dir,
)
from starassay.toolkit.tables import FORMATS
from tests.builders import make_df, stopping_at

SCHEMA = "key int, part string"
DAILY_SCHEMA = "key int, day date"
DAY1, DAY2, DAY3, DAY4 = (date(2023, 3, day) for day in range(1, 5))


def content(table: Table) -> list[tuple]:
    return sorted(table.read().collect())


def list_input_files(df) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


@pytest.mark.parametrize("fmt", FORMATS)
def test_replace_preserves_special_characters_and_removes_old_rows(spark, output, fmt):
    rows = [(1, ' a,"b"\nc '), (2, "")]
    table = Table(spark, output, fmt=fmt)
    table.replace(make_df(spark, [(0, "old")], SCHEMA)).replace(
        make_df(spark, rows, SCHEMA)
    )
    assert content(table) == rows
    assert set(Path(output).rglob("part-*")) == set(list_input_files(table.read()))


def test_unwritten_or_partially_written_table_is_reported_missing(spark, output):
    table = Table(spark, output)
    df = make_df(spark, [(1, "a")], SCHEMA)
    assert not table.exists()
    table.replace(df)
    with stopping_at("the output", after=True):
        table.replace(df)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert content(table.replace(df)) == [(1, "a")]


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (unrelated_file := tmp_path / "thesis.txt").write_text("made up")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert unrelated_file.exists()


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, output):
    table = Table(spark, output, partition_by="day")
    table.replace(
        make_df(spark, [(1, DAY1), (1, DAY2), (2, DAY2), (3, DAY3)], DAILY_SCHEMA)
    )
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(
            make_df(spark, [(1, DAY4)], DAILY_SCHEMA),
            replacing=make_df(spark, [(1,)], "key int"),
        )
    expected = [(1, DAY4), (2, DAY2), (3, DAY3)]
    assert content(table) == sorted(spark.read.parquet(output).collect()) == expected
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert f"day={DAY3}" in unchanged_file
    assert not list(Path(output).glob("_staged-*"))


def test_merge_on_numeric_key_deletes_exact_match_without_rewriting_files(
    spark, output
):
    # Hundreds of these IDs would collide if cast to double.
    df = spark.range(2**62, 2**62 + 400_000, 1, 1).selectExpr(
        "id", "xxhash64(id) AS value"
    )
    table = KeyedTable(spark, output, ("id",)).replace(df)
    files_before = set(table.read().inputFiles())
    table.merge(df.limit(0), replacing=make_df(spark, [(7,)], "id int"))
    table.merge(df.limit(0), replacing=make_df(spark, [(2**62,)], "id long"))
    assert (table.read().columns, table.read().count()) == (df.columns, 400_000 - 1)
    assert files_before <= set(table.read().inputFiles())


def test_merge_can_empty_and_repopulate_table(spark, output):
    table = Table(spark, output, partition_by="day")
    df = make_df(spark, [(1, DAY1)], DAILY_SCHEMA)
    keys_df = make_df(spark, [(1,)], "key int")
    assert content(table.replace(df).merge(df.limit(0), replacing=keys_df)) == []
    assert content(table.merge(df, replacing=keys_df)) == [(1, DAY1)]


@pytest.mark.parametrize(
    ("stop", "day"),
    [("_staged.json", DAY1), ("the output", DAY2), (f"day={DAY1}", DAY2)],
    ids=["staged", "pointed", "half overwritten"],
)
def test_interrupted_merge_is_atomic(spark, output, stop, day):
    table = Table(spark, output, partition_by="day").replace(
        make_df(spark, [(1, DAY1)], DAILY_SCHEMA)
    )
    update_df = make_df(spark, [(1, DAY2)], DAILY_SCHEMA)
    insert_df = make_df(spark, [(2, DAY3)], DAILY_SCHEMA)
    with stopping_at(stop):
        table.merge(update_df, replacing=update_df.select("key"))
    assert content(table) == [(1, day)]
    table.merge(insert_df, replacing=insert_df.select("key"))
    assert sorted(spark.read.parquet(output).collect()) == [(1, day), (2, DAY3)]


def test_materialize_uses_checkpoint_dir_and_scope_removes_only_its_own_files(spark):
    outer_files = list_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_files = list_input_files(materialize(spark.range(3)))
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    assert all(checkpoint_dir in file.parents for file in outer_files + inner_files)
    assert all(file.exists() for file in outer_files)
    assert not any(file.exists() for file in inner_files)


def test_iterative_function_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @keeps_only_its_result
    def duplicate_rows(df):
        intermediate_files.extend(list_input_files(intermediate_df := materialize(df)))
        return intermediate_df.union(intermediate_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_materialize_split_returns_none_for_empty_split(spark):
    matched_df, unmatched_df = materialize_split(spark.range(3), "id > 5")
    assert matched_df is None
    assert unmatched_df.count() == 3
