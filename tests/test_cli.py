"""Tests for the command-line interface."""

from __future__ import annotations

import gzip
import os
from unittest.mock import patch

import pytest

from starassay import Table
from starassay.cli import main
from starassay.queries.catalog import QUERIES
from tests.builders import (
    make_archive_lines,
    make_star_events,
    make_targets,
    write_inputs,
)


def test_list_describes_every_query(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(
        name in listing and query.__doc__ in listing for name, query in QUERIES.items()
    )


def test_query_applies_threshold_overrides_and_writes_result(
    spark, tmp_path, output, capsys
):
    events = make_star_events(["ann"], ["t/t", "x/y"]) + make_star_events(
        ["bob"], ["t/t"]
    )
    data_dir = write_inputs(
        tmp_path, archive_events=events, targets=make_targets("t/t")
    )
    extra_args = ["--set", "max_repos=1", "--first-day", "230301", "--format", "csv"]
    with patch("starassay.cli.build_session", return_value=spark):
        main(
            ["hyperactive_actors", "--data", data_dir, "--output", output, *extra_args]
        )
    assert "ann" in capsys.readouterr().out
    result = Table(spark, f"{output}/results/hyperactive_actors/csv", fmt="csv").read()
    assert result.collect() == [("t/t", "ann", 2, 2, 2 / 3)]


def test_ingests_hourly_files_and_scores_new_archive(spark, tmp_path, output):
    stars = make_star_events(["ann", "bob"], ["t/t"])
    correction = stars[1] | {"actor": {"login": "cy"}}
    # The most recently modified file takes precedence, even though its name sorts first.
    for arrival_order, (hour, events) in enumerate([(12, stars), (11, [correction])]):
        path = tmp_path / f"2023-03-01-{hour}.json.gz"
        path.write_bytes(
            gzip.compress(
                "\n".join(row["line"] for row in make_archive_lines(events)).encode()
            )
        )
        os.utime(path, (arrival_order + 1, arrival_order + 1))
    common_args = [
        "--data",
        write_inputs(tmp_path, targets=make_targets("t/t")),
        "--output",
        output,
    ]
    with patch("starassay.cli.build_session", return_value=spark):
        main(
            [
                "ingest_archive_lines",
                *common_args,
                "--table",
                f"archive_lines={tmp_path}/*.json.gz",
            ]
        )
        main(
            [
                "actor_labels",
                *common_args,
                "--table",
                f"archive_events={output}/delivered_events",
            ]
        )
    labels = Table(spark, f"{output}/actor_labels").read()
    assert sorted(row.actor for row in labels.collect()) == ["ann", "cy"]


@pytest.mark.parametrize(
    "mistake",
    [
        ["--set", "no_such=1"],
        ["--set", "max_rate=nan"],
        ["--set", "min_shared=1"],
        ["--table", "targets"],
        ["--repo", "no slash"],
        ["--last-day", "220101"],
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(mistake):
    with patch("starassay.cli.build_session") as mock_build_session, pytest.raises(
        SystemExit
    ):
        main(["actor_labels", "--data", "unread", *mistake])
    mock_build_session.assert_not_called()


def test_rescoring_requires_repo_argument():
    with pytest.raises(SystemExit):
        main(["rescore_single_target", "--data", "unread"])
