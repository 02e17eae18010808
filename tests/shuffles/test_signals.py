"""Shuffle tests for the stargazer signal report."""

from __future__ import annotations

from datetime import datetime

from starassay.analysis.timing import dormant_account_stars
from starassay.graph.footprints import identical_footprints
from starassay.operators.cohorts import starring_actors
from starassay.toolkit.scratch import materialize
from tests.shuffles.plans import (
    count_shuffled_rows,
    count_shuffles,
    run_asserting_column_not_shuffled,
    written_plans,
)


def test_signal_report_does_not_shuffle_traits(cluster, ring_dir):
    result_df = run_asserting_column_not_shuffled(
        "facet", "stargazer_signal_report", cluster, ring_dir
    )
    assert result_df.selectExpr(
        "count(*)", "count_if(missed_by_detectors)"
    ).collect() == [(5, 0)]


def test_only_timestamps_of_reactivated_accounts_are_reshuffled(cluster):
    day_offset_expr = "IF(id < 3, array(0, 200, 201)[int(id)], int(id DIV 20))"
    events_df = cluster.range(2_000).selectExpr(
        "'WatchEvent' AS type",
        "IF(id < 3, 'sleeper', string(id % 20)) AS actor",
        "string(id % 3) AS repo",
        f"TIMESTAMP_NTZ '2023-01-01 00:00:00' + make_dt_interval({day_offset_expr}) AS created_at",
    )
    with written_plans() as plans:
        result_df = dormant_account_stars(
            events_df, materialize(starring_actors(events_df))
        )
    previous_event_at = datetime(2023, 1, 1)
    reactivated_at = datetime(2023, 7, 20)
    next_event_at = datetime(2023, 7, 21)
    assert result_df.collect() == [
        ("1", "sleeper", reactivated_at, previous_event_at, 200, next_event_at)
    ]
    assert count_shuffles(plans, "last_at") == 0 and count_shuffled_rows(result_df) < 20


def test_stars_are_bloom_filtered_by_accounts_sharing_a_checksum(cluster):
    stars_df = cluster.range(300).selectExpr(
        "string(id DIV 3) AS actor", "string(IF(id < 9, id % 3, id)) AS repo"
    )
    with written_plans() as plans:
        result_df = identical_footprints(materialize(stars_df))
    assert sorted(result_df.collect()) == [
        (actor, "0", 3, ["0", "1", "2"]) for actor in "012"
    ]
    assert any("might_contain" in plan for plan in plans)
