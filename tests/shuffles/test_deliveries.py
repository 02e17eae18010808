"""Shuffle tests for finding the targets affected by an incoming batch of events."""

from __future__ import annotations

from starassay import Inputs
from starassay.jobs.activity import affected_targets
from starassay.rules import DEFAULT_DAYS
from starassay.toolkit.scratch import materialize
from tests.shuffles.plans import written_plans


def test_archive_is_bloom_filtered_by_incoming_ids_before_join(cluster, ring_dir):
    inputs = Inputs(cluster, ring_dir)
    existing_df = inputs.events()
    corrected_df = existing_df.where("actor = 'a' AND repo = 's/a'").replace(
        "s/a", "s/c", "repo"
    )
    with written_plans() as plans:
        result_df = affected_targets(
            existing_df, materialize(corrected_df), inputs.targets(), DEFAULT_DAYS
        )
    assert any("might_contain" in plan for plan in plans)
    assert result_df.collect() == [("t/t",)]
