"""Shuffle tests for change log key lookups."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from starassay.streaming.change_log import ChangeLog, make_aggregate_reducer
from tests.shuffles.plans import get_query_plan


@pytest.mark.parametrize("keys_per_lookup", [1, 10])
def test_reduced_rows_are_grouped_by_key_without_shuffle(
    cluster, output, keys_per_lookup
):
    change_log = ChangeLog(
        cluster,
        output,
        make_aggregate_reducer(["actor", "value"], n="sum(n)"),
        key="actor",
    )
    df = cluster.range(12).selectExpr(
        "string(id % 3) AS actor", "id % 2 AS value", "1L AS n"
    )
    change_log.append(df, 0).append(df, 1)
    with patch("starassay.streaming.change_log._KEYS_PER_LOOKUP", keys_per_lookup):
        totals_df = (
            change_log.rows_of(df.where("actor <> '2'")).groupBy("actor").sum("n")
        )
    assert "Exchange" not in get_query_plan(totals_df)
    assert sorted(totals_df.collect()) == [("0", 8), ("1", 8)]
