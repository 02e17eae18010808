"""Shuffle tests for upserts into a table partitioned by day."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from starassay.toolkit.tables import Table
from tests.compare import assert_same_rows
from tests.shuffles.plans import count_shuffles, written_plans


@pytest.mark.parametrize("rows_per_slice", [4, 1_000])
def test_merge_shuffles_existing_rows_once(cluster, output, rows_per_slice):
    day_expr = "DATE '2023-03-01' + int(id % 3) AS day"
    existing_df = cluster.range(60).selectExpr(
        "nullif(id % 20, 0) AS key", "'old' AS payload", day_expr
    )
    updates_df = cluster.range(17, 23).selectExpr(
        "nullif(id, 20) AS key", "'new' AS payload", day_expr
    )
    table = Table(cluster, f"{output}/rows", partition_by="day").replace(existing_df)
    with patch("starassay.toolkit.tables._ROWS_PER_SLICE", rows_per_slice):
        with written_plans() as plans:
            table.merge(updates_df, replacing=updates_df.select("key"))
    assert count_shuffles(plans, "payload") == 1
    assert_same_rows(
        table.read(), existing_df.join(updates_df, "key", "left_anti").union(updates_df)
    )
