"""Tests for bucketed materialization and block-wise item frequency counts."""

from __future__ import annotations

from unittest.mock import patch

from starassay.queries.scores import publish_label_changes
from starassay.toolkit.scratch import materialize, materialize_bucketed
from starassay.toolkit.skew import explode_with_item_frequency
from tests.compare import assert_same_rows
from tests.shuffles.plans import get_query_plan, count_shuffles, written_plans


def test_group_by_bucket_key_avoids_shuffle_and_leaves_catalog_unchanged(cluster):
    df = cluster.range(100).selectExpr("nullif(id % 10, 0) AS key")
    tables_before = cluster.catalog.listTables()
    counts_df = materialize_bucketed(df, ["key"]).groupBy("key").count()
    assert (
        "Exchange" not in get_query_plan(counts_df)
        and cluster.catalog.listTables() == tables_before
    )
    assert_same_rows(counts_df, df.groupBy("key").count())


def test_hot_key_is_not_processed_by_single_task(cluster):
    skewed_df = cluster.range(1_000).selectExpr("IF(id < 900, 0, id) AS key")
    with patch.multiple(
        "starassay.toolkit.scratch", _MAX_EXCESS_ROWS=100, _SMALL_STEP_BYTES=0
    ):
        counts_df = materialize_bucketed(skewed_df, ["key"]).groupBy("key").count()
    assert "Exchange" in get_query_plan(counts_df) and counts_df.count() == 101


def test_item_frequency_is_counted_across_blocks_of_large_group(cluster):
    items_expr = "array(-1, id % 7, 10 + id DIV 2, 1000 + id) AS items"
    sets_df = materialize(
        cluster.range(200).selectExpr(
            "IF(id < 150, 0, id % 9) AS key", "id", items_expr
        )
    )
    with patch("starassay.toolkit.skew._SETS_PER_BLOCK", 10):
        result_df = explode_with_item_frequency(sets_df, ["key"], "id")
    expected_df = sets_df.selectExpr("key", "id", "explode(items) AS item")
    expected_df = expected_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY key, item) AS holders"
    )
    assert_same_rows(result_df[expected_df.columns], expected_df)
    assert result_df.where("key = 0").select("block").distinct().count() > 10


def test_payloads_are_shuffled_once_per_published_run(cluster, ring_dir):
    with written_plans() as plans:
        changes_df = publish_label_changes(cluster, ring_dir)
    assert count_shuffles(plans, "payload") == 2 and changes_df.isEmpty()
