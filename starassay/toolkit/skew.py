"""Joins and per-group selections that tolerate skew, such as one key with a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from starassay.functions.columns import named_exprs, union_all
from starassay.session import session_settings
from starassay.toolkit.scratch import materialize_if_nonempty

# Salting a key more finely than this would replicate more rows without adding parallelism.
_CELLS_PER_TASK = 8
# The Bloom filter is sent to every task and uses one byte per key.
_MAX_BLOOM_KEYS = 2**26
# Approximate number of sets from one group to process in a single task.
_SETS_PER_BLOCK = 2_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` while allowing adaptive query execution (AQE) to split skewed partitions.

    Spark won't split a skewed partition if an aggregation before or after the join shares the
    join's partitioning, which is typical when counts are joined back to their rows. The redundant
    hash column gives the join its own partitioning. No join hints are used: a side is broadcast
    only if it is below Spark's broadcast threshold.
    """
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    left = rows.selectExpr("*", key_hash)
    right = lookup.selectExpr("*", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join to avoid broadcasting an exploded input.

    Spark's size estimate ignores the rows added by ``explode``, so it cannot be trusted.
    """
    return lookup_join(rows, lookup.hint("merge"), keys, how)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def enable_bloom_filters(
    spark: SparkSession, keys: int
) -> AbstractContextManager[None]:
    """Temporarily let joins prune any scan with a runtime Bloom filter sized for ``keys`` items.

    By default, Spark filters only very large scans and sizes the filter for a million keys.
    """
    expected_items = min(max(keys, 2**10), _MAX_BLOOM_KEYS)
    settings = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": 64 * _MAX_BLOOM_KEYS,
        **dict.fromkeys(["expectedNumItems", "maxNumItems"], expected_items),
        **dict.fromkeys(["numBits", "maxNumBits"], 8 * expected_items),
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    return session_settings(
        spark, {prefix + name: value for name, value in settings.items()}
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    strip_rows: int = 250,
    bucketed: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys. Each input is read twice.

    A key repeated on both sides has a small input but a huge output, so AQE doesn't detect the
    skew. Its rows are salted on both sides so that each pair of salts produces about ``strip_rows``
    squared rows, and the pairs are distributed across tasks. Set ``bucketed`` if an input is
    bucketed by ``keys``: non-skewed keys then join without shuffling it, at the cost of a third
    read.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = materialize_if_nonempty(
        _compute_salt_counts(
            left, right, keys, strip_rows**2, _CELLS_PER_TASK * num_partitions
        )
    )
    if hot_keys_df is None:
        return left.join(right, list(keys))

    def add_salts(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        if bucketed:
            with_counts_df = rows.join(hot_keys_df, list(keys))
        else:
            with_counts_df = lookup_join(rows, hot_keys_df, keys, "left").fillna(
                1, [salt_col, other_salt_col]
            )
        return with_counts_df.selectExpr(
            f"* EXCEPT ({salt_col}, {other_salt_col})",
            f"pmod(xxhash64(*), {salt_col}) AS {salt_col}",
            f"explode(sequence(0, {other_salt_col} - 1)) AS {other_salt_col}",
        )

    salted_keys = [*keys, "_left", "_right"]
    # An explicit partition count stops AQE from coalescing partitions that only look small.
    salted_left_df = add_salts(left, "_left", "_right").repartition(
        num_partitions, *salted_keys
    )
    joined_df = salted_left_df.join(
        add_salts(right, "_right", "_left").hint("merge"), salted_keys
    ).drop("_left", "_right")
    if not bucketed:
        return joined_df
    return union_all(
        [
            left.join(hot_keys_df, list(keys), "left_anti").join(right, list(keys)),
            joined_df,
        ]
    )


def _compute_salt_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    target_rows: int,
    max_salt_pairs: int,
) -> DataFrame:
    """Return ``_left`` and ``_right`` salt counts for keys with over ``target_rows`` output rows.

    Using the same number of rows per salt on both sides minimizes row replication.
    """
    tagged_df = union_all(
        [left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")]
    )
    key_counts_df = tagged_df.groupBy(*keys).agg(
        *named_exprs(_m="double(count(_left))", _n="double(count(_right))")
    )
    salt_counts_df = key_counts_df.where(f"_m * _n > {target_rows}").selectExpr(
        *keys,
        f"least(ceil(_m * _n / {target_rows}), {max_salt_pairs}) AS _cells",
        "least(ceil(sqrt(_cells * _m / _n)), _cells) AS _left",
        "ceil(_cells / _left) AS _right",
    )
    return salt_counts_df.drop("_cells")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window's single task per group."""
    return lookup_join(rows, rows.groupBy(*keys).agg(*named_exprs(**aggregates)), keys)


def explode_with_item_frequency(
    sets_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    items_expr: str = "items",
    first_row_cols: Sequence[str] = (),
    passthrough_df: DataFrame | None = None,
) -> DataFrame:
    """Explode materialized sets into ``item`` rows, with the per-group frequency in ``holders``.

    Sets are shuffled as arrays, then exploded and counted locally. Large groups are split by
    ``id_col`` into ``blocks``, which exchange only their item counts. The result is partitioned by
    ``keys`` and ``block``, so grouping by any superset of those columns needs no shuffle.

    Args:
        items_expr: The set, as an array column or an expression evaluated after the shuffle.
        first_row_cols: Wide columns that are populated only on the first row of each set.
        passthrough_df: Rows without a set, routed to their ID's block with a null ``item``.
    """
    num_partitions = int(sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_counts_df = sets_df.groupBy(*keys).agg(
        *named_exprs(blocks=f"ceil(count(*) / {_SETS_PER_BLOCK})")
    )
    block_expr = f"pmod(xxhash64({id_col}), blocks) AS block"
    df, array_expr = sets_df, items_expr
    if passthrough_df is not None:
        df = union_all([sets_df, passthrough_df.selectExpr("*", "true AS _beside")])
        array_expr = f"IF(_beside, array(NULL), {items_expr})"
    if (
        large_groups_df := materialize_if_nonempty(block_counts_df.where("blocks > 1"))
    ) is None:
        df = df.selectExpr("*", "1L AS blocks", block_expr, "bigint(NULL) AS _total")
    else:
        totals_df = (
            lookup_join(sets_df, large_groups_df, keys)
            .selectExpr(*keys, block_expr, f"explode({items_expr}) AS item")
            .groupBy(*keys, "item")
            .agg(*named_exprs(_total="count(*)", found_in="collect_set(block)"))
            .where("size(found_in) > 1")
            .selectExpr(*keys, "item AS _item", "_total", "explode(found_in) AS block")
        )
        salted_df = (
            lookup_join(df, large_groups_df, keys, "left")
            .fillna(1, ["blocks"])
            .selectExpr("*", block_expr)
        )
        df, array_expr = (
            union_all([salted_df, totals_df]),
            f"IF(_total IS NULL, {array_expr}, array(_item))",
        )
    zip_args = ", ".join([array_expr, *[f"array({name})" for name in first_row_cols]])
    repeated_cols = [
        name
        for name in df.columns
        if name not in ("items", "_item", "_beside", *first_row_cols)
    ]
    item_window = f"OVER (PARTITION BY {', '.join(keys)}, block, item)"
    return (
        df.repartition(num_partitions, *keys, "block")
        .selectExpr(
            *repeated_cols,
            f"inline(arrays_zip({zip_args})) AS ({', '.join(['item', *first_row_cols])})",
        )
        .selectExpr(
            "*",
            f"coalesce(max(_total) {item_window}, count(*) {item_window}) AS holders",
        )
        .where("_total IS NULL")
        .drop("_total")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, deduplicating map-side before the shuffle."""
    value_cols = ", ".join(
        f"`{column}`" for column in rows.columns if column not in keys
    )
    agg_exprs = named_exprs(
        latest=f"max_by(struct({value_cols}), struct({', '.join(order_by)}))"
    )
    return rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*keys, "latest.*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``position``.

    Spark pushes a limit below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) into every
    map task, so skewed groups are pruned before the shuffle.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_df = rows.selectExpr("*", f"row_number() OVER ({window}) AS position")
    return ranked_df.where(f"position <= {limit}")
