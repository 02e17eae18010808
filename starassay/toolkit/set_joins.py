"""Set similarity joins that avoid all-pairs comparison.

Sets are represented as distinct ``(set_id, item)`` rows rather than arrays, so they can be any
size. The joins are exact and use prefix filtering: when items are ordered by ascending frequency,
two sets with enough overlap must share one of their rarer items. Frequent items, which would pair
up nearly all sets, can therefore be excluded from the self-join. See Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.toolkit.ordering import RangePartitionedWindow
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import (
    top_n_per_group,
    lookup_join,
    salted_join,
    with_group_aggregates,
)


def suffix_for_self_join(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prepare the right side of a self-join by suffixing all columns but ``join_keys`` with 2."""
    return df.toDF(*[name if name in join_keys else f"{name}2" for name in df.columns])


def select_costliest_items(
    sets_df: DataFrame, costs_df: DataFrame, id_col: str, item_col: str, limit: int
) -> DataFrame:
    """Return each set's top ``limit`` items, ranked by ``cost`` in ``costs_df``.

    Two sets that share more than ``limit`` items still overlap after these are removed from both.
    """
    weighted_df = lookup_join(sets_df, costs_df, [item_col])
    return top_n_per_group(
        weighted_df, [id_col], ["cost DESC", item_col], limit
    ).select(*sets_df.columns)


def find_shared_items(
    pairs_df: DataFrame, sets_df: DataFrame, id_col: str, item_col: str
) -> DataFrame:
    """Return one row per set pair and shared item, including both sets' other columns.

    Pairs are identified by ``(<id_col>, <id_col>2)``. The cost scales with the size of the first
    set, so put the smaller one first.
    """
    left_items_df = lookup_join(pairs_df, sets_df, [id_col])
    return lookup_join(
        left_items_df, suffix_for_self_join(sets_df, item_col), [f"{id_col}2", item_col]
    )


def find_similar_sets(
    sets_df: DataFrame, id_col: str, item_col: str, min_size: int, min_jaccard: float
) -> DataFrame:
    """Find all pairs of sets with size >= ``min_size`` and Jaccard similarity >= ``min_jaccard``.

    Returns ``(<id_col>, <id_col>2, shared, jaccard)`` with the lower ID first.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, but is {min_jaccard}"
        )
    sized_df = with_group_aggregates(
        sets_df.select(id_col, item_col), [id_col], size="count(*)"
    )
    eligible_df = materialize(sized_df.where(f"size >= {min_size}"))
    # An item unique to one set counts toward that set's size but cannot be in any intersection.
    shared_items_df = with_group_aggregates(
        eligible_df, [item_col], holders="count(*)"
    ).where("holders > 1")
    frequency_window = RangePartitionedWindow([id_col], ["rarity", item_col])
    sliced_df = frequency_window.sliced(
        shared_items_df.selectExpr(id_col, item_col, "size", "-holders AS rarity")
    )
    candidates_df = _generate_candidate_pairs(
        frequency_window.with_position(sliced_df, "reach"),
        id_col,
        item_col,
        min_jaccard,
    )
    return (
        find_shared_items(
            candidates_df, sliced_df.select(id_col, item_col), id_col, item_col
        )
        .groupBy(id_col, f"{id_col}2", "size", "size2")
        .agg(*named_exprs(shared="count(*)"))
        .selectExpr(
            f"least({id_col}, {id_col}2) AS {id_col}",
            f"greatest({id_col}, {id_col}2) AS {id_col}2",
            "shared",
            "shared / (size + size2 - shared) AS jaccard",
        )
        .where(f"jaccard >= {min_jaccard}")
    )


def _generate_candidate_pairs(
    ranked_df: DataFrame, id_col: str, item_col: str, min_jaccard: float
) -> DataFrame:
    """Generate candidate pairs using prefix and positional filtering, smaller set first.

    ``reach`` is an item's rank within its set by descending frequency. It is an upper bound on the
    overlap of two sets when that item is the rarest one they share.
    """
    # Round the threshold down so that the integer comparisons below never drop a valid pair.
    numerator, denominator = Fraction(int(min_jaccard * 1000), 1000).as_integer_ratio()
    prefixes_df = materialize(
        ranked_df.where(f"reach * {denominator} >= size * {numerator}").select(
            item_col, id_col, "size", "reach"
        )
    )
    index_prefixes_df = prefixes_df.where(
        f"reach * {numerator + denominator} >= size * {2 * numerator}"
    )
    return (
        salted_join(
            index_prefixes_df, suffix_for_self_join(prefixes_df, item_col), [item_col]
        )
        .where(f"size < size2 OR (size = size2 AND {id_col} < {id_col}2)")
        .where(
            f"least(reach, reach2) * {numerator + denominator} >= (size + size2) * {numerator}"
        )
        .select(id_col, f"{id_col}2", "size", "size2")
        .distinct()
    )
