"""Group the candidates of a distributed LSH forest into tiles of bounded size for verification.

- A *node* is a distinct text. It is a leaf in every tree of the forest, which is partitioned by
  *branch*, the subtree below a prefix short enough for the target recall.
- A *candidate* is a node that still shares a branch after oversized branches are split; see
  ``candidates``. Candidates with the same minimum neighbour form a *family*, which is split into
  *blocks* of bounded size.
- A *tile* is a pair of blocks that share a branch, or a block paired with itself. Every candidate
  pair belongs to exactly one tile, so no pair is shuffled or counted twice.
- A *core* is the subset of a large family within half the maximum distance of its consensus.
  Jaccard distance satisfies the triangle inequality, so all pairs in a core are guaranteed matches.
  They need no tiles, which keeps the cost linear for a very large family of near-identical texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.llm.dedup.forest import LshForest
from starassay.llm.dedup.shingles import Shingles
from starassay.llm.tasks import Columns, map_groups, get_shuffle_partitions, store_step
from starassay.toolkit.skew import (
    lookup_join,
    salted_join,
    shuffle_join,
    with_group_aggregates,
)

# A node uses one slot in its block per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 1024
# Prevents floating-point error from admitting a text that is just outside a core's radius.
_MARGIN = 1e-9


def find_cores(candidates: DataFrame, forest: LshForest, block_size: int) -> DataFrame:
    """Return ``(node, copies, core)`` for each node in a core, keyed by its consensus digest.

    Each block computes its own consensus. Blocks of one family get the same digest and therefore
    share a core.
    """

    def find_block_core(block: pa.Table) -> Columns:
        digest, similarity = _build_shingles(block, forest).consensus()
        core = block.filter(similarity >= (1 + forest.threshold) / 2 + _MARGIN)
        return {
            "node": core["node"],
            "copies": core["copies"],
            "core": [digest] * len(core),
        }

    large_families = _with_blocks(candidates, block_size).where("blocks > 1")
    members = large_families.select("block", "node", "copies", "text")
    return store_step(
        map_groups(
            members, ["block"], find_block_core, "node long, copies long, core string"
        )
    )


def build_tiles(candidates: DataFrame, leaves: DataFrame, block_size: int) -> DataFrame:
    """Return one row per node and tile, with its text. The tile key is ``(low_block, high_block)``.

    ``candidates`` must have a nullable ``core`` column. Pairs within a core are excluded.
    """
    regrouped = candidates.selectExpr(
        "node",
        "shingles",
        "nvl2(core, xxhash64(core), family) AS family",
        "nvl(core, '') AS core",
    )
    leaf_blocks = lookup_join(leaves, _with_blocks(regrouped, block_size), ["node"])
    branch_blocks = store_step(
        leaf_blocks.groupBy("branch", "core", "block").agg(
            *named_exprs(nodes="collect_list(node)")
        )
    )
    right = branch_blocks.selectExpr("branch", "core AS other_core", "block AS other")
    # Join blocks to whole cores first, so block pairs within a core are never generated.
    left = lookup_join(branch_blocks, right.drop("other").distinct(), ["branch"]).where(
        "core = '' OR core <> other_core"
    )
    tile_nodes = (
        salted_join(left, right, ["branch", "other_core"])
        .groupBy("block", "other")
        .agg(*named_exprs(nodes="array_distinct(flatten(collect_set(nodes)))"))
        .selectExpr(
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "block",
            "explode(nodes) AS node",
        )
    )
    return shuffle_join(
        tile_nodes, candidates.select("node", "copies", "first_id", "text"), ["node"]
    )


def verify_tiles(
    tiles: DataFrame, forest: LshForest, report: Callable[..., Columns], schema: str
) -> DataFrame:
    """Run ``LshForest.links`` on each tile and apply ``report`` to the tile and the result."""

    def verify(tile: pa.Table) -> Columns:
        tile = tile.sort_by([("first_id", "ascending"), ("node", "ascending")])
        block_ids = tile["block"].to_numpy()
        in_low, in_high = (
            block_ids == tile[key].to_numpy() for key in ("low_block", "high_block")
        )
        pair_mask = np.triu(in_low[:, None] & in_high | in_high[:, None] & in_low, 1)
        return report(tile, *forest.links(_build_shingles(tile, forest), pair_mask))

    # Tiles are compute-heavy relative to their size, so Spark must not coalesce their partitions.
    keys = ["low_block", "high_block"]
    return map_groups(
        tiles.repartition(get_shuffle_partitions(tiles), *keys), keys, verify, schema
    )


def _with_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add each node's ``block`` id and the number of ``blocks`` in its family."""
    num_blocks_expr = (
        f"ceil(sum(ceil(shingles / {_SHINGLES_PER_PLACE})) / {block_size})"
    )
    with_counts = with_group_aggregates(members, ["family"], blocks=num_blocks_expr)
    return with_counts.selectExpr(
        "*", "xxhash64(family, pmod(xxhash64(node), blocks)) AS block"
    )


def _build_shingles(table: pa.Table, forest: LshForest) -> Shingles:
    return Shingles(table["text"].combine_chunks(), forest.shingle_words)
