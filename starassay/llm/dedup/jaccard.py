"""Self-join a corpus on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. An LSH forest (``forest``) then generates candidates, an exact
filter prunes them (``candidates``), and the rest are verified exactly in groups of bounded size
(``tiles``). Buckets, families and neighbor lists are never truncated. Each tile emits one row per
text rather than one per similar pair.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Null text is
treated as empty, and a text without words is similar only to its exact duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs
from starassay.graph.components import connected_components
from starassay.llm.arrays import list_array
from starassay.llm.dedup.candidates import find_candidates
from starassay.llm.dedup.forest import LshForest
from starassay.llm.dedup.shingles import Shingles
from starassay.llm.dedup.tiles import find_cores, build_tiles, verify_tiles
from starassay.llm.tasks import (
    Columns,
    add_text_derived_columns,
    row_tiebreaker,
    store_step,
    text_bytes,
)
from starassay.toolkit.skew import lookup_join, with_group_aggregates

_DEFAULT_FOREST = LshForest()
_BLOCK_NODES = 512
# Partial link counts for a node, plus one edge that keeps it connected to those neighbors.
_SUMMARY_SCHEMA = "node long, node2 long, linked_rows long, linked_texts long"


def assign_similarity_classes(
    docs: DataFrame,
    forest: LshForest = _DEFAULT_FOREST,
    block_nodes: int = _BLOCK_NODES,
) -> DataFrame:
    """Assign each input row to a class: its connected component in the similarity graph.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in the class),
    ``class_size``, ``n_links`` (the number of other similar rows, including exact duplicates) and
    ``n_linked_texts`` (the number of other distinct texts among them).

    Repeated rows count as duplicates of each other. Rows with a null id are processed normally, and
    a class with only null ids has a null ``class_id``. Other columns are not read. Empty input
    returns no rows.
    """
    members, nodes = _index(docs, forest)
    linked = _linked_nodes(docs, nodes, forest, block_nodes)
    node_classes = lookup_join(nodes, linked, ["digest"], "left")
    return lookup_join(members, node_classes, ["digest"]).selectExpr(
        "doc_id",
        "coalesce(class_id, first_id) AS class_id",
        "coalesce(class_size, copies) AS class_size",
        "copies - 1 + coalesce(linked_rows, 0) AS n_links",
        "coalesce(linked_texts, 0) AS n_linked_texts",
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = _DEFAULT_FOREST,
    block_nodes: int = _BLOCK_NODES,
) -> DataFrame:
    """Return exactly one row per similarity class, with columns unchanged.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by the text digest and
    then by the other columns. Empty input returns no rows.
    """
    _, nodes = _index(docs, forest)
    duplicates = _linked_nodes(docs, nodes, forest, block_nodes).where(
        "digest <> first_digest"
    )
    rows = docs.select(
        "doc_id", _digest(), row_tiebreaker(docs), F.struct("*").alias("row")
    )
    first_row_sql = "min_by(row, struct(doc_id IS NULL, doc_id, others))"
    first_rows = rows.groupBy("digest").agg(*named_exprs(row=first_row_sql))
    return first_rows.join(
        store_step(duplicates.select("digest")), "digest", "left_anti"
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    forest: LshForest = _DEFAULT_FOREST,
    block_nodes: int = _BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``doc_id2`` and ``jaccard`` once per similar pair of distinct texts.

    Each text is identified by the smallest id among its exact duplicates. The output is quadratic
    in the size of a near-duplicate cluster, so it is best suited to inspection;
    ``assign_similarity_classes`` does not depend on it.
    """

    def build_pair_columns(
        tile: pa.Table, first: np.ndarray, second: np.ndarray, jaccard: np.ndarray
    ) -> Columns:
        ids = tile["first_id"]
        return {
            "doc_id": ids.take(first),
            "doc_id2": ids.take(second),
            "jaccard": jaccard,
        }

    id_type = docs.select("doc_id").dtypes[0][1]
    candidates, leaves = find_candidates(
        _index(docs, forest)[1], _select_digest_and_text(docs), forest
    )
    tiles = build_tiles(
        candidates.selectExpr("*", "string(NULL) AS core"), leaves, block_nodes
    )
    return verify_tiles(
        tiles,
        forest,
        build_pair_columns,
        f"doc_id {id_type}, doc_id2 {id_type}, jaccard double",
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256)).alias("digest")


def _index(docs: DataFrame, forest: LshForest) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and one node per distinct text with its id and branches."""

    def compute_sketches(texts: pa.Array) -> Columns:
        shingles = Shingles(texts, forest.shingle_words)
        offsets = np.arange(len(texts) + 1) * forest.trees
        branches = list_array(forest.branches(shingles).ravel(), offsets)
        return {"shingles": shingles.counts, "branches": branches}

    rows = docs.select("doc_id", "text", _digest())
    sketches = store_step(
        add_text_derived_columns(
            rows, compute_sketches, "shingles long, branches array<long>"
        ).drop("text")
    )
    distinct_texts = sketches.groupBy("digest", "shingles", "branches").agg(
        *named_exprs(copies="count(*)", first_id="min(doc_id)")
    )
    nodes = distinct_texts.sortWithinPartitions("digest").withColumn(
        "node", F.monotonically_increasing_id()
    )
    return sketches.select("doc_id", "digest"), store_step(nodes)


def _select_digest_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(_digest(), text_bytes())


def _linked_nodes(
    docs: DataFrame, nodes: DataFrame, forest: LshForest, block_nodes: int
) -> DataFrame:
    """Return the class and the linked row and text counts for each ``digest`` with a link."""
    candidates, leaves = find_candidates(nodes, _select_digest_and_text(docs), forest)
    cores = find_cores(candidates, forest, block_nodes)
    tiles = build_tiles(
        candidates.join(cores.drop("copies"), "node", "left"), leaves, block_nodes
    )
    verified = verify_tiles(tiles, forest, _summarize_tile, _SUMMARY_SCHEMA)
    summaries = store_step(verified.unionByName(_summarize_cores(cores)))
    degrees = summaries.groupBy("node").agg(
        *named_exprs(linked_rows="sum(linked_rows)", linked_texts="sum(linked_texts)")
    )
    components = connected_components(summaries, "node").select("node", "group_id")
    node_attrs = candidates.select("node", "digest", "copies", "first_id")
    linked = store_step(node_attrs.join(degrees, "node").join(components, "node"))
    return with_group_aggregates(
        linked,
        ["group_id"],
        class_id="min(first_id)",
        class_size="sum(copies)",
        first_digest="min_by(digest, struct(first_id IS NULL, first_id, digest))",
    ).drop("node", "copies", "first_id")


def _summarize_cores(cores: DataFrame) -> DataFrame:
    agg_exprs = {
        "node2": "min(node)",
        "core_rows": "sum(copies)",
        "core_texts": "count(*)",
    }
    totals = with_group_aggregates(cores, ["core"], **agg_exprs)
    return totals.where("core_texts > 1").selectExpr(
        "node",
        "node2",
        "core_rows - copies AS linked_rows",
        "core_texts - 1 AS linked_texts",
    )


def _summarize_tile(
    tile: pa.Table, first: np.ndarray, second: np.ndarray, _: np.ndarray
) -> Columns:
    src = np.concatenate((first, second))
    dst = np.concatenate((second, first))
    text_counts = np.bincount(src, minlength=len(tile))
    row_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[first] != roots[second]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    node_ids = tile["node"].to_numpy()
    is_linked = text_counts > 0
    return {
        "node": node_ids[is_linked],
        "node2": node_ids[roots[is_linked]],
        "linked_rows": row_counts[is_linked],
        "linked_texts": text_counts[is_linked],
    }
