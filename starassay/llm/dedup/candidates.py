"""Select the candidate nodes of the LSH forest and the branches to compare them in.

Pages that share a long passage, such as site boilerplate, hash to the same branches even though
few of them are similar. These oversized branches are split by an exact, linear-time prefix filter.

Shingles are ordered from most to least frequent. A shingle's ``reach`` is its rank within a text,
which is an upper bound on the overlap of two texts if it is their rarest shared shingle. Similar
texts must therefore share a shingle whose reach is high enough in both, given their lengths. Texts
connected by such shingles form a candidate group (``circle``), and no similar pair spans two
groups. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.graph.components import connected_components
from starassay.llm.dedup.forest import LshForest
from starassay.llm.dedup.shingles import Shingles
from starassay.llm.tasks import (
    Columns,
    map_batches,
    get_shuffle_partitions,
    store_step,
    iter_text_blocks,
)
from starassay.toolkit.skew import (
    enable_bloom_filters,
    lookup_join,
    shuffle_join,
    with_group_aggregates,
)

# Branches with more leaves than this are prefix-filtered. Smaller ones are cheaper to just verify.
_CROWD_LEAVES = 8
# Floating-point tolerance so that pairs exactly at the threshold are not filtered out.
_MARGIN = 1e-9


def find_candidates(
    nodes: DataFrame, texts: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the candidates, with ``family`` and ``text``, and their shared leaves.

    ``texts`` has one ``(digest, text)`` row per document.
    """
    leaves = _store_shared_leaves(
        nodes.where("shingles > 0").selectExpr("node", "explode(branches) AS branch")
    )
    candidates = _with_texts(
        store_step(_with_family(nodes.drop("branches"), leaves)), texts
    )
    oversized = leaves.where(f"leaves > {_CROWD_LEAVES}")
    if not oversized.isEmpty():
        texts_to_filter = candidates.where("is_crowded").select("node", "text")
        grouped = lookup_join(
            oversized, find_candidate_groups(texts_to_filter, forest), ["node"]
        )
        rebucketed = _store_shared_leaves(
            grouped.selectExpr("node", "xxhash64(branch, circle) AS branch")
        )
        leaves = leaves.where(f"leaves <= {_CROWD_LEAVES}").unionByName(rebucketed)
        candidates = store_step(
            _with_family(candidates.drop("family", "is_crowded"), leaves)
        )
    return candidates.drop("is_crowded"), leaves.select("node", "branch")


def find_candidate_groups(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return ``(node, circle)`` for each ``(node, text)`` row that may be similar to another."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            hashes, text_idx = Shingles(
                block["text"], forest.shingle_words
            ).distinct_hashes()
            sizes = np.bincount(text_idx)[text_idx]
            yield {
                "node": block["node"].take(text_idx),
                "size": sizes,
                "shingle": hashes,
            }

    threshold = f"{forest.threshold - _MARGIN}D"
    repartitioned = texts.repartition(get_shuffle_partitions(texts), "node")
    postings = store_step(
        map_batches(
            repartitioned, explode_shingles, "node long, size int, shingle long"
        )
    )
    doc_freqs = (
        postings.groupBy("shingle")
        .agg(*named_exprs(holders="count(*)"))
        .where("holders > 1")
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle) AS reach"
    )
    ranked = shuffle_join(postings, doc_freqs, ["shingle"]).selectExpr(
        "node", "size", "shingle", rank_sql
    )
    prefixes = store_step(ranked.where(f"reach >= {threshold} * size"))
    # Compare against the shortest text containing each shingle, since it needs the least overlap.
    eligible = with_group_aggregates(prefixes, ["shingle"], shortest="min(size)").where(
        f"reach * (1 + {threshold}) >= {threshold} * (size + double(shortest))"
    )
    edges = with_group_aggregates(eligible, ["shingle"], node2="min(node)").where(
        "node <> node2"
    )
    components = connected_components(
        store_step(edges.select("node", "node2").distinct()), "node"
    )
    return store_step(components.selectExpr("node", "group_id AS circle"))


def _store_shared_leaves(leaves: DataFrame) -> DataFrame:
    """Materialize the leaves of non-singleton branches, with the branch size and minimum node."""
    branches = leaves.groupBy("branch").agg(
        *named_exprs(lowest="min(node)", leaves="count(*)")
    )
    return store_step(shuffle_join(leaves, branches.where("leaves > 1"), ["branch"]))


def _with_family(nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    agg_exprs = named_exprs(
        family="min(lowest)", is_crowded=f"max(leaves) > {_CROWD_LEAVES}"
    )
    return nodes.join(leaves.groupBy("node").agg(*agg_exprs), "node")


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize one text per node. A Bloom filter prunes nearly all others before the shuffle."""
    # Spark only builds a runtime Bloom filter from a join side that has a predicate.
    filtered_nodes = nodes.where("shingles > 0").hint("merge")
    with enable_bloom_filters(nodes.sparkSession, nodes.count()):
        return store_step(
            texts.dropDuplicates(["digest"]).join(filtered_nodes, "digest")
        )
