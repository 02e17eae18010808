"""Threshold propagation: a node is marked once enough of its neighbours are marked.

Used both to expand a network from known fake accounts and to compute the graph's k-core.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.graph.nodes import NODE_KINDS, OPPOSITE_KIND, as_nodes, compute_degrees
from starassay.toolkit.scratch import (
    keeps_only_its_result,
    materialize,
    materialize_if_nonempty,
)
from starassay.toolkit.skew import lookup_join

# Compact a node kind's entries after this many waves to keep query plans small.
_WAVES_PER_FOLD = 16


@dataclass(frozen=True)
class Cascade:
    """The result of a threshold cascade.

    Attributes:
        waves: The nodes marked in each wave (iteration), starting with the seeds. Waves alternate
            between accounts and repositories.
        unmarked: The unmarked nodes of each kind, with their ``degree`` and remaining ``need``.
    """

    waves: list[DataFrame]
    unmarked: dict[str, DataFrame]


def run_cascade(
    stars: DataFrame, seeds: DataFrame, nodes_by_kind: Mapping[str, DataFrame]
) -> Cascade:
    """Propagate marks from the accounts in ``seeds`` until a wave marks no new nodes.

    ``nodes_by_kind`` holds the non-seed nodes with their ``degree`` and ``need``, the number of
    marked neighbours required. They are materialized once, and each wave only appends a delta entry
    per node it reaches. Spark knows the size of each wave and its deltas, so the long tail of small
    waves scans the edges and nodes without shuffling or rewriting them.
    """
    # Materialized entries per kind; summing them gives each node's remaining need.
    entries_by_kind = {kind: [materialize(df)] for kind, df in nodes_by_kind.items()}
    initially_eligible = {
        kind: [entries[0].where("need <= 0")]
        for kind, entries in entries_by_kind.items()
    }
    waves, source_kind = [seeds], "actor"
    while True:
        kind = OPPOSITE_KIND[source_kind]
        frontier_edges = lookup_join(stars, waves[-1], [source_kind], "left_semi")
        hit_counts = materialize(
            frontier_edges.groupBy(kind).agg(*named_exprs(hits="count(*)"))
        )
        newly_eligible = (
            lookup_join(union_all(entries_by_kind[kind]), hit_counts, [kind])
            .transform(_get_unmarked_nodes, kind, "hits")
            .where("need <= hits")
        )
        newly_marked = materialize_if_nonempty(
            union_all(
                df.select(kind)
                for df in [newly_eligible, *initially_eligible.pop(kind, [])]
            )
        )
        entries_by_kind[kind].append(hit_counts.selectExpr(kind, "-hits AS need"))
        if newly_marked is None:
            return Cascade(
                waves,
                {
                    k: _get_unmarked_nodes(union_all(entries_by_kind[k]), k)
                    for k in NODE_KINDS
                },
            )
        if len(entries_by_kind[kind]) > _WAVES_PER_FOLD:
            entries_by_kind[kind] = [
                materialize(_get_unmarked_nodes(union_all(entries_by_kind[kind]), kind))
            ]
        waves.append(newly_marked)
        source_kind = kind


@keeps_only_its_result
def snowball(
    stars: DataFrame,
    fakes: DataFrame,
    min_stargazers: int = 3,
    stargazer_share: float = 0.2,
    min_repos: int = 2,
    repo_share: float = 0.5,
) -> DataFrame:
    """Expand the distinct accounts in ``fakes`` into a network of ``(kind, name, marked_in)`` rows.

    A repository is marked once at least ``min_stargazers`` and at least ``stargazer_share`` of its
    stargazers are marked. An account is marked once at least ``min_repos`` and more than
    ``repo_share`` of its repositories are marked. The seeds are step 0, and each later step marks
    repositories first, then accounts.
    """
    threshold_exprs = {
        "repo": f"bigint(greatest({min_stargazers}, ceil(degree * {stargazer_share})))",
        "actor": f"bigint(greatest({min_repos}, floor(degree * {repo_share}) + 1))",
    }
    nodes_by_kind = {
        kind: compute_degrees(stars, kind)
        .selectExpr("*", f"{threshold} AS need")
        .where("need <= degree")
        for kind, threshold in threshold_exprs.items()
    }
    nodes_by_kind["actor"] = lookup_join(
        nodes_by_kind["actor"], fakes, ["actor"], "left_anti"
    )
    return union_all(
        as_nodes(
            wave, NODE_KINDS[wave_index % 2], f"{(wave_index + 1) // 2} AS marked_in"
        )
        for wave_index, wave in enumerate(
            run_cascade(stars, fakes, nodes_by_kind).waves
        )
    )


@keeps_only_its_result
def star_graph_core(stars: DataFrame, k: int = 4) -> DataFrame:
    """Return the k-core (largest subgraph with all degrees >= ``k``) as ``(kind, name, ...)`` rows."""
    nodes_by_kind = {
        kind: compute_degrees(stars, kind).selectExpr("*", f"degree - {k - 1} AS need")
        for kind in NODE_KINDS
    }
    accounts = materialize(nodes_by_kind["actor"])
    nodes_by_kind["actor"] = accounts.where("need > 0")
    core_nodes = run_cascade(stars, accounts.where("need <= 0"), nodes_by_kind).unmarked
    return union_all(
        as_nodes(core_nodes[kind], kind, f"need + {k - 1} AS core_degree", "degree")
        for kind in NODE_KINDS
    )


def _get_unmarked_nodes(entries: DataFrame, *keys: str) -> DataFrame:
    totals = entries.groupBy(*keys).agg(
        *named_exprs(degree="max(degree)", need="sum(need)")
    )
    return totals.where("need > 0")
