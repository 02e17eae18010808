"""Queries over the full star graph: bursts, set similarity, lockstep rings and dense subgraphs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starassay.analysis import timing
from starassay.graph import (
    camouflage,
    cascades,
    communities,
    components,
    footprints,
    lockstep,
)
from starassay.graph.density import find_densest_block
from starassay.graph.propagation import suspicion_scores
from starassay.graph.rings import LockstepGraph
from starassay.operators.cohorts import get_first_stars, starring_actors
from starassay.queries.options import DEFAULT_OPTIONS, Options, Run
from starassay.toolkit.scratch import materialize
from starassay.toolkit.set_joins import find_similar_sets


def star_bursts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find consecutive days on which a repository's new stars far exceeded its baseline."""
    run = Run(spark, data_dir, options)
    return timing.star_bursts(get_first_stars(run.events()))


def dormant_account_stars(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find stars that follow long inactivity, a sign of purchased or hijacked accounts."""
    run = Run(spark, data_dir, options)
    cohort = materialize(starring_actors(run.events(), run.targets()))
    return timing.dormant_account_stars(run.events(), cohort)


def lockstep_account_pairs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find account pairs that repeatedly star the same repositories minutes apart."""
    run = Run(spark, data_dir, options)
    return lockstep.find_lockstep_pairs(run.star_graph())


def lockstep_rings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Group accounts that star in lockstep into rings (connected components)."""
    run = Run(spark, data_dir, options)
    return LockstepGraph(run.star_graph()).rings()


def camouflaged_lockstep_groups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find lockstep groups, tolerating missing, delayed and decoy stars."""
    run = Run(spark, data_dir, options)
    return camouflage.find_camouflaged_groups(run.star_graph())


def identical_footprints(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find groups of accounts that starred exactly the same repositories."""
    run = Run(spark, data_dir, options)
    return footprints.identical_footprints(run.star_graph())


def approx_similar_accounts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find account pairs with at least five stars each and Jaccard similarity >= 0.8."""
    run = Run(spark, data_dir, options)
    pairs = find_similar_sets(
        run.star_graph(), "actor", "repo", min_size=5, min_jaccard=0.8
    )
    return pairs.withColumnRenamed("shared", "shared_repos")


def approx_similar_repos(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find repository pairs with at least four stargazers each and Jaccard similarity >= 0.5."""
    run = Run(spark, data_dir, options)
    pairs = find_similar_sets(
        run.star_graph(), "repo", "actor", min_size=4, min_jaccard=0.5
    )
    return pairs.withColumnRenamed("shared", "shared_stargazers")


def suspicious_repo_groups(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find connected components of each target's suspicious repositories to separate campaigns."""
    classification = replace(Run(spark, data_dir, options).verdicts(), store_steps=True)
    return components.suspicious_repo_groups(
        classification.suspicious_repos, classification.partner_counts
    )


def snowball_from_known_fakes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Iteratively expand the network around confirmed fake accounts until it converges."""
    run = Run(spark, data_dir, options)
    return cascades.snowball(run.star_graph(), run.known_fakes())


def suspicion_propagation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Score accounts and repositories by graph proximity to confirmed fake accounts."""
    run = Run(spark, data_dir, options)
    return suspicion_scores(run.star_graph(), run.known_fakes())


def star_graph_core(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the star graph's k-core (k=4), which contains every 4x4 biclique."""
    run = Run(spark, data_dir, options)
    return cascades.star_graph_core(run.star_graph())


def densest_star_block(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Approximate the densest subgraph of accounts and the repositories they starred."""
    run = Run(spark, data_dir, options)
    return find_densest_block(run.star_graph())


def co_star_communities(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Group repositories by shared stargazers to find interest groups or sellers' customers."""
    run = Run(spark, data_dir, options)
    return communities.co_star_communities(run.star_graph())
