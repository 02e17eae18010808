"""Tests for graph algorithms, using brute-force references and graphs with planted structure."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, count, pairwise
from random import Random
from unittest.mock import patch

import pytest

from starassay.graph.camouflage import find_camouflaged_groups
from starassay.graph.cascades import snowball, star_graph_core
from starassay.graph.communities import co_star_communities, sweeps
from starassay.graph.components import connected_components
from starassay.graph.density import find_densest_block
from starassay.graph.lockstep import find_lockstep_pairs
from starassay.graph.propagation import suspicion_scores
from starassay.queries import networks
from starassay.queries.options import Run
from starassay.toolkit.scratch import materialize
from starassay.toolkit.set_joins import find_similar_sets
from tests.builders import BASE_TIME, make_df

EDGE_SCHEMA = "actor string, repo string"
STAR_SCHEMA = f"{EDGE_SCHEMA}, star_time timestamp_ntz"


def random_edges(
    seed: int, accounts: int, repos: int, stars: int
) -> set[tuple[str, str]]:
    """Generate (actor, repo) edges skewed towards a few popular repositories, with a long tail."""
    rng = Random(seed)
    return {
        (f"a{rng.randrange(accounts)}", f"r{int(repos * rng.random() ** 2)}")
        for _ in range(stars)
    }


def repos_by_account(edges) -> dict[str, set[str]]:
    repo_sets = defaultdict(set)
    for actor, repo in edges:
        repo_sets[actor].add(repo)
    return repo_sets


def reference_snowball(edges, seeds) -> dict[tuple[str, str], int]:
    starred = repos_by_account(edges)
    stargazers = repos_by_account((repo, actor) for actor, repo in edges)
    step_by_node = {("actor", seed): 0 for seed in seeds}
    for step in count(1):
        for repo, actors in stargazers.items():
            n_marked = sum(("actor", actor) in step_by_node for actor in actors)
            if n_marked >= 3 and 5 * n_marked >= len(actors):
                step_by_node.setdefault(("repo", repo), step)
        for actor, repos in starred.items():
            n_marked = sum(("repo", repo) in step_by_node for repo in repos)
            if n_marked >= 2 and 2 * n_marked > len(repos):
                step_by_node.setdefault(("actor", actor), step)
        if step not in step_by_node.values():
            break
    return step_by_node


def collect_by_node(df, column: str) -> dict[tuple[str, str], object]:
    rows = df.collect()
    assert len({(row.kind, row.name) for row in rows}) == len(rows)
    return {(row.kind, row.name): row[column] for row in rows}


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir", "empty_dir"])
def test_snowball_matches_brute_force(spark, request, data):
    run = Run(spark, request.getfixturevalue(data))
    edges = run.star_graph().select("actor", "repo").collect()
    expected = reference_snowball(
        edges, [row.actor for row in run.known_fakes().collect()]
    )
    assert (
        collect_by_node(
            networks.snowball_from_known_fakes(spark, run.folder), "marked_in"
        )
        == expected
    )


def test_snowball_propagates_along_chain_at_exact_thresholds(spark):
    # Each group of three accounts marks two repositories where it makes up a fifth of the stargazers.
    # Those are two of the next group's three repositories. The "half" account stays unmarked
    # because only half of its repositories are marked.
    group_repos = [("hub", "r0"), ("hub", "r0", "r1"), ("hub", "r1", "r2")]
    edges = {
        (f"{k}-{n}", repo)
        for k in range(3)
        for n in range(3)
        for repo in group_repos[k]
    }
    edges |= {(f"fan{k}-{n}", f"r{k}") for k in (0, 1) for n in range(9)}
    edges |= {("half", "hub"), ("half", "elsewhere")}
    seeds = ["0-0", "0-1", "0-2", "starless"]
    result = snowball(
        make_df(spark, edges, EDGE_SCHEMA), make_df(spark, zip(seeds), "actor string")
    )
    step_by_node = collect_by_node(result, "marked_in")
    assert step_by_node == reference_snowball(edges, seeds)
    assert step_by_node["repo", "r2"] == 3
    assert ("actor", "half") not in step_by_node


def make_chained_edges(steps: int) -> set[tuple[str, str]]:
    """Build a chain of three-account groups, each sharing two repositories with the next."""
    return {
        (f"{step}-{n}", f"r{step + k}")
        for step in range(steps)
        for n in range(3)
        for k in range(3)
    }


def test_periodic_compaction_does_not_change_cascade_result(spark):
    edges = make_chained_edges(4)
    seeds = ["0-0", "0-1", "0-2"]
    with patch("starassay.graph.cascades._WAVES_PER_FOLD", 2):
        result = snowball(
            make_df(spark, edges, EDGE_SCHEMA),
            make_df(spark, zip(seeds), "actor string"),
        )
    step_by_node = collect_by_node(result, "marked_in")
    assert step_by_node == reference_snowball(edges, seeds)
    assert step_by_node["repo", "r5"] == 4


def test_unreached_nodes_are_materialized_once(spark):
    edges = make_chained_edges(2) | {
        (f"far{n}", f"away{n % 50 + k}") for n in range(500) for k in range(2)
    }
    row_counts = []

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    seeds = make_df(spark, [("0-0",), ("0-1",), ("0-2",)], "actor string")
    with patch("starassay.graph.cascades.materialize", materialize_and_count):
        snowball(make_df(spark, edges, EDGE_SCHEMA), seeds)
    assert sorted(row_counts[:2]) == [55, 503]
    assert 0 < max(row_counts[2:]) <= 6


def test_core_is_empty_when_peeling_removes_all_nodes(spark):
    edges = {(f"a{n}", f"r{n + k}") for n in range(6) for k in range(4)}
    assert star_graph_core(make_df(spark, edges, EDGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize("iterations", [1, 3])
def test_propagation_with_odd_iteration_count(spark, iterations):
    actor_score, repo_score = 1.0, 0.0
    for _ in range(iterations):
        actor_score, repo_score = 0.15 + 0.85 * repo_score, 0.85 * actor_score
    stars = make_df(spark, [("x", "x")], EDGE_SCHEMA)
    fakes = make_df(spark, [("x",)], "actor string")
    scores = collect_by_node(suspicion_scores(stars, fakes, iterations), "score")
    assert scores == pytest.approx(
        {("actor", "x"): actor_score, ("repo", "x"): repo_score}
    )


def test_connected_components_span_long_chains_within_each_scope(spark):
    nodes = [f"n{n:03d}" for n in range(300)]
    Random(0).shuffle(nodes)
    edges = [("one", *edge) for edge in pairwise(nodes)]
    edges += [("two", "n001", "n002"), ("two", "n003", "n003")]
    edges = make_df(spark, edges, "scope string, node string, node2 string")
    assert set(connected_components(edges, "node", ["scope"]).collect()) == {
        *[("one", node, "n000", 300) for node in nodes],
        ("two", "n001", "n001", 2),
        ("two", "n002", "n001", 2),
        ("two", "n003", "n003", 1),
    }


@pytest.mark.parametrize("seed", range(3))
def test_densest_block_has_exact_metrics_and_near_optimal_density(spark, seed):
    edges = random_edges(seed, accounts=60, repos=9, stars=130)
    edges |= {
        (f"a{actor}", f"r{repo}")
        for actor in range(2 + 3 * seed)
        for repo in range(4, 9)
    }
    repo_sets = repos_by_account(edges).values()
    max_density = 0
    for size in range(1, 10):
        for repos in combinations([f"r{n}" for n in range(9)], size):
            overlaps = sorted(
                (len(starred.intersection(repos)) for starred in repo_sets),
                reverse=True,
            )
            max_density = max(
                max_density,
                *(sum(overlaps[:n]) / (n + size) for n in range(len(overlaps) + 1)),
            )
    block = find_densest_block(make_df(spark, edges, EDGE_SCHEMA))
    degrees = collect_by_node(block, "block_degree")
    block_edges = [(("actor", a), ("repo", r)) for a, r in edges]
    block_edges = [edge for edge in block_edges if set(edge) <= set(degrees)]
    assert degrees == Counter(node for edge in block_edges for node in edge)
    (density,) = set(collect_by_node(block, "density").values())
    assert density == pytest.approx(len(block_edges) / len(degrees))
    assert density >= max_density / 2.2


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5, 2 / 3, 0.8, 1])
def test_similar_sets_match_brute_force(spark, min_jaccard):
    edges = random_edges(0, accounts=150, repos=12, stars=800)
    starred = {
        actor: repos
        for actor, repos in repos_by_account(edges).items()
        if len(repos) >= 3
    }
    expected = {
        (left, right, len(starred[left] & starred[right]), jaccard)
        for left, right in combinations(sorted(starred), 2)
        if (
            jaccard := len(starred[left] & starred[right])
            / len(starred[left] | starred[right])
        )
        >= min_jaccard
    }
    actual = find_similar_sets(
        make_df(spark, edges, EDGE_SCHEMA), "actor", "repo", 3, min_jaccard
    ).collect()
    assert expected
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("min_repos", [1, 3])
def test_lockstep_pairs_match_brute_force(spark, min_repos):
    rng = Random(0)
    times = {
        edge: rng.randrange(7) * 300 for edge in sorted(random_edges(1, 40, 12, 300))
    }
    expected = Counter(
        (left[0], right[0])
        for left, right in combinations(times, 2)
        if left[1] == right[1] and abs(times[left] - times[right]) <= 600
    )
    stars = [
        (*edge, BASE_TIME + timedelta(seconds=seconds))
        for edge, seconds in times.items()
    ]
    pairs = find_lockstep_pairs(
        make_df(spark, stars, STAR_SCHEMA), min_repos=min_repos
    ).collect()
    actual = {(row.actor, row.actor2): row.repos_in_step for row in pairs}
    assert actual == {
        pair: n_repos for pair, n_repos in expected.items() if n_repos >= min_repos
    }


def test_detects_camouflaged_rings_without_flagging_organic_stargazers(spark):
    rng = Random(0)
    days = {
        edge: rng.uniform(0, 365) for edge in sorted(random_edges(2, 300, 60, 1500))
    }
    for ring in range(3):
        for member in range(20):
            days[f"ring{ring}-{member}", f"r{rng.randrange(60)}"] = rng.uniform(0, 365)
            for customer in rng.sample(range(8), 6):
                repo = f"customer{ring}-{customer}"
                days[f"ring{ring}-{member}", repo] = 30 * customer + rng.uniform(0, 4)
                days[f"fan{ring}-{member}", repo] = rng.uniform(0, 365)
    stars = [(*edge, BASE_TIME + timedelta(days=day)) for edge, day in days.items()]
    members = find_camouflaged_groups(make_df(spark, stars, STAR_SCHEMA)).collect()
    assert len(members) >= 57
    assert len({row.group_id for row in members}) == 3
    assert all(
        row.actor[:5] == row.group_id[:5] and "ring" in row.actor for row in members
    )
    starred = repos_by_account(days)
    for row in members:
        group = [
            starred[other.actor] for other in members if other.group_id == row.group_id
        ]
        star_counts = Counter(repo for repos in group for repo in repos)
        common = {
            repo for repo, n_stars in star_counts.items() if 2 * n_stars >= len(group)
        }
        actor_repos = starred[row.actor]
        assert row[2:] == (
            len(group),
            len(common),
            len(actor_repos & common),
            len(actor_repos - common),
        )


def test_camouflaged_groups_precision_and_recall_against_manual_reviews(
    spark, sample_dir
):
    run = Run(spark, sample_dir)
    labels = {
        row.login: row.is_fake for row in run.table("reviewed_accounts").collect()
    }
    star_counts = Counter(row.actor for row in run.star_graph().collect())
    active_fakes = {
        login
        for login, is_fake in labels.items()
        if is_fake and star_counts[login] >= 3
    }
    members = networks.camouflaged_lockstep_groups(spark, sample_dir).collect()
    reviewed_members = {row.actor for row in members if row.actor in labels}
    assert len(reviewed_members) >= 25
    assert len(reviewed_members & active_fakes) >= 0.9 * len(reviewed_members)
    assert len(reviewed_members & active_fakes) >= 0.8 * len(active_fakes)


def test_communities_separate_interest_groups_and_customer_lists_despite_hubs(spark):
    rng = Random(0)
    edges = {(f"buyer{n}", f"sold-{repo}") for n in range(30) for repo in range(6)}
    for topic in ("data", "game", "maps"):
        for actor_id in range(120):
            edges |= {
                (f"{topic}{actor_id}", f"{topic}-{n}") for n in rng.sample(range(15), 4)
            }
    edges |= {("collector", repo) for _, repo in edges} | {
        (actor, "hub") for actor, _ in edges
    }
    edges.add(("hermit", "lone"))
    rows = {
        row.repo: row
        for row in co_star_communities(make_df(spark, edges, EDGE_SCHEMA)).collect()
    }
    assert set(rows) == {repo for _, repo in edges}
    planted = [row for repo, row in rows.items() if repo != "hub"]
    repo_counts = Counter(
        (row.repo[:4], row.community_id, row.character) for row in planted
    )
    assert len({community for _, community, _ in repo_counts}) == len(repo_counts)
    assert {
        (topic, community_type)
        for (topic, _, community_type), _ in repo_counts.most_common(4)
    } == {
        ("data", "interest_group"),
        ("game", "interest_group"),
        ("maps", "interest_group"),
        ("sold", "customer_list"),
    }
    assert sum(size for _, size in repo_counts.most_common(4)) >= 0.9 * len(planted)
    assert rows["lone"].character == "isolated"


def test_community_detection_stops_when_modularity_stops_improving(spark):
    rng, history = Random(0), []
    edges = {
        (f"a{n // 4}", f"r{(n + rng.randint(0, 400)) // 12}") for n in range(2_400)
    }

    def record_sweeps(stars):
        for sweep in sweeps(stars):
            nodes = sweep.accounts.collect() + sweep.repos.collect()
            history.append((sweep.modularity, {row[0]: row.community for row in nodes}))
            yield sweep

    with patch("starassay.graph.communities.sweeps", record_sweeps):
        result = co_star_communities(make_df(spark, edges, EDGE_SCHEMA)).where(
            "community_accounts > 0"
        )
    *previous, last = [modularity for modularity, _ in history]
    assert (
        len(previous) > 3 and previous == sorted(set(previous)) and last <= previous[-1]
    )

    modularity, assignments = history[-2]
    communities = {assignments[repo] for _, repo in edges if repo in assignments}
    assert result.select("community_id").distinct().count() == len(communities)
    degrees = Counter(actor for actor, _ in edges)
    out_weights = Counter()
    in_weights = Counter()
    internal_weight = 0
    for actor, repo in (edge for edge in edges if degrees[edge[0]] > 1):
        weight = 100_000 // degrees[actor]
        out_weights[assignments[actor]] += weight
        in_weights[assignments[repo]] += weight
        internal_weight += weight * (assignments[actor] == assignments[repo])
    expected_weight = (
        sum(out_weights[c] * in_weights[c] for c in out_weights) / out_weights.total()
    )
    assert float(modularity) == pytest.approx(
        (internal_weight - expected_weight) / out_weights.total()
    )


@pytest.mark.parametrize(
    "query",
    [
        networks.camouflaged_lockstep_groups,
        networks.co_star_communities,
        networks.densest_star_block,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
