"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from itertools import combinations
from math import comb
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from starassay.llm.dedup.candidates import find_candidate_groups
from starassay.llm.dedup.forest import LshForest
from starassay.llm.dedup.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_classes,
)
from starassay.llm.dedup.shingles import Shingles
from starassay.llm.dedup.tiles import verify_tiles
from starassay.llm.queries import near_duplicate_classes
from starassay.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from starassay.llm.tasks import store_step
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    batch,
    generate_text,
    run_reference_sql,
    table,
    with_conflicting_columns,
    split_words,
)


def run(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def corpus() -> list[tuple[int | None, str | None]]:
    rng = Random(0)
    base_words = run("f", 0, 120).split()
    long_text = generate_text(rng, 30_000)
    texts = [
        *(
            " ".join("x" if rng.random() < 0.015 else w for w in base_words)
            for _ in range(60)
        ),
        *(run("chain", shift, shift + 100) for shift in range(0, 80, 8)),
        # Sharing 8 of 10 shingles exactly meets the threshold; 7 of 9 falls below it.
        *(run("in", 0, 14), run("in", 0, 12), run("out", 0, 13), run("out", 0, 11)),
        *(long_text, f"{long_text} more", "Short one", "short, ONE!", "short one too"),
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    return [*enumerate(texts), (None, run("chain", 80, 180)), *EDGE_CASE_ROWS]


ROWS = corpus()


@cache
def shingles_of(text: str | None) -> set:
    words = split_words(text)
    starts = range(max(len(words) - 4, 1))
    return {tuple(words[i : i + 5]) for i in starts} if words else {text or ""}


def jaccard(left: str | None, right: str | None) -> float:
    overlap = len(shingles_of(left) & shingles_of(right))
    return overlap / (len(shingles_of(left)) + len(shingles_of(right)) - overlap)


def get_query_plan(rows) -> str:
    with redirect_stdout(StringIO()) as plan:
        rows.explain()
    return plan.getvalue()


def explained(rows):
    """Force query planning under the step's runtime configuration, then materialize the step."""
    get_query_plan(rows)
    return store_step(rows)


def classes_by_brute_force() -> list[tuple]:
    adjacency = [
        {j for j, (_, b) in enumerate(ROWS) if jaccard(a, b) >= 0.8} for _, a in ROWS
    ]
    expected = []
    for (doc_id, _), neighbors in zip(ROWS, adjacency, strict=True):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[j] for j in component))
        ) != component:
            component = expanded
        class_id = min({ROWS[j][0] for j in component} - {None}, default=None)
        texts = {ROWS[j][1] or "" for j in neighbors}
        expected.append(
            (doc_id, class_id, len(component), len(neighbors) - 1, len(texts) - 1)
        )
    return expected


@pytest.mark.parametrize("block_nodes", [512, 8])
def test_classes_and_link_counts_match_brute_force_across_block_sizes(
    spark, block_nodes
):
    classes_df = assign_similarity_classes(
        with_conflicting_columns(table(spark, ROWS)), block_nodes=block_nodes
    )
    assert to_multiset(classes_df) == to_multiset(classes_by_brute_force())


def test_large_clique_is_fully_linked_without_pairwise_verification(spark):
    docs_df = table(
        spark, [(n, f"{run('w', 0, 60)} visitor {n}") for n in range(5_000)]
    )
    with patch(
        "starassay.llm.dedup.jaccard.verify_tiles", wraps=verify_tiles
    ) as verify_spy:
        classes_df = assign_similarity_classes(docs_df).drop("doc_id")
    assert to_multiset(classes_df) == {(0, 5_000, 4_999, 4_999): 5_000}
    assert verify_spy.call_args.args[0].count() == 0


def test_shared_boilerplate_causes_little_replication_and_no_missed_pairs(spark):
    # Pairwise similarity is 0.42 for long bodies and 0.78 for short ones. Twenty pages have a near-duplicate.
    bodies = [run(f"p{n}w", 0, 80 if n % 2 else 16) for n in range(4_000)]
    texts = [
        f"{run('site', 0, 120)} {text}"
        for text in bodies + [f"{t} twin" for t in bodies[:20]]
    ]
    with patch(
        "starassay.llm.dedup.jaccard.verify_tiles", wraps=verify_tiles
    ) as verify_spy:
        pairs_df = find_similar_pairs(table(spark, enumerate(texts))).drop("jaccard")
    assert to_multiset(pairs_df) == to_multiset((n, 4_000 + n) for n in range(20))
    assert verify_spy.call_args.args[0].count() < 100


def test_bloom_filter_prunes_texts_before_shuffle(spark, output):
    table(spark, ROWS[60:74]).write.parquet(output)
    with patch(
        "starassay.llm.dedup.candidates.store_step", wraps=explained
    ) as store_spy:
        find_similar_pairs(spark.read.parquet(output))
    (plan,) = [
        get_query_plan(c.args[0])
        for c in store_spy.call_args_list
        if "text" in c.args[0].columns
    ]
    assert re.search(
        r"partial_first.*\n(.*(Sort|Project).*\n)*.*Filter.*might_contain", plan
    )


def test_candidate_filter_keeps_pairs_exactly_at_threshold(spark):
    # With 40 shared shingles, set sizes (40, 50) and (45, 45) meet the threshold; (46, 46) does not.
    suffix_lengths = {"a": (0, 10), "b": (5, 5), "c": (6, 6), "d": (0, 11)}
    texts = [
        f"{run(pair, 0, 44)} {run(f'{pair}{side}own', 0, n_words)}"
        for pair, lengths in suffix_lengths.items()
        for side, n_words in enumerate(lengths)
    ]
    nodes_df = table(spark, enumerate(map(str.encode, texts)), "node long, text binary")
    assert sorted(find_candidate_groups(nodes_df, LshForest()).collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
    ]


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(table(spark, ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representatives = {
        (n, size) for n, class_id, size, *_ in classes_by_brute_force() if n == class_id
    }
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, _ in representatives
    )


def test_pairs_report_exact_similarity_with_custom_threshold(spark):
    rows = list(enumerate(dict.fromkeys(text for _, text in ROWS[40:74])))
    all_pairs = [(i, j, jaccard(a, b)) for (i, a), (j, b) in combinations(rows, 2)]
    pairs_df = find_similar_pairs(
        table(spark, rows), LshForest(threshold=0.5), block_nodes=8
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in all_pairs if pair[2] >= 0.5
    )


@pytest.mark.parametrize("forest", [LshForest(), LshForest(recall=0.9, trees=8)])
def test_measured_recall_at_threshold_meets_target(forest):
    texts = [
        run(f"p{pair}w", 0, n_words) for n_words in (54, 44) for pair in range(2000)
    ]
    full_keys, truncated_keys = np.split(forest.branches(Shingles(batch(texts), 5)), 2)
    assert (full_keys == truncated_keys).any(axis=1).mean() >= forest.recall - 0.001


def test_tree_collisions_at_threshold_follow_binomial_distribution():
    forest = LshForest()
    n_pairs = 100_000
    collision_counts = []
    for start in range(0, n_pairs, 5_000):
        texts = [
            run(f"p{start + n}w", 0, n_words)
            for n_words in (14, 12)
            for n in range(5_000)
        ]
        full_keys, truncated_keys = np.split(
            forest.branches(Shingles(batch(texts), 5)), 2
        )
        collision_counts.append((full_keys == truncated_keys).sum(axis=1))
    observed = np.bincount(np.concatenate(collision_counts))
    prob = forest.threshold**forest.safe_prefix
    for n in range(1, 8):
        expected = (
            n_pairs * comb(forest.trees, n) * prob**n * (1 - prob) ** (forest.trees - n)
        )
        assert abs(observed[n] - expected) <= 4 * expected**0.5
    # At a false negative rate of 1e-6, the probability of missing two or more pairs is below 0.005.
    assert observed[0] <= 1


def test_higher_recall_target_uses_shorter_prefixes():
    forests = [LshForest(recall=recall, trees=32) for recall in (0.99, 0.999, 0.9999)]
    assert [forest.safe_prefix for forest in forests] == [8, 7, 6]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2)


def test_search_continues_while_shorter_prefixes_yield_matches():
    texts = [text for _, text in ROWS[:60]]
    forest = LshForest(recall=0.5, trees=4)
    shingles = Shingles(batch(texts), 5)
    left, right, _ = forest.links(shingles, np.triu(np.ones((60, 60), bool), 1))
    branches = forest.branches(shingles)
    assert not (branches[left] == branches[right]).any(axis=1).all()
    assert len(left) >= 0.95 * sum(
        jaccard(a, b) >= 0.8 for a, b in combinations(texts, 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_similarity_classes(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(NEAR_DUPLICATE_CLASSES, sample_dir)
    assert to_multiset(near_duplicate_classes(spark, sample_dir)) == expected
