"""Test the quality classifier's text features, boosted trees and accuracy on held-out labels."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from starassay.llm.quality.boosting import BoostingConfig, fit_trees
from starassay.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from starassay.llm.quality.statistics import FEATURES, text_statistics
from starassay.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    batch,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def labelled(n_docs: int) -> list[tuple[int, str, int]]:
    """Generate labelled documents, corrupting every third one in one of three ways."""
    rng, rows = Random(0), []
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda t: f"{t[:30]}\n" * 12,
    ]
    for doc_id in range(n_docs):
        text = ". ".join(generate_text(rng, 9) for _ in range(rng.randint(3, 20)))
        is_clean = doc_id % 3 > 0
        rows.append(
            (doc_id, text if is_clean else rng.choice(corruptions)(text), int(is_clean))
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = labelled(300)
    labels = [(n, label) for n, _, label in rows] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
        (5000, 0),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    )
    labels_df = table(spark, labels, LABEL_SCHEMA).selectExpr(
        "*", "'' AS text", "0 AS features"
    )
    return fit_quality_model(docs_df, labels_df, max_examples=200)


def test_statistics_match_hand_computed_values():
    features = text_statistics(batch(["", "Go on go.\nGo on go.\n12 #"]))
    assert not features[0].any()
    actual = dict(zip(FEATURES, features[1].tolist(), strict=True))
    expected = {
        "bytes": 24,
        "upper_share": 2 / 24,
        "digit_share": 2 / 24,
        "symbol_share": 1 / 24,
        "words": 7,
        "distinct_word_share": 3 / 7,
        "top_word_share": 4 / 7,
        "repeated_phrase_share": 1 / 5,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_remaining_statistics_match_hand_computed_values():
    (row,) = text_statistics(batch(["Oh, an incomprehensibilities café!\nso; \x07."]))
    expected = {
        "lower_share": 29 / 42,
        "space_share": 5 / 42,
        "stop_share": 1 / 42,
        "pause_share": 2 / 42,
        "exclamation_share": 1 / 42,
        "control_share": 1 / 42,
        "non_ascii_share": 2 / 42,
        "mean_word_bytes": 32 / 5,
        "short_word_share": 3 / 5,
        "long_word_share": 1 / 5,
        "lines": 2,
        "mean_line_bytes": 41 / 2,
        "short_line_share": 1 / 2,
    }
    assert {name: row[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_histogram_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 9, (400, 4)).astype(np.float32)
    labels = (rng.random(400) < 0.3 + 0.03 * features[:, seed % 4]).astype(int)
    trees = fit_trees(features, labels, BoostingConfig(trees=1, depth=1))
    base_prob = 1 / (1 + np.exp(-trees.bias))

    def score_split(split: tuple[int, float]) -> float:
        left_mask = features[:, split[0]] <= split[1]
        return sum(
            (base_prob - side).sum() ** 2
            / (len(side) * base_prob * (1 - base_prob) + BoostingConfig.penalty)
            for side in (labels[left_mask], labels[~left_mask])
        )

    best_split = max(
        ((feature, value + 0.5) for feature in range(4) for value in range(8)),
        key=score_split,
    )
    assert (trees.features[0, 0], trees.thresholds[0, 0]) == best_split


def test_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    unbatched = [text_statistics(batch([text]))[0] for text in texts]
    assert np.array_equal(text_statistics(batch(texts)), unbatched)


def test_trees_learn_xor_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).random((3000, 3), np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = fit_trees(features[:2000], labels[:2000], BoostingConfig(trees=30))
    assert (
        np.mean((trees.probabilities(features[2000:]) >= 0.5) == labels[2000:]) > 0.97
    )

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 15:
            return trees.leaves[tree, node - 15]
        go_right = row[trees.features[tree, node]] > trees.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + 1 + int(go_right))

    margins = np.array(
        [
            trees.bias + sum(get_leaf_value(t, row) for t in range(30))
            for row in features[:20]
        ]
    )
    assert trees.probabilities(features[:20]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_filters_unseen_documents_and_preserves_columns(spark, model):
    rows = labelled(400)[300:]
    docs_df = with_conflicting_columns(table(spark, [row[:2] for row in rows]))
    assert to_multiset(drop_low_quality(docs_df, model)) == to_multiset(
        docs_df.where("doc_id % 3 > 0")
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(Random(1), 200_000))]
    scored_rows = score_quality(
        with_conflicting_columns(table(spark, rows)), model
    ).collect()
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(rows)
    assert all(0 < row.score < 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert {
        row.score
        for row in score_quality(table(spark, EDGE_CASE_ROWS), empty_model).collect()
    } == {0.5}
    assert score_quality(table(spark, []), empty_model).count() == 0


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_gives_neutral_scores(spark, label):
    docs_df = table(spark, EDGE_CASE_ROWS)
    single_class_model = fit_quality_model(
        docs_df, table(spark, [(901, label), (904, label)], LABEL_SCHEMA)
    )
    assert {
        row.score for row in score_quality(docs_df, single_class_model).collect()
    } == {0.5}


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = labelled(90)

    def compute_scores(input_dir: str, flipped_ids: set[int]) -> list:
        table(spark, [row[:2] for row in rows]).write.parquet(
            f"{input_dir}/documents.parquet"
        )
        labels = [
            (doc_id, label ^ (doc_id in flipped_ids)) for doc_id, _, label in rows
        ]
        table(spark, labels, LABEL_SCHEMA).write.parquet(f"{input_dir}/labels.parquet")
        return sorted(quality_scores(spark, input_dir).collect())

    baseline = compute_scores(str(tmp_path / "true"), set())
    assert (
        compute_scores(
            str(tmp_path / "false"), {row.doc_id for row in baseline if row.held_out}
        )
        == baseline
    )


def test_accuracy_on_held_out_sample_labels(spark, sample_dir):
    eval_df = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        eval_df.where("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
        > 0.93
    )
