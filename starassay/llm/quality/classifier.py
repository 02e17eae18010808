"""Train a document quality classifier on a labelled sample and score the full corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.llm.arrays import list_array
from starassay.llm.quality.boosting import BoostedTrees, BoostingConfig, fit_trees
from starassay.llm.quality.statistics import FEATURES, text_statistics
from starassay.llm.tasks import Columns, add_text_derived_columns, filter_by_text
from starassay.toolkit.skew import lookup_join

_DEFAULT_BOOSTING = BoostingConfig()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    config: BoostingConfig = _DEFAULT_BOOSTING,
) -> BoostedTrees:
    """Fit boosted trees that predict ``labels.quality`` from text statistics alone.

    Training runs on the driver using at most ``max_examples`` labelled documents. They are
    sampled by a hash of ``doc_id``, so the model is deterministic for a given input.

    Labels other than 0 or 1, and labels with a null or unmatched ``doc_id``, are ignored. Labels
    and documents are deduplicated, but conflicting labels are both kept. Null text is treated as
    empty. Unless both classes are present in the sample, the model scores every document 0.5.
    No other columns are read from either DataFrame.
    """
    valid_labels_df = (
        labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    matched_labels_df = lookup_join(
        valid_labels_df, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sort_keys = [F.xxhash64("doc_id"), "quality"]
    sample_df = F.broadcast(matched_labels_df.orderBy(*sort_keys).limit(max_examples))
    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    features_df = (
        add_text_derived_columns(
            labelled_df, _extract_features, "features array<float>"
        )
        .drop("text")
        .distinct()
    )
    examples = features_df.orderBy(*sort_keys, "features").limit(max_examples).toArrow()
    if len(examples["quality"].unique()) < 2:
        examples = examples[:0]
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_trees(feature_matrix, examples["quality"].to_numpy(), config)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the full text has label 1.

    Every row, including duplicates, is scored independently, and null text is treated as empty.
    An existing ``score`` is replaced; other columns are preserved. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": model.probabilities(text_statistics(texts))}

    return add_text_derived_columns(docs, score_batch, "score double")


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that ``score_quality`` scores at least ``min_score``. The schema is unchanged."""
    return filter_by_text(
        docs, lambda texts: model.probabilities(text_statistics(texts)) >= min_score
    )


def _extract_features(texts: pa.Array) -> Columns:
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return {"features": list_array(text_statistics(texts).ravel(), offsets)}
