"""Random forest classifier for fake accounts, trained on manually reviewed accounts."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs
from starassay.settings import TRAINING_TASKS
from starassay.toolkit.scratch import materialize

# Time-based split that mirrors production: train on reviews before this date, test on the rest.
TEST_START_DATE = date(2024, 3, 1)


@dataclass(frozen=True)
class ClassificationResult:
    """A trained model and its predictions.

    Attributes:
        scores: Every account's ``split``, ``p_fake_account`` and, if reviewed, ``is_fake``.
        model: ``None`` if the training rows lack a class, in which case all scores are equal.
    """

    scores: DataFrame
    model: RandomForestClassificationModel | None


def train_test_split_expr(test_start_date: date) -> str:
    """Return SQL that maps ``reviewed_at`` to ``train``, ``test`` or, if null, ``unreviewed``."""
    is_train = f"to_date(reviewed_at) < DATE '{test_start_date}'"
    return f"nvl2(reviewed_at, IF({is_train}, 'train', 'test'), 'unreviewed')"


def classify_accounts(
    features: DataFrame,
    reviews: DataFrame,
    test_start_date: date = TEST_START_DATE,
    seed: int = 0,
) -> ClassificationResult:
    """Train on the ``train`` split only and score every account.

    The first column of ``features`` is the login; the others must be numeric and non-null.
    """
    key, *feature_cols = features.columns
    accounts = materialize(
        features.join(reviews.withColumnRenamed("login", key), key, "left").selectExpr(
            "* EXCEPT (reviewed_at)",
            f"{train_test_split_expr(test_start_date)} AS split",
        )
    )
    train_df = accounts.where("split = 'train'")
    class_counts = Counter(dict(train_df.groupBy("is_fake").count().collect()))
    if class_counts[True] and class_counts[False]:
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        model = _fit(assembler.transform(_order_deterministically(train_df, key)), seed)
        accounts = model.transform(assembler.transform(accounts))
        p_fake = vector_to_array(F.col("probability"))[1]
    else:
        model = None
        p_fake = F.lit((class_counts[True] + 1) / (class_counts.total() + 2))
    scores = accounts.select(key, "split", p_fake.alias("p_fake_account"), "is_fake")
    return ClassificationResult(materialize(scores), model)


def evaluate_test_split(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC on the ``test`` split, plus precision and recall at a 0.5 threshold.

    AUC is computed without binning the scores and is null if either class is missing.
    """
    test_df = scores.where("split = 'test'")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_fake_account", numBins=0
    )
    auc = evaluator.evaluate(
        test_df.selectExpr("p_fake_account", "double(is_fake) AS label")
    )
    true_positives = "count_if(is_fake AND p_fake_account >= 0.5)"
    return test_df.groupBy("split").agg(
        *named_exprs(
            fake_accounts="count_if(is_fake)",
            real_accounts="count_if(NOT is_fake)",
            auc=f"IF(any(is_fake) AND NOT every(is_fake), double('{auc}'), NULL)",
            precision=f"try_divide({true_positives}, count_if(p_fake_account >= 0.5))",
            recall=f"try_divide({true_positives}, count_if(is_fake))",
        )
    )


def _order_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key`` for reproducibility, since trees sample rows by position."""
    return df.repartition(TRAINING_TASKS.of(df.sparkSession), key).sortWithinPartitions(
        key
    )


def _fit(train_df: DataFrame, seed: int) -> RandomForestClassificationModel:
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=seed
    )
    return forest.fit(train_df.selectExpr("features", "double(is_fake) AS label"))
