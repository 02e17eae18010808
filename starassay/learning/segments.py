"""Unsupervised segmentation of stargazers with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.functions.events import IS_NOT_BOT, IS_STAR
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join, with_group_aggregates

# Account features, log-scaled so that a few very active accounts don't dominate the segments.
_FEATURE_EXPRS = {
    "actions": "log1p(count(*))",
    "stars": f"log1p(count_if({IS_STAR}))",
    "repos": "log1p(count(DISTINCT repo))",
    "dates": "log1p(count(DISTINCT to_date(created_at)))",
}


def segment_accounts(
    events: DataFrame, k: int = 6, max_unexplained: float = 0.25, max_attempts: int = 8
) -> DataFrame:
    """Return each stargazer's ``segment`` in ``[0, k)`` and ``distance`` from the segment's mean.

    Most accounts share a feature vector with many others, so k-means runs on the distinct vectors
    weighted by count. Up to ``max_attempts`` seeds are tried, stopping once the fraction of
    unexplained variance is at most ``max_unexplained``. The lowest-cost model is used.
    """
    feature_cols = list(_FEATURE_EXPRS)
    accounts = materialize(
        events.where(IS_NOT_BOT)
        .groupBy("actor")
        .agg(*named_exprs(**_FEATURE_EXPRS))
        .where("stars > 0")
    )
    points = materialize(
        accounts.groupBy(*feature_cols).agg(*named_exprs(weight="double(count(*))"))
    )
    sum_squares_exprs = [
        f"sum(weight * {x} * {x}) - pow(sum(weight * {x}), 2) / sum(weight)"
        for x in feature_cols
    ]
    n_points, total_sum_squares = points.selectExpr(
        "count(*)", " + ".join(sum_squares_exprs)
    ).first()
    if n_points > 1:
        vectors = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(points)
        model = _fit_best_model(
            vectors, k, max_unexplained * total_sum_squares, max_attempts
        )
        assignments = materialize(model.transform(vectors).drop("features"))
    else:
        assignments = points.selectExpr("*", "0 AS segment")
    mean_exprs = {f"mean_{x}": f"sum(weight * {x}) / sum(weight)" for x in feature_cols}
    squared_distance = " + ".join(f"pow({x} - mean_{x}, 2)" for x in feature_cols)
    segment_lookup = with_group_aggregates(
        assignments, ["segment"], **mean_exprs
    ).selectExpr(*feature_cols, "segment", f"sqrt({squared_distance}) AS distance")
    return lookup_join(accounts, segment_lookup, feature_cols).select(
        "actor", "segment", "distance"
    )


def _fit_best_model(
    vectors: DataFrame, k: int, target_cost: float, max_attempts: int
) -> KMeansModel:
    # Unlike the block solver, the row solver handles fewer than k distinct points.
    kmeans = KMeans(
        k=k, tol=0.01, solver="row", weightCol="weight", predictionCol="segment"
    )
    models = []
    for seed in range(max_attempts):
        models.append(kmeans.setSeed(seed).fit(vectors))
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
