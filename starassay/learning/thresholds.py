"""Tune the profile rule's thresholds by grid search over manually reviewed accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from starassay.functions.columns import explode_literals, named_exprs, union_all
from starassay.learning.classifier import TEST_START_DATE, train_test_split_expr
from starassay.operators.profiles import all_of, profile_conditions
from starassay.rules import DEFAULT_PROFILE_RULES, ProfileRules

# Maps each tuned ``ProfileRules`` threshold to the profile count column it applies to.
_THRESHOLD_COLUMNS = {
    "followers_below": "followers",
    "following_below": "following",
    "repos_below": "public_repos",
}


def tune_profile_thresholds(
    enriched: DataFrame,
    reviews: DataFrame,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
    followers_below: Sequence[int] = (1, 2, 3, 5),
    following_below: Sequence[int] = (1, 2, 3, 5),
    repos_below: Sequence[int] = (1, 5, 10),
    test_start_date: date = TEST_START_DATE,
) -> DataFrame:
    """Compute train and test F1 scores for every combination of thresholds.

    ``is_best`` marks the highest train score; ties go to the strictest thresholds.
    Accounts with identical counts are pre-aggregated before the grid is applied.
    """
    count_cols = list(_THRESHOLD_COLUMNS.values())
    fixed_conditions = all_of(
        sql for name, sql in profile_conditions(rules).items() if name not in count_cols
    )
    account_counts = (
        enriched.groupBy(*named_exprs(login="username"), *count_cols)
        .agg(*named_exprs(meets_rest=f"bool_or({fixed_conditions})"))
        .join(reviews, "login")
        .groupBy(
            *count_cols,
            "meets_rest",
            "is_fake",
            *named_exprs(split=train_test_split_expr(test_start_date)),
        )
        .count()
    )
    # Add a zero-count row so that every combination is returned even when there are no reviews.
    account_counts = union_all(
        [account_counts, account_counts.sparkSession.sql("SELECT 0L AS count")]
    )
    grid = explode_literals(
        product(followers_below, following_below, repos_below),
        ", ".join(f"{threshold} int" for threshold in _THRESHOLD_COLUMNS),
    )
    predicted = all_of(
        [
            "meets_rest",
            *[f"{col} < {threshold}" for threshold, col in _THRESHOLD_COLUMNS.items()],
        ]
    )
    scores = (
        account_counts.select("*", grid)
        .selectExpr("*", f"{predicted} AS predicted")
        .groupBy(*_THRESHOLD_COLUMNS)
        .agg(*named_exprs(train_f1=_f1("train"), test_f1=_f1("test")))
    )
    sort_key = f"struct(-train_f1 AS loss, {', '.join(_THRESHOLD_COLUMNS)})"
    return (
        scores.agg(
            *named_exprs(grid="collect_list(struct(*))", best=f"min({sort_key})")
        )
        .selectExpr("inline(grid)", "best")
        .selectExpr("* EXCEPT (best)", f"{sort_key} = best AS is_best")
    )


def _f1(split: str) -> str:
    split_filter = f"FILTER (WHERE split = '{split}')"
    numerator = f"sum(2 * count * int(predicted AND is_fake)) {split_filter}"
    denominator = f"sum(count * (int(predicted) + int(is_fake))) {split_filter}"
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"
