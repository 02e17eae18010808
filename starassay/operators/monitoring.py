"""Row counts, previews and data quality checks for the output of each pipeline stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starassay.functions.columns import explode_literals, named_exprs, union_all
from starassay.toolkit.skew import top_n_per_group


def stage_metrics(stages: Mapping[str, DataFrame], targets: DataFrame) -> DataFrame:
    """Return the ``row_count`` per target and stage, with zero where a target has no rows.

    A stage too large to recompute for counting may be passed pre-aggregated with its own
    ``row_count`` column, which is then summed.
    """
    stage_names = explode_literals([(name,) for name in stages], "stage string")
    counts = [targets.select("target_repo", stage_names, *named_exprs(row_count="0L"))]
    for name, df in stages.items():
        count_expr = "row_count" if "row_count" in df.columns else "1L AS row_count"
        counts.append(df.selectExpr("target_repo", f"'{name}' AS stage", count_expr))
    return (
        union_all(counts)
        .groupBy("target_repo", "stage")
        .agg(*named_exprs(row_count="sum(row_count)"))
    )


def preview_stages(
    stages: Mapping[str, DataFrame], order_by: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows per target and stage, numbered in ``position``."""
    combined = union_all(
        df.selectExpr("*", f"'{name}' AS stage") for name, df in stages.items()
    )
    return top_n_per_group(
        combined, ["target_repo", "stage"], order_by, limit
    ).selectExpr(
        "target_repo", "stage", "position", "* EXCEPT (target_repo, stage, position)"
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if two rows have the same ``key``."""
    duplicate = df.groupBy(key).count().where("count > 1").first()
    if duplicate is not None:
        raise ValueError(
            f"{key} {duplicate[key]!r} has {duplicate['count']} rows; expected one"
        )
