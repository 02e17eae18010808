"""Helpers for the two node kinds in the star graph: accounts and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs

# Each node kind is also a column name in the edge DataFrame.
NODE_KINDS = ("actor", "repo")
OPPOSITE_KIND = {"actor": "repo", "repo": "actor"}


def compute_degrees(stars: DataFrame, kind: str) -> DataFrame:
    """Compute the ``degree`` of every node of the given kind."""
    return stars.groupBy(kind).agg(*named_exprs(degree="count(*)"))


def as_nodes(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Project rows to the ``(kind, name, ...)`` schema, so that both node kinds can be unioned."""
    return df.selectExpr(f"'{kind}' AS kind", f"{kind} AS name", *columns)
