"""Shared helpers for building column expressions and small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` arguments."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sorted_set(expr: str) -> str:
    """Return a SQL aggregate that collects distinct non-null values in ascending order."""
    return f"sort_array(collect_set({expr}))"


def percent(numerator: str, denominator: str) -> str:
    """Return a SQL percentage expression that is null when ``denominator`` is zero."""
    return f"try_divide(100 * ({numerator}), {denominator})"


def is_in(column: str, values: Iterable[str | None]) -> str:
    """Return a SQL ``IN`` predicate. Values are hex-encoded, so they may contain any character."""
    literals = [
        f"string(x'{value.encode().hex()}')" for value in values if value is not None
    ]
    return f"{column} IN ({', '.join(literals)})" if literals else "false"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_literals(rows: Iterable[Sequence[object]], schema: str) -> Column:
    """Explode a short list of literal tuples into one row per tuple, with columns from ``schema``."""
    literals = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return F.inline(literals.cast(f"array<struct<{schema}>>"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals so the optimizer knows its size."""
    return spark.sql("SELECT 1").select(explode_literals(rows, schema))
