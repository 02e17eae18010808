"""Helpers for inspecting shuffles in Spark query plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starassay.queries.catalog import QUERIES


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted plan without printing it, since threads may call this concurrently."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of each DataFrame written inside the ``with`` block."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer: DataFrameWriter, *args: object) -> None:
            plans.append(get_query_plan(writer._df))
            write_method(writer, *args)

        return wrapper

    method_names = ("parquet", "save", "saveAsTable")
    patched_methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name)) for name in method_names
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield plans


def count_shuffles(plans: list[str], *columns: str) -> int:
    """Count the shuffle exchanges whose input includes all of ``columns``."""
    exchange_inputs = re.findall(r"\(\d+\) Exchange\n(Input.*)", "\n".join(plans))
    assert exchange_inputs
    return sum(
        all(re.search(rf"\b{name}#", line) for name in columns)
        for line in exchange_inputs
    )


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and sum its shuffle row counts, each accurate to three significant digits."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(df)
    )
    assert row_counts
    return sum(map(float, row_counts))


def run_asserting_column_not_shuffled(
    column: str, query_name: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a query, assert that none of its steps shuffle ``column``, and return the result."""
    with written_plans() as plans:
        result_df = QUERIES[query_name](spark, data_dir)
    assert count_shuffles([*plans, get_query_plan(result_df)], column) == 0
    return result_df
