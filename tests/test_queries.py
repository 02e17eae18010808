"""Test each query against its DuckDB reference SQL on the messy, empty and sample datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starassay.queries.catalog import QUERIES
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(query: str, data_dir: str) -> None:
        assert_matches_sql(
            query, QUERIES[query](spark.newSession(), data_dir), data_dir
        )

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, data): pool.submit(compare, query, request.getfixturevalue(data))
        for query, data in selected_cases
        if data != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["messy_dir", "empty_dir", "sample_dir"])
def test_query_matches_reference_sql(request, comparisons, query, data):
    request.getfixturevalue(data)
    comparisons[query, data].result()
