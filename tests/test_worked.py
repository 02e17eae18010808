"""Test queries against hand-computed results, independently of any reference implementation."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from starassay.queries.catalog import QUERIES
from tests.builders import write_inputs
from tests.compare import assert_same_rows
from tests.worked import CASES


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def check_case(query: str, data_dir: Path) -> None:
        case = CASES[query]
        result_df = QUERIES[query](
            spark.newSession(), write_inputs(data_dir, **case.tables)
        )
        actual_df = result_df.where(case.where).select(case.columns.split())
        assert_same_rows(
            actual_df,
            [dict(zip(actual_df.columns, row, strict=True)) for row in case.rows],
        )

    items = request.session.items
    selected = [
        item.callspec.params["query"]
        for item in items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(check_case, query, tmp_path_factory.mktemp(query))
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_rows(outcomes, query):
    outcomes[query].result()
