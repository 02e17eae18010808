"""Test exact deduplication against an in-memory group-by."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starassay.llm.dedup.exact import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from starassay.llm.queries import exact_duplicates
from starassay.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    run_reference_sql,
    table,
    with_conflicting_columns,
)

LONG_TEXT = "long " * 300_000
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            "same",
            "Same",
            "same ",
            "same",
            "sane",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "a",
        ]
    ),
    *[(doc_id, "hot") for doc_id in range(100, 400)],
]
# Using length as the digest forces collisions that only a content comparison can resolve.
PARAMETRIZE_DIGESTS = pytest.mark.parametrize(
    "digest", [sha256, F.length], ids=["strong", "colliding"]
)


def groups() -> dict[str, tuple[int | None, int]]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


@PARAMETRIZE_DIGESTS
def test_marks_each_row_with_retained_doc_id(spark, digest):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(table(spark, ROWS)), salts=2, digest=digest
    )
    by_text = groups()
    expected = [
        (doc_id, *by_text[text or ""], doc_id == by_text[text or ""][0])
        for doc_id, text in ROWS
    ]
    assert to_multiset(marked_df.drop("digest")) == to_multiset(expected)


@PARAMETRIZE_DIGESTS
def test_keeps_one_row_per_text_and_preserves_columns(spark, digest):
    docs_df = with_conflicting_columns(table(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df, salts=2, digest=digest)
    assert deduped_df.columns == docs_df.columns
    expected = [(keep_id, text) for text, (keep_id, _) in groups().items()]
    assert to_multiset(
        deduped_df.selectExpr("doc_id", "coalesce(text, '')")
    ) == to_multiset(expected)


def test_partial_aggregation_precedes_salted_and_global_shuffles(spark, capsys):
    drop_exact_duplicates(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = [
        line for line in capsys.readouterr().out.splitlines() if "Sort [" not in line
    ]
    global_idx, salted_idx = (i for i, line in enumerate(plan) if "Exchange" in line)
    assert "salt" in plan[salted_idx] and "salt" not in plan[global_idx]
    assert all(
        "text" in plan[i] and "partial_" in plan[i + 1]
        for i in (global_idx, salted_idx)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(EXACT_DUPLICATES, sample_dir)
    assert to_multiset(exact_duplicates(spark, sample_dir)) == expected
