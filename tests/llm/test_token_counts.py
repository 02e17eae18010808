"""Test the token length histogram against aggregates computed directly from the documents."""

from __future__ import annotations

from random import Random

import pytest

from starassay.llm.tokens.counts import (
    length_histogram,
    length_quantiles,
    suffix_sums,
    truncated_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    table,
    with_conflicting_columns,
)

LENGTHS = sorted(
    [0, 0, 4095, 4096, 4096, 10**7, *Random(0).choices(range(3, 20_000, 211), k=94)]
)


@pytest.fixture(scope="module")
def histogram(spark):
    return suffix_sums(table(spark, zip(LENGTHS), "n_tokens long"))


def test_histogram_has_correct_aggregates_for_each_length(histogram):
    rows = histogram.collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(LENGTHS))
    for length, *aggregates in rows:
        suffix_lengths = [n for n in LENGTHS if n >= length]
        assert aggregates == [
            LENGTHS.count(length),
            max((n for n in LENGTHS if n < length), default=None),
            len(suffix_lengths),
            sum(suffix_lengths),
            100,
            sum(LENGTHS),
            sum(min(n, length) for n in LENGTHS),
            sum(n <= length for n in LENGTHS) / 100,
        ]


def test_truncated_totals_supports_arbitrary_context_limits(histogram):
    limits = [0, 1, 2048, 4095, 4096, 4097, 30_000, 10**7, 10**7 + 1]
    expected = [
        (
            limit,
            sum(min(n, limit) for n in LENGTHS),
            sum(max(n - limit, 0) for n in LENGTHS),
            sum(n > limit for n in LENGTHS),
        )
        for limit in limits
    ]
    assert sorted(truncated_totals(histogram, limits * 2).collect()) == expected


def test_quantiles_are_exact_at_every_percentile(histogram):
    expected = [
        (percentile / 100, LENGTHS[max(percentile - 1, 0)]) for percentile in range(101)
    ]
    result_df = length_quantiles(
        histogram, [probability for probability, _ in expected]
    )
    assert sorted(result_df.collect()) == expected


def test_token_counts_match_tokenizer_for_edge_cases_and_long_texts(spark, library):
    rows = [*EDGE_CASE_ROWS, (1, "on and on " * 100_000)]
    expected = to_multiset((len(library.encode(text or "")),) for _, text in rows)
    actual = length_histogram(with_conflicting_columns(table(spark, rows))).collect()
    assert {(row.n_tokens,): row.n_docs for row in actual} == expected


def test_empty_input_returns_no_rows(spark, library):
    empty_df = length_histogram(table(spark, []))
    results = (
        empty_df,
        truncated_totals(empty_df, [8]),
        length_quantiles(empty_df, [0.5]),
    )
    assert [df.count() for df in results] == [0, 0, 0]
