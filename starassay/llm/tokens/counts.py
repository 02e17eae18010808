"""Corpus token counts and truncation statistics for any context limit.

A single pass encodes the corpus and builds a histogram of exact document lengths. A corpus of ``N``
tokens has at most ``sqrt(2N) + 1`` distinct lengths, and all further statistics are derived from
the suffix sums of that histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs
from starassay.llm.tasks import Columns, add_text_derived_columns, store_step
from starassay.llm.tokens.codec import shared_codec

_LENGTH_BUCKET_WIDTH = 4096


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, which is 0 for null and empty texts.

    An existing ``n_tokens`` column is replaced; all other columns are preserved.
    """
    codec = shared_codec(docs.sparkSession, model_path)

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": np.diff(codec.value.encode(texts).offsets)}

    return add_text_derived_columns(docs, count_batch_tokens, "n_tokens long")


def length_histogram(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Build a histogram of document token counts. See ``suffix_sums`` for the output columns.

    All rows are counted, including duplicates, and only ``text`` is read. Empty input returns no rows.
    """
    return suffix_sums(count_tokens(docs.select("text"), model_path))


def suffix_sums(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with:

    - ``n_docs``, the number of documents of that length;
    - ``previous_length``, the next shorter length, or null;
    - ``docs_at_least`` and ``tokens_at_least``, summed over that length and all longer ones;
    - ``truncated_tokens``, the tokens retained with that length as the context limit;
    - ``quantile``, the fraction of documents of at most that length;
    - ``total_docs`` and ``total_tokens``.

    Cumulative sums are computed within length buckets and then across buckets, so no single task
    sorts the entire histogram.
    """
    counts_df = lengths.groupBy("n_tokens").agg(*named_exprs(n_docs="count(*)"))
    histogram = store_step(
        counts_df.selectExpr(
            "*",
            "n_tokens * n_docs AS tokens",
            f"n_tokens DIV {_LENGTH_BUCKET_WIDTH} AS band",
        )
    )
    bucket_totals_df = (
        histogram.groupBy("band")
        .agg(
            *named_exprs(
                docs="sum(n_docs)", tokens="sum(tokens)", longest="max(n_tokens)"
            )
        )
        .selectExpr(
            "band",
            "sum(docs) OVER (ORDER BY band DESC) - docs AS docs_above",
            "sum(tokens) OVER (ORDER BY band DESC) - tokens AS tokens_above",
            "lead(longest) OVER (ORDER BY band DESC) AS longest_below",
            "sum(docs) OVER () AS total_docs",
            "sum(tokens) OVER () AS total_tokens",
        )
    )
    bucket_window = "OVER (PARTITION BY band ORDER BY n_tokens DESC)"
    cumulative_df = histogram.join(bucket_totals_df, "band").selectExpr(
        "n_tokens",
        "n_docs",
        f"coalesce(lead(n_tokens) {bucket_window}, longest_below) AS previous_length",
        f"docs_above + sum(n_docs) {bucket_window} AS docs_at_least",
        f"tokens_above + sum(tokens) {bucket_window} AS tokens_at_least",
        "total_docs",
        "total_tokens",
    )
    return cumulative_df.selectExpr(
        "*",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``kept_tokens``, ``lost_tokens`` and ``truncated_docs`` for each ``context_limit``.

    Each limit uses the histogram row with the smallest length at or above it, falling back to the
    row with the maximum length.
    """
    if min(limits, default=0) < 0:
        raise ValueError("a context limit cannot be negative")
    with_limits_df = histogram.withColumn(
        "limits", F.lit(sorted(set(limits))).cast("array<long>")
    )
    match_condition = "n > coalesce(previous_length, -1) AND (n <= n_tokens OR docs_at_least = n_docs)"
    lost_tokens_expr = "greatest(tokens_at_least - context_limit * docs_at_least, 0)"
    matched_df = with_limits_df.selectExpr(
        "*", f"explode(filter(limits, n -> {match_condition})) AS context_limit"
    )
    return matched_df.selectExpr(
        "context_limit",
        f"total_tokens - {lost_tokens_expr} AS kept_tokens",
        f"{lost_tokens_expr} AS lost_tokens",
        "docs_at_least - IF(context_limit < n_tokens, 0, n_docs) AS truncated_docs",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of ``n_tokens`` for each probability (``share``) in [0, 1]."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share must lie between 0 and 1")
    # Use decimals because 0.07 * 100 is slightly greater than 7 in floating point.
    decimal_probs = F.lit(sorted({float(p) for p in probabilities})).cast(
        "array<decimal(16, 15)>"
    )
    rank_expr = "greatest(ceil(share * total_docs), 1) - (total_docs - docs_at_least)"
    explode_expr = (
        f"explode(filter(shares, share -> {rank_expr} BETWEEN 1 AND n_docs)) AS share"
    )
    quantiles_df = histogram.withColumn("shares", decimal_probs).selectExpr(
        explode_expr, "n_tokens"
    )
    return quantiles_df.selectExpr("CAST(share AS DOUBLE) AS share", "n_tokens")
