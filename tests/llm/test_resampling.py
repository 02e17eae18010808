"""Test importance resampling against a reference using explicit n-grams and a full sort."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256
from random import Random
from unittest.mock import patch
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starassay.llm.queries import importance_ranks, read_table
from starassay.llm.resampling import selection
from starassay.llm.resampling.features import ngram_checksums
from starassay.llm.resampling.importance import (
    ResamplingConfig,
    rank_by_importance,
    resample,
)
from starassay.llm.resampling.selection import (
    PartitionMedian,
    nth_smallest,
    weighted_median,
)
from starassay.llm.words import TokenizedTexts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    batch,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def hash_ngrams(text: str | None, n: int) -> list[int]:
    words = split_words(text)
    starts = range(len(words) - n + 1)
    return [crc32(" ".join(words[start : start + n]).encode()) for start in starts]


def reference_importance_ranking(
    rows: list[tuple], target_texts: list[str | None], config: ResamplingConfig
) -> list[tuple]:
    """Compute the expected ``rank_by_importance`` output, preserving the order of ``rows``."""

    def extract_features(text: str | None) -> list[int]:
        ngram_sizes = range(1, config.longest_run + 1)
        return [
            checksum % config.buckets
            for n in ngram_sizes
            for checksum in hash_ngrams(text, n)
        ]

    source_counts = Counter(
        bucket for _, text in rows for bucket in extract_features(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in extract_features(text)
    )
    source_total = source_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for doc_id, text in rows:
        digest = sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(log_ratios[bucket] for bucket in extract_features(text))
        scored.append(
            (
                doc_id,
                len(split_words(text)),
                len(extract_features(text)),
                log_weight,
                log_weight + gumbel_noise,
            )
        )
    eligible = sorted(
        (-score, doc_id is None, doc_id, index)
        for index, (doc_id, word_count, _, _, score) in enumerate(scored)
        if word_count >= config.min_words
    )
    sampled = eligible[: round(config.share * 100) * len(eligible) // 100]
    ranks = {key[-1]: rank for rank, key in enumerate(sampled, 1)}
    return [(*row, ranks.get(index)) for index, row in enumerate(scored)]


def make_texts_df(spark, texts: list[str | None]):
    return with_conflicting_columns(table(spark, zip(texts), "text string"))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é日.\n", max_size=30), min_size=1, max_size=6))
def test_combined_checksums_match_direct_ngram_hashes(texts):
    for n, (checksums, is_complete) in enumerate(
        ngram_checksums(TokenizedTexts(batch(texts)), 4), 1
    ):
        assert checksums[is_complete].tolist() == [
            c for text in texts for c in hash_ngrams(text, n)
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 50), min_size=1), min_size=1))
def test_pivot_has_at_least_a_quarter_of_keys_on_each_side(partitions):
    medians = [
        PartitionMedian((sorted(keys)[(len(keys) - 1) // 2],), len(keys))
        for keys in partitions
    ]
    (pivot,), keys = weighted_median(medians), [
        key for partition in partitions for key in partition
    ]
    assert 4 * sum(key <= pivot for key in keys) >= len(keys)
    assert 4 * sum(key >= pivot for key in keys) >= len(keys)


@pytest.mark.parametrize("n", [1, 1_234, 3_000])
def test_nth_smallest_is_exact_and_converges_quickly_on_skewed_data(spark, n):
    skewed_df = spark.range(2_900, numPartitions=1).union(
        spark.range(-100, 0, numPartitions=3)
    )
    keys_df = skewed_df.selectExpr(
        "IF(id % 3 = 0, 500, id) AS a", "string(id % 2) AS b"
    )
    with patch.object(
        selection, "weighted_median", wraps=weighted_median
    ) as median_spy:
        assert (
            nth_smallest(keys_df, n, partition_keys=400)
            == sorted(keys_df.collect())[n - 1]
        )
    sizes = [
        sum(median.size for median in call.args[0])
        for call in median_spy.call_args_list
    ]
    assert all(
        4 * after <= 3 * before for before, after in zip(sizes, sizes[1:], strict=False)
    )


def test_nth_smallest_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="no key number 4"):
        nth_smallest(spark.range(3), 4)


def test_ranking_matches_reference_for_edge_cases_and_long_texts(spark):
    rng = Random(1)
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(rng, rng.randint(0, 40))) for n in range(200)
    ]
    rows += [
        (300, generate_text(rng, 500_000)),
        (301, "a " + "long" * 700_000 + " word"),
    ]
    target_texts = [
        None,
        "",
        *(generate_text(rng, 30, vocabulary=50) for _ in range(20)),
    ]
    config = ResamplingConfig(share=0.29, min_words=3, buckets=997)
    result_df = rank_by_importance(
        with_conflicting_columns(table(spark, rows)),
        make_texts_df(spark, target_texts),
        config,
    )
    assert to_multiset(result_df) == to_multiset(
        reference_importance_ranking(rows, target_texts, config)
    )


def test_ties_break_by_id_and_cutoff_can_split_duplicates(spark):
    rows = [(n, "") for n in range(600)] + [(5, "")] * 300 + [(None, None)] * 300
    config = ResamplingConfig(share=0.5, min_words=0)
    expected = reference_importance_ranking(rows, [], config)
    assert len({score for doc_id, *_, score, rank in expected if rank}) < len(
        {doc_id for doc_id, *_, rank in expected if rank}
    )
    assert to_multiset(
        rank_by_importance(table(spark, rows), make_texts_df(spark, []), config)
    ) == to_multiset(expected)
    duplicates_df = rank_by_importance(
        table(spark, [(1, "same")] * 8), make_texts_df(spark, []), config
    )
    assert to_multiset(duplicates_df.select("rank")) == to_multiset(
        [(1,), (2,), (3,), (4,), *[(None,)] * 4]
    )


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    rng = Random(2)
    rows = [
        (n, generate_text(rng, 40).replace("w", "w" if n % 10 else "t"))
        for n in range(300)
    ]
    target_texts = [generate_text(rng, 40).replace("w", "t") for _ in range(100)]
    docs_df = with_conflicting_columns(table(spark, rows * 2))
    sampled_df = resample(docs_df, make_texts_df(spark, target_texts))
    ranks = [
        row[-1]
        for row in reference_importance_ranking(
            rows * 2, target_texts, ResamplingConfig()
        )
    ]
    expected = [row for row, rank in zip(rows * 2, ranks, strict=True) if rank]
    assert sampled_df.columns == docs_df.columns
    assert to_multiset(sampled_df) == to_multiset(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected
    )
    assert len(expected) == 30 and all(doc_id % 10 == 0 for doc_id, _ in expected)


def test_sample_is_empty_with_too_few_or_no_documents(spark):
    target_df = make_texts_df(spark, ["some words"])
    result_df = rank_by_importance(table(spark, EDGE_CASE_ROWS), target_df)
    assert to_multiset(result_df) == to_multiset(
        reference_importance_ranking(EDGE_CASE_ROWS, ["some words"], ResamplingConfig())
    )
    assert rank_by_importance(table(spark, []), target_df).dtypes == result_df.dtypes
    assert resample(table(spark, []), target_df).count() == 0


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    target_texts = [
        item.text for item in read_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = reference_importance_ranking(rows, target_texts, ResamplingConfig())
    result_df = importance_ranks(spark, sample_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *rest) for doc_id, _, *rest in expected
    )
