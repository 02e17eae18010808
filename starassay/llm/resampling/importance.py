"""Importance weights from hashed word n-grams, and weighted sampling without replacement.

Words are sequences of letters, digits and non-ASCII characters, with A to Z lowercased. A text's
*features* are all its word n-grams, including repeats, each hashed to a bucket by CRC-32.
Logarithms are stored as integer thousandths, so sums are exact and sampling is reproducible on any
cluster.

The texts are never shuffled and are scanned twice: once for bucket counts and once for weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs, union_all
from starassay.llm.arrays import lengths_to_offsets
from starassay.llm.resampling.features import ngram_checksums
from starassay.llm.resampling.selection import key_literal, nth_smallest
from starassay.llm.tasks import (
    Columns,
    add_text_derived_columns,
    map_batches,
    row_tiebreaker,
    store_step,
    iter_text_blocks,
    text_bytes,
)
from starassay.llm.words import TokenizedTexts
from starassay.toolkit.ordering import RangePartitionedWindow
from starassay.toolkit.skew import lookup_join

_UNITS_PER_NAT = 1000
_RESULT_COLUMNS = ("doc_id", "n_words", "n_features", "weight", "score", "rank")
# Sort key for sampling. The last two columns only break ties between rows with the same ID.
_SORT_COLUMNS = ("shortfall", "has_no_id", "doc_id", "text_hash", "row")


@dataclass(frozen=True)
class ResamplingConfig:
    """Sampling and feature hashing settings.

    Attributes:
        share: Fraction of eligible documents to sample. The sample size is rounded down.
        min_words: Minimum word count for a document to be eligible. Shorter documents have weights
            near zero, which would rank them above most others.
        longest_run: Maximum n-gram size, in words.
        buckets: Number of hash buckets, which is the length of the array sent to every task.
        seed: Sampling seed. A document's noise is derived from the SHA-256 of ``<seed>:<doc_id>``.
    """

    share: float = 0.05
    min_words: int = 20
    longest_run: int = 3
    buckets: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError("share must be from 0 to 1")
        if self.longest_run < 1 or not 1 <= self.buckets <= 2**24:
            raise ValueError("longest_run must be positive, and buckets from 1 to 2^24")


_DEFAULT_CONFIG = ResamplingConfig()


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = _DEFAULT_CONFIG
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to that in ``docs``.

    Counts cover the full text of every row. Add-one smoothing allows either input to be empty.
    """
    source_counts, target_counts = (
        _count_features_by_bucket(df, config) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios.tolist()]
    )


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` columns, computed over each full text.

    The weight is the sum of the features' log ratios. A null text has no words and a weight of 0.
    Other columns pass through unchanged unless they share a name with a new column.
    """

    def compute_weights(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts)
        feature_counts, log_ratio_sums = np.zeros((2, len(words.ids)), np.int64)
        for checksums, is_valid in ngram_checksums(words, config.longest_run):
            feature_counts += is_valid
            log_ratio_sums += log_ratios[checksums % config.buckets] * is_valid
        n_features, weight = (
            np.diff(lengths_to_offsets(x)[words.offsets])
            for x in (feature_counts, log_ratio_sums)
        )
        return {"n_words": words.counts, "n_features": n_features, "weight": weight}

    return add_text_derived_columns(
        docs, compute_weights, "n_words long, n_features long, weight long"
    )


def rank_by_importance(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Score every document by importance and rank the sampled ones.

    Returns one row per input row, with ``doc_id``, the columns from ``add_importance_weights``,
    ``score`` and ``rank``.

    The score is the weight plus Gumbel noise, so taking the top scores gives a weighted sample
    without replacement. Sampled rows are ranked from 1, with ties broken by ascending ID; all other
    rows have a null rank.

    Duplicate rows are counted and sampled individually, so the sample size is always exact. A null
    ID is hashed as an empty string and sorts last among ties. Empty ``docs`` yields no rows, and an
    empty ``target`` favors rare buckets. Other columns of either table are not read.
    """
    return _rank_documents(docs, target, config).select(*_RESULT_COLUMNS)


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with their original columns.

    Rows with the same ID and text are all represented by the one whose other columns sort first.
    """
    key_columns = [F.struct("doc_id", "text_hash").alias("identity")]
    sampled_keys = store_step(
        _rank_documents(docs, target, config)
        .where("rank IS NOT NULL")
        .select(*key_columns)
    )
    rows = docs.select(
        "doc_id", _text_hash(), row_tiebreaker(docs), F.struct("*").alias("row")
    )
    matched = lookup_join(
        rows.select("row", "others", *key_columns),
        sampled_keys,
        ["identity"],
        "left_semi",
    )
    deduplicated = matched.groupBy("identity").agg(
        *named_exprs(row="min_by(row, others)")
    )
    return lookup_join(sampled_keys, deduplicated, ["identity"]).select("row.*")


def _count_features_by_bucket(docs: DataFrame, config: ResamplingConfig) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(config.buckets, np.int64)
        for block in iter_text_blocks(batches):
            for checksums, is_valid in ngram_checksums(
                TokenizedTexts(block["text"]), config.longest_run
            ):
                counts += np.bincount(
                    checksums[is_valid] % len(counts), minlength=len(counts)
                )
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select(text_bytes()), count_features, "bucket int, n long"
    )
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(config.buckets, np.int64)
    counts[bucket_ids.to_numpy()] = totals.to_numpy()
    return counts


def _rank_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Rank documents, finding the cutoff key by selection so that only sampled rows are sorted."""
    scored = store_step(
        _score_documents(docs, compute_bucket_log_ratios(docs, target, config), config)
    )
    is_eligible = F.col("n_words") >= config.min_words
    keys = scored.where(is_eligible).select(*_SORT_COLUMNS)
    sample_size = math.floor(Fraction(str(config.share)) * keys.count())
    if sample_size == 0:
        return scored.selectExpr("*", "bigint(NULL) AS rank")
    is_sampled = is_eligible & (
        F.struct(*_SORT_COLUMNS) <= key_literal(keys, nth_smallest(keys, sample_size))
    )
    window = RangePartitionedWindow(["draw"], _SORT_COLUMNS)
    sampled = window.sliced(scored.where(is_sampled).selectExpr("*", "0 AS draw"))
    return union_all([window.with_position(sampled, "rank"), scored.where(~is_sampled)])


def _score_documents(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    digest = f"sha2(concat('{config.seed}:', coalesce(string(doc_id), '')), 256)"
    uniform = f"(double(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    return add_importance_weights(
        docs.select("doc_id", "text", _text_hash()), log_ratios, config
    ).selectExpr(
        "* EXCEPT (text)",
        f"weight + floor(-{_UNITS_PER_NAT} * ln(-ln({uniform}))) AS score",
        "-score AS shortfall",
        "doc_id IS NULL AS has_no_id",
        "monotonically_increasing_id() AS row",
    )


def _text_hash() -> Column:
    return F.xxhash64(text_bytes()).alias("text_hash")
