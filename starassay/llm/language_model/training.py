"""Count the n-grams in a corpus and build a Katz backoff model from the counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs, union_all
from starassay.llm.language_model.model import (
    MAX_DISCOUNTED_COUNT,
    TABLE_SCHEMA,
    KatzModel,
    ModelShard,
    ModelSummary,
    good_turing_discounts,
    with_common_words,
    reserve_unseen_mass,
)
from starassay.llm.language_model.ngrams import (
    BOS_CODE,
    Lexicon,
    FrequentNgrams,
    Tokens,
    hashes_of,
    extract_ngrams,
    sum_by_ngram,
)
from starassay.llm.language_model.parcels import compress, pack_by_shard, unpack
from starassay.llm.language_model.routing import (
    RoutingConfig,
    batch_by_size,
    group_sorted_batches,
)
from starassay.llm.language_model.spelling import SpellingModel
from starassay.llm.tasks import (
    Columns,
    map_batches,
    store_step,
    iter_text_blocks,
    text_bytes,
)
from starassay.toolkit.scratch import scratch_scope

# An n-gram is considered frequent once its count exceeds this fraction of the shard size.
_COMMON_SHARE = 1 / 8


def train_katz(
    docs: DataFrame,
    order: int = 2,
    common_words: int = 2**18,
    shard_tokens: int = 2**20,
) -> KatzModel:
    """Train an unpruned Katz backoff model of the given ``order`` on every document's full text.

    For any context, the probabilities of all known and unknown tokens sum to 1. Null text is
    treated as empty and contributes only its end token. Duplicate rows are counted each time, and
    only ``text`` is read. With empty input, every token is unknown and every byte equally likely.

    Args:
        common_words: Maximum number of frequent words broadcast to every task. The same limit
            applies to the frequent n-grams of each length below ``order``.
        shard_tokens: Target number of training tokens per shard.

    Neither setting affects the probabilities. Words are identified by 63-bit hashes.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    texts_df = docs.select(text_bytes())
    with scratch_scope(docs.sparkSession):
        summary = _summarise_words(texts_df, order, common_words, shard_tokens)
    if order == 1:
        return KatzModel(summary, store_step(_count_ngrams(texts_df, summary, 1)))
    weight_dfs = []
    # Run one pass per length: the most frequent n-grams determine how longer ones are sharded.
    for length in range(2, order + 1):
        counts_df = store_step(_count_ngrams(texts_df, summary, length))
        discounts = np.vstack(
            (summary.discounts, _compute_ngram_discounts(counts_df, length))
        )
        summary = replace(summary, discounts=discounts)
        weight_dfs.append(
            store_step(
                _compute_backoff_weights(
                    counts_df, summary, length - 1, *weight_dfs[-1:]
                )
            )
        )
        summary = _with_common_weights(summary, weight_dfs[-1], length - 1)
        if length < order:
            top_ngrams = _get_top_ngrams(
                counts_df, length, _COMMON_SHARE * shard_tokens, common_words
            )
            summary = replace(summary, phrases=summary.phrases.including(*top_ngrams))
    return KatzModel(summary, union_all([counts_df, *weight_dfs]))


def _summarise_words(
    texts_df: DataFrame, order: int, common_words: int, shard_tokens: int
) -> ModelSummary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, block_bytes):
            tokens = Tokens(block["text"])
            yield {"spelling": tokens.spellings, "n": tokens.counts()}

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"word": hashes_of(batch["spelling"]), "n": batch["n"]} for batch in batches
        )

    block_bytes = RoutingConfig.of(texts_df, shards=1).block_bytes
    partial_counts_df = map_batches(texts_df, count_words, "spelling binary, n long")
    vocabulary_df = store_step(
        partial_counts_df.groupBy("spelling").agg(*named_exprs(n="sum(n)"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    counts_of_counts = dict(vocabulary_df.groupBy("n").count().collect())
    counts, words_per_count = (
        np.array(sorted(counts_of_counts.items()), np.int64).reshape(-1, 2)[::-1].T
    )
    max_rare_count = counts[np.cumsum(words_per_count) > common_words].max(initial=0)
    top_words = map_batches(
        vocabulary_df.where(f"n > {max_rare_count}"), hash_words, "word long, n long"
    )
    top_words = top_words.toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )

    num_tokens = int(counts @ words_per_count)
    discounts = good_turing_discounts(counts_of_counts)
    leftover_mass = (counts * words_per_count) @ (
        1 - discounts.take(counts, mode="clip")
    )
    unigram_total, unseen_count = reserve_unseen_mass(num_tokens, leftover_mass)
    return ModelSummary(
        order=order,
        shards=num_tokens // shard_tokens + 1,
        tokens=num_tokens,
        vocabulary=int(words_per_count.sum()),
        discounts=discounts[None],
        unseen_count=float(unseen_count),
        spelling=SpellingModel.fit(vocabulary_df),
        unigram_total=float(unigram_total),
        lexicon=Lexicon(top_words["word"].to_numpy()),
        word_counts=np.append(0, top_words["n"].to_numpy()),
        word_totals=np.zeros(len(top_words) + 1, np.int64),
        word_backoffs=np.zeros(len(top_words) + 1),
    )


def _count_ngrams(texts_df: DataFrame, summary: ModelSummary, length: int) -> DataFrame:
    """Build the sharded count table for n-grams of ``length`` words."""
    routing = RoutingConfig.of(texts_df, summary.shards, summary.phrases)
    broadcast_lexicon = texts_df.sparkSession.sparkContext.broadcast(summary.lexicon)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for block in iter_text_blocks(batches, routing.block_bytes):
            tokens = Tokens(block["text"])
            codes = broadcast_lexicon.value.encode(hashes_of(tokens.spellings))
            ngrams, ngram_indices, _ = extract_ngrams(tokens, codes, length)
            yield np.vstack((ngrams, np.bincount(ngram_indices)))[
                :, ngrams[0] != BOS_CODE
            ]

    return _NgramAggregator(routing, length).tables(
        texts_df, compute_partial_counts, lambda counts, _: counts
    )


def _compute_ngram_discounts(counts_df: DataFrame, length: int) -> np.ndarray:
    """Compute the Good-Turing discounts for n-grams of ``length`` words."""
    count_bins = np.arange(MAX_DISCOUNTED_COUNT + 2)

    def build_count_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        histogram = np.zeros_like(count_bins)
        for shard in _iter_shards(batches):
            counts = shard.tables[length][-1]
            histogram += np.bincount(
                counts[counts < len(count_bins)], minlength=len(count_bins)
            )
        yield {"n": count_bins, "ngrams": histogram}

    histograms_df = map_batches(counts_df, build_count_histogram, "n long, ngrams long")
    return good_turing_discounts(
        dict(histograms_df.groupBy("n").sum("ngrams").collect())
    )


def _get_top_ngrams(
    counts_df: DataFrame, length: int, threshold: float, limit: int
) -> list[np.ndarray]:
    """Return hashes and counts of the top ``limit`` n-grams with a count above ``threshold``."""

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            table = shard.tables[length].compress(
                shard.tables[length][-1] > threshold, axis=1
            )
            yield {"phrase": FrequentNgrams.hashes_of(table[:-1]), "n": table[-1]}

    ranked_df = map_batches(counts_df, filter_frequent, "phrase long, n long").orderBy(
        F.desc("n"), "phrase"
    )
    return [column.to_numpy() for column in ranked_df.limit(limit).toArrow().columns]


def _compute_backoff_weights(
    counts_df: DataFrame,
    summary: ModelSummary,
    length: int,
    lower_order_df: DataFrame | None = None,
) -> DataFrame:
    """Compute backoff weights for contexts of ``length`` words from (``length`` + 1)-gram counts.

    A context's backoff weight is the probability mass left over by discounting, divided by the
    probability that the next lower-order context assigns to the words never seen after it.
    """
    broadcast_summary = counts_df.sparkSession.sparkContext.broadcast(summary)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        model = broadcast_summary.value
        for shard in _iter_shards(batches):
            ngrams, (counts,) = np.split(shard.tables[length + 1], [length + 1])
            lower_counts = shard.counts(ngrams[:length], length + 1)
            if length == 1:
                lower_counts = with_common_words(
                    lower_counts, ngrams[0], model.word_counts
                )
            else:
                lower_counts = model.phrases.completed(
                    lower_counts, ngrams[:length], FrequentNgrams.COUNT
                )
            leftover_mass = counts - model.discounted(length + 1, counts)
            lower_seen_mass = model.discounted(length, lower_counts)
            yield np.vstack(
                (
                    ngrams[1:],
                    counts,
                    leftover_mass.view(np.int64),
                    lower_seen_mass.view(np.int64),
                )
            )

    def compute_weights(sums: np.ndarray, lower_shard: ModelShard) -> np.ndarray:
        contexts, (leftover_mass, lower_seen_mass) = sums[:length], sums[-2:].view(
            float
        )
        total, leftover_mass = reserve_unseen_mass(sums[length], leftover_mass)
        lower_total = _totals(lower_shard, contexts[:-1], broadcast_summary.value)
        backoff = np.log10(
            leftover_mass / total * lower_total / (lower_total - lower_seen_mass)
        )
        return np.vstack((contexts, total, backoff.view(np.int64)))

    aggregator = _NgramAggregator(
        RoutingConfig.of(counts_df, summary.shards, summary.phrases), length, masses=2
    )
    return aggregator.tables(
        counts_df, compute_partial_sums, compute_weights, lower_order_df
    )


@dataclass(frozen=True)
class _NgramAggregator:
    """Sums matrices by n-gram in three stages: per task, per host, then per shard.

    Each matrix has ``length`` rows of word codes, one row of counts, and ``masses`` rows of
    floats reinterpreted as int64.
    """

    routing: RoutingConfig
    length: int
    masses: int = 0

    def tables(
        self,
        source_df: DataFrame,
        map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
        finalise_fn: Callable[[np.ndarray, ModelShard], np.ndarray],
        lower_order_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``finalise_fn`` to each shard's aggregated sums and ``lower_order_df`` rows."""
        routing = self.routing

        def combine_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for matrices in batch_by_size(
                map_fn(batches), lambda matrix: matrix.shape[1], routing.buffer
            ):
                yield self._addressed(self._added(matrices), routing.hosts)

        def combine_per_host(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for matrix, lower_rows in map(self._opened, routing.buffers(batches)):
                yield lower_rows
                if matrix.size:
                    yield self._addressed(self._added([matrix]), routing.shards)

        def reduce_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard, shard_batches in group_sorted_batches("shard", batches):
                sums, lower_tables = [], []
                for matrix, lower_rows in map(
                    self._opened, routing.buffers(shard_batches)
                ):
                    sums = [self._added([*sums, matrix])]
                    lower_tables = [*lower_tables, lower_rows]
                if sums[0].size:
                    table = finalise_fn(
                        sums[0], ModelShard(pa.concat_tables(lower_tables))
                    )
                    yield {
                        "shard": [shard],
                        "length": [self.length],
                        "parcel": [compress(table)],
                    }

        df = map_batches(source_df, combine_per_task, TABLE_SCHEMA)
        df = df if lower_order_df is None else df.unionByName(lower_order_df)
        df = df.repartition(
            min(routing.tasks, 2 * routing.hosts), df.shard % routing.hosts
        )
        if not routing.is_direct:
            df = map_batches(
                df.sortWithinPartitions("shard"), combine_per_host, TABLE_SCHEMA
            )
        return map_batches(
            df.sortWithinPartitions("shard"), reduce_per_shard, TABLE_SCHEMA
        )

    def _opened(self, rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
        """Split ``rows`` into an unpacked matrix of partial sums and the lower-order table rows."""
        is_partial_sum = rows["length"].to_numpy() == self.length
        matrix, _ = unpack(
            rows["parcel"].filter(is_partial_sum), self.length + 1 + self.masses
        )
        return matrix, rows.filter(~is_partial_sum)

    def _added(self, matrices: list[np.ndarray]) -> np.ndarray:
        ngrams, (counts,), masses = np.split(
            np.hstack(matrices), [self.length, self.length + 1]
        )
        ngrams, counts, *masses = sum_by_ngram(
            ngrams, counts, *(row.view(float) for row in masses)
        )
        return np.vstack(
            (ngrams, counts.astype(np.int64), *(row.view(np.int64) for row in masses))
        )

    def _addressed(self, matrix: np.ndarray, num_buckets: int) -> Columns:
        shards = self.routing.shards_of(matrix[: self.length])
        bucket_ids, payloads = pack_by_shard(matrix, shards % num_buckets)
        return {
            "shard": bucket_ids,
            "length": np.full(len(payloads), self.length),
            "parcel": payloads,
        }


def _with_common_weights(
    summary: ModelSummary, weights_df: DataFrame, length: int
) -> ModelSummary:
    """Collect the weights of frequent words or n-grams (at most one row each) into the summary."""
    frequent_ngrams = summary.phrases

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            table = shard.tables[length]
            indices = (
                table[0] if length == 1 else frequent_ngrams.places(table[:length])
            )
            total, backoff = table[length:, indices >= 0]
            yield {"place": indices[indices >= 0], "total": total, "backoff": backoff}

    frequent_weights = map_batches(
        weights_df, filter_frequent, "place long, total long, backoff long"
    ).toArrow()
    index, total, backoff = (column.to_numpy() for column in frequent_weights.columns)
    if length > 1:
        table = frequent_ngrams.table.copy()
        table[FrequentNgrams.TOTAL :, index] = total, backoff
        return replace(summary, phrases=FrequentNgrams(table))
    totals = summary.word_totals.copy()
    backoffs = summary.word_backoffs.copy()
    totals[index], backoffs[index] = total, backoff.view(float)
    return replace(summary, word_totals=totals, word_backoffs=backoffs)


def _totals(
    shard: ModelShard, contexts: np.ndarray, summary: ModelSummary
) -> np.ndarray | float:
    if len(contexts) == 0:
        return summary.unigram_total
    totals = shard.weights(contexts)[0]
    if len(contexts) == 1:
        return with_common_words(totals, contexts[0], summary.word_totals)
    return summary.phrases.completed(totals, contexts, FrequentNgrams.TOTAL)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ModelShard]:
    return (
        ModelShard(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )
