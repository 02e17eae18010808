"""Data structures, persistence and shard lookups for a trained Katz model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starassay.llm.arrays import combine_hashes, index_in, run_start_mask
from starassay.llm.language_model.ngrams import (
    NO_FREQUENT_NGRAMS,
    Lexicon,
    FrequentNgrams,
)
from starassay.llm.language_model.parcels import decompress
from starassay.llm.language_model.spelling import SpellingModel
from starassay.llm.shared_files import create_file, open_file, qualify_path

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

TABLE_SCHEMA = "shard long, length int, parcel binary"


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata and small lookup tables, broadcast to every task.

    Attributes:
        order: The maximum n-gram length, in words.
        shards: The number of shards the n-grams are partitioned into.
        tokens, vocabulary: The total and distinct counts of training tokens.
        discounts: One row of ``good_turing_discounts`` per n-gram length.
        unseen_count: The count mass discounted from unigrams and reserved for unknown words.
        spelling: The model that distributes that mass among unknown words.
        unigram_total: The denominator for discounted unigram counts.
        word_counts, word_totals, word_backoffs: Statistics of lexicon words, indexed by word code.
        phrases: The same statistics for the most frequent longer suffixes. Empty in a bigram model.
    """

    order: int
    shards: int
    tokens: int
    vocabulary: int
    discounts: np.ndarray
    unseen_count: float
    spelling: SpellingModel
    unigram_total: float
    lexicon: Lexicon
    word_counts: np.ndarray
    word_totals: np.ndarray
    word_backoffs: np.ndarray
    phrases: FrequentNgrams = NO_FREQUENT_NGRAMS

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounting to the counts of n-grams of the given length."""
        return counts * self.discounts[length - 1].take(
            counts.astype(np.int64), mode="clip"
        )


@dataclass(frozen=True)
class KatzModel:
    """A model ``summary`` and its stored ``tables``, one ``(shard, length, parcel)`` row per table.

    Tables at the model's order hold n-grams and their counts, from which suffix counts are derived.
    Tables at shorter lengths hold contexts, each with the total that normalises its successors'
    counts and its log10 backoff weight.
    """

    summary: ModelSummary
    tables: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory on shared storage, for scoring other corpora later."""
        self.tables.write.partitionBy("length").parquet(f"{path}/tables")
        components = {
            "lexicon": self.summary.lexicon.hashes,
            "spelling": self.summary.spelling.steps,
            "phrases": self.summary.phrases.table,
        }
        np.savez(buffer := BytesIO(), **vars(self.summary) | components)
        with create_file(
            qualify_path(self.tables.sparkSession, f"{path}/summary.npz")
        ) as stream:
            stream.write(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model written by ``save``."""
        with open_file(qualify_path(spark, f"{path}/summary.npz")) as stream:
            arrays = np.load(BytesIO(stream.read()))
        fields = {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
        tables = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/tables")
        classes = {
            "lexicon": Lexicon,
            "spelling": SpellingModel,
            "phrases": FrequentNgrams,
        }
        components = {
            name: classes[name](fields[name]) for name in classes.keys() & fields.keys()
        }
        return cls(ModelSummary(**fields | components), tables)


class ModelShard:
    """The model tables of one shard. Lookups return 0 for missing entries."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        parcels = zip(
            rows["length"].to_pylist(), rows["parcel"].to_pylist(), strict=True
        )
        self.tables = {length: decompress(parcel) for length, parcel in parcels}

    def counts(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the counts of n-grams that all have the same length, at most ``order``."""
        if order not in self.tables:
            return np.zeros(ngrams.shape[1], np.int64)
        # The table is sorted, so n-grams that share a suffix are contiguous.
        table = self.tables[order]
        suffix_hashes = combine_hashes(table[: len(ngrams)])
        run_starts = np.flatnonzero(run_start_mask(suffix_hashes))
        indices = index_in(combine_hashes(ngrams), suffix_hashes[run_starts])
        return np.append(np.add.reduceat(table[-1], run_starts), 0)[indices]

    def weights(self, contexts: np.ndarray) -> np.ndarray:
        """Return two rows: the context totals, and the log10 backoff weights bit-cast to int64."""
        if len(contexts) not in self.tables:
            return np.zeros((2, contexts.shape[1]), np.int64)
        table = self.tables[len(contexts)]
        indices = index_in(combine_hashes(contexts), combine_hashes(table[:-2]))
        return np.where(indices >= 0, table[-2:, indices], 0)


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return the Katz discount factor for each count from 0 to ``MAX_DISCOUNTED_COUNT`` + 1.

    A count is not discounted if the data is too sparse or uniform to give a factor between 0 and 1.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    mass = np.array(
        [count * counts_of_counts.get(count, 0) for count in range(cutoff + 1)], float
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[cutoff] / mass[1]
        factors = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.concatenate(
        ([1], np.where((factors > 0) & (factors < 1), factors, 1), [1])
    )


def reserve_unseen_mass(
    total: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of 1 where discounting frees no mass, so no token has zero probability."""
    return total + (unseen_mass == 0), unseen_mass + (unseen_mass == 0)


def with_common_words(
    values: np.ndarray, codes: np.ndarray, values_by_code: np.ndarray
) -> np.ndarray:
    """Return a shard's unigram ``values``, using the summary's values for lexicon words."""
    return np.where(codes >= 0, values_by_code.take(codes, mode="clip"), values)
