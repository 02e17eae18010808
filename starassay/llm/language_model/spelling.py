"""Distribute the probability mass reserved for out-of-vocabulary words.

A byte-level Markov chain, fitted to the distinct training words, assigns a probability to every
possible token. The distribution is renormalised to exclude known tokens. An unseen word spelled
like the training language is therefore far more probable than a random string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starassay.llm.arrays import get_binary_buffers
from starassay.llm.tasks import Columns, map_batches
from starassay.llm.words import WHITESPACE

# The symbol that marks the start and end of a word.
_BOUNDARY = 256
_NUM_SYMBOLS = _BOUNDARY + 1
_NON_TOKEN_BYTES = [*WHITESPACE, *range(ord("A"), ord("Z") + 1)]


@dataclass(frozen=True)
class SpellingModel:
    """A byte-level Markov chain for scoring out-of-vocabulary words.

    Attributes:
        steps: The matrix of log10 transition probabilities. Word-initial transitions also include
            the renormalisation that excludes known tokens.
    """

    steps: np.ndarray

    @classmethod
    def fit(cls, vocabulary: DataFrame) -> SpellingModel:
        """Fit on the stored ``spelling`` column, with add-one smoothing of valid transitions."""

        def count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(_NUM_SYMBOLS**2, np.int64)
            for batch in batches:
                counts += np.bincount(
                    _extract_transitions(batch["spelling"])[0], minlength=len(counts)
                )
            yield {"step": np.flatnonzero(counts), "n": counts[counts > 0]}

        def sum_mass(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    "mass": [np.sum(10 ** chain.log10_probabilities(batch["spelling"]))]
                }

        spellings = vocabulary.select("spelling")
        counts = np.ones((_NUM_SYMBOLS, _NUM_SYMBOLS))
        observed = (
            map_batches(spellings, count_transitions, "step int, n long")
            .groupBy("step")
            .sum("n")
            .toArrow()
        )
        counts.flat[observed[0].to_numpy()] += observed[1].to_numpy()
        totals = counts.sum(axis=1, keepdims=True) - len(_NON_TOKEN_BYTES)
        chain = cls(np.log10(counts / totals))
        (known_mass,) = (
            map_batches(spellings, sum_mass, "mass double")
            .selectExpr("sum(mass)")
            .first()
        )
        log_probs = chain.steps.copy()
        log_probs[_BOUNDARY] -= np.log10(1 - (known_mass or 0))
        return cls(log_probs)

    def log10_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's log10 probability, given that it is out of vocabulary."""
        transitions, word_starts = _extract_transitions(words)
        return np.add.reduceat(self.steps.take(transitions), word_starts)


def _extract_transitions(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat matrix index of each adjacent symbol pair, and each word's start offset."""
    data, offsets = get_binary_buffers(words)
    symbols = np.insert(
        np.frombuffer(data, np.uint8).astype(np.int32), offsets, _BOUNDARY
    )
    return symbols[:-1] * _NUM_SYMBOLS + symbols[1:], offsets[:-1] + np.arange(
        len(words)
    )
