"""Test the sharded Katz model against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO
from itertools import pairwise
from math import log10
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starassay.llm.language_model import routing
from starassay.llm.language_model.model import KatzModel, good_turing_discounts
from starassay.llm.language_model.parcels import decompress, pack_by_shard, unpack
from starassay.llm.language_model.scoring import score_texts
from starassay.llm.language_model.training import train_katz
from starassay.llm.queries import language_model_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    batch,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

BEGIN, END = " begin", " end"
# The bytes that can occur in a token.
BYTES = sorted(set(b"".join(bytes(range(256)).lower().split())))


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(text, r"[^\x20\x09-\x0D]+"), END]


def byte_bigrams(token: str) -> Iterator[tuple[int | None, int | None]]:
    return pairwise([None, *(b"" if token == END else token.encode()), None])


class ReferenceKatzModel:
    """In-memory Katz backoff model that evaluates one context at a time."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        self.weights = {}
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][token] += 1
        self.spectra = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.spectra[len(context)].update(counts.values())
        self.next_bytes = defaultdict(Counter)
        for token in self.followers[()]:
            for prev_byte, next_byte in byte_bigrams(token):
                self.next_bytes[prev_byte][next_byte] += 1
        self.steps_from = Counter(
            {byte: byte_counts.total() for byte, byte_counts in self.next_bytes.items()}
        )
        self.known_share = sum(
            10 ** self.log10_spelling(token) for token in self.followers[()]
        )

    def log10_spelling(self, token: str) -> float:
        return sum(
            log10(
                (self.next_bytes[prev_byte][next_byte] + 1)
                / (self.steps_from[prev_byte] + len(BYTES) + 1)
            )
            for prev_byte, next_byte in byte_bigrams(token)
        )

    def log10_share(self, token: str) -> float:
        """Return the token's log10 share of the out-of-vocabulary probability mass, or 0 if known."""
        if token in self.followers[()]:
            return 0
        return self.log10_spelling(token) - log10(1 - self.known_share)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = tokenize_text(text)
        padded = [BEGIN] * (self.order - 1) + tokens
        return [
            (tuple(padded[i : i + self.order - 1]), token)
            for i, token in enumerate(tokens)
        ]

    def discounted(self, context: tuple, count: int) -> float:
        n = self.spectra[len(context)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return count
        correction = 6 * n[6] / n[1]
        factor = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * factor if 0 < factor < 1 else count

    def probability(self, context: tuple, token: str) -> float:
        if context not in self.followers:
            return self.probability(context[1:], token)
        counts = self.followers[context]
        if context not in self.weights:
            discounted_total = sum(
                self.discounted(context, count) for count in counts.values()
            )
            total = counts.total() + (discounted_total == counts.total())
            lower_order_mass = sum(
                self.probability(context[1:], seen) for seen in counts if context
            )
            self.weights[context] = total, (1 - discounted_total / total) / (
                1 - lower_order_mass
            )
        total, backoff = self.weights[context]
        if token in counts:
            return self.discounted(context, counts[token]) / total
        return backoff * (self.probability(context[1:], token) if context else 1)

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        counts = self.followers[()]
        tokens = tokenize_text(text)
        smoothed_total = counts.total() + len(counts) + 1
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(log10(self.probability(*ngram)) for ngram in self.events(text))
            + sum(map(self.log10_share, tokens)),
            sum(log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted((str(doc_id), values) for doc_id, *values in rows)

    assert sort_rows(actual) == [
        (n, pytest.approx(row, rel=1e-9)) for n, row in sort_rows(expected)
    ]


@pytest.mark.parametrize(
    ("order", "common_words", "shard_tokens"),
    [(1, 20, 700), (2, 0, 700), (2, 10_000, 700), (2, 20, 9), (3, 20, 30), (4, 5, 700)],
)
def test_scores_match_reference_across_shard_configurations(
    spark, monkeypatch, order, common_words, shard_tokens
):
    # Lower the limits so that bundles span multiple blocks and each task needs multiple read buffers.
    monkeypatch.setattr(routing, "_BLOCK_BYTES", 1_000)
    monkeypatch.setattr(routing, "_BUFFER_LIMITS", (500, 500))
    (spark := spark.newSession()).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", 500
    )
    rng = Random(order)
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(rng, rng.randint(0, 60), 1500)) for n in range(200)
    ]
    train_rows = rows[:150]
    model = train_katz(
        with_conflicting_columns(table(spark, train_rows)),
        order,
        common_words,
        shard_tokens,
    )
    scored_df = score_texts(with_conflicting_columns(table(spark, rows)), model)
    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    assert model.summary.shards > 5
    assert_close(
        scored_df.collect(),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )

    outcomes = [*reference.followers[()], "unknown word"]
    for context, _ in reference.events(rows[-1][1])[:12]:
        assert sum(
            reference.probability(context, token) for token in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [3, 4])
def test_ngrams_with_frequent_suffix_do_not_skew_shards(spark, order):
    def build_text(start: int) -> str:
        return " ".join(f"w{n} one of the" for n in range(start, start + 50))

    rows = [(n, build_text(40 * n)) for n in range(60)]
    model = train_katz(
        table(spark, rows[:50]), order, common_words=20, shard_tokens=500
    )
    highest_order_rows = model.tables.where(f"length = {order}").collect()
    shard_sizes = [decompress(row.parcel).shape[1] for row in highest_order_rows]
    assert len(shard_sizes) > 20 and max(shard_sizes) < 1.5 * np.mean(shard_sizes)
    reference = ReferenceKatzModel([text for _, text in rows[:50]], order)
    scored_rows = score_texts(table(spark, rows), model).collect()
    assert_close(
        scored_rows, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_out_of_vocabulary_spelling_probabilities_sum_to_one(spark):
    vocabulary = ["a", "ab", "abab", "é", ""]
    spelling = train_katz(table(spark, enumerate(vocabulary)), order=1).summary.spelling
    transitions, boundary = 10**spelling.steps, 256
    # Solve the Markov chain for the expected visits to each byte, over words of every length.
    visits = np.linalg.solve(
        np.eye(len(BYTES)) - transitions[BYTES][:, BYTES].T,
        transitions[boundary, BYTES],
    )
    total_mass = transitions[boundary, boundary] + visits @ transitions[BYTES, boundary]
    assert total_mass - sum(
        10 ** spelling.log10_probabilities(batch(vocabulary))
    ) == pytest.approx(1)


def test_task_and_host_counts_depend_on_cluster_not_corpus_size(spark):
    small, large = (
        routing.RoutingConfig.of(spark.range(1), n_shards) for n_shards in (100, 10**7)
    )
    assert (small.tasks, small.hosts) == (large.tasks, large.hosts) == (8, 32)


def test_gibberish_scores_lower_than_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    rng = Random(0)
    gibberish = " ".join(
        "".join(rng.choices(ascii_lowercase, k=n % 6 + 3)) for n in range(300)
    )
    held_out_df = docs_df.where("doc_id % 5 = 0").union(table(spark, [(-1, gibberish)]))
    scored_df = score_texts(held_out_df, train_katz(docs_df.where("doc_id % 5 > 0")))
    mean_log_probs = dict(
        scored_df.selectExpr("doc_id", "log10_probability / n_tokens").collect()
    )
    assert mean_log_probs.pop(-1) < np.quantile(list(mean_log_probs.values()), 0.05)


def test_total_good_turing_discount_equals_singleton_count():
    count_of_counts = {1: 2000, 2: 700, 3: 350, 4: 210, 5: 140, 6: 100}
    factors = good_turing_discounts(count_of_counts)
    assert sum(
        c * n * (1 - factors[c]) for c, n in count_of_counts.items()
    ) == pytest.approx(2000)
    assert set(good_turing_discounts({})) == set(good_turing_discounts({3: 9})) == {1}


def test_long_text_of_repeated_bigram_matches_reference(spark):
    rows = [(1, "tick tock " * 500_000), (2, "tock tock")]
    scored_df = score_texts(table(spark, rows), train_katz(table(spark, rows[:1])))
    reference = ReferenceKatzModel([rows[0][1]], 2)
    assert_close(
        scored_df.collect(),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2, st.integers(0, 3)),
        min_size=1,
    )
)
def test_pack_by_shard_round_trips_int64_values(columns):
    matrix = np.array(columns * 2).T
    shards, payloads = pack_by_shard(matrix, matrix[2])
    restored, offsets = unpack(pa.chunked_array([payloads]), 3)
    assert list(zip(*restored, strict=True)) == sorted(
        columns * 2, key=lambda column: column[2]
    )
    assert np.array_equal(np.repeat(shards, np.diff(offsets)), restored[2])


def test_reloaded_model_gives_same_scores_and_reuses_exchange(spark, output):
    docs_df = table(spark, EDGE_CASE_ROWS)
    model = train_katz(
        docs_df.where("doc_id > 903"), order=3, common_words=2, shard_tokens=8
    )
    assert model.summary.phrases.table.size
    model.save(output)
    scored_df = score_texts(docs_df, KatzModel.load(spark, output))
    assert to_multiset(scored_df) == to_multiset(score_texts(docs_df, model))
    with redirect_stdout(StringIO()) as plan:
        scored_df.explain()
    assert "ReusedExchange" in plan.getvalue()


def test_handles_empty_training_and_scoring_corpora(spark):
    model = train_katz(table(spark, []))
    expected_log_prob = -5 * log10(len(BYTES) + 1)
    scored_df = score_texts(table(spark, [(1, "a b")]), model)
    assert_close(scored_df.collect(), [(1, 3, 0, expected_log_prob, 0)])
    assert score_texts(table(spark, []), model).count() == 0


def test_query_excludes_held_out_rows_from_training(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if not held_out[doc_id]], 2
    )
    n_train_tokens = reference.followers[()].total()
    scored_df = language_model_scores(spark, sample_dir).select(
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "score",
        "base_score",
    )
    assert_close(
        scored_df.collect(),
        [(n, held_out[n], n_train_tokens, *reference.scores(t)) for n, t in docs],
    )
