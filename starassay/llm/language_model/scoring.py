"""Score texts with a sharded Katz model.

Each task processes its texts in buffer-sized *bundles*. A bundle sends lookup requests for its
distinct n-grams to their shards, which respond with the counts and context weights of every suffix.
The responses are cogrouped with the bundle's *layout*, which maps token positions to n-grams, and
the backoff recursion is evaluated for every token. Texts are read once and never shuffled, and a
bundle requests each n-gram only once, however often it occurs.

A host with several shards handles incoming requests the same way: it requests the distinct n-grams
from its shards and keeps a layout to map the responses back to the original requests.

Every intermediate row is a *message*, partitioned by ``route``. A non-negative route identifies a
host replica; a negative one is the key on which a layout is cogrouped with its responses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import union_all
from starassay.llm.arrays import (
    list_array,
    lengths_to_offsets,
    index_in,
    stable_argsort,
)
from starassay.llm.language_model.model import (
    KatzModel,
    ModelShard,
    ModelSummary,
    with_common_words,
)
from starassay.llm.language_model.ngrams import (
    FrequentNgrams,
    Tokens,
    distinct_ngrams,
    hashes_of,
    extract_ngrams,
)
from starassay.llm.language_model.parcels import (
    compress,
    decompress,
    pack,
    pack_by_shard,
    unpack,
)
from starassay.llm.language_model.routing import (
    RoutingConfig,
    batch_by_size,
    group_sorted_batches,
)
from starassay.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    iter_text_blocks,
    text_bytes,
)

# ``length`` is the n-gram length for model tables and 0 otherwise. Layouts have ``shard`` -1.
_MESSAGE_SCHEMA = "route long, shard long, length int, sender long, parcel binary"
_LAYOUT = -1
# Fixed-point resolution of the log10 probabilities stored in a layout.
_RESOLUTION = 2.0**-32


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return one row per input row, with the likelihood of its whole text.

    The columns are ``doc_id``; ``n_tokens``, the word count plus the end token; ``n_known``, the
    number of tokens seen in training; ``log10_probability``, with unknown words scored by the
    spelling model; and ``log10_baseline``, from a unigram model with add-one smoothing.

    A null text is treated as empty and has only the end token. Rows are scored independently, even
    if their ids are null or duplicated. Empty input gives empty output. Other columns are not read.
    """
    summary = docs.sparkSession.sparkContext.broadcast(model.summary)
    order = model.summary.order
    routing = RoutingConfig.of(docs, model.summary.shards, model.summary.phrases)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (
            _TextBlock.of(b, summary.value)
            for b in iter_text_blocks(batches, routing.block_bytes)
        )
        bundles = batch_by_size(
            blocks, lambda block: len(block.ngram_at), routing.buffer
        )
        for sender, bundle in enumerate(bundles, TaskContext.get().partitionId() << 32):
            yield _build_bundle_requests(bundle, sender, routing)

    def score_bundle(layout: pa.Table, responses: pa.Table) -> Columns:
        return _compute_scores(layout, responses, summary.value)

    texts = docs.select("doc_id", text_bytes())
    id_type = texts.dtypes[0][1]
    # Sort deterministically so that a retried task builds identical bundles.
    sorted_texts = texts.sortWithinPartitions(F.xxhash64("text"), "doc_id")
    requests = map_batches(
        sorted_texts, emit_requests, f"{_MESSAGE_SCHEMA}, doc_ids array<{id_type}>"
    )
    num_hosts = routing.hosts
    routes_expr = f"sequence(shard % {num_hosts}, {num_hosts * _num_replicas(routing) - 1}, {num_hosts})"
    tables = model.tables.selectExpr(
        "*", f"explode({routes_expr}) AS route", "0L AS sender"
    )
    messages = union_all([requests, tables]).repartition(routing.tasks, "route")
    # Referencing the partition id blocks predicate pushdown, so both filters reuse one shuffle.
    is_layout = F.col("route") < F.least(F.spark_partition_id(), F.lit(0))
    responses = _serve_requests(messages.where(~is_layout), routing, order).repartition(
        routing.tasks, "route"
    )
    output_schema = f"""
        doc_id {id_type}, n_tokens long, n_known long,
        log10_probability double, log10_baseline double
    """
    return map_cogroups(
        messages.where(is_layout), responses, ["route"], score_bundle, output_schema
    )


class _TextBlock(NamedTuple):
    """The ``extract_ngrams`` output for a block of texts, plus its words outside the lexicon."""

    doc_ids: pa.Array
    ngrams: np.ndarray
    ngram_at: np.ndarray
    lengths: np.ndarray
    rare_codes: np.ndarray
    rare_spellings: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, summary: ModelSummary) -> _TextBlock:
        tokens = Tokens(batch["text"])
        codes = summary.lexicon.encode(hashes_of(tokens.spellings))
        ngrams, ngram_indices, offsets = extract_ngrams(tokens, codes, summary.order)
        log_probs = summary.spelling.log10_probabilities(
            tokens.spellings.filter(codes < 0)
        )
        costs = np.rint(log_probs / -_RESOLUTION).astype(np.int64)
        return cls(
            batch["doc_id"],
            ngrams,
            ngram_indices,
            np.diff(offsets),
            codes[codes < 0],
            costs,
        )


def _num_replicas(routing: RoutingConfig) -> int:
    """Return the replication factor that keeps tasks busy when they outnumber the shards."""
    return max(routing.tasks // routing.hosts, 1)


def _build_bundle_requests(
    bundle: list[_TextBlock], sender: int, routing: RoutingConfig
) -> Columns:
    doc_ids, *arrays = zip(*bundle, strict=True)
    ngrams, ngram_indices, lengths, rare_codes, rare_costs = map(np.hstack, arrays)
    if len(bundle) > 1:
        starts = lengths_to_offsets([block.ngrams.shape[1] for block in bundle])[:-1]
        ngrams, inverse = distinct_ngrams(ngrams)
        ngram_indices = inverse[
            ngram_indices + np.repeat(starts, [len(block.ngram_at) for block in bundle])
        ]
    hosts = routing.shards_of(ngrams) % routing.hosts
    last_words = ngrams[0][stable_argsort(hosts)]
    spelling_costs = rare_costs[index_in(last_words[last_words < 0], rare_codes)]
    messages = _build_requests(
        ngrams, ngram_indices, hosts, sender, lengths, spelling_costs
    )
    messages["route"][1:] += routing.hosts * (
        sum(divmod(sender, 2**32)) % _num_replicas(routing)
    )
    doc_id_offsets = np.append(0, np.full(len(messages["route"]), len(lengths)))
    return messages | {"doc_ids": list_array(pa.concat_arrays(doc_ids), doc_id_offsets)}


def _build_requests(
    ngrams: np.ndarray,
    ngram_indices: np.ndarray,
    addresses: np.ndarray,
    sender: int,
    *metadata: np.ndarray,
) -> dict:
    """Build a layout message followed by one request per address.

    The layout stores ``metadata`` and the response index for each entry of ``ngram_indices``.
    """
    destinations, parcels = pack_by_shard(ngrams, addresses)
    response_indices = np.empty_like(addresses)
    response_indices[stable_argsort(addresses)] = np.arange(len(addresses))
    parts = [response_indices[ngram_indices], *metadata]
    layout = compress(np.concatenate([[len(parts), *map(len, parts)], *parts])[None])
    return {
        "route": np.append(-1 - sender, destinations),
        "shard": np.append(_LAYOUT, destinations),
        "length": np.zeros(len(destinations) + 1, np.int32),
        "sender": np.full(len(destinations) + 1, sender),
        "parcel": pa.concat_arrays([pa.array([layout], parcels.type), parcels]),
    }


def _build_responses(
    senders: np.ndarray, addresses: np.ndarray, parcels: pa.Array
) -> Columns:
    return {
        "route": -1 - senders,
        "shard": addresses,
        "length": np.zeros(len(parcels), np.int32),
        "sender": senders,
        "parcel": parcels,
    }


def _unpack_responses(
    layout: pa.Table, responses: pa.Table, order: int
) -> list[np.ndarray]:
    """Return the statistics matrix (see ``_PositionStats``), followed by the layout's arrays."""
    payload = decompress(layout["parcel"][0].as_py())[0]
    sizes, data = np.split(payload[1:], payload[:1])
    response_indices, *metadata = np.split(data, np.cumsum(sizes)[:-1])
    stats, _ = unpack(responses.sort_by("shard")["parcel"], rows=3 * order - 1)
    if stats.shape[1] != response_indices.max() + 1:
        raise RuntimeError("the documents changed while they were being scored")
    return [stats, response_indices, *metadata]


def _serve_requests(
    messages: DataFrame, routing: RoutingConfig, order: int
) -> DataFrame:
    """Respond to each partition's requests using the model tables in the same partition."""
    tables_first = ["shard", F.desc("length")]
    steps = [(tables_first, _answer)]
    if not routing.is_direct:
        steps = [
            (["shard"], _forward_requests),
            *steps,
            (["route", "shard"], _relay_responses),
        ]
    for sort_keys, step in steps:
        sorted_messages = messages.sortWithinPartitions(*sort_keys)
        messages = map_batches(
            sorted_messages, partial(step, routing, order), _MESSAGE_SCHEMA
        )
    return messages


def _forward_requests(
    routing: RoutingConfig, order: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for sender, (tables, requests) in enumerate(
        map(_split_table_messages, routing.buffers(rows))
    ):
        yield tables
        if len(requests):
            requested_ngrams, offsets = unpack(requests["parcel"], order)
            ngrams, inverse = distinct_ngrams(requested_ngrams)
            origin = [requests[name].to_numpy() for name in ("sender", "shard")]
            yield _build_requests(
                ngrams, inverse, routing.shards_of(ngrams), sender, offsets, *origin
            )


def _relay_responses(
    routing: RoutingConfig, order: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for _, batches in group_sorted_batches("route", rows):
        messages = pa.Table.from_batches(batches)
        stats, response_indices, offsets, *origin = _unpack_responses(
            messages[:1], messages[1:], order
        )
        yield _build_responses(
            *origin, pack(stats.take(response_indices, axis=1), offsets)
        )


def _answer(
    routing: RoutingConfig, order: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard_id, batches in group_sorted_batches("shard", rows):
        if shard_id == _LAYOUT:
            yield from batches
            continue
        shard_tables, shard = [], None
        for tables, requests in map(_split_table_messages, routing.buffers(batches)):
            shard_tables.append(tables)
            if len(requests):
                shard = shard or ModelShard(pa.concat_tables(shard_tables))
                ngrams, offsets = unpack(requests["parcel"], order)
                origin = [requests[name].to_numpy() for name in ("sender", "shard")]
                yield _build_responses(
                    *origin,
                    pack(_lookup_ngram_stats(shard, ngrams, routing.phrases), offsets),
                )


def _split_table_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_table = messages["length"].to_numpy() > 0
    return messages.filter(is_table), messages.filter(~is_table)


def _lookup_ngram_stats(
    shard: ModelShard, ngrams: np.ndarray, frequent_ngrams: FrequentNgrams
) -> list[np.ndarray]:
    """Return the n-grams' statistics in the row order described in ``_PositionStats``."""
    order = len(ngrams)

    def lookup_suffix_stats(suffixes: np.ndarray) -> list[np.ndarray]:
        context_weights = shard.weights(suffixes) if len(suffixes) < order else ()
        return [shard.counts(suffixes, order), *context_weights]

    rows = [np.maximum(ngrams[0] + 1, 0)]
    rare_indices = np.flatnonzero(ngrams[0] < 0)
    for values in lookup_suffix_stats(ngrams[:1, rare_indices]):
        rows.append(np.zeros_like(rows[0]))
        rows[-1][rare_indices] = values
    for length in range(2, order + 1):
        stats = lookup_suffix_stats(ngrams[:length])
        rows.extend(
            frequent_ngrams.completed(stats, ngrams[:length])
            if length < order
            else stats
        )
    return rows


def _compute_scores(
    layout: pa.Table, responses: pa.Table, summary: ModelSummary
) -> Columns:
    stats, response_indices, lengths, spelling_costs = _unpack_responses(
        layout, responses, summary.order
    )
    position_stats = _PositionStats(
        stats, response_indices, spelling_costs * -_RESOLUTION, summary
    )
    offsets = lengths_to_offsets(lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[offsets[:-1]] = 0
        return np.add.reduceat(values, offsets[:-1])

    counts = position_stats.counts(1)
    smoothed_probs = (counts + 1) / (summary.tokens + summary.vocabulary + 1)
    return {
        "doc_id": layout["doc_ids"][0].values,
        "n_tokens": lengths - 1,
        "n_known": sum_per_text(np.sign(counts)),
        "log10_probability": sum_per_text(
            position_stats.log10_probabilities(summary.order)
        ),
        "log10_baseline": sum_per_text(np.log10(smoothed_probs)),
    }


class _PositionStats:
    """Model statistics for every token position in a bundle.

    Row 0 of ``stats`` is the last word's code plus 1, or 0 if it is outside the lexicon. The other
    rows hold each suffix's count and, below the model's order, its context total and backoff weight.
    ``spellings`` has a log10 probability for each column whose last word is outside the lexicon.
    """

    def __init__(
        self,
        stats: np.ndarray,
        response_indices: np.ndarray,
        spellings: np.ndarray,
        summary: ModelSummary,
    ) -> None:
        self._spellings = np.zeros(stats.shape[1])
        self._spellings[stats[0] == 0] = spellings
        word_stats = (
            summary.word_counts,
            summary.word_totals,
            summary.word_backoffs.view(np.int64),
        )
        for row, values_by_code in zip(stats[1:], word_stats, strict=False):
            row[:] = with_common_words(row, stats[0] - 1, values_by_code)
        self._counts = stats[1::3]
        self._totals = stats[2::3]
        self._backoffs = stats[3::3]
        self._here = response_indices
        self._before = np.roll(response_indices, 1)
        self._summary = summary

    def counts(self, length: int) -> np.ndarray:
        return self._counts[length - 1][self._here]

    def log10_probabilities(self, length: int) -> np.ndarray:
        """Return each token's log10 probability given the previous ``length - 1`` tokens.

        Unseen n-grams back off to a shorter context.
        """
        summary = self._summary
        if length == 1:
            totals = summary.unigram_total
            result = (
                np.log10(summary.unseen_count / totals) + self._spellings[self._here]
            )
        else:
            totals = np.maximum(self._totals[length - 2][self._before], 1)
            backoffs = self._backoffs[length - 2].view(float)[self._before]
            result = backoffs + self.log10_probabilities(length - 1)
        counts = self.counts(length)
        return np.log10(
            summary.discounted(length, counts) / totals, out=result, where=counts > 0
        )
