"""Test best-fit packing against a linear search and check that packed files round-trip losslessly."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from starassay.llm.queries import packed_sequences, token_length_histogram
from starassay.llm.shared_files import locate, qualify_path
from starassay.llm.tokens.best_fit import best_fit_decreasing
from starassay.llm.tokens.packing import PackingConfig, read_packed, write_packed
from starassay.llm.tokens.piece_model import PieceType, PieceModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_encoding import encode_proto_field, build_unigram_proto

SHORT_PACKING = PackingConfig(length=32, pad_id=7, pool_tokens=500)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_bin_loads_match_linear_search(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


def test_round_trip_preserves_tokens_and_splits_only_oversized_documents(
    spark, output, library
):
    rng = Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(rng, rng.randint(0, 25))) for n in range(100)
    ]
    rows += [
        (n_words, " ".join(["the"] * n_words)) for n_words in (31, 32, 63, 100_000)
    ]
    write_packed(with_conflicting_columns(table(spark, rows)), output, SHORT_PACKING)

    chunks_by_doc = defaultdict(dict)
    for row in read_packed(spark, output).collect():
        assert row.input_ids[row.n_tokens :] == [7] * (32 - row.n_tokens)
        assert row.cu_seqlens == [*row.position_resets, row.n_tokens]
        segments = (
            row.doc_ids,
            row.doc_numbers,
            row.doc_offsets,
            pairwise(row.cu_seqlens),
        )
        for doc_id, doc_number, offset, (start, end) in zip(*segments, strict=True):
            chunks_by_doc[doc_id, row.shard, doc_number][offset] = row.input_ids[
                start:end
            ]
    restored = []
    for (doc_id, *_), chunks in chunks_by_doc.items():
        token_ids = [token for offset in sorted(chunks) for token in chunks[offset]]
        assert sorted(chunks) == list(range(0, len(token_ids), 32))
        restored.append((doc_id, tuple(token_ids)))
    assert to_multiset(restored) == to_multiset(
        (n, (*library.encode(text or ""), 2)) for n, text in rows
    )


def test_writes_numpy_files_with_position_ids_reset_per_document(
    spark, output, library
):
    docs_df = table(spark, [(1, "the"), (2, "the the the"), (3, None)]).coalesce(1)
    ((shard, *counts),) = write_packed(
        docs_df, output, PackingConfig(length=8)
    ).collect()
    assert counts == [3, 1, 7]
    ids = np.load(Path(output, f"{shard}.ids.npy"), mmap_mode="r")
    token_id = library.encode("the")[0]
    assert (ids.dtype, ids.tolist()) == (
        np.uint16,
        [[token_id, token_id, token_id, 2, token_id, 2, 2, 0]],
    )
    with np.load(Path(output, f"{shard}.segments.npz")) as segments:
        assert segments["position_ids"].tolist() == [[0, 1, 2, 3, 0, 1, 0, 0]]
        assert segments["cu_seqlens"].tolist() == [4, 6, 7]
        assert segments["doc_id"].tolist() == [2, 1, 3]


def test_task_retry_does_not_duplicate_output(spark, output, library):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    docs_df = spark.range(4_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a ', 2000) AS text"
    )
    manifest_df = write_packed(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema),
        output,
        PackingConfig(pool_tokens=1),
    )
    assert len(list(Path(output).glob("*.ids.npy"))) == manifest_df.count() > 1
    assert (
        sum(row.n_docs for row in manifest_df.collect())
        == read_packed(spark, output).count()
        == 4_000
    )


def test_eos_and_pad_ids_default_to_model_values():
    def build_model(*control_tokens: bytes) -> PieceModel:
        pieces = [
            encode_proto_field(
                1,
                encode_proto_field(1, token) + encode_proto_field(3, PieceType.CONTROL),
            )
            for token in control_tokens
        ]
        return PieceModel.parse(b"".join(pieces) + build_unigram_proto(False, False))

    assert PackingConfig().completed_by(
        build_model(b"</s>", b"<pad>")
    ) == PackingConfig(end_id=0, pad_id=1)
    assert PackingConfig(end_id=5).completed_by(build_model(b"</s>")) == PackingConfig(
        end_id=5, pad_id=1
    )
    with pytest.raises(ValueError, match="end_id"):
        PackingConfig().completed_by(build_model())


def test_task_paths_require_filesystem_scheme(spark):
    assert qualify_path(spark, "/corpus/the output") == "file:/corpus/the output"
    with pytest.raises(ValueError, match="names no file system"):
        locate("/corpus/the output")


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, output, library
):
    assert (
        write_packed(table(spark, []), output).count()
        == read_packed(spark, output).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_packed(table(spark, EDGE_CASE_ROWS), output)


def test_packs_all_sample_tokens_with_little_padding(spark, sample_dir, library):
    corpus_stats = token_length_histogram(spark, sample_dir).first()
    totals_df = packed_sequences(spark, sample_dir).selectExpr(
        "sum(n_tokens)", "sum(size(input_ids))"
    )
    n_tokens, capacity = totals_df.first()
    assert n_tokens == corpus_stats.total_tokens + corpus_stats.total_docs
    assert n_tokens / capacity > 0.98
