"""Tests for batch word tokenization and applying Python functions to blocks of texts."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from starassay.llm.arrays import stable_argsort
from starassay.llm.tasks import BLOCK_BYTES, add_text_derived_columns
from starassay.llm.words import WHITESPACE, TokenizedTexts
from tests.llm.corpus import batch, table, split_words


def split(tokenized: TokenizedTexts) -> list[list[str]]:
    words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    return [
        words[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:], strict=False)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9é_ ,\n\x00\x0b\x7f日"), min_size=2))
def test_tokenization_matches_regex_reference(texts):
    sliced = batch(texts)[1:]
    assert split(TokenizedTexts(sliced)) == [split_words(text) for text in texts[1:]]
    assert split(TokenizedTexts(sliced, WHITESPACE)) == [
        split_words(t, r"[^ \t-\r]+") for t in texts[1:]
    ]


def test_stable_argsort_handles_keys_too_large_to_pack():
    keys = np.array([5, 1, 5, 0, 1])
    assert (
        stable_argsort(keys).tolist()
        == stable_argsort(keys << 60).tolist()
        == [3, 1, 4, 0, 2]
    )


def test_block_size_is_bounded_and_oversized_text_gets_own_block(spark):
    def compute_block_sizes(texts):
        return {"size": [pc.sum(pc.binary_length(texts)).as_py()] * len(texts)}

    lengths = [BLOCK_BYTES // 3] * 4 + [BLOCK_BYTES + 1]
    docs_df = table(spark, [(n, "x" * n) for n in lengths]).coalesce(1)
    sizes = (
        add_text_derived_columns(docs_df, compute_block_sizes, "size long")
        .select("doc_id", "size")
        .collect()
    )
    assert len(sizes) == len(lengths)
    assert all(size <= BLOCK_BYTES or size == length for length, size in sizes)
