"""Test the FM-index and benchmark contamination detection against a brute-force scan."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starassay.llm.decontamination import benchmark, passages
from starassay.llm.decontamination.fm_index import FmIndex, suffix_array
from starassay.llm.decontamination.passages import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from starassay.llm.queries import benchmark_contamination, read_table
from starassay.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    batch,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(1, 3), max_size=200)
TEXTS = st.lists(st.text("ab", max_size=14).map(" ".join), min_size=1, max_size=8)


def reference_contamination(docs: list, items: list, ngram_size: int) -> list[tuple]:
    """Return each document's id, word count, matched word count and matching item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        item_id_str = "" if item_id is None else str(item_id)
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id_str)
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (doc_id, len(words), len(matched_positions), tuple(sorted(matched_ids)))
        )
    return results


@settings(deadline=None, database=None)
@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, database=None)
@given(SYMBOLS, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 20))
def test_fm_index_locates_every_occurrence(symbols, phrase, sample_rate):
    text = [*symbols, 3]
    length = np.array([len(phrase)])
    index = FmIndex(np.array(text), sample_rate)
    (first_row,), (num_matches,) = index.search(np.array(phrase), length, length)
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert (
        sorted(index.locate(np.arange(first_row, first_row + num_matches))) == expected
    )


def test_matches_reference_when_benchmark_parts_exceed_worker_cache(spark, monkeypatch):
    monkeypatch.setattr(benchmark, "_PART_BYTES", 2**17)
    rng = Random(0)
    docs = [
        (n, generate_text(rng, rng.randint(0, 80), 12)) for n in range(60)
    ] + EDGE_CASE_ROWS
    items = [(n % 9, generate_text(rng, rng.randint(3, 7), 12)) for n in range(30)]
    items += [
        (None, "ÉMILE"),
        (10, "the SAME row"),
        (10, "the SAME row"),
        (11, None),
        (12, "?"),
    ]
    items += [(n, f"absent {n}") for n in range(100, 40_000)]
    items_df = with_conflicting_columns(table(spark, items, ITEM_SCHEMA)).selectExpr(
        "*", "1 AS doc_id", "2 AS path"
    )
    result_df = find_contamination(
        with_conflicting_columns(table(spark, docs)), items_df, 4
    )
    rows = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result_df.collect()
    ]
    assert to_multiset(rows) == to_multiset(reference_contamination(docs, items, 4))


def test_candidate_filter_prunes_most_ngrams_of_large_benchmark(spark):
    rng = Random(1)
    items = [(n, generate_text(rng, 29, 50_000)) for n in range(20_000)]
    encoded = benchmark.EncodedBenchmark.encode(table(spark, items, ITEM_SCHEMA), 10)
    (phrases,) = encoded.candidates(
        TokenizedTexts(batch([generate_text(rng, 300_000, 50_000), items[7][1]]))
    )
    assert phrases.item_ids.take(phrases.groups).to_pylist().count(["7"]) == 20
    assert len(phrases.lengths) < 20 * len(items) / 50


def test_ngrams_shared_by_all_items_are_deduplicated(spark):
    instruction = " ".join(f"word{n}" for n in range(19))
    items_df = table(
        spark, [(n, f"question{n} {instruction}") for n in range(5_000)], ITEM_SCHEMA
    )
    (phrases,) = benchmark.EncodedBenchmark.encode(items_df, 10).candidates(
        TokenizedTexts(batch([instruction]))
    )
    assert phrases.groups.tolist() == [0] * 10
    assert sorted(map(int, phrases.item_ids[0].as_py())) == list(range(5_000))


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS, TEXTS, st.integers(1, 7))
def test_shared_repeated_and_short_ngrams_report_all_matching_items(
    docs, items, ngram_size
):
    item_rows = [(n % 4 * 7, text) for n, text in enumerate(items)]
    item_batch = pa.record_batch(
        {"item_id": [str(n) for n, _ in item_rows], "text": batch(items)}
    )
    part = benchmark._BenchmarkPart.of(item_batch, ngram_size)
    encoded = benchmark.EncodedBenchmark(
        ("in memory",), ngram_size, frozenset(part.anchor_lengths(ngram_size))
    )
    with (
        patch.object(benchmark, "_resident", return_value=[part]),
        patch.object(passages, "_PAIRS_AT_ONCE", 3),
    ):
        results = pa.table(passages._scan_batch(encoded, batch(docs))).to_pylist()
    rows = [
        (n, r["n_words"], r["n_hit"], tuple(r["item_ids"]))
        for n, r in enumerate(results)
    ]
    assert rows == reference_contamination(list(enumerate(docs)), item_rows, ngram_size)


def test_items_without_words_match_no_documents(spark):
    items_df = table(spark, [(1, None), (2, "?")], ITEM_SCHEMA)
    assert to_multiset(
        drop_contaminated(table(spark, EDGE_CASE_ROWS), items_df)
    ) == to_multiset(EDGE_CASE_ROWS)


def test_spans_are_merged_and_removed_within_document_boundaries(spark):
    docs = [(1, "Été: a b, C d! é c d x"), (2, "x a"), (3, "b c"), (4, None)]
    items_df = table(spark, [(1, "a b c"), (2, "c d")], ITEM_SCHEMA)
    result_df = find_contamination(
        table(spark, docs).coalesce(1).sortWithinPartitions("doc_id"), items_df
    )
    cleaned = {
        row.doc_id: (row.text, row.spans) for row in remove_spans(result_df).collect()
    }
    assert cleaned.pop(1) == ("Été: ! é  x", [(1, 5, 7, 15), (6, 8, 20, 23)])
    assert cleaned == {doc_id: (text, []) for doc_id, text in docs[1:]}


def test_drops_long_document_with_trailing_match_but_keeps_nine_word_overlap(spark):
    passage = " ".join("abcdefghij")
    rows = [(1, f"{'ever on ' * 600_000}{passage}"), (2, passage[2:]), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(table(spark, rows))
    clean_df = drop_contaminated(
        docs_df, table(spark, [(7, f"{passage} k")], ITEM_SCHEMA)
    )
    assert to_multiset(clean_df) == to_multiset(docs_df.where("NOT doc_id <=> 1"))


def test_handles_empty_benchmark_or_corpus(spark):
    assert to_multiset(
        drop_contaminated(table(spark, EDGE_CASE_ROWS), table(spark, [], ITEM_SCHEMA))
    ) == to_multiset(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in reference_contamination(
            docs, items, 10
        )
    ]
    assert to_multiset(
        benchmark_contamination(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)
