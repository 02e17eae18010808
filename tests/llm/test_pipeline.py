"""Test the corpus pipeline on synthetic documents with one injected defect per filter stage."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from starassay.llm.tasks import store_step
from tests.builders import stopping_at
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)


def write_pipeline_inputs(
    spark, input_dir, docs=(), labels=(), benchmark_items=()
) -> str:
    with_conflicting_columns(table(spark, docs)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, library):
    rng = Random(0)
    clean = {doc_id: generate_text(rng, 200) for doc_id in range(60)}
    low_quality = {
        100 + i: generate_text(rng, 200).replace(" ", " $$$ ") for i in range(40)
    }
    benchmark_text = generate_text(rng, 30)
    texts = (
        clean
        | low_quality
        | {
            200: clean[1],
            201: f"{clean[2]} w1",
            202: f"{generate_text(rng, 150)} {benchmark_text}",
        }
    )
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    input_dir = write_pipeline_inputs(
        spark, tmp_path, texts.items(), labels, [(1, benchmark_text)]
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [set(low_quality), {1}, {201}, {202}], strict=True
    ):
        docs_df, remaining_ids = (
            store_step(stage(spark, docs_df, input_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert sorted(row[:2] for row in docs_df.collect()) == [
            (n, texts[n]) for n in sorted(remaining_ids)
        ]
    encoded = {
        row.doc_id: row.token_ids for row in encode(spark, docs_df, input_dir).collect()
    }
    assert encoded == {
        doc_id: library.encode(texts[doc_id]) for doc_id in remaining_ids
    }


def test_resumes_after_interruption_and_deduplicates_edge_case_rows(
    spark, tmp_path, output, library
):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(Random(1), 500_000))]
    input_dir = write_pipeline_inputs(spark, tmp_path, rows)
    with stopping_at("exact_dedup", after=True):
        corpus_pipeline.run(spark, input_dir, output)
    checkpoint_files = set(Path(output, "quality_classifier").iterdir())
    result_df = corpus_pipeline.run(spark, input_dir, output)
    assert set(Path(output, "quality_classifier").iterdir()) == checkpoint_files
    decoded = [library.decode(row.token_ids) for row in result_df.collect()]
    assert sorted(decoded) == sorted({text or "" for _, text in rows})


def test_dedup_breaks_ties_on_other_columns_regardless_of_row_order(spark):
    rows = [(1, "same", source) for source in "bacb"] + [
        (2, "other", source) for source in "cba"
    ]
    docs_df = table(spark, rows, "doc_id long, text string, others string")
    for (_, stage), expected_source in zip(
        corpus_pipeline.STAGES[1:3], "ca", strict=True
    ):
        assert [row.others for row in stage(spark, docs_df, "").collect()] == [
            expected_source
        ] * 2


def test_missing_tokenizer_fails_before_first_stage(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "not/to/be/read")


def test_empty_input_returns_no_rows(spark, tmp_path, library):
    assert (
        corpus_pipeline.run(spark, write_pipeline_inputs(spark, tmp_path)).count() == 0
    )
