"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve the input schema.
Null text is treated as empty, long texts are never truncated, and empty input produces empty
output.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starassay.jobs.progress import resumable
from starassay.llm.decontamination.passages import drop_contaminated
from starassay.llm.dedup.exact import drop_exact_duplicates
from starassay.llm.dedup.jaccard import drop_near_duplicates
from starassay.llm.quality.classifier import drop_low_quality
from starassay.llm.queries import train_quality_model, read_table
from starassay.llm.tasks import shuffle_cleanup
from starassay.llm.tokens.codec import read_model
from starassay.llm.tokens.encoding import encode_texts
from starassay.session import build_session
from starassay.toolkit.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Keep all if either label class is missing."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with validated SentencePiece token ids. See ``encode_texts`` for the schema."""
    return encode_texts(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("ngram_jaccard_join", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet to ``<output_dir>/<stage>``, so an interrupted run resumes
    after the last completed stage. By default, output is deleted when the application exits.
    """
    # Fail fast if the tokenizer model is missing, since only the last stage uses it.
    read_model(spark)
    docs = read_table(spark, sf_dir, "documents")
    with resumable(
        spark, output_dir or new_scratch_path(spark), "corpus", settings=sf_dir
    ) as progress:
        for name, stage in STAGES:
            with scratch_scope(spark), shuffle_cleanup(spark):
                docs = progress.stored(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for each stage's result")
    given = parser.parse_args()
    run(build_session(), given.data, given.output)
