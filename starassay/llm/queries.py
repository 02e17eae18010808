"""Queries that run each corpus operator with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starassay.llm.clustering.kmeans import cluster_vectors, exact_sum
from starassay.llm.decontamination.passages import find_contamination
from starassay.llm.dedup.exact import mark_exact_duplicates
from starassay.llm.dedup.jaccard import assign_similarity_classes
from starassay.llm.language_model.scoring import score_texts
from starassay.llm.language_model.training import train_katz
from starassay.llm.licenses.scan import scan_licenses
from starassay.llm.licenses.templates import PHRASES
from starassay.llm.quality.boosting import BoostedTrees
from starassay.llm.quality.classifier import fit_quality_model, score_quality
from starassay.llm.resampling.importance import rank_by_importance
from starassay.llm.secrets.rules import GENERIC_RULES
from starassay.llm.secrets.scan import scan_secrets
from starassay.llm.tasks import store_step
from starassay.llm.tokens.counts import length_histogram
from starassay.llm.tokens.encoding import encode_texts
from starassay.llm.tokens.packing import read_packed, write_packed
from starassay.llm.warc.captures import read_captures, resolve_revisits
from starassay.llm.warc.writing import PAGE_ID_FIELD, write_warc
from starassay.toolkit.scratch import new_scratch_path

# Predicates for the rows held out from model training. A null ID is never held out.
_QUALITY_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 3 <=> 1)"
_LANGUAGE_MODEL_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 7 <=> 2)"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<sf_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, sf_dir: str) -> BoostedTrees:
    """Train the quality classifier on two thirds of the labels; the rest are for evaluation."""
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return fit_quality_model(docs, labels.where(f"NOT {_QUALITY_HELD_OUT}"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with a held-out flag."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, train_quality_model(docs, sf_dir)).selectExpr(
        "doc_id",
        f"{_QUALITY_HELD_OUT} AS held_out",
        "score",
        "CAST(score >= 0.5 AS INT) AS predicted",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's similarity class and link counts (5-word shingles, Jaccard >= 0.8)."""
    return assign_similarity_classes(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the words in each document that are covered by benchmark 10-grams."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    marked = mark_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return marked.withColumnRenamed("digest", "text_sha256")


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with SentencePiece parity and round-trip checks."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents"))
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's license phrase matches and list all detected licenses."""
    phrase_labels = ", ".join(f"'{phrase.label}'" for phrase in PHRASES)
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return scanned.selectExpr(
        "*", f"filter(matches, m -> m.label IN ({phrase_labels})) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS LONG) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "confidence AS score",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_katz(docs.where(f"NOT {_LANGUAGE_MODEL_HELD_OUT}"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{_LANGUAGE_MODEL_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.summary.tokens}L AS train_tokens",
        "log10_baseline AS base_score",
        "log10_probability AS score",
        "pow(10, -log10_probability / n_tokens) AS perplexity",
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as packed sequences of 2,048 token IDs and read them back."""
    output_path = output_path or new_scratch_path(spark)
    write_packed(read_table(spark, sf_dir, "documents"), output_path)
    return read_packed(spark, output_path)


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length and report what each length retains as a context limit."""
    return length_histogram(read_table(spark, sf_dir, "documents"))


def archived_pages(
    spark: SparkSession, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back each page's capture details."""
    output_path = output_path or new_scratch_path(spark)
    write_warc(read_table(spark, sf_dir, "pages"), output_path)
    page_id_expr = f"get(filter(flatten(metadata.fields), f -> f.name = '{PAGE_ID_FIELD}'), 0).value"
    captures = read_captures(spark, output_path, keep_payloads=False).selectExpr(
        "capture_id",
        f"CAST({page_id_expr} AS LONG) AS page_id",
        "target_uri",
        "get(requests, 0).request_line AS request_line",
        """struct(
            response.record_type, response.refers_to, response.status, response.payload_bytes,
            response.payload_digest
        ) AS response""",
    )
    resolved_response = "coalesce(original.response, response)"
    return resolve_revisits(store_step(captures)).selectExpr(
        "page_id",
        f"{resolved_response}.payload_bytes AS payload_bytes",
        f"substring_index({resolved_response}.payload_digest, ':', -1) AS payload_digest",
        "response.record_type",
        "original.page_id AS refers_to",
        "struct(target_uri, request_line, response.status) AS capture",
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid embedding to one of 16 clusters, with per-cluster and total inertia."""
    clustering = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    clusters = store_step(clustering.clusters)
    (inertia,) = clusters.selectExpr(exact_sum("inertia")).first()
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.expr("sha2(array_join(centroid, ','), 256) AS centroid_sha256"),
    )
    # Safe to broadcast: there is only one row per centroid.
    members = clustering.members.join(F.broadcast(cluster_stats), "cluster")
    return members.selectExpr("vec_id", "* EXCEPT (vec_id)")


def exposed_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's plaintext generic secrets and list the spans of all its secrets."""

    def format_spans_sql(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = tuple(rule.kind for rule in GENERIC_RULES)
    plaintext_secrets = (
        f"filter(secrets, s -> size(s.encodings) = 0 AND s.kind IN {kinds})"
    )
    scanned = scan_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return scanned.selectExpr("*", f"{plaintext_secrets} AS base").selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ],
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def importance_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark, and rank the sampled 5%."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(docs, benchmark).drop("n_words")
