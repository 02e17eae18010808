"""Exact deduplication that tolerates heavy skew, where one text makes up much of the corpus.

Duplicates are aggregated in three stages: within each input partition, by digest and salt, then by
digest. The text is part of the grouping key at every stage, so hash collisions never merge distinct
texts. The final stage sees one row per salt regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starassay.llm.tasks import row_tiebreaker, store_step, text_bytes
from starassay.toolkit.scratch import materialize_if_nonempty
from starassay.toolkit.skew import lookup_join

DigestFn = Callable[[Column], Column]

_NUM_SALTS = 256


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


def mark_exact_duplicates(
    docs: DataFrame, salts: int = _NUM_SALTS, digest: DigestFn = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Among rows with byte-identical text, the one with the largest ``doc_id`` is kept. Null text is
    treated as empty, and null ids sort lowest. Rows with the same id and text all count towards
    ``group_size`` and get the same result. Other columns are not read. Empty input returns no
    rows.

    Rows join to their group on the digest alone once it is verified to be collision-free. Only
    rows with a colliding digest are also joined on the text.
    """
    rows = docs.select("doc_id", text_bytes()).withColumn(
        "digest", digest(F.col("text"))
    )
    groups = store_step(_aggregate_duplicates(rows, salts).drop("text"))
    collisions = materialize_if_nonempty(
        groups.groupBy("digest").count().where("count > 1").drop("count")
    )
    if collisions is None:
        members = lookup_join(rows, groups, ["digest"])
    else:
        non_colliding = lookup_join(rows, collisions, ["digest"], "left_anti")
        colliding = lookup_join(rows, collisions, ["digest"], "left_semi")
        matched_by_text = lookup_join(
            colliding, _aggregate_duplicates(colliding, salts), ["digest", "text"]
        )
        members = lookup_join(non_colliding, groups, ["digest"]).unionByName(
            matched_by_text
        )
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = _NUM_SALTS, digest: DigestFn = sha256
) -> DataFrame:
    """Return exactly one row per distinct text, with columns unchanged.

    Keeps a row that ``mark_exact_duplicates`` flags as ``kept``, breaking ties on the other
    columns. Empty input returns no rows.
    """
    rows = docs.select(
        "doc_id", text_bytes(), row_tiebreaker(docs), F.struct("*").alias("row")
    )
    deduplicated = _aggregate_duplicates(
        rows.withColumn("digest", digest(F.col("text"))), salts, "others", "row"
    )
    return deduplicated.select("row.*")


def _aggregate_duplicates(rows: DataFrame, salts: int, *payload_cols: str) -> DataFrame:
    """Return ``keep_id``, ``group_size`` and the kept row's ``payload_cols`` per distinct text."""
    agg_exprs = [
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        *(
            F.max_by(name, F.struct("keep_id", "others")).alias(name)
            for name in payload_cols
        ),
    ]
    # Use one salt per partition so that map-side aggregation merges all of its duplicates.
    salted = rows.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
            "salt": F.spark_partition_id() % salts,
        }
    )
    partial_aggs = salted.groupBy("digest", "salt", "text").agg(*agg_exprs)
    return partial_aggs.groupBy("digest", "text").agg(*agg_exprs)
