"""Reassemble HTTP transactions from their WARC records, which may span multiple files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starassay.functions.columns import named_exprs
from starassay.llm.tasks import store_step
from starassay.llm.warc.records import read_records
from starassay.toolkit.skew import lookup_join, shuffle_join

_IS_RESPONSE = "record_type IN ('response', 'revisit', 'resource')"
_EXPLODE_RECORD_IDS = "explode(array_union(array(record_id), concurrent_to)) AS name"
_HEADER_LINE_PATTERN = r"r'(?m)^([^\s:]+):[ \t]*([^\r\n]*)'"
_HEADER_FIELDS_EXPR = f"""
    zip_with(
        regexp_extract_all(head, {_HEADER_LINE_PATTERN}, 1), regexp_extract_all(head, {_HEADER_LINE_PATTERN}, 2),
        (name, value) -> struct(lower(name) AS name, value AS value))
"""


def read_captures(
    spark: SparkSession, path: str, keep_payloads: bool = True
) -> DataFrame:
    """Read captures from the WARC files at ``path``, parsing each file only once."""
    return assemble_captures(store_step(read_records(spark, path, keep_payloads)))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per capture from the materialized output of ``read_records``.

    A capture has a ``capture_id``, ``target_uri``, ``captured_at``, a ``response`` (or revisit, or
    resource) and arrays of its ``requests`` and ``metadata``. Header and field names are lowercased.
    ``WARC-Concurrent-To`` may point in either direction, and metadata may reference the request
    instead of the response. A record linked to several responses is assigned to the smallest id.

    An orphaned request or metadata record becomes a capture with a null ``response``. A duplicated
    response produces duplicate rows; request and metadata records are deduplicated. Other record
    types are ignored.
    """
    response_records = records.where(_IS_RESPONSE)
    related_records = records.where("record_type IN ('request', 'metadata')")
    responses = response_records.selectExpr(
        "record_id AS capture_id",
        "target_uri",
        "date",
        rf"""struct(
            record_id, record_type, file, refers_to,
            try_cast(regexp_extract(head, r'^HTTP/\S+ (\d+)') AS INT) AS status,
            {_HEADER_FIELDS_EXPR} AS headers, payload, payload_bytes, payload_digest, stated_digest
        ) AS response""",
    )
    parts = _group_by_capture(
        related_records, _build_capture_id_lookup(response_records, related_records)
    )
    return responses.join(parts, "capture_id", "full").selectExpr(
        "capture_id",
        "coalesce(target_uri, get(parts, 0).target_uri) AS target_uri",
        "try_to_timestamp(coalesce(date, get(parts, 0).date)) AS captured_at",
        "response",
        _parts_of_type_expr("request", "line AS request_line", "fields AS headers")
        + " AS requests",
        _parts_of_type_expr("metadata", "fields") + " AS metadata",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture a revisit refers to (null for non-revisits or if not found).

    ``captures`` is scanned more than once, so it should be materialized.
    """
    non_revisits = captures.where("response.record_type <> 'revisit'").dropDuplicates(
        ["capture_id"]
    )
    originals = non_revisits.selectExpr(
        "capture_id AS _referred", "struct(*) AS original"
    )
    is_revisit = "response.record_type <=> 'revisit'"
    revisits = captures.where(is_revisit).selectExpr(
        "*", "response.refers_to AS _referred"
    )
    resolved = lookup_join(revisits, originals, ["_referred"], "left").drop("_referred")
    return resolved.unionByName(
        captures.where(f"NOT ({is_revisit})"), allowMissingColumns=True
    )


def _build_capture_id_lookup(
    response_records: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Map each response's own id, concurrent ids and request ids (``name``) to a ``capture_id``."""
    direct_links = response_records.selectExpr(
        "record_id AS capture_id", _EXPLODE_RECORD_IDS
    )
    requests = related_records.where("record_type = 'request'").selectExpr(
        "explode(concurrent_to) AS capture_id", "record_id AS name"
    )
    capture_ids = response_records.selectExpr("record_id AS capture_id")
    request_links = shuffle_join(requests, capture_ids, ["capture_id"], "left_semi")
    return (
        direct_links.unionByName(request_links)
        .groupBy("name")
        .agg(*named_exprs(capture_id="min(capture_id)"))
    )


def _group_by_capture(records: DataFrame, id_lookup: DataFrame) -> DataFrame:
    """Collect request and metadata records into ``parts`` per ``capture_id``, sorted by record id."""
    matches = shuffle_join(
        records.selectExpr("record_id", _EXPLODE_RECORD_IDS), id_lookup, ["name"]
    )
    record_to_capture = matches.groupBy("record_id").agg(
        *named_exprs(capture_id="min(capture_id)")
    )
    parts = records.join(
        record_to_capture.hint("merge"), "record_id", "left"
    ).selectExpr(
        "coalesce(capture_id, record_id) AS capture_id",
        rf"""struct(
            record_id, record_type, target_uri, date, regexp_extract(head, r'^([^\r\n]*)') AS line,
            {_HEADER_FIELDS_EXPR} AS fields, payload
        ) AS part""",
    )
    return parts.groupBy("capture_id").agg(
        *named_exprs(parts="array_sort(collect_set(part))")
    )


def _parts_of_type_expr(record_type: str, *fields: str) -> str:
    filter_expr = (
        f"filter(coalesce(parts, array()), part -> part.record_type = '{record_type}')"
    )
    struct_fields = ", ".join(
        f"part.{field}" for field in ("record_id", *fields, "payload")
    )
    return f"transform({filter_expr}, part -> struct({struct_fields}))"
