"""Read records from WARC files. Files are streamed, so they do not need to fit in memory."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starassay.llm.shared_files import open_file
from starassay.llm.tasks import BLOCK_BYTES, Columns, map_batches
from starassay.llm.warc.writing import payload_digest

_RECORD_SCHEMA = """
    file string, record_id string, record_type string, date string, target_uri string,
    concurrent_to array<string>, refers_to string, stated_digest string, head string,
    payload binary, payload_bytes long, payload_digest string
"""
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CONCURRENT_TO = "warc-concurrent-to"
_RECORDS_PER_BATCH = 4096


def read_records(
    spark: SparkSession, path: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path or glob as one row per record.

    ``head`` is the start line and headers of an HTTP message, or the text of a warc-fields block.
    ``payload`` is the remaining raw bytes. It is null if ``keep_payloads`` is false, but
    ``payload_bytes`` and, for responses and resources, ``payload_digest`` are still computed.
    ``stated_digest`` is the digest declared in the record header. Missing fields are null, except
    that a missing record id is generated from the file path and record index. A truncated or
    non-WARC file fails the job with an error that names the file.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                yield from _batch_records(_parse_warc_file(file_path, keep_payloads))

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select("path")
    return map_batches(files, parse_files, _RECORD_SCHEMA)


def _batch_records(records: Iterator[dict[str, Any]]) -> Iterator[Columns]:
    def to_columns(rows: list[dict[str, Any]]) -> Columns:
        return {name: [row[name] for row in rows] for name in rows[0]}

    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += len(record["head"] or "") + len(record["payload"] or b"")
        if batch_bytes >= BLOCK_BYTES or len(rows) == _RECORDS_PER_BATCH:
            yield to_columns(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield to_columns(rows)


def _parse_warc_file(file_path: str, keep_payloads: bool) -> Iterator[dict[str, Any]]:
    try:
        with open_file(file_path) as stream:
            for record_index, (fields, block) in enumerate(_split_records(stream)):
                record_type = fields.get("warc-type", "").lower()
                head, payload = _split_head_and_payload(
                    block, fields.get("content-type", "").lower()
                )
                has_content = record_type in ("response", "resource")
                yield {
                    "file": file_path,
                    "record_id": fields.get("warc-record-id")
                    or f"<{file_path}#{record_index}>",
                    "record_type": record_type,
                    "date": fields.get("warc-date"),
                    "target_uri": fields.get("warc-target-uri"),
                    "concurrent_to": fields.get(_CONCURRENT_TO, "").split(),
                    "refers_to": fields.get("warc-refers-to"),
                    "stated_digest": fields.get("warc-payload-digest"),
                    "head": head,
                    "payload": payload if keep_payloads else None,
                    "payload_bytes": len(payload),
                    "payload_digest": payload_digest(payload) if has_content else None,
                }
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read {file_path}: {error}") from error


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's fields and block. Only ``Content-Length`` says where a block ends."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        fields = _fields(stream)
        if not (length := fields.get("content-length", "")).isdecimal():
            raise ValueError("a record does not state its length")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError("the last record is cut off")
        yield fields, block


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next empty line, lowercasing names and joining repeats with spaces."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            value = line
        else:
            name, _, value = line.partition(":")
            name = name.lower()
        fields[name] = f"{fields.get(name, '')} {value.strip()}".strip()
    return fields


def _split_head_and_payload(
    block: bytes, content_type: str
) -> tuple[str | None, bytes]:
    if content_type.startswith("application/http"):
        head, *payload = _HEADER_TERMINATOR.split(block, maxsplit=1)
        return head.decode(errors="replace"), b"".join(payload)
    if content_type.startswith("application/warc-fields"):
        return block.decode(errors="replace"), b""
    return None, block
