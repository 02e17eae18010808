"""Write web pages to WARC files, deduplicating identical payloads."""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.llm.shared_files import create_file, qualify_path
from starassay.llm.tasks import (
    Columns,
    shuffle_cleanup,
    map_batches,
    get_shuffle_partitions,
)

# The field of a capture's metadata record that holds the page's id.
PAGE_ID_FIELD = "page-id"

_MANIFEST_SCHEMA = "file string, n_captures long, n_bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_PAGES_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows to a new shared directory and return the file manifest.

    Every row becomes a capture of three records, each a gzip member: a response or a revisit, plus
    a request and a metadata record that are concurrent to it. Among rows with the same payload of
    at least ``min_revisit_bytes``, the one with the smallest ``page_id`` is the response and the
    others are revisits. Output rolls over to a new file once the current one reaches ``file_bytes``.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Null ids sort last and
    are omitted from the metadata. On ties, exactly one row is the response. Other columns are not
    read. Empty input produces no WARC files. Fails if the directory has already been written.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    crawl_id, path = uuid4().hex, qualify_path(pages.sparkSession, path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        formatter = _CaptureFormatter(crawl_id, partition_id, date, min_revisit_bytes)
        captures = map(formatter.capture, _rows(batches))
        # Both loops consume the same iterator, so the outer one only sees each file's first capture.
        for file_index, first_capture in enumerate(captures):
            filename = f"part-{partition_id:06d}-{file_index:04d}.warc.gz"
            n_captures = 0
            with create_file(f"{path}/{filename}") as stream:
                n_bytes = stream.write(formatter.file_header(filename))
                for capture in chain([first_capture], captures):
                    n_bytes, n_captures = (
                        n_bytes + stream.write(capture),
                        n_captures + 1,
                    )
                    if n_bytes >= file_bytes:
                        break
            yield {"file": [filename], "n_captures": [n_captures], "n_bytes": [n_bytes]}

    manifest = map_batches(_with_original_pages(pages), write_files, _MANIFEST_SCHEMA)
    with shuffle_cleanup(pages.sparkSession):
        manifest.write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _with_original_pages(pages: DataFrame) -> DataFrame:
    """Add the ``original`` page for each duplicated payload and co-locate tied rows.

    Rows are salted by page id, so even the most common payload does not skew a partition. The sort
    order is deterministic, so a retried task writes the same files.
    """
    n_salts = get_shuffle_partitions(pages)
    salted_pages = pages.selectExpr(
        "page_id",
        "coalesce(nullif(make_valid_utf8(url), ''), 'about:blank') AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
        "unhex(sha2(coalesce(html, ''), 256)) AS digest",
        f"pmod(xxhash64(page_id), {n_salts}) AS salt",
    )
    first_page_expr = "min(struct(page_id IS NULL AS lacks_id, page_id, url))"
    originals = (
        salted_pages.groupBy("digest", "salt")
        .agg(*named_exprs(original=first_page_expr, copies="count(*)"))
        .groupBy("digest")
        .agg(
            *named_exprs(
                original="min(original)",
                copies="sum(copies)",
                salts="collect_list(salt)",
            )
        )
        .where("copies > 1")
        .selectExpr("digest", "explode(salts) AS salt", "original")
    )
    repartitioned = salted_pages.repartition(n_salts, "digest", "salt")
    joined = repartitioned.join(originals.hint("merge"), ["digest", "salt"], "left")
    return joined.sortWithinPartitions("digest", "salt", "page_id", "url")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            yield from batch.slice(start, _PAGES_PER_BATCH).to_pylist()


class _CaptureFormatter:
    """Formats one partition's pages as WARC records, in ``_with_original_pages`` order."""

    def __init__(
        self, crawl_id: str, partition_id: int, date: str, min_revisit_bytes: int
    ) -> None:
        self._crawl = crawl_id
        self._partition = partition_id
        self._date = date
        self._min_revisit_bytes = min_revisit_bytes
        self._pages = 0
        self._last_stored: bytes | None = None

    def file_header(self, filename: str) -> bytes:
        warcinfo = b"software: starassay\r\nformat: WARC File Format 1.1\r\n"
        fields = f"WARC-Filename: {filename}\r\nContent-Type: {_WARC_FIELDS_CONTENT_TYPE}\r\n"
        return self._record("warcinfo", self._id(filename), fields, warcinfo)

    def capture(self, page: dict[str, Any]) -> bytes:
        self._pages += 1
        page_key = f"{self._partition}/{self._pages}"
        uri = _escape_uri(page["url"])
        response_id, response = self._answer(page, page_key, uri)
        common_fields = (
            f"WARC-Target-URI: {uri}\r\nWARC-Concurrent-To: {response_id}\r\n"
        )
        host, resource = _HOST_AND_PATH.match(uri).groups("")
        request = self._record(
            "request",
            self._id(f"{page_key}/request"),
            f"{common_fields}Content-Type: application/http;msgtype=request\r\n",
            f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
        )
        metadata = self._record(
            "metadata",
            self._id(f"{page_key}/metadata"),
            f"{common_fields}Content-Type: {_WARC_FIELDS_CONTENT_TYPE}\r\n",
            (
                b""
                if page["page_id"] is None
                else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n".encode()
            ),
        )
        return request + response + metadata

    def _answer(
        self, page: dict[str, Any], page_key: str, uri: str
    ) -> tuple[str, bytes]:
        """Return the id and bytes of a page's response or revisit record."""
        payload = page["payload"]
        original = page["original"]
        head = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        ).encode()
        fields = (
            f"WARC-Target-URI: {uri}\r\nContent-Type: application/http;msgtype=response\r\n"
            f"WARC-Payload-Digest: {payload_digest(payload)}\r\n"
        )
        record_id = self._id(page_key)
        if original is None or len(payload) < self._min_revisit_bytes:
            return record_id, self._record(
                "response", record_id, fields, head + payload
            )

        # Derive the id from the payload digest so that revisits in any task can reference it.
        original_id = self._id(page["digest"].hex())
        if (
            page["page_id"] == original["page_id"]
            and page["digest"] != self._last_stored
        ):
            self._last_stored = page["digest"]
            return original_id, self._record(
                "response", original_id, fields, head + payload
            )
        fields += (
            f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: {original_id}\r\n"
            f"WARC-Refers-To-Target-URI: {_escape_uri(original['url'])}\r\n"
            f"WARC-Refers-To-Date: {self._date}\r\n"
        )
        return record_id, self._record("revisit", record_id, fields, head)

    def _record(self, kind: str, record_id: str, fields: str, block: bytes) -> bytes:
        header = (
            f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\n"
            f"WARC-Date: {self._date}\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
        )
        return zlib.compress(
            b"".join((header.encode(), block, b"\r\n\r\n")), level=1, wbits=31
        )

    def _id(self, name: str) -> str:
        """Return a name-based version 8 UUID that is unique to this crawl."""
        h = sha1(f"{self._crawl}/{name}".encode()).hexdigest()
        return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15:18]}-{h[18:30]}>"


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32 SHA-1 digest with the ``sha1:`` prefix used by web archives."""
    return f"sha1:{b32encode(sha1(payload).digest()).decode()}"


def _escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url)
