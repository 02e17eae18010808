"""Tests for writing and reading WARC files. All URLs and records are synthetic."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1
from http.client import parse_headers
from pathlib import Path

import pytest

from starassay.llm.queries import archived_pages, read_table
from starassay.llm.warc.captures import read_captures, resolve_revisits
from starassay.llm.warc.records import read_records
from starassay.llm.warc.writing import write_warc
from tests.llm.corpus import to_multiset, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_CONTENT = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\x00"
)
ROWS = [
    (1, "http://example.com/a?b=c#d", WARC_LIKE_CONTENT),
    (2, "http://example.com/x\r\nWARC-Type: revisit", "<p>long</p>" * 500_000),
    (3, None, None),
    (4, "", ""),
    (None, "http://example.com/no-id", ""),
    (None, "no scheme é", "only here"),
    *[(5, "http://example.com/twice", "twice")] * 2,
    *[(page_id, f"http://example.org/{page_id}", "hot") for page_id in range(10, 200)],
]


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: str = "",
    more: str = "",
) -> bytes:
    mime_subtype = "warc-fields" if record_type in ("metadata", "warcinfo") else "http"
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{concurrent_headers}{more}"
        f"Content-Type: application/{mime_subtype}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    ).encode()


def test_deduplicates_payloads_keeping_lowest_id_as_response(spark, tmp_path):
    def make_row(page_id: int | None, html: str, refers_to: int | None = None) -> tuple:
        digest = b32encode(sha1(html.encode()).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, len(html.encode()), digest, record_type, refers_to

    with_conflicting_columns(table(spark, ROWS, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        *(
            make_row(1, WARC_LIKE_CONTENT),
            make_row(2, ROWS[1][2]),
            make_row(3, ""),
            make_row(4, "", 3),
            make_row(None, "", 3),
        ),
        *(
            make_row(None, "only here"),
            make_row(5, "twice"),
            make_row(5, "twice", 5),
            make_row(10, "hot"),
        ),
        *(make_row(page_id, "hot", 10) for page_id in range(11, 200)),
    ]
    assert to_multiset(
        archived_pages(spark, str(tmp_path)).drop("capture")
    ) == to_multiset(expected)


def test_payloads_round_trip_across_many_small_files(spark, output):
    files_df = write_warc(
        table(spark, ROWS, PAGE_SCHEMA), output, min_revisit_bytes=3, file_bytes=9_000
    )
    assert files_df.count() > 16
    restored = []
    for capture in resolve_revisits(read_captures(spark, output)).collect():
        (request,), (metadata,), response = (
            capture.requests,
            capture.metadata,
            capture.response,
        )
        original_response = (capture.original or capture).response
        assert (response.status, response.stated_digest) == (
            200,
            original_response.payload_digest,
        )
        assert response.record_type == "response" or len(original_response.payload) >= 3
        page_id = dict(metadata.fields).get("page-id")
        if page_id == "1":
            assert request[1:3] == ("GET /a?b=c HTTP/1.1", [("host", "example.com")])
        restored.append(
            (page_id and int(page_id), bytes(original_response.payload).decode())
        )
    assert to_multiset(restored) == to_multiset(
        (page_id, html or "") for page_id, _, html in ROWS
    )


def test_each_record_is_a_separate_gzip_member(spark, output):
    (file_info,) = write_warc(table(spark, ROWS[:1], PAGE_SCHEMA), output).collect()
    remaining = Path(output, file_info.file).read_bytes()
    record_types = []
    assert len(remaining) == file_info.n_bytes
    while remaining:
        decompressor = zlib.decompressobj(31)
        record_types.append(decompressor.decompress(remaining).split()[2].decode())
        remaining = decompressor.unused_data
    assert record_types == ["warcinfo", "request", "response", "metadata"]


def test_joins_records_across_files_regardless_of_link_direction(spark, tmp_path):
    response_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response", "r1", block="HTTP/1.1 404 Not Found\r\nA: 1\r\na: 2\r\n\r\nbody"
        ),
        make_warc_record("response", "r2", "q2"),
        make_warc_record("revisit", "r3", more="WARC-Refers-To: <gone>\r\n"),
    ]
    other_records = [
        *(
            make_warc_record("request", "q1", "r1"),
            make_warc_record("metadata", "m1", "q1"),
        ),
        *[make_warc_record("metadata", "m2", "r1", "q1")] * 2,
        *(
            make_warc_record("request", "q2"),
            make_warc_record("metadata", "m3", "q2"),
            make_warc_record("request", "q4", "lost"),
        ),
    ]
    (tmp_path / "answers.warc").write_bytes(b"".join(response_records))
    (tmp_path / "others.warc.gz").write_bytes(gzip.compress(b"".join(other_records)))
    captures_df = resolve_revisits(read_captures(spark, str(tmp_path))).orderBy(
        "capture_id"
    )
    ids_df = captures_df.select(
        "response.record_id", "requests.record_id", "metadata.record_id", "original"
    )
    assert ids_df.collect() == [
        (None, ["<q4>"], [], None),
        ("<r1>", ["<q1>"], ["<m1>", "<m2>"], None),
        ("<r2>", ["<q2>"], ["<m3>"], None),
        ("<r3>", [], [], None),
    ]
    response = captures_df.where("capture_id = '<r1>'").first().response
    assert (response.status, response.headers, response.payload) == (
        404,
        [("a", "1"), ("a", "2")],
        b"body",
    )


@pytest.mark.parametrize(
    "content", [b"<html>", make_warc_record("response", "r", block="x" * 50)[:-20]]
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match="cannot read .*broken.warc"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_sample_archive_matches_python_reference_and_independent_parser(
    spark, sample_dir, output
):
    pages = sorted(
        read_table(spark, sample_dir, "pages").select("page_id", "html").collect()
    )
    first_id_by_payload, expected = {}, []
    for page_id, html in pages:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert to_multiset(
        archived_pages(spark, sample_dir, output).drop("capture")
    ) == to_multiset(expected)

    payloads = []
    for path in Path(output).glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = parse_headers(stream)
                block = stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                if headers["WARC-Type"] == "response":
                    payloads.append(block.partition(b"\r\n\r\n")[2])
    assert sorted(payloads) == sorted(first_id_by_payload)
