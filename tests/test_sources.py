"""Test reading shards, raw lines and landed JSON. The malformed documents are synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import date, datetime
from itertools import product

import pytest

from starassay import DayRange, Inputs
from starassay.operators.crawls import audit_star_crawl
from starassay.queries.profiles import flattened_profiles
from starassay.sources.archive import (
    SHARD_FORMATS,
    archive_table,
    read_event_archive,
    write_event_shards,
)
from starassay.sources.archive_lines import (
    get_accepted_events,
    parse_lines,
    get_rejected_lines,
)
from starassay.sources.star_pages import (
    extract_latest_stars,
    parse_pages,
    get_malformed_page_content,
)
from starassay.sources.stargazers import read_stargazers, read_user_profiles
from tests.builders import (
    BASE_TIME,
    as_json,
    event,
    make_df,
    make_star_record,
    make_targets,
)
from tests.compare import assert_same_rows, rows_of

VALID_EVENT = {"id": "1", "type": "WatchEvent", "created_at": "2023-03-12T02:30:00Z"}

REJECTION_REASONS = {
    None: "empty",
    " \t\r\n": "empty",
    "\x0b": "malformed",
    "null": "malformed",
    f"[{as_json(VALID_EVENT)}]": "malformed",
    f"{as_json(VALID_EVENT)} x": "malformed",
    as_json(VALID_EVENT)[:-1]: "malformed",
    as_json(VALID_EVENT)[:-1] + ",}": "malformed",
    as_json(VALID_EVENT) + ',"more":1': "malformed",
    as_json(VALID_EVENT) + ',"end of value":null}} junk': "malformed",
    as_json(VALID_EVENT) + ',{"end":1}]} junk': "malformed",
    as_json(VALID_EVENT) + r',{"\u0065nd":1}]}': "malformed",
    as_json(VALID_EVENT) + '],"items":[' + as_json(VALID_EVENT): "malformed",
    as_json(VALID_EVENT).replace('"', "'"): "malformed",
    as_json(VALID_EVENT | {"extra": float("nan")}): "malformed",
    "{}": "bad_id",
    as_json(VALID_EVENT | {"id": 1}): "bad_id",
    as_json(VALID_EVENT | {"type": ""}): "bad_type",
    as_json(VALID_EVENT | {"created_at": "2023-02-29T00:00:00Z"}): "bad_time",
    as_json(VALID_EVENT | {"created_at": "2023-03-01T24:00:00Z"}): "bad_time",
    as_json(VALID_EVENT | {"created_at": "2023-03-01T10:00:60Z"}): "bad_time",
    as_json(VALID_EVENT | {"created_at": "2023-03-01T10:00:00Z\n"}): "bad_time",
    as_json(VALID_EVENT | {"created_at": "2023-03-01T10:00:00+00:00"}): "bad_time",
    as_json(VALID_EVENT): "superseded",
    as_json(VALID_EVENT | {"actor": "no object", "repo": {"name": 5}}): None,
}


def test_each_line_is_accepted_or_rejected_with_first_validation_error(spark):
    lines = [
        (line_id, "upload.tmp", line) for line_id, line in enumerate(REJECTION_REASONS)
    ]
    parsed = parse_lines(make_df(spark, lines, "archive_lines"))
    accepted = get_accepted_events(parsed)
    rejected = {
        row.line: row.reason for row in get_rejected_lines(parsed, accepted).collect()
    }
    assert rejected == {
        line: reason for line, reason in REJECTION_REASONS.items() if reason
    }
    (accepted_row,) = accepted.collect()
    assert (accepted_row.actor, accepted_row.repo.name, accepted_row.payload) == (
        None,
        None,
        None,
    )
    assert (accepted_row.created_at, accepted_row.day) == (
        datetime(2023, 3, 12, 2, 30),
        date(2023, 3, 12),
    )


def parse_lines_with_extra_fields(spark, *extra_fields: str) -> list:
    """Parse one valid event per JSON fragment, inserting the fragment before the closing brace."""
    lines = [
        (n, "f", f"{as_json(VALID_EVENT)[:-1]},{fields}}}")
        for n, fields in enumerate(extra_fields)
    ]
    return (
        parse_lines(make_df(spark, lines, "archive_lines")).orderBy("line_id").collect()
    )


def test_events_with_duplicate_keys_or_large_payloads_are_accepted(spark):
    large_payload = f'{{"action":"opened","body":"{"x" * 21_000_000}"}}'
    payloads = [
        '{"x":{"k":1,"k":2},"action":"opened"}',
        large_payload,
        "null",
        '"{}"',
        "[1]",
    ]
    rows = parse_lines_with_extra_fields(
        spark, *[f'"actor":{{"k":1,"k":2,"login":"a"}},"payload":{p}' for p in payloads]
    )
    assert {(row.reason, row.actor.login) for row in rows} == {(None, "a")}
    assert [row.action for row in rows] == ["opened", "opened", None, None, None]
    assert all(
        row.payload == payload for row, payload in zip(rows, payloads, strict=True)
    )


def test_payload_numbers_preserve_precision_and_formatting(spark):
    payloads = [
        '{"a":1.10,"b":[0.12345678901234567890123,1e400,-0,-0.0,2E+3,7,-12],"c":{"d":1.50}}',
        r'{"text":"1.10, \"2.50\",3.0] \\","after":4.0,"5.0":"6.0"}',
        f"[{','.join(['1.10', '2', 'true'] * 50_000)}]",
        f"[{','.join(['1', as_json('x')] * 50_000)},1.0]",
        "1.10",
    ]
    actor_field = '"actor":{"id":-0,"login":1.5}'
    rows = parse_lines_with_extra_fields(
        spark, *[f'{actor_field},"payload":{payload} ' for payload in payloads]
    )
    assert [row.payload for row in rows] == payloads
    assert {(row.actor.id, row.actor.login) for row in rows} == {(0, None)}
    malformed = [
        "01.5",
        "1.",
        "1.5.5",
        "+1.5",
        "1e",
        "{1.5:1}",
        "[1.5 2.5]",
        '"a"1.5',
        "--1.5",
    ]
    rejected = parse_lines_with_extra_fields(
        spark, *[f'"payload":{payload}' for payload in malformed]
    )
    assert {row.reason for row in rejected} == {"malformed"}


def test_strings_with_escaped_quotes_and_spaces_round_trip(spark):
    fragments = [r"\"", r"\\", r"\u0022", r"\u005c", "u0022", " ", r"\u0020", "é"]
    json_strings = [
        f'"{"".join(combination)}"' for combination in product(fragments, repeat=3)
    ]
    rows = parse_lines_with_extra_fields(
        spark,
        *[f'"actor":{{"login":{s}}},"payload":{{"action":{s}}}' for s in json_strings],
    )
    for row, json_string in zip(rows, json_strings, strict=True):
        assert row.actor.login == row.action == json.loads(json_string)
        assert json.loads(row.payload) == {"action": row.action}


def test_malformed_page_entries_do_not_drop_valid_stars(spark):
    ann, bob, cy = (
        as_json(make_star_record("t/t", login)) for login in ("ann", "bob", "cy")
    )
    malformed = [json.dumps(cy), "5", "null"]
    body = f'[{ann[:-1]},"x":{{"k":1,"k":2}}}},{",".join(malformed)},{bob}]'
    page = {
        "response_id": 1,
        "target_repo": "t/t",
        "page_no": 1,
        "status": 200,
        "has_next": False,
    }
    parsed = parse_pages(make_df(spark, [page | {"body": body}], "star_pages"))
    assert sorted(row.login for row in extract_latest_stars(parsed).collect()) == [
        "ann",
        "bob",
    ]
    assert (
        sorted(row.text for row in get_malformed_page_content(parsed).collect())
        == malformed
    )
    audit = audit_star_crawl(parsed, make_df(spark, make_targets("t/t"), "targets"))
    assert audit.first().state == "complete"


@pytest.mark.parametrize("fmt", SHARD_FORMATS)
def test_shards_round_trip(spark, messy_dir, output, fmt):
    events = Inputs(spark, messy_dir).table("archive_events")
    write_event_shards(events, output, fmt)
    assert_same_rows(read_event_archive(spark, output, fmt=fmt), events)


@pytest.mark.parametrize("layout", [*SHARD_FORMATS, "table"])
def test_partitions_outside_date_range_are_pruned(spark, tmp_path, layout):
    rows = [event("in", "t/t"), event("out", "t/t", day=date(2024, 1, 1))]
    events = make_df(spark, rows, "archive_events")
    path = str(tmp_path / "archive")
    if layout == "table":
        archive_table(spark, path).replace(events)
    else:
        write_event_shards(events, path, layout)
    (out_of_range_file,) = tmp_path.glob("**/day=2024-01-01/part-*")
    out_of_range_file.write_text("unreadable")
    fmt = "parquet" if layout == "table" else layout
    actual = read_event_archive(spark, path, DayRange(), fmt).collect()
    assert [row.actor.login for row in actual] == ["in"]


def test_reads_shard_of_raw_github_json_lines(spark, tmp_path):
    shard_dir = tmp_path / "day=2023-03-12"
    shard_dir.mkdir()
    line = as_json(VALID_EVENT | {"payload": {"action": "started"}, "public": True})
    (shard_dir / "2023-03-12-2.json.gz").write_bytes(gzip.compress(line.encode()))
    (row,) = read_event_archive(spark, str(tmp_path), fmt="json").collect()
    assert row.payload.replace(" ", "") == '{"action":"started"}'
    assert row.created_at == datetime(2023, 3, 12, 2, 30)


def test_reads_stargazers_from_json_lines(spark, tmp_path):
    path = tmp_path / "stars.json"
    path.write_text(
        "\n".join(
            as_json(make_star_record(repo, "ann")) for repo in ("t/t", "off/list")
        )
    )
    stars = read_stargazers(
        spark, str(path), make_df(spark, make_targets("t/t"), "targets"), "json"
    )
    assert stars.collect() == [("t/t", "ann", BASE_TIME, BASE_TIME.date())]


def test_profiles_from_json_lines_match_parquet(spark, messy_dir, tmp_path):
    inputs = Inputs(spark, messy_dir)
    lines = [as_json(row) for row in rows_of(inputs.table("user_profiles"))]
    path = tmp_path / "profiles.json"
    path.write_text("\n".join([*lines, "not json"]))
    json_df = read_user_profiles(spark, str(path), "json")
    assert sorted(row.raw_data for row in json_df.collect()) == sorted(lines)
    # GitHub's JSON has second precision, but some messy `updated_at` values have fractional seconds.
    ignored_columns = ("raw_data", "updated_at")
    assert_same_rows(
        json_df.drop(*ignored_columns), inputs.profiles().drop(*ignored_columns)
    )


def test_flattened_profile_preserves_fields_and_raw_record(spark, messy_dir):
    profiles_by_login = {
        row["login"]: row
        for row in rows_of(Inputs(spark, messy_dir).table("user_profiles"))
    }
    flattened = rows_of(flattened_profiles(spark, messy_dir))
    assert len(flattened) == len(profiles_by_login)
    for row in flattened:
        login = row["login"] = row.pop("username")
        assert row.pop("user_url") == f"https://github.com/{login}"
        assert json.loads(row.pop("raw_data")) == json.loads(
            as_json(profiles_by_login[login])
        )
        assert row == profiles_by_login[login]
