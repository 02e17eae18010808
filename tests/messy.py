"""Random input tables with many boundary values, ties, nulls, duplicates and malformed documents.

All data is synthetic, and the malformed JSON is intentional.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count
from random import Random

from starassay.sources.schemas import INPUT_TABLES
from tests.builders import as_json, event, profile, make_star_record

# Year and day boundaries, plus daylight saving gaps and overlaps in the test time zone.
_BASE_TIMES = [
    datetime(2022, 12, 31, 23, 55),
    datetime(2023, 2, 10, 2, 30),
    datetime(2023, 3, 12, 1, 55),
    datetime(2023, 3, 12, 23, 59, 59),
    datetime(2023, 11, 5, 1, 55),
    datetime(2023, 12, 31, 23, 50),
]
_MICROSECOND = timedelta(microseconds=1)
_SHORT_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0.5, 300, 600, 600, 601, 1200, 3600)
]
_LONG_OFFSETS = [timedelta(days=days) for days in (0, 0, 0, 1, 28, 29, 30, 180)]

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_LOGINS = [
    "",
    " ",
    "robot",
    "x[BOT]",
    "ci[bot]",
    "12345",
    "É1",
    "o'neil",
    "～",
    "\U0001f600",
]
_LOGINS = [
    *_EDGE_CASE_LOGINS,
    *[f"{prefix}{n}" for prefix in ("sam", "Sam0", "kit-") for n in range(16)],
]
_TARGETS = [
    "acme/app",
    "Acme/App",
    "acme/lib",
    "solo/one",
    "noslash",
    "～/x",
    "\U0001f600/x",
]
_REPOS = [*_TARGETS, *[f"farm{n % 3}/r{n}" for n in range(12)], ""]
_EVENT_TYPES = ["WatchEvent"] * 4 + [
    "ForkEvent",
    "PushEvent",
    "IssuesEvent",
    "GollumEvent",
]
_PAYLOADS = [
    *['{"action":"started"}'] * 3,
    '{ "action" : "a \\"b\\" é" }',
    '{"action":7}',
    '{"action":{"z":1,"a":[true]}}',
    '{"action":null}',
    '{"inner":{"action":"x"}}',
    '{"action":"cut',
    '{"action":"x"} tail',
    '[{"action":"x"}]',
    "{}",
    "null",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    "2023-02-30T10:00:00Z",
    "2023-03-01 10:00:00",
    "2023-03-01T10:00:00.5Z",
    5,
    None,
]
_MALFORMED_DOCUMENTS = [None, "", " \t\n", "null", "7", "<html>", "{'id':'1'}"]
_TEXTS = [None] * 12 + [
    "",
    " ",
    "Loves  CODE\n",
    " loves\tcode",
    "loves code",
    "LOVES É",
]
_CRAWL_TIME = datetime(2024, 3, 10, 1, 55)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    events = _generate_events(rng)
    signup_times = {
        login: _random_timestamp(rng).replace(microsecond=0) for login in _LOGINS
    }
    star_records = _generate_star_records(rng, signup_times)
    return {
        "archive_events": events,
        "archive_lines": _generate_archive_lines(rng, events),
        "targets": [
            {"target_repo": repo, "drill_down": repo != "acme/lib"}
            for repo in [*_TARGETS, "lone/star", "never/seen"]
        ],
        "scan_requests": _generate_requests(rng),
        "rule_sets": [
            dict(zip(INPUT_TABLES["rule_sets"].names, values, strict=True))
            for values in [
                ("standard", 4.0, 3.0, 0.5, 2, 0.5, 2.0, 1, 1, 1, 2),
                ("it's loose", 2.5, 2.0, 0.25, 1, 0.0, 3.5, 2, 2, 1, 9),
                ("unreachable", 1e30, 9.0, 1.0, 0, 1.0, 0.0, 1, 2, 2, 3),
            ]
        ],
        "star_records": star_records,
        "star_pages": _pages(rng, star_records),
        "user_profiles": [
            _generate_profile(rng, *signup)
            for signup in list(signup_times.items())[:-4]
        ],
        "profile_lookups": _generate_lookups(rng, signup_times),
        "reviewed_accounts": [
            {
                "login": login,
                "is_fake": rng.random() < 0.3,
                "reviewed_at": datetime(2024, 3, 1)
                - rng.choice([0, 1, 1]) * _MICROSECOND,
            }
            for login in [*_LOGINS[::2], "ring0-0", "ring0-1", "ring1-0", "nobody"]
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    jitter = rng.choice([-1, 0, 0, 0, 1]) * _MICROSECOND
    return (
        rng.choice(_BASE_TIMES)
        + rng.choice(_SHORT_OFFSETS)
        + rng.choice(_LONG_OFFSETS)
        + jitter
    )


def _generate_events(rng: Random) -> list[dict]:
    pick = rng.choice
    rows = [event("loner", "lone/star")]
    for login in [*_LOGINS, None]:
        start, repos = _random_timestamp(rng), [
            pick(_TARGETS),
            *rng.sample([*_REPOS, None], 3),
        ]
        rows.append(event(login, repos[0], at=start))
        for _ in range(pick([0, 0, 1, 1, 2, 4, 12])):
            created_at = (
                start
                + pick([pick(_SHORT_OFFSETS), pick(_LONG_OFFSETS)])
                + pick([-1, 0, 0, 1]) * _MICROSECOND
            )
            rows.append(
                event(login, pick([repos[0], *repos]), pick(_EVENT_TYPES), created_at)
            )
    for ring in range(4):
        start, repos = pick(_BASE_TIMES), rng.sample(_TARGETS, 2) + rng.sample(
            _REPOS[7:], 4
        )
        rows += [
            event(f"ring{ring}-{member}", repo, at=start + pick(_SHORT_OFFSETS[:7]))
            for member in range(7)
            for repo in repos
            if rng.random() < 0.93
        ]
    # Share enough repositories for a highly active account to be a suspected cluster member.
    for login, repo_count in [
        ("wide", 104),
        ("wider", 104),
        ("at-limit", 199),
        ("over-limit", 200),
    ]:
        rows.append(event(login, "solo/one"))
        rows += [event(login, f"wide/r{n}", "PushEvent") for n in range(repo_count)]
    rows += [
        event("collector", repo) for repo in _REPOS + [f"misc/r{n}" for n in range(200)]
    ]
    for i in range(9):
        reactivated_at = _random_timestamp(rng)
        last_active_at = (
            reactivated_at - timedelta(days=180) + (i % 3 - 1) * _MICROSECOND
        )
        rows += [
            event(f"sleeper{i}", None, "PushEvent", last_active_at),
            event(f"sleeper{i}", pick(_TARGETS), at=reactivated_at),
            event(
                f"sleeper{i}",
                pick(_REPOS),
                pick(_EVENT_TYPES),
                reactivated_at + pick(_SHORT_OFFSETS + _LONG_OFFSETS),
            ),
        ]
    for i, row in enumerate(rows):
        row["id"] = str(i)
        if not row["repo"]["name"] or not row["repo"]["name"].startswith(
            ("wide", "solo", "lone")
        ):
            _inject_event_noise(rng, row)
    duplicates = [
        row | {"day": row["day"] + pick(_LONG_OFFSETS[:4])}
        for row in rng.sample(rows, 40)
    ]
    return rows + duplicates


def _inject_event_noise(rng: Random, row: dict) -> None:
    """Add IDs that collide across names, a payload and an occasional defect to an event in place."""
    login = row["actor"]["login"]
    repo = row["repo"]["name"]
    row["actor"]["id"] = _LOGINS.index(login) % 45 if login in _LOGINS else None
    row["actor"]["avatar_url"] = rng.choice([None, "a.png", "b.png"])
    row["repo"]["id"] = _REPOS.index(repo) % 17 if repo in _REPOS else None
    row["payload"] = rng.choice(_PAYLOADS)
    defects = [
        {"actor": None},
        {"repo": None},
        {"actor": row["actor"] | {"login": None}},
        {"repo": row["repo"] | {"name": None}},
        {"org": None},
        {"org": {"login": None}},
        {"org": {"login": "no org"}},
        {"day": row["day"] + timedelta(days=rng.choice([-1, 1, 40]))},
    ]
    if rng.random() < 0.12:
        row.update(rng.choice(defects))


def _maybe_corrupt_json(
    rng: Random, document: object, corruption_rate: float
) -> str | None:
    text = as_json(document, ensure_ascii=rng.random() < 0.5)
    if rng.random() >= corruption_rate:
        return text
    return rng.choice(
        [*_MALFORMED_DOCUMENTS, text[:-1], text * 2, f"[{text}]", f" {text}\n"]
    )


def _generate_archive_lines(rng: Random, events: list[dict]) -> list[dict]:
    pick = rng.choice
    lines = []
    for line_id in rng.sample(range(1000), 160):
        row = pick(events[:200])
        document = row | {
            "payload": pick([{"z": 1.5, "action": "é"}, {"action": 3}, "text", [1]])
        }
        document |= pick(
            [
                *[{}] * 4,
                *[{"id": f"new{line_id % 20}", "actor": {"login": pick(_LOGINS)}}] * 3,
                {"repo": {"name": pick(_REPOS)}, "type": pick(_EVENT_TYPES)},
                {"id": pick(["", 12, None])},
                {"type": pick(["", True, None])},
                {"created_at": pick(_INVALID_TIMESTAMPS)},
                {"actor": pick(["name", [], {"login": 5}]), "org": 1, "payload": None},
            ]
        )
        file_names = [f"{row['day']}-3.json.gz"] * 4 + [
            "2023-02-30-1.json.gz",
            "2024-01-02",
            "x.tmp",
        ]
        line = _maybe_corrupt_json(rng, document, 0.15)
        lines.append({"line_id": line_id, "file_name": pick(file_names), "line": line})
    return lines


def _generate_requests(rng: Random) -> list[dict]:
    repo_names = [
        *_TARGETS[:4] * 3,
        "farm0/r3",
        "a/b",
        "a/b\n",
        " acme/app",
        "a/b/c",
        "é/x",
        "/",
        None,
    ]
    date_bounds = [
        *[None, "230312", "221231", "231105"] * 4,
        "230230",
        "",
        "2301011",
        "230101\n",
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": _CRAWL_TIME,
            "target_repo": rng.choice(repo_names),
            "start_yymmdd": rng.choice(date_bounds),
            "end_yymmdd": rng.choice(date_bounds),
        }
        for request_id in range(60)
    ]


def _generate_profile(rng: Random, login: str, created_at: datetime) -> dict:
    pick = rng.choice
    return profile(
        login,
        created_at,
        updated_at=created_at + pick([*_SHORT_OFFSETS, timedelta(days=1)]),
        bio=pick(_TEXTS),
        blog=pick(_TEXTS[:14]),
        email=pick(_TEXTS[:13]),
        name=pick(_TEXTS),
        followers=pick([0, 0, 0, 1, 1, 2, 4]),
        following=pick([0, 0, 0, 1, 1, 1, 2]),
        public_gists=pick([0] * 9 + [1]),
        public_repos=pick([0, 0, 0, 4, 4, 4, 5]),
        hireable=pick([None] * 9 + [False, True]),
    )


def _generate_star_records(
    rng: Random, signup_times: dict[str, datetime]
) -> list[dict]:
    pick = rng.choice
    records = [
        make_star_record("acme/app", None),
        make_star_record("acme/app", None) | {"user": None},
    ]
    for login in rng.choices(_LOGINS, k=300):
        starred_at = signup_times[login] + pick([-1, 1, 1, 1]) * pick(
            [pick(_SHORT_OFFSETS), pick(_LONG_OFFSETS)]
        )
        records.append(
            make_star_record(pick([*_TARGETS[:3] * 3, *_REPOS[3:8]]), login, starred_at)
        )
    return records + records[:20]


def _pages(rng: Random, records: list[dict]) -> list[dict]:
    pick = rng.choice
    pages, response_ids = [], count()
    for target in [*_TARGETS, "farm0/r0"]:
        target_records = [
            record for record in records if record["target_repo"] == target
        ]
        invalid_entries = [
            7,
            None,
            {"user": {"login": 1}},
            pick(records) | {"starred_at": pick(_INVALID_TIMESTAMPS)},
        ]
        for _ in range(pick([1, 6, 12])):
            entries = rng.choices(target_records, k=5) + [
                pick(records),
                pick(invalid_entries),
            ]
            page_no = pick([0, 1, 1, 1, 2, 2, 3, 5])
            pages.append(
                {
                    "response_id": next(response_ids),
                    "target_repo": target,
                    "page_no": page_no,
                    "fetched_at": _CRAWL_TIME + pick(_SHORT_OFFSETS[:4]),
                    "status": pick([200] * 9 + [403, 404, 500, 502]),
                    "has_next": pick([page_no < 2, page_no < 2, True, False, None]),
                    "quota_left": pick([None, 0, 17, 4000]),
                    "body": _maybe_corrupt_json(
                        rng, pick([entries] * 6 + [[], {}]), 0.15
                    ),
                }
            )
    return pages


def _generate_lookups(rng: Random, signup_times: dict[str, datetime]) -> list[dict]:
    pick = rng.choice
    versions = {
        login: [_generate_profile(rng, login, created_at) for _ in "ab"]
        for login, created_at in signup_times.items()
    }
    defects = [
        {"followers": pick(["3", 1.5, None])},
        {"public_repos": 2.0},
        {"updated_at": pick(_INVALID_TIMESTAMPS)},
        {"bio": 7, "hireable": "yes", "blog": {}},
    ]
    return [
        {
            "lookup_id": lookup_id,
            "login": login,
            "fetched_at": _CRAWL_TIME + pick(_SHORT_OFFSETS),
            "status": pick([200] * 7 + [401, 403, 403, 404, 404, 500, 503]),
            "body": _maybe_corrupt_json(
                rng, pick(versions[login]) | pick([{}] * 16 + defects), 0.1
            ),
        }
        for lookup_id, login in enumerate(rng.choices(_LOGINS + ["sam1"] * 25, k=200))
    ]
