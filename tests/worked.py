"""Small synthetic inputs with hand-computed results, mostly covering boundary conditions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from hashlib import sha256
from typing import NamedTuple

from starassay.rules import CLUSTER, LOW_ACTIVITY, UNKNOWN
from tests.builders import (
    BASE_TIME,
    as_json,
    event,
    make_archive_lines,
    profile,
    make_star_record,
    make_star_events,
    make_targets,
)


class Case(NamedTuple):
    """A query's input tables and expected ``rows`` after applying ``where`` and ``columns``."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    where: str = "true"
    columns: str = "*"


def at(days: int = 0, seconds: int = 0) -> datetime:
    return BASE_TIME + timedelta(days, seconds)


def on(days: int = 0) -> date:
    return at(days).date()


def make_lookups(*lookups: tuple[str, int, dict | int]) -> list[dict]:
    """Build lookup rows from (login, day offset, profile fields or HTTP error status) tuples."""
    return [
        {"lookup_id": lookup_id, "login": login, "fetched_at": at(day)}
        | (
            {"status": response}
            if isinstance(response, int)
            else {"status": 200, "body": as_json(profile(login, **response))}
        )
        for lookup_id, (login, day, response) in enumerate(lookups)
    ]


def listed(*profiles: dict, **extra_tables: list[dict]) -> dict[str, list[dict]]:
    """Build input tables in which the given accounts star ``t/t`` on the first day."""
    stars = [make_star_record("t/t", row["login"]) for row in profiles]
    return {
        "targets": make_targets("t/t"),
        "star_records": stars,
        "user_profiles": [*profiles],
    } | extra_tables


def archive(*events: dict) -> dict[str, list[dict]]:
    return {"targets": make_targets("t/t"), "archive_events": [*events]}


def make_reviews(reviewed_at: datetime, **labels: bool) -> list[dict]:
    return [
        {"login": login, "is_fake": is_fake, "reviewed_at": reviewed_at}
        for login, is_fake in labels.items()
    ]


def with_actor_id(row: dict, actor_id: int) -> dict:
    return row | {"actor": row["actor"] | {"id": actor_id}}


STAR = "WatchEvent"
FORK = "ForkEvent"
PUSH = "PushEvent"
DEFAULT_THRESHOLDS = {
    "strong_overlap": 4,
    "weak_overlap": 3,
    "weak_share": 0.5,
    "min_spammy": 2,
    "spammy_share": 0.5,
    "max_rate": 2,
    **dict.fromkeys(["low_dates", "low_repos", "low_orgs"], 1),
    "low_actions": 2,
}

# A four-account ring stars two targets and s/x. The first target is also starred by a low-activity
# account and a real account, which forks it exactly 30 days later. The third target is starred by
# two real but mostly inactive accounts.
RING_INPUTS = {
    "targets": make_targets("o/one", "o/two", "p/three", "p/none"),
    "archive_events": [
        *make_star_events("abcd", ["o/one", "o/two", "s/x"]),
        *make_star_events(["low", "real"], ["o/one"], at(2)),
        event("real", "o/one", FORK, at(32)),
        event("real", "real/app", PUSH, at(2, 60), org=None, payload='{"action":"x"}'),
        *make_star_events("ef", ["p/three"]),
        *[event(actor, None, PUSH, at(30, 1)) for actor in "ef"],
    ],
    "star_records": [
        *[
            make_star_record("o/one", login)
            for login in ("a", "real", "ghost", None, "real")
        ],
        make_star_record("o/one", "old", datetime(2022, 12, 31, 23, 59, 59)),
    ],
    "user_profiles": [profile("a"), profile("real", followers=2), profile("old")],
    "reviewed_accounts": make_reviews(
        datetime(2024, 2, 29), a=True, b=False, low=True, real=True, e=False
    ),
    "profile_lookups": make_lookups(
        ("a", 2, 404), ("a", 1, {}), ("b", 1, {}), ("c", 1, 403)
    ),
    "rule_sets": [
        {"rule_set": "standard", **DEFAULT_THRESHOLDS},
        {"rule_set": "strict", **DEFAULT_THRESHOLDS, "max_rate": 1},
    ],
}
TARGET_ONE_FILTER = "target_repo = 'o/one'"
SAMPLED_ACTORS = sorted(
    "cd", key=lambda actor: sha256(f"o/one|{actor}".encode()).digest()
)

_ACTIVITY_CASES = {
    "actor_activity": Case(
        RING_INPUTS,
        [
            (
                *("o/one", "real", [FORK, f'{PUSH}"x"', STAR], at(2), at(32), at(2)),
                *(
                    [on(2), on(32)],
                    3,
                    [],
                    ["o/one", "real/app"],
                    ["no org", "o"],
                    3,
                    2,
                    2,
                    2,
                    1.5,
                ),
            ),
            (
                *("p/three", "e", [PUSH, STAR], at(), at(30, 1), at(), [on(), on(30)]),
                *(2, [], ["p/three"], ["no org", "p"], 2, 2, 1, 2, 2.0),
            ),
        ],
        "actor IN ('real', 'e')",
    ),
    "actor_pairs": Case(
        RING_INPUTS,
        [
            (
                "o/one",
                "a",
                "real",
                [STAR],
                [],
                ["o/one"],
                ["o"],
                1,
                0,
                1,
                1,
                1.0,
                0.0,
                1 / 3,
                0.5,
            ),
            (
                "o/one",
                "real",
                "a",
                [STAR],
                [],
                ["o/one"],
                ["o"],
                1,
                0,
                1,
                1,
                1 / 3,
                0.0,
                0.5,
                0.5,
            ),
        ],
        "actor IN ('a', 'real') AND actor2 IN ('a', 'real')",
    ),
    "suspicious_overlap": Case(
        RING_INPUTS,
        [
            ("o/one", "a", 3, ["o/one", "o/two", "s/x"], 3, 1.0),
            ("o/one", "real", 2, ["o/one"], 1, 0.5),
            ("p/three", "e", 1, [], 0, 0.0),
        ],
        "actor IN ('a', 'real', 'e') AND target_repo <> 'o/two'",
    ),
    "repo_activity": Case(
        RING_INPUTS,
        [
            (
                *(
                    "o/one",
                    "o/one",
                    [FORK, STAR],
                    at(),
                    at(32),
                    at(),
                    [on(), on(2), on(32)],
                ),
                *(7, ["o"], 2, 3, 6, 1, 7 / 6),
            ),
            (
                "o/one",
                "s/x",
                [STAR],
                at(),
                at(),
                None,
                [on()],
                4,
                ["s"],
                1,
                1,
                4,
                1,
                1.0,
            ),
        ],
        f"{TARGET_ONE_FILTER} AND repo IN ('o/one', 's/x')",
    ),
    "repo_pairs": Case(
        RING_INPUTS,
        [
            (
                "o/one",
                *pair,
                [STAR],
                [on()],
                [*"abcd"],
                [],
                1,
                1,
                4,
                0,
                *overlap_ratios,
                0.0,
            )
            for pair, overlap_ratios in [
                (("o/one", "s/x"), (0.5, 1 / 3, 4 / 6)),
                (("s/x", "o/one"), [1.0] * 3),
            ]
        ],
        f"{TARGET_ONE_FILTER} AND 'o/two' NOT IN (repo, repo2)",
    ),
    "repo_clusters": Case(
        RING_INPUTS,
        [
            ("o/one", 2, 4.0, 4 / 6, 0.5, ["o"]),
            ("o/two", 2, 4.0, 1.0, 0.5, ["o"]),
            ("s/x", 2, 4.0, 1.0, 0.0, []),
        ],
        TARGET_ONE_FILTER,
        "repo n_partners n_actor_overlap p_actor_overlap n_org_overlap org_overlap",
    ),
    "stage_metrics": Case(
        RING_INPUTS,
        [
            *[
                ("stargazers", 6),
                ("enriched", 4),
                ("real", 3),
                ("cohort", 6),
                ("actions", 16),
            ],
            *[
                ("hyperactive", 0),
                ("repo_pairs", 6),
                ("repo_clusters", 3),
                ("suspicious_repos", 3),
            ],
        ],
        TARGET_ONE_FILTER,
        "stage row_count",
    ),
    "score_by_rule_set": Case(
        RING_INPUTS,
        [
            ("standard", "o/one", 6, 5, 4, 1, 1, 500 / 6),
            ("strict", "o/one", 6, 1, 0, 1, 5, 100 / 6),
        ],
        TARGET_ONE_FILTER,
    ),
    "rename_aware_scores": Case(
        archive(
            with_actor_id(event("ann", "t/t"), 1),
            with_actor_id(event("Ann", "t/t", at=at(1)), 1),
        ),
        [("t/t", 1, 0, 0, 0, 1, 0.0, 2, 2)],
    ),
    "run_all_detectors": Case(
        RING_INPUTS,
        [
            ("o/one", 500 / 6, 25.0, 7, 1, 5, 500 / 7),
            ("o/two", 100.0, None, 4, 0, 4, 100.0),
            ("p/three", 0.0, None, 2, 0, 0, 0.0),
            ("p/none", None, None, 0, 0, 0, None),
        ],
    ),
}

_SUSPECT_CASES = {
    "activity_star_history": Case(
        RING_INPUTS,
        [
            ("o/one", on(0), 4, 4, 4, 0, 100.0),
            ("o/one", on(1), 0, 0, 4, 0, 100.0),
            ("o/one", on(2), 2, 1, 6, 1, 500 / 6),
        ],
        TARGET_ONE_FILTER,
    ),
    "adjusted_star_ranking": Case(
        RING_INPUTS,
        [
            ("o/one", 6, 1, 1, 2, 1),
            ("o/two", 4, 0, 2, 3, 1),
            ("p/three", 2, 2, 3, 1, -2),
            ("p/none", 0, 0, 4, 3, -1),
        ],
    ),
    "owner_score_rollup": Case(
        RING_INPUTS,
        [
            ("owner_month", "o", "2023-03", 2, 10, 9, 5, 90.0),
            ("owner", "o", "*", 2, 10, 9, 5, 90.0),
            ("all", "*", "*", 3, 12, 9, 5, 75.0),
        ],
        "owner <> 'p'",
    ),
    "repeat_offenders": Case(
        RING_INPUTS, [(a, 2, 2, ["o/one", "o/two"], at(), at()) for a in "abcd"]
    ),
    "candidate_targets": Case(RING_INPUTS, [("s/x", 4, 4, 100.0)]),
    "shared_suspect_targets": Case(RING_INPUTS, [("o/one", "o/two", 4, 4, 0.8)]),
    "post_star_engagement": Case(
        RING_INPUTS,
        [("o/one", UNKNOWN, 1, 1, 0, 1, 0), ("p/three", UNKNOWN, 2, 0, 0, 0, 2)],
        f"fake_acct = '{UNKNOWN}'",
    ),
    "detector_agreement": Case(
        RING_INPUTS,
        [
            ("o/one", CLUSTER, "flagged", 1, 1 / 7),
            ("o/one", CLUSTER, "absent", 3, 3 / 7),
            ("o/one", LOW_ACTIVITY, "absent", 1, 1 / 7),
            ("o/one", UNKNOWN, "clear", 1, 1 / 7),
            ("o/one", "absent", "clear", 1, 1 / 7),
        ],
        TARGET_ONE_FILTER,
    ),
    "detector_accuracy": Case(
        RING_INPUTS,
        [
            ("cluster", 1, 1, 2, 1, 0.5, 1 / 3),
            ("low_activity", 1, 0, 2, 2, 1.0, 1 / 3),
            ("activity", 2, 1, 1, 1, 2 / 3, 2 / 3),
            ("profile", 1, 0, 1, 0, 1.0, 0.5),
            ("combined", 2, 1, 1, 1, 2 / 3, 2 / 3),
        ],
    ),
    "deletion_rate_by_label": Case(
        RING_INPUTS,
        [
            ("o/one", CLUSTER, 4, 1, 1, 2, 0.5),
            ("o/one", LOW_ACTIVITY, 1, 0, 0, 1, None),
            ("o/one", UNKNOWN, 1, 0, 0, 1, None),
        ],
        TARGET_ONE_FILTER,
    ),
    "review_sample": Case(
        RING_INPUTS,
        [
            ("o/one", actor, CLUSTER, rank, 2, 1.0)
            for rank, actor in enumerate(SAMPLED_ACTORS, 1)
        ],
        TARGET_ONE_FILTER,
    ),
    "reconcile_star_sources": Case(
        RING_INPUTS,
        [("o/one", 1, 1, 4, 1, 2 / 3), ("o/two", 0, 0, 4, 0, None)],
        "startswith(target_repo, 'o/')",
    ),
}

_PROFILE_CASES = {
    "real_stargazers": Case(
        RING_INPUTS, [("old",), ("real",), ("real",)], columns="username"
    ),
    "stage_previews": Case(
        RING_INPUTS,
        [*enumerate(["old", "a", "ghost", "real", "real"], 1)],
        "stage = 'stargazers'",
        "position username",
    ),
    "tune_profile_thresholds": Case(
        RING_INPUTS, [(3, 1, 1, 1.0, 0.0, True)], "is_best"
    ),
    "profile_rule_breakdown": Case(
        listed(
            profile("a", blog=""),
            profile("b", bio=""),
            profile("c", bio="", hireable=False),
        ),
        [
            ("t/t", "blog", 3, 3, 0),
            ("t/t", "bio", 3, 1, 1),
            ("t/t", "hireable", 3, 2, 0),
        ],
        "condition IN ('blog', 'bio', 'hireable')",
    ),
    "profile_flag_drift": Case(
        listed(
            *(profile("a"), profile("b", bio="hi"), profile("c")),
            profile_lookups=make_lookups(
                ("a", 5, {"followers": 2}), ("b", 6, {}), ("c", 7, {"followers": 1})
            ),
        ),
        [("t/t", "a", on(), at(5), 1, 0), ("t/t", "b", on(), at(6), 0, 1)],
    ),
    "profile_version_history": Case(
        {
            "profile_lookups": make_lookups(
                *[
                    ("a", *lookup)
                    for lookup in enumerate([{}, 502, {}, {"bio": ""}, 404, {}])
                ]
            )
        },
        [
            (1, at(0), at(3), False, None),
            (2, at(3), at(4), False, ""),
            (3, at(4), at(5), True, None),
            (4, at(5), None, False, None),
        ],
        columns="version valid_from valid_to is_deleted bio",
    ),
    "upsert_user_profiles": Case(
        listed(
            *[profile(login, bio="old") for login in "abc"],
            profile_lookups=make_lookups(
                ("a", 1, {}), ("b", 2, 404), ("b", 1, {}), ("c", 1, 403), ("d", 3, {})
            ),
        ),
        [
            ("a", "replaced", at(1), None),
            ("c", "snapshot", None, "old"),
            ("d", "inserted", at(3), None),
        ],
        columns="login origin fetched_at bio",
    ),
    "signup_waves": Case(
        listed(*map(profile, "abcde"), *[profile(login, at(-1)) for login in "wxyz"]),
        [("t/t", on(), 5, 5 / 9, 5, at(), at())],
    ),
    "login_families": Case(
        listed(
            *map(profile, "fan1 Fan1 fan007 fan22 fan bot1 bot2 bot3 1 2 3 4".split())
        ),
        [("t/t", "fan", 4, "Fan1", at(), at())],
    ),
    "copied_bios": Case(
        listed(
            *[
                profile(f"u{n}", at(-n), bio=bio)
                for n, bio in enumerate(
                    ["I code", " i\t\nCODE ", "i code", "É", "É", "é", " ", " ", ""]
                )
            ]
        ),
        [("t/t", "i code", 3, at(-2), at())],
    ),
    "account_age_at_star": Case(
        listed(
            *[
                profile(f"u{age}", at(-age))
                for age in (-3, 1, 2, 3, 29, 30, 31, 32, 33, 400)
            ]
        ),
        [("t/t", 10, 1, 5, 0, 29, 33)],
    ),
}

_ARCHIVE_CASES = {
    "merge_delivered_events": Case(
        archive(
            event("a", None, event_id="x"),
            event("a", None, day=on(1), event_id="x"),
            event("b", None),
        )
        | {
            "archive_lines": make_archive_lines(
                [event("a", "t/t", day=on(2), event_id="x"), event("c", "t/t")]
            )
        },
        [
            (on(0), 2, 1, 0, 1, 2, 1),
            (on(1), 1, 1, 0, 0, 0, 0),
            (on(2), 0, 0, 1, 0, 1, 0),
        ],
    ),
    "audit_archive_shards": Case(
        archive(
            *[event("a", "t/t", day=day, event_id="x") for day in (on(), on(), on(2))],
            event(None, None, at=at(0, 3600), payload="[]"),
        ),
        [
            (on(0), 3, 1, 0, 0, 1, 1, 1, 2),
            (on(1), *[0] * 8),
            (on(2), 1, 0, 1, 1, 0, 0, 0, 0),
        ],
    ),
    "identity_renames": Case(
        archive(
            *[
                with_actor_id(event(login, "t/t", at=at(day)), 1)
                for login, day in [("Ann", 0), ("Ann", 1), ("ann", 1)]
            ],
            with_actor_id(event("bob", "t/t"), 2),
        ),
        [
            ("actor", 1, "Ann", at(), at(1), 2, "ann"),
            ("actor", 1, "ann", at(1), at(1), 1, "ann"),
        ],
    ),
}

_NETWORK_CASES = {
    "star_bursts": Case(
        archive(
            *make_star_events(map(str, range(28)), ["x/x", "y/y"]),
            *make_star_events("abcde", ["x/x"], at(28)),
            *make_star_events("abcde", ["y/y"], at(29)),
            *make_star_events("fghijk", ["y/y"], at(30)),
        ),
        [
            ("x/x", on(), on(), 28, 28, 0.0),
            ("y/y", on(), on(), 28, 28, 0.0),
            ("y/y", on(29), on(30), 11, 6, 0.0),
        ],
    ),
    "dormant_account_stars": Case(
        archive(
            *make_star_events("abc", ["t/t"]),
            event("a", None, PUSH, at(-180)),
            event("b", None, PUSH, at(-180, 1)),
        ),
        [("t/t", "a", at(), at(-180), 180, None)],
    ),
    "lockstep_rings": Case(
        archive(
            *[
                star
                for actor, delay in zip("abcd", (0, 600, 1200, 1801), strict=True)
                for star in make_star_events(actor, "xyz", at(0, delay))
            ]
        ),
        [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)],
    ),
    "identical_footprints": Case(
        archive(
            *make_star_events("abcd", "xyz"),
            event("d", "w"),
            *make_star_events("efg", "xy"),
            *make_star_events("hi", "uvw"),
        ),
        [(actor, "a", 3, [*"xyz"]) for actor in "abc"],
    ),
    "suspicious_repo_groups": Case(
        archive(
            *make_star_events("abcd", ["t/t", "s/a", "s/b"]),
            *make_star_events("defg", ["t/t", "s/c"]),
        ),
        [("t/t", "s/a", "s/a", 2), ("t/t", "s/b", "s/a", 2), ("t/t", "s/c", "s/c", 1)],
    ),
}

_STREAM_CASES = {
    "stream_archive_ingest": Case(
        {
            "archive_lines": make_archive_lines(
                event("a", "t/t", at=at(0, delay), event_id="x") for delay in (0, 1, 0)
            )
        },
        [(on(), STAR, 2, at(), at(0, 1))],
    ),
    "stream_profile_state": Case(
        RING_INPUTS,
        [
            ("a", 0, at(2), True, *[None] * 5),
            ("b", 2, at(1), False, at(), 0, 0, None, None),
        ],
    ),
    "stream_activity_scores": Case(
        RING_INPUTS,
        [("o/one", 6, 5, 4, 1, 1, 500 / 6), ("p/none", 0, 0, 0, 0, 0, None)],
        "endswith(target_repo, 'one')",
    ),
    "stream_star_history": Case(
        RING_INPUTS,
        [("o/one", on(), 3, 1, 2, 2), ("o/one", date(2022, 12, 31), 1, 0, 1, 0)],
    ),
    "stream_burst_alerts": Case(
        archive(
            *make_star_events("abcdd", "xy"),
            event("e", "x", at=at(0, 3599)),
            event("e", "y", at=at(0, 3600)),
        ),
        [("x", at(), at(0, 3600), 5)],
    ),
    "stream_star_then_fork": Case(
        archive(
            *make_star_events("aa", "x"),
            *[event("a", "x", FORK, at(0, delay)) for delay in (-1, 0, 600, 601)],
        ),
        [("a", "x", at(), at(), 0), ("a", "x", at(), at(0, 600), 600)],
    ),
}

# Through September, "b", "d" and "low" have starred only the target, while "a" and "c" have also
# starred s/x. In October, "b" and "d" star s/x to complete the ring, "low" pushes to its own
# repository and "new" stars the target.
_OCTOBER_DAY_OFFSET = 214
_INCREMENTAL_INPUTS = archive(
    *make_star_events(["a", "b", "c", "d", "low"], ["t/t"]),
    *make_star_events("ac", ["s/x"], at(_OCTOBER_DAY_OFFSET - 1)),
    *make_star_events("bd", ["s/x"], at(_OCTOBER_DAY_OFFSET)),
    *[event("c", "s/x", PUSH, at(_OCTOBER_DAY_OFFSET + n)) for n in (1, 2)],
    event("low", "low/app", PUSH, at(_OCTOBER_DAY_OFFSET)),
    event("new", "t/t", STAR, at(_OCTOBER_DAY_OFFSET)),
)
# A ring with numbered logins stars three repositories at once. Three members share a bio, and all
# four signed up on the same day as "empty". "sleeper" was inactive for exactly 180 days.
# "late" is inactive until the following year and has no row in star_records.
_NUMBERED_LOGINS = ["ring1", "Ring2", "ring3", "ring44"]
_ALL_SIGNALS_INPUTS = listed(
    *[
        profile(login, bio=bio)
        for login, bio in zip(_NUMBERED_LOGINS, ["a b", "A  b ", "a\tB", "c"])
    ],
    profile("empty"),
    archive_events=[
        *make_star_events(_NUMBERED_LOGINS, ["t/t", "s/x", "s/y"]),
        *make_star_events(["empty", "sleeper", "tool[bot]"], ["t/t"]),
        event("sleeper", "old/app", PUSH, at(-180)),
        event("sleeper", "old/app", PUSH, at(1)),
        event("late", "old/app", PUSH),
        event("late", "t/t", STAR, at(320)),
    ],
    targets=make_targets("t/t", "t/other", "t/none"),
    reviewed_accounts=make_reviews(at(400), ring1=True, empty=False, stranger=True),
)
_ALL_SIGNALS_INPUTS["star_records"] += [
    *[
        make_star_record("t/t", login)
        for login in ("tool[bot]", "ghost", None, "empty")
    ],
    make_star_record("t/other", "ring1"),
    make_star_record("not/watched", "ring1"),
]
_RING_SIGNALS = ["lockstep", "login_family", "same_footprint", "signup_wave"]
_RING_SIGNALS_WITH_BIO = ["activity_cluster", "copied_bio", *_RING_SIGNALS]

_STORED_RESULT_CASES = {
    "investigate_suspicious_repos": Case(
        archive(
            *make_star_events("abcde", ["t/t"]),
            *make_star_events("abc", ["s/x"], at(1)),
            event("a", "s/x", STAR, at(3)),
            event("a", "s/x", FORK, at(-1)),
            event("d", "s/x", FORK, at(2)),
            event("e", "e/own", PUSH),
        ),
        [
            ("t/t", "t/t", "a", 1, True, UNKNOWN, at(), at(), at(), at()),
            *[
                ("t/t", "t/t", actor, 1, True, CLUSTER, at(), at(), at(), at())
                for actor in "bcd"
            ],
            ("t/t", "t/t", "e", 1, False, UNKNOWN, at(), at(), at(), at()),
            ("t/t", "s/x", "a", 3, True, UNKNOWN, at(), at(-1), at(3), at(1)),
            *[
                ("t/t", "s/x", actor, 1, True, CLUSTER, at(), at(1), at(1), at(1))
                for actor in "bc"
            ],
            ("t/t", "s/x", "d", 1, True, CLUSTER, at(), at(2), at(2), None),
        ],
    ),
    "publish_label_changes": Case(
        _INCREMENTAL_INPUTS,
        [
            ("t/t", "a", UNKNOWN, CLUSTER, "flagged", 2, 2, True),
            *[
                ("t/t", actor, LOW_ACTIVITY, CLUSTER, "relabelled", 1, 2, False)
                for actor in "bd"
            ],
            ("t/t", "low", LOW_ACTIVITY, UNKNOWN, "cleared", 1, 2, False),
            ("t/t", "new", None, LOW_ACTIVITY, "flagged", None, 1, False),
        ],
    ),
    "stargazer_signal_report": Case(
        _ALL_SIGNALS_INPUTS,
        [
            ("t/t", "ring1", _RING_SIGNALS_WITH_BIO, 6, False, True),
            *[
                ("t/t", login, _RING_SIGNALS_WITH_BIO, 6, False, None)
                for login in ("Ring2", "ring3")
            ],
            ("t/t", "ring44", ["activity_cluster", *_RING_SIGNALS], 5, False, None),
            (
                "t/t",
                "empty",
                ["low_activity", "profile", "signup_wave"],
                3,
                False,
                False,
            ),
            ("t/t", "sleeper", ["dormant"], 1, True, None),
            *[("t/t", login, [], 0, False, None) for login in ("tool[bot]", "ghost")],
            ("t/other", "ring1", ["lockstep", "same_footprint"], 2, True, True),
        ],
    ),
}

CASES = (
    _ACTIVITY_CASES
    | _STORED_RESULT_CASES
    | _SUSPECT_CASES
    | _PROFILE_CASES
    | _ARCHIVE_CASES
    | _NETWORK_CASES
    | _STREAM_CASES
)
