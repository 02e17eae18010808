"""Boundary tests for each activity detector threshold, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pytest

from starassay import (
    ActivityRules,
    DayRange,
    Inputs,
    detect_from_activity,
    label_from_activity,
)
from starassay.operators.actors import actor_pairs
from starassay.operators.cohorts import normalize_actions, starring_actors
from starassay.operators.labels import SCORE_COUNTS
from starassay.operators.repos import repo_members
from starassay.rules import CLUSTER, LOW_ACTIVITY, UNKNOWN
from starassay.toolkit.skew import salted_join
from tests.builders import (
    BASE_TIME,
    event,
    make_events_df,
    make_df,
    make_star_events,
    make_targets,
)
from tests.compare import assert_same_rows, rows_of

TARGET = "t/t"


def ring(size: int) -> list[dict]:
    return make_star_events(
        [f"r{n}" for n in range(1, size + 1)], [TARGET, "s/a", "s/b"]
    )


def make_push_events(actor: str, count: int) -> list[dict]:
    return [event(actor, f"x/{n}", "PushEvent") for n in range(count)]


BACKGROUND_EVENTS = [
    *make_star_events(["l1", "l2", "l3", "h1", "ci[bot]"], [TARGET]),
    event("l2", TARGET, "ForkEvent"),
    event("l3", TARGET, "ForkEvent"),
    event("l3", TARGET, "IssuesEvent"),
    event("l4", TARGET, at=datetime(2023, 3, 1, 23, 59, 59)),
    event("l4", TARGET, "ForkEvent", datetime(2023, 3, 2)),
    *[event("h1", "h1/app", "PushEvent", org=None)] * 3,
    event("other", "s/a"),
    event("other", TARGET, "ForkEvent"),
    event("late", TARGET, at=datetime(2024, 1, 1)),
]
BASE_EVENTS = ring(4) + BACKGROUND_EVENTS
WIDE_RING = [
    *ring(3),
    *[push for n in range(1, 4) for push in make_push_events(f"r{n}", 99)],
]

# Each case holds the input events, the expected suspicious repositories (excluding x/*) and the
# expected score as (total, fake, cluster, low activity, real).
CASES = {
    "mean_of_exactly_four": (BASE_EVENTS, "s/a s/b t/t", (9, 6, 4, 2, 3)),
    "mean_of_three_needs_the_share": (
        ring(3) + BACKGROUND_EVENTS,
        "s/a s/b",
        (8, 5, 3, 2, 3),
    ),
    "partners_but_nothing_suspicious": (
        ring(2) + BACKGROUND_EVENTS,
        "",
        (7, 2, 0, 2, 5),
    ),
    "weak_partner_dilutes": (
        BASE_EVENTS + make_star_events(["r1", "r2"], ["s/c"]),
        "s/a s/b",
        (9, 4, 2, 2, 5),
    ),
    "two_actions_per_repo": (
        BASE_EVENTS + [event("r1", "s/a")] * 3,
        "s/a s/b t/t",
        (9, 5, 3, 2, 4),
    ),
    "at_the_repo_limit": (
        BASE_EVENTS + make_push_events("r4", 197),
        "s/a s/b t/t",
        (9, 5, 3, 2, 4),
    ),
    "over_the_repo_limit": (
        BASE_EVENTS + make_push_events("r4", 198),
        "s/a s/b",
        (9, 5, 3, 2, 4),
    ),
    "no_partners": (BACKGROUND_EVENTS, "", (5, 2, 0, 2, 3)),
    "lone_member": (make_star_events(["l1"], [TARGET]), "", (1, 1, 0, 1, 0)),
    "empty_cohort": ([], "", (0, 0, 0, 0, 0)),
    "mean_of_exactly_half": (
        make_star_events("abcdef", [TARGET])
        + make_star_events("abc", ["s/a"])
        + make_star_events("cdef", ["s/b"])
        + make_star_events("ad", ["s/c"]),
        "s/a s/b t/t",
        (6, 6, 6, 0, 0),
    ),
    "hyperactive_just_over_half": (
        WIDE_RING
        + make_star_events(["big"], [TARGET, "s/a"])
        + make_push_events("big", 199),
        "s/a s/b t/t",
        (4, 4, 4, 0, 0),
    ),
    "hyperactive_at_half": (
        WIDE_RING
        + make_star_events(["big"], [TARGET, "s/a"])
        + make_push_events("big", 200),
        "s/a s/b t/t",
        (4, 3, 3, 0, 1),
    ),
}


@pytest.fixture(scope="module")
def all_cases(spark) -> dict[str, list[dict]]:
    """Return the result tables of one run over all cases, isolated by actor and repo prefixes."""
    events = [
        row
        | {"actor": {"login": f"{case}:{row['actor']['login']}"}}
        | {"repo": {"name": f"{case}:{row['repo']['name']}"}}
        for case, (rows, _, _) in CASES.items()
        for row in rows
    ]
    targets = make_df(
        spark, make_targets(*[f"{case}:{TARGET}" for case in CASES]), "targets"
    )
    events_in_range = make_events_df(spark, events).where(DayRange().holds())
    result = detect_from_activity(events_in_range, targets, store_steps=True)
    tables = ("scores", "suspicious_repos", "actor_labels", "actors", "repo_labels")
    return {name: rows_of(getattr(result, name)) for name in tables}


@pytest.fixture(scope="module")
def base(spark):
    events = make_events_df(spark, BASE_EVENTS).where(DayRange().holds())
    return detect_from_activity(events, make_df(spark, make_targets(TARGET), "targets"))


@pytest.mark.parametrize("case", CASES)
def test_suspicious_repos_and_score(all_cases, case):
    _, expected_repos, expected_counts = CASES[case]
    case_tables = {
        name: [row for row in rows if row["target_repo"] == f"{case}:{TARGET}"]
        for name, rows in all_cases.items()
    }
    actual_repos = {
        row["repo"].partition(":")[2] for row in case_tables["suspicious_repos"]
    }
    assert {repo for repo in actual_repos if not repo.startswith("x/")} == set(
        expected_repos.split()
    )
    (score,) = case_tables["scores"]
    assert tuple(score[name] for name in SCORE_COUNTS) == expected_counts
    assert score["p_fake"] == (
        100 * expected_counts[1] / expected_counts[0] if expected_counts[0] else None
    )


def test_evidence_tables_match_actor_labels_and_suspicious_repos(all_cases):
    def get_labels(table: str) -> dict[str, str]:
        return {row["actor"]: row["fake_acct"] for row in all_cases[table]}

    assert get_labels("actors") == get_labels("actor_labels")
    cluster_repos = {
        row["repo"] for row in all_cases["repo_labels"] if row["fake_acct"] == CLUSTER
    }
    assert cluster_repos == {row["repo"] for row in all_cases["suspicious_repos"]}


def test_each_account_gets_the_first_matching_label(base):
    assert {row.actor: row.fake_acct for row in base.actor_labels.collect()} == {
        **dict.fromkeys(["r1", "r2", "r3", "r4"], CLUSTER),
        **dict.fromkeys(["l1", "l2"], LOW_ACTIVITY),
        **dict.fromkeys(["l3", "l4", "h1"], UNKNOWN),
    }


def test_base_case_evidence_tables(base):
    assert base.actions.count() == 24
    assert base.repo_pairs.count() == 6
    overlap_ratios = {
        row.repo: row.p_actor_overlap for row in base.repo_labels.collect()
    }
    assert overlap_ratios == {TARGET: 4 / 9, "s/a": 1, "s/b": 1}
    assert base.actor_similarity.where("actor = 'r1'").first().n_repo_overlap == 1.75


def test_salting_does_not_change_actor_pairs(base):
    with patch(
        "starassay.operators.actors.salted_join", partial(salted_join, strip_rows=2)
    ):
        salted_pairs = rows_of(actor_pairs(base.actor_activity))
    assert len(salted_pairs) == 9 * 8
    assert_same_rows(salted_pairs, actor_pairs(base.actor_activity))


def test_higher_min_shared_excludes_low_overlap_repo(spark):
    events = make_events_df(spark, ring(4) + make_star_events(["r1", "r2"], ["s/c"]))
    targets = make_df(spark, make_targets(TARGET), "targets")
    result = label_from_activity(events, targets, ActivityRules(min_shared=3))
    mean_overlaps = {
        row.repo: row.n_actor_overlap for row in result.suspicious_repos.collect()
    }
    assert mean_overlaps == {TARGET: 4, "s/a": 4, "s/b": 4}
    non_overlapping = repo_members(result.cohorts, 3).where("NOT in_overlap")
    assert {row.repo for row in non_overlapping.collect()} == {"s/c"}


def test_bot_filter_requires_exact_suffix(spark):
    events = make_events_df(
        spark, make_star_events(["robot", "x[BOT]", "x[bot]", None], [TARGET])
    )
    assert {row.actor for row in starring_actors(events).collect()} == {
        "robot",
        "x[BOT]",
    }


def test_day_range_filters_partitions_and_duplicate_stars_keep_earliest_time(spark):
    december = datetime(2022, 12, 1)
    events = [
        event("a", TARGET, at=december, day=date(2023, 1, 1)),
        event("a", TARGET, at=BASE_TIME, day=date(2023, 12, 31)),
        event("b", TARGET, at=BASE_TIME, day=date(2024, 1, 1)),
    ]
    cohort = starring_actors(make_events_df(spark, events).where(DayRange().holds()))
    assert cohort.collect() == [(TARGET, "a", december, 2)]


def test_event_name_concatenates_type_and_action_json(spark):
    suffixes = {
        '{"action": "started"}': '"started"',
        '{"action": {"b": 1, "a": 2}}': '{"b":1,"a":2}',
        '{"\\u0061ction": "escaped"}': '"escaped"',
        '{"action": null}': "",
        '{"issue": {"action": "x"}}': "",
        '{"action": "x"': "",
        None: "",
    }
    events = make_events_df(
        spark, [event("a", TARGET, payload=payload) for payload in suffixes]
    )
    actual = {row.payload: row.event for row in normalize_actions(events).collect()}
    assert actual == {
        payload: f"WatchEvent{suffix}" for payload, suffix in suffixes.items()
    }


def test_single_target_score_matches_all_repos_run(spark, messy_dir):
    events = Inputs(spark, messy_dir).events(DayRange())
    target_score = label_from_activity(
        events, make_df(spark, make_targets("acme/app"), "targets")
    ).scores
    all_scores = label_from_activity(events.repartition(7)).scores
    assert_same_rows(target_score, all_scores.where("target_repo = 'acme/app'"))
