"""Test each profile rule condition and the star history against hand-computed results."""

from __future__ import annotations

import csv
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from starassay import Inputs, ProfileRules, Table
from starassay.jobs.profiles import run_profile_detector
from starassay.queries import profiles as queries
from starassay.queries.options import Options
from tests.builders import (
    BASE_TIME,
    profile,
    make_star_record,
    make_targets,
    write_inputs,
)

DAY = timedelta(days=1)
PROFILE_CREATED_AT = datetime(2022, 1, 1, 12)

# Case name -> (overrides for an empty profile created at the time of its star, expected flag).
CASES = {
    "empty": ({}, 1),
    "empty_blog": ({"blog": ""}, 1),
    "one_follower_and_followee": ({"followers": 1, "following": 1}, 1),
    "four_repos": ({"public_repos": 4}, 1),
    "made_early_that_day": ({"created_at": BASE_TIME.replace(hour=0)}, 1),
    "made_on_the_first_allowed_day": ({"at": PROFILE_CREATED_AT + DAY}, 1),
    "two_followers": ({"followers": 2}, 0),
    "two_followees": ({"following": 2}, 0),
    "a_gist": ({"public_gists": 1}, 0),
    "five_repos": ({"public_repos": 5}, 0),
    "made_on_the_boundary_day": ({"at": PROFILE_CREATED_AT}, 0),
    "empty_email": ({"email": ""}, 0),
    "empty_bio": ({"bio": ""}, 0),
    "blank_blog": ({"blog": " "}, 0),
    "edited_a_day_later": ({"updated_at": BASE_TIME + DAY}, 0),
    "made_a_day_earlier": ({"created_at": BASE_TIME - DAY}, 0),
    "not_hireable": ({"hireable": False}, 0),
    "hireable": ({"hireable": True}, 0),
}


@pytest.fixture
def cases_dir(tmp_path) -> str:
    return write_inputs(
        tmp_path,
        targets=make_targets("t/t"),
        user_profiles=[
            profile(case, **overrides) for case, (overrides, _) in CASES.items()
        ],
        star_records=[
            make_star_record("t/t", case, overrides.get("at", BASE_TIME))
            for case, (overrides, _) in CASES.items()
        ],
    )


@pytest.fixture
def history_dir(tmp_path) -> str:
    """Write stars for day 1 (2 real accounts, 1 fake), day 2 (2 fake) and day 4 (1 real, 1 deleted)."""
    day_offsets = {
        "real1": 0,
        "real2": 0,
        "fake1": 0,
        "fake2": 1,
        "fake3": 1,
        "real3": 3,
        "gone": 3,
    }
    return write_inputs(
        tmp_path,
        targets=make_targets("t/t", "no/stars"),
        star_records=[
            make_star_record("t/t", login, BASE_TIME + day * DAY)
            for login, day in day_offsets.items()
        ],
        user_profiles=[
            profile(
                login, BASE_TIME + day * DAY, followers=9 * login.startswith("real")
            )
            for login, day in day_offsets.items()
            if login != "gone"
        ],
    )


def collect_fake_flags(classified_df) -> dict[str, int]:
    return {row.username: row.matches_fake_heuristic for row in classified_df.collect()}


def test_each_profile_rule_condition_gives_expected_flag(spark, cases_dir):
    actual = collect_fake_flags(queries.classified_stargazers(spark, cases_dir))
    assert actual == {case: flag for case, (_, flag) in CASES.items()}


def test_thresholds_are_configurable(spark, cases_dir):
    options = Options(profile_rules=ProfileRules(followers_below=3, repos_below=4))
    actual = collect_fake_flags(
        queries.classified_stargazers(spark, cases_dir, options)
    )
    changed = {case for case, (_, flag) in CASES.items() if actual[case] != flag}
    assert changed == {"two_followers", "four_repos"}


def test_job_writes_scores_usernames_and_history(spark, history_dir, output):
    scores = queries.run_profile_detector(spark, history_dir, Options(output=output))
    assert set(scores.collect()) == {
        ("no/stars", 0, 0, 0, 0, 0, None),
        ("t/t", 7, 6, 3, 3, 3, 50),
    }
    flagged = Table(spark, f"{output}/flagged_usernames").read()
    assert sorted(row.username for row in flagged.collect()) == [
        "fake1",
        "fake2",
        "fake3",
    ]
    history = Table(spark, f"{output}/star_history").read().collect()
    assert sorted(
        (row.series, row.date.day, row.total_github_stars) for row in history
    ) == [
        ("all stars", 1, 3),
        ("all stars", 2, 5),
        ("all stars", 4, 6),
        ("real stars", 1, 2),
        ("real stars", 4, 3),
    ]


def test_job_fails_on_duplicate_profiles_before_writing(spark, history_dir, output):
    inputs = Inputs(spark, history_dir)
    profiles = inputs.profiles().union(inputs.profiles().where("username = 'real1'"))
    with pytest.raises(ValueError, match="real1"):
        run_profile_detector(inputs.stargazers(), profiles, inputs.targets(), output)
    assert not Path(output).exists()


def test_report_is_overwritten_and_readable_at_recorded_locations(
    spark, history_dir, output
):
    no_match_rules = ProfileRules(followers_below=0)
    queries.publish_star_report(
        spark, history_dir, Options(output, profile_rules=no_match_rules)
    )
    report = queries.publish_star_report(spark, history_dir, Options(output))
    expected = [[str(value) for value in row] for row in sorted(report.collect())]
    assert len(expected) == 5
    locations = dict(Table(spark, f"{output}/report_locations").read().collect())
    (csv_file,), (json_file,) = Path(locations["csv"]).glob("p*"), Path(
        locations["json"]
    ).glob("p*")
    assert list(csv.reader(csv_file.read_text().splitlines())) == [
        report.columns,
        *expected,
    ]
    records = map(json.loads, json_file.read_text().splitlines())
    assert [[str(value) for value in record.values()] for record in records] == expected
