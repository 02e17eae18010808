"""Test estimates against exact results, and fitted models against held-out data and NumPy."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from starassay import DayRange, Inputs, Table
from starassay.analysis.sketches import merge_stargazer_sketches, stargazer_sketches
from starassay.learning.classifier import classify_accounts
from starassay.learning.features import profile_features
from starassay.queries import models, profiles
from starassay.queries.options import Options
from starassay.queries.shared_sql import (
    IN_2023,
    IS_NOT_BOT,
    STARGAZER_CTES,
    EVENT_LOG_CTE,
    STAR_CTES,
    build_query,
)
from tests.builders import (
    event,
    make_events_df,
    profile,
    make_star_record,
    make_star_events,
    make_targets,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql

ACCOUNT_COUNTS = build_query(
    EVENT_LOG_CTE,
    f"""SELECT actor, count(*) AS n, count(*) FILTER (type = 'WatchEvent') AS stars,
        count(DISTINCT repo) AS n_repos, count(DISTINCT created_at::DATE) AS n_dates,
        count(DISTINCT coalesce(org, 'no org')) AS n_orgs
    FROM log WHERE {IN_2023} AND {IS_NOT_BOT} GROUP BY ALL""",
)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_stargazers_are_within_five_percent(spark, data_dir):
    counts_sql = """SELECT repo, coalesce(month, 'all') AS period, count(DISTINCT actor) AS n
        FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM star_rows)
        GROUP BY GROUPING SETS ((repo, month), (repo))"""
    exact = {
        (r["repo"], r["period"]): r["n"]
        for r in run_sql(build_query(STAR_CTES, counts_sql), data_dir)
    }
    rows = models.approx_distinct_stargazers(spark, data_dir).collect()
    assert len(rows) == len(exact)
    assert {(r.repo, r.period): r.stargazers for r in rows} == pytest.approx(
        exact, rel=0.05
    )


def test_large_sketches_merge_without_double_counting(spark):
    logins = [f"user{n}" for n in range(30_000)]
    stars = make_star_events(logins[:20_000], ["t/t"]) + make_star_events(
        logins[10_000:], ["t/t"], datetime.max
    )
    merged = merge_stargazer_sketches(stargazer_sketches(make_events_df(spark, stars)))
    assert merged.first().stargazers == pytest.approx(30_000, rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    accounts = run_sql(ACCOUNT_COUNTS, data_dir)
    rows = models.approx_activity_quantiles(spark, data_dir).collect()
    assert len({(row.measure, row.permille) for row in rows}) == len(rows) == 28
    for row in rows:
        values = np.array([account[row.measure] for account in accounts])
        assert row.accounts == len(values)
        assert row.estimate in values
        assert np.mean(values < row.estimate) <= (row.permille + 0.5) / 1000
        assert np.mean(values <= row.estimate) >= (row.permille - 0.5) / 1000


def test_small_targets_are_fully_sampled(spark, messy_dir):
    exact_sql = """SELECT target_repo, count(*) AS population, count(*) AS sample_size,
        100 * avg(flagged::INT) AS estimated_p_fake FROM accounts GROUP BY ALL"""
    expected = run_sql(build_query(STARGAZER_CTES, exact_sql), messy_dir)
    assert_same_rows(profiles.sampled_profile_score(spark, messy_dir), expected)


def test_large_target_sampling_is_uniform_and_deterministic(spark, tmp_path):
    accounts = [profile(f"user{n:04d}", followers=9 * (n >= 1000)) for n in range(4000)]
    records = [make_star_record("t/t", account["login"]) for account in accounts]
    tables = {"targets": make_targets("t/t"), "user_profiles": accounts}
    first, second = (
        profiles.sampled_profile_score(
            spark,
            write_inputs(tmp_path / str(step), star_records=records[::step], **tables),
        ).first()
        for step in (1, -1)
    )
    assert first == second
    assert (first.population, first.sample_size) == (4000, 400)
    assert first.estimated_p_fake == pytest.approx(25, abs=7)


@pytest.mark.parametrize("name", ["profile_classifier", "activity_classifier"])
def test_classifier_holdout_auc_meets_threshold_and_is_reported(
    spark, sample_dir, output, name
):
    scores = getattr(models, f"learn_{name}")(
        spark, sample_dir, Options(output)
    ).collect()
    labels = {
        row["login"]: row["is_fake"]
        for row in run_sql("FROM reviewed_accounts", sample_dir)
    }
    assert all(0 <= score <= 1 for _, _, score in scores)
    assert all(
        (split == "unreviewed") == (login not in labels) for login, split, _ in scores
    )
    holdout = [
        (labels[login], score) for login, split, score in scores if split == "test"
    ]
    fake_scores, real_scores = (
        [score for label, score in holdout if label is is_fake]
        for is_fake in (True, False)
    )
    auc = (np.sign(np.subtract.outer(fake_scores, real_scores)).mean() + 1) / 2
    assert auc >= 0.85
    assert Table(spark, f"{output}/{name}_quality").read().first().auc == pytest.approx(
        auc
    )


def test_activity_classifier_scores_every_stargazer(spark, messy_dir):
    stargazers_sql = (
        f"SELECT DISTINCT actor FROM log WHERE type = 'WatchEvent' AND {IS_NOT_BOT}"
    )
    scored = models.learn_activity_classifier(spark, messy_dir).where(
        "p_fake_account <= 1"
    )
    assert_same_rows(
        scored.select("actor"),
        run_sql(build_query(EVENT_LOG_CTE, stargazers_sql), messy_dir),
    )


def test_holdout_labels_and_row_order_do_not_affect_scores(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    features = profile_features(inputs.table("user_profiles"))
    reviews = inputs.table("reviewed_accounts")
    flipped_reviews = reviews.selectExpr(
        "login", "is_fake = (month(reviewed_at) < 3) AS is_fake", "reviewed_at"
    )
    assert_same_rows(
        classify_accounts(features.repartition(5), flipped_reviews).scores.drop(
            "is_fake"
        ),
        classify_accounts(features, reviews).scores.drop("is_fake"),
    )


def test_single_class_training_data_gives_constant_score(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    fake_accounts = inputs.table("reviewed_accounts").where("is_fake")
    result = classify_accounts(
        profile_features(inputs.table("user_profiles")), fake_accounts
    )
    assert result.model is None
    assert len({row.p_fake_account for row in result.scores.collect()}) == 1


def test_segments_explain_most_of_the_variance(spark, data_dir):
    accounts = [
        account for account in run_sql(ACCOUNT_COUNTS, data_dir) if account["stars"]
    ]
    assignments = {
        row.actor: row
        for row in models.learn_account_segments(spark, data_dir).collect()
    }
    assert set(assignments) == {account["actor"] for account in accounts}
    points = np.log1p(
        [[a["n"], a["stars"], a["n_repos"], a["n_dates"]] for a in accounts]
    )
    segments = np.array([assignments[account["actor"]].segment for account in accounts])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in segments]
    )
    distances = np.linalg.norm(points - centroids, axis=1)
    assert set(segments) <= set(range(6))
    assert [
        assignments[account["actor"]].distance for account in accounts
    ] == pytest.approx(distances)
    assert np.sum(distances**2) <= 0.25 * len(points) * points.var(axis=0).sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_clustering_handles_fewer_distinct_points_than_segments(spark, tmp_path, kinds):
    stars = [
        row
        for k in range(kinds)
        for row in make_star_events([f"a{k}", f"b{k}"], "xyz"[: k + 1])
    ]
    input_dir = write_inputs(tmp_path, archive_events=stars)
    rows = models.learn_account_segments(spark, input_dir).collect()
    assert len({row.segment for row in rows}) == kinds
    assert [row.distance for row in rows] == pytest.approx([0] * 2 * kinds)


def assert_least_squares(rows) -> None:
    design_matrix = np.array(
        [[1, *np.log1p([row.forkers, row.contributors])] for row in rows]
    )
    observed = np.log1p([row.stargazers for row in rows])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, observed)[0]
    assert [row.fitted for row in rows] == pytest.approx(fitted, rel=1e-9)
    assert [row.excess_ratio for row in rows] == pytest.approx(
        np.exp(observed - fitted), rel=1e-9
    )


def test_expected_stars_match_least_squares_fit(spark, data_dir):
    counts_sql = f"""SELECT repo, count(DISTINCT actor) FILTER (type = 'WatchEvent') AS stargazers,
            count(DISTINCT actor) FILTER (type = 'ForkEvent') AS forkers,
            count(DISTINCT actor) FILTER (type NOT IN ('WatchEvent', 'ForkEvent')) AS contributors
        FROM log WHERE {DayRange().holds()} AND {IS_NOT_BOT} AND repo IS NOT NULL
        GROUP BY ALL HAVING stargazers > 0"""
    result = models.learn_expected_stars(spark, data_dir)
    counts = result.drop("fitted", "excess_ratio")
    assert_same_rows(counts, run_sql(build_query(EVENT_LOG_CTE, counts_sql), data_dir))
    assert_least_squares(result.collect())


@pytest.mark.parametrize("kinds", [(), ("ForkEvent",), ("ForkEvent", "PushEvent")])
def test_expected_stars_with_constant_or_collinear_features(spark, tmp_path, kinds):
    events = [
        event(f"fan{n}", f"r/{size}") for size in (1, 2, 4, 7) for n in range(size**2)
    ]
    for event_type in kinds:
        events += [
            event(f"dev{n}", f"r/{size}", event_type)
            for size in (2, 4, 7)
            for n in range(size)
        ]
    input_dir = write_inputs(tmp_path, archive_events=events)
    assert_least_squares(models.learn_expected_stars(spark, input_dir).collect())


@pytest.mark.parametrize(
    "query",
    [
        models.approx_activity_quantiles,
        models.approx_distinct_stargazers,
        models.learn_account_segments,
        models.learn_activity_classifier,
        models.learn_expected_stars,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
