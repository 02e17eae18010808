"""Tests for batch job reruns, recovery from interruptions and incremental updates."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starassay import (
    DayRange,
    Inputs,
    KeyedTable,
    Table,
    published_results,
    register_views,
)
from starassay.functions.columns import named_exprs
from starassay.jobs.activity import (
    backfill_monthly_scores,
    get_scan_publication,
    rescore_target,
    run_scan_requests,
)
from starassay.jobs.archive import get_quarantine_publication, quarantine_lines
from starassay.jobs.progress import resumable
from starassay.jobs.results import FULL_RESULTS
from starassay.operators.labels import IS_SUSPECTED
from starassay.operators.repos import INTERACTION_TIME_AGGS
from starassay.queries import activity, archive, crawls, profiles, scores, suspects
from starassay.queries.options import Options, Run
from starassay.session import session_settings
from tests.builders import (
    BASE_TIME,
    as_json,
    make_df,
    make_archive_lines,
    profile,
    make_star_record,
    make_star_events,
    stopping_at,
    make_targets,
    write_inputs,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows_of

TARGETS = make_targets("t/one", "t/two")
RING_ONE = make_star_events("abcd", ["t/one", "s/a"])
RING_TWO = make_star_events("wxyz", ["t/two", "s/b"], at=datetime(2023, 4, 1))


@pytest.fixture
def options(output) -> Options:
    return Options(output=output)


@pytest.fixture
def stored(spark, output):
    """Return a function that opens a table in the output directory by name."""
    return lambda name: KeyedTable.at(spark, path := f"{output}/{name}") or Table(
        spark, path
    )


@pytest.fixture
def published(spark, output):
    """Return a function that reads a published activity detector table by name."""
    return published_results(spark, output).read


def test_views_and_queries_use_stored_results_without_archive(
    spark, messy_dir, options
):
    scores.run_activity_detector(spark, messy_dir, options)
    for view in ("actor_similarity", "suspicious_repos", "repo_members"):
        assert_matches_sql(
            view, spark.table(view).drop(*INTERACTION_TIME_AGGS), messy_dir
        )
    assert (
        spark.table("repo_clusters").count() > spark.table("suspicious_repos").count()
    )

    new_session = spark.newSession()
    label_options = Options(labels=options.output)
    members = scores.investigate_suspicious_repos(
        new_session, "not/to/be/read", label_options
    )
    assert_matches_sql("investigate_suspicious_repos", members, messy_dir)
    assert_matches_sql(
        "repeat_offenders",
        suspects.repeat_offenders(new_session, "", label_options),
        messy_dir,
    )
    totals = members.groupBy("target_repo", "repo").agg(
        *named_exprs(n_actors="count(*)", n="sum(n)")
    )
    repos = published_results(new_session, options.output).read("repo_labels")
    assert_same_rows(totals, repos.where(IS_SUSPECTED).select(totals.columns))


@pytest.mark.parametrize("table", ["actor_labels", "actor_summary"])
def test_reports_run_from_stored_labels(spark, messy_dir, output, table):
    Table(spark, output).replace(getattr(activity, table)(spark, messy_dir))
    options = Options(labels=output, tables={"archive_events": "not/to/be/read"})
    for report in (suspects.adjusted_star_ranking, suspects.activity_star_history):
        assert_matches_sql(
            report.__name__, report(spark, messy_dir, options), messy_dir
        )


def test_rescoring_replaces_one_target_in_every_table(
    spark, tmp_path, options, published
):
    def read_target_rows(target: str) -> dict[str, list[dict]]:
        target_filter = f"target_repo = '{target}'"
        return {
            name: rows_of(published(name).where(target_filter)) for name in FULL_RESULTS
        }

    old_dir = write_inputs(
        tmp_path / "old", archive_events=RING_ONE + RING_TWO, targets=TARGETS
    )
    scores.run_activity_detector(spark, old_dir, options)
    other_target_before = read_target_rows("t/two")
    new_dir = write_inputs(
        tmp_path / "new", archive_events=make_star_events("a", ["t/one"])
    )
    score = scores.rescore_single_target(spark, new_dir, replace(options, repo="t/one"))
    assert score.collect() == [("t/one", 1, 1, 0, 1, 0, 100)]
    assert [len(rows) for rows in read_target_rows("t/one").values()] == [1, 1, 0, 1, 1]
    for name, rows in read_target_rows("t/two").items():
        assert_same_rows(rows, other_target_before[name])


def test_rejects_malformed_repo_name_before_reading_input(spark, output):
    with pytest.raises(ValueError, match="owner/name"):
        rescore_target(spark, "no/such/archive", "t/one ", output)


def test_interrupted_refresh_resumes_and_rescores_only_affected_targets(
    spark, tmp_path, options, stored, published
):
    # One star moves out of the date range, which can only be detected from the row it replaces.
    # The other is redelivered unchanged.
    delivery = [RING_ONE[0] | {"day": date(2024, 1, 5)}, RING_TWO[0]]
    data_dir = write_inputs(
        tmp_path,
        archive_events=RING_ONE + RING_TWO,
        archive_lines=make_archive_lines(delivery),
        targets=TARGETS,
    )
    with stopping_at("scores/side=blue/patch=1", after=True):
        scores.refresh_scores_after_delivery(spark, data_dir, options)
    result = scores.refresh_scores_after_delivery(spark, data_dir, options)
    assert_matches_sql("refresh_scores_after_delivery", result, data_dir)
    assert stored("affected_targets").read().collect() == [("t/one",)]
    assert published("actor_labels").count() == 7
    rerun_result = scores.refresh_scores_after_delivery(spark, data_dir, options)
    assert [row.changed for row in rerun_result.collect()] == [False, False]


def test_combined_job_resumes_without_rerunning_completed_stages(
    spark, messy_dir, options, stored, published
):
    def list_part_files() -> set[Path]:
        return set(Path(options.output).rglob("part-*"))

    with stopping_at("scores/side=blue/patch=0"):
        scores.run_all_detectors(spark, messy_dir, options)
    with pytest.raises(FileNotFoundError):
        published("actors")
    files_before = list_part_files()
    scorecard = scores.run_all_detectors(spark, messy_dir, options)
    assert_matches_sql("run_all_detectors", scorecard, messy_dir)
    assert files_before < list_part_files()
    pending_tables = {"scores", "replaced", "scorecard"}
    assert all(
        pending_tables & set(file.parts) for file in list_part_files() - files_before
    )
    for stage in ("cohort", *FULL_RESULTS, "classified_stargazers", "scorecard"):
        (marker,) = Path(options.output).glob(f"_runs/detectors/*/{stage}.json")
        df = published(stage) if stage in FULL_RESULTS else stored(stage).read()
        assert json.loads(marker.read_text())["row_count"] == df.count() > 0
    assert_matches_sql("cohort_actions", published("actions"), messy_dir)
    assert_matches_sql("actor_summary", published("actors"), messy_dir)
    assert_matches_sql("suspicious_repos", spark.table("suspicious_repos"), messy_dir)


def test_jobs_keep_tables_and_views_consistent_across_sessions(
    spark, tmp_path, options, published
):
    def verify_cohort_sizes() -> dict[str, int]:
        def count_by_target(df) -> dict[str, int]:
            return dict(Counter(row.target_repo for row in df.collect()))

        target_totals = published("scores").select(
            "target_repo", "total_users_starring_repo"
        )
        cohort_sizes = dict(target_totals.collect())
        assert (
            count_by_target(published("actions").where("is_target_repo"))
            == cohort_sizes
        )
        assert count_by_target(reader.table("actor_similarity")) == cohort_sizes
        assert (
            count_by_target(reader.table("repo_members").where("repo = target_repo"))
            == cohort_sizes
        )
        expected_repo_counts = {
            target: 2 for target, size in cohort_sizes.items() if size >= 4
        }
        assert count_by_target(reader.table("repo_clusters")) == expected_repo_counts
        assert count_by_target(reader.table("suspicious_repos")) == expected_repo_counts
        assert (
            count_by_target(spark.newSession().table("in_step.actors")) == cohort_sizes
        )
        return cohort_sizes

    data_dir = write_inputs(
        tmp_path / "all",
        archive_events=RING_ONE + RING_TWO,
        archive_lines=make_archive_lines(make_star_events("v", ["t/two"])),
        targets=TARGETS,
    )
    scores.run_all_detectors(spark, data_dir, options)
    # The reader session registers its views once and is not notified of subsequent jobs.
    register_views(reader := spark.newSession(), options.output)
    spark.sql(f"CREATE DATABASE in_step LOCATION '{tmp_path}/catalog'")
    register_views(spark, options.output, "in_step")
    assert verify_cohort_sizes() == {"t/one": 4, "t/two": 4}
    single_star_dir = write_inputs(
        tmp_path / "fewer", archive_events=make_star_events("a", ["t/one"])
    )
    scores.rescore_single_target(spark, single_star_dir, replace(options, repo="t/one"))
    assert verify_cohort_sizes() == {"t/one": 1, "t/two": 4}
    scores.refresh_scores_after_delivery(spark, data_dir, options)
    assert verify_cohort_sizes() == {"t/one": 1, "t/two": 5}
    changes = scores.publish_label_changes(
        spark, data_dir, replace(options, baseline=None)
    )
    assert verify_cohort_sizes() == {"t/one": 4, "t/two": 4}
    assert dict(changes.select("actor", "change").collect()) == {
        "a": "relabelled",
        **dict.fromkeys("bcd", "flagged"),
    }


def test_label_changes_survive_interruptions_and_reconcile_with_scores(
    spark, messy_dir, options, published
):
    def read_fake_star_counts() -> Counter:
        return Counter(
            dict(published("scores").select("target_repo", "fake_stars").collect())
        )

    results = published_results(spark, options.output)
    with stopping_at("actions/side=green/patch=0", after=True):
        scores.publish_label_changes(spark, messy_dir, options)
    assert results.current().number == 1
    running_counts = read_fake_star_counts()
    with stopping_at("releases/00000002.json", after=True):
        scores.publish_label_changes(spark, messy_dir, options)
    changes = scores.publish_label_changes(spark, messy_dir, options)
    assert results.current().number == 2
    assert_matches_sql("publish_label_changes", changes, messy_dir)
    assert_matches_sql("suspicious_repos", spark.table("suspicious_repos"), messy_dir)
    assert running_counts != read_fake_star_counts()
    for row in changes.collect():
        running_counts[row.target_repo] += {
            "flagged": 1,
            "cleared": -1,
            "relabelled": 0,
        }[row.change]
    assert running_counts == read_fake_star_counts()


def test_republished_report_has_no_duplicates_when_read_as_parquet(
    spark, messy_dir, options
):
    for _ in range(2):
        profiles.publish_star_report(spark, messy_dir, options)
    report = spark.read.parquet(f"{options.output}/star_report/parquet")
    assert_matches_sql("publish_star_report", report, messy_dir)


def test_resumes_only_interrupted_run_with_same_settings(spark, output):
    def attempt_run(settings: str, interrupt: bool, run_id: str | None = None) -> bool:
        with suppress(InterruptedError), resumable(
            spark, output, "job", run_id, settings
        ) as run:
            was_resumed = run.is_finished("first")
            run.finish("first")
            if interrupt:
                raise InterruptedError
        return was_resumed

    attempts = [("a", True), ("a", False), ("a", True), ("b", False)]
    assert [attempt_run(*attempt) for attempt in attempts] == [
        False,
        True,
        False,
        False,
    ]
    assert [attempt_run("a", False, "nightly") for _ in range(2)] == [False, True]
    with pytest.raises(ValueError, match="new run id"):
        attempt_run("b", False, "nightly")


def test_combined_job_runs_single_detector(spark, messy_dir, options, stored):
    result = scores.run_all_detectors(
        spark, messy_dir, replace(options, detectors=("profile",))
    )
    assert_matches_sql("run_profile_detector", result, messy_dir)
    assert not stored("cohort").exists()


def test_backfill_skips_completed_months_and_recomputes_on_request(
    spark, tmp_path, options, stored
):
    data_dir = write_inputs(
        tmp_path / "old", archive_events=RING_ONE + RING_TWO, targets=TARGETS
    )
    inputs = Inputs(spark, data_dir)
    backfill_args = (inputs.path("archive_events"), inputs.targets(), options.output)
    with stopping_at("monthly_scores/_staged.json"):
        backfill_monthly_scores(spark, *backfill_args, months_per_pass=1)
    march_files = set(stored("monthly_scores").read().inputFiles())
    monthly_scores = scores.monthly_activity_scores(spark, data_dir, options)
    assert_matches_sql("monthly_activity_scores", monthly_scores, data_dir)
    assert march_files < set(monthly_scores.inputFiles())
    no_events_dir = write_inputs(tmp_path / "new", targets=TARGETS)
    monthly_scores = scores.monthly_activity_scores(
        spark, no_events_dir, replace(options, redo=(BASE_TIME.date(),))
    )
    assert [row.month for row in monthly_scores.collect()] == [date(2023, 4, 1)]


def test_monthly_scores_reflect_new_target_and_same_size_correction(
    spark, tmp_path, options
):
    def compute_totals(events: list[dict], targets: list[dict]) -> dict[str, int]:
        data_dir = write_inputs(
            tmp_path / "data", archive_events=events, targets=targets
        )
        monthly_scores = scores.monthly_activity_scores(spark, data_dir, options)
        return {
            row.target_repo: row.total_users_starring_repo
            for row in monthly_scores.collect()
        }

    assert compute_totals(RING_ONE + RING_TWO, TARGETS[:1]) == {"t/one": 4}
    corrected = [RING_ONE[0] | {"type": "ForkEvent"}, *RING_ONE[1:]]
    assert compute_totals(corrected + RING_TWO, TARGETS) == {"t/one": 3, "t/two": 4}
    assert compute_totals(RING_TWO, TARGETS) == {"t/two": 4}


def test_upserts_scan_results_and_rejections_atomically_by_request_id(
    spark, tmp_path, options
):
    def run_scans(name: str, requests: dict[int, str]) -> dict[int, str]:
        rows = [
            {"request_id": request_id, "target_repo": repo}
            for request_id, repo in requests.items()
        ]
        data_dir = write_inputs(
            tmp_path / name, archive_events=RING_ONE, scan_requests=rows
        )
        results = scores.run_scan_requests(spark, data_dir, options)
        return {row.request_id: row.status for row in results.collect()}

    def read_rejected_ids() -> list[int]:
        scans = get_scan_publication(spark, options.output)
        ids = scans.read("refused").select("request_id")
        assert_same_rows(
            ids, scans.read("results").where("status LIKE 'bad%'").select(ids.columns)
        )
        return sorted(request_id for (request_id,) in ids.collect())

    assert run_scans("first", {1: "t one", 2: "t/two", 3: ""})[1] == "bad_repo"
    with stopping_at("results/side=blue/patch=1"):
        run_scans("stopped", {1: "t/one", 4: "t four"})
    assert read_rejected_ids() == [1, 3]
    assert run_scans("second", {1: "t/one"}) == {
        1: "scored",
        2: "no_stars",
        3: "bad_repo",
    }
    assert read_rejected_ids() == [3]


def test_redelivered_file_replaces_quarantined_lines_and_counts_atomically(
    spark, output
):
    def deliver(*lines: tuple[str, str]) -> None:
        rows = [(line_id, *line) for line_id, line in enumerate(lines)]
        quarantine_lines(
            make_df(spark, rows, "line_id long, file_name string, line string"), output
        )

    def read_counts() -> list[tuple]:
        quarantine = get_quarantine_publication(spark, output)
        line_counts = (
            quarantine.read("lines").groupBy("file_name", "reason").count().collect()
        )
        assert sorted(quarantine.read("counts").collect()) == sorted(line_counts)
        return sorted(line_counts)

    # The malformed lines are synthetic test data.
    deliver(("a", "{"), ("a", "{"), ("b", ""), ("c", "{"))
    redelivered = ("a", make_archive_lines(RING_ONE)[0]["line"]), ("b", "[")
    with stopping_at("counts/side=blue/patch=1"):
        deliver(*redelivered)
    assert read_counts() == [
        ("a", "malformed", 2),
        ("b", "empty", 1),
        ("c", "malformed", 1),
    ]
    deliver(*redelivered)
    assert read_counts() == [("b", "malformed", 1), ("c", "malformed", 1)]
    with session_settings(spark, {"spark.starassay.maxPatches": 1}):
        deliver(("c", ""))
    assert get_quarantine_publication(spark, output).current().patch == 0
    assert read_counts() == [("b", "malformed", 1), ("c", "empty", 1)]


def test_incremental_write_size_does_not_grow_with_table_size(spark, tmp_path):
    events_path = Inputs(spark, write_inputs(tmp_path / "data")).path("archive_events")

    def measure_incremental_bytes(n_existing: int) -> int:
        output = tmp_path / str(n_existing)
        file_sizes = []
        for ids in (spark.range(n_existing), spark.range(-1, 0, 1, 1)):
            lines = ids.select(
                *named_exprs(line_id="id", file_name="string(id % 99)", line="hex(id)")
            )
            quarantine_lines(lines, str(output))
            date_bounds = dict.fromkeys(("start_yymmdd", "end_yymmdd"), "string(NULL)")
            requests = ids.select(
                *named_exprs(request_id="id", target_repo="hex(id)", **date_bounds)
            )
            results = run_scan_requests(spark, events_path, requests, str(output))
            file_sizes.append(
                {file: file.stat().st_size for file in output.rglob("part-*")}
            )
        assert results.count() == n_existing + 1
        assert file_sizes[0].items() <= file_sizes[1].items()
        return sum(file_sizes[1].values()) - sum(file_sizes[0].values())

    assert (
        measure_incremental_bytes(50_000)
        <= 1.01 * measure_incremental_bytes(5_000)
        < 15_000
    )


@pytest.mark.parametrize(
    ("job", "table", "pointer"),
    [
        (archive.merge_delivered_events, "archive", "_staged.json"),
        (crawls.refresh_star_lists, "star_lists", "releases/00000002.json"),
        (crawls.upsert_user_profiles, "user_profiles", "releases/00000002.json"),
    ],
)
@pytest.mark.parametrize("after", [False, True], ids=["before the pointer", "after it"])
def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, messy_dir, options, stored, job, table, pointer, after
):
    with stopping_at(f"{table}/{pointer}", after=after):
        job(spark, messy_dir, options)
    assert_matches_sql(job.__name__, job(spark, messy_dir, options), messy_dir)
    merged = rows_of(stored(table).read())
    job(spark, messy_dir, options)
    assert_same_rows(stored(table).read(), merged)


def test_downstream_job_reads_upserted_profiles(spark, tmp_path, options):
    responses = [
        ("gone", 404, None),
        ("known", 200, as_json(profile("known", followers=9))),
    ]
    data_dir = write_inputs(
        tmp_path,
        user_profiles=[profile(login) for login in ("gone", "known", "same")],
        profile_lookups=[
            {
                "lookup_id": n,
                "login": login,
                "fetched_at": BASE_TIME,
                "status": code,
                "body": body,
            }
            for n, (login, code, body) in enumerate(responses)
        ],
    )
    crawls.upsert_user_profiles(spark, data_dir, options)
    next_run = Run(
        spark,
        data_dir,
        Options(tables={"user_profiles": f"{options.output}/user_profiles"}),
    )
    expected = [("known", 9), ("same", profile("same")["followers"])]
    assert (
        sorted(next_run.profiles().select("username", "followers").collect())
        == expected
    )
    assert (
        sorted(next_run.table("user_profiles").select("login", "followers").collect())
        == expected
    )


def test_rejects_snapshot_with_duplicate_login(spark, tmp_path, options):
    data_dir = write_inputs(tmp_path, user_profiles=[profile("ann"), profile("ann")])
    with pytest.raises(ValueError, match="ann"):
        crawls.upsert_user_profiles(spark, data_dir, options)


def test_merged_star_lists_exclude_only_deleted_rows(spark, messy_dir, options, stored):
    change_log = crawls.refresh_star_lists(spark, messy_dir, options)
    change_types = {row.change for row in change_log.collect()}
    assert change_types == {"inserted", "unchanged", "updated", "deleted", "kept"}
    assert_same_rows(
        stored("star_lists").read(),
        change_log.where("change <> 'deleted'").drop("change"),
    )


def test_quarantines_malformed_responses(spark, tmp_path, options, stored):
    # The truncated response bodies are synthetic test data.
    entry = make_star_record("t/one", "ann")
    pages = [(200, as_json([entry, {"user": None}])), (200, "[{"), (502, "Bad gateway")]
    lookups = [
        (200, as_json(profile("ann"))),
        (200, '{"followers":'),
        (403, "Slow down"),
    ]
    data_dir = write_inputs(
        tmp_path,
        targets=TARGETS,
        star_pages=[
            {
                "response_id": n,
                "target_repo": "t/one",
                "page_no": n,
                "status": code,
                "body": body,
            }
            for n, (code, body) in enumerate(pages, 1)
        ],
        profile_lookups=[
            {
                "lookup_id": n,
                "login": "ann",
                "fetched_at": BASE_TIME,
                "status": code,
                "body": body,
            }
            for n, (code, body) in enumerate(lookups, 1)
        ],
    )
    result = profiles.run_profile_detector_from_responses(spark, data_dir, options)
    assert sorted(result.collect()) == [
        ("t/one", "partial", 1, 1, 1, 0, 100),
        ("t/two", "not_started", 0, 0, 0, 0, None),
    ]
    assert sorted(stored("quarantined_pages").read().collect()) == [
        (1, "t/one", 1, "bad_entry", '{"user":null}'),
        (2, "t/one", 2, "bad_body", "[{"),
    ]
    assert [
        row.lookup_id for row in stored("quarantined_lookups").read().collect()
    ] == [2]


def test_pending_lookups_are_written_oldest_star_first(
    spark, sample_dir, options, stored
):
    crawls.pending_profile_lookups(spark, sample_dir, options)
    dates = pq.read_table(stored("pending_lookups").path)["first_starred"].to_pylist()
    assert len(set(dates)) > 1
    assert dates == sorted(dates)


def test_overwrites_signal_report_and_sorts_review_queue_across_partitions(
    spark, messy_dir, options, stored
):
    stored("signal_report").replace(spark.range(3))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    report = rows_of(suspects.stargazer_signal_report(session, messy_dir, options))
    assert_same_rows(report, spark.read.parquet(stored("signal_report").path))
    queue = pq.read_table(stored("review_queue").path).to_pylist()
    pending_review = [
        row for row in report if row["signals"] and row["reviewed_fake"] is None
    ]
    assert queue == sorted(
        pending_review, key=lambda row: (-row["n_signals"], *row.values())
    )
    assert len({row["n_signals"] for row in queue}) > 1
    assert len(stored("review_queue").read().inputFiles()) == 3


def test_scores_rule_sets_across_multiple_passes(spark, messy_dir):
    with patch("starassay.plans.variants._RULE_SETS_PER_PASS", 2):
        result = scores.score_by_rule_set(spark, messy_dir)
    assert_matches_sql("score_by_rule_set", result, messy_dir)


def test_ingestion_accounts_for_every_line_and_is_idempotent(
    spark, messy_dir, options, stored
):
    archive.ingest_archive_lines(spark, messy_dir, options)
    events = archive.ingest_archive_lines(spark, messy_dir, options)
    stored_events = spark.read.parquet(stored("delivered_events").path)
    quarantine = get_quarantine_publication(spark, options.output)
    rejected_lines = quarantine.read("lines")
    assert_same_rows(stored_events.select("id", "day"), events.select("id", "day"))
    line_ids = Inputs(spark, messy_dir).table("archive_lines").select("line_id")
    assert_same_rows(
        events.select("line_id").union(rejected_lines.select("line_id")), line_ids
    )
    counts = quarantine.read("counts").collect()
    assert sum(row.n_lines for row in counts) == rejected_lines.count()


@pytest.mark.parametrize(
    "bounds", [("230230", None), ("20230101", None), ("231231", "230101"), ("", None)]
)
def test_rejects_invalid_day_ranges(bounds):
    with pytest.raises(ValueError):
        DayRange.parse(*bounds)
