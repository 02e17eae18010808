"""Tests for streaming jobs with out-of-order input, interruptions and late data."""

from __future__ import annotations

from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest

from starassay.queries import streams
from starassay.queries.options import Options
from starassay.queries.profiles_sql import CLASSIFIED_STARGAZERS
from starassay.session import session_settings
from starassay.settings import COMPACTION_INTERVAL
from starassay.streaming.change_log import (
    ChangeLog,
    make_aggregate_reducer,
    make_upsert_reducer,
)
from tests.builders import (
    BASE_TIME,
    as_json,
    event,
    make_df,
    profile,
    make_star_record,
    make_star_events,
    stopping_at,
    make_targets,
    write_inputs,
    write_table,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.messy import generate_messy_tables

MINUTE = timedelta(minutes=1)

# Maps each job to its source table and the last directory written by its second batch.
JOBS = {
    "stream_archive_ingest": ("archive_lines", "events"),
    "stream_profile_state": ("profile_lookups", "accounts/even/batch=1"),
    "stream_activity_scores": ("archive_events", "scores/even/batch=1"),
    "stream_low_activity_suspects": ("archive_events", "suspects/even/batch=1"),
    "stream_star_history": ("star_records", "daily_stars/even/batch=1"),
    "stream_burst_alerts": ("archive_events", "alerts/even/batch=1"),
    "stream_star_sprees": ("archive_events", "sprees/even/batch=1"),
    "stream_star_then_fork": ("archive_events", "matches/even/batch=1"),
}


@pytest.fixture
def options(tmp_path, output) -> Options:
    return Options(output=output, landing=str(tmp_path / "landing"))


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new file in the landing directory."""
    file_ids = count()

    def write_landing_file(rows: list[dict], table: str = "archive_events") -> None:
        write_table(tmp_path / "landing" / f"{next(file_ids)}.parquet", table, rows)

    return write_landing_file


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_arrival_order_and_restarts(
    spark, messy_dir, tmp_path, options, land, name
):
    source, last_output_dir = JOBS[name]
    job = getattr(streams, name)
    rows = generate_messy_tables(seed=1)[source]
    Random(0).shuffle(rows)
    land(rows[::2], source)
    job(spark, messy_dir, options)
    land(rows[1::2], source)
    # Fail once mid-batch, then again after the last table write but before Spark commits the batch.
    with stopping_at(last_output_dir):
        job(spark, messy_dir, options)
    with stopping_at(last_output_dir, after=True):
        job(spark, messy_dir, options)
    assert_matches_sql(name, job(spark, messy_dir, options), messy_dir)
    for path in tmp_path.glob("*/streams/*/quarantined_*"):
        quarantine_df = ChangeLog(spark, str(path)).read()
        assert quarantine_df.count() == quarantine_df.distinct().count() > 0


@pytest.mark.parametrize("name", list(JOBS)[1:-1])
def test_bytes_written_per_batch_do_not_grow_with_history(
    spark, tmp_path, output, name
):
    star_times = {f"t/{day}": BASE_TIME + timedelta(days=day) for day in range(6)}
    stars = [
        (repo, f"fan-{n}-of-{repo}", ts)
        for repo, ts in star_times.items()
        for n in range(200)
    ]
    data_dir = write_inputs(
        tmp_path,
        targets=make_targets(*star_times),
        archive_events=[
            e
            for r, login, ts in stars
            for e in make_star_events([login], [r, *"abc"], ts)
        ],
        star_records=[make_star_record(*star) for star in stars],
        user_profiles=[profile(login, ts) for _, login, ts in stars],
        profile_lookups=[
            {
                "lookup_id": n,
                "login": login,
                "status": 200,
                "body": as_json(profile(login, ts)),
            }
            for n, (_, login, ts) in enumerate(stars)
        ],
    )
    with session_settings(spark, {"spark.starassay.replayBatches": len(star_times)}):
        assert_matches_sql(
            name, getattr(streams, name)(spark, data_dir, Options(output)), data_dir
        )
    bytes_written = [
        sum(
            file.stat().st_size
            for file in Path(output).glob(f"**/batch={batch_id}/part-*")
        )
        for batch_id in range(len(star_times))
    ]
    assert 0 < bytes_written[-1] < 1.5 * bytes_written[1]


def test_bytes_read_for_small_batch_stay_nearly_constant_as_history_grows(
    spark, tmp_path
):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def measure_lookup_bytes(history_size: int) -> int:
        log = ChangeLog(session, str(tmp_path / str(history_size)), key="actor")
        df = session.range(history_size, numPartitions=1)
        log.append(
            df.selectExpr("concat(md5(string(id)), '\\'$') AS actor", "id"), batch=0
        )
        keys_df = make_df(
            session, log.read().where("id IN (7, 8)").collect(), "actor string, id long"
        )
        bytes_before = get_bytes_read()
        assert sorted(row.id for row in log.changes_of(keys_df).collect()) == [7, 8]
        return get_bytes_read() - bytes_before

    # Vectored reads would bypass the file system's counters.
    (session := spark.newSession()).conf.set(
        "parquet.hadoop.vectored.io.enabled", "false"
    )
    small_log_bytes = measure_lookup_bytes(100_000)
    large_log_bytes = measure_lookup_bytes(1_000_000)
    assert 100_000 < large_log_bytes < 1.5 * small_log_bytes


def test_compaction_preserves_sums_and_deletes_when_batches_are_replayed(spark, output):
    sum_log = ChangeLog(
        spark, f"{output}/sums", make_aggregate_reducer(["key"], n="sum(n)"), "key"
    )
    upsert_log = ChangeLog(
        spark, f"{output}/latest", make_upsert_reducer(["key"], where="n > 0")
    )
    batches = [("a", 1), ("b", 2), ("a", 0), ("b", 3), ("c", 4)]
    with session_settings(spark, {COMPACTION_INTERVAL.key: 2}):
        for batch_id in (0, 1, 2, 2, 3, 4, 4):
            for log in (sum_log, upsert_log):
                log.append(
                    make_df(spark, [batches[batch_id]], "key string, n long"), batch_id
                )
    assert sorted(sum_log.read().collect()) == [("a", 1), ("b", 5), ("c", 4)]
    assert sorted(upsert_log.changes().collect()) == [("b", 3, -1), ("c", 4, 4)]


def test_every_flagged_star_raises_one_alert(spark, messy_dir, output):
    streams.stream_star_history(spark, messy_dir, Options(output))
    flagged_sql = f"""SELECT target_repo, starred_at AS date, username
        FROM ({CLASSIFIED_STARGAZERS}) WHERE matches_fake_heuristic = 1"""
    alerts = ChangeLog(spark, f"{output}/streams/star_history/alerts")
    assert len(list(Path(alerts.path).glob("*/batch=*"))) == 3
    assert_same_rows(alerts.read(), run_sql(flagged_sql, messy_dir))


def test_low_activity_suspect_is_removed_after_more_activity(
    spark, empty_dir, options, land
):
    def collect_suspects() -> set[str]:
        suspects_df = streams.stream_low_activity_suspects(spark, empty_dir, options)
        return {row.actor for row in suspects_df.collect()}

    land(make_star_events(["ann", "bob"], ["t/t"]))
    assert collect_suspects() == {"ann", "bob"}
    land([event("ann", "ann/app", "PushEvent")])
    assert collect_suspects() == {"bob"}


def test_late_star_merges_two_sessions(spark, empty_dir, options, land):
    def collect_sprees() -> list[tuple]:
        return sorted(streams.stream_star_sprees(spark, empty_dir, options).collect())

    later = BASE_TIME + 20 * MINUTE
    land(
        make_star_events(["ann"], "abcd") + make_star_events(["ann"], "efgh", at=later)
    )
    assert collect_sprees() == [
        ("ann", BASE_TIME, BASE_TIME, 4),
        ("ann", later, later, 4),
    ]
    land(make_star_events(["ann"], "a", at=BASE_TIME + 10 * MINUTE))
    assert collect_sprees() == [("ann", BASE_TIME, later, 8)]


def test_new_star_extends_multi_day_session(spark, empty_dir, options, land):
    timestamps = [BASE_TIME + 10 * step * MINUTE for step in range(400)]
    for batch_timestamps in (timestamps[:-1], timestamps[-1:]):
        land([event("ann", f"r/{ts}", at=ts) for ts in batch_timestamps])
        sprees = streams.stream_star_sprees(spark, empty_dir, options).collect()
    assert sprees == [("ann", BASE_TIME, timestamps[-1], 400)]
