"""Jobs that run the activity detector and maintain its result tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starassay.analysis.evidence import label_changes, get_suspicious_repo_members
from starassay.functions.columns import create_literal_df, named_exprs, union_all
from starassay.jobs.archive import merge_events, validate_lines
from starassay.jobs.progress import resumable
from starassay.jobs.results import (
    BRIEF_RESULTS,
    FULL_RESULTS,
    read_published_labels,
    published_results,
    register_views,
    resume_results,
    write_results,
)
from starassay.operators.cohorts import starring_actors, targets_starred_by
from starassay.operators.labels import SCORE_COLUMNS, SCORE_COUNTS
from starassay.plans.activity import (
    ActivityResult,
    ActivityClassification,
    detect_from_activity,
    label_from_activity,
)
from starassay.plans.variants import (
    SCAN_KEY,
    validate_scan_requests,
    monthly_scores,
    score_scans,
)
from starassay.rules import (
    DEFAULT_ACTIVITY_RULES,
    DEFAULT_DAYS,
    ActivityRules,
    DayRange,
    validate_repo_name,
)
from starassay.session import run_concurrently
from starassay.sources.archive import flatten_events, read_event_archive
from starassay.toolkit.keyed import KeyedTable
from starassay.toolkit.publishing import SnapshotStore, Snapshot
from starassay.toolkit.scratch import materialize, scratch_scope
from starassay.toolkit.skew import enable_bloom_filters, lookup_join
from starassay.toolkit.tables import Table


def run_activity_detector(
    spark: SparkSession,
    archive_path: str,
    targets: DataFrame,
    output: str,
    days: DayRange = DEFAULT_DAYS,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
) -> DataFrame:
    """Score all targets, atomically replace all result tables and return the stored scores."""
    events = flatten_events(read_event_archive(spark, archive_path, days))
    with scratch_scope(spark):
        snapshot = write_results(
            _detect_for_tables(FULL_RESULTS, events, targets, rules), output
        )
    register_views(spark, output)
    return published_results(spark, output).read("scores", snapshot)


def rescore_target(
    spark: SparkSession,
    archive_path: str,
    repo: str,
    output: str,
    days: DayRange = DEFAULT_DAYS,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
) -> DataFrame:
    """Score one repository, replace only its rows in the result tables and return its score."""
    target = create_literal_df(
        spark, [(validate_repo_name(repo),)], "target_repo string"
    )
    events = flatten_events(read_event_archive(spark, archive_path, days))
    results = published_results(spark, output)
    names = current.tables if (current := results.current()) else FULL_RESULTS
    with scratch_scope(spark):
        cohort = materialize(starring_actors(events.where(F.col("repo") == repo)))
        result = ActivityResult.of_cohort(
            cohort, events, target, rules, "actions" in names
        )
        snapshot = write_results(result, output, names, only=target)
    register_views(spark, output)
    return results.read("scores", snapshot).where(F.col("target_repo") == repo)


def investigate_suspicious_repos(spark: SparkSession, output: str) -> DataFrame:
    """Return the members of every suspicious repository, using only the results in ``output``."""
    results = published_results(spark, output)
    snapshot = results.current()
    members, repos = (
        results.read(name, snapshot) for name in ("repo_members", "repo_labels")
    )
    return get_suspicious_repo_members(
        members, repos, read_published_labels(results, snapshot)
    )


def publish_label_changes(
    spark: SparkSession,
    archive_path: str,
    targets: DataFrame,
    output: str,
    days: DayRange = DEFAULT_DAYS,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    baseline: DayRange | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish results for ``days`` and write the label diff against a baseline to ``label_changes``.

    The baseline is a run over the ``baseline`` days, which is published first, or by default the
    existing results in ``output``. The comparison reads only the two stored snapshots. An
    interrupted job resumes with its unfinished tables.
    """
    results = published_results(spark, output)

    def publish(day_range: DayRange, stage: str) -> Snapshot:
        events = flatten_events(read_event_archive(spark, archive_path, day_range))
        with scratch_scope(spark):
            detect = partial(_detect_for_tables, FULL_RESULTS, events, targets, rules)
            snapshot = resume_results(run, detect, targets, f"{stage}-")
        register_views(spark, output)
        return snapshot

    def pin_baseline_snapshot() -> Snapshot:
        snapshot = (
            results.release(run.notes("baseline").get("release", 0))
            or results.current()
        )
        if not snapshot:
            raise FileNotFoundError(
                f"{output} has no published results to compare with"
            )
        run.finish("baseline", release=snapshot.number)
        return snapshot

    def compute_changes() -> DataFrame:
        before = publish(baseline, "baseline") if baseline else pin_baseline_snapshot()
        after = publish(days, f"after-{before.number}")
        return label_changes(
            read_published_labels(results, before),
            read_published_labels(results, after),
        )

    with resumable(
        spark, output, "changes", run_id, (archive_path, days, rules, baseline)
    ) as run:
        return run.stored("label_changes", compute_changes)


def refresh_after_delivery(
    archive: Table,
    lines: DataFrame,
    targets: DataFrame,
    output: str,
    days: DayRange = DEFAULT_DAYS,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Merge raw lines into the archive and rescore only the targets that they can affect.

    If ``output`` has no results yet, the archive is scored first. The affected targets are stored
    before the merge, which removes the replaced events, so that a resumed run can reuse them.
    Returns each score alongside its previous value.
    """
    spark = archive.spark
    results = published_results(spark, output)
    affected_table = KeyedTable(spark, f"{output}/affected_targets", ("target_repo",))
    existing = flatten_events(archive.read().where(days.holds()))

    def get_or_compute_scores() -> DataFrame:
        if not results.current():
            write_results(
                label_from_activity(existing, targets, rules), output, BRIEF_RESULTS
            )
        return results.read("scores")

    with resumable(
        spark, output, "refresh", run_id, (days, rules)
    ) as run, scratch_scope(spark):
        scores_before, incoming = run_concurrently(
            spark,
            lambda: run.stored("scores_before", get_or_compute_scores),
            lambda: validate_lines(lines, output),
        )
        unscored = targets.select("target_repo").join(
            scores_before, "target_repo", "left_anti"
        )
        affected = affected_targets(
            existing, flatten_events(incoming), targets, days
        ).union(unscored)
        affected = materialize(affected.distinct())
        if run.is_finished("affected_targets"):
            affected_table.merge(affected, replacing=affected)
        else:
            affected_table.replace(affected)
            run.finish("affected_targets")
        merged = flatten_events(
            merge_events(archive, incoming).read().where(days.holds())
        )
        names = results.current().tables
        to_rescore = affected_table.read()
        write_results(
            _detect_for_tables(names, merged, to_rescore, rules),
            output,
            names,
            only=to_rescore,
        )
    register_views(spark, output)
    return _score_changes(scores_before, results.read("scores"))


def affected_targets(
    existing: DataFrame, incoming: DataFrame, targets: DataFrame, days: DayRange
) -> DataFrame:
    """Return the targets with an old or new member whose activity in ``days`` a batch changes.

    An unchanged, redelivered event cancels out against its stored copy. A batch too large to
    broadcast prunes the scan with a Bloom filter, so that other events' payloads aren't shuffled.
    """
    # Every id passes this predicate. Spark only builds a Bloom filter from a side with a comparison.
    ids = incoming.where("id >= ''").select("id")
    with enable_bloom_filters(existing.sparkSession, ids.count()):
        replaced = materialize(lookup_join(existing, ids, ["id"], "left_semi"))
    changed_events = (
        union_all(
            [
                replaced.selectExpr("*", "-1 AS sign"),
                incoming.selectExpr("*", "1 AS sign"),
            ]
        )
        .where(days.holds())
        .groupBy("actor", "avatar_url", "type", "repo", "org", "payload", "created_at")
        .agg(*named_exprs(balance="sum(sign)"))
        .where("balance <> 0")
    )
    all_events = union_all([existing, incoming]).where(days.holds())
    return targets_starred_by(all_events, changed_events, targets)


def backfill_monthly_scores(
    spark: SparkSession,
    archive_path: str,
    targets: DataFrame,
    output: str,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    recompute_dates: Collection[date] = (),
    run_id: str | None = None,
    months_per_pass: int = 24,
) -> DataFrame:
    """Score every archive month, or only those in ``recompute_dates``; return the full series.

    Each month overwrites only its own rows. Completed months are skipped only when resuming an
    interrupted run; any other call recomputes them.
    """
    table = Table(spark, f"{output}/monthly_scores", partition_by="month")
    events = flatten_events(read_event_archive(spark, archive_path))
    shard_month = F.trunc("day", "month")
    requested_months = sorted({day.replace(day=1) for day in recompute_dates})
    known_months = events.select(shard_month)
    if table.exists():
        known_months = known_months.union(table.read().select("month"))
    months_to_score = requested_months or sorted(
        month for (month,) in known_months.distinct().collect()
    )

    with resumable(
        spark, output, "monthly", run_id, (archive_path, rules, requested_months)
    ) as run:
        pending_months = [
            month for month in months_to_score if not run.is_finished(f"{month:%Y-%m}")
        ]
        for months in batched(pending_months, months_per_pass):
            with scratch_scope(spark):
                scores = monthly_scores(
                    events.where(shard_month.isin(*months)), targets, rules
                )
                table.merge(
                    scores,
                    replacing=create_literal_df(spark, zip(months), "month date"),
                )
            for month in months:
                run.finish(f"{month:%Y-%m}")
    return table.read() if table.exists() else monthly_scores(events, targets, rules)


def get_scan_publication(spark: SparkSession, output: str) -> SnapshotStore:
    """Return the snapshot store for the scan ``results`` and ``refused`` requests in ``output``."""
    return SnapshotStore(spark, f"{output}/scans", ["request_id"])


def run_scan_requests(
    spark: SparkSession,
    archive_path: str,
    requests: DataFrame,
    output: str,
    default_days: DayRange = DEFAULT_DAYS,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
) -> DataFrame:
    """Process a batch of scan requests in one pass and upsert the results by ``request_id``.

    An invalid request gets its rejection reason as its status and never fails the batch. Results
    and rejections are published atomically, and only this batch's rows are written.
    """
    scan_store = get_scan_publication(spark, output)
    validated = validate_scan_requests(requests, default_days)
    rejected = validated.where("refusal IS NOT NULL").select(
        *requests.columns, "refusal"
    )
    status = "coalesce(refusal, IF(total_users_starring_repo = 0, 'no_stars', 'scored')) AS status"
    with scratch_scope(spark):
        scans = materialize(
            validated.where("refusal IS NULL").select(*SCAN_KEY).distinct()
        )
        first_day, last_day = scans.selectExpr(
            "min(first_day)", "max(last_day)"
        ).first()
        days = DayRange(first_day, last_day) if first_day else default_days
        scores = score_scans(
            flatten_events(read_event_archive(spark, archive_path, days)), scans, rules
        )
        results = lookup_join(validated, scores, SCAN_KEY, "left").selectExpr(
            "request_id", "target_repo", status, *SCORE_COLUMNS
        )
        snapshot = scan_store.upsert(
            requests.select("request_id"), results=results, refused=rejected
        )
    return scan_store.read("results", snapshot)


def _detect_for_tables(
    names: Sequence[str], events: DataFrame, targets: DataFrame, rules: ActivityRules
) -> ActivityClassification:
    """Run only the detector steps that the named tables require."""
    if set(names) - set(BRIEF_RESULTS):
        return detect_from_activity(events, targets, rules, store_steps=True)
    return label_from_activity(events, targets, rules)


def _score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    counts_expr = f"array({', '.join(SCORE_COUNTS)})"
    previous = before.selectExpr(
        "target_repo",
        "total_users_starring_repo AS total_before",
        "fake_stars AS fake_before",
        f"{counts_expr} AS counts_before",
    )
    return previous.join(after, "target_repo", "right").selectExpr(
        "* EXCEPT (counts_before)", f"NOT counts_before <=> {counts_expr} AS changed"
    )
