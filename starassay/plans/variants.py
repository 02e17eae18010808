"""Batch multiple activity detector runs in one pass: per month, request, rule set or name variant."""

from __future__ import annotations

from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame

from starassay.functions.columns import explode_literals, named_exprs, union_all
from starassay.functions.times import parse_short_date
from starassay.operators import labels
from starassay.operators.cohorts import (
    Cohorts,
    extract_account_traits,
    filter_cohort_events,
    star_events,
    starring_actors,
)
from starassay.operators.identities import with_current_names
from starassay.plans.activity import ActivityClassification, label_from_activity
from starassay.rules import (
    DEFAULT_ACTIVITY_RULES,
    DEFAULT_DAYS,
    REPO_NAME_PATTERN,
    ActivityRules,
    DayRange,
)
from starassay.toolkit.scratch import (
    enable_bucketed_joins,
    materialize,
    materialize_bucketed,
)
from starassay.toolkit.skew import lookup_join, salted_join

SCAN_RANGE = ("first_day", "last_day")
SCAN_KEY = (*SCAN_RANGE, "target_repo")

_RULE_SETS_PER_PASS = 32


def monthly_scores(
    events: DataFrame, targets: DataFrame, rules: ActivityRules = DEFAULT_ACTIVITY_RULES
) -> DataFrame:
    """Score each target and ``month`` that has stars, using only that month's shards."""
    monthly_events = events.selectExpr("*", "trunc(day, 'month') AS month")
    scores = label_from_activity(monthly_events, targets, rules, ["month"]).scores
    return scores.selectExpr("target_repo", "* EXCEPT (target_repo)")


def rename_aware_scores(
    history: DataFrame,
    targets: DataFrame,
    days: DayRange = DEFAULT_DAYS,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
) -> DataFrame:
    """Compute scores with account and repository renames resolved, plus counts by original name.

    ``history`` must be the full log, since a rename after ``days`` still sets the current name.
    Events unaffected by renames are shuffled and materialized once for both name variants.
    """
    events = history.where(days.holds()).selectExpr(
        "*", "actor AS own_actor", "repo AS own_repo"
    )
    name_variants_expr = """inline(IF(
        actor <=> own_actor AND repo <=> own_repo,
        array(struct(actor, repo, array(false, true) AS renamed)),
        array(
            struct(own_actor AS actor, own_repo AS repo, array(false) AS renamed),
            struct(actor, repo, array(true) AS renamed))))"""
    variants = with_current_names(events, history).selectExpr(
        "type", "org", "created_at", name_variants_expr
    )
    runs = targets.selectExpr("target_repo", "explode(array(false, true)) AS renamed")
    with enable_bucketed_joins(history.sparkSession):
        actor_labels = label_from_activity(
            variants, targets, rules, ["renamed"]
        ).actor_labels
        scores = materialize(
            labels.compute_activity_score(
                actor_labels, runs, ["renamed", "target_repo"]
            )
        )
    return scores.groupBy("target_repo").agg(
        *named_exprs(
            **{
                name: f"max({name}) FILTER (WHERE renamed)"
                for name in labels.SCORE_COLUMNS
            },
            total_by_name="max(total_users_starring_repo) FILTER (WHERE NOT renamed)",
            fake_by_name="max(fake_stars) FILTER (WHERE NOT renamed)",
        )
    )


def validate_scan_requests(
    requests: DataFrame, defaults: DayRange = DEFAULT_DAYS
) -> DataFrame:
    """Add ``first_day``, ``last_day`` and, for invalid requests, an error code in ``refusal``."""
    bounds = named_exprs(
        first_day=f"nvl2(start_yymmdd, {parse_short_date('start_yymmdd')}, DATE '{defaults.first}')",
        last_day=f"nvl2(end_yymmdd, {parse_short_date('end_yymmdd')}, DATE '{defaults.last}')",
    )
    error_code_expr = rf"""CASE
        WHEN (target_repo RLIKE r'\A{REPO_NAME_PATTERN}\z') IS NOT TRUE THEN 'bad_repo'
        WHEN (first_day <= last_day) IS NOT TRUE THEN 'bad_range' END"""
    return requests.select("*", *bounds).select(
        "*", *named_exprs(refusal=error_code_expr)
    )


def score_scans(
    events: DataFrame, scans: DataFrame, rules: ActivityRules = DEFAULT_ACTIVITY_RULES
) -> DataFrame:
    """Score each distinct ``(first_day, last_day, target_repo)`` in ``scans``.

    Scans with the same date range reuse the aggregates of accounts they share. Both range joins are
    salted to handle skew, since a repository or account may have many events and many ranges.
    """
    in_range = "day >= first_day AND day <= last_day"
    events = events.select("actor", "type", "repo", "org", "created_at", "day")
    requests = scans.withColumnRenamed("target_repo", "repo")
    stars = materialize(
        lookup_join(star_events(events), requests, ["repo"], "left_semi")
    )
    target_stars = salted_join(stars, requests, ["repo"]).where(in_range)
    cohort = materialize(starring_actors(target_stars, scope=SCAN_RANGE))
    ranges = cohort.select(*SCAN_RANGE, "actor").distinct()
    activity = salted_join(
        materialize(filter_cohort_events(events, cohort)), ranges, ["actor"]
    )
    traits = extract_account_traits(activity.where(in_range), scope=SCAN_RANGE)
    traits = materialize_bucketed(traits, [*SCAN_RANGE, "actor"])
    return ActivityClassification(cohort, traits, scans, rules, SCAN_RANGE).scores


def score_rule_sets(
    classification: ActivityClassification, rule_sets: DataFrame
) -> DataFrame:
    """Compute a run's scores for each row of ``rule_sets``.

    Repository overlap is expensive but independent of these thresholds, so it is computed once.
    Rule sets are configuration, so they are inlined into the plan as literals in small batches.
    Member rows are replicated per rule set, keeping only repositories flagged within the batch.
    """
    statistics = materialize(classification.partner_statistics)
    batches = list(batched(rule_sets.toLocalIterator(), _RULE_SETS_PER_PASS)) or [()]
    return union_all(
        _compute_rule_set_scores(
            explode_literals(batch, rule_sets.schema.toNullable().toDDL()),
            classification.cohorts,
            statistics,
            classification.targets,
        )
        for batch in batches
    )


def _compute_rule_set_scores(
    rule_sets: Column,
    cohorts: Cohorts,
    statistics: DataFrame,
    targets: DataFrame | None,
) -> DataFrame:
    rules = labels.ThresholdColumns()
    keys = ("rule_set", *cohorts.keys)
    suspicious = labels.suspicious_repos(statistics.select("*", rule_sets), rules)
    suspicious = materialize(suspicious.select(*keys, "repo"))
    cohorts = labels.restrict_to_repos(cohorts, suspicious.drop("rule_set").distinct())
    cohorts = replace(
        cohorts, members=cohorts.members.select("*", rule_sets), keys=keys
    )
    actor_labels = labels.actor_labels(cohorts, suspicious, rules)
    runs = None if targets is None else targets.select("*", rule_sets)
    return labels.compute_activity_score(actor_labels, runs, keys)
