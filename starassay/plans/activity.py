"""Activity detector: computes labels, scores and supporting evidence from an event log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from starassay.functions.events import IS_STAR
from starassay.operators import actors, labels, repos
from starassay.operators.cohorts import (
    Cohorts,
    extract_account_traits,
    expand_actions_per_target,
    cohort_actions,
    materialize_member_actions,
    starring_actors,
    stored_by_account,
    summarise_cohorts,
)
from starassay.rules import DEFAULT_ACTIVITY_RULES, ActivityRules
from starassay.toolkit.scratch import materialize, materialize_bucketed


class _locked_cached_property(cached_property):
    """A thread-safe cached property, computed once even with concurrent writer threads."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


@dataclass
class ActivityClassification:
    """Labels and scores for one run. Each step is computed on first access and cached.

    Attributes:
        cohort: Output of ``starring_actors``, materialized or built from rows bucketed by account.
        traits: Output of ``extract_account_traits`` for the cohort, from rows bucketed by account.
        targets: Targets that get a score row even if their cohort is empty.
        scope: Extra key columns in ``cohort`` and ``traits`` that identify independent runs.
        store_steps: Whether to also materialize repository pairs for reuse across results.
    """

    cohort: DataFrame
    traits: DataFrame
    targets: DataFrame | None
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES
    scope: Sequence[str] = ()
    store_steps: bool = False

    @_locked_cached_property
    def cohorts(self) -> Cohorts:
        """Cohort members with their activity counts and repositories."""
        return summarise_cohorts(
            self.cohort, self.traits, self.rules.max_repos, self.scope
        )

    @_locked_cached_property
    def shared_lists(self) -> DataFrame:
        """Each member's candidate repositories for pairing."""
        repo_lists = repos.shared_repo_lists(self.cohorts, self.rules.min_shared)
        return materialize_bucketed(
            repo_lists, [*self.cohorts.keys, "block"], shuffled=True
        )

    @_locked_cached_property
    def shared_members(self) -> DataFrame:
        """Pairs of partner repositories and the members they share."""
        return repos.shared_members(
            self.cohorts, self.rules.min_shared, self.shared_lists
        )

    @_locked_cached_property
    def partner_counts(self) -> DataFrame:
        """``shared_members`` without the member arrays."""
        counts = self.shared_members.drop("actor_overlap")
        return materialize(counts) if self.store_steps else counts

    @_locked_cached_property
    def partner_statistics(self) -> DataFrame:
        """Statistics on each repository's overlap with its partners."""
        return repos.partner_statistics(self.partner_counts, self.cohorts.keys)

    @_locked_cached_property
    def suspicious_repos(self) -> DataFrame:
        """Repositories flagged for clustered cohort activity."""
        return materialize(labels.suspicious_repos(self.partner_statistics, self.rules))

    @_locked_cached_property
    def suspicious_overlap(self) -> DataFrame:
        """The suspicious repositories that each member interacted with."""
        return labels.suspicious_overlap(
            self.cohorts, self.suspicious_repos, self.shared_lists
        )

    @_locked_cached_property
    def actor_labels(self) -> DataFrame:
        """The classification label for each member."""
        suspicious = self.suspicious_repos
        repo_lists = self.shared_lists
        return labels.actor_labels(self.cohorts, suspicious, self.rules, repo_lists)

    @_locked_cached_property
    def scores(self) -> DataFrame:
        """Label counts and the percentage of fake stars per cohort."""
        return labels.compute_activity_score(
            self.actor_labels, self.targets, self.cohorts.keys
        )


@dataclass(kw_only=True)
class ActivityResult(ActivityClassification):
    """Classification results with their supporting evidence tables.

    Attributes:
        activity: Output of ``materialize_member_actions``, with payloads if ``store_steps`` is set.
        events: The run's flattened events, rescanned by ``actions`` if ``activity`` lacks payloads.
    """

    events: DataFrame
    activity: DataFrame

    @classmethod
    def of_cohort(
        cls,
        cohort: DataFrame,
        events: DataFrame,
        targets: DataFrame | None,
        rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
        store_steps: bool = False,
    ) -> ActivityResult:
        """Build a result from materialized ``starring_actors``, extracting member actions once.

        The cohort and its actions use the same bucketing because most tables join the two.
        """
        activity = materialize_member_actions(events, cohort, with_payloads=store_steps)
        cohort = materialize_bucketed(cohort, ["actor"])
        traits = extract_account_traits(activity)
        return cls(
            cohort,
            traits,
            targets,
            rules,
            (),
            store_steps,
            events=events,
            activity=activity,
        )

    @_locked_cached_property
    def actions(self) -> DataFrame:
        """All actions by each target's cohort members."""
        if "payload" in self.activity.columns:
            return expand_actions_per_target(self.activity, self.cohort)
        return cohort_actions(self.events, self.cohort)

    @_locked_cached_property
    def actor_activity(self) -> DataFrame:
        """Activity aggregated to one row per member."""
        return actors.actor_activity(self.activity, self.cohort)

    @_locked_cached_property
    def actor_similarity(self) -> DataFrame:
        """Each member's similarity to the rest of its cohort."""
        return actors.actor_similarity(self.activity, self.cohort)

    @_locked_cached_property
    def actors(self) -> DataFrame:
        """The full actor table: activity, similarity, suspicious overlap and label."""
        member_keys = ["target_repo", "actor"]
        actor_labels = labels.label_actors(
            self.suspicious_overlap, self.rules
        ).selectExpr(
            *member_keys,
            "n / n_repos AS actions_per_repo",
            *labels.OVERLAP_COLUMNS,
            "fake_acct",
        )
        return actors.actor_similarity(self.activity, self.cohort, actor_labels)

    @_locked_cached_property
    def repo_activity(self) -> DataFrame:
        """Activity aggregated by cohort and repository."""
        return repos.repo_activity(self.activity, self.cohorts)

    @_locked_cached_property
    def repo_members(self) -> DataFrame:
        """Each repository's members, with interaction counts and timestamps."""
        interactions = repos.aggregate_timed_interactions(self.activity)
        return repos.repo_members(
            self.cohorts, self.rules.min_shared, interactions, self._own_lists
        )

    @_locked_cached_property
    def repo_pairs(self) -> DataFrame:
        """Overlap metrics for each pair of partner repositories."""
        return repos.repo_pairs(self.shared_members, self._shared_repos)

    @_locked_cached_property
    def repo_clusters(self) -> DataFrame:
        """Each repository's activity and mean overlap with its partners."""
        pairs = repos.repo_pairs(self.partner_counts, self._shared_repos)
        return repos.repo_clusters(pairs, self._shared_repos)

    @_locked_cached_property
    def repo_labels(self) -> DataFrame:
        """The full repository table: ``repo_clusters`` with labels."""
        return labels.label_repos(self.repo_clusters, self.rules)

    @_locked_cached_property
    def _shared_repos(self) -> DataFrame:
        return materialize(
            repos.repo_activity(self.activity, self.cohorts, self._own_lists)
        )

    @_locked_cached_property
    def _own_lists(self) -> DataFrame:
        repo_lists = self.shared_lists.select("target_repo", "actor", "repos")
        return (
            materialize_bucketed(repo_lists, ["actor"])
            if self.store_steps
            else repo_lists
        )


def label_from_activity(
    events: DataFrame,
    targets: DataFrame | None = None,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    scope: Sequence[str] = (),
) -> ActivityClassification:
    """Label the stargazers of ``targets``, or of every starred repository, from flattened events.

    Scans the log twice if ``targets`` is given and once otherwise, without reading payloads. With a
    ``scope``, each distinct scope key is an independent run, and empty cohorts get no score row.
    An array-typed scope column assigns an event to multiple runs but materializes it only once.
    """
    array_cols = [
        name for name in scope if isinstance(events.schema[name].dataType, ArrayType)
    ]
    scalar_cols = [name for name in scope if name not in array_cols]
    base_cols = [*scope, "actor", "repo", "org"]
    if targets is None:
        # Most accounts are members, so materialize them all and derive cohorts from the buckets.
        created_at_expr = (
            f"IF({IS_STAR}, created_at, to_date(created_at)) AS created_at"
        )
        projected = events.selectExpr(
            *base_cols, created_at_expr, f"IF({IS_STAR}, type, NULL) AS type"
        )
        activity = _once_per_run(
            stored_by_account(projected, None, scalar_cols), array_cols
        )
        cohort = starring_actors(activity, scope=scope)
    else:
        cohort = materialize(
            starring_actors(_once_per_run(events, array_cols), targets, scope)
        )
        projected = events.selectExpr(*base_cols, "to_date(created_at) AS created_at")
        activity = _once_per_run(
            stored_by_account(projected, cohort, scalar_cols), array_cols
        )
    traits = extract_account_traits(activity, scope=scope)
    return ActivityClassification(
        cohort, traits, None if scope else targets, rules, scope
    )


def detect_from_activity(
    events: DataFrame,
    targets: DataFrame | None = None,
    rules: ActivityRules = DEFAULT_ACTIVITY_RULES,
    store_steps: bool = False,
) -> ActivityResult:
    """Label stargazers as in ``label_from_activity`` and include the evidence tables.

    Set ``store_steps`` when reading multiple tables. Computing all of them then scans the log
    twice, parses each member's events once and generates repository pairs once.
    """
    cohort = materialize(starring_actors(events, targets))
    return ActivityResult.of_cohort(cohort, events, targets, rules, store_steps)


def _once_per_run(events: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    for name in array_cols:
        events = events.selectExpr(f"* EXCEPT ({name})", f"explode({name}) AS {name}")
    return events
