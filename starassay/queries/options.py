"""Options and execution context shared by all queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from starassay.jobs.results import read_published_labels, published_results
from starassay.jobs.scorecard import DETECTORS
from starassay.operators.cohorts import get_first_stars
from starassay.plans.activity import (
    ActivityResult,
    ActivityClassification,
    detect_from_activity,
    label_from_activity,
)
from starassay.plans.profiles import ProfileResult, detect_from_profiles
from starassay.rules import (
    DEFAULT_ACTIVITY_RULES,
    DEFAULT_DAYS,
    DEFAULT_PROFILE_RULES,
    ActivityRules,
    DayRange,
    ProfileRules,
)
from starassay.sources.archive import archive_table
from starassay.sources.inputs import Inputs
from starassay.toolkit.scratch import materialize, new_scratch_path
from starassay.toolkit.tables import Table, store


@dataclass(frozen=True)
class Options:
    """Query configuration. Each query uses only the options relevant to it.

    Attributes:
        output: Directory for result tables. Defaults to an application-scoped temporary directory.
        days: Date range of the archive shards that the activity detector reads.
        tables: Path overrides for input tables outside the data directory, keyed by table name.
        labels: Output directory or label table of a previous run, used as input for reports.
            By default, reports run the activity detector first.
        baseline: Last shard date of the baseline run for label changes. ``None`` compares against
            the results already published in ``output``.
        run_id: ID of a resumable run. By default, resumes an interrupted run or starts a new one.
        repo: Repository to score on demand.
        detectors: Detectors to run in the combined job.
        redo: Dates whose months the monthly backfill recomputes.
        landing: Directory that a streaming job watches. By default, it replays the stored table.
        interval: Trigger interval for streaming jobs. By default, they stop once caught up.
    """

    output: str | None = None
    days: DayRange = DEFAULT_DAYS
    activity_rules: ActivityRules = DEFAULT_ACTIVITY_RULES
    profile_rules: ProfileRules = DEFAULT_PROFILE_RULES
    tables: Mapping[str, str] = field(default_factory=dict)
    labels: str | None = None
    baseline: date | None = date(2023, 9, 30)
    run_id: str | None = None
    repo: str | None = None
    detectors: tuple[str, ...] = DETECTORS
    redo: tuple[date, ...] = ()
    landing: str | None = None
    interval: str | None = None


DEFAULT_OPTIONS = Options()


@dataclass(frozen=True)
class Run(Inputs):
    """Execution context for one query run: input tables, options and output directory."""

    options: Options = DEFAULT_OPTIONS

    @cached_property
    def output(self) -> str:
        """The output directory for this run's tables."""
        return self.options.output or new_scratch_path(self.spark)

    def path(self, name: str) -> str:
        """Return the named table's path, applying any override from the options."""
        return self.options.tables.get(name) or super().path(name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named result table and read it back."""
        return store(df, f"{self.output}/{name}")

    def working_archive(self) -> Table:
        """Get or create the date-partitioned archive copy that incoming files are merged into."""
        archive = archive_table(self.spark, f"{self.output}/archive")
        return (
            archive
            if archive.exists()
            else archive.replace(self.table("archive_events"))
        )

    def events_in_range(self) -> DataFrame:
        """Return flattened events from the shards in the configured date range."""
        return self.events(self.options.days)

    def verdicts(self) -> ActivityClassification:
        """Return the activity detector's labels and scores for the watch list."""
        rules = self.options.activity_rules
        return label_from_activity(self.events_in_range(), self.targets(), rules)

    def labels(self) -> DataFrame:
        """Return the watch list's actor labels, reusing a previous run's if configured."""
        if not (path := self.options.labels):
            return self.verdicts().actor_labels
        results = published_results(self.spark, path)
        return (
            read_published_labels(results)
            if results.current()
            else Table(self.spark, path).read()
        )

    def evidence(self, targets: DataFrame | None = None) -> ActivityResult:
        """Return all activity detector tables for ``targets``, defaulting to the watch list."""
        targets = self.targets() if targets is None else targets
        return detect_from_activity(
            self.events_in_range(), targets, self.options.activity_rules
        )

    def profile_result(self) -> ProfileResult:
        """Return the profile detector's results for the watch list."""
        rules = self.options.profile_rules
        return detect_from_profiles(
            self.stargazers(), self.profiles(), self.targets(), rules
        )

    def star_graph(self) -> DataFrame:
        """Materialize the edges between accounts and all repositories they have ever starred."""
        return materialize(get_first_stars(self.events()))

    def known_fakes(self) -> DataFrame:
        """Return accounts confirmed fake by manual review, as a single ``actor`` column."""
        return (
            self.table("reviewed_accounts")
            .where("is_fake")
            .selectExpr("login AS actor")
        )
