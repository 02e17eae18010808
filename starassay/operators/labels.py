"""The activity detector's repository and account labels, and the score aggregated from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starassay.functions.columns import named_exprs, percent, union_all
from starassay.operators.cohorts import Cohorts, keep_hyperactive
from starassay.rules import CLUSTER, LOW_ACTIVITY, UNKNOWN, ActivityRules
from starassay.toolkit.scratch import materialize
from starassay.toolkit.skew import lookup_join

IS_SUSPECTED = f"fake_acct <> '{UNKNOWN}'"

LABEL_COLUMNS = ("actor", "star_time", "n", "n_repos", "fake_acct")
OVERLAP_COLUMNS = (
    "spammy_repo_overlap",
    "n_spammy_repo_overlap",
    "p_spammy_repo_overlap",
)

SCORE_COUNTS = {
    "total_users_starring_repo": "count(fake_acct)",
    "fake_stars": f"count_if({IS_SUSPECTED})",
    "fake_stars_activity_cluster": f"count_if(fake_acct = '{CLUSTER}')",
    "fake_stars_low_activity": f"count_if(fake_acct = '{LOW_ACTIVITY}')",
    "real_stars": f"count_if(fake_acct = '{UNKNOWN}')",
}
SCORE_COLUMNS = (*SCORE_COUNTS, "p_fake")


class ThresholdColumns:
    """An ``ActivityRules`` substitute that resolves each threshold to the column of that name."""

    def __getattr__(self, threshold: str) -> str:
        return threshold


Thresholds = ActivityRules | ThresholdColumns


def is_suspicious_repo(rules: Thresholds) -> Column:
    """Build a predicate for repositories with a high mean member overlap with their partners."""
    return F.expr(
        f"""n_actor_overlap >= {rules.strong_overlap}
        OR (n_actor_overlap >= {rules.weak_overlap} AND p_actor_overlap >= {rules.weak_share})"""
    )


def in_activity_cluster(rules: Thresholds) -> Column:
    """Build a predicate for accounts with few actions per repository, mostly on suspicious ones."""
    return F.expr(f"""n_spammy_repo_overlap >= {rules.min_spammy}
        AND p_spammy_repo_overlap > {rules.spammy_share}
        AND n / n_repos < {rules.max_rate}""")


def is_low_activity(rules: Thresholds) -> Column:
    """Build a predicate for accounts with almost no activity besides starring the target."""
    return F.expr(f"""n_dates = {rules.low_dates} AND n_repos = {rules.low_repos}
        AND n_orgs = {rules.low_orgs} AND n <= {rules.low_actions}""")


def suspicious_repos(statistics: DataFrame, rules: Thresholds) -> DataFrame:
    """Filter ``partner_statistics`` or ``repo_clusters`` output to suspicious repositories."""
    return statistics.where(is_suspicious_repo(rules))


def label_repos(clusters: DataFrame, rules: Thresholds) -> DataFrame:
    """Add the ``fake_acct`` label to ``repo_clusters`` output."""
    label = F.when(is_suspicious_repo(rules), CLUSTER).otherwise(UNKNOWN)
    return clusters.withColumn("fake_acct", label)


def suspicious_overlap(
    cohorts: Cohorts, suspicious: DataFrame, repo_lists: DataFrame | None = None
) -> DataFrame:
    """Return every member with the list, count and share of its repositories that are suspicious.

    A hyperactive member is joined from whichever list is shorter: its own repositories or the
    cohort's suspicious ones. Other members are joined from their ``shared_repo_lists``, if given.
    """
    hyperactive = _hyperactive_members(cohorts, suspicious)
    cohorts_to_match = (
        cohorts if repo_lists is None else replace(cohorts, members=repo_lists)
    )
    member_side_matches = _match_suspicious_repos(
        cohorts_to_match, suspicious, hyperactive.where("n_repos <= n_suspicious")
    )
    all_hyperactive = keep_hyperactive(cohorts.members)
    hyperactive_interactions = cohorts.touches.join(
        all_hyperactive, list(cohorts.account), "left_semi"
    )
    cohort_side_matches = (
        hyperactive.where("n_repos > n_suspicious")
        .select(*cohorts.keys, "actor")
        .transform(lookup_join, suspicious.select(*cohorts.keys, "repo"), cohorts.keys)
        .transform(
            lookup_join,
            hyperactive_interactions,
            [*cohorts.account, "repo"],
            "left_semi",
        )
    )
    return _with_suspicious_repos(
        cohorts, union_all([member_side_matches, cohort_side_matches])
    )


def label_actors(overlap: DataFrame, rules: Thresholds) -> DataFrame:
    """Add the ``fake_acct`` label of the first matching rule to ``suspicious_overlap`` output."""
    label = F.when(in_activity_cluster(rules), CLUSTER).when(
        is_low_activity(rules), LOW_ACTIVITY
    )
    return overlap.withColumn("fake_acct", label.otherwise(UNKNOWN))


def actor_labels(
    cohorts: Cohorts,
    suspicious: DataFrame,
    rules: Thresholds,
    repo_lists: DataFrame | None = None,
) -> DataFrame:
    """Label every member, omitting the supporting overlap columns.

    This lets the join skip members that cannot reach the required share: hyperactive members whose
    cohort has too few suspicious repositories, and members whose ``shared_repo_lists``, if given,
    are too short. Members whose own counts rule out a cluster bypass the shuffle entirely.
    """
    is_candidate = f"n_repos >= {rules.min_spammy} AND n / n_repos < {rules.max_rate}"
    cohorts_to_match = candidates = replace(
        cohorts, members=cohorts.members.where(is_candidate)
    )
    eligible_hyperactive = _hyperactive_members(candidates, suspicious).where(
        f"n_suspicious / n_repos > {rules.spammy_share}"
    )
    if repo_lists is not None:
        upper_bounds = named_exprs(
            n_spammy_repo_overlap="size(repos)",
            p_spammy_repo_overlap="size(repos) / n_repos",
        )
        eligible_lists = repo_lists.select("*", *upper_bounds).where(
            in_activity_cluster(rules)
        )
        cohorts_to_match = replace(cohorts, members=eligible_lists)
    matched = _with_suspicious_repos(
        candidates,
        _match_suspicious_repos(cohorts_to_match, suspicious, eligible_hyperactive),
    )
    overlap = union_all(
        [matched, cohorts.members.where(f"({is_candidate}) IS NOT TRUE")]
    )
    return label_actors(overlap, rules).selectExpr(*cohorts.keys, *LABEL_COLUMNS)


def restrict_to_repos(cohorts: Cohorts, repos: DataFrame) -> Cohorts:
    """Filter each member's repository list to ``repos``, leaving all counts unchanged."""
    member_keys = [*cohorts.keys, "actor"]
    member_repos = cohorts.members.selectExpr(*member_keys, "explode(repos) AS repo")
    marked = replace(
        cohorts, members=cohorts.members.selectExpr("*", "isnull(repos) AS unlisted")
    )
    matched = _with_suspicious_repos(
        marked, lookup_join(member_repos, repos, [*cohorts.keys, "repo"], "left_semi")
    )
    restricted = matched.selectExpr(
        "*", "IF(unlisted, NULL, spammy_repo_overlap) AS repos"
    )
    return replace(cohorts, members=materialize(restricted[cohorts.members.columns]))


def compute_activity_score(
    labels: DataFrame,
    targets: DataFrame | None = None,
    keys: Sequence[str] = ("target_repo",),
) -> DataFrame:
    """Count each cohort's labels. ``targets`` without members get zeros and a null ``p_fake``."""
    cohort_labels = labels.select(*keys, "fake_acct")
    if targets is not None:
        cohort_labels = union_all([cohort_labels, targets.select(*keys)])
    counts = cohort_labels.groupBy(*keys).agg(*named_exprs(**SCORE_COUNTS))
    return counts.selectExpr(
        "*", f"{percent('fake_stars', 'total_users_starring_repo')} AS p_fake"
    )


def _hyperactive_members(cohorts: Cohorts, suspicious: DataFrame) -> DataFrame:
    """Return hyperactive members of cohorts with suspicious repositories, plus ``n_suspicious``."""
    counts = suspicious.groupBy(*cohorts.keys).agg(
        *named_exprs(n_suspicious="count(*)")
    )
    return lookup_join(keep_hyperactive(cohorts.members), counts, cohorts.keys)


def _match_suspicious_repos(
    cohorts: Cohorts, suspicious: DataFrame, hyperactive: DataFrame
) -> DataFrame:
    """Find the suspicious repositories of all regular members and the given hyperactive ones."""
    member_keys = [*cohorts.keys, "actor"]
    member_repos = union_all(
        [
            cohorts.members.selectExpr(*member_keys, "explode(repos) AS repo"),
            hyperactive.select(*member_keys).join(
                cohorts.touches.drop("n"), list(cohorts.account)
            ),
        ]
    )
    return lookup_join(member_repos, suspicious, [*cohorts.keys, "repo"], "left_semi")


def _with_suspicious_repos(cohorts: Cohorts, matches: DataFrame) -> DataFrame:
    """Attach each member's matches by union and aggregation: one shuffle where a join needs two."""
    member_keys = [*cohorts.keys, "actor"]
    members = cohorts.members.drop("repos")
    agg_exprs = named_exprs(
        **{name: f"max({name})" for name in members.columns if name not in member_keys},
        spammy_repo_overlap="sort_array(collect_list(repo))",
        n_spammy_repo_overlap="count(repo)",
        p_spammy_repo_overlap="count(repo) / max(n_repos)",
    )
    return union_all([members, matches]).groupBy(*member_keys).agg(*agg_exprs)
