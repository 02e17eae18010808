"""DuckDB reference SQL for the queries in ``activity``."""

from starassay.queries.shared_sql import DETECTOR_CTES, sorted_distinct, build_query


def _format_per_facet(template: str, facets: str) -> str:
    return ", ".join(template.format(facet) for facet in facets.split())


_ACTOR_FACETS = "events dates repo org"
_REPO_FACETS = "events dates actor org"
_INTERSECTIONS = "list_sort(list_intersect(a.{0}_set, b.{0}_set)) AS {0}_overlap"
_OVERLAP_SIZES = "len({0}_overlap) AS n_{0}_overlap"
_OVERLAP_RATIOS = "len({0}_overlap) / len(a.{0}_set) AS p_{0}_overlap"
_MEAN_OVERLAP_SIZES = "avg(n_{0}_overlap) AS n_{0}_overlap"
_MEAN_OVERLAP_RATIOS = "avg(p_{0}_overlap) AS p_{0}_overlap"
_UNIONS = "list_sort(list_distinct(flatten(list({0}_overlap)))) AS {0}_overlap"

_SUMMARY_AGGS = f"""
    {sorted_distinct("event")} AS events_set, {sorted_distinct("created_at::DATE")} AS dates_set,
    {sorted_distinct("coalesce(org, 'no org')")} AS org_set,
    min(created_at) AS min_activity, max(created_at) AS max_activity, count(*) AS n"""

_ACTOR_CTES = f"""
actor_sets AS (
    SELECT target_repo, actor, star_time, {_SUMMARY_AGGS},
        {sorted_distinct("repo")} AS repo_set, {sorted_distinct("avatar_url")} AS actor_avatars
    FROM actions GROUP BY ALL
),
actor_pairs AS NOT MATERIALIZED (
    SELECT target_repo, a.actor, b.actor AS actor2, {_format_per_facet(_INTERSECTIONS, _ACTOR_FACETS)},
        {_format_per_facet(_OVERLAP_SIZES, _ACTOR_FACETS)}, {_format_per_facet(_OVERLAP_RATIOS, _ACTOR_FACETS)}
    FROM actor_sets a JOIN actor_sets b USING (target_repo) WHERE a.actor <> b.actor
)"""

_REPO_CTES = f"""
repo_sets AS (
    SELECT target_repo, repo, {_SUMMARY_AGGS}, {sorted_distinct("actor")} AS actor_set,
        min(created_at) FILTER (repo = target_repo AND type = 'WatchEvent') AS star_time
    FROM compared GROUP BY ALL
),
repo_pairs AS (
    SELECT p.target_repo, p.repo, repo2, {_format_per_facet(_INTERSECTIONS, _REPO_FACETS)},
        {_format_per_facet(_OVERLAP_SIZES, _REPO_FACETS)}, {_format_per_facet(_OVERLAP_RATIOS, _REPO_FACETS)}
    FROM partners p JOIN repo_sets a USING (target_repo, repo)
        JOIN repo_sets b ON b.target_repo = p.target_repo AND b.repo = repo2
)"""

STARRING_ACTORS = build_query(DETECTOR_CTES, "SELECT * EXCLUDE (run) FROM cohort")

COHORT_ACTIONS = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, actor, event, created_at::DATE AS date, created_at, avatar_url, repo,
        org, payload, repo IS NOT DISTINCT FROM target_repo AS is_target_repo,
        type = 'WatchEvent' AS is_star
    FROM actions""",
)

ACTOR_ACTIVITY = build_query(
    DETECTOR_CTES,
    _ACTOR_CTES,
    """SELECT target_repo, actor, events_set AS events, min_activity, max_activity, star_time,
        dates_set AS dates, n, actor_avatars, repo_set AS repos, org_set AS orgs,
        len(events_set) AS n_events, len(dates_set) AS n_dates, len(repo_set) AS n_repos,
        len(org_set) AS n_orgs, n / n_repos AS actions_per_repo
    FROM actor_sets""",
)

HYPERACTIVE_ACTORS = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, actor, n_repos, n,
        n / sum(n) OVER (PARTITION BY target_repo) AS share_of_actions
    FROM members QUALIFY n_repos > 200""",
)

ACTOR_PAIRS = build_query(
    DETECTOR_CTES,
    _ACTOR_CTES,
    "FROM actor_pairs WHERE target_repo IN (SELECT target_repo FROM targets WHERE drill_down)",
)

ACTOR_SIMILARITY = build_query(
    DETECTOR_CTES,
    _ACTOR_CTES,
    f"""SELECT target_repo, actor, {_format_per_facet(_MEAN_OVERLAP_SIZES, _ACTOR_FACETS)},
        {_format_per_facet(_MEAN_OVERLAP_RATIOS, _ACTOR_FACETS)}, {_format_per_facet(_UNIONS, _ACTOR_FACETS)}
    FROM cohort LEFT JOIN actor_pairs USING (target_repo, actor) GROUP BY ALL""",
)

SUSPICIOUS_OVERLAP = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, actor, n_repos, spammy AS spammy_repo_overlap,
        len(spammy) AS n_spammy_repo_overlap, len(spammy) / n_repos AS p_spammy_repo_overlap
    FROM members JOIN evidence USING (target_repo, actor)""",
)

ACTOR_LABELS = build_query(
    DETECTOR_CTES, "SELECT * EXCLUDE (run, suspected) FROM verdicts"
)

ACTOR_SUMMARY = f"""
SELECT a.* EXCLUDE (actions_per_repo), s.* EXCLUDE (target_repo, actor), actions_per_repo,
    o.* EXCLUDE (target_repo, actor, n_repos), fake_acct
FROM ({ACTOR_ACTIVITY}) a JOIN ({ACTOR_SIMILARITY}) s USING (target_repo, actor)
    JOIN ({SUSPICIOUS_OVERLAP}) o USING (target_repo, actor)
    JOIN ({ACTOR_LABELS}) USING (target_repo, actor)"""

REPO_ACTIVITY = build_query(
    DETECTOR_CTES,
    _REPO_CTES,
    """SELECT target_repo, repo, events_set AS events, min_activity, max_activity, star_time,
        dates_set AS dates, n, org_set AS orgs, len(events_set) AS n_events,
        len(dates_set) AS n_dates, len(actor_set) AS n_actors, len(org_set) AS n_orgs,
        n / n_actors AS actions_per_actor
    FROM repo_sets""",
)

REPO_MEMBERS = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, repo, actor, n, EXISTS (
        FROM partners p JOIN visits w ON w.target_repo = p.target_repo AND w.repo = p.repo2
        WHERE p.target_repo = v.target_repo AND p.repo = v.repo AND w.actor = v.actor
    ) AS in_overlap
    FROM visits v""",
)

REPO_PAIRS = build_query(DETECTOR_CTES, _REPO_CTES, "FROM repo_pairs")

SUSPICIOUS_REPOS = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, repo, n_actors, n_partners, total / n_partners AS n_actor_overlap,
        n_actor_overlap / n_actors AS p_actor_overlap
    FROM suspicious""",
)

REPO_LABELS = build_query(
    DETECTOR_CTES,
    _REPO_CTES,
    f"""SELECT target_repo, repo, min_activity, max_activity, star_time, n,
        len(actor_set) AS n_actors, count(*) AS n_partners, {_format_per_facet(_MEAN_OVERLAP_SIZES, _REPO_FACETS)},
        {_format_per_facet(_MEAN_OVERLAP_RATIOS, _REPO_FACETS)}, {_format_per_facet(_UNIONS, "events dates org")},
        n / len(actor_set) AS actions_per_actor,
        if(total IS NULL, 'unknown', 'suspected-activity_cluster') AS fake_acct
    FROM repo_sets JOIN repo_pairs USING (target_repo, repo)
        LEFT JOIN suspicious USING (target_repo, repo)
    GROUP BY ALL""",
)

REPO_CLUSTERS = f"""
SELECT a.* EXCLUDE (actions_per_actor), n_partners, COLUMNS('_overlap$'), a.actions_per_actor
FROM ({REPO_ACTIVITY}) a JOIN ({REPO_LABELS}) USING (target_repo, repo)"""
