"""DuckDB SQL equivalents of the queries in ``networks`` that have exact, deterministic results."""

from starassay.queries.shared_sql import DETECTOR_CTES, STAR_CTES, build_query

_LOCKSTEP_CTE = """
in_step AS (
    SELECT a.actor, b.actor AS actor2, count(*) AS repos_in_step,
        avg(abs(epoch(a.star_time - b.star_time))) AS mean_gap_seconds,
        min(least(a.star_time, b.star_time)) AS first_at
    FROM stars a JOIN stars b USING (repo)
    WHERE a.actor <> b.actor AND abs(epoch(a.star_time - b.star_time)) <= 600
    GROUP BY ALL HAVING count(*) >= 3
)"""


def _build_similarity_query(
    key_col: str, item_col: str, overlap_col: str, min_size: int, min_jaccard: float
) -> str:
    return build_query(
        STAR_CTES,
        f"""sized AS (
            SELECT *, count(*) OVER (PARTITION BY {key_col}) AS n FROM stars QUALIFY n >= {min_size}
        )""",
        f"""SELECT a.{key_col}, b.{key_col} AS {key_col}2, count(*) AS {overlap_col},
            count(*) / (max(a.n + b.n) - count(*)) AS jaccard
        FROM sized a JOIN sized b USING ({item_col}) WHERE a.{key_col} < b.{key_col}
        GROUP BY ALL HAVING jaccard >= {min_jaccard}""",
    )


STAR_BURSTS = build_query(
    STAR_CTES,
    "daily AS (SELECT repo, star_time::DATE AS date, count(*) AS n FROM stars GROUP BY ALL)",
    """burst_days AS (
        SELECT d.*, coalesce(sum(e.n), 0) AS earlier
        FROM daily d LEFT JOIN daily e ON e.repo = d.repo AND d.date - e.date BETWEEN 1 AND 28
        WHERE d.n >= 5 GROUP BY ALL HAVING 28 * d.n > 5 * earlier
    )""",
    """SELECT repo, min(date) AS start_date, max(date) AS end_date, sum(n)::BIGINT AS stars,
        max(n) AS peak_stars, arg_min(earlier, date) / 28 AS baseline
    FROM (SELECT *, rank() OVER (PARTITION BY repo ORDER BY date)::INT AS place FROM burst_days)
    GROUP BY repo, date - place""",
)

DORMANT_ACCOUNT_STARS = build_query(
    STAR_CTES,
    """SELECT target_repo, actor, star_time,
        max(created_at) FILTER (created_at < star_time) AS previous_at,
        floor(epoch(star_time - previous_at) / 86400)::INT AS silent_days,
        min(created_at) FILTER (created_at > star_time) AS next_at
    FROM stars JOIN targets ON repo = target_repo JOIN log USING (actor)
    GROUP BY 1, 2, 3 HAVING silent_days >= 180""",
)

LOCKSTEP_ACCOUNT_PAIRS = build_query(
    STAR_CTES, _LOCKSTEP_CTE, "FROM in_step WHERE actor < actor2"
)

LOCKSTEP_RINGS = build_query(
    STAR_CTES,
    _LOCKSTEP_CTE,
    """reach AS (
        SELECT actor, actor AS other FROM in_step
        UNION SELECT reach.actor, actor2 FROM reach JOIN in_step ON in_step.actor = other
    )""",
    """SELECT actor, min(other) AS ring_id, count(*) AS ring_size, n_links
    FROM reach JOIN (SELECT actor, count(*) AS n_links FROM in_step GROUP BY ALL) USING (actor)
    GROUP BY ALL""",
)

IDENTICAL_FOOTPRINTS = build_query(
    STAR_CTES,
    """SELECT actor, min(actor) OVER (PARTITION BY repos) AS group_id,
        count(*) OVER (PARTITION BY repos) AS group_size, repos
    FROM (SELECT actor, list(repo ORDER BY repo) AS repos FROM stars GROUP BY ALL)
    WHERE len(repos) >= 3 QUALIFY group_size >= 3""",
)

APPROX_SIMILAR_ACCOUNTS = _build_similarity_query(
    "actor", "repo", "shared_repos", 5, 0.8
)

APPROX_SIMILAR_REPOS = _build_similarity_query(
    "repo", "actor", "shared_stargazers", 4, 0.5
)

SUSPICIOUS_REPO_GROUPS = build_query(
    DETECTOR_CTES,
    "nodes AS (SELECT target_repo, repo FROM suspicious WHERE repo <> target_repo)",
    """reach AS (
        SELECT target_repo, repo, repo AS other FROM nodes
        UNION
        SELECT r.target_repo, r.repo, repo2
        FROM reach r JOIN partners p ON p.target_repo = r.target_repo AND p.repo = other
            JOIN nodes n ON n.target_repo = r.target_repo AND n.repo = repo2
    )""",
    """SELECT target_repo, repo, min(other) AS group_id, count(*) AS group_size
    FROM reach GROUP BY ALL""",
)

SUSPICION_PROPAGATION = build_query(
    STAR_CTES,
    """links AS (
        SELECT 'actor' AS kind, actor AS name, repo AS other FROM stars
        UNION ALL SELECT 'repo', repo, actor FROM stars
    )""",
    """nodes AS (
        SELECT kind, name, count(*) AS degree, coalesce(bool_or(is_fake), false) AS is_seed
        FROM links LEFT JOIN reviewed_accounts ON kind = 'actor' AND login = name GROUP BY ALL
    )""",
    """walk AS (
        SELECT *, is_seed::DOUBLE AS score, 0 AS iteration FROM nodes
        UNION ALL
        SELECT n.*, 0.15 * n.is_seed::DOUBLE + 0.85 * sum(score / w.degree), max(iteration) + 1
        FROM walk w JOIN links l USING (kind, name)
            JOIN nodes n ON n.kind <> w.kind AND n.name = other
        WHERE iteration < 20 GROUP BY n.kind, n.name, n.degree, n.is_seed
    )""",
    "SELECT kind, name, is_seed, score FROM walk WHERE iteration = 20",
)

STAR_GRAPH_CORE = build_query(
    STAR_CTES,
    """peeled AS (
        SELECT actor, repo, false AS is_final FROM stars
        UNION ALL
        SELECT actor, repo, bool_and(stays) OVER () FROM (
            SELECT *, least(count(*) OVER (PARTITION BY actor),
                count(*) OVER (PARTITION BY repo)) >= 4 AS stays
            FROM peeled WHERE NOT is_final
        ) QUALIFY stays
    )""",
    " UNION ALL ".join(
        f"""SELECT '{node_type}' AS kind, {node_type} AS name, count(is_final) AS core_degree,
            count(*) AS degree
        FROM stars LEFT JOIN (FROM peeled WHERE is_final) USING (actor, repo)
        GROUP BY ALL HAVING core_degree > 0"""
        for node_type in ("actor", "repo")
    ),
)
