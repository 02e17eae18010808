"""DuckDB SQL equivalents of the queries in ``scores``."""

from starassay.queries.shared_sql import (
    DETECTOR_CTES,
    IN_2023,
    ARCHIVE_LINE_CTES,
    STARGAZER_CTES,
    EVENT_LOG_CTE,
    STAR_CTES,
    detector,
    build_query,
)

_SELECT_SCORES = "SELECT * EXCLUDE (run) FROM scores"
_TARGETS_FOR_BOTH_RUNS = "SELECT unnest([0, 1]) AS run, target_repo FROM targets"

RUN_ACTIVITY_DETECTOR = build_query(DETECTOR_CTES, _SELECT_SCORES)

RESCORE_SINGLE_TARGET = build_query(
    EVENT_LOG_CTE,
    detector(watched="SELECT 0 AS run, 'quorvane/tessellary' AS target_repo"),
    _SELECT_SCORES,
)

INVESTIGATE_SUSPICIOUS_REPOS = build_query(
    DETECTOR_CTES,
    """timed AS (
        SELECT target_repo, repo, actor, count(*) AS n, min(created_at) AS first_at,
            max(created_at) AS last_at,
            min(created_at) FILTER (type = 'WatchEvent') AS repo_star_time
        FROM compared SEMI JOIN suspicious USING (target_repo, repo) GROUP BY ALL
    )""",
    """SELECT target_repo, repo, actor, t.n, EXISTS (
        FROM partners p JOIN visits w ON w.target_repo = p.target_repo AND w.repo = p.repo2
        WHERE p.target_repo = t.target_repo AND p.repo = t.repo AND w.actor = t.actor
    ) AS in_overlap, fake_acct, star_time, first_at, last_at, repo_star_time
    FROM timed t JOIN verdicts USING (target_repo, actor)""",
)

PUBLISH_LABEL_CHANGES = build_query(
    EVENT_LOG_CTE,
    detector(
        events=f"""FROM (SELECT unnest([0, 1]) AS run, * FROM log)
            WHERE {IN_2023} AND (run = 1 OR month(day) <= 9)""",
        watched=_TARGETS_FOR_BOTH_RUNS,
    ),
    """SELECT target_repo, actor, a.fake_acct AS old_label, b.fake_acct AS new_label,
        CASE WHEN NOT b.suspected THEN 'cleared' WHEN a.suspected THEN 'relabelled'
            ELSE 'flagged' END AS change,
        a.n AS n_before, b.n AS n_after, coalesce(a.n = b.n, false) AS caused_by_others
    FROM (FROM verdicts WHERE run = 1) b
        LEFT JOIN (FROM verdicts WHERE run = 0) a USING (target_repo, actor)
    WHERE coalesce(a.fake_acct, 'unknown') <> b.fake_acct""",
)

RUN_ALL_DETECTORS = build_query(
    DETECTOR_CTES,
    STARGAZER_CTES,
    """logins AS (
        SELECT target_repo, login, bool_or(suspected) AS suspected, bool_or(flagged) AS flagged
        FROM (SELECT *, actor AS login FROM verdicts UNION ALL BY NAME FROM classified) GROUP BY ALL
    )""",
    """SELECT target_repo, p_fake AS activity_p_fake, profile_p_fake, count(login) AS accounts,
        count(*) FILTER (suspected AND flagged) AS suspected_by_both,
        count(*) FILTER (suspected OR flagged) AS suspected_by_either,
        100 * suspected_by_either / nullif(count(login), 0) AS combined_p_fake
    FROM scores LEFT JOIN logins USING (target_repo) LEFT JOIN (
        SELECT target_repo, 100 * avg(flagged::INT) AS profile_p_fake FROM classified GROUP BY ALL
    ) USING (target_repo)
    GROUP BY 1, 2, 3""",
)

RUN_SCAN_REQUESTS = build_query(
    EVENT_LOG_CTE,
    r"""bounded AS (
        SELECT *,
            try_strptime('20' || regexp_extract(coalesce(start_yymmdd, '230101'), '^\d{6}$'),
                '%Y%m%d') AS first_day,
            try_strptime('20' || regexp_extract(coalesce(end_yymmdd, '231231'), '^\d{6}$'),
                '%Y%m%d') AS last_day,
            CASE WHEN NOT regexp_full_match(coalesce(target_repo, ''), '[\w.-]+/[\w.-]+')
                THEN 'bad_repo'
                WHEN NOT coalesce(first_day <= last_day, false) THEN 'bad_range' END AS refusal,
            if(refusal IS NULL, concat(first_day, last_day), NULL) AS run
        FROM scan_requests
    )""",
    detector(
        events="""FROM log JOIN (SELECT DISTINCT run, first_day, last_day FROM bounded)
            ON day BETWEEN first_day AND last_day""",
        watched="SELECT DISTINCT run, target_repo FROM bounded",
    ),
    """SELECT request_id, target_repo,
        coalesce(refusal, if(total_users_starring_repo = 0, 'no_stars', 'scored')) AS status,
        scores.* EXCLUDE (run, target_repo)
    FROM bounded LEFT JOIN scores USING (run, target_repo)""",
)

SCORE_BY_RULE_SET = build_query(
    EVENT_LOG_CTE,
    detector(
        events=f"SELECT rule_set AS run, log.* FROM log, rule_sets WHERE {IN_2023}",
        watched="SELECT rule_set AS run, target_repo FROM targets, rule_sets",
        limits="SELECT rule_set AS run, * FROM rule_sets",
    ),
    "SELECT run AS rule_set, * EXCLUDE (run) FROM scores",
)

REFRESH_SCORES_AFTER_DELIVERY = build_query(
    EVENT_LOG_CTE,
    ARCHIVE_LINE_CTES,
    detector(
        events=f"""FROM (
            SELECT 0 AS run, * FROM log
            UNION ALL BY NAME SELECT 1 AS run, * FROM log ANTI JOIN delivered USING (id)
            UNION ALL BY NAME SELECT 1 AS run, * FROM delivered
        ) WHERE {IN_2023}""",
        watched=_TARGETS_FOR_BOTH_RUNS,
    ),
    """SELECT target_repo, a.total_users_starring_repo AS total_before, a.fake_stars AS fake_before,
        b.* EXCLUDE (run, target_repo),
        (a.fake_stars, a.fake_stars_low_activity, a.real_stars)
            <> (b.fake_stars, b.fake_stars_low_activity, b.real_stars) AS changed
    FROM scores a JOIN scores b USING (target_repo) WHERE a.run = 0 AND b.run = 1""",
)

ARCHIVE_WIDE_ACTIVITY_SCORES = build_query(
    STAR_CTES,
    detector(
        watched=f"SELECT DISTINCT 0 AS run, repo AS target_repo FROM star_rows WHERE {IN_2023}"
    ),
    _SELECT_SCORES,
)

MONTHLY_ACTIVITY_SCORES = build_query(
    EVENT_LOG_CTE,
    detector(
        events="SELECT date_trunc('month', day)::DATE AS run, * FROM log",
        watched="SELECT run, target_repo FROM targets, (SELECT DISTINCT run FROM activity)",
    ),
    """SELECT target_repo, run AS month, * EXCLUDE (run, target_repo)
    FROM scores WHERE total_users_starring_repo > 0""",
)

RENAME_AWARE_SCORES = build_query(
    EVENT_LOG_CTE,
    *[f"""{entity}_names AS (
            SELECT {entity}_id, first({entity} ORDER BY created_at DESC, {entity} DESC) AS new_{entity}
            FROM log WHERE {entity} IS NOT NULL GROUP BY ALL
        )""" for entity in ("actor", "repo")],
    detector(
        events=f"""FROM (
            SELECT 0 AS run, * FROM log
            UNION ALL
            SELECT 1, log.* REPLACE (
                coalesce(new_actor, actor) AS actor, coalesce(new_repo, repo) AS repo)
            FROM log LEFT JOIN actor_names USING (actor_id) LEFT JOIN repo_names USING (repo_id)
        ) WHERE {IN_2023}""",
        watched=_TARGETS_FOR_BOTH_RUNS,
    ),
    """SELECT b.* EXCLUDE (run), a.total_users_starring_repo AS total_by_name,
        a.fake_stars AS fake_by_name
    FROM scores b JOIN scores a USING (target_repo) WHERE a.run = 0 AND b.run = 1""",
)

_STAGE_SOURCES = {
    "stargazers": "listed",
    "enriched": "classified",
    "real": "classified WHERE NOT flagged",
    "cohort": "cohort",
    "actions": "actions",
    "hyperactive": "members WHERE n_repos > 200",
    "repo_pairs": "partners",
    "repo_clusters": "clusters",
    "suspicious_repos": "suspicious",
}

STAGE_METRICS = build_query(
    DETECTOR_CTES,
    STARGAZER_CTES,
    " UNION ALL ".join(
        f"""SELECT target_repo, '{stage}' AS stage, count(present) AS row_count
        FROM targets LEFT JOIN (SELECT target_repo, 1 AS present FROM {source}) USING (target_repo)
        GROUP BY ALL""" for stage, source in _STAGE_SOURCES.items()
    ),
)
