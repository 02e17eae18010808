"""DuckDB SQL equivalents of the queries in ``crawls``."""

from starassay.queries.shared_sql import (
    STARGAZER_CTES,
    LOOKUP_CTES,
    STAR_PAGE_CTES,
    build_query,
)

_RULE_FIELDS = """created_at, updated_at, bio, blog, email, followers, "following", public_gists,
    public_repos, hireable"""

INGEST_STAR_PAGES = build_query(STAR_PAGE_CTES, "FROM fetched")

AUDIT_STAR_CRAWL = build_query(
    STAR_PAGE_CTES,
    """SELECT target_repo, state,
        if(state IN ('partial', 'not_started'), gap::INT, NULL) AS resume_page,
        calls, throttled, server_errors, len(pages) AS good_pages, min_quota_left
    FROM crawl""",
)

REFRESH_STAR_LISTS = build_query(
    STARGAZER_CTES,
    STAR_PAGE_CTES,
    """earlier AS (
        SELECT target_repo, login, max(starred_at) AS stored_at
        FROM listed WHERE login IS NOT NULL GROUP BY ALL
    )""",
    """SELECT target_repo, login,
        CASE WHEN starred_at IS NULL THEN if(state = 'complete', 'deleted', 'kept')
            WHEN stored_at IS NULL THEN 'inserted'
            ELSE if(stored_at = starred_at, 'unchanged', 'updated') END AS change,
        coalesce(starred_at, stored_at) AS starred_at
    FROM earlier FULL JOIN fetched USING (target_repo, login) JOIN crawl USING (target_repo)""",
)

INGEST_PROFILE_LOOKUPS = build_query(
    LOOKUP_CTES,
    """SELECT login AS username, fetched_at, created_at, updated_at, bio, blog, company, name,
        email, followers, "following", location, hireable, public_gists, public_repos, starred_url,
        subscriptions_url, twitter_username, body AS raw_data, url,
        'https://github.com/' || login AS user_url
    FROM last_lookups WHERE NOT is_deleted""",
)

UPSERT_USER_PROFILES = build_query(
    LOOKUP_CTES,
    f"""SELECT login,
        if(login IN (SELECT login FROM user_profiles), 'replaced', 'inserted') AS origin,
        fetched_at, {_RULE_FIELDS}
    FROM last_lookups WHERE NOT is_deleted
    UNION ALL
    SELECT login, 'snapshot', NULL, {_RULE_FIELDS}
    FROM user_profiles ANTI JOIN last_lookups USING (login)""",
)

PENDING_PROFILE_LOOKUPS = build_query(
    STARGAZER_CTES,
    """SELECT login, first_starred, count(status) AS attempts,
        first(status ORDER BY fetched_at DESC, lookup_id DESC) AS last_status,
        max(fetched_at) + to_seconds(if(last_status = 403, 600, 60)) AS retry_at
    FROM (SELECT login, min(starred_at)::DATE AS first_starred FROM listed GROUP BY ALL)
        LEFT JOIN profile_lookups USING (login)
    WHERE login IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) FILTER (status <> 403 AND status < 500) = 0""",
)

PROFILE_VERSION_HISTORY = build_query(
    LOOKUP_CTES,
    f"""changes AS (
        SELECT *, (is_deleted, {_RULE_FIELDS}) AS state FROM decisive
        QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY login ORDER BY fetched_at, lookup_id)
    )""",
    f"""SELECT login, (row_number() OVER visits)::INT AS version, fetched_at AS valid_from,
        lead(fetched_at) OVER visits AS valid_to, is_deleted, {_RULE_FIELDS}
    FROM changes WINDOW visits AS (PARTITION BY login ORDER BY fetched_at, lookup_id)""",
)
