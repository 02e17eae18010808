"""Shared common table expressions (CTEs) for building the DuckDB queries.

These are naive reference implementations that use pairwise comparisons and the default settings.
They are slow, but share no code with the Spark jobs, so they independently validate the jobs'
optimisations.
"""

IN_2023 = "year(day) = 2023"
IS_NOT_BOT = "actor NOT LIKE '%[bot]'"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def sorted_distinct(expr: str) -> str:
    """Return a SQL aggregate that collects the distinct non-null values in ascending order."""
    return f"coalesce(list_sort(list_distinct(list({expr}))), [])"


def as_json(expr: str, json_type: str) -> str:
    """Return SQL that casts ``expr`` to JSON.

    The result is NULL unless it is valid JSON of type ``json_type`` (``OBJECT`` or ``ARRAY``).
    """
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = '{json_type}' THEN {expr}::JSON END"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the decoded JSON string at ``path``, or NULL for other types."""
    return f"""CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR'
        THEN json_extract_string({document}, '$.{path}') END"""


def json_integer(document: str, path: str) -> str:
    """Return SQL that extracts the JSON integer at ``path``, or NULL for other types."""
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN json_extract({document}, '$.{path}')::BIGINT END"""


def json_time(document: str, path: str) -> str:
    """Return SQL that parses the timestamp at ``path``.

    The result is NULL unless it is a valid timestamp formatted like ``2023-01-31T08:00:00Z``.
    """
    timestamp_expr = (
        rf"regexp_extract({json_string(document, path)}, '^\d{{4}}(.\d\d){{5}}Z$')"
    )
    return f"try_strptime({timestamp_expr}, '%Y-%m-%dT%H:%M:%SZ')"


EVENT_LOG_CTE = f"""
log AS (
    SELECT id, type, e.actor.id AS actor_id, e.actor.login AS actor, e.actor.avatar_url,
        e.repo.id AS repo_id, e.repo.name AS repo, e.org.login AS org, payload, created_at, day,
        type || coalesce(nullif(
            json_extract({as_json("payload", "OBJECT")}, '$.action')::VARCHAR, 'null'), '') AS event
    FROM archive_events e
)"""

STAR_CTES = f"""{EVENT_LOG_CTE},
star_rows AS (FROM log WHERE type = 'WatchEvent' AND {IS_NOT_BOT} AND repo IS NOT NULL),
stars AS (SELECT actor, repo, min(created_at) AS star_time FROM star_rows GROUP BY ALL)"""

DEFAULT_THRESHOLDS_SQL = """
    SELECT DISTINCT run, 4 AS strong_overlap, 3 AS weak_overlap, 0.5 AS weak_share,
        2 AS min_spammy, 0.5 AS spammy_share, 2 AS max_rate,
        1 AS low_dates, 1 AS low_repos, 1 AS low_orgs, 2 AS low_actions
    FROM watched"""


def detector(
    events: str = f"SELECT 0 AS run, * FROM log WHERE {IN_2023}",
    watched: str = "SELECT 0 AS run, target_repo FROM targets",
    limits: str = DEFAULT_THRESHOLDS_SQL,
) -> str:
    """Return the activity detector CTEs, which compute ``verdicts`` and ``scores`` per ``run``."""
    return f"""
activity AS ({events}),
watched AS ({watched}),
limits AS ({limits}),
cohort AS (
    SELECT w.run, target_repo, actor, min(created_at) AS star_time, count(*) AS star_events
    FROM watched w JOIN activity e ON e.run = w.run AND repo = target_repo
    WHERE type = 'WatchEvent' AND {IS_NOT_BOT}
    GROUP BY ALL
),
actions AS (FROM cohort JOIN activity USING (run, actor)),
members AS (
    SELECT run, target_repo, actor, star_time, count(*) AS n, count(DISTINCT repo) AS n_repos,
        count(DISTINCT created_at::DATE) AS n_dates,
        count(DISTINCT coalesce(org, 'no org')) AS n_orgs
    FROM actions GROUP BY ALL
),
compared AS (
    SELECT actions.* FROM actions JOIN members USING (run, target_repo, actor)
    WHERE n_repos <= 200 AND repo IS NOT NULL
),
visits AS (SELECT run, target_repo, repo, actor, count(*) AS n FROM compared GROUP BY ALL),
partners AS (
    SELECT run, target_repo, a.repo, b.repo AS repo2, count(*) AS shared
    FROM visits a JOIN visits b USING (run, target_repo, actor)
    WHERE a.repo <> b.repo
    GROUP BY ALL HAVING count(*) >= 2
),
clusters AS (
    SELECT run, target_repo, repo, n_actors, count(*) AS n_partners, sum(shared) AS total
    FROM partners JOIN (
        SELECT run, target_repo, repo, count(*) AS n_actors FROM visits GROUP BY ALL
    ) USING (run, target_repo, repo)
    GROUP BY ALL
),
suspicious AS (
    SELECT clusters.* FROM clusters JOIN limits USING (run)
    WHERE total >= strong_overlap * n_partners
        OR total >= weak_overlap * n_partners AND total >= weak_share * n_partners * n_actors
),
evidence AS (
    SELECT a.run, a.target_repo, actor, {sorted_distinct("s.repo")} AS spammy
    FROM actions a LEFT JOIN suspicious s
        ON s.run = a.run AND s.target_repo = a.target_repo AND s.repo = a.repo
    GROUP BY ALL
),
verdicts AS (
    SELECT run, target_repo, actor, star_time, n, n_repos, CASE
        WHEN len(spammy) >= min_spammy AND len(spammy) > spammy_share * n_repos
            AND n < max_rate * n_repos THEN 'suspected-activity_cluster'
        WHEN (n_dates, n_repos, n_orgs) = (low_dates, low_repos, low_orgs)
            AND n <= low_actions THEN 'suspected-low_activity'
        ELSE 'unknown' END AS fake_acct,
        fake_acct <> 'unknown' AS suspected
    FROM members JOIN evidence USING (run, target_repo, actor) JOIN limits USING (run)
),
scores AS (
    SELECT run, target_repo, count(actor) AS total_users_starring_repo,
        count(*) FILTER (suspected) AS fake_stars,
        count(*) FILTER (fake_acct = 'suspected-activity_cluster') AS fake_stars_activity_cluster,
        count(*) FILTER (fake_acct = 'suspected-low_activity') AS fake_stars_low_activity,
        count(*) FILTER (NOT suspected) AS real_stars,
        100 * fake_stars / nullif(total_users_starring_repo, 0) AS p_fake
    FROM watched LEFT JOIN verdicts USING (run, target_repo) GROUP BY run, target_repo
)"""


DETECTOR_CTES = f"{EVENT_LOG_CTE}, {detector()}"

PROFILE_CONDITIONS = {
    "followers": "followers < 2",
    "following": '"following" < 2',
    "public_gists": "public_gists = 0",
    "public_repos": "public_repos < 5",
    "created": "created_at >= '2022-01-02'",
    "email": "email IS NULL",
    "bio": "bio IS NULL",
    "blog": "(blog IS NULL OR blog = '')",
    "same_day": "(starred_at::DATE = updated_at::DATE AND updated_at::DATE = created_at::DATE)",
    "hireable": "hireable IS NULL",
}
IS_FAKE_PROFILE = f"({' AND '.join(PROFILE_CONDITIONS.values())})"

STARGAZER_CTES = f"""
listed AS (
    SELECT target_repo, s.user.login, starred_at
    FROM star_records s SEMI JOIN targets USING (target_repo)
),
classified AS (SELECT *, {IS_FAKE_PROFILE} AS flagged FROM listed JOIN user_profiles USING (login)),
accounts AS (
    FROM classified
    QUALIFY row_number() OVER (PARTITION BY target_repo, login ORDER BY starred_at) = 1
)"""

ARCHIVE_LINE_CTES = rf"""
documents_in AS (SELECT *, {as_json("line", "OBJECT")} AS doc FROM archive_lines),
checked_lines AS (
    SELECT *, {json_string("doc", "id")} AS id, {json_string("doc", "type")} AS type,
        {json_time("doc", "created_at")} AS created_at,
        CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(id, '') = '' THEN 'bad_id'
            WHEN coalesce(type, '') = '' THEN 'bad_type'
            WHEN created_at IS NULL THEN 'bad_time' END AS fault
    FROM documents_in
),
delivered AS (
    SELECT id, line_id, type, {json_string("doc", "actor.login")} AS actor,
        {json_string("doc", "actor.avatar_url")} AS avatar_url,
        {json_string("doc", "repo.name")} AS repo, {json_string("doc", "org.login")} AS org,
        {json_string("doc", "payload.action")} AS action,
        json_extract(doc, '$.payload')::VARCHAR AS payload, created_at,
        coalesce(try_strptime(file_name[:10], '%Y-%m-%d'), created_at)::DATE AS day
    FROM checked_lines WHERE fault IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)"""

STAR_PAGE_CTES = f"""
chosen_pages AS (
    SELECT *, {as_json("body", "ARRAY")} AS doc FROM star_pages
    WHERE status = 200 AND doc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY target_repo, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
),
page_entries AS (
    SELECT target_repo, {json_string("entry", "user.login")} AS login,
        {json_time("entry", "starred_at")} AS starred_at, starred_at::DATE AS date, page_no
    FROM (SELECT *, unnest(json_extract(doc, '$[*]')) AS entry FROM chosen_pages)
),
fetched AS (
    FROM page_entries WHERE login IS NOT NULL AND starred_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY target_repo, login ORDER BY starred_at DESC, page_no) = 1
),
page_numbers AS (
    SELECT target_repo, {sorted_distinct("page_no")} AS pages,
        min(page_no) FILTER (NOT has_next AND page_no >= 1) AS last_page
    FROM targets LEFT JOIN chosen_pages USING (target_repo) GROUP BY ALL
),
calls_made AS (
    SELECT target_repo, count(status) AS calls, count(*) FILTER (status = 403) AS throttled,
        count(*) FILTER (status >= 500) AS server_errors, bool_or(status = 404) AS is_unknown,
        min(quota_left) AS min_quota_left
    FROM targets LEFT JOIN star_pages USING (target_repo) GROUP BY ALL
),
crawl AS (
    SELECT *, list_min([n FOR n IN range(1, len(pages) + 2) IF NOT list_contains(pages, n)]) AS gap,
        CASE WHEN last_page < gap THEN 'complete' WHEN is_unknown THEN 'not_found'
            WHEN calls = 0 THEN 'not_started' ELSE 'partial' END AS state
    FROM page_numbers JOIN calls_made USING (target_repo)
)"""

_PROFILE_TEXT_FIELDS = (
    "bio blog company name email location starred_url subscriptions_url twitter_username url"
).split()
_PROFILE_COUNT_FIELDS = "followers following public_gists public_repos".split()

LOOKUP_CTES = f"""
answers AS (
    SELECT login, lookup_id, fetched_at, body, status = 404 AS is_deleted,
        {json_time("doc", "created_at")} AS created_at,
        {json_time("doc", "updated_at")} AS updated_at,
        {", ".join(f'{json_string("doc", field)} AS "{field}"' for field in _PROFILE_TEXT_FIELDS)},
        {", ".join(f'{json_integer("doc", field)} AS "{field}"' for field in _PROFILE_COUNT_FIELDS)},
        CASE WHEN json_type(doc, '$.hireable') = 'BOOLEAN'
            THEN json_extract(doc, '$.hireable')::BOOLEAN END AS hireable
    FROM (SELECT *, {as_json("if(status = 200, body, NULL)", "OBJECT")} AS doc FROM profile_lookups)
),
decisive AS (
    FROM answers WHERE is_deleted OR created_at IS NOT NULL AND updated_at IS NOT NULL
        AND followers + "following" + public_gists + public_repos IS NOT NULL
),
last_lookups AS (
    FROM decisive
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, lookup_id DESC) = 1
)"""
