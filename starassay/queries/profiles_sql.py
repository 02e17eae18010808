"""DuckDB SQL equivalents of the queries in ``profiles``."""

from string import ascii_lowercase, ascii_uppercase

from starassay.queries.shared_sql import (
    IS_FAKE_PROFILE,
    STARGAZER_CTES,
    LOOKUP_CTES,
    STAR_PAGE_CTES,
    PROFILE_CONDITIONS,
    build_query,
)

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_STAR_COUNTS = """count(starred_at) AS listed_stars, count(flagged) AS profiled_stars,
    count(*) FILTER (flagged) AS fake_stars, count(*) FILTER (NOT flagged) AS real_stars"""
_FLAG_IF_PROFILED = f"if(created_at IS NULL, NULL, {IS_FAKE_PROFILE}) AS flagged"

RUN_PROFILE_DETECTOR = build_query(
    STARGAZER_CTES,
    f"judged AS (SELECT *, {_FLAG_IF_PROFILED} FROM listed LEFT JOIN user_profiles USING (login))",
    f"""SELECT target_repo, {_STAR_COUNTS}, count(DISTINCT login) FILTER (flagged) AS fake_accounts,
        100 * avg(flagged::INT) AS p_fake
    FROM targets LEFT JOIN judged USING (target_repo) GROUP BY ALL""",
)

RUN_PROFILE_DETECTOR_FROM_RESPONSES = build_query(
    STAR_PAGE_CTES,
    LOOKUP_CTES,
    f"judged AS (SELECT *, {_FLAG_IF_PROFILED} FROM fetched LEFT JOIN last_lookups USING (login))",
    f"""SELECT target_repo, state AS crawl_state, {_STAR_COUNTS}, 100 * avg(flagged::INT) AS p_fake
    FROM crawl LEFT JOIN judged USING (target_repo) GROUP BY ALL""",
)

LISTED_STARGAZERS = build_query(
    STARGAZER_CTES, "SELECT *, starred_at::DATE AS date FROM listed"
)

CLASSIFIED_STARGAZERS = build_query(
    STARGAZER_CTES,
    """SELECT target_repo, login AS username, starred_at::DATE AS starred_at, created_at,
        updated_at, bio, blog, company, name, email, followers, "following", location, hireable,
        public_gists, public_repos, starred_url, subscriptions_url, twitter_username, url,
        'https://github.com/' || login AS user_url, flagged::INT AS matches_fake_heuristic
    FROM classified""",
)

REAL_STARGAZERS = f"""
SELECT target_repo, username, starred_at, user_url
FROM ({CLASSIFIED_STARGAZERS}) WHERE matches_fake_heuristic = 0"""

FLAGGED_USERNAMES = build_query(
    STARGAZER_CTES,
    "SELECT DISTINCT target_repo, login AS username FROM classified WHERE flagged",
)

PUBLISH_STAR_REPORT = build_query(
    STARGAZER_CTES,
    """daily AS (
        SELECT target_repo, series, starred_at::DATE AS date, count(*) AS count
        FROM classified, (VALUES ('all stars'), ('real stars')) AS curves(series)
        WHERE series = 'all stars' OR NOT flagged GROUP BY ALL
    )""",
    """SELECT *, (sum(count) OVER (PARTITION BY target_repo, series ORDER BY date))::BIGINT
        AS total_github_stars
    FROM daily""",
)

STAGE_PREVIEWS = build_query(
    STARGAZER_CTES,
    """SELECT target_repo, stage, row_number() OVER (
            PARTITION BY target_repo, stage ORDER BY starred_at::DATE, login NULLS LAST
        )::INT AS "position", login AS username, starred_at::DATE AS date
    FROM (
        SELECT *, 'stargazers' AS stage FROM listed
        UNION ALL BY NAME SELECT *, 'enriched' AS stage FROM classified
        UNION ALL BY NAME SELECT *, 'flagged' AS stage FROM classified WHERE flagged
    ) QUALIFY "position" <= 5""",
)

_CONDITIONS_MET = " + ".join(
    f"({predicate})::INT" for predicate in PROFILE_CONDITIONS.values()
)

PROFILE_RULE_BREAKDOWN = build_query(
    STARGAZER_CTES,
    " UNION ALL ".join(
        f"""SELECT target_repo, '{name}' AS condition, count(*) AS stars,
            count(*) FILTER ({predicate}) AS passing,
            count(*) FILTER (NOT ({predicate}) AND {_CONDITIONS_MET} = 9) AS sole_failures
        FROM classified GROUP BY ALL"""
        for name, predicate in PROFILE_CONDITIONS.items()
    ),
)

PROFILE_FLAG_DRIFT = build_query(
    STARGAZER_CTES,
    LOOKUP_CTES,
    f"""SELECT target_repo, login, starred_at::DATE AS starred_at, fetched_at,
        flagged::INT AS old_flag, {IS_FAKE_PROFILE}::INT AS new_flag
    FROM (SELECT target_repo, login, starred_at, flagged FROM accounts)
        JOIN last_lookups USING (login)
    WHERE NOT is_deleted AND old_flag <> new_flag""",
)

SIGNUP_WAVES = build_query(
    STARGAZER_CTES,
    """SELECT target_repo, created_at::DATE AS signup_date, count(*) AS accounts,
        count(*) / any_value(total) AS share,
        count(*) FILTER (starred_at::DATE = created_at::DATE) AS same_day_stars,
        min(starred_at) AS first_star, max(starred_at) AS last_star
    FROM (SELECT *, count(*) OVER (PARTITION BY target_repo) AS total FROM accounts)
    GROUP BY ALL HAVING count(*) >= 5""",
)

LOGIN_FAMILIES = build_query(
    STARGAZER_CTES,
    f"""SELECT target_repo, translate(regexp_replace(login, '[0-9]+$', ''), {_TO_LOWER}) AS stem,
        count(*) AS accounts, min(login) AS first_login,
        min(starred_at) AS first_star, max(starred_at) AS last_star
    FROM (SELECT target_repo, login, min(starred_at) AS starred_at FROM listed GROUP BY ALL)
    WHERE regexp_matches(login, '[0-9]$') AND stem <> ''
    GROUP BY ALL HAVING count(*) >= 4""",
)

COPIED_BIOS = build_query(
    STARGAZER_CTES,
    rf"""SELECT target_repo,
        translate(trim(regexp_replace(bio, '[ \t\r\n]+', ' ', 'g'), ' '), {_TO_LOWER}) AS bio_key,
        count(*) AS accounts, min(created_at) AS first_created, max(created_at) AS last_created
    FROM accounts WHERE bio_key <> '' GROUP BY ALL HAVING count(*) >= 3""",
)

ACCOUNT_AGE_AT_STAR = build_query(
    STARGAZER_CTES,
    """SELECT target_repo, count(*) AS accounts, count(*) FILTER (age = 0) AS same_day,
        count(*) FILTER (age < 30) AS under_30_days,
        list(age ORDER BY age)[(count(*) + 9) // 10] AS p10_days,
        list(age ORDER BY age)[(count(*) + 1) // 2] AS median_days,
        list(age ORDER BY age)[(9 * count(*) + 9) // 10] AS p90_days
    FROM (SELECT *, greatest(starred_at::DATE - created_at::DATE, 0)::INT AS age FROM accounts)
    GROUP BY target_repo""",
)
