"""DuckDB SQL for the expected results of the queries in ``streams`` once all input is processed."""

from starassay.queries.scores_sql import RUN_ACTIVITY_DETECTOR
from starassay.queries.shared_sql import (
    IN_2023,
    IS_NOT_BOT,
    IS_FAKE_PROFILE,
    ARCHIVE_LINE_CTES,
    STARGAZER_CTES,
    EVENT_LOG_CTE,
    LOOKUP_CTES,
    STAR_CTES,
    build_query,
)

STREAM_ARCHIVE_INGEST = build_query(
    ARCHIVE_LINE_CTES,
    """SELECT created_at::DATE AS date, type, count(DISTINCT (id, created_at)) AS n_events,
        min(created_at) AS first_at, max(created_at) AS last_at
    FROM checked_lines WHERE fault IS NULL GROUP BY ALL""",
)

STREAM_PROFILE_STATE = build_query(
    LOOKUP_CTES,
    """SELECT login, lookup_id, fetched_at, is_deleted, updated_at, followers, public_repos, bio,
        hireable
    FROM last_lookups""",
)

STREAM_ACTIVITY_SCORES = RUN_ACTIVITY_DETECTOR

STREAM_LOW_ACTIVITY_SUSPECTS = build_query(
    EVENT_LOG_CTE,
    f"""SELECT actor, any_value(repo) AS repo,
        min(created_at) FILTER (type = 'WatchEvent' AND log.repo IS NOT NULL) AS star_time,
        count(*) AS n
    FROM log WHERE {IN_2023} AND {IS_NOT_BOT} GROUP BY actor
    HAVING n <= 2 AND star_time IS NOT NULL AND count(DISTINCT created_at::DATE) = 1
        AND count(DISTINCT log.repo) = 1 AND count(DISTINCT coalesce(org, 'no org')) = 1""",
)

STREAM_STAR_HISTORY = build_query(
    STARGAZER_CTES,
    f"""SELECT target_repo, starred_at::DATE AS date, count(created_at) AS raw_stars,
        count(*) FILTER ({IS_FAKE_PROFILE}) AS fake_stars, raw_stars - fake_stars AS real_stars,
        count(*) - raw_stars AS unmatched_stars
    FROM listed LEFT JOIN user_profiles USING (login) GROUP BY 1, 2""",
)

STREAM_BURST_ALERTS = build_query(
    STAR_CTES,
    """SELECT repo,
        time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(15 * back) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT actor) AS stargazers
    FROM star_rows, range(4) AS quarters(back) GROUP BY 1, 2 HAVING stargazers >= 5""",
)

STREAM_STAR_SPREES = build_query(
    STAR_CTES,
    """paused AS (
        SELECT *, epoch(created_at - lag(created_at) OVER (PARTITION BY actor ORDER BY created_at))
            > 600 AS after_pause
        FROM star_rows
    )""",
    """SELECT actor, min(created_at) AS started_at, max(created_at) AS ended_at,
        count(DISTINCT repo) AS n_repos
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY actor ORDER BY created_at) AS k
        FROM paused
    ) GROUP BY actor, k HAVING n_repos >= 4""",
)

STREAM_STAR_THEN_FORK = build_query(
    STAR_CTES,
    """SELECT DISTINCT actor, repo, s.created_at AS star_time, f.created_at AS fork_time,
        floor(epoch(fork_time - star_time))::BIGINT AS gap_seconds
    FROM star_rows s JOIN log f USING (actor, repo)
    WHERE f.type = 'ForkEvent' AND epoch(f.created_at - s.created_at) BETWEEN 0 AND 600""",
)
