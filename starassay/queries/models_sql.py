"""DuckDB SQL equivalents of the queries in ``models`` that have exact, deterministic results."""

from starassay.queries.shared_sql import STARGAZER_CTES, PROFILE_CONDITIONS, build_query

_UNTUNED_CONDITIONS = " AND ".join(
    predicate
    for name, predicate in PROFILE_CONDITIONS.items()
    if name not in ("followers", "following", "public_repos")
)

TUNE_PROFILE_THRESHOLDS = build_query(
    STARGAZER_CTES,
    """grid AS (
        FROM unnest([1, 2, 3, 5]) AS a(followers_below), unnest([1, 2, 3, 5]) AS b(following_below),
            unnest([1, 5, 10]) AS c(repos_below)
    )""",
    f"""judged AS (
        SELECT grid.*, login, is_fake, reviewed_at < '2024-03-01' AS trains,
            bool_or({_UNTUNED_CONDITIONS} AND followers < followers_below AND "following" < following_below
                AND public_repos < repos_below) AS said
        FROM classified JOIN reviewed_accounts USING (login), grid GROUP BY ALL
    )""",
    """scored AS (
        SELECT followers_below, following_below, repos_below, trains,
            2 * count(*) FILTER (said AND is_fake) / nullif(sum(said::INT + is_fake::INT), 0) AS f1
        FROM judged GROUP BY ALL
    )""",
    """SELECT followers_below, following_below, repos_below,
        coalesce(max(f1) FILTER (trains), 0) AS train_f1,
        coalesce(max(f1) FILTER (NOT trains), 0) AS test_f1,
        row_number() OVER (
            ORDER BY train_f1 DESC, followers_below, following_below, repos_below) = 1 AS is_best
    FROM grid NATURAL LEFT JOIN scored GROUP BY 1, 2, 3""",
)
