"""DuckDB SQL equivalents of the queries in ``suspects``."""

from string import ascii_lowercase, ascii_uppercase

from starassay.queries.networks_sql import (
    DORMANT_ACCOUNT_STARS,
    IDENTICAL_FOOTPRINTS,
    LOCKSTEP_ACCOUNT_PAIRS,
)
from starassay.queries.shared_sql import (
    DETECTOR_CTES,
    IS_NOT_BOT,
    STARGAZER_CTES,
    LOOKUP_CTES,
    STAR_CTES,
    build_query,
)

ACTIVITY_STAR_HISTORY = build_query(
    DETECTOR_CTES,
    """calendar AS (
        SELECT target_repo, unnest(generate_series(
            min(star_time)::DATE, max(star_time)::DATE, INTERVAL 1 DAY))::DATE AS date
        FROM verdicts GROUP BY target_repo
    )""",
    """SELECT target_repo, date, count(*) FILTER (star_time::DATE = date) AS stars,
        count(*) FILTER (star_time::DATE = date AND suspected) AS suspected_stars,
        count(*) AS total_stars, count(*) FILTER (NOT suspected) AS total_real_stars,
        100 * avg(suspected::INT) FILTER (star_time::DATE >= date - 29) AS trailing_p_fake
    FROM calendar JOIN verdicts USING (target_repo) WHERE star_time::DATE <= date GROUP BY ALL""",
)

ADJUSTED_STAR_RANKING = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, total_users_starring_repo AS raw_stars, real_stars,
        rank() OVER (ORDER BY raw_stars DESC) AS raw_rank,
        rank() OVER (ORDER BY real_stars DESC) AS real_rank, real_rank - raw_rank AS places_lost
    FROM scores""",
)

OWNER_SCORE_ROLLUP = build_query(
    DETECTOR_CTES,
    """SELECT level, if(level = 'all', '*', split_part(target_repo, '/', 1)) AS owner,
        if(level = 'owner_month', strftime(star_time, '%Y-%m'), '*') AS month,
        count(DISTINCT target_repo) AS n_targets, count(*) AS stars,
        count(*) FILTER (suspected) AS suspected_stars,
        count(DISTINCT actor) FILTER (suspected) AS suspected_accounts,
        100 * avg(suspected::INT) AS p_fake
    FROM verdicts, (VALUES ('owner_month'), ('owner'), ('all')) AS levels(level) GROUP BY ALL""",
)

REPEAT_OFFENDERS = build_query(
    DETECTOR_CTES,
    """SELECT actor, count(*) AS targets_starred, count(*) FILTER (suspected) AS targets_suspected,
        list(target_repo ORDER BY target_repo) FILTER (suspected) AS suspected_targets,
        min(star_time) FILTER (suspected) AS first_star,
        max(star_time) FILTER (suspected) AS last_star
    FROM verdicts GROUP BY ALL HAVING targets_suspected >= 2""",
)

CANDIDATE_TARGETS = build_query(
    DETECTOR_CTES,
    f"""SELECT repo, count(DISTINCT actor) AS stargazers,
        count(DISTINCT actor) FILTER (suspected) AS suspect_stargazers,
        100 * suspect_stargazers / stargazers AS p_suspect
    FROM activity LEFT JOIN (SELECT DISTINCT actor, suspected FROM verdicts) USING (actor)
    WHERE type = 'WatchEvent' AND {IS_NOT_BOT} AND repo NOT IN (SELECT target_repo FROM targets)
    GROUP BY repo HAVING suspect_stargazers >= 3""",
)

SHARED_SUSPECT_TARGETS = build_query(
    DETECTOR_CTES,
    """sized AS (
        SELECT *, sum(suspected::INT) OVER (PARTITION BY target_repo) AS suspects FROM verdicts
    )""",
    """SELECT a.target_repo, b.target_repo AS target_repo2,
        count(*) FILTER (a.suspected AND b.suspected) AS shared_suspects,
        count(*) AS shared_members,
        shared_suspects / (max(a.suspects + b.suspects) - shared_suspects) AS suspect_jaccard
    FROM sized a JOIN sized b USING (actor) WHERE a.target_repo < b.target_repo
    GROUP BY 1, 2 HAVING shared_suspects >= 2""",
)

POST_STAR_ENGAGEMENT = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, fake_acct, count(DISTINCT v.actor) AS accounts,
        count(DISTINCT v.actor) FILTER (repo = target_repo AND type = 'ForkEvent') AS forked,
        count(DISTINCT v.actor) FILTER (repo = target_repo AND type IN
            ('IssuesEvent', 'IssueCommentEvent', 'PullRequestEvent', 'PushEvent')) AS contributed,
        count(DISTINCT v.actor) FILTER (repo <> target_repo AND type <> 'WatchEvent')
            AS active_elsewhere,
        count(*) FILTER (type IS NULL) AS silent
    FROM verdicts v LEFT JOIN log ON log.actor = v.actor
        AND created_at > star_time AND created_at <= star_time + INTERVAL 30 DAY
    GROUP BY ALL""",
)

DETECTOR_AGREEMENT = build_query(
    DETECTOR_CTES,
    STARGAZER_CTES,
    """by_profile AS (
        SELECT target_repo, login AS actor, if(bool_or(flagged), 'flagged', 'clear') AS verdict
        FROM classified GROUP BY ALL
    )""",
    """SELECT target_repo, coalesce(fake_acct, 'absent') AS activity_label,
        coalesce(verdict, 'absent') AS profile_label, count(*) AS accounts,
        count(*) / sum(count(*)) OVER (PARTITION BY target_repo) AS share
    FROM (FROM verdicts FULL JOIN by_profile USING (target_repo, actor)) GROUP BY 1, 2, 3""",
)

_PREDICTION_QUERIES = {
    "cluster": "SELECT actor, fake_acct = 'suspected-activity_cluster' FROM verdicts",
    "low_activity": "SELECT actor, fake_acct = 'suspected-low_activity' FROM verdicts",
    "activity": "SELECT actor, suspected FROM verdicts",
    "profile": "SELECT login, flagged FROM classified",
}
_PREDICTION_QUERIES["combined"] = (
    f"{_PREDICTION_QUERIES['activity']} UNION ALL {_PREDICTION_QUERIES['profile']}"
)

DETECTOR_ACCURACY = build_query(
    DETECTOR_CTES,
    STARGAZER_CTES,
    " UNION ALL ".join(
        f"""SELECT '{detector_name}' AS detector, count(*) FILTER (said AND is_fake) AS tp,
            count(*) FILTER (said AND NOT is_fake) AS fp,
            count(*) FILTER (is_fake AND NOT said) AS fn,
            count(*) FILTER (NOT (said OR is_fake)) AS tn,
            tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
        FROM (SELECT login, bool_or(fake) AS said FROM ({query}) AS c(login, fake) GROUP BY ALL)
            JOIN reviewed_accounts USING (login)"""
        for detector_name, query in _PREDICTION_QUERIES.items()
    ),
)

DELETION_RATE_BY_LABEL = build_query(
    DETECTOR_CTES,
    LOOKUP_CTES,
    """SELECT target_repo, fake_acct, count(*) AS accounts, count(*) FILTER (is_deleted) AS deleted,
        count(*) FILTER (NOT is_deleted) AS alive, count(*) - count(login) AS unchecked,
        avg(is_deleted::INT) AS deletion_rate
    FROM verdicts LEFT JOIN last_lookups ON login = actor GROUP BY ALL""",
)

REVIEW_SAMPLE = build_query(
    DETECTOR_CTES,
    """SELECT target_repo, actor, fake_acct,
        row_number() OVER (stratum ORDER BY sha256(target_repo || '|' || actor))::INT AS draw,
        count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 5) AS weight
    FROM verdicts ANTI JOIN reviewed_accounts ON login = actor
    WINDOW stratum AS (PARTITION BY target_repo, fake_acct) QUALIFY draw <= 5""",
)

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_SIGNAL_SOURCES = {
    "activity_cluster": "labelled WHERE fake_acct = 'suspected-activity_cluster'",
    "low_activity": "labelled WHERE fake_acct = 'suspected-low_activity'",
    "profile": "classified WHERE flagged",
    "copied_bio": rf"""(
        SELECT *, translate(trim(regexp_replace(bio, '[ \t\r\n]+', ' ', 'g'), ' '), {_LOWERCASE_TRANSLATE_ARGS})
            AS bio_key FROM accounts
        ) WHERE bio_key <> '' QUALIFY count(*) OVER (PARTITION BY target_repo, bio_key) >= 3""",
    "login_family": f"""(
        SELECT DISTINCT target_repo, login,
            translate(regexp_replace(login, '[0-9]+$', ''), {_LOWERCASE_TRANSLATE_ARGS}) AS stem
        FROM listed WHERE regexp_matches(login, '[0-9]$')
        ) WHERE stem <> '' QUALIFY count(*) OVER (PARTITION BY target_repo, stem) >= 4""",
    "signup_wave": """accounts
        QUALIFY count(*) OVER (PARTITION BY target_repo, created_at::DATE) >= 5""",
    "dormant": f"(SELECT target_repo, actor AS login FROM ({DORMANT_ACCOUNT_STARS}))",
    "same_footprint": f"everybody WHERE login IN (SELECT actor FROM ({IDENTICAL_FOOTPRINTS}))",
    "lockstep": f"""everybody
        WHERE login IN (SELECT unnest([actor, actor2]) FROM ({LOCKSTEP_ACCOUNT_PAIRS}))""",
}
_SIGNAL_UNION_SQL = " UNION ".join(
    f"(SELECT target_repo, login, '{signal_name}' AS signal FROM {source})"
    for signal_name, source in _SIGNAL_SOURCES.items()
)

STARGAZER_SIGNAL_REPORT = build_query(
    DETECTOR_CTES,
    STARGAZER_CTES,
    "labelled AS (SELECT target_repo, actor AS login, fake_acct FROM verdicts)",
    """everybody AS (
        SELECT target_repo, login FROM labelled
        UNION SELECT target_repo, login FROM listed WHERE login IS NOT NULL
    )""",
    f"""found AS (
        SELECT target_repo, login, list_sort(list(signal)) AS held
        FROM ({_SIGNAL_UNION_SQL}) GROUP BY ALL
    )""",
    """SELECT target_repo, login, coalesce(held, []) AS signals, len(signals) AS n_signals,
        n_signals > 0 AND NOT list_has_any(signals, ['activity_cluster', 'low_activity', 'profile'])
            AS missed_by_detectors,
        is_fake AS reviewed_fake
    FROM everybody LEFT JOIN found USING (target_repo, login)
        LEFT JOIN reviewed_accounts USING (login)""",
)

RECONCILE_STAR_SOURCES = build_query(
    STAR_CTES,
    STARGAZER_CTES,
    """in_archive AS (
        SELECT repo AS target_repo, actor, max(created_at)::DATE AS a
        FROM star_rows WHERE year(created_at) = 2023 GROUP BY ALL
    )""",
    f"""in_list AS (
        SELECT target_repo, login AS actor, max(starred_at)::DATE AS b
        FROM listed WHERE year(starred_at) = 2023 AND {IS_NOT_BOT} GROUP BY ALL
    )""",
    """SELECT target_repo, count(*) FILTER (a = b) AS same_date,
        count(*) FILTER (a <> b) AS other_date, count(a) FILTER (b IS NULL) AS archive_only,
        count(b) FILTER (a IS NULL) AS list_only,
        (same_date + other_date) / nullif(count(b), 0) AS archive_coverage
    FROM targets
        LEFT JOIN (FROM in_archive FULL JOIN in_list USING (target_repo, actor)) USING (target_repo)
    GROUP BY target_repo""",
)
