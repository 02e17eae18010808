"""Approximate aggregations over the full archive using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, union_all
from starassay.functions.events import IS_NOT_BOT
from starassay.operators.cohorts import (
    count_account_activity,
    extract_account_traits,
    star_events,
)

ACTIVITY_MEASURES = ("n", "n_repos", "n_dates", "n_orgs")
PERMILLES = (100, 250, 500, 750, 900, 990, 999)


def stargazer_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of stargazers per ``repo`` and shard ``month``.

    A sketch grows from a few bytes to at most 2 ** ``precision`` registers; 14 gives a standard
    error of 0.8 percent. Logins are hashed first because sketches ignore empty strings.
    """
    return (
        star_events(events)
        .groupBy("repo", *named_exprs(month="left(string(day), 7)"))
        .agg(*named_exprs(sketch=f"hll_sketch_agg(xxhash64(actor), {precision})"))
    )


def merge_stargazer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct stargazers per repository."""
    return sketches.groupBy("repo").agg(
        *named_exprs(stargazers="hll_sketch_estimate(hll_union_agg(sketch))")
    )


def count_stargazers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate each repository's distinct stargazers per month and overall (period ``all``)."""
    monthly = sketches.selectExpr(
        "repo", "month AS period", "hll_sketch_estimate(sketch) AS stargazers"
    )
    return union_all(
        [monthly, merge_stargazer_sketches(sketches).selectExpr("*", "'all' AS period")]
    )


def activity_quantiles(
    events: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of the per-account activity counts, with rank error 1 / ``accuracy``."""
    permille_array = f"array({', '.join(map(str, permilles))})"
    probabilities = (
        f"array({', '.join(f'{permille}D / 1000' for permille in permilles)})"
    )
    quantile_entries = ", ".join(
        f"'{measure}', percentile_approx({measure}, {probabilities}, {accuracy})"
        for measure in ACTIVITY_MEASURES
    )
    return (
        count_account_activity(extract_account_traits(events.where(IS_NOT_BOT)))
        .agg(*named_exprs(accounts="count(*)", summaries=f"map({quantile_entries})"))
        .selectExpr("accounts", "explode(summaries) AS (measure, estimates)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "measure", f"{permille_array}[place] AS permille", "accounts", "estimate"
        )
    )
