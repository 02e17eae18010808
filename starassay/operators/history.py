"""Star count time series.

Stars are aggregated by day before any window function runs, so a window partition holds at most
one row per calendar day however many stars a target has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs, percent
from starassay.operators.labels import IS_SUSPECTED
from starassay.operators.profiles import IS_CLEAR

# The names of the two series in the star report.
RAW_SERIES = "all stars"
REAL_SERIES = "real stars"


def daily_stars(stars: DataFrame, keys: Sequence[str] = ("target_repo",)) -> DataFrame:
    """Count stars by ``keys`` and ``date``. Dates without stars are omitted."""
    return stars.groupBy(*keys, "date").count()


def add_cumulative_stars(
    daily: DataFrame, keys: Sequence[str] = ("target_repo",)
) -> DataFrame:
    """Add ``total_github_stars``, the running total of ``daily_stars`` in date order."""
    running_window = f"PARTITION BY {', '.join(keys)} ORDER BY date"
    return daily.selectExpr(
        "*", f"sum(count) OVER ({running_window}) AS total_github_stars"
    )


def real_vs_raw_history(classified: DataFrame) -> DataFrame:
    """Return two cumulative series per target: all profiled stars and unflagged stars."""
    series = (
        f"IF({IS_CLEAR}, array('{RAW_SERIES}', '{REAL_SERIES}'), array('{RAW_SERIES}'))"
    )
    stars = classified.selectExpr(
        "target_repo", f"explode({series}) AS series", "starred_at AS date"
    )
    keys = ("target_repo", "series")
    return add_cumulative_stars(daily_stars(stars, keys), keys)


def sort_chronologically(
    df: DataFrame,
    date_column: str = "date",
    tie_breakers: Sequence[str] = (),
    keys: Sequence[str] = ("target_repo",),
) -> DataFrame:
    """Sort for output by ``keys``, then ascending date, then ``tie_breakers``."""
    return df.orderBy(*keys, date_column, *tie_breakers)


def activity_star_history(labels: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Count raw and real stars by activity label, for each day from a target's first to last star.

    ``trailing_p_fake`` is the percentage of suspected stars over the last ``trailing_days`` days.
    """
    running_window = "PARTITION BY target_repo ORDER BY date"
    trailing_window = f"{running_window} ROWS {trailing_days - 1} PRECEDING"
    daily_counts = (
        labels.groupBy("target_repo", *named_exprs(date="to_date(star_time)"))
        .agg(*named_exprs(total="count(*)", suspected=f"count_if({IS_SUSPECTED})"))
        .selectExpr(
            "*",
            f"coalesce(lead(date) OVER ({running_window}) - 1, date) AS quiet_until",
        )
    )
    gap_filled = daily_counts.selectExpr(
        "* EXCEPT (date)",
        "date AS starred_on",
        "explode(sequence(0, datediff(quiet_until, date))) AS days_since",
    ).selectExpr(
        "target_repo",
        "starred_on + days_since AS date",
        "IF(days_since = 0, total, 0) AS stars",
        "IF(days_since = 0, suspected, 0) AS suspected_stars",
    )
    return gap_filled.select(
        "*",
        *named_exprs(
            total_stars=f"sum(stars) OVER ({running_window})",
            total_real_stars=f"sum(stars - suspected_stars) OVER ({running_window})",
            trailing_p_fake=percent(
                f"sum(suspected_stars) OVER ({trailing_window})",
                f"sum(stars) OVER ({trailing_window})",
            ),
        ),
    )
