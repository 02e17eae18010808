"""Estimate a repository's expected star count from its forkers and contributors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from starassay.functions.columns import named_exprs
from starassay.functions.events import IS_NOT_BOT, IS_FORK, IS_STAR
from starassay.toolkit.scratch import materialize

_ROLES = {
    "stargazers": IS_STAR,
    "forkers": IS_FORK,
    "contributors": f"NOT ({IS_STAR} OR {IS_FORK})",
}
_RESPONSE = "log1p(stargazers)"
_PREDICTORS = ("log1p(forkers)", "log1p(contributors)")


def estimate_expected_stars(events: DataFrame) -> DataFrame:
    """Return actor counts by role, ``fitted`` and ``excess_ratio`` for each starred repository.

    ``fitted`` comes from an ordinary least squares regression of log stargazers on log forkers and
    log contributors. ``excess_ratio`` is the smoothed ratio of observed to expected stargazers.
    """
    role_counts = materialize(
        events.where(f"{IS_NOT_BOT} AND repo IS NOT NULL")
        .groupBy("repo", "actor")
        .agg(
            *named_exprs(
                **{role: f"bool_or({condition})" for role, condition in _ROLES.items()}
            )
        )
        .groupBy("repo")
        .agg(*named_exprs(**{role: f"count_if({role})" for role in _ROLES}))
        .where("stargazers > 0")
    )
    return role_counts.selectExpr(
        "*", f"{_fit_least_squares(role_counts)} AS fitted"
    ).selectExpr("*", "(1 + stargazers) / exp(fitted) AS excess_ratio")


def _fit_least_squares(df: DataFrame) -> str:
    """Fit the regression and return a SQL expression for the fitted value.

    Means and covariances are computed in a single pass. The minimum-norm solution also handles
    constant or collinear predictors.
    """
    variables = (*_PREDICTORS, _RESPONSE)
    mean_exprs = [f"avg({x})" for x in variables]
    covariance_exprs = [f"covar_pop({x}, {y})" for x in _PREDICTORS for y in variables]
    moments = df.selectExpr(
        *[f"coalesce({sql}, 0)" for sql in mean_exprs + covariance_exprs]
    ).first()
    means, *covariances = np.reshape(list(moments), (-1, len(variables)))
    # A constant predictor can have a tiny nonzero variance due to floating-point error.
    system = np.where(np.abs(covariances) < 1e-15, 0, covariances)
    slopes = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-12)[0]
    intercept = means[-1] - slopes @ means[:-1]
    terms = [f"{slope}D * {x}" for slope, x in zip(slopes, _PREDICTORS, strict=True)]
    return " + ".join([f"{intercept}D", *terms])
