"""Profile detector: computes flagged stars, history and scores from star lists and profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starassay.operators.history import real_vs_raw_history
from starassay.operators.profiles import (
    enrich_stargazers,
    flag_profiles,
    flagged_usernames,
    compute_profile_score,
)
from starassay.rules import DEFAULT_PROFILE_RULES, ProfileRules


@dataclass(frozen=True)
class ProfileResult:
    """Lazily evaluated DataFrames for one profile detector run.

    Attributes:
        stargazers: All listed stars, including those without a matching profile.
        classified: Stars with a matching profile, plus the ``matches_fake_heuristic`` column.
    """

    targets: DataFrame
    stargazers: DataFrame
    classified: DataFrame

    @property
    def flagged_usernames(self) -> DataFrame:
        """Each target's accounts with a flagged star."""
        return flagged_usernames(self.classified)

    @property
    def history(self) -> DataFrame:
        """Each target's real and raw cumulative star counts."""
        return real_vs_raw_history(self.classified)

    @property
    def scores(self) -> DataFrame:
        """Each target's star counts and percentage of fake stars."""
        return compute_profile_score(self.stargazers, self.classified, self.targets)


def detect_from_profiles(
    stargazers: DataFrame,
    profiles: DataFrame,
    targets: DataFrame,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> ProfileResult:
    """Classify the stars of ``targets`` by account profile. Expects one profile per login."""
    classified = flag_profiles(enrich_stargazers(stargazers, profiles), rules)
    return ProfileResult(targets, stargazers, classified)
