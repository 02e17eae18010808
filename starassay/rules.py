"""Configurable thresholds, labels and date ranges for the detectors."""

from __future__ import annotations

import math
import re
from dataclasses import asdict, dataclass
from datetime import date

# Labels assigned by the activity detector.
CLUSTER = "suspected-activity_cluster"
LOW_ACTIVITY = "suspected-low_activity"
UNKNOWN = "unknown"

# Matches a repository name in owner/name format.
REPO_NAME_PATTERN = "[A-Za-z0-9._-]+/[A-Za-z0-9._-]+"


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of daily archive partitions."""

    first: date = date(2023, 1, 1)
    last: date = date(2023, 12, 31)

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def parse(cls, first: str | None = None, last: str | None = None) -> DayRange:
        """Parse bounds formatted like ``230131`` or ``2023-01-31``; ``None`` uses the default."""
        return cls(
            cls.first if first is None else parse_day(first),
            cls.last if last is None else parse_day(last),
        )

    def holds(self, date_expr: str = "day") -> str:
        """Return a SQL predicate that checks whether ``date_expr`` is within this range."""
        return (
            f"{date_expr} >= DATE '{self.first}' AND {date_expr} <= DATE '{self.last}'"
        )


@dataclass(frozen=True)
class ActivityRules:
    """Thresholds for the activity detector.

    A repository is suspicious if it meets ``strong_overlap``, or both ``weak_overlap`` and
    ``weak_share``. Its mean overlap is the average number of cohort members it shares with each
    partner repository. A cluster suspect must meet ``min_spammy``, ``spammy_share`` and
    ``max_rate``. A low-activity suspect must meet all of the ``low_*`` thresholds.

    Attributes:
        max_repos: Members active on more repositories are excluded from the overlap calculation.
        min_shared: Minimum number of shared members for two repositories to be partners.
        strong_overlap: Minimum mean overlap that makes a repository suspicious on its own.
        weak_overlap: Lower minimum mean overlap, applied together with ``weak_share``.
        weak_share: Minimum mean overlap as a fraction of the repository's own members.
        min_spammy: Minimum number of suspicious repositories a cluster suspect was active on.
        spammy_share: Exclusive lower bound on the fraction of a cluster suspect's repositories
            that are suspicious.
        max_rate: Exclusive upper bound on a cluster suspect's mean actions per repository.
        low_dates: Exact number of active dates for a low-activity suspect.
        low_repos: Exact number of repositories for a low-activity suspect.
        low_orgs: Exact number of organisations for a low-activity suspect.
        low_actions: Maximum number of actions for a low-activity suspect.
    """

    max_repos: int = 200
    min_shared: int = 2
    strong_overlap: float = 4
    weak_overlap: float = 3
    weak_share: float = 0.5
    min_spammy: int = 2
    spammy_share: float = 0.5
    max_rate: float = 2
    low_dates: int = 1
    low_repos: int = 1
    low_orgs: int = 1
    low_actions: int = 2

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not math.isfinite(value) or value < 0:
                raise ValueError(
                    f"{name} must be finite and not negative, but is {value}"
                )
        if self.min_shared < 2:
            raise ValueError("min_shared must be at least 2: one account is no overlap")


@dataclass(frozen=True)
class ProfileRules:
    """Exclusive thresholds for the fake-profile rule. Its other conditions are not configurable."""

    followers_below: int = 2
    following_below: int = 2
    repos_below: int = 5
    created_after: date = date(2022, 1, 1)


DEFAULT_DAYS = DayRange()
DEFAULT_ACTIVITY_RULES = ActivityRules()
DEFAULT_PROFILE_RULES = ProfileRules()


def parse_day(text: str) -> date:
    """Parse a date formatted like ``230131`` or ``2023-01-31``."""
    if not re.fullmatch(r"[0-9]{6}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{text!r} is not a date like 230131 or 2023-01-31")
    return date.fromisoformat(f"20{text}" if len(text) == 6 else text)


def validate_repo_name(name: str | None) -> str:
    """Return ``name`` if it has the form ``owner/name``; raise ``ValueError`` otherwise."""
    if name is None or not re.fullmatch(REPO_NAME_PATTERN, name):
        raise ValueError(f"{name!r} is not a repository name like owner/name")
    return name
